import numpy as np
import xxhash

from kettlebell.llm import simhash_tiles
from kettlebell.llm.components import connected_components
from kettlebell.llm.simhash_tiles import simhash_groups

SCHEMA = "doc_id long, text string, id int, fp int, tile string"


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(fps):
    linked = np.bitwise_count(fps[:, None] ^ fps) <= 2
    component, before = np.arange(len(fps)), None
    while before is None or (component != before).any():
        before, component = component, np.where(linked, component, len(fps)).min(axis=1)
    return component


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash_tiles, "MAX_HOT", 5)
    random = np.random.default_rng(6)
    words = [f"w{i}" for i in range(300)] + ["É", "ÀB"]
    texts = [None, "", " \t ", "One two", "one  TWO", "a b c", "x"]
    for _ in range(25):
        base = list(random.choice(words, 400))
        for changed in range(8):
            text = list(base)
            for at in random.integers(0, 400, changed // 2):
                text[at] = "changed"
            texts.append(" ".join(text))
    rows = [(i, t, 1, 2, "x") for i, t in enumerate(texts)]
    fps = np.array([plain_fingerprint(t) for t in texts], np.uint64)
    component = components(fps)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: (f"{int(fp):016x}", c) for i, (fp, c) in enumerate(zip(fps, component.tolist()))}
    assert len(set(component.tolist())) < len(set(fps.tolist()))


def test_repeated_and_null_ids_keep_their_rows(spark):
    rows = [(None, "a b c d", 1, 1, "x"), (3, "a b c d", 1, 1, "x"), (3, "a b c d", 1, 1, "x")]
    got = simhash_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.component_id for r in got] == [3, 3, 3]
    assert simhash_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_tile_in_several_shares_loses_no_link(spark):
    """All fingerprints have two bits in each quarter, but for some that lack one."""
    random = np.random.default_rng(13)
    quarters = [np.argsort(random.random((3000, 16)), axis=1)[:, :3] + 16 * q for q in range(4)]
    bits = np.uint64(1) << np.stack(quarters, axis=1).astype(np.uint64)
    base = np.bitwise_or.reduce(bits[:, :, :2].reshape(3000, -1), axis=1)
    moved = base ^ bits[:, 0, 1] ^ bits[:, 0, 2]
    fps = np.unique(np.concatenate([base, moved, base[:50] ^ bits[:50, 1, 0]]))
    random.shuffle(fps)
    rows = spark.createDataFrame(list(enumerate(fps.view(np.int64).tolist())), "id long, fp long")
    found = {r.id: r.component_id for r in connected_components(simhash_tiles.fingerprint_links(rows, 2, share_blocks=1)).collect()}
    assert [found.get(i, i) for i in range(len(fps))] == components(fps).tolist()
