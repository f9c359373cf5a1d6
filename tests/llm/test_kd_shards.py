import zlib
from collections import Counter, defaultdict

import numpy as np

from kettlebell.llm.kd_shards import shard_documents

SCHEMA = "doc_id long, text string, lang string, source string, shard string, size int"


def test_sizes_are_near_equal_and_slots_gapless(spark):
    random = np.random.default_rng(8)
    rows = [(i, f"{i} " + "é" * int(random.integers(1, 400)), "en" if i % 3 else None, "hot" if i % 3 else f"s{i % 40}", "x", 1) for i in range(3000)]
    rows += [(5000 + i, "the same text", None, None, "x", 1) for i in range(300)]
    rows += [(None, None, None, None, None, None), (7, "", "en", "hot", "x", 1), (7, "", "en", "hot", "x", 1)]
    got = shard_documents(spark.createDataFrame(rows, SCHEMA), 16).collect()
    plain = Counter((r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == plain
    bytes_of, slots = Counter(), defaultdict(list)
    for r in got:
        bytes_of[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert set(bytes_of) == set(range(16))
    assert max(bytes_of.values()) - min(bytes_of.values()) < 0.05 * sum(bytes_of.values()) / 16
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_equal_texts_share_a_shard_unless_they_fill_it(spark):
    random = np.random.default_rng(9)
    rows = [(i, f"{i} " + "a" * int(random.integers(1, 400)), "en", f"s{i % 7}", "x", 1) for i in range(3000)]
    rows += [(10_000 + 100 * g + i, f"group {g} " + "b" * 90, "en" if i % 2 else None, f"s{i}", "x", 1) for g in range(30) for i in range(70 if g % 3 else 2)]
    got = shard_documents(spark.createDataFrame(rows, SCHEMA), 16).collect()
    shards, bytes_of = defaultdict(set), Counter()
    for r in got:
        shards[r.text_crc32, r["size"]].add(r.shard)
        bytes_of[r.shard] += r["size"]
    assert all(len(s) == 1 for s in shards.values())
    assert max(bytes_of.values()) - min(bytes_of.values()) < 0.05 * sum(bytes_of.values()) / 16
    hot = rows + [(50_000 + i, "c" * 200, "en", "hot", "x", 1) for i in range(2000)]
    got = shard_documents(spark.createDataFrame(hot, SCHEMA), 16).collect()
    bytes_of = Counter()
    for r in got:
        bytes_of[r.shard] += r["size"]
    assert len({r.shard for r in got if r.doc_id >= 50_000}) > 3
    assert max(bytes_of.values()) < 1.6 * sum(bytes_of.values()) / 16


def test_small_tables(spark):
    assert shard_documents(spark.createDataFrame([], SCHEMA), 16).count() == 0
    one = shard_documents(spark.createDataFrame([(1, "a", "en", "s", "x", 1)], SCHEMA), 16).collect()
    assert [(r["size"], r.slot) for r in one] == [(2, 0)]
