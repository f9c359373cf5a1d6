import hashlib
from collections import Counter

import numpy as np
import pytest

from kettlebell.llm import repeated_passages as rp


def brute(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        keep = np.ones(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                keep[i : i + length] = False
        out.append(np.frombuffer(t, np.uint8)[keep].tobytes())
    return out


def test_expansion_finds_each_repeated_window():
    random = np.random.default_rng(3)
    for letters, length in ((2, 40), (4, 33), (200, 64)):
        base = random.integers(0, letters, 600).astype(np.uint8).tobytes()
        texts = [base[:300], base[100:400], base[350:], b"\0" * 90, bytes(range(length))]
        seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
        expected = [[i for i in range(len(t) - length + 1) if seen[t[i : i + length]] > 1] for t in texts]
        assert [a.tolist() for a in rp.repeated_windows(texts, length)] == expected


@pytest.mark.parametrize("task_segments, max_hot", [(2000, 1000), (2000, 4), (2, 4)])
def test_removal_equals_brute_force(spark, monkeypatch, task_segments, max_hot):
    monkeypatch.setattr(rp, "MAX_HOT", max_hot)
    monkeypatch.setattr(rp.repeated_ranges, "__defaults__", (200, task_segments))
    random = np.random.default_rng(4)
    word = lambda n: "".join(chr(c) for c in random.choice([97, 98, 99, 32, 233, 8364], n))
    shared, line = word(260), word(120)
    texts = [None, "", "short", "a" * 1000, word(900)]
    texts += [word(40 + 7 * i) + shared[: 200 + 5 * i] + word(90) + line for i in range(12)]
    texts += [texts[-1], texts[-1], word(150) + shared * 2 + "\0\0" + word(30)]
    rows = [(i % 17, "x", t, 1) for i, t in enumerate(texts)]  # ids repeat
    got = rp.remove_repeats(spark.createDataFrame(rows, "doc_id long, kept string, text string, id int")).collect()
    raw = [(t or "").encode() for t in texts]
    digest = lambda b: hashlib.sha256(b).hexdigest()
    assert Counter((r.doc_id, digest(r.kept)) for r in got) == Counter((row[0], digest(k)) for row, k in zip(rows, brute(raw, 200)))
    assert all(sum(s.stop - s.start for s in r.removed) == len((r.text or "").encode()) - len(r.kept) for r in got)


def test_one_passage_in_most_documents(spark, monkeypatch):
    monkeypatch.setattr(rp, "MAX_HOT", 3)
    random = np.random.default_rng(12)
    letters = lambda n: "".join(chr(c) for c in random.integers(97, 123, n))
    licence, pair = letters(300), letters(230)
    texts = [letters(int(random.integers(0, 300))) + licence + letters(40) for _ in range(400)]
    texts += [letters(250) + pair + letters(9), pair, *(letters(260) for _ in range(100))]
    rows = list(enumerate(texts))
    got = {r.doc_id: bytes(r.kept) for r in rp.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == dict(enumerate(brute([t.encode() for t in texts], 200)))


def test_empty_table_and_text_output(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert rp.remove_repeats(empty).count() == 0
    passage = "€" * 70  # 210 bytes, so that cuts can fall inside a character
    both = spark.createDataFrame([(1, "left " + passage + " right"), (2, "é" + passage)], "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in rp.remove_repeats(both, as_text=True).collect()}
    assert kept == {1: "left  right", 2: "é"}
