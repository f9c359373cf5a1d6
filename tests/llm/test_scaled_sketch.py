"""Scaled sketches against exact shares of shingles."""

import random

from pyspark.sql import functions as F

from kettlebell.llm import scaled_sketch as s


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def compared(spark, pairs):
    return spark.createDataFrame(pairs, "a string, b string").select(s.sketch(F.col("a")).alias("a"), s.sketch(F.col("b")).alias("b")).select(
        "a", "b", s.containment(F.col("a"), F.col("b")).alias("part"), s.likeness(F.col("a"), F.col("b")).alias("like")
    ).collect()


def test_containment_of_unequal_texts_is_estimated(spark):
    chosen = random.Random(3)
    words = [f"w{chosen.randrange(10**6)}" for _ in range(40_000)]
    long = " ".join(words)
    half = " ".join(words[:1000] + [f"x{i}" for i in range(1000)])
    (row,) = compared(spark, [(half, long)])
    exact = len(shingles(half) & shingles(long)) / len(shingles(half))
    assert abs(row.part - exact) < 0.07 and row.like == row.part
    assert 0.22 < len(row.b) / len(shingles(long)) < 0.28
    assert row.b == sorted(set(row.b))


def test_odd_texts_have_a_defined_sketch(spark):
    rows = compared(spark, [("One two", "one  TWO\n"), (None, ""), ("", "a b"), ("é ü ß 你 好 吗", "é ü ß 你 好 吗")])
    assert [r.like for r in rows] == [1.0, 1.0, 0.0, 1.0]
    assert [len(r.a) for r in rows[:3]] == [1, 0, 0]


def test_sketches_of_parts_merge_into_that_of_the_whole(spark):
    words = [f"w{i * i % 9973}" for i in range(3000)]
    # The parts overlap by four words, so that together they have every shingle.
    parts = [" ".join(words[i : i + 504]) for i in range(0, 3000, 500)]
    df = spark.createDataFrame([(parts, " ".join(words))], "parts array<string>, whole string")
    made = df.select(s.merged(F.transform("parts", lambda t: s.sketch(t))).alias("merged"), s.sketch(F.col("whole")).alias("whole")).first()
    below = int(0.25 * 2**32)
    assert [h for h in made.merged if h < below] == [h for h in made.whole if h < below]


def test_text_form_keeps_every_hash(spark):
    import base64

    row = spark.createDataFrame([(" ".join(map(str, range(300))),)], "t string").select(s.sketch(F.col("t")).alias("h")).select("h", s.as_text(F.col("h")).alias("x")).first()
    raw = base64.b64decode(row.x)
    assert [int.from_bytes(raw[i : i + 4], "big") for i in range(0, len(raw), 4)] == row.h
