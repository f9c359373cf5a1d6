"""Stages of the corpus pipeline on tables whose ids do not tell rows apart.  All texts are made up."""

import numpy as np

from corpus_pipeline import drop_near_copies, drop_repeated_passages, run

SCHEMA = "doc_id long, text string"


def texts(count):
    random = np.random.default_rng(12)
    return [" ".join(f"w{w}" for w in random.integers(0, 10**6, 80)) for _ in range(count)]


def kept(stage, spark, rows):
    return sorted((tuple(r) for r in stage(spark, spark.createDataFrame(rows, SCHEMA), "").collect()), key=str)


def test_a_repeated_row_stays_once_with_its_text(spark):
    a, b = texts(2)
    once = kept(drop_near_copies, spark, [(5, a), (5, a), (6, b), (4, b)])
    assert once == [(4, b), (5, a)]
    assert kept(drop_repeated_passages, spark, once) == once


def test_different_texts_under_one_id_are_judged_apart(spark):
    a, b = texts(2)
    assert kept(drop_near_copies, spark, [(7, a), (7, b), (3, a)]) == [(3, a), (7, b)]


def test_rows_without_an_id_stay_unless_a_named_row_has_their_text(spark):
    a, b, c = texts(3)
    assert kept(drop_near_copies, spark, [(None, a), (None, b), (None, b), (None, c), (9, c)]) == sorted([(9, c), (None, a), (None, b)], key=str)


def test_columns_named_like_the_row_key_keep_their_values(spark):
    a, b = texts(2)
    rows = spark.createDataFrame([(1, a, "first"), (2, b, "second"), (3, a, "third")], "doc_id long, text string, _row string")
    assert sorted(tuple(r) for r in drop_near_copies(spark, rows, "").collect()) == [(1, a, "first"), (2, b, "second")]


def test_the_whole_pipeline_on_a_small_folder(spark, tmp_path):
    clean, passage = texts(60), " ".join(f"shared{i}" for i in range(60))
    bad = [f"{t} you blorgface" for t in texts(40)]
    rows = [(i, t, len(t or "")) for i, t in enumerate([*clean, *bad, clean[0], f"{clean[1][:300]} {passage} end", f"{passage} {clean[2][:300]}", None, ""])]
    spark.createDataFrame(rows, "doc_id long, text string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 0, int(i >= 60)) for i in range(90)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = run(spark, str(tmp_path)).collect()
    tokens = {r.doc_id: r.doc_tokens for r in pieces}
    assert not tokens.keys() & set(range(60, 101))  # toxic ones, seen in training or not, and the copy
    assert set(range(60)) <= tokens.keys() and {101, 102} <= tokens.keys()
    assert tokens[101] < tokens[1] and tokens[102] < tokens[2]  # their shared passages are gone
    assert {d: sum(r.length for r in pieces if r.doc_id == d) for d in tokens} == tokens
