"""The corpus jobs on the smallest delivery: what they learn from, and what they report."""

import math
import os
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kettlebell.llm import queries


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_toxicity_never_learns_from_held_out_labels(spark, folder, tmp_path):
    scores = {r.doc_id: r for r in queries.toxicity_scores(spark, folder).collect()}
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    assert len(scores) == docs.count()
    for doc_id, r in scores.items():
        assert r.held_out == (fold(doc_id, 4) == 2)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
    hidden = queries.held_out("doc_id", 4, 2)
    labels.withColumn("toxic", F.when(hidden, 1 - F.col("toxic")).otherwise(F.col("toxic")).cast(labels.schema["toxic"].dataType)).write.parquet(f"{tmp_path}/labels.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    again = {r.doc_id: r.score for r in queries.toxicity_scores(spark, str(tmp_path)).collect()}
    assert again == pytest.approx({i: r.score for i, r in scores.items()})


def test_language_model_counts_training_documents_only(spark, folder):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", t.translate(lower)), None] for i, t in texts.items()}  # None ends a text
    counts = Counter(t for i, found in tokens.items() if fold(i, 5) != 1 for t in found)
    total, kinds = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in queries.language_model_scores(spark, folder).collect()}
    assert set(got) == set(texts)
    for i, found in tokens.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold(i, 5) == 1, len(found), sum(t in counts for t in found), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in found))
        assert r.score < 0


def test_shards_keep_every_document_and_equal_texts_together(spark, folder):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    got = queries.document_shards(spark, folder).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in got} == {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    assert {r.law for r in got} == {"bytes"} and {r.shard for r in got} == set(range(16))
    assert len({(texts[r.doc_id] or "", r.shard) for r in got}) == len({t or "" for t in texts.values()})
