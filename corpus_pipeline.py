"""From raw documents to packed training sequences.

``run`` applies the stages in turn.  Each stage's result is written as Parquet and read
again as the documents of the next, so that a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kettlebell.llm import packing, queries, repeated_passages, simhash_tiles, toxicity
from kettlebell.llm.stored import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays under the threshold; null and empty texts stay."""
    model = toxicity.learn(toxicity.labelled_sample(docs, queries.table(spark, sf_dir, "labels")))
    scored = toxicity.score(docs.withColumn("_doc", F.struct(*[F.col(c) for c in docs.columns])).select("_doc", "text"), *model)
    return scored.where(F.col("score") < queries.TOXIC_FROM).select("_doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, that with the smallest id, of each group of near-duplicates.

    Rows are told apart by a key of their own, so copies with equal ids leave one row, and
    different texts under one id both stay.  A row without an id is compared like any other
    and stays if no row of its group has one.
    """
    key = max(docs.columns, key=len) + "_row"  # no column has this name
    # Stored, so that a row has the same key each time it is read.
    rows = stored(docs.withColumn(key, F.monotonically_increasing_id()))
    groups = simhash_tiles.simhash_groups(rows, key).join(rows.select(key, "doc_id"), key)
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", key)).alias("first")).select(f"first.{key}")
    return rows.join(first, key, "left_semi").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages that occur more than once; null texts stay null."""
    cut = repeated_passages.remove_repeats(docs, as_text=True).withColumn("text", F.when(F.size("removed") > 0, F.col("kept")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 2048."""
    return packing.pack(docs, queries.tokenizer_file("word_bpe_49k.json"), queries.END_OF_DOCUMENT)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
