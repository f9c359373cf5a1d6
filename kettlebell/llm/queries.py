"""Jobs over a folder of corpus tables: each applies one operator to a whole table and
returns a compact digest of the result, for checks and comparisons between builds.

A folder holds ``documents``, ``labels`` and ``embeddings`` as Parquet.  Tokenizer files lie
in the folder that the environment variable ``TOKENIZER_DIR`` names, on every machine.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kettlebell.llm import bpe_tree, chat_events, conversation_repair, kd_shards, learned_partitions, ngram_model, packing, pstable_links, repeated_passages, scaled_sketch, simhash_tiles, toxicity
from kettlebell.llm.stored import stored

#: Split pattern of the byte-level vocabularies.
BYTE_BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 1
TOXIC_FROM = 0.3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """True for the documents of one fold, by a checksum of the id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Each conversation's turns and loss text as read back from the rendered transcript.

    Every row is a message; rows that share a turn follow each other by role and text.
    Digests run over a conversation in order, one message at a time.
    """
    same = F.row_number().over(chat_events.Window.partitionBy("conv_id", "turn").orderBy("role", "text"))
    events = conversations.select("conv_id", F.struct("turn", same.alias("nth")).alias("turn"), F.lit(0).alias("seq"), F.lit("message").alias("kind"), "role", "text")
    rendered = chat_events.render(chat_events.fold_events(events))
    ordered = rendered.select("conv_id", "turn", "formatted", "loss_start", "loss_stop").repartition("conv_id").sortWithinPartitions("conv_id", "turn").drop("turn")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current, state = None, None

        def row() -> list:
            turns, all_text, loss_chars, loss, chars = state
            return [current, turns, all_text.hexdigest(), loss_chars, loss.hexdigest(), chars]

        for batch in batches:
            done = []
            for conv, formatted, start, stop in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv != current:
                    done += [row()] if state else []
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in chat_events.read_back(formatted):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                covered = chat_events.unescape(formatted[start:stop])
                state[2] += len(covered)
                state[3].update(covered.encode())
                state[4] += len(formatted)
            yield pa.RecordBatch.from_pylist([dict(zip(names, d)) for d in done], schema)
        if state:
            yield pa.RecordBatch.from_pylist([dict(zip(names, row()))], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return ordered.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return learned_partitions.nearest(table(spark, folder, "embeddings"), F.col("id") % 50 == 0).withColumnRenamed("id", "vec_id")


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors that link at a cosine of 0.95 or more."""
    return pstable_links.near_vector_groups(table(spark, folder, "embeddings"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as word-BPE ids in sequences of at most 2048."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores all documents by a model that never saw the held-out quarter of the labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.learn(toxicity.labelled_sample(docs, labels.where(~held_out("doc_id", 4, 2))))
    scored = toxicity.score(docs.select("doc_id", "text"), *model)
    return scored.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur twice."""
    cut = repeated_passages.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s.stop - s.start)
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return cut.select("doc_id", size.alias("n_bytes"), removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups: three-word shingles, at most two differing bits."""
    return simhash_tiles.simhash_groups(table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document, decodes its ids again, and digests both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = bpe_tree.encode(table(spark, folder, "documents"), ranks, BYTE_BPE_PATTERN)
    both = bpe_tree.decode(encoded, ranks, BYTE_BPE_PATTERN)
    ids = F.sha2(F.array_join("ids", " ").cast("binary"), 256)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids.alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of near-equal bytes."""
    dealt = kd_shards.shard_documents(table(spark, folder, "documents"), 16)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores all documents by a bigram model of four fifths of them."""
    docs = table(spark, folder, "documents")
    model = ngram_model.fit(docs.where(~held_out("doc_id", 5, 1)))
    scores = ngram_model.score(docs, model)
    return scores.select("doc_id", held_out("doc_id", 5, 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repair_digests(conversations: DataFrame) -> DataFrame:
    """Faults and repair plan of each conversation, and a digest of the repaired transcript."""
    plans = stored(conversation_repair.plan_repairs(conversations))
    turns = conversation_repair.repaired_turns(conversations, plans).select("conv_id", "role", "text")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for conv_id, said in groupby(rows, key=lambda row: row[0]):
            state, between = hashlib.sha256(), ""
            for _, role, text in said:
                state.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield pa.RecordBatch.from_arrays([pa.array([conv_id], pa.int64()), pa.array([state.hexdigest()])], ["digested", "repaired_sha256"])

    digests = turns.mapInArrow(digest, "digested long, repaired_sha256 string")
    nothing = hashlib.sha256().hexdigest()
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("digested")), "left").drop("digested").fillna(nothing, "repaired_sha256")


def fingerprint(text: Column) -> Column:
    """The sketch that documents are compared by."""
    return scaled_sketch.sketch(text)


def compared_fingerprints(versions: DataFrame) -> DataFrame:
    """Fingerprints of ``text`` and ``edited``, and how alike the first is to the second and to
    ``next_sketch``, another document's."""
    made = versions.withColumns({"sketch": fingerprint(F.col("text")), "edited_sketch": fingerprint(F.col("edited"))})
    return made.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        scaled_sketch.as_text(F.col("sketch")).alias("fingerprint"),
        scaled_sketch.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        scaled_sketch.likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        scaled_sketch.likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )
