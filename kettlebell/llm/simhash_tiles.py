"""Near-duplicate documents by exact comparison of SimHash fingerprints in tiles.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the text's word
shingles.  Documents link when their fingerprints differ in at most ``max_bits`` bits.

Equal fingerprints collapse to one row first, so a large group of copies costs one
comparison.  The distinct ones are dealt into tiles by the bit counts of their four 16-bit
quarters.  Flipping one bit changes one of those counts by one, so two tiles whose counts
differ by more than ``max_bits`` in sum hold no link and never meet.  The others are
compared in full with exclusive-or and bit counts.  A tile with many fingerprints is dealt
out in shares, so that no task compares all of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kettlebell.llm.arrow import in_pieces, raw_texts
from kettlebell.llm.components import connected_components, stars
from kettlebell.llm.stored import stored
from kettlebell.operators.joins import hot_split_join
from kettlebell.operators.materialize import materialize

SEED = 42
TILE_ROWS = 2048
#: Blocks of ``TILE_ROWS`` fingerprints in one share of a tile, on average.
SHARE_BLOCKS = 16
#: Most fingerprints that are joined without a shuffle, each with that part of all rows or more.
MAX_HOT = 1000
_QUARTERS = 4


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text: A-Z lower-cased, words split at ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``(id, fp)``: each document's fingerprint as a signed 64-bit integer."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            found = np.array([fingerprint(t, shingle_words) for t in raw_texts(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fp"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(step, "id long, fp long")


def _offsets(max_bits: int) -> list[int]:
    """Steps from a tile to those that can hold a link, each pair of tiles once."""
    steps = product(range(-max_bits, max_bits + 1), repeat=_QUARTERS)
    codes = [sum(d * 64**i for i, d in enumerate(s)) for s in steps if sum(map(abs, s)) <= max_bits]
    return [c for c in codes if c >= 0]


def fingerprint_links(distinct: DataFrame, max_bits: int, share_blocks: int = SHARE_BLOCKS) -> DataFrame:
    """Edges ``(a, b)`` that join all of ``distinct`` (``id``, ``fp``) within ``max_bits``."""
    tile = sum(F.bit_count(F.shiftrightunsigned("fp", 16 * i).bitwiseAND(F.lit(0xFFFF))) * F.lit(64**i) for i in range(_QUARTERS))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {"tile": batch.column(0).to_numpy(), "id": batch.column(1).to_numpy(), "fp": batch.column(2).to_numpy()}
            cuts = np.flatnonzero(np.diff(columns["tile"])) + 1
            edges = np.unique(np.concatenate([[0], cuts, np.arange(0, batch.num_rows, TILE_ROWS), [batch.num_rows]]))
            spans = [slice(*e) for e in zip(edges.tolist(), edges[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([int(columns["tile"][s.start]) for s in spans], pa.int64()),
                    pa.array([int(columns["id"][s.start]) for s in spans], pa.int64()),
                    pa.array([columns["id"][s].tobytes() for s in spans], pa.binary()),
                    pa.array([columns["fp"][s].tobytes() for s in spans], pa.binary()),
                ],
                ["tile", "first", "ids", "fps"],
            )

    tiles = distinct.select(tile.cast("long").alias("tile"), "id", "fp").repartition("tile").sortWithinPartitions("tile", "id")
    tiles = stored(tiles.mapInArrow(pack, "tile long, first long, ids binary, fps binary"))
    # At most 17 ** 4 tiles exist, however many documents there are.
    shares = F.broadcast(tiles.groupBy(F.col("tile").alias("meets")).agg(F.ceil(F.count(F.lit(1)) / share_blocks).alias("shares")))
    near = F.explode(F.array(*[F.lit(c).cast("long") for c in _offsets(max_bits)]))
    left = tiles.select(near.alias("step"), "*").select((F.col("tile") + F.col("step")).alias("meets"), F.col("step"), F.col("first").alias("first_a"), F.col("ids").alias("ids_a"), F.col("fps").alias("fps_a"))
    right = tiles.select(F.col("tile").alias("meets"), F.col("first").alias("first_b"), F.col("ids").alias("ids_b"), F.col("fps").alias("fps_b"))
    left = left.join(shares, "meets").withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))).drop("shares")
    right = right.join(shares, "meets").withColumn("share", F.pmod(F.xxhash64("first_b"), "shares")).drop("shares")
    pairs = left.join(right, ["meets", "share"]).where("step > 0 or first_a <= first_b").select("ids_a", "fps_a", "ids_b", "fps_b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found_a, found_b = [], []
            for ids_a, fps_a, ids_b, fps_b in zip(*(c.to_pylist() for c in batch.columns)):
                a, b = np.frombuffer(fps_a, np.uint64), np.frombuffer(fps_b, np.uint64)
                for start in range(0, len(a), 256):
                    i, j = np.nonzero(np.bitwise_count(a[start : start + 256, None] ^ b) <= max_bits)
                    if len(i):
                        found_a.append(np.frombuffer(ids_a, np.int64)[i + start])
                        found_b.append(np.frombuffer(ids_b, np.int64)[j])
            if found_a:
                nodes, roots = stars(np.concatenate(found_a), np.concatenate(found_b))
                yield pa.RecordBatch.from_arrays([pa.array(nodes[nodes != roots]), pa.array(roots[nodes != roots])], ["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links.  A text with fewer words than
    a shingle hashes its whole word sequence; null, empty and blank texts have fingerprint
    zero and link like any other.  Repeated ids keep a row each.  A null id gets a row but
    names no group.  Other columns of ``docs`` are ignored; an empty table gives no rows.
    """
    marked = materialize(with_fingerprints(docs, id_col, text_col, shingle_words))
    distinct = materialize(marked.groupBy("fp").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    groups = connected_components(fingerprint_links(distinct.where("id is not null").select("id", "fp"), max_bits))
    named = distinct.join(groups, "id", "left").select("fp", "copies", F.coalesce("component_id", "id").alias("component_id"))
    return hot_split_join(marked, named, ["fp"], "copies", marked.count(), MAX_HOT).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
