"""Near-duplicate vectors by Euclidean p-stable hashing, with exact cosine checks.

Vectors are scaled to length one.  A table projects them on several random directions and
rounds the shifted projections to a grid; equal cells form a bucket.  Two vectors at the
threshold share a given bucket with a known chance, which sets how many tables are needed
for the wanted recall.  Directions per table grow with the logarithm of the row count, so
that buckets stay small.

Equal vectors are compared once and counted as often as they occur.  A bucket too large for
one task is split into blocks, each pair of which is compared by its own task.  Every pair
counts in the first table where it meets, so no pair has to be listed or made distinct.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kettlebell.llm.arrow import runs
from kettlebell.llm.components import connected_components, stars
from kettlebell.llm.stored import stored
from kettlebell.llm.vectors import comparable, unit

BLOCK_ROWS = 1024
BUCKET_ROWS = 16


def _same_cell(distance: float, width: float) -> float:
    """Chance that a projection rounds alike for two points at ``distance``."""
    t = width / distance
    return math.erf(t / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * t) * (1 - math.exp(-t * t / 2))


def table_sizes(rows: int, threshold: float, recall: float) -> tuple[float, int, int]:
    """Grid width, directions per table and number of tables."""
    near, far = math.sqrt(2 - 2 * threshold), math.sqrt(2)
    width = 5 * near
    directions = max(4, round(math.log(max(rows, 1) / BUCKET_ROWS) / -math.log(_same_cell(far, width))))
    chance = _same_cell(near, width) ** directions
    return width, directions, math.ceil(math.log(1 - recall) / math.log(1 - chance))


def near_vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95, recall: float = 0.999) -> DataFrame:
    """``(id_col, n_links, component_id, kept)`` for every row of ``vectors``.

    Rows link when their cosine, in double precision, is ``threshold`` or more.  A pair right
    at the threshold is found with probability ``recall``, closer pairs more surely.
    ``component_id`` is the smallest id reachable over links; ``kept`` marks the rows that have
    it.  Rows that can't be compared link with nothing and are kept.  An id may repeat: rows
    are compared by their vectors alone, and each row gets its own result.
    """
    rows = comparable(vectors, id_col, vector_col)
    classes = rows.where("v is not null").groupBy("v").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    classes = stored(classes.withColumn("id", F.monotonically_increasing_id()))
    width, directions, tables = table_sizes(classes.count(), threshold, recall)

    def hash_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = None
        for batch in batches:
            if not batch.num_rows:
                continue
            x = unit(batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1))
            if lines is None:
                random = np.random.default_rng(5)
                lines = random.normal(size=(x.shape[1], tables * directions)), random.uniform(0, width, tables * directions)
                odd = random.integers(0, 1 << 62, (tables, directions)) * 2 + 1
            cells = np.floor((x @ lines[0] + lines[1]) / width).astype(np.int64).reshape(-1, tables, directions)
            found = (cells * odd).sum(2) + np.arange(tables)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found.tolist(), pa.list_(pa.int64()))], ["v", "id", "copies", "buckets"])

    hashed = stored(classes.select("v", "id", "copies").mapInArrow(hash_all, "v array<double>, id long, copies long, buckets array<long>"))
    keys = hashed.select("id", F.posexplode("buckets").alias("at", "bucket"))
    sizes = keys.groupBy("at", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sizes = sizes.select("at", "bucket", F.ceil(F.col("n") / F.lit(BLOCK_ROWS)).cast("int").alias("blocks"))
    shared = keys.join(sizes, ["at", "bucket"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    meets = shared.select("id", "at", "bucket", "block", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
    meets = meets.select("id", "at", "block", (F.col("block") != F.col("other")).alias("across"), F.xxhash64("at", "bucket", F.least("block", "other"), F.greatest("block", "other")).alias("task"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0

        def flush() -> pa.RecordBatch:
            ids, links, roots = (np.concatenate(c) for c in zip(*out))
            return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(roots)], ["id", "links", "root"])

        for g in runs(batches, "task"):
            x, at = unit(g["v"]), int(g["at"][0])
            linked = x @ x.T >= threshold
            linked[np.arange(len(x)), np.arange(len(x))] = False
            if g["across"][0]:
                linked &= g["block"][:, None] != g["block"]
            a, b = np.nonzero(linked)
            if at and len(a):
                earlier = np.zeros(len(a), bool)
                for t in range(at):
                    earlier |= g["buckets"][a, t] == g["buckets"][b, t]
                a, b = a[~earlier], b[~earlier]
            if len(a):
                links = np.bincount(a, g["copies"][b], len(x)).astype(np.int64)
                nodes, roots = stars(g["id"][a], g["id"][b])
                by = np.argsort(g["id"])
                out.append((nodes, links[by[np.searchsorted(g["id"][by], nodes)]], roots))
                size += len(nodes)
                if size > 100_000:
                    yield flush()
                    out, size = [], 0
        if out:
            yield flush()

    members = meets.join(hashed, "id").select("task", "at", "block", "across", "id", "copies", "buckets", "v")
    found = stored(members.repartition("task").sortWithinPartitions("task").mapInArrow(compare, "id long, links long, root long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("id", "root"))
    least = groups.join(classes.select("id", "first"), "id").groupBy("component_id").agg(F.min("first").alias("least"))
    summary = classes.join(links, "id", "left").join(groups.join(least, "component_id").select("id", "least"), "id", "left").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).cast("long").alias("n_links"), F.coalesce("least", "first").alias("component_id")
    )
    linked = rows.where("v is not null").join(summary, "v").select("id", "n_links", "component_id")
    others = rows.where("v is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    kept = F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept")
    return linked.unionByName(others).select(F.col("id").alias(id_col), "n_links", "component_id", kept)
