"""Nearest neighbours by learned partitions.

Fitting takes a bounded sample.  Its neighbour graph is cut into parts of equal size with
few edges between them: each half is found by smoothing a random value over the graph,
splitting at the median, and swapping vertices that sit on the wrong side.  A softmax
classifier then learns to tell a vector's part from the vector alone.

The classifier deals every row to its most probable part and routes each query to its
several most probable ones, where all rows are ranked by their exact cosine.  The number of
parts to visit is the smallest that reaches the wanted recall on held-out sample rows.  A
query whose parts hold too few rows visits further ones until it can be answered in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kettlebell.llm.arrow import runs
from kettlebell.llm.stored import stored
from kettlebell.llm.vectors import unit, usable

SAMPLE_ROWS = 8000
BLOCK_ROWS = 4096


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """Indices of each row's ``k`` nearest other rows by cosine."""
    out = np.empty((len(x), k), np.int64)
    for start in range(0, len(x), 1000):
        near = x[start : start + 1000] @ x.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -2
        out[start : start + 1000] = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return out


def _halve(members: np.ndarray, graph: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """True for one half of ``members``, chosen so that few graph edges cross."""
    place = np.full(len(graph), -1)
    place[members] = np.arange(len(members))
    near = place[graph[members]]
    inside = near >= 0
    value = random.normal(size=len(members))
    for _ in range(50):
        value = value + (value[near] * inside).sum(1) / np.maximum(inside.sum(1), 1)
        value = (value - value.mean()) / (value.std() + 1e-12)
    side = np.zeros(len(members), bool)
    side[np.argsort(value, kind="stable")[len(members) // 2 :]] = True
    for _ in range(20):
        gain = (((side[near] != side[:, None]) & inside).sum(1) - ((side[near] == side[:, None]) & inside).sum(1)).astype(float)
        left, right = np.flatnonzero(~side), np.flatnonzero(side)
        left, right = left[np.argsort(-gain[left])], right[np.argsort(-gain[right])]
        n = min(len(left), len(right))
        swaps = int((gain[left[:n]] + gain[right[:n]] > 0).sum()) // 2
        if not swaps:
            break
        side[left[:swaps]], side[right[:swaps]] = True, False
    return side


def balanced_parts(graph: np.ndarray, parts: int) -> np.ndarray:
    """A part for each vertex; ``parts`` is a power of two, sizes differ by few."""
    part, random = np.zeros(len(graph), np.int64), np.random.default_rng(11)
    for _ in range(parts.bit_length() - 1):
        new = part * 2
        for p in np.unique(part):
            members = np.flatnonzero(part == p)
            new[members] += _halve(members, graph, random)
        part = new
    return part


@dataclass
class Router:
    """The classifier's weights and how many parts a query visits."""

    weights: np.ndarray
    probes: int

    def order(self, x: np.ndarray) -> np.ndarray:
        """Parts from the most to the least probable, for each unit vector."""
        return np.argsort(-(x @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")


def train_router(x: np.ndarray, parts: int, neighbours: int, recall: float) -> Router:
    """Partition, classifier and number of probes from a sample of unit vectors."""
    if len(x) < 20 * parts:
        return Router(np.zeros((x.shape[1] + 1, 1)), 1)
    graph = neighbour_graph(x, neighbours)
    part = balanced_parts(graph, parts)
    # A vector's target is where its neighbours lie, as that is where it has to be sent.
    target = np.eye(parts)[part[graph]].mean(1) * 0.5 + np.eye(parts)[part] * 0.5
    inputs, weights = np.hstack([x, np.ones((len(x), 1))]), np.zeros((x.shape[1] + 1, parts))
    speed = np.zeros_like(weights)
    for _ in range(300):
        z = inputs @ weights
        p = np.exp(z - z.max(1, keepdims=True))
        speed = 0.9 * speed + inputs.T @ (target - p / p.sum(1, keepdims=True)) / len(x) - 1e-5 * weights
        weights = weights + 4.0 * speed
    router = Router(weights, parts)
    order = router.order(x)
    where = np.argsort(order, axis=1)  # rank of each part for each vector
    tested = np.arange(0, len(x), 4)
    ranks = where[tested[:, None], order[graph[tested], 0]]
    reached = [(ranks < m).mean() for m in range(1, parts + 1)]
    router.probes = next((m for m, r in enumerate(reached, 1) if r >= recall), parts)
    return router


def nearest(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 16, recall: float = 0.97) -> DataFrame:
    """``(query_id, rank, id_col, score)``: the ``k`` nearest found for each query row, fewer
    only if the table has fewer candidates.

    ``is_query`` is a condition on ``id``.  Candidates are all other rows; nearness is the
    cosine in double precision, ties go to the smaller id.  See ``usable`` for rows that take
    no part.  Repeated ids count as rows of their own towards queries with another id.

    Parts are split into blocks of about ``BLOCK_ROWS`` rows, by a hash of the id, and so
    are their queries; a popular part is so many more tasks' work, not one long task.
    """
    rows = usable(vectors, id_col, vector_col)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).collect()
    router = train_router(unit(np.array([r.v for r in sample])), parts, 10, recall) if sample else Router(np.zeros((1, 1)), 1)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
                visits = router.order(unit(x)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(visits.tolist(), pa.list_(pa.int32()))], ["id", "v", "parts"])

    placed = stored(rows.mapInArrow(route, "id long, v array<double>, parts array<int>"))
    base = placed.select("id", "v", F.col("parts")[0].alias("part"))
    sizes = {r.part: r["count"] for r in base.groupBy("part").count().collect()}
    held = F.array(*[F.lit(sizes.get(p, 0)).cast("long") for p in range(router.weights.shape[1])])
    # A query's own id is no candidate, however many rows have it.
    repeated = stored(placed.where(is_query).groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    wanted = F.coalesce("n", F.lit(1)) + k

    def visited(part: Column, i: Column) -> Column:
        before = F.aggregate(F.slice("parts", F.lit(1), i), F.lit(0).cast("long"), lambda n, p: n + F.get(held, p))
        return (i < router.probes) | (before < wanted)

    asked = placed.where(is_query).join(repeated, "id", "left").select("id", "v", F.explode(F.filter("parts", visited)).alias("part"))

    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / F.lit(BLOCK_ROWS)).cast("int").alias(name))

    # One row per part, and there are no more parts than the router has.
    counts = F.broadcast(stored(blocks(base, "nb").join(blocks(asked, "nq"), "part")))
    own, others = F.pmod(F.xxhash64("id"), F.col("nb")), F.pmod(F.xxhash64("id"), F.col("nq"))
    base = base.join(counts, "part").select("id", "v", "part", own.alias("b"), F.explode(F.expr("sequence(0L, nq - 1L)")).alias("q"), F.lit(0).alias("asks"))
    asked = asked.join(counts, "part").select("id", "v", "part", F.explode(F.expr("sequence(0L, nb - 1L)")).alias("b"), others.alias("q"), F.lit(1).alias("asks"))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, "task"):
            asks = group["asks"] == 1
            by = np.argsort(group["id"][~asks], kind="stable")
            ids, x = group["id"][~asks][by], unit(group["v"][~asks][by])
            queries, y = group["id"][asks], unit(group["v"][asks])
            for start in range(0, len(queries) if len(ids) else 0, 256):
                near = np.round(y[start : start + 256] @ x.T, 13)
                near[queries[start : start + 256, None] == ids] = -3
                best = np.argsort(-near, axis=1, kind="stable")[:, :k]
                who, real = np.repeat(queries[start : start + 256], best.shape[1]), np.take_along_axis(near, best, 1).ravel() > -3
                score = (y[start : start + 256, None] * x[best]).sum(2).ravel()
                yield pa.RecordBatch.from_arrays([pa.array(who[real]), pa.array(ids[best].ravel()[real]), pa.array(score[real])], ["query_id", "id", "score"])

    pairs = base.unionByName(asked).withColumn("task", F.xxhash64("part", "b", "q")).drop("part", "b", "q")
    found = pairs.repartition("task").sortWithinPartitions("task").mapInArrow(rank, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.select("query_id", "rank", F.col("id").alias(id_col), "score")
