"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kettlebell.operators.materialize import materialize


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the edges a-b and the smallest node that each one reaches."""
    nodes, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = where[: len(a)], where[len(a) :]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], least)
        np.minimum.at(new, label[right], least)
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        new = new[new]
        if np.array_equal(new, label):
            return nodes, nodes[label]
        label = new


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every node of ``edges`` (two long columns).

    ``component_id`` is the smallest node reachable.  Alternates two star steps: each node
    hands the smallest of its neighbours to its larger neighbours, then to its smaller
    ones.  Every step is a grouped minimum, combined before the shuffle, and a join; no
    neighbourhood is gathered in one place.  A step's edges are checkpointed, so that a
    lost executor costs one step.  Loops, repeated edges and an empty table are allowed.
    """
    a, b = edges.columns
    u, v = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    current = materialize(edges.where(F.col(a) != F.col(b)).select(u, v).distinct())
    before = _signature(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = materialize(large.distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        rest = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        current = materialize(rest.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        now = _signature(current)
        if now == before:
            break
        before = now
    roots = current.select(F.col("v").alias("id")).distinct()
    return current.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(
        roots.select("id", F.col("id").alias("component_id"))
    )
