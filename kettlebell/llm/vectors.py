"""What the vector operators share: which vectors count, and how their cosine is taken."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, v)`` of every row, ``v`` as doubles, or null if the row can't be compared.

    That is so for null ids, vectors that are null, all zero, or hold a null or non-finite
    component, and vectors of another length than most.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) & F.exists("v", lambda x: x != 0)
    rows = rows.select("id", F.when(F.col("id").isNotNull() & F.col("v").isNotNull() & sound, F.col("v")).alias("v"))
    usual = rows.where("v is not null").groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.select("id", F.when(F.size("v") == (usual.n if usual else 0), F.col("v")).alias("v"))


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, v)`` of the rows that can be compared."""
    return comparable(vectors, id_col, vector_col).where("v is not null")


def unit(v: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaled down first, so that no square overflows."""
    v = v / np.abs(v).max(axis=1, keepdims=True)
    return v / np.sqrt((v * v).sum(axis=1, keepdims=True))
