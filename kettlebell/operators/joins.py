"""Joins of a large table against dimensions: lookups, band (range) joins, repair of
disallowed values and a skew-split join for keys that carry a large share of rows.

Broadcasting is decided by a row-count check, never assumed: a side is broadcast only when
its row count is within ``limit``; otherwise Spark is left to shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count we hand to every executor as a broadcast side.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` if it has at most ``limit`` rows, else ``df`` unchanged."""
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    left_on: str,
    right_on: str,
    id_col: str,
    out_col: str,
    how: str = "inner",
) -> DataFrame:
    """Attach ``dim.id_col`` as ``out_col`` where ``df.left_on == dim.right_on`` exactly.

    With ``how='inner'`` unmatched rows are dropped; ``left_anti`` returns exactly those.
    """
    d = dim.select(F.col(right_on).alias("_lk_key"), F.col(id_col).alias(out_col))
    d = bounded_broadcast(d)
    joined = df.join(d, df[left_on] == d["_lk_key"], how)
    return joined.drop("_lk_key") if how not in ("left_anti", "left_semi") else joined


def band_join(
    df: DataFrame,
    bands: DataFrame,
    value: str,
    lo: str = "bmi_min",
    hi: str = "bmi_max",
    how: str = "inner",
) -> DataFrame:
    """Half-open band classification: ``lo <= value < hi``; a NULL ``hi`` is unbounded.

    A value matching no band is dropped (inner) and overlapping bands duplicate the row.
    The band table is small and broadcast, so this plans as a broadcast nested-loop join
    on the map side, with no shuffle of ``df``.
    """
    b = bounded_broadcast(bands)
    cond = (df[value] >= b[lo]) & (b[hi].isNull() | (df[value] < b[hi]))
    return df.join(b, cond, how)


def allowed_lists(allowed: DataFrame, group: str, value: str, out: str = "_allowed") -> DataFrame:
    """Per group, the sorted array of its allowed values (one small row per group)."""
    return allowed.groupBy(group).agg(F.sort_array(F.collect_set(value)).alias(out))


def remap_to_allowed(
    df: DataFrame,
    allowed: DataFrame,
    group: str,
    value: str,
    row_id: str,
    out: str,
) -> DataFrame:
    """Repair ``value`` where the ``(group, value)`` pair is not allowed.

    Keep the value if the group allows it; otherwise take entry ``((row_id-1) mod k) + 1``
    of the group's allowed values sorted ascending (k of them); if that is impossible,
    the smallest allowed value.  A group that allows nothing gives NULL.  Applying it twice
    changes nothing, and every output pair is allowed.
    """
    lists = bounded_broadcast(allowed_lists(allowed, group, value, "_allowed"))
    joined = df.join(lists, group, "left")
    arr = F.col("_allowed")
    k = F.size(arr)
    pick = F.element_at(arr, (F.pmod(F.col(row_id) - F.lit(1), k) + F.lit(1)).cast("int"))
    repaired = (
        F.when(arr.isNull() | (k == 0), F.lit(None))
        .when(F.array_contains(arr, F.col(value)), F.col(value))
        .otherwise(F.coalesce(pick, F.array_min(arr)))
    )
    return joined.withColumn(out, repaired.cast("long")).drop("_allowed")


def hot_split_join(
    big: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    weight: str,
    total: Column | int,
    max_hot: int,
) -> DataFrame:
    """Inner equi-join of ``big`` with ``dim`` (unique on ``keys``) that survives hot keys.

    ``dim.weight`` is how many ``big`` rows carry each key and ``total`` their sum.  Keys with
    ``weight * max_hot >= total`` are hot: there are at most ``max_hot`` of them, so they are
    broadcast and joined on the map side.  The remaining rows are shuffle-joined with the
    rest of ``dim``; no cold key holds more than ``1/max_hot`` of the rows, so no reduce task
    receives an outsized share.
    """
    keys = list(keys)
    t = total if isinstance(total, Column) else F.lit(total)
    is_hot = F.col(weight) * F.lit(max_hot) >= t
    hot = dim.where(is_hot).drop(weight)
    cold = dim.where(~is_hot).drop(weight)
    hot_rows = big.join(F.broadcast(hot), keys, "inner")
    cold_rows = big.join(F.broadcast(hot.select(*keys)), keys, "left_anti").join(cold, keys, "inner")
    return hot_rows.unionByName(cold_rows)
