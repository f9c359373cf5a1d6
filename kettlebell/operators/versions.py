"""Latest-version resolution for records that are re-sent or corrected.

One aggregation per key finds both the greatest and the least full row among those with
the greatest version column (``max``/``min`` over structs compare field by field, with
NULL equal to NULL and NaN equal to NaN).  When the two differ, several distinct rows share
the latest version and the key is ambiguous.

Most keys come once or a few times.  Combining their rows before the shuffle would sort all
rows and send each of them twice, as greatest and as least, so that they are shuffled as they
are.  Only keys re-sent millions of times are collapsed before it.

Rows whose key comes once need none of this.  ``split_repeated`` tells them apart by the keys
alone, so that whole rows are shuffled only where there may be something to compare.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kettlebell.operators.materialize import stored

#: Keys are counted in this many cells; a cell with more rows than the limit is crowded.
CELLS = 65_536
CROWDED_ROWS = 1_000_000

#: Keys that repeat are marked by a bit each of this many, whatever the number of rows; they are
#: sent to all executors as at most half a million words of 64 bits.
MARKS = 2**25
#: How many rows' keys a task counts at once.
KEYS_PER_TASK = 1_000_000


def crowded(df: DataFrame, key: str, limit: int = CROWDED_ROWS) -> Column | None:
    """Whether a row's key may come more than ``limit`` times; None if no key does."""
    cell = F.pmod(F.xxhash64(key), F.lit(CELLS))
    full = df.groupBy(cell.alias("cell")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > limit).collect()
    return cell.isin([r.cell for r in full]) if full else None


def collapse_crowded(df: DataFrame, key: str, collapse: Callable[[DataFrame], DataFrame], limit: int = CROWDED_ROWS) -> DataFrame:
    """``df`` with ``collapse`` applied to the rows of crowded keys, which it leaves in the same columns."""
    often = crowded(df, key, limit)
    return df if often is None else df.where(~often).unionByName(collapse(df.where(often)))


def split_repeated(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` comes only once in ``df``, and all others.

    The others hold every row of each repeated key.  A few single rows that share a mark with a
    repeated key are among them too.
    """
    mark = F.pmod(F.xxhash64(key), F.lit(MARKS))
    tasks = df.count() // KEYS_PER_TASK + 1
    repeated = df.select(key).repartition(tasks, key).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    bits = repeated.select(mark.alias("mark")).groupBy(F.expr("mark div 64").alias("_word")).agg(F.expr("bit_or(shiftleft(1L, int(mark % 64)))").alias("_bits"))
    marked = df.withColumn("_mark", mark).withColumn("_word", F.expr("_mark div 64")).join(F.broadcast(stored(bits)), "_word", "left")
    again = F.expr("coalesce(getbit(_bits, int(_mark % 64)), 0) = 1")
    return marked.where(~again).select(*df.columns), marked.where(again).select(*df.columns)


def latest_versions(
    df: DataFrame,
    key: str,
    version: str,
    cols: Sequence[str],
    count_versions: bool = False,
    crowded_rows: int = CROWDED_ROWS,
) -> DataFrame:
    """Per ``key``: ``_latest`` (struct of ``cols`` of the latest row), ``_latest_version``,
    ``_ambiguous`` (distinct rows tie on the latest version) and, optionally,
    ``_versions`` (distinct full rows seen for the key)."""
    row = F.struct(*[F.col(c) for c in cols])
    aggs = [
        F.max(F.struct(F.col(version).alias("v"), row.alias("r"))).alias("_hi"),
        F.min(F.struct((-F.unix_micros(F.col(version))).alias("v"), row.alias("r"))).alias("_lo"),
        F.count(F.lit(1)).alias("_rows"),
    ]
    if count_versions:
        aggs.append(F.count_distinct(row).alias("_versions"))
    often = crowded(df, key, crowded_rows)
    if often is None:
        agg = df.repartition(key).groupBy(key).agg(*aggs)
    else:
        agg = df.where(~often).repartition(key).groupBy(key).agg(*aggs).unionByName(df.where(often).groupBy(key).agg(*aggs))
    out = agg.select(
        F.col(key),
        F.col("_hi.r").alias("_latest"),
        F.col("_hi.v").alias("_latest_version"),
        (~(F.col("_hi.r") == F.col("_lo.r"))).alias("_ambiguous"),
        F.col("_rows"),
        *([F.col("_versions")] if count_versions else []),
    )
    return out
