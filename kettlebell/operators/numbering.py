"""Dense, ordered surrogate keys and share-based allocation, without a global window.

``ROW_NUMBER() OVER (ORDER BY ...)`` with no partition moves every row into one task.
Here the distinct tuples are range-partitioned and sorted by the order columns; each row's
position inside its partition comes from ``monotonically_increasing_id`` (partition index
in the high bits, row index in the low bits), and a per-partition offset table -- one row
per partition, so its size is bounded by the partition count -- turns that into a global
position.  The sorted tuples are stored first, so the position and the offset table
are computed from the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kettlebell.operators.materialize import stored


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    id_col: str,
    total_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = 1..n, the row's position in ``order_by`` (which must be total).

    Rows are range-partitioned and sorted by ``order_by``; the result is stored so
    positions and per-partition offsets come from one partitioning.  ``total_col`` adds n.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ordered = (
        df.repartitionByRange(_partitions(df, num_partitions), *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    ordered = stored(ordered)
    per_part = ordered.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = per_part.select(
        "_part",
        "_first",
        F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"),
        F.sum("_n").over(everything).alias("_total"),
    )
    numbered = ordered.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("long")
    )
    if total_col:
        numbered = numbered.withColumn(total_col, F.col("_total").cast("long"))
    return numbered.drop("_part", "_pos", "_first", "_offset", "_total")


def running_sums(df: DataFrame, groups: Sequence[str], order_by: Sequence[str], totals: dict[str, str], num_partitions: int | None = None) -> DataFrame:
    """Add running sums up to and including each row, in ``order_by`` within ``groups``.

    ``totals`` maps each new column to the one that it sums.  ``order_by`` tells the rows of a
    group apart; ``groups`` hold no NULL.  A group may have any number of rows: these are
    range-partitioned, summed within each slice, and raised by the sums of the slices before,
    of which there are no more than groups and partitions together.
    """
    keys = [*groups, "_slice"]
    sliced = stored(
        df.repartitionByRange(_partitions(df, num_partitions), *groups, *order_by).withColumn("_slice", F.spark_partition_id())
    )
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy(*keys).agg(*[F.sum(source).alias(name) for name, source in totals.items()])
    bases = slices.select(*keys, *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_base_{name}") for name in totals])
    within = Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    summed = sliced.withColumns({name: F.sum(source).over(within) for name, source in totals.items()})
    raised = {name: F.col(name) + F.col(f"_base_{name}") for name in totals}
    return summed.join(bases, keys).withColumns(raised).select(*df.columns, *totals)


def number_distinct(
    df: DataFrame,
    cols: Sequence[str],
    id_col: str,
    count_col: str | None = None,
    total_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """One row per distinct tuple of ``cols`` with ``id_col`` = 1..n in ascending order.

    Equal tuples share an id; ids are dense and do not depend on the input's row order
    or partitioning.  Sorting is ascending with NULLs first; text compares by code point.
    ``count_col`` keeps how many input rows carry each tuple; ``total_col`` adds n.
    The hot tuples are collapsed by the partial aggregation before any shuffle.
    """
    cols = list(cols)
    tuples = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows"))
    numbered = global_row_number(tuples, cols, id_col, total_col or "_total_n", num_partitions)
    out = [id_col, *cols]
    if count_col:
        numbered = numbered.withColumn(count_col, F.col("_rows"))
        out.append(count_col)
    if total_col:
        out.append(total_col)
    return numbered.select(*out)


def ntile_of(position: str, total: str, buckets: int) -> Column:
    """``ntile(buckets)`` from a 1-based position and the row count: the first
    ``total mod buckets`` buckets hold one row more than the others."""
    p = F.col(position).cast("long")
    n = F.col(total).cast("long")
    q = F.floor(n / F.lit(buckets)).cast("long")
    r = n - q * F.lit(buckets)
    big = r * (q + F.lit(1))
    return (
        F.when(p <= big, F.floor((p - F.lit(1)) / (q + F.lit(1))) + F.lit(1))
        .otherwise(r + F.floor((p - big - F.lit(1)) / q) + F.lit(1))
        .cast("long")
    )


# Cumulative share cuts in percent for allocating ordered members to gyms 1..9;
# members past the last cut go to gym 10.
GYM_SHARE_CUTS = (22, 40, 55, 67, 77, 85, 91, 95, 98)


def allocate_by_share(
    rank: str, total: str, cuts: Sequence[int] = GYM_SHARE_CUTS
):
    """Bucket of the row at position ``rank`` of ``total``: the first g with
    ``rank * 100 <= total * cut_g``, else ``len(cuts) + 1``.

    Integer arithmetic, so a row exactly on a cut belongs to the lower bucket.  Unlike
    ``ntile`` the shares are unequal.
    """
    r = F.col(rank).cast("long") * F.lit(100)
    n = F.col(total).cast("long")
    expr = None
    for g, cut in enumerate(cuts, start=1):
        cond = r <= n * F.lit(int(cut))
        expr = F.when(cond, F.lit(g)) if expr is None else expr.when(cond, F.lit(g))
    return expr.otherwise(F.lit(len(cuts) + 1)).cast("long")


def allocate_by_groups(
    df: DataFrame, groups: Sequence[str], rest: Sequence[str], bucket_col: str, cuts: Sequence[int] = GYM_SHARE_CUTS, max_groups: int = 10_000
) -> DataFrame:
    """``allocate_by_share`` of distinct rows in the order of ``groups`` and ``rest``, without numbering them.

    ``groups`` are the leading order columns; they take few values (more than ``max_groups``
    is an error).  Their counts give the positions at which each group starts and ends.  A
    group inside one bucket goes there whole; rows are ranked only in groups that a cut
    crosses, of which there are no more than cuts.
    """
    sizes = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("_size")).limit(max_groups + 1)
    if sizes.count() > max_groups:
        raise ValueError(f"more than {max_groups} groups of {list(groups)}")
    before = Window.orderBy(*groups).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(*groups).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    index = sizes.withColumns({"_before": F.coalesce(F.sum("_size").over(before), F.lit(0)), "_total": F.sum("_size").over(everything)})
    index = index.withColumns({"_first": F.col("_before") + 1, "_last": F.col("_before") + F.col("_size")})
    index = index.withColumn("_whole", F.when(allocate_by_share("_first", "_total", cuts) == allocate_by_share("_last", "_total", cuts), allocate_by_share("_first", "_total", cuts)))
    at = df.join(F.broadcast(index.select(*(F.col(g).alias(f"_{g}") for g in groups), "_before", "_total", "_whole")), [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups])
    rank = F.col("_before") + F.row_number().over(Window.partitionBy(*groups).orderBy(*rest))
    crossed = at.where("_whole is null").withColumn("_rank", rank).withColumn(bucket_col, allocate_by_share("_rank", "_total", cuts))
    return at.withColumn(bucket_col, F.col("_whole")).where("_whole is not null").select(*df.columns, bucket_col).unionByName(crossed.select(*df.columns, bucket_col))
