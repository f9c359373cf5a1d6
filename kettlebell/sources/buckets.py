"""Stored state that a small batch changes at small cost.

Rows lie in buckets by a hash of their key.  A merge rewrites the buckets that the batch
touches into a new folder and lists for every bucket the folder that now holds it; files of
the other buckets stay as they are.  Tables derived from the rows are kept by bucket too, so
that totals need no second look at untouched rows.  Earlier versions stay readable.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PLACES = "bucket int, folder string"


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _places(spark: SparkSession, version: str | None) -> dict[int, str]:
    """The folder of each bucket, empty ones included."""
    if version is None:
        return {}
    return dict(spark.read.schema(_PLACES).json(os.path.join(version, "_buckets")).collect())


def read_buckets(spark: SparkSession, version: str | None, table: str, schema: T.StructType, only: set[int] | None = None) -> DataFrame:
    """Rows of ``table`` in a stored version, of all buckets or of some."""
    folders: dict[str, list[int]] = {}
    for bucket, folder in _places(spark, version).items():
        if only is None or bucket in only:
            folders.setdefault(folder, []).append(bucket)
    stored = T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])
    parts = [
        spark.read.schema(stored).parquet(os.path.join(folder, table)).where(F.col("bucket").isin(buckets)).select(*schema.fieldNames())
        for folder, buckets in folders.items()
    ]
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], schema)


def merge_buckets(
    spark: SparkSession,
    root: str,
    before: str | None,
    batch: DataFrame,
    key: str,
    schema: T.StructType,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
    buckets: int | None = None,
    settle: Callable[[DataFrame], DataFrame] | None = None,
) -> str:
    """Write the version that follows ``before`` and return its folder.

    ``combine(old, batch)`` gives the new rows of the touched buckets, in ``schema``; both
    inputs hold every row of a key or none.  What compares rows of a key is better left to
    ``settle``: it gets the combined rows with their ``bucket``, by which they have been dealt
    out, so that grouping them by bucket and key needs no other shuffle.  ``derived`` names
    tables worked out from the new rows bucket by bucket.  The caller decides when the new
    version becomes the current one.  The first version fixes the number of
    ``buckets``, by default that of shuffle partitions.
    """
    places = _places(spark, before)
    if places:
        of = bucket_of(key, len(places))
        touched = {r.bucket for r in batch.select(of.alias("bucket")).distinct().collect()}
        if not touched:
            return before
    else:
        touched = set(range(buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))))
        of = bucket_of(key, len(touched))
    version = os.path.join(root, f"v-{uuid.uuid4().hex}")
    rows = combine(read_buckets(spark, before, "rows", schema, touched), batch).withColumn("bucket", of)
    placed = rows.repartitionById(len(places or touched), F.col("bucket"))
    placed = (settle(placed) if settle else placed).select(*schema.fieldNames(), "bucket")
    placed.write.partitionBy("bucket").parquet(os.path.join(version, "rows"))
    written = spark.read.schema(T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])).parquet(os.path.join(version, "rows"))
    for table, derive in (derived or {}).items():
        # Far smaller than the rows, so that a few files with ``bucket`` as a column do.
        derive(written).write.parquet(os.path.join(version, table))
    places |= dict.fromkeys(touched, version)
    spark.createDataFrame(sorted(places.items()), _PLACES).coalesce(1).write.json(os.path.join(version, "_buckets"))
    return version
