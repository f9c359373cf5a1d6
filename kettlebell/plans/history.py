"""Every delivered version of each session record, with its period of validity.

The stored history holds delivered rows and only ever grows: a further delivery is appended,
nothing stored is written again.  Periods are derived when it is read, so deliveries may come
in any order, and one that comes twice changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kettlebell.schema import EXPORT, EXPORT_COLUMNS


def extend_history(delivery: DataFrame, path: str) -> None:
    """Append a delivery's distinct rows to the history stored under ``path``."""
    delivery.select(*EXPORT_COLUMNS).distinct().write.mode("append").parquet(path)


def version_history(spark: SparkSession, path: str) -> DataFrame:
    """One row per distinct delivered row, valid from its arrival to the next version's.

    Rows of a ``row_id`` that differ but arrived together share version and period.
    """
    # Dealt out by record and time once, for both the removal of copies and the join.
    delivered = spark.read.schema(EXPORT).parquet(path)
    rows = delivered.repartition("row_id", "ingested_at").distinct()
    # Only keys and times are sorted per record; the wide rows follow by a join.
    arrivals = delivered.select("row_id", "ingested_at").repartition("row_id").distinct()
    in_order = Window.partitionBy("row_id").orderBy("ingested_at")
    periods = arrivals.select(
        "row_id",
        "ingested_at",
        F.row_number().over(in_order).cast("long").alias("version"),
        F.lead("ingested_at").over(in_order).alias("valid_to"),
    )
    return rows.join(periods, ["row_id", "ingested_at"]).select(
        "row_id",
        "version",
        F.col("ingested_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *[c for c in EXPORT_COLUMNS if c not in ("row_id", "ingested_at")],
    )


def as_of(history: DataFrame, time: dt.datetime) -> DataFrame:
    """The records that were current at ``time``."""
    return history.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))
