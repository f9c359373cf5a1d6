"""Reports on the raw export as delivered: column profiles, repeats, lateness, files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kettlebell.functions.dates import utc_date, utc_text
from kettlebell.functions.rounding import DEC0, ratio_round
from kettlebell.operators.joins import bounded_broadcast
from kettlebell.operators.quality import count_if
from kettlebell.plans.cleaning import quarantined_sessions
from kettlebell.schema import EXPORT_COLUMNS, MEASURED_COLUMNS

HOUR_MICROS = 3_600_000_000

# Columns in which nearly every row has a value of its own.
OWN_VALUES = ("row_id", "recorded_at", "ingested_at")
VALUES_PER_TASK = 1_000_000


def _as_text(c: Column, dtype: T.DataType) -> Column:
    """Display text of a value: ISO-8601 UTC for timestamps, plain decimals for numbers."""
    if isinstance(dtype, T.TimestampType):
        return utc_text(c)
    if isinstance(dtype, T.DoubleType):
        whole = (c == F.floor(c)) & (F.abs(c) < F.lit(1e15))
        return F.when(F.isnan(c), F.lit("NaN")).when(whole, F.format_string("%.1f", c)).otherwise(c.cast("string"))
    return c.cast("string")


def column_profile(export: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, exact distinct values (NaN once), minimum and maximum as text.

    NULL counts and extremes come from one aggregation (Spark orders NaN above all numbers
    and compares text by code point).  Distinct counts come from one unpivot of
    (column, value-as-text) pairs -- the text form is one-to-one for each column's type --
    that is de-duplicated with a partial aggregation before the shuffle and counted per
    column, instead of one distinct aggregate per column.  Columns in which nearly every row has
    a value of its own gain nothing from that; their values are dealt out first, so that no task
    has to remember more than about a million.
    """
    fields = export.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in fields:
        c = F.col(f.name)
        aggs += [
            count_if(c.isNull()).alias(f"{f.name}__nulls"),
            F.min(c).alias(f"{f.name}__min"),
            F.max(c).alias(f"{f.name}__max"),
        ]
    row = export.agg(*aggs)
    items = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"{f.name}__nulls").alias("nulls"),
                _as_text(F.col(f"{f.name}__min"), f.dataType).alias("min_value"),
                _as_text(F.col(f"{f.name}__max"), f.dataType).alias("max_value"),
            )
            for f in fields
        ]
    )
    stats = row.select(F.col("_rows").alias("rows"), F.explode(items).alias("_c")).select(
        "_c.column_name", "rows", "_c.nulls", "_c.min_value", "_c.max_value"
    )
    pairs = F.array(*[F.struct(F.lit(f.name).alias("k"), F.col(f.name).cast("string").alias("v")) for f in fields if f.name not in OWN_VALUES])
    shared = export.select(F.explode(pairs).alias("_p")).select("_p.k", "_p.v").where(F.col("v").isNotNull()).distinct()
    # Microseconds tell timestamps apart where local time repeats an hour.
    own = {f.name: F.unix_micros(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name) for f in fields if f.name in OWN_VALUES}
    values = export.select(F.explode(F.array(*[F.struct(F.lit(n).alias("k"), c.alias("v")) for n, c in own.items()])).alias("_p")).select("_p.k", "_p.v")
    tasks = len(own) * export.count() // VALUES_PER_TASK + 1
    single = values.where(F.col("v").isNotNull()).repartition(tasks, "k", "v").distinct()
    counted = [df.groupBy("k").agg(F.count(F.lit(1)).cast("long").alias("distinct_values")) for df in (shared, single)]
    distinct = counted[0].unionByName(counted[1])
    joined = stats.join(F.broadcast(distinct.withColumnRenamed("k", "column_name")), "column_name", "left")
    return joined.select(
        "column_name",
        "rows",
        "nulls",
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        "min_value",
        "max_value",
    )


# Columns whose changes a correction can carry, reported by name.
COMPARED_COLUMNS = sorted(MEASURED_COLUMNS[1:] + ["recorded_at"])


def repeated_records_report(export: DataFrame) -> DataFrame:
    """row_ids delivered more than once: deliveries, distinct versions, first and last
    arrival, and the measured columns whose values differ among the versions.

    Exact copies are collapsed first (partial aggregation on the map side); a column
    differs among versions exactly when its minimum and maximum (as structs, so NULL and
    NaN compare as values) differ.
    """
    versions = export.groupBy(*EXPORT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    aggs = [
        F.sum("_copies").cast("long").alias("deliveries"),
        F.count(F.lit(1)).cast("long").alias("versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    ]
    for c in COMPARED_COLUMNS:
        aggs.append((F.min(F.struct(F.col(c))) != F.max(F.struct(F.col(c)))).alias(f"_d_{c}"))
    per_id = versions.groupBy("row_id").agg(*aggs).where(F.col("deliveries") > 1)
    changed = F.filter(
        F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in COMPARED_COLUMNS]), lambda x: x.isNotNull()
    )
    return per_id.select(
        "row_id", "deliveries", "versions", "first_ingested_at", "last_ingested_at", changed.alias("changed_columns")
    )


def late_arrival_report(export: DataFrame) -> DataFrame:
    """Per month of the session (UTC): rows, rows over a day and over 30 days late, and the
    largest lag in hours (exact, from microseconds)."""
    lag = F.unix_micros("ingested_at") - F.unix_micros("recorded_at")
    rows = export.where(F.col("recorded_at").isNotNull()).select(
        F.trunc(utc_date("recorded_at"), "month").alias("month_start"), lag.alias("_lag")
    )
    agg = rows.groupBy("month_start").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        count_if(F.col("_lag") > F.lit(24 * HOUR_MICROS)).alias("late_1d"),
        count_if(F.col("_lag") > F.lit(30 * 24 * HOUR_MICROS)).alias("late_30d"),
        F.max("_lag").alias("_max"),
    )
    return agg.select(
        "month_start", "rows", "late_1d", "late_30d", ratio_round(F.col("_max"), F.lit(HOUR_MICROS), 2).alias("max_lag_hours")
    )


def source_file_quality(export: DataFrame, training_type: DataFrame) -> DataFrame:
    """Per export file: rows, rows rejected by the rules (not counting superseded versions),
    rows with a type that matches no name, and the rejected share in percent."""
    names = bounded_broadcast(training_type.select(F.col("training_type").alias("_name")).distinct())
    typed = export.join(names, export["workout_type"] == names["_name"], "left")
    per_file = typed.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        count_if(F.col("workout_type").isNotNull() & F.col("_name").isNull()).alias("unknown_type"),
    )
    rejected = (
        quarantined_sessions(export)
        .where(F.col("reason") != F.lit("superseded"))
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).cast("long").alias("rejected"))
    )
    joined = per_file.join(rejected, "source_file", "left").withColumn("rejected", F.coalesce("rejected", F.lit(0)).cast("long"))
    return joined.select(
        "source_file",
        "rows",
        "rejected",
        "unknown_type",
        ratio_round(F.col("rejected") * F.lit(100), F.col("rows").cast(DEC0), 2).alias("reject_pct"),
    )
