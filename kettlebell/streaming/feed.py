"""Streaming ingest, validation and live reports over the session export.

The export is read as a file stream; a micro-batch takes all that has arrived since the last
one.  Merging rewrites every part of the stored state that a batch touches, so that a batch
for each file would rewrite all of it as often as there are files.  Restarts resume from the checkpoint; micro-batches that were
running when a query stopped are replayed, so every sink is idempotent:

* stateful results (current records, clean table, quarantine, live totals) are kept in a
  stored state that is **merged**, never appended to -- merging the same batch again
  changes nothing (see ``plans.incremental``);
* per-batch partial results are written under their batch id, so a replay overwrites
  rather than duplicates;
* the alert stream is stateless and uses the file sink, whose commit log is exactly-once.

Corrections arrive as later versions of a row_id, so live totals must retract the old
version; that is why totals are worked out from the merged state, for the buckets that a
batch touches, instead of a streaming aggregation, which can only add.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kettlebell.functions.dates import utc_date, utc_hour
from kettlebell.functions.rounding import ratio_round, units
from kettlebell.operators.numbering import allocate_by_groups
from kettlebell.plans import incremental
from kettlebell.plans.kpis import mean_of, resum, sums
from kettlebell.schema import EXPORT, PROFILE
from kettlebell.sources.buckets import read_buckets
from kettlebell.sources.current import current_version

KNOWN_TYPES = ("Cardio", "HIIT", "Strength", "Yoga")
HOUR_MICROS = 3_600_000_000


def export_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The export at ``path`` as a stream of typed rows, oldest file first.

    ``path`` is a Parquet file or a folder of them.  A batch takes all new files, or at most
    ``files_per_batch``.
    """
    reader = spark.readStream.schema(EXPORT).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # As a pattern that matches only itself, since a stream takes a plain path for a folder.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def run_batches(stream: DataFrame, checkpoint: str, handler, name: str | None = None) -> None:
    """Drive ``stream`` through ``handler(batch_df, batch_id)`` until the input is drained."""
    writer = stream.writeStream if name is None else stream.writeStream.queryName(name)
    q = (
        writer.option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


# ---- stateful: merged state ---------------------------------------------------------


def ingest(spark: SparkSession, stream: DataFrame, root: str) -> None:
    """Merge each micro-batch into the ledger of distinct rows under ``root/ledger``."""
    ledger = os.path.join(root, "ledger")

    def handle(batch: DataFrame, batch_id: int) -> None:
        incremental.merge_ledger(spark, ledger, batch)

    run_batches(stream, os.path.join(root, "_checkpoint_ingest"), handle)


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """Current-state session table: latest version per row_id plus ``versions``."""
    return incremental.current_state(incremental.read_ledger(spark, os.path.join(root, "ledger")))


def validate(spark: SparkSession, stream: DataFrame, root: str, feed: str = "export") -> None:
    """Keep the clean table, quarantine and live totals under ``root`` current.

    Each batch is merged into the stored sessions; what it replaces leaves the clean table or
    quarantine, and totals are worked out anew for the touched buckets only.  Several feeds
    can be merged into one state, in any order; each resumes where it stopped.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        incremental.merge_frontier(spark, os.path.join(root, "frontier"), batch, {"daily": _daily_parts, "profiles": _profile_parts})

    run_batches(stream, os.path.join(root, f"_checkpoint_{feed}"), handle)


def clean_table(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of each record whose latest version satisfies every rule."""
    return incremental.clean_rows(incremental.read_frontier(spark, os.path.join(root, "frontier")))


def quarantine_table(spark: SparkSession, root: str) -> DataFrame:
    """Current records that break a rule, with the first one; ties for the latest version too."""
    state = incremental.read_frontier(spark, os.path.join(root, "frontier"))
    return state.where(F.col("rule").isNotNull()).select("row_id", "ingested_at", "source_file", "rule")


def _known() -> Column:
    return F.col("workout_type").isin(*KNOWN_TYPES)


def _daily_parts(rows: DataFrame) -> DataFrame:
    """Totals per day and known type, in each bucket on its own."""
    clean = rows.where(F.col("rule").isNull() & _known())
    return clean.groupBy("bucket", utc_date("recorded_at").alias("day"), "workout_type").agg(*sums("calories", "duration_hours"))


def _profile_parts(rows: DataFrame) -> DataFrame:
    """Totals per profile in each bucket; profiles without a session of a known type count too."""
    known = rows.where(F.col("rule").isNull()).withColumn("_known", _known())
    return known.groupBy("bucket", *PROFILE).agg(
        F.count_if("_known").alias("sessions"),
        F.sum(F.when(F.col("_known"), units("calories", 0))).alias("_s_calories"),
        F.max(F.when(F.col("_known"), F.col("recorded_at"))).alias("last_recorded_at"),
    )


_SUM = T.DecimalType(38, 0)
_DAILY = T.StructType().add("day", T.DateType()).add("workout_type", T.StringType()).add("_n", T.LongType()).add("_s_calories", _SUM).add("_s_duration_hours", _SUM)
_PROFILES = T.StructType([EXPORT[c] for c in PROFILE]).add("sessions", T.LongType()).add("_s_calories", _SUM).add("last_recorded_at", T.TimestampType())


def _live(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    return read_buckets(spark, current_version(spark, os.path.join(root, "frontier")), table, schema)


def _as_buckets(clean: DataFrame) -> DataFrame:
    return clean.withColumns({"bucket": F.lit(0), "rule": F.lit(None).cast("string")})


def _daily_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("day", "workout_type").agg(*resum("calories", "duration_hours")).select(
        "day",
        "workout_type",
        F.col("_n").cast("long").alias("sessions"),
        F.col("_s_calories").cast("double").alias("total_calories"),
        mean_of("duration_hours", 2).alias("avg_duration_hours"),
    )


def _profile_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*PROFILE).agg(
        F.sum("sessions").alias("sessions"), F.sum("_s_calories").cast("double").alias("total_calories"), F.max("last_recorded_at").alias("last_recorded_at")
    )


def daily_type_activity(clean: DataFrame) -> DataFrame:
    """Sessions, calories and mean duration per (UTC day of recorded_at, known type)."""
    return _daily_totals(_daily_parts(_as_buckets(clean)))


def profile_totals(clean: DataFrame) -> DataFrame:
    """Sessions, calories and last session time per member profile (known types)."""
    return _profile_totals(_profile_parts(_as_buckets(clean))).where("sessions > 0")


def live_daily_type_activity(spark: SparkSession, root: str) -> DataFrame:
    """``daily_type_activity`` of the clean table under ``root``, from its stored totals."""
    return _daily_totals(_live(spark, root, "daily", _DAILY))


def live_profile_totals(spark: SparkSession, root: str) -> DataFrame:
    """``profile_totals`` of the clean table under ``root``, from its stored totals."""
    return _profile_totals(_live(spark, root, "profiles", _PROFILES)).where("sessions > 0")


def live_gym_kpis(spark: SparkSession, root: str, gyms: DataFrame) -> DataFrame:
    """Sessions of known types and their calories per gym, from the stored totals.

    A new profile can move others to another gym.  Members aren't numbered anew for that:
    counts per gender and age show which gym such a group belongs to, and only in the few
    groups that a boundary between gyms crosses are profiles ranked.
    """
    profiles = _profile_totals(_live(spark, root, "profiles", _PROFILES))
    placed = allocate_by_groups(profiles, PROFILE[:2], PROFILE[2:], "gym_id")
    totals = placed.groupBy("gym_id").agg(F.sum("sessions").alias("sessions"), F.sum("total_calories").alias("total_calories"))
    return gyms.join(totals, "gym_id", "left").select("gym_id", "gym_name", F.coalesce("sessions", F.lit(0)).alias("sessions"), F.coalesce("total_calories", F.lit(0.0)).alias("total_calories"))


# ---- per-batch partials --------------------------------------------------------------


def hourly_ingest_volume(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Rows, distinct files and distinct row ids per hour of ingest time.

    Each batch stores its (hour, file, row_id, rows) partial under its batch id; the final
    table reduces the partials, so distinct counts stay exact across batches.
    """
    partials = os.path.join(root, "hourly_partials")

    def handle(batch: DataFrame, batch_id: int) -> None:
        hour = utc_hour("ingested_at").alias("window_start")
        part = batch.groupBy(hour, "source_file", "row_id").agg(F.count(F.lit(1)).alias("rows"))
        part.write.mode("overwrite").parquet(os.path.join(partials, f"batch_id={batch_id}"))

    run_batches(stream, os.path.join(root, "_checkpoint_hourly"), handle)
    p = spark.read.parquet(partials)
    per_file = p.groupBy("window_start", "source_file").agg(F.sum("rows").alias("rows"))
    per_row = p.groupBy("window_start", "row_id").agg(F.lit(1).alias("_one"))
    files = per_file.groupBy("window_start").agg(
        F.sum("rows").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("files")
    )
    ids = per_row.groupBy("window_start").agg(F.count(F.lit(1)).cast("long").alias("distinct_row_ids"))
    return files.join(ids, "window_start").select("window_start", "rows", "files", "distinct_row_ids")


# ---- stateless -------------------------------------------------------------------------


def late_record_alerts(stream: DataFrame) -> DataFrame:
    """Records arriving more than a day after their session, with the lag in hours."""
    lag = F.unix_micros("ingested_at") - F.unix_micros("recorded_at")
    return stream.where(F.col("recorded_at").isNotNull() & (lag > F.lit(24 * HOUR_MICROS))).select(
        "row_id",
        "recorded_at",
        "ingested_at",
        "source_file",
        ratio_round(lag, F.lit(HOUR_MICROS), 2).alias("lag_hours"),
    )


def write_alerts(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    out = os.path.join(root, "late_alerts")
    q = (
        late_record_alerts(stream)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", os.path.join(root, "_checkpoint_alerts"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(out)
