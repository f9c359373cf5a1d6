"""How many sessions run in a gym at the same time, to plan staff and equipment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kettlebell.operators.joins import bounded_broadcast
from kettlebell.operators.numbering import running_sums

SECOND = 1_000_000
DAY = 86_400 * SECOND


def gym_peak_occupancy(sessions: DataFrame, gym: DataFrame) -> DataFrame:
    """Per gym and UTC day, the most sessions running at once and the first moment of it.

    ``sessions`` has ``gym_id``, ``recorded_at`` and ``duration_hours``.  A session includes its
    start but not its end, and counts on each day on which it runs.  Sessions without a start,
    or shorter than half a second, never run.

    Starts and ends are summed per moment before any shuffle; the running count is taken in
    slices, so that a busy gym's day need not fit one task.
    """
    start = F.unix_micros("recorded_at")
    end = start + F.round(F.col("duration_hours") * F.lit(3600)).cast("long") * F.lit(SECOND)
    spans = sessions.select("gym_id", start.alias("_start"), end.alias("_end")).where("_start < _end")
    day_of = lambda t: F.floor(t / F.lit(DAY)).cast("int")
    days = spans.select("*", F.explode(F.sequence(day_of(F.col("_start")), day_of(F.col("_end") - 1))).alias("_day"))
    midnight = F.col("_day").cast("long") * F.lit(DAY)
    changes = F.array(
        F.struct(F.greatest("_start", midnight).alias("at"), F.lit(1).alias("change")), F.struct(F.col("_end").alias("at"), F.lit(-1).alias("change"))
    )
    moments = days.select("gym_id", "_day", F.explode(changes).alias("_c")).where(F.col("_c.at") < midnight + F.lit(DAY))
    moments = moments.groupBy("gym_id", "_day", F.col("_c.at").alias("_at")).agg(F.sum("_c.change").alias("_change"))
    running = running_sums(moments, ["gym_id", "_day"], ["_at"], {"_running": "_change"})
    peaks = running.groupBy("gym_id", "_day").agg(F.max(F.struct("_running", (-F.col("_at")).alias("_before"))).alias("_peak"))
    return peaks.join(bounded_broadcast(gym.select("gym_id", "gym_name")), "gym_id").select(
        "gym_id",
        "gym_name",
        F.date_from_unix_date("_day").alias("day"),
        F.col("_peak._running").cast("long").alias("peak_sessions"),
        F.timestamp_micros(-F.col("_peak._before")).alias("peak_from"),
    )
