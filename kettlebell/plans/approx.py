"""Cheap approximate reports: HyperLogLog++ distinct counts, sketch quantiles and heavy
profiles.  Session counts stay exact; only the expensive statistic is approximated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kettlebell.operators.joins import bounded_broadcast
from kettlebell.plans.kpis import member_rollup, offered_pairs, with_type
from kettlebell.schema import PROFILE, Warehouse

# Relative standard deviation of the distinct-count sketches (HyperLogLog++).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_members_by_month(wh: Warehouse) -> DataFrame:
    cal = bounded_broadcast(wh.dim_calendar.select("date", "year", "month"))
    f = wh.fact_session.select("date", "member_id").join(cal, "date")
    return f.groupBy("year", "month").agg(
        F.count(F.lit(1)).cast("long").alias("sessions"),
        F.approx_count_distinct("member_id", DISTINCT_RSD).cast("long").alias("approx_members"),
    )


def approx_calorie_quantiles_by_type(wh: Warehouse, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    f = with_type(wh.fact_session.select("workout_type_id", "calories"), wh)
    agg = f.groupBy("workout_type").agg(
        F.count(F.lit(1)).cast("long").alias("sessions"),
        F.percentile_approx("calories", list(quantiles), QUANTILE_ACCURACY).alias("_q"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select("workout_type", "sessions", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_gym_type_members(wh: Warehouse) -> DataFrame:
    """Per offered pair: exact sessions, approximate distinct members (0 when none)."""
    per_member = member_rollup(wh, ["workout_type_id"])
    per_pair = per_member.groupBy("gym_id", "workout_type_id").agg(
        F.sum("_n").alias("_n"), F.approx_count_distinct("member_id", DISTINCT_RSD).alias("_m")
    )
    pairs = offered_pairs(wh).select("gym_id", "workout_type_id", "workout_type")
    j = pairs.join(per_pair, ["gym_id", "workout_type_id"], "left")
    return j.select(
        "gym_id",
        "workout_type",
        F.coalesce("_n", F.lit(0)).cast("long").alias("sessions"),
        F.coalesce("_m", F.lit(0)).cast("long").alias("approx_members"),
    )


def approx_median_duration_by_gym(wh: Warehouse) -> DataFrame:
    """Per gym with sessions: a median duration that occurs in its sessions.

    Durations are rolled up per (member, duration) before the member join, then per
    (gym, duration); the lower median is read off a running count over that small table
    (at most one row per distinct duration and gym), so the answer is in fact exact.
    """
    per_member = member_rollup(wh, ["duration_hours"])
    per_value = per_member.groupBy("gym_id", "duration_hours").agg(F.sum("_n").alias("_c"))
    w = Window.partitionBy("gym_id").orderBy("duration_hours")
    cum = per_value.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_total", F.sum("_c").over(Window.partitionBy("gym_id"))
    )
    median = cum.where(F.col("_cum") * F.lit(2) >= F.col("_total")).groupBy("gym_id").agg(
        F.first("_total").cast("long").alias("sessions"), F.min("duration_hours").alias("median_hours")
    )
    return median


def frequent_profiles(clean: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Profiles carrying at least ``min_share`` of all rows, with their row counts.

    Counting per profile is a partial aggregation, so the hot profile is collapsed on the
    map side; the threshold sits between the one percent that must be reported and the
    half percent that must not.
    """
    counts = clean.groupBy(*PROFILE).agg(F.count(F.lit(1)).alias("approx_sessions"))
    total = clean.count()
    return counts.where(F.col("approx_sessions") >= F.lit(total * min_share)).select(
        *PROFILE, F.col("approx_sessions").cast("long")
    )
