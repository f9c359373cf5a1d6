"""Further reports over the warehouse: segments, rankings, distributions and audits.

Same plan rules as the KPI views: small dimensions are broadcast after a size check, and
anything keyed by member is first rolled up per member on the map side so a member owning
a large share of sessions never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kettlebell.functions.rounding import DEC0, ratio_round, units
from kettlebell.operators.joins import bounded_broadcast
from kettlebell.operators.numbering import global_row_number, ntile_of
from kettlebell.plans.kpis import SCALES, mean_of, member_rollup, offered_pairs, resum, sums, total_of, with_type
from kettlebell.schema import Warehouse


def experience_kpis(wh: Warehouse) -> DataFrame:
    """Sessions, members, calories, duration and training frequency per experience level."""
    per_member = wh.fact_session.groupBy("experience_id", "member_id").agg(
        *sums("calories", "duration_hours", "days_per_week")
    )
    agg = per_member.groupBy("experience_id").agg(
        *resum("calories", "duration_hours", "days_per_week"), F.count(F.lit(1)).alias("_members")
    )
    exp = bounded_broadcast(wh.dim_experience)
    return agg.join(exp, "experience_id").select(
        F.col("label").alias("experience"),
        F.col("_n").cast("long").alias("sessions"),
        F.col("_members").cast("long").alias("members"),
        mean_of("calories", 2).alias("avg_calories"),
        mean_of("duration_hours", 2).alias("avg_duration_hours"),
        mean_of("days_per_week", 2).alias("avg_days_per_week"),
    )


def weekday_type_kpis(wh: Warehouse) -> DataFrame:
    """Sessions and calories per (calendar weekday, Sunday = 0, type)."""
    rolled = wh.fact_session.groupBy("date", "workout_type_id").agg(*sums("calories"))
    cal = bounded_broadcast(wh.dim_calendar.select("date", "weekday"))
    joined = with_type(rolled.join(cal, "date"), wh)
    agg = joined.groupBy("weekday", "workout_type").agg(*resum("calories"))
    return agg.select(
        "weekday",
        "workout_type",
        F.col("_n").cast("long").alias("sessions"),
        total_of("calories", 2).alias("total_calories"),
        mean_of("calories", 2).alias("avg_calories"),
    )


def gym_monthly_kpis(wh: Warehouse) -> DataFrame:
    """Sessions, active members and calories per (gym, year, month) with sessions."""
    cal = bounded_broadcast(wh.dim_calendar.select("date", "year", "month"))
    fact = wh.fact_session.join(cal, "date")
    per_member = member_rollup(wh, ["year", "month"], "calories", "duration_hours", fact=fact)
    agg = per_member.groupBy("gym_id", "year", "month").agg(
        *resum("calories", "duration_hours"), F.count(F.lit(1)).alias("_members")
    )
    gyms = bounded_broadcast(wh.dim_gym.select("gym_id", "gym_name"))
    return agg.join(gyms, "gym_id").select(
        "gym_id",
        "gym_name",
        "year",
        "month",
        F.col("_n").cast("long").alias("sessions"),
        F.col("_members").cast("long").alias("active_members"),
        total_of("calories", 2).alias("total_calories"),
        mean_of("duration_hours", 2).alias("avg_duration_hours"),
    )


def member_retention_by_month(sessions: DataFrame, gym: DataFrame) -> DataFrame:
    """Per gym and month, how many active members are active again in the next month.

    ``sessions`` has ``gym_id``, ``member_id`` and ``date``, all in the year of the calendar.
    What follows December is not known, so its retention is NULL.
    """
    # At most twelve months a member, gathered before the shuffle, however many sessions.
    months = sessions.groupBy("gym_id", "member_id").agg(F.collect_set(F.struct(F.year("date").alias("year"), F.month("date").alias("month"))).alias("active"))
    each = months.select("gym_id", F.explode("active").alias("m"), "active")
    again = F.exists("active", lambda a: (a.year == F.col("m.year")) & (a.month == F.col("m.month") + 1))
    counts = each.groupBy("gym_id", "m").agg(F.count(F.lit(1)).alias("active_members"), F.count_if(again).alias("_again"))
    known = F.when(F.col("m.month") < 12, F.col("_again"))
    return counts.join(bounded_broadcast(gym.select("gym_id", "gym_name")), "gym_id").select(
        "gym_id",
        "gym_name",
        F.col("m.year").cast("long").alias("year"),
        F.col("m.month").cast("long").alias("month"),
        "active_members",
        known.alias("retained_members"),
        ratio_round(known * F.lit(100), F.col("active_members"), 2).alias("retention_pct"),
    )


def gender_age_kpis(wh: Warehouse, band_years: int = 10) -> DataFrame:
    """Members, sessions, calories and session-weighted BMI per (gender, age band)."""
    per_member = member_rollup(wh, [], "calories")
    banded = per_member.withColumn("age_band", (F.floor(F.col("age") / F.lit(band_years)) * F.lit(band_years)).cast("long"))
    bmi_weighted = units("bmi", SCALES["bmi"]) * F.col("_n").cast(DEC0)
    agg = banded.groupBy("gender", "age_band").agg(
        *resum("calories"), F.count(F.lit(1)).alias("_members"), F.sum(bmi_weighted).alias("_s_bmi")
    )
    return agg.select(
        "gender",
        "age_band",
        F.col("_members").cast("long").alias("members"),
        F.col("_n").cast("long").alias("sessions"),
        mean_of("calories", 2).alias("avg_calories"),
        mean_of("bmi", 2).alias("avg_bmi"),
    )


def top_members_by_calories(wh: Warehouse, k: int = 20) -> DataFrame:
    """The k members with the largest total calories (ties by member id), with their gym."""
    per_member = wh.fact_session.groupBy("member_id").agg(
        F.sum("calories").alias("total_calories"), F.count(F.lit(1)).cast("long").alias("sessions")
    )
    top = per_member.orderBy(F.desc("total_calories"), "member_id").limit(k)
    gyms = bounded_broadcast(wh.dim_gym.select("gym_id", "gym_name"))
    ranked = top.join(wh.dim_member.select("member_id", "gym_id"), "member_id").join(gyms, "gym_id")
    w = Window.orderBy(F.desc("total_calories"), "member_id")
    return ranked.select(
        F.row_number().over(w).cast("long").alias("rank_position"),
        "member_id",
        "gym_id",
        "gym_name",
        "sessions",
        "total_calories",
    )


def heart_rate_anomalies(wh: Warehouse) -> DataFrame:
    """Sessions whose mean heart rate exceeds their recorded peak."""
    f = wh.fact_session
    return f.where(F.col("avg_bpm") > F.col("max_bpm")).select(
        "session_id", "member_id", "avg_bpm", "max_bpm", (F.col("avg_bpm") - F.col("max_bpm")).alias("excess")
    )


def calories_per_hour_by_type(wh: Warehouse) -> DataFrame:
    """Total calories over total hours per (type, BMI category), exact."""
    rolled = wh.fact_session.groupBy("workout_type_id", "bmi_category_id").agg(*sums("calories", "duration_hours"))
    bands = bounded_broadcast(wh.dim_bmi_category.select("bmi_category_id", "bmi_category"))
    joined = with_type(rolled.join(bands, "bmi_category_id"), wh)
    agg = joined.groupBy("workout_type", "bmi_category").agg(*resum("calories", "duration_hours"))
    rate = ratio_round(
        F.col("_s_calories") * F.lit(10 ** SCALES["duration_hours"]).cast(DEC0), F.col("_s_duration_hours"), 2
    )
    return agg.select(
        "workout_type",
        "bmi_category",
        F.col("_n").cast("long").alias("sessions"),
        total_of("duration_hours", 2).alias("total_hours"),
        rate.alias("calories_per_hour"),
    )


def type_share_per_gym(wh: Warehouse) -> DataFrame:
    """Share of each gym's sessions on each offered type (NULL when the gym has none)."""
    per_member = member_rollup(wh, ["workout_type_id"])
    per_pair = per_member.groupBy("gym_id", "workout_type_id").agg(F.sum("_n").alias("_n"))
    pairs = offered_pairs(wh).select("gym_id", "workout_type_id", "workout_type")
    joined = pairs.join(per_pair, ["gym_id", "workout_type_id"], "left").withColumn(
        "sessions", F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    )
    per_gym = per_member.groupBy("gym_id").agg(F.sum("_n").alias("_gym_n"))
    joined = joined.join(per_gym, "gym_id", "left")
    share = ratio_round(F.col("sessions") * F.lit(100), F.col("_gym_n"), 2)
    return joined.select("gym_id", "workout_type", "sessions", F.when(F.col("_gym_n") > 0, share).alias("share_pct"))


def member_activity_span(wh: Warehouse) -> DataFrame:
    """First and last session date, active days, span and sessions per member."""
    per_day = wh.fact_session.groupBy("member_id", "date").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_day.groupBy("member_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("long").alias("active_days"),
        F.sum("_n").cast("long").alias("sessions"),
    )
    return agg.select(
        "member_id",
        "first_date",
        "last_date",
        "active_days",
        F.datediff("last_date", "first_date").cast("long").alias("span_days"),
        "sessions",
    )


def running_monthly_calories(wh: Warehouse) -> DataFrame:
    """Year-to-date calories and sessions per type by month (from the monthly roll-up)."""
    cal = bounded_broadcast(wh.dim_calendar.select("date", "year", "month"))
    rolled = wh.fact_session.groupBy("date", "workout_type_id").agg(*sums("calories"))
    joined = with_type(rolled.join(cal, "date"), wh)
    monthly = joined.groupBy("year", "month", "workout_type").agg(*resum("calories"))
    ytd = Window.partitionBy("year", "workout_type").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    month_cal = F.col("_s_calories").cast("double")
    return monthly.select(
        "year",
        "month",
        "workout_type",
        month_cal.alias("month_calories"),
        F.sum(F.col("_s_calories")).over(ytd).cast("double").alias("ytd_calories"),
        F.sum("_n").over(ytd).cast("long").alias("ytd_sessions"),
    )


def member_calorie_deciles(wh: Warehouse, buckets: int = 10) -> DataFrame:
    """Decile of each member with sessions by total calories (1 = largest).

    Positions come from a distributed global row number (range partitioning plus
    per-partition offsets), so no single task sorts all members.
    """
    per_member = wh.fact_session.groupBy("member_id").agg(F.sum("calories").alias("total_calories"))
    numbered = global_row_number(per_member, [F.desc("total_calories"), F.asc("member_id")], "_p", total_col="_count")
    return numbered.select("member_id", "total_calories", ntile_of("_p", "_count", buckets).alias("decile"))


def sessions_per_member_histogram(wh: Warehouse) -> DataFrame:
    """Members per number of sessions (members whose sessions were all dropped count as 0)."""
    per_member = wh.fact_session.groupBy("member_id").agg(F.count(F.lit(1)).alias("_n"))
    every = wh.dim_member.select("member_id").join(per_member, "member_id", "left")
    counts = every.select(F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("sessions"))
    return counts.groupBy("sessions").agg(F.count(F.lit(1)).cast("long").alias("members"))


def remap_audit(remapped: DataFrame, training_type: DataFrame) -> DataFrame:
    """Sessions per (gym, raw type, final type), with type names; unchanged pairs included."""
    names = bounded_broadcast(training_type.select("training_type_id", "training_type"))
    rolled = remapped.groupBy("gym_id", "raw_type_id", "final_type_id").agg(F.count(F.lit(1)).alias("sessions"))
    raw = names.select(F.col("training_type_id").alias("raw_type_id"), F.col("training_type").alias("raw_type"))
    fin = names.select(F.col("training_type_id").alias("final_type_id"), F.col("training_type").alias("final_type"))
    return rolled.join(raw, "raw_type_id").join(fin, "final_type_id").select(
        "gym_id", "raw_type", "final_type", F.col("sessions").cast("long")
    )


def bmi_consistency(clean: DataFrame, tolerance_hundredths: int = 1) -> DataFrame:
    """Cleaned records whose BMI differs from weight / height^2 (rounded to 2) by > 0.01.

    Weight has one decimal and height two, so ``weight / height^2 = 1000 * W / H^2`` for
    the integers W = 10 * weight and H = 100 * height: the rounding is exact.
    """
    w, h = units("weight_kg", 1), units("height_m", 2)
    computed = ratio_round(w * F.lit(1000).cast(DEC0), h * h, 2)
    diff = F.abs(units("bmi", 2) - units(computed, 2))
    return clean.select(
        "row_id", "bmi", computed.alias("computed_bmi"), "weight_kg", "height_m", diff.alias("_diff")
    ).where(F.col("_diff") > F.lit(tolerance_hundredths)).drop("_diff")


def sigma_clip_calories(wh: Warehouse, k: int = 3) -> DataFrame:
    """Per type: drop sessions beyond k population standard deviations of the mean calories,
    round after round, until a round drops nothing; report the stable statistics."""
    from kettlebell.operators.clipping import sigma_clip

    clipped = sigma_clip(wh.fact_session, "workout_type_id", "calories", scale=0, k=k)
    n = F.col("kept").cast(DEC0)
    mean = ratio_round(F.col("_s"), n, 2)
    var = (n * F.col("_q") - F.col("_s") * F.col("_s")).cast("double") / (F.col("kept").cast("double") ** 2)
    return with_type(clipped, wh).select(
        "workout_type",
        "sessions",
        "kept",
        "rounds",
        mean.alias("mean_calories"),
        F.round(F.sqrt(var), 2).alias("std_calories"),
    )
