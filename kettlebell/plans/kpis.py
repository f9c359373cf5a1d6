"""KPI views and analyses over the star schema.

Dimensions with a fixed, checked size (types, calendar, BMI bands, gyms, offered pairs)
are broadcast.  The member dimension grows with the data, and one member may own a large
share of the sessions, so the fact is first rolled up to one row per member and key
(partial aggregation on the map side collapses a hot member), and only that roll-up is
joined to members.  Means and sums are rounded exactly, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kettlebell.functions.rounding import DEC0, ratio_round, units
from kettlebell.operators.joins import bounded_broadcast
from kettlebell.schema import Warehouse

# Decimal places of the stored measures: sums are exact in these units.
SCALES = {"calories": 0, "duration_hours": 2, "avg_bpm": 0, "max_bpm": 0, "days_per_week": 0, "bmi": 2}

# Heart-rate intensity cuts: below the first is Low, below the second Moderate, else High.
INTENSITY_CUTS = (120, 150)


# ---- exact sums carried through roll-ups -----------------------------------------------


def sums(*measures: str) -> list[Column]:
    """Aggregates ``_n`` (rows) and ``_s_<m>`` (exact sum in units) for each measure."""
    out = [F.count(F.lit(1)).alias("_n")]
    out += [F.sum(units(m, SCALES[m])).alias(f"_s_{m}") for m in measures]
    return out


def resum(*measures: str) -> list[Column]:
    """Combine roll-ups produced by ``sums``."""
    out = [F.sum("_n").alias("_n")]
    out += [F.sum(f"_s_{m}").alias(f"_s_{m}") for m in measures]
    return out


def mean_of(m: str, digits: int) -> Column:
    return ratio_round(F.col(f"_s_{m}"), F.col("_n").cast(DEC0) * F.lit(10 ** SCALES[m]).cast(DEC0), digits)


def total_of(m: str, digits: int) -> Column:
    return ratio_round(F.col(f"_s_{m}"), F.lit(10 ** SCALES[m]), digits)


def _types(wh: Warehouse) -> DataFrame:
    return bounded_broadcast(wh.dim_workout_type)


def with_type(fact: DataFrame, wh: Warehouse, how: str = "inner") -> DataFrame:
    return fact.join(_types(wh), "workout_type_id", how)


def member_rollup(wh: Warehouse, keys: list[str], *measures: str, fact: DataFrame | None = None) -> DataFrame:
    """Fact rolled up per (member_id, *keys) and joined to the member's gym and profile."""
    fact = wh.fact_session if fact is None else fact
    rolled = fact.groupBy("member_id", *keys).agg(*sums(*measures))
    return rolled.join(wh.dim_member, "member_id")


# ---- KPI views ------------------------------------------------------------------------


def monthly_type_kpis(wh: Warehouse) -> DataFrame:
    """Sessions, calories, duration and heart rate per (year, month, workout type)."""
    cal = bounded_broadcast(wh.dim_calendar.select("date", "year", "month"))
    rolled = wh.fact_session.groupBy("date", "workout_type_id").agg(*sums("calories", "duration_hours", "avg_bpm"))
    joined = with_type(rolled.join(cal, "date"), wh)
    agg = joined.groupBy("year", "month", "workout_type").agg(*resum("calories", "duration_hours", "avg_bpm"))
    return agg.select(
        "year",
        "month",
        "workout_type",
        F.col("_n").cast("long").alias("sessions"),
        total_of("calories", 2).alias("total_calories"),
        mean_of("calories", 2).alias("avg_calories_per_session"),
        mean_of("duration_hours", 2).alias("avg_duration_hours"),
        mean_of("avg_bpm", 1).alias("avg_bpm"),
    )


def offered_pairs(wh: Warehouse) -> DataFrame:
    """Every offered (gym, type) pair with gym and type names (bounded by the catalogues)."""
    return (
        wh.bridge_gym_type.join(wh.dim_gym, "gym_id")
        .join(wh.dim_workout_type, "workout_type_id")
        .select("gym_id", "gym_name", "offered_types", "workout_type_id", "workout_type")
    )


def gym_type_kpis(wh: Warehouse) -> DataFrame:
    """KPIs for every offered (gym, type) pair, zero-filled, ranked within each type."""
    per_member = member_rollup(wh, ["workout_type_id"], "calories", "duration_hours", "avg_bpm")
    per_pair = per_member.groupBy("gym_id", "workout_type_id").agg(
        *resum("calories", "duration_hours", "avg_bpm"),
        F.count(F.lit(1)).alias("_members"),
    )
    joined = offered_pairs(wh).join(per_pair, ["gym_id", "workout_type_id"], "left")
    kpis = joined.select(
        "gym_id",
        "gym_name",
        "offered_types",
        "workout_type",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("sessions"),
        F.coalesce(F.col("_members"), F.lit(0)).cast("long").alias("members"),
        F.coalesce(total_of("calories", 2), F.lit(0.0)).alias("total_calories"),
        mean_of("calories", 2).alias("avg_calories_per_session"),
        mean_of("duration_hours", 2).alias("avg_duration_hours"),
        mean_of("avg_bpm", 1).alias("avg_bpm"),
    )
    by_type = Window.partitionBy("workout_type")
    return kpis.withColumn(
        "rnk_total_calories_in_type", F.rank().over(by_type.orderBy(F.desc("total_calories"))).cast("long")
    ).withColumn("rnk_sessions_in_type", F.rank().over(by_type.orderBy(F.desc("sessions"))).cast("long"))


def member_kpis(wh: Warehouse) -> DataFrame:
    """Per-member KPIs with profile and gym, for members with at least one session."""
    rolled = wh.fact_session.groupBy("member_id").agg(*sums("calories", "duration_hours", "avg_bpm"))
    gyms = bounded_broadcast(wh.dim_gym)
    joined = rolled.join(wh.dim_member, "member_id").join(gyms, "gym_id")
    return joined.select(
        "member_id",
        "gym_id",
        "gym_name",
        "offered_types",
        "gender",
        "age",
        "bmi",
        F.col("_n").cast("long").alias("sessions"),
        total_of("calories", 2).alias("total_calories"),
        mean_of("calories", 2).alias("avg_calories"),
        mean_of("duration_hours", 2).alias("avg_duration_hours"),
        mean_of("avg_bpm", 1).alias("avg_avg_bpm"),
    )


# ---- analyses -------------------------------------------------------------------------


def table_counts(wh: Warehouse) -> DataFrame:
    """Row counts of six tables (gym and bridge are left out)."""
    names = ["dim_member", "dim_workout_type", "dim_experience", "dim_bmi_category", "dim_calendar", "fact_session"]
    frames = [wh.table(n).agg(F.count(F.lit(1)).alias("n")).select(F.lit(n).alias("table_name"), "n") for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def global_kpis(wh: Warehouse) -> DataFrame:
    """One row: sessions, total and mean calories, mean duration (NULLs when empty)."""
    agg = wh.fact_session.agg(*sums("calories", "duration_hours"))
    return agg.select(
        F.col("_n").cast("long").alias("sessions"),
        total_of("calories", 2).alias("total_calories"),
        mean_of("calories", 2).alias("avg_calories"),
        mean_of("duration_hours", 2).alias("avg_duration_hours"),
    )


def type_kpis(wh: Warehouse) -> DataFrame:
    """KPIs per workout type, by mean calories descending."""
    rolled = wh.fact_session.groupBy("workout_type_id").agg(*sums("calories", "duration_hours", "avg_bpm"))
    return (
        with_type(rolled, wh)
        .select(
            "workout_type",
            F.col("_n").cast("long").alias("sessions"),
            mean_of("calories", 2).alias("avg_calories"),
            mean_of("duration_hours", 2).alias("avg_duration_hours"),
            mean_of("avg_bpm", 1).alias("avg_bpm"),
        )
        .orderBy(F.desc("avg_calories"), "workout_type")
    )


def bmi_type_mix(wh: Warehouse) -> DataFrame:
    """Sessions and mean calories per (BMI category, type); missing names form NULL groups."""
    rolled = wh.fact_session.groupBy("bmi_category_id", "workout_type_id").agg(*sums("calories"))
    bands = bounded_broadcast(wh.dim_bmi_category.select("bmi_category_id", "bmi_category"))
    joined = with_type(rolled.join(bands, "bmi_category_id", "left"), wh, "left")
    agg = joined.groupBy("bmi_category", "workout_type").agg(*resum("calories"))
    return agg.select(
        "bmi_category", "workout_type", F.col("_n").cast("long").alias("sessions"), mean_of("calories", 2).alias("avg_calories")
    ).orderBy(F.asc_nulls_first("bmi_category"), F.desc("sessions"), F.asc_nulls_first("workout_type"))


def intensity(avg_bpm: str = "avg_bpm", cuts=INTENSITY_CUTS) -> Column:
    low, high = cuts
    c = F.col(avg_bpm)
    return F.when(c < F.lit(low), F.lit("Low")).when(c < F.lit(high), F.lit("Moderate")).otherwise(F.lit("High"))


def intensity_mix(wh: Warehouse, cuts=INTENSITY_CUTS) -> DataFrame:
    """Sessions and mean calories per (type, heart-rate intensity band)."""
    banded = wh.fact_session.withColumn("intensity", intensity("avg_bpm", cuts))
    rolled = banded.groupBy("workout_type_id", "intensity").agg(*sums("calories"))
    return (
        with_type(rolled, wh)
        .select("workout_type", "intensity", F.col("_n").cast("long").alias("sessions"), mean_of("calories", 2).alias("avg_calories"))
        .orderBy("workout_type", F.desc("sessions"), "intensity")
    )


def top_sessions_per_type(wh: Warehouse, k: int = 5) -> DataFrame:
    """Sessions ranked by calories within their type with rank <= k, ties kept.

    Filtering directly on ``rank`` lets Spark trim each map task to its own top k per
    type before the shuffle (window group limit), so the skew of four types is harmless.
    """
    w = Window.partitionBy("workout_type_id").orderBy(F.desc("calories"))
    ranked = wh.fact_session.select("session_id", "workout_type_id", "calories", "duration_hours").withColumn(
        "rnk", F.rank().over(w)
    )
    top = ranked.where(F.col("rnk") <= k)
    return (
        with_type(top, wh)
        .select("session_id", "workout_type", "calories", "duration_hours", F.col("rnk").cast("long").alias("rnk"))
        .orderBy("workout_type", "rnk", "session_id")
    )


def monthly_trend(wh: Warehouse) -> DataFrame:
    """Monthly KPIs per type, by month and then total calories descending."""
    return monthly_type_kpis(wh).orderBy("year", "month", F.desc("total_calories"), "workout_type")


def sessions_above_type_mean(wh: Warehouse, k: int = 20) -> DataFrame:
    """The k sessions furthest above their type's mean calories (signed, exact)."""
    stats = wh.fact_session.groupBy("workout_type_id").agg(*sums("calories"))
    stats = stats.join(_types(wh), "workout_type_id")
    f = wh.fact_session.select("session_id", "workout_type_id", "calories").join(F.broadcast(stats), "workout_type_id")
    n = F.col("_n").cast(DEC0)
    diff = ratio_round(units("calories", 0) * n - F.col("_s_calories"), n, 2)
    out = f.select(
        "session_id",
        "workout_type",
        "calories",
        mean_of("calories", 2).alias("avg_calories_same_type"),
        diff.alias("diff_vs_avg"),
    )
    return out.orderBy(F.desc("diff_vs_avg"), "session_id").limit(k)


def member_lookup(wh: Warehouse, member_id: int = 1) -> DataFrame:
    """The KPI row of one member (none if absent or without sessions)."""
    return member_kpis(wh).where(F.col("member_id") == F.lit(member_id))


def gym_offerings(wh: Warehouse) -> DataFrame:
    """Offered type names per gym, joined with ', ' in type-id order; ordered by gym."""
    pairs = wh.bridge_gym_type.join(wh.dim_workout_type, "workout_type_id")
    lists = pairs.groupBy("gym_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_set(F.struct("workout_type_id", "workout_type"))), lambda x: x["workout_type"]),
            ", ",
        ).alias("workout_types_offered_norm")
    )
    return lists.join(wh.dim_gym, "gym_id").select("gym_id", "gym_name", "workout_types_offered_norm").orderBy("gym_id")


def invalid_sessions(wh: Warehouse) -> DataFrame:
    """Fact sessions whose member's gym does not offer their type (0 after a good load)."""
    per_member = member_rollup(wh, ["workout_type_id"])
    bridge = bounded_broadcast(wh.bridge_gym_type)
    bad = per_member.join(bridge, ["gym_id", "workout_type_id"], "left_anti")
    return bad.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("invalid_sessions"))


def gym_leaderboard(wh: Warehouse) -> DataFrame:
    """The offered-pair KPIs by type, calorie rank and gym name."""
    return gym_type_kpis(wh).orderBy("workout_type", "rnk_total_calories_in_type", "gym_name")


#: The analyses that are published together.
ANALYSES = {
    "table_counts": table_counts,
    "global_kpis": global_kpis,
    "type_kpis": type_kpis,
    "bmi_type_mix": bmi_type_mix,
    "intensity_mix": intensity_mix,
    "top_sessions_per_type": top_sessions_per_type,
    "monthly_trend": monthly_trend,
    "sessions_above_type_mean": sessions_above_type_mean,
    "member_lookup": member_lookup,
    "gym_offerings": gym_offerings,
    "invalid_sessions": invalid_sessions,
    "gym_leaderboard": gym_leaderboard,
}
