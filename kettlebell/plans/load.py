"""The warehouse load: cleaned sessions and catalogues in, eight validated tables out.

Plan shape, per step:

* members   -- distinct body profiles (partial aggregation collapses hot profiles before
               the shuffle), numbered densely in profile order by range partitioning
               (no single-task window), then allocated to gyms by cumulative share cuts.
* fact      -- map-side broadcast lookups of the type name and the BMI band shrink the
               sessions first; the member join is skew-split (hot profiles broadcast, the
               rest shuffled); the repair of disallowed types is a broadcast join to one
               sorted array of offered types per gym.
* calendar  -- generated with ``spark.range``; no recursion.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kettlebell.functions.dates import cyclic_date, weekday_sunday0
from kettlebell.operators.joins import band_join, bounded_broadcast, hot_split_join, lookup_key, remap_to_allowed
from kettlebell.operators.numbering import GYM_SHARE_CUTS, allocate_by_share, number_distinct
from kettlebell.schema import (
    DIM_MEMBER,
    FACT_SESSION,
    PROFILE,
    Catalogues,
    Warehouse,
    conform,
)

CALENDAR_START = "2025-01-01"
CALENDAR_END = "2025-12-31"
CALENDAR_PERIOD = 365


def hot_key_limit(spark: SparkSession) -> int:
    """How many keys a skew-split join may broadcast as hot: one per shuffle partition
    (at least 1024), so no cold key carries more rows than an average partition."""
    return max(1024, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def calendar(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    days = (last - first).days + 1
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    df = spark.range(0, days, numPartitions=1).select(d.alias("date"))
    return df.select(
        "date",
        F.date_format("date", "dd/MM/yyyy").alias("date_display"),
        F.dayofmonth("date").cast("long").alias("day"),
        F.month("date").cast("long").alias("month"),
        F.year("date").cast("long").alias("year"),
        weekday_sunday0("date").alias("weekday"),
    )


def build_members(clean: DataFrame, cuts=GYM_SHARE_CUTS, num_partitions: int | None = None) -> DataFrame:
    """Member dimension plus ``_rows`` (sessions of the profile in ``clean``).

    ``member_id`` is the profile's position 1..n in ascending profile order; ``gym_id`` the
    first share cut it falls under.  Stored by the numbering step.
    """
    numbered = number_distinct(
        clean, PROFILE, "member_id", count_col="_rows", total_col="_members", num_partitions=num_partitions
    )
    return numbered.withColumn("gym_id", allocate_by_share("member_id", "_members", cuts)).select(
        "member_id", "gym_id", *PROFILE, "_rows"
    )


def member_dimension(members: DataFrame) -> DataFrame:
    return conform(members, DIM_MEMBER)


def attach_members(sessions: DataFrame, members: DataFrame) -> DataFrame:
    """Attach ``member_id`` and ``gym_id`` to each session by its profile (skew-split)."""
    spark = sessions.sparkSession
    dim = members.select(*PROFILE, "member_id", "gym_id", "_rows")
    total = int(members.agg(F.sum("_rows")).first()[0] or 0)
    return hot_split_join(sessions, dim, PROFILE, "_rows", total, hot_key_limit(spark))


def assign_member_ids(clean: DataFrame, members: DataFrame) -> DataFrame:
    """(row_id, member_id) for every cleaned session."""
    return attach_members(clean, members).select("row_id", "member_id")


def lookup_workout_type(clean: DataFrame, training_type: DataFrame, how: str = "inner") -> DataFrame:
    """Sessions whose ``workout_type`` equals a type name exactly, with ``raw_type_id``."""
    return lookup_key(clean, training_type, "workout_type", "training_type", "training_type_id", "raw_type_id", how)


def dropped_sessions(clean: DataFrame, training_type: DataFrame) -> DataFrame:
    """Cleaned sessions the load drops because their type matches no name exactly."""
    known = training_type.select(F.col("training_type").alias("workout_type")).distinct()
    return clean.join(bounded_broadcast(known), "workout_type", "left_anti").select("row_id", "workout_type")


def classify_bmi(sessions: DataFrame, bmi_band: DataFrame) -> DataFrame:
    """Sessions joined to every band with ``bmi_min <= bmi < bmi_max`` (NULL max: open)."""
    return band_join(sessions, bmi_band, "bmi", "bmi_min", "bmi_max")


def remap_types(sessions_with_gym: DataFrame, gym_offering: DataFrame) -> DataFrame:
    """Add ``workout_type_id``: the raw type if the member's gym offers it, else the gym's
    offered type picked by rotating on ``row_id``."""
    allowed = gym_offering.select("gym_id", F.col("training_type_id").alias("raw_type_id"))
    return remap_to_allowed(sessions_with_gym, allowed, "gym_id", "raw_type_id", "row_id", "workout_type_id")


def remapped_sessions(clean: DataFrame, members: DataFrame, cats: Catalogues) -> DataFrame:
    """(row_id, gym_id, raw_type_id, final_type_id, remapped) for sessions of a known type."""
    typed = lookup_workout_type(clean.select("row_id", "workout_type", *PROFILE), cats.training_type)
    with_gym = attach_members(typed, members)
    out = remap_types(with_gym, cats.gym_offering)
    return out.select(
        "row_id",
        "gym_id",
        "raw_type_id",
        F.col("workout_type_id").alias("final_type_id"),
        (F.col("workout_type_id") != F.col("raw_type_id")).alias("remapped"),
    )


def build_fact(clean: DataFrame, members: DataFrame, cats: Catalogues) -> DataFrame:
    """The session fact: five foreign keys and seven measures per session of a known type.

    Sessions whose BMI fits no band are dropped; overlapping bands would duplicate them.
    """
    typed = lookup_workout_type(clean, cats.training_type)
    banded = classify_bmi(typed, cats.bmi_band.select("bmi_category_id", "bmi_min", "bmi_max"))
    with_member = attach_members(banded, members)
    repaired = remap_types(with_member, cats.gym_offering)
    fact = repaired.select(
        F.col("row_id").alias("session_id"),
        cyclic_date("row_id", CALENDAR_START, CALENDAR_PERIOD).alias("date"),
        "member_id",
        "workout_type_id",
        F.col("experience_level").alias("experience_id"),
        "bmi_category_id",
        "max_bpm",
        "avg_bpm",
        "resting_bpm",
        "duration_hours",
        "calories",
        "water_liters",
        "days_per_week",
    )
    return conform(fact, FACT_SESSION)


def catalogue_dimensions(spark: SparkSession, cats: Catalogues) -> dict[str, DataFrame]:
    """The six small dimensions and the bridge, from the catalogues."""
    return {
        "dim_gym": cats.gym.select("gym_id", "gym_name", "offered_types"),
        "dim_workout_type": cats.training_type.select(
            F.col("training_type_id").alias("workout_type_id"), F.col("training_type").alias("workout_type")
        ),
        "bridge_gym_type": cats.gym_offering.select(
            "gym_id", F.col("training_type_id").alias("workout_type_id")
        ),
        "dim_experience": cats.experience_tier.select("experience_id", "label"),
        "dim_bmi_category": cats.bmi_band.select("bmi_category_id", "bmi_category", "bmi_min", "bmi_max"),
        "dim_calendar": calendar(spark),
    }


def assemble_warehouse(clean: DataFrame, cats: Catalogues, members: DataFrame | None = None) -> Warehouse:
    """All eight tables, lazily, from cleaned sessions and catalogues."""
    spark = clean.sparkSession
    members = members if members is not None else build_members(clean)
    dims = catalogue_dimensions(spark, cats)
    return Warehouse(
        dim_member=member_dimension(members),
        fact_session=build_fact(clean, members, cats),
        **dims,
    )
