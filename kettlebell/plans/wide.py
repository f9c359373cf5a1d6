"""One wide table of sessions with every dimension resolved, for BI tools and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kettlebell.operators.joins import bounded_broadcast, hot_split_join
from kettlebell.plans.load import hot_key_limit
from kettlebell.schema import PROFILE, Warehouse

MEASURES = ("max_bpm", "avg_bpm", "resting_bpm", "duration_hours", "calories", "water_liters", "days_per_week")


def wide_sessions(wh: Warehouse) -> DataFrame:
    """One row per session of the fact, with the values behind its keys."""
    fact = wh.fact_session
    per_member = fact.groupBy("member_id").agg(F.count(F.lit(1)).alias("_rows"))
    members = wh.dim_member.join(per_member, "member_id").join(bounded_broadcast(wh.dim_gym.select("gym_id", "gym_name")), "gym_id")
    joined = hot_split_join(fact, members, ["member_id"], "_rows", fact.count(), hot_key_limit(fact.sparkSession))
    for dim, key in (
        (wh.dim_calendar.select("date", "month", "weekday"), "date"),
        (wh.dim_workout_type, "workout_type_id"),
        (wh.dim_experience.withColumnRenamed("label", "experience"), "experience_id"),
        (wh.dim_bmi_category.select("bmi_category_id", "bmi_category"), "bmi_category_id"),
    ):
        joined = joined.join(bounded_broadcast(dim), key)
    return joined.select(
        "session_id",
        "date",
        F.col("month").cast("long"),
        F.col("weekday").cast("long"),
        "member_id",
        *PROFILE,
        "gym_id",
        "gym_name",
        "workout_type",
        "experience",
        "bmi_category",
        *MEASURES,
    )


def write_wide_sessions(wide: DataFrame, path: str) -> None:
    """Store the table so that a lookup reads little: a folder for each workout type, and in
    it files sorted by member, whose statistics exclude all but a few."""
    by = ["workout_type", "member_id", "session_id"]
    wide.repartitionByRange(*by).sortWithinPartitions(*by).write.partitionBy("workout_type").parquet(path)


def read_wide_sessions(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
