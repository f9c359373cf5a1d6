"""Session KPIs for every combination of dimensions, with all totals, for dashboards."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kettlebell.operators.joins import bounded_broadcast
from kettlebell.plans.kpis import mean_of, member_rollup, resum, total_of
from kettlebell.schema import Warehouse

# A member has one gym and one BMI category but trains in many months, types and levels.
OF_MEMBER = ["gym_id", "bmi_category_id"]
OF_SESSION = ["month", "workout_type_id", "experience_id"]
MEASURES = ("calories", "duration_hours", "avg_bpm")


def _subsets(columns: list[str]) -> list[list[str]]:
    return [list(c) for n in range(len(columns) + 1) for c in combinations(columns, n)]


def session_kpi_cube(wh: Warehouse) -> DataFrame:
    """One row per combination of values that has sessions; NULL in a dimension means all.

    Members are counted exactly.  Sessions are first summed per member, so that only these
    sums are repeated for the eight subsets of the dimensions in which a member can vary.
    Over the other two, counts of members add up, and the totals come from the small result.
    """
    fact = wh.fact_session.withColumn("month", F.month("date").cast("long"))
    per_member = member_rollup(wh, [*OF_SESSION, "bmi_category_id"], *MEASURES, fact=fact)
    fixed = ["member_id", *OF_MEMBER]
    members = per_member.groupingSets([fixed + s for s in _subsets(OF_SESSION)], *fixed, *OF_SESSION).agg(*resum(*MEASURES))
    cells = members.groupBy(*OF_MEMBER, *OF_SESSION).agg(*resum(*MEASURES), F.count(F.lit(1)).alias("_members"))
    cube = cells.groupingSets([s + OF_SESSION for s in _subsets(OF_MEMBER)], *OF_MEMBER, *OF_SESSION).agg(*resum(*MEASURES), F.sum("_members").alias("members"))
    for dim in (wh.dim_workout_type, wh.dim_experience.withColumnRenamed("label", "experience"), wh.dim_bmi_category.select("bmi_category_id", "bmi_category")):
        cube = cube.join(bounded_broadcast(dim), dim.columns[0], "left")
    return cube.select(
        "gym_id",
        "month",
        "workout_type",
        "experience",
        "bmi_category",
        F.col("_n").cast("long").alias("sessions"),
        "members",
        total_of("calories", 2).alias("total_calories"),
        mean_of("calories", 2).alias("avg_calories"),
        mean_of("duration_hours", 2).alias("avg_duration_hours"),
        mean_of("avg_bpm", 1).alias("avg_bpm"),
    )
