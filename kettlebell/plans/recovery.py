"""Winning back rejected sessions whose only fault is one value of the member's body profile.

If exactly one known member has the other five values, the sixth is theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kettlebell.functions.rules import EXPORT_RULES_BY_COLUMN
from kettlebell.plans.cleaning import current_records
from kettlebell.schema import EXPORT_COLUMNS, MEASURED_COLUMNS, PROFILE


def _faults() -> F.Column:
    """The columns of a row that break a rule; NULL breaks each."""
    broken = []
    for c in MEASURED_COLUMNS:
        rule = EXPORT_RULES_BY_COLUMN.get(c)
        fault = F.col(c).isNull() | (rule.violated() if rule else F.lit(False))
        broken.append(F.when(fault, F.lit(c)))
    return F.filter(F.array(*broken), lambda c: c.isNotNull())


def recoverable_sessions(export: DataFrame, members: DataFrame) -> DataFrame:
    """Current records with a single faulty value, one of the profile's, which is replaced.

    ``members`` has one row per known profile.  ``profiles`` counts those that equal the
    record in the other five columns; unless it is one, the faulty value becomes NULL.
    ``ingested_at`` tells which version of the record was looked at.
    """
    faulty = current_records(export).withColumn("_faults", _faults()).where(F.size("_faults") == 1)
    faulty = faulty.withColumn("column_name", F.get("_faults", F.lit(0))).where(F.col("column_name").isin(PROFILE))
    others = [F.when(F.col("column_name") != c, F.col(c)).alias(f"_{c}") for c in PROFILE]
    wanted = faulty.select("row_id", "ingested_at", "column_name", *PROFILE, *others)
    each = members.select(*PROFILE, F.explode(F.array(*[F.lit(c) for c in PROFILE])).alias("column_name"))
    known = each.groupBy(F.col("column_name").alias("_column"), *[o.alias(f"_known_{c}") for c, o in zip(PROFILE, others)]).agg(
        F.count(F.lit(1)).alias("_profiles"), F.min(F.struct(*PROFILE)).alias("_profile")
    )
    same = [F.col("column_name") == F.col("_column"), *[F.col(f"_{c}").eqNullSafe(F.col(f"_known_{c}")) for c in PROFILE]]
    value = {c: F.when(F.col("column_name") != c, F.col(c)).when(F.col("_profiles") == 1, F.col(f"_profile.{c}")) for c in PROFILE}
    return wanted.join(known, same, "left").select(
        "row_id", "ingested_at", "column_name", F.coalesce("_profiles", F.lit(0)).cast("long").alias("profiles"), *[v.alias(c) for c, v in value.items()]
    )


def recovered_export(export: DataFrame, recovered: DataFrame) -> DataFrame:
    """The export with recovered values in place; every other row and value as delivered."""
    found = recovered.where("profiles = 1").select(F.col("row_id").alias("_row"), F.col("ingested_at").alias("_version"), F.struct(*PROFILE).alias("_found"))
    joined = export.join(found, (F.col("row_id") == F.col("_row")) & F.col("ingested_at").eqNullSafe(F.col("_version")), "left")
    value = lambda c: F.when(F.col("_found").isNotNull(), F.col(f"_found.{c}")).otherwise(F.col(c)).alias(c)
    return joined.select(*[value(c) if c in PROFILE else F.col(c) for c in EXPORT_COLUMNS])
