"""Table rules of the warehouse and its inputs, run as Spark jobs.

``validate_warehouse`` reports every rule of the eight built tables; ``enforce`` refuses a
load when any count is positive, before anything is written.  The ``check_*`` reports
cover the inputs (the raw export and the catalogues) as well.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kettlebell.functions.rules import (
    BMI_CATEGORIES,
    CALENDAR_RULES,
    EXPERIENCE_LABELS,
    FACT_RULES,
    GENDERS,
    MEMBER_RULES,
    RANGE_RULES,
    Rule,
)
from kettlebell.operators.materialize import materialize
from kettlebell.operators.quality import (
    count_if,
    foreign_key_violations,
    grouped_counts,
    key_report,
    not_null_report,
    predicate_report,
    rule_report,
    summed_counts,
    unique_violations,
)
from kettlebell.schema import MEASURED_COLUMNS, Catalogues, Warehouse

PRIMARY_KEYS = {
    "dim_gym": ["gym_id"],
    "dim_workout_type": ["workout_type_id"],
    "bridge_gym_type": ["gym_id", "workout_type_id"],
    "dim_member": ["member_id"],
    "dim_experience": ["experience_id"],
    "dim_bmi_category": ["bmi_category_id"],
    "dim_calendar": ["date"],
    "fact_session": ["session_id"],
}

UNIQUE_NAMES = {
    "dim_gym": "gym_name",
    "dim_workout_type": "workout_type",
    "dim_experience": "label",
    "dim_bmi_category": "bmi_category",
}

# (child table, child column, parent table, parent column)
WAREHOUSE_FOREIGN_KEYS = [
    ("bridge_gym_type", "gym_id", "dim_gym", "gym_id"),
    ("bridge_gym_type", "workout_type_id", "dim_workout_type", "workout_type_id"),
    ("dim_member", "gym_id", "dim_gym", "gym_id"),
    ("fact_session", "date", "dim_calendar", "date"),
    ("fact_session", "member_id", "dim_member", "member_id"),
    ("fact_session", "workout_type_id", "dim_workout_type", "workout_type_id"),
    ("fact_session", "experience_id", "dim_experience", "experience_id"),
    ("fact_session", "bmi_category_id", "dim_bmi_category", "bmi_category_id"),
]

# The tables that grow, with their keys to tables that don't and their column rules.
GROWING_TABLES = {
    "fact_session": (["date", "workout_type_id", "experience_id", "bmi_category_id"], FACT_RULES),
    "dim_member": (["gym_id"], MEMBER_RULES),
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _tagged(df: DataFrame, table: str, rule_prefix: str | None = None) -> DataFrame:
    rule = F.col("rule") if rule_prefix is None else F.concat(F.lit(rule_prefix), F.col("rule"))
    return df.select(F.lit(table).alias("table_name"), rule.alias("rule"), F.col("violations").cast("long"))


def _one(df: DataFrame, table: str, rule: str, col: str = "violations") -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col(col).cast("long").alias("violations"))


def band_order_checks() -> dict[str, F.Column]:
    return {
        "bmi_max_gt_min": F.col("bmi_max") <= F.col("bmi_min"),
        "bmi_min_nonneg": F.col("bmi_min") < F.lit(0),
    }


def validate_warehouse(wh: Warehouse) -> DataFrame:
    """(table_name, rule, violations) for every rule of the eight tables; 0 means clean.

    The fact is read three times: once for its NULLs, ranges and keys to small tables, once
    for its own key and once for its members.
    """
    parts: list[DataFrame] = []
    counts = {name: materialize(grouped_counts(wh.table(name), *how)) for name, how in GROWING_TABLES.items()}
    for name, df in wh.items():
        nulls = summed_counts(counts[name], "null") if name in counts else not_null_report(df, name)
        parts.append(nulls.select(F.lit(name).alias("table_name"), F.concat(F.lit("not_null:"), "column_name").alias("rule"), "violations"))
    for name, found in counts.items():
        parts.append(_tagged(summed_counts(found, "broken").withColumnRenamed("column_name", "rule"), name, "range:"))
    parts.append(_tagged(rule_report(wh.dim_calendar, CALENDAR_RULES), "dim_calendar", "range:"))
    parts.append(
        _tagged(
            rule_report(
                wh.dim_experience,
                [Rule("experience_id", 1, 3), Rule("label", allowed=EXPERIENCE_LABELS)],
            ),
            "dim_experience",
            "allowed:",
        )
    )
    parts.append(
        _tagged(rule_report(wh.dim_bmi_category, [Rule("bmi_category", allowed=BMI_CATEGORIES)]), "dim_bmi_category", "allowed:")
    )
    parts.append(_tagged(predicate_report(wh.dim_bmi_category, band_order_checks()), "dim_bmi_category", "band:"))
    for name, keys in PRIMARY_KEYS.items():
        parts.append(_one(key_report(wh.table(name), keys), name, "primary_key", "duplicate_rows"))
    for name, col in UNIQUE_NAMES.items():
        parts.append(_one(unique_violations(wh.table(name), col), name, f"unique:{col}"))
    for child, ccol, parent, pcol in WAREHOUSE_FOREIGN_KEYS:
        summed = child in counts and ccol in counts[child].columns
        fk = foreign_key_violations(counts[child] if summed else wh.table(child), [ccol], wh.table(parent), [pcol], "rows" if summed else None)
        parts.append(_one(fk, child, f"foreign_key:{ccol}"))
    return _union(parts)


class LoadRefused(RuntimeError):
    """A table rule failed; nothing was written."""


def enforce(report: DataFrame) -> None:
    """Raise ``LoadRefused`` listing every failing rule (the report is small)."""
    failures = report.where(F.col("violations") > 0).collect()
    if failures:
        listed = ", ".join(f"{r.table_name}.{r.rule}={r.violations}" for r in failures)
        raise LoadRefused(f"warehouse rules failed: {listed}")


# ---- input checks -------------------------------------------------------------------


def check_not_null(export: DataFrame, cats: Catalogues, wh: Warehouse) -> DataFrame:
    parts = [not_null_report(export, "workout_log", MEASURED_COLUMNS)]
    parts += [not_null_report(df, name) for name, df in cats.items()]
    parts += [
        not_null_report(wh.dim_calendar, "dim_calendar"),
        not_null_report(wh.dim_member, "dim_member"),
        not_null_report(wh.fact_session, "fact_session"),
    ]
    return _union(parts)


def check_ranges(export: DataFrame) -> DataFrame:
    return rule_report(export, RANGE_RULES)


def check_allowed_values(export: DataFrame, cats: Catalogues) -> DataFrame:
    g = rule_report(export, [Rule("gender", allowed=GENDERS)], ["gender"])
    e = rule_report(cats.experience_tier, [Rule("label", allowed=EXPERIENCE_LABELS)], ["experience_label"])
    b = rule_report(cats.bmi_band, [Rule("bmi_category", allowed=BMI_CATEGORIES)], ["bmi_category"])
    return g.unionByName(e).unionByName(b)


def check_band_order(bmi_band: DataFrame) -> DataFrame:
    return predicate_report(bmi_band, band_order_checks())


def check_primary_keys(export: DataFrame, cats: Catalogues, wh: Warehouse) -> DataFrame:
    tables = [
        ("workout_log", export, ["row_id"]),
        ("gym", cats.gym, ["gym_id"]),
        ("training_type", cats.training_type, ["training_type_id"]),
        ("gym_offering", cats.gym_offering, ["gym_id", "training_type_id"]),
        ("experience_tier", cats.experience_tier, ["experience_id"]),
        ("bmi_band", cats.bmi_band, ["bmi_category_id"]),
        ("dim_calendar", wh.dim_calendar, ["date"]),
        ("dim_member", wh.dim_member, ["member_id"]),
        ("fact_session", wh.fact_session, ["session_id"]),
    ]
    return _union(
        [key_report(df, keys).select(F.lit(name).alias("table_name"), "duplicate_keys", "duplicate_rows", "null_keys") for name, df, keys in tables]
    )


def check_unique_names(cats: Catalogues) -> DataFrame:
    items = [
        ("gym", cats.gym, "gym_name"),
        ("training_type", cats.training_type, "training_type"),
        ("experience_tier", cats.experience_tier, "label"),
        ("bmi_band", cats.bmi_band, "bmi_category"),
    ]
    return _union(
        [unique_violations(df, c).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "violations") for t, df, c in items]
    )


def check_foreign_keys(export: DataFrame, cats: Catalogues, wh: Warehouse) -> DataFrame:
    items = [
        ("gym_offering.gym_id", cats.gym_offering, "gym_id", cats.gym, "gym_id"),
        ("gym_offering.training_type_id", cats.gym_offering, "training_type_id", cats.training_type, "training_type_id"),
        ("workout_log.experience_level", export, "experience_level", cats.experience_tier, "experience_id"),
    ]
    items += [
        (f"{child}.{ccol}", wh.table(child), ccol, wh.table(parent), pcol)
        for child, ccol, parent, pcol in WAREHOUSE_FOREIGN_KEYS
        if child != "bridge_gym_type"
    ]
    return _union(
        [foreign_key_violations(c, [cc], p, [pc]).select(F.lit(name).alias("fk"), "violations") for name, c, cc, p, pc in items]
    )


def catalogue_checks(cats: Catalogues) -> DataFrame:
    """(table_name, rule, violations) for the rules every seed catalogue must satisfy."""
    parts = []
    for name, keys in (
        ("gym", ["gym_id"]),
        ("training_type", ["training_type_id"]),
        ("gym_offering", ["gym_id", "training_type_id"]),
        ("experience_tier", ["experience_id"]),
        ("bmi_band", ["bmi_category_id"]),
    ):
        kr = key_report(getattr(cats, name), keys)
        parts.append(kr.select(F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"), (F.col("duplicate_rows") + F.col("null_keys")).alias("violations")))
    for name, col in (("gym", "gym_name"), ("training_type", "training_type")):
        parts.append(_one(unique_violations(getattr(cats, name), col), name, f"unique:{col}"))
    parts.append(_one(foreign_key_violations(cats.gym_offering, ["gym_id"], cats.gym, ["gym_id"]), "gym_offering", "foreign_key:gym_id"))
    parts.append(
        _one(
            foreign_key_violations(cats.gym_offering, ["training_type_id"], cats.training_type, ["training_type_id"]),
            "gym_offering",
            "foreign_key:training_type_id",
        )
    )
    exp = cats.experience_tier.agg(
        count_if(~F.coalesce(F.col("experience_id").between(1, 3), F.lit(False))).alias("ids"),
        count_if(~F.coalesce(F.col("label").isin(list(EXPERIENCE_LABELS)), F.lit(False))).alias("labels"),
    )
    parts.append(_one(exp, "experience_tier", "experience_id_range", "ids"))
    parts.append(_one(exp, "experience_tier", "allowed:label", "labels"))
    band = predicate_report(cats.bmi_band, band_order_checks())
    parts.append(_tagged(band, "bmi_band", "band:"))
    return _union(parts)


def seed_catalogues(cats: Catalogues) -> DataFrame:
    """Validate the catalogues (raise on any broken rule) and return their row counts."""
    enforce(catalogue_checks(cats))
    return _union([df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "n") for name, df in cats.items()])
