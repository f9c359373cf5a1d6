"""Resolving repeats and applying the warehouse's column rules to the raw export.

The export re-sends rows (exact copies) and corrects them (the same ``row_id`` arriving
later with changed values).  Per ``row_id`` the rows with the greatest ``ingested_at`` win;
exact copies count once; if different rows tie on the latest time the ``row_id`` is
ambiguous and rejected.  A surviving row must satisfy every column rule to be clean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kettlebell.functions.rules import EXPORT_RULES, first_failure, passes_all
from kettlebell.operators.joins import hot_split_join
from kettlebell.operators.versions import latest_versions, split_repeated
from kettlebell.schema import EXPORT_COLUMNS, MEASURED_COLUMNS


def resolve_repeats(export: DataFrame, count_versions: bool = False) -> DataFrame:
    """Per ``row_id``: the latest row (``_latest``), its time, ambiguity and row count."""
    return latest_versions(export, "row_id", "ingested_at", EXPORT_COLUMNS, count_versions)


def current_records(export: DataFrame, with_versions: bool = False) -> DataFrame:
    """One row per unambiguous ``row_id``: its latest delivered version, values unchecked.

    ``versions`` (optional) is the number of distinct rows seen for the ``row_id``.
    """
    lv = resolve_repeats(export, count_versions=with_versions).where(~F.col("_ambiguous"))
    cols = [F.col(f"_latest.{c}").alias(c) for c in EXPORT_COLUMNS]
    if with_versions:
        cols.append(F.col("_versions").cast("long").alias("versions"))
    return lv.select(*cols)


def clean_passes() -> F.Column:
    """Pass predicate of a clean row: sixteen required columns and every value rule."""
    return passes_all(EXPORT_RULES, MEASURED_COLUMNS)


def clean_sessions(export: DataFrame) -> DataFrame:
    """Latest, unambiguous rows that satisfy every column rule; nineteen columns unchanged.

    Rules are checked on the rows as delivered: on fields of the aggregated rows, the generated
    code would be too large for the JVM to compile.
    """
    latest = latest_versions(export.withColumn("_clean", clean_passes()), "row_id", "ingested_at", [*EXPORT_COLUMNS, "_clean"])
    return latest.where(~F.col("_ambiguous") & F.col("_latest._clean")).select(*[F.col(f"_latest.{c}").alias(c) for c in EXPORT_COLUMNS])


def quarantined_sessions(export: DataFrame, max_hot: int | None = None) -> DataFrame:
    """Every input row that does not reach the clean table, with its first broken rule.

    Older versions are 'superseded' (copies of a kept row are not listed); rows of an
    ambiguous ``row_id`` are 'ambiguous_repeat'; otherwise the first failing column in
    rule order gives '<column>_null' or '<column>_range' ('gender_value' for gender).
    Each occurrence of a failing row is listed.  The per-``row_id`` summary is joined back
    with a skew-split join, so a ``row_id`` re-sent very often does not overload one task.
    Records delivered once have nothing to be compared with, only rules to satisfy.
    """
    once, repeated = split_repeated(export, "row_id")
    summary = resolve_repeats(repeated).select("row_id", "_latest_version", "_ambiguous", "_rows")
    spark = export.sparkSession
    hot = max_hot or max(1024, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    joined = hot_split_join(repeated.withColumn("_rule", first_failure(EXPORT_RULES)), summary, ["row_id"], "_rows", repeated.count(), hot)
    reason = (
        F.when(F.col("ingested_at") < F.col("_latest_version"), F.lit("superseded"))
        .when(F.col("_ambiguous"), F.lit("ambiguous_repeat"))
        .otherwise(F.col("_rule"))
    )
    columns = ["row_id", "ingested_at", "source_file", "reason"]
    # The short test comes first: with the names of all rules, it would be too large to compile.
    single = once.where(~passes_all(EXPORT_RULES, [r.column for r in EXPORT_RULES])).withColumn("reason", first_failure(EXPORT_RULES))
    return single.select(*columns).unionByName(joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*columns))


def violating_rows(export: DataFrame) -> DataFrame:
    """One row per (input row, broken rule); repeats are listed each time.

    Rules: '<column>_null' for NULL, '<column>_range' for a value outside its range (NaN
    included), 'gender_value', and 'experience_level_fk' for levels outside 1..3.
    ``value`` is the offending value as text (NULL for the '_null' rules).
    """
    hits = []
    for r in EXPORT_RULES:
        c = F.col(r.column)
        hits.append(
            F.when(c.isNull(), F.struct(F.lit(f"{r.column}_null").alias("rule"), F.lit(None).cast("string").alias("value")))
        )
        if r.has_value_rule:
            name = "experience_level_fk" if r.column == "experience_level" else r.failure_name
            hits.append(F.when(r.violated(), F.struct(F.lit(name).alias("rule"), c.cast("string").alias("value"))))
    exploded = export.select(
        "row_id", "ingested_at", F.explode(F.filter(F.array(*hits), lambda x: x.isNotNull())).alias("_v")
    )
    return exploded.select("row_id", "ingested_at", F.col("_v.rule").alias("rule"), F.col("_v.value").alias("value"))


def rejected_rule_counts(quarantine: DataFrame) -> DataFrame:
    """Rejected rows per rule (reason), for the load's audit log."""
    return quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
