"""Data-quality checks as Spark jobs.

Parquet tables do not enforce keys, ``NOT NULL`` or ``CHECK`` rules, so each rule is a
count over the table.  Every helper returns a small report DataFrame; column-wise rules of
one table are computed in a single aggregation (one scan), then unpivoted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kettlebell.functions.rules import Rule


def unpivot_counts(agg_row: DataFrame, names: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    """Turn a one-row aggregate with columns ``names`` into one row per name."""
    pairs = F.array(*[F.struct(F.lit(n).alias("k"), F.col(f"`{n}`").cast("long").alias("v")) for n in names])
    return agg_row.select(F.explode(pairs).alias("_p")).select(
        F.col("_p.k").alias(name_col), F.col("_p.v").alias(value_col)
    )


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` holds; 0 for an empty table."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("long")


def not_null_report(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """(table_name, column_name, rule='not_null', violations) for each column; NaN is not NULL."""
    columns = list(columns or df.columns)
    agg = df.agg(*[count_if(F.col(c).isNull()).alias(c) for c in columns])
    return unpivot_counts(agg, columns, "column_name", "violations").select(
        F.lit(table_name).alias("table_name"), "column_name", F.lit("not_null").alias("rule"), "violations"
    )


def rule_report(df: DataFrame, rules: Sequence[Rule], names: Sequence[str] | None = None) -> DataFrame:
    """(rule, violations): non-NULL values breaking each rule, NaN included."""
    names = list(names or [r.column for r in rules])
    agg = df.agg(*[count_if(r.violated()).alias(n) for r, n in zip(rules, names)])
    return unpivot_counts(agg, names, "rule", "violations")


def grouped_counts(df: DataFrame, keys: Sequence[str], rules: Sequence[Rule]) -> DataFrame:
    """What NULL, range and foreign-key reports need, from one scan: for each combination of
    ``keys`` its ``rows``, NULLs by column (``null_<column>``) and broken rules
    (``broken_<column>``)."""
    nulls = [count_if(F.col(c).isNull()).alias(f"null_{c}") for c in df.columns]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), *nulls, *[count_if(r.violated()).alias(f"broken_{r.column}") for r in rules])


def summed_counts(counts: DataFrame, kind: str) -> DataFrame:
    """(column_name, violations) over all groups of ``grouped_counts``; ``kind`` is ``null`` or ``broken``."""
    columns = [c.removeprefix(f"{kind}_") for c in counts.columns if c.startswith(f"{kind}_")]
    total = counts.agg(*[F.coalesce(F.sum(f"{kind}_{c}"), F.lit(0)).alias(c) for c in columns])
    return unpivot_counts(total, columns, "column_name", "violations")


def predicate_report(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """(rule, violations) for named boolean conditions that flag a violating row."""
    names = list(checks)
    agg = df.agg(*[count_if(F.coalesce(checks[n], F.lit(False))).alias(n) for n in names])
    return unpivot_counts(agg, names, "rule", "violations")


def key_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: duplicate_keys (distinct non-NULL keys seen more than once), duplicate_rows
    (rows carrying them) and null_keys (rows with a NULL key part)."""
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).withColumn("_null", any_null)
    dup = ~F.col("_null") & (F.col("_n") > 1)
    return per_key.agg(
        count_if(dup).alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(dup, F.col("_n"))), F.lit(0)).cast("long").alias("duplicate_rows"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
    )


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """One row, ``violations``: non-NULL values of ``column`` occurring more than once."""
    per_value = df.where(F.col(column).isNotNull()).groupBy(column).count().where("count > 1")
    return per_value.agg(F.count(F.lit(1)).cast("long").alias("violations"))


def foreign_key_violations(
    child: DataFrame, cols: Sequence[str], parent: DataFrame, parent_cols: Sequence[str], rows: str | None = None
) -> DataFrame:
    """One row, ``violations``: child rows (repeats included) whose non-NULL key has no parent.

    Child rows are counted per key before the join, so a key with a large share of all rows
    costs one joined row.  Where each child row stands for several, ``rows`` says how many.
    """
    cols, parent_cols = list(cols), list(parent_cols)
    keys = parent.select(*[F.col(p).alias(f"_pk{i}") for i, p in enumerate(parent_cols)]).distinct()
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    named = [F.col(c).alias(f"_pk{i}") for i, c in enumerate(cols)]
    counted = child.where(present).groupBy(*named).agg((F.sum(rows) if rows else F.count(F.lit(1))).alias("_n"))
    orphans = counted.join(keys, [f"_pk{i}" for i in range(len(cols))], "left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations"))
