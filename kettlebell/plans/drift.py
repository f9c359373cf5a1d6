"""How far the values of a new delivery have drifted from those of all earlier ones.

A faulty tracker shows in the distribution of a column long before it breaks a rule.  Each
column is reduced to counts per distinct value and delivery, combined on the map side, and
only these counts are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kettlebell.functions.rounding import DEC0
from kettlebell.operators.materialize import materialize
from kettlebell.operators.numbering import running_sums
from kettlebell.schema import EXPORT, MEASURED_COLUMNS

COMPARED = MEASURED_COLUMNS[1:]
TEXTS = [f.name for f in EXPORT if f.name in COMPARED and f.dataType.simpleString() == "string"]


def _plus(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, columns)


def _gap(new: Column, new_total: Column, old: Column, old_total: Column) -> Column:
    """``|new / new_total - old / old_total|`` times both totals, exactly."""
    new, new_total, old, old_total = (c.cast(DEC0) for c in (new, new_total, old, old_total))
    return F.abs(new * old_total - old * new_total)


def delivery_drift(deliveries: dict[str, DataFrame]) -> DataFrame:
    """One row per column and delivery but the first: shares of NULLs, and ``drift`` from 0 to 1.

    Numbers drift by the greatest difference between the shares of values up to any point
    (NaN is the greatest number); texts by half the summed difference of their shares.  NULLs
    don't take part; without any value on one side, ``drift`` is NULL.
    """
    names = list(deliveries)
    spark = deliveries[names[0]].sparkSession
    rows = reduce(DataFrame.unionByName, (df.select(F.lit(i).alias("_d"), *COMPARED) for i, df in enumerate(deliveries.values())))
    number, text = (lambda c: F.lit(None).cast("double") if c in TEXTS else F.col(c).cast("double")), (lambda c: F.col(c) if c in TEXTS else F.lit(None).cast("string"))
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), number(c).alias("number"), text(c).alias("text")) for c in COMPARED])
    at = [f"_n{i}" for i in range(len(names))]
    counts = materialize(
        rows.select("_d", F.explode(values).alias("_v")).groupBy("_v.column_name", "_v.number", "_v.text").agg(*[F.count_if(F.col("_d") == i).alias(n) for i, n in enumerate(at)])
    )
    known = F.col("number").isNotNull() | F.col("text").isNotNull()
    totals = counts.groupBy("column_name").agg(
        *[F.sum(n).alias(f"{n}_rows") for n in at], *[F.sum(F.when(known, F.col(n)).otherwise(0)).alias(f"{n}_known") for n in at]
    )
    totals = F.broadcast(totals)  # a row for each column

    def sides(i: int, suffix: str = "") -> tuple[Column, Column]:
        return F.col(at[i] + suffix), _plus([F.col(n + suffix) for n in at[:i]])

    def gaps(summary, upto: str) -> list[Column]:
        pairs = [(sides(i, upto), sides(i, "_known")) for i in range(1, len(names))]
        return [summary(_gap(new, new_total, old, old_total)).alias(f"_gap{i}") for i, ((new, old), (new_total, old_total)) in enumerate(pairs, start=1)]

    running = running_sums(counts.where("number is not null"), ["column_name"], ["number"], {f"{n}_upto": n for n in at})
    numbers = running.join(totals, "column_name").groupBy("column_name").agg(*gaps(F.max, "_upto"))
    texts = counts.where("text is not null").join(totals, "column_name").groupBy("column_name").agg(*gaps(lambda c: F.sum(c) / 2, ""))
    doubles = ["column_name", *[F.col(f"_gap{i}").cast("double").alias(f"_gap{i}") for i in range(1, len(names))]]
    found = totals.join(numbers.select(*doubles).unionByName(texts.select(*doubles)), "column_name", "left")
    every = spark.createDataFrame([(c,) for c in COMPARED], "column_name string").join(found, "column_name", "left")

    def null_pct(rows: Column, known: Column) -> Column:
        return F.when(rows > 0, F.lit(100.0) * (rows - known) / rows)

    parts = []
    for i in range(1, len(names)):
        (rows_new, rows_old), (new, old) = sides(i, "_rows"), sides(i, "_known")
        drift = F.when((new > 0) & (old > 0), F.col(f"_gap{i}") / (new.cast("double") * old.cast("double")))
        parts.append(every.select(F.lit(names[i]).alias("delivery"), "column_name", null_pct(rows_new, new).alias("null_pct"), null_pct(rows_old, old).alias("earlier_null_pct"), drift.alias("drift")))
    return reduce(DataFrame.unionByName, parts)
