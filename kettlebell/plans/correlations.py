"""Which session measures and body values rise and fall together."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kettlebell.operators.joins import bounded_broadcast
from kettlebell.operators.materialize import materialize
from kettlebell.operators.numbering import running_sums
from kettlebell.plans.wide import MEASURES
from kettlebell.schema import PROFILE

RANKED = sorted([*MEASURES, *[c for c in PROFILE if c != "gender"]])


def rank_correlations(sessions: DataFrame, columns: list[str] = RANKED) -> DataFrame:
    """Spearman's correlation of each pair of ``columns`` over all ``sessions``.

    Equal values share the mean of their ranks.  A column with fewer than two distinct values
    correlates with none (NULL).  ``sessions`` holds no NULL in these columns.

    Ranks are worked out once per distinct value.  Measures are recorded with few digits, so
    these tables are small and are broadcast after a check of their size; a larger one is
    joined by a shuffle.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    counts = sessions.select(F.explode(values).alias("_v")).groupBy("_v.column_name", "_v.value").agg(F.count(F.lit(1)).alias("_n"))
    upto = running_sums(counts, ["column_name"], ["value"], {"_upto": "_n"})
    rows = sessions.count()
    # Twice the distance from the middle rank: a whole number, and zero on average.
    ranks = materialize(upto.select("column_name", "value", (2 * F.col("_upto") - F.col("_n") - F.lit(rows)).cast("double").alias("rank")))
    ranked = sessions.select(*[F.col(c).cast("double").alias(c) for c in columns])
    for c in columns:
        ranked = ranked.join(bounded_broadcast(ranks.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("rank").alias(f"_{c}"))), c)
    pairs = list(combinations(sorted(columns), 2))
    product = lambda a, b: F.sum(F.col(f"_{a}") * F.col(f"_{b}"))
    sums = ranked.agg(*[product(c, c).alias(f"{c}") for c in columns], *[product(a, b).alias(f"{a}*{b}") for a, b in pairs])

    def correlation(a: str, b: str) -> F.Column:
        size = F.sqrt(F.col(a) * F.col(b))
        return F.when(size > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(f"`{a}*{b}`") / size)))

    found = F.array(*[F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), correlation(a, b).alias("rank_correlation")) for a, b in pairs])
    return sums.select(F.explode(found).alias("_p")).select("_p.*")
