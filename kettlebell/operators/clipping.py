"""Iterative sigma clipping per group, with exact drop decisions.

Each round is one aggregation over the rows still kept: per group the count n, the sum S
and the sum of squares Q of the value in integer units.  A row is dropped when
``|x - mean| > k * sd`` with the population standard deviation, which for integers is
exactly ``(n*x - S)^2 > k^2 * (n*Q - S^2)`` -- no floating-point borderline cases.  Only
the per-group statistics (one row per group) come back to the driver between rounds; the
rows stay distributed and the kept set is cut from lineage every few rounds.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from kettlebell.functions.rounding import DEC0, units
from kettlebell.operators.materialize import materialize


def _keep_condition(group: str, x: Column, stats: dict, k: int) -> Column:
    cond = None
    for g, (n, s, q) in stats.items():
        n_, s_, q_ = (F.lit(Decimal(v)).cast(DEC0) for v in (n, s, q))
        lhs = (n_ * x - s_) * (n_ * x - s_)
        rhs = F.lit(k * k).cast(DEC0) * (n_ * q_ - s_ * s_)
        keep = lhs <= rhs
        branch = F.col(group) == F.lit(g)
        cond = F.when(branch, keep) if cond is None else cond.when(branch, keep)
    return cond.otherwise(F.lit(True))


def sigma_clip(df: DataFrame, group: str, value: str, scale: int = 0, k: int = 3, checkpoint_every: int = 5) -> DataFrame:
    """Per group: initial rows, kept rows, rounds run, and S, Q of the kept rows.

    A group stops at the first round that drops nothing; rounds counts that last round.
    Returns columns group, sessions, kept, rounds, _s, _q (sums in units of ``scale``).
    """
    big = DecimalType(38, 0)
    x = units(value, scale)
    kept = df.select(F.col(group), x.alias("_x"))
    active: dict = {}
    initial: dict = {}
    finished: dict = {}
    rounds = 0
    while True:
        rounds += 1
        stats = (
            kept.groupBy(group)
            .agg(
                F.count(F.lit(1)).alias("n"),
                F.sum("_x").cast(big).alias("s"),
                F.sum(F.col("_x") * F.col("_x")).cast(big).alias("q"),
            )
            .collect()
        )
        current = {r[group]: (int(r["n"]), int(r["s"]), int(r["q"])) for r in stats if r[group] not in finished}
        if rounds == 1:
            initial = {g: v[0] for g, v in current.items()}
        for g, v in current.items():
            if g in active and active[g][0][0] == v[0]:
                finished[g] = (active[g][0], active[g][1])
        still = {g: v for g, v in current.items() if g not in finished}
        if not still:
            break
        for g, v in still.items():
            active[g] = (v, rounds)
        kept = kept.where(_keep_condition(group, F.col("_x"), {g: v for g, v in still.items()}, k))
        if rounds % checkpoint_every == 0:
            kept = materialize(kept)
    rows = [(g, initial[g], v[0], r, Decimal(v[1]), Decimal(v[2])) for g, (v, r) in finished.items()]
    schema = f"{group} long, sessions long, kept long, rounds long, _s decimal(38,0), _q decimal(38,0)"
    return df.sparkSession.createDataFrame(rows, schema)
