"""Body profiles replaced by ranges that at least ``k`` members share.

Members of one gender are cut in two, again and again, along the column in which they differ
most, as long as both halves keep ``k`` members.  Large groups are cut by grouped aggregates,
one pass for all groups of a level; once a group fits a task, it is finished there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kettlebell.operators.joins import hot_split_join
from kettlebell.operators.materialize import materialize
from kettlebell.plans.load import hot_key_limit
from kettlebell.plans.wide import MEASURES
from kettlebell.schema import PROFILE

BODY = [c for c in PROFILE if c != "gender"]
RANGES = [f"{c}_{end}" for c in BODY for end in ("min", "max")]


def _cut_large_groups(rows: DataFrame, spans: dict[str, float], k: int, task_rows: int) -> DataFrame:
    """Halve every group of more than ``task_rows`` at a median, until none is left.

    At a median m, either ``< m`` or ``<= m`` leaves ``k`` rows on both sides if any cut of the
    column does.  Profiles are distinct, so a large group can always be cut in some column.
    """
    while True:
        rows = materialize(rows)
        middle = [F.percentile_approx(c, 0.5, 1000).alias(f"_m_{c}") for c in BODY]
        width = [((F.max(c) - F.min(c)) / F.lit(spans[c])).alias(f"_w_{c}") for c in BODY]
        large = rows.groupBy("_group").agg(F.count(F.lit(1)).alias("_n"), *middle, *width).where(F.col("_n") > task_rows)
        large = materialize(large)
        if large.isEmpty():
            return rows
        sides = {(c, last): F.col(c) <= F.col(f"_m_{c}") if last else F.col(c) < F.col(f"_m_{c}") for c in BODY for last in (0, 1)}
        counts = rows.join(large, "_group").groupBy("_group").agg(*[F.count_if(side).alias(f"_{c}_{last}") for (c, last), side in sides.items()])
        possible = [
            F.when(F.col(f"_{c}_{last}").between(F.lit(k), F.col("_n") - k), F.struct(F.col(f"_w_{c}").alias("w"), F.lit(c).alias("c"), F.lit(last).alias("last")))
            for c, last in sides
        ]
        cuts = large.join(counts, "_group").select("_group", *[f"_m_{c}" for c in BODY], F.array_max(F.array(*possible)).alias("_cut"))
        low = F.lit(False)
        for (c, last), side in sides.items():
            low = F.when((F.col("_cut.c") == c) & (F.col("_cut.last") == last), side).otherwise(low)
        path = F.when(F.col("_cut").isNull(), F.col("_group")).otherwise(F.concat("_group", F.when(low, "0").otherwise("1")))
        rows = rows.join(cuts, "_group", "left").select("member_id", *PROFILE, path.alias("_group"))


def anonymous_groups(members: DataFrame, k: int = 10, task_rows: int = 20_000) -> DataFrame:
    """``(member_id, group_id, gender)`` and the least and greatest of each body value in the group.

    Every group has at least ``k`` members and can't be cut further.  A gender with fewer is
    left out.  ``group_id`` is the smallest ``member_id`` of the group.
    """
    spans = members.agg(*[(F.max(c) - F.min(c)).cast("double").alias(c) for c in BODY]).first().asDict()
    spans = {c: s or 1.0 for c, s in spans.items()}
    rows = _cut_large_groups(members.select("member_id", *PROFILE, F.col("gender").alias("_group")), spans, k, task_rows)

    def finish(group: pd.DataFrame) -> pd.DataFrame:
        values, ids = group[BODY].to_numpy(float), group["member_id"].to_numpy()
        scale, out = np.array([spans[c] for c in BODY]), []
        waiting = [np.arange(len(ids))] if len(ids) >= k else []
        while waiting:
            at = waiting.pop()
            x = values[at]
            for column in np.argsort(-np.ptp(x, axis=0) / scale, kind="stable"):
                middle = np.sort(x[:, column])[len(at) // 2]
                low = next((s for s in (x[:, column] < middle, x[:, column] <= middle) if k <= s.sum() <= len(at) - k), None)
                if low is not None:
                    waiting += [at[low], at[~low]]
                    break
            else:
                ends = np.stack([x.min(0), x.max(0)], axis=1).ravel()
                out.append(pd.DataFrame({"member_id": ids[at], "group_id": ids[at].min(), "gender": group["gender"].iloc[0], **dict(zip(RANGES, ends))}))
        return pd.concat(out) if out else pd.DataFrame(columns=["member_id", "group_id", "gender", *RANGES])

    types = {c: "long" if c.startswith("age_") else "double" for c in RANGES}
    schema = "member_id long, group_id long, gender string, " + ", ".join(f"{c} {t}" for c, t in types.items())
    return rows.groupBy("_group").applyInPandas(finish, schema)


def anonymous_sessions(fact: DataFrame, types: DataFrame, groups: DataFrame) -> DataFrame:
    """Sessions for publication: type, measures, gender and ranges, and nothing that tells members apart."""
    per_member = fact.groupBy("member_id").agg(F.count(F.lit(1)).alias("_rows"))
    known = groups.drop("group_id").join(per_member, "member_id")
    joined = hot_split_join(fact, known, ["member_id"], "_rows", fact.count(), hot_key_limit(fact.sparkSession))
    return joined.join(F.broadcast(types), "workout_type_id").select("workout_type", *MEASURES, "gender", *RANGES)
