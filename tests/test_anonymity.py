"""Ranges shared by at least k members, on profiles made up for the test."""

import random
from collections import defaultdict

import pytest

from kettlebell.plans import anonymity
from kettlebell.schema import DIM_MEMBER


@pytest.mark.parametrize("task_rows", [100, 20_000])
def test_groups_are_large_enough_and_cannot_be_cut(spark, task_rows):
    rnd = random.Random(2)
    profiles = {(g, rnd.choice([30, 30, 30, rnd.randint(18, 60)]), rnd.randint(150, 200) / 100, rnd.randint(400, 1200) / 10, 20.0, 25.0) for g in ("Male", "Female") for _ in range(500)}
    profiles |= {("Other", 20 + i, 1.7, 70.0, 20.0, 25.0) for i in range(9)}
    members = {i: p for i, p in enumerate(sorted(profiles), start=1)}
    got = anonymity.anonymous_groups(spark.createDataFrame([(i, 1, *p) for i, p in members.items()], DIM_MEMBER), 10, task_rows).collect()
    assert sorted(r.member_id for r in got) == [i for i, p in members.items() if p[0] != "Other"]
    groups = defaultdict(list)
    for r in got:
        groups[r.group_id].append(r)
    for rows in groups.values():
        inside = [members[r.member_id] for r in rows]
        assert len(rows) >= 10 and len({p[0] for p in inside}) == 1
        for n, c in enumerate(anonymity.BODY, start=1):
            values = [p[n] for p in inside]
            assert {(r[f"{c}_min"], r[f"{c}_max"]) for r in rows} == {(min(values), max(values))}
            assert not any(10 <= sum(x < v for x in values) <= len(values) - 10 for v in values)
