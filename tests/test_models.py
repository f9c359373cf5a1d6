"""Held-out quality of the learned models on delivered data."""

import pytest

from kettlebell import jobs
from kettlebell.plans import load


@pytest.fixture(scope="module")
def typed(spark, sf001):
    b = jobs.built_warehouse(spark, sf001)
    return load.lookup_workout_type(b.clean, b.catalogues.training_type)


def test_member_segments_cover_every_member(spark, sf001):
    seg = jobs.member_segments(spark, sf001)
    kp = jobs.member_kpis(spark, sf001)
    assert seg.count() == kp.count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {1, 2, 3, 4}
