"""The warehouse load and reports on a twelve-row export with hand-worked results."""

import datetime as dt

import pytest

from kettlebell.plans import cleaning, kpis, load, validation
from tests.fixtures import catalogues, golden_export


@pytest.fixture(scope="module")
def built(spark):
    export = golden_export(spark)
    cats = catalogues(spark)
    clean = cleaning.clean_sessions(export)
    members = load.build_members(clean)
    wh = load.assemble_warehouse(clean, cats, members)
    return clean, members, wh, cats


def test_members_and_gyms(built):
    _, members, wh, _ = built
    rows = {r.member_id: r for r in wh.dim_member.collect()}
    assert sorted(rows) == list(range(1, 11))
    assert [rows[m].gym_id for m in range(1, 11)] == [1, 1, 2, 2, 3, 4, 5, 6, 7, 10]
    assert rows[1].gender == "Female" and rows[1].age == 20
    assert rows[7].gender == "Male" and rows[7].age == 25


def test_fact_rows(built):
    _, _, wh, _ = built
    fact = {r.session_id: r for r in wh.fact_session.collect()}
    # session: (member, final type id, date, bmi category id)
    expected = {
        1: (10, 1, dt.date(2025, 1, 1), 4),
        2: (9, 3, dt.date(2025, 1, 2), 3),
        3: (8, 3, dt.date(2025, 1, 3), 3),
        4: (1, 1, dt.date(2025, 1, 4), 1),
        5: (1, 1, dt.date(2025, 1, 5), 1),
        6: (2, 1, dt.date(2025, 1, 6), 2),
        7: (3, 1, dt.date(2025, 1, 7), 2),
        32: (4, 1, dt.date(2025, 2, 1), 2),
        33: (5, 1, dt.date(2025, 2, 2), 3),
        365: (6, 2, dt.date(2025, 12, 31), 2),
        366: (7, 4, dt.date(2025, 1, 1), 2),
    }
    assert set(fact) == set(expected)
    for sid, (member, wtype, date, band) in expected.items():
        r = fact[sid]
        assert (r.member_id, r.workout_type_id, r.date, r.bmi_category_id) == (member, wtype, date, band), sid


def test_dropped_unknown_type(built, spark):
    clean, _, _, cats = built
    dropped = load.dropped_sessions(clean, cats.training_type).collect()
    assert [(r.row_id, r.workout_type) for r in dropped] == [(367, "Pilates")]


def test_table_counts_and_global(built):
    _, _, wh, _ = built
    counts = {r.table_name: r.n for r in kpis.table_counts(wh).collect()}
    assert counts == {
        "dim_member": 10, "dim_workout_type": 4, "dim_experience": 3,
        "dim_bmi_category": 4, "dim_calendar": 365, "fact_session": 11,
    }
    g = kpis.global_kpis(wh).first()
    assert (g.sessions, g.total_calories, g.avg_calories, g.avg_duration_hours) == (11, 7550.0, 686.36, 1.09)


def test_type_kpis_order(built):
    _, _, wh, _ = built
    rows = [tuple(r) for r in kpis.type_kpis(wh).collect()]
    assert rows == [
        ("HIIT", 1, 1200.0, 2.0, 165.0),
        ("Strength", 2, 750.0, 1.13, 134.5),
        ("Cardio", 7, 628.57, 0.94, 137.7),
        ("Yoga", 1, 450.0, 1.2, 125.0),
    ]


def test_top_sessions_keep_ties(built):
    _, _, wh, _ = built
    rows = kpis.top_sessions_per_type(wh).collect()
    assert len(rows) == 10
    cardio = [(r.session_id, r.rnk) for r in rows if r.workout_type == "Cardio"]
    assert cardio == [(1, 1), (4, 2), (5, 3), (6, 4), (7, 5), (32, 5)]


def test_monthly_and_intensity(built):
    _, _, wh, _ = built
    months = {(r.month, r.workout_type) for r in kpis.monthly_type_kpis(wh).collect()}
    assert months == {(1, "Cardio"), (1, "Strength"), (1, "Yoga"), (2, "Cardio"), (12, "HIIT")}
    levels = {r.intensity for r in kpis.intensity_mix(wh).collect()}
    assert levels == {"Low", "Moderate", "High"}


def test_sessions_above_mean(built):
    _, _, wh, _ = built
    rows = kpis.sessions_above_type_mean(wh).collect()
    assert [r.session_id for r in rows] == [1, 4, 2, 5, 365, 366, 6, 3, 7, 32, 33]
    assert rows[0].diff_vs_avg == 271.43 and rows[-1].diff_vs_avg == -228.57


def test_member_kpis_half_way_rounding(built):
    _, _, wh, _ = built
    assert kpis.member_kpis(wh).count() == 10
    m1 = kpis.member_lookup(wh, 1).first()
    assert (m1.sessions, m1.total_calories, m1.avg_calories, m1.avg_duration_hours, m1.avg_avg_bpm) == (
        2, 1500.0, 750.0, 1.01, 124.5,
    )


def test_gym_offerings_and_invalid(built):
    _, _, wh, _ = built
    offers = {r.gym_id: r.workout_types_offered_norm for r in kpis.gym_offerings(wh).collect()}
    assert len(offers) == 10 and offers[8] == "HIIT, Strength" and offers[1] == "Cardio, HIIT, Strength, Yoga"
    assert kpis.invalid_sessions(wh).first().invalid_sessions == 0


def test_gym_kpis_zero_fill_and_ranks(built):
    _, _, wh, _ = built
    rows = kpis.gym_type_kpis(wh).collect()
    assert len(rows) == 34
    empty = [r for r in rows if r.sessions == 0]
    assert len(empty) == 26 and all(r.avg_calories_per_session is None and r.members == 0 for r in empty)
    cardio = {r.gym_id: r for r in rows if r.workout_type == "Cardio"}
    assert (cardio[1].sessions, cardio[1].members) == (3, 2)
    assert [cardio[g].rnk_total_calories_in_type for g in (1, 2, 10, 3)] == [1, 2, 3, 4]
    assert [cardio[g].rnk_sessions_in_type for g in (1, 2, 10, 3)] == [1, 2, 3, 3]
    assert {r.rnk_total_calories_in_type for r in cardio.values() if r.sessions == 0} == {5}


def test_validation_passes(built):
    _, _, wh, _ = built
    report = validation.validate_warehouse(wh)
    assert report.where("violations > 0").count() == 0
    names = [(r.table_name, r.rule) for r in report.collect()]
    assert len(names) == len(set(names))
