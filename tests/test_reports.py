"""Analyses and reports on the twelve-row export, with results worked out by hand."""

import datetime as dt

import pytest

from kettlebell.operators.materialize import materialize
from kettlebell.plans import cleaning, kpis, load, reports
from tests.fixtures import catalogues, golden_export


@pytest.fixture(scope="module")
def clean(spark):
    return materialize(cleaning.clean_sessions(golden_export(spark)))


@pytest.fixture(scope="module")
def wh(spark, clean):
    built = load.assemble_warehouse(clean, catalogues(spark))
    built.fact_session = materialize(built.fact_session)
    return built


def rows(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def test_mixes_are_counted_and_ordered(wh):
    assert rows(kpis.bmi_type_mix(wh)) == [
        ("Normal", "Cardio", 3, 533.33),
        ("Normal", "HIIT", 1, 1200.0),
        ("Normal", "Yoga", 1, 450.0),
        ("Obese", "Cardio", 1, 900.0),
        ("Overweight", "Strength", 2, 750.0),
        ("Overweight", "Cardio", 1, 400.0),
        ("Underweight", "Cardio", 2, 750.0),
    ]
    assert rows(kpis.intensity_mix(wh)) == [
        ("Cardio", "High", 3, 633.33),
        ("Cardio", "Low", 2, 600.0),
        ("Cardio", "Moderate", 2, 650.0),
        ("HIIT", "High", 1, 1200.0),
        ("Strength", "Moderate", 2, 750.0),
        ("Yoga", "Moderate", 1, 450.0),
    ]


def test_trend_and_leaderboard_order(wh):
    assert rows(kpis.monthly_trend(wh), "month", "workout_type", "total_calories") == [
        (1, "Cardio", 3500.0),
        (1, "Strength", 1500.0),
        (1, "Yoga", 450.0),
        (2, "Cardio", 900.0),
        (12, "HIIT", 1200.0),
    ]
    board = rows(kpis.gym_leaderboard(wh), "workout_type", "gym_name")
    assert [t for t, _ in board] == sorted(t for t, _ in board)
    assert [g[-2:] for t, g in board if t == "Cardio"] == ["01", "02", "10", "03", "04", "05", "06", "09"]


def test_groupings(wh):
    assert sorted(rows(reports.experience_kpis(wh))) == [
        ("Advanced", 2, 2, 1050.0, 1.75, 4.5),
        ("Beginner", 5, 4, 600.0, 0.83, 2.4),
        ("Intermediate", 4, 4, 612.5, 1.09, 3.5),
    ]
    assert sorted(rows(reports.weekday_type_kpis(wh))) == [
        (0, "Cardio", 2, 1100.0, 550.0),
        (1, "Cardio", 1, 600.0, 600.0),
        (2, "Cardio", 1, 500.0, 500.0),
        (3, "Cardio", 1, 900.0, 900.0),
        (3, "HIIT", 1, 1200.0, 1200.0),
        (3, "Yoga", 1, 450.0, 450.0),
        (4, "Strength", 1, 850.0, 850.0),
        (5, "Strength", 1, 650.0, 650.0),
        (6, "Cardio", 2, 1300.0, 650.0),
    ]
    assert sorted(rows(reports.gender_age_kpis(wh))) == [
        ("Female", 20, 2, 3, 700.0, 18.49),
        ("Female", 30, 2, 2, 500.0, 23.5),
        ("Female", 40, 1, 1, 400.0, 26.4),
        ("Male", 20, 2, 2, 825.0, 22.35),
        ("Male", 30, 2, 2, 750.0, 27.5),
        ("Male", 40, 1, 1, 900.0, 30.0),
    ]


def test_gym_reports(wh):
    monthly = reports.gym_monthly_kpis(wh)
    assert sorted(rows(monthly, "gym_id", "month", "sessions", "active_members", "total_calories", "avg_duration_hours")) == [
        (1, 1, 3, 2, 2100.0, 0.92),
        (2, 1, 1, 1, 500.0, 0.8),
        (2, 2, 1, 1, 500.0, 0.9),
        (3, 2, 1, 1, 400.0, 0.6),
        (4, 12, 1, 1, 1200.0, 2.0),
        (5, 1, 1, 1, 450.0, 1.2),
        (6, 1, 1, 1, 650.0, 1.0),
        (7, 1, 1, 1, 850.0, 1.25),
        (10, 1, 1, 1, 900.0, 1.5),
    ]
    share = {(r.gym_id, r.workout_type): (r.sessions, r.share_pct) for r in reports.type_share_per_gym(wh).collect()}
    assert len(share) == 34
    assert share[1, "Cardio"] == (3, 100.0) and share[1, "Yoga"] == (0, 0.0) and share[8, "HIIT"] == (0, None)


def test_rates_and_running_totals(wh):
    assert sorted(rows(reports.calories_per_hour_by_type(wh))) == [
        ("Cardio", "Normal", 3, 2.45, 653.06),
        ("Cardio", "Obese", 1, 1.5, 600.0),
        ("Cardio", "Overweight", 1, 0.6, 666.67),
        ("Cardio", "Underweight", 2, 2.01, 746.27),
        ("HIIT", "Normal", 1, 2.0, 600.0),
        ("Strength", "Overweight", 2, 2.25, 666.67),
        ("Yoga", "Normal", 1, 1.2, 375.0),
    ]
    assert sorted(rows(reports.running_monthly_calories(wh))) == [
        (2025, 1, "Cardio", 3500.0, 3500.0, 5),
        (2025, 1, "Strength", 1500.0, 1500.0, 2),
        (2025, 1, "Yoga", 450.0, 450.0, 1),
        (2025, 2, "Cardio", 900.0, 4400.0, 7),
        (2025, 12, "HIIT", 1200.0, 1200.0, 1),
    ]


def test_member_reports(wh):
    assert rows(reports.top_members_by_calories(wh, 3).orderBy("rank_position"), "rank_position", "member_id", "total_calories") == [
        (1, 1, 1500.0),
        (2, 6, 1200.0),
        (3, 10, 900.0),
    ]
    span = {r[0]: r[1:] for r in rows(reports.member_activity_span(wh))}
    assert span[1] == (dt.date(2025, 1, 4), dt.date(2025, 1, 5), 2, 1, 2)
    assert span[6] == (dt.date(2025, 12, 31), dt.date(2025, 12, 31), 1, 0, 1)
    assert sorted(rows(reports.sessions_per_member_histogram(wh))) == [(1, 9), (2, 1)]


def test_faults_in_the_measures(wh, clean):
    assert reports.heart_rate_anomalies(wh).count() == 0
    wrong = {r.row_id: r.computed_bmi for r in reports.bmi_consistency(clean).collect()}
    assert set(wrong) == {1, 2, 3, 4, 5, 6, 7, 33, 366, 367}
    assert wrong[1] == 27.78 and wrong[366] == 23.15
