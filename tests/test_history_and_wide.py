"""Record history, the wide session table and member retention, on rows made up for the tests."""

import datetime as dt

import pytest

from kettlebell.operators.materialize import materialize
from kettlebell.plans import cleaning, history, load, reports, wide
from kettlebell.schema import EXPORT, GYM
from tests.fixtures import T0, catalogues, export_row, golden_export, parse_golden


def test_history_ignores_order_and_repeats_of_deliveries(spark, tmp_path):
    first, other = parse_golden()[:2]
    changed, late = [*first], [*first]
    changed[9], late[9] = float("nan"), None
    day = dt.timedelta(days=1)
    old = [export_row(first, ingested_at=T0), export_row(first, ingested_at=T0), export_row(other, ingested_at=T0)]
    new = [export_row(changed, ingested_at=T0 + day), export_row(late, ingested_at=T0 + day), export_row(first, ingested_at=T0)]
    found = []
    for name, deliveries in (("a", [old, new]), ("b", [new, old, new])):
        for rows in deliveries:
            history.extend_history(spark.createDataFrame(rows, EXPORT), str(tmp_path / name))
        table = history.version_history(spark, str(tmp_path / name))
        found.append(sorted((r.row_id, r.version, r.valid_from, r.valid_to, r.is_current, str(r.calories)) for r in table.collect()))
    assert found[0] == found[1]
    one, two = first[0], other[0]
    assert [f[:2] + f[4:] for f in found[0]] == [(one, 1, False, str(first[9])), (one, 2, True, "None"), (one, 2, True, "nan"), (two, 1, True, str(other[9]))]
    assert found[0][0][3] == T0 + day
    assert sorted(r.version for r in history.as_of(table, T0 + day / 2).collect()) == [1, 1]
    assert sorted(r.version for r in history.as_of(table, T0 + day).collect()) == [1, 2, 2]
    # Rows are dealt out by record and time, never by all their columns.
    shuffles = [line for line in table._jdf.queryExecution().executedPlan().treeString().splitlines() if "hashpartitioning" in line]
    assert shuffles and not any("calories" in line for line in shuffles)


@pytest.fixture(scope="module")
def wh(spark):
    built = load.assemble_warehouse(materialize(cleaning.clean_sessions(golden_export(spark))), catalogues(spark))
    built.fact_session = materialize(built.fact_session)
    return built


def test_wide_table_keeps_each_session_and_prunes_lookups(spark, wh, tmp_path):
    table, path = wide.wide_sessions(wh), str(tmp_path / "wide")
    wide.write_wide_sessions(table, path)
    stored = wide.read_wide_sessions(spark, path, table.schema)
    key = lambda df: sorted(map(tuple, df.collect()))
    assert key(stored) == key(table)
    assert key(stored.select("session_id", "member_id", "calories")) == key(wh.fact_session.select("session_id", "member_id", "calories"))
    row = stored.where("session_id = 1").first()
    assert (row.gender, row.age, row.bmi, row.experience, row.bmi_category, row.month, row.weekday) == ("Male", 40, 30.0, "Advanced", "Obese", 1, 3)
    plan = stored.where("workout_type = 'Cardio' and member_id = 3")._jdf.queryExecution().toString()
    assert "EqualTo(member_id,3)" in plan and "PartitionFilters: [isnotnull(workout_type" in plan


def test_retention_counts_each_member_once_a_month(spark):
    day = dt.date
    sessions = [(1, 1, day(2025, 1, 3)), (1, 1, day(2025, 1, 9)), (1, 1, day(2025, 2, 1)), (1, 2, day(2025, 1, 5)), (1, 3, day(2025, 1, 5)), (2, 4, day(2025, 12, 1)), (2, 4, day(2025, 1, 1))]
    found = reports.member_retention_by_month(spark.createDataFrame(sessions, "gym_id long, member_id long, date date"), spark.createDataFrame([(1, "A", ""), (2, "B", "")], GYM))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:4]) == [
        (1, "A", 2025, 1, 3, 1, 33.33),
        (1, "A", 2025, 2, 1, 0, 0.0),
        (2, "B", 2025, 1, 1, 0, 0.0),
        (2, "B", 2025, 12, 1, None, None),
    ]
