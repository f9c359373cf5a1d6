"""Drift, recovery, occupancy, cube and correlations against plain versions, on rows made up
for the tests or on the smallest delivery."""

import datetime as dt
import math
import os
import random
from collections import defaultdict
from itertools import combinations

import pytest

from kettlebell import jobs
from kettlebell.operators.numbering import running_sums
from kettlebell.plans import cleaning, correlations, cube, drift, load, occupancy, recovery
from kettlebell.schema import EXPORT, EXPORT_COLUMNS, GYM, PROFILE
from kettlebell.sources.warehouse_io import build_history
from tests.fixtures import T0, catalogues, export_row, golden_export, parse_golden


@pytest.mark.parametrize("slices", [1, 3, 17])
def test_running_sums_of_groups_of_any_size(spark, slices):
    rnd = random.Random(3)
    rows = [("hot" if i % 3 else f"g{i % 5}", i, rnd.randint(-5, 9)) for i in range(600)]
    got = running_sums(spark.createDataFrame(rows, "g string, i long, n long").repartition(5), ["g"], ["i"], {"upto": "n"}, slices).collect()
    expected, sums = {}, defaultdict(int)
    for g, i, n in rows:
        sums[g] += n
        expected[i] = sums[g]
    assert {r.i: r.upto for r in got} == expected and len(got) == 600


def test_drift_equals_a_plain_comparison(spark):
    rnd = random.Random(4)
    base = parse_golden()

    def delivery(n, shift):
        rows = []
        for i in range(n):
            r = list(rnd.choice(base))
            r[1] += shift
            r[9] = rnd.choice([None, float("nan"), 500.0, 1e7, float(rnd.randint(0, 900))])
            r[10] = rnd.choice([None, "Yoga", "yoga", "Cardio"] if shift else ["Yoga", "Cardio"])
            r[11] = None if shift else r[11]
            rows.append(export_row(r))
        return rows

    deliveries = {"a": delivery(50, 0), "b": delivery(70, 100), "c": delivery(30, 3), "d": []}
    got = {(r.delivery, r.column_name): r for r in drift.delivery_drift({n: spark.createDataFrame(r, EXPORT) for n, r in deliveries.items()}).collect()}
    assert len(got) == 3 * 15
    order = lambda v: (math.isnan(v), 0 if math.isnan(v) else v) if not isinstance(v, str) else v
    names = list(deliveries)
    for (name, column), r in got.items():
        at = EXPORT_COLUMNS.index(column)
        new = [x[at] for x in deliveries[name]]
        old = [x[at] for d in names[: names.index(name)] for x in deliveries[d]]
        assert r.null_pct == (pytest.approx(100 * new.count(None) / len(new)) if new else None)
        assert r.earlier_null_pct == pytest.approx(100 * old.count(None) / len(old))
        new, old = ([order(v) for v in side if v is not None] for side in (new, old))
        if not new or not old:
            assert r.drift is None
        elif column in drift.TEXTS:
            assert r.drift == pytest.approx(sum(abs(new.count(v) / len(new) - old.count(v) / len(old)) for v in {*new, *old}) / 2)
        else:
            share = lambda side, v: sum(x <= v for x in side) / len(side)
            assert r.drift == pytest.approx(max(abs(share(new, v) - share(old, v)) for v in {*new, *old}))
    assert got["b", "age"].drift == 1.0


def test_single_faulty_profile_values_are_recovered(spark):
    golden = parse_golden()
    at = EXPORT_COLUMNS.index

    def changed(row, row_id, **values):
        row = [row_id, *row[1:]]
        for c, v in values.items():
            row[at(c)] = v
        return row

    first = golden[0]
    twin = changed(first, 500, height_m=1.9)  # like the first member, but for the height
    odd = [
        changed(first, 600, gender=" male"),
        changed(first, 601, bmi=None),
        changed(first, 602, height_m=18.0),  # two known members have the other five values
        changed(first, 603, gender="M", age=41),  # nobody has the other five
        changed(first, 604, gender=None, calories=None),  # two faults
        changed(first, 605, calories=-1.0),  # not a profile column
        changed(golden[3], 606, fat_pct=float("nan")),
    ]
    rows = [export_row(r) for r in [*golden, twin, *odd]] + [export_row(odd[0])]
    rows += [export_row(changed(first, 600, gender="?"), ingested_at=T0 - dt.timedelta(days=9))]  # an older version
    export = spark.createDataFrame(rows, EXPORT)
    clean = cleaning.clean_sessions(export)
    members = clean.select(*PROFILE).distinct()
    found = recovery.recoverable_sessions(export, members)
    got = {r.row_id: (r.column_name, r.profiles, r[r.column_name]) for r in found.collect()}
    assert got == {600: ("gender", 1, "Male"), 601: ("bmi", 1, 30.0), 602: ("height_m", 2, None), 603: ("gender", 0, None), 606: ("fat_pct", 1, 25.0)}
    after = recovery.recovered_export(export, found)
    assert after.count() == export.count() and after.where("gender = '?'").count() == 1
    again = cleaning.clean_sessions(after)
    assert clean.exceptAll(again).count() == 0
    assert {r.row_id for r in again.exceptAll(clean).collect()} == {600, 601, 606}
    assert again.select(*PROFILE).distinct().count() == members.count()


def test_peak_occupancy_equals_a_plain_count(spark):
    rnd = random.Random(6)
    day = dt.datetime(2025, 3, 1)
    rows = [(rnd.choice([1, 1, 1, 2]), day + dt.timedelta(minutes=rnd.randint(0, 3 * 1440)), rnd.randint(1, 500) / 100) for _ in range(300)]
    rows += [(3, day, 1.0), (3, day + dt.timedelta(hours=1), 1.0), (3, day + dt.timedelta(hours=22), 2.0), (3, None, 1.0), (3, day, 0.0001)]
    gyms = spark.createDataFrame([(g, f"Gym {g}", "") for g in range(1, 5)], GYM)
    sessions = spark.createDataFrame(rows, "gym_id long, recorded_at timestamp, duration_hours double")
    got = {(r.gym_id, r.day): (r.peak_sessions, r.peak_from) for r in occupancy.gym_peak_occupancy(sessions, gyms).collect()}
    spans = [(g, s, s + dt.timedelta(seconds=round(h * 3600))) for g, s, h in rows if s]
    moments = defaultdict(set)
    for g, s, e in spans:
        for n in range(5):
            midnight = day + dt.timedelta(days=n)
            if s < e and s < midnight + dt.timedelta(days=1) and e > midnight:
                moments[g, midnight.date()].add(max(s, midnight))
    expected = {}
    for (g, d), starts in moments.items():
        running = {m: sum(h == g and s <= m < e for h, s, e in spans) for m in starts}
        peak = max(running.values())
        expected[g, d] = peak, min(m for m, n in running.items() if n == peak)
    assert got == expected
    assert got[3, day.date()] == (1, day) and (3, day.date() + dt.timedelta(days=1)) not in got


def test_cube_holds_every_total(spark):
    wh = load.assemble_warehouse(cleaning.clean_sessions(golden_export(spark)), catalogues(spark))
    member = {r.member_id: r.gym_id for r in wh.dim_member.collect()}
    types, levels, bands = ({r[0]: r[1] for r in d.collect()} for d in (wh.dim_workout_type, wh.dim_experience, wh.dim_bmi_category))
    cells = defaultdict(list)
    for r in wh.fact_session.collect():
        key = member[r.member_id], r.date.month, types[r.workout_type_id], levels[r.experience_id], bands[r.bmi_category_id]
        for n in range(6):
            for kept in combinations(range(5), n):
                cells[tuple(v if i in kept else None for i, v in enumerate(key))].append(r)
    got = {tuple(r)[:5]: r for r in cube.session_kpi_cube(wh).collect()}
    assert set(got) == set(cells)
    for key, rows in cells.items():
        r = got[key]
        assert (r.sessions, r.members, r.total_calories) == (len(rows), len({x.member_id for x in rows}), sum(x.calories for x in rows))
        for name, digits in (("calories", 2), ("duration_hours", 2), ("avg_bpm", 1)):
            mean = sum(x[name] for x in rows) / len(rows)
            assert r[name if name == "avg_bpm" else f"avg_{name}"] == pytest.approx(mean, abs=0.5001 * 10**-digits)


def test_rank_correlations_equal_those_of_pandas(spark):
    rnd = random.Random(7)
    rows = [(float(x), float(rnd.randint(0, 9)), -float(x) ** 3, 1e7 if x == 99 else x / 7 + rnd.random() * 5, 4.0) for x in [*range(100), *range(50)]]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double")
    expected = df.toPandas().corr("spearman")
    got = {(r.column_a, r.column_b): r.rank_correlation for r in correlations.rank_correlations(df, list("edcba")).collect()}
    assert set(got) == set(combinations("abcde", 2))
    for (a, b), r in got.items():
        assert r is None if "e" in (a, b) else r == pytest.approx(expected.loc[a, b], abs=1e-12)
    assert got["a", "c"] == -1.0
    assert {r.rank_correlation for r in correlations.rank_correlations(df.limit(0), ["a", "b"]).collect()} == {None}


def test_a_withdrawn_delivery_leaves_no_trace(spark, data_root, tmp_path):
    folder, at = os.path.join(data_root, "sf0.001"), str(tmp_path / "warehouse")
    same = lambda a, b: a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    jobs.store_deliveries(spark, folder, at, jobs.DELIVERIES)
    whole = jobs.read_current_warehouse(spark, at)
    before, after = (jobs.built_warehouse(spark, folder, d) for d in (jobs.DELIVERIES, ("workout_log", "next_log_2")))
    for _ in range(2):  # the second time it is gone already
        changes = jobs.withdraw_delivery(spark, folder, at)
        effects = {r.effect: r["count"] for r in changes.groupBy("effect").count().collect()}
        assert before.clean.count() - effects.get("removed", 0) + effects.get("restored", 0) == after.clean.count()
        assert effects["removed"] > 0 and changes.count() == changes.select("row_id").distinct().count()
        left = jobs.read_current_warehouse(spark, at)
        assert all(same(left.table(name), df) for name, df in after.warehouse.items())
    assert len(build_history(spark, at)) == 2
    kept = before.clean.join(changes, "row_id", "left_anti")
    assert same(kept, after.clean.join(changes, "row_id", "left_anti"))
    jobs.store_deliveries(spark, folder, at, jobs.DELIVERIES)
    assert same(jobs.read_current_warehouse(spark, at).fact_session, whole.fact_session)
