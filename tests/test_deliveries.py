"""Faulty deliveries, and results that must not depend on the session's time zone."""

import datetime as dt
import os

import pytest

from kettlebell import jobs
from kettlebell.operators.quality import foreign_key_violations
from kettlebell.plans import feed
from kettlebell.plans.validation import LoadRefused
from kettlebell.schema import EXPORT
from kettlebell.sources.export import SchemaMismatch, read_session_export
from kettlebell.streaming.feed import daily_type_activity
from tests.fixtures import export_row, golden_export, parse_golden


def test_one_mismatching_file_fails_the_read(spark, tmp_path):
    path, export = str(tmp_path / "log"), golden_export(spark).coalesce(1)
    export.write.parquet(path)
    export.write.mode("append").parquet(path)
    assert read_session_export(spark, path).count() == 24
    export.drop("calories").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_session_export(spark, path)


def test_checks_count_what_reports_refuse(spark, data_root):
    odd = os.path.join(data_root, "odd")
    keys = {r.table_name: r for r in jobs.check_primary_keys(spark, odd).collect()}
    assert keys["gym_offering"].duplicate_keys > 0
    assert jobs.validate_warehouse(spark, odd).where("violations > 0").count() > 0
    assert jobs.session_dates(spark, odd).count() == jobs.clean_sessions(spark, odd).count()
    for refused in (jobs.gym_leaderboard, jobs.load_warehouse_fact):
        with pytest.raises(LoadRefused):
            refused(spark, odd)


def test_orphans_are_counted_by_row(spark):
    child = spark.createDataFrame([(1,), (1,), (2,), (3,), (3,), (None,)], "k long")
    parent = spark.createDataFrame([(2,), (2,), (None,)], "k long")
    assert foreign_key_violations(child, ["k"], parent, ["k"]).first().violations == 4
    assert foreign_key_violations(child.where("false"), ["k"], parent, ["k"]).first().violations == 0


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_days_and_months_are_utc(spark, zone):
    times = [dt.datetime(2025, 3, 1, 2, 0, 0, 5, dt.timezone.utc), dt.datetime(2025, 2, 28, 20, 30, tzinfo=dt.timezone.utc)]
    rows = [export_row(r, t, t + dt.timedelta(days=2)) for r, t in zip(parse_golden(), times)]
    export = spark.createDataFrame(rows, EXPORT)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        late = {str(r.month_start): r.late_1d for r in feed.late_arrival_report(export).collect()}
        days = {str(r.day) for r in daily_type_activity(export).collect()}
        profile = {r.column_name: r for r in feed.column_profile(export).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert late == {"2025-03-01": 1, "2025-02-01": 1}
    assert days == {"2025-03-01", "2025-02-28"}
    seen = profile["recorded_at"]
    assert (seen.min_value, seen.max_value) == ("2025-02-28T20:30:00.000000+00:00", "2025-03-01T02:00:00.000005+00:00")
