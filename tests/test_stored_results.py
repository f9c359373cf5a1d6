"""Results that later calls find, replace, extend and resume."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kettlebell import jobs
from kettlebell.plans import cleaning, load
from kettlebell.schema import CATALOGUES, EXPORT_COLUMNS
from kettlebell.sources import buckets, warehouse_io
from kettlebell.sources.current import current_version
from kettlebell.streaming import feed


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def delivery(spark, data_root, tmp_path_factory):
    """The smallest delivery, with each export as a folder of three files."""
    source, folder = os.path.join(data_root, "sf0.001"), tmp_path_factory.mktemp("delivery")
    for name in jobs.DELIVERIES:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for name in CATALOGUES:
        os.symlink(f"{source}/{name}.parquet", folder / f"{name}.parquet")
    return str(folder)


def test_streams_take_exports_of_several_files_and_resume(spark, delivery, tmp_path):
    export = jobs.read_session_export(spark, delivery)
    clean = cleaning.clean_sessions(export)
    at = str(tmp_path / "sessions")
    assert same(jobs.stream_validate_sessions(spark, delivery, at), clean)
    stored = current_version(spark, f"{at}/frontier")
    assert same(jobs.stream_daily_type_activity(spark, delivery, at), feed.daily_type_activity(clean))
    assert same(jobs.stream_profile_totals(spark, delivery, at), feed.profile_totals(clean))
    assert current_version(spark, f"{at}/frontier") == stored  # nothing was taken in twice
    rejected = feed.quarantine_table(spark, at)
    known = cleaning.quarantined_sessions(export).where("reason != 'superseded'").select("row_id", "ingested_at", "source_file", F.col("reason").alias("rule"))
    assert rejected.count() > 0 and same(rejected, known.distinct())
    assert same(jobs.stream_session_ingest(spark, delivery, str(tmp_path / "i")), cleaning.current_records(export, with_versions=True))
    late = export.where(F.unix_micros("ingested_at") - F.unix_micros("recorded_at") > 24 * 3_600_000_000)
    for _ in range(2):
        assert jobs.stream_late_record_alerts(spark, delivery, str(tmp_path / "a")).count() == late.count()
        hours = jobs.stream_hourly_ingest_volume(spark, delivery, str(tmp_path / "h"))
        assert hours.agg(F.sum("rows")).first()[0] == export.count()


def test_live_gym_totals_equal_a_batch_build_in_any_order(spark, delivery, tmp_path):
    built = jobs.built_warehouse(spark, delivery, jobs.DELIVERIES)
    known = load.attach_members(built.clean, built.members).where(F.col("workout_type").isin("Cardio", "HIIT", "Strength", "Yoga"))
    expected = {r.gym_id: (r.n, r.c) for r in known.groupBy("gym_id").agg(F.count("*").alias("n"), F.sum("calories").alias("c")).collect()}
    for n, order in enumerate((jobs.DELIVERIES, jobs.DELIVERIES[::-1])):
        at = str(tmp_path / str(n))
        for name in order:
            feed.validate(spark, feed.export_stream(spark, f"{delivery}/{name}.parquet", 3), at, name)
        live = feed.live_gym_kpis(spark, at, built.catalogues.gym).collect()
        assert len(live) == 10 and {r.gym_id: (r.sessions, r.total_calories) for r in live if r.sessions} == expected


def test_growing_parts_of_a_build_are_read_by_column(spark, delivery):
    built = jobs.Built(spark, delivery)
    for table in (built.members, built.warehouse.fact_session):
        assert all(file.endswith(".parquet") for file in table.inputFiles()) and table.inputFiles()


@pytest.mark.parametrize("job, state, merges", [
    ("stream_daily_type_activity", "frontier", 1),
    ("stream_profile_totals", "frontier", 1),
    ("stream_session_ingest", "ledger", 1),
    ("stream_gym_live_kpis", "frontier", 3),
    ("stream_validate_sessions", "frontier", 1),
])
def test_a_backlog_of_files_is_merged_at_once(spark, delivery, tmp_path, job, state, merges):
    assert len(list(Path(delivery, "workout_log.parquet").glob("*.parquet"))) > 1
    getattr(jobs, job)(spark, delivery, str(tmp_path))
    assert len(list((tmp_path / state).glob("v-*"))) == merges


def test_a_small_batch_leaves_other_buckets_alone(spark, tmp_path):
    schema = spark.range(0).schema
    combine = lambda old, new: old.union(new).distinct()
    first = buckets.merge_buckets(spark, str(tmp_path), None, spark.range(1000), "id", schema, combine, buckets=16)
    second = buckets.merge_buckets(spark, str(tmp_path), first, spark.range(1000, 1001), "id", schema, combine)
    files = lambda version: set(buckets.read_buckets(spark, version, "rows", schema).inputFiles())
    assert len(list((tmp_path / os.path.basename(second) / "rows").glob("bucket=*"))) == 1
    assert buckets.read_buckets(spark, first, "rows", schema).count() == 1000
    assert sorted(r.id for r in buckets.read_buckets(spark, second, "rows", schema).collect()) == list(range(1001))
    assert buckets.merge_buckets(spark, str(tmp_path), second, spark.range(0), "id", schema, combine) == second
    assert files(first) < files(second)


def test_a_merge_shuffles_rows_once_and_stores_totals_in_few_files(spark, tmp_path):
    plans = []

    def settle(rows):
        plans.append(rows.groupBy("bucket", "id").count()._jdf.queryExecution().executedPlan().toString())
        return rows.distinct()

    totals = {"totals": lambda rows: rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))}
    schema = spark.range(0).schema
    at = buckets.merge_buckets(spark, str(tmp_path), None, spark.range(1000), "id", schema, lambda old, new: old.union(new), totals, buckets=16, settle=settle)
    assert plans[0].count("Exchange") == 1
    assert len(list((tmp_path / os.path.basename(at) / "totals").rglob("*.parquet"))) < 16
    kept = buckets.read_buckets(spark, at, "totals", T.StructType().add("n", T.LongType()), {1, 2})
    assert kept.count() == 2 and 0 < sum(r.n for r in kept.collect()) < 1000


def test_reports_are_replaced_together(spark, delivery, tmp_path):
    at = str(tmp_path / "warehouse")
    fact = jobs.load_warehouse_fact(spark, delivery, at)
    reports = {r.report: r for r in jobs.publish_reports(spark, delivery, at).collect()}
    assert len(reports) == 12 and len(warehouse_io.build_history(spark, at)) == 1
    for name in ("global_kpis", "type_kpis", "bmi_type_mix", "intensity_mix", "monthly_trend", "gym_leaderboard"):
        assert reports[name].sessions == fact.count()
    assert (reports["gym_offerings"].rows, reports["gym_offerings"].sessions) == (10, None)
    before = current_version(spark, f"{at}/reports")
    failing = {"table_counts": spark.range(1), "global_kpis": spark.range(1).select(F.raise_error(F.lit("stopped")).alias("x"))}
    with pytest.raises(Exception, match="stopped"):
        warehouse_io.publish_reports(spark, failing, f"{at}/reports")
    assert current_version(spark, f"{at}/reports") == before
    assert spark.read.parquet(f"{before}/table_counts").count() == 6


def test_merges_and_lookups_go_on_from_what_is_stored(spark, delivery, tmp_path):
    export = jobs.read_session_export(spark, delivery)
    for _ in range(2):
        current = jobs.upsert_session_corrections(spark, delivery, str(tmp_path / "u"))
        assert same(current.select(*EXPORT_COLUMNS), cleaning.current_records(export))
    wanted = jobs.kpis.member_kpis(jobs.warehouse(spark, delivery)).where("member_id = 5").collect()
    assert jobs.member_lookup(spark, delivery, str(tmp_path / "m"), 5).collect() == wanted
    stored = current_version(spark, str(tmp_path / "m"))
    found = jobs.member_lookup(spark, delivery, str(tmp_path / "m"), 5)
    assert found.collect() == wanted and current_version(spark, str(tmp_path / "m")) == stored
    assert "PushedFilters: [IsNotNull(member_id), EqualTo(member_id,5)]" in found._jdf.queryExecution().toString()
