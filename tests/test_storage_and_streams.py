"""Stored builds, incremental merges and streaming restarts."""

import os

import pytest
from pyspark.sql import functions as F

from kettlebell import jobs
from kettlebell.plans import cleaning, incremental
from kettlebell.schema import EXPORT_COLUMNS, FACT_SESSION
from kettlebell.sources.export import read_catalogues, read_export_folder
from kettlebell.streaming import feed


@pytest.fixture(scope="module")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_clustered_fact_round_trip(spark, sf0001, tmp_path):
    from kettlebell.sources.warehouse_io import read_clustered_fact, read_clustered_members, write_clustered_fact

    wh = jobs.warehouse(spark, sf0001)
    write_clustered_fact(wh.fact_session, wh.dim_member, str(tmp_path / "c"), num_partitions=4)
    back = read_clustered_fact(spark, str(tmp_path / "c"))
    assert back.schema == FACT_SESSION
    assert _same(back, wh.fact_session)
    members = read_clustered_members(spark, str(tmp_path / "c"))
    assert _same(members, wh.dim_member)


def test_publish_replaces_older_build(spark, sf0001, tmp_path):
    from kettlebell.sources.warehouse_io import current_build, publish_warehouse, read_current_warehouse

    wh = jobs.warehouse(spark, sf0001)
    first = publish_warehouse(wh, str(tmp_path / "w"))
    second = publish_warehouse(wh, str(tmp_path / "w"))
    assert first != second and current_build(spark, str(tmp_path / "w")) == second
    assert _same(read_current_warehouse(spark, str(tmp_path / "w")).fact_session, wh.fact_session)


def test_incremental_equals_full_refresh(spark, sf0001, tmp_path):
    export = read_export_folder(spark, sf0001)
    cats = read_catalogues(spark, sf0001)
    first, later = incremental.split_by_ingest(export, "2025-07-01 00:00:00")
    root = str(tmp_path / "inc")
    incremental.incremental_load(spark, root, first, cats)
    after = incremental.incremental_load(spark, root, later, cats)
    again = incremental.incremental_load(spark, root, later, cats)
    full = jobs.warehouse(spark, sf0001)
    assert _same(after.fact_session, full.fact_session)
    assert _same(after.dim_member, full.dim_member)
    assert _same(again.fact_session, after.fact_session)


def test_ledger_merge_is_idempotent_and_order_free(spark, sf0001, tmp_path):
    export = read_export_folder(spark, sf0001)
    first, later = incremental.split_by_ingest(export, "2025-07-01 00:00:00")
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    incremental.merge_ledger(spark, a, first)
    forward = incremental.current_state(incremental.merge_ledger(spark, a, later))
    incremental.merge_ledger(spark, b, later)
    incremental.merge_ledger(spark, b, first)
    backward = incremental.current_state(incremental.merge_ledger(spark, b, first))
    whole = cleaning.current_records(export, with_versions=True)
    assert _same(forward, whole) and _same(backward, whole)


def test_stream_restart_gives_the_batch_result(spark, sf0001, tmp_path):
    export = read_export_folder(spark, sf0001)
    src = tmp_path / "src"
    parts = [
        export.where(F.col("ingested_at") < F.lit("2025-05-01")),
        export.where((F.col("ingested_at") >= F.lit("2025-05-01")) & (F.col("ingested_at") < F.lit("2025-09-01"))),
        export.where(F.col("ingested_at") >= F.lit("2025-09-01")),
    ]
    root = str(tmp_path / "state")
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(str(src / f"part{i}"))
    # first run sees two files; the restart sees the third as well
    staged = tmp_path / "feed"
    staged.mkdir()
    for i in range(2):
        name = next(p for p in os.listdir(src / f"part{i}") if p.endswith(".parquet"))
        os.link(src / f"part{i}" / name, staged / f"workout_log-{i}.parquet")
    feed.validate(spark, feed.export_stream(spark, str(staged)), root)
    name = next(p for p in os.listdir(src / "part2") if p.endswith(".parquet"))
    os.link(src / "part2" / name, staged / "workout_log-2.parquet")
    feed.validate(spark, feed.export_stream(spark, str(staged)), root)
    assert _same(feed.clean_table(spark, root).select(*EXPORT_COLUMNS), cleaning.clean_sessions(export))
    daily = feed.live_daily_type_activity(spark, root)
    assert _same(daily, feed.daily_type_activity(cleaning.clean_sessions(export)))
    totals = feed.live_profile_totals(spark, root)
    assert _same(totals, feed.profile_totals(cleaning.clean_sessions(export)))


def test_interrupted_switch_keeps_the_last_version(spark, tmp_path):
    from kettlebell.sources.current import current_version, switch_version

    root = str(tmp_path / "state")
    assert current_version(spark, root) is None
    for n in range(1, 12):
        switch_version(spark, root, f"{root}/v-{n}")
    (tmp_path / "state" / "_current" / "_temporary").mkdir()  # what a stopped writer leaves
    assert current_version(spark, root) == f"{root}/v-11"


def test_load_stores_rejects_and_follows_the_delivery(spark, sf001, tmp_path):
    import shutil

    from kettlebell.schema import CATALOGUES

    for name in CATALOGUES:
        shutil.copy(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    log = spark.read.parquet(f"{sf001}/workout_log.parquet")
    log.where("row_id % 9 = 0").write.parquet(str(tmp_path / "workout_log.parquet"))
    before = jobs.load_warehouse_fact(spark, str(tmp_path)).count()
    log.where("row_id % 9 = 1").write.mode("append").parquet(str(tmp_path / "workout_log.parquet"))
    after = jobs.load_warehouse_fact(spark, str(tmp_path))
    assert 0 < before < after.count() and "build-" in after.inputFiles()[0]
