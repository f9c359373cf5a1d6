"""Cleaning, quarantine reasons and the rules that refuse a bad load."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from kettlebell.plans import cleaning, feed, incremental, load, validation
from kettlebell.schema import EXPORT, Warehouse
from tests.fixtures import T0, catalogues, export_row, parse_golden


def _export(spark, rows):
    return spark.createDataFrame(rows, EXPORT)


def test_repeats_corrections_and_ties(spark):
    base = parse_golden()[0]
    later = T0 + dt.timedelta(days=2)
    changed = list(base)
    changed[9] = 999.0
    other = list(base)
    other[9] = 111.0
    rows = [
        export_row(base),                                   # row 1, first version
        export_row(changed, ingested_at=later),              # row 1, correction: wins
        export_row(changed, ingested_at=later),              # exact re-send of the correction
        export_row([2] + base[1:]),
        export_row([2] + base[1:], ingested_at=T0 + dt.timedelta(hours=1)),  # same as first: copy
        export_row([3] + base[1:], ingested_at=later),
        export_row([3] + other[1:], ingested_at=later),      # a different row at the same time
    ]
    export = _export(spark, rows)
    clean = {r.row_id: r for r in cleaning.clean_sessions(export).collect()}
    assert set(clean) == {1, 2}
    assert clean[1].calories == 999.0
    q = sorted((r.row_id, r.reason) for r in cleaning.quarantined_sessions(export).collect())
    assert q == [(1, "superseded"), (3, "ambiguous_repeat"), (3, "ambiguous_repeat")]


def test_first_failing_rule_and_violations(spark):
    base = parse_golden()[0]
    bad_age_and_gender = [10] + [base[1] * 0 + 91, "male"] + base[3:]
    nan_calories = [11] + base[1:9] + [float("nan")] + base[10:]
    null_type = [12] + base[1:10] + [None] + base[11:]
    level_4 = [13] + base[1:14] + [4, base[15]]
    edges_ok = [14, 10] + base[2:8] + [5.0, 0.0] + base[10:]       # age 10, duration 5, calories 0 pass
    export = _export(spark, [export_row(r) for r in (bad_age_and_gender, nan_calories, null_type, level_4, edges_ok)])
    reasons = {r.row_id: r.reason for r in cleaning.quarantined_sessions(export).collect()}
    assert reasons == {10: "age_range", 11: "calories_range", 12: "workout_type_null", 13: "experience_level_range"}
    assert [r.row_id for r in cleaning.clean_sessions(export).collect()] == [14]
    hits = sorted((r.row_id, r.rule, r.value) for r in cleaning.violating_rows(export).collect())
    assert hits == [
        (10, "age_range", "91"),
        (10, "gender_value", "male"),
        (11, "calories_range", "NaN"),
        (12, "workout_type_null", None),
        (13, "experience_level_fk", "4"),
    ]


def test_clean_is_idempotent(spark, sf001):
    from kettlebell.sources.export import read_export_folder

    once = cleaning.clean_sessions(read_export_folder(spark, sf001))
    twice = cleaning.clean_sessions(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


@pytest.fixture(scope="module")
def good(spark):
    from tests.fixtures import golden_export

    cats = catalogues(spark)
    clean = cleaning.clean_sessions(golden_export(spark))
    return load.assemble_warehouse(clean, cats), cats


def _failing(wh):
    return {(r.table_name, r.rule) for r in validation.validate_warehouse(wh).where("violations > 0").collect()}


def test_negative_fixtures_are_caught(spark, good):
    wh, cats = good
    bad_band = wh.dim_bmi_category.withColumn("bmi_max", F.when(F.col("bmi_category_id") == 2, F.lit(18.5)).otherwise(F.col("bmi_max")))
    assert ("dim_bmi_category", "band:bmi_max_gt_min") in _failing(Warehouse(**{**dict(wh.items()), "dim_bmi_category": bad_band}))
    dup_bridge = wh.bridge_gym_type.unionByName(wh.bridge_gym_type.where("gym_id = 1 AND workout_type_id = 1"))
    assert ("bridge_gym_type", "primary_key") in _failing(Warehouse(**{**dict(wh.items()), "bridge_gym_type": dup_bridge}))
    dup_name = wh.dim_gym.withColumn("gym_name", F.when(F.col("gym_id") == 2, F.lit("Gym 01")).otherwise(F.col("gym_name")))
    assert ("dim_gym", "unique:gym_name") in _failing(Warehouse(**{**dict(wh.items()), "dim_gym": dup_name}))
    bad_level = wh.fact_session.withColumn("experience_id", F.lit(4).cast("long"))
    assert ("fact_session", "foreign_key:experience_id") in _failing(Warehouse(**{**dict(wh.items()), "fact_session": bad_level}))
    bad_band_id = wh.fact_session.withColumn("bmi_category_id", F.when(F.col("session_id") == 1, F.lit(99)).otherwise(F.col("bmi_category_id")).cast("long"))
    assert ("fact_session", "foreign_key:bmi_category_id") in _failing(Warehouse(**{**dict(wh.items()), "fact_session": bad_band_id}))
    young = wh.dim_member.withColumn("age", F.lit(9).cast("long"))
    assert ("dim_member", "range:age") in _failing(Warehouse(**{**dict(wh.items()), "dim_member": young}))


def test_gym_without_offerings_fails_the_fact(spark):
    from tests.fixtures import golden_export

    offered = {g: [1, 2, 3, 4] for g in range(1, 6)}
    offered.update({6: [1, 2, 3], 7: [2, 3, 4], 8: [2, 3], 9: [1, 3, 4]})
    cats = catalogues(spark, [(g, t) for g, ts in offered.items() for t in ts])
    clean = cleaning.clean_sessions(golden_export(spark))
    wh = load.assemble_warehouse(clean, cats)
    assert ("fact_session", "not_null:workout_type_id") in _failing(wh)
    with pytest.raises(validation.LoadRefused):
        validation.enforce(validation.validate_warehouse(wh))


def test_refused_write_writes_nothing(spark, good, tmp_path):
    from kettlebell.sources.warehouse_io import write_warehouse

    wh, _ = good
    bad = Warehouse(**{**dict(wh.items()), "fact_session": wh.fact_session.withColumn("calories", F.lit(-1.0))})
    with pytest.raises(validation.LoadRefused):
        write_warehouse(bad, str(tmp_path / "wh"))
    assert not (tmp_path / "wh").exists()


def test_catalogue_checks(spark):
    cats = catalogues(spark)
    assert {r.table_name: r.n for r in validation.seed_catalogues(cats).collect()} == {
        "gym": 10, "training_type": 4, "gym_offering": 34, "experience_tier": 3, "bmi_band": 4,
    }
    broken = catalogues(spark, [(1, 1), (1, 1), (11, 2)])
    with pytest.raises(validation.LoadRefused):
        validation.seed_catalogues(broken)


def test_the_jvm_compiles_the_rules(spark):
    """The JVM interprets methods of more than 8,000 bytes, which is many times slower."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for job in (cleaning.clean_sessions, cleaning.quarantined_sessions, incremental.frontier):
            plan = job(spark.createDataFrame([], EXPORT))._jdf.queryExecution()
            code = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(plan, "codegen")
            assert 0 < max(int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)) <= 8000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_profile_deals_out_values_of_their_own_before_it_remembers_them(spark, monkeypatch):
    monkeypatch.setattr(feed, "VALUES_PER_TASK", 500)
    row = {"row_id": F.col("id"), "recorded_at": F.timestamp_seconds("id"), "ingested_at": F.timestamp_seconds(F.lit(7)), "age": F.col("id") % 5}
    export = spark.range(1000).select(*[row.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in EXPORT.fields])
    profile = feed.column_profile(export)
    got = {r.column_name: r.distinct_values for r in profile.collect()}
    assert got == dict.fromkeys(EXPORT.fieldNames(), 0) | {"row_id": 1000, "recorded_at": 1000, "ingested_at": 1, "age": 5}
    assert "hashpartitioning(k" in (plan := profile._jdf.queryExecution().executedPlan().toString()) and ", 7), REPARTITION_BY_NUM" in plan


def test_only_records_sent_again_are_compared(spark, monkeypatch):
    row = {"row_id": F.greatest(F.col("id"), F.lit(9)), "ingested_at": F.timestamp_seconds("id"), "source_file": F.lit("f")}
    export = spark.range(100).select(*[row.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in EXPORT.fields])
    resolve, compared = cleaning.resolve_repeats, []
    monkeypatch.setattr(cleaning, "resolve_repeats", lambda rows: compared.append(rows.count()) or resolve(rows))
    rejected = sorted((r.row_id, r.reason) for r in cleaning.quarantined_sessions(export).collect())
    assert rejected == sorted([(9, "superseded")] * 9 + [(i, "age_null") for i in range(9, 100)])
    assert compared == [10]
