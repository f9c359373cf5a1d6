"""The Spark plans against the plain DuckDB reference SQL, on delivered data."""

import math
import os

import duckdb
import pytest

from kettlebell import jobs

TABLES = ["workout_log", "gym", "training_type", "gym_offering", "experience_tier", "bmi_band"]

JOBS = {
    "clean_sessions": jobs.clean_sessions,
    "build_member_dimension": jobs.build_member_dimension,
    "load_warehouse": jobs.load_warehouse_fact,
    "type_kpis": jobs.type_kpis,
    "monthly_type_kpis": jobs.monthly_type_kpis,
    "member_kpis": jobs.member_kpis,
}


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _rows(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd-export"])
def folder(request, data_root, tmp_path_factory):
    if request.param == "sf0.01":
        return os.path.join(data_root, "sf0.01")
    # the export with NULLs, repeats and repeated keys, next to clean catalogues
    mixed = tmp_path_factory.mktemp("odd-export")
    os.symlink(os.path.join(data_root, "odd", "workout_log.parquet"), mixed / "workout_log.parquet")
    for t in TABLES[1:]:
        os.symlink(os.path.join(data_root, "sf0.01", f"{t}.parquet"), mixed / f"{t}.parquet")
    return str(mixed)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_duplicate_offering_refuses_load(spark, data_root):
    from kettlebell.plans.validation import LoadRefused

    with pytest.raises(LoadRefused):
        jobs.load_warehouse_fact(spark, os.path.join(data_root, "odd"))
