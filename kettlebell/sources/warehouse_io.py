"""Storing and publishing the warehouse.

* ``write_warehouse`` validates all eight tables first and writes nothing on refusal, then
  overwrites every table as one full refresh.
* ``publish_warehouse`` writes a complete new build into its own folder and only then
  points ``<root>/_current`` at it, so live readers never see a half-written build.
  Earlier builds stay: ``build_history`` lists them, ``read_build`` reads one, and
  ``restore_build`` makes one current again.
* ``publish_reports`` stores a set of report tables and replaces the earlier set at once.
* ``write_clustered_fact`` lays the fact out for lookups by workout type and member.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kettlebell.operators.materialize import checkpoint_dir
from kettlebell.plans.validation import enforce, validate_warehouse
from kettlebell.schema import DIM_MEMBER, FACT_SESSION, WAREHOUSE_SCHEMAS, Warehouse, conform
from kettlebell.sources.current import current_version, newest_switch, switch_version, switches


def shared_location(spark: SparkSession, name: str) -> str:
    """A new, unique folder for ``name`` under the cluster's shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"


def lasting_location(spark: SparkSession, name: str, files: str) -> str:
    """The folder where results ``name`` of a delivery lie unless the caller names another.

    It is the same in every session that shares ``spark.checkpoint.dir``, as long as the
    delivery's files, which ``files`` is a digest of, stay as they are.
    """
    own = checkpoint_dir(spark).rstrip("/")  # a folder of this session inside the shared one
    return f"{os.path.dirname(own)}/kettlebell/{name}-{files}"


def write_warehouse(wh: Warehouse, path: str, validate: bool = True) -> None:
    """Validate, then overwrite the eight tables under ``path/<table>``."""
    if validate:
        enforce(validate_warehouse(wh))
    for name, df in wh.items():
        conform(df, WAREHOUSE_SCHEMAS[name]).write.mode("overwrite").parquet(os.path.join(path, name))


def read_warehouse(spark: SparkSession, path: str) -> Warehouse:
    """The eight tables under ``path``, read with their declared schemas."""
    tables = {}
    for name, schema in WAREHOUSE_SCHEMAS.items():
        df = spark.read.schema(schema).parquet(os.path.join(path, name))
        tables[name] = df.select(*schema.fieldNames())
    return Warehouse(**tables)


def publish_warehouse(wh: Warehouse, root: str, validate: bool = True, delivery: str | None = None, sessions: str | None = None, beside: dict[str, DataFrame] | None = None) -> str:
    """Write a full build into ``root/build-<id>`` and then switch ``root/_current`` to it.

    Tables ``beside`` the eight, such as rejected records, are stored with the build.
    """
    spark = wh.fact_session.sparkSession
    build = os.path.join(root, f"build-{uuid.uuid4().hex}")
    write_warehouse(wh, build, validate)
    for name, table in (beside or {}).items():
        table.write.parquet(os.path.join(build, name))
    earlier = switches(spark, root)
    number = (earlier.agg(F.max("build")).first()[0] or 0) + 1 if earlier else 1
    switch_version(spark, root, build, number, delivery, sessions)
    return build


def current_build(spark: SparkSession, root: str) -> str:
    build = current_version(spark, root)
    if build is None:
        raise FileNotFoundError(f"no warehouse is stored under {root}")
    return build


def build_history(spark: SparkSession, root: str) -> list[Row]:
    """``(build, delivery, path, sessions, is_current)`` of each build, oldest first."""
    found, newest = switches(spark, root), newest_switch(spark, root)
    if found is None:
        return []
    builds = found.select("build", "delivery", "path", "sessions").distinct().orderBy("build")
    return builds.withColumn("is_current", F.col("path") == newest.path).collect()


def _build(spark: SparkSession, root: str, build: int) -> Row:
    found = [b for b in build_history(spark, root) if b.build == build]
    if not found:
        raise FileNotFoundError(f"build {build} is not stored under {root}")
    return found[0]


def read_build(spark: SparkSession, root: str, build: int) -> Warehouse:
    """The eight tables of an earlier build."""
    return read_warehouse(spark, _build(spark, root, build).path)


def restore_build(spark: SparkSession, root: str, build: int) -> None:
    """Make an earlier build, and the sessions it was made from, current again."""
    old = _build(spark, root, build)
    switch_version(spark, root, old.path, old.build, old.delivery, old.sessions)


def publish_reports(spark: SparkSession, reports: dict[str, DataFrame], root: str) -> str:
    """Store ``reports`` by name under ``root`` and replace the earlier ones together.

    All are written before any is replaced: if one fails, the earlier set stays in force.
    """
    path = os.path.join(root, f"reports-{uuid.uuid4().hex}")
    for name, report in reports.items():
        report.write.parquet(os.path.join(path, name))
    switch_version(spark, root, path)
    return path


def read_current_warehouse(spark: SparkSession, root: str) -> Warehouse:
    return read_warehouse(spark, current_build(spark, root))


def write_clustered_fact(fact: DataFrame, members: DataFrame, path: str, num_partitions: int | None = None) -> None:
    """Fact partitioned by ``workout_type_id`` with files sorted by member (Parquet min/max
    statistics then prune lookups by member); members sorted by gym.

    The range partitioning includes ``session_id`` so a member owning many sessions is
    split over several writer tasks instead of one.
    """
    spark = fact.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    (
        fact.repartitionByRange(n, "workout_type_id", "member_id", "session_id")
        .sortWithinPartitions("workout_type_id", "member_id", "session_id")
        .write.mode("overwrite")
        .partitionBy("workout_type_id")
        .parquet(os.path.join(path, "fact_session"))
    )
    (
        conform(members, DIM_MEMBER)
        .repartitionByRange(n, "gym_id", "member_id")
        .sortWithinPartitions("gym_id", "member_id")
        .write.mode("overwrite")
        .parquet(os.path.join(path, "dim_member"))
    )


def read_clustered_fact(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.schema(FACT_SESSION).parquet(os.path.join(path, "fact_session"))
    return df.select(*FACT_SESSION.fieldNames())


def read_clustered_members(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DIM_MEMBER).parquet(os.path.join(path, "dim_member")).select(*DIM_MEMBER.fieldNames())


VIEW_NAMES = {
    "vw_monthly_type_kpis": "monthly_type_kpis",
    "vw_gym_kpis": "gym_type_kpis",
    "vw_member_kpis": "member_kpis",
}


def register_views(wh: Warehouse) -> list[str]:
    """Expose the eight tables and the three KPI views to SQL; re-registering replaces."""
    from kettlebell.plans import kpis

    names = []
    for name, df in wh.items():
        df.createOrReplaceTempView(name)
        names.append(name)
    for view, fn in VIEW_NAMES.items():
        getattr(kpis, fn)(wh).createOrReplaceTempView(view)
        names.append(view)
    return names


def registered_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """(name, n): row count of each registered name, read back through SQL."""
    parts = [spark.sql(f"SELECT '{n}' AS name, COUNT(*) AS n FROM {n}") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("name", F.col("n").cast("long"))
