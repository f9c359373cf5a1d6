"""Incremental maintenance: merging newly arrived export rows into stored state.

Two stored states, both idempotent under replay (merging the same rows again is a no-op):

* the **frontier** -- per ``row_id`` the greatest and the least distinct row among those
  with the latest ``ingested_at``, and the ``rule`` that keeps it out of the clean table.
  That is all the latest-version rule needs: cleaning the frontier gives exactly what
  cleaning the whole history gives, so an incremental load equals a full refresh.
* the **ledger** -- every distinct row ever delivered, for the current-state table that
  also reports how many distinct versions each ``row_id`` had.

Both are kept in buckets by ``row_id`` (``sources.buckets``): a batch rewrites only the
buckets that it touches.  A reader of the previous state is never disturbed, and a failed
merge leaves the old state in place.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kettlebell.functions.rules import EXPORT_RULES, first_failure
from kettlebell.operators.versions import collapse_crowded
from kettlebell.plans import cleaning, load, validation
from kettlebell.schema import EXPORT, EXPORT_COLUMNS, Catalogues, Warehouse
from kettlebell.sources.buckets import merge_buckets, read_buckets
from kettlebell.sources.current import current_version, newest_switch, switch_version
from kettlebell.sources.warehouse_io import publish_warehouse, read_current_warehouse

FRONTIER = T.StructType([*EXPORT.fields, T.StructField("rule", T.StringType())])


def frontier(rows: DataFrame) -> DataFrame:
    """The latest-version frontier of ``rows``: one or two rows per row_id, each with its
    ``bucket`` and the first rule that it breaks, or null.

    Rules are checked before the aggregation, as in ``cleaning.clean_sessions``.  Rows that have
    not been dealt into buckets count as one.
    """
    if "bucket" not in rows.columns:
        rows = rows.withColumn("bucket", F.lit(0))
    row = F.struct(*EXPORT_COLUMNS, "rule").alias("r")
    agg = rows.withColumn("rule", first_failure(EXPORT_RULES)).groupBy("bucket", "row_id").agg(
        F.max(F.struct(F.col("ingested_at").alias("v"), row)).alias("_hi"),
        F.min(F.struct((-F.unix_micros("ingested_at")).alias("v"), row)).alias("_lo"),
    )
    tied = F.col("_hi.r") != F.col("_lo.r")
    versions = F.when(tied, F.array("_hi.r", "_lo.r")).otherwise(F.array("_hi.r"))
    both = agg.select("bucket", F.explode(versions).alias("_r"), tied.alias("_tied")).select("bucket", "_r.*", "_tied")
    return both.withColumn("rule", F.when(F.col("_tied"), "ambiguous_repeat").otherwise(F.col("rule"))).drop("_tied")


def _both(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.select(*EXPORT_COLUMNS).unionByName(new)


def _merge_frontier(spark: SparkSession, root: str, before: str | None, batch: DataFrame, derived: dict[str, Callable] | None = None) -> str:
    collapse = lambda rows: frontier(rows).select(*EXPORT_COLUMNS)
    new = collapse_crowded(batch.select(*EXPORT_COLUMNS), "row_id", collapse)
    return merge_buckets(spark, root, before, new, "row_id", FRONTIER, _both, derived, settle=frontier)


def merge_frontier(spark: SparkSession, root: str, batch: DataFrame, derived: dict[str, Callable] | None = None) -> DataFrame:
    """Merge ``batch`` into the stored frontier; latest ingested_at wins per row_id.

    Tables ``derived`` from the touched buckets are replaced in the same switch.
    """
    switch_version(spark, root, _merge_frontier(spark, root, current_version(spark, root), batch, derived))
    return read_frontier(spark, root)


def read_frontier(spark: SparkSession, root: str) -> DataFrame:
    """The current frontier under ``root``, with ``rule``; empty if nothing is stored yet."""
    return read_buckets(spark, current_version(spark, root), "rows", FRONTIER)


def clean_rows(state: DataFrame) -> DataFrame:
    """The clean sessions of a frontier, in the export's columns."""
    return state.where(F.col("rule").isNull()).select(*EXPORT_COLUMNS)


def merge_ledger(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the stored ledger of distinct delivered rows."""
    new = collapse_crowded(batch.select(*EXPORT_COLUMNS), "row_id", DataFrame.distinct)
    switch_version(spark, root, merge_buckets(spark, root, current_version(spark, root), new, "row_id", EXPORT, _both, settle=DataFrame.distinct))
    return read_ledger(spark, root)


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_buckets(spark, current_version(spark, root), "rows", EXPORT)


def current_state(ledger: DataFrame) -> DataFrame:
    """Per row_id its latest version (ambiguous ties left out) and ``versions`` seen.

    A ledger holds each distinct row once, so its rows are the versions.
    """
    latest = cleaning.resolve_repeats(ledger).where(~F.col("_ambiguous"))
    return latest.select(*[F.col(f"_latest.{c}").alias(c) for c in EXPORT_COLUMNS], F.col("_rows").cast("long").alias("versions"))


def split_by_ingest(export: DataFrame, cut: str) -> tuple[DataFrame, DataFrame]:
    """Rows ingested up to ``cut`` (an ISO UTC timestamp) and rows after it."""
    t = F.to_timestamp(F.lit(f"{cut}+00:00"))
    return export.where(F.col("ingested_at") <= t), export.where(F.col("ingested_at") > t)


def load_from_export(export: DataFrame, cats: Catalogues) -> Warehouse:
    return _load(cleaning.clean_sessions(export), cats)


def _load(clean: DataFrame, cats: Catalogues) -> Warehouse:
    from kettlebell.operators.materialize import stored

    wh = load.assemble_warehouse(stored(clean), cats)
    wh.fact_session = stored(wh.fact_session)  # validation reads it once per rule
    return wh


def incremental_load(spark: SparkSession, root: str, batch: DataFrame, cats: Catalogues, delivery: str | None = None) -> Warehouse:
    """Merge ``batch`` into the stored sessions, rebuild members and fact, validate, and
    publish a new build.  Returns the published warehouse.

    The merged sessions become current together with the build made from them: a refused or
    interrupted load leaves both as they were.
    """
    newest = newest_switch(spark, root)
    merged = _merge_frontier(spark, os.path.join(root, "sessions"), newest.sessions if newest else None, batch)
    wh = _load(clean_rows(read_buckets(spark, merged, "rows", FRONTIER)), cats)
    validation.enforce(validation.validate_warehouse(wh))
    publish_warehouse(wh, root, validate=False, delivery=delivery, sessions=merged)
    return read_current_warehouse(spark, root)


def member_gym_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Profiles present in both member builds, with old and new ids and gyms."""
    from kettlebell.schema import PROFILE

    old = before.select(*PROFILE, F.col("member_id").alias("old_member_id"), F.col("gym_id").alias("old_gym_id"))
    new = after.select(*PROFILE, F.col("member_id").alias("new_member_id"), F.col("gym_id").alias("new_gym_id"))
    return old.join(new, PROFILE).select(*PROFILE, "old_member_id", "new_member_id", "old_gym_id", "new_gym_id")
