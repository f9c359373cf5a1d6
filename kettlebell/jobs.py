"""Runnable jobs: each takes a SparkSession and a delivery folder (the export
``workout_log.parquet`` and the five catalogues) and returns a DataFrame.

Most reports need the built warehouse.  ``built_warehouse`` keeps one build per session and
folder.  Each part is built when first asked for -- clean sessions and the fact are
stored in the shared checkpoint folder, members by the numbering step -- and later
reports in the same session reuse it, as reports would read a stored warehouse.

Jobs that store results take the folder for them as ``location``.  Called again with the same
one, they replace, extend or resume what lies there.  Without it, results go to a folder in
the cluster's shared one that later sessions find again while the delivery stays the same.

Reports refuse a delivery whose catalogues break a rule.  Checks count what is wrong with it
instead, and jobs on the sessions alone do not look at the catalogues.
"""

from __future__ import annotations

import os
from functools import cached_property, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kettlebell.operators.materialize import materialize, stored
from kettlebell.plans import cleaning, kpis, load, validation
from kettlebell.schema import Catalogues, Warehouse
from kettlebell.sources.export import CATALOGUES, read_catalogues, read_export_folder, read_session_export as read_export, table_path
from kettlebell.sources.warehouse_io import lasting_location, publish_warehouse, read_current_warehouse, shared_location

#: An export and the two deliveries that follow it.
DELIVERIES = ("workout_log", "next_log_1", "next_log_2")


class Built:
    """The parts of one build, from one or more deliveries taken as one export."""

    def __init__(self, spark: SparkSession, folder: str, deliveries: tuple[str, ...] = DELIVERIES[:1]):
        self._spark, self._folder, self._deliveries = spark, folder, deliveries

    @cached_property
    def export(self) -> DataFrame:
        return reduce(DataFrame.unionByName, (read_export(self._spark, table_path(self._folder, d)) for d in self._deliveries))

    @cached_property
    def catalogues(self) -> Catalogues:
        return read_catalogues(self._spark, self._folder)

    @cached_property
    def clean(self) -> DataFrame:
        # A checkpoint keeps the partitions, on which the trees of the learned models depend.
        return materialize(cleaning.clean_sessions(self.export))

    @cached_property
    def members(self) -> DataFrame:
        return load.build_members(self.clean)

    @cached_property
    def warehouse(self) -> Warehouse:
        """All eight tables, whether or not they satisfy the table rules."""
        wh = load.assemble_warehouse(self.clean, self.catalogues, self.members)
        wh.fact_session = stored(wh.fact_session)
        return wh

    @cached_property
    def accepted(self) -> Warehouse:
        """The warehouse of a delivery whose catalogues satisfy every rule."""
        validation.enforce(validation.catalogue_checks(self.catalogues))
        return self.warehouse


_BUILDS: dict[tuple, tuple[str, Built]] = {}


def inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, Catalogues]:
    return read_export_folder(spark, folder), read_catalogues(spark, folder)


def delivered_files(spark: SparkSession, folder: str, deliveries: tuple[str, ...] = DELIVERIES[:1]) -> str:
    """A digest of the path, size and time of each file that a build reads; none is opened."""
    paths = [table_path(folder, name) for name in (*deliveries, *CATALOGUES)]
    files = spark.read.format("binaryFile").load(paths).select(F.xxhash64("path", "length", "modificationTime").alias("file"))
    n, mixed = files.agg(F.count(F.lit(1)), F.bit_xor("file")).first()
    return f"{n}-{mixed % 2**64:016x}"


def built_warehouse(spark: SparkSession, folder: str, deliveries: tuple[str, ...] = DELIVERIES[:1]) -> Built:
    """The warehouse built from ``folder``; built anew when a file of the delivery changes."""
    key, files = (spark.sparkContext.applicationId, folder, deliveries), delivered_files(spark, folder, deliveries)
    if key not in _BUILDS or _BUILDS[key][0] != files:
        _BUILDS[key] = files, Built(spark, folder, deliveries)
    return _BUILDS[key][1]


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    return built_warehouse(spark, folder).accepted


def _place(spark: SparkSession, name: str, folder: str, location: str | None, deliveries: tuple[str, ...] = DELIVERIES[:1]) -> str:
    return location or lasting_location(spark, name, delivered_files(spark, folder, deliveries))


def _replace_table(spark: SparkSession, table: DataFrame, location: str) -> DataFrame:
    """Store ``table`` under ``location``, make it the current version there, and read it back."""
    from kettlebell.sources.current import switch_version

    path = os.path.join(location, f"v-{uuid4().hex}")
    table.write.parquet(path)
    switch_version(spark, location, path)
    return spark.read.schema(table.schema).parquet(path)


# ---- cleaning ------------------------------------------------------------------------


def read_session_export(spark: SparkSession, folder: str) -> DataFrame:
    return read_export_folder(spark, folder)


def clean_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_sessions(read_export_folder(spark, folder))


def quarantined_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.quarantined_sessions(read_export_folder(spark, folder))


def violating_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.violating_rows(read_export_folder(spark, folder))


# ---- load steps ----------------------------------------------------------------------


def build_member_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return load.member_dimension(built_warehouse(spark, folder).members)


def assign_member_ids(spark: SparkSession, folder: str) -> DataFrame:
    b = built_warehouse(spark, folder)
    return load.assign_member_ids(b.clean, b.members)


def allocate_member_gyms(spark: SparkSession, folder: str) -> DataFrame:
    return built_warehouse(spark, folder).members.select("member_id", "gym_id")


def lookup_workout_type(spark: SparkSession, folder: str) -> DataFrame:
    b = built_warehouse(spark, folder)
    return load.lookup_workout_type(b.clean, b.catalogues.training_type).select("row_id", "raw_type_id")


def dropped_sessions(spark: SparkSession, folder: str) -> DataFrame:
    b = built_warehouse(spark, folder)
    return load.dropped_sessions(b.clean, b.catalogues.training_type)


def classify_bmi_band(spark: SparkSession, folder: str) -> DataFrame:
    b = built_warehouse(spark, folder)
    return load.classify_bmi(b.clean.select("row_id", "bmi"), b.catalogues.bmi_band).select(
        "row_id", "bmi", "bmi_category_id", "bmi_category"
    )


def remap_disallowed_types(spark: SparkSession, folder: str) -> DataFrame:
    b = built_warehouse(spark, folder)
    return load.remapped_sessions(b.clean, b.members, b.catalogues)


def session_dates(spark: SparkSession, folder: str) -> DataFrame:
    from kettlebell.functions.dates import cyclic_date

    b = built_warehouse(spark, folder)
    return b.clean.select("row_id", cyclic_date("row_id").alias("date"))


def seed_catalogues(spark: SparkSession, folder: str) -> DataFrame:
    return validation.seed_catalogues(read_catalogues(spark, folder))


def build_fact_sessions(spark: SparkSession, folder: str) -> DataFrame:
    b = built_warehouse(spark, folder)
    return load.build_fact(b.clean, b.members, b.catalogues)


def _store_build(b: Built, location: str, delivery: str) -> None:
    """Validate all eight tables, then store them with their rejects and publish them together."""
    validation.enforce(validation.catalogue_checks(b.catalogues))
    validation.enforce(validation.validate_warehouse(b.warehouse))
    rejected = stored(cleaning.quarantined_sessions(b.export))
    beside = {
        "quarantine": rejected,
        "rejected_rule_counts": cleaning.rejected_rule_counts(rejected),
        "dropped_sessions": load.dropped_sessions(b.clean, b.catalogues.training_type),
    }
    publish_warehouse(b.warehouse, location, validate=False, delivery=delivery, beside=beside)


def load_warehouse_fact(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Full refresh of the warehouse at ``location``; returns the stored fact.

    All eight tables are validated before anything is written.  Rejected records, their count
    per rule and sessions of unknown type are stored with them.  The build before stays in
    force until the new one is complete.
    """
    location = _place(spark, "warehouse", folder, location)
    _store_build(built_warehouse(spark, folder), location, DELIVERIES[0])
    return read_current_warehouse(spark, location).fact_session


def stored_warehouse(spark: SparkSession, folder: str, location: str | None = None) -> Warehouse:
    """The warehouse stored at ``location``; loaded first if there is none."""
    from kettlebell.sources.current import current_version

    location = _place(spark, "warehouse", folder, location)
    if current_version(spark, location) is None:
        load_warehouse_fact(spark, folder, location)
    return read_current_warehouse(spark, location)


def publish_reports(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Run the twelve analyses over the stored warehouse and replace their tables together."""
    from kettlebell.plans.published import published_reports
    from kettlebell.sources import warehouse_io

    location = _place(spark, "warehouse", folder, location)
    wh = stored_warehouse(spark, folder, location)
    path = warehouse_io.publish_reports(spark, {name: report(wh) for name, report in kpis.ANALYSES.items()}, os.path.join(location, "reports"))
    return published_reports(spark, path)


def warehouse_build_history(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Take in the export and the two deliveries after it, each as a new build, and list all builds."""
    from kettlebell.plans.published import build_totals
    from kettlebell.sources.warehouse_io import build_history

    location = _place(spark, "builds", folder, location, DELIVERIES)
    for n, delivery in enumerate(DELIVERIES, start=1):
        if delivery not in {b.delivery for b in build_history(spark, location)}:
            _store_build(built_warehouse(spark, folder, DELIVERIES[:n]), location, delivery)
    return build_totals(spark, location)


def store_deliveries(spark: SparkSession, folder: str, location: str, deliveries: tuple[str, ...]) -> None:
    """Make the warehouse of these deliveries, taken as one export, the current one at
    ``location``; nothing is done if it is that already."""
    from kettlebell.sources.current import newest_switch

    newest, taken = newest_switch(spark, location), "+".join(deliveries)
    if newest is None or newest.delivery != taken:
        _store_build(built_warehouse(spark, folder, deliveries), location, taken)


def withdraw_delivery(spark: SparkSession, folder: str, location: str | None = None, withdrawn: str = "next_log_1") -> DataFrame:
    """Take a faulty delivery back out of the warehouse at ``location``, as if it had never
    arrived, and list the sessions that this changes.

    The warehouse is rebuilt from the others, since members and their gyms depend on every
    session.  ``store_deliveries`` takes the delivery in again.
    """
    from kettlebell.plans.differences import withdrawn_sessions

    location = _place(spark, "withdrawals", folder, location, DELIVERIES)
    remaining = tuple(d for d in DELIVERIES if d != withdrawn)
    store_deliveries(spark, folder, location, remaining)
    before, after = built_warehouse(spark, folder, DELIVERIES), built_warehouse(spark, folder, remaining)
    return withdrawn_sessions(before.clean, after.clean, read_export(spark, table_path(folder, withdrawn)))


def compare_warehouse_builds(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """What the two later deliveries change in each table, before their build replaces anything.

    The changed rows are stored at ``location``, a table for each of the eight.
    """
    from kettlebell.plans import differences
    from kettlebell.sources.warehouse_io import publish_reports as publish

    old, new = built_warehouse(spark, folder).accepted, built_warehouse(spark, folder, DELIVERIES).accepted
    path = publish(spark, {table: differences.changed_rows(old, new, table) for table, _ in old.items()}, _place(spark, "build_changes", folder, location, DELIVERIES))
    return differences.summary(old, new, {table: spark.read.parquet(os.path.join(path, table)) for table, _ in old.items()})


# ---- views and analyses --------------------------------------------------------------


def monthly_type_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.monthly_type_kpis(warehouse(spark, folder))


def gym_type_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.gym_type_kpis(warehouse(spark, folder))


def member_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.member_kpis(warehouse(spark, folder))


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.table_counts(warehouse(spark, folder))


def global_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.global_kpis(warehouse(spark, folder))


def type_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.type_kpis(warehouse(spark, folder))


def bmi_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.bmi_type_mix(warehouse(spark, folder))


def intensity_mix(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.intensity_mix(warehouse(spark, folder))


def top_sessions_per_type(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.top_sessions_per_type(warehouse(spark, folder))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.monthly_trend(warehouse(spark, folder))


def sessions_above_type_mean(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.sessions_above_type_mean(warehouse(spark, folder))


def member_lookup(spark: SparkSession, folder: str, location: str | None = None, member_id: int = 1) -> DataFrame:
    """Reads the fact laid out by member, so that a lookup opens the few parts that hold the member."""
    from kettlebell.sources.warehouse_io import read_clustered_fact, read_clustered_members

    path = _clustered(spark, folder, location, anew=False)
    dims = load.catalogue_dimensions(spark, read_catalogues(spark, folder))
    return kpis.member_lookup(Warehouse(fact_session=read_clustered_fact(spark, path), dim_member=read_clustered_members(spark, path), **dims), member_id)


def gym_offerings(spark: SparkSession, folder: str) -> DataFrame:
    wh = load.catalogue_dimensions(spark, read_catalogues(spark, folder))
    return kpis.gym_offerings(_dims_only(wh))


def invalid_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.invalid_sessions(warehouse(spark, folder))


def gym_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.gym_leaderboard(warehouse(spark, folder))


def _dims_only(dims: dict[str, DataFrame]) -> Warehouse:
    return Warehouse(dim_member=None, fact_session=None, **dims)


# ---- checks --------------------------------------------------------------------------


def validate_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return validation.validate_warehouse(built_warehouse(spark, folder).warehouse)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    b = built_warehouse(spark, folder)
    return validation.check_not_null(b.export, b.catalogues, b.warehouse)


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return validation.check_ranges(read_export_folder(spark, folder))


def check_allowed_values(spark: SparkSession, folder: str) -> DataFrame:
    export, cats = inputs(spark, folder)
    return validation.check_allowed_values(export, cats)


def check_band_order(spark: SparkSession, folder: str) -> DataFrame:
    return validation.check_band_order(read_catalogues(spark, folder).bmi_band)


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    b = built_warehouse(spark, folder)
    return validation.check_primary_keys(b.export, b.catalogues, b.warehouse)


def check_unique_names(spark: SparkSession, folder: str) -> DataFrame:
    return validation.check_unique_names(read_catalogues(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    b = built_warehouse(spark, folder)
    return validation.check_foreign_keys(b.export, b.catalogues, b.warehouse)


# ---- further reports ---------------------------------------------------------------


def _reports():
    from kettlebell.plans import reports

    return reports


def experience_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return _reports().experience_kpis(warehouse(spark, folder))


def weekday_type_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return _reports().weekday_type_kpis(warehouse(spark, folder))


def gym_monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return _reports().gym_monthly_kpis(warehouse(spark, folder))


def _sessions_of_members(b: Built) -> DataFrame:
    """The records behind the fact's sessions, with their members and gyms.

    Members of a gym count whatever it offers, so the offerings are not read.
    """
    typed = load.lookup_workout_type(b.clean, b.catalogues.training_type)
    banded = load.classify_bmi(typed, b.catalogues.bmi_band.select("bmi_category_id", "bmi_min", "bmi_max"))
    return load.attach_members(banded, b.members)


def member_retention_by_month(spark: SparkSession, folder: str) -> DataFrame:
    from kettlebell.functions.dates import cyclic_date

    b = built_warehouse(spark, folder)
    sessions = _sessions_of_members(b).withColumn("date", cyclic_date("row_id"))
    return _reports().member_retention_by_month(sessions, b.catalogues.gym)


def gym_peak_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    from kettlebell.plans import occupancy

    b = built_warehouse(spark, folder)
    return occupancy.gym_peak_occupancy(_sessions_of_members(b), b.catalogues.gym)


def measure_correlations(spark: SparkSession, folder: str) -> DataFrame:
    from kettlebell.plans.correlations import rank_correlations
    from kettlebell.plans.wide import wide_sessions

    return rank_correlations(stored(wide_sessions(warehouse(spark, folder))))


def anonymise_members(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Sessions without anything that singles out a member are stored at ``location``."""
    from kettlebell.plans import anonymity

    wh = warehouse(spark, folder)
    groups = materialize(anonymity.anonymous_groups(wh.dim_member))
    _replace_table(spark, anonymity.anonymous_sessions(wh.fact_session, wh.dim_workout_type, groups), _place(spark, "anonymous_sessions", folder, location))
    return groups


def session_kpi_cube(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """The cube is stored at ``location``, where dashboards read it; a new one replaces it."""
    from kettlebell.plans import cube

    return _replace_table(spark, cube.session_kpi_cube(warehouse(spark, folder)).coalesce(1), _place(spark, "kpi_cube", folder, location))


def gender_age_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return _reports().gender_age_kpis(warehouse(spark, folder))


def top_members_by_calories(spark: SparkSession, folder: str) -> DataFrame:
    return _reports().top_members_by_calories(warehouse(spark, folder))


def heart_rate_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return _reports().heart_rate_anomalies(warehouse(spark, folder))


def calories_per_hour_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return _reports().calories_per_hour_by_type(warehouse(spark, folder))


def type_share_per_gym(spark: SparkSession, folder: str) -> DataFrame:
    return _reports().type_share_per_gym(warehouse(spark, folder))


def member_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    return _reports().member_activity_span(warehouse(spark, folder))


def running_monthly_calories(spark: SparkSession, folder: str) -> DataFrame:
    return _reports().running_monthly_calories(warehouse(spark, folder))


def member_calorie_deciles(spark: SparkSession, folder: str) -> DataFrame:
    return _reports().member_calorie_deciles(warehouse(spark, folder))


def sessions_per_member_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return _reports().sessions_per_member_histogram(warehouse(spark, folder))


def sigma_clip_calories(spark: SparkSession, folder: str) -> DataFrame:
    return _reports().sigma_clip_calories(warehouse(spark, folder))


def remap_audit(spark: SparkSession, folder: str) -> DataFrame:
    b = built_warehouse(spark, folder)
    remapped = load.remapped_sessions(b.clean, b.members, b.catalogues)
    return _reports().remap_audit(remapped, b.catalogues.training_type)


def bmi_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return _reports().bmi_consistency(built_warehouse(spark, folder).clean)


# ---- export feed reports -------------------------------------------------------------


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    from kettlebell.plans import feed

    return feed.column_profile(read_export_folder(spark, folder))


def repeated_records_report(spark: SparkSession, folder: str) -> DataFrame:
    from kettlebell.plans import feed

    return feed.repeated_records_report(read_export_folder(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    from kettlebell.plans import feed

    return feed.late_arrival_report(read_export_folder(spark, folder))


def source_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    from kettlebell.plans import feed

    export, cats = inputs(spark, folder)
    return feed.source_file_quality(export, cats.training_type)


def standardise_session_text(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """What each delivered gender and workout type spells; the export with standard names in
    place is stored at ``location``."""
    from kettlebell.plans import spellings

    export = read_export_folder(spark, folder)
    names = {"gender": spark.createDataFrame([(g,) for g in spellings.GENDERS], "name string"), "workout_type": read_catalogues(spark, folder).training_type.select("training_type")}
    found = {column: materialize(spellings.spellings(export, column, known)) for column, known in names.items()}
    spellings.standardised(export, found).write.mode("overwrite").parquet(os.path.join(_place(spark, "standard_text", folder, location), "workout_log.parquet"))
    return reduce(DataFrame.unionByName, (df.select(F.lit(column).alias("column_name"), "raw_value", "standard_value", "rows") for column, df in found.items()))


def delivery_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each later delivery compared with all before it."""
    from kettlebell.plans import drift

    return drift.delivery_drift({d: read_export(spark, table_path(folder, d)) for d in DELIVERIES})


def recover_rejected_sessions(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """The export with recovered values in place is stored at ``location``."""
    from kettlebell.plans import recovery

    b = built_warehouse(spark, folder)
    found = stored(recovery.recoverable_sessions(b.export, b.members))
    _replace_table(spark, recovery.recovered_export(b.export, found), _place(spark, "recovered_export", folder, location))
    return found.drop("ingested_at")


# ---- approximate reports ---------------------------------------------------------------


def approx_distinct_members_by_month(spark: SparkSession, folder: str) -> DataFrame:
    from kettlebell.plans import approx

    return approx.approx_distinct_members_by_month(warehouse(spark, folder))


def approx_calorie_quantiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    from kettlebell.plans import approx

    return approx.approx_calorie_quantiles_by_type(warehouse(spark, folder))


def approx_gym_type_members(spark: SparkSession, folder: str) -> DataFrame:
    from kettlebell.plans import approx

    return approx.approx_gym_type_members(warehouse(spark, folder))


def approx_median_duration_by_gym(spark: SparkSession, folder: str) -> DataFrame:
    from kettlebell.plans import approx

    return approx.approx_median_duration_by_gym(warehouse(spark, folder))


def approx_frequent_profiles(spark: SparkSession, folder: str) -> DataFrame:
    from kettlebell.plans import approx

    return approx.frequent_profiles(built_warehouse(spark, folder).clean)


# ---- storage, views, incremental -----------------------------------------------------

# Ingest-time cut used to split the export into an existing load and a newly arrived batch.
DEFAULT_CUT = "2025-10-01 00:00:00"


def register_warehouse_views(spark: SparkSession, folder: str) -> DataFrame:
    from kettlebell.sources.warehouse_io import register_views, registered_counts

    names = register_views(warehouse(spark, folder))
    return registered_counts(spark, names)


def stored_warehouse_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write over an older build (the first ingest-time slice), then read back the new one."""
    from kettlebell.plans.incremental import load_from_export, split_by_ingest
    from kettlebell.schema import WAREHOUSE_SCHEMAS
    from kettlebell.sources.warehouse_io import read_warehouse, shared_location, write_warehouse

    b = built_warehouse(spark, folder)
    target = shared_location(spark, "warehouse")
    older, _ = split_by_ingest(b.export, DEFAULT_CUT)
    write_warehouse(load_from_export(older, b.catalogues), target)
    write_warehouse(b.warehouse, target)
    back = read_warehouse(spark, target)
    parts = [
        df.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), "n", F.lit(len(WAREHOUSE_SCHEMAS[name].fields)).cast("long").alias("columns")
        )
        for name, df in back.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _clustered(spark: SparkSession, folder: str, location: str | None, anew: bool) -> str:
    """Where the fact laid out for lookups lies; written first if it isn't stored or ``anew``."""
    from kettlebell.sources.current import current_version, switch_version
    from kettlebell.sources.warehouse_io import write_clustered_fact as write

    location = _place(spark, "clustered", folder, location)
    if anew or current_version(spark, location) is None:
        wh, path = warehouse(spark, folder), os.path.join(location, f"v-{uuid4().hex}")
        write(wh.fact_session, wh.dim_member, path)
        switch_version(spark, location, path)
    return current_version(spark, location)


def write_clustered_fact(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    from kettlebell.sources.warehouse_io import read_clustered_fact

    return read_clustered_fact(spark, _clustered(spark, folder, location, anew=True))


def wide_session_table(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    from kettlebell.plans.wide import read_wide_sessions, wide_sessions, write_wide_sessions
    from kettlebell.sources.current import switch_version

    wide, location = wide_sessions(warehouse(spark, folder)), _place(spark, "wide_sessions", folder, location)
    path = os.path.join(location, f"v-{uuid4().hex}")
    write_wide_sessions(wide, path)
    switch_version(spark, location, path)
    return read_wide_sessions(spark, path, wide.schema)


def session_version_history(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """The export and the two deliveries after it, taken into the history one by one."""
    from kettlebell.plans.history import extend_history, version_history
    from kettlebell.sources.current import switch_version, switches

    location = _place(spark, "session_history", folder, location, DELIVERIES)
    path, known = os.path.join(location, "versions"), switches(spark, location)
    taken = {r.delivery for r in known.select("delivery").collect()} if known else set()
    for delivery in DELIVERIES:
        if delivery not in taken:
            extend_history(read_export(spark, table_path(folder, delivery)), path)
            switch_version(spark, location, path, delivery=delivery)
    return version_history(spark, path)


def incremental_session_load(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Existing load from rows ingested up to the cut, then the later rows as a new batch
    (merged twice, to show a replay changes nothing)."""
    from kettlebell.plans.incremental import incremental_load, split_by_ingest

    export, cats = inputs(spark, folder)
    root = _place(spark, "incremental", folder, location)
    first, later = split_by_ingest(export, DEFAULT_CUT)
    incremental_load(spark, root, first, cats)
    incremental_load(spark, root, later, cats)
    return incremental_load(spark, root, later, cats).fact_session


def upsert_session_corrections(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    from kettlebell.plans.incremental import current_state, merge_ledger, split_by_ingest

    export = read_export_folder(spark, folder)
    root = _place(spark, "current_sessions", folder, location)
    first, later = split_by_ingest(export, DEFAULT_CUT)
    merge_ledger(spark, root, first)
    merge_ledger(spark, root, later)
    return current_state(merge_ledger(spark, root, later))


def recompute_member_gyms_after_growth(spark: SparkSession, folder: str) -> DataFrame:
    from kettlebell.plans.incremental import member_gym_changes, split_by_ingest

    export = read_export_folder(spark, folder)
    first, _ = split_by_ingest(export, DEFAULT_CUT)
    before = load.build_members(cleaning.clean_sessions(first))
    after = built_warehouse(spark, folder).members
    return member_gym_changes(before, after)


# ---- models ----------------------------------------------------------------------------


def _typed_clean(spark: SparkSession, folder: str) -> DataFrame:
    b = built_warehouse(spark, folder)
    return load.lookup_workout_type(b.clean, b.catalogues.training_type)


def calorie_model(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    from kettlebell.plans.models import fit_calorie_model

    path = _place(spark, "calorie_model", folder, location)
    fitted = fit_calorie_model(_typed_clean(spark, folder), f"{path}/model")
    _report_metrics(spark, path, {k: float(v) for k, v in fitted.metrics.items() if v is not None})
    return fitted.scored


def experience_classifier(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    from kettlebell.plans.models import fit_experience_classifier

    path = _place(spark, "experience_model", folder, location)
    fitted = fit_experience_classifier(_typed_clean(spark, folder), f"{path}/model")
    metrics = {"accuracy": float(fitted.metrics["accuracy"] or 0.0)}
    metrics.update({f"actual_{a}_predicted_{p}": float(n) for (a, p), n in fitted.metrics["confusion"].items()})
    _report_metrics(spark, path, metrics)
    return fitted.scored


def _report_metrics(spark: SparkSession, path: str, metrics: dict[str, float]) -> None:
    """Store the held-out metrics next to the saved model, one row per metric."""
    rows = sorted(metrics.items())
    spark.createDataFrame(rows, "metric string, value double").coalesce(1).write.mode("overwrite").json(f"{path}/metrics")


def member_segments(spark: SparkSession, folder: str) -> DataFrame:
    from kettlebell.plans import models

    wh = warehouse(spark, folder)
    kp = kpis.member_kpis(wh).withColumnRenamed("avg_avg_bpm", "avg_bpm").select(
        "member_id", "sessions", "avg_calories", "avg_duration_hours", "avg_bpm", "age", "bmi"
    )
    features = kp.join(wh.dim_member.select("member_id", "fat_pct"), "member_id")
    return models.member_segments(features)


# ---- streaming -------------------------------------------------------------------------


def _export_stream(spark: SparkSession, folder: str, delivery: str = DELIVERIES[0]) -> DataFrame:
    from kettlebell.streaming import feed

    return feed.export_stream(spark, table_path(folder, delivery))


def stream_session_ingest(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    from kettlebell.streaming import feed

    root = _place(spark, "stream_ingest", folder, location)
    feed.ingest(spark, _export_stream(spark, folder), root)
    return feed.current_table(spark, root)


def _validated(spark: SparkSession, folder: str, location: str | None, deliveries: tuple[str, ...] = DELIVERIES[:1]) -> str:
    """Bring the streamed clean table and its totals up to date; returns where they lie."""
    from kettlebell.streaming import feed

    root = _place(spark, "stream_sessions", folder, location, deliveries)
    for delivery in deliveries:
        feed.validate(spark, _export_stream(spark, folder, delivery), root, delivery)
    return root


def stream_validate_sessions(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    from kettlebell.streaming import feed

    return feed.clean_table(spark, _validated(spark, folder, location))


def stream_daily_type_activity(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    from kettlebell.streaming import feed

    return feed.live_daily_type_activity(spark, _validated(spark, folder, location))


def stream_profile_totals(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    from kettlebell.streaming import feed

    return feed.live_profile_totals(spark, _validated(spark, folder, location))


def stream_gym_live_kpis(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """The export and the two deliveries after it as one stream, with totals per gym."""
    from kettlebell.streaming import feed

    return feed.live_gym_kpis(spark, _validated(spark, folder, location, DELIVERIES), read_catalogues(spark, folder).gym)


def stream_hourly_ingest_volume(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    from kettlebell.streaming import feed

    return feed.hourly_ingest_volume(spark, _export_stream(spark, folder), _place(spark, "stream_hourly", folder, location))


def stream_late_record_alerts(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    from kettlebell.streaming import feed

    return feed.write_alerts(spark, _export_stream(spark, folder), _place(spark, "stream_alerts", folder, location))
