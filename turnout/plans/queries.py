"""Batch jobs that read from a data directory and publish their tables under ``output``.

Jobs that run once per delivery in production are backfilled here from the stored change feed,
running sequentially over a configurable list of run dates.
"""

from collections.abc import Iterator, Sequence
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.dashboards.panels import refresh_dashboard
from turnout.marts import names
from turnout.marts.calendar import DEFAULT_CALENDAR, Calendar
from turnout.operators.frames import union_by_name
from turnout.plans import (
    all_sources,
    full_refresh,
    high_water,
    lifecycle,
    maintenance,
    nightly,
    reports,
    versions,
)
from turnout.plans.maintenance import MaintenanceConfig
from turnout.session import run_concurrently, resolve_output_folder
from turnout.sources import exports, tables
from turnout.sources.raw_zone import RawZone
from turnout.sources.warehouse import Warehouse

ALL_SOURCES_CALENDAR = Calendar(date(2014, 1, 1), date(2026, 12, 31))
END_OF_JANUARY = date(2026, 1, 31)
DELIVERY_DAYS = (END_OF_JANUARY, date(2026, 2, 14))
MERGE_DAYS = (date(2026, 1, 15), date(2026, 2, 10))
NIGHTS = (
    date(2026, 1, 14),
    date(2026, 1, 20),
    date(2026, 2, 3),
    date(2026, 2, 15),
    date(2026, 2, 28),
)


def _filter_loaded_through(changes: DataFrame, cutoff_date: date) -> DataFrame:
    return changes.filter(F.col("load_date") <= cutoff_date)


def _split_deliveries(changes: DataFrame, days: Sequence[date]) -> list[DataFrame]:
    """Split the feed into consecutive batches ending on each of ``days``, plus the remainder."""
    cutoffs = [F.lit(False), *(F.col("load_date") <= day for day in days), F.lit(True)]
    return [
        changes.filter(~previous & current) for previous, current in pairwise(cutoffs)
    ]


def _with_last_loads(nights: Sequence[date]) -> Iterator[tuple[date, date]]:
    """Pair each run date with its load cutoff date. The final run includes all loads."""
    return zip(nights, (*nights[:-1], date.max), strict=True)


def extract_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each CSV export's header with the expected columns to detect upstream schema drift."""
    return exports.inspect_headers(tables.export_lines(spark, data_dir)).drop(
        "positions", "header"
    )


def extract_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each CSV export's inferred types with the types that staging expects."""
    return exports.check_types(tables.export_lines(spark, data_dir))


def export_load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the CSV load, reporting the lines that would be loaded or rejected per file."""
    return full_refresh.preview_load(tables.export_lines(spark, data_dir))


def load_raw_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the CSV exports into the typed raw table, overwriting any previous load."""
    return full_refresh.load_exports(
        tables.export_lines(spark, data_dir), Warehouse(spark, output)
    )


def build_marts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Rebuild the two views and five tables from the raw table and return their control totals."""
    raw = tables.appointments(spark, data_dir)
    relations = full_refresh.rebuild_marts(raw, Warehouse(spark, output), calendar)
    return full_refresh.describe_relations(relations)


def extract_to_marts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Build and validate the marts from CSV exports in one run, and return the lead-time report."""
    lines = tables.export_lines(spark, data_dir)
    return full_refresh.run_export_pipeline(
        lines, Warehouse(spark, output), calendar=calendar
    )


def all_sources_to_marts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    calendar: Calendar = ALL_SOURCES_CALENDAR,
) -> DataFrame:
    """Build the marts from extract, exports, feed and messages; return each input row's outcome."""
    readers = tables.appointments, tables.export_lines, tables.changes, tables.messages
    sources = all_sources.Sources(*(read(spark, data_dir) for read in readers))
    return all_sources.build_from_all_sources(
        sources, Warehouse(spark, output), calendar
    )


def profile_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the full profile of the raw extract and return its headline metrics."""
    return reports.run_profile(
        tables.appointments(spark, data_dir), Warehouse(spark, output)
    )


def deep_dive_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each deep-dive report to its own table and return their row and column counts."""
    return reports.run_deep_dive(
        tables.appointments(spark, data_dir), Warehouse(spark, output)
    )


def land_raw_zone(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: Sequence[date] = DELIVERY_DAYS,
) -> DataFrame:
    """Land the change feed in the raw zone in batches and return per-load statistics.

    The second-to-last batch is sent twice to simulate a retry, which adds no rows.
    """
    zone = RawZone(spark, output)
    *earlier_batches, last_batch = _split_deliveries(
        tables.changes(spark, data_dir), days
    )
    for batch in (*earlier_batches, *earlier_batches[-1:], last_batch):
        zone.land(batch)
    return nightly.describe_loads(zone.read())


def replay_raw_zone(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    last_load: date = END_OF_JANUARY,
) -> DataFrame:
    """Rebuild past and latest mart snapshots from the raw zone and return both clinic summaries."""
    root = resolve_output_folder(spark, output)
    zone = RawZone(spark, f"{root}/raw_zone")
    zone.land(tables.changes(spark, data_dir))

    def rebuild(snapshot: str, cutoff_date: date) -> DataFrame:
        clinics = nightly.rebuild_from_raw_zone(
            zone, Warehouse(spark, f"{root}/{snapshot}"), cutoff_date
        )
        return clinics.select(F.lit(snapshot).alias("snapshot"), "*")

    snapshots = {str(last_load): last_load, "latest": date.max}
    return union_by_name(
        run_concurrently(
            spark, *(partial(rebuild, *item) for item in snapshots.items())
        )
    )


def nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    nights: Sequence[date] = NIGHTS,
) -> DataFrame:
    """Run the nightly job for each date and return the run log. The final run includes all loads."""
    root = resolve_output_folder(spark, output)
    zone = RawZone(spark, f"{root}/raw_zone")
    warehouse = Warehouse(spark, f"{root}/marts")
    feed = tables.changes(spark, data_dir)
    for run_date, last_load in _with_last_loads(nights):
        nightly.run_nightly(run_date, feed, zone, warehouse, last_load)
    return warehouse.table(nightly.RUNS)


def nightly_history_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    nights: Sequence[date] = NIGHTS,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Bootstrap the marts from the extract, merge each night's valid loads, and return the run log."""
    root = resolve_output_folder(spark, output)
    zone = RawZone(spark, f"{root}/raw_zone")
    warehouse = Warehouse(spark, f"{root}/marts")
    raw = tables.appointments(spark, data_dir)
    feed = tables.changes(spark, data_dir)
    maintenance.bootstrap_from_extract(
        warehouse, raw, MaintenanceConfig(names.TABLES, calendar=calendar)
    )
    for run_date, last_load in _with_last_loads(nights):
        nightly.run_gated(run_date, feed, zone, warehouse, last_load, calendar)
    return warehouse.table(nightly.GATED_RUNS)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the dashboard from the published extract, then again after merging the change feed."""
    warehouse = Warehouse(spark, output)
    config = MaintenanceConfig([names.MART])
    raw = tables.appointments(spark, data_dir)
    maintenance.bootstrap_from_extract(warehouse, raw, config, afresh=True)
    before = refresh_dashboard(warehouse, "extract")
    maintenance.apply_changes(warehouse, tables.changes(spark, data_dir), config)
    return before.union(refresh_dashboard(warehouse, "merged"))


def incremental_mart_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: Sequence[date] = MERGE_DAYS,
) -> DataFrame:
    """Merge changes above the high-water mark into the mart on each of ``days`` and at the end."""
    changes = tables.changes(spark, data_dir)
    warehouse = Warehouse(spark, output)
    for loaded_changes in (
        *(_filter_loaded_through(changes, day) for day in days),
        changes,
    ):
        high_water.merge_above_high_water_mark(warehouse, loaded_changes)
    return warehouse.table(names.MART)


def upsert_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: Sequence[date] = (END_OF_JANUARY,),
) -> DataFrame:
    """Upsert the change feed into the full extract, keeping cancellations as soft deletes.

    The ``live_appointments`` view excludes the soft-deleted rows.
    """
    warehouse = Warehouse(spark, output)
    maintenance.bootstrap_from_extract(warehouse, tables.appointments(spark, data_dir))
    for batch in _split_deliveries(tables.changes(spark, data_dir), days):
        maintenance.apply_changes(warehouse, batch)
    target = warehouse.table(versions.VERSIONS).drop("change_id")
    versions.filter_active(target).createOrReplaceTempView("live_appointments")
    return target


def refresh_affected_patients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the stored patient summary, recomputing only patients affected by the change feed."""
    warehouse = Warehouse(spark, output)
    raw = tables.appointments(spark, data_dir)
    changes = tables.changes(spark, data_dir)
    config = MaintenanceConfig([names.PATIENT_SUMMARY], extras=[maintenance.REFRESHED])
    maintenance.bootstrap_from_extract(warehouse, raw, config)
    maintenance.apply_changes(warehouse, changes, config)
    return warehouse.table(names.PATIENT_SUMMARY)


def appointment_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each changed appointment's reminder time and its reschedule and cancellation counts."""
    raw = tables.appointments(spark, data_dir)
    changes = tables.changes(spark, data_dir)
    return lifecycle.appointment_lifecycle(raw, changes)


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the changes in each load as inserts, updates or cancellations."""
    return high_water.classify_changes(tables.changes(spark, data_dir))


def high_water_missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving changes that a nightly high-water-mark merge would silently skip."""
    return high_water.find_missed_changes(tables.changes(spark, data_dir))
