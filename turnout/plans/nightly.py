"""Nightly production jobs over the raw zone, and mart rebuilds from the raw zone alone.

The two jobs handle invalid rows differently. ``run_nightly`` publishes nothing until the source
corrects the row. ``run_gated`` permanently quarantines the affected load and publishes the others.

Both read loads up to ``last_load`` (the run date by default) and leave the marts unchanged if the
source is stale. The marts, check results and run record are published atomically, so an interrupted
run is safe to retry, and a completed run is repeated only if more loads are available to it.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, time
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.times import MICROS_PER_HOUR, epoch_micros
from turnout.marts import layers, names, summaries
from turnout.marts.calendar import Calendar
from turnout.marts.relations import define_summaries
from turnout.operators.frames import (
    WEIGHT_COLUMN,
    attach_scalars,
    create_local_frame,
    alias_columns,
    union_by_name,
)
from turnout.plans import maintenance
from turnout.plans.maintenance import MaintenanceConfig
from turnout.plans.versions import VERSIONS, Revision, current_versions, filter_active
from turnout.quality import gates, monitors
from turnout.quality.reconciliation import reconcile
from turnout.session import run_concurrently
from turnout.sources.raw_zone import Load, RawZone
from turnout.sources.warehouse import Release, Warehouse

RUNS = "nightly_runs"
GATED_RUNS = "gated_runs"
CHECKS = "nightly_checks"
BLOCKING_ROWS = "blocking_rows"
BLOCKED_CHANGES = "blocked_changes"


class RunRecord(NamedTuple):
    """Log entry for a nightly run, with the row counts of the published marts after the run."""

    run_date: date
    status: str
    failing_rows: int | None = None
    mart_rows: int = 0
    no_shows: int = 0
    patients: int = 0
    clinics: int = 0


class GatedRunRecord(NamedTuple):
    """Log entry for a gated run. Its metrics cover all loads to date and the entire mart."""

    run_date: date
    status: str
    blocked_loads: int | None = None
    low_volume_days: int | None = None
    drifted_weeks: int | None = None
    mart_rows: int = 0
    no_shows: int = 0
    patients: int = 0
    clinics: int = 0


Record = TypeVar("Record", RunRecord, GatedRunRecord)


def run_nightly(
    run_date: date,
    feed: DataFrame,
    zone: RawZone,
    warehouse: Warehouse,
    last_load: date | None = None,
    calendar: Calendar | None = None,
    block_on_range: bool = False,
) -> RunRecord:
    """Land new loads, and publish the marts unless a current version lacks a required value.

    The loads of a ``blocked`` run stay pending in the raw zone until the next run. Out-of-range
    codes are recorded, but block publishing only if ``block_on_range`` is set.
    """

    def process_loads(context: _Night) -> dict:
        release = context.release
        pending = context.waiting()
        # Nothing is merged while any version fails validation, so only new versions need checking.
        revision, _ = run_concurrently(
            release.spark,
            lambda: maintenance.compute_revision(release, zone.read(pending)),
            lambda: context.judge(pending),
        )
        is_blocking = (
            "fails_null_test OR fails_range_test"
            if block_on_range
            else "fails_null_test"
        )
        release.replace(
            BLOCKING_ROWS,
            gates.flag_test_failures(revision.after()).filter(is_blocking),
        )
        if failing_rows := release.table(BLOCKING_ROWS).count():
            return {"status": "blocked", "failing_rows": failing_rows}
        context.publish(
            revision,
            pending,
            MaintenanceConfig([names.DATE_SPINE, names.MART], calendar=calendar),
        )
        return {"status": "published", "failing_rows": 0}

    return _execute_run(
        RunRecord,
        RUNS,
        process_loads,
        run_date,
        last_load or run_date,
        feed,
        zone,
        warehouse,
    )


def run_gated(
    run_date: date,
    feed: DataFrame,
    zone: RawZone,
    warehouse: Warehouse,
    last_load: date | None = None,
    calendar: Calendar | None = None,
) -> GatedRunRecord:
    """Land new loads, merge those that pass the quality gate into history, and quarantine the rest.

    Low volume and drift are recorded but do not block publishing.
    """

    def process_loads(context: _Night) -> dict:
        release = context.release
        pending = context.waiting()
        if blocked := context.judge(pending):
            release.append(BLOCKED_CHANGES, gates.flag_violations(zone.read(blocked)))
        revision = maintenance.compute_revision(
            release, zone.read(set(pending) - set(blocked))
        )
        context.publish(
            revision, pending, MaintenanceConfig(names.TABLES, calendar=calendar)
        )
        metadata = maintenance.get_history_metadata(release)
        metadata["blocked_loads"] = metadata.get("blocked_loads", 0) + len(blocked)
        return {
            "status": "published",
            "blocked_loads": metadata["blocked_loads"],
            "low_volume_days": len(context.flagged("volume")),
            "drifted_weeks": len(context.flagged("drift")),
        }

    return _execute_run(
        GatedRunRecord,
        GATED_RUNS,
        process_loads,
        run_date,
        last_load or run_date,
        feed,
        zone,
        warehouse,
    )


def _execute_run(
    record_cls: type[Record],
    log_table: str,
    process_loads: Callable[["_Night"], dict],
    run_date: date,
    last_load: date,
    feed: DataFrame,
    zone: RawZone,
    warehouse: Warehouse,
) -> Record:
    zone.land(feed.filter(F.col("load_date") <= last_load))
    loads = {day: load for day, load in zone.loads().items() if day <= last_load}
    with warehouse.release() as release:
        metadata = maintenance.get_history_metadata(release).setdefault(log_table, {})
        runs, loads_seen = (
            metadata.setdefault(key, {}) for key in ("runs", "loads_seen")
        )
        if loads_seen.get(str(run_date)) != len(loads):
            context = _Night(run_date, release, zone, loads)
            result = (
                process_loads(context)
                if context.check_arrivals()
                else {"status": "stale"}
            )
            row_counts, _ = run_concurrently(
                release.spark,
                lambda: _count_table_rows(release, context.mart_sizes),
                context.store_checks,
            )
            runs[str(run_date)], loads_seen[str(run_date)] = result | row_counts, len(
                loads
            )
            records = (
                record_cls(date.fromisoformat(day), **run) for day, run in runs.items()
            )
            count_fields = ", ".join(
                f"{name} bigint" for name in record_cls._fields[2:]
            )
            schema = f"run_date date, status string, {count_fields}"
            release.replace(
                log_table,
                create_local_frame(release.spark, records, schema).coalesce(1),
            )
    return record_cls(run_date, **runs[str(run_date)])


@dataclass
class _Night:
    """State and steps shared by both jobs. Check results are small: one row per day or week."""

    run_date: date
    release: Release
    zone: RawZone
    loads: dict[date, Load]
    checks: dict[str, Sequence[tuple]] = field(default_factory=dict)
    mart_sizes: dict[str, int] = field(default_factory=dict)

    def check_arrivals(self) -> bool:
        """Check freshness and volume from the raw zone ledger; return True if the source is fresh."""
        check_time = epoch_micros(
            datetime.combine(self.run_date, time()) + monitors.CHECK_DELAY
        )
        ages = [
            (check_time - latest) / MICROS_PER_HOUR for _, latest in self.loads.values()
        ]
        is_stale = all(age > monitors.ERROR_AFTER_HOURS for age in ages)
        self.checks["freshness"] = [(self.run_date, min(ages, default=None), is_stale)]
        ledger = create_local_frame(
            self.release.spark,
            ((day, *load) for day, load in self.loads.items()),
            "loaded_on date, loaded bigint, newest timestamp",
        )
        volumes = monitors.flag_load_volume_anomalies(
            monitors.fill_missing_days(ledger)
        )
        self.checks["volume"] = volumes.select(
            "load_date", "row_count", "anomalous"
        ).collect()
        return not is_stale

    def waiting(self) -> list[date]:
        """Return the dates of pending loads that no earlier run has processed."""
        processed = set(
            maintenance.get_history_metadata(self.release).get("settled_loads", ())
        )
        return [day for day in self.loads if str(day) not in processed]

    def judge(self, days: Collection[date]) -> list[date]:
        """Run the quality gate and return the dates of loads with nulls or out-of-range codes."""
        results = gates.evaluate_loads(
            gates.flag_violations(self.zone.read(days))
        ).collect()
        for check in ("range_failures", "null_failures"):
            self.checks[check] = [
                (load.load_date, load[check], load[check] > 0) for load in results
            ]
        return [load.load_date for load in results if load.status == "blocked"]

    def flagged(self, check: str) -> list[date]:
        """Return the days or weeks flagged by a check."""
        return [subject for subject, _, flagged in self.checks[check] if flagged]

    def publish(
        self, revision: Revision, days: Collection[date], config: MaintenanceConfig
    ) -> None:
        """Merge a revision, rebuild summaries not maintained incrementally, and validate the mart."""
        release = self.release
        maintenance.apply_revision(release, revision, config)
        mart = release.table(names.MART)
        summary_dfs = define_summaries(mart)
        maintained = maintenance.list_maintained_tables(release)
        to_rebuild = {
            name: df for name, df in summary_dfs.items() if name not in maintained
        }
        run_concurrently(
            release.spark,
            lambda: self.check_mart(mart),
            lambda: release.replace_all(to_rebuild),
        )
        maintenance.get_history_metadata(release).setdefault(
            "settled_loads", []
        ).extend(map(str, days))

    def check_mart(self, mart: DataFrame) -> None:
        """Check drift and reconcile row counts in one scan of the mart by summing weekly totals."""
        release = self.release
        weeks = monitors.weekly_rate_drift(mart).collect()
        self.checks["drift"] = [
            (week.week_start, week.no_show_rate_pct, week.drifted) for week in weeks
        ]
        row_count = sum(week.appointments for week in weeks)
        self.mart_sizes = {
            "mart_rows": row_count,
            "no_shows": sum(week.no_shows for week in weeks),
        }
        count_df = create_local_frame(
            release.spark, [(row_count,)], f"{WEIGHT_COLUMN} bigint"
        )
        reconcile(
            filter_active(release.table(VERSIONS)),
            count_df,
            calendar=maintenance.get_calendar(release),
        )

    def store_checks(self) -> None:
        """Append this run's check results to the checks table."""
        rows = (
            (self.run_date, check, *row)
            for check in self.checks
            for row in self.checks[check]
        )
        schema = "run_date date, check_name string, subject date, observed double, flagged boolean"
        self.release.append(
            CHECKS, create_local_frame(self.release.spark, rows, schema).coalesce(1)
        )


def _count_table_rows(release: Release, mart_sizes: dict[str, int]) -> dict[str, int]:
    """Count rows in the stored tables, reusing the mart's counts if this run already has them."""
    count = F.count("*")
    aggregations = {
        names.MART: alias_columns(mart_rows=count, no_shows=F.count_if("no_show")),
        names.PATIENT_SUMMARY: alias_columns(patients=count),
        names.CLINIC_SUMMARY: alias_columns(clinics=count),
    }
    if mart_sizes:
        del aggregations[names.MART]
    count_dfs = [
        release.table(name).agg(*exprs)
        for name, exprs in aggregations.items()
        if name in release
    ]
    return mart_sizes | (
        attach_scalars(*count_dfs).first().asDict() if count_dfs else {}
    )


def rebuild_from_raw_zone(
    zone: RawZone,
    warehouse: Warehouse,
    last_load: date = date.max,
    raw: DataFrame | None = None,
) -> DataFrame:
    """Rebuild the mart and clinic summary as of ``last_load``, and return the summary.

    The raw zone holds only changes. If the marts were bootstrapped from an extract, pass it as ``raw``.
    """
    changes = zone.read(day for day in zone.loads() if day <= last_load)
    if raw is not None:
        changes = union_by_name([changes, raw])
    with warehouse.release() as release:
        calendar = maintenance.get_calendar(release)
        maintenance.drop_history(release, calendar)
        release.withdraw(*names.SUMMARIES)
        mart = layers.raw_to_mart(filter_active(current_versions(changes)), calendar)
        release.replace(names.MART, mart, names.MART_PARTITIONS)
        release.replace(
            names.CLINIC_SUMMARY, summaries.clinic_summary(release.table(names.MART))
        )
    return release.table(names.CLINIC_SUMMARY)


def describe_loads(changes: DataFrame) -> DataFrame:
    """Return each load's row, change, appointment and cancellation counts and its time range."""
    return changes.groupBy("load_date").agg(
        *alias_columns(
            row_count=F.count("*"),
            distinct_changes=F.count_distinct("change_id"),
            distinct_appointments=F.count_distinct("appointment_id"),
            deleted_rows=F.count_if("is_deleted"),
            min_updated_at=F.min("updated_at"),
            max_updated_at=F.max("updated_at"),
        )
    )
