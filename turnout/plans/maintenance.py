"""Incremental maintenance of stored tables from a batch of changes.

The mart and its summaries are built once from the stored versions and then refreshed incrementally.
Every table that a refresh looks up is bucketed by its lookup key, so shuffle and write volumes
scale with the batch size rather than the full history. The tables are independent of each other,
so they are refreshed concurrently and published together.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout import settings
from turnout.errors import StorageError
from turnout.marts import names, summaries
from turnout.marts.calendar import DEFAULT_CALENDAR, Calendar
from turnout.operators.frames import union_by_name
from turnout.operators.joins import find_hot_keys
from turnout.operators.latest import latest_per_key
from turnout.plans.versions import (
    VERSIONS,
    Revision,
    extract_versions,
    versions_to_mart,
)
from turnout.session import run_concurrently, materialize
from turnout.sources.warehouse import Release, Warehouse, choose_bucket_count

PATIENT_VISITS = "patient_visits"
HOT_PATIENTS = "hot_patients"
CLINIC_PATIENTS = "clinic_patients"
CLINIC_TOTALS = "clinic_totals"
LEAD_TIME_TOTALS = "lead_time_totals"

# Optional columns: when a mart row was last updated, and whether a patient was recomputed.
UPDATED_AT, REFRESHED = "updated_at", "refreshed"

# Metadata flag indicating that no changes have been merged into the extract's versions yet.
_EXTRACT_ONLY = "extract_only"

_VISIT_COLUMNS = (
    *(
        "patient_id",
        "appointment_id",
        "appointment_at",
        "clinic_name",
        "no_show",
        "sms_sent",
    ),
    *summaries.PATIENT_ATTRIBUTES,
)


@dataclass(frozen=True)
class MaintenanceConfig:
    """The derived ``tables`` that a job needs, and the options for building new ones.

    New tables have the same columns as a full rebuild, plus any ``extras``. ``calendar`` defaults
    to the one that the warehouse was initialized with.
    """

    tables: Sequence[str] = ()
    extras: Collection[str] = ()
    calendar: Calendar | None = None

    def trim(self, df: DataFrame) -> DataFrame:
        """Drop the optional columns that are not listed in ``extras``."""
        return df.drop(*{UPDATED_AT, REFRESHED} - set(self.extras))


def bootstrap_from_extract(
    warehouse: Warehouse,
    raw: DataFrame,
    upkeep: MaintenanceConfig = MaintenanceConfig(),
    afresh: bool = False,
) -> None:
    """Store a full extract as the initial versions, and build the derived tables from them.

    Tables from an earlier full refresh are also rebuilt and then maintained incrementally. Does
    nothing if the warehouse already contains versions, unless ``afresh`` is set.
    """
    with warehouse.release() as release:
        if afresh or VERSIONS not in release:
            drop_history(release, upkeep.calendar or get_calendar(release))
            existing_tables = [name for name in names.TABLES if name in release]
            release.withdraw(*existing_tables)
            initial_versions = extract_versions(raw)
            row_count = raw.count()
            release.replace(
                VERSIONS,
                initial_versions,
                key="appointment_id",
                clustered=True,
                at_most=row_count,
            )
            get_history_metadata(release)[_EXTRACT_ONLY] = True
            run_concurrently(
                release.spark,
                *_plan_build_tasks(release, [*existing_tables, *upkeep.tables], upkeep),
            )


def apply_changes(
    warehouse: Warehouse,
    changes: DataFrame,
    upkeep: MaintenanceConfig = MaintenanceConfig(),
) -> None:
    """Merge changes into the stored versions and the derived tables in a single release."""
    with warehouse.release() as release:
        apply_revision(release, compute_revision(release, changes), upkeep)


def compute_revision(release: Release, changes: DataFrame) -> Revision:
    """Compute a batch's revision, with the before-image columns that the maintained tables need."""
    if VERSIONS not in release and any(
        name in release for name in (names.MART, *names.SUMMARIES)
    ):
        raise StorageError(
            "the warehouse holds marts but not the versions behind them, so changes would replace "
            "them; start it from the full extract first"
        )
    before_columns = {
        column
        for name in list_maintained_tables(release)
        for column in _DERIVED_TABLES[name].recall
    }
    return Revision.of(
        changes, release, before_columns, _EXTRACT_ONLY in get_history_metadata(release)
    )


def apply_revision(
    release: Release,
    revision: Revision,
    upkeep: MaintenanceConfig = MaintenanceConfig(),
) -> None:
    """Upsert the new versions, build any new tables, and refresh the existing ones.

    Once built, a table is always refreshed, even if ``upkeep`` does not list it, so that it stays
    in sync with the stored versions.
    """
    if upkeep.calendar not in (None, get_calendar(release)):
        if VERSIONS in release:
            raise StorageError(
                f"the tables cover {get_calendar(release)}; rebuild them first"
            )
        _store_calendar_metadata(release, upkeep.calendar)
    refresh_tasks = []
    if VERSIONS not in release or revision.size:
        _merge_appointments(release, VERSIONS, revision.after(), revision)
        get_history_metadata(release).pop(_EXTRACT_ONLY, None)
        refresh_functions = (
            _DERIVED_TABLES[name].refresh for name in list_maintained_tables(release)
        )
        refresh_tasks = [
            partial(refresh, release, revision)
            for refresh in refresh_functions
            if refresh
        ]
    run_concurrently(
        release.spark,
        *refresh_tasks,
        *_plan_build_tasks(release, upkeep.tables, upkeep),
    )


def get_history_metadata(release: Release) -> dict:
    """Return the metadata that is cleared when the stored versions are dropped."""
    return release.notes.setdefault("history", {})


def list_maintained_tables(release: Release) -> list[str]:
    """Return the names of the derived tables kept in sync with the stored versions."""
    return get_history_metadata(release).setdefault("maintained", [])


def get_calendar(release: Release) -> Calendar:
    """Return the calendar that the stored tables cover."""
    date_range = release.notes.get("calendar")
    return (
        Calendar(*map(date.fromisoformat, date_range))
        if date_range
        else DEFAULT_CALENDAR
    )


def drop_history(release: Release, calendar: Calendar) -> None:
    """Drop the stored versions and dependent state, and record the calendar for the rebuild."""
    release.withdraw(
        VERSIONS,
        PATIENT_VISITS,
        HOT_PATIENTS,
        CLINIC_PATIENTS,
        CLINIC_TOTALS,
        LEAD_TIME_TOTALS,
    )
    get_history_metadata(release).clear()
    _store_calendar_metadata(release, calendar)


def _store_calendar_metadata(release: Release, calendar: Calendar) -> None:
    release.notes["calendar"] = [str(calendar.first_day), str(calendar.last_day)]


def _plan_build_tasks(
    release: Release, tables: Sequence[str], upkeep: MaintenanceConfig
) -> list[Callable[[], None]]:
    new_tables = [
        name
        for name in dict.fromkeys(tables)
        if name not in list_maintained_tables(release)
    ]
    if not new_tables:
        return []
    list_maintained_tables(release).extend(new_tables)
    mart = versions_to_mart(release.table(VERSIONS), get_calendar(release))
    return [
        partial(_DERIVED_TABLES[name].build, release, mart, upkeep)
        for name in new_tables
    ]


def _merge_appointments(
    release: Release, table_name: str, upserts: DataFrame, revision: Revision
) -> None:
    changed_keys = revision.appointment_ids()
    key_count = revision.size
    release.merge(
        table_name,
        upserts,
        changed_keys,
        clustered=True,
        key_count=key_count,
        at_most=key_count,
    )


def _build_spine(release: Release, *_: object) -> None:
    release.replace(names.DATE_SPINE, get_calendar(release).spine(release.spark))


def _build_mart(release: Release, mart: DataFrame, upkeep: MaintenanceConfig) -> None:
    df = upkeep.trim(mart)
    max_rows = release.most_rows(VERSIONS)
    release.replace(
        names.MART,
        df,
        names.MART_PARTITIONS,
        key="appointment_id",
        clustered=True,
        at_most=max_rows,
    )


def _refresh_mart(release: Release, revision: Revision) -> None:
    """Upsert mart rows, and delete those whose new version is cancelled or invalid."""
    upserts = _select_stored_columns(
        release, names.MART, versions_to_mart(revision.after(), get_calendar(release))
    )
    _merge_appointments(release, names.MART, upserts, revision)


def _build_patients(
    release: Release, mart: DataFrame, upkeep: MaintenanceConfig
) -> None:
    """Store the patient summary and a lookup table of visits by patient."""
    _store_visits(release, mart)
    summary = _summarize_patients(
        release.table(PATIENT_VISITS), mart, release.table(HOT_PATIENTS)
    )
    df = upkeep.trim(summary.withColumn(REFRESHED, F.lit(False)))
    max_rows = release.most_rows(VERSIONS)
    release.replace(
        names.PATIENT_SUMMARY, df, key="patient_id", clustered=True, at_most=max_rows
    )


def _store_visits(release: Release, mart: DataFrame) -> None:
    """Store visits bucketed by patient.

    Hot patients, such as placeholder IDs, would skew their buckets, so only their IDs are stored.
    """
    release.replace(
        HOT_PATIENTS, find_hot_keys(mart, "patient_id").select("patient_id").dropna()
    )
    visits = _exclude_hot_patients(release, mart.select(*_VISIT_COLUMNS))
    release.replace(
        PATIENT_VISITS, visits, key="patient_id", at_most=release.most_rows(VERSIONS)
    )


def _refresh_patients(release: Release, revision: Revision) -> None:
    """Recompute the affected patients from all their appointments, and delete those with none left.

    Latest attributes and first and last visits cannot be retracted, so they are recomputed.
    """
    patients = revision.patients()
    patient_count = revision.patient_count
    mart = versions_to_mart(release.table(VERSIONS), get_calendar(release))
    if HOT_PATIENTS in release:
        _update_hot_patients(release, revision)
        visits = _refresh_visits(release, revision)
    else:
        # Migrate from the legacy layout, which stored visits under a different key.
        _store_visits(release, mart)
        visits = release.table(PATIENT_VISITS, patients, patient_count)
    hot_patients = patients.join(
        F.broadcast(release.table(HOT_PATIENTS)), "patient_id", "left_semi"
    )
    summary = _summarize_patients(visits, mart, hot_patients)
    upserts = _select_stored_columns(
        release, names.PATIENT_SUMMARY, summary.withColumn(REFRESHED, F.lit(True))
    )
    release.merge(
        names.PATIENT_SUMMARY,
        upserts,
        patients,
        clustered=True,
        key_count=patient_count,
    )


def _update_hot_patients(release: Release, revision: Revision) -> None:
    """Add patients that exceed the hot key threshold in this batch or across earlier batches."""
    threshold = settings.HOT_KEY_ROWS.of(release.spark)
    existing_hot = release.table(HOT_PATIENTS)
    hot_in_batch = revision.moves_per_patient.filter(F.col("count") > threshold)
    affected_summaries = release.table(
        names.PATIENT_SUMMARY, revision.patients(), revision.patient_count
    )
    hot_in_history = affected_summaries.filter(F.col("total_appointments") > threshold)
    hot_patients = union_by_name(
        df.select("patient_id") for df in (existing_hot, hot_in_batch, hot_in_history)
    )
    release.replace(HOT_PATIENTS, hot_patients.distinct())


def _refresh_visits(release: Release, revision: Revision) -> DataFrame:
    """Repartition visit upserts and deletes by patient, and merge them into the stored buckets.

    Returns all stored visits of the affected patients.
    """
    patients = revision.patients()
    patient_count = revision.patient_count
    upserts = versions_to_mart(revision.after(), get_calendar(release)).select(
        *_VISIT_COLUMNS
    )
    deletes = revision.moves(["before"])
    operations = [
        deletes.withColumn("step", F.lit(1)),
        upserts.withColumn("step", F.lit(2)),
    ]
    visit_changes = _exclude_hot_patients(release, union_by_name(operations))
    bucketed_patients = _exclude_hot_patients(release, patients)
    stored_visits = release.table(
        PATIENT_VISITS, bucketed_patients, patient_count
    ).withColumn("step", F.lit(0))
    num_partitions = max(
        release.buckets(PATIENT_VISITS),
        choose_bucket_count(release.spark, revision.size),
    )
    combined_df = union_by_name(
        [visit_changes.repartition(num_partitions, "patient_id"), stored_visits]
    )
    visits = latest_per_key(
        combined_df, ["patient_id", "appointment_id"], ["step"]
    ).filter("step != 1")
    df = _select_stored_columns(release, PATIENT_VISITS, visits)
    return release.merge(
        PATIENT_VISITS, df, patients, clustered=True, key_count=patient_count
    )


def _exclude_hot_patients(release: Release, df: DataFrame) -> DataFrame:
    non_null_df = df.filter("patient_id IS NOT NULL")
    return non_null_df.join(
        F.broadcast(release.table(HOT_PATIENTS)), "patient_id", "left_anti"
    )


def _summarize_patients(
    visits: DataFrame, mart: DataFrame, hot_patients: DataFrame
) -> DataFrame:
    """Aggregate stored visits within their buckets, and ``hot_patients`` directly from the mart."""
    dfs = [visits]
    if not hot_patients.isEmpty():
        dfs.append(mart.join(F.broadcast(hot_patients), "patient_id", "left_semi"))
    return union_by_name(map(summaries.patient_summary, dfs))


def _build_clinics(release: Release, mart: DataFrame, _: MaintenanceConfig) -> None:
    """Store the clinic summary and the counts used to maintain it incrementally."""
    pair_totals = materialize(
        mart.groupBy(_clinic_patient_key()).agg(*summaries.totals())
    )
    bookings = _count_bookings(pair_totals, "appointments")
    max_rows = release.most_rows(VERSIONS)
    patient_totals = pair_totals.select("pair.*", *summaries.TOTAL_COLUMNS)
    run_concurrently(
        release.spark,
        lambda: release.replace(
            CLINIC_PATIENTS, bookings, key="pair", clustered=True, at_most=max_rows
        ),
        lambda: _apply_clinic_deltas(
            release, summaries.roll_up_clinics(patient_totals)
        ),
    )


def _refresh_clinics(release: Release, revision: Revision) -> None:
    """Add new rows to the clinic totals and retract the rows that they replace.

    Distinct counts are not additive, so a booking count is stored per clinic and patient. A clinic
    gains a patient when that count becomes positive, and loses one when it drops to zero.
    """
    signed_rows = revision.signed_mart_rows(get_calendar(release))
    deltas = materialize(
        signed_rows.groupBy(_clinic_patient_key()).agg(*summaries.totals("sign"))
    )
    # Most updates keep the same patient and clinic, so they don't change any stored count.
    booking_deltas = deltas.filter("pair.patient_id IS NOT NULL AND appointments != 0")
    key_count = booking_deltas.count()
    stored_bookings = release.table(
        CLINIC_PATIENTS, booking_deltas.select("pair"), key_count
    )
    pair_totals = materialize(
        _sum_by_keys(
            [booking_deltas.select("pair", "appointments"), stored_bookings], ["pair"]
        )
    )
    old_count = F.col("bookings")
    new_count = F.col("bookings") + F.col("appointments")
    net_change = (new_count > 0).cast("int") - (old_count > 0).cast("int")
    bookings = _count_bookings(pair_totals, "bookings + appointments")
    changed_keys = pair_totals.select("pair")
    patient_deltas = pair_totals.select(
        "pair.clinic_name", net_change.alias("patients")
    )
    clinic_deltas = union_by_name(
        [patient_deltas, deltas.select("pair.clinic_name", *summaries.TOTAL_COLUMNS)]
    )
    run_concurrently(
        release.spark,
        lambda: release.merge(
            CLINIC_PATIENTS, bookings, changed_keys, clustered=True, key_count=key_count
        ),
        lambda: _apply_clinic_deltas(release, clinic_deltas),
    )


def _build_lead_times(release: Release, mart: DataFrame, _: MaintenanceConfig) -> None:
    """Store the lead-time report and the totals used to maintain it incrementally."""
    _apply_lead_time_deltas(release, summaries.lead_time_totals(mart))


def _refresh_lead_times(release: Release, revision: Revision) -> None:
    """Add new rows to the lead-time totals and retract the rows that they replace."""
    signed_rows = revision.signed_mart_rows(get_calendar(release))
    _apply_lead_time_deltas(release, summaries.lead_time_totals(signed_rows, "sign"))


def _select_stored_columns(
    release: Release, table_name: str, df: DataFrame
) -> DataFrame:
    return df.selectExpr(*release.columns(table_name))


def _apply_clinic_deltas(release: Release, deltas: DataFrame) -> None:
    totals = _apply_deltas(release, CLINIC_TOTALS, deltas, ["clinic_name"])
    release.replace(names.CLINIC_SUMMARY, summaries.format_clinic_summary(totals))


def _apply_lead_time_deltas(release: Release, deltas: DataFrame) -> None:
    totals = _apply_deltas(
        release, LEAD_TIME_TOTALS, deltas, ["lead_time_bucket", "sms_sent"]
    )
    release.replace(names.LEAD_TIME_REPORT, summaries.format_lead_time_report(totals))


def _clinic_patient_key() -> Column:
    return F.struct("clinic_name", "patient_id").alias("pair")


def _count_bookings(pair_totals: DataFrame, count_expr: str) -> DataFrame:
    bookings = pair_totals.select("pair", F.expr(count_expr).alias("bookings"))
    return bookings.filter("pair.patient_id IS NOT NULL AND bookings > 0")


def _sum_by_keys(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    df = union_by_name(dfs)
    measures = (name for name in df.columns if name not in keys)
    return df.groupBy(*keys).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in measures)
    )


def _apply_deltas(
    release: Release, table_name: str, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add deltas to a table of totals, dropping the groups that have no appointments left."""
    dfs = [release.table(table_name), deltas] if table_name in release else [deltas]
    release.replace(table_name, _sum_by_keys(dfs, keys).filter("appointments > 0"))
    return release.table(table_name)


class _DerivedTableSpec(NamedTuple):
    """A table's build and refresh functions, and the before-image columns that a refresh reads."""

    build: Callable[[Release, DataFrame, MaintenanceConfig], None]
    refresh: Callable[[Release, Revision], None] | None = None
    recall: tuple[str, ...] = ()


_AGGREGATE_INPUT_COLUMNS = ("scheduled_day", "appointment_day", "age", "no_show")
_DERIVED_TABLES = {
    names.DATE_SPINE: _DerivedTableSpec(_build_spine),
    names.MART: _DerivedTableSpec(_build_mart, _refresh_mart),
    names.PATIENT_SUMMARY: _DerivedTableSpec(
        _build_patients, _refresh_patients, ("patient_id",)
    ),
    names.CLINIC_SUMMARY: _DerivedTableSpec(
        _build_clinics,
        _refresh_clinics,
        ("clinic", "patient_id", *_AGGREGATE_INPUT_COLUMNS),
    ),
    names.LEAD_TIME_REPORT: _DerivedTableSpec(
        _build_lead_times,
        _refresh_lead_times,
        ("sms_reminder", *_AGGREGATE_INPUT_COLUMNS),
    ),
}
