"""Micro-batch handlers for the change feed, whose rows may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.marts import names
from turnout.operators.frames import alias_columns, union_by_name
from turnout.operators.latest import deduplicate_by_key
from turnout.plans import maintenance
from turnout.plans.maintenance import UPDATED_AT, MaintenanceConfig
from turnout.plans.versions import VERSION_ORDER, VERSIONS, Revision
from turnout.quality.gates import flag_test_failures
from turnout.quality.schema_tests import EXPECTATIONS, RESULTS, run_tests
from turnout.session import run_concurrently, materialize
from turnout.sources.warehouse import Release, Warehouse

FAILING_CHANGES = "failing_changes"
QUARANTINE = "quarantined_changes"

_FAILURE_PREDICATE = "(fails_null_test OR fails_range_test)"


def refresh_marts(warehouse: Warehouse, changes: DataFrame) -> None:
    """Merge all changes into the mart and its summaries, recording those that fail quality tests."""
    config = MaintenanceConfig([names.MART, *names.SUMMARIES], extras=[UPDATED_AT])
    _refresh_marts(
        warehouse,
        changes,
        config,
        FAILING_CHANGES,
        flag_test_failures(changes).filter(_FAILURE_PREDICATE),
    )


def refresh_tested_marts(warehouse: Warehouse, changes: DataFrame) -> None:
    """Merge valid changes and quarantine the rest, so the marts keep the latest valid versions."""
    flagged_df = flag_test_failures(changes)
    accepted_df = flagged_df.filter(f"NOT {_FAILURE_PREDICATE}")
    failing_df = flagged_df.filter(_FAILURE_PREDICATE)
    _refresh_marts(
        warehouse, accepted_df, MaintenanceConfig(names.TABLES), QUARANTINE, failing_df
    )


def refresh_clinic_summary(warehouse: Warehouse, changes: DataFrame) -> None:
    """Update only the clinic summary, retracting versions superseded by edits and cancellations."""
    maintenance.apply_changes(
        warehouse, changes, MaintenanceConfig([names.CLINIC_SUMMARY])
    )


def build_quarantine_report(release: Release) -> DataFrame:
    """Report each appointment's served change and its quarantined change counts by failure type."""
    version = F.struct(*VERSION_ORDER)
    source_dfs = [
        release.table(VERSIONS).select("appointment_id", version.alias("served")),
        release.table(QUARANTINE).select(
            "appointment_id",
            version.alias("held"),
            "fails_null_test",
            "fails_range_test",
        ),
        release.table(names.MART).select(
            "appointment_id", F.lit(True).alias("in_mart")
        ),
    ]
    latest_served = F.max("served")
    latest_quarantined = F.max("held")
    aggregations = alias_columns(
        served_change_id=latest_served.change_id,
        null_failures=F.count_if("fails_null_test"),
        range_failures=F.count_if("fails_range_test"),
        held_back=F.coalesce(
            latest_quarantined > latest_served, latest_quarantined.isNotNull()
        ),
        in_mart=F.count("in_mart") > 0,
    )
    return union_by_name(source_dfs).groupBy("appointment_id").agg(*aggregations)


def _refresh_marts(
    warehouse: Warehouse,
    accepted_df: DataFrame,
    config: MaintenanceConfig,
    failures_table: str,
    failing_df: DataFrame,
) -> None:
    with warehouse.release() as release:

        def merge_changes() -> None:
            revision = maintenance.compute_revision(release, accepted_df)
            maintenance.apply_revision(release, revision, config)
            if RESULTS not in release or not revision.pairs.isEmpty():
                _validate_keys(release, revision)

        run_concurrently(
            warehouse.spark,
            merge_changes,
            lambda: _store_failing_changes(release, failures_table, failing_df),
        )


def _store_failing_changes(
    release: Release, failures_table: str, failing_df: DataFrame
) -> None:
    """Store failing changes, deduplicated by ``change_id`` within and across batches."""
    deduplicated_df = materialize(deduplicate_by_key(failing_df, "change_id"))
    if failures_table in release:
        existing_df = release.table(
            failures_table, keys=deduplicated_df.select("change_id")
        )
        deduplicated_df = materialize(
            deduplicated_df.join(existing_df.hint("merge"), "change_id", "left_anti")
        )
    if failures_table not in release or not deduplicated_df.isEmpty():
        release.merge(
            failures_table, deduplicated_df, deduplicated_df.select("change_id")
        )


def _validate_keys(release: Release, revision: Revision) -> None:
    """Check the stored mart rows affected by this batch for duplicate and null keys."""
    affected_tables = {
        names.MART: release.table(names.MART, keys=revision.appointment_ids()),
        names.PATIENT_SUMMARY: release.table(
            names.PATIENT_SUMMARY, keys=revision.patients()
        ),
        names.CLINIC_SUMMARY: release.table(names.CLINIC_SUMMARY),
    }
    run_tests(
        release, affected_tables, {name: EXPECTATIONS[name] for name in affected_tables}
    )
