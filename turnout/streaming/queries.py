"""Streaming job entry points that backfill ``output`` from the feeds stored in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from turnout import schemas
from turnout.marts import names
from turnout.plans import maintenance
from turnout.sources import tables
from turnout.sources.warehouse import Warehouse
from turnout.streaming import changes, messages, windows
from turnout.streaming.consumers import BatchFunction, replay


def _replay_messages(
    data_dir: str, warehouse: Warehouse, apply_batch: BatchFunction
) -> None:
    replay(
        tables.path(data_dir, tables.MESSAGES), schemas.MESSAGES, warehouse, apply_batch
    )


def _replay_changes(
    data_dir: str, warehouse: Warehouse, apply_batch: BatchFunction
) -> None:
    replay(
        tables.path(data_dir, tables.CHANGES), schemas.CHANGES, warehouse, apply_batch
    )


def stream_ingest_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest bus messages exactly once into an archive and a typed table, and return the latter."""
    warehouse = Warehouse(spark, output)
    _replay_messages(data_dir, warehouse, messages.ingest)
    return warehouse.table(messages.RAW_MESSAGES)


def stream_window_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count distinct messages per 15-minute window and event type as they arrive."""
    warehouse = Warehouse(spark, output)
    envelope_schema = {
        name: dtype for name, dtype in schemas.MESSAGES.items() if name != "payload"
    }
    replay(
        tables.path(data_dir, tables.MESSAGES),
        envelope_schema,
        warehouse,
        messages.count_windows,
    )
    return warehouse.table(windows.WINDOW_COUNTS)


def stream_lead_time_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the lead time and reminder report directly from bus messages."""
    warehouse = Warehouse(spark, output)
    _replay_messages(data_dir, warehouse, messages.report_lead_times)
    return warehouse.table(names.LEAD_TIME_REPORT)


def stream_mart_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the mart and its three summaries from the change feed, and return the mart."""
    warehouse = Warehouse(spark, output)
    _replay_changes(data_dir, warehouse, changes.refresh_marts)
    return warehouse.table(names.MART)


def stream_quality_gate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine failing changes as they arrive, and return the per-appointment quarantine report."""
    warehouse = Warehouse(spark, output)
    _replay_changes(data_dir, warehouse, changes.refresh_tested_marts)
    return changes.build_quarantine_report(warehouse.current())


def stream_clinic_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Start the clinic summary from the full extract, and keep it current as changes stream in."""
    warehouse = Warehouse(spark, output)
    raw_df = tables.appointments(spark, data_dir)
    maintenance.bootstrap_from_extract(
        warehouse, raw_df, maintenance.MaintenanceConfig([names.CLINIC_SUMMARY])
    )
    _replay_changes(data_dir, warehouse, changes.refresh_clinic_summary)
    return warehouse.table(names.CLINIC_SUMMARY)
