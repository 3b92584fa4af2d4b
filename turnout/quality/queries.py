"""Quality checks over a data directory. Any tables they write are published under ``output``."""

from pyspark.sql import DataFrame, SparkSession

from turnout.marts import layers
from turnout.marts.relations import load_mart
from turnout.operators.frames import attach_scalars
from turnout.profiling import anomalies, volumes
from turnout.quality import clinic_names, findings, gates, monitors, reconciliation
from turnout.quality.schema_tests import (
    run_tests,
    build_candidate_relations,
    find_violations,
)
from turnout.sources import tables
from turnout.sources.warehouse import Warehouse


def schema_tests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the 20 uniqueness and not-null tests and store their violations.

    Tables already built under ``output`` are tested as stored; the rest are derived from raw data.
    """
    candidate_relations = build_candidate_relations(
        tables.appointments(spark, data_dir)
    )
    with Warehouse(spark, output).release() as release:
        stored_relations = {
            name: release.table(name) for name in candidate_relations if name in release
        }
        return run_tests(release, {**candidate_relations, **stored_relations})


def schema_test_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys and rows with nulls that fail the schema tests, for investigation."""
    return find_violations(
        build_candidate_relations(tables.appointments(spark, data_dir))
    )


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six anomaly counts for the raw extract, flagging those that are non-zero."""
    raw_df = tables.appointments(spark, data_dir)
    return findings.build_scorecard(
        attach_scalars(anomalies.anomaly_counts(raw_df), volumes.grain(raw_df))
    )


def quality_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warn about repeat patients, uneven clinic volumes, ordinal disability and the reminder paradox."""
    raw_df = tables.appointments(spark, data_dir)
    return findings.build_advisories(
        raw_df, volumes.visits_per_patient(raw_df), volumes.get_clinic_volumes(raw_df)
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check source freshness each morning, with a warning after 12 hours and an error after 25."""
    return monitors.check_source_freshness(
        monitors.summarize_daily_loads(tables.changes(spark, data_dir))
    )


def load_volume_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose load is missing or below half the trailing seven-day average."""
    return monitors.flag_load_volume_anomalies(
        monitors.summarize_daily_loads(tables.changes(spark, data_dir))
    )


def load_health_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily freshness, volume and quality gate status for the on-call engineer."""
    return monitors.build_health_report(tables.changes(spark, data_dir))


def weekly_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weeks in which the overall no-show rate changes by more than three percentage points."""
    return monitors.weekly_rate_drift(load_mart(spark, data_dir))


def accepted_range_gate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check every load for nulls and out-of-range codes, and publish only the loads that pass."""
    return gates.validate_and_publish_loads(
        tables.changes(spark, data_dir), Warehouse(spark, output)
    )


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows kept in or excluded from the mart, by reason; raise if layer counts disagree."""
    raw_df = tables.appointments(spark, data_dir)
    flagged_df = layers.flag_appointments(layers.stage(raw_df))
    return reconciliation.reconcile(
        raw_df, layers.build_clean_mart(flagged_df), flagged_df
    )


def unlisted_clinics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clinic names missing from the sites table, with suggested matches."""
    raw_df = tables.appointments(spark, data_dir)
    sites_df = tables.read_sites(spark, data_dir)
    return clinic_names.unlisted_clinics(raw_df, sites_df)
