"""Readers for source tables, each stored as a ``<table>.parquet`` file or directory.

Every read validates the stored columns against the declared schema. Passing that schema to the
reader instead would silently return nulls for a renamed column.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from turnout import schemas

APPOINTMENTS = "appointments_raw"
CHANGES = "appointment_changes"
MESSAGES = "appointment_messages"


def path(data_dir: str, table: str) -> str:
    """Return the table's Parquet path under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def _read(
    spark: SparkSession, data_dir: str, table: str, schema: Mapping[str, str]
) -> DataFrame:
    return schemas.conform_to_schema(
        spark.read.parquet(path(data_dir, table)), schema, table
    )


def appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scheduling system's full extract, one row per exported appointment."""
    return _read(spark, data_dir, APPOINTMENTS, schemas.APPOINTMENTS)


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nightly change feed, one row per appointment version."""
    return _read(spark, data_dir, CHANGES, schemas.CHANGES)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read create, update and cancel events from the message bus, one row per delivery."""
    return _read(spark, data_dir, MESSAGES, schemas.MESSAGES)


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports awaiting ingestion, one row per line."""
    return _read(spark, data_dir, "extract_lines", schemas.EXPORT_LINES)


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the patient registry, one row per version of a patient record."""
    return _read(spark, data_dir, "patient_registry", schemas.REGISTRY)


def read_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the capacity feed, one row per report on a clinician's session."""
    return _read(spark, data_dir, "clinic_capacity", schemas.CAPACITY)


def read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the site reference table, one row per clinic."""
    return _read(spark, data_dir, "clinic_sites", schemas.SITES)
