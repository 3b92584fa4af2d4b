"""Patient history queries over the registry and appointments in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from turnout.marts.relations import load_mart
from turnout.registry import history
from turnout.session import materialize
from turnout.sources import tables
from turnout.sources.warehouse import Warehouse

MID_2025 = datetime(2025, 7, 1, tzinfo=UTC)


def _load_patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.build_patient_history(tables.read_registry(spark, data_dir))


def patient_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of patient attributes from the registration system."""
    return Warehouse(spark, output).replace(
        "patient_history", _load_patient_history(spark, data_dir)
    )


def point_in_time_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean appointment with the patient's registry attributes as of booking time."""
    history_df = materialize(_load_patient_history(spark, data_dir))
    return history.join_attributes_at_booking(load_mart(spark, data_dir), history_df)


def patient_state_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = MID_2025
) -> DataFrame:
    """Return each patient's recorded state as of ``moment``, using only the denormalized mart."""
    return history.get_patient_state_as_of(load_mart(spark, data_dir), moment)


def attribute_backfill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which clinics' appointment rows were overwritten with current patient conditions."""
    history_df = materialize(_load_patient_history(spark, data_dir))
    return history.audit_backfill(load_mart(spark, data_dir), history_df)
