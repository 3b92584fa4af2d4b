"""Definitions of the data model's seven relations, keyed by name."""

from pyspark.sql import DataFrame, SparkSession

from turnout.marts import layers, names, summaries
from turnout.marts.calendar import DEFAULT_CALENDAR, Calendar
from turnout.sources import tables
from turnout.sources.warehouse import Warehouse


def define_views(raw: DataFrame) -> dict[str, DataFrame]:
    """Define the staged and flagged views, which are never materialized."""
    staged = layers.stage(raw)
    return {names.STAGED: staged, names.FLAGGED: layers.flag_appointments(staged)}


def define_summaries(mart: DataFrame) -> dict[str, DataFrame]:
    """Define the patient, clinic and lead-time summaries of a mart."""
    return {
        names.PATIENT_SUMMARY: summaries.patient_summary(mart),
        names.CLINIC_SUMMARY: summaries.clinic_summary(mart),
        names.LEAD_TIME_REPORT: summaries.no_show_by_lead_time(mart),
    }


def define_relations(
    raw: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> dict[str, DataFrame]:
    """Define all seven relations lazily over a raw table; nothing is computed or written."""
    views = define_views(raw)
    mart = layers.build_clean_mart(views[names.FLAGGED], calendar)
    spine = calendar.spine(raw.sparkSession)
    return {
        **views,
        names.DATE_SPINE: spine,
        names.MART: mart,
        **define_summaries(mart),
    }


def load_mart(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Read the mart from ``warehouse`` if given, or build it from the extract in ``data_dir``."""
    if warehouse:
        return Warehouse(spark, warehouse).table(names.MART)
    return layers.raw_to_mart(tables.appointments(spark, data_dir))
