"""Standalone queries that build each model from a data directory. Tables go under ``output``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.marts import layers, names, summaries
from turnout.marts.calendar import DEFAULT_CALENDAR, Calendar, date_coverage
from turnout.marts.relations import load_mart
from turnout.sources import tables
from turnout.sources.warehouse import Warehouse


def stage_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and cast the 14 source columns, producing one row per raw row."""
    return layers.stage(tables.appointments(spark, data_dir))


def flagged_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit layer: every row with its repaired patient ID, lead time and error flags."""
    return layers.flag_appointments(stage_appointments(spark, data_dir))


def date_spine_coverage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Publish the date spine and return it with the raw appointment count for each day."""
    spine = Warehouse(spark, output).replace(names.DATE_SPINE, calendar.spine(spark))
    return date_coverage(spine, tables.appointments(spark, data_dir))


def appointments_mart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Publish the denormalized mart for dashboards: valid appointments with calendar attributes."""
    mart = layers.raw_to_mart(tables.appointments(spark, data_dir), calendar)
    return Warehouse(spark, output).replace(names.MART, mart, names.MART_PARTITIONS)


def latest_patient_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's attributes as of their latest visit, without computing statistics."""
    return summaries.latest_patient_attributes(load_mart(spark, data_dir))


def patient_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one row per patient: latest attributes and lifetime appointment statistics."""
    summary = summaries.patient_summary(load_mart(spark, data_dir))
    return Warehouse(spark, output).replace(names.PATIENT_SUMMARY, summary)


def clinic_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish appointment volume and rates per clinic, and return them by descending volume."""
    summary = summaries.clinic_summary(load_mart(spark, data_dir))
    published = Warehouse(spark, output).replace(names.CLINIC_SUMMARY, summary)
    return published.orderBy(F.desc("total_appointments"), "clinic_name")


def no_show_by_lead_time(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish no-show rates with and without reminders, stratified by lead time."""
    report = summaries.no_show_by_lead_time(load_mart(spark, data_dir))
    published = Warehouse(spark, output).replace(names.LEAD_TIME_REPORT, report)
    return summaries.sort_lead_time_report(published)
