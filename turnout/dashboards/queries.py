"""Dashboard queries that run on the extract in ``data_dir`` or on the mart in a ``warehouse``."""

from pyspark.sql import DataFrame, SparkSession

from turnout.dashboards import (
    bookings,
    capacity,
    clinics,
    estimates,
    evidence,
    measures,
)
from turnout.marts.relations import load_mart
from turnout.sources import tables


def clinic_ranking(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rank clinics with at least 50 appointments by no-show rate."""
    return clinics.clinic_ranking(load_mart(spark, data_dir, warehouse))


def clinic_quarterly_trend(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return each clinic's no-show rate by year and quarter."""
    return clinics.quarterly_trend(load_mart(spark, data_dir, warehouse))


def clinic_rank_stability(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report whether the same clinics have the highest no-show rates from quarter to quarter."""
    return clinics.rank_stability(load_mart(spark, data_dir, warehouse))


def clinic_adjusted_rates(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return each clinic's no-show rate, adjusted for its mix of walk-ins and lead times."""
    return clinics.adjusted_rates(load_mart(spark, data_dir, warehouse))


def clinic_risk_profile(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Summarize patient conditions per clinic and rank clinics by mean patient risk."""
    return clinics.risk_profile(load_mart(spark, data_dir, warehouse))


def dashboard_lead_buckets(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the no-show rate by lead-time bucket."""
    return bookings.lead_bucket_rates(load_mart(spark, data_dir, warehouse))


def stratified_sms_effect(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compare appointments with and without a reminder in each stratum to expose confounding."""
    return bookings.stratified_sms_effect(load_mart(spark, data_dir, warehouse))


def rate_by_population(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return no-show and reminder metrics for walk-ins, scheduled visits and both combined."""
    return bookings.rate_by_population(load_mart(spark, data_dir, warehouse))


def named_measures(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the Finance and Operations measures overall, by clinic, by month and by both."""
    return measures.serve(load_mart(spark, data_dir, warehouse))


def approx_distinct_patients(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate distinct patient counts per clinic and quarter, with subtotals."""
    return estimates.distinct_patients(load_mart(spark, data_dir, warehouse))


def approx_lead_quantiles(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate the quartiles and 90th percentile of scheduled lead time for each clinic."""
    return estimates.lead_quantiles(load_mart(spark, data_dir, warehouse))


def capacity_utilization(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compare booked and attended appointments with reported slots, per clinic and month."""
    return capacity.capacity_utilization(
        load_mart(spark, data_dir, warehouse),
        tables.read_capacity(spark, data_dir),
        tables.read_sites(spark, data_dir),
    )


def clinic_rate_intervals(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Flag clinics whose scheduled no-show rate differs significantly from the overall rate."""
    return evidence.rate_intervals(load_mart(spark, data_dir, warehouse))


def pooled_reminder_effect(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate the pooled reminder effect: crude, adjusted for lead time, and also for clinic."""
    return evidence.pooled_reminder_effect(load_mart(spark, data_dir, warehouse))


def rate_by_prior_no_shows(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the no-show rate grouped by the patient's number of prior no-shows."""
    return evidence.rate_by_prior_no_shows(load_mart(spark, data_dir, warehouse))
