"""The patient, clinic and lead-time summaries of the mart.

The clinic and lead-time summaries are split into additive totals and a final projection. A full
rebuild and a streaming refresh, which adds and retracts totals, therefore share one definition.
Rates and means are rounded half up to one decimal place. Null outcomes count in the denominator.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout import schemas
from turnout.functions.buckets import Buckets
from turnout.functions.exact import half_up, percent
from turnout.functions.times import utc_date
from turnout.operators.frames import alias_columns
from turnout.operators.latest import latest_per_key
from turnout.session import built_once

# Lead-time buckets in days, with the labels used by the dashboards.
LEAD_BUCKETS = Buckets(
    (0, 7, 30, 60), ("Same day", "1–7 days", "8–30 days", "31–60 days", "60+ days")
)

PATIENT_ATTRIBUTES = ("gender", "age", *schemas.CONDITIONS)
TOTAL_COLUMNS = (
    "appointments",
    "outcomes",
    "no_shows",
    "scheduled",
    "scheduled_lead_hundredths",
)


def filter_scheduled(mart: DataFrame) -> DataFrame:
    """Exclude walk-in (same-day) appointments."""
    return mart.filter("NOT same_day_appointment")


@built_once
def totals(sign: str | None = None) -> tuple[Column, ...]:
    """Build the additive aggregates in ``TOTAL_COLUMNS``. Rows with ``sign`` -1 are retractions."""
    weight = F.col(sign) if sign else F.lit(1)
    is_scheduled = ~F.col("same_day_appointment")
    lead_hundredths = F.rint(F.col("lead_time_days") * 100).cast("bigint")
    exprs = (
        weight,
        F.when(F.isnotnull("no_show"), weight).otherwise(0),
        F.when(F.col("no_show"), weight).otherwise(0),
        F.when(is_scheduled, weight).otherwise(0),
        F.when(is_scheduled, weight * lead_hundredths).otherwise(0),
    )
    return tuple(
        F.sum(expr).alias(name) for name, expr in zip(TOTAL_COLUMNS, exprs, strict=True)
    )


@built_once
def _metric_columns(*names: str) -> tuple[Column, ...]:
    """Derive metrics from totals. Outcome counts are null, not 0, when all outcomes are null."""
    outcomes = F.col("outcomes")
    no_shows = F.when(outcomes > 0, F.col("no_shows"))
    mean_lead = half_up("scheduled_lead_hundredths", F.col("scheduled") * 10) / 10
    metrics = {
        "total_appointments": F.col("appointments"),
        "total_patients": F.col("patients"),
        "no_show_count": no_shows,
        "no_show_rate_pct": percent(no_shows, "appointments", half_up),
        "utilization_rate_pct": percent(outcomes - no_shows, "appointments", half_up),
        "avg_scheduled_lead_time_days": mean_lead,
        "avg_lead_time_days": mean_lead,
    }
    return tuple(metrics[name].alias(name) for name in names)


def clinic_summary(mart: DataFrame) -> DataFrame:
    """Compute volume, distinct patients, no-show/utilization rates and mean lead time by clinic."""
    patient_totals = mart.groupBy("clinic_name", "patient_id").agg(*totals())
    return format_clinic_summary(roll_up_clinics(patient_totals))


def roll_up_clinics(patient_totals: DataFrame) -> DataFrame:
    """Roll up (clinic, patient) totals to clinic level and count distinct ``patients``."""
    return patient_totals.groupBy("clinic_name").agg(
        F.count("patient_id").alias("patients"),
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS),
    )


def format_clinic_summary(clinic_totals: DataFrame) -> DataFrame:
    """Derive the clinic summary from its totals. Utilization is attended / booked appointments."""
    metrics = _metric_columns(
        "total_appointments",
        "total_patients",
        "no_show_count",
        "no_show_rate_pct",
        "utilization_rate_pct",
        "avg_scheduled_lead_time_days",
    )
    return clinic_totals.select("clinic_name", *metrics)


def no_show_by_lead_time(mart: DataFrame) -> DataFrame:
    """Summarize no-shows by lead-time bucket and reminder status, excluding walk-ins.

    Reminders are mostly sent for long lead times, which have higher no-show rates, so they appear
    harmful in aggregate. Stratifying by lead-time bucket removes that confounding.
    """
    return format_lead_time_report(lead_time_totals(mart))


def lead_time_totals(mart: DataFrame, sign: str | None = None) -> DataFrame:
    """Aggregate totals by lead-time bucket and reminder status."""
    bucket = (
        LEAD_BUCKETS.numbered().label(F.col("lead_time_days")).alias("lead_time_bucket")
    )
    return filter_scheduled(mart).groupBy(bucket, "sms_sent").agg(*totals(sign))


def format_lead_time_report(bucket_totals: DataFrame) -> DataFrame:
    """Derive the lead-time report from its totals."""
    metrics = _metric_columns(
        "total_appointments", "no_show_count", "no_show_rate_pct", "avg_lead_time_days"
    )
    return bucket_totals.select("lead_time_bucket", "sms_sent", *metrics)


def sort_lead_time_report(report: DataFrame) -> DataFrame:
    """Sort by bucket and reminder status. With at most 15 rows, no range shuffle is needed."""
    return report.coalesce(1).orderBy("lead_time_bucket", F.asc_nulls_last("sms_sent"))


def latest_patient_attributes(mart: DataFrame) -> DataFrame:
    """Return attributes from each patient's latest visit; the highest appointment ID wins ties."""
    order_by = ("appointment_at", "appointment_id")
    visits = mart.filter("patient_id IS NOT NULL").select(
        "patient_id", *order_by, *PATIENT_ATTRIBUTES
    )
    return latest_per_key(visits, ["patient_id"], order_by).drop(*order_by)


def patient_summary(mart: DataFrame) -> DataFrame:
    """Return each patient's latest attributes and lifetime appointment statistics.

    Pre-aggregating by patient and clinic counts distinct clinics without collecting a set per
    patient. Map-side aggregation also reduces skew from a placeholder patient before the shuffle.
    """
    clinic_aggs, patient_aggs, output_columns = _patient_columns()
    return (
        mart.filter("patient_id IS NOT NULL")
        .groupBy("patient_id", "clinic_name")
        .agg(*clinic_aggs)
        .groupBy("patient_id")
        .agg(*patient_aggs)
        .select("patient_id", *output_columns)
    )


@built_once
def _patient_columns() -> tuple[list[Column], list[Column], list[Column]]:
    clinic_aggs = alias_columns(
        latest=F.max(F.struct("appointment_at", "appointment_id", *PATIENT_ATTRIBUTES)),
        earliest=F.min("appointment_at"),
        appointments=F.count("*"),
        no_shows=F.sum(F.col("no_show").cast("int")),
        reminders=F.sum(F.col("sms_sent").cast("int")),
    )
    patient_aggs = alias_columns(
        latest=F.max("latest"),
        earliest=F.min("earliest"),
        **{name: F.sum(name) for name in ("appointments", "no_shows", "reminders")},
        clinics=F.count("clinic_name"),
    )
    output_columns = alias_columns(
        **{name: F.col(f"latest.{name}") for name in PATIENT_ATTRIBUTES},
        total_appointments=F.col("appointments"),
        no_show_count=F.col("no_shows"),
        no_show_rate_pct=percent("no_shows", "appointments", half_up),
        sms_count=F.col("reminders"),
        clinics_visited=F.col("clinics"),
        first_appointment_at=utc_date("earliest"),
        last_appointment_at=utc_date("latest.appointment_at"),
    )
    return clinic_aggs, patient_aggs, output_columns
