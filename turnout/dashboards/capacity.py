"""Capacity utilization: appointments relative to the slots that clinics offered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.dashboards.measures import dimension
from turnout.operators.frames import alias_columns
from turnout.operators.latest import latest_per_key


def monthly_slots(slot_reports: DataFrame) -> DataFrame:
    """Sum slots per clinic and month from each session's latest report, dropping it if invalid."""
    return (
        latest_per_key(slot_reports, ["session_id"], ["reported_at"])
        .filter("clinic IS NOT NULL AND session_date IS NOT NULL AND slots >= 0")
        .groupBy(
            *alias_columns(
                clinic_name=F.col("clinic"),
                month_start=F.trunc("session_date", "month"),
            )
        )
        .agg(F.sum("slots").alias("slots"))
    )


def capacity_utilization(
    mart: DataFrame, slot_reports: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return booked and attended appointments per slot for each clinic and month in either input.

    Both sides are aggregated to one row per clinic and month before the full outer join.
    """
    demand = (
        mart.filter(F.isnotnull("clinic_name"))
        .groupBy("clinic_name", dimension("month_start"))
        .agg(*alias_columns(booked=F.count("*"), attended=F.count_if("is_utilized")))
    )
    return (
        demand.join(monthly_slots(slot_reports), ["clinic_name", "month_start"], "full")
        .fillna(0, ["booked", "attended"])
        .join(
            sites.selectExpr("clinic AS clinic_name", "district"), "clinic_name", "left"
        )
        .select(
            "clinic_name",
            "month_start",
            "district",
            "slots",
            "booked",
            "attended",
            F.try_divide("booked", "slots").alias("booked_rate"),
            F.try_divide("attended", "slots").alias("utilization_rate"),
        )
    )
