"""Materialized dashboard tables, computed solely from a published mart."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.dashboards import bookings, clinics, measures
from turnout.marts import names
from turnout.marts.summaries import LEAD_BUCKETS
from turnout.operators.frames import (
    WEIGHT_COLUMN,
    alias_columns,
    union_by_name,
    subtotals,
)
from turnout.session import run_concurrently, materialize
from turnout.sources.warehouse import Warehouse

# Grouping columns used by the panels. Two separate grains keep cardinality low: a few rows per
# clinic and month, rather than one for every combination of booking attributes.
_GRAINS = {
    "clinic_month": (
        *("clinic_name", "year", "quarter", "month"),
        *("same_day_appointment", "no_show", "is_utilized"),
    ),
    "booking": (
        *("lead_bucket", "sms_sent", "low_income", "hypertension"),
        *("same_day_appointment", "no_show"),
    ),
}


class Panel(NamedTuple):
    """A report with its key columns (excluding the clinic), primary metric and sample size column.

    If ``grain`` is set, the report reads counts pre-aggregated at that grain. Otherwise it reads
    the mart directly.
    """

    report: Callable[[DataFrame], DataFrame]
    grain: str | None
    keys: Sequence[str] = ()
    value: str = "no_show_rate"
    support: str = "appointments"


PANELS = {
    "clinic_ranking": Panel(clinics.clinic_ranking, "clinic_month"),
    "clinic_quarterly_trend": Panel(
        clinics.quarterly_trend, "clinic_month", ("year", "quarter")
    ),
    "dashboard_lead_buckets": Panel(
        bookings.lead_bucket_rates, "booking", ("lead_time_bucket",)
    ),
    "stratified_sms_effect": Panel(
        bookings.stratified_sms_effect,
        "booking",
        ("stratifier", "stratum"),
        "rate_difference",
        "sms_appointments",
    ),
    "clinic_risk_profile": Panel(
        clinics.risk_profile, None, (), "avg_risk_score", "patients"
    ),
    "named_measures": Panel(
        measures.serve,
        "clinic_month",
        ("grain", "month_start"),
        "operations_no_show_rate",
        "operations_appointments",
    ),
}


def refresh_dashboard(warehouse: Warehouse, snapshot: str = "current") -> DataFrame:
    """Write each panel to the table ``<snapshot>_<panel>`` and return each row's primary metric.

    All panels are built from the same mart release, and their tables are replaced together.
    """
    with warehouse.release() as release:
        mart = release.table(names.MART)
        counts = materialize(_aggregate_by_grain(mart))

        def write_panel(name: str) -> DataFrame:
            panel = PANELS[name]
            source_df = (
                counts.filter(F.col("grain") == panel.grain) if panel.grain else mart
            )
            release.replace(f"{snapshot}_{name}", panel.report(source_df))
            return _select_primary_metrics(
                release.table(f"{snapshot}_{name}"), snapshot, name
            )

        return union_by_name(
            run_concurrently(
                warehouse.spark, *(partial(write_panel, name) for name in PANELS)
            )
        )


def _aggregate_by_grain(mart: DataFrame) -> DataFrame:
    """Aggregate the mart to weighted rows at each grain in one scan, keeping the max lead time."""
    bucketed = mart.withColumn(
        "lead_bucket", LEAD_BUCKETS.position(F.col("lead_time_days"))
    )
    aggregations = {
        WEIGHT_COLUMN: F.count("*"),
        "lead_time_days": F.max("lead_time_days"),
    }
    return subtotals(bucketed, _GRAINS, **aggregations)


def _select_primary_metrics(df: DataFrame, snapshot: str, name: str) -> DataFrame:
    panel = PANELS[name]
    clinic = (
        F.col("clinic_name")
        if "clinic_name" in df.columns
        else F.lit(None).cast("string")
    )
    return df.select(
        *alias_columns(
            snapshot=snapshot,
            panel=name,
            clinic_name=clinic,
            item=F.concat_ws("/", *panel.keys),
            value=F.col(panel.value),
            support=F.col(panel.support),
        )
    )
