"""Intervals and attribute changes between a patient's consecutive visits.

A placeholder patient ID can cause heavy data skew, so no window runs over a patient's raw
visits. Visits are pre-aggregated to the first and last of each period, with periods short enough
that gaps within them do not affect the result. Each window partition then has at most one row
per calendar period, regardless of the patient's visit count.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from turnout.functions import extract
from turnout.functions.exact import rounded_ratio
from turnout.functions.times import elapsed_days, utc_day
from turnout.operators.frames import alias_columns
from turnout.operators.ranking import number_rows
from turnout.schemas import CONDITIONS

# Pattern name -> (earlier visit outcome, later visit outcome).
TWO_VISIT_PATTERNS = {"show_noshow": ("No", "Yes"), "show_show": ("No", "No")}
RETURN_PATTERNS = {"noshow_show": ("Yes", "No"), "show_show": ("No", "No")}

TWO_VISIT_ATTRIBUTES = ("age", *CONDITIONS)


def _filter_valid_visits(raw: DataFrame) -> DataFrame:
    return raw.filter(extract.has_patient() & F.isnotnull("appointment_day"))


def _patient_windows(period_col: str) -> tuple[WindowSpec, WindowSpec]:
    """Return ordered and unbounded per-patient windows, which share one shuffle and sort."""
    ordered_window = Window.partitionBy("patient_id").orderBy(period_col)
    return ordered_window, ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def visit_gaps(raw: DataFrame) -> DataFrame:
    """Return each patient's ``visits`` and ``gap_days``, the sum of whole days between visits.

    Visits on the same date are less than a day apart, so only gaps between dates add to the sum.
    Totals are taken from the patient's first date, which is the only row with a null gap.
    """
    daily_visits = (
        _filter_valid_visits(raw)
        .groupBy("patient_id", utc_day("appointment_day").alias("day"))
        .agg(
            *alias_columns(
                visits=F.count("*"),
                first=F.min("appointment_day"),
                last=F.max("appointment_day"),
            )
        )
    )
    ordered_window, unbounded_window = _patient_windows("day")
    return (
        daily_visits.withColumn(
            "gap", elapsed_days(F.lag("last").over(ordered_window), "first")
        )
        .withColumns(
            {
                "visits": F.sum("visits").over(unbounded_window),
                "gap_days": F.sum("gap").over(unbounded_window),
            }
        )
        .filter(F.isnull("gap"))
        .select("patient_id", "visits", F.zeroifnull("gap_days").alias("gap_days"))
    )


def mean_visit_interval(raw: DataFrame) -> DataFrame:
    """Return each patient's mean number of whole days between visits; null for a single visit."""
    mean_interval = F.try_divide("gap_days", F.col("visits") - 1)
    return visit_gaps(raw).select(
        "patient_id", "visits", mean_interval.alias("mean_interval_days")
    )


def visit_count_intervals(raw: DataFrame) -> DataFrame:
    """Return the number of patients and the average of their mean intervals per visit count."""
    # Patients in a group have the same number of gaps, so the mean of means is one exact ratio.
    mean_interval = rounded_ratio(
        F.sum("gap_days"), F.count("*") * (F.col("visits") - 1), 1
    )
    return (
        visit_gaps(raw)
        .groupBy("visits")
        .agg(*alias_columns(patients=F.count("*"), avg_interval_days=mean_interval))
    )


def is_busiest_patient(visit_counts: DataFrame) -> Column:
    """Return a predicate matching the patient with the most visits, breaking ties by lowest ID."""
    ranked = visit_counts.orderBy(F.desc("visits"), "patient_id")
    return F.col("patient_id").isin([row.patient_id for row in ranked.take(1)])


def busiest_patient_history(raw: DataFrame, visit_counts: DataFrame) -> DataFrame:
    """Return all rows for the patient with the most visits, numbered chronologically."""
    sort_keys = [F.asc_nulls_last("appointment_day"), "appointment_id"]
    return number_rows(
        raw.filter(is_busiest_patient(visit_counts)), sort_keys, "visit_no"
    )


def _first_and_last_visit_aggs(attributes: Sequence[str]) -> list[Column]:
    visit = F.struct("appointment_day", "appointment_id", "no_show", *attributes)
    return alias_columns(visits=F.count("*"), first=F.min(visit), last=F.max(visit))


def _compare_visit_pairs(
    pairs: DataFrame, patterns: Mapping[str, tuple[str, str]], attributes: Sequence[str]
) -> DataFrame:
    """Keep the (``earlier``, ``later``) pairs matching a pattern and add attribute differences."""
    outcomes = F.array("earlier.no_show", "later.no_show")
    pattern = F.coalesce(
        *(
            F.when(outcomes == F.lit(list(expected)), name)
            for name, expected in patterns.items()
        )
    )
    differences = {
        f"diff_{name}": F.expr(f"bigint(later.{name}) - earlier.{name}")
        for name in attributes
    }
    any_change = reduce(or_, (difference != 0 for difference in differences.values()))
    return pairs.withColumns(
        {"pattern": pattern, **differences, "any_change": any_change.eqNullSafe(True)}
    ).filter(F.isnotnull("pattern"))


def two_visit_changes(raw: DataFrame) -> DataFrame:
    """Return attribute changes for patients who have exactly two visits and attended the first."""
    pairs = (
        _filter_valid_visits(raw)
        .groupBy("patient_id")
        .agg(*_first_and_last_visit_aggs(TWO_VISIT_ATTRIBUTES))
        .filter("visits = 2")
        .selectExpr("patient_id", "first AS earlier", "last AS later")
    )
    return _compare_visit_pairs(pairs, TWO_VISIT_PATTERNS, TWO_VISIT_ATTRIBUTES).drop(
        "earlier", "later"
    )


def visit_transitions(
    raw: DataFrame, gap_threshold_days: int = 20, min_visits: int = 3
) -> DataFrame:
    """Return changes between frequent patients' consecutive visits whose gap exceeds the threshold.

    Two visits within a period of ``gap_threshold_days + 1`` days cannot exceed the threshold, so
    every qualifying pair is the last visit of one period and the first of the patient's next.
    """
    period = F.floor(utc_day("appointment_day") / (gap_threshold_days + 1)).alias(
        "period"
    )
    ordered_window, unbounded_window = _patient_windows("period")
    gap_days = elapsed_days("earlier.appointment_day", "later.appointment_day").cast(
        "int"
    )
    pairs = (
        _filter_valid_visits(raw)
        .groupBy("patient_id", period)
        .agg(*_first_and_last_visit_aggs(CONDITIONS))
        .select(
            "patient_id",
            *alias_columns(
                earlier=F.lag("last").over(ordered_window),
                later=F.col("first"),
                visits=F.sum("visits").over(unbounded_window),
            ),
        )
        .filter((F.col("visits") >= min_visits) & (gap_days > gap_threshold_days))
    )
    return _compare_visit_pairs(pairs, RETURN_PATTERNS, CONDITIONS).select(
        "later.appointment_id",
        "patient_id",
        "pattern",
        F.col("earlier.appointment_day").alias("previous_day"),
        "later.appointment_day",
        gap_days.alias("gap_days"),
        *(f"diff_{name}" for name in CONDITIONS),
        "any_change",
    )
