"""Anomalies in the raw extract: fractional patient IDs, negative lead times and age outliers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions import extract
from turnout.functions.identifiers import is_fractional, repaired_id, to_exact_long
from turnout.functions.times import is_utc_midnight
from turnout.operators.frames import (
    aggregate_rows,
    attach_scalars,
    make_count_function,
    alias_columns,
)
from turnout.operators.joins import lookup_join
from turnout.operators.ranking import salted_sort, top_n
from turnout.schemas import CONDITIONS
from turnout.session import materialize

MAX_PLAUSIBLE_AGE = 100
PREVIEW_DISABILITY_LEVEL = 2


def is_reported_anomaly() -> Column:
    """Return a predicate for the rows this module's row-level reports select by default."""
    return (
        is_fractional(F.col("patient_id"))
        | _has_unexplained_lead()
        | ~F.col("age").between(0, MAX_PLAUSIBLE_AGE)
        | (F.col("disability") == PREVIEW_DISABILITY_LEVEL)
    )


def _has_unexplained_lead() -> Column:
    is_not_walk_in = extract.is_dated_before_booking() | ~is_utc_midnight(
        "appointment_day"
    )
    return extract.has_negative_lead() & is_not_walk_in


def anomaly_counts(raw: DataFrame) -> DataFrame:
    """Return one row of lead-time, age and disability anomaly counts and the overall no-show rate."""
    return raw.withColumn("lead", extract.lead_hundredths() / 100).agg(
        *alias_columns(
            negative_leads=F.expr("count_if(lead < 0)"),
            leads_under_one_day=F.expr("count_if(lead >= 0 AND lead < 1)"),
            leads_over_180=F.expr("count_if(lead > 180)"),
            negative_lead_share=F.expr("try_divide(count_if(lead < 0), count(*))"),
            age_negative=F.expr("count_if(age < 0)"),
            age_zero=F.expr("count_if(age = 0)"),
            age_over_110=F.expr("count_if(age > 110)"),
            disability_over_1=F.expr("count_if(disability > 1)"),
            no_show_rate=F.try_divide(
                F.count_if(extract.is_no_show()), F.count_if(extract.has_outcome())
            ),
        )
    )


def id_integrality(raw: DataFrame, visits: DataFrame) -> DataFrame:
    """Return a one-row summary of whether patient IDs can be cast to integers without loss."""
    has_fractional_id = is_fractional(F.col("patient_id"))
    id_counts = visits.agg(
        *alias_columns(
            numbered_rows=F.zeroifnull(F.sum("visits")),
            fractional_rows=F.zeroifnull(
                F.sum(F.when(has_fractional_id, F.col("visits")))
            ),
            distinct_ids=F.count("*"),
        )
    )
    return attach_scalars(
        id_counts, raw.agg(make_count_function(raw)().alias("total_rows"))
    ).selectExpr(
        "total_rows",
        "total_rows - numbered_rows AS missing_rows",
        "fractional_rows",
        "try_divide(fractional_rows, total_rows) AS fractional_share",
        "fractional_rows = 0 AS safe_to_cast",
        "distinct_ids",
    )


def fractional_id_rows(raw: DataFrame) -> DataFrame:
    """Return rows with a fractional patient ID, along with columns that help identify them."""
    context_columns = ("gender", "scheduled_day", "appointment_day", "age", "clinic")
    fractional = raw.filter(is_fractional(F.col("patient_id")))
    return fractional.select("appointment_id", "patient_id", *context_columns)


def id_repair_collisions(
    raw: DataFrame, candidates: DataFrame | None = None
) -> DataFrame:
    """Return rows with a fractional patient ID and the count of rows already using the repaired ID.

    If ``candidates`` (a subset of ``raw``) is given, only those rows are searched for fractional IDs.
    """
    patient_id = F.col("patient_id")
    fractional = fractional_id_rows(candidates or raw)
    repaired = materialize(
        fractional.withColumn("repaired_id", repaired_id(patient_id))
    )
    # Only colliding rows are counted, so the full table is scanned but not shuffled.
    integer_ids = raw.select(to_exact_long(patient_id).alias("repaired_id"))
    colliding = lookup_join(
        integer_ids,
        repaired.select("repaired_id").distinct(),
        "repaired_id",
        "left_semi",
    )
    collision_counts = materialize(
        colliding.groupBy("repaired_id").agg(F.count("*").alias("matches"))
    )
    joined = lookup_join(repaired, collision_counts, "repaired_id")
    return joined.select(*repaired.columns, F.zeroifnull("matches").alias("matches"))


def lead_sign_breakdown(raw: DataFrame) -> DataFrame:
    """Count lead times by sign, splitting negatives into midnight-timestamp artefacts and errors."""
    count = make_count_function(raw)
    lead = extract.lead_micros()
    earlier_date = extract.is_dated_before_booking()
    all_rows = F.lit(True)
    negative = lead < 0
    midnight = is_utc_midnight("appointment_day")
    same_date = negative & ~earlier_date
    category_conditions = {
        "negative": (negative, all_rows),
        "zero": (lead == 0, all_rows),
        "positive": (lead > 0, all_rows),
        "same_date": (same_date, negative),
        "earlier_date": (earlier_date, negative),
        "at_midnight": (same_date & midnight, same_date),
        "not_midnight": (same_date & ~midnight, same_date),
    }
    return aggregate_rows(
        raw,
        (
            {
                "category": category,
                "row_count": count(condition),
                "share": F.try_divide(count(condition), count(parent_condition)),
            }
            for category, (condition, parent_condition) in category_conditions.items()
        ),
    )


def negative_lead_rows(raw: DataFrame) -> DataFrame:
    """Return rows with a negative lead time not caused by a midnight timestamp, most negative first."""
    earlier_date = extract.is_dated_before_booking()
    negative_leads = raw.filter(_has_unexplained_lead()).select(
        "appointment_id",
        "patient_id",
        "scheduled_day",
        "appointment_day",
        extract.lead_hours().alias("lead_hours"),
        "clinic",
        "no_show",
        "sms_reminder",
        F.when(earlier_date, "earlier_date").otherwise("not_midnight").alias("kind"),
    )
    # A sort samples its input first; materializing the few matches avoids a second full scan.
    return salted_sort(materialize(negative_leads), ["lead_hours", "appointment_id"])


def age_outlier_rows(raw: DataFrame, max_age: int = MAX_PLAUSIBLE_AGE) -> DataFrame:
    """Return rows with an age below 0 or above ``max_age``."""
    age = F.col("age")
    kind = F.when(age < 0, "negative").otherwise(f"over_{max_age}")
    return raw.filter((age < 0) | (age > max_age)).withColumn("kind", kind)


def segment_preview(
    raw: DataFrame, condition: Column, columns: Sequence[str], limit: int = 20
) -> DataFrame:
    """Return a segment's first rows by appointment ID, each with the segment's total row count."""
    segment = raw.filter(condition)
    preview = top_n(segment.select(*columns), ["appointment_id"], limit)
    return attach_scalars(preview, segment.agg(F.count("*").alias("segment_rows")))


def disability_preview(
    raw: DataFrame, level: int = PREVIEW_DISABILITY_LEVEL
) -> DataFrame:
    """Preview rows at one disability level to check that it is not a count of the other flags."""
    columns = (
        "appointment_id",
        "patient_id",
        "age",
        "gender",
        *CONDITIONS,
        "clinic",
        "no_show",
    )
    return segment_preview(raw, F.col("disability") == level, columns)
