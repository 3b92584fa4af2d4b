"""Unadjusted no-show rates by clinic, reminder, condition and lead time.

Unless a function says otherwise, a no-show is an outcome of exactly ``Yes`` and every other row
counts as attended. Percentages use half-even rounding to one decimal place.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions import extract
from turnout.functions.buckets import Buckets
from turnout.functions.exact import half_even, percent, rounded_ratio, to_wide_decimal
from turnout.functions.times import MICROS_PER_DAY, is_utc_midnight
from turnout.operators.frames import (
    WEIGHT_COLUMN,
    aggregate_rows,
    make_count_function,
    fill_categories,
    create_local_frame,
    alias_columns,
    with_totals,
)
from turnout.schemas import CONDITIONS, FLAGS

# Lead-time buckets in days, for the overall profile and for the reminder comparison.
PROFILE_BUCKETS = Buckets(
    (0, 7, 14, 30, 60, 90, 180),
    ("Same-day", "1–7d", "8–14d", "15–30d", "31–60d", "61–90d", "91–180d", "180d+"),
)
REMINDER_BUCKETS = Buckets(
    (3, 7, 14, 30, 60, 90),
    ("1–3d", "3–7d", "7–14d", "14–30d", "30–60d", "60–90d", "90d+"),
)
MAX_PLAUSIBLE_LEAD_DAYS = 9999


def preaggregate_appointments(raw: DataFrame) -> DataFrame:
    """Pre-aggregate appointments into weighted rows that most reports here accept as ``raw``.

    Rows are grouped by clinic, reminder, outcome, flags, whether age is 0, and lead-time category.
    Each group keeps the timestamps of its longest lead time. The result is valid for every report
    except ``rate_by_flag``, ``rate_by_lead_bucket`` and custom segments.
    """
    lead_time = extract.lead_micros()
    lead_time_keys = (
        F.signum(lead_time),
        lead_time > MICROS_PER_DAY,
        REMINDER_BUCKETS.position(lead_time, unit=MICROS_PER_DAY),
        extract.is_dated_before_booking(),
        is_utc_midnight("appointment_day"),
    )
    group_columns = ("clinic", "sms_reminder", "no_show", *FLAGS, "age")
    timestamps = F.max_by(
        F.struct("scheduled_day", "appointment_day"), lead_time
    ).alias("times")
    return (
        raw.withColumn("age", F.when(F.col("age") == 0, 0))
        .groupBy(*group_columns, *lead_time_keys)
        .agg(timestamps, F.count("*").alias(WEIGHT_COLUMN))
        .select(*group_columns, "times.*", WEIGHT_COLUMN)
    )


def _aggregate_outcomes_by(raw: DataFrame, group_key: Column | str) -> DataFrame:
    count = make_count_function(raw)
    counts = raw.groupBy(group_key).agg(
        *alias_columns(appointments=count(), no_shows=count(extract.is_no_show()))
    )
    return counts.withColumn("no_show_rate_pct", percent("no_shows", "appointments"))


def rate_by_clinic(raw: DataFrame) -> DataFrame:
    """Return each clinic's no-show rate and share of volume, along with the overall rate."""
    has_clinic = F.isnotnull("clinic")
    clinic_rates = _aggregate_outcomes_by(raw, "clinic")
    rates_with_totals = with_totals(
        clinic_rates,
        named_volume=F.sum(F.when(has_clinic, F.col("appointments"))),
        overall_rate_pct=percent(F.sum("no_shows"), F.sum("appointments")),
    )
    share = percent("appointments", "named_volume").alias("pct_of_total")
    return rates_with_totals.filter(has_clinic).select(
        *clinic_rates.columns, share, "overall_rate_pct"
    )


def rate_by_sms(raw: DataFrame) -> DataFrame:
    """Return the unadjusted no-show rate and share of volume with and without a reminder."""
    sms_rates = _aggregate_outcomes_by(
        raw.dropna(subset="sms_reminder"), extract.reminder_label().alias("sms")
    )
    share = percent("appointments", "volume").alias("pct_of_total")
    return with_totals(sms_rates, volume=F.sum("appointments")).select(
        *sms_rates.columns, share
    )


def segment_vs_overall(
    raw: DataFrame, segments: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compare the outcomes of named segments with the overall rate. Segments may overlap."""
    count = make_count_function(raw)
    segments = segments or {
        "negative_lead": extract.has_negative_lead(),
        "newborn_low_income": F.expr("age = 0 AND low_income = 1"),
    }
    is_no_show = extract.is_no_show()
    overall_rate = percent(count(is_no_show), count())
    counts = aggregate_rows(
        raw,
        (
            {
                "segment": name,
                "appointments": count(predicate),
                "no_shows": count(predicate & is_no_show),
                "overall_rate_pct": overall_rate,
            }
            for name, predicate in segments.items()
        ),
    )
    return counts.select(
        "segment",
        "appointments",
        "no_shows",
        (F.col("appointments") - F.col("no_shows")).alias("attended"),
        percent("no_shows", "appointments").alias("no_show_rate_pct"),
        "overall_rate_pct",
    )


def outcome_crosstab(raw: DataFrame) -> DataFrame:
    """Cross-tabulate valid reminder and outcome codes as row percentages, with a total row."""
    appointments = F.sum("appointments")
    no_shows = F.sum("no_shows")
    valid_rows = raw.filter(F.col("sms_reminder").isin(0, 1) & extract.has_outcome())
    return (
        _aggregate_outcomes_by(valid_rows, extract.reminder_label().alias("sms"))
        .rollup("sms")
        .agg(
            *alias_columns(
                appointments=appointments,
                showed_pct=percent(appointments - no_shows, appointments),
                no_show_pct=percent(no_shows, appointments),
            )
        )
        .fillna("Total", "sms")
    )


def negative_lead_crosstab(raw: DataFrame) -> DataFrame:
    """Return the outcome crosstab for appointments with a negative lead time."""
    return outcome_crosstab(raw.filter(extract.has_negative_lead()))


def _count_outcomes_by_flag(raw: DataFrame, flags: tuple[str, ...]) -> DataFrame:
    """Count rows and no-shows with and without each flag, ignoring invalid flag values."""
    count = make_count_function(raw)
    is_no_show = extract.is_no_show()

    def build_flag_aggs(flag: str) -> dict[str, object]:
        value = F.col(flag)
        is_absent = value == 0
        is_present = value > 0 if flag == "disability" else value == 1
        return {
            "flag": flag,
            "rows_without": count(is_absent),
            "rows_with": count(is_present),
            "missed_without": count(is_absent & is_no_show),
            "missed_with": count(is_present & is_no_show),
        }

    return aggregate_rows(raw, map(build_flag_aggs, flags))


def rate_by_flag(raw: DataFrame) -> DataFrame:
    """Return no-show rates with and without each condition and the reminder, for known outcomes."""
    return _count_outcomes_by_flag(
        raw.filter(extract.has_outcome()), (*CONDITIONS, "sms_reminder")
    ).select(
        "flag",
        "rows_without",
        "rows_with",
        F.try_divide("missed_without", "rows_without").alias("rate_without"),
        F.try_divide("missed_with", "rows_with").alias("rate_with"),
    )


def flag_lift(raw: DataFrame) -> DataFrame:
    """Return each condition's no-show rate difference in percentage points, sorted descending."""
    rows_with = to_wide_decimal("rows_with")
    rows_without = to_wide_decimal("rows_without")
    diff_numerator = (
        F.col("missed_with") * rows_without - F.col("missed_without") * rows_with
    )
    return (
        _count_outcomes_by_flag(raw, FLAGS)
        .select(
            "flag",
            percent("missed_with", "rows_with").alias("with_pct"),
            percent("missed_without", "rows_without").alias("without_pct"),
            percent(diff_numerator, rows_with * rows_without).alias("diff_pp"),
            "rows_with",
        )
        .orderBy(F.desc("diff_pp"), "flag")
    )


def rate_by_lead_bucket(raw: DataFrame) -> DataFrame:
    """Return the no-show rate for known outcomes in eight non-negative lead-time buckets."""
    lead_time = F.col("lead")
    return (
        raw.filter(extract.has_outcome())
        .withColumn("lead", extract.lead_hundredths())
        .filter(lead_time.between(0, MAX_PLAUSIBLE_LEAD_DAYS * 100))
        .groupBy(PROFILE_BUCKETS.position(lead_time, unit=100).alias("bucket_order"))
        .agg(
            *alias_columns(
                appointments=F.count("*"), no_shows=F.count_if(extract.is_no_show())
            )
        )
        .select(
            PROFILE_BUCKETS.label_at(F.col("bucket_order")).alias("lead_bucket"),
            "bucket_order",
            "appointments",
            rounded_ratio("no_shows", "appointments", 3).alias("no_show_rate"),
        )
    )


def filter_lead_longer_than(raw: DataFrame, days: int = 1) -> DataFrame:
    """Return rows whose lead time is strictly longer than ``days``."""
    return raw.filter(extract.lead_micros() > days * MICROS_PER_DAY)


def rate_by_lead_bucket_sms(raw: DataFrame) -> DataFrame:
    """Compare rates with and without a reminder across seven buckets of lead times over one day."""
    count = make_count_function(raw)
    is_no_show = extract.is_no_show()
    count_aggs = {"appointments": count(), "no_shows": count(is_no_show)}
    output_columns = []
    for code, group in enumerate(("no_sms", "sms")):
        in_group = F.col("sms_reminder") == code
        appointments_col = f"{group}_appointments"
        no_shows_col = f"{group}_no_shows"
        count_aggs |= {
            appointments_col: count(in_group),
            no_shows_col: count(in_group & is_no_show),
        }
        output_columns += [
            appointments_col,
            no_shows_col,
            percent(no_shows_col, appointments_col).alias(f"{group}_rate_pct"),
        ]
    bucket_order = REMINDER_BUCKETS.position(extract.lead_micros(), unit=MICROS_PER_DAY)
    bucket_counts = (
        filter_lead_longer_than(raw)
        .groupBy(bucket_order.alias("bucket_order"))
        .agg(*alias_columns(**count_aggs))
    )
    buckets = create_local_frame(
        raw.sparkSession,
        enumerate(REMINDER_BUCKETS.labels, start=1),
        "bucket_order int, lead_bucket string",
    )
    filled_counts = with_totals(
        fill_categories(bucket_counts, buckets, list(count_aggs)),
        baseline_pct=percent(F.sum("no_shows"), F.sum("appointments")),
    )
    return filled_counts.select(
        "lead_bucket", "bucket_order", *output_columns, "baseline_pct"
    )


def long_lead_tail(raw: DataFrame) -> DataFrame:
    """Summarize lead times over one day in one row: how many exceed 90 days, and the maximum."""
    count = make_count_function(raw)
    lead_time = extract.lead_micros()
    total_count = count()
    tail_count = count(lead_time > 90 * MICROS_PER_DAY)
    return filter_lead_longer_than(raw).agg(
        *alias_columns(
            leads_over_one_day=total_count,
            leads_over_90_days=tail_count,
            tail_share=F.try_divide(tail_count, total_count),
            max_lead_days=F.max(lead_time) / MICROS_PER_DAY,
        )
    )


def negative_lead_by_clinic(raw: DataFrame) -> DataFrame:
    """Return each clinic's share of negative lead times and the unweighted mean across clinics."""
    count = make_count_function(raw)
    negative_count = count(extract.has_negative_lead())
    counts = (
        raw.filter(F.isnotnull("clinic"))
        .groupBy("clinic")
        .agg(*alias_columns(appointments=count(), negative_leads=negative_count))
    )
    pct_tenths = half_even(F.col("negative_leads") * 1000, "appointments")
    return with_totals(
        counts.withColumn("negative_pct", pct_tenths / 10),
        mean_negative_pct=F.try_divide(F.sum(pct_tenths), F.count("*") * 10),
    )
