"""Statistical checks on rate differences: confidence intervals, confounding and repeat patients."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.dashboards.measures import no_show_rates
from turnout.functions.times import utc_day
from turnout.marts.summaries import LEAD_BUCKETS, filter_scheduled
from turnout.operators.frames import alias_columns, subtotals, with_totals

# The z-score for a two-sided 95% confidence interval.
Z_95 = 1.96

# Placeholder IDs that the scheduling system uses for unknown patients.
PLACEHOLDER_PATIENTS = (999_999_999,)

ADJUSTMENTS = {
    "nothing": (),
    "lead_time": ("lead",),
    "lead_time_and_clinic": ("lead", "clinic_name"),
}


def rate_intervals(mart: DataFrame, z: float = Z_95) -> DataFrame:
    """Return each clinic's no-show rate with its Wilson confidence interval.

    Only scheduled visits with a known outcome are counted. A clinic is ``above`` or ``below`` only
    if its entire interval lies on that side of the overall rate. Small clinics get wide intervals,
    so no minimum volume threshold is needed.
    """
    clinic_rates = no_show_rates(
        filter_scheduled(mart).dropna(subset="no_show"), "clinic_name"
    )
    visits = F.col("appointments")
    no_shows = F.col("no_shows")
    centre = (no_shows + z**2 / 2) / (visits + z**2)
    margin = (
        z * F.sqrt(no_shows * (1 - F.col("no_show_rate")) + z**2 / 4) / (visits + z**2)
    )
    bounds = {
        "rate_low": F.when(no_shows == 0, 0.0).otherwise(centre - margin),
        "rate_high": F.when(no_shows == visits, 1.0).otherwise(centre + margin),
    }
    standing = (
        F.when(F.col("rate_low") > F.col("overall_rate"), "above")
        .when(F.col("rate_high") < F.col("overall_rate"), "below")
        .otherwise("unclear")
    )
    return (
        with_totals(clinic_rates, overall_rate=F.sum(no_shows) / F.sum(visits))
        .withColumns(bounds)
        .withColumn("standing", standing)
    )


def pooled_reminder_effect(mart: DataFrame) -> DataFrame:
    """Estimate the effect of SMS reminders, pooled across strata (Mantel-Haenszel).

    Returns one row per entry in ``ADJUSTMENTS``, computed in a single scan. Walk-ins form their own
    lead-time stratum. A stratum missing either the SMS or the no-SMS group does not contribute to
    the estimates or the ``compared_*`` counts.
    """
    bucket = LEAD_BUCKETS.label(F.col("lead_time_days"))
    lead_stratum = (
        F.when(F.col("same_day_appointment"), "walk-in").otherwise(bucket).alias("lead")
    )
    sms_sent = F.col("sms_sent")
    no_show = F.col("no_show")
    cell_conditions = {
        "sms_missed": sms_sent & no_show,
        "sms_kept": sms_sent & ~no_show,
        "other_missed": ~sms_sent & no_show,
        "other_kept": ~sms_sent & ~no_show,
    }
    contingency_counts = (
        mart.dropna(subset=["sms_sent", "no_show"])
        .groupBy(lead_stratum, "clinic_name")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in cell_conditions.items()
            )
        )
    )
    strata = subtotals(
        contingency_counts,
        ADJUSTMENTS,
        **{name: F.sum(name) for name in cell_conditions},
    )

    sms_missed, sms_kept, other_missed, other_kept = map(F.col, cell_conditions)
    sms_total = sms_missed + sms_kept
    other_total = other_missed + other_kept
    total = sms_total + other_total
    is_comparable = (sms_total > 0) & (other_total > 0)
    # Divide first to avoid overflow when multiplying large counts.
    mh_numerator = F.sum(sms_missed / total * other_kept)
    mh_denominator = F.sum(other_missed / total * sms_kept)
    return strata.groupBy(F.col("grain").alias("adjusted_for")).agg(
        *alias_columns(
            compared_strata=F.count_if(is_comparable),
            compared_appointments=F.sum(F.when(is_comparable, total).otherwise(0)),
            rate_difference=F.try_divide(
                mh_numerator - mh_denominator, F.sum(sms_total / total * other_total)
            ),
            odds_ratio=F.try_divide(mh_numerator, mh_denominator),
        )
    )


def rate_by_prior_no_shows(
    mart: DataFrame, placeholder_ids: Collection[int] = PLACEHOLDER_PATIENTS
) -> DataFrame:
    """Return the no-show rate grouped by the patient's number of no-shows on earlier dates.

    A placeholder ID is shared by many patients, so its visits are reported separately, with a null
    ``prior_no_shows``. Appointments are deduplicated so that a row exported twice is counted once.
    The window runs over one row per patient and calendar day.
    """
    visits = mart.dropna(subset=["patient_id", "no_show"]).select(
        "appointment_id",
        "patient_id",
        utc_day("appointment_at").alias("day"),
        "no_show",
    )
    patient_window = Window.partitionBy("patient_id").orderBy("day")
    prior_count = F.sum("no_shows").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_known_patient = ~F.col("patient_id").isin(list(placeholder_ids))
    return (
        no_show_rates(visits.distinct(), "patient_id", "day")
        .withColumn(
            "prior_no_shows", F.when(is_known_patient, F.zeroifnull(prior_count))
        )
        .groupBy("prior_no_shows")
        .agg(
            *alias_columns(
                appointments=F.sum("appointments"), no_shows=F.sum("no_shows")
            )
        )
        .withColumn("no_show_rate", F.col("no_shows") / F.col("appointments"))
    )
