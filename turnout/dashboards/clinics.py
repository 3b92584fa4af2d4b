"""Clinic comparisons. Outreach vans count as clinics, so clinic cardinality grows with the data."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.dashboards.measures import no_show_rates
from turnout.functions.exact import sortable_fraction
from turnout.marts.summaries import LEAD_BUCKETS
from turnout.operators.frames import attach_scalars, alias_columns
from turnout.operators.ranking import rank_descending
from turnout.schemas import FLAGS
from turnout.session import materialize

# Below this many appointments, a clinic's rate is dominated by sampling noise.
MIN_VOLUME = 50


def clinic_ranking(mart: DataFrame, min_volume: int = MIN_VOLUME) -> DataFrame:
    """Rank clinics that meet ``min_volume`` by descending no-show rate; ties share a rank."""
    clinic_rates = no_show_rates(mart.filter(F.isnotnull("clinic_name")), "clinic_name")
    eligible_clinics = clinic_rates.filter(F.col("appointments") >= min_volume)
    return rank_descending(
        eligible_clinics, sortable_fraction("no_shows", "appointments"), "rate_rank"
    )


def quarterly_trend(mart: DataFrame) -> DataFrame:
    """Return each clinic's no-show rate for every quarter in which it has visits."""
    return no_show_rates(mart, "clinic_name", "year", "quarter")


def rank_stability(mart: DataFrame, min_volume: int = MIN_VOLUME) -> DataFrame:
    """Summarize each clinic's quarterly rate and rank variation, and count its top-10 quarters."""
    # Each clinic has one row per quarter here, so the window partitions stay small.
    volume = F.sum("appointments").over(Window.partitionBy("clinic_name"))
    quarterly_rates = (
        quarterly_trend(mart.filter(F.isnotnull("clinic_name")))
        .withColumn("volume", volume)
        .filter(F.col("volume") >= min_volume)
    )
    rate = sortable_fraction("no_shows", "appointments")
    ranked = rank_descending(quarterly_rates, rate, "rank", within=("year", "quarter"))
    return ranked.groupBy("clinic_name").agg(
        *alias_columns(
            quarters=F.count("*"),
            min_rate=F.min("no_show_rate"),
            max_rate=F.max("no_show_rate"),
            mean_rate=F.avg("no_show_rate"),
            rate_stddev=F.stddev_samp("no_show_rate"),
            min_rank=F.min("rank"),
            max_rank=F.max("rank"),
            quarters_in_top_10=F.count_if(F.col("rank") <= 10),
        )
    )


def adjusted_rates(mart: DataFrame) -> DataFrame:
    """Compare each clinic's observed no-shows with those expected for its walk-in and lead-time mix.

    Uses indirect standardisation so that a high share of walk-ins does not bias a clinic's rate.
    """
    lead_bucket = LEAD_BUCKETS.position(F.col("lead_time_days"))
    stratum = (
        F.when(F.col("same_day_appointment"), 0).otherwise(lead_bucket).alias("stratum")
    )
    clinic_strata = materialize(no_show_rates(mart, "clinic_name", stratum))
    pooled_rate = F.sum("no_shows") / F.sum("appointments")
    stratum_rates = clinic_strata.groupBy("stratum").agg(
        pooled_rate.alias("stratum_rate")
    )
    expected_no_shows = F.sum(F.col("appointments") * F.col("stratum_rate"))
    clinic_totals = (
        clinic_strata.join(F.broadcast(stratum_rates), "stratum")
        .groupBy("clinic_name")
        .agg(
            *alias_columns(
                appointments=F.sum("appointments"),
                no_shows=F.sum("no_shows"),
                expected_no_shows=expected_no_shows,
                observed_to_expected=F.try_divide(F.sum("no_shows"), expected_no_shows),
            )
        )
    )
    return attach_scalars(
        clinic_totals, clinic_strata.agg(pooled_rate.alias("overall_rate"))
    ).selectExpr(
        *clinic_totals.columns, "observed_to_expected * overall_rate AS adjusted_rate"
    )


def risk_profile(mart: DataFrame) -> DataFrame:
    """Return the share of each clinic's patients with each flag, ranked by mean flags per patient.

    Patients are deduplicated per clinic, so repeat visits cannot push a share above 1.
    """
    patient_count = F.count("*")
    flag_count = reduce(add, map(F.count_if, FLAGS))
    clinic_profiles = (
        mart.dropna(subset=["clinic_name", "patient_id"])
        .groupBy("clinic_name", "patient_id")
        .agg(*(F.bool_or(F.col(flag) == 1).alias(flag) for flag in FLAGS))
        .groupBy("clinic_name")
        .agg(
            patient_count.alias("patients"),
            *(
                (F.count_if(flag) / patient_count).alias(f"{flag}_share")
                for flag in FLAGS
            ),
            *alias_columns(avg_risk_score=flag_count / patient_count, flags=flag_count),
        )
    )
    risk_score = sortable_fraction("flags", "patients")
    return rank_descending(clinic_profiles, risk_score, "risk_rank").drop("flags")
