"""No-show rates by booking attributes: lead time, reminders and walk-ins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.dashboards.measures import no_show_rates
from turnout.marts.summaries import LEAD_BUCKETS, filter_scheduled
from turnout.operators.frames import aggregate_rows, alias_columns


def lead_bucket_rates(mart: DataFrame) -> DataFrame:
    """Return the no-show rate per lead-time bucket, excluding walk-ins."""
    bucket = LEAD_BUCKETS.label(F.col("lead_time_days")).alias("lead_time_bucket")
    return no_show_rates(filter_scheduled(mart), bucket)


def stratified_sms_effect(mart: DataFrame) -> DataFrame:
    """Compare rates with and without a reminder, stratified by income, hypertension and lead time.

    If the difference changes sign across a variable's strata, it confounds the overall comparison.
    """
    lead_bucket = LEAD_BUCKETS.label(F.col("lead_time_days"))
    stratifiers = {
        "low_income": F.col("low_income"),
        "hypertension": F.col("hypertension"),
        "lead_time": F.when(~F.col("same_day_appointment"), lead_bucket),
    }
    grouped_rates = no_show_rates(
        mart.filter(F.isnotnull("sms_sent")), "sms_sent", *alias_columns(**stratifiers)
    )
    count_aggs, rate_aggs = {}, {}
    for group, in_group in {
        "sms": F.col("sms_sent"),
        "no_sms": ~F.col("sms_sent"),
    }.items():
        appointments = F.sum(F.when(in_group, F.col("appointments")).otherwise(0))
        count_aggs[f"{group}_appointments"] = appointments
        no_shows = F.sum(F.when(in_group, F.col("no_shows")))
        rate_aggs[f"{group}_rate"] = F.try_divide(no_shows, appointments)
    return (
        grouped_rates.withColumns(
            {name: F.col(name).cast("string") for name in stratifiers}
        )
        .unpivot(
            ["sms_sent", "appointments", "no_shows"],
            list(stratifiers),
            "stratifier",
            "stratum",
        )
        .filter(F.isnotnull("stratum"))
        .groupBy("stratifier", "stratum")
        .agg(
            *alias_columns(
                **count_aggs,
                **rate_aggs,
                rate_difference=rate_aggs["sms_rate"] - rate_aggs["no_sms_rate"],
            )
        )
    )


def rate_by_population(mart: DataFrame) -> DataFrame:
    """Return walk-in and scheduled no-show rates, plus the overall rate that masks their gap."""
    is_walk_in = F.col("same_day_appointment")
    populations = {"walk_in": is_walk_in, "scheduled": ~is_walk_in, "all": F.lit(True)}
    counts = aggregate_rows(
        mart,
        (
            {
                "population": name,
                "appointments": F.count_if(predicate),
                "no_shows": F.count_if(predicate & F.col("no_show")),
                "reminders": F.count_if(predicate & F.col("sms_sent")),
                "everyone": F.count("*"),
            }
            for name, predicate in populations.items()
        ),
    )
    return counts.withColumns(
        {
            "no_show_rate": F.try_divide("no_shows", "appointments"),
            "share": F.try_divide("appointments", "everyone"),
        }
    ).drop("everyone")
