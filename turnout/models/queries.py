"""Queries that fit the models to the extract in ``data_dir`` or the mart in ``warehouse``.

Any tables they write are published under ``output``.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from turnout.marts.relations import load_mart
from turnout.models import balancing, logistic, risk, smoothing
from turnout.session import materialize
from turnout.sources.warehouse import Warehouse

REMINDER_RATES = "reminder_rates"
REMINDER_BALANCE = "reminder_balance"
RISK_SCORES = "risk_scores"
RISK_QUALITY = "risk_quality"

TRAINING_CUTOFF = datetime(2025, 7, 1, tzinfo=UTC)


def no_show_odds_ratios(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return adjusted no-show odds ratios for reminders, lead time and patient attributes."""
    return logistic.odds_ratios(load_mart(spark, data_dir, warehouse))


def clinic_smoothed_rates(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return smoothed no-show rates that are comparable across clinic sizes."""
    return smoothing.smoothed_rates(load_mart(spark, data_dir, warehouse))


def reminder_balancing_weights(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Return weights that balance covariates between reminded and unreminded appointments.

    Also publishes both groups' raw and weighted rates, and their balance before and after weighting.
    """
    eligible_df = materialize(
        balancing.select_eligible(load_mart(spark, data_dir, warehouse))
    )
    balance = balancing.fit_balance(eligible_df)
    with Warehouse(spark, output).release() as release:
        release.replace_all(
            {REMINDER_RATES: balance.rates(), REMINDER_BALANCE: balance.report()}
        )
    return balance.weigh(eligible_df)


def reminder_weighted_rates(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return no-show rates with and without a reminder, before and after covariate balancing."""
    eligible_df = balancing.select_eligible(load_mart(spark, data_dir, warehouse))
    return balancing.fit_balance(eligible_df).rates()


def no_show_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
    warehouse: str | None = None,
) -> DataFrame:
    """Score no-show risk for appointments on or after ``cutoff``, training on earlier ones.

    Also publishes the scores and the holdout metrics for the model and a simple baseline.
    """
    scores_df = risk.score_appointments(load_mart(spark, data_dir, warehouse), cutoff)
    with Warehouse(spark, output).release() as release:
        release.replace(RISK_SCORES, scores_df)
        release.replace(RISK_QUALITY, risk.evaluate_holdout(release.table(RISK_SCORES)))
    return release.table(RISK_SCORES).drop("baseline")


def risk_model_quality(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    warehouse: str | None = None,
) -> DataFrame:
    """Evaluate the risk model and its baseline on appointments on or after ``cutoff``."""
    scores_df = risk.score_appointments(load_mart(spark, data_dir, warehouse), cutoff)
    return risk.evaluate_holdout(scores_df)
