"""No-show risk model for future appointments, trained only on past visits.

The log-odds of a no-show come from a logistic regression on booking features, plus random
intercepts for the clinic and the patient. Each intercept is based on the group's residual (observed
minus predicted no-shows) and is shrunk towards zero, more so for groups with little data. Unseen
clinics and patients get an intercept of zero.
"""

import math
from datetime import datetime
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.buckets import clip
from turnout.functions.times import timestamp_literal
from turnout.models.logistic import (
    INTERCEPT,
    count_cells,
    fit_logistic,
    flag_indicators,
    indicator,
)
from turnout.operators.frames import alias_columns
from turnout.operators.joins import lookup_join
from turnout.operators.latest import deduplicate_by_key
from turnout.schemas import CONDITIONS
from turnout.session import materialize

_TRAINING_FILTER = "is_past AND no_show IS NOT NULL"
_PENALTY = 1e-4
_MAX_LOG_ODDS = 20
_MAX_EFFECT_VARIANCE = 4.0
_SCORE_BUCKETS = 65_536


def _feature_columns() -> dict[str, Column]:
    age = F.least("age", F.lit(100)) / 100
    return {
        "walk_in": indicator(F.col("same_day_appointment")),
        "log_lead": F.log1p(F.ceil(F.greatest("lead_time_days", F.lit(0)))),
        "reminded": indicator(F.col("sms_sent")),
        "age": age,
        "age_squared": age * age,
        **flag_indicators(),
        "disability": indicator(F.col("disability") > 0),
    }


def _probability() -> Column:
    return 1 / (1 + F.exp(-clip(F.col("log_odds"), -_MAX_LOG_ODDS, _MAX_LOG_ODDS)))


def score_appointments(mart: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on appointments before ``cutoff`` and predict ``risk`` for those on or after it.

    ``baseline`` is the training no-show rate for the appointment type, walk-in or scheduled. The
    actual outcome is passed through for evaluation only and does not affect either prediction.
    """
    booking_cols = (
        "same_day_appointment",
        "lead_time_days",
        "sms_sent",
        "age",
        *CONDITIONS,
    )
    is_past = (F.col("appointment_at") < timestamp_literal(cutoff)).alias("is_past")
    group_cols = ("clinic_name", "patient_id")
    input_df = mart.select(
        "appointment_id", "no_show", is_past, *group_cols, *booking_cols
    )
    appointments_df = materialize(deduplicate_by_key(input_df, "appointment_id"))
    cells = count_cells(appointments_df.filter(_TRAINING_FILTER), _feature_columns())
    scored_df = appointments_df.withColumn("log_odds", _fit_booking_log_odds(cells))
    scored_df = _add_random_intercept(
        scored_df, _fit_random_intercepts(scored_df, "clinic_name")
    )
    holdout_df = _add_random_intercept(
        scored_df.filter("NOT is_past"), _fit_random_intercepts(scored_df, "patient_id")
    )

    baseline_df = cells.groupBy(
        (F.col("walk_in") == 1).alias("same_day_appointment")
    ).agg((F.sum("no_shows") / F.sum("appointments")).alias("baseline"))
    return holdout_df.join(
        F.broadcast(baseline_df), "same_day_appointment", "left"
    ).select("appointment_id", "no_show", _probability().alias("risk"), "baseline")


def _fit_booking_log_odds(cells: DataFrame) -> Column:
    coefficients = fit_logistic(cells, _PENALTY)
    if coefficients is None:
        counts = cells.agg(F.sum("appointments"), F.sum("no_shows")).first()
        appointments, no_shows = (count or 0 for count in counts)
        return F.lit(math.log((no_shows + 1) / (appointments - no_shows + 1)))
    # Round the coefficients so that floating-point summation order does not change scores on a rerun.
    terms = {INTERCEPT: F.lit(1), **_feature_columns()}
    return reduce(
        add, (term * round(coefficients[name], 6) for name, term in terms.items())
    )


def _fit_random_intercepts(scored_df: DataFrame, group_col: str) -> DataFrame:
    """Fit a random intercept per group with one Newton step and a method-of-moments variance."""
    probability = _probability()

    def deterministic_sum(value: Column) -> Column:
        return F.sum(F.rint(value * 10**6).cast("bigint")) / 10**6

    group_stats_df = materialize(
        scored_df.filter(f"{_TRAINING_FILTER} AND {group_col} IS NOT NULL")
        .groupBy(group_col)
        .agg(
            deterministic_sum(F.col("no_show").cast("int") - probability).alias(
                "surplus"
            ),
            deterministic_sum(probability * (1 - probability)).alias("information"),
        )
    )
    residual = F.col("surplus")
    information = F.col("information")
    # Under sampling noise alone, the expected squared residual equals the Fisher information; group
    # effects add to it. Weighting stops one very large group from dominating the variance estimate.
    weight = (1 + information / 4) ** -2
    excess_variance = F.sum(weight * (residual**2 - information))
    raw_variance = group_stats_df.agg(
        F.try_divide(excess_variance, F.sum(weight * information**2))
    ).first()[0]
    variance = round(min(max(raw_variance or 0.0, 0.0), _MAX_EFFECT_VARIANCE), 6)
    effect = residual * variance / (1 + information * variance)
    return group_stats_df.select(group_col, effect.alias("effect"))


def _add_random_intercept(df: DataFrame, effects_df: DataFrame) -> DataFrame:
    group_col = effects_df.columns[0]
    adjusted_log_odds = F.col("log_odds") + F.zeroifnull("effect")
    return (
        lookup_join(df, effects_df, group_col)
        .withColumn("log_odds", adjusted_log_odds)
        .drop("effect")
    )


def evaluate_holdout(scores_df: DataFrame) -> DataFrame:
    """Compute mean log loss and exact ROC AUC for the model and the baseline.

    AUC counts concordant pairs, where a no-show scores higher than an attended visit, with ties
    counting as half. Scores are bucketed only to distribute that count: pairs within a bucket are
    compared by exact score, and all other pairs by bucket.
    """
    is_no_show = F.col("no_show")
    score = F.col("score")
    likelihood = F.greatest(
        F.when(is_no_show, score).otherwise(1 - score), F.lit(1e-15)
    )
    no_shows = F.count_if(is_no_show)
    attended = F.count_if(~is_no_show)
    loss = -F.sum(F.log(likelihood))
    score_stats_df = (
        scores_df.dropna(subset="no_show")
        .unpivot("no_show", ["risk", "baseline"], "predictor", "score")
        .dropna(subset="score")
        .groupBy("predictor", F.floor(score * _SCORE_BUCKETS).alias("band"), "score")
        .agg(
            *alias_columns(
                no_shows=no_shows,
                attended=attended,
                loss=loss,
                wins=no_shows / 2 * attended,
            )
        )
    )
    totals_df = _sum_concordant_pairs(
        _sum_concordant_pairs(score_stats_df, ["predictor", "band"], "score"),
        ["predictor"],
        "band",
    )
    return totals_df.selectExpr(
        "predictor",
        "no_shows + attended AS appointments",
        "loss / (no_shows + attended) AS log_loss",
        "try_divide(wins, double(no_shows) * attended) AS area_under_roc",
    )


def _sum_concordant_pairs(
    stats_df: DataFrame, group_cols: list[str], order_col: str
) -> DataFrame:
    """Sum statistics by group, adding the concordant pairs each row forms with lower-scored rows."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    attended_below = F.zeroifnull(F.sum("attended").over(preceding_window)).cast(
        "double"
    )
    return (
        stats_df.withColumn("wins", F.col("wins") + F.col("no_shows") * attended_below)
        .groupBy(*group_cols)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("no_shows", "attended", "loss", "wins")
            )
        )
    )
