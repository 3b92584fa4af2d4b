"""Entropy balancing weights for comparing appointments with and without an SMS reminder.

Reminders are mostly sent for appointments with long lead times, so the treated (reminder) and
control (no reminder) groups differ at baseline. Entropy balancing (Hainmueller, 2012) finds the
most uniform weights that match each group's covariate means to the overall means. The weights are
log-linear in the covariates, act as inverse propensity weights, and do not depend on the outcome.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations_with_replacement
from operator import add, mul
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from turnout.models.logistic import count_cells, flag_indicators
from turnout.operators.frames import alias_columns
from turnout.session import run_concurrently

# A small L2 penalty keeps the weights finite when a group cannot be balanced exactly.
_RIDGE = 1e-3
_TOLERANCE = 1e-4
_MIN_STEP_SIZE = 1e-15
_MAX_LOG_WEIGHT = 200

log = logging.getLogger(__name__)


def covariates() -> dict[str, Column]:
    """Return the covariate expressions to balance on, keyed by name."""
    return {
        "log_lead": F.log1p("lead_time_days"),
        "age": F.col("age"),
        **flag_indicators(),
    }


def select_eligible(mart: DataFrame) -> DataFrame:
    """Return deduplicated appointments and their covariates where lead time allowed a reminder."""
    eligible_df = mart.filter("lead_time_days > 1").dropna(
        subset=["sms_sent", "no_show"]
    )
    covariates_df = eligible_df.select(
        "appointment_id", "sms_sent", "no_show", *alias_columns(**covariates())
    )
    return covariates_df.dropDuplicates(["appointment_id"])


@dataclass(frozen=True)
class BalancingModel:
    """Fitted weights, as column expressions over eligible appointments or their ``cells``."""

    cells: DataFrame
    standardized: Mapping[str, Column]
    weight: Column

    def weigh(self, appointments: DataFrame) -> DataFrame:
        """Weight each eligible appointment. Each group's weights sum to the total row count."""
        return appointments.select(
            "appointment_id", "sms_sent", "no_show", self.weight.alias("weight")
        )

    def rates(self) -> DataFrame:
        """Return each group's raw and weighted no-show rates and effective sample size."""
        row_count = F.col("appointments")
        weight = F.col("weight")
        return self._sides().agg(
            *alias_columns(
                appointments=F.sum(row_count),
                effective_appointments=F.sum(row_count * weight) ** 2
                / F.sum(row_count * weight**2),
                raw_rate=F.sum("no_shows") / F.sum(row_count),
                weighted_rate=F.sum(F.col("no_shows") * weight)
                / F.sum(row_count * weight),
            )
        )

    def report(self) -> DataFrame:
        """Return standardized mean differences (group vs. overall) before and after weighting."""
        row_count = F.col("appointments")
        weights_by_stage = {"before": row_count, "after": row_count * F.col("weight")}
        entries = (
            F.struct(
                F.lit(name).alias("covariate"),
                *(
                    (F.sum(weight * value) / F.sum(weight)).alias(stage)
                    for stage, weight in weights_by_stage.items()
                ),
            )
            for name, value in self.standardized.items()
        )
        mean_differences_df = self._sides().agg(F.array(*entries).alias("entries"))
        return mean_differences_df.select("sms_sent", F.inline("entries"))

    def _sides(self) -> GroupedData:
        return self.cells.withColumn("weight", self.weight).groupBy("sms_sent")


class _Moments(NamedTuple):
    mass: float
    means: np.ndarray
    covariance: np.ndarray


def fit_balance(appointments: DataFrame) -> BalancingModel:
    """Fit entropy balancing weights for the treated and control groups of eligible appointments."""
    values = {name: F.col(name) for name in covariates()}
    cells = count_cells(appointments, {"sms_sent": F.col("sms_sent"), **values})
    overall_moments = _compute_moments(cells, list(values.values()))
    if overall_moments is None:
        return BalancingModel(cells, values, F.lit(1.0))
    stddevs = np.sqrt(np.maximum(np.diag(overall_moments.covariance), 1e-9))
    standardized = {
        name: (values[name] - float(mean)) / float(stddev)
        for name, mean, stddev in zip(
            values, overall_moments.means, stddevs, strict=True
        )
    }
    group_dfs = (cells.filter("NOT sms_sent"), cells.filter("sms_sent"))
    control_weight, treated_weight = run_concurrently(
        cells.sparkSession,
        *(
            partial(_fit_group_weights, group_df, [*standardized.values()])
            for group_df in group_dfs
        ),
    )
    normalized_weight = F.when(F.col("sms_sent"), treated_weight).otherwise(
        control_weight
    )
    return BalancingModel(cells, standardized, normalized_weight * overall_moments.mass)


def _fit_group_weights(cells: DataFrame, values: list[Column]) -> Column:
    """Fit weights that sum to 1 over a group's rows and give ``values`` weighted means of 0.

    Minimizes the convex log-sum-exp objective using Newton's method, halving any step that does
    not decrease it, until the gradient is within tolerance. Centering on the group's own means
    keeps a covariate that is constant in the group, and so cannot be balanced, from affecting
    the weights.
    """
    moments = _compute_moments(cells, values)
    if moments is None:
        return F.lit(1.0)
    group_means = moments.means
    centered = [
        value - float(mean) for value, mean in zip(values, group_means, strict=True)
    ]
    coefficients = np.zeros(len(values))
    gradient = group_means
    best_objective = np.log(moments.mass)
    step_size = 1.0
    while (imbalance := np.abs(gradient).max()) >= _TOLERANCE:
        if step_size < _MIN_STEP_SIZE:
            log.warning(
                "the weights leave an imbalance of %g standard deviations", imbalance
            )
            break
        hessian = moments.covariance + _RIDGE * np.eye(len(values))
        trial_coefficients = coefficients - step_size * np.linalg.solve(
            hessian, gradient
        )
        trial_moments = _compute_moments(cells, centered, trial_coefficients)
        objective = np.log(trial_moments.mass) + trial_coefficients @ (
            group_means + _RIDGE / 2 * trial_coefficients
        )
        if not objective < best_objective:
            step_size /= 2
        else:
            coefficients = trial_coefficients
            moments = trial_moments
            best_objective = objective
            step_size = 1.0
            gradient = moments.means + group_means + _RIDGE * coefficients
    return _exponential_tilt_weight(centered, coefficients) / moments.mass


def _exponential_tilt_weight(values: list[Column], coefficients: np.ndarray) -> Column:
    log_weight = reduce(add, map(mul, values, coefficients.tolist()))
    return F.exp(
        F.greatest(F.least(log_weight, F.lit(_MAX_LOG_WEIGHT)), F.lit(-_MAX_LOG_WEIGHT))
    )


def _compute_moments(
    cells: DataFrame, values: list[Column], coefficients: np.ndarray | None = None
) -> _Moments | None:
    """Compute the weighted moments of ``values`` in a single aggregation.

    Applies exponential tilting if ``coefficients`` is given. Returns None if ``cells`` is empty.
    """
    cell_weight = F.col("appointments") * (
        1.0 if coefficients is None else _exponential_tilt_weight(values, coefficients)
    )
    columns = {f"x{index}": value for index, value in enumerate(values)}
    column_pairs = combinations_with_replacement(["1", *columns], 2)
    weighted_df = cells.select(*alias_columns(mass=cell_weight, **columns))
    sums = weighted_df.selectExpr(
        *(f"sum(mass * {a} * {b})" for a, b in column_pairs)
    ).first()
    if sums[0] is None:
        return None
    raw_moments = np.zeros((len(values) + 1, len(values) + 1))
    raw_moments[np.triu_indices_from(raw_moments)] = np.array(list(sums)) / sums[0]
    raw_moments += np.triu(raw_moments, 1).T
    means = raw_moments[0, 1:]
    return _Moments(sums[0], means, raw_moments[1:, 1:] - np.outer(means, means))
