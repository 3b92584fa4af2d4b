"""Logistic regression for no-show outcomes and the resulting odds ratios."""

import logging
from collections.abc import Mapping

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.marts.summaries import filter_scheduled
from turnout.operators.frames import attach_scalars, create_local_frame, alias_columns
from turnout.schemas import FLAGS
from turnout.session import materialize

INTERCEPT = "intercept"

# (convergence tolerance, maximum iterations) for each fit attempt.
_ATTEMPTS = ((1e-7, 25), (1e-13, 200))

# A fit has converged when its gradient per appointment is below this threshold.
_GRADIENT_TOLERANCE = 1e-7

log = logging.getLogger(__name__)


def indicator(condition: Column) -> Column:
    """Return 1.0 where the condition is true and 0.0 where it is false or null."""
    return F.when(condition, 1.0).otherwise(0.0)


def flag_indicators() -> dict[str, Column]:
    """Return an indicator column for each condition flag."""
    return {flag: indicator(F.col(flag) == 1) for flag in FLAGS}


def count_cells(rows: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Count ``appointments`` and ``no_shows`` for each combination of feature values."""
    counts = alias_columns(appointments=F.count("*"), no_shows=F.count_if("no_show"))
    return materialize(rows.groupBy(*alias_columns(**features)).agg(*counts))


def fit_logistic(cells: DataFrame, reg_param: float = 0.0) -> dict[str, float] | None:
    """Return maximum-likelihood coefficients by term, or None if a class is absent or no fit converges.

    Spark stops when its updates become small, which a single outlier can cause far from the
    optimum. A fit is therefore accepted only if its gradient is near zero, and is otherwise
    retried with a tighter tolerance.
    """
    appointments, no_shows = cells.agg(F.sum("appointments"), F.sum("no_shows")).first()
    if not no_shows or no_shows == appointments:
        return None
    feature_cols = cells.drop("appointments", "no_shows").columns
    training_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(cells.selectExpr("*", "no_shows / appointments AS label"))
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="appointments", regParam=reg_param
    )
    for tolerance, max_iter in _ATTEMPTS:
        model = regression.setTol(tolerance).setMaxIter(max_iter).fit(training_df)
        coefficients = {
            INTERCEPT: model.intercept,
            **dict(zip(feature_cols, map(float, model.coefficients))),
        }
        if (
            _max_abs_gradient(cells, coefficients, reg_param)
            < _GRADIENT_TOLERANCE * appointments
        ):
            return coefficients
    log.warning("the logistic model has not converged after %d iterations", max_iter)
    return None


def _max_abs_gradient(
    cells: DataFrame, coefficients: Mapping[str, float], reg_param: float
) -> float:
    """Return the max norm of the log-likelihood gradient, regularized the same way as in Spark."""
    term_exprs = {name: "1" if name == INTERCEPT else name for name in coefficients}
    log_odds = " + ".join(
        f"{term_exprs[name]} * double('{coefficients[name]}')" for name in term_exprs
    )
    information = "sum(appointments * chance * (1 - chance))"
    gradient_exprs = (
        f"abs(sum((no_shows - appointments * chance) * {term_expr})"
        f" - {information} * double('{reg_param * coefficients[name] * (name != INTERCEPT)}'))"
        for name, term_expr in term_exprs.items()
    )
    predictions_df = cells.selectExpr("*", f"1 / (1 + exp(-({log_odds}))) AS chance")
    return predictions_df.selectExpr(
        f"array_max(array({', '.join(gradient_exprs)}))"
    ).first()[0]


def odds_ratios(mart: DataFrame) -> DataFrame:
    """Return each term's adjusted no-show odds ratio for scheduled appointments."""
    features = {
        "sms_sent": indicator(F.col("sms_sent")),
        "log_lead": F.log1p("lead_time_days"),
        "age_decades": F.col("age") / 10,
        **flag_indicators(),
        "disability": indicator(F.col("disability") > 0),
    }
    cells = count_cells(
        filter_scheduled(mart).dropna(subset=["no_show", "sms_sent"]), features
    )
    coefficients = fit_logistic(cells) or dict.fromkeys((INTERCEPT, *features))
    coefficients_df = create_local_frame(
        mart.sparkSession, coefficients.items(), "term string, log_ratio double"
    )
    return attach_scalars(
        coefficients_df.select("term", F.exp("log_ratio").alias("odds_ratio")),
        cells.agg(F.zeroifnull(F.sum("appointments")).alias("training_rows")),
    )
