"""Empirical-Bayes smoothing of clinic rates.

A mobile clinic with two visits has a raw rate of 0, 50 or 100%. Fitting a beta-binomial model to
the clinics' no-shows gives a prior rate and a prior strength, measured in appointments. Each
clinic's rate is shrunk towards the prior: heavily for small clinics, barely for large ones.
"""

import math
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.dashboards.measures import no_show_rates
from turnout.operators.frames import alias_columns
from turnout.session import materialize

PRIOR_STRENGTH_BOUNDS = (1.0, 1000.0)


class BetaPrior(NamedTuple):
    """A beta distribution parameterized by its mean and the sum of its two shape parameters."""

    rate: float
    strength: float


def smoothed_rates(mart: DataFrame) -> DataFrame:
    """Return the counts, smoothed no-show rate and prior rate for each non-null clinic name."""
    clinics = materialize(
        no_show_rates(mart.filter(F.isnotnull("clinic_name")), "clinic_name")
    )
    rate, strength = fit_prior(clinics)
    smoothed_rate = (F.col("no_shows") + rate * strength) / (
        F.col("appointments") + strength
    )
    return clinics.select(
        "clinic_name",
        "appointments",
        "no_shows",
        *alias_columns(smoothed_rate=smoothed_rate, prior_rate=rate)
    )


def fit_prior(clinics: DataFrame) -> BetaPrior:
    """Fit the maximum-likelihood prior to per-clinic ``appointments`` and ``no_shows``.

    The likelihood depends only on how many clinics have each count of no-shows, attended visits
    and appointments, so only those frequencies are collected to the driver. The distinct counts
    sum to at most the N appointments, so there are at most sqrt(2 N) of each kind.
    """
    frequencies = (
        clinics.selectExpr(
            "no_shows", "appointments - no_shows AS attended", "appointments"
        )
        .unpivot([], None, "kind", "size")
        .filter("size > 0")
        .groupBy("kind", "size")
        .count()
        .toArrow()
    )
    kind, size, count = (
        frequencies[name].to_numpy() for name in ("kind", "size", "count")
    )
    if "no_shows" not in kind or "attended" not in kind:
        return BetaPrior(float("no_shows" in kind), PRIOR_STRENGTH_BOUNDS[1])
    return _Likelihood(kind, size, count).maximum()


class _Likelihood:
    """The beta-binomial log-likelihood, a signed sum of lgamma(size + shape) - lgamma(shape)."""

    def __init__(self, kind: np.ndarray, size: np.ndarray, count: np.ndarray) -> None:
        self._size = size
        self._weight = np.where(kind == "appointments", -count, count)
        # Each term's shape parameter is (base + slope * rate) * strength.
        self._base = np.where(kind == "no_shows", 0.0, 1.0)
        self._slope = np.select([kind == "no_shows", kind == "attended"], [1.0, -1.0])

    def maximum(self) -> BetaPrior:
        """Return the best-fitting prior among both strength bounds and the local maxima between them."""
        grid = [
            (strength, self._rise(strength))
            for strength in np.geomspace(*PRIOR_STRENGTH_BOUNDS, 13)
        ]
        local_maxima = [
            _bisect_root(self._rise, low, high)
            for (low, low_derivative), (high, high_derivative) in pairwise(grid)
            if low_derivative > 0 >= high_derivative
        ]
        return max(
            map(self._best_at, (*PRIOR_STRENGTH_BOUNDS, *local_maxima)), key=self._value
        )

    def _shapes(self, prior: BetaPrior) -> np.ndarray:
        return (self._base + self._slope * prior.rate) * prior.strength

    def _value(self, prior: BetaPrior) -> float:
        log_gamma = np.vectorize(math.lgamma)
        shapes = self._shapes(prior)
        return self._weight @ (log_gamma(self._size + shapes) - log_gamma(shapes))

    def _gradient(self, prior: BetaPrior) -> np.ndarray:
        shapes = self._shapes(prior)
        return self._weight * (_digamma(self._size + shapes) - _digamma(shapes))

    def _best_at(self, strength: float) -> BetaPrior:
        """Optimize the rate for a fixed strength. Concavity in the rate makes the maximum unique."""
        rate = _bisect_root(
            lambda rate: self._gradient(BetaPrior(rate, strength)) @ self._slope, 0, 1
        )
        return BetaPrior(rate, float(strength))

    def _rise(self, strength: float) -> float:
        """Return the log-likelihood's derivative with respect to log(strength) at the optimal rate."""
        prior = self._best_at(strength)
        return self._gradient(prior) @ self._shapes(prior)


def _bisect_root(func: Callable[[float], float], low: float, high: float) -> float:
    """Use bisection to find where ``func`` changes sign from positive to negative."""
    for _ in range(40):
        mid = (low + high) / 2
        low, high = (mid, high) if func(mid) > 0 else (low, mid)
    return (low + high) / 2


def _digamma(x: np.ndarray) -> np.ndarray:
    """Compute digamma with its asymptotic series, shifting small values up by its recurrence."""
    offsets = np.arange(12)
    is_small = x < len(offsets)
    shifted = x + len(offsets) * is_small
    series = (
        np.log(shifted)
        - 0.5 / shifted
        - np.polyval([-1 / 240, 1 / 252, -1 / 120, 1 / 12, 0], shifted**-2)
    )
    series[is_small] -= (1 / (x[is_small, None] + offsets)).sum(axis=1)
    return series
