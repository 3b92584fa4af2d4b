"""A second-order factorization machine (Rendle, 2010) for binary classification of sparse rows.

``logit = bias + sum(w[i] x[i]) + sum over pairs i < j of dot(v[i], v[j]) x[i] x[j]``. Each
interaction weight is the dot product of two latent vectors, so all pairwise interactions in a row
can be computed in time linear in its number of entries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

from turnout.llm.batches import lengths_to_offsets, concat_ranges

# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
_MOMENTUM, _SMOOTHING = 0.9, 0.99

# Factors are randomly initialised with this fraction of their prior standard deviation.
_INIT_SCALE = 0.04
# Each parameter's learning rate is scaled by its prior standard deviation, capped at this value.
_MAX_STEP_SCALE = 4.0


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``columns`` and ``values``."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        entries = concat_ranges(self.offsets[indices], lengths)
        return SparseRows(
            self.columns[entries], self.values[entries], lengths_to_offsets(lengths)
        )

    def narrowed(self) -> tuple[np.ndarray, "SparseRows"]:
        """Return the columns in use, and the matrix with those columns reindexed from 0."""
        counts = np.bincount(self.columns)
        active_cols = np.flatnonzero(counts > 0)
        new_indices = np.empty_like(counts)
        new_indices[active_cols] = np.arange(len(active_cols))
        return active_cols, SparseRows(
            new_indices.take(self.columns), self.values, self.offsets
        )

    def totals(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by row."""
        totals = np.zeros(len(self))
        is_nonempty = np.diff(self.offsets) > 0
        totals[is_nonempty] = np.add.reduceat(
            entry_values, self.offsets[:-1][is_nonempty]
        )
        return totals


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for Adam on shuffled mini-batches, with a learning rate that decays to zero.

    Training runs for ``steps`` batches or ``epochs`` full passes, whichever is longer.
    """

    rank: int = 8
    steps: int = 800
    batch_rows: int = 256
    learning_rate: float = 0.05
    factor_spread: float = 0.5
    seed: int = 0
    epochs: int = 3


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a one-element ``bias``, a weight per column, and (rank, columns) ``factors``."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        weight_stds: np.ndarray,
        config: TrainingConfig,
        initial_factors: np.ndarray | None = None,
    ) -> "FactorizationMachine":
        """Fit the model by minimising the log loss under Gaussian priors.

        ``weight_stds`` holds the prior standard deviation of each column's weight. The cost of a
        step depends on the number of entries in its batch, not the number of columns. Parameters of
        unused columns stay at zero. With no rows or no columns, only the smoothed base rate is fitted.
        """
        rng = np.random.default_rng(config.seed)
        n_features = len(weight_stds)
        odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        col_counts = np.bincount(rows.columns, minlength=n_features)
        factors = rng.standard_normal((config.rank, n_features), np.float32)
        factors *= _INIT_SCALE * config.factor_spread
        if initial_factors is not None:
            factors += initial_factors
        factors *= col_counts > 0
        model = cls(np.log([odds]), np.zeros(n_features, np.float32), factors)
        if not len(rows) or not n_features:
            return model
        active_cols, rows = rows.narrowed()
        # Fit the linear weights first, so interactions only capture what a linear model cannot.
        params = model.weights[active_cols, None]
        prior_stds = weight_stds[active_cols, None].astype(np.float32)
        _minimise(model.bias, params, prior_stds, rows, labels, config)
        params = np.ascontiguousarray(
            np.column_stack([params, factors[:, active_cols].T])
        )
        prior_stds = np.pad(
            prior_stds,
            ((0, 0), (0, len(factors))),
            constant_values=config.factor_spread,
        )
        _minimise(model.bias, params, prior_stds, rows, labels, config)
        model.weights[active_cols], model.factors[:, active_cols] = (
            params[:, 0],
            params[:, 1:].T,
        )
        return model

    def predict(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return self._forward(rows)[0]

    def gradients(self, rows: SparseRows, labels: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the mean log loss gradients with respect to the bias, weights and factors."""
        probabilities, factor_sums = self._forward(rows)
        errors = (probabilities - labels) / len(rows)
        lengths = np.diff(rows.offsets)
        n_features = len(self.weights)
        entry_grads = np.repeat(errors, lengths) * rows.values
        factor_grad = self.factors * -np.bincount(
            rows.columns, entry_grads * rows.values, n_features
        )
        for dim_grad, dim_sums in zip(factor_grad, factor_sums, strict=True):
            dim_grad += np.bincount(
                rows.columns, entry_grads * np.repeat(dim_sums, lengths), n_features
            )
        return (
            errors.sum(keepdims=True),
            np.bincount(rows.columns, entry_grads, n_features),
            factor_grad,
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        entry_terms = self.weights.take(rows.columns) * rows.values
        factor_sums = np.zeros((len(self.factors), len(rows)))
        # The sum of pairwise products is (square of the sum - sum of the squares) / 2.
        for dim, dim_factors in enumerate(self.factors):
            products = dim_factors.take(rows.columns) * rows.values
            factor_sums[dim] = rows.totals(products)
            entry_terms -= products**2 / 2
        logits = self.bias + rows.totals(entry_terms) + (factor_sums**2).sum(axis=0) / 2
        return np.exp(-np.logaddexp(0, -logits)), factor_sums


class _Adam:
    """Sparse Adam optimiser that updates selected parameter rows in place (Kingma and Ba, 2015)."""

    def __init__(self, parameters: np.ndarray) -> None:
        self._parameters = parameters
        self._mean, self._square = np.zeros((2, *parameters.shape), parameters.dtype)

    def descend(
        self,
        indices: np.ndarray,
        gradient: np.ndarray,
        learning_rate: np.ndarray | float,
        step: int,
    ) -> None:
        """Apply one Adam update to the rows at ``indices``."""
        first_moment = (
            _MOMENTUM * self._mean.take(indices, axis=0) + (1 - _MOMENTUM) * gradient
        )
        second_moment = (
            _SMOOTHING * self._square.take(indices, axis=0)
            + (1 - _SMOOTHING) * gradient**2
        )
        self._mean[indices], self._square[indices] = first_moment, second_moment
        scale = (np.sqrt(second_moment / (1 - _SMOOTHING**step)) + 1e-8) * (
            1 - _MOMENTUM**step
        )
        self._parameters[indices] = (
            self._parameters.take(indices, axis=0)
            - learning_rate * first_moment / scale
        )


def _minimise(
    bias: np.ndarray,
    params: np.ndarray,
    prior_stds: np.ndarray,
    rows: SparseRows,
    labels: np.ndarray,
    config: TrainingConfig,
) -> None:
    """Optimise ``bias`` and ``params`` (one row of weight and factors per feature) in place."""
    col_counts = np.bincount(rows.columns)
    bias_optimiser = _Adam(bias)
    param_optimiser = _Adam(params)
    n_steps = max(
        config.steps, config.epochs * math.ceil(len(rows) / config.batch_rows)
    )
    batches = _shuffled_batches(
        len(rows), config.batch_rows, np.random.default_rng(config.seed)
    )
    for step, batch_indices in enumerate(islice(batches, n_steps), 1):
        active_cols, batch = rows.take(batch_indices).narrowed()
        batch_params = params.take(active_cols, axis=0)
        batch_stds = prior_stds.take(active_cols, axis=0)
        batch_model = FactorizationMachine(
            bias, batch_params[:, 0].copy(), batch_params[:, 1:].T.copy()
        )
        bias_grad, weight_grad, factor_grad = batch_model.gradients(
            batch, labels[batch_indices]
        )
        # Split each feature's L2 penalty evenly across the rows that contain it.
        penalty_scale = np.bincount(batch.columns) / (
            col_counts[active_cols] * len(batch_indices)
        )
        gradient = (
            penalty_scale.astype(np.float32)[:, None] * batch_params / batch_stds**2
        )
        gradient[:, 0] += weight_grad
        gradient[:, 1:] += factor_grad.T
        learning_rate = config.learning_rate * min(1, 2 * (1 - step / n_steps))
        bias_optimiser.descend(np.arange(1), bias_grad, learning_rate, step)
        param_optimiser.descend(
            active_cols,
            gradient,
            learning_rate * np.minimum(batch_stds, _MAX_STEP_SCALE),
            step,
        )


def _shuffled_batches(
    n_rows: int, batch_size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield batches of row indices indefinitely, reshuffling every epoch."""
    while True:
        yield from np.array_split(
            rng.permutation(n_rows), math.ceil(n_rows / batch_size)
        )
