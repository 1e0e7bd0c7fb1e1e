"""Newton solver that fits multiple ridge logistic regressions in shared passes over the data.

MLlib needs about sixty passes for one such model to converge, and a hyperparameter search needs a
dozen models. Here each pass computes the gradient and Hessian of every unconverged model, so all
of them converge in about ten passes. Tasks compute the matrix products and Spark sums them.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.errors import TrainingError
from riskloom.functions.scores import MIN_LIKELIHOOD
from riskloom.operators.covariance import Moments, compute_scale_factors
from riskloom.operators.matrices import (
    sum_over_batches,
    to_zero_filled_matrix,
    invert_symmetric,
)

FOLD = "fold"
MAX_ITERATIONS = 100
# A fit has converged once a step is expected to reduce its objective by less than this.
TOLERANCE = 1e-11


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Statistics of the rows outside fold ``held_out``. Arrays hold the label, then features."""

    held_out: int | None
    count: int
    mean: np.ndarray
    deviation: np.ndarray

    @classmethod
    def of(cls, moments: Moments, held_out: int | None = None) -> "TrainingSet":
        return cls(held_out, moments.count, moments.mean, moments.deviation)

    @property
    def has_both_classes(self) -> bool:
        return bool(self.deviation[0] > 0)

    def design(self, matrix: np.ndarray) -> np.ndarray:
        """Build the standardised design matrix, replacing the label with an intercept column."""
        design_matrix = (matrix - self.mean) * compute_scale_factors(self.deviation)
        design_matrix[:, 0] = 1
        return design_matrix


@dataclass
class RidgeFit:
    """Minimises mean log loss plus ``penalty / 2`` times the squared standardised weights.

    ``coefficients`` holds the unpenalised intercept followed by the weights. If the training set
    has only one class, the weights stay 0.
    """

    rows: TrainingSet
    penalty: float
    coefficients: np.ndarray = field(init=False)
    converged: bool = field(init=False)

    def __post_init__(self) -> None:
        base_rate = np.clip(self.rows.mean[0], MIN_LIKELIHOOD, 1 - MIN_LIKELIHOOD)
        self.coefficients = np.zeros(len(self.rows.mean))
        self.coefficients[0] = np.log(base_rate / (1 - base_rate))
        self.converged = not self.rows.has_both_classes
        self._best, self._best_objective = self.coefficients, np.inf

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step, or halve the previous step if it increased the objective."""
        num_coefficients = len(self.coefficients)
        loss, gradient, hessian = np.split(
            sums / self.rows.count, [1, 1 + num_coefficients]
        )
        l2_penalties = np.r_[0, np.full(num_coefficients - 1, self.penalty)]
        objective = loss[0] + l2_penalties @ self.coefficients**2 / 2
        if objective > self._best_objective + TOLERANCE:
            self.coefficients = (self.coefficients + self._best) / 2
            return
        gradient = gradient + l2_penalties * self.coefficients
        step = (
            invert_symmetric(
                hessian.reshape(num_coefficients, num_coefficients)
                + np.diag(l2_penalties)
            )
            @ gradient
        )
        self._best, self._best_objective = self.coefficients, objective
        self.coefficients = self.coefficients - step
        self.converged = bool(gradient @ step < TOLERANCE)


def fit_until_converged(packed_df: DataFrame, fits: Sequence[RidgeFit]) -> None:
    """Run all fits to convergence on materialized ``pack_numbers`` rows with a ``fold`` column."""
    for _ in range(MAX_ITERATIONS):
        active_fits = [fit for fit in fits if not fit.converged]
        if not active_fits:
            return
        sums = sum_over_batches(
            packed_df,
            partial(_compute_batch_derivatives, active_fits),
            len(active_fits),
        )
        for fit, fit_sums in zip(active_fits, sums):
            fit.advance(fit_sums)
    raise TrainingError(
        f"The ridge regression did not converge in {MAX_ITERATIONS} passes"
    )


def compute_held_out_losses(
    packed_df: DataFrame, fits: Sequence[RidgeFit]
) -> np.ndarray:
    """Return the total log loss of each fit on its held-out fold."""
    return sum_over_batches(
        packed_df, partial(_compute_batch_held_out_losses, fits), len(fits)
    )[:, 0]


def _compute_batch_derivatives(
    fits: Sequence[RidgeFit], batch: pa.RecordBatch
) -> np.ndarray:
    """Return the batch's summed loss, gradient and Hessian as one flat vector per fit."""
    matrix = to_zero_filled_matrix(batch)
    folds = batch[FOLD].to_numpy()
    design_cache, sums = {}, []
    for fit in fits:
        if fit.rows not in design_cache:
            train_matrix = matrix[folds != fit.rows.held_out]
            design_cache[fit.rows] = fit.rows.design(train_matrix), train_matrix[:, 0]
        design_matrix, labels = design_cache[fit.rows]
        log_odds = design_matrix @ fit.coefficients
        softplus = np.logaddexp(0, log_odds)
        probability = np.exp(log_odds - softplus)
        weighted_design = (
            design_matrix * np.sqrt(probability * (1 - probability))[:, None]
        )
        loss = softplus.sum() - labels @ log_odds
        gradient = (probability - labels) @ design_matrix
        sums.append(
            np.r_[loss, gradient, (weighted_design.T @ weighted_design).ravel()]
        )
    return np.array(sums)


def _compute_batch_held_out_losses(
    fits: Sequence[RidgeFit], batch: pa.RecordBatch
) -> np.ndarray:
    matrix = to_zero_filled_matrix(batch)
    folds = batch[FOLD].to_numpy()
    losses = []
    for fit in fits:
        held_out_matrix = matrix[folds == fit.rows.held_out]
        negated_margins = (
            fit.rows.design(held_out_matrix)
            @ fit.coefficients
            * (1 - 2 * held_out_matrix[:, 0])
        )
        losses.append(
            [np.logaddexp(0, negated_margins).clip(max=-np.log(MIN_LIKELIHOOD)).sum()]
        )
    return np.array(losses)
