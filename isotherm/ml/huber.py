"""Linear regression with Huber loss, which penalises large residuals linearly instead of quadratically.

MLlib's Huber option estimates a scale along with the weights, so its threshold depends on the data.
Here the threshold is a fixed number of degrees.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, when

from isotherm.functions.numbers import clamp
from isotherm.ml.moments import compute_moments
from isotherm.ml.ridge import solve_ridge
from isotherm.model import LinearModel
from isotherm.schema import FEATURES, LABEL

_MIN_DAMPING = 1e-9
_RELATIVE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class HuberFit:
    """The fitted model, its training loss, and the number of loss evaluations."""

    model: LinearModel
    n_rows: int
    mean_loss: float
    iterations: int


@dataclass(frozen=True, eq=False)
class _LossEvaluation:
    """The loss, negative gradient (`downhill`), and inlier and outlier curvature at the given coefficients."""

    coefficients: np.ndarray
    loss: float
    downhill: np.ndarray
    inlier_curvature: np.ndarray
    outlier_curvature: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        """Return the update: a Newton step at damping 0, or at 1 an IRLS step, which never increases the loss."""
        return np.linalg.lstsq(
            self.inlier_curvature + damping * self.outlier_curvature, self.downhill
        )[0]

    def is_minimum(self) -> bool:
        return (
            self.downhill @ self.step(_MIN_DAMPING) <= _RELATIVE_TOLERANCE * self.loss
        )


class _Objective:
    """Evaluates the mean Huber loss on standardised rows, in one aggregation per call."""

    def __init__(self, df: DataFrame, features: Sequence[str], threshold: float):
        self._rows = df
        self._terms = [lit(1.0), *map(col, features)]
        residual = col("_residual")
        clipped_residual = clamp(residual, lit(-threshold), lit(threshold))
        is_inlier = F.abs(residual) <= threshold
        products = [a * b for a, b in combinations_with_replacement(self._terms, 2)]
        outlier_weight = when(is_inlier, 0.0).otherwise(threshold / F.abs(residual))
        self._aggregates = [
            avg(clipped_residual * (residual - clipped_residual / 2)),
            array(*(avg(clipped_residual * term) for term in self._terms)),
            array(*(avg(is_inlier.cast("double") * product) for product in products)),
            array(*(avg(outlier_weight * product) for product in products)),
        ]

    def at(self, coefficients: np.ndarray) -> _LossEvaluation:
        residual = col(LABEL) - sum(
            term * value for term, value in zip(self._terms, coefficients.tolist())
        )
        loss, neg_gradient, *triangles = (
            self._rows.withColumn("_residual", residual).agg(*self._aggregates).first()
        )
        return _LossEvaluation(
            coefficients, loss, np.array(neg_gradient), *map(self._symmetric, triangles)
        )

    def _symmetric(self, upper_triangle: Sequence[float]) -> np.ndarray:
        matrix = np.zeros((len(self._terms),) * 2)
        matrix[np.triu_indices(len(matrix))] = upper_triangle
        return matrix + np.triu(matrix, 1).T


def fit_huber(
    readings: DataFrame, threshold: float = 0.5, max_iterations: int = 200
) -> HuberFit | None:
    """Minimise the unregularised mean Huber loss over finite readings. Return None for empty input.

    Starts from the least-squares solution and takes damped Newton steps, each requiring one pass over the data.
    Iteratively reweighted least squares (IRLS) alone needs dozens of passes; this usually needs fewer than ten.
    Raises RuntimeError if the fit does not converge within `max_iterations`.
    """
    moments = compute_moments(readings)
    if not moments.n:
        return None
    feature_indices = moments.positions(FEATURES)
    means = moments.mean[feature_indices]
    std = np.sqrt(np.diag(moments.cov))[feature_indices]
    scale = np.divide(1.0, std, out=np.zeros_like(std), where=std > 0)
    standardised_df = readings.withColumns(
        {
            name: (col(name) - mean) * factor
            for name, mean, factor in zip(FEATURES, means.tolist(), scale.tolist())
        }
    )
    objective = _Objective(standardised_df, FEATURES, threshold)

    ols_model = solve_ridge(moments, penalty=0.0)
    best = objective.at(
        np.array(
            [
                ols_model.intercept + means @ ols_model.weights,
                *(std * ols_model.weights),
            ]
        )
    )
    iterations, damping = 1, 0.1
    while not best.is_minimum():
        if iterations == max_iterations:
            raise RuntimeError(
                f"the Huber fit has not converged after {iterations} passes"
            )
        candidate = objective.at(best.coefficients + best.step(damping))
        iterations += 1
        if candidate.loss < best.loss:
            best = candidate
            damping = max(damping / 10, _MIN_DAMPING)
        elif damping < 1:
            damping = min(damping * 10, 1.0)
        else:
            break  # Even the IRLS step does not reduce the loss, so only floating-point error remains.

    weights = best.coefficients[1:] * scale
    model = LinearModel(
        FEATURES, tuple(weights.tolist()), float(best.coefficients[0] - weights @ means)
    )
    return HuberFit(model, moments.n, best.loss, iterations)
