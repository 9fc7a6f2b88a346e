"""In-memory NumPy reference implementations of the models."""

from collections.abc import Callable

import numpy as np
import pandas as pd

from isotherm.schema import FEATURES


def _fit_standardiser(train_df: pd.DataFrame) -> Callable[[pd.DataFrame], np.ndarray]:
    varying_cols = [name for name in FEATURES if train_df[name].nunique() > 1]
    return lambda df: (
        (df[varying_cols] - train_df[varying_cols].mean())
        / train_df[varying_cols].std(ddof=0)
    ).to_numpy()


def fit_ridge_predictor(
    train_df: pd.DataFrame, reg_param: float = 0.1
) -> Callable[[pd.DataFrame], np.ndarray]:
    """Fit ridge regression as least squares augmented with L2 penalty rows, and return a predict function."""
    standardise = _fit_standardiser(train_df)
    x, y = standardise(train_df), train_df.temp_c
    penalty_rows = np.sqrt(len(train_df) * reg_param / y.std(ddof=0)) * np.eye(
        x.shape[1]
    )
    weights = np.linalg.lstsq(
        np.vstack([x, penalty_rows]),
        np.append(y - y.mean(), np.zeros(len(penalty_rows))),
    )[0]
    return lambda df: y.mean() + (standardise(df) * weights).sum(axis=1)


def huber_loss(residuals: np.ndarray) -> float:
    abs_residuals = np.abs(residuals)
    return float(
        np.where(
            abs_residuals <= 0.5, abs_residuals**2 / 2, 0.5 * (abs_residuals - 0.25)
        ).mean()
    )


def min_huber_loss(readings: pd.DataFrame) -> float:
    """Return the minimum mean Huber loss, running iteratively reweighted least squares well past convergence."""
    x = np.column_stack([np.ones(len(readings)), _fit_standardiser(readings)(readings)])
    y = readings.temp_c.to_numpy()
    sqrt_weights = np.ones(len(readings))
    for _ in range(500):
        residuals = (
            y - x @ np.linalg.lstsq(x * sqrt_weights[:, None], y * sqrt_weights)[0]
        )
        sqrt_weights = np.sqrt(0.5 / np.maximum(np.abs(residuals), 0.5))
    return huber_loss(residuals)


def assert_clusters_converged(devices: pd.DataFrame, clusters: int) -> None:
    points = devices[["mean_temp_c", "sd_temp_c"]]
    centroids = points.groupby(devices.cluster_no).mean()
    assert list(centroids.index) == list(range(1, clusters + 1))
    assert centroids.to_numpy().tolist() == sorted(centroids.to_numpy().tolist())
    np.testing.assert_allclose(
        devices[["centre_mean_c", "centre_sd_c"]],
        centroids.loc[devices.cluster_no],
        atol=1e-9,
    )
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (
        distances[np.arange(len(points)), devices.cluster_no - 1]
        - distances.min(axis=1)
    ).max() <= 0.001


def fit_isotonic_curve(readings: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct Fahrenheit values and their isotonic Celsius fit, using pool adjacent violators (PAVA)."""
    totals = readings.groupby("temp_f").temp_c.agg(["sum", "count"])
    pools = []
    for total, count in totals.to_numpy():
        pools.append(np.array([total, count, 1]))
        while (
            len(pools) > 1 and pools[-2][0] / pools[-2][1] > pools[-1][0] / pools[-1][1]
        ):
            pools.append(pools.pop() + pools.pop())
    return totals.index.to_numpy(), np.concatenate(
        [[total / count] * int(width) for total, count, width in pools]
    )
