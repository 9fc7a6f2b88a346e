"""Closed-form ridge regression, using the same objective as MLlib's `LinearRegression`:

    mean squared error + penalty / sd(label) * sum((weight * sd(feature)) ** 2)

The intercept is not penalised and constant features get a weight of 0. Solving from moments lets many fits
share one pass over the data. The training job itself uses MLlib (`ml.mllib`), which gives matching results.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from isotherm.ml.moments import Moments, compute_moments
from isotherm.model import DEFAULT_PENALTY, LinearModel
from isotherm.schema import FEATURES, LABEL


def solve_ridge(
    moments: Moments,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    penalty: float = DEFAULT_PENALTY,
) -> LinearModel | None:
    """Fit a ridge model from precomputed moments. Return None if they cover no rows."""
    if not moments.n:
        return None
    feature_indices, (label_index,) = moments.positions(features), moments.positions(
        [label]
    )
    std = np.sqrt(np.diag(moments.cov))
    active = [index for index in feature_indices if std[index] > 0]
    weights = np.zeros(len(std))
    if active and std[label_index] > 0:
        correlations = moments.cov[np.ix_(active, active)] / np.outer(
            std[active], std[active]
        )
        system = correlations + penalty / std[label_index] * np.eye(len(active))
        weights[active] = (
            np.linalg.lstsq(system, moments.cov[active, label_index] / std[active])[0]
            / std[active]
        )
    intercept = moments.mean[label_index] - weights @ moments.mean
    return LinearModel(
        tuple(features), tuple(weights[feature_indices].tolist()), float(intercept)
    )


def fit_ridge(rows: DataFrame, penalty: float = DEFAULT_PENALTY) -> LinearModel | None:
    """Fit the temperature model on finite rows in one pass."""
    return solve_ridge(compute_moments(rows), penalty=penalty)


def solve_2x2_system(
    aa: Column, ab: Column, bb: Column, ay: Column, by: Column
) -> tuple[Column, Column]:
    """Solve [[aa, ab], [ab, bb]] x = [ay, by] for each row using Cramer's rule."""
    determinant = aa * bb - ab * ab
    return try_divide(ay * bb - by * ab, determinant), try_divide(
        by * aa - ay * ab, determinant
    )


def fit_per_device(
    readings: DataFrame, penalty: float = DEFAULT_PENALTY, min_rows: int = 10
) -> DataFrame:
    """Regress Celsius on epoch and Fahrenheit for each device with at least `min_rows` valid readings.

    Uses one aggregation followed by column arithmetic, so only a few values are held per device,
    regardless of data skew or fleet size.
    """
    # Offset epochs by a reference reading to keep full precision for devices whose data spans only seconds.
    origin = (readings.select("timestamp_epoch").first() or [0.0])[0]
    time_offset = (col("timestamp_epoch") - origin).alias("t")
    train_df = readings.select(
        "device_id", time_offset, col("temp_f").alias("f"), col("temp_c").alias("c")
    )

    def covariance(a: str, b: str) -> Column:
        both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        return when(both_vary, covar_pop(a, b)).otherwise(0.0).alias(a + b)

    pairs = ("tt", "tf", "ff", "tc", "fc", "cc")
    device_stats = train_df.groupBy("device_id").agg(
        count("*").alias("n_rows"),
        *(avg(name).alias(f"mean_{name}") for name in ("t", "f", "c")),
        *(covariance(*pair) for pair in pairs),
    )
    tt, tf, ff, tc, fc, cc = map(col, pairs)

    def regularise(variance: Column) -> Column:
        """Apply the L2 penalty. For a constant feature or label any positive value works, as its covariances are 0."""
        return when(
            (variance > 0) & (cc > 0), variance * (1 + penalty / sqrt(cc))
        ).otherwise(1.0)

    weights = solve_2x2_system(regularise(tt), tf, regularise(ff), tc, fc)
    fitted_df = device_stats.filter(col("n_rows") >= min_rows).withColumns(
        dict(zip(("w_epoch", "w_temp_f"), weights))
    )
    w_t, w_f = col("w_epoch"), col("w_temp_f")
    mse = (
        cc
        - 2 * (w_t * tc + w_f * fc)
        + w_t * w_t * tt
        + 2 * w_t * w_f * tf
        + w_f * w_f * ff
    )
    return fitted_df.select(
        "device_id",
        "n_rows",
        (col("mean_c") - w_t * (col("mean_t") + origin) - w_f * col("mean_f")).alias(
            "intercept"
        ),
        "w_epoch",
        "w_temp_f",
        sqrt(greatest(mse, lit(0.0))).alias("rmse"),
    )
