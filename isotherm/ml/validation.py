"""Out-of-sample validation of the ridge model. All functions expect finite readings.

Squared error is derived from moments, so each evaluation scans the data once regardless of the number of fits.
"""

from collections.abc import Sequence
from itertools import combinations
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, pmod

from isotherm.functions.numbers import root_mean_square
from isotherm.functions.times import epoch_date
from isotherm.ml.moments import (
    MODEL_COLUMNS,
    Moments,
    compute_moments_by_key,
    compute_moments,
    compute_split_moments,
)
from isotherm.ml.ridge import fit_ridge, solve_ridge
from isotherm.ml.splits import is_train_by_hash, split_label
from isotherm.model import prediction_or_null
from isotherm.operators.selection import filter_valid_epochs
from isotherm.runtime.frames import create_small_df
from isotherm.schema import FEATURES, LABEL

CANDIDATE_PENALTIES = (0.001, 0.01, 0.1, 1.0, 10.0)


def evaluate_holdout(readings: DataFrame) -> DataFrame:
    """Fit on the hash-based training split and evaluate both splits. MAE requires a second pass."""
    is_train = is_train_by_hash()
    error = prediction_or_null(fit_ridge(readings.filter(is_train))) - col(LABEL)
    return readings.groupBy(split_label(is_train).alias("split")).agg(
        count("*").alias("n_rows"),
        root_mean_square(error).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
    )


def cross_validate(
    readings: DataFrame,
    penalties: Sequence[float] = CANDIDATE_PENALTIES,
    n_folds: int = 5,
) -> DataFrame:
    """Return the mean and maximum held-out RMSE for each penalty, or no rows if any fold is empty.

    Ties are broken in favour of the larger penalty, as it gives the simpler model.
    """
    folds = [
        fold
        for _, fold in sorted(
            compute_moments_by_key(readings, pmod("reading_id", lit(n_folds))).items()
        )
    ]
    scores = []
    if len(folds) == n_folds:
        train_moments = [
            sum((fold for fold in folds if fold is not test), Moments.empty())
            for test in folds
        ]
        for penalty in penalties:
            errors = [
                test.rmse(solve_ridge(train, penalty=penalty))
                for test, train in zip(folds, train_moments)
            ]
            scores.append((penalty, fmean(errors), max(errors)))
    best = min(scores, key=lambda score: (score[1], -score[0]), default=None)
    return create_small_df(
        readings.sparkSession,
        [(*score, score is best) for score in scores],
        "penalty double, mean_rmse double, max_rmse double, is_best boolean",
    )


def walk_forward_validate(readings: DataFrame, min_train_rows: int = 100) -> DataFrame:
    """For each day, fit on all earlier days and evaluate on that day.

    Valid epochs span fewer than 35,000 days, which bounds the number of aggregates collected to the driver.
    """
    results = []
    train = Moments.empty()
    for day, test in sorted(
        compute_moments_by_key(
            filter_valid_epochs(readings), epoch_date("timestamp_epoch")
        ).items()
    ):
        if train.n >= max(min_train_rows, 1):
            model = solve_ridge(train)
            results.append(
                (day, train.n, test.n, model.weight_of("temp_f"), test.rmse(model))
            )
        train += test
    schema = (
        "test_date date, n_train bigint, n_test bigint, w_temp_f double, rmse double"
    )
    return create_small_df(readings.sparkSession, results, schema)


def ablate_features(readings: DataFrame) -> DataFrame:
    """Fit a model on every feature subset and return its training and test RMSE."""
    train, test = compute_split_moments(readings, is_train_by_hash())
    results = []
    for size in range(len(FEATURES) + 1):
        for subset in combinations(FEATURES, size):
            model = solve_ridge(train, subset)
            results.append(
                (",".join(subset) or "none", train.rmse(model), test.rmse(model))
            )
    return create_small_df(
        readings.sparkSession,
        results,
        "features string, train_rmse double, test_rmse double",
    )


def compute_correlations(readings: DataFrame) -> DataFrame:
    """Compute the pairwise covariance and correlation of the features and the label."""
    moments = compute_moments(readings)
    pairs = combinations(sorted(MODEL_COLUMNS), 2)
    return create_small_df(
        readings.sparkSession,
        [
            (a, b, moments.n, moments.covariance(a, b), moments.correlation(a, b))
            for a, b in pairs
        ],
        "column_a string, column_b string, n_rows bigint, covariance double, correlation double",
    )
