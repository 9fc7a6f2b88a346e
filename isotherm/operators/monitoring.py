"""Performance metrics and feature drift monitoring for the deployed model.

`predictions` holds stored rows with `row_id`, `inserted_at`, `timestamp`, `actual_temp_c` and `predicted_temp_c`.
"""

from collections.abc import Sequence
from datetime import datetime
from fractions import Fraction
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from isotherm.functions.numbers import is_finite, root_mean_square, snap_to_zero
from isotherm.functions.times import HOUR, seconds_between, utc_date, utc_period
from isotherm.model import LinearModel, ModelVersion
from isotherm.operators.decoding import decode
from isotherm.operators.keyed import top_n_per_key
from isotherm.operators.ordering import exact_quantile
from isotherm.operators.scoring import with_error
from isotherm.operators.selection import (
    filter_finite_predictions,
    filter_valid_readings,
)
from isotherm.operators.sketches import approx_quantiles_by_key
from isotherm.runtime.frames import create_small_df
from isotherm.runtime.workspace import materialize
from isotherm.schema import LABEL, PREDICTED_TEMPERATURES

# More models per aggregation would make the aggregation buffer too wide for whole-stage code generation.
_MODELS_PER_PASS = 16


def _abs_error() -> Column:
    return F.abs(col("predicted_temp_c") - col("actual_temp_c"))


def error_by_hour(predictions: DataFrame) -> DataFrame:
    """Compute mean actual and predicted temperatures and error metrics over finite rows, per hour of `timestamp`."""
    is_finite_row = is_finite(*PREDICTED_TEMPERATURES)
    masked_df = predictions.select(
        utc_period("timestamp", HOUR).alias("hour_start"),
        *(
            when(is_finite_row, col(name)).alias(name)
            for name in PREDICTED_TEMPERATURES
        ),
    )
    return masked_df.groupBy("hour_start").agg(
        count("*").alias("n_rows"),
        count("actual_temp_c").alias("n_finite"),
        snap_to_zero(avg("actual_temp_c")).alias("mean_actual_c"),
        snap_to_zero(avg("predicted_temp_c")).alias("mean_predicted_c"),
        root_mean_square(_abs_error()).alias("rmse"),
        F.max(_abs_error()).alias("max_abs_error"),
    )


def worst_per_day(predictions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` predictions per day by absolute error, breaking ties by lowest `row_id`."""
    errors_df = filter_finite_predictions(predictions).select(
        utc_date("timestamp").alias("event_date"),
        "row_id",
        *PREDICTED_TEMPERATURES,
        _abs_error().alias("abs_error"),
    )
    top_errors_df = top_n_per_key(
        errors_df, ["event_date"], [desc("abs_error"), "row_id"], top_n
    )
    return top_errors_df.select(
        "event_date", "place", "row_id", *PREDICTED_TEMPERATURES, "abs_error"
    )


def error_quantiles(predictions: DataFrame) -> DataFrame:
    """Estimate the daily p50, p90 and p99 absolute error, with a rank error of at most 0.1%."""
    event_date = utc_date("timestamp").alias("event_date")
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return approx_quantiles_by_key(
        filter_finite_predictions(predictions),
        event_date,
        _abs_error(),
        probabilities,
        rank_error=0.001,
    )


def delay_quantiles(predictions: DataFrame) -> DataFrame:
    """Estimate ingestion latency quantiles in seconds per insertion hour, with a rank error of at most 0.25%."""
    hour = utc_period("inserted_at", HOUR).alias("hour_start")
    probabilities = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    return approx_quantiles_by_key(
        predictions,
        hour,
        seconds_between("timestamp", "inserted_at"),
        probabilities,
        rank_error=0.0025,
    )


def band_coverage(
    predictions: DataFrame,
    calibration_end: datetime,
    target_coverage: Fraction = Fraction(95, 100),
) -> DataFrame:
    """Calibrate a prediction interval on rows inserted before `calibration_end` and measure daily coverage on the rest."""
    errors_df = filter_finite_predictions(predictions).select(
        "inserted_at", _abs_error().alias("abs_error")
    )
    is_calibration = col("inserted_at") < calibration_end
    error_bound = lit(
        exact_quantile(errors_df.filter(is_calibration), "abs_error", target_coverage)
    ).cast("double")
    daily_df = (
        errors_df.filter(~is_calibration & error_bound.isNotNull())
        .groupBy(utc_date("inserted_at").alias("inserted_date"))
        .agg(
            error_bound.alias("band_c"),
            count("*").alias("n_rows"),
            count_if(col("abs_error") <= error_bound).alias("n_inside"),
        )
    )
    return daily_df.withColumn("coverage", col("n_inside") / col("n_rows"))


def error_by_device(readings: DataFrame, model: LinearModel) -> DataFrame:
    """Compute the model's bias, RMSE and share of total squared error for each device."""
    error = col("error_c")
    device_errors_df = materialize(
        with_error(filter_valid_readings(readings), model)
        .groupBy("device_id")
        .agg(
            count("*").alias("n_rows"),
            avg(error).alias("bias"),
            F.sum(error * error).alias("squared"),
        )
    )
    return device_errors_df.select(
        "device_id",
        "n_rows",
        "bias",
        sqrt(col("squared") / col("n_rows")).alias("rmse"),
        try_divide("squared", device_errors_df.agg(F.sum("squared")).scalar()).alias(
            "error_share"
        ),
    )


def compare_versions(
    readings: DataFrame, versions: Sequence[ModelVersion]
) -> DataFrame:
    """Evaluate all model versions on the same readings and flag the lowest RMSE, breaking ties by newest version."""
    valid_df = filter_valid_readings(readings)

    def build_metrics(version: ModelVersion) -> Column:
        error = version.model.prediction() - col(LABEL)
        return struct(
            lit(version.model_id).alias("model_id"),
            count("*").alias("n_rows"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            root_mean_square(error).alias("rmse"),
        )

    batch_results = (
        valid_df.agg(*map(build_metrics, batch)).first()
        for batch in batched(versions, _MODELS_PER_PASS)
    )
    scores = [
        score
        for batch_result in batch_results
        for score in batch_result
        if score.n_rows
    ]
    best_score = min(
        scores, key=lambda score: (score.rmse, -score.model_id), default=None
    )
    return create_small_df(
        readings.sparkSession,
        [(*score, score is best_score) for score in scores],
        "model_id bigint, n_rows bigint, bias double, mae double, rmse double, is_best boolean",
    )


def feature_drift(
    training_df: DataFrame, messages: DataFrame, bin_width_f: float = 5.0
) -> DataFrame:
    """Compute daily `temp_f` drift and the number of messages from devices not seen in training.

    `distance` is the total variation distance between the daily and training histograms. Both sets of
    bin proportions sum to 1, so the distance equals the sum of the positive differences (daily minus
    training), and bins that appear only in the training data can be omitted.
    """

    def build_histogram(readings: DataFrame, *keys: Column) -> DataFrame:
        finite_df = readings.filter(is_finite("temp_f", "device_id"))
        temperature_bin = floor(col("temp_f") / bin_width_f).alias("bin")
        return materialize(
            finite_df.groupBy(*keys, "device_id", temperature_bin).agg(
                count("*").alias("n")
            )
        )

    baseline_df = build_histogram(training_df)
    observed_df = build_histogram(
        decode(messages), utc_date("sent_at").alias("sent_date")
    )

    known_devices_df = baseline_df.select(
        "device_id", lit(True).alias("is_known")
    ).distinct()
    daily_df = (
        observed_df.join(known_devices_df, "device_id", "left")
        .groupBy("sent_date")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(when(col("is_known"), 0).otherwise(col("n"))).alias("n_unseen"),
        )
    )
    baseline_bins_df = baseline_df.groupBy("bin").agg(F.sum("n").alias("n_known"))
    bins_df = (
        observed_df.groupBy("sent_date", "bin")
        .agg(F.sum("n").alias("n"))
        .join(baseline_bins_df, "bin", "left")
    )
    proportion_diff = col("n") / col("n_rows") - coalesce("n_known", lit(0)) / lit(
        baseline_df.agg(F.sum("n")).first()[0]
    )
    return (
        bins_df.join(daily_df, "sent_date")
        .groupBy("sent_date", "n_rows", "n_unseen")
        .agg(
            when(
                count(proportion_diff) > 0,
                least(F.sum(greatest(proportion_diff, lit(0.0))), lit(1.0)),
            ).alias("distance")
        )
    )
