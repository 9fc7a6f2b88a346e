"""Temperature models that exclude the Fahrenheit column to avoid target leakage.

Both models use each device's hourly `level`: a trimmed mean that drops the hour's lowest and highest reading,
because a single spike or faulty value can shift an untrimmed mean by many degrees.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    lag,
    lit,
    percentile_approx,
    sin,
    struct,
    timestamp_seconds,
    try_divide,
    var_pop,
    when,
)

from isotherm.functions.numbers import clamp, snap_to_zero
from isotherm.functions.times import HOUR, period_number
from isotherm.ml.ridge import solve_2x2_system
from isotherm.ml.splits import is_train_by_hash
from isotherm.operators.keyed import lookup_join
from isotherm.operators.selection import filter_temperature_readings
from isotherm.operators.series import temperature_aggregates
from isotherm.runtime.workspace import materialize

# An isolated reading this far from the device's median is treated as a fault, since no daily cycle is that large.
_FAULT_DISTANCE_C = 20.0

# Maximum plausible temperature change within one hour.
_MAX_STEP_C = 3.0

# Ridge penalty. A device's own daily cycle is weighted equally with the fleet's after twice this many hours of data.
_FLEET_WEIGHT = 2.0


def _hour() -> Column:
    return period_number("timestamp_epoch", HOUR).alias("hour")


def _compute_hourly_levels(series_df: DataFrame, is_train: Column) -> DataFrame:
    """Compute `n`, `mean`, `level` and `scatter` (the variance around `level`) per device and `hour`.

    Hours with too few readings to trim are corrected for outliers using the median of the device's hourly
    training means. That window has one row per hour, so it stays small regardless of the number of readings.
    """
    stats_df = series_df.groupBy("device_id", _hour()).agg(
        *temperature_aggregates(), var_pop("temp_c").alias("variance")
    )
    n, mean, low, high, device_median = map(col, ("n", "mean", "low", "high", "usual"))
    hourly_df = stats_df.withColumn("mean", col("sum") / n).withColumn(
        "usual",
        percentile_approx(when(is_train, mean), 0.5).over(
            Window.partitionBy("device_id")
        ),
    )
    level = (
        when(n > 2, (col("sum") - low - high) / (n - 2))
        .when(device_median.isNull(), mean)
        .when(high - low > _MAX_STEP_C, clamp(device_median, low, high))
        .when(F.abs(mean - device_median) > _FAULT_DISTANCE_C, device_median)
        .otherwise(mean)
    )

    def squared_distance(value: Column) -> Column:
        return (value - col("level")) ** 2

    trimmed_sum_sq = (
        n * (col("variance") + squared_distance(mean))
        - squared_distance(low)
        - squared_distance(high)
    )
    trimmed_variance = when(n > 3, trimmed_sum_sq / (n - 3)).alias("scatter")
    return hourly_df.withColumn("level", level).select(
        "device_id", "hour", "n", "mean", "level", trimmed_variance
    )


def _daily_cycle_weights(delta: Column) -> list[Column]:
    """Return aggregate expressions for the ridge regression weights of `delta` on `sine` and `cosine`."""
    sine, cosine = col("sine"), col("cosine")
    weights = solve_2x2_system(
        F.sum(sine * sine) + _FLEET_WEIGHT,
        F.sum(sine * cosine),
        F.sum(cosine * cosine) + _FLEET_WEIGHT,
        F.sum(sine * delta),
        F.sum(cosine * delta),
    )
    return [
        coalesce(weight, lit(0.0)).alias(name)
        for weight, name in zip(weights, ("w_sine", "w_cosine"))
    ]


def forecast_hours(readings_df: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Forecast each device's hourly mean from `train_cutoff` onwards, where the previous hour has readings.

    The forecast is the previous hour's level plus the expected change for that time of day. The change is a sinusoid
    fitted to the whole fleet plus a per-device correction, both trained only on hours before `train_cutoff`.
    """
    cutoff_hour = train_cutoff.timestamp() / HOUR
    is_train = col("hour") + 1 <= cutoff_hour
    previous_row = lag(struct("hour", "mean", "level")).over(
        Window.partitionBy("device_id").orderBy("hour")
    )
    angle = col("hour") % 24 * (2 * math.pi / 24)
    hourly_df = _compute_hourly_levels(
        filter_temperature_readings(readings_df), is_train
    ).withColumns({"before": previous_row, "sine": sin(angle), "cosine": cos(angle)})
    consecutive_df = materialize(
        hourly_df.filter(col("before.hour") == col("hour") - 1)
    )

    delta = clamp(
        col("level") - col("before.level"), lit(-_MAX_STEP_C), lit(_MAX_STEP_C)
    )
    fleet_weights = (
        consecutive_df.filter(is_train).agg(*_daily_cycle_weights(delta)).first()
    )
    fleet_delta = fleet_weights.w_sine * col("sine") + fleet_weights.w_cosine * col(
        "cosine"
    )
    device_weights_df = (
        consecutive_df.filter(is_train)
        .groupBy("device_id")
        .agg(*_daily_cycle_weights(delta - fleet_delta))
    )
    device_delta = coalesce(
        col("w_sine") * col("sine") + col("w_cosine") * col("cosine"), lit(0.0)
    )

    test_df = consecutive_df.filter(col("hour") >= cutoff_hour).join(
        device_weights_df, "device_id", "left"
    )
    return test_df.select(
        "device_id",
        timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
        snap_to_zero("mean").alias("actual_mean_c"),
        snap_to_zero("before.mean").alias("previous_mean_c"),
        (col("before.level") + fleet_delta + device_delta).alias("forecast_c"),
    )


def _with_shrinkage_estimate(hourly_df: DataFrame) -> DataFrame:
    """Add `device_mean` and `estimate`, the level shrunk towards that mean by the fraction of variance due to noise."""
    window = Window.partitionBy("device_id")
    n = col("n")
    with_mean_df = hourly_df.withColumn(
        "device_mean", F.sum(col("mean") * n).over(window) / F.sum(n).over(window)
    )
    deviation = col("level") - col("device_mean")
    noise_fraction = try_divide(
        avg("scatter").over(window), avg(n * deviation * deviation).over(window)
    )
    signal_fraction = clamp(1 - coalesce(noise_fraction, lit(0.0)), lit(0.0), lit(1.0))
    return with_mean_df.withColumn(
        "estimate", col("device_mean") + signal_fraction * deviation
    )


def estimate_from_device_and_time(readings_df: DataFrame) -> DataFrame:
    """Estimate each test reading from its device's level in the same hour, fitted on the training split.

    `baseline_c` is the device's training mean, or the fleet mean for an unseen device. It is both the
    evaluation baseline and the fallback estimate for hours with no training readings.
    """
    series_df = filter_temperature_readings(readings_df)
    is_train = is_train_by_hash()
    hourly_df = materialize(
        _with_shrinkage_estimate(
            _compute_hourly_levels(series_df.filter(is_train), lit(True))
        )
    )
    fleet_mean = lit(
        hourly_df.agg(F.sum(col("mean") * col("n")) / F.sum("n")).first()[0]
    ).cast("double")

    test_df = series_df.filter(~is_train & fleet_mean.isNotNull()).select(
        "reading_id", "device_id", _hour(), "temp_c"
    )
    joined_df = lookup_join(
        test_df,
        hourly_df.select("device_id", "device_mean").distinct(),
        ["device_id"],
        "left",
    )
    joined_df = lookup_join(
        joined_df,
        hourly_df.select("device_id", "hour", "estimate"),
        ["device_id", "hour"],
        "left",
    )
    return joined_df.select(
        "reading_id",
        col("temp_c").alias("actual_temp_c"),
        coalesce("device_mean", fleet_mean).alias("baseline_c"),
        coalesce("estimate", "device_mean", fleet_mean).alias("estimate_c"),
    )
