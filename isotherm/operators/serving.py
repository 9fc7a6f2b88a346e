"""Queries for the aggregations endpoint."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    desc,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from isotherm.functions.numbers import snap_to_zero
from isotherm.functions.times import DAY, HOUR, epoch_date, epoch_period, utc_period
from isotherm.operators.keyed import latest_per_key
from isotherm.operators.selection import (
    filter_temperature_readings,
    filter_valid_epochs,
)
from isotherm.operators.series import temperature_aggregates
from isotherm.operators.sketches import distinct_sketch, approx_quantiles_by_key
from isotherm.runtime.workspace import materialize


def get_latest_reading(readings: DataFrame) -> DataFrame:
    """Return the epoch and Celsius value of the latest reading, breaking ties by latest arrival."""
    latest_df = (
        filter_valid_epochs(readings, "temp_c")
        .orderBy(desc("timestamp_epoch"), desc("reading_id"))
        .limit(1)
    )
    return latest_df.select("timestamp_epoch", "temp_c")


def get_latest_per_device(
    readings: DataFrame, arrival_col: str, *aggregates: Column
) -> DataFrame:
    """Return each device's latest reading by event time.

    `arrival_col` only breaks ties, so a late-arriving older reading never replaces a newer one.
    """
    series_df = filter_temperature_readings(readings).select(
        "device_id", arrival_col, "timestamp_epoch", "temp_c"
    )
    return latest_per_key(
        series_df, ["device_id"], struct("timestamp_epoch", arrival_col), *aggregates
    )


def get_device_status(readings: DataFrame) -> DataFrame:
    """Return each device's latest reading and how many seconds it lags the latest reading from any device."""
    latest_df = materialize(get_latest_per_device(readings, "reading_id"))
    max_epoch = latest_df.agg(F.max("timestamp_epoch")).scalar()
    return latest_df.withColumn("silent_seconds", max_epoch - col("timestamp_epoch"))


def rollups(readings: DataFrame) -> DataFrame:
    """Compute hourly and daily rollups per device. Both reuse hourly aggregates, so readings are scanned once."""
    hour = epoch_period("timestamp_epoch", HOUR).alias("hour")
    hourly_df = (
        filter_temperature_readings(readings)
        .groupBy("device_id", hour)
        .agg(*temperature_aggregates())
    )
    periods = (
        struct(
            lit(grain).alias("grain"), utc_period("hour", seconds).alias("period_start")
        )
        for grain, seconds in (("hour", HOUR), ("day", DAY))
    )
    return (
        hourly_df.select("*", inline(array(*periods)))
        .groupBy("grain", "device_id", "period_start")
        .agg(
            F.sum("n").alias("n_rows"),
            F.min("low").alias("min_temp_c"),
            F.max("high").alias("max_temp_c"),
            snap_to_zero(F.sum("sum") / F.sum("n")).alias("mean_temp_c"),
        )
    )


def estimate_active_devices(readings: DataFrame) -> DataFrame:
    """Estimate distinct devices and measurements per day, and distinct devices over a trailing 7-day window.

    The 7-day estimate merges daily sketches to avoid reading each row seven times.
    """
    daily_df = (
        filter_valid_epochs(readings, "device_id")
        .groupBy(epoch_date("timestamp_epoch").alias("day"))
        .agg(
            count("*").alias("n_rows"),
            distinct_sketch("device_id").alias("device_sketch"),
            hll_sketch_estimate(distinct_sketch("device_id", "timestamp_epoch")).alias(
                "distinct_readings"
            ),
        )
    )
    exploded_df = daily_df.withColumn("days_later", explode(lit(list(range(7)))))

    def get_same_day_value(value: Column) -> Column:
        return F.max(when(col("days_later") == 0, value))

    estimates_df = exploded_df.groupBy(
        date_add("day", "days_later").alias("event_date")
    ).agg(
        get_same_day_value(col("n_rows")).alias("n_rows"),
        get_same_day_value(hll_sketch_estimate("device_sketch")).alias("devices"),
        hll_sketch_estimate(hll_union_agg("device_sketch")).alias("devices_7d"),
        get_same_day_value(col("distinct_readings")).alias("distinct_readings"),
    )
    return estimates_df.filter(isnotnull("n_rows"))


def temperature_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate each device's p05, p50 and p95 temperature, with a rank error of at most 0.5%."""
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return approx_quantiles_by_key(
        filter_temperature_readings(readings),
        col("device_id"),
        col("temp_c"),
        probabilities,
        rank_error=0.005,
    )
