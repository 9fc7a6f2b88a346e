"""Data quality checks to run on historical readings before model training.

`readings` holds the five raw fields plus `reading_id`, which is unique and defines the arrival order.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnan,
    isnull,
    lit,
    regr_avgx,
    regr_slope,
    stddev_pop,
    when,
)

from isotherm.functions.numbers import finite_or_null, is_finite
from isotherm.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    DateOrder,
    epoch_date,
    epoch_period,
    parse_minute,
)
from isotherm.operators.keyed import latest_per_key
from isotherm.operators.ordering import with_preceding_max
from isotherm.operators.selection import filter_valid_readings, filter_valid_epochs
from isotherm.schema import NUMERIC_FIELDS, READING_KEY, TIME_TEXT_COLUMN

# Inclusive upper bound of each lateness band, in seconds. Anything later is labelled `longer`.
LATENESS_BANDS = {
    "on_time": 0,
    "minute": MINUTE,
    "ten_minutes": 10 * MINUTE,
    "hour": HOUR,
    "day": DAY,
}

# Discrepancies caused by rounding both units to one decimal place stay below this tolerance.
UNIT_TOLERANCE_C = 0.25

# Flag a reading's units as wrong if another interpretation fits its two values this many times better.
_MIN_FIT_IMPROVEMENT = 10


def _profile_numeric_column(readings: DataFrame, column: str) -> DataFrame:
    values_df = readings.select(
        col(column).alias("value"), finite_or_null(column).alias("finite")
    )
    return values_df.agg(
        lit(column).alias("column_name"),
        count("*").alias("n_rows"),
        count_if(isnull("value")).alias("n_null"),
        count_if(isnan("value")).alias("n_nan"),
        count_if(F.abs("value") == math.inf).alias("n_infinite"),
        count_distinct("finite").alias("n_distinct"),
        F.min("finite").alias("min_value"),
        F.max("finite").alias("max_value"),
        avg("finite").alias("mean_value"),
        when(F.min("finite") == F.max("finite"), 0.0)
        .otherwise(stddev_pop("finite"))
        .alias("sd_value"),
    )


def profile(readings: DataFrame) -> DataFrame:
    """Return one row per field with missing, invalid and exact distinct counts, range, mean and standard deviation.

    Each field has its own union branch that reads only that column, so total I/O equals one table scan.
    """
    profile_df = readings.agg(
        lit(TIME_TEXT_COLUMN).alias("column_name"),
        count("*").alias("n_rows"),
        count_if(isnull(TIME_TEXT_COLUMN)).alias("n_null"),
        lit(0).alias("n_nan"),
        lit(0).alias("n_infinite"),
        count_distinct(TIME_TEXT_COLUMN).alias("n_distinct"),
    )
    for name in NUMERIC_FIELDS:
        profile_df = profile_df.unionByName(
            _profile_numeric_column(readings, name), allowMissingColumns=True
        )
    return profile_df


def deduplicate(readings: DataFrame) -> DataFrame:
    """Keep the latest record per reading key, adding `n_copies` and a flag for conflicting finite Celsius values."""
    celsius = finite_or_null("temp_c")
    return latest_per_key(
        readings.filter(is_finite(*READING_KEY)),
        READING_KEY,
        "reading_id",
        count("*").alias("n_copies"),
        coalesce(F.min(celsius) != F.max(celsius), lit(False)).alias("conflicting"),
    )


def _unit_discrepancy() -> Column:
    """Return `temp_f` converted to Celsius, minus `temp_c`."""
    return (col("temp_f") - 32) / 1.8 - col("temp_c")


def find_unit_mismatches(
    readings: DataFrame, tolerance_c: float = UNIT_TOLERANCE_C
) -> DataFrame:
    """Return readings where `temp_f`, converted to Celsius, differs from `temp_c` by more than `tolerance_c`."""
    discrepancy = _unit_discrepancy()
    mismatched_df = readings.filter(
        is_finite("temp_f", "temp_c") & (F.abs(discrepancy) > tolerance_c)
    )
    return mismatched_df.select(
        "reading_id", "device_id", "temp_f", "temp_c", discrepancy.alias("gap_c")
    )


def unit_drift(readings: DataFrame, tolerance_c: float = UNIT_TOLERANCE_C) -> DataFrame:
    """Fit a least-squares trend to the unit discrepancy of each device whose readings span at least a day.

    `latest_gap_c` is the fitted value at the device's last reading. `is_drifting` is true if the fitted value
    has changed by more than the tolerance since the first reading. The fit includes discrepancies of any size,
    except in readings consistent with swapped fields (`n_swapped`) or Celsius in both fields (`n_mislabelled`).
    """
    discrepancy = _unit_discrepancy()
    fahrenheit = col("temp_f")
    celsius = col("temp_c")

    def is_better_fit(alternative_discrepancy: Column) -> Column:
        return F.abs(discrepancy) > greatest(
            _MIN_FIT_IMPROVEMENT * F.abs(alternative_discrepancy), lit(tolerance_c)
        )

    is_swapped = is_better_fit((celsius - 32) / 1.8 - fahrenheit)
    is_mislabelled = is_better_fit(fahrenheit - celsius)
    discrepancies_df = filter_valid_readings(readings).select(
        "device_id",
        (col("timestamp_epoch") / DAY).alias("day"),
        when(~is_swapped & ~is_mislabelled, discrepancy).alias("gap"),
        is_swapped.alias("is_swapped"),
        is_mislabelled.alias("is_mislabelled"),
    )
    slope = regr_slope("gap", "day")
    days_seen = F.max("day") - F.min("day")
    trends_df = discrepancies_df.groupBy("device_id").agg(
        count("*").alias("n_rows"),
        count_if("is_swapped").alias("n_swapped"),
        count_if("is_mislabelled").alias("n_mislabelled"),
        days_seen.alias("days_seen"),
        slope.alias("drift_c_per_day"),
        (avg("gap") + slope * (F.max("day") - regr_avgx("gap", "day"))).alias(
            "latest_gap_c"
        ),
        (F.abs(slope) * days_seen > tolerance_c).alias("is_drifting"),
    )
    return trends_df.filter(col("days_seen") >= 1)


def infer_date_orders(readings: DataFrame) -> DataFrame:
    """Infer each device's date order by counting how often day-first and month-first parsing match the epoch."""
    minute = epoch_period("timestamp_epoch", MINUTE)
    matches_df = filter_valid_epochs(readings, "device_id").select(
        "device_id",
        parse_minute(TIME_TEXT_COLUMN, DateOrder.DAY_FIRST)
        .eqNullSafe(minute)
        .alias("day_first"),
        parse_minute(TIME_TEXT_COLUMN, DateOrder.MONTH_FIRST)
        .eqNullSafe(minute)
        .alias("month_first"),
    )
    day_first = col("day_first")
    month_first = col("month_first")
    counts_df = matches_df.groupBy("device_id").agg(
        count_if(day_first & ~month_first).alias("n_day_first"),
        count_if(month_first & ~day_first).alias("n_month_first"),
        count_if(day_first & month_first).alias("n_both"),
        count_if(~day_first & ~month_first).alias("n_neither"),
    )
    count_diff = col("n_day_first") - col("n_month_first")
    return counts_df.withColumn(
        "verdict",
        when(count_diff > 0, "day_first")
        .when(count_diff < 0, "month_first")
        .otherwise("unknown"),
    )


def lateness_by_day(readings: DataFrame) -> DataFrame:
    """Count readings per day and lateness band, measured against the maximum event time of earlier arrivals."""
    arrivals_df = filter_valid_epochs(readings).select("reading_id", "timestamp_epoch")
    lateness_df = with_preceding_max(
        arrivals_df, "reading_id", "timestamp_epoch", "newest_seen"
    ).select(
        epoch_date("timestamp_epoch").alias("event_date"),
        greatest(col("newest_seen") - col("timestamp_epoch"), lit(0.0)).alias(
            "late_seconds"
        ),
    )
    band_exprs = (
        when(col("late_seconds") <= max_seconds, band)
        for band, max_seconds in LATENESS_BANDS.items()
    )
    return lateness_df.groupBy(
        "event_date", coalesce(*band_exprs, lit("longer")).alias("band")
    ).agg(count("*").alias("n_rows"), F.max("late_seconds").alias("max_late_seconds"))
