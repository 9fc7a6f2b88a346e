"""Data quality checks on the reading history."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import quality, series
from isotherm.operators.spikes import find_spikes
from isotherm.sources.archive import read_table


def profile_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field before training: nulls, NaNs, infinities, distinct values, range and spread."""
    return quality.profile(read_table(spark, data_dir, "readings"))


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest record per measurement, with its record count and whether the duplicates conflict."""
    return quality.deduplicate(read_table(spark, data_dir, "readings"))


def unit_mismatch_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List readings whose Fahrenheit and Celsius disagree beyond rounding error: drift, swaps or wrong units."""
    return quality.find_unit_mismatches(read_table(spark, data_dir, "readings"))


def fahrenheit_drift_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that need recalibration because their Fahrenheit value drifts from their Celsius value."""
    return quality.unit_drift(read_table(spark, data_dir, "readings"))


def date_order_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer from epochs which devices use month-first dates; the scorer misdates or drops their readings."""
    return quality.infer_date_orders(read_table(spark, data_dir, "readings"))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per day how late readings arrive, to help choose a watermark or a sync lookback."""
    return quality.lateness_by_day(read_table(spark, data_dir, "readings"))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings more than 5 degrees from their device's mean over the preceding ten minutes.

    The model cannot detect these, because Fahrenheit spikes along with Celsius.
    """
    return find_spikes(read_table(spark, data_dir, "readings"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of 20 or more consecutive measurements in which a device reported an identical temperature."""
    return series.find_stuck_runs(read_table(spark, data_dir, "readings"))
