"""Queries for the serving endpoint."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import series, serving
from isotherm.runtime.workspace import new_output_path
from isotherm.sources.archive import read_table
from isotherm.sources.tables import FileTable


def serve_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epoch and Celsius value of the latest reading, ignoring invalid epochs."""
    return serving.get_latest_reading(read_table(spark, data_dir, "readings"))


def latest_reading_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's latest reading and the time since it last reported, to identify offline devices."""
    return serving.get_device_status(read_table(spark, data_dir, "readings"))


def temperature_rollups(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the hourly and daily temperature rollups per device to a serving table, partitioned by grain."""
    rollups = serving.rollups(read_table(spark, data_dir, "readings"))
    table = FileTable(
        spark,
        output or new_output_path(spark, "rollups"),
        rollups.schema,
        "grain",
        regroup=False,
    )
    table.replace_partitions(rollups)
    return table.read()


def resample_device_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each device's readings to five-minute intervals, filling gaps of up to 30 minutes but not outages."""
    return series.resample(read_table(spark, data_dir, "readings"))


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily active devices and distinct measurements, plus active devices over the trailing week."""
    return serving.estimate_active_devices(read_table(spark, data_dir, "readings"))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's median temperature and typical range, which are robust to faulty readings."""
    return serving.temperature_quantiles(read_table(spark, data_dir, "readings"))
