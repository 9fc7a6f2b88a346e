"""Monitoring for the deployed model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from isotherm.functions.times import utc_midnight
from isotherm.operators import monitoring
from isotherm.operators.records import cast_readings
from isotherm.plans.inputs import (
    read_csv_records,
    current_model,
    read_message_log,
    stored_predictions,
)
from isotherm.sources.archive import read_table
from isotherm.sources.model_store import MAX_VERSIONS, list_versions


def prediction_error_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly actual temperature, predicted temperature and model error for a dashboard."""
    return monitoring.error_by_hour(stored_predictions(spark, data_dir))


def worst_predictions_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's ten largest prediction errors for manual review."""
    return monitoring.worst_per_day(stored_predictions(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each day's error, which RMSE alone cannot distinguish."""
    return monitoring.error_quantiles(stored_predictions(spark, data_dir))


def approx_prediction_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly quantiles of the latency from a reading to its insertion into the predictions table."""
    return monitoring.delay_quantiles(stored_predictions(spark, data_dir))


def error_band_coverage(
    spark: SparkSession, data_dir: str, *, test_from: date = date(2023, 12, 8)
) -> DataFrame:
    """Calibrate a 95% error band on predictions before `test_from`, and measure its daily coverage from then on.

    Coverage well below 95% indicates that the model has degraded.
    """
    return monitoring.band_coverage(
        stored_predictions(spark, data_dir), utc_midnight(test_from)
    )


def prediction_error_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current model's bias per device and which devices contribute most of its error."""
    return monitoring.error_by_device(
        read_table(spark, data_dir, "readings"), current_model(spark, data_dir)
    )


def compare_saved_models(
    spark: SparkSession, data_dir: str, *, max_versions: int = MAX_VERSIONS
) -> DataFrame:
    """Evaluate every saved model on the same history, since the latest is not necessarily the best.

    All versions are held in memory, so a catalogue with more than `max_versions` raises an error.
    """
    versions = list_versions(read_table(spark, data_dir, "saved_models"), max_versions)
    return monitoring.compare_versions(
        read_table(spark, data_dir, "readings"), versions
    )


def feature_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between each day's messages and the training data, as a signal to retrain."""
    training = cast_readings(read_csv_records(spark, data_dir, "training_lines"))
    return monitoring.feature_drift(training, read_message_log(spark, data_dir))
