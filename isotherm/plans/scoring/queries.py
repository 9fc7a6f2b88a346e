"""Batch scoring."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from isotherm.functions.numbers import finite_or_null
from isotherm.functions.times import epoch_date, utc_midnight
from isotherm.ml.ridge import fit_ridge
from isotherm.model import ModelVersion, prediction_or_null
from isotherm.operators import scoring
from isotherm.operators.decoding import get_accepted_readings
from isotherm.operators.selection import (
    filter_finite_readings,
    filter_valid_readings,
    filter_valid_epochs,
)
from isotherm.plans.inputs import current_model, read_message_log
from isotherm.runtime.workspace import new_output_path
from isotherm.schema import PREDICTED_TEMPERATURES
from isotherm.sources.archive import read_table
from isotherm.sources.model_store import (
    MAX_VERSIONS,
    list_versions,
    get_current_version,
    load_model,
    get_oldest_version,
    save_model,
)
from isotherm.sources.tables import FileTable


def batch_score_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored reading with the current model and include its features; invalid readings get NaN."""
    return scoring.select_features_and_prediction(
        read_table(spark, data_dir, "readings"), current_model(spark, data_dir)
    )


def score_with_model_in_force(
    spark: SparkSession, data_dir: str, *, max_versions: int = MAX_VERSIONS
) -> DataFrame:
    """Reproduce past predictions: score each message with the model that was current when it was sent.

    All versions are held in memory, so a catalogue with more than `max_versions` raises an error.
    """
    versions = list_versions(read_table(spark, data_dir, "saved_models"), max_versions)
    return scoring.score_as_of(
        get_accepted_readings(read_message_log(spark, data_dir)),
        versions,
        keep=["message_id"],
    )


def recover_bad_time_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore messages dropped or misdated because of their timestamp string, using their epoch as the event time."""
    return scoring.recover_by_epoch(
        read_message_log(spark, data_dir), current_model(spark, data_dir)
    )


def rescore_days(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    first_day: date = date(2023, 12, 4),
    last_day: date = date(2023, 12, 10),
) -> DataFrame:
    """Rescore a date range with the current model, overwriting only those partitions of the predictions table.

    If the table does not exist, it is first populated with the oldest model's predictions. The overwrite
    reads only the readings in the date range.
    """
    readings = filter_valid_readings(read_table(spark, data_dir, "readings"))
    saved_models = read_table(spark, data_dir, "saved_models")

    def score_readings(df: DataFrame, version: ModelVersion) -> DataFrame:
        return scoring.with_prediction(df, version.model).select(
            "reading_id",
            epoch_date("timestamp_epoch").alias("event_date"),
            lit(version.model_id).cast("bigint").alias("model_id"),
            *PREDICTED_TEMPERATURES,
        )

    epoch = col("timestamp_epoch")
    in_range = (epoch >= utc_midnight(first_day).timestamp()) & (
        epoch < utc_midnight(last_day + timedelta(days=1)).timestamp()
    )
    rescored = score_readings(
        readings.filter(in_range), get_current_version(saved_models)
    )
    table = FileTable(
        spark,
        output or new_output_path(spark, "rescored"),
        rescored.schema,
        "event_date",
    )
    if not table.exists():
        table.append(score_readings(readings, get_oldest_version(saved_models)))
    table.replace_partitions(rescored)
    return table.read()


def impute_missing_celsius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing Celsius values in otherwise valid readings, using a model fitted on the complete readings."""
    readings = read_table(spark, data_dir, "readings")
    imputed = prediction_or_null(fit_ridge(filter_valid_readings(readings)))
    unlabelled = filter_valid_epochs(readings, "temp_f", "device_id").filter(
        finite_or_null("temp_c").isNull()
    )
    return unlabelled.select("reading_id", "temp_f", imputed.alias("imputed_temp_c"))
