"""Model scoring for readings. The model is embedded in the query plan, so scoring needs no join or shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    unix_micros,
    when,
)

from isotherm.functions.times import MINUTE, epoch_period
from isotherm.model import (
    COEFFICIENTS_SCHEMA,
    WEIGHT_COLUMNS,
    Model,
    ModelVersion,
    coefficients,
    weighted_sum,
)
from isotherm.operators.decoding import decode, with_timestamp
from isotherm.operators.ordering import BLOCK_COLUMN, with_block
from isotherm.operators.selection import filter_valid_readings
from isotherm.runtime.frames import create_small_df
from isotherm.schema import FEATURES, LABEL, PREDICTION_FIELDS


def with_prediction(readings: DataFrame, model: Model) -> DataFrame:
    """Add `actual_temp_c` and `predicted_temp_c`. Rows with a missing feature are kept, with a NaN prediction."""
    return model.predict(
        readings.withColumn("actual_temp_c", col(LABEL)), "predicted_temp_c"
    )


def predictions(
    readings: DataFrame, model: Model, keep: Sequence[str] = ()
) -> DataFrame:
    """Score clean readings and return the `keep` columns followed by the predictions table columns."""
    return with_prediction(readings, model).select(*keep, *PREDICTION_FIELDS)


def with_error(readings: DataFrame, model: Model) -> DataFrame:
    """Add `error_c`, the prediction minus the measured temperature."""
    return model.predict(readings, "error_c").withColumn(
        "error_c", col("error_c") - col(LABEL)
    )


def select_features_and_prediction(readings: DataFrame, model: Model) -> DataFrame:
    """Return each reading's input features (nulls replaced by NaN) with its actual and predicted temperatures."""
    aliases = ("f_epoch", "f_temp_f", "f_device")
    features = (
        coalesce(feature, lit(math.nan)).alias(name)
        for feature, name in zip(FEATURES, aliases)
    )
    return with_prediction(readings, model).select(
        "reading_id", *features, "actual_temp_c", "predicted_temp_c"
    )


def score_as_of(
    readings: DataFrame, versions: Sequence[ModelVersion], keep: Sequence[str] = ()
) -> DataFrame:
    """Score each clean reading with the model version active at its `sent_at`, and add `model_id`.

    A binary search over the save times turns the as-of join into an equi-join with the versions, whose
    count is bounded by the catalogue. Readings sent before the first version get a null `model_id` and prediction.
    """
    # For versions with the same save time, the highest ID is inserted last and overwrites the others.
    sorted_versions = sorted(
        versions, key=lambda version: (version.saved_micros, version.model_id)
    )
    versions_by_time = {version.saved_micros: version for version in sorted_versions}
    versions_df = create_small_df(
        readings.sparkSession,
        [
            (block, version.model_id, *coefficients(version.model))
            for block, version in enumerate(versions_by_time.values(), 1)
        ],
        f"{BLOCK_COLUMN} int, model_id bigint, {COEFFICIENTS_SCHEMA}",
    )
    blocked_df = with_block(
        readings.withColumn("_sent", unix_micros("sent_at")),
        "_sent",
        list(versions_by_time),
    )
    prediction = weighted_sum(col("intercept"), map(col, WEIGHT_COLUMNS), FEATURES)
    return blocked_df.join(broadcast(versions_df), BLOCK_COLUMN, "left").select(
        *keep,
        "model_id",
        "timestamp",
        col(LABEL).alias("actual_temp_c"),
        prediction.alias("predicted_temp_c"),
    )


def recover_by_epoch(messages: DataFrame, model: Model) -> DataFrame:
    """Score messages whose time string is unparseable or disagrees with the epoch, using the epoch's minute instead."""
    readings = with_timestamp(
        filter_valid_readings(decode(messages))
    ).withColumnRenamed("timestamp", "text_time")
    corrected_df = readings.withColumns(
        {
            "timestamp": epoch_period("timestamp_epoch", MINUTE),
            "cause": when(isnull("text_time"), "dropped").otherwise("misdated"),
        }
    )
    mismatched_df = corrected_df.filter(~col("text_time").eqNullSafe(col("timestamp")))
    return predictions(
        mismatched_df, model, keep=("message_id", "device_id", "cause", "text_time")
    )
