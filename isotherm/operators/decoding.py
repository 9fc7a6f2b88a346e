"""Parse message payloads into clean readings. All steps are row-wise and support batch and streaming input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from isotherm.functions.columns import evaluate_once
from isotherm.functions.numbers import is_present
from isotherm.functions.payloads import (
    unwrap_json_object,
    parse_wrapped_json,
    payload_text,
    unescape_slashes,
)
from isotherm.functions.times import DateOrder, parse_minute
from isotherm.schema import (
    NUMERIC_FIELDS,
    READING_FIELDS,
    READING_SCHEMA,
    TIME_TEXT_COLUMN,
)

# Reasons for dropping a message, in validation order.
REJECTION_REASONS = ("unreadable", "incomplete", "bad_time")


def decode(messages: DataFrame, *, repair_slashes: bool = False) -> DataFrame:
    """Parse `payload` into the five reading fields and add `readable`, true if it is a single JSON object.

    No messages are dropped. Missing or wrongly typed fields become null without affecting the other fields.
    """
    text = payload_text("payload")
    if repair_slashes:
        text = unescape_slashes(text)
    wrapped_df = messages.withColumn(
        "_frame", evaluate_once(parse_wrapped_json(text, READING_SCHEMA))
    )
    parsed_df = wrapped_df.withColumn("_reading", unwrap_json_object("_frame"))
    fields = (f"_reading.{name}" for name in READING_FIELDS)
    return parsed_df.select(
        *messages.columns, *fields, isnotnull("_reading").alias("readable")
    )


def with_timestamp(
    readings: DataFrame, date_order: DateOrder = DateOrder.DAY_FIRST
) -> DataFrame:
    """Parse the time string into a `timestamp` column, which is null for invalid times."""
    return readings.withColumn(
        "timestamp", evaluate_once(parse_minute(TIME_TEXT_COLUMN, date_order))
    )


def _is_complete() -> Column:
    return isnotnull(TIME_TEXT_COLUMN) & is_present(*NUMERIC_FIELDS)


def clean(
    readings: DataFrame, date_order: DateOrder = DateOrder.DAY_FIRST
) -> DataFrame:
    """Add `timestamp` and keep the readings the scorer accepts: those with all fields present and a valid time."""
    return with_timestamp(readings.filter(_is_complete()), date_order).filter(
        isnotnull("timestamp")
    )


def get_accepted_readings(messages: DataFrame) -> DataFrame:
    """Decode and clean messages using the default settings."""
    return clean(decode(messages))


def with_rejection_reason(
    messages: DataFrame,
    date_order: DateOrder = DateOrder.DAY_FIRST,
    *,
    repair_slashes: bool = False,
) -> DataFrame:
    """Decode messages and add `reason`: the first failed validation check, or null if the message is accepted."""
    unreadable, incomplete, bad_time = REJECTION_REASONS
    reason = (
        when(~col("readable"), unreadable)
        .when(~_is_complete(), incomplete)
        .when(isnull("timestamp"), bad_time)
    )
    return with_timestamp(
        decode(messages, repair_slashes=repair_slashes), date_order
    ).withColumn("reason", reason)
