"""Convert predictions to index documents and audit the resulting data loss.

The index has one document per minute and the sync cursor tracks event time. Both lose rows: devices that
report in the same minute overwrite each other, and late rows that arrive behind the cursor are never read.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

from isotherm.functions.columns import ColumnOrName
from isotherm.functions.times import (
    MINUTE,
    timestamp_from_micros,
    format_iso_timestamp,
    period_number,
    seconds_between,
    utc_date,
)
from isotherm.operators.decoding import get_accepted_readings
from isotherm.operators.keyed import latest_per_key, lookup_join
from isotherm.operators.ordering import with_preceding_max
from isotherm.runtime.workspace import materialize
from isotherm.schema import PREDICTED_TEMPERATURES, PREDICTION_FIELDS, READING_KEY


def get_latest_documents(
    predictions: DataFrame,
    order: ColumnOrName,
    *aggregates: Column,
    id_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one document per `doc_id`, using the prediction with the highest `order`.

    The id is the ISO-formatted `timestamp` followed by any `id_columns`. Including the device and the epoch
    prevents measurements from overwriting each other. Rows are grouped by numeric timestamp, and the id string
    is built only after deduplication.
    """
    keyed_df = predictions.withColumn("_millis", unix_millis("timestamp"))
    latest_df = latest_per_key(
        keyed_df, ["_millis", *id_columns], order, *aggregates
    ).drop("_millis")
    return latest_df.select(
        concat_ws("/", format_iso_timestamp("timestamp"), *id_columns).alias("doc_id"),
        "*",
    )


def reconcile(predictions: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the stored row count and index status (missing, orphan, current or stale) for each id in either input."""
    stored_df = predictions.select("row_id", *PREDICTION_FIELDS)
    expected_df = get_latest_documents(stored_df, "row_id", count("*").alias("n_rows"))
    indexed_df = documents.select(
        "doc_id", struct(*PREDICTED_TEMPERATURES).alias("indexed")
    )
    actual_matches, predicted_matches = (
        col(name) == col("indexed")[name] for name in PREDICTED_TEMPERATURES
    )
    status = (
        when(isnull("indexed"), "missing")
        .when(isnull("n_rows"), "orphan")
        .when(actual_matches & predicted_matches, "current")
        .otherwise("stale")
    )
    joined_df = expected_df.join(indexed_df, "doc_id", "full")
    return joined_df.select(
        "doc_id", coalesce("n_rows", lit(0)).alias("n_rows"), status.alias("status")
    )


def count_overwrites_by_day(messages: DataFrame) -> DataFrame:
    """Count predictions, distinct documents under each key strategy, and overwritten predictions per day."""
    daily_counts = (
        get_accepted_readings(messages)
        .groupBy(utc_date("timestamp").alias("event_date"))
        .agg(
            count("*").alias("n_predictions"),
            count_distinct("timestamp").alias("n_time_keys"),
            count_distinct(*READING_KEY).alias("n_reading_keys"),
        )
    )
    return daily_counts.withColumn(
        "n_overwritten", col("n_predictions") - col("n_time_keys")
    )


def _poll_number() -> Column:
    return period_number(unix_seconds("inserted_at"), MINUTE).alias("poll")


def _compute_poll_cursors(arrivals: DataFrame, initial_cursor: Column) -> DataFrame:
    """Compute the cursor before and after each `poll` as a running maximum, which avoids simulating each poll."""
    polls = materialize(
        arrivals.groupBy("poll").agg(F.max(unix_micros("timestamp")).alias("newest"))
    )
    before = greatest(timestamp_micros("earlier"), initial_cursor)
    return with_preceding_max(polls, "poll", "newest", "earlier").select(
        "poll",
        before.alias("cursor_before"),
        greatest(before, timestamp_micros("newest")).alias("cursor_after"),
    )


def _is_after(cursor: Column) -> Column:
    return cursor.isNull() | (col("timestamp") > cursor)


def compute_poll_history(predictions: DataFrame, start_micros: int | None) -> DataFrame:
    """Return rows inserted, rows read and cursor positions for a sync that polls at the end of each minute."""
    arrivals = materialize(
        predictions.groupBy(_poll_number(), "timestamp").agg(count("*").alias("n"))
    )
    cursors = _compute_poll_cursors(arrivals, timestamp_from_micros(start_micros))
    polls = (
        arrivals.join(cursors, "poll")
        .groupBy("poll", "cursor_before", "cursor_after")
        .agg(
            F.sum("n").alias("n_inserted"),
            F.sum(when(_is_after(col("cursor_before")), col("n")).otherwise(0)).alias(
                "n_read"
            ),
        )
    )
    poll_minute = timestamp_seconds(col("poll") * MINUTE).alias("poll_minute")
    return polls.select(
        poll_minute, "n_inserted", "n_read", "cursor_before", "cursor_after"
    )


def find_missed_rows(predictions: DataFrame, start_micros: int | None) -> DataFrame:
    """Return late rows that the sync never reads because its cursor had passed them before they were inserted."""
    initial_cursor = timestamp_from_micros(start_micros)
    pending = predictions.filter(_is_after(initial_cursor)).select(
        _poll_number(), "row_id", *PREDICTION_FIELDS
    )
    joined_df = lookup_join(
        pending,
        _compute_poll_cursors(pending, initial_cursor).select("poll", "cursor_before"),
        ["poll"],
    )
    return joined_df.filter(~_is_after(col("cursor_before"))).select(
        "row_id", *PREDICTION_FIELDS, "cursor_before"
    )


def count_misses_by_lookback(
    predictions: DataFrame, start_micros: int | None, minutes: Sequence[int]
) -> DataFrame:
    """Count the missed rows that each lookback window would recover and those it would still miss."""
    lag_seconds = seconds_between("timestamp", "cursor_before")
    outcomes = (
        struct(
            lit(lookback).alias("lookback_minutes"),
            count_if(lag_seconds < lookback * MINUTE).alias("n_recovered"),
            count_if(lag_seconds >= lookback * MINUTE).alias("n_missed"),
        )
        for lookback in minutes
    )
    return (
        find_missed_rows(predictions, start_micros)
        .agg(array(*outcomes).alias("outcomes"))
        .select(inline("outcomes"))
    )
