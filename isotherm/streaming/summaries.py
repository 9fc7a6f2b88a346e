"""Serving tables maintained by streaming aggregations.

All jobs use partial aggregation before the shuffle, so a hot device or window does not cause skew.
By default there is no watermark: all late messages are included and state is retained for every window.
The windowed jobs accept `max_lateness`, a watermark delay like `"7 days"`, to drop late data and evict old state.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, unix_seconds, window

from isotherm.functions.numbers import root_mean_square, snap_to_zero
from isotherm.functions.times import DAY, epoch_period, period_number, utc_date
from isotherm.model import Model
from isotherm.operators.decoding import decode
from isotherm.operators.scoring import with_error
from isotherm.operators.selection import (
    filter_valid_readings,
    filter_temperature_readings,
)
from isotherm.operators.series import SESSION_GAP_SECONDS, sessions
from isotherm.operators.serving import get_latest_per_device
from isotherm.sources.keyed_table import KeyedTable
from isotherm.sources.tables import BatchTable
from isotherm.streaming.runner import RunningJob, StreamSetup


def _with_event_time(readings: DataFrame, max_lateness: str | None) -> DataFrame:
    events_df = readings.withColumn("event_time", epoch_period("timestamp_epoch", 1))
    return (
        events_df.withWatermark("event_time", max_lateness)
        if max_lateness
        else events_df
    )


def _with_window_start(
    windowed_df: DataFrame, col_name: str = "window_start"
) -> DataFrame:
    return windowed_df.withColumn("window", col("window.start")).withColumnRenamed(
        "window", col_name
    )


def _upsert_changes(
    agg_df: DataFrame,
    setup: StreamSetup,
    table_name: str,
    keys: Sequence[str],
    partition_col: Column | None = None,
) -> RunningJob:
    """Upsert changed aggregates. Update mode emits full totals for each changed key, so replays are idempotent."""
    table = KeyedTable(
        agg_df.sparkSession, setup.path(table_name), agg_df.schema, keys, partition_col
    )
    return RunningJob(
        setup.start(agg_df, lambda batch_df, _: table.upsert(batch_df), mode="update"),
        table.read,
    )


def _upsert_device_windows(
    windowed_df: DataFrame, setup: StreamSetup, table_name: str
) -> RunningJob:
    keys = ["device_id", "window_start"]
    return _upsert_changes(
        _with_window_start(windowed_df),
        setup,
        table_name,
        keys,
        utc_date("window_start"),
    )


def latest_per_device(messages: DataFrame, setup: StreamSetup) -> RunningJob:
    """Maintain each device's latest temperature and message count in the `latest` table."""
    latest_df = get_latest_per_device(
        decode(messages), "message_id", count("*").alias("n_messages")
    )
    return _upsert_changes(latest_df, setup, "latest", ["device_id"])


def device_windows(
    messages: DataFrame, setup: StreamSetup, *, max_lateness: str | None = None
) -> RunningJob:
    """Maintain per-device temperature statistics over five-minute tumbling windows in the `windows` table."""
    readings = _with_event_time(
        filter_temperature_readings(decode(messages)), max_lateness
    )
    windowed_df = readings.groupBy("device_id", window("event_time", "5 minutes")).agg(
        count("*").alias("n_rows"),
        F.min("temp_c").alias("min_temp_c"),
        F.max("temp_c").alias("max_temp_c"),
        snap_to_zero(avg("temp_c")).alias("mean_temp_c"),
    )
    return _upsert_device_windows(windowed_df, setup, "windows")


def sliding_error(
    messages: DataFrame,
    setup: StreamSetup,
    model: Model,
    *,
    max_lateness: str | None = None,
) -> RunningJob:
    """Maintain model error metrics over one-hour windows sliding every 15 minutes in the `errors` table."""
    errors_df = _with_event_time(
        with_error(filter_valid_readings(decode(messages)), model), max_lateness
    )
    windowed_df = errors_df.groupBy(window("event_time", "1 hour", "15 minutes")).agg(
        count("*").alias("n_rows"),
        root_mean_square("error_c").alias("rmse"),
        F.max(F.abs("error_c")).alias("max_abs_error"),
    )
    partition_col = period_number(unix_seconds("window_start"), 30 * DAY)
    return _upsert_changes(
        _with_window_start(windowed_df),
        setup,
        "errors",
        ["window_start"],
        partition_col,
    )


def device_sessions(
    messages: DataFrame, setup: StreamSetup, *, max_lateness: str | None = None
) -> RunningJob:
    """Track device activity as tumbling windows in the `slots` table, and sessionize them on read.

    Spark's session windows emit a session only after the watermark closes it, and shuffle all of a
    device's rows to one task. Slots accept a late message at any time, even one that merges two sessions.
    """
    readings = _with_event_time(
        filter_temperature_readings(decode(messages)), max_lateness
    )
    slots_df = readings.groupBy(
        "device_id", window("event_time", f"{SESSION_GAP_SECONDS} seconds")
    ).agg(
        F.min("timestamp_epoch").alias("first_epoch"),
        F.max("timestamp_epoch").alias("last_epoch"),
        count("*").alias("n_rows"),
    )
    job = _upsert_device_windows(slots_df, setup, "slots")
    return RunningJob(job.query, lambda: sessions(job.read()))


def closed_hour_counts(
    messages: DataFrame, setup: StreamSetup, *, max_lateness: str = "10 minutes"
) -> RunningJob:
    """Append each hour's reading count to the `hours` table once the watermark passes it, and evict its state."""
    readings = _with_event_time(
        filter_temperature_readings(decode(messages)), max_lateness
    )
    counts_df = readings.groupBy(window("event_time", "1 hour")).agg(
        count("*").alias("n_rows")
    )
    hourly_df = _with_window_start(counts_df, "hour_start")
    table = BatchTable(messages.sparkSession, setup.path("hours"), hourly_df.schema)
    return RunningJob(setup.start(hourly_df, table.write_batch), table.read)
