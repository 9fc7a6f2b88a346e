"""Archive table readers shared across plans."""

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from isotherm.model import LinearModel
from isotherm.sources.archive import (
    get_max_batch_bytes,
    read_table,
    stream_table,
    get_table_bytes,
)
from isotherm.sources.csv_files import parse_lines
from isotherm.sources.cursor import get_max_timestamp_micros
from isotherm.sources.model_store import get_current_version
from isotherm.streaming.feed import in_batches, stream_in_order

# Even a small log is replayed in this many micro-batches, so that state is carried across batches.
_MIN_BATCHES = 3


def current_model(spark: SparkSession, data_dir: str) -> LinearModel:
    return get_current_version(read_table(spark, data_dir, "saved_models")).model


def saved_cursor(spark: SparkSession, data_dir: str) -> int | None:
    """Return the sync's high-water mark, in microseconds since the Unix epoch."""
    return get_max_timestamp_micros(
        read_table(spark, data_dir, "sync_cursor"), "cursor_ts"
    )


def stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the predictions table, renaming its event time column to `timestamp` to match the scorer."""
    return read_table(spark, data_dir, "stored_predictions").withColumnRenamed(
        "event_ts", "timestamp"
    )


def index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the index as of the last sync, renaming its event time column to `timestamp` to match the scorer."""
    return read_table(spark, data_dir, "index_documents").withColumnRenamed(
        "event_ts", "timestamp"
    )


def read_csv_records(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Parse an archived table of CSV lines into records with string fields."""
    return parse_lines(read_table(spark, data_dir, table, to_parse=True))


def read_message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages", to_parse=True)


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "topic_messages", to_parse=True)


@dataclass(frozen=True)
class ArchivedTopic:
    """Adapter that exposes the archived message log as a topic that jobs can subscribe to."""

    spark: SparkSession
    data_dir: str

    def stream(self) -> DataFrame:
        return read_message_stream(self.spark, self.data_dir)


def estimate_message_batch_count(spark: SparkSession, data_dir: str) -> int:
    """Estimate how many batches to split the log into so each fits this cluster; at least `_MIN_BATCHES`."""
    return max(
        math.ceil(
            get_table_bytes(spark, data_dir, "topic_messages")
            / get_max_batch_bytes(spark)
        ),
        _MIN_BATCHES,
    )


def stream_messages_in_batches(
    spark: SparkSession, data_dir: str
) -> AbstractContextManager[DataFrame]:
    """Stream the message log in several bounded micro-batches, regardless of its size or file count."""
    return in_batches(
        read_message_log(spark, data_dir), estimate_message_batch_count(spark, data_dir)
    )


def stream_messages_in_arrival_order(
    spark: SparkSession, data_dir: str
) -> Iterator[DataFrame]:
    """Yield the message stream once per arriving batch. The caller must run the job to completion each time."""
    messages = read_message_log(spark, data_dir).select("message_id", "payload")
    return stream_in_order(
        messages, "message_id", estimate_message_batch_count(spark, data_dir)
    )
