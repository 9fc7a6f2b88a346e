"""Utilities to start, monitor and stop streaming queries."""

import logging
import signal
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.streaming import StreamingQuery

from isotherm.runtime.session import default_settings, is_local_mode
from isotherm.sources.tables import Batch

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, Batch], None]

PREVIEW_ROWS = 5

_CHECK_SECONDS = 0.1
_GRACE_SECONDS = 60


class StoppedBySignal(KeyboardInterrupt):
    """Raised after a signal triggers a graceful shutdown. The stream resumes on restart."""


def _state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return RocksDB settings that let state exceed the heap and checkpoint only each batch's changes."""
    settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local_mode(spark):
        # State partitions are never coalesced, and the default of 200 is excessive in local mode.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


@dataclass(frozen=True)
class StreamSetup:
    """A streaming job's base directory (for its checkpoint and tables) and trigger interval.

    `every` is an interval like `"5 seconds"`. If unset, the job processes the available input and stops.
    """

    folder: str
    every: str | None = None

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def start(
        self, stream_df: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Pass each micro-batch to `handler`. If it raises, the query stops and the batch is replayed on restart."""
        spark = stream_df.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(
                batch_df,
                Batch(
                    spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                    batch_id,
                ),
            )

        writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
        writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        with default_settings(spark, _state_store_settings(spark)):
            return writer.option("checkpointLocation", self.path("checkpoint")).start()


def preview(df: DataFrame, title: str) -> None:
    """Log the first few rows as untruncated JSON."""
    json_col = to_json(
        struct(*df.columns), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )
    log.info(
        "%s\n%s",
        title,
        "\n".join(line for (line,) in df.select(json_col).take(PREVIEW_ROWS)),
    )


def stop_gracefully(query: StreamingQuery) -> None:
    """Give the current batch time to finish, stop the query, and re-raise its exception, if any."""

    def get_progress_ts() -> str | None:
        return query.lastProgress and query.lastProgress.timestamp

    deadline = time.monotonic() + _GRACE_SECONDS
    initial_ts = get_progress_ts()
    while (
        query.status["isTriggerActive"]
        and get_progress_ts() == initial_ts
        and time.monotonic() < deadline
    ):
        time.sleep(_CHECK_SECONDS)
    error = query.exception()
    query.stop()
    if error is not None:
        raise error


@contextmanager
def shutdown_requests() -> Iterator[threading.Event]:
    """Yield an event that SIGINT or SIGTERM sets instead of terminating the process."""
    shutdown_event = threading.Event()
    signals = (
        (signal.SIGINT, signal.SIGTERM)
        if threading.current_thread() is threading.main_thread()
        else ()
    )
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: shutdown_event.set())
        for signum in signals
    }
    try:
        yield shutdown_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def supervise(
    main: StreamingQuery,
    *auxiliary: StreamingQuery,
    monitor: Callable[[], None] = lambda: None,
) -> None:
    """Wait for the main query to terminate, then stop the auxiliary queries. Calls `monitor` about once a second.

    SIGINT or SIGTERM stops all queries gracefully and then raises StoppedBySignal, so callers cannot
    mistake partial output for a complete result. A failed auxiliary query does not affect the main
    query; its exception is raised at the end.
    """
    with shutdown_requests() as shutdown_event, ExitStack() as cleanup:
        cleanup.callback(monitor)
        for query in (*auxiliary, main):
            cleanup.callback(stop_gracefully, query)
        while not shutdown_event.is_set() and not main.awaitTermination(1):
            monitor()
    if shutdown_event.is_set():
        raise StoppedBySignal


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query, a reader for its current output, and a monitoring callback."""

    query: StreamingQuery
    read: Callable[[], DataFrame]
    monitor: Callable[[], None] = lambda: None

    def wait(self) -> None:
        """Wait for the query to terminate. Raises its exception on failure, or StoppedBySignal on a signal."""
        supervise(self.query, monitor=self.monitor)

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.wait()
        return self.read()
