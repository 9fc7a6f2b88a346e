"""Incrementally sync new predictions to the serving index by polling."""

import logging
import threading
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, unix_micros

from isotherm.operators.documents import get_latest_documents
from isotherm.runtime.workspace import staged
from isotherm.schema import PREDICTED_TEMPERATURES, PREDICTION_FIELDS
from isotherm.sources.cursor import BatchOffsets, Cursor, rows_after
from isotherm.sources.index import Index
from isotherm.sources.sql import SqlTable
from isotherm.sources.tables import BatchTable

log = logging.getLogger(__name__)

POLL_SECONDS = 60

# Takes a timestamp column name and an exclusive lower bound in epoch microseconds; a bound of None returns all rows.
IncrementalReader = Callable[[str, int | None], DataFrame]
Source = BatchTable | SqlTable | IncrementalReader


@dataclass(frozen=True)
class IndexSync:
    """Incrementally syncs predictions to a single index.

    The cursor is a high-water mark on the timestamp column `tracking`. With event time, late rows at or before
    the cursor are never read; `lookback` reduces this data loss, and tracking `inserted_at` eliminates it.
    A SQL table commits a batch one task at a time, so rows with the cursor's exact timestamp are then re-read.
    For a file table, each poll reads only unprocessed batches.

    Rows are deduplicated by document id, keeping the highest value of the `order` column. Without `order`, the
    latest inserted row is kept, with ties broken by value so that retries are deterministic.
    Documents also include the `keep` columns and the `id_columns`, which extend the id. Documents at or
    before `events_after` (epoch microseconds) are considered final and are never written.
    """

    index: Index
    cursor: Cursor
    tracking: str = "timestamp"
    lookback: timedelta = timedelta(0)
    order: str | None = None
    keep: Sequence[str] = ()
    id_columns: Sequence[str] = ()
    events_after: int | None = None

    def poll(self, source: Source) -> int | None:
        """Upsert new rows, then save and return the cursor position. Safe to retry after a failure.

        The source is read once, and the cursor advances to the latest timestamp observed in that same read.
        """
        position = self.cursor.load()
        new_df, offsets = self._unread(source, position)
        observation = Observation()
        with staged(
            self._documents(new_df).observe(
                observation, F.max("_newest").alias("newest")
            )
        ) as documents:
            if (max_timestamp := observation.get["newest"]) is not None:
                self.index.upsert(documents.drop("_newest"))
                position = (
                    max_timestamp if position is None else max(position, max_timestamp)
                )
                log.info(
                    "the index is current up to %s %s UTC",
                    self.tracking,
                    np.datetime64(position, "us"),
                )
        if max_timestamp is not None or offsets != self.cursor.marks():
            self.cursor.save(position, offsets)
        return position

    def follow(
        self, source: Source, stop_event: threading.Event, seconds: float = POLL_SECONDS
    ) -> None:
        """Poll at a fixed interval until `stop_event` is set."""
        next_poll_at = time.monotonic()
        while not stop_event.wait(max(next_poll_at - time.monotonic(), 0)):
            next_poll_at = time.monotonic() + seconds
            self.poll(source)

    def _unread(
        self, source: Source, position: int | None
    ) -> tuple[DataFrame, BatchOffsets]:
        tracks_insert_time = self.tracking == "inserted_at"
        overlap_micros = max(
            self.lookback // timedelta(microseconds=1), int(tracks_insert_time)
        )
        since = None if position is None else position - overlap_micros
        offsets = self.cursor.marks()
        if isinstance(source, BatchTable):
            # An unprocessed batch is new regardless of its insertion timestamp.
            since = None if tracks_insert_time and offsets else since
            new_batches_df, offsets = source.batches_after(offsets)
            df = rows_after(new_batches_df, self.tracking, since)
        else:
            df = (source.rows_after if isinstance(source, SqlTable) else source)(
                self.tracking, since
            )
        return rows_after(df, "timestamp", self.events_after), offsets

    def _documents(self, df: DataFrame) -> DataFrame:
        default_order = [
            name
            for name in ("inserted_at", *PREDICTED_TEMPERATURES)
            if name in df.columns
        ]
        max_timestamp = unix_micros(F.max(self.tracking)).alias("_newest")
        documents = get_latest_documents(
            df,
            self.order or struct(*default_order),
            max_timestamp,
            id_columns=self.id_columns,
        )
        return documents.select(
            "doc_id", *PREDICTION_FIELDS, *self.id_columns, *self.keep, "_newest"
        )
