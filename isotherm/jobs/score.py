"""Streaming job that scores sensor readings and writes the predictions."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from isotherm.functions.times import DateOrder
from isotherm.operators.decoding import decode
from isotherm.operators.records import cast_readings
from isotherm.sources.csv_files import CsvFiles
from isotherm.sources.model_store import load_model
from isotherm.sources.sql import SqlTable
from isotherm.sources.tables import BatchTable
from isotherm.sources.topics import Topic
from isotherm.streaming.runner import StreamSetup, supervise
from isotherm.streaming.scorer import (
    TAP_INTERVAL,
    append_predictions,
    scored_stream,
    tap,
)


class MessageSource(Protocol):
    """A streaming source of messages, such as a topic."""

    spark: SparkSession

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of messages, starting from the earliest offset."""


@dataclass(frozen=True)
class Scorer:
    """Scores a stream with a saved model of any kind and appends the predictions to a table.

    The model is loaded once up front, so a missing model fails before the query starts. `order` is the date
    field order used by the devices, and `keep` lists the reading fields to store with each prediction.
    """

    model_path: str
    table: BatchTable | SqlTable
    order: DateOrder = DateOrder.DAY_FIRST
    keep: Sequence[str] = ()
    repair_slashes: bool = False

    def start(
        self, source: MessageSource | CsvFiles, setup: StreamSetup
    ) -> StreamingQuery:
        """Start the scoring query on a topic or a directory of incoming CSV files. Restarts do not reprocess input."""
        model = load_model(source.spark, self.model_path)
        if isinstance(source, CsvFiles):
            readings = cast_readings(source.stream())
        else:
            readings = decode(source.stream(), repair_slashes=self.repair_slashes)
        return append_predictions(
            scored_stream(readings, model, self.keep, self.order), self.table, setup
        )

    def run(self, source: MessageSource | CsvFiles, setup: StreamSetup) -> None:
        """Run the scoring query until the input ends, a signal stops it, or a write fails."""
        supervise(self.start(source, setup))

    def run_with_tap(self, topic: Topic, setup: StreamSetup) -> None:
        """Run the scoring query as in `run`, alongside a second query that logs incoming messages."""
        tap_setup = StreamSetup(
            setup.path("tap"), TAP_INTERVAL if setup.every else None
        )
        supervise(self.start(topic, setup), tap(topic.stream(), tap_setup).query)
