"""Streaming jobs that score messages, log the scorer's input and upsert predictions into an index."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, make_valid_utf8
from pyspark.sql.streaming import StreamingQuery

from isotherm.functions.times import DAY, DateOrder
from isotherm.model import Model
from isotherm.operators.decoding import get_accepted_readings, clean, decode
from isotherm.operators.documents import get_latest_documents
from isotherm.operators.keyed import latest_per_key
from isotherm.operators.scoring import predictions
from isotherm.runtime.workspace import cached
from isotherm.schema import READING_FIELDS, READING_KEY
from isotherm.sources.keyed_table import KeyedTable, create_measurement_table
from isotherm.sources.sql import PREDICTIONS_TABLE, SqlTable
from isotherm.sources.tables import Batch, BatchTable
from isotherm.streaming.runner import RunningJob, StreamSetup, preview

log = logging.getLogger(__name__)

# Trigger intervals for the scorer and the debug tap when running live.
SCORING_INTERVAL = "5 seconds"
TAP_INTERVAL = "10 seconds"


def scored_stream(
    readings: DataFrame,
    model: Model,
    keep: Sequence[str] = (),
    date_order: DateOrder = DateOrder.DAY_FIRST,
) -> DataFrame:
    """Return predictions for the decoded readings that are complete and have a valid timestamp."""
    return predictions(clean(readings, date_order), model, keep)


def append_predictions(
    scored_df: DataFrame, table: BatchTable | SqlTable, setup: StreamSetup
) -> StreamingQuery:
    """Append each non-empty batch of predictions to the table, after logging its first rows."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        # count() materializes the cache in parallel, so messages are parsed and counted in the metrics only once.
        with cached(batch_df):
            if row_count := batch_df.count():
                preview(batch_df, f"batch {batch.number}, scored")
                table.write_batch(batch_df, batch)
                log.info("batch %d: stored %d predictions", batch.number, row_count)

    return setup.start(scored_df, write_batch)


def store_predictions(scored_df: DataFrame, setup: StreamSetup) -> RunningJob:
    """Append predictions to a file-based table in the job's directory."""
    table = BatchTable(
        scored_df.sparkSession, setup.path(PREDICTIONS_TABLE), scored_df.schema
    )
    return RunningJob(append_predictions(scored_df, table, setup), table.read)


def tap(messages: DataFrame, setup: StreamSetup, *, record: bool = False) -> RunningJob:
    """Log the first messages of each batch, raw and decoded, before any cleaning or filtering.

    Runs as a separate query, so it cannot affect the scorer. With `record`, it also stores every
    decoded message with its payload length in `payload_bytes`.
    """
    metadata_cols = [name for name in messages.columns if name != "payload"]

    def decode_messages(df: DataFrame) -> DataFrame:
        return decode(df).select(
            *metadata_cols, length("payload").alias("payload_bytes"), *READING_FIELDS
        )

    table = BatchTable(
        messages.sparkSession, setup.path("decoded"), decode_messages(messages).schema
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        payload_text = make_valid_utf8(col("payload").cast("string"))
        preview(
            batch_df.withColumn("payload", payload_text), f"batch {batch.number}, raw"
        )
        preview(decode_messages(batch_df), f"batch {batch.number}, decoded")
        if record:
            table.write_batch(decode_messages(batch_df), batch)

    return RunningJob(setup.start(messages, process_batch), table.read)


def index_by_measurement(
    messages: DataFrame, setup: StreamSetup, model: Model, period: int = DAY
) -> RunningJob:
    """Score messages and upsert them into the `index` measurement table, keeping the highest `message_id` per key."""
    scored_df = predictions(
        get_accepted_readings(messages), model, keep=(*READING_KEY, "message_id")
    )
    index = create_measurement_table(
        messages.sparkSession,
        setup.path("index"),
        scored_df.schema,
        period,
        "message_id",
    )

    def upsert_batch(batch_df: DataFrame, _: Batch) -> None:
        index.upsert(latest_per_key(batch_df, READING_KEY, "message_id"))

    return RunningJob(setup.start(scored_df, upsert_batch), index.read)


def stream_to_index(
    new_predictions: DataFrame, setup: StreamSetup, index: KeyedTable
) -> RunningJob:
    """Upsert a stream of stored predictions into an index versioned by `row_id`, keeping the highest per key."""

    def upsert_batch(batch_df: DataFrame, _: Batch) -> None:
        index.upsert(get_latest_documents(batch_df, "row_id"))

    return RunningJob(setup.start(new_predictions, upsert_batch), index.read)
