"""The predictions table, the serving index and the sync between them."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, floor, lit, pmod

from isotherm.functions.numbers import is_finite
from isotherm.functions.times import timestamp_from_micros, utc_midnight
from isotherm.jobs import upkeep
from isotherm.jobs.sync import IndexSync
from isotherm.operators import documents
from isotherm.operators.merging import iter_batch_attempts, find_retried_batches
from isotherm.operators.ordering import (
    BLOCK_COLUMN,
    compute_block_boundaries,
    with_block,
)
from isotherm.operators.selection import filter_finite_predictions
from isotherm.plans.inputs import (
    index_documents,
    read_message_log,
    saved_cursor,
    stored_predictions,
)
from isotherm.runtime.workspace import materialize, new_output_path
from isotherm.schema import PREDICTED_TEMPERATURES, PREDICTION_FIELDS, PREDICTION_SCHEMA
from isotherm.sources.cursor import Cursor, rows_after
from isotherm.sources.index import folder_index
from isotherm.sources.keyed_table import KeyedTable
from isotherm.sources.tables import Batch, BatchTable

# The sync plans poll at the start of each of these days, and once more after the last row.
POLL_DAYS = (date(2023, 12, 4), date(2023, 12, 11))

# Each partition holds one day of five-second batches; partition numbers wrap around after about three years.
_BATCHES_PER_PARTITION = 17_280
_BATCH_PARTITIONS = 1_024


def replay_safe_append(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write each batch's first attempt and then its retries idempotently, storing every batch exactly once.

    A plain append would keep the rows of a partially written batch alongside those of its retry. Here each
    attempt overwrites everything previously written for its batch.
    """
    partition = pmod(
        floor(col("batch_id") / _BATCHES_PER_PARTITION), lit(_BATCH_PARTITIONS)
    )
    path = output or new_output_path(spark, "batches")
    table = KeyedTable(
        spark, path, f"batch_id bigint, {PREDICTION_SCHEMA}", ["batch_id"], partition
    )
    for attempt in iter_batch_attempts(stored_predictions(spark, data_dir)):
        table.replace_groups(attempt)
    return table.read()


def retried_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the batches that the scorer wrote more than once, and how many extra rows each left in the table."""
    return find_retried_batches(stored_predictions(spark, data_dir))


def upsert_index_full(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the full predictions table into the index to backfill rows the incremental sync missed.

    The `action` column shows whether each document was inserted, replaced or kept. It is not persisted, so
    the upsert is idempotent.
    """
    index = folder_index(spark, output or new_output_path(spark, "index"))
    index.insert_new(index_documents(spark, data_dir))
    predictions = stored_predictions(spark, data_dir).select(
        "row_id", *PREDICTION_FIELDS
    )
    existing_docs = index.read().select("doc_id", lit("replaced").alias("action"))
    upserts = materialize(
        documents.get_latest_documents(predictions, "row_id").join(
            existing_docs, "doc_id", "left"
        )
    )
    index.upsert(upserts)
    actions = upserts.select("doc_id", "action").fillna("inserted", "action")
    return index.read().join(actions, "doc_id", "left").fillna("kept", "action")


def repair_misdated_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and index all predictions, then fix those with day and month swapped in both the table and the index.

    Returns the repaired index, with each document's row count and the number of rows the repair moved to it.
    """
    output_dir = new_output_path(spark, "repair")
    predictions = stored_predictions(spark, data_dir)
    table = upkeep.open_keyed_predictions(spark, f"{output_dir}/table")
    index = folder_index(spark, f"{output_dir}/index")
    table.upsert(predictions.withColumn("wrong_timestamp", lit(None)))
    index.upsert(index_documents(spark, data_dir))
    index.upsert(documents.get_latest_documents(predictions, "row_id"))
    upkeep.repair_swapped_dates(table, index)

    aggregates = count("*").alias("n_rows"), count("wrong_timestamp").alias("n_moved")
    counts = documents.get_latest_documents(table.read(), "row_id", *aggregates).select(
        "doc_id", "n_rows", "n_moved"
    )
    return index.read().join(counts, "doc_id", "left").fillna(0, ["n_rows", "n_moved"])


def expire_and_compact_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: tuple[date, date] = POLL_DAYS,
    batches_per_load: int = 3,
) -> DataFrame:
    """Append the predictions in two loads; after each, roll up rows older than its cutoff into an hourly archive.

    The first load has the rows inserted before the first cutoff. Returns the live rows and the hourly rollups.
    """
    output_dir = new_output_path(spark, "upkeep")
    predictions = stored_predictions(spark, data_dir)
    table = BatchTable(
        spark, f"{output_dir}/table", f"row_id bigint, {PREDICTION_SCHEMA}"
    )
    is_first_load = col("inserted_at") < utc_midnight(cutoffs[0])
    for load_no, (load_df, cutoff) in enumerate(
        zip(map(predictions.where, (is_first_load, ~is_first_load)), cutoffs)
    ):
        batches = with_block(
            load_df,
            "row_id",
            compute_block_boundaries(load_df, "row_id", batches_per_load),
        )
        for batch_no in range(batches_per_load):
            table.write_batch(
                batches.filter(col(BLOCK_COLUMN) == batch_no),
                Batch("load", load_no * batches_per_load + batch_no),
            )
        upkeep.expire_and_compact(table, f"{output_dir}/archive", utc_midnight(cutoff))

    counts = {
        "n_rows": lit(1).cast("long"),
        "n_finite": is_finite(*PREDICTED_TEMPERATURES).cast("long"),
    }
    live_rows = table.read().withColumns(counts).select(lit("live").alias("tier"), "*")
    return live_rows.unionByName(
        upkeep.read_hourly_archive(table).withColumn("tier", lit("archive"))
    )


def _restore_cursor(spark: SparkSession, data_dir: str, path: str) -> Cursor:
    cursor = Cursor(spark, path)
    cursor.save(saved_cursor(spark, data_dir))
    return cursor


def _run_incremental_polls(
    sync: IndexSync, predictions: DataFrame, poll_days: Sequence[date]
) -> None:
    """Poll the table as of the start of each day, then the full table. `last_poll` holds the poll number."""
    snapshot_filters = [
        *(col("inserted_at") < utc_midnight(day) for day in poll_days),
        lit(True),
    ]
    for poll_no, is_visible in enumerate(snapshot_filters, 1):
        sync.poll(
            partial(
                rows_after,
                predictions.filter(is_visible).withColumn("last_poll", lit(poll_no)),
            )
        )


def sync_predictions_to_index(
    spark: SparkSession, data_dir: str, *, poll_days: Sequence[date] = POLL_DAYS
) -> DataFrame:
    """Sync the index incrementally, with each poll copying the predictions newer than the cursor.

    Returns the index, with the cursor that the next poll would start from. Each poll is one call to
    `IndexSync.poll`, which runs every minute in production.
    """
    output_dir = new_output_path(spark, "sync")
    index = folder_index(spark, f"{output_dir}/index")
    index.upsert(index_documents(spark, data_dir))
    cursor = _restore_cursor(spark, data_dir, f"{output_dir}/cursor")
    _run_incremental_polls(
        IndexSync(index, cursor, order="row_id"),
        stored_predictions(spark, data_dir),
        poll_days,
    )
    return index.read().withColumn("final_cursor", timestamp_from_micros(cursor.load()))


def sync_with_lookback(
    spark: SparkSession,
    data_dir: str,
    *,
    poll_days: Sequence[date] = POLL_DAYS,
    lookback: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Sync incrementally, rereading a `lookback` window behind the cursor on each poll to pick up late rows.

    Returns the index, with the number of the poll that last wrote each document; 0 if none did.
    """
    output_dir = new_output_path(spark, "sync")
    index = folder_index(spark, f"{output_dir}/index", "last_poll int")
    index.upsert(index_documents(spark, data_dir).withColumn("last_poll", lit(0)))
    cursor = _restore_cursor(spark, data_dir, f"{output_dir}/cursor")
    sync = IndexSync(
        index, cursor, lookback=lookback, order="row_id", keep=["last_poll"]
    )
    _run_incremental_polls(sync, stored_predictions(spark, data_dir), poll_days)
    return index.read()


def sync_poll_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the one-minute sync: what each poll read and how its cursor advanced.

    A future-dated reading appears as a cursor jump followed by empty polls.
    """
    return documents.compute_poll_history(
        stored_predictions(spark, data_dir), saved_cursor(spark, data_dir)
    )


def sync_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the late-arriving predictions that the one-minute sync misses, so that they can be resent."""
    return documents.find_missed_rows(
        stored_predictions(spark, data_dir), saved_cursor(spark, data_dir)
    )


def lookback_tradeoff(
    spark: SparkSession,
    data_dir: str,
    *,
    minutes: Sequence[int] = (0, 1, 10, 60, 240, 1_440),
) -> DataFrame:
    """Count the missed predictions that each candidate lookback window would recover, to help choose one."""
    return documents.count_misses_by_lookback(
        stored_predictions(spark, data_dir), saved_cursor(spark, data_dir), minutes
    )


def reconcile_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the index with the predictions table and mark each document current, stale, missing or orphan."""
    return documents.reconcile(
        stored_predictions(spark, data_dir), index_documents(spark, data_dir)
    )


def index_key_loss_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the predictions overwritten in an index keyed by minute versus one keyed by device and epoch."""
    return documents.count_overwrites_by_day(read_message_log(spark, data_dir))
