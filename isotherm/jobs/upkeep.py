"""Prediction table maintenance: archive expired rows as hourly aggregates and repair swapped dates."""

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    timestamp_millis,
    try_divide,
    unix_micros,
    unix_millis,
    when,
)

from isotherm.functions.numbers import is_finite, snap_to_zero
from isotherm.functions.times import (
    HOUR,
    format_iso_timestamp,
    swap_day_and_month,
    utc_date,
    utc_period,
)
from isotherm.operators.documents import get_latest_documents
from isotherm.operators.keyed import lookup_join
from isotherm.runtime import files
from isotherm.runtime.workspace import staged
from isotherm.schema import PREDICTED_TEMPERATURES, PREDICTION_FIELDS, PREDICTION_SCHEMA
from isotherm.sources.keyed_table import KeyedTable
from isotherm.sources.tables import BatchTable

_TOTAL_COLUMNS = (
    "n_rows",
    "n_finite",
    *(f"sum_{name}" for name in PREDICTED_TEMPERATURES),
)


def _to_archive_totals(predictions: DataFrame) -> DataFrame:
    """Convert each prediction to an archive row. The archive stores sums so that late rows can be merged exactly."""
    all_finite = coalesce(is_finite(*PREDICTED_TEMPERATURES), lit(False))
    row_id = (
        col("row_id") if "row_id" in predictions.columns else lit(None).cast("long")
    )
    totals = [
        lit(1).cast("long"),
        all_finite.cast("long"),
        *(when(all_finite, col(c)) for c in PREDICTED_TEMPERATURES),
    ]
    return predictions.select(utc_period("timestamp", HOUR), row_id, *totals).toDF(
        "timestamp", "row_id", *_TOTAL_COLUMNS
    )


def _read_archived_totals(table: BatchTable) -> DataFrame:
    version_path = table.compaction_note()
    return (
        table.spark.read.parquet(version_path)
        if version_path
        else _to_archive_totals(table.read().limit(0))
    )


def expire_and_compact(
    table: BatchTable, archive_path: str, cutoff: datetime
) -> list[str]:
    """Roll up predictions older than `cutoff` into an hourly archive and compact the remaining rows.

    Each run writes a new archive version, which is committed atomically with the compacted table. Repeated or
    interrupted runs therefore never lose or double-count rows, and the scorer can keep writing concurrently.
    Returns the obsolete directories for the caller to delete.
    """
    predictions, offsets = table.batches_after({})
    is_expired = coalesce(col("timestamp") < cutoff, lit(False))
    totals_df = _to_archive_totals(predictions.filter(is_expired)).unionByName(
        _read_archived_totals(table)
    )
    hourly_df = totals_df.groupBy("timestamp").agg(
        F.max("row_id").alias("row_id"), *(F.sum(c).alias(c) for c in _TOTAL_COLUMNS)
    )
    old_version_paths = [
        f"{archive_path}/{name}"
        for name in files.children(table.spark, archive_path, "version-")
    ]
    version_path = f"{archive_path}/version-{uuid.uuid4().hex}"
    hourly_df.write.parquet(version_path)
    table.compact(predictions.filter(~is_expired), offsets, note=version_path)
    return [*table.unused_folders(), *old_version_paths]


def read_hourly_archive(table: BatchTable) -> DataFrame:
    """Return each archived hour with its maximum `row_id` (if any), row counts, and means over its finite rows."""
    means = (
        snap_to_zero(try_divide(f"sum_{name}", "n_finite")).alias(name)
        for name in PREDICTED_TEMPERATURES
    )
    return _read_archived_totals(table).select(
        "row_id", "timestamp", *means, "n_rows", "n_finite"
    )


def open_keyed_predictions(spark: SparkSession, path: str) -> KeyedTable:
    """Open the predictions table keyed by `row_id` and partitioned by insertion date.

    Corrected rows keep their original timestamp in `wrong_timestamp`.
    """
    schema = f"row_id bigint, {PREDICTION_SCHEMA}, inserted_at timestamp, wrong_timestamp timestamp"
    return KeyedTable(spark, path, schema, ["row_id"], utc_date("inserted_at"))


def _distance_to_insertion(timestamp: Column) -> Column:
    return F.abs(unix_micros(timestamp) - unix_micros("inserted_at"))


def repair_swapped_dates(table: KeyedTable, index: KeyedTable) -> None:
    """Swap day and month where that moves a timestamp closer to `inserted_at`, then reconcile the index.

    `table` comes from `open_keyed_predictions`. Each affected document is rebuilt from its row with the highest
    `row_id`, or deleted if it has no rows left. Affected documents are derived from the stored `wrong_timestamp`, so
    if a run fails after correcting the table, the next run completes the repair.
    """
    timestamp = col("timestamp")
    swapped_timestamp = swap_day_and_month("timestamp")
    misdated_df = table.read().filter(
        _distance_to_insertion(swapped_timestamp) < _distance_to_insertion(timestamp)
    )
    table.upsert(
        misdated_df.withColumns(
            {"wrong_timestamp": timestamp, "timestamp": swapped_timestamp}
        )
    )

    predictions = table.read()
    old_and_new_millis = explode(
        array(unix_millis("wrong_timestamp"), unix_millis(timestamp))
    ).alias("millis")
    with staged(
        predictions.filter(isnotnull("wrong_timestamp"))
        .select(old_and_new_millis)
        .distinct()
    ) as affected_keys:
        affected_df = lookup_join(
            predictions.withColumn("millis", unix_millis(timestamp)),
            affected_keys,
            ["millis"],
            "left_semi",
        )
        with staged(
            get_latest_documents(
                affected_df.select("row_id", *PREDICTION_FIELDS), "row_id"
            )
        ) as documents:
            index.upsert(documents)
            doc_ids = affected_keys.select(
                format_iso_timestamp(timestamp_millis("millis")).alias("doc_id")
            )
            index.delete(doc_ids.join(documents, "doc_id", "left_anti"))
