"""Replay a stored table into a streaming job as multiple micro-batches.

A file stream reads files by modification time, regardless of the rows they contain. Jobs that depend on
arrival order therefore receive one range of rows at a time, with each range split across many files:

    for stream in stream_in_order(messages, "message_id", steps=3):
        job(stream, setup).wait()

Each replay copies the rows once, without a shuffle, and deletes the copy when it finishes.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col

from isotherm.operators.ordering import (
    BLOCK_COLUMN,
    compute_block_boundaries,
    with_block,
)
from isotherm.runtime import files
from isotherm.runtime.workspace import scratch_folder
from isotherm.sources.archive import get_max_batch_bytes

_MIN_ROWS_PER_TASK = 10_000


def _create_chunked_writer(rows: DataFrame, batches: int) -> DataFrameWriter:
    """Create a writer whose files are small enough to spread each batch across all cores."""
    rows_per_batch = math.ceil(rows.count() / batches)
    rows_per_core = max(
        rows_per_batch // rows.sparkSession.sparkContext.defaultParallelism,
        _MIN_ROWS_PER_TASK,
    )
    return rows.write.mode("append").option(
        "maxRecordsPerFile", min(rows_per_core, rows_per_batch)
    )


@contextmanager
def in_batches(rows: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Yield an unordered stream of roughly `batches` or more micro-batches, each within the cluster's byte limit."""
    spark = rows.sparkSession
    with scratch_folder(spark, "feed") as folder:
        _create_chunked_writer(rows, batches).parquet(folder)
        max_bytes = min(
            get_max_batch_bytes(spark),
            math.ceil(files.size_in_bytes(spark, folder) / batches),
        )
        yield spark.readStream.option("maxBytesPerTrigger", max_bytes).schema(
            rows.schema
        ).parquet(folder)


def _simulate_arrivals(
    rows: DataFrame, step_col: Column, steps: int, batches: int, **options: int
) -> Iterator[DataFrame]:
    spark = rows.sparkSession
    with scratch_folder(spark, "feed") as folder:
        _create_chunked_writer(
            rows.withColumn(BLOCK_COLUMN, step_col), batches
        ).partitionBy(BLOCK_COLUMN).parquet(f"{folder}/waiting")
        files.make_folder(spark, f"{folder}/arrived")
        reader = spark.readStream.schema(rows.drop(BLOCK_COLUMN).schema).options(
            recursiveFileLookup=True, **options
        )
        stream = reader.parquet(f"{folder}/arrived")
        for step in range(steps):
            pending_path = f"{folder}/waiting/{BLOCK_COLUMN}={step}"
            if files.exists(spark, pending_path):
                files.move(spark, pending_path, f"{folder}/arrived/{step}")
            yield stream


def stream_in_steps(
    rows: DataFrame, step_col: Column, steps: int, batches: int = 1
) -> Iterator[DataFrame]:
    """Yield the same stream `steps` times, adding the rows where `step_col` equals `n` before yield `n`.

    Each step is read in batches within the cluster's byte limit. `batches` is the expected total across all steps.
    """
    return _simulate_arrivals(
        rows,
        step_col,
        steps,
        max(steps, batches),
        maxBytesPerTrigger=get_max_batch_bytes(rows.sparkSession),
    )


def stream_in_order(rows: DataFrame, order_col: str, steps: int) -> Iterator[DataFrame]:
    """Like `stream_in_steps`, but the steps are ascending, roughly equal-sized ranges of a numeric column.

    Files within a range are unordered, so each range is one batch. Use enough steps to keep the batches small.
    """
    return _simulate_arrivals(
        with_block(rows, order_col, compute_block_boundaries(rows, order_col, steps)),
        col(BLOCK_COLUMN),
        steps,
        steps,
    )
