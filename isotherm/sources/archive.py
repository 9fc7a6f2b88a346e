"""Readers for the archive, a folder that stores each of the platform's tables as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.runtime import files

_CSV_LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, line_text string"

SCHEMAS = {
    "readings": "reading_id bigint, timestamp_utc string, timestamp_epoch double, temp_f double, "
    "temp_c double, device_id double",
    "topic_messages": "message_id bigint, partition_no int, offset_no bigint, sent_at timestamp, payload binary",
    "training_lines": _CSV_LINES_SCHEMA,
    "replay_lines": _CSV_LINES_SCHEMA,
    "stored_predictions": "row_id bigint, event_ts timestamp, actual_temp_c double, predicted_temp_c double, "
    "batch_id bigint, inserted_at timestamp",
    "index_documents": "doc_id string, event_ts timestamp, actual_temp_c double, predicted_temp_c double",
    "sync_cursor": "cursor_ts timestamp",
    "saved_models": "model_id bigint, saved_at timestamp, intercept double, w_epoch double, w_temp_f double, "
    "w_device double",
}

# A backlog is streamed in micro-batches of about two file splits per core.
_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024

# Spark's minimum split size is far larger than the amount of compressed text that justifies a separate parse task.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_PARSE_BYTES = 128 * 1024


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum on-disk input size of a micro-batch on this cluster, in bytes."""
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def get_table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    path = f"{data_dir}/{name}.parquet"
    if not files.exists(spark, path):
        raise FileNotFoundError(f"{data_dir} has no table {name}")
    return files.size_in_bytes(spark, path)


def get_parse_task_count(size_bytes: int, num_cores: int) -> int | None:
    """Return the number of parse tasks to use if the table scan would leave most cores idle, otherwise None."""
    num_tasks = min(num_cores, size_bytes // _MIN_PARSE_BYTES)
    num_splits = size_bytes // _MIN_SPLIT_BYTES + 1
    return num_tasks if num_tasks >= 4 * num_splits else None


def _repartition_for_parsing(df: DataFrame, size_bytes: int) -> DataFrame:
    num_tasks = get_parse_task_count(
        size_bytes, df.sparkSession.sparkContext.defaultParallelism
    )
    id_column = df.columns[0]
    return df if num_tasks is None else df.repartition(num_tasks, id_column)


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, to_parse: bool = False
) -> DataFrame:
    """Read a table with its fixed schema. Set `to_parse` to repartition as needed for per-row text parsing."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return (
        _repartition_for_parsing(df, get_table_bytes(spark, data_dir, name))
        if to_parse
        else df
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, *, to_parse: bool = False
) -> DataFrame:
    """Stream a table directly from its files in size-limited micro-batches, with no ordering guarantee."""
    size_bytes = get_table_bytes(spark, data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", get_max_batch_bytes(spark)
    )
    # The file stream source rejects a single-file path, but accepts a glob that matches a file or a folder.
    df = reader.parquet(f"{data_dir}/{{{name}.parquet}}")
    return _repartition_for_parsing(df, size_bytes) if to_parse else df
