"""Publish stored readings to the message log to simulate device traffic."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from isotherm.functions.columns import evaluate_once
from isotherm.functions.payloads import encode_payload, encode_texts
from isotherm.jobs.delivery import PublishReport, send
from isotherm.operators.ordering import with_row_number
from isotherm.operators.records import (
    find_numeric_fields,
    cast_readings,
    with_inferred_types,
)
from isotherm.runtime.frames import create_small_df
from isotherm.schema import READING_FIELDS
from isotherm.sources.csv_files import CsvFiles
from isotherm.sources.topics import Topic

# Columns passed through with each payload: its source and its target topic partition.
_METADATA_COLUMNS = ("file_name", "reading_id", "partition_no")


def publish(readings: DataFrame, topic: Topic) -> PublishReport:
    """Send each reading, valid or not, as one JSON message."""
    payload = evaluate_once(encode_payload(readings.select(*READING_FIELDS).schema))
    metadata_cols = [name for name in _METADATA_COLUMNS if name in readings.columns]
    return send(readings.select(*metadata_cols, payload.alias("payload")), topic)


def replay(
    exports: CsvFiles,
    topic: Topic,
    *,
    max_rows: int | None = None,
    infer_types: bool = True
) -> PublishReport:
    """Publish CSV records, or only the first `max_rows` for a test run. Raises before sending if input is missing.

    With `infer_types`, one malformed number turns its whole column into strings, which the scorer rejects. Otherwise
    records are cast to the reading schema and only the malformed field becomes null.
    """
    records = exports.read() if max_rows is None else exports.read_first(max_rows)
    return publish(
        with_inferred_types(records) if infer_types else cast_readings(records), topic
    )


def replay_by_header(exports: CsvFiles, topic: Topic) -> PublishReport:
    """Publish each record with exactly the column names in its file's header.

    Columns whose values are all numeric across all files are encoded as JSON numbers, and the rest as strings.
    """
    records_by_header = exports.read_by_header()
    numeric_fields = find_numeric_fields(records_by_header)
    message_dfs = (
        records.select(
            "file_name",
            evaluate_once(encode_texts(header, "fields", numeric_fields)).alias(
                "payload"
            ),
        )
        for header, records in records_by_header.items()
    )
    empty_df = create_small_df(exports.spark, [], "file_name string, payload binary")
    return send(reduce(DataFrame.union, message_dfs, empty_df), topic)


def publish_in_shards(readings: DataFrame, topic: Topic, shards: int = 2) -> DataFrame:
    """Assign readings round-robin by `reading_id` order to the topic's first `shards` partitions, and publish them.

    Shards are independent of Spark tasks: any number of tasks can write to one. Returns one row per non-empty shard,
    with its row count, first and last id, and throughput.
    """
    numbered_df = with_row_number(readings, "reading_id", "row_no")
    sharded_df = numbered_df.withColumn(
        "partition_no", ((col("row_no") - 1) % shards).cast("int")
    )

    def build_shard_stats(shard: int) -> Column:
        ids = when(col("partition_no") == shard, col("reading_id"))
        return struct(F.count(ids), F.min(ids), F.max(ids)).alias(str(shard))

    stats = Observation()
    seconds = publish(
        sharded_df.observe(stats, *map(build_shard_stats, range(shards))), topic
    ).seconds
    return create_small_df(
        readings.sparkSession,
        [
            (int(shard), count, first, last, count / seconds)
            for shard, (count, first, last) in stats.get.items()
            if count
        ],
        "shard int, rows_loaded bigint, first_reading_id bigint, last_reading_id bigint, rows_per_second double",
    )
