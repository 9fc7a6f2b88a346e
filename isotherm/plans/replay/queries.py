"""Replay stored readings to the message log and verify their delivery."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, json_object_keys, size

from isotherm.functions.payloads import null_count
from isotherm.jobs.delivery import MessageForwarder
from isotherm.jobs.replay import publish_in_shards, replay
from isotherm.operators.decoding import decode
from isotherm.operators.ordering import with_row_number
from isotherm.operators.records import cast_readings
from isotherm.operators.traffic import find_replay_mismatches
from isotherm.plans.inputs import read_csv_records, read_message_log
from isotherm.runtime.workspace import new_output_path
from isotherm.schema import READING_FIELDS
from isotherm.sources.archive import read_table
from isotherm.sources.csv_files import restored_files
from isotherm.sources.topics import FolderTopic


def replay_csv_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every record of the CSV exports as a JSON message, and return the messages as a consumer decodes them.

    `n_fields` counts the JSON keys in each message; it is five even when values are missing. Delegates
    to `jobs.replay.replay`, which accepts any CSV files and any topic.
    """
    topic = FolderTopic(spark, new_output_path(spark, "topic"))
    with restored_files(read_table(spark, data_dir, "replay_lines")) as exports:
        replay(exports, topic)
    n_fields = size(json_object_keys(col("payload").cast("string")))
    return decode(topic.read()).select(*READING_FIELDS, n_fields.alias("n_fields"))


def publish_report_by_shard(
    spark: SparkSession, data_dir: str, *, shards: int = 2
) -> DataFrame:
    """Publish the reading history in shards, and compare rows loaded with messages sent for each shard.

    `null_fields` counts the values serialized as JSON null because they were missing or not finite.
    """
    topic = FolderTopic(spark, new_output_path(spark, "topic"))
    load_stats = publish_in_shards(
        read_table(spark, data_dir, "readings"), topic, shards
    )
    sent_stats = (
        topic.read()
        .groupBy(col("partition_no").alias("shard"))
        .agg(
            F.count("*").alias("messages_sent"),
            F.sum(null_count("payload")).alias("null_fields"),
        )
    )
    return (
        load_stats.join(sent_stats, "shard", "left")
        .fillna(0, ["messages_sent", "null_fields"])
        .select(
            "shard",
            "rows_loaded",
            "messages_sent",
            "null_fields",
            "first_reading_id",
            "last_reading_id",
            "rows_per_second",
        )
    )


def publish_with_dead_letters(
    spark: SparkSession, data_dir: str, *, max_message_bytes: int = 1_024
) -> DataFrame:
    """Forward the log to a topic that rejects oversized messages, then redeliver the dead letters without the limit.

    Returns the delivery log: each message's failure, if any, and the run that delivered it.
    """
    output_dir = new_output_path(spark, "delivery")
    forwarder = MessageForwarder(spark, output_dir)
    destination = FolderTopic(spark, f"{output_dir}/topic")
    backlog = read_table(spark, data_dir, "topic_messages")
    forwarder.deliver(
        backlog, replace(destination, max_message_bytes=max_message_bytes)
    )
    forwarder.redeliver(destination)
    return forwarder.deliveries.read().withColumn(
        "message_id", col("message_id").cast("bigint")
    )


def first_million_readings(
    spark: SparkSession, data_dir: str, *, count: int = 1_000_000
) -> DataFrame:
    """Return the first `count` raw readings in file order, with row numbers, as input for a trial replay."""
    first_readings = with_row_number(
        read_table(spark, data_dir, "readings"), "reading_id", "row_no", limit=count
    )
    return first_readings.select("row_no", "reading_id", *READING_FIELDS)


def reconcile_replay_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a replay: list measurements that are missing from the log, duplicated or from another producer."""
    replayed = cast_readings(read_csv_records(spark, data_dir, "replay_lines"))
    return find_replay_mismatches(replayed, read_message_log(spark, data_dir))
