"""Ingestion of readings from CSV files and the message log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from isotherm.functions.numbers import is_present
from isotherm.functions.times import utc_date
from isotherm.operators import traffic
from isotherm.operators.dealing import TASK_COLUMN
from isotherm.operators.decoding import get_accepted_readings
from isotherm.operators.keyed import latest_per_key
from isotherm.operators.merging import merge_with_action
from isotherm.operators.records import infer_schemas_by_file, cast_readings
from isotherm.plans.inputs import read_csv_records, read_message_log
from isotherm.runtime.workspace import new_output_path
from isotherm.schema import NUMERIC_FIELDS, READING_KEY, TIME_TEXT_COLUMN
from isotherm.sources.archive import read_table
from isotherm.sources.csv_files import restored_files
from isotherm.sources.keyed_table import KeyedTable, create_measurement_table
from isotherm.sources.tables import FileTable


def load_training_csv(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the training files into a typed table, keeping and flagging malformed records.

    A record with missing, extra or non-numeric fields still contains usable values, and the
    flag shows which exporter needs fixing. Reloading a file replaces its rows.
    """
    with restored_files(
        read_table(spark, data_dir, "training_lines")
    ) as training_files:
        readings = cast_readings(training_files.read())
        table = FileTable(
            spark,
            output or new_output_path(spark, "typed"),
            readings.schema,
            "file_name",
            regroup=False,
        )
        table.replace_partitions(readings)
    return table.read().fillna(
        "", "file_name"
    )  # An empty partition value is read back as null.


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of every CSV file and report whether it is compatible with the scorer.

    One non-numeric value makes a column a string, and the scorer then drops every message replayed from that file.
    """
    training, exports = (
        read_csv_records(spark, data_dir, table).withColumn("source", lit(table))
        for table in ("training_lines", "replay_lines")
    )
    return infer_schemas_by_file(training.unionByName(exports), ("source", "file_name"))


def backfill_clean_readings(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Decode the full message log into a table of accepted readings, partitioned by day.

    Whole partitions are overwritten, so rerunning with the same `output` is idempotent.
    """
    readings = get_accepted_readings(read_message_log(spark, data_dir)).select(
        "message_id",
        col("timestamp").alias(TIME_TEXT_COLUMN),
        *NUMERIC_FIELDS,
        utc_date("timestamp").alias("event_date")
    )
    table = FileTable(
        spark, output or new_output_path(spark, "clean"), readings.schema, "event_date"
    )
    table.replace_partitions(readings)
    return table.read()


def merge_messages_into_readings(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the accepted messages into the reading history, so that the next training run includes them.

    The result has one row per device and epoch. Its `action` column shows whether a message inserted the row,
    updated its temperatures or left it unchanged.
    """

    def deduplicate(
        readings: DataFrame, order_by: str, action: str, table: KeyedTable | None = None
    ) -> DataFrame:
        measurements = readings.select(*READING_KEY, order_by, "temp_f", "temp_c")
        latest = (
            table.latest_of(measurements, order_by)
            if table
            else latest_per_key(measurements, READING_KEY, order_by)
        )
        return latest.drop(order_by).withColumn("action", lit(action))

    complete_readings = read_table(spark, data_dir, "readings").filter(
        is_present(*NUMERIC_FIELDS)
    )
    # Repartitioning rows for the table needs a size estimation pass, which would parse the messages twice.
    updates = deduplicate(
        get_accepted_readings(read_message_log(spark, data_dir)),
        "message_id",
        "inserted",
    )
    history = create_measurement_table(
        spark, output or new_output_path(spark, "history"), updates.schema
    )
    history.insert_new(
        deduplicate(complete_readings, "reading_id", "unchanged", history)
    )
    upsert = partial(
        merge_with_action,
        keys=(*READING_KEY, TASK_COLUMN),
        if_changed="updated",
        if_equal="unchanged",
    )
    history.merge(updates, upsert, dealt=True)
    return history.read()


def ingest_outcomes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received messages and rejections by reason, per day and log partition.

    The scorer drops invalid messages silently, so this report is how a faulty producer is detected.
    """
    return traffic.outcomes_by_day(read_message_log(spark, data_dir))


def slash_repair_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, the payloads and validation outcomes that slash unescaping would change, before enabling it."""
    return traffic.slash_repairs_by_day(read_message_log(spark, data_dir))


def lost_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset ranges missing from the message log, which the scorer skips without failing."""
    return traffic.find_offset_gaps(read_table(spark, data_dir, "topic_messages"))


def approx_heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the devices that each send at least 1% of all messages, with their approximate message counts."""
    return traffic.find_heavy_hitter_devices(read_message_log(spark, data_dir))
