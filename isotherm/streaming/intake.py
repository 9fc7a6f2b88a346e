"""Streaming jobs that validate and deduplicate incoming messages before scoring."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from isotherm.functions.times import DAY
from isotherm.operators.decoding import get_accepted_readings, with_rejection_reason
from isotherm.operators.keyed import earliest_per_key
from isotherm.runtime.workspace import cached
from isotherm.schema import NUMERIC_FIELDS, READING_KEY
from isotherm.sources.keyed_table import create_measurement_table
from isotherm.sources.tables import Batch, BatchTable
from isotherm.streaming.runner import RunningJob, StreamSetup


def quarantine_rejects(messages: DataFrame, setup: StreamSetup) -> RunningJob:
    """Write accepted readings to the `clean` table, and all other messages to `quarantine`.

    Quarantined messages keep their log position and raw payload, along with the rejection `reason`. The job's
    output is the quarantine table.
    """
    position_cols = [name for name in messages.columns if name != "payload"]
    is_rejected = isnotnull("reason")
    validated_df = with_rejection_reason(messages).select(
        *position_cols,
        "timestamp",
        *NUMERIC_FIELDS,
        "reason",
        when(is_rejected, col("payload")).alias("payload")
    )

    def create_table(name: str, *columns: str) -> BatchTable:
        return BatchTable(
            messages.sparkSession,
            setup.path(name),
            validated_df.select(*position_cols, *columns).schema,
        )

    clean_table = create_table("clean", "timestamp", *NUMERIC_FIELDS)
    quarantine_table = create_table("quarantine", "reason", "payload")

    def route_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            clean_table.write_batch(batch_df.filter(~is_rejected), batch)
            quarantine_table.write_batch(batch_df.filter(is_rejected), batch)

    return RunningJob(setup.start(validated_df, route_batch), quarantine_table.read)


def drop_resent(
    messages: DataFrame, setup: StreamSetup, period: int = DAY
) -> RunningJob:
    """Deduplicate measurements into the `readings` table, keeping the first accepted message for each.

    Duplicates can arrive arbitrarily late, so a state store could never evict a key. The table serves as the
    state instead: each batch looks up its keys only in the time ranges it covers. This also makes batch
    retries idempotent.
    """
    readings_df = get_accepted_readings(messages).select(
        *READING_KEY, "message_id", "timestamp", "temp_f", "temp_c"
    )
    table = create_measurement_table(
        messages.sparkSession, setup.path("readings"), readings_df.schema, period
    )

    def insert_new_readings(batch_df: DataFrame, _: Batch) -> None:
        table.insert_new(earliest_per_key(batch_df, READING_KEY, "message_id"))

    return RunningJob(setup.start(readings_df, insert_new_readings), table.read)
