"""Alerts for devices whose readings repeatedly deviate from the model's predictions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, isnull, lit, when
from pyspark.sql.types import StructType

from isotherm.model import Model
from isotherm.operators.decoding import decode
from isotherm.operators.keyed import top_n_per_key
from isotherm.operators.ordering import with_lags
from isotherm.operators.scoring import with_error
from isotherm.operators.selection import filter_valid_readings
from isotherm.runtime.workspace import cached
from isotherm.sources.tables import Batch, BatchTable, FileTable
from isotherm.streaming.runner import RunningJob, StreamSetup


class _CarryoverState:
    """State persisted from one micro-batch to the next.

    Batches alternate between two partitions, so a retried batch can still read the state written by the
    previous batch.
    """

    def __init__(self, template_df: DataFrame, path: str):
        schema = (
            StructType([*template_df.schema])
            .add("batch_no", "long")
            .add("turn", "long")
        )
        self._table = FileTable(
            template_df.sparkSession, path, schema, "turn", regroup=False
        )

    def left_for(self, batch: Batch) -> DataFrame:
        prev_batch_no = batch.number - 1
        state_df = self._table.read().filter(
            (col("turn") == prev_batch_no % 2) & (col("batch_no") == prev_batch_no)
        )
        return state_df.drop("batch_no", "turn")

    def leave(self, state_df: DataFrame, batch: Batch) -> None:
        batch_cols = {"batch_no": lit(batch.number), "turn": lit(batch.number % 2)}
        self._table.replace_partitions(state_df.withColumns(batch_cols))


def _find_new_alerts(
    errors_df: DataFrame, state_df: DataFrame, run_length: int
) -> DataFrame:
    """Return the messages in `errors_df` at which a device reaches `run_length` consecutive threshold breaches.

    The message before such a run must not be a breach. Detection therefore needs only the `run_length` preceding
    messages, which may come from earlier batches through `state_df`.
    """
    combined_df = errors_df.withColumn("is_new", lit(True)).unionByName(
        state_df.withColumn("is_new", lit(False))
    )
    lagged_df = with_lags(
        combined_df, ["device_id"], "message_id", "breach_id", depth=run_length
    )
    run_cols = ["breach_id", *(f"previous_{n}" for n in range(1, run_length))]
    alerts_df = lagged_df.filter(
        col("is_new") & isnull(f"previous_{run_length}")
    ).dropna(subset=run_cols)
    return alerts_df.select(
        "message_id",
        "device_id",
        col(run_cols[-1]).alias("first_message_id"),
        "error_c",
    )


def _find_open_runs(errors_df: DataFrame, run_length: int) -> DataFrame:
    """Return the last `run_length` messages of each device whose latest is a breach. Other devices need no state."""
    recent_df = top_n_per_key(
        errors_df, ["device_id"], [desc("message_id")], run_length
    )
    last_breach = first("breach_id").over(
        Window.partitionBy("device_id").orderBy(desc("message_id"))
    )
    return (
        recent_df.withColumn("is_open", last_breach.isNotNull())
        .filter("is_open")
        .select(*errors_df.columns)
    )


def error_alerts(
    messages: DataFrame,
    setup: StreamSetup,
    model: Model,
    *,
    limit_c: float = 1.0,
    run_length: int = 3,
) -> RunningJob:
    """Append one row to the `alerts` table when a device's absolute error exceeds `limit_c` `run_length` times in a row.

    Batches must arrive in `message_id` order. A per-device stateful function would sort all of a high-volume
    device's messages in one task, so open runs are stored in a small state table instead.
    """
    breach_id = when(F.abs("error_c") > limit_c, col("message_id")).alias("breach_id")
    errors_df = with_error(filter_valid_readings(decode(messages)), model).select(
        "device_id", "message_id", "error_c", breach_id
    )
    state = _CarryoverState(errors_df, setup.path("open_runs"))
    template_df = errors_df.select(
        "message_id",
        "device_id",
        col("message_id").alias("first_message_id"),
        "error_c",
    )
    alerts_table = BatchTable(
        messages.sparkSession, setup.path("alerts"), template_df.schema
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        state_df = state.left_for(batch)
        with cached(batch_df):
            alerts_table.write_batch(
                _find_new_alerts(batch_df, state_df, run_length), batch
            )
            state.leave(
                _find_open_runs(batch_df.unionByName(state_df), run_length), batch
            )

    return RunningJob(setup.start(errors_df, process_batch), alerts_table.read)
