"""Per-batch throughput and latency metrics for a streaming query, stored in a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, isnull, lit, try_divide
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from isotherm.operators.decoding import with_rejection_reason
from isotherm.operators.keyed import latest_per_key
from isotherm.runtime.frames import create_small_df
from isotherm.sources.tables import FileTable
from isotherm.streaming.runner import RunningJob, StreamSetup

_OUTCOMES_OBSERVATION = "outcomes"
_SCHEMA = (
    "batch_no bigint, started_at string, input_rows bigint, accepted_rows bigint, "
    "input_rows_per_second double, processed_rows_per_second double, batch_ms bigint"
)


def _progress_to_row(progress: StreamingQueryProgress) -> tuple:
    outcomes = progress.observedMetrics.get(_OUTCOMES_OBSERVATION)
    return (
        progress.batchId,
        progress.timestamp,
        progress.numInputRows,
        outcomes.accepted if outcomes else None,
        progress.inputRowsPerSecond,
        progress.processedRowsPerSecond,
        progress.batchDuration,
    )


class ProgressLog:
    """A table with one row per non-empty batch. Spark itself retains only the last 100 progress updates."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = FileTable(spark, path, _SCHEMA)
        self._last_batch = -1

    def record(self, query: StreamingQuery) -> None:
        """Append metrics for the batches completed since the last call."""
        new_reports = [
            report
            for report in query.recentProgress
            if report.batchId > self._last_batch and report.numInputRows
        ]
        if new_reports:
            self._table.append(
                create_small_df(
                    self._table.spark, map(_progress_to_row, new_reports), _SCHEMA
                ).coalesce(1)
            )
            self._last_batch = new_reports[-1].batchId

    def read(self) -> DataFrame:
        """Read the log, keeping only the latest attempt of any batch retried after a restart."""
        return latest_per_key(self._table.read(), ["batch_no"], "started_at")


def summarize(progress_df: DataFrame) -> DataFrame:
    """Aggregate a progress log into one row: row counts, batch count, overall throughput and maximum batch duration."""
    received, accepted = (
        coalesce(F.sum(name), lit(0)) for name in ("input_rows", "accepted_rows")
    )
    return progress_df.agg(
        received.alias("input_rows"),
        accepted.alias("accepted_rows"),
        (received - accepted).alias("rejected_rows"),
        count("*").alias("n_batches"),
        try_divide(received * 1000, F.sum("batch_ms")).alias("rows_per_second"),
        F.max("batch_ms").alias("max_batch_ms"),
    )


def measure_decoding(messages: DataFrame, setup: StreamSetup) -> RunningJob:
    """Decode and validate a stream without storing it, and log each batch in the `progress` table."""
    validated_df = with_rejection_reason(messages).select("reason")
    observed_df = validated_df.observe(
        _OUTCOMES_OBSERVATION, count_if(isnull("reason")).alias("accepted")
    )
    query = setup.start(
        observed_df,
        lambda batch_df, _: batch_df.write.format("noop").mode("append").save(),
    )
    progress_log = ProgressLog(messages.sparkSession, setup.path("progress"))
    return RunningJob(
        query, progress_log.read, monitor=lambda: progress_log.record(query)
    )
