"""Publish messages to a topic, isolating rejected messages so that they do not block the rest."""

import logging
import time
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    struct,
    substring,
    to_json,
)

from isotherm.sources.tables import FileTable
from isotherm.sources.topics import Topic

log = logging.getLogger(__name__)

FAILURE_TOO_LARGE = "too_large"

_ORIGIN_COLUMNS = ("message_id", "partition_no", "offset_no")
_MAX_LOGGED_REJECTIONS = 20
_MAX_LOGGED_BYTES = 120


@dataclass(frozen=True)
class PublishReport:
    """Metrics for one publish. Rows that were loaded but not sent were rejected by the destination."""

    rows_loaded: int
    messages_sent: int
    seconds: float

    @property
    def messages_refused(self) -> int:
        return self.rows_loaded - self.messages_sent

    @property
    def rows_per_second(self) -> float:
        return self.rows_loaded / self.seconds


def _is_oversized(topic: Topic) -> Column:
    return coalesce(length("payload") > lit(topic.max_message_bytes), lit(False))


def _log_rejections(rejected_df: DataFrame) -> None:
    """Log every rejected message on the executors, and the first few on the driver as well."""
    origin_cols = [name for name in rejected_df.columns if name != "payload"]
    preview = make_valid_utf8(
        substring("payload", 1, _MAX_LOGGED_BYTES).cast("string")
    ).alias("start")
    details = struct(
        *origin_cols,
        lit(FAILURE_TOO_LARGE).alias("reason"),
        length("payload").alias("payload_bytes"),
        preview,
    )

    def log_lines(lines: Iterator[Row]) -> None:
        for (line,) in lines:
            log.error("not sent: %s", line)

    lines = rejected_df.select(to_json(details))
    lines.foreachPartition(log_lines)
    log_lines(lines.take(_MAX_LOGGED_REJECTIONS))


def send(messages: DataFrame, topic: Topic) -> PublishReport:
    """Publish each `payload` and collect counts in the same pass. Other columns identify rejected messages in the log.

    Only messages over the destination's size limit are skipped. Spark retries any other failure, and the job fails
    if it persists.
    """
    start_time = time.perf_counter()
    counts = Observation()
    is_accepted = ~_is_oversized(topic)
    observed_df = messages.observe(
        counts, count("*").alias("loaded"), count_if(is_accepted).alias("sent")
    )
    topic.publish(observed_df.filter(is_accepted))
    report = PublishReport(
        counts.get["loaded"], counts.get["sent"], time.perf_counter() - start_time
    )
    if report.messages_refused:
        _log_rejections(messages.filter(~is_accepted))
    log.info(
        "loaded %d rows, sent %d messages and had %d refused, %.0f rows per second",
        report.rows_loaded,
        report.messages_sent,
        report.messages_refused,
        report.rows_per_second,
    )
    return report


class MessageForwarder:
    """Forwards logged messages in numbered runs and records the results in two tables under its folder.

    `dead_letters` stores each rejected message with its payload and `failure`. `deliveries` has one row per sent
    message, with its previous failure, if any. Repeating a run overwrites that run's rows in both tables but, as with
    any publish, sends its messages again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        origin_schema = "message_id decimal(38, 0), partition_no int, offset_no bigint"
        dead_letter_schema = (
            f"{origin_schema}, payload binary, failure string, refused_in_run int"
        )
        delivery_schema = (
            f"{origin_schema}, payload_bytes int, failure string, sent_in_run int"
        )
        self.dead_letters = FileTable(
            spark, f"{folder}/dead_letters", dead_letter_schema, "refused_in_run"
        )
        self.deliveries = FileTable(
            spark, f"{folder}/deliveries", delivery_schema, "sent_in_run", regroup=False
        )

    def deliver(self, messages: DataFrame, topic: Topic) -> PublishReport:
        """Send every non-null payload unchanged, as run 1."""
        return self._run(
            messages.filter(isnotnull("payload")).withColumn("failure", lit(None)),
            topic,
            1,
        )

    def redeliver(self, topic: Topic, run: int = 2) -> PublishReport:
        """Retry only the dead letters from the previous run."""
        return self._run(
            self.dead_letters.read().filter(col("refused_in_run") == run - 1),
            topic,
            run,
        )

    def _run(self, messages: DataFrame, topic: Topic, run: int) -> PublishReport:
        report = send(
            messages.select(struct(*_ORIGIN_COLUMNS).alias("origin"), "payload"), topic
        )
        if report.messages_refused:
            rejection_cols = {
                "failure": lit(FAILURE_TOO_LARGE),
                "refused_in_run": lit(run),
            }
            self.dead_letters.replace_partitions(
                messages.filter(_is_oversized(topic)).withColumns(rejection_cols)
            )
        delivery_cols = {"payload_bytes": length("payload"), "sent_in_run": lit(run)}
        self.deliveries.replace_partitions(
            messages.filter(~_is_oversized(topic)).withColumns(delivery_cols)
        )
        return report
