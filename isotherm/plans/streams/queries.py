"""Streaming queries that run over the archived tables until all input is consumed.

Each plan passes a stream to a job from `isotherm.streaming` and returns the job's output table.
The same jobs run live on a topic; see `python -m isotherm stream --help`.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, length, lit

from isotherm.functions.times import utc_midnight
from isotherm.jobs.chain import Deployment, run_in_sequence, run_live
from isotherm.jobs.score import Scorer
from isotherm.ml.mllib import fit_calibration_curve
from isotherm.operators.decoding import decode
from isotherm.operators.records import cast_readings
from isotherm.plans.inputs import (
    ArchivedTopic,
    current_model,
    index_documents,
    estimate_message_batch_count,
    read_message_log,
    read_message_stream,
    stream_messages_in_arrival_order,
    stream_messages_in_batches,
    saved_cursor,
)
from isotherm.runtime.workspace import new_output_path
from isotherm.schema import PREDICTION_FIELDS, PREDICTION_SCHEMA, READING_FIELDS
from isotherm.sources.archive import read_table, stream_table
from isotherm.sources.csv_files import restored_files
from isotherm.sources.cursor import rows_after
from isotherm.sources.index import folder_index
from isotherm.sources.model_store import save_model
from isotherm.sources.tables import BatchTable
from isotherm.streaming import alerts, intake, progress, refit, scorer, summaries
from isotherm.streaming.feed import stream_in_steps
from isotherm.streaming.runner import RunningJob, StreamSetup

MessageJob = Callable[[DataFrame, StreamSetup], RunningJob]


def _new_setup(spark: SparkSession) -> StreamSetup:
    return StreamSetup(new_output_path(spark, "stream"))


def _run(spark: SparkSession, data_dir: str, job: MessageJob) -> DataFrame:
    """Run an order-independent job directly on the message log files."""
    return job(read_message_stream(spark, data_dir), _new_setup(spark)).result()


def _run_in_batches(spark: SparkSession, data_dir: str, job: MessageJob) -> DataFrame:
    """Run a job that reports per micro-batch, splitting even a small log into several batches."""
    with stream_messages_in_batches(spark, data_dir) as messages:
        return job(messages, _new_setup(spark)).result()


def _run_in_order(spark: SparkSession, data_dir: str, job: MessageJob) -> DataFrame:
    """Run a job on the message log in arrival order, resuming from its checkpoint for each batch."""
    setup = _new_setup(spark)
    for messages in stream_messages_in_arrival_order(spark, data_dir):
        running_job = job(messages, setup)
        running_job.wait()
    return running_job.read()


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode, validate and score the message stream with the current model, and append the predictions to a table.

    `jobs.score.Scorer` runs the same stream live, from a topic into a SQL or file table.
    """
    model = current_model(spark, data_dir)
    scored_df = scorer.scored_stream(
        decode(read_message_stream(spark, data_dir)), model
    )
    return scorer.store_predictions(scored_df, _new_setup(spark)).result()


def score_stream_restart(
    spark: SparkSession, data_dir: str, *, stop_at: date = date(2023, 12, 8)
) -> DataFrame:
    """Score the stream in three runs that share a checkpoint: before `stop_at`, the remainder, and no new input.

    Each prediction is tagged with the `run_no` that wrote it, to show that restarts neither lose nor duplicate rows.
    """
    model = current_model(spark, data_dir)
    setup = _new_setup(spark)
    step = (col("sent_at") >= utc_midnight(stop_at)).cast("int")
    runs = stream_in_steps(
        read_message_log(spark, data_dir),
        step,
        steps=3,
        batches=estimate_message_batch_count(spark, data_dir),
    )
    for run_no, messages in enumerate(runs, 1):
        scored_df = scorer.scored_stream(decode(messages), model, keep=["message_id"])
        running_job = scorer.store_predictions(
            scored_df.withColumn("run_no", lit(run_no)), setup
        )
        running_job.wait()
    return running_job.read()


def stream_score_any_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a monotonic Fahrenheit-to-Celsius calibration model and run the standard scorer given only its path."""
    setup = _new_setup(spark)
    table = BatchTable(
        spark, setup.path("predictions"), f"message_id bigint, {PREDICTION_SCHEMA}"
    )
    if calibration_model := fit_calibration_curve(
        read_table(spark, data_dir, "readings")
    ):
        save_model(spark, None, setup.path("model"), pipeline=calibration_model)
        Scorer(setup.path("model"), table, keep=["message_id"]).run(
            ArchivedTopic(spark, data_dir), setup
        )
    return table.read()


def stream_csv_folder_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch a folder of CSV exports and score each file once, bypassing the message log.

    `jobs.score.Scorer` does the same for any input folder and output table.
    """
    model = current_model(spark, data_dir)
    with restored_files(read_table(spark, data_dir, "replay_lines")) as exports:
        scored_df = scorer.scored_stream(
            cast_readings(exports.stream()), model, keep=["file_name", "device_id"]
        )
        return scorer.store_predictions(scored_df, _new_setup(spark)).result()


def stream_debug_tap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every decoded message before cleaning, to debug why the scorer rejects some."""
    decoded_df = _run(spark, data_dir, partial(scorer.tap, record=True))
    return decoded_df.select("message_id", "payload_bytes", *READING_FIELDS)


def stream_progress_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the decoding stream's progress metrics: accepted and rejected rows, throughput and latency."""
    return progress.summarize(
        _run_in_batches(spark, data_dir, progress.measure_decoding)
    )


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stream into valid and quarantined records, and return each rejected message with its reason."""
    rejected_df = _run(spark, data_dir, intake.quarantine_rejects)
    payload_bytes = length("payload").alias("payload_bytes")
    return rejected_df.select(
        "message_id", "partition_no", "offset_no", "reason", payload_bytes
    )


def stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages by device and epoch, regardless of how late a duplicate arrives."""
    return _run_in_order(spark, data_dir, intake.drop_resent)


def stream_score_device_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream into an index keyed by device and epoch, so that devices do not overwrite each other."""
    return _run(
        spark,
        data_dir,
        partial(scorer.index_by_measurement, model=current_model(spark, data_dir)),
    )


def stream_sync_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream predictions inserted after the cursor and upsert them into the index, regardless of event time.

    Each document includes its source `row_id`, which is null if the stream has not updated it.
    """
    setup = _new_setup(spark)
    index = folder_index(spark, setup.path("index"), "row_id bigint", version="row_id")
    index.upsert(index_documents(spark, data_dir).withColumn("row_id", lit(None)))
    stored_df = stream_table(spark, data_dir, "stored_predictions").withColumnRenamed(
        "event_ts", "timestamp"
    )
    new_df = rows_after(stored_df, "inserted_at", saved_cursor(spark, data_dir)).select(
        "row_id", *PREDICTION_FIELDS
    )
    return scorer.stream_to_index(new_df, setup, index).result()


def stream_latest_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each device's latest temperature for the serving endpoint, ignoring older readings that arrive late."""
    return _run(spark, data_dir, summaries.latest_per_device)


def stream_device_aggregations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperatures per device in five-minute windows, updating them when late readings arrive."""
    return _run(spark, data_dir, summaries.device_windows)


def stream_sliding_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the current model's error over a one-hour window that slides every 15 minutes."""
    return _run(
        spark,
        data_dir,
        partial(summaries.sliding_error, model=current_model(spark, data_dir)),
    )


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's readings, treating a gap of more than 30 minutes as an outage."""
    return _run(spark, data_dir, summaries.device_sessions)


def stream_closed_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each hour's final reading count once, with a ten-minute watermark to allow late data and bound state."""
    return _run_in_order(spark, data_dir, summaries.closed_hour_counts)


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert when the current model's error exceeds one degree on three consecutive readings from a device."""
    return _run_in_order(
        spark,
        data_dir,
        partial(alerts.error_alerts, model=current_model(spark, data_dir)),
    )


def stream_refit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously refit the ridge model on all data streamed so far, and report the final fit."""
    return _run_in_batches(spark, data_dir, refit.refit_model)


def csv_to_index_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline once: train, replay the exports, score the stream and sync into an empty index.

    Returns the index, with the number of predictions that map to each document.
    """
    deployment = Deployment.in_folder(spark, new_output_path(spark, "chain"))
    with (
        restored_files(read_table(spark, data_dir, "training_lines")) as training_files,
        restored_files(read_table(spark, data_dir, "replay_lines")) as exports,
    ):
        run_in_sequence(deployment, training_files, exports)
    counts_df = (
        deployment.predictions.read()
        .groupBy("timestamp")
        .agg(count("*").alias("n_predictions"))
    )
    return counts_df.join(deployment.sync.index.read().drop("doc_id"), "timestamp")


def live_replay_score_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the replay, the scorer (every five seconds) and the sync (every minute) concurrently, as in production.

    Starts from the current model and the archived index, and returns the final index. Documents up to the archived
    cursor are already synced and remain unchanged. Any later minute is indexed, regardless of replay order.
    """
    deployment = Deployment.in_folder(spark, new_output_path(spark, "live"))
    deployment = replace(
        deployment,
        sync=replace(deployment.sync, events_after=saved_cursor(spark, data_dir)),
    )
    save_model(spark, current_model(spark, data_dir), deployment.model_path)
    deployment.sync.index.upsert(index_documents(spark, data_dir))
    with restored_files(read_table(spark, data_dir, "replay_lines")) as exports:
        run_live(deployment, exports)
    return deployment.sync.index.read()
