"""Tests for streaming jobs across batches, restarts and failures. The malformed payloads are synthetic."""

import logging
import signal
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from isotherm.functions.times import DAY, HOUR
from isotherm.operators.decoding import decode
from isotherm.plans.catalogue import get_all_plans, get_plan_sql
from isotherm.plans.inputs import (
    current_model,
    read_message_log,
    stream_messages_in_batches,
)
from isotherm.runtime.frames import create_small_df
from isotherm.schema import PREDICTION_SCHEMA
from isotherm.sources.index import folder_index
from isotherm.streaming import alerts, intake, progress, refit, scorer, summaries
from isotherm.streaming.feed import stream_in_order, stream_in_steps
from isotherm.streaming.runner import (
    RunningJob,
    StoppedBySignal,
    StreamSetup,
    supervise,
)
from tests.building import (
    F_TO_C_MODEL,
    START_EPOCH,
    utc_timestamp,
    make_reading,
    naive_timestamp,
    values,
)
from tests.comparing import assert_same_rows, run_sql


def score(messages, setup, model=F_TO_C_MODEL) -> RunningJob:
    return scorer.store_predictions(
        scorer.scored_stream(decode(messages), model), setup
    )


def delete_last_commit(setup: StreamSetup) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(setup.path("checkpoint"), "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ]:
        path.unlink()


def make_anomalous_reading(seconds: float = 0, device: float = 1.0) -> dict:
    """Return a reading for which F_TO_C_MODEL has a prediction error of ten degrees."""
    return make_reading(seconds, 20, device, temp_f=86.0)


@pytest.mark.parametrize(
    ("name", "job", "needs"),
    [
        ("score_stream", score, {"model"}),
        ("stream_score_device_index", scorer.index_by_measurement, {"model"}),
        ("stream_latest_per_device", summaries.latest_per_device, set()),
        ("stream_device_aggregations", summaries.device_windows, set()),
        ("stream_sliding_error", summaries.sliding_error, {"model"}),
        ("stream_device_sessions", summaries.device_sessions, set()),
        ("stream_refit_model", refit.refit_model, set()),
        ("stream_dedupe_messages", intake.drop_resent, {"order"}),
        ("stream_error_alerts", alerts.error_alerts, {"model", "order"}),
    ],
)
def test_reprocessing_each_micro_batch_after_crash_matches_batch_result(
    spark, awkward, setup, name, job, needs
):
    if "model" in needs:
        job = partial(job, model=current_model(spark, awkward))
    log_df = read_message_log(spark, awkward)
    hash_bucket = pmod(xxhash64("message_id"), lit(3))
    for messages in (
        stream_in_order(log_df, "message_id", 4)
        if "order" in needs
        else stream_in_steps(log_df, hash_bucket, 3)
    ):
        job(messages, setup).wait()
        delete_last_commit(setup)
        result_df = job(messages, setup).result()
    assert_same_rows(result_df, run_sql(awkward, get_plan_sql(get_all_plans()[name])))


def test_restart_reads_only_new_input(inbox, setup):
    inbox.add(make_reading(0), make_reading(0))
    score(inbox.stream, setup).wait()
    inbox.add(make_reading(60))
    resumed_job = score(inbox.stream, setup)
    assert values(resumed_job.result(), "timestamp") == [
        naive_timestamp(0),
        naive_timestamp(0),
        naive_timestamp(60),
    ]
    assert resumed_job.query.lastProgress.numInputRows == 1
    idle_job = score(inbox.stream, setup)
    assert idle_job.result().count() == 3
    assert not any(report.numInputRows for report in idle_job.query.recentProgress)


def test_batch_of_only_invalid_messages_writes_nothing(inbox, setup):
    inbox.add("junk", None)
    assert score(inbox.stream, setup).result().count() == 0
    assert not Path(setup.path("temperature_predictions")).exists()


@pytest.mark.parametrize("number", [signal.SIGINT, signal.SIGTERM])
def test_signal_stops_running_query_gracefully(inbox, setup, number):
    original_handler = signal.getsignal(number)
    inbox.add(make_reading())
    job = score(inbox.stream, replace(setup, every="1 second"))

    def raise_signal_after_first_batch():
        if job.query.isActive and job.query.lastProgress:
            signal.raise_signal(number)

    with pytest.raises(StoppedBySignal):
        supervise(job.query, monitor=raise_signal_after_first_batch)
    assert not job.query.isActive
    assert job.query.exception() is None
    assert signal.getsignal(number) == original_handler
    assert job.read().count() == 1


def test_tap_logs_rejects_untruncated_without_affecting_scorer(inbox, setup, caplog):
    inbox.add("junk " * 200, b"\xff", *(make_reading(60 * n) for n in range(7)))
    with caplog.at_level(logging.INFO, "isotherm"):
        jobs = score(inbox.stream, setup), scorer.tap(
            inbox.stream, StreamSetup(setup.path("tap"))
        )
        assert [job.result().count() for job in jobs] == [7, 0]
    previews = {title: rows for title, *rows in map(str.splitlines, caplog.messages)}
    assert [
        len(previews[f"batch 0, {stage}"]) for stage in ("raw", "decoded", "scored")
    ] == [5, 5, 5]
    assert "junk " * 200 in previews["batch 0, raw"][0]
    assert '"temp_c":null' in previews["batch 0, decoded"][0]


def test_quarantine_routes_each_message_exactly_once_and_keeps_raw_payload(
    spark, inbox, setup
):
    inbox.add(b"\xff\x00", None)
    intake.quarantine_rejects(inbox.stream, setup).wait()
    inbox.add(make_reading(), "{}")
    intake.quarantine_rejects(inbox.stream, setup).wait()
    delete_last_commit(setup)
    rejected_df = intake.quarantine_rejects(inbox.stream, setup).result()
    assert values(rejected_df, "message_id", "reason", "payload") == [
        (0, "unreadable", b"\xff\x00"),
        (1, "unreadable", None),
        (3, "incomplete", b"{}"),
    ]
    assert values(
        spark.read.parquet(setup.path("clean")), "message_id", "timestamp"
    ) == [(2, naive_timestamp())]


def test_deduplication_drops_late_duplicates_and_ignores_rejects(inbox, setup):
    inbox.add(
        make_reading(0, 1, timestamp_utc="x"),
        make_reading(0, 2),
        make_reading(0, 3),
        make_reading(400 * DAY, 4),
    )
    intake.drop_resent(inbox.stream, setup).wait()
    inbox.add(make_reading(0, 5), make_reading(0, 6, device=2))
    assert values(intake.drop_resent(inbox.stream, setup).result(), "temp_c") == [
        2,
        4,
        6,
    ]


def test_late_message_merges_two_sessions(inbox, setup):
    def get_sessions():
        return values(
            summaries.device_sessions(inbox.stream, setup).result(),
            "first_epoch",
            "last_epoch",
            "n_rows",
        )

    inbox.add(make_reading(0), make_reading(3_600), make_reading(5_400.01))
    assert len(get_sessions()) == 3
    inbox.add(make_reading(1_800))
    assert get_sessions() == [
        (START_EPOCH, START_EPOCH + 3_600, 3),
        (START_EPOCH + 5_400.01, START_EPOCH + 5_400.01, 1),
    ]


def test_consecutive_breaches_across_batches_alert_once(inbox, setup):
    batches = [
        [make_anomalous_reading(), make_anomalous_reading(device=2)],
        ["junk"],
        [make_anomalous_reading()],
        [make_anomalous_reading(), make_anomalous_reading()],
        [
            make_anomalous_reading(),
            make_reading(),
            make_anomalous_reading(),
            make_anomalous_reading(),
            make_anomalous_reading(),
        ],
    ]
    for batch in batches:
        inbox.add(*batch)
        alerts_df = alerts.error_alerts(inbox.stream, setup, F_TO_C_MODEL).result()
    assert values(alerts_df) == [
        (4, 1, 0, pytest.approx(10)),
        (10, 1, 8, pytest.approx(10)),
    ]


def test_normal_reading_resets_consecutive_breach_count(inbox, setup):
    for batch in [
        [make_anomalous_reading(), make_anomalous_reading()],
        ["junk"],
        [make_reading()],
        [make_anomalous_reading()],
    ]:
        inbox.add(*batch)
        assert (
            alerts.error_alerts(inbox.stream, setup, F_TO_C_MODEL).result().count() == 0
        )


def test_closed_hourly_window_is_final_and_evicted_from_state(inbox, setup):
    inbox.add(make_reading(0), make_reading(HOUR + 599))
    assert summaries.closed_hour_counts(inbox.stream, setup).result().count() == 0
    inbox.add(make_reading(HOUR - 0.5), make_reading(HOUR + 601))
    summaries.closed_hour_counts(inbox.stream, setup).wait()
    inbox.add(make_reading(5))
    job = summaries.closed_hour_counts(inbox.stream, setup)
    assert values(job.result()) == [(naive_timestamp(), 2)]
    assert job.query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_max_lateness_bounds_window_state(inbox, setup):
    for batch in (
        [make_reading(0), make_reading(3 * DAY)],
        [make_reading(1), make_reading(3 * DAY + 1)],
    ):
        inbox.add(*batch)
        job = summaries.device_windows(inbox.stream, setup, max_lateness="1 day")
        job.wait()
    assert values(job.read(), "window_start", "n_rows") == [
        (naive_timestamp(), 1),
        (naive_timestamp(3 * DAY), 2),
    ]
    assert job.query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_index_upsert_keeps_highest_version_regardless_of_batch_order(spark, setup):
    rows = [
        (9, utc_timestamp(0), 1.0, 1.0),
        (2, utc_timestamp(0), 2.0, 2.0),
        (4, utc_timestamp(60), 3.0, 3.0),
    ]
    predictions_df = create_small_df(spark, rows, f"row_id bigint, {PREDICTION_SCHEMA}")
    index = folder_index(spark, setup.path("index"), "row_id bigint", version="row_id")
    for stream in stream_in_steps(predictions_df, (col("row_id") < 9).cast("int"), 2):
        scorer.stream_to_index(stream, setup, index).wait()
        delete_last_commit(setup)
        scorer.stream_to_index(stream, setup, index).wait()
    assert values(index.read(), "timestamp", "row_id") == [
        (naive_timestamp(0), 9),
        (naive_timestamp(60), 4),
    ]


def test_progress_is_logged_once_per_batch(inbox, setup):
    for batch in ([make_reading(), None], [make_reading(), make_reading(), "junk"]):
        inbox.add(*batch)
        progress.measure_decoding(inbox.stream, setup).wait()
    delete_last_commit(setup)
    progress_df = progress.measure_decoding(inbox.stream, setup).result()
    assert values(progress_df, "batch_no", "input_rows", "accepted_rows") == [
        (0, 2, 1),
        (1, 3, 2),
    ]
    assert all(
        row.processed_rows_per_second > 0 and row.batch_ms > 0
        for row in progress_df.collect()
    )


def test_input_rate_is_reported_after_first_batch(spark, archive, setup):
    with stream_messages_in_batches(spark, archive) as messages:
        progress_df = progress.measure_decoding(messages, setup).result()
    _, *later_rates = (
        rate for _, rate in values(progress_df, "batch_no", "input_rows_per_second")
    )
    assert len(later_rates) >= 2
    assert min(later_rates) > 0


@pytest.fixture
def small_budget(spark, monkeypatch):
    bytes_per_core = 4_000 // spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "isotherm.sources.archive._BATCH_BYTES_PER_CORE", bytes_per_core
    )


def test_single_file_log_is_split_by_batch_byte_limit(
    spark, small_archive, setup, small_budget
):
    with stream_messages_in_batches(spark, small_archive) as messages:
        batch_sizes = values(
            progress.measure_decoding(messages, setup).result(), "input_rows"
        )
    assert sum(batch_sizes) == read_message_log(spark, small_archive).count()
    assert max(batch_sizes) < sum(batch_sizes) / 6


def test_restart_with_many_small_batches_matches_reference_sql(
    spark, small_archive, small_budget
):
    plan = get_all_plans()["score_stream_restart"]
    scored_df = plan(spark, small_archive)
    assert len({Path(file).parent for file in scored_df.inputFiles()}) > 6
    assert_same_rows(scored_df, run_sql(small_archive, get_plan_sql(plan)))


def test_starting_stream_leaves_session_settings_unchanged(spark, inbox, setup):
    conf_before = spark.conf.getAll
    inbox.add(make_reading())
    summaries.latest_per_device(inbox.stream, setup).wait()
    assert spark.conf.getAll == conf_before
