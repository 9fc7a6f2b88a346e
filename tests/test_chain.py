"""Tests for running the replay, scoring and sync jobs concurrently."""

import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from isotherm.jobs.chain import Deployment, run_live
from isotherm.sources.csv_files import CsvFiles
from isotherm.sources.model_store import save_model
from isotherm.sources.tables import BatchTable
from isotherm.sources.topics import FolderTopic
from tests.building import (
    F_TO_C_MODEL,
    make_messages_df,
    make_reading,
    naive_timestamp,
    values,
    write_csv,
)


@pytest.fixture
def deployment(spark, tmp_path) -> Deployment:
    live_deployment = Deployment.in_folder(spark, str(tmp_path / "live"))
    save_model(spark, F_TO_C_MODEL, live_deployment.model_path)
    return live_deployment


@pytest.fixture
def exports(spark, tmp_path) -> CsvFiles:
    return CsvFiles(spark, write_csv(tmp_path / "export.csv", [make_reading(600)]))


def test_index_syncs_during_replay_and_includes_late_readings(
    spark, deployment, exports
):
    class LateDataTopic(FolderTopic):
        """Topic that publishes a late reading after the replayed reading has been indexed."""

        def publish(self, messages):
            super().publish(messages)
            deadline = time.monotonic() + 60
            while deployment.sync.cursor.load() is None:
                assert time.monotonic() < deadline
                time.sleep(0.1)
            super().publish(make_messages_df(spark, [make_reading(0)]))

    late_deployment = replace(
        deployment, topic=LateDataTopic(spark, deployment.topic.path)
    )
    run_live(late_deployment, exports, score_every="200 milliseconds", poll_seconds=0.2)
    assert values(deployment.predictions.read(), "timestamp") == [
        naive_timestamp(0),
        naive_timestamp(600),
    ]
    assert values(deployment.sync.index.read(), "timestamp") == [
        naive_timestamp(0),
        naive_timestamp(600),
    ]
    assert not spark.streams.active


def test_scorer_writes_predictions_when_replay_is_shorter_than_trigger_interval(
    deployment, exports, monkeypatch
):
    monkeypatch.setattr(Deployment, "catch_up", lambda _: None)
    run_live(deployment, exports, score_every="3 seconds")
    assert values(deployment.predictions.read(), "timestamp") == [naive_timestamp(600)]


def test_scorer_failure_fails_the_run(spark, deployment, exports, monkeypatch):
    def fail_write(*_):
        raise OSError("the table is full")

    monkeypatch.setattr(BatchTable, "write_batch", fail_write)
    with pytest.raises(StreamingQueryException, match="the table is full"):
        run_live(deployment, exports, score_every="200 milliseconds")
    assert deployment.sync.cursor.load() is None
    assert not spark.streams.active
