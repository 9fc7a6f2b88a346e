"""End-to-end tests that run CLI commands in the order an operator would."""

import json
from dataclasses import replace

import pytest

from isotherm.cli import STREAM_JOBS, main
from isotherm.jobs.replay import publish
from isotherm.sources.index import SearchIndex
from isotherm.sources.keyed_table import read_keyed_table
from isotherm.sources.model_store import save_model
from isotherm.sources.topics import FolderTopic, KafkaTopic, tls_options
from tests.building import (
    F_TO_C_MODEL,
    START_EPOCH,
    make_messages_df,
    make_reading,
    make_readings_df,
    values,
    write_csv,
)

READINGS = [
    make_reading(60 * minute, 15 + minute, device=minute % 3) for minute in range(20)
]
DOCUMENTS = [
    (f"2023-12-04T00:{minute:02}:00.000Z", 15 + minute) for minute in range(20)
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that resolves `./name` to a path under `tmp_path`."""
    write_csv(tmp_path / "csv" / "export.csv", READINGS)
    save_model(spark, F_TO_C_MODEL, str(tmp_path / "converter"))
    return lambda line: main(
        [arg.replace("./", f"{tmp_path}/") for arg in line.split()], spark
    )


@pytest.fixture
def stored(spark, tmp_path):
    def read_output(name: str, *columns: str) -> list:
        path = str(tmp_path / name)
        return values(
            (
                read_keyed_table(spark, path)
                if name.endswith("index")
                else spark.read.parquet(path)
            ),
            *columns,
        )

    return read_output


def test_train_replay_score_and_sync(run, stored):
    assert run("train ./csv ./model --seed 1") == 0
    assert run("replay ./csv ./topic") == 0
    for _ in range(2):
        assert run("score ./topic ./model ./table ./scorer --once --tap") == 0
        assert run("sync ./table ./index ./cursor") == 0
    assert len(stored("table")) == len(READINGS)
    assert stored("index", "doc_id", "actual_temp_c") == DOCUMENTS


@pytest.mark.parametrize(("option", "documents"), [("", 1), ("--per-measurement", 3)])
def test_indexes_one_document_per_minute_unless_per_measurement_is_set(
    run, stored, tmp_path, option, documents
):
    write_csv(
        tmp_path / "busy" / "export.csv",
        [
            make_reading(0),
            make_reading(0),
            make_reading(0.01),
            make_reading(0, device=2),
        ],
    )
    assert run(f"watch ./busy ./converter ./table ./scorer --once {option}") == 0
    assert run(f"sync ./table ./index ./cursor {option}") == 0
    assert len(stored("index")) == documents


@pytest.mark.parametrize(
    "line", ["chain ./csv ./csv ./all", "live ./csv ./converter ./all"]
)
def test_single_command_runs_full_pipeline(run, stored, line):
    assert run(line) == 0
    assert len(stored("all/temperature_predictions")) == len(READINGS)
    assert stored("all/index", "doc_id", "actual_temp_c") == DOCUMENTS


def test_watch_scores_files_incrementally_with_configured_date_order(
    run, stored, tmp_path
):
    line = "watch ./csv ./converter ./table ./scorer --once --month-first"
    assert run(line) == 0
    write_csv(
        tmp_path / "csv" / "later.csv", [make_reading(timestamp_utc="12/25/2023 0:00")]
    )
    assert run(line) == 0
    assert [timestamp.month for timestamp in stored("table", "timestamp")] == [4] * len(
        READINGS
    ) + [12]


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_every_stream_job_runs_on_a_published_topic(spark, run, tmp_path, job):
    publish(
        make_readings_df(spark, READINGS), FolderTopic(spark, str(tmp_path / "topic"))
    )
    assert run(f"stream ./topic ./job --job {job} --model ./converter --once") == 0
    assert (tmp_path / "job" / "checkpoint" / "commits" / "0").exists()


def test_uri_scheme_selects_connector(spark, run, tmp_path, monkeypatch):
    # The hosts and password are dummy values; no connections are made.
    (tmp_path / "secret").write_text("made-up\n")
    calls = []
    monkeypatch.setattr(
        KafkaTopic,
        "publish",
        lambda topic, messages: calls.append((topic, messages.count())),
    )
    monkeypatch.setattr(
        SearchIndex,
        "upsert",
        lambda index, documents: calls.append((index, documents.count())),
    )

    tls_args = "--truststore t.jks --truststore-password @./secret"
    assert run(f"replay ./csv kafka://a.invalid:1,b.invalid:1/raw {tls_args}") == 0
    assert run("watch ./csv ./converter ./table ./scorer --once") == 0
    assert (
        run(
            "sync ./table elasticsearch://c.invalid:2/scored ./cursor --index-option es.net.ssl=true"
        )
        == 0
    )
    assert calls == [
        (
            KafkaTopic(
                spark, "a.invalid:1,b.invalid:1", "raw", tls_options("t.jks", "made-up")
            ),
            len(READINGS),
        ),
        (SearchIndex("c.invalid:2", "scored", {"es.net.ssl": "true"}), len(DOCUMENTS)),
    ]


def test_sync_and_index_export_succeed_after_table_maintenance(
    run, stored, tmp_path, capsys
):
    write_csv(tmp_path / "csv" / "old.csv", [make_reading(-1)])
    assert run("replay ./csv ./topic --by-header") == 0
    assert run("score ./topic ./converter ./table ./scorer --once") == 0
    assert run("upkeep ./table ./archive 2023-12-04") == 0
    assert "/batch=" in capsys.readouterr().out
    assert run("sync ./table ./index ./cursor") == run("export ./index ./plain") == 0
    assert stored("plain", "doc_id", "actual_temp_c") == DOCUMENTS


def test_resend_delivers_rejected_messages(spark, run, stored, tmp_path):
    make_messages_df(spark, ["long", "ok"]).write.parquet(str(tmp_path / "log"))
    assert run("forward ./log ./topic ./courier --max-message-bytes 2") == 0
    assert stored("topic", "payload") == [b"ok"]
    assert run("resend ./topic ./courier") == 0
    assert stored("topic", "payload") == [b"long", b"ok"]


def test_serve_prints_latest_reading(spark, run, tmp_path, capsys):
    make_readings_df(spark, READINGS).write.parquet(str(tmp_path / "readings"))
    assert run("serve ./readings") == 0
    assert json.loads(capsys.readouterr().out) == {
        "timestamp_epoch": START_EPOCH + 19 * 60,
        "temp_c": 34,
    }


def test_run_executes_plan_and_saves_result(run, stored, small_archive):
    assert run(f"run compare_saved_models {small_archive} --save ./report") == 0
    assert stored("report", "is_best").count(True) == 1


@pytest.mark.parametrize(
    ("line", "error"),
    [
        ("replay ./missing ./topic", "PATH_NOT_FOUND"),
        ("score ./topic ./missing ./table ./scorer", "no saved model"),
        ("stream ./topic ./job --job alerts", "needs --model"),
        ("stream ./topic ./job --job latest --max-lateness 1day", "no windows"),
        ("train ./csv ./model --train-percent 0", "no record to train on"),
        ("run stream_debug_tap ./missing", "no table topic_messages"),
        ("live ./missing ./converter ./all", "PATH_NOT_FOUND"),
    ],
)
def test_failure_is_logged_and_leaves_no_active_streams(
    spark, run, tmp_path, caplog, line, error
):
    assert run(line) == 1
    assert error in caplog.text
    assert not spark.streams.active
    assert not (tmp_path / "topic").exists()
