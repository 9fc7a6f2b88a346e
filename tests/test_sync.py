"""Tests for the incremental index sync and the audits that model its behavior."""

import random
import threading
from dataclasses import replace
from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql.functions import lit

from isotherm.jobs.sync import IndexSync
from isotherm.operators import documents
from isotherm.runtime import files
from isotherm.runtime.frames import create_small_df
from isotherm.schema import PREDICTION_SCHEMA
from isotherm.sources.cursor import Cursor, rows_after
from isotherm.sources.index import SearchIndex, folder_index
from isotherm.sources.tables import Batch, BatchTable
from tests.building import utc_timestamp, micros, naive_timestamp, values


@pytest.fixture
def sync(spark, tmp_path) -> IndexSync:
    index = folder_index(spark, str(tmp_path / "index"))
    cursor = Cursor(spark, str(tmp_path / "cursor"))
    return IndexSync(index, cursor, order="row_id")


@pytest.fixture
def table(spark):
    """Build a source from event minutes in insertion order. Each row's temperatures equal its `row_id`."""

    def make_source(*minutes):
        rows = [
            (
                row_id,
                utc_timestamp(3_600 + row_id),
                utc_timestamp(60 * minute),
                float(row_id),
                float(row_id),
            )
            for row_id, minute in enumerate(minutes)
        ]
        predictions_df = create_small_df(
            spark, rows, f"row_id bigint, inserted_at timestamp, {PREDICTION_SCHEMA}"
        )
        return partial(rows_after, predictions_df)

    return make_source


def indexed(sync: IndexSync) -> dict[int, int]:
    """Map each indexed document's event minute to its source `row_id`."""
    return {
        timestamp.minute: int(row_id)
        for timestamp, row_id in values(sync.index.read(), "timestamp", "actual_temp_c")
    }


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        ({}, {1: 0, 3: 1, 4: 4}),
        ({"lookback": timedelta(minutes=1)}, {1: 0, 3: 3, 4: 4}),
        ({"lookback": timedelta(minutes=2)}, {1: 0, 2: 2, 3: 3, 4: 4}),
        ({"tracking": "inserted_at"}, {0: 5, 1: 0, 2: 2, 3: 3, 4: 4}),
    ],
)
def test_late_row_indexing_depends_on_lookback_and_tracking_column(
    sync, table, settings, expected
):
    sync = replace(sync, **settings)
    sync.poll(table(1, 3))
    sync.poll(table(1, 3, 2, 3, 4, 0))
    assert indexed(sync) == expected


def test_empty_poll_is_noop(sync, table):
    assert sync.poll(table()) is None
    assert (
        sync.poll(table(5)) == sync.poll(table(5)) == sync.cursor.load() == micros(300)
    )
    assert indexed(sync) == {5: 0}


def test_lookback_does_not_rewind_cursor(sync, table):
    sync.cursor.save(micros(600))
    assert replace(sync, lookback=timedelta(minutes=10)).poll(table(5)) == micros(600)
    assert indexed(sync) == {5: 0}


def test_cursor_does_not_advance_when_upsert_fails(sync, table):
    class FailingIndex:
        def upsert(self, _):
            raise ConnectionError

    sync.poll(table(1))
    with pytest.raises(ConnectionError):
        replace(sync, index=FailingIndex()).poll(table(1, 2))
    assert sync.cursor.load() == micros(60)
    sync.poll(table(1, 2))
    assert indexed(sync) == {1: 0, 2: 1}


def test_poll_retry_is_idempotent_when_cursor_was_not_saved(sync, table):
    sync.poll(table(1, 2, 2))
    sync.cursor.save(None)
    sync.poll(table(1, 2, 2))
    assert values(sync.index.read(), "actual_temp_c") == [0, 2]


def test_composite_doc_id_preserves_rows_in_same_minute(spark, sync, table, tmp_path):
    sync = replace(
        sync,
        index=folder_index(spark, str(tmp_path / "wide"), "row_id bigint"),
        id_columns=["row_id"],
    )
    sync.poll(table(1, 1))
    assert values(sync.index.read(), "doc_id") == [
        "2023-12-04T00:01:00.000Z/0",
        "2023-12-04T00:01:00.000Z/1",
    ]


def test_events_at_or_before_cutoff_are_not_indexed(sync, table):
    replace(sync, tracking="inserted_at", events_after=micros(120)).poll(table(3, 2, 1))
    assert indexed(sync) == {3: 0}


@pytest.mark.parametrize("tracking", ["timestamp", "inserted_at"])
def test_poll_lists_and_reads_only_new_batches(
    spark, sync, tmp_path, monkeypatch, tracking
):
    schema = f"row_id bigint, {PREDICTION_SCHEMA}"
    sync = replace(sync, tracking=tracking)
    batch_table = BatchTable(spark, str(tmp_path / "table"), schema)

    def write_batch(minute: int, batch: Batch) -> None:
        batch_table.write_batch(
            create_small_df(
                spark,
                [(minute, utc_timestamp(60 * minute), float(minute), 0.0)],
                schema,
            ),
            batch,
        )

    write_batch(1, Batch("a", 999))
    write_batch(2, Batch("a", 1_000))
    sync.poll(batch_table)
    for processed_file in (tmp_path / "table").rglob("*.parquet"):
        processed_file.write_text(
            "Damaged on purpose: opening this file fails the poll."
        )
    write_batch(3, Batch("a", 1_001))
    write_batch(4, Batch("b", 0))
    listed_paths = []
    original_children = files.children
    monkeypatch.setattr(
        files,
        "children",
        lambda *args: listed_paths.append(args[1]) or original_children(*args),
    )
    sync.poll(batch_table)
    assert indexed(sync) == {1: 1, 2: 2, 3: 3, 4: 4}
    assert f"{batch_table.path}/{Batch('a', 999).shelf}" not in listed_paths


def test_follow_polls_until_stopped(sync, table):
    stop_event = threading.Event()
    snapshots = [table(1, 2), table(1)]

    def read_next_snapshot(column, since):
        if len(snapshots) == 1:
            stop_event.set()
        return snapshots.pop()(column, since)

    sync.follow(read_next_snapshot, stop_event, seconds=0)
    assert indexed(sync) == {1: 0, 2: 1}


@pytest.mark.parametrize("start", [None, 600])
def test_audits_match_simulated_per_minute_polling(spark, start):
    rng = random.Random(5)
    insert_seconds = [rng.randrange(6_000) for _ in range(300)]
    sample_delay_minutes = partial(rng.choice, [0, 0, 1, 4, -3])
    rows = [
        (row_id, second, 60 * (second // 60 - sample_delay_minutes()))
        for row_id, second in enumerate(insert_seconds)
    ]
    cursor, expected_history, missed_ids = start, [], []
    for minute in sorted({second // 60 for second in insert_seconds}):
        new_rows = [
            (row_id, event_time)
            for row_id, second, event_time in rows
            if second // 60 == minute
        ]
        polled_times = [
            event_time
            for _, event_time in new_rows
            if cursor is None or event_time > cursor
        ]
        missed_ids += [
            row_id
            for row_id, event_time in new_rows
            if event_time not in polled_times and (start is None or event_time > start)
        ]
        cursor = max(polled_times, default=cursor)
        expected_history.append(
            (
                naive_timestamp(60 * minute),
                len(new_rows),
                len(polled_times),
                naive_timestamp(cursor),
            )
        )

    predictions_df = create_small_df(
        spark,
        [
            (row_id, utc_timestamp(second), utc_timestamp(event_time))
            for row_id, second, event_time in rows
        ],
        "row_id bigint, inserted_at timestamp, timestamp timestamp",
    ).withColumns({"actual_temp_c": lit(0.0), "predicted_temp_c": lit(0.0)})
    initial_cursor = None if start is None else micros(start)
    assert (
        values(
            documents.compute_poll_history(predictions_df, initial_cursor).drop(
                "cursor_before"
            )
        )
        == expected_history
    )
    assert values(
        documents.find_missed_rows(predictions_df, initial_cursor), "row_id"
    ) == sorted(missed_ids)


def test_search_index_writes_documents_by_doc_id():
    options = SearchIndex(
        "example.invalid:9200", "predictions", {"es.net.ssl": "true"}
    ).writer_options()
    assert options == {
        "es.net.ssl": "true",
        "es.nodes": "example.invalid:9200",
        "es.mapping.id": "doc_id",
        "es.write.operation": "index",
    }
