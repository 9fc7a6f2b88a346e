"""Tests for merges that distribute rows to tasks by partition. All data, including corrupt records, is synthetic."""

import math
import re
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, floor, greatest, lit

from isotherm.operators.dealing import TASK_COLUMN
from isotherm.operators.merging import merge_with_action
from isotherm.plans.intake.queries import merge_messages_into_readings
from isotherm.runtime.frames import create_small_df
from isotherm.runtime.session import default_settings
from isotherm.schema import READING_FIELDS
from isotherm.sources.keyed_table import KeyedTable
from tests.building import (
    START_EPOCH,
    make_message_rows,
    make_reading,
    values,
    write_table,
)
from tests.comparing import physical_plan


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with default_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k"}
    ):
        yield


def test_merge_shuffles_each_row_at_most_once_per_write(
    spark, small_archive, monkeypatch
):
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def count_shuffles_and_write(writer, *args):
        shuffle_counts.append(
            len(re.findall(r"\) Exchange\n", physical_plan(writer._df)))
        )
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_shuffles_and_write)
    merge_messages_into_readings(spark, small_archive)
    history_shuffles, staging_shuffles, merge_shuffles = shuffle_counts
    assert (history_shuffles, staging_shuffles, merge_shuffles) == (1, 1, 2)


def test_merge_matches_edge_case_and_duplicate_rows_across_tasks(spark, tmp_path):
    def to_row(fields, action):
        return (
            fields["device_id"],
            fields["timestamp_epoch"],
            fields["temp_f"],
            fields["temp_c"],
            action,
        )

    valid = [make_reading(100 * n, 20, device=1 + n % 7) for n in range(5_000)]
    bad_timestamps = [
        make_reading(timestamp_epoch=epoch)
        for epoch in (0.0, START_EPOCH * 1e3, math.inf)
    ]
    incomplete = [
        make_reading(device_id=None),
        make_reading(timestamp_epoch=None),
        make_reading(1, temp_f=math.nan),
    ]
    indexed = list(
        enumerate(
            [
                make_reading(0, 99),
                *valid,
                *bad_timestamps,
                *incomplete,
                make_reading(device=-0.0),
            ]
        )
    )
    rows = [
        (reading_id, *(fields[name] for name in READING_FIELDS))
        for reading_id, fields in indexed + indexed[:500]
    ]
    write_table(tmp_path / "readings.parquet", "readings", rows)

    updates = [
        fields | {"temp_c": 21.0}
        for fields in [*valid[1::2], bad_timestamps[0], make_reading(device=0.0)]
    ]
    inserts = [make_reading(50), make_reading(-9 * 86_400)]
    messages = [*valid[:1_000], *updates, *inserts, *inserts, *incomplete, None, ""]
    write_table(
        tmp_path / "topic_messages.parquet",
        "topic_messages",
        make_message_rows(messages),
    )

    expected = [
        to_row(fields, "unchanged") for fields in valid[::2] + bad_timestamps[1:]
    ]
    expected += [to_row(fields, "updated") for fields in updates] + [
        to_row(fields, "inserted") for fields in inserts
    ]
    merge = partial(
        merge_messages_into_readings,
        spark,
        str(tmp_path),
        output=str(tmp_path / "history"),
    )
    assert values(merge()) == sorted(expected)
    assert values(merge()) == sorted((*row[:-1], "unchanged") for row in expected)


@pytest.mark.parametrize("dealt", [False, True])
def test_merge_handles_special_partition_values_and_never_matches_null_keys(
    spark, tmp_path, dealt
):
    schema = "key string, value int, action string"
    keys = ["", "a b", "a/b=1:%20", "plain"]
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], col("key"))
    table.upsert(
        create_small_df(spark, [(key, 1, "kept") for key in [*keys, None]], schema)
    )
    combine = partial(
        merge_with_action,
        keys=["key", TASK_COLUMN] if dealt else ["key"],
        if_changed="set",
        if_equal="same",
    )
    table.merge(
        create_small_df(spark, [(key, 2, "new") for key in [*keys, None]], schema),
        combine,
        dealt=dealt,
    )
    table.merge(create_small_df(spark, [], schema), combine, dealt=dealt)
    assert values(table.read()) == [
        *((key, 2, "set") for key in keys),
        (None, 1, "kept"),
        (None, 2, "new"),
    ]


def test_balances_skewed_partition_without_fragmenting_others(spark, tmp_path):
    partition_expr = greatest(floor(col("key") / 10_000), lit(4))
    table = KeyedTable(
        spark, str(tmp_path), "key long, id long", ["key"], partition_expr
    )
    latest_df = table.latest_of(spark.range(100_000).withColumn("key", col("id")), "id")
    rows_per_task = values(latest_df.groupBy(TASK_COLUMN).count(), "count")
    assert sum(rows_per_task) == 100_000
    assert max(rows_per_task) < 2_000
    assert (
        latest_df.select(TASK_COLUMN, partition_expr).distinct().count()
        < len(rows_per_task) + 6
    )


def test_hot_key_is_deduplicated_before_shuffle(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key long, id long", ["key"])
    latest_df = table.latest_of(
        spark.range(50_000).withColumn("key", greatest("id", lit(9_999))), "id"
    )
    assert re.search(r"Exchange \(\d+\)\n.*Aggregate", physical_plan(latest_df))
    assert values(latest_df, "id") == list(range(9_999, 50_000))
