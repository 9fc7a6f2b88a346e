"""Tests for KeyedTable upserts, inserts, deletes and compaction."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, floor, least, lit, raise_error, when

from isotherm.runtime.frames import create_small_df
from isotherm.sources.keyed_table import KeyedTable, read_keyed_table
from isotherm.sources.manifest import Manifest
from tests.building import values
from tests.comparing import physical_plan

SCHEMA = "key int, version int"
INITIAL_ROWS = [(1, 5), (2, None), (11, 5)]


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_df(spark, pairs, SCHEMA)


@pytest.fixture
def opened(spark, tmp_path):
    """Return a factory that opens the table as a new run would. Keys >= 100 share a partition."""
    partition_expr = least(floor(col("key") / 10), lit(10))
    return lambda **options: KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], partition_expr, **options
    )


@pytest.fixture
def table(opened, rows) -> KeyedTable:
    keyed_table = opened()
    keyed_table.upsert(rows(*INITIAL_ROWS))
    return keyed_table


def list_data_files(directory: Path) -> set[str]:
    return set(map(str, directory.rglob("*.parquet")))


def test_upserting_late_rows_does_not_rewrite_existing_files(
    spark, table, rows, tmp_path
):
    for _ in range(2):
        existing_files = list_data_files(tmp_path)
        table.upsert(rows((1, 3), (21, 3)))
        assert values(table.read()) == [(1, 3), (2, None), (11, 5), (21, 3)]
        assert existing_files < list_data_files(tmp_path)
        assert (
            spark.read.parquet(*list_data_files(tmp_path) - existing_files).count() == 2
        )


def test_compacts_small_layers_without_rewriting_large_layer(
    spark, opened, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr("isotherm.sources.keyed_table.MAX_LAYERS", 3)
    table = opened()
    table.upsert(spark.range(100, 50_100).selectExpr("id AS key", "-id AS version"))
    large_layer_files = list_data_files(tmp_path)
    for version in range(9):
        table.upsert(rows((100, version), (101 + version, version)))
    assert large_layer_files < list_data_files(tmp_path)
    assert len(table.read().inputFiles()) <= len(large_layer_files) + 2
    assert len(list_data_files(tmp_path)) <= len(large_layer_files) + 5
    assert values(table.read().filter("version >= 0")) == [
        (100, 8),
        *((101 + n, n) for n in range(9)),
    ]
    assert table.read().count() == 50_000


def test_empty_upsert_is_noop(table, rows):
    table.upsert(rows())
    assert values(table.read()) == INITIAL_ROWS
    assert "Exchange" not in physical_plan(table.read())


def test_read_by_path_returns_highest_version_regardless_of_write_order(
    spark, table, opened, rows
):
    opened(version="version").upsert(rows((1, 4), (2, -9), (11, 6), (12, 1)))
    assert values(read_keyed_table(spark, table.path)) == [
        (1, 5),
        (2, -9),
        (11, 6),
        (12, 1),
    ]


def test_replace_groups_overwrites_all_rows_for_key(table, rows):
    table.replace_groups(rows((1, 7), (1, 7), (1, 8)))
    assert values(table.read()) == [(1, 7), (1, 7), (1, 8), (2, None), (11, 5)]
    table.replace_groups(rows((1, 9)))
    assert values(table.read()) == [(1, 9), (2, None), (11, 5)]


def test_insert_skips_existing_keys(table, rows):
    for _ in range(2):
        table.insert_new(rows((1, 9), (3, 9)))
    assert values(table.read()) == [(1, 5), (2, None), (3, 9), (11, 5)]


def test_insert_pushes_down_key_range_and_prunes_partitions(table, rows, monkeypatch):
    plans = []
    monkeypatch.setattr(table, "upsert", lambda df: plans.append(physical_plan(df)))
    table.insert_new(rows((2, 9), (4, 9)))
    assert "GreaterThanOrEqual(key,2), LessThanOrEqual(key,4)" in plans[0]
    assert "part=1" not in plans[0]


def test_delete_can_empty_a_partition(table, rows):
    table.delete(rows((2, 0), (11, 0), (77, 0)).select("key"))
    assert values(table.read()) == [(1, 5)]


def test_failed_commit_leaves_table_unchanged(table, opened, rows, monkeypatch):
    def fail_save(*_):
        raise OSError("the file system is gone")

    with monkeypatch.context() as patch:
        patch.setattr(Manifest, "save", fail_save)
        for write in (table.upsert, table.replace_groups):
            with pytest.raises(OSError):
                write(rows((1, 0), (3, 0)))
            assert values(table.read()) == INITIAL_ROWS
    reopened_table = opened()
    reopened_table.upsert(rows((11, 6)))
    assert values(reopened_table.read()) == [(1, 5), (2, None), (11, 6)]
    assert len(reopened_table.unused_folders()) == 2


def test_preserves_files_from_previous_runs(table, opened, rows, tmp_path):
    existing_files = list_data_files(tmp_path)
    reopened_table = opened()
    for version in range(3):
        reopened_table.replace_groups(rows((1, version)))
    assert existing_files < list_data_files(tmp_path)


def test_write_failure_during_merge_leaves_table_unchanged(table, rows):
    def combine_with_error(target_df, source_df):
        error_expr = when(col("key") == 11, raise_error(lit("disk full"))).otherwise(
            col("version")
        )
        return target_df.unionByName(source_df).withColumn("version", error_expr)

    with pytest.raises(PySparkException, match="disk full"):
        table.merge(rows((3, 0), (12, 0)), combine_with_error)
    assert values(table.read()) == INITIAL_ROWS
