"""Tests for reading CSV exports. The malformed lines are synthetic."""

import math

import pytest
from pyspark.sql.functions import col

from isotherm.operators.records import (
    infer_schemas_by_file,
    cast_readings,
    with_inferred_types,
)
from isotherm.runtime.frames import create_small_df
from isotherm.runtime.session import default_settings
from isotherm.schema import READING_FIELDS
from isotherm.sources.archive import SCHEMAS
from isotherm.sources.csv_files import CsvFiles, parse_lines, restored_files
from tests.building import HEADER, values, write_csv

RECORDS = {
    "a,   1,  2.5 , -3  , 2.5E+15": ("a", 1, 2.5, -3, 2.5e15, False),
    ' b ,1,2,Infinity,"4"': (" b ", 1, 2, math.inf, 4, False),
    '"c, ""quoted""",1,2,3,4': ('c, "quoted"', 1, 2, 3, 4, False),
    "#d\\,1,,3,": ("#d\\", 1, None, 3, None, False),
    "lone\rreturn,1,2,3,4": ("lone\rreturn", 1, 2, 3, 4, False),
    "no\uffffcharacter,1,2,3,4": ("no\uffffcharacter", 1, 2, 3, 4, False),
    ",,,,": (None, None, None, None, None, False),
    "e,1,2": ("e", 1, 2, None, None, True),
    "f,1,2,3,4," + "x" * 30_000: ("f", 1, 2, 3, 4, True),
    'g,1,72.5F,"20,5",4': ("g", 1, None, None, 4, True),
    "h,1, ,3,4": ("h", 1, None, 3, 4, True),
    HEADER: ("timestamp_utc", None, None, None, None, True),
}
LINES = ["", *RECORDS, " \t"]


def make_lines_df(spark, file_name, lines, line_end=""):
    rows = [
        (line_no, file_name, line_no, text + line_end)
        for line_no, text in enumerate([HEADER, *lines], 1)
    ]
    return create_small_df(spark, rows, SCHEMAS["training_lines"])


def assert_expected_records(records_df, file_name):
    actual = [tuple(row) for row in cast_readings(records_df).collect()]
    assert len(actual) == len(RECORDS)
    assert set(actual) == {(file_name, *record) for record in RECORDS.values()}


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
def test_reads_columns_by_position_and_flags_malformed_records(
    spark, tmp_path, line_end
):
    assert_expected_records(
        CsvFiles(spark, write_csv(tmp_path / "my export.csv", LINES, line_end)).read(),
        "my export.csv",
    )


@pytest.mark.parametrize("line_end", ["\r", ""])
def test_archived_lines_parse_the_same_as_files(spark, line_end):
    lines_df = make_lines_df(spark, "odd/name=1 %.csv", LINES, line_end)
    assert_expected_records(parse_lines(lines_df), "odd/name=1 %.csv")
    with restored_files(lines_df.repartition(4)) as exports:
        assert_expected_records(exports.read(), "odd/name=1 %.csv")


def test_flags_malformed_records_regardless_of_column_pruning(spark, tmp_path):
    exports = CsvFiles(spark, write_csv(tmp_path / "a.csv", LINES))
    for records_df in (exports.read(), parse_lines(make_lines_df(spark, "a", LINES))):
        assert cast_readings(records_df).filter("malformed").count() == 5


def test_skips_header_with_byte_order_mark(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\nx,1,2,3,4\n", encoding="utf-8-sig")
    assert values(CsvFiles(spark, str(tmp_path)).read(), "timestamp_utc") == ["x"]


@pytest.mark.parametrize("count", [0, 1, 137, 300, 301, 600, 1_000])
@pytest.mark.parametrize(
    "setting", ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
)
def test_read_first_follows_file_order(spark, tmp_path, count, setting):
    """In the `openCostInBytes` case, the split size depends on the number of files scanned."""
    write_csv(tmp_path / "b.csv", [f"{n:03},1,2,3,4" for n in range(300, 600)])
    write_csv(tmp_path / "a.csv", [f"{n:03},1,2,3,4" for n in range(300)])
    with default_settings(
        spark, {setting: "300", "spark.sql.files.minPartitionNum": "7"}
    ):
        actual = values(
            CsvFiles(spark, str(tmp_path)).read_first(count), "timestamp_utc"
        )
    assert actual == [f"{n:03}" for n in range(min(count, 600))]


def test_single_value_widens_inferred_column_type(spark):
    lines = ["2023-12-04T00:00:00Z,  1 ,2,3,", "2023-12-04T00:01:00Z,-2,2.5,3F,"]
    records_df = parse_lines(make_lines_df(spark, "a", lines))
    typed_df = with_inferred_types(records_df).select(*READING_FIELDS)
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "string",
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert values(typed_df, "timestamp_epoch", "temp_f", "temp_c") == [
        (-2, 2.5, "3F"),
        (1, 2.0, "3"),
    ]


def test_infers_schema_per_file(spark):
    edge_case_df = make_lines_df(spark, "a", ["1, ,NaN,x,1234567890123456789"])
    lines_df = edge_case_df.union(make_lines_df(spark, "b", ["t,1,2,3,4", "t,1"]))
    schemas_df = infer_schemas_by_file(parse_lines(lines_df))
    assert values(schemas_df.filter(col("file_name") == "a").drop("file_name")) == [
        ("device_id", 1, "double", True),
        ("temp_c", 1, "string", False),
        ("temp_f", 1, "double", True),
        ("timestamp_epoch", 0, "string", False),
        ("timestamp_utc", 1, "bigint", False),
    ]
    assert (
        values(schemas_df.filter(col("file_name") == "b"), "fits_scorer") == [True] * 5
    )
