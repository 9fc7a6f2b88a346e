"""Builders for small synthetic test inputs, including deliberately malformed ones."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from isotherm.model import LinearModel
from isotherm.runtime.frames import create_small_df
from isotherm.schema import FEATURES, READING_FIELDS
from isotherm.sources.archive import SCHEMAS
from tests.comparing import to_arrow_table

HEADER = ",".join(READING_FIELDS)

# Midnight UTC on 4 December 2023.
START_EPOCH = 1_701_648_000

# Converts Fahrenheit to Celsius, so its error on a consistent reading is negligible.
F_TO_C_MODEL = LinearModel(FEATURES, (0.0, 1 / 1.8, 0.0), -32 / 1.8)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc_timestamp(seconds: float = 0) -> datetime:
    return datetime.fromtimestamp(START_EPOCH, UTC) + timedelta(seconds=seconds)


def naive_timestamp(seconds: float = 0) -> datetime:
    """Return `utc_timestamp` as a naive datetime, matching the timestamps returned by `values`."""
    return utc_timestamp(seconds).replace(tzinfo=None)


def micros(seconds: int = 0) -> int:
    return (START_EPOCH + seconds) * 1_000_000


def make_reading(
    seconds: float = 0, temp_c: float = 20.0, device: float = 1.0, **overrides
) -> dict:
    """Build a consistent reading taken `seconds` after START_EPOCH, then apply any field overrides."""
    ts = utc_timestamp(seconds)
    return {
        "timestamp_utc": f"{ts.day}/{ts.month}/{ts.year} {ts.hour}:{ts.minute:02}",
        "timestamp_epoch": float(START_EPOCH + seconds),
        "temp_f": temp_c * 1.8 + 32,
        "temp_c": float(temp_c),
        "device_id": float(device),
        **overrides,
    }


def csv_line(fields: dict) -> str:
    return ",".join(
        "" if fields[name] is None else str(fields[name]) for name in READING_FIELDS
    )


def write_csv(
    path: Path, rows: Iterable[str | dict], line_terminator: str = "\r\n"
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = [HEADER, *(csv_line(row) if isinstance(row, dict) else row for row in rows)]
    path.write_bytes("".join(line + line_terminator for line in lines).encode())
    return str(path)


def make_readings_df(spark: SparkSession, readings: Iterable[dict]) -> DataFrame:
    rows = [
        (reading_id, *(fields[name] for name in READING_FIELDS))
        for reading_id, fields in enumerate(readings)
    ]
    return create_small_df(spark, rows, SCHEMAS["readings"])


def payload(content: dict | str | bytes | None) -> bytes | None:
    text = json.dumps(content) if isinstance(content, dict) else content
    return text.encode() if isinstance(text, str) else text


def make_message_rows(
    contents: Iterable[dict | str | bytes | None], first_id: int = 0
) -> list[tuple]:
    return [
        (i, 0, i, utc_timestamp(i), payload(content))
        for i, content in enumerate(contents, first_id)
    ]


def make_messages_df(
    spark: SparkSession, contents: Iterable[dict | str | bytes | None]
) -> DataFrame:
    return create_small_df(
        spark, make_message_rows(contents), SCHEMAS["topic_messages"]
    )


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write one Parquet file with the schema of the named archive table."""
    fields = [column.split() for column in SCHEMAS[table_name].split(",")]
    columns = {
        name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
        for i, (name, dtype) in enumerate(fields)
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars for a single column. Timestamps are returned as naive UTC."""
    table = to_arrow_table(df.select(*columns) if columns else df)
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    column_values = [column.to_pylist() for column in table.columns]
    return column_values[0] if len(column_values) == 1 else list(zip(*column_values))


class Inbox:
    """A file-based streaming source that tests append messages to between runs of a job."""

    def __init__(self, spark: SparkSession, folder: Path):
        folder.mkdir()
        self._folder, self._next_id = folder, 0
        self.stream = spark.readStream.schema(SCHEMAS["topic_messages"]).parquet(
            str(folder)
        )

    def add(
        self, *contents: dict | str | bytes | None, first_id: int | None = None
    ) -> None:
        first_id = self._next_id if first_id is None else first_id
        staging_path = self._folder.with_name("draft.parquet")
        write_table(
            staging_path, "topic_messages", make_message_rows(contents, first_id)
        )
        staging_path.rename(self._folder / f"{first_id}.parquet")
        self._next_id = max(self._next_id, first_id + len(contents))
