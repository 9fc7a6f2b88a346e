"""The persisted cursor (high-water mark) of an incremental sync."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from isotherm.functions.times import timestamp_from_micros
from isotherm.runtime import files

# The last processed batch id for each stream that writes to a table.
BatchOffsets = dict[str, int]


def rows_after(rows: DataFrame, column: str, micros: int | None) -> DataFrame:
    """Return the rows whose timestamp column is strictly after `micros`, or all rows if `micros` is None."""
    return (
        rows
        if micros is None
        else rows.filter(col(column) > timestamp_from_micros(micros))
    )


def get_max_timestamp_micros(rows: DataFrame, column: str) -> int | None:
    """Return the maximum of a timestamp column in epoch microseconds, or None if there are no rows."""
    return rows.agg(unix_micros(F.max(column))).first()[0]


@dataclass(frozen=True)
class Cursor:
    """A sync position stored in a JSON file: epoch microseconds and, for a file table, the last batch ids read."""

    spark: SparkSession
    path: str

    def load(self) -> int | None:
        """Return the saved position, or None before the first save."""
        return self._saved().get("micros")

    def marks(self) -> BatchOffsets:
        return self._saved().get("marks", {})

    def save(
        self, micros: int | None, batch_offsets: BatchOffsets | None = None
    ) -> None:
        """Save the position. Passing None with no batch offsets resets it, so the next poll reads everything."""
        files.write_text(
            self.spark,
            self.path,
            json.dumps({"micros": micros, "marks": batch_offsets or {}}),
        )

    def _saved(self) -> dict:
        return (
            json.loads(files.read_text(self.spark, self.path))
            if files.exists(self.spark, self.path)
            else {}
        )
