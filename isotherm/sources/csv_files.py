"""Readers for CSV exports of readings, stored as files or as an archived table of raw lines.

The readers return *records*: `file_name`, the five fields as unquoted strings (null if empty or missing) and
`ragged`, true if the line does not have exactly five fields. `operators.records` casts them to their types.
LF is the only line terminator; a CR is stripped immediately before it and treated as data anywhere else.
"""

import csv
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_csv,
    isnotnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from isotherm.functions.columns import evaluate_once
from isotherm.operators.ordering import with_row_number
from isotherm.runtime.files import read_first_lines
from isotherm.runtime.session import default_settings
from isotherm.runtime.workspace import materialize, scratch_folder
from isotherm.schema import READING_FIELDS
from isotherm.sources.archive import get_max_batch_bytes

_CORRUPT_RECORD_COLUMN = "_ragged_line"
_CSV_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# The CSV reader only splits lines and skips headers. A Unicode noncharacter delimiter keeps each line in one field.
_NONCHARACTER = "\uffff"
_RAW_LINE_OPTIONS = {
    "lineSep": "\n",
    "sep": _NONCHARACTER,
    "quote": "",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
_ROWS_PER_TASK = 2**33

# Spark's default file open cost of 4 MB is far too high relative to the parsing cost. It would cause skew by
# packing all the large part files into one task and only small ones into the others.
_LOW_OPEN_COST_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}


def _strip_carriage_return() -> Column:
    text = col("line_text")
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _split_fields(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop blank lines and replace `line_text` with one string column per CSV field."""
    text = col("line_text")
    stripped = _strip_carriage_return()
    # `from_csv` treats the noncharacter as a line terminator, so temporarily replace it with LF, which no line contains.
    nonchar = lit(_NONCHARACTER)
    placeholder = lit("\n")
    parsed = from_csv(
        replace(stripped, nonchar, placeholder),
        ", ".join(f"{name} string" for name in names),
        _CSV_OPTIONS,
    )
    parsed_df = lines.filter(text.rlike(r"\S")).withColumn(
        "line_text", evaluate_once(parsed)
    )
    return parsed_df.withColumns(
        {name: replace(text[name], placeholder, nonchar) for name in names}
    ).drop("line_text")


def _parse_records(lines: DataFrame, *extra_columns: str) -> DataFrame:
    is_ragged = isnotnull(_CORRUPT_RECORD_COLUMN).alias("ragged")
    return _split_fields(lines, [*READING_FIELDS, _CORRUPT_RECORD_COLUMN]).select(
        "file_name", *READING_FIELDS, is_ragged, *extra_columns
    )


@dataclass(frozen=True)
class CsvFiles:
    """Reader for CSV files with header rows. Fields are mapped by position, except in `read_by_header`.

    With `in_parts`, each export is a `file_name=<name>` partition folder of part files, each with its own header.
    This layout is used for exports that are too large for a single writer.
    """

    spark: SparkSession
    path: str
    in_parts: bool = False

    def read(self) -> DataFrame:
        return _parse_records(self._lines(self.spark.read))

    def stream(self) -> DataFrame:
        """Stream records from existing and newly arriving files."""
        return _parse_records(
            self._lines(
                self.spark.readStream.option(
                    "maxBytesPerTrigger", get_max_batch_bytes(self.spark)
                )
            )
        )

    def read_first(self, count: int) -> DataFrame:
        """Return the first `count` records, taking files in name order.

        Record counts per file split identify the file and byte offset by which the limit is reached. Only that prefix
        of the file is assigned row numbers. Byte offsets are used because a later scan may split the file differently.
        """
        lines = self._lines(self.spark.read)
        path, start = col("path"), col("start")
        sort_key = (
            start.cast("decimal(19)") * _ROWS_PER_TASK
            + monotonically_increasing_id() % _ROWS_PER_TASK
        )
        split_counts = (
            _parse_records(lines, "path", "end")
            .groupBy("path", "end")
            .agg(F.count("*").alias("records"))
        )
        for file_path, file_splits in groupby(
            split_counts.orderBy("path", "end").toLocalIterator(),
            lambda split: split.path,
        ):
            running_count = 0
            for split in file_splits:
                running_count += split.records
                if running_count >= count:
                    prefix_df = lines.filter(
                        (path == file_path) & (start < split.end)
                    ).withColumn("place", sort_key)
                    head_df = with_row_number(
                        materialize(_parse_records(prefix_df, "place")),
                        "place",
                        "row_no",
                        limit=count,
                    )
                    preceding_df = _parse_records(lines.filter(path < file_path))
                    return preceding_df.union(head_df.select(*preceding_df.columns))
            count -= running_count
        return _parse_records(lines)

    def read_by_header(
        self, max_layouts: int = 100
    ) -> dict[tuple[str, ...], DataFrame]:
        """Map each distinct header to its files' records: `file_name` and a `fields` array with one string per column.

        Only the headers are read eagerly, so driver memory use is comparable to Spark's own file listing. Raises
        `ValueError` for more than `max_layouts` distinct headers, which most likely means the files have no header row.
        """
        lines = self._lines(self.spark.read)
        paths_by_header = defaultdict(list)
        for path, header in read_first_lines(
            self.spark, sorted(lines.inputFiles())
        ).items():
            paths_by_header[
                tuple(next(csv.reader([header.removesuffix("\r")])))
            ].append(path)
        if len(paths_by_header) > max_layouts:
            raise ValueError(
                f"{self.path} has more than {max_layouts} different headers"
            )

        def read_records(names: tuple[str, ...]) -> DataFrame:
            columns = [f"_{position}" for position in range(len(names))]
            parsed_df = _split_fields(
                lines.filter(col("path").isin(paths_by_header[names])), columns
            )
            return parsed_df.select("file_name", array(*columns).alias("fields"))

        return {names: read_records(names) for names in paths_by_header}

    def _lines(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Read each non-header line with its `file_name`, `path` and the `start` and `end` offsets of its split."""
        schema = f"line_text string, {_CORRUPT_RECORD_COLUMN} string" + (
            ", file_name string" if self.in_parts else ""
        )
        lines = (
            reader.schema(schema)
            .options(header=True, columnPruning=False, **_RAW_LINE_OPTIONS)
            .csv(self.path)
        )
        # Spark returns the file name URI-encoded. Escape plus signs so that they are not decoded as spaces.
        decoded_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
        start = col("_metadata.file_block_start")
        return lines.select(
            (coalesce("file_name", lit("")) if self.in_parts else decoded_name).alias(
                "file_name"
            ),
            coalesce(_CORRUPT_RECORD_COLUMN, "line_text").alias("line_text"),
            col("_metadata.file_path").alias("path"),
            start.alias("start"),
            (start + col("_metadata.file_block_length")).alias("end"),
        )


def _drop_headers(lines: DataFrame) -> DataFrame:
    return lines.filter(col("line_no") != 1).select("file_name", "line_text")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse an archived table of lines (`file_name`, `line_no`, `line_text`) into records."""
    return _parse_records(_drop_headers(lines))


@contextmanager
def restored_files(lines: DataFrame) -> Iterator[CsvFiles]:
    """Restore an archived table of lines to temporary CSV files that are deleted on exit.

    There is no shuffle: each task writes its lines of an export as one part file with a header. Lines
    therefore keep the table's row order, which may differ from `line_no` order.
    """
    spark = lines.sparkSession
    with scratch_folder(spark, "exports") as folder:
        # The lines are already CSV. Write them as a single column named after the header, so every part file gets one.
        # A delimiter and comment character that cannot occur in the data keep the lines unchanged. The writer always
        # quotes values containing a CR; with LF as the quote character, that only adds blank lines.
        text = when(col("line_text").endswith("\r\r"), col("line_text")).otherwise(
            _strip_carriage_return()
        )
        raw_df = (
            _drop_headers(lines)
            .filter(text != "")
            .select("file_name", text.alias(",".join(READING_FIELDS)))
        )
        writer = raw_df.write.options(
            header=True,
            sep=f"\x1f{uuid.uuid4().hex}",
            comment="\n",
            quote="\n",
            escape="\n",
            escapeQuotes=False,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        writer.mode("append").partitionBy("file_name").csv(folder)
        with default_settings(spark, _LOW_OPEN_COST_SETTINGS):
            yield CsvFiles(spark, folder, in_parts=True)
