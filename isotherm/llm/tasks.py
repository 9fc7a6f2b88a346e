"""Helpers for running vectorised code on size-bounded Arrow batches inside Spark tasks."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from isotherm.runtime import files
from isotherm.runtime.workspace import new_output_path

# One array or list per result column.
Columns = Sequence[Sequence]

SLICE_BYTES = 1 << 20

# Per-row overhead added to the text size, so the byte limit also caps the number of rows in a slice.
_ROW_BYTES = 1024
_ROWS_PER_BATCH = 10_000
_BLOCKS_PER_SUM = 512

_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip this package to shared storage and distribute it to Python workers, once per application."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    file_system, zip_path = files.resolve_hadoop_path(
        spark, f"{new_output_path(spark, 'library')}.zip"
    )
    stream = file_system.create(zip_path, False)
    try:
        stream.write(bytearray(zip_buffer.getvalue()))
    finally:
        stream.close()
    spark.sparkContext.addPyFile(file_system.makeQualified(zip_path).toUri().toString())
    _contexts_with_library.add(spark.sparkContext)


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into contiguous slices of whole texts. A slice exceeds `target_bytes` by at most its last text."""
    row_sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    starts = np.flatnonzero(
        np.diff((np.cumsum(row_sizes) - row_sizes) // target_bytes, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def to_column_batches(rows: Iterable[tuple]) -> Iterator[Columns]:
    return (list(zip(*row_batch)) for row_batch in batched(rows, _ROWS_PER_BATCH))


def _to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition with `mapInArrow`, converting the columns it yields to record batches."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (_to_batch(columns, arrow_schema) for columns in func(batches)),
        schema,
    )


def _slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], target_bytes)
    )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to batch slices that each hold roughly `target_bytes` of the `text` column."""
    return map_partitions(
        df,
        lambda batches: chain.from_iterable(
            map(func, _slice_batches(batches, target_bytes))
        ),
        schema,
    )


def map_groups(
    df: DataFrame, func: Callable[[list[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Group by the first column and apply `func` to each group's rows, excluding the grouping key.

    The caller must limit group size. Unlike `applyInArrow`, this sends many small groups to Python in one batch.
    """

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        groups = groupby(
            (row for batch in batches for row in iter_rows(batch)), itemgetter(0)
        )
        return to_column_batches(
            result for _, group in groups for result in func([row[1:] for row in group])
        )

    group_key = df.columns[0]
    return map_partitions(
        df.repartition(group_key).sortWithinPartitions(group_key),
        apply_to_groups,
        schema,
    )


def make_text_udf(
    spark: SparkSession, func: Callable[..., Columns], schema: str
) -> Callable[..., Column]:
    """Create a struct-valued Arrow UDF that calls `func` on slices of its arguments. The text must come first."""
    ship_library(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def apply(*args: pa.Array) -> pa.Array:
        results = (
            func(*(arg[row_slice] for arg in args))
            for row_slice in slice_by_bytes(args[0])
        )
        structs = [
            _to_batch(columns, arrow_schema).to_struct_array() for columns in results
        ]
        return pa.chunked_array(structs, pa.struct(arrow_schema)).combine_chunks()

    return arrow_udf(apply, return_type)


def sum_arrays(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Apply `func` to each batch slice and sum the resulting fixed-shape arrays."""
    return sum_by_partition(
        df, lambda batches: map(func, _slice_batches(batches, SLICE_BYTES)), shape
    )


def sum_vectors(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Apply `func` to each batch of narrow rows and sum the resulting short vectors in double precision.

    This avoids a shuffle and collects one partial sum per core, which suits the repeated passes of an iterative fit.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        yield [[sum(map(func, batches), np.zeros(size)).tobytes()]]

    sums_df = map_partitions(
        df.coalesce(df.sparkSession.sparkContext.defaultParallelism),
        sum_partition,
        "total binary",
    )
    return sum(
        (np.frombuffer(row.total) for row in sorted(sums_df.collect())), np.zeros(size)
    )


def sum_by_partition(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `func` to each partition and sum all the fixed-shape arrays it yields.

    Partial sums are shuffled and merged by block, so the driver collects one array regardless of the task count.
    """
    size = int(np.prod(shape))
    block_size = size // _BLOCKS_PER_SUM + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros(size)
        for array in func(batches):
            total += array.ravel()
        blocks = (
            (start, total[start : start + block_size])
            for start in range(0, size, block_size)
        )
        return to_column_batches(
            (start, block.astype(np.float32).tobytes())
            for start, block in blocks
            if block.any()
        )

    def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals: dict[int, np.ndarray] = {}
        for start, block in (row for batch in batches for row in iter_rows(batch)):
            totals[start] = np.frombuffer(block, np.float32).astype(float) + totals.get(
                start, 0
            )
        return to_column_batches(
            (start, block.astype(np.float32).tobytes())
            for start, block in totals.items()
        )

    schema = "start long, block binary"
    total = np.zeros(size, np.float32)
    partial_sums_df = map_partitions(df, sum_partition, schema).repartition("start")
    for start, block in map_partitions(partial_sums_df, merge_blocks, schema).collect():
        total[start : start + block_size] = np.frombuffer(block, np.float32)
    return total.reshape(shape)
