"""Helpers for keying documents, adding result columns, and materializing intermediate tables."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from isotherm.llm.tasks import Columns, make_text_udf
from isotherm.runtime.session import default_settings
from isotherm.runtime.workspace import scratch_folder

Materializer = Callable[[DataFrame], DataFrame]

# The join key for results is the id plus a hash of the text, so ids may be null or duplicated.
KEY_COLUMNS = ["id", "digest"]

# Sentinel id for rows with a null `doc_id`. It sorts after all other ids.
NO_ID = (1 << 63) - 1

_BROADCAST_ROWS = 100_000

# Once a table is materialized, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def key_columns() -> list[Column]:
    return [
        coalesce(col("doc_id").cast("long"), lit(NO_ID)).alias("id"),
        xxhash64("text").alias("digest"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(*key_columns(), "text")


def _passthrough_columns(docs: DataFrame, result_names: Iterable[str]) -> list[str]:
    """Return the quoted names of the input columns that are not overwritten by a result column."""
    excluded = {name.lower() for name in result_names}
    return [
        f"`{name.replace('`', '``')}`"
        for name in docs.columns
        if name.lower() not in excluded
    ]


def explode_structs(docs: DataFrame, structs: Column, schema: str) -> DataFrame:
    """Explode an array of structs into one row per struct, adding the struct fields as columns."""
    return docs.select(
        *_passthrough_columns(docs, StructType.fromDDL(schema).names), inline(structs)
    )


def annotate(
    docs: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    *input_columns: Column | str,
) -> DataFrame:
    """Apply a vectorized function to `input_columns` (`text` by default) and add its output columns."""
    result = make_text_udf(docs.sparkSession, func, schema)(*input_columns or ["text"])
    # Wrap the UDF in a generator expression so that a downstream filter cannot evaluate it a second time.
    return explode_structs(docs, array(result), schema)


def join_results(
    docs: DataFrame,
    results: DataFrame,
    join_keys: list[Column] | None = None,
    *,
    once: bool = False,
) -> DataFrame:
    """Left-join `results`, which must have at most one row per key, onto `docs`. Unmatched documents get nulls.

    `join_keys` derives the key columns of `results` from a document. With `once`, the output is deduplicated by key.
    """
    keyed_df = docs.select(
        *join_keys or key_columns(),
        struct(*_passthrough_columns(docs, [])).alias("document"),
    )
    key_names = keyed_df.columns[:-1]
    result_names = [name for name in results.columns if name not in key_names]
    joined_df = keyed_df.join(results, key_names, "left")
    if once:
        row_number = F.row_number().over(
            Window.partitionBy(*key_names).orderBy(*key_names)
        )
        joined_df = joined_df.withColumn("copy", row_number).filter("copy = 1")
    return joined_df.select(
        *(f"document.{name}" for name in _passthrough_columns(docs, result_names)),
        *result_names,
    )


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if `n_rows` is small, leaving larger inputs to a shuffle join. Assumes narrow rows."""
    return broadcast(df) if n_rows <= _BROADCAST_ROWS else df


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to shared scratch storage and reads it back. Tables are deleted on exit.

    Materialized data survives executor loss. Materializing an aggregate before joining it back on its grouping key
    also lets adaptive query execution split skewed join partitions, which it cannot do on top of an aggregation.
    """
    with scratch_folder(spark, purpose) as scratch_dir:

        def checkpoint(df: DataFrame) -> DataFrame:
            path = f"{scratch_dir}/{uuid.uuid4().hex}"
            with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
                df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield checkpoint
