"""Helpers for building small result DataFrames, such as fitted model coefficients."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def extend_schema(schema: StructType | str, fields: str) -> StructType:
    return StructType([*as_struct(schema), *as_struct(fields)])


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame through Arrow, avoiding the Python workers needed to read one built from a list of tuples."""
    struct = as_struct(schema)
    rows = list(rows)
    columns = {
        name: [row[position] for row in rows]
        for position, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)
