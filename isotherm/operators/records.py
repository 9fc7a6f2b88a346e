"""Type casting and schema inference for the string records read by `sources.csv_files`."""

from collections.abc import Mapping
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    trim,
    when,
)

from isotherm.functions.numbers import is_number_text, is_integer_text, parse_number
from isotherm.schema import NUMERIC_FIELDS, READING_FIELDS, TIME_TEXT_COLUMN

# Ordered from narrowest to widest: each type can hold the values of those before it.
_CANDIDATE_TYPES = ["bigint", "double", "string"]


def cast_readings(records: DataFrame) -> DataFrame:
    """Apply the fixed schema. Unparseable numbers become null; those rows and ragged rows are flagged `malformed`."""
    parsed_fields = struct(*(parse_number(name).alias(name) for name in NUMERIC_FIELDS))
    raw_fields = struct(*NUMERIC_FIELDS).alias("_texts")
    parsed_df = records.select(
        "file_name",
        TIME_TEXT_COLUMN,
        "ragged",
        raw_fields,
        inline(array(parsed_fields)),
    )
    is_malformed = col("ragged")
    for name in NUMERIC_FIELDS:
        is_malformed |= isnull(name) & isnotnull(f"_texts.{name}")
    return parsed_df.select(
        "file_name", *READING_FIELDS, is_malformed.alias("malformed")
    )


def _infer_type(text: Column) -> Column:
    """Build an aggregate that infers the narrowest type for all non-null values, defaulting to `string`."""
    type_index = (
        when(is_integer_text(text), 0)
        .when(is_number_text(text), 1)
        .when(text.isNotNull(), 2)
    )
    return coalesce(get(lit(_CANDIDATE_TYPES), F.max(type_index)), lit("string"))


def with_inferred_types(records: DataFrame) -> DataFrame:
    """Cast each of the five fields to the narrowest type that holds all its values. Requires one extra pass.

    Spark's built-in inference would convert ISO time strings to timestamps and parse `72.5F` as a number.
    """
    inferred_types = records.agg(
        *(_infer_type(col(name)) for name in READING_FIELDS)
    ).first()
    return records.withColumns(
        {
            name: col(name).cast(dtype)
            for name, dtype in zip(READING_FIELDS, inferred_types)
        }
    )


def find_numeric_fields(
    records_by_layout: Mapping[tuple[str, ...], DataFrame],
) -> set[str]:
    """Return the names of fields with no non-numeric values. Each layout names the entries of its records' `fields`."""
    if not records_by_layout:
        return set()

    def find_non_numeric_fields(
        field_names: tuple[str, ...], records: DataFrame
    ) -> DataFrame:
        non_numeric_names = (
            when(~is_number_text(get("fields", i)), name)
            for i, name in enumerate(field_names)
        )
        return records.select(explode(array(*non_numeric_names))).dropna()

    non_numeric_df = reduce(
        DataFrame.union, starmap(find_non_numeric_fields, records_by_layout.items())
    ).distinct()
    return set().union(*records_by_layout) - {
        name for (name,) in non_numeric_df.collect()
    }


def infer_schemas_by_file(
    records: DataFrame, keys: tuple[str, ...] = ("file_name",)
) -> DataFrame:
    """Return the value count, inferred type and scorer compatibility of each field in each file."""
    trimmed_df = records.select(
        *keys, *(nullif(trim(name), lit("")).alias(name) for name in READING_FIELDS)
    )
    field_summaries = (
        struct(
            lit(name).alias("column_name"),
            count(name).alias("n_values"),
            _infer_type(col(name)).alias("inferred_type"),
        )
        for name in READING_FIELDS
    )
    fields_df = (
        trimmed_df.groupBy(*keys)
        .agg(array(*field_summaries).alias("fields"))
        .select(*keys, inline("fields"))
    )
    return fields_df.withColumn(
        "fits_scorer",
        (col("column_name") == TIME_TEXT_COLUMN) == (col("inferred_type") == "string"),
    )
