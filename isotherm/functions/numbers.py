"""Numeric checks, strict number parsing and error metrics."""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, greatest, isnan, least, sqrt, when

from isotherm.functions.columns import ColumnOrName, as_column

_INTEGER_PATTERN = r"\A *+[+-]?\d{1,18}+ *+\z"
_NUMBER_PATTERN = (
    r"\A *+(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|[+-]?Infinity) *+\z"
)


def is_finite(*values: ColumnOrName) -> Column:
    """Check that no value is NaN or infinite; nulls yield null. Uses range comparisons to allow predicate pushdown."""
    columns = map(as_column, values)
    return reduce(
        operator.and_,
        ((column > -math.inf) & (column < math.inf) for column in columns),
    )


def is_present(*values: ColumnOrName) -> Column:
    """Check that no value is null or NaN. Infinities count as present."""
    columns = map(as_column, values)
    return reduce(
        operator.and_, (column.isNotNull() & ~isnan(column) for column in columns)
    )


def finite_or_null(value: ColumnOrName) -> Column:
    return when(is_finite(value), as_column(value))


def is_integer_text(text: ColumnOrName) -> Column:
    """Check whether the string is an integer guaranteed to fit in a bigint, ignoring surrounding spaces."""
    return as_column(text).rlike(_INTEGER_PATTERN)


def is_number_text(text: ColumnOrName) -> Column:
    """Check whether the string is a decimal or scientific number, NaN or Infinity, ignoring surrounding spaces."""
    return as_column(text).rlike(_NUMBER_PATTERN)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a numeric string as a double, returning null for anything else.

    A plain cast is too lenient for sensor exports: it reads `72.5F` as 72.5 and drops the unit.
    """
    return when(is_number_text(text), as_column(text).try_cast("double"))


def snap_to_zero(value: ColumnOrName) -> Column:
    """Replace near-zero values with exact zero to remove floating-point error from sums that cancel out."""
    column = as_column(value)
    return when(F.abs(column) <= 1e-9, 0.0).otherwise(column)


def clamp(value: Column, low: Column, high: Column) -> Column:
    """Clamp the value to the range [low, high]."""
    return least(greatest(value, low), high)


def root_mean_square(value: ColumnOrName) -> Column:
    """Aggregate a column to its root mean square. Applied to errors, this is the RMSE."""
    column = as_column(value)
    return sqrt(avg(column * column))
