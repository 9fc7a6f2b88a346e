"""Distributed row numbers, running maxima, lags and quantiles for data too large to sort in one task.

An ordered window over a whole table or a hot key runs in a single task. These operators range-partition
the data into blocks of similar size, apply the window within each block, and carry only boundary state
between blocks. The boundaries are fixed values, so a retried task sees the same block.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    greatest,
    lag,
    lead,
    lit,
    percentile_approx,
    when,
)
from pyspark.sql.types import DecimalType

from isotherm.functions.columns import number_array
from isotherm.runtime.workspace import materialize

BLOCK_COLUMN = "_block"

# Decimal columns use Decimal boundaries because doubles lack the precision to distinguish 38-digit IDs.
Boundaries = Sequence[float] | Sequence[Decimal]

# Blocks are hash-partitioned across tasks, so using several per task reduces skew.
_BLOCKS_PER_TASK = 4
_SAMPLES_PER_BLOCK = 200

_MAX_SORTED_ROWS = 100_000
_SAMPLES_PER_BRACKET = 100_000


def _estimate_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    row_count: int,
    sample_size: int,
) -> Boundaries:
    """Estimate quantiles from about `sample_size` rows. The estimates affect only partitioning, not results.

    Without sampling, a single task would have to merge a high-accuracy sketch from every scan task.
    """
    sample_df = df.select(column).sample(
        min(sample_size / max(row_count, 1), 1.0), seed=0
    )
    if isinstance(df.schema[column].dataType, DecimalType):
        sorted_values = sorted(value for (value,) in sample_df.collect())
        return (
            [sorted_values[int(p * (len(sorted_values) - 1))] for p in probabilities]
            if sorted_values
            else []
        )
    quantiles = percentile_approx(
        col(column).cast("double"),
        number_array(probabilities),
        max(10 * len(probabilities), 1_000),
    )
    return sample_df.agg(quantiles).first()[0] or []


def compute_block_boundaries(
    df: DataFrame,
    column: str,
    num_blocks: int | None = None,
    row_count: int | None = None,
) -> Boundaries:
    """Return ascending boundaries that split a finite numeric column into blocks of similar size.

    Defaults to a few blocks per task. Triggers a count unless `row_count` is provided.
    """
    if row_count is None:
        row_count = df.count()
    if num_blocks is None:
        spark = df.sparkSession
        num_tasks = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
        num_blocks = _BLOCKS_PER_TASK * num_tasks
    probabilities = [i / num_blocks for i in range(1, num_blocks)]
    return sorted(
        set(
            _estimate_quantiles(
                df, column, probabilities, row_count, _SAMPLES_PER_BLOCK * num_blocks
            )
        )
    )


def _binary_search(boundaries: Column, num_boundaries: int, value: Column) -> Column:
    def advance(index: Column, step: Column) -> Column:
        return when(get(boundaries, index + step - 1) <= value, index + step).otherwise(
            index
        )

    return F.aggregate(
        lit([1 << bit for bit in reversed(range(num_boundaries.bit_length()))]),
        lit(0),
        advance,
    )


def with_block(
    df: DataFrame, column: str, boundaries: Boundaries | None = None
) -> DataFrame:
    """Add `BLOCK_COLUMN`, the number of boundaries at or below the column's value. Defaults to balanced blocks."""
    if boundaries is None:
        boundaries = compute_block_boundaries(df, column)
    if not boundaries:
        return df.withColumn(BLOCK_COLUMN, lit(0))
    if isinstance(boundaries[0], Decimal):
        return df.withColumn(
            BLOCK_COLUMN,
            _binary_search(number_array(boundaries), len(boundaries), col(column)),
        )
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol=column,
        outputCol=BLOCK_COLUMN,
        handleInvalid="keep",
    )
    return bucketizer.transform(df).withColumn(
        BLOCK_COLUMN, col(BLOCK_COLUMN).cast("int")
    )


def _aggregate_per_block(
    blocked_df: DataFrame, boundaries: Boundaries, aggregate: Column
) -> list:
    """Collect one aggregate value per block, in block order, with None for empty blocks."""
    values_by_block = dict(blocked_df.groupBy(BLOCK_COLUMN).agg(aggregate).collect())
    return [values_by_block.get(block) for block in range(len(boundaries) + 1)]


def _lookup_block_value(values: list) -> Column:
    return get(number_array(values), col(BLOCK_COLUMN))


def with_row_number(
    df: DataFrame, order_col: str, output_col: str, limit: int | None = None
) -> DataFrame:
    """Add a global 1-based row number ordered by a unique integer column. If set, keep only the first `limit` rows."""
    boundaries = compute_block_boundaries(df, order_col)
    blocked_df = with_block(df, order_col, boundaries)
    offsets = [
        0,
        *accumulate(
            size or 0
            for size in _aggregate_per_block(blocked_df, boundaries, count("*"))
        ),
    ]
    row_number = F.row_number().over(
        Window.partitionBy(BLOCK_COLUMN).orderBy(order_col)
    ) + _lookup_block_value(offsets)
    if limit is None:
        return blocked_df.withColumn(output_col, row_number)

    # Prune blocks beyond the limit at the scan, before the shuffle.
    upper_bound = next(
        (
            boundary
            for boundary, offset in zip(boundaries, offsets[1:])
            if offset >= limit
        ),
        None,
    )
    if upper_bound is not None:
        is_decimal = isinstance(upper_bound, Decimal)
        blocked_df = blocked_df.filter(
            col(order_col) < upper_bound
            if is_decimal
            else col(order_col) <= math.ceil(upper_bound) - 1
        )
    return blocked_df.withColumn(output_col, row_number).filter(
        col(output_col) <= limit
    )


def with_preceding_max(
    df: DataFrame, order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the maximum of `value_col` over all preceding rows (null for the first). `order_col` must be unique."""
    boundaries = compute_block_boundaries(df, order_col)
    blocked_df = with_block(df, order_col, boundaries)

    def null_safe_max(left, right):
        return max(
            (value for value in (left, right) if value is not None), default=None
        )

    prefix_maxima = [
        None,
        *accumulate(
            _aggregate_per_block(blocked_df, boundaries, F.max(value_col)),
            null_safe_max,
        ),
    ]
    preceding_window = (
        Window.partitionBy(BLOCK_COLUMN)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return blocked_df.withColumn(
        output_col,
        greatest(
            F.max(value_col).over(preceding_window), _lookup_block_value(prefix_maxima)
        ),
    )


def with_lags(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, depth: int = 1
) -> DataFrame:
    """Add per-key lags of `value_col` as `previous_1` to `previous_<depth>`, ordered by a unique `order_col`.

    The lags for a block's first rows come from the last rows of earlier blocks. A second window over
    only the first and last `depth` rows of each block fills them in.
    """
    block_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(order_col)
    cross_block_window = Window.partitionBy(*keys).orderBy(order_col)

    def build_lags(window: WindowSpec) -> dict[str, Column]:
        return {
            f"previous_{n}": lag(value_col, n).over(window) for n in range(1, depth + 1)
        }

    blocked_df = with_block(df, order_col)
    is_head = F.row_number().over(block_window) <= depth
    is_tail = lead(order_col, depth).over(block_window).isNull()
    flagged_df = blocked_df.withColumns(
        {**build_lags(block_window), "_opens": is_head, "_at_cut": is_head | is_tail}
    )
    head_df = (
        flagged_df.filter("_at_cut")
        .withColumns(build_lags(cross_block_window))
        .filter("_opens")
    )
    return (
        flagged_df.filter(~col("_opens"))
        .unionByName(head_df)
        .drop(BLOCK_COLUMN, "_opens", "_at_cut")
    )


def exact_quantile(
    df: DataFrame,
    column: str,
    probability: Fraction,
    max_sorted_rows: int = _MAX_SORTED_ROWS,
) -> float | None:
    """Return the value at 1-based rank ceil(probability * n), or None for empty input.

    The column must not contain nulls or NaN. Each iteration brackets the target rank with two approximate
    quantiles, then uses exact counts to find the range that contains it, typically leaving under 1% of
    the values. This repeats until few enough values remain to sort.
    """
    value = col(column)
    candidates_df = df.select(value)
    row_count = candidates_df.count()
    if row_count == 0:
        return None
    rank = max(math.ceil(probability * row_count), 1)
    margin = 1.5 / math.sqrt(
        _SAMPLES_PER_BRACKET
    )  # Three worst-case standard errors of a sample proportion.
    while row_count > max_sorted_rows:
        bracket = [
            max(rank / row_count - margin, 0.0),
            min(rank / row_count + margin, 1.0),
        ]
        low, high = _estimate_quantiles(
            candidates_df, column, bracket, row_count, _SAMPLES_PER_BRACKET
        )
        # Each endpoint gets its own range because it may have any number of duplicates.
        ranges = [
            (value < low, None),
            (value == low, low),
            ((value > low) & (value < high), None),
            ((value > low) & (value == high), high),
            (value > high, None),
        ]
        range_counts = candidates_df.agg(
            *(count_if(condition) for condition, _ in ranges)
        ).first()
        range_index = bisect_left(list(accumulate(range_counts)), rank)
        condition, endpoint = ranges[range_index]
        if endpoint is not None:
            return endpoint
        candidates_df = materialize(candidates_df.filter(condition))
        row_count = range_counts[range_index]
        rank = rank - sum(range_counts[:range_index])
    return candidates_df.orderBy(value).limit(rank).agg(F.max(value)).first()[0]
