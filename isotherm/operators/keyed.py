"""Per-key operations that are robust to data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, max_by, min_by

from isotherm.functions.columns import ColumnOrName
from isotherm.runtime.workspace import materialize

# Lookup tables have a few fixed-width columns, so this caps a broadcast at tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: ColumnOrName, *aggregates: Column
) -> DataFrame:
    """Return the row with the highest `order` for each key, along with any additional per-key aggregates.

    Uses an aggregation rather than a window, so each task shuffles only one row per key. `order` must not be
    null; wrap it in a struct to rank nulls lowest or to order by several columns.
    """
    latest_values = [
        max_by(name, order).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_values, *aggregates)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: ColumnOrName
) -> DataFrame:
    """Return the row with the lowest `order` for each key. See `latest_per_key`."""
    return df.groupBy(*keys).agg(
        *(min_by(name, order).alias(name) for name in df.columns if name not in keys)
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first `n` rows for each key, with their 1-based rank in `place`.

    Spark optimises this into a window group limit that each task applies before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a large table to a derived lookup table with one narrow row per join key.

    The lookup is materialised and counted first. If small enough, it is broadcast to avoid shuffling the
    large side. Otherwise both sides reach the join as plain shuffles, which is the plan shape that adaptive
    query execution needs to split a skewed key across tasks.
    """
    lookup_df = materialize(lookup_df)
    can_broadcast = lookup_df.count() <= max_broadcast_rows
    return df.join(
        broadcast(lookup_df) if can_broadcast else lookup_df, list(keys), how
    )
