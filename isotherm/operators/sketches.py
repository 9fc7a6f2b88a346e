"""Approximate aggregations using mergeable sketches. Only bounded-size summaries are shuffled, never raw rows."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

_MERGE_GROUPS = 1_024


def distinct_sketch(*columns: str) -> Column:
    """Aggregate the distinct combinations of `columns` into a HyperLogLog sketch."""
    return hll_sketch_agg(xxhash64(*columns), _REGISTER_BITS)


def approx_quantiles_by_key(
    df: DataFrame,
    key: Column,
    value: Column,
    probabilities: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Return `n_rows` and one quantile column per named probability for each key, accurate to within `rank_error`."""
    quantiles = percentile_approx(
        value, list(probabilities.values()), math.ceil(1 / rank_error)
    )
    summary_df = df.groupBy(key).agg(
        count("*").alias("n_rows"), quantiles.alias("_estimates")
    )
    return summary_df.withColumns(
        {name: col("_estimates")[i] for i, name in enumerate(probabilities)}
    ).drop("_estimates")


def find_heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Find values with a relative frequency of at least `share`, with `n_total` and their count `n_estimated`.

    The frequent-items sketch has an error below `share / 20`, so a threshold of `0.75 * share` includes
    every heavy hitter and excludes all values below `share / 2`. Per-partition sketches are merged in
    groups first so that no single task receives them all.
    """
    threshold = 0.75 * share
    max_items_tracked = lit(math.ceil(100 / share))
    partial_sketches_df = df.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        count("*").alias("n"),
        call_function("approx_top_k_accumulate", column, max_items_tracked).alias(
            "sketch"
        ),
    )
    # Group by a constant so empty input yields no rows. A global aggregate would fail with no sketches to combine.
    merged_df = partial_sketches_df.groupBy(lit("all")).agg(
        F.sum("n").alias("n_total"),
        call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
    )
    top_items = call_function(
        "approx_top_k_estimate", "sketch", lit(math.ceil(2 / threshold))
    )
    heavy_hitters_df = merged_df.select("n_total", inline(top_items)).filter(
        col("count") >= threshold * col("n_total")
    )
    return heavy_hitters_df.select(
        col("item").alias(column), "n_total", col("count").alias("n_estimated")
    )
