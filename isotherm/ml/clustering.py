"""K-means clustering of devices by the mean and standard deviation of their temperature."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    get,
    lit,
    stddev_pop,
    struct,
    when,
)

from isotherm.operators.ordering import BLOCK_COLUMN, with_block
from isotherm.operators.selection import filter_temperature_readings
from isotherm.runtime.workspace import materialize

Centroid = tuple[float, float]

_FEATURE_COLUMNS = ("mean_temp_c", "sd_temp_c")
_MAX_ITERATIONS = 1_000


def _compute_device_features(readings_df: DataFrame) -> DataFrame:
    is_constant = F.min("temp_c") == F.max("temp_c")
    return (
        filter_temperature_readings(readings_df)
        .groupBy("device_id")
        .agg(
            count("*").alias("n_rows"),
            when(is_constant, F.min("temp_c"))
            .otherwise(avg("temp_c"))
            .alias("mean_temp_c"),
            when(is_constant, 0.0).otherwise(stddev_pop("temp_c")).alias("sd_temp_c"),
        )
    )


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return a struct with the squared `distance` to the nearest centroid and that centroid's index, `cluster`."""
    mean_temp, sd_temp = map(col, _FEATURE_COLUMNS)
    candidates = (
        struct(
            ((mean_temp - x) ** 2 + (sd_temp - y) ** 2).alias("distance"),
            lit(idx).alias("cluster"),
        )
        for idx, (x, y) in enumerate(centroids)
    )
    return array_min(array(*candidates))


def _init_centroids(features_df: DataFrame, n_clusters: int) -> list[Centroid]:
    """Initialise centroids as the mean of the points in each quantile bucket of `mean_temp_c`.

    If ties leave too few buckets, the last centroid is repeated; `_run_lloyd` later reinitialises the duplicates.
    """
    n_centroids = (
        features_df.select(*_FEATURE_COLUMNS).distinct().limit(n_clusters).count()
    )
    probabilities = [i / n_centroids for i in range(1, n_centroids)]
    splits = (
        features_df.approxQuantile("mean_temp_c", probabilities, 0.001)
        if probabilities
        else []
    )
    buckets_df = (
        with_block(features_df, "mean_temp_c", sorted(set(splits)))
        .groupBy(BLOCK_COLUMN)
        .avg(*_FEATURE_COLUMNS)
        .drop(BLOCK_COLUMN)
    )
    centroids = sorted(map(tuple, buckets_df.collect()))
    return centroids + centroids[-1:] * (n_centroids - len(centroids))


def _run_lloyd(
    features_df: DataFrame, centroids: list[Centroid], tolerance: float
) -> tuple[list[Centroid], list[Centroid]]:
    """Run Lloyd's algorithm until no centroid moves by more than `tolerance`.

    Returns the final centroids and the means of their clusters. Unlike MLlib's KMeans, which leaves an empty
    cluster as it is, this reinitialises it at the point furthest from its assigned centroid.
    """
    for _ in range(_MAX_ITERATIONS):
        assigned_df = features_df.select(
            *_FEATURE_COLUMNS, _nearest_centroid(centroids).alias("nearest")
        )
        cluster_stats = (
            assigned_df.groupBy("nearest.cluster")
            .agg(
                struct(*map(avg, _FEATURE_COLUMNS)).alias("mean"),
                F.max(struct("nearest.distance", *_FEATURE_COLUMNS)).alias("furthest"),
            )
            .collect()
        )
        means = [tuple(row.mean) for row in sorted(cluster_stats)]
        if len(means) < len(centroids):
            centroids = means + [
                tuple(max(row.furthest for row in cluster_stats))[1:]
            ] * (len(centroids) - len(means))
        elif max(map(math.dist, centroids, means)) > tolerance:
            centroids = means
        else:
            return centroids, means
    raise RuntimeError(f"k-means has not settled after {_MAX_ITERATIONS} steps")


def group_devices(
    readings_df: DataFrame, n_clusters: int = 5, tolerance_c: float = 0.001
) -> DataFrame:
    """Assign devices to `n_clusters` non-empty clusters, or to one cluster per distinct point if there are fewer.

    Each centroid is the mean of its devices, and no device is more than `tolerance_c` closer to another
    centroid than to its own. Clusters are numbered from 1 in ascending centroid order.
    """
    features_df = materialize(_compute_device_features(readings_df))
    seeds = _init_centroids(features_df, n_clusters)
    # If two centroids each move by less than half of `tolerance_c`, a device's assignment stays within tolerance.
    centroids, means = (
        _run_lloyd(features_df, seeds, 0.4 * tolerance_c)
        if seeds
        else ([(0.0, 0.0)], [(0.0, 0.0)])
    )
    sorted_means = sorted(means)
    cluster_attrs = {
        "cluster_no": [sorted_means.index(mean) + 1 for mean in means],
        "centre_mean_c": [mean_temp for mean_temp, _ in means],
        "centre_sd_c": [sd_temp for _, sd_temp in means],
    }
    assigned_df = features_df.withColumn(
        "_cluster", _nearest_centroid(centroids)["cluster"]
    )
    labelled_df = assigned_df.withColumns(
        {name: get(lit(values), "_cluster") for name, values in cluster_attrs.items()}
    )
    return labelled_df.drop("_cluster")
