"""Repartition once so that several downstream steps can share a single shuffle.

Repartitioned rows carry their partition id in TASK_COLUMN. An aggregation, window or join whose keys include
TASK_COLUMN needs no further shuffle. Adaptive query execution (AQE) does not resize this kind of shuffle,
so the task count is estimated from the data size.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, floor, lit, pmod, xxhash64

from isotherm.runtime.frames import create_small_df

TASK_COLUMN = "_task"

# Approximate in-memory size of a narrow numeric row during a sort or an aggregation.
ROW_BYTES = 128

_MIN_TASK_BYTES = 1024 * 1024
_TASKS_PER_CORE = 2


def estimate_task_count(spark: SparkSession, size_bytes: int) -> int:
    """Estimate the task count for `size_bytes` of in-memory data, keeping tasks within the advisory partition size."""
    setting = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(setting)
    )
    min_parallelism = min(
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        size_bytes // _MIN_TASK_BYTES,
    )
    return max(math.ceil(size_bytes / advisory_bytes), min_parallelism, 1)


def repartition_balanced(
    df: DataFrame,
    partition_col: Column,
    keys: Sequence[str],
    sizes: Mapping[str, int],
    n_tasks: int,
) -> DataFrame:
    """Repartition evenly, co-locating equal keys and spreading each table partition over only the tasks it needs.

    Table partitions get consecutive offset ranges based on their estimated `sizes`, and the total range is split
    evenly across tasks. A partition without an estimate is hashed to a single task. Only one row per partition
    is broadcast.
    """
    total_size = max(sum(sizes.values()), 1)
    starts = accumulate(sizes.values(), initial=0)
    ranges = create_small_df(
        df.sparkSession,
        zip(sizes, starts, sizes.values()),
        "_part string, _start long, _size long",
    )
    key_offset = col("_start") + pmod(xxhash64(*keys), col("_size"))
    offset = coalesce(key_offset, pmod(xxhash64(partition_col), lit(total_size)))
    task_id = floor(offset / math.ceil(total_size / n_tasks)).cast("int")
    joined_df = df.join(broadcast(ranges), partition_col == col("_part"), "left")
    return joined_df.select(*df.columns, task_id.alias(TASK_COLUMN)).repartitionById(
        n_tasks, TASK_COLUMN
    )
