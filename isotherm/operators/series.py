"""Per-device time series operations: stuck value detection, sessionization and resampling.

Readings can be heavily skewed towards one device, so no window here spans all of a device's raw readings.
Each window covers either a limited time range or pre-aggregated summaries of such ranges.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    timestamp_seconds,
    when,
)

from isotherm.functions.numbers import snap_to_zero
from isotherm.functions.times import period_number
from isotherm.operators.keyed import latest_per_key
from isotherm.operators.ordering import (
    BLOCK_COLUMN,
    compute_block_boundaries,
    with_block,
)
from isotherm.operators.selection import filter_temperature_readings
from isotherm.schema import READING_KEY

SESSION_GAP_SECONDS = 1_800

_STEPS_PER_STRETCH = 4_096


def temperature_aggregates() -> list[Column]:
    """Return mergeable partial aggregates of `temp_c`: `n`, `sum`, `low` and `high`."""
    return [
        count("*").alias("n"),
        F.sum("temp_c").alias("sum"),
        F.min("temp_c").alias("low"),
        F.max("temp_c").alias("high"),
    ]


def _merge_intervals(
    intervals_df: DataFrame,
    keys: Sequence[str],
    should_merge: Callable[[WindowSpec], Column],
) -> DataFrame:
    """Merge each interval (`first_epoch`, `last_epoch`, `n_rows`) with the previous one if `should_merge` holds.

    The last interval in each group is extended to cover the group, which needs one sort and no additional
    shuffle. `is_outermost` flags the first and last merged interval for each key.
    """
    window = Window.partitionBy(*keys).orderBy("first_epoch")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged_df = intervals_df.withColumns(
        {
            "_starts": ~coalesce(should_merge(window), lit(False)),
            "_rows_so_far": F.sum("n_rows").over(running_window),
        }
    )
    running_count = col("_rows_so_far")

    def fill_from_group_start(value: Column) -> Column:
        return last(when(col("_starts"), value), ignorenulls=True).over(running_window)

    extended_df = flagged_df.withColumns(
        {
            "first_epoch": fill_from_group_start(col("first_epoch")),
            "n_rows": running_count
            - fill_from_group_start(running_count - col("n_rows")),
            "_next_starts": lead("_starts").over(window),
        }
    )
    is_first = col("n_rows") == running_count
    is_last = isnull("_next_starts")
    merged_df = extended_df.filter(is_last | col("_next_starts")).withColumn(
        "is_outermost", is_first | is_last
    )
    return merged_df.drop("_starts", "_rows_so_far", "_next_starts")


def find_stuck_runs(readings: DataFrame, min_rows: int = 20) -> DataFrame:
    """Find runs of at least `min_rows` consecutive measurements in which a device's temperature is constant.

    Runs are first detected within time blocks. Only the first and last run of a block can cross a block
    boundary, so only those are merged per device.
    """
    series_df = filter_temperature_readings(readings).select(
        "reading_id", *READING_KEY, "temp_c"
    )
    deduplicated_df = latest_per_key(series_df, READING_KEY, "reading_id")
    points_df = with_block(
        deduplicated_df,
        "timestamp_epoch",
        compute_block_boundaries(series_df, "timestamp_epoch"),
    ).withColumns(
        {
            "first_epoch": col("timestamp_epoch"),
            "last_epoch": col("timestamp_epoch"),
            "n_rows": lit(1),
        }
    )

    def is_unchanged(window: WindowSpec) -> Column:
        return lag("temp_c").over(window) == col("temp_c")

    def is_unchanged_across_blocks(window: WindowSpec) -> Column:
        return is_unchanged(window) & (
            lag(BLOCK_COLUMN).over(window) != col(BLOCK_COLUMN)
        )

    block_runs_df = _merge_intervals(
        points_df, ["device_id", BLOCK_COLUMN], is_unchanged
    )
    is_at_boundary = col("is_outermost")
    meets_min_rows = col("n_rows") >= min_rows
    # Interior runs are already complete, so give each its own salt to distribute them across tasks.
    salted_df = block_runs_df.filter(is_at_boundary | meets_min_rows).withColumn(
        "_lane", when(~is_at_boundary, col("first_epoch"))
    )
    runs_df = _merge_intervals(
        salted_df, ["device_id", "_lane"], is_unchanged_across_blocks
    )
    return runs_df.filter(meets_min_rows).select(
        "device_id", "first_epoch", "last_epoch", "n_rows", "temp_c"
    )


def sessions(
    buckets_df: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge time buckets into sessions, which end after more than `gap_seconds` of inactivity.

    Each bucket (`first_epoch`, `last_epoch`, `n_rows`) aggregates a device's readings over one `gap_seconds`
    period, so no session can end inside a bucket and even high-volume devices have few buckets.
    """

    def is_within_session_gap(window: WindowSpec) -> Column:
        return col("first_epoch") - lag("last_epoch").over(window) <= gap_seconds

    return _merge_intervals(buckets_df, ["device_id"], is_within_session_gap).select(
        "device_id", "first_epoch", "last_epoch", "n_rows"
    )


def resample(
    readings: DataFrame,
    step_seconds: int = 300,
    max_gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Resample each device's temperature at multiples of `step_seconds`, interpolating gaps up to `max_gap_seconds`.

    Duplicates resolve to the highest `reading_id`. Only the first and last reading of a step can be adjacent to a
    grid point, so pre-aggregation reduces even the busiest device to two readings per step. The lag window is
    partitioned into time blocks, with each block's trailing steps replicated into the next as overlap.
    """
    epoch = col("timestamp_epoch")
    step = col("step")
    point = struct(epoch.alias("epoch"), "temp_c")
    steps_df = (
        filter_temperature_readings(readings)
        .groupBy("device_id", period_number(epoch, step_seconds).alias("step"))
        .agg(
            max_by(point, struct(-epoch, "reading_id")).alias("after"),
            max_by(point, struct(epoch, "reading_id")).alias("last"),
        )
    )
    overlap_steps = max_gap_seconds // step_seconds + 1
    primary_block, overlap_block = (
        floor((step + offset) / max(_STEPS_PER_STRETCH, overlap_steps))
        for offset in (0, overlap_steps)
    )
    lagged_df = (
        steps_df.withColumn("stretch", explode(sequence(primary_block, overlap_block)))
        .withColumn(
            "before",
            lag("last").over(Window.partitionBy("device_id", "stretch").orderBy(step)),
        )
        .filter(col("stretch") == primary_block)
    )

    before = col("before")
    after = col("after")
    grid_epoch = col("grid") * step_seconds
    gap = after["epoch"] - before["epoch"]
    can_interpolate = gap <= max_gap_seconds
    is_observed = after["epoch"] == grid_epoch
    first_step = when(
        can_interpolate, period_number(before["epoch"], step_seconds) + 1
    ).otherwise(step)
    interpolated = (
        before["temp_c"]
        + (after["temp_c"] - before["temp_c"]) * (grid_epoch - before["epoch"]) / gap
    )
    return (
        lagged_df.withColumn("grid", explode(sequence(first_step, step)))
        .filter(is_observed | can_interpolate)
        .select(
            "device_id",
            timestamp_seconds(grid_epoch).alias("grid_time"),
            snap_to_zero(
                when(is_observed, after["temp_c"]).otherwise(interpolated)
            ).alias("temp_c"),
            when(is_observed, 0.0).otherwise(gap).alias("gap_seconds"),
        )
    )
