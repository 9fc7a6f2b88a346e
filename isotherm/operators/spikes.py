"""Detect readings that deviate sharply from their device's rolling mean.

The baseline is a sliding time window, which Spark would re-aggregate for every row. Bucketing time into
periods of the window's length turns it into a prefix of the reading's own period plus a suffix of the
previous one: two running sums, which cost one addition per row regardless of reading density.

A device's periods are assigned to tasks in multi-period blocks, so only a block's last period is sent to two tasks.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    try_divide,
    when,
    zeroifnull,
)

from isotherm.functions.numbers import snap_to_zero
from isotherm.functions.times import period_number
from isotherm.operators.dealing import ROW_BYTES, TASK_COLUMN, estimate_task_count
from isotherm.operators.keyed import lookup_join
from isotherm.operators.ordering import (
    BLOCK_COLUMN,
    Boundaries,
    compute_block_boundaries,
    with_block,
)
from isotherm.operators.selection import filter_temperature_readings
from isotherm.operators.series import temperature_aggregates
from isotherm.schema import READING_KEY

_TOTALS = ("n", "sum")
_DEVICE_PERIOD_KEYS = ("period", "device_id")


def _with_previous_period(epoch_totals: DataFrame, seconds: int) -> DataFrame:
    """Emit each row twice: in its own `period` with `own_` totals, and in the next with `carried_` totals.

    For an own entry, `at` is the start of its window. Ordered by `at`, its baseline is therefore the
    preceding own entries plus the following carried entries.
    """
    is_carried = col("is_carried")
    return epoch_totals.withColumn(
        "is_carried", explode(lit([False, True]))
    ).withColumns(
        {
            "period": period_number("timestamp_epoch", seconds)
            + is_carried.cast("int"),
            "at": col("timestamp_epoch") - when(is_carried, 0).otherwise(seconds),
            **{f"own_{name}": when(~is_carried, col(name)) for name in _TOTALS},
            **{f"carried_{name}": when(is_carried, col(name)) for name in _TOTALS},
        }
    )


def _baseline_total(name: str, keys: Sequence[str], order_by: Sequence[str]) -> Column:
    window = Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    prefix_sum = F.sum(f"own_{name}").over(window.orderBy(*order_by))
    suffix_sum = F.sum(f"carried_{name}").over(window.orderBy(*map(desc, order_by)))
    return zeroifnull(prefix_sum) + zeroifnull(suffix_sum)


def _find_skewed_periods(
    quantiles: Boundaries, num_blocks: int, seconds: int
) -> list[int]:
    """Return the periods whose distinct epoch quantiles span at least 1% of all readings."""
    quantiles_per_period = Counter(int(epoch // seconds) for epoch in quantiles)
    return [
        period
        for period, count in quantiles_per_period.items()
        if count - 1 >= num_blocks / 100
    ]


def _aggregate_duplicates(series: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the duplicates of each measurement into one row."""
    return series.groupBy(*READING_KEY, *keys).agg(*temperature_aggregates())


def _round_robin_task_id(num_tasks: int) -> Column:
    """Assign a device's blocks to tasks round-robin, spreading a high-volume device across all tasks."""
    return pmod(
        F.hash("device_id").cast("long") + col(BLOCK_COLUMN), lit(num_tasks)
    ).cast("int")


def _distribute_to_tasks(
    df: DataFrame, seconds: int, boundaries: Boundaries, num_tasks: int
) -> DataFrame:
    """Repartition each row to the task of its own entry, and also to that of its carried entry if different."""
    task_id = _round_robin_task_id(num_tasks)
    own = with_block(
        df.withColumn("at", col("timestamp_epoch") - seconds), "at", boundaries
    )
    carried = with_block(
        own.select(*df.columns, task_id.alias("own_task")),
        "timestamp_epoch",
        boundaries,
    )
    target_task = explode(array_distinct(array("own_task", task_id)))
    return carried.select(*df.columns, target_task.alias(TASK_COLUMN)).repartitionById(
        num_tasks, TASK_COLUMN
    )


def _compute_baselines(series: DataFrame, seconds: int) -> DataFrame:
    """Return `low` and `high` per device and epoch, with the `n` and `sum` of the readings in its baseline.

    Duplicate measurements are aggregated first. Blocks align with period boundaries, except that a skewed period
    is split so that no task gets a whole burst. Each of its blocks then adds the other blocks' contributions.
    """
    row_count = series.count()
    own_period = period_number("timestamp_epoch", seconds)
    num_tasks = estimate_task_count(
        series.sparkSession, 2 * row_count * ROW_BYTES
    )  # Two entries per reading.
    num_blocks = max(num_tasks, 100)
    quantiles = compute_block_boundaries(
        series, "timestamp_epoch", num_blocks, row_count
    )
    skewed_periods = _find_skewed_periods(quantiles, num_blocks, seconds)
    skew_boundaries = (
        compute_block_boundaries(
            series.filter(own_period.isin(skewed_periods)), "timestamp_epoch"
        )
        if skewed_periods
        else []
    )
    period_boundaries = (epoch // seconds * seconds for epoch in quantiles)
    boundaries = sorted(
        {
            *period_boundaries,
            *skew_boundaries,
            *(boundary - seconds for boundary in skew_boundaries),
        }
    )

    def build_entries(epoch_totals: DataFrame) -> DataFrame:
        return with_block(
            _with_previous_period(epoch_totals, seconds), "at", boundaries
        )

    if len(quantiles) < num_blocks - 1:
        # A single epoch fills a whole block and cannot be split, so pre-aggregate its duplicates map-side.
        epoch_totals = _distribute_to_tasks(
            _aggregate_duplicates(series), seconds, boundaries, num_tasks
        )
    else:
        epoch_totals = _aggregate_duplicates(
            _distribute_to_tasks(series, seconds, boundaries, num_tasks), TASK_COLUMN
        )
    entries = build_entries(epoch_totals).filter(
        col(TASK_COLUMN) == _round_robin_task_id(num_tasks)
    )
    block_keys = (*_DEVICE_PERIOD_KEYS, BLOCK_COLUMN)

    block_totals = {
        name: _baseline_total(name, (*block_keys, TASK_COLUMN), ["at", "is_carried"])
        for name in _TOTALS
    }
    baselines = entries.withColumns(block_totals).filter(~col("is_carried"))
    if not skewed_periods:
        return baselines

    readings_near_skew = series.filter(
        own_period.isin(
            [period + offset for period in skewed_periods for offset in (-1, 0, 1)]
        )
    )
    is_split_period = col("period").isin(skewed_periods) | (col("period") - 1).isin(
        skewed_periods
    )
    sums = (
        F.sum(f"{prefix}_{name}").alias(f"{prefix}_{name}")
        for prefix in ("own", "carried")
        for name in _TOTALS
    )
    other_block_totals = (
        build_entries(_aggregate_duplicates(readings_near_skew))
        .filter(is_split_period)
        .groupBy(*block_keys)
        .agg(*sums)
        .select(
            *block_keys,
            *(
                _baseline_total(name, _DEVICE_PERIOD_KEYS, [BLOCK_COLUMN]).alias(
                    f"other_{name}"
                )
                for name in _TOTALS
            ),
        )
    )
    return lookup_join(baselines, other_block_totals, block_keys, "left").withColumns(
        {name: col(name) + zeroifnull(f"other_{name}") for name in _TOTALS}
    )


def find_spikes(
    readings: DataFrame,
    seconds: int = 600,
    threshold_c: float = 5.0,
    min_baseline: int = 3,
) -> DataFrame:
    """Return readings more than `threshold_c` from their device's mean over the preceding `seconds`.

    The window includes its start and excludes readings at the current reading's epoch.
    """
    series = filter_temperature_readings(readings).select(
        "reading_id", *READING_KEY, "temp_c"
    )
    mean = col("mean")
    baselines = _compute_baselines(series, seconds).withColumn(
        "mean", try_divide("sum", "n")
    )
    max_deviation = greatest(col("high") - mean, mean - col("low"))
    spike_epochs = baselines.filter(
        (col("n") >= min_baseline) & (max_deviation > threshold_c)
    )
    candidates = lookup_join(
        series,
        spike_epochs.select(*READING_KEY, col("n").alias("n_baseline"), mean),
        READING_KEY,
    )
    # Round to six decimals so floating-point error cannot flag a deviation exactly at the threshold.
    return candidates.filter(
        F.round(F.abs(col("temp_c") - mean), 6) > threshold_c
    ).select(
        "reading_id",
        "device_id",
        "temp_c",
        "n_baseline",
        snap_to_zero(mean).alias("baseline_temp_c"),
    )
