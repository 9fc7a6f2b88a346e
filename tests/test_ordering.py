"""Tests that block-wise operators match plain Python over globally sorted data."""

import math
import random
from fractions import Fraction
from itertools import accumulate, groupby
from statistics import fmean

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count

from isotherm.operators import series
from isotherm.operators.keyed import latest_per_key, lookup_join
from isotherm.operators.ordering import (
    BLOCK_COLUMN,
    exact_quantile,
    with_block,
    with_preceding_max,
    with_lags,
    with_row_number,
)
from isotherm.operators.spikes import find_spikes
from isotherm.operators.traffic import find_offset_gaps
from isotherm.runtime.frames import create_small_df
from tests.building import (
    START_EPOCH,
    utc_timestamp,
    make_reading,
    make_readings_df,
    naive_timestamp,
    values,
)

# Block boundaries are computed on doubles, and distinct ids above 2^53 can round to the same double.
IDS_STRATEGY = st.lists(
    st.integers(-50, 50) | st.integers(2**62, 2**62 + 3_000), unique=True, max_size=150
)
few_examples = settings(max_examples=8, deadline=None, derandomize=True)


@few_examples
@given(IDS_STRATEGY, st.none() | st.integers(0, 100))
@example([2**62 + 100 * n for n in range(90)], 41)
@example([-(2**63), 0, 2**63 - 1], 2)
def test_row_numbers(spark, ids, limit):
    numbered_df = with_row_number(
        create_small_df(spark, [(n,) for n in ids], "id bigint"), "id", "row_no", limit
    )
    assert (
        values(numbered_df, "row_no", "id") == list(enumerate(sorted(ids), 1))[:limit]
    )


@few_examples
@given(IDS_STRATEGY, st.randoms())
def test_preceding_max(spark, ids, rng):
    rows = [(n, float(rng.randrange(-99, 99))) for n in sorted(ids)]
    result_df = with_preceding_max(
        create_small_df(spark, rows[::-1], "id bigint, value double"),
        "id",
        "value",
        "earlier",
    )
    assert values(result_df, "id", "earlier") == list(
        zip(sorted(ids), [None, *accumulate((v for _, v in rows), max)])
    )


@pytest.mark.parametrize("depth", [1, 3])
@pytest.mark.parametrize("size", [2, 60, 900])
def test_lags_cross_block_boundaries(spark, depth, size):
    rng = random.Random(size)
    rows = [(rng.choice("aaaaaaabbc"), n) for n in rng.sample(range(10_000), size)]
    result_df = with_lags(
        create_small_df(spark, rows, "key string, id int"), ["key"], "id", "id", depth
    )
    expected = []
    for key, group in groupby(sorted(rows), lambda row: row[0]):
        ids = [None] * depth + [n for _, n in group]
        expected += [
            (key, *reversed(ids[start : start + depth + 1]))
            for start in range(len(ids) - depth)
        ]
    assert values(result_df) == expected


def test_blocks_are_balanced_on_skewed_data(spark):
    skewed_df = spark.range(64_000).selectExpr(
        "if(id < 10, id * 1000000000000000, id) AS id"
    )
    assert (
        max(values(with_block(skewed_df, "id").groupBy(BLOCK_COLUMN).count(), "count"))
        < 64_000 / 16
    )


@pytest.mark.parametrize(
    "share",
    [Fraction(0), Fraction(1, 3), Fraction(1, 2), Fraction(95, 100), Fraction(1)],
)
def test_exact_quantile_with_ties_and_several_passes(spark, share):
    rng = random.Random(3)
    numbers = [rng.expovariate(1) for _ in range(40_000)] + [0.7] * 20_000 + [math.inf]
    df = create_small_df(spark, [(number,) for number in numbers], "value double")
    expected = sorted(numbers)[max(math.ceil(share * len(numbers)), 1) - 1]
    assert exact_quantile(df, "value", share, max_sorted_rows=5) == expected
    assert exact_quantile(df, "value", share) == expected


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    df = create_small_df(
        spark,
        [(0.0, 1, 5.0, "old"), (-0.0, 2, None, "new")],
        "key double, id int, a double, b string",
    )
    assert values(latest_per_key(df, ["key"], "id", count("*"))) == [
        (0.0, 2, None, "new", 2)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_above_broadcast_limit_matches_plain_join(spark, how):
    df = spark.range(50).withColumn("key", col("id") % 7)
    lookup_df = spark.range(3).select(
        col("id").alias("key"), (col("id") * 10).alias("found")
    )
    joined_df = lookup_join(df, lookup_df, ["key"], how, max_broadcast_rows=0)
    assert values(joined_df) == values(df.join(lookup_df, "key", how))


def test_finds_offset_gaps_within_and_across_bitmap_words(spark):
    missing_ranges = [
        (-65, -65),
        (0, 0),
        (63, 64),
        (100, 101),
        (103, 103),
        (320, 447),
        (511, 2**40),
    ]
    offsets = [
        n
        for n in [*range(-200, 600), 2**40 + 1]
        if not any(first <= n <= last for first, last in missing_ranges)
    ]
    rows = [(0, n, utc_timestamp()) for n in offsets] + [
        (0, 102, utc_timestamp(9)),
        (1, 7, utc_timestamp()),
        (1, 8, utc_timestamp()),
    ]
    gaps_df = find_offset_gaps(
        create_small_df(
            spark, rows, "partition_no int, offset_no bigint, sent_at timestamp"
        )
    )
    assert values(gaps_df) == [
        (0, first, last, last - first + 1, naive_timestamp())
        for first, last in missing_ranges
    ]


def test_spike_baseline_window_includes_start_and_excludes_end(spark):
    history = [
        make_reading(-600.01, 99),
        make_reading(-600, 10),
        make_reading(-599, 20),
        make_reading(-0.01, 30),
    ]
    current = [
        make_reading(0, 25.0),
        make_reading(0, 25.1),
        make_reading(0, 14.9),
        make_reading(0, 50, device=2),
    ]
    spikes_df = find_spikes(make_readings_df(spark, current + history)).filter(
        col("reading_id") < len(current)
    )
    assert values(spikes_df, "reading_id", "n_baseline", "baseline_temp_c") == [
        (1, 3, 20.0),
        (2, 3, 20.0),
    ]


def test_outlier_outside_window_does_not_affect_baseline_precision(spark):
    readings = [
        make_reading(1, 1e300),
        *(make_reading(seconds, 0.1) for seconds in (2, 3, 4)),
        make_reading(602, 9),
    ]
    spikes_df = find_spikes(make_readings_df(spark, readings)).filter(
        col("reading_id") == 4
    )
    assert values(spikes_df, "baseline_temp_c") == [pytest.approx(0.1)]


@pytest.mark.parametrize("burst", [(100, 103), (590, 610), (0, 1_800)])
def test_baselines_are_correct_when_burst_spans_blocks(spark, burst):
    rng = random.Random(4)
    ticks = [rng.randrange(64 * burst[0], 64 * burst[1]) for _ in range(600)]
    ticks += [
        tick + 64 * rng.choice([-600, 600, 599, 601, 1_200]) for tick in ticks[:300]
    ]
    rows = [(tick / 64, rng.gauss(20, 4), rng.choice([1, 1, 1, 2])) for tick in ticks]
    expected = []
    for reading_id, (seconds, temp_c, device) in enumerate(rows):
        baseline = [
            value
            for time, value, other_device in rows
            if other_device == device and seconds - 600 <= time < seconds
        ]
        if len(baseline) >= 3 and abs(temp_c - fmean(baseline)) > 5:
            expected.append((reading_id, len(baseline), pytest.approx(fmean(baseline))))

    spikes_df = find_spikes(
        make_readings_df(spark, [make_reading(*row) for row in rows])
    )
    assert values(spikes_df, "reading_id", "n_baseline", "baseline_temp_c") == expected


@pytest.mark.parametrize("seed", [1, 2])
def test_stuck_runs_are_merged_across_blocks(spark, seed):
    rng = random.Random(seed)
    lengths = [rng.choice([1, 1, 2, 4, 5, 6, 150]) for _ in range(60)]
    temperatures = [
        float(run % 2) for run, length in enumerate(lengths) for _ in range(length)
    ]
    readings = [
        make_reading(seconds, temp_c) for seconds, temp_c in enumerate(temperatures)
    ]
    starts = [0, *accumulate(lengths)]
    expected = [
        (START_EPOCH + start, START_EPOCH + start + n - 1, n)
        for start, n in zip(starts, lengths)
        if n >= 5
    ]
    runs_df = series.find_stuck_runs(make_readings_df(spark, readings), min_rows=5)
    assert values(runs_df, "first_epoch", "last_epoch", "n_rows") == expected
