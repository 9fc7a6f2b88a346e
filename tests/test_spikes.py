"""Tests for spike detection across many tasks. All readings are synthetic, including the invalid ones."""

import math
import random
import re
from statistics import fmean

import pytest

from isotherm.operators import keyed
from isotherm.operators.dealing import estimate_task_count
from isotherm.operators.spikes import find_spikes
from isotherm.runtime.frames import create_small_df
from isotherm.runtime.session import default_settings
from isotherm.runtime.workspace import materialize
from tests.building import START_EPOCH, values
from tests.comparing import physical_plan

SCHEMA = "reading_id bigint, device_id double, timestamp_epoch double, temp_c double"
ADVISORY_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

INCOMPLETE_ROWS = [
    (-1, None, START_EPOCH + 1.0, 90.0),
    (-2, 1.0, None, 90.0),
    (-3, 1.0, START_EPOCH + 1.0, None),
]
INCOMPLETE_ROWS += [
    (-4, math.nan, START_EPOCH + 1.0, 90.0),
    (-5, 1.0, 0.0, 90.0),
    (-6, 1.0, START_EPOCH + 1.0, math.inf),
]
DUPLICATE_TIMESTAMP_ROWS = [
    (5_000 + n, 1.0, START_EPOCH + 6_000.0, 20.0 + n % 9) for n in range(500)
]
BURST_ROWS = [
    (6_000 + n, 1.0, START_EPOCH + 6_590 + n / 16, 18.0 + n % 11) for n in range(500)
]


def history() -> list[tuple]:
    """Generate two days of readings, many on period boundaries, for two devices (one keyed as both 0.0 and -0.0)."""
    rng = random.Random(7)
    devices = [1.0, 1.0, 1.0, 0.0, -0.0]
    epochs = [START_EPOCH + 30.0 * rng.randrange(5_760) for _ in range(3_000)]
    rows = [
        (n, rng.choice(devices), epoch, rng.gauss(20, 4))
        for n, epoch in enumerate(epochs)
    ]
    return rows + rows[:100]


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with default_settings(spark, {ADVISORY_SIZE: "32k"}):
        yield


@pytest.fixture
def lookup_plans(monkeypatch) -> list[str]:
    plans = []

    def materialize_spy(df):
        plans.append(physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(keyed, "materialize", materialize_spy)
    return plans


def get_shuffled_columns(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#", columns)
        for columns in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]


@pytest.mark.parametrize(
    "more",
    [[], DUPLICATE_TIMESTAMP_ROWS, BURST_ROWS, DUPLICATE_TIMESTAMP_ROWS + BURST_ROWS],
    ids=["even", "resent", "burst", "both"],
)
def test_baselines_are_correct_across_tasks_with_duplicate_and_invalid_rows(
    spark, more
):
    rows, expected = history() + more, []
    for reading_id, device, epoch, temp_c in sorted(rows):
        baseline = [
            value
            for _, other_device, time, value in rows
            if other_device == device and epoch - 600 <= time < epoch
        ]
        if len(baseline) >= 3 and round(abs(temp_c - fmean(baseline)), 6) > 5:
            expected.append((reading_id, len(baseline), pytest.approx(fmean(baseline))))

    spikes_df = find_spikes(create_small_df(spark, rows + INCOMPLETE_ROWS, SCHEMA))
    assert values(spikes_df, "reading_id", "n_baseline", "baseline_temp_c") == expected


@pytest.mark.parametrize("rows", [[], INCOMPLETE_ROWS], ids=["empty", "unusable"])
def test_no_spikes_without_valid_readings(spark, rows):
    assert find_spikes(create_small_df(spark, rows, SCHEMA)).count() == 0


def test_baselines_shuffle_once_with_only_required_columns(spark, lookup_plans):
    find_spikes(create_small_df(spark, history(), SCHEMA))
    (plan,) = lookup_plans
    assert get_shuffled_columns(plan) == [
        ["device_id", "timestamp_epoch", "temp_c", "_task"]
    ]


def test_heavily_duplicated_timestamps_are_aggregated_before_shuffle(
    spark, lookup_plans
):
    find_spikes(create_small_df(spark, history() + DUPLICATE_TIMESTAMP_ROWS, SCHEMA))
    shuffles = get_shuffled_columns(lookup_plans[-1])
    assert shuffles
    assert not any("temp_c" in columns for columns in shuffles)


def test_task_count_scales_with_data_size(spark):
    assert [estimate_task_count(spark, size) for size in (0, 2**20, 2**30)] == [
        1,
        32,
        32 * 1_024,
    ]
