"""Test reports on small synthetic datasets against hand-computed results, mostly at boundary conditions."""

import hashlib
import json
import math

import pytest

from isotherm.functions.times import DAY, HOUR
from isotherm.plans.catalogue import get_all_plans
from isotherm.schema import READING_FIELDS
from isotherm.sources.archive import SCHEMAS
from isotherm.sources.keyed_table import KeyedTable
from tests.building import (
    HEADER,
    START_EPOCH,
    csv_line,
    utc_timestamp,
    make_message_rows,
    make_reading,
    naive_timestamp,
    values,
    write_table,
)


def make_constant_model(model_id: int, prediction: float, saved: float = 0) -> tuple:
    return model_id, utc_timestamp(saved), prediction, 0.0, 0.0, 0.0


def stored(*rows: tuple) -> list[tuple]:
    """Build stored prediction rows from (event second, insertion second, batch ID, actual, predicted) tuples."""
    return [
        (
            row_id,
            utc_timestamp(event_time),
            *temps,
            batch_id,
            utc_timestamp(inserted_at),
        )
        for row_id, (event_time, inserted_at, batch_id, *temps) in enumerate(rows)
    ]


def make_csv_line_rows(*readings: dict) -> list[tuple]:
    return [
        (line_number, "export.csv", line_number, text)
        for line_number, text in enumerate([HEADER, *map(csv_line, readings)], 1)
    ]


@pytest.fixture
def report(spark, tmp_path):
    """Run a plan against an archive containing only the given rows."""

    def run_plan(name: str, *columns: str, readings=(), messages=(), **tables) -> list:
        tables["readings"] = [
            (reading_id, *map(reading.get, READING_FIELDS))
            for reading_id, reading in enumerate(readings)
        ]
        tables["topic_messages"] = make_message_rows(messages)
        for table in SCHEMAS:
            write_table(tmp_path / f"{table}.parquet", table, tables.get(table, []))
        return values(get_all_plans()[name](spark, str(tmp_path)), *columns)

    return run_plan


def test_fahrenheit_drift_includes_large_gaps_and_excludes_unit_errors(report):
    drifting_readings = [
        make_reading(day * DAY, 20, 1, temp_f=68 + 1.8 * day) for day in range(21)
    ]
    valid_readings = [make_reading(day * DAY, 20, 2) for day in range(3)]
    wrong_unit_readings = [
        make_reading(DAY, 68, 2, temp_f=20.0),
        make_reading(2 * DAY, 20, 2, temp_f=20.0),
    ]
    assert report(
        "fahrenheit_drift_by_device",
        readings=[
            *drifting_readings,
            *valid_readings,
            *wrong_unit_readings,
            make_reading(0, 20, 3),
        ],
    ) == [
        pytest.approx((1, 21, 0, 0, 20, 1, 20, True)),
        pytest.approx((2, 5, 1, 1, 2, 0, 0, False)),
    ]


ATTEMPTS = stored(
    *(
        (0, inserted_at, batch_id, float(inserted_at), 0.0)
        for inserted_at, batch_id in [(1, 7), (2, 7), (2, 7), (3, 7), (2, 8)]
    )
)


def test_retried_batches_counts_rows_from_earlier_attempts_as_surplus(report):
    assert report("retried_batches", stored_predictions=ATTEMPTS) == [
        (7, 3, naive_timestamp(1), naive_timestamp(3), 4, 3)
    ]


def test_replay_delivers_batch_once_per_attempt(report, monkeypatch):
    deliveries = []
    original_replace_groups = KeyedTable.replace_groups

    def record_delivery(table, df):
        deliveries.append(values(df, "batch_id", "actual_temp_c"))
        original_replace_groups(table, df)

    monkeypatch.setattr(KeyedTable, "replace_groups", record_delivery)
    assert report(
        "replay_safe_append", "batch_id", "actual_temp_c", stored_predictions=ATTEMPTS
    ) == [(7, 3), (8, 2)]
    assert deliveries == [[(7, 1), (8, 2)], [(7, 2), (7, 2)], [(7, 3)]]


def test_lookback_lower_bound_is_exclusive(report):
    rows = stored(
        (1_200, 1_200, 0, 0.0, 0.0),
        *((second, 1_300, 1, 0.0, 0.0) for second in (1_200, 1_141, 1_140, 600)),
    )
    tradeoff = report(
        "lookback_tradeoff", stored_predictions=rows, sync_cursor=[(utc_timestamp(0),)]
    )
    assert tradeoff[:4] == [(0, 0, 4), (1, 2, 2), (10, 3, 1), (60, 4, 0)]


def test_index_reconciliation_matches_nan_to_nan_but_not_null(report):
    rows = stored(*((60 * minute, 0, 0, math.nan, 1.0) for minute in (0, 0, 1, 2)))
    documents = [
        (f"2023-12-04T00:0{minute}:00.000Z", utc_timestamp(60 * minute), actual, 1.0)
        for minute, actual in [(0, math.nan), (1, None), (3, 5.0)]
    ]
    result = report(
        "reconcile_index", stored_predictions=rows, index_documents=documents
    )
    assert [row[1:] for row in result] == [
        (2, "current"),
        (1, "stale"),
        (1, "missing"),
        (0, "orphan"),
    ]


def test_model_takes_effect_at_its_save_timestamp(report):
    models = [
        make_constant_model(1, 10.0, saved=1),
        make_constant_model(2, 20.0, saved=3),
    ]
    columns = "message_id", "model_id", "predicted_temp_c"
    predictions = report(
        "score_with_model_in_force",
        *columns,
        messages=[make_reading()] * 4,
        saved_models=models,
    )
    assert predictions == [(0, None, None), (1, 1, 10), (2, 1, 10), (3, 2, 20)]


def test_profile_counts_null_nan_and_infinity_separately(report):
    readings = [
        make_reading() | {"temp_c": value}
        for value in (1.0, 1.0, 5.0, 5.0, None, math.nan, math.inf, -math.inf)
    ]
    assert ("temp_c", 8, 1, 1, 2, 2, 1, 5, 3, pytest.approx(2)) in report(
        "profile_readings", readings=readings
    )


def test_dedupe_keeps_last_record_and_flags_only_finite_conflicts(report):
    readings = [
        make_reading(0, 20),
        make_reading(0, 21),
        make_reading(1, math.nan),
        make_reading(1, 20),
        make_reading(0.01, 20),
    ]
    deduplicated_rows = report(
        "dedupe_readings", "reading_id", "n_copies", "conflicting", readings=readings
    )
    assert deduplicated_rows == [(1, 2, True), (3, 2, False), (4, 1, False)]


def test_unit_mismatch_excludes_gap_equal_to_tolerance(report):
    readings = [
        make_reading(0, temp_c, temp_f=32.0) for temp_c in (0.25, -0.25, 0.5, math.inf)
    ]
    assert report(
        "unit_mismatch_readings", "reading_id", "gap_c", readings=readings
    ) == [(2, -0.5)]


def test_date_order_is_not_inferred_when_day_equals_month(report):
    date_variants = [
        make_reading(0, 20, 2, timestamp_utc="12/4/2023 0:00"),
        make_reading(0, 20, 3, timestamp_utc="4/12/2023 0:01"),
    ]
    assert report(
        "date_order_by_device",
        readings=[make_reading(59), *date_variants, make_reading(8 * DAY, 20, 3)],
    ) == [
        (1, 1, 0, 0, 0, "day_first"),
        (2, 0, 1, 0, 0, "month_first"),
        (3, 0, 0, 1, 1, "unknown"),
    ]


def test_ingest_outcomes_count_only_first_failed_check_per_message(report):
    messages = [
        None,
        "x",
        make_reading(timestamp_utc="x", temp_f=None),
        make_reading(timestamp_utc="x"),
        make_reading(),
    ]
    columns = "n_messages", "n_unreadable", "n_incomplete", "n_bad_time", "n_accepted"
    assert report("ingest_outcomes_by_day", *columns, messages=messages) == [
        (5, 2, 1, 1, 1)
    ]


def test_slash_repair_recovers_double_escaped_message_and_rewrites_arbitrary_bytes(
    report,
):
    valid_json = json.dumps(make_reading())
    messages = [
        valid_json,
        valid_json.replace("/", "\\/"),
        valid_json.replace("/", "\\\\/"),
        b"\xff\\/\xe2\\/",
        b"",
        None,
    ]
    assert [row[1:] for row in report("slash_repair_by_day", messages=messages)] == [
        (6, 3, 6, 2, 3, 1)
    ]


def test_index_keys_collide_across_devices_in_same_minute(report):
    messages = [
        make_reading(0),
        make_reading(0),
        make_reading(59),
        make_reading(0, device=2),
        make_reading(60),
    ]
    assert [row[1:] for row in report("index_key_loss_by_day", messages=messages)] == [
        (5, 2, 4, 3)
    ]


def test_recovers_only_messages_whose_timestamp_does_not_match_epoch_minute(report):
    messages = [
        make_reading(59.9),
        make_reading(60, timestamp_utc="4/12/2023 0:00"),
        make_reading(125, timestamp_utc=None),
    ]
    columns = "message_id", "cause", "timestamp"
    assert report(
        "recover_bad_time_messages",
        *columns,
        messages=messages,
        saved_models=[make_constant_model(1, 0.0)],
    ) == [
        (1, "misdated", naive_timestamp(60)),
        (2, "dropped", naive_timestamp(120)),
    ]


def test_replay_reconciliation_reports_only_count_mismatches(report):
    replay_lines = make_csv_line_rows(make_reading(0), make_reading(1), make_reading(2))
    messages = [make_reading(0), make_reading(2), make_reading(2), make_reading(3)]
    mismatched_epochs = report(
        "reconcile_replay_with_topic",
        "timestamp_epoch",
        replay_lines=replay_lines,
        messages=messages,
    )
    assert mismatched_epochs == [START_EPOCH + 1, START_EPOCH + 2, START_EPOCH + 3]


def test_hourly_rmse_excludes_non_finite_values(report):
    rows = stored(
        (0, 0, 0, 10.0, 11.0),
        (HOUR - 1, 0, 0, 10.0, 3.0),
        (1, 0, 0, math.nan, 3.0),
        (HOUR, 0, 0, 1.0, 3.0),
    )
    assert report("prediction_error_by_hour", "rmse", stored_predictions=rows) == [2, 5]


def test_per_device_rmse_with_constant_model(report):
    readings = [make_reading(0, 19), make_reading(1, 27), make_reading(0, 18, 2)]
    errors = report(
        "prediction_error_by_device",
        "rmse",
        readings=readings,
        saved_models=[make_constant_model(1, 20.0)],
    )
    assert errors == [2, 5]


def test_regularization_shrinks_imputed_value(report):
    """With a label standard deviation of 1, a regularization parameter of 0.1 divides the slope by 1.1."""
    readings = [
        make_reading(0, 19),
        make_reading(0, 21),
        make_reading(0, 31) | {"temp_c": None},
    ]
    assert report("impute_missing_celsius", readings=readings)[-1][-1] == pytest.approx(
        30
    )


def make_holdout_readings() -> list[dict]:
    """Build readings that differ only in temperature: equal counts of 19 and 21 for training, 31 for testing."""
    train_mask = [
        int(hashlib.md5(str(reading_id).encode()).hexdigest()[:8], 16) % 100 < 90
        for reading_id in range(30)
    ]
    train_temps = iter([19, 21] * (sum(train_mask) // 2))
    return [
        make_reading(0, next(train_temps, math.nan) if is_train else 31)
        for is_train in train_mask
    ]


def test_holdout_rows_are_excluded_from_training(report):
    rmse_by_split = dict(
        report("holdout_error", "split", "rmse", readings=make_holdout_readings())
    )
    assert rmse_by_split == pytest.approx({"train": 1 / 11, "test": 1})


def test_model_without_fahrenheit_feature_predicts_mean(report):
    rmse_by_features = dict(
        report(
            "feature_ablation",
            "features",
            "test_rmse",
            readings=make_holdout_readings(),
        )
    )
    assert rmse_by_features == pytest.approx(
        {features: 1 if "temp_f" in features else 11 for features in rmse_by_features}
    )
    assert len(rmse_by_features) == 8


def test_feature_drift_is_total_variation_distance_over_bins(report):
    training_lines = make_csv_line_rows(
        make_reading(temp_f=60.0), make_reading(temp_f=65.0)
    )
    messages = [
        make_reading(temp_f=64.9),
        make_reading(temp_f=60.0),
        make_reading(temp_f=69.9),
        make_reading(device=2, temp_f=70.0),
    ]
    daily_drift = report(
        "feature_drift_by_day",
        "n_rows",
        "n_unseen",
        "distance",
        training_lines=training_lines,
        messages=messages,
    )
    assert daily_drift == [(4, 1, 0.25)]


def test_backtest_trains_only_on_earlier_days(report):
    readings = [make_reading(DAY - 1, 19), make_reading(DAY - 1, 21)] * 50 + [
        make_reading(DAY, 31)
    ]
    assert report("walk_forward_backtest", "n_train", "rmse", readings=readings) == [
        pytest.approx((100, 1))
    ]


def test_resampling_interpolates_only_gaps_up_to_30_minutes(report, monkeypatch):
    monkeypatch.setattr("isotherm.operators.series._STEPS_PER_STRETCH", 1)
    points = [
        (-150, 0),
        (1_650, 99),
        (1_650, 18),
        (3_450.5, 5),
        (6_000, 7),
        (6_000.5, 8),
        (9_000, 9),
    ]
    readings = [make_reading(*point) for point in points]
    assert report(
        "resample_device_series",
        "grid_time",
        "temp_c",
        "gap_seconds",
        readings=readings,
    ) == [
        *((naive_timestamp(300 * step), 1.5 + 3 * step, 1_800) for step in range(6)),
        (naive_timestamp(6_000), 7, 0),
        (naive_timestamp(9_000), 9, 0),
    ]


def test_calibration_curve_is_monotonic_and_clamps_out_of_range_inputs(report):
    points = [(10.0, -4), (20.0, 6), (20.0, 6), (30.0, 0), (40.0, 8), (math.inf, 0)]
    readings = [make_reading(0, temp_c, temp_f=temp_f) for temp_f, temp_c in points]
    messages = [
        make_reading(temp_f=temp_f) for temp_f in (-math.inf, 15.0, 25.0, 35.0, 99.0)
    ] + ["junk"]
    predictions = report(
        "stream_score_any_model",
        "message_id",
        "predicted_temp_c",
        readings=readings,
        messages=messages,
    )
    assert predictions == [(0, -4), (1, 0), (2, 4), (3, 6), (4, 8)]


def test_scoring_returns_no_predictions_without_calibration_readings(report):
    assert report("stream_score_any_model", messages=[make_reading()]) == []


@pytest.mark.parametrize("name", ["csv_to_index_end_to_end", "live_replay_score_sync"])
def test_replay_drops_only_records_with_malformed_or_infinite_fields(report, name):
    replay_lines = make_csv_line_rows(
        make_reading(60),
        make_reading(120, temp_f="ERR"),
        make_reading(180, temp_f="Infinity"),
        make_reading(240),
    )
    tables = {
        "training_lines": make_csv_line_rows(make_reading(0, 19), make_reading(0, 21)),
        "saved_models": [make_constant_model(1, 0.0)],
    }
    assert report(name, "timestamp", replay_lines=replay_lines, **tables) == [
        naive_timestamp(60),
        naive_timestamp(240),
    ]
