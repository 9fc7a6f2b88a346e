"""Check approximate and nondeterministic plans against error bounds, brute-force results or holdout accuracy."""

import numpy as np
import pandas as pd
import pytest

from isotherm.operators.sketches import find_heavy_hitters
from isotherm.plans.catalogue import get_all_plans, expand_sql, get_plan_sql
from isotherm.schema import FEATURES, NUMERIC_FIELDS
from tests.brute_force import (
    assert_clusters_converged,
    huber_loss,
    min_huber_loss,
    fit_ridge_predictor,
    fit_isotonic_curve,
)
from tests.comparing import assert_same_rows, run_sql, to_arrow_table

PLANS = get_all_plans()


@pytest.fixture(params=["archive", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def result(spark, data_dir: str, name: str) -> pd.DataFrame:
    pdf = to_arrow_table(PLANS[name](spark, data_dir)).to_pandas()
    assert len(pdf) > 0
    return pdf


def sql(data_dir: str, statement: str) -> pd.DataFrame:
    return to_arrow_table(run_sql(data_dir, expand_sql(statement))).to_pandas()


def rmse(errors: pd.Series) -> float:
    return float(np.sqrt((errors**2).mean(skipna=False)))


@pytest.mark.parametrize(
    ("name", "statement", "shares", "rank_error"),
    [
        (
            "approx_temperature_quantiles",
            "SELECT device_id AS key, temp_c AS value FROM readings WHERE {{is_in_series}}",
            [0.05, 0.5, 0.95],
            0.005,
        ),
        (
            "approx_error_quantiles",
            "SELECT timestamp::DATE AS key, abs_error AS value FROM {{predictions}} WHERE is_finite",
            [0.5, 0.9, 0.99],
            0.001,
        ),
        (
            "approx_prediction_delay",
            "SELECT date_trunc('hour', inserted_at) AS key, "
            "(epoch_us(inserted_at) - epoch_us(timestamp)) / 1e6 AS value FROM {{predictions}}",
            [0.5, 0.95, 0.99],
            0.0025,
        ),
    ],
)
def test_quantiles_are_within_rank_error(
    spark, data_dir, name, statement, shares, rank_error
):
    groups = {
        key: group["value"] for key, group in sql(data_dir, statement).groupby("key")
    }
    estimated = result(spark, data_dir, name)
    assert sorted(estimated.iloc[:, 0]) == sorted(groups)
    for key, n_rows, *estimates in estimated.itertuples(index=False):
        assert n_rows == len(groups[key])
        assert estimates == sorted(estimates)
        for probability, estimate in zip(shares, estimates, strict=True):
            assert (groups[key] == estimate).any()
            assert (groups[key] < estimate).sum() <= (
                probability + rank_error
            ) * n_rows + 1
            assert (groups[key] <= estimate).sum() >= (
                probability - rank_error
            ) * n_rows - 1


def test_approx_active_devices_are_close_to_exact_counts(spark, data_dir):
    readings = sql(
        data_dir,
        "SELECT {{epoch_time}}::DATE AS day, device_id, timestamp_epoch FROM readings "
        "WHERE {{is_timed}} AND isfinite(device_id)",
    )
    estimated = result(spark, data_dir, "approx_active_devices")
    assert sorted(estimated.event_date) == sorted(set(readings.day))
    for row in estimated.itertuples():
        day_rows = readings[readings.day == row.event_date]
        week_rows = readings[
            readings.day.between(row.event_date - pd.Timedelta(days=6), row.event_date)
        ]
        assert row.n_rows == len(day_rows)
        assert [row.devices, row.devices_7d, row.distinct_readings] == pytest.approx(
            [
                day_rows.device_id.nunique(),
                week_rows.device_id.nunique(),
                len(day_rows.drop_duplicates()),
            ],
            rel=0.03,
        )


def test_heavy_hitters_include_frequent_devices_and_exclude_rare_devices(
    spark, data_dir
):
    messages = sql(
        data_dir, "SELECT device_id FROM {{decoded_messages}} WHERE isfinite(device_id)"
    )
    counts = messages.device_id.value_counts()
    total = counts.sum()
    actual = result(spark, data_dir, "approx_heavy_devices").set_index("device_id")
    assert (
        set(counts[counts >= 0.01 * total].index)
        <= set(actual.index)
        <= set(counts[counts >= 0.005 * total].index)
    )
    assert (actual.n_total == total).all()
    assert (actual.n_estimated - counts[actual.index]).abs().max() <= 0.0005 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 1000 < 10 THEN -1 WHEN id % 1000 < 14 THEN -2 ELSE id END AS value"
    (row,) = find_heavy_hitters(
        spark.range(0, 600_000, 1, 6).selectExpr(value_expr), "value", share=0.01
    ).collect()
    assert (row.value, row.n_total) == (-1, 600_000)
    assert row.n_estimated == pytest.approx(6_000, abs=300)


def test_training_job_fits_only_on_training_split(spark, data_dir):
    result_df = PLANS["train_model"](spark, data_dir, seed=1)
    valid_records_sql = expand_sql(
        "SELECT timestamp_epoch, temp_f, temp_c, device_id FROM {{csv_readings}} "
        "WHERE source = 'training_lines' AND {{is_finite_reading}}"
    )
    assert_same_rows(
        result_df.select(*NUMERIC_FIELDS), run_sql(data_dir, valid_records_sql)
    )

    records = result_df.toPandas()
    train = records[records.split == "train"]
    test = records[records.split == "test"]
    assert len(train) + len(test) == len(records)
    assert len(train) / len(records) == pytest.approx(0.9, abs=0.04)
    np.testing.assert_allclose(
        records.prediction, fit_ridge_predictor(train)(records), atol=1e-8
    )
    np.testing.assert_allclose(records.test_rmse, rmse(test.prediction - test.temp_c))


def test_pipeline_indexes_one_scored_record_per_minute(spark, data_dir):
    sql_prefix = "SELECT * EXCLUDE fields FROM {{csv_readings}} WHERE source = "
    train = sql(data_dir, sql_prefix + "'training_lines' AND {{is_finite_reading}}")
    scored = sql(
        data_dir,
        sql_prefix
        + "'replay_lines' AND {{is_finite_reading}} AND timestamp IS NOT NULL",
    )
    scored["prediction"] = fit_ridge_predictor(train)(scored)

    index = result(spark, data_dir, "csv_to_index_end_to_end")
    assert index.timestamp.is_unique
    assert (
        dict(zip(index.timestamp, index.n_predictions))
        == scored.timestamp.value_counts().to_dict()
    )
    joined = scored.merge(index, on="timestamp")
    is_match = (joined.temp_c == joined.actual_temp_c) & np.isclose(
        joined.prediction, joined.predicted_temp_c, rtol=0
    )
    assert set(joined[is_match].timestamp) == set(index.timestamp)


def test_live_pipeline_indexes_scored_minutes_after_cursor_and_preserves_other_documents(
    spark, data_dir
):
    scored = sql(
        data_dir,
        "SELECT timestamp, temp_c AS actual_temp_c, {{prediction}} AS predicted_temp_c "
        "FROM {{csv_readings}}, {{current_model}} "
        "WHERE source = 'replay_lines' AND {{is_finite_reading}} AND timestamp > {{saved_cursor}}",
    )
    existing_docs = sql(data_dir, "SELECT * EXCLUDE doc_id FROM {{documents}}")
    candidates = pd.concat(
        [scored, existing_docs[~existing_docs.timestamp.isin(scored.timestamp)]]
    ).drop_duplicates()
    index = result(spark, data_dir, "live_replay_score_sync")
    assert sorted(index.timestamp) == sorted(set(candidates.timestamp))
    assert len(index.merge(candidates)) == len(index)


def test_calibration_curve_matches_brute_force(spark, data_dir):
    curve = fit_isotonic_curve(
        sql(
            data_dir,
            "SELECT * FROM readings WHERE isfinite(temp_f) AND isfinite(temp_c)",
        )
    )
    accepted = sql(
        data_dir,
        "SELECT message_id, temp_f FROM {{accepted_messages}} ORDER BY message_id",
    )
    scored = result(spark, data_dir, "stream_score_any_model").sort_values("message_id")
    assert scored.message_id.tolist() == accepted.message_id.tolist()
    np.testing.assert_allclose(
        scored.predicted_temp_c, np.interp(accepted.temp_f, *curve), atol=1e-9
    )


def test_readings_are_sharded_round_robin(spark, data_dir):
    report_df = PLANS["publish_report_by_shard"](spark, data_dir)
    expected_sql = """
        SELECT
            (position % 2)::INTEGER AS shard,
            count(*) AS rows_loaded,
            count(*) AS messages_sent,
            sum(
                (timestamp_utc IS NULL)::INTEGER
                + 4 - len([x FOR x IN [timestamp_epoch, temp_f, temp_c, device_id] IF isfinite(x)])
            )::BIGINT AS null_fields,
            min(reading_id) AS first_reading_id,
            max(reading_id) AS last_reading_id
        FROM (SELECT *, row_number() OVER (ORDER BY reading_id) - 1 AS position FROM readings)
        GROUP BY shard
    """
    assert_same_rows(report_df.drop("rows_per_second"), run_sql(data_dir, expected_sql))
    assert all(row.rows_per_second > 0 for row in report_df.collect())


def test_progress_metrics_count_every_message_once(spark, data_dir):
    reasons = sql(data_dir, "SELECT reason FROM {{judged_messages}}").reason
    (summary,) = result(spark, data_dir, "stream_progress_metrics").itertuples()
    assert (summary.input_rows, summary.rejected_rows) == (
        len(reasons),
        reasons.count(),
    )
    assert summary.accepted_rows == reasons.isna().sum()
    assert summary.n_batches == 3
    assert summary.rows_per_second > 0
    assert summary.max_batch_ms > 0


def test_closed_hourly_windows_count_all_on_time_messages(spark, data_dir):
    hours = sql(
        data_dir,
        """
        SELECT
            date_trunc('hour', {{epoch_time}}) AS hour_start,
            count(*) AS n_all,
            count(*) FILTER (newest_so_far - timestamp_epoch < 600) AS n_punctual,
            max(newest) > epoch(hour_start) + 3600 + 601 AS is_closed
        FROM (
            SELECT
                timestamp_epoch,
                max(timestamp_epoch) OVER (ORDER BY message_id) AS newest_so_far,
                max(timestamp_epoch) OVER () AS newest
            FROM {{decoded_messages}} WHERE {{is_in_series}}
        )
        GROUP BY hour_start
        """,
    )
    counts = result(spark, data_dir, "stream_closed_hour_counts").merge(
        hours, how="left", validate="one_to_one"
    )
    assert counts.n_rows.between(counts.n_punctual.clip(lower=1), counts.n_all).all()
    assert set(hours[hours.is_closed & (hours.n_punctual > 0)].hour_start) <= set(
        counts.hour_start
    )


def test_robust_fit_minimizes_huber_loss(spark, data_dir):
    readings = sql(data_dir, "FROM readings WHERE {{is_sound}}")
    (fit,) = result(spark, data_dir, "robust_fit").itertuples()
    predicted = fit.intercept + readings[list(FEATURES)].to_numpy() @ [
        fit.w_epoch,
        fit.w_temp_f,
        fit.w_device,
    ]
    assert fit.n_rows == len(readings)
    assert fit.mean_loss == pytest.approx(
        huber_loss(predicted - readings.temp_c), rel=1e-9
    )
    assert fit.mean_loss == pytest.approx(min_huber_loss(readings), rel=1e-9)
    assert 1 <= fit.iterations <= 20


def test_k_means_device_clusters_converge(spark, data_dir):
    clusters_df = PLANS["cluster_devices"](spark, data_dir)
    features_sql = expand_sql(
        "SELECT device_id, count(*) AS n_rows, avg(temp_c) AS mean_temp_c, stddev_pop(temp_c) AS sd_temp_c "
        "FROM readings WHERE {{is_in_series}} GROUP BY device_id"
    )
    assert_same_rows(
        clusters_df.select(*clusters_df.columns[:4]), run_sql(data_dir, features_sql)
    )
    assert_clusters_converged(clusters_df.toPandas(), clusters=5)


def test_forecast_outperforms_previous_hour_baseline(spark, archive):
    forecasts = result(spark, archive, "forecast_next_hour")
    baseline_rmse = rmse(forecasts.previous_mean_c - forecasts.actual_mean_c)
    assert rmse(forecasts.forecast_c - forecasts.actual_mean_c) < 0.8 * baseline_rmse


def test_forecast_covers_every_hour_with_previous_hour_data(spark, data_dir):
    forecasts_df = PLANS["forecast_next_hour"](spark, data_dir)
    consecutive_hours_sql = expand_sql("""
        WITH hours AS (
            SELECT device_id, date_trunc('hour', {{epoch_time}}) AS hour_start, avg(temp_c) AS mean
            FROM readings WHERE {{is_in_series}} GROUP BY ALL
        )
        SELECT device_id, now.hour_start, now.mean AS actual_mean_c, earlier.mean AS previous_mean_c
        FROM hours AS now JOIN hours AS earlier USING (device_id)
        WHERE now.hour_start = earlier.hour_start + INTERVAL 1 HOUR AND now.hour_start >= '2023-12-12'
        """)
    assert_same_rows(
        forecasts_df.drop("forecast_c"), run_sql(data_dir, consecutive_hours_sql)
    )
    assert np.isfinite(forecasts_df.toPandas().forecast_c).all()


def test_estimate_outperforms_device_mean_baseline(spark, archive):
    estimates = result(spark, archive, "estimate_without_fahrenheit")
    assert rmse(estimates.estimate_c - estimates.actual_temp_c) < rmse(
        estimates.baseline_c - estimates.actual_temp_c
    )


def test_estimate_covers_the_test_split(spark, data_dir):
    estimates_df = PLANS["estimate_without_fahrenheit"](spark, data_dir)
    baselines_sql = expand_sql("""
        SELECT
            reading_id,
            temp_c AS actual_temp_c,
            coalesce(avg(known) OVER (PARTITION BY device_id), avg(known) OVER ()) AS baseline_c
        FROM (SELECT *, if({{hashed_split}} = 'train', temp_c, NULL) AS known FROM readings WHERE {{is_in_series}})
        QUALIFY known IS NULL
        """)
    assert_same_rows(estimates_df.drop("estimate_c"), run_sql(data_dir, baselines_sql))
    assert np.isfinite(estimates_df.toPandas().estimate_c).all()


@pytest.mark.parametrize(
    "name",
    sorted(
        {name for name, plan in PLANS.items() if not get_plan_sql(plan)}
        - {"stream_progress_metrics", "csv_to_index_end_to_end"}
    ),
)
def test_empty_input_returns_no_rows(spark, empty, name):
    assert PLANS[name](spark, empty).collect() == []


def test_progress_metrics_report_zero_counts_for_empty_input(spark, empty):
    assert PLANS["stream_progress_metrics"](spark, empty).collect() == [
        (0, 0, 0, 0, None, None)
    ]


def test_pipeline_raises_missing_model_error_without_training_data(spark, empty):
    with pytest.raises(FileNotFoundError, match="no saved model"):
        PLANS["csv_to_index_end_to_end"](spark, empty)
