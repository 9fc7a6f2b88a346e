"""Tests for fitting, saving and loading models."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, randn, when

from isotherm.functions.times import DAY, HOUR
from isotherm.jobs.train import retrain, train
from isotherm.ml import forecasting, validation
from isotherm.ml.clustering import group_devices
from isotherm.ml.huber import fit_huber
from isotherm.ml.mllib import feature_assembler, fit_pipeline
from isotherm.ml.moments import Moments, compute_moments_by_key, compute_moments
from isotherm.ml.ridge import fit_per_device, fit_ridge
from isotherm.model import LinearModel
from isotherm.runtime.frames import create_small_df
from isotherm.schema import FEATURES
from isotherm.sources.archive import SCHEMAS
from isotherm.sources.csv_files import CsvFiles
from isotherm.sources.model_store import (
    list_versions,
    get_current_version,
    load_model,
    load_pipeline,
    save_model,
)
from tests.brute_force import (
    assert_clusters_converged,
    min_huber_loss,
    fit_ridge_predictor,
)
from tests.building import (
    F_TO_C_MODEL,
    utc_timestamp,
    make_reading,
    make_readings_df,
    values,
    write_csv,
)


def sample(
    count=400, seconds=480, devices=(2.5e15, 2.7e15, 2.8e15), seed=1
) -> list[dict]:
    """Generate readings whose epochs and ids are huge relative to their spread, making the fit ill-conditioned."""
    rng = random.Random(seed)
    temperatures = [round(rng.gauss(19, 2), 1) for _ in range(count)]
    return [
        make_reading(
            rng.uniform(0, seconds),
            temp_c,
            rng.choice(devices),
            temp_f=round(temp_c * 1.8 + 32, 1),
        )
        for temp_c in temperatures
    ]


def predicted(df, model: LinearModel) -> list[float]:
    return [
        row[0] for row in df.orderBy("reading_id").select(model.prediction()).collect()
    ]


FIT_FUNCTIONS = {"moments": fit_ridge, "mllib": lambda df: fit_pipeline(df)[1]}


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
@pytest.mark.parametrize("devices", [(2.5e15, 2.7e15, 2.8e15), (7.7135e15,)])
def test_fit_matches_brute_force_on_short_time_range(spark, fit, devices):
    readings = sample(devices=devices)
    df = make_readings_df(spark, readings)
    pdf = pd.DataFrame(readings)
    model = FIT_FUNCTIONS[fit](df)
    np.testing.assert_allclose(
        predicted(df, model), fit_ridge_predictor(pdf)(pdf), rtol=0, atol=1e-8
    )
    assert (model.weight_of("device_id") == 0) == (len(devices) == 1)


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
@pytest.mark.parametrize("count", [1, 30])
def test_constant_label_gives_intercept_only_model(spark, fit, count):
    model = FIT_FUNCTIONS[fit](
        make_readings_df(spark, [fields | {"temp_c": 21.3} for fields in sample(count)])
    )
    assert model == LinearModel(FEATURES, (0, 0, 0), 21.3)


def test_shifting_epochs_does_not_change_weights(spark):
    df = make_readings_df(spark, sample())
    shifted_df = df.withColumn("timestamp_epoch", col("timestamp_epoch") - 1.7e9)
    assert fit_ridge(shifted_df).weights == pytest.approx(
        fit_ridge(df).weights, rel=1e-6, abs=0
    )


def test_merged_per_key_moments_match_global_moments(spark):
    df = make_readings_df(spark, sample(seconds=9 * DAY))
    expected = compute_moments(df)
    merged = sum(compute_moments_by_key(df, col("device_id")).values(), Moments.empty())
    assert merged.n == expected.n
    np.testing.assert_allclose(merged.mean, expected.mean)
    np.testing.assert_allclose(merged.cov, expected.cov)


def test_per_device_fit_is_precise_on_short_time_range(spark):
    short_range_rows = sample(40, seconds=3, devices=(1,))
    stuck_rows = [
        make_reading(20 * DAY + n, 4.1, device=2, temp_f=39.0 + n) for n in range(10)
    ]
    too_few_rows = sample(9, devices=(3,))
    short_range_fit, stuck_fit = (
        fit_per_device(
            make_readings_df(spark, stuck_rows + short_range_rows + too_few_rows)
        )
        .orderBy("device_id")
        .collect()
    )

    pdf = pd.DataFrame(short_range_rows)
    predict = fit_ridge_predictor(pdf)
    shifted_pdf = pdf.assign(timestamp_epoch=pdf.timestamp_epoch + 1)
    assert short_range_fit.w_epoch == pytest.approx(
        (predict(shifted_pdf) - predict(pdf))[0], rel=1e-7
    )
    assert short_range_fit.rmse == pytest.approx(
        np.sqrt(np.mean((predict(pdf) - pdf.temp_c) ** 2)), rel=1e-7
    )
    assert tuple(stuck_fit) == pytest.approx((2, 10, 4.1, 0, 0, 0))


def test_cross_validation_needs_rows_in_every_fold(spark):
    assert validation.cross_validate(make_readings_df(spark, sample(4))).count() == 0


def test_cross_validation_breaks_ties_by_largest_penalty(spark):
    scores_df = validation.cross_validate(
        make_readings_df(spark, [make_reading(n) for n in range(10)])
    )
    assert values(scores_df.where("is_best"), "penalty") == [10]


def test_huber_fit_is_robust_to_swapped_units(spark):
    readings = sample()
    readings[::25] = [
        fields | {"temp_f": fields["temp_c"], "temp_c": fields["temp_f"]}
        for fields in readings[::25]
    ]
    readings += [
        make_reading(n, temp_c, 2.6e15) for n, temp_c in enumerate(range(-40, 60))
    ]
    df = make_readings_df(spark, readings)
    fit = fit_huber(df)
    assert fit.mean_loss == pytest.approx(
        min_huber_loss(pd.DataFrame(readings)), rel=1e-9
    )
    assert abs(fit.model.weight_of("temp_f") - 1 / 1.8) < 0.005
    assert abs(fit_ridge(df).weight_of("temp_f") - 1 / 1.8) > 0.1
    with pytest.raises(RuntimeError, match="not converged"):
        fit_huber(df, max_iterations=2)


@pytest.mark.parametrize("count", [1, 3, 50])
def test_huber_fit_converges_with_zero_residuals(spark, count):
    fit = fit_huber(
        make_readings_df(spark, [make_reading(n, n % 7) for n in range(count)])
    )
    assert fit.mean_loss == pytest.approx(0, abs=1e-12)
    assert fit.iterations <= 10


@pytest.mark.parametrize(
    ("levels", "clusters"),
    [
        ([0.1], 1),
        ([0.1, 0.1, 0.1, 5, 9], 3),
        ([0, 0.1, 0.2, 0.3, 0.4, 50, 50.1, 50.2, 50.3, 50.4], 5),
    ],
)
def test_no_cluster_is_empty(spark, levels, clusters):
    readings = [
        make_reading(n, level, device)
        for device, level in enumerate(levels)
        for n in range(device + 1)
    ]
    assert_clusters_converged(
        group_devices(make_readings_df(spark, readings)).toPandas(), clusters
    )


def test_clustering_many_devices_converges_without_collecting_points(
    spark, monkeypatch
):
    df_class, collected = type(spark.range(0)), []
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: collected.append(original_collect(df)) or collected[-1],
    )
    readings_df = spark.range(60_000).select(
        (col("id") % 20_000).cast("double").alias("device_id"),
        lit(1.7e9).alias("timestamp_epoch"),
        (col("id") % 5 * 9 + randn(1) * 3).alias("temp_c"),
    )
    clusters_df = group_devices(readings_df)
    assert max(map(len, collected)) == 5
    assert_clusters_converged(clusters_df.toPandas(), clusters=5)


def make_daily_cycle_readings(days: int) -> list[dict]:
    return [
        make_reading(t, 20 + 3 * math.sin(2 * math.pi * t / DAY))
        for t in range(0, days * DAY, 600)
    ]


def test_forecast_does_not_leak_current_or_future_hours(spark):
    df = make_readings_df(spark, make_daily_cycle_readings(4))
    cutoff = utc_timestamp(3 * DAY + 5 * HOUR)
    is_modified = col("timestamp_epoch") >= cutoff.timestamp()

    def get_forecasts(readings_df):
        hourly_df = forecasting.forecast_hours(readings_df, utc_timestamp(3 * DAY))
        return values(hourly_df.where(col("hour_start") <= cutoff), "forecast_c")

    expected = get_forecasts(df)
    assert len(expected) == 6
    modified_df = df.withColumn(
        "temp_c", when(is_modified, 99.0).otherwise(col("temp_c"))
    )
    assert get_forecasts(modified_df) == pytest.approx(expected)


def test_estimate_does_not_leak_test_labels(spark):
    df = make_readings_df(spark, make_daily_cycle_readings(2))
    estimates = values(
        forecasting.estimate_from_device_and_time(df), "reading_id", "estimate_c"
    )
    is_test = col("reading_id").isin([reading_id for reading_id, _ in estimates])
    modified_df = df.withColumn("temp_c", when(is_test, 99.0).otherwise(col("temp_c")))
    assert (
        values(
            forecasting.estimate_from_device_and_time(modified_df),
            "reading_id",
            "estimate_c",
        )
        == estimates
    )


def test_assembler_and_model_treat_null_as_nan(spark):
    df = make_readings_df(spark, [make_reading(temp_f=None)])
    assert np.isnan(feature_assembler().transform(df).first().features).tolist() == [
        False,
        True,
        False,
    ]
    assert math.isnan(predicted(df, F_TO_C_MODEL)[0])


def test_training_overwrites_model_and_saved_weights_match_pipeline(spark, tmp_path):
    path = str(tmp_path / "model")
    save_model(spark, F_TO_C_MODEL, path)
    result = train(
        CsvFiles(spark, write_csv(tmp_path / "history.csv", sample())), path, seed=2
    )
    assert load_model(spark, path) == result.model != F_TO_C_MODEL

    test_df = result.records.where(col("split") == "test").withColumnRenamed(
        "prediction", "from_weights"
    )
    mllib_df = load_pipeline(spark, path).transform(test_df)
    assert (
        mllib_df.agg(F.max(F.abs(col("prediction") - col("from_weights")))).first()[0]
        < 1e-9
    )
    assert RegressionEvaluator(labelCol="temp_c").evaluate(mllib_df) == pytest.approx(
        result.test_rmse
    )


def test_training_preserves_feature_order(spark, tmp_path):
    history = CsvFiles(spark, write_csv(tmp_path / "history.csv", sample()))
    options = {
        "train_percent": 100,
        "features": ["device_id", "temp_f"],
        "penalty": 1e-6,
    }
    result = train(history, str(tmp_path / "model"), **options)
    assert result.model.features == ("device_id", "temp_f")
    assert result.model.weights == pytest.approx((0, 1 / 1.8), abs=1e-3)
    assert result.test_rmse is None


def test_training_without_valid_records_keeps_existing_model(spark, tmp_path):
    save_model(spark, F_TO_C_MODEL, str(tmp_path / "model"))
    history = CsvFiles(
        spark, write_csv(tmp_path / "history.csv", ["x,1,NaN,3,4", ",,,,"])
    )
    assert train(history, str(tmp_path / "model")).model is None
    assert load_model(spark, str(tmp_path / "model")) == F_TO_C_MODEL


def test_loads_pipeline_saved_by_plain_mllib(spark, tmp_path):
    df = make_readings_df(spark, sample(seconds=20 * DAY))
    pipeline = Pipeline(
        stages=[feature_assembler(), LinearRegression(labelCol="temp_c", regParam=0.1)]
    ).fit(df)
    pipeline.save(str(tmp_path / "plain"))
    expected = [
        row.prediction for row in pipeline.transform(df).orderBy("reading_id").collect()
    ]
    assert predicted(df, load_model(spark, str(tmp_path / "plain"))) == pytest.approx(
        expected, abs=1e-12
    )
    assert predicted(df, fit_ridge(df)) == pytest.approx(expected, abs=1e-7)


def test_nonlinear_pipeline_supports_scoring_and_retraining(spark, tmp_path):
    df = make_readings_df(spark, sample(seconds=2 * DAY))
    path = str(tmp_path / "tree")
    pipeline = Pipeline(
        stages=[
            feature_assembler(),
            DecisionTreeRegressor(labelCol="temp_c", maxDepth=2),
        ]
    ).fit(df)
    pipeline.save(path)
    scored_df = load_model(spark, path).predict(df, "estimate")
    assert values(scored_df, "reading_id", "estimate") == values(
        pipeline.transform(df), "reading_id", "prediction"
    )
    assert retrain(df, path, utc_timestamp(DAY)).promoted
    assert isinstance(load_model(spark, path), LinearModel)


def test_list_versions_enforces_max_versions(spark):
    versions_df = create_small_df(
        spark,
        [(n, utc_timestamp(n), 0.0, 0.0, 0.0, 0.0) for n in range(3)],
        SCHEMAS["saved_models"],
    )
    assert len(list_versions(versions_df, max_versions=3)) == 3
    with pytest.raises(ValueError, match="more than 2"):
        list_versions(versions_df, max_versions=2)


def test_missing_model_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))
    with pytest.raises(LookupError):
        get_current_version(create_small_df(spark, [], SCHEMAS["saved_models"]))


@pytest.mark.parametrize(
    ("current", "promoted"),
    [(F_TO_C_MODEL, False), (LinearModel(FEATURES, (0, 0, 0), 19.0), True)],
)
def test_retrain_promotes_candidate_only_if_better(spark, tmp_path, current, promoted):
    df = make_readings_df(spark, sample(seconds=2 * DAY))
    save_model(spark, current, str(tmp_path))
    result = retrain(df, str(tmp_path), utc_timestamp(DAY))
    assert result.promoted == promoted

    holdout_df = df.where(col("timestamp_epoch") >= utc_timestamp(DAY).timestamp())
    scored_df = holdout_df.withColumn(
        "prediction", load_model(spark, str(tmp_path)).prediction()
    )
    reported_rmse = result.candidate_rmse if promoted else result.current_rmse
    assert RegressionEvaluator(labelCol="temp_c").evaluate(scored_df) == pytest.approx(
        reported_rmse
    )
