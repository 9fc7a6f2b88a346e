"""Model training and evaluation queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from isotherm.functions.times import utc_midnight
from isotherm.jobs.train import retrain, train
from isotherm.ml import forecasting, validation
from isotherm.ml.clustering import group_devices
from isotherm.ml.huber import fit_huber
from isotherm.ml.moments import compute_moments
from isotherm.ml.ridge import fit_per_device, solve_ridge
from isotherm.ml.splits import is_train_by_hash, split_label
from isotherm.model import COEFFICIENTS_SCHEMA, coefficients
from isotherm.operators.selection import filter_finite_readings, filter_valid_readings
from isotherm.runtime.frames import create_small_df
from isotherm.runtime.workspace import new_output_path
from isotherm.sources.archive import read_table
from isotherm.sources.csv_files import restored_files
from isotherm.sources.keyed_table import KeyedTable
from isotherm.sources.model_store import get_current_version, load_model, save_model
from isotherm.sources.tables import FileTable


def _read_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_readings(read_table(spark, data_dir, "readings"))


def train_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    seed: int | None = 1,
) -> DataFrame:
    """Train the model on a random 90% of the training data, save it, and evaluate it on the remaining 10%.

    Returns every record that was used, with its split, the saved model's prediction and the held-out RMSE.
    Delegates to `jobs.train.train`, which accepts any CSV files.
    """
    with restored_files(
        read_table(spark, data_dir, "training_lines")
    ) as training_files:
        result = train(
            training_files, output or new_output_path(spark, "model"), seed=seed
        )
    return result.records.withColumn("test_rmse", lit(result.test_rmse).cast("double"))


def fit_ridge_weights(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit the ridge model on the full history, save it, and report the reloaded model's coefficients and RMSE."""
    moments = compute_moments(
        filter_finite_readings(read_table(spark, data_dir, "readings"))
    )
    model = solve_ridge(moments)
    if model is not None:
        path = output or new_output_path(spark, "model")
        save_model(spark, model, path, n_rows=moments.n)
        model = load_model(spark, path)
    summary_row = (moments.n, *coefficients(model), moments.rmse(model))
    return create_small_df(
        spark, [summary_row], f"n_rows bigint, {COEFFICIENTS_SCHEMA}, rmse double"
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    test_from: date = date(2023, 12, 14),
) -> DataFrame:
    """Save the current model, then promote a retrained candidate only if it performs better on recent data."""
    path = output or new_output_path(spark, "model")
    current_version = get_current_version(read_table(spark, data_dir, "saved_models"))
    save_model(spark, current_version.model, path)
    result = retrain(
        read_table(spark, data_dir, "readings"), path, utc_midnight(test_from)
    )
    rmse_values = (result.current_rmse, result.candidate_rmse)
    return create_small_df(
        spark,
        [
            (
                result.n_train,
                result.n_test,
                current_version.model_id,
                *rmse_values,
                result.promoted,
            )
        ],
        "n_train bigint, n_test bigint, current_model_id bigint, current_rmse double, candidate_rmse double, "
        "promoted boolean",
    )


def split_train_test(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write a deterministic, approximately 90/10 train/test split of the historical readings."""
    readings = read_table(spark, data_dir, "readings").withColumn(
        "split", split_label(is_train_by_hash())
    )
    table = FileTable(
        spark,
        output or new_output_path(spark, "splits"),
        readings.schema,
        "split",
        regroup=False,
    )
    table.replace_partitions(readings)
    return table.read().select("reading_id", "split")


def holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training and test error on the deterministic split; a gap indicates overfitting."""
    return validation.evaluate_holdout(
        filter_finite_readings(read_table(spark, data_dir, "readings"))
    )


def cross_validate_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the ridge penalty by five-fold cross-validation, with one pass over the data for all 25 fits."""
    return validation.cross_validate(_read_valid_readings(spark, data_dir))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily retraining by evaluating each day with a model trained on all preceding days."""
    return validation.walk_forward_validate(_read_valid_readings(spark, data_dir))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit every feature subset to show how much the model's accuracy depends on the Fahrenheit column."""
    return validation.ablate_features(_read_valid_readings(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the features and the label; a value near 1 indicates leakage."""
    return validation.compute_correlations(_read_valid_readings(spark, data_dir))


def per_device_models(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit and store one ridge model per device, since the device id is categorical rather than numeric."""
    models = fit_per_device(_read_valid_readings(spark, data_dir))
    table = KeyedTable(
        spark,
        output or new_output_path(spark, "device-models"),
        models.schema,
        ["device_id"],
    )
    table.upsert(models)
    return table.read()


def robust_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear model with Huber loss to limit the influence of swapped units and sensor drift."""
    fit = fit_huber(_read_valid_readings(spark, data_dir))
    rows = (
        []
        if fit is None
        else [(fit.n_rows, *coefficients(fit.model), fit.mean_loss, fit.iterations)]
    )
    return create_small_df(
        spark,
        rows,
        f"n_rows bigint, {COEFFICIENTS_SCHEMA}, mean_loss double, iterations int",
    )


def cluster_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices into five clusters by temperature level and variability, to find which could share a model."""
    return group_devices(read_table(spark, data_dir, "readings"))


def forecast_next_hour(
    spark: SparkSession, data_dir: str, *, test_from: date = date(2023, 12, 12)
) -> DataFrame:
    """Forecast each device's mean temperature one hour ahead, alongside a naive persistence baseline."""
    return forecasting.forecast_hours(
        read_table(spark, data_dir, "readings"), utc_midnight(test_from)
    )


def estimate_without_fahrenheit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate held-out temperatures from device and time alone, with the per-device mean as a baseline."""
    return forecasting.estimate_from_device_and_time(
        read_table(spark, data_dir, "readings")
    )
