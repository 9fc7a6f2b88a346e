"""Train the temperature model and save it to the scorer's model directory."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, lit

from isotherm.functions.numbers import root_mean_square
from isotherm.ml.mllib import fit_pipeline
from isotherm.ml.moments import compute_split_moments
from isotherm.ml.ridge import solve_ridge
from isotherm.ml.splits import TRAIN_PERCENT, is_train_at_random, split_label
from isotherm.model import DEFAULT_PENALTY, LinearModel, prediction_or_null
from isotherm.operators.records import cast_readings
from isotherm.operators.scoring import with_error
from isotherm.operators.selection import filter_finite_readings, filter_valid_readings
from isotherm.runtime.workspace import cached, materialize
from isotherm.schema import FEATURES, LABEL, NUMERIC_FIELDS, READING_FIELDS
from isotherm.sources.csv_files import CsvFiles
from isotherm.sources.model_store import load_model, save_model

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """The reloaded model (None if the training set was empty) and the records with `split` and `prediction` columns."""

    model: LinearModel | None
    records: DataFrame
    test_rmse: float | None = None


def train(
    source: CsvFiles,
    model_path: str,
    *,
    train_percent: int = TRAIN_PERCENT,
    seed: int | None = None,
    features: Sequence[str] = FEATURES,
    penalty: float = DEFAULT_PENALTY,
) -> TrainingResult:
    """Fit a model on a random split of the finite records, save it, and evaluate it on the held-out split.

    If the training set is empty, the previously saved model is left unchanged.
    """
    spark = source.spark
    readings = cast_readings(source.read()).select(*READING_FIELDS)
    log.info(
        "training on columns %s\n%s", readings.columns, readings.schema.treeString()
    )

    def fit_and_save(train_df: DataFrame, n_rows: int) -> LinearModel | None:
        if n_rows == 0:
            log.warning("%s has no record to train on", source.path)
            return None
        pipeline, fitted_model = fit_pipeline(train_df, features, penalty)
        save_model(spark, fitted_model, model_path, n_rows=n_rows, pipeline=pipeline)
        return load_model(spark, model_path)

    finite_df = filter_finite_readings(readings).select(*NUMERIC_FIELDS)
    if train_percent >= 100:
        with cached(finite_df):
            model = fit_and_save(finite_df, finite_df.count())
        return TrainingResult(
            model,
            finite_df.withColumns(
                {"split": lit("train"), "prediction": prediction_or_null(model)}
            ),
        )

    # Checkpoint so that the files are parsed once and the random split stays the same across later actions.
    is_train = col("split") == "train"
    observation = Observation()
    split_df = finite_df.withColumn(
        "split", split_label(is_train_at_random(train_percent, seed))
    )
    records = materialize(
        split_df.observe(observation, count_if(is_train).alias("train"))
    )
    model = fit_and_save(records.filter(is_train), observation.get["train"])

    scored_df = records.withColumn("prediction", prediction_or_null(model))
    test_rmse = (
        scored_df.filter(~is_train)
        .agg(root_mean_square(col("prediction") - col(LABEL)))
        .first()[0]
    )
    log.info("held-out RMSE: %s", test_rmse)
    return TrainingResult(model, scored_df, test_rmse)


@dataclass(frozen=True)
class RetrainResult:
    """Metrics comparing a retrained candidate with the current model. An RMSE is None if there was no data for it."""

    n_train: int
    n_test: int
    current_rmse: float | None
    candidate_rmse: float | None
    promoted: bool


def retrain(
    readings: DataFrame, model_path: str, test_start: datetime
) -> RetrainResult:
    """Fit a candidate on readings before `test_start` and promote it only if it beats the saved model on the rest."""
    spark = readings.sparkSession
    current_model = load_model(spark, model_path)
    valid_df = filter_valid_readings(readings)
    is_train = col("timestamp_epoch") < test_start.timestamp()
    train_moments, test_moments = compute_split_moments(valid_df, is_train)
    candidate_model = solve_ridge(train_moments)
    candidate_rmse = test_moments.rmse(candidate_model)
    if isinstance(current_model, LinearModel):
        current_rmse = test_moments.rmse(current_model)
    else:
        current_rmse = (
            with_error(valid_df.filter(~is_train), current_model)
            .agg(root_mean_square("error_c"))
            .first()[0]
        )
    promoted = candidate_rmse is not None and candidate_rmse < current_rmse
    if promoted:
        save_model(spark, candidate_model, model_path, n_rows=train_moments.n)
    result = RetrainResult(
        train_moments.n, test_moments.n, current_rmse, candidate_rmse, promoted
    )
    log.info("%s", result)
    return result
