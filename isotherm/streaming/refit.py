"""Incrementally refit the ridge model on a stream."""

from pyspark.sql import DataFrame

from isotherm.ml.moments import Moments, moments_aggregate
from isotherm.ml.ridge import solve_ridge
from isotherm.model import COEFFICIENTS_SCHEMA, coefficients
from isotherm.operators.decoding import decode
from isotherm.operators.selection import filter_valid_readings
from isotherm.runtime.frames import create_small_df
from isotherm.sources.model_store import (
    get_training_row_count,
    has_model,
    load_model,
    save_model,
)
from isotherm.sources.tables import Batch
from isotherm.streaming.runner import RunningJob, StreamSetup


def refit_model(messages: DataFrame, setup: StreamSetup) -> RunningJob:
    """After each batch, refit the model on all valid readings so far and save it to the `model` folder.

    The only state is the moments, a few dozen numbers that Spark updates exactly once per batch, so
    earlier batches are never read again. The job's output is one row: `n_rows` and the coefficients.
    """
    spark = messages.sparkSession
    path = setup.path("model")
    moments_df = filter_valid_readings(decode(messages)).agg(
        moments_aggregate().alias("moments")
    )

    def refit(batch_df: DataFrame, _: Batch) -> None:
        (row,) = batch_df.collect()
        moments = Moments.from_row(row.moments)
        if moments.n:
            save_model(spark, solve_ridge(moments), path, n_rows=moments.n)

    def read_model_summary() -> DataFrame:
        n_rows, model = (
            (get_training_row_count(spark, path), load_model(spark, path))
            if has_model(spark, path)
            else (0, None)
        )
        return create_small_df(
            spark,
            [(n_rows, *coefficients(model))],
            f"n_rows bigint, {COEFFICIENTS_SCHEMA}",
        )

    return RunningJob(
        setup.start(moments_df, refit, mode="complete"), read_model_summary
    )
