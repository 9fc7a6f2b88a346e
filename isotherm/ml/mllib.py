"""Temperature models as MLlib pipelines."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import (
    IsotonicRegression,
    LinearRegression,
    LinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from isotherm.functions.numbers import is_finite, snap_to_zero
from isotherm.model import DEFAULT_PENALTY, LinearModel, Model
from isotherm.runtime.workspace import materialize
from isotherm.schema import FEATURES, LABEL


def feature_assembler(features: Sequence[str] = FEATURES) -> VectorAssembler:
    """Build an assembler for the `features` vector column. Invalid rows are kept, and nulls become NaN."""
    return VectorAssembler(
        inputCols=list(features), outputCol="features", handleInvalid="keep"
    )


def _offset_transformer(offsets: Mapping[str, tuple[str, float]]) -> SQLTransformer:
    """Build a stage that computes each output column as a source column plus a constant."""
    expressions = ", ".join(
        f"`{source}` + ({offset!r}D) AS `{name}`"
        for name, (source, offset) in offsets.items()
    )
    return SQLTransformer(statement=f"SELECT *, {expressions} FROM __THIS__")


def fit_pipeline(
    df: DataFrame, features: Sequence[str] = FEATURES, penalty: float = DEFAULT_PENALTY
) -> tuple[PipelineModel, LinearModel]:
    """Fit on finite rows and return a pipeline that adds `prediction`, along with the equivalent `LinearModel`.

    MLlib's solver uses sums of squares, which suffer catastrophic cancellation for 10-digit epochs and 16-digit
    device ids. To avoid this, each column is offset by its value in a reference row. The weights are unaffected.
    """
    origin = df.select(*features, LABEL).first()
    if origin is None:
        raise ValueError("there are no rows to fit")
    offsets = {f"{name}_offset": (name, -origin[name]) for name in features}
    stages = [
        _offset_transformer(offsets),
        feature_assembler(list(offsets)),
        LinearRegression(
            labelCol="label_offset",
            predictionCol="predicted_offset",
            regParam=penalty,
            solver="normal",
        ),
        _offset_transformer({"prediction": ("predicted_offset", origin[LABEL])}),
    ]
    pipeline = Pipeline(stages=stages).fit(
        df.withColumn("label_offset", col(LABEL) - origin[LABEL])
    )
    regression = pipeline.stages[2]
    weights = regression.coefficients.toArray()
    intercept = (
        origin[LABEL]
        + regression.intercept
        - float(weights @ [origin[name] for name in features])
    )
    return pipeline, LinearModel(tuple(features), tuple(weights.tolist()), intercept)


def fit_calibration_curve(
    readings: DataFrame, feature: str = "temp_f"
) -> PipelineModel | None:
    """Fit an isotonic regression of the label on one feature. Return None if there are no finite readings.

    Predictions are linearly interpolated between observed values and constant outside their range. Readings are
    pre-aggregated to one weighted mean per value, so the fit scales with sensor resolution rather than row count.
    """
    finite_df = readings.filter(is_finite(feature, LABEL))
    points = materialize(
        finite_df.groupBy(feature).agg(
            avg(LABEL).alias(LABEL), count("*").alias("weight")
        )
    )
    regression = IsotonicRegression(labelCol=LABEL, weightCol="weight")
    return (
        None
        if points.isEmpty()
        else Pipeline(stages=[feature_assembler([feature]), regression]).fit(points)
    )


@dataclass(frozen=True)
class PipelinePredictor:
    """Scores readings with any fitted pipeline that adds `prediction`."""

    pipeline: PipelineModel

    def predict(self, readings: DataFrame, output_col: str) -> DataFrame:
        return self.pipeline.transform(readings).select(
            *readings.columns, snap_to_zero("prediction").alias(output_col)
        )


def pipeline_to_model(pipeline: PipelineModel) -> Model:
    """Convert an assembler plus linear regression to a `LinearModel` for faster scoring; wrap other pipelines as is."""
    match pipeline.stages:
        case [VectorAssembler() as assembler, LinearRegressionModel() as regression]:
            weights = tuple(regression.coefficients.toArray().tolist())
            return LinearModel(
                tuple(assembler.getInputCols()), weights, regression.intercept
            )
    return PipelinePredictor(pipeline)
