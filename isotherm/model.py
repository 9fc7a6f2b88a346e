"""The fitted linear model: its coefficients and its Spark scoring expression."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from isotherm.schema import FEATURES

# The L2 penalty of the temperature model, on standardised features.
DEFAULT_PENALTY = 0.1

# Column names of the stored weights, in the same order as FEATURES.
WEIGHT_COLUMNS = ("w_epoch", "w_temp_f", "w_device")
COEFFICIENTS_SCHEMA = ", ".join(
    f"{name} double" for name in ("intercept", *WEIGHT_COLUMNS)
)


def weighted_sum(
    intercept: Column, weights: Iterable[Column], features: Iterable[str]
) -> Column:
    """Sum the intercept and the weighted features. A null feature is treated as NaN, making the result NaN."""
    total = intercept
    for weight, feature in zip(weights, features, strict=True):
        total = total + weight * coalesce(feature, lit(math.nan))
    return total


class Model(Protocol):
    """The model interface required by the scorer."""

    def predict(self, readings: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as `output_col` to a batch or streaming DataFrame."""


@dataclass(frozen=True)
class LinearModel:
    """A linear model with weights on the original feature scale, in the same order as `features`."""

    features: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float

    def prediction(self) -> Column:
        """Return the prediction as an expression over the feature columns, for batch or streaming use."""
        return weighted_sum(lit(self.intercept), map(lit, self.weights), self.features)

    def predict(self, readings: DataFrame, output_col: str) -> DataFrame:
        return readings.withColumn(output_col, self.prediction())

    def weight_of(self, feature: str) -> float:
        return self.weights[self.features.index(feature)]


@dataclass(frozen=True)
class ModelVersion:
    """A model catalogue entry. `saved_micros` is when it became active, in microseconds since the Unix epoch."""

    model_id: int
    saved_micros: int
    model: LinearModel


def coefficients(model: LinearModel | None) -> tuple[float | None, ...]:
    """Return the intercept and weights in COEFFICIENTS_SCHEMA order, or nulls if there is no model."""
    return (
        (None,) * (1 + len(FEATURES))
        if model is None
        else (model.intercept, *map(model.weight_of, FEATURES))
    )


def prediction_or_null(model: LinearModel | None) -> Column:
    """Return the model's prediction expression, or a null column if there is no model."""
    return lit(None).cast("double") if model is None else model.prediction()
