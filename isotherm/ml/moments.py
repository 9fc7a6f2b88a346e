"""Counts, means and covariances: the sufficient statistics for a least-squares fit and its squared error.

Moments of disjoint sets of rows can be merged. A single aggregation by fold, day or micro-batch
therefore supports any number of fits on unions of those groups.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, covar_pop, struct

from isotherm.model import LinearModel
from isotherm.schema import FEATURES, LABEL

MODEL_COLUMNS = (*FEATURES, LABEL)


def moments_aggregate(columns: Sequence[str] = MODEL_COLUMNS) -> Column:
    """Aggregate finite columns into the struct expected by `Moments.from_row`.

    Spark accumulates covariances around the running mean, which avoids the catastrophic cancellation
    that sums of squares would suffer for epochs near 1.7e9.
    """
    return struct(
        count("*").alias("n"),
        array(*map(avg, columns)).alias("mean"),
        array(*map(F.min, columns)).alias("low"),
        array(*map(F.max, columns)).alias("high"),
        array(
            *(covar_pop(a, b) for a, b in combinations_with_replacement(columns, 2))
        ).alias("upper_triangle"),
    )


@dataclass(frozen=True, eq=False)
class Moments:
    """Population moments of a set of columns. Min and max identify constant columns despite floating-point error."""

    columns: tuple[str, ...]
    n: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    cov: np.ndarray

    @classmethod
    def empty(cls, columns: Sequence[str] = MODEL_COLUMNS) -> "Moments":
        """Return the moments of an empty dataset, the identity for addition."""
        n_columns = len(columns)
        infinity = np.full(n_columns, np.inf)
        return cls(
            tuple(columns),
            0,
            np.zeros(n_columns),
            infinity,
            -infinity,
            np.zeros((n_columns, n_columns)),
        )

    @classmethod
    def from_row(cls, row: Row, columns: Sequence[str] = MODEL_COLUMNS) -> "Moments":
        """Build moments from a collected `moments_aggregate`. Constant columns get covariances of exactly 0."""
        if row.n == 0:
            return cls.empty(columns)
        cov = np.zeros((len(columns), len(columns)))
        cov[np.triu_indices(len(columns))] = row.upper_triangle
        cov += np.triu(cov, 1).T
        low, high = np.array(row.low), np.array(row.high)
        varies = low < high
        return cls(
            tuple(columns),
            row.n,
            np.where(varies, row.mean, low),
            low,
            high,
            cov * np.outer(varies, varies),
        )

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two disjoint sets of rows (Chan, Golub and LeVeque, 1979)."""
        if not (self.n and other.n):
            return self if self.n else other
        n = self.n + other.n
        self_weight = self.n / n
        other_weight = other.n / n
        delta = other.mean - self.mean
        cov = (
            self_weight * self.cov
            + other_weight * other.cov
            + self_weight * other_weight * np.outer(delta, delta)
        )
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return Moments(
            self.columns, n, self.mean + other_weight * delta, low, high, cov
        )

    def positions(self, columns: Sequence[str]) -> list[int]:
        return [self.columns.index(name) for name in columns]

    def covariance(self, a: str, b: str) -> float | None:
        return float(self.cov[tuple(self.positions([a, b]))]) if self.n else None

    def correlation(self, a: str, b: str) -> float | None:
        """Return the Pearson correlation, or None if either column is constant."""
        scale = math.prod(
            math.sqrt(self.covariance(name, name) or 0) for name in (a, b)
        )
        return min(max(self.covariance(a, b) / scale, -1.0), 1.0) if scale else None

    def rmse(self, model: LinearModel | None, label: str = LABEL) -> float | None:
        """Return the model's root mean squared error on these rows, or None if there are no rows or no model."""
        if model is None or not self.n:
            return None
        error_weights = np.zeros(len(self.columns))
        error_weights[self.positions([*model.features, label])] = [*model.weights, -1.0]
        bias = model.intercept + error_weights @ self.mean
        return math.sqrt(
            max(error_weights @ self.cov @ error_weights, 0.0) + bias * bias
        )


def compute_moments(df: DataFrame, columns: Sequence[str] = MODEL_COLUMNS) -> Moments:
    return Moments.from_row(df.agg(moments_aggregate(columns)).first()[0], columns)


def compute_moments_by_key(
    df: DataFrame, key: Column, columns: Sequence[str] = MODEL_COLUMNS
) -> dict[object, Moments]:
    """Collect moments for each value of a low-cardinality key, such as a fold or a day."""
    groups = (
        df.groupBy(key.alias("key"))
        .agg(moments_aggregate(columns).alias("moments"))
        .collect()
    )
    return {group.key: Moments.from_row(group.moments, columns) for group in groups}


def compute_split_moments(df: DataFrame, is_train: Column) -> tuple[Moments, Moments]:
    """Compute the moments of the training and test sets in one pass."""
    moments_by_split = compute_moments_by_key(df, is_train)
    return moments_by_split.get(True, Moments.empty()), moments_by_split.get(
        False, Moments.empty()
    )
