"""Detect multivariate outliers: unusual combinations of individually plausible values."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import IntegralType


@dataclass(frozen=True)
class MultivariateStats:
    """The mean vector and uncorrelated linear combinations of a set of columns.

    Each entry in `directions` has one weight per column and a corresponding entry in `variances`.
    Both are empty if there are too few rows or the covariance matrix is singular.
    """

    columns: Sequence[str]
    mean: Sequence[float] = ()
    directions: Sequence[Sequence[float]] = ()
    variances: Sequence[float] = ()

    @classmethod
    def learn(cls, df: DataFrame, columns: Sequence[str]) -> MultivariateStats:
        """Compute the statistics in one aggregation, skipping rows with missing values.

        Integers and decimals are summed exactly, so a singular covariance matrix is detected
        instead of producing huge scores through rounding error.
        """
        values = [_cast_integer_to_decimal(df, name) for name in columns]
        indices = range(len(columns))
        pairs = list(combinations_with_replacement(indices, 2))
        count, sums, product_sums = (
            df.dropna(subset=list(columns))
            .agg(
                F.count("*"),
                struct(*map(F.sum, values)),
                struct(*[F.sum(values[i] * values[j]) for i, j in pairs]),
            )
            .first()
        )
        if count <= len(columns):
            return cls(columns)
        mean = [Fraction(value) / count for value in sums]
        covariance = [[Fraction(0) for _ in indices] for _ in indices]
        for (i, j), product_sum in zip(pairs, product_sums, strict=True):
            comoment = Fraction(product_sum) - count * mean[i] * mean[j]
            covariance[i][j] = covariance[j][i] = comoment / (count - 1)
        return cls(columns, list(map(float, mean)), *_decorrelate(covariance))

    def distance(self) -> Column:
        """Return the squared Mahalanobis distance from the mean, or null if no model was fitted."""
        if not self.directions:
            return lit(None).cast("double")
        means = zip(self.columns, self.mean, strict=True)
        deviations = [col(name).cast("double") - mean for name, mean in means]
        return sum(
            sum(map(operator.mul, deviations, direction)) ** 2 / variance
            for direction, variance in zip(self.directions, self.variances, strict=True)
        )


def _cast_integer_to_decimal(df: DataFrame, name: str) -> Column:
    is_integer = isinstance(df.schema[name].dataType, IntegralType)
    return col(name).cast("decimal(19,0)") if is_integer else col(name)


def _decorrelate(
    covariance: list[list[Fraction]],
) -> tuple[list[list[float]], list[float]]:
    """Return the rows of inverse(L) and the diagonal of D, where covariance = L D transpose(L)."""
    size = len(covariance)
    rows = [
        [*row, *(Fraction(i == j) for j in range(size))]
        for i, row in enumerate(covariance)
    ]
    for pivot in range(size):
        if rows[pivot][pivot] <= 0:
            return [], []
        for k in range(pivot + 1, size):
            factor = rows[k][pivot] / rows[pivot][pivot]
            rows[k] = [
                x - factor * y for x, y in zip(rows[k], rows[pivot], strict=True)
            ]
    directions = [list(map(float, row[size:])) for row in rows]
    return directions, [float(row[i]) for i, row in enumerate(rows)]
