"""A low-dimensional multivariate Gaussian, fitted in one pass and applied as column expressions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keeps the covariance matrix invertible when a column is constant.
_VARIANCE_FLOOR = 1e-3


@dataclass(frozen=True)
class Gaussian:
    columns: list[str]
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, columns: list[str]) -> Gaussian:
        def avg_array_sql(terms: list[str]) -> str:
            return f"array({', '.join(f'ifnull(avg({term}), 0)' for term in terms)})"

        products = [
            " * ".join(sorted((left, right))) for left in columns for right in columns
        ]
        stats = df.selectExpr(avg_array_sql(columns), avg_array_sql(products)).first()
        mean, moments = map(np.array, stats)
        covariance = moments.reshape(len(columns), -1) - np.outer(mean, mean)
        return cls(columns, mean, covariance + _VARIANCE_FLOOR * np.eye(len(columns)))

    def distance(self) -> Column:
        """Return the Mahalanobis distance from the mean."""
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance))
        whitened_exprs = (
            " + ".join(
                f"{weight}D * {offset}" for weight, offset in zip(row, self._offsets())
            )
            for row in whitening.tolist()
        )
        return F.expr(
            f"sqrt({' + '.join(f'pow({expr}, 2)' for expr in whitened_exprs)})"
        )

    def farthest_column(self) -> Column:
        """Return the name of the column with the largest absolute z-score."""
        stddevs = np.sqrt(np.diag(self.covariance)).tolist()
        z_scores = (
            f"struct(abs({offset}) / {stddev}D AS size, '{name}' AS name)"
            for name, offset, stddev in zip(self.columns, self._offsets(), stddevs)
        )
        return F.expr(f"array_max(array({', '.join(z_scores)})).name")

    def _offsets(self) -> list[str]:
        return [
            f"({name} - {mean}D)"
            for name, mean in zip(self.columns, self.mean.tolist())
        ]
