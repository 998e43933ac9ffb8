"""Means and covariances by a low-cardinality key, and linear functions as column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for a multivariate normal model, plus each column's min and max."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        count = self.count + other.count
        mean_delta = other.mean - self.mean
        between_scatter = np.outer(mean_delta, mean_delta) * (
            self.count * other.count / count
        )
        return Moments(
            count,
            self.mean + mean_delta * (other.count / count),
            self.scatter + other.scatter + between_scatter,
            np.minimum(self.least, other.least),
            np.maximum(self.greatest, other.greatest),
        )


def collect_moments(df: DataFrame, group_key: Column, columns: Sequence[str]) -> dict:
    """Collect the moments of ``columns`` per ``group_key``, which must have low cardinality.

    Within a group, a column must be either never null or always null. All-null columns get NaN
    moments.
    """
    upper_indices = np.triu_indices(len(columns))
    stat_exprs = [
        [f"avg({name})" for name in columns],
        [f"covar_pop({columns[i]}, {columns[j]})" for i, j in zip(*upper_indices)],
        [f"min({name})" for name in columns],
        [f"max({name})" for name in columns],
    ]
    aggregates = [expr(f"array({', '.join(exprs)})") for exprs in stat_exprs]
    moments = {}
    for key, count, *stats in (
        df.groupBy(group_key).agg(F.count("*"), *aggregates).collect()
    ):
        mean, upper_triangle, min_values, max_values = (
            np.array(values, dtype=float) for values in stats
        )
        covariance = np.empty((len(columns), len(columns)))
        covariance[upper_indices] = covariance[upper_indices[::-1]] = upper_triangle
        moments[key] = Moments(count, mean, covariance * count, min_values, max_values)
    return dict(sorted(moments.items()))


def constants(values: np.ndarray) -> Column:
    """Convert a vector or matrix to a literal array of doubles."""

    def to_sql(value: np.ndarray) -> str:
        return (
            f"array({', '.join(map(to_sql, value))})"
            if value.ndim
            else f"double('{value}')"
        )

    return expr(to_sql(np.asarray(values, dtype=float)))


def dot(weights: Column, values: Sequence[Column]) -> Column:
    """Return the dot product of the ``weights`` array and ``values``."""
    return sum(weights[position] * value for position, value in enumerate(values))
