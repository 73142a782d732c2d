"""Compute means and covariances of a few columns in a single distributed pass."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barmill.functions.numbers import sum_of


def compute_mean_and_covariance(
    df: DataFrame, columns: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean vector and covariance matrix, or zeros for empty input.

    Values must be of moderate magnitude to avoid losing precision.
    """
    products = [col(a) * col(b) for a, b in combinations_with_replacement(columns, 2)]
    count, *sums = df.agg(F.count("*"), *map(F.sum, [*columns, *products])).first()
    averages = np.array([total or 0.0 for total in sums]) / max(count, 1)
    means = averages[: len(columns)]
    upper = np.zeros((len(columns), len(columns)))
    upper[np.triu_indices(len(columns))] = averages[len(columns) :]
    return means, upper + np.triu(upper, 1).T - np.outer(means, means)


def linear_predictor(
    weights: Sequence[float], columns: Sequence[str], intercept: float = 0.0
) -> Column:
    """Return the weighted sum of ``columns`` plus ``intercept``.

    Coefficients are rounded to six decimal places to mask differences in summation order.
    """
    terms = (
        col(name) * round(float(weight), 6) for weight, name in zip(weights, columns)
    )
    return sum_of(terms) + round(float(intercept), 6)
