"""Predicates and row-wise reductions for double columns."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), null for null."""
    return F.abs(value) < math.inf


def is_positive(value: Column | str) -> Column:
    """Check for a finite, positive value using two comparisons that push down to Parquet scans."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    return when(is_finite(value), as_column(value))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def sum_of(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row, treating null as false."""
    return sum_of(when(condition, 1).otherwise(0) for condition in conditions)
