"""Optimizer workarounds that prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, inline, lit, struct


def add_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows, blocking predicate pushdown so filters do not recompute ``columns``.

    Spark pushes a filter below a projection by inlining the projected expressions at every
    reference, which can evaluate a chain of regular expressions many times. Filters on a
    generator's output are not pushed down, even if it yields a single row.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, inline(array(struct(*columns)))).select(
        *df.columns
    )


def as_non_nullable(join_key: Column) -> Column:
    """Mark a computed numeric join key as non-nullable.

    Otherwise Spark pushes a null check down only one side of a self-join. The two plans then
    differ, so their shared scan and shuffle run twice.
    """
    return coalesce(join_key, lit(0))
