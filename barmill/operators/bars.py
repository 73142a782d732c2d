"""Projections and unions of bars."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import DecimalType

from barmill.functions.conversions import (
    WHOLE_DIGITS,
    is_unstorable,
    to_price,
    try_to_bar_time,
    try_to_measure,
)
from barmill.functions.numbers import any_of
from barmill.operators.evaluation import add_pushdown_barrier
from barmill.schemas import BAR_COLUMNS, MEASURES, RAW


def select_bar_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``extra_columns`` and the six bar columns. Bar column names are case-sensitive."""
    if missing := [name for name in BAR_COLUMNS if name not in df.columns]:
        raise ValueError(f"bar columns are missing: {', '.join(missing)}")
    return df.select(*extra_columns, *BAR_COLUMNS)


def union_bars(*tables: DataFrame) -> DataFrame:
    """Union raw tables by column name, casting measures to double and keeping ``id`` if present."""

    def align_schema(table: DataFrame) -> DataFrame:
        id_col = col("id") if "id" in table.columns else lit(None)
        return select_bar_columns(
            table.withColumn("id", id_col.cast("long")), "id"
        ).withColumns({name: col(name).cast("double") for name in MEASURES})

    tables = tables or [SparkSession.active().createDataFrame([], RAW.schema)]
    return reduce(DataFrame.unionByName, map(align_schema, tables))


def to_close_prices(bars: DataFrame, *extra_columns: str, scale: int = 18) -> DataFrame:
    """Project bars to the curated schema: timestamp as ``date``, decimal close as ``price_usd``."""
    if isinstance(bars.schema["close"].dataType, DecimalType):
        price = col("close").cast(DecimalType(WHOLE_DIGITS + scale, scale))
    else:
        price = to_price("close", scale)
    return bars.select(
        *extra_columns, col("datetime").alias("date"), price.alias("price_usd")
    )


def build_cell_conversions(formats: Sequence[str] = ()) -> dict[str, Column]:
    """Build expressions parsing six string fields to a timestamp and doubles, null if invalid."""
    measures = {name: try_to_measure(name) for name in MEASURES}
    return {"datetime": try_to_bar_time("datetime", formats), **measures}


def conversion_error_reason(exact: bool = False) -> Column:
    """Return a converted record's rejection reason: "bad_time", "bad_measure" or null if valid.

    With ``exact``, measures that do not fit a decimal column are also rejected.
    """
    error_conditions = [col(name).isNull() for name in MEASURES]
    if exact:
        error_conditions += [is_unstorable(name) for name in MEASURES]
    return when(col("datetime").isNull(), "bad_time").when(
        any_of(error_conditions), "bad_measure"
    )


def convert_records(records: DataFrame, formats: Sequence[str] = ()) -> DataFrame:
    """Convert records that are already split into fields to typed bars.

    Rejected records get a ``reason`` and keep their raw values in the ``original`` struct.
    """
    converted = (
        records.withColumns(
            {"original": struct(*BAR_COLUMNS), **build_cell_conversions(formats)}
        )
        .withColumn("reason", conversion_error_reason())
        .withColumn("original", when(col("reason").isNotNull(), col("original")))
    )
    return add_pushdown_barrier(converted, "reason", "original", *BAR_COLUMNS)
