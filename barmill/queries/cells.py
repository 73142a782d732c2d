"""Queries that parse raw cell strings into typed values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnan, isnull

from barmill.functions.conversions import (
    MISSING_TOKENS,
    is_unstorable,
    try_to_bar_time,
    try_to_measure,
    try_to_price,
)
from barmill.functions.numbers import count_true
from barmill.queries.dataset import render_measures_sql, read_table
from barmill.schemas import MEASURES


def to_bar_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's wall-clock timestamp and flag whether it is valid for loading."""
    return (
        read_table(spark, data_dir, "bar_cells")
        .select("row_id", try_to_bar_time("datetime").alias("bar_time"))
        .withColumn("valid", col("bar_time").isNotNull())
    )


def to_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's measures as doubles and count missing (NaN) and invalid (null) values."""
    return _read_parsed_measures(spark, data_dir).withColumns(
        {
            "missing_count": count_true(map(isnan, MEASURES)),
            "invalid_count": count_true(map(isnull, MEASURES)),
        }
    )


def to_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record's measures to exact decimals and count the values that overflow."""
    return _read_parsed_measures(spark, data_dir).select(
        "row_id",
        *[try_to_price(name).alias(name) for name in MEASURES],
        count_true(map(is_unstorable, MEASURES)).alias("unstorable_count"),
    )


def _read_parsed_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = read_table(spark, data_dir, "bar_cells")
    return cells.select(
        "row_id", *[try_to_measure(name).alias(name) for name in MEASURES]
    )


TIME_FROM_TEXT_SQL = r"""
CASE WHEN regexp_full_match(trim(datetime, ' '),
        '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?'
        || '(Z|[+-]([01]\d|2[0-3])(:[0-5]\d)?)?)?')
      AND NOT regexp_matches(datetime, '^ *(\d\d/\d\d/)?0000')
THEN try_strptime(trim(datetime, ' ')[:10], ['%Y-%m-%d', '%m/%d/%Y'])
    + to_hours(('0' || regexp_extract(datetime, '[ T](\d\d):', 1))::INT)
    + to_minutes(('0' || regexp_extract(datetime, '[ T]\d\d:(\d\d)', 1))::INT)
    + to_seconds(('0' || regexp_extract(datetime, '[ T]\d\d:\d\d:(\d\d)', 1))::INT)
    + to_microseconds((rpad(regexp_extract(datetime, '\.(\d{1,7})', 1), 7, '0')::INT + 5) // 10)
END"""

DOUBLE_FROM_TEXT_SQL = rf"""
CASE WHEN coalesce(trim({{0}}, ' '), '') IN {MISSING_TOKENS} THEN 'NaN'::DOUBLE
     WHEN regexp_full_match({{0}}, ' *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity)) *')
     THEN {{0}}::DOUBLE END"""

DECIMAL_FROM_DOUBLE_SQL = """
CASE WHEN abs({0}) < 5e-19 THEN 0 ELSE try_cast({0}::VARCHAR AS DECIMAL(38, 18)) END"""

CONVERTED_COLUMNS_SQL = f"""
* REPLACE ({TIME_FROM_TEXT_SQL} AS datetime, {render_measures_sql(DOUBLE_FROM_TEXT_SQL + " AS {0}")})"""

BAR_TIMES_SQL = f"""
SELECT row_id, {TIME_FROM_TEXT_SQL} AS bar_time, bar_time IS NOT NULL AS valid FROM bar_cells
"""

MEASURES_SQL = f"""
SELECT row_id, open, high, low, close, volume,
       {render_measures_sql("(isnan({0}) IS TRUE)::INT", " + ")} AS missing_count,
       {render_measures_sql("({0} IS NULL)::INT", " + ")} AS invalid_count
FROM (SELECT {CONVERTED_COLUMNS_SQL} FROM bar_cells)
"""

PRICES_SQL = f"""
SELECT row_id, {render_measures_sql(DECIMAL_FROM_DOUBLE_SQL + " AS {0}")},
       {render_measures_sql("((abs(m.{0}) >= 1e20 AND NOT isnan(m.{0})) IS TRUE)::INT", " + ")}
           AS unstorable_count
FROM ({MEASURES_SQL}) m
"""
