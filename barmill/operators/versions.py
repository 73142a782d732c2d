"""Deduplication of reloaded raw data to the latest version of each bar.

A bar is keyed by ``feed_id``, ``symbol`` and ``datetime``. Rows are compared as structs, where null
sorts below and NaN above every number, and each equals itself. Every operator starts with an
aggregation, so duplicates are combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from barmill.functions.numbers import all_of, is_finite, is_positive
from barmill.schemas import BAR_KEY, MEASURES, PRICES

# Ties within a load are resolved by taking the greatest row, comparing these columns in order.
TIE_BREAK_COLUMNS = ("close", "open", "high", "low", "volume")


def has_timestamp() -> Column:
    return col("datetime").isNotNull()


def has_valid_close() -> Column:
    """Check that a raw row has a timestamp and a finite, positive close."""
    return has_timestamp() & is_positive("close")


def is_valid_bar() -> Column:
    """Check that a raw row has a timestamp, finite positive OHLC prices and a valid volume."""
    has_valid_volume = (col("volume") >= 0) & is_finite("volume")
    return all_of([has_timestamp(), *map(is_positive, PRICES), has_valid_volume])


def latest_bars(raw: DataFrame) -> DataFrame:
    """Return the latest version of each timestamped bar, with its raw row count as ``copies``."""
    return (
        raw.filter(has_timestamp())
        .groupBy(*BAR_KEY)
        .agg(
            F.max(struct("loaded_at", *TIE_BREAK_COLUMNS)).alias("row"),
            count("*").alias("copies"),
        )
        .select(
            *BAR_KEY, *[f"row.{name}" for name in (*MEASURES, "loaded_at")], "copies"
        )
    )


def get_latest_valid_bars(raw: DataFrame) -> DataFrame:
    """Return the latest valid version of each bar."""
    return latest_bars(raw.filter(is_valid_bar())).drop("copies")


def closes(raw: DataFrame, *within: str) -> DataFrame:
    """Return the latest finite, positive ``close``, grouped by bar and the ``within`` columns."""
    latest = F.max(struct("loaded_at", "close"))
    return (
        raw.filter(has_valid_close())
        .groupBy(*BAR_KEY, *within)
        .agg(latest["close"].alias("close"))
    )
