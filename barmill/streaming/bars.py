"""Maintain tables from a stream of raw rows that may be duplicated, restated or late.

Arbitrarily late data is accepted, so per-bar state cannot be evicted with a watermark. It is instead
stored in append-only tables partitioned by week and by a hash bucket of the feed. Each micro-batch
reads only the affected partitions and shuffles only the existing rows for its own series and days.
Spark's state store is used only for small state: one row per series.

A table's bucket count is fixed at creation; use more buckets when there are many feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, count, lit, struct
from pyspark.sql.streaming import StreamingQuery

from barmill.analytics.series import daily_bars
from barmill.functions.clock import day_of
from barmill.operators.versions import has_valid_close, is_valid_bar, latest_bars
from barmill.schemas import (
    DAY,
    DOUBLE,
    DOUBLE_MEASURES,
    LONG,
    SERIES_KEY,
    TEXT,
    TIME,
    RAW_WITH_LINEAGE,
    TableDefinition,
    columns,
)
from barmill.storage import Scratch
from barmill.streaming.runner import Progress, start
from barmill.tables import Mark, ParquetTable

_BUCKET_OPTIONS = {"bucket_by": "feed_id", "buckets": 8}
_PARTITION_OPTIONS = {"period": "week", **_BUCKET_OPTIONS}

DISTINCT_BARS = TableDefinition(
    columns(feed_id=LONG, symbol=TEXT, datetime=TIME, **DOUBLE_MEASURES),
    split_by="datetime",
    **_PARTITION_OPTIONS,
)
LATEST_PRICES = TableDefinition(
    columns(
        feed_id=LONG,
        symbol=TEXT,
        datetime=TIME,
        loaded_at=TIME,
        close=DOUBLE,
        rows_seen=LONG,
    ),
    **_BUCKET_OPTIONS,
)
HOURLY_VERSIONS = TableDefinition(
    RAW_WITH_LINEAGE.schema, split_by="datetime", **_PARTITION_OPTIONS
)
DAILY_BARS = TableDefinition(
    columns(feed_id=LONG, symbol=TEXT, bar_day=DAY, **DOUBLE_MEASURES, bar_count=LONG),
    split_by="bar_day",
    **_PARTITION_OPTIONS,
)

_SERIES_DAY_KEY = [*SERIES_KEY, "bar_day"]


def keep_distinct_bars(
    raw: DataFrame, progress: Progress, bars: ParquetTable
) -> StreamingQuery:
    """Append rows to ``bars``, deduplicating across batches on series, timestamp and measures."""

    def append_new_bars(batch_df: DataFrame, mark: Mark) -> None:
        with Scratch(bars.spark) as scratch:
            batch_df = scratch.save(batch_df)
            if partitions := bars.periods_in(batch_df):
                existing_df = _filter_by_series_days(
                    bars.read_periods(partitions),
                    scratch.save(_get_series_days(batch_df)),
                )
                new_df = (
                    existing_df.withColumn("is_new", lit(False))
                    .unionByName(batch_df.withColumn("is_new", lit(True)))
                    .groupBy(*batch_df.columns)
                    .agg(bool_and("is_new").alias("is_new"))
                    .filter("is_new")
                )
                bars.append(new_df, mark)
        bars.compact()

    return start(raw.select(*bars.definition.schema.names), progress, append_new_bars)


def keep_latest_prices(
    raw: DataFrame, progress: Progress, prices: ParquetTable
) -> StreamingQuery:
    """Upsert the latest close and running row count for each series into ``prices``."""

    def upsert_batch(batch_df: DataFrame, mark: Mark) -> None:
        with Scratch(prices.spark) as scratch:
            # Even a replayed batch must be fully consumed for Spark to commit its state.
            prices.upsert(scratch.save(batch_df), SERIES_KEY, mark)

    latest_price = F.max(struct("datetime", "loaded_at", "close"))
    latest_df = (
        raw.filter(has_valid_close())
        .groupBy(*SERIES_KEY)
        .agg(latest_price.alias("newest"), count("*").alias("rows_seen"))
        .select(*SERIES_KEY, "newest.*", "rows_seen")
    )
    return start(latest_df, progress, upsert_batch, output_mode="update")


def keep_daily_bars(
    raw: DataFrame, progress: Progress, hourly: ParquetTable, daily: ParquetTable
) -> StreamingQuery:
    """Upsert one bar per series and day into ``daily``, storing the source versions in ``hourly``.

    Affected days are fully recomputed, so superseded versions do not contribute to the high or low.
    """

    def upsert_batch(batch_df: DataFrame, mark: Mark) -> None:
        with Scratch(daily.spark) as scratch:
            latest_df = latest_bars(batch_df).drop("copies")
            base_version = hourly.version()
            if hourly.has(mark):
                # Appending a batch replayed after a restart is a no-op, leaving nothing to read back.
                incoming_df = scratch.save(latest_df)
            else:
                hourly.append(latest_df, mark)
                incoming_df = hourly.read_since(base_version)
            series_days_df = scratch.save(_get_series_days(incoming_df))
            if partitions := hourly.periods_in(series_days_df):
                existing_df = _filter_by_series_days(
                    hourly.read_periods(partitions, base_version), series_days_df
                )
                versions_df = existing_df.unionByName(incoming_df)
                daily.upsert(
                    scratch.save(daily_bars(latest_bars(versions_df))),
                    _SERIES_DAY_KEY,
                    mark,
                )
        hourly.compact(merge=latest_bars)

    return start(raw.filter(is_valid_bar()), progress, upsert_batch)


def _get_series_days(df: DataFrame) -> DataFrame:
    """Return the distinct (series, day) pairs, with the day in the ``datetime`` column."""
    return df.select(*SERIES_KEY, day_of("datetime").alias("datetime")).distinct()


def _filter_by_series_days(df: DataFrame, series_days_df: DataFrame) -> DataFrame:
    """Filter rows to the given (series, day) pairs, including matches on a null date."""
    series_day = struct(*SERIES_KEY, day_of("datetime").alias("bar_day"))
    keys_df = series_days_df.select(series_day.alias("series_day"))
    return df.join(keys_df, series_day == keys_df["series_day"], "left_semi")
