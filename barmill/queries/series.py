"""Time series analytics for each series in the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barmill.analytics import backtest, series, smoothing
from barmill.operators.versions import closes, get_latest_valid_bars
from barmill.queries.dataset import render_measures_sql, raw_bars
from barmill.queries.raw import MEASURES_DESC_ORDER_SQL
from barmill.storage import Scratch


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample hourly bars to daily, weekly and monthly bars."""
    return series.resample_bars(get_latest_valid_bars(raw_bars(spark, data_dir)))


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each series that need a backfill."""
    return series.find_hourly_gaps(raw_bars(spark, data_dir))


def stale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the series that lag their feed's latest bar by more than a day."""
    return series.find_stale_series(raw_bars(spark, data_dir))


def fill_hourly_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill closes onto a regular hourly grid, for up to 24 hours after each bar.

    This aligns series that have gaps. Values never come from a later bar, so there is no lookahead.
    """
    return series.forward_fill_hourly_closes(closes(raw_bars(spark, data_dir)))


def hourly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hour-over-hour return for each close."""
    return series.compute_hourly_returns(raw_bars(spark, data_dir), merge=closes)


def daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily realized volatility of each series."""
    return series.compute_daily_volatility(closes(raw_bars(spark, data_dir)))


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing one-day and one-week averages of the close, and its one-day min and max."""
    return series.compute_moving_averages(raw_bars(spark, data_dir), merge=closes)


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages (EMAs) of the close with spans of 12 and 26 bars."""
    return smoothing.compute_emas(closes(raw_bars(spark, data_dir)))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closes that are outliers relative to a centered 24-hour rolling median.

    A close more than twice or less than half the median is most likely caused by a misplaced
    decimal point.
    """
    return series.find_price_spikes(closes(raw_bars(spark, data_dir)))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown of each series and when it recovered."""
    return series.compute_max_drawdown(closes(raw_bars(spark, data_dir)))


def backtest_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a strategy that is long while the 12-bar average is above the 26-bar average.

    Returns each trade with its growth and the series' cumulative result. Price spikes are excluded.
    """
    return backtest.backtest_crossover(
        closes(raw_bars(spark, data_dir)), Scratch(spark)
    )


CLOSES_SQL = """
SELECT feed_id, symbol, datetime, close FROM raw_bars
WHERE datetime IS NOT NULL AND isfinite(close) AND close > 0
QUALIFY row_number() OVER (
    PARTITION BY feed_id, symbol, datetime ORDER BY loaded_at DESC, close DESC) = 1
"""

VALID_BARS_SQL = f"""
SELECT * FROM raw_bars
WHERE datetime IS NOT NULL AND {render_measures_sql("isfinite({0})", " AND ")}
      AND least(open, high, low, close) > 0 AND volume >= 0
QUALIFY row_number() OVER (
    PARTITION BY feed_id, symbol, datetime ORDER BY loaded_at DESC, {MEASURES_DESC_ORDER_SQL}) = 1
"""

OHLCV_AGGREGATES_SQL = """arg_min(open, datetime) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, datetime) AS close, sum(volume) AS volume, count(*) AS bar_count"""

RESAMPLED_BARS_SQL = f"""
SELECT feed_id, symbol, grain, date_trunc(grain, datetime)::DATE AS period_start,
       {OHLCV_AGGREGATES_SQL}
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM ({VALID_BARS_SQL}))
GROUP BY feed_id, symbol, grain, period_start
"""

MISSING_HOURS_SQL = """
SELECT feed_id, symbol, previous + INTERVAL 1 HOUR AS gap_start, hour - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', previous, hour) - 1 AS hours_missing
FROM (
    SELECT *, lag(hour) OVER (PARTITION BY feed_id, symbol ORDER BY hour) AS previous
    FROM (SELECT DISTINCT feed_id, symbol, date_trunc('hour', datetime) AS hour FROM raw_bars)
)
WHERE hours_missing > 0
"""

STALE_SERIES_SQL = """
SELECT feed_id, symbol, max(datetime) AS last_bar_time,
       max(max(datetime)) OVER (PARTITION BY feed_id) AS feed_bar_time,
       date_diff('hour', last_bar_time, feed_bar_time) AS hours_behind
FROM raw_bars GROUP BY feed_id, symbol QUALIFY hours_behind > 24
"""

HOURLY_GRID_SQL = f"""
WITH closes AS ({CLOSES_SQL}), grid AS (
    SELECT feed_id, symbol, unnest(generate_series(
        date_trunc('hour', min(datetime)), max(datetime), INTERVAL 1 HOUR)) AS grid_time
    FROM closes GROUP BY feed_id, symbol
)
SELECT grid.*, close, datetime AS source_time
FROM grid ASOF JOIN closes
ON grid.feed_id = closes.feed_id AND grid.symbol = closes.symbol AND grid_time >= datetime
WHERE grid_time <= datetime + INTERVAL 24 HOUR
"""

HOURLY_RETURNS_SQL = f"""
WITH closes AS ({CLOSES_SQL})
SELECT bar.*, bar.close / earlier.close - 1 AS simple_return,
       ln(bar.close / earlier.close) AS log_return
FROM closes bar LEFT JOIN closes earlier
ON bar.feed_id = earlier.feed_id AND bar.symbol = earlier.symbol
   AND bar.datetime = earlier.datetime + INTERVAL 1 HOUR
"""

DAILY_VOLATILITY_SQL = f"""
SELECT feed_id, symbol, datetime::DATE AS bar_day, count(*) AS return_count,
       sqrt(sum(log_return * log_return)) AS volatility
FROM ({HOURLY_RETURNS_SQL}) WHERE log_return IS NOT NULL GROUP BY feed_id, symbol, bar_day
"""

MOVING_AVERAGES_SQL = f"""
SELECT feed_id, symbol, datetime, count(*) OVER one_day AS bars_24h,
       avg(close) OVER one_day AS mean_24h, min(close) OVER one_day AS min_24h,
       max(close) OVER one_day AS max_24h, avg(close) OVER one_week AS mean_168h
FROM ({CLOSES_SQL})
WINDOW one_day AS (PARTITION BY feed_id, symbol ORDER BY epoch_us(datetime)
                   RANGE 24 * 3600000000 - 1 PRECEDING),
       one_week AS (PARTITION BY feed_id, symbol ORDER BY epoch_us(datetime)
                    RANGE 168 * 3600000000 - 1 PRECEDING)
"""

EXPONENTIAL_AVERAGES_SQL = f"""
SELECT * EXCLUDE (history),
       list_reduce(history, lambda average, price: (2 * price + 11 * average) / 13) AS ema_12,
       list_reduce(history, lambda average, price: (2 * price + 25 * average) / 27) AS ema_26
FROM (SELECT *, list(close) OVER (PARTITION BY feed_id, symbol ORDER BY datetime) AS history
      FROM ({CLOSES_SQL}))
"""

PRICE_SPIKES_SQL = f"""
SELECT *, median(close) OVER around AS median_close FROM ({CLOSES_SQL})
WINDOW around AS (PARTITION BY feed_id, symbol ORDER BY datetime
                  RANGE BETWEEN INTERVAL 12 HOUR PRECEDING AND INTERVAL 12 HOUR FOLLOWING)
QUALIFY count(*) OVER around >= 5 AND (close > 2 * median_close OR close < median_close / 2)
"""

MAX_DRAWDOWN_SQL = f"""
WITH peaks AS (
    SELECT *, max(close) OVER (PARTITION BY feed_id, symbol ORDER BY datetime) AS peak
    FROM ({CLOSES_SQL})
), troughs AS (
    SELECT feed_id, symbol, peak AS lost_peak, 1 - close / peak AS drawdown,
           CASE WHEN close / peak < 1 THEN datetime END AS trough_time
    FROM peaks
    QUALIFY row_number() OVER (PARTITION BY feed_id, symbol ORDER BY close / peak, datetime) = 1
)
SELECT feed_id, symbol, drawdown,
       min(datetime) FILTER (close = lost_peak AND drawdown > 0) AS peak_time, trough_time,
       min(datetime) FILTER (close >= lost_peak AND datetime > trough_time) AS recovery_time
FROM troughs JOIN peaks USING (feed_id, symbol) GROUP BY feed_id, symbol, drawdown, trough_time
"""
