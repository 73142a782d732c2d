"""Cross-series analytics on the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barmill.analytics import copies, correlations, market, similarity
from barmill.operators.versions import closes
from barmill.queries.dataset import render_measures_sql, raw_bars
from barmill.queries.series import CLOSES_SQL, HOURLY_RETURNS_SQL, VALID_BARS_SQL
from barmill.storage import Scratch


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten and bottom ten series by daily return."""
    return market.find_top_movers(raw_bars(spark, data_dir))


def consolidated_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate quotes into one price per symbol and timestamp, with the range across feeds."""
    return market.consolidate_prices(raw_bars(spark, data_dir), Scratch(spark))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the beta of each series' returns against the overall market."""
    return market.compute_market_beta(closes(raw_bars(spark, data_dir)))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of hourly returns between symbols in the same feed."""
    return correlations.compute_return_correlations(closes(raw_bars(spark, data_dir)))


def copied_series_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of duplicate series.

    Renamed files and resold feeds would otherwise be treated as independent sources.
    """
    return copies.find_duplicate_series_groups(
        raw_bars(spark, data_dir), Scratch(spark)
    )


def similar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five earlier days most similar in price movement to each series' latest full day."""
    return similarity.find_similar_days(
        closes(raw_bars(spark, data_dir)), Scratch(spark)
    )


TOP_MOVERS_SQL = f"""
WITH days AS (
    SELECT feed_id, symbol, datetime::DATE AS bar_day, arg_max(close, datetime) AS close
    FROM ({CLOSES_SQL}) GROUP BY feed_id, symbol, bar_day
), moves AS (
    SELECT today.* EXCLUDE (close), today.close / before.close - 1 AS day_return,
           unnest(['best', 'worst']) AS side, unnest([-1, 1]) AS direction
    FROM days today JOIN days before USING (feed_id, symbol)
    WHERE today.bar_day = before.bar_day + 1
)
SELECT bar_day, side, (row_number() OVER (
           PARTITION BY bar_day, side ORDER BY direction * day_return, feed_id, symbol
       ))::INT AS place, feed_id, symbol, day_return
FROM moves QUALIFY place <= 10
"""

CONSOLIDATED_PRICES_SQL = f"""
SELECT symbol, datetime, count(*) AS feed_count, median(close) AS median_close,
       min(close) AS min_close, max(close) AS max_close, sum(volume) AS total_volume,
       sum(close * volume) / nullif(sum(volume), 0) AS weighted_close
FROM ({VALID_BARS_SQL}) GROUP BY symbol, datetime
"""

CLEAN_RETURNS_SQL = f"SELECT * FROM ({HOURLY_RETURNS_SQL}) WHERE abs(log_return) <= 0.5"

MARKET_BETA_SQL = f"""
SELECT feed_id, symbol, count(*) AS return_count, regr_intercept(log_return, market) AS alpha,
       regr_slope(log_return, market) AS beta
FROM (SELECT *, avg(log_return) OVER (PARTITION BY datetime) AS market FROM ({CLEAN_RETURNS_SQL}))
GROUP BY feed_id, symbol HAVING count(*) >= 24 AND min(market) < max(market)
"""

RETURN_CORRELATIONS_SQL = f"""
WITH returns AS ({CLEAN_RETURNS_SQL})
SELECT feed_id, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_count,
       CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
            THEN corr(a.log_return, b.log_return) END AS correlation
FROM returns a JOIN returns b USING (feed_id, datetime) WHERE a.symbol < b.symbol
GROUP BY feed_id, symbol_a, symbol_b HAVING count(*) >= 24
"""

COPIED_SERIES_GROUPS_SQL = f"""
WITH RECURSIVE traded AS (
    SELECT DISTINCT struct_pack(feed_id, symbol) AS series, datetime, open, high, low, close, volume
    FROM raw_bars WHERE {render_measures_sql("isfinite({0})", " AND ")} AND volume > 0
), links AS (
    SELECT a.series AS one, b.series AS other
    FROM traded a JOIN traded b USING (datetime, open, high, low, close, volume)
    GROUP BY one, other HAVING count(DISTINCT datetime) >= 24
), reach AS (
    SELECT DISTINCT struct_pack(feed_id, symbol) AS series, series AS reached FROM raw_bars
    UNION SELECT series, other FROM reach JOIN links ON reached = one
)
SELECT series.feed_id AS feed_id, series.symbol AS symbol, (min(reached)).feed_id AS group_feed_id,
       (min(reached)).symbol AS group_symbol, count(*) AS group_size
FROM reach GROUP BY series
"""
