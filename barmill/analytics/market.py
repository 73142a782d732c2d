"""Market-wide analytics across all series and feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    first,
    lit,
    median,
    regr_intercept,
    regr_slope,
    row_number,
    shiftright,
    struct,
    try_divide,
    when,
)

from barmill.analytics.series import compute_clean_returns
from barmill.functions.clock import day_of
from barmill.operators.keys import assign_ids
from barmill.operators.versions import has_valid_close, get_latest_valid_bars
from barmill.operators.windows import (
    lag_by_hours,
    with_group_aggregates,
    with_window_columns,
)
from barmill.schemas import SERIES_KEY
from barmill.storage import Scratch

_QUOTE_KEY = ["symbol", "datetime"]


def find_top_movers(raw: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` best and worst series by close-to-close daily return.

    Spark also pushes the rank limit on ``place`` below the shuffle, so only each task's local top
    rows reach the final ranking.
    """
    last_close = F.max(struct("datetime", "loaded_at", "close"))["close"]
    daily_closes = (
        raw.filter(has_valid_close())
        .groupBy(*SERIES_KEY, day_of("datetime").alias("bar_day"))
        .agg(last_close.alias("close"))
        .withColumn("datetime", col("bar_day").cast("timestamp_ntz"))
    )
    day_return = col("day_return")
    rank_window = Window.partitionBy("bar_day", "side").orderBy(
        when(col("side") == "best", -day_return).otherwise(day_return), *SERIES_KEY
    )
    return (
        with_window_columns(
            daily_closes,
            lambda window: {"before": lag_by_hours("close", window, 24)},
            24,
        )
        .filter(col("before").isNotNull())
        .withColumn("day_return", col("close") / col("before") - 1)
        .withColumn("side", explode(lit(["best", "worst"])))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("bar_day", "side", "place", *SERIES_KEY, "day_return")
    )


def consolidate_prices(
    raw: DataFrame, scratch: Scratch, max_feeds_in_memory: int = 10_000
) -> DataFrame:
    """Compute the exact median, range and volume-weighted mean close per symbol and timestamp.

    The median aggregate buffers each group in memory, and a group has one bar per feed. With more
    than ``max_feeds_in_memory`` feeds, the median is computed with a distributed sort instead.
    """
    bars = get_latest_valid_bars(raw).select(*_QUOTE_KEY, "close", "volume")
    feed_count = count("*").alias("feed_count")
    summary_aggs = [
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.sum("volume").alias("total_volume"),
        try_divide(F.sum(col("close") * col("volume")), F.sum("volume")).alias(
            "weighted_close"
        ),
    ]
    if raw.select("feed_id").distinct().count() <= max_feeds_in_memory:
        return bars.groupBy(*_QUOTE_KEY).agg(
            feed_count, median("close").alias("median_close"), *summary_aggs
        )

    ranked = assign_ids(bars, [*_QUOTE_KEY, "close"], scratch, into="rank")
    rank_bounds_sum = F.min("rank") + F.max("rank")
    median_ranks = array(
        shiftright(rank_bounds_sum, 1), shiftright(rank_bounds_sum + 1, 1)
    )
    return (
        ranked.groupBy(*_QUOTE_KEY)
        .agg(
            feed_count,
            struct(*summary_aggs).alias("spread"),
            median_ranks.alias("middle"),
        )
        .withColumn("rank", explode("middle"))
        .join(ranked.select("rank", "close"), "rank")
        .groupBy(*_QUOTE_KEY, "feed_count")
        .agg(
            F.sum(col("close") / 2).alias("median_close"),
            first("spread").alias("spread"),
        )
        .select(*_QUOTE_KEY, "feed_count", "median_close", "spread.*")
    )


def compute_market_beta(closes: DataFrame, min_returns: int = 24) -> DataFrame:
    """Fit an OLS regression of each series' hourly returns on the equal-weighted market return."""
    market_aggs = {"total": ("sum", "log_return"), "members": ("sum", lit(1))}
    market_return = col("total") / col("members")
    return (
        with_group_aggregates(
            compute_clean_returns(closes),
            ["datetime"],
            market_aggs,
            salt_by=SERIES_KEY,
            salts=64,
        )
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("return_count"),
            regr_intercept("log_return", market_return).alias("alpha"),
            regr_slope("log_return", market_return).alias("beta"),
            (F.min(market_return) < F.max(market_return)).alias("market_moves"),
        )
        .filter((col("return_count") >= min_returns) & col("market_moves"))
        .drop("market_moves")
    )
