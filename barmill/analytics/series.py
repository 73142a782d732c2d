"""Per-series analytics, where a series is one symbol from one feed.

``closes`` and ``bars`` must be deduplicated to one row per bar, as returned by
:mod:`barmill.operators.versions`. Functions given a ``merge`` function from that module also accept
raw rows. Windows operate on time blocks, so a long series is distributed across many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    create_map,
    explode,
    get,
    lag,
    least,
    lit,
    ln,
    max_by,
    min_by,
    posexplode_outer,
    sequence,
    sort_array,
    sqrt,
    struct,
    trunc,
    when,
)

from barmill.functions.clock import (
    HOUR_MICROS,
    day_of,
    epoch_micros,
    floor_div,
    epoch_hour,
    hour_start,
    microsecond,
)
from barmill.operators.evaluation import as_non_nullable
from barmill.operators.versions import has_timestamp
from barmill.operators.windows import (
    MergeFunction,
    accumulate,
    lag_by_hours,
    apply_in_overlapping_spans,
    sum_between,
    time_block,
    with_group_aggregates,
    with_window_columns,
    with_rolling_aggregates,
)
from barmill.schemas import BAR_KEY, SERIES_KEY

# An absolute hourly log return above this threshold is treated as a bad tick.
BAD_TICK_THRESHOLD = 0.5
# Safety margin, well above the rounding error in the standard deviation of log prices.
_ROUNDING_MARGIN = 0.02


def daily_bars(bars: DataFrame) -> DataFrame:
    """Roll hourly bars up to one bar per series and calendar day."""
    daily_groups = bars.groupBy(*SERIES_KEY, day_of("datetime").alias("bar_day"))
    return daily_groups.agg(
        *_build_ohlcv_aggregates("datetime"), count("*").alias("bar_count")
    )


def resample_bars(bars: DataFrame) -> DataFrame:
    """Resample to daily bars, plus weekly (from Monday) and monthly bars rolled up from them."""
    period_starts = create_map(
        lit("day"),
        "bar_day",
        lit("week"),
        trunc("bar_day", "week"),
        lit("month"),
        trunc("bar_day", "month"),
    )
    return (
        daily_bars(bars)
        .select("*", explode(period_starts).alias("grain", "period_start"))
        .groupBy(*SERIES_KEY, "grain", "period_start")
        .agg(*_build_ohlcv_aggregates("bar_day"), F.sum("bar_count").alias("bar_count"))
    )


def find_hourly_gaps(raw: DataFrame) -> DataFrame:
    """Return each range of consecutive missing clock hours between two hours that have data."""
    hours_by_block = (
        raw.filter(has_timestamp())
        .groupBy(*SERIES_KEY, time_block("datetime").alias("block"))
        .agg(sort_array(collect_set(epoch_hour("datetime"))).alias("hours"))
    )
    within_blocks = hours_by_block.select(
        "*", posexplode_outer("hours").alias("position", "hour")
    ).select(*SERIES_KEY, get("hours", col("position") - 1).alias("previous"), "hour")
    block_window = Window.partitionBy(*SERIES_KEY).orderBy("block")
    across_blocks = hours_by_block.select(
        *SERIES_KEY,
        "block",
        array_min("hours").alias("hour"),
        array_max("hours").alias("last"),
    ).select(*SERIES_KEY, lag("last").over(block_window).alias("previous"), "hour")
    prev_hour, hour = col("previous"), col("hour")
    return (
        within_blocks.unionByName(across_blocks)
        .filter(hour - prev_hour > 1)
        .select(
            *SERIES_KEY,
            hour_start(prev_hour + 1).alias("gap_start"),
            hour_start(hour - 1).alias("gap_end"),
            (hour - prev_hour - 1).alias("hours_missing"),
        )
    )


def find_stale_series(raw: DataFrame, max_lag_hours: int = 24) -> DataFrame:
    """Return series whose latest bar is more than ``max_lag_hours`` behind their feed's latest."""
    latest_times = (
        raw.filter(has_timestamp())
        .groupBy(*SERIES_KEY)
        .agg(F.max("datetime").alias("last_bar_time"))
    )
    feed_latest_agg = {"feed_bar_time": ("max", "last_bar_time")}
    return (
        with_group_aggregates(
            latest_times, ["feed_id"], feed_latest_agg, salt_by=["symbol"]
        )
        .withColumn(
            "hours_behind", epoch_hour("feed_bar_time") - epoch_hour("last_bar_time")
        )
        .filter(col("hours_behind") > max_lag_hours)
    )


def forward_fill_hourly_closes(closes: DataFrame, max_age_hours: int = 24) -> DataFrame:
    """Forward-fill each series' closes onto whole hours, for up to ``max_age_hours``.

    Each bar is exploded into the hours before the next bar, which avoids joining to a time grid.
    """
    bars = accumulate(
        closes,
        "min",
        "datetime",
        "next_time",
        keys=SERIES_KEY,
        order="datetime",
        block=time_block("datetime"),
        include_own=False,
        backwards=True,
    )
    time = col("datetime")
    first_hour = epoch_hour(time - microsecond()) + 1
    last_hour = least(
        epoch_hour(coalesce(col("next_time") - microsecond(), time)),
        epoch_hour(time) + max_age_hours,
    )
    fill_hours = when(first_hour <= last_hour, sequence(first_hour, last_hour))
    return bars.withColumn("hour", explode(fill_hours)).select(
        *SERIES_KEY,
        hour_start("hour").alias("grid_time"),
        "close",
        time.alias("source_time"),
    )


def compute_hourly_returns(
    closes: DataFrame, merge: MergeFunction | None = None
) -> DataFrame:
    """Compute returns relative to the bar exactly one hour earlier, or null if it is missing."""
    price_ratio = col("close") / col("earlier")
    bars = with_window_columns(
        closes,
        lambda window: {"earlier": lag_by_hours("close", window)},
        1,
        merge=merge,
    )
    return bars.select(
        *BAR_KEY,
        "close",
        (price_ratio - 1).alias("simple_return"),
        when(price_ratio == 0, -math.inf)
        .otherwise(ln(price_ratio))
        .alias("log_return"),
    )


def compute_clean_returns(closes: DataFrame) -> DataFrame:
    """Compute each bar's ``log_return``, filtering out nulls and bad ticks."""
    returns = compute_hourly_returns(closes).select(*BAR_KEY, "log_return")
    return returns.filter(F.abs("log_return") <= BAD_TICK_THRESHOLD)


def compute_daily_volatility(closes: DataFrame) -> DataFrame:
    """Compute daily realised volatility: the square root of summed squared hourly log returns."""
    log_return = col("log_return")
    return (
        compute_hourly_returns(closes)
        .filter(log_return.isNotNull())
        .groupBy(*SERIES_KEY, day_of("datetime").alias("bar_day"))
        .agg(
            count("*").alias("return_count"),
            sqrt(F.sum(log_return * log_return)).alias("volatility"),
        )
    )


def compute_moving_averages(
    closes: DataFrame,
    short_hours: int = 24,
    long_hours: int = 168,
    merge: MergeFunction | None = None,
) -> DataFrame:
    """Compute short and long trailing mean closes, plus the short window's count, min and max."""
    one = lit(1)
    short_aggs = {
        "count": ("sum", one),
        "sum": ("sum", "close"),
        "min": ("min", "close"),
        "max": ("max", "close"),
    }
    long_aggs = {"long_count": ("sum", one), "long_sum": ("sum", "close")}

    def add_rolling_aggregates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        df = with_rolling_aggregates(df, long_hours, long_aggs, keys)
        return with_rolling_aggregates(df, short_hours, short_aggs, keys)

    return apply_in_overlapping_spans(
        closes, add_rolling_aggregates, max(short_hours, long_hours), merge=merge
    ).select(
        *BAR_KEY,
        col("count").alias(f"bars_{short_hours}h"),
        (col("sum") / col("count")).alias(f"mean_{short_hours}h"),
        col("min").alias(f"min_{short_hours}h"),
        col("max").alias(f"max_{short_hours}h"),
        (col("long_sum") / col("long_count")).alias(f"mean_{long_hours}h"),
    )


def find_price_spikes(
    closes: DataFrame, hours: int = 12, factor: float = 2.0, min_bars: int = 5
) -> DataFrame:
    """Return closes more than ``factor`` times above or below their centred rolling median.

    The window extends ``hours`` in each direction. The median is always within one standard
    deviation of the mean, so rolling sums of log prices rule out nearly every bar. Only the
    remaining candidates are joined to their neighbours to compute an exact median.
    """
    close = col("close")
    median = col("median_close")
    radius_micros = hours * HOUR_MICROS
    log_close = col("level")
    time_micros = as_non_nullable(epoch_micros("datetime"))
    log_prices = closes.withColumn("level", ln(close)).withColumn(
        "square", log_close * log_close
    )

    def build_rolling_sums(window: WindowSpec) -> dict[str, Column]:
        terms = {"count": lit(1), "levels": "level", "squares": "square"}
        return {
            name: sum_between(term, window, -radius_micros, radius_micros)
            for name, term in terms.items()
        }

    mean = col("levels") / col("count")
    stddev = sqrt(F.abs(col("squares") / col("count") - mean * mean))
    time_buckets = sequence(
        floor_div(time_micros - radius_micros, 2 * radius_micros),
        floor_div(time_micros + radius_micros, 2 * radius_micros),
    )
    candidates = (
        with_window_columns(log_prices, build_rolling_sums, hours, hours)
        .filter(col("count") >= min_bars)
        .filter(F.abs(log_close - mean) + stddev > math.log(factor) - _ROUNDING_MARGIN)
        .select(*BAR_KEY, close, explode(time_buckets).alias("span"))
    )
    neighbours = closes.select(
        *SERIES_KEY,
        as_non_nullable(floor_div(time_micros, 2 * radius_micros)).alias("span"),
        time_micros.alias("nearby_at"),
        close.alias("nearby_close"),
    )
    return (
        candidates.join(neighbours, [*SERIES_KEY, "span"])
        .filter(F.abs(col("nearby_at") - time_micros) <= radius_micros)
        .groupBy(*BAR_KEY, close)
        .agg(F.median("nearby_close").alias("median_close"))
        .filter((close > median * factor) | (close < median / factor))
    )


def compute_max_drawdown(closes: DataFrame) -> DataFrame:
    """Compute each series' maximum drawdown, with its peak, trough and recovery times."""
    close = col("close")
    time = col("datetime")
    block = time_block("datetime")
    peaks = accumulate(
        closes, "max", close, "peak", keys=SERIES_KEY, order="datetime", block=block
    )
    trough = F.min(
        struct((close / col("peak")).alias("ratio"), time.alias("time"), "peak")
    )
    ratio = col("trough.ratio")
    trough_time = col("trough.time")
    peak = col("trough.peak")
    # Replicate the series' trough to each block that reaches the peak, so block can be a join key.
    troughs = (
        peaks.groupBy(*SERIES_KEY, block.alias("block"))
        .agg(trough.alias("trough"), F.max(close).alias("highest"))
        .withColumn("trough", F.min("trough").over(Window.partitionBy(*SERIES_KEY)))
        .filter(col("highest") >= peak)
    )
    has_drawdown = ratio < 1
    return (
        closes.withColumn("block", block)
        .join(troughs, [*SERIES_KEY, "block"])
        .filter(close >= peak)
        .groupBy(*SERIES_KEY)
        .agg(
            (1 - F.min(ratio)).alias("drawdown"),
            F.min(when(has_drawdown, time)).alias("peak_time"),
            F.min(when(has_drawdown, trough_time)).alias("trough_time"),
            F.min(when(has_drawdown & (time > trough_time), time)).alias(
                "recovery_time"
            ),
        )
    )


def _build_ohlcv_aggregates(order: str) -> list[Column]:
    return [
        min_by("open", order).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", order).alias("close"),
        F.sum("volume").alias("volume"),
    ]
