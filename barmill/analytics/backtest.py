"""Backtest a trend-following strategy over the full history of each series."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct

from barmill.analytics.series import find_price_spikes
from barmill.analytics.smoothing import compute_emas
from barmill.operators.joins import join_lookup
from barmill.operators.windows import accumulate, time_block
from barmill.schemas import BAR_KEY, SERIES_KEY
from barmill.storage import Scratch


def backtest_crossover(
    closes: DataFrame,
    scratch: Scratch,
    fast: int = 12,
    slow: int = 26,
    margin: float = 1.000001,
) -> DataFrame:
    """Return the trades from going long while the fast EMA exceeds ``margin`` times the slow EMA.

    Price spikes are filtered out first. Signals execute at the next bar's close, without fees.
    ``growth`` is the exit price (or the last close for an open trade) divided by the entry price,
    and ``equity`` is its cumulative product per series. Running aggregates are partitioned by time
    block and carried across blocks.
    """
    with_running_agg = partial(
        accumulate, keys=SERIES_KEY, order="datetime", block=time_block("datetime")
    )
    clean_closes = scratch.save(
        closes.join(find_price_spikes(closes), list(BAR_KEY), "left_anti")
    )
    signal = col(f"ema_{fast}") > margin * col(f"ema_{slow}")
    bars = scratch.save(
        compute_emas(clean_closes, (fast, slow)).select(
            *BAR_KEY, "close", signal.alias("signal")
        )
    )

    # A position is open after a bar if and only if the previous bar's signal was true.
    bars = with_running_agg(
        bars, "max", struct("datetime", "signal"), "before", include_own=False
    )
    bars = bars.select(
        *BAR_KEY, "close", coalesce("before.signal", lit(False)).alias("holds")
    )
    bars = with_running_agg(
        bars, "max", struct("datetime", "holds"), "before", include_own=False
    )
    orders = scratch.save(
        bars.filter(col("holds") != coalesce("before.holds", lit(False)))
    )

    exit_order = struct("datetime", "close")
    entries = with_running_agg(
        orders, "min", exit_order, "sale", include_own=False, backwards=True
    ).filter("holds")
    last_closes = scratch.save(
        clean_closes.groupBy(*SERIES_KEY).agg(max_by("close", "datetime").alias("last"))
    )
    growth = coalesce("sale.close", "last") / col("close")
    trades = join_lookup(entries, last_closes, SERIES_KEY, salt_by=["datetime"])
    trades = scratch.save(trades.withColumn("growth", growth))
    trades = with_running_agg(
        with_running_agg(trades, "sum", lit(1), "trade_no"),
        "product",
        "growth",
        "equity",
    )
    return trades.select(
        *SERIES_KEY,
        col("trade_no").cast("int"),
        col("datetime").alias("entry_time"),
        col("close").alias("entry_price"),
        col("sale.datetime").alias("exit_time"),
        col("sale.close").alias("exit_price"),
        "growth",
        "equity",
    )
