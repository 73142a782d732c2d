"""Forecast each series' hourly closes for the day after its last bar.

An AR(1) model of hourly log returns is fitted per series using aggregations. Prices are close to a
random walk, so drift and momentum are shrunk towards zero and kept only if statistically
significant. Otherwise the forecast is the last close, with a widening prediction interval.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    exp,
    explode,
    get,
    greatest,
    least,
    lit,
    ln,
    max_by,
    percentile_approx,
    regr_count,
    regr_slope,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from barmill.analytics.series import BAD_TICK_THRESHOLD
from barmill.functions.clock import HOUR_MICROS, epoch_hour, hour_start, hours_interval
from barmill.operators.windows import (
    lag_by_hours,
    sum_between,
    time_block,
    with_group_aggregates,
    with_window_columns,
)
from barmill.schemas import BAR_KEY, SERIES_KEY

_MIN_RETURNS = 24
# An estimate is significant if it is more than this many standard errors from zero.
_SIGNIFICANCE_THRESHOLD = 3.0
_MAX_MOMENTUM = 0.9
# Volatility clusters, so the last day predicts the next better than the full history does.
_LAST_DAY_WEIGHT = 0.7
# Check the last close against the median of this many bars to avoid forecasting from a bad tick.
_ANCHOR_BARS = 5


def fit_close_models(closes: DataFrame) -> DataFrame:
    """Estimate the ``drift``, ``momentum`` and residual ``noise`` of each series' returns.

    ``noise`` is null for a series with fewer than two returns.
    """

    def build_return_columns(window: WindowSpec) -> dict[str, Column]:
        lag_1h = lag_by_hours("level", window, 1)
        lag_2h = lag_by_hours("level", window, 2)
        log_return = _null_if_bad_tick(col("level") - lag_1h)
        last_day = (window, -23 * HOUR_MICROS, 0)
        sum_squares = sum_between(log_return * log_return, *last_day)
        recent_variance = try_divide(
            sum_squares, sum_between(log_return.isNotNull().cast("int"), *last_day)
        )
        return {
            "now": log_return,
            "before": _null_if_bad_tick(lag_1h - lag_2h),
            "lately": recent_variance,
        }

    log_closes = closes.select(*BAR_KEY, ln("close").alias("level"))
    count = F.count("now")
    pair_count = regr_count("now", "before")
    stddev = F.stddev("now")
    momentum = _shrink_estimate(
        regr_slope("now", "before"), try_divide(lit(1), sqrt(pair_count)), pair_count
    )
    momentum = least(greatest(momentum, lit(-_MAX_MOMENTUM)), lit(_MAX_MOMENTUM))
    recent_variance = coalesce(max_by("lately", "datetime"), stddev**2)
    variance = _LAST_DAY_WEIGHT * recent_variance + (1 - _LAST_DAY_WEIGHT) * stddev**2
    return (
        with_window_columns(log_closes, build_return_columns, 24)
        .groupBy(*SERIES_KEY)
        .agg(
            count.alias("return_count"),
            _shrink_estimate(avg("now"), try_divide(stddev, sqrt(count)), count).alias(
                "drift"
            ),
            momentum.alias("momentum"),
            sqrt(variance * (1 - momentum**2)).alias("noise"),
        )
    )


def forecast_close(
    closes: DataFrame, horizon: int = 24, coverage: float = 0.9
) -> DataFrame:
    """Forecast ``horizon`` hourly closes per series, with a ``coverage`` prediction interval.

    The interval is null for a series that is too short to estimate its volatility.
    """
    hours_ahead = col("hours_ahead")
    drift = col("drift")
    momentum = col("momentum")

    def geometric_sum(ratio: Column) -> Column:
        return ratio * (1 - ratio**hours_ahead) / (1 - ratio)

    expected_return = drift * hours_ahead + coalesce(
        col("last_return") - drift, lit(0)
    ) * geometric_sum(momentum)
    variance = (
        hours_ahead - 2 * geometric_sum(momentum) + geometric_sum(momentum**2)
    ) / (1 - momentum) ** 2
    margin = col("noise") * sqrt(variance) * NormalDist().inv_cdf((1 + coverage) / 2)
    return (
        _get_forecast_origins(closes)
        .join(fit_close_models(closes), list(SERIES_KEY))
        .withColumn("hours_ahead", explode(sequence(lit(1), lit(horizon))))
        .withColumns({"move": expected_return, "margin": margin})
        .select(
            *SERIES_KEY,
            hour_start(epoch_hour("last_time") + hours_ahead).alias("datetime"),
            "hours_ahead",
            "last_close",
            (col("last_close") * exp("move")).alias("predicted_close"),
            (col("last_close") * exp(col("move") - col("margin"))).alias("lower_close"),
            (col("last_close") * exp(col("move") + col("margin"))).alias("upper_close"),
        )
    )


def backtest_close(
    closes: DataFrame, horizon: int = 24, coverage: float = 0.9
) -> DataFrame:
    """Hold out each series' last ``horizon`` hours, forecast them, and score each hour ahead.

    Errors are mean absolute log errors. ``naive_error`` uses the last close as the forecast.
    """
    with_end_time = with_group_aggregates(
        closes.withColumn("block", time_block("datetime")),
        SERIES_KEY,
        {"end": ("max", "datetime")},
        salt_by=["block"],
    )
    train_closes = with_end_time.filter(
        col("datetime") <= col("end") - hours_interval(horizon)
    ).select(*closes.columns)

    def mean_abs_log_error(prediction_col: str) -> Column:
        return avg(F.abs(ln("close") - ln(prediction_col)))

    in_interval = col("close").between(col("lower_close"), col("upper_close"))
    return (
        forecast_close(train_closes, horizon, coverage)
        .join(closes, list(BAR_KEY))
        .groupBy("hours_ahead")
        .agg(
            F.count("*").alias("series_count"),
            mean_abs_log_error("predicted_close").alias("model_error"),
            mean_abs_log_error("last_close").alias("naive_error"),
            avg(in_interval.cast("double")).alias("share_in_band"),
        )
    )


def _get_forecast_origins(closes: DataFrame) -> DataFrame:
    """Return each series' last timestamp, last non-outlier close and that close's log return."""
    recency_rank = row_number().over(
        Window.partitionBy(*SERIES_KEY).orderBy(desc("datetime"))
    )
    inlier_bars = F.filter(
        sort_array(collect_list(struct("datetime", "close")), asc=False),
        lambda bar: F.abs(ln(bar["close"]) - ln(percentile_approx("close", 0.5)))
        <= BAD_TICK_THRESHOLD,
    )
    last_bar = get("bars", 0)
    previous_bar = get("bars", 1)
    is_consecutive = previous_bar["datetime"] == col("last_time") - hours_interval(1)
    return (
        closes.withColumn("age", recency_rank)
        .filter(col("age") <= _ANCHOR_BARS)
        .groupBy(*SERIES_KEY)
        .agg(F.max("datetime").alias("last_time"), inlier_bars.alias("bars"))
        .select(
            *SERIES_KEY,
            "last_time",
            last_bar["close"].alias("last_close"),
            when(
                is_consecutive,
                _null_if_bad_tick(ln(last_bar["close"] / previous_bar["close"])),
            ).alias("last_return"),
        )
    )


def _null_if_bad_tick(log_return: Column) -> Column:
    return when(F.abs(log_return) <= BAD_TICK_THRESHOLD, log_return)


def _shrink_estimate(
    estimate: Column, standard_error: Column, sample_size: Column
) -> Column:
    """Shrink an estimate towards zero: fully if insignificant, less as its significance grows."""
    threshold = standard_error * _SIGNIFICANCE_THRESHOLD
    is_significant = (sample_size >= _MIN_RETURNS) & (F.abs(estimate) > threshold)
    return when(is_significant, estimate - threshold**2 / estimate).otherwise(0.0)
