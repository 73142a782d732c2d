"""Forecast each series' traded volume one hour ahead.

A single linear model is fitted across all series. It predicts the deviation of ``ln(1 + volume)``
from the series' three-day rolling mean, using recent deviations and the time of day as features.
"""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, cos, greatest, hour, lit, log1p, sin, try_divide

from barmill.functions.clock import HOUR_MICROS, hours_interval
from barmill.models.moments import linear_predictor, compute_mean_and_covariance
from barmill.operators.windows import lag_by_hours, sum_between, with_window_columns
from barmill.schemas import BAR_KEY

_LEVEL_HOURS = 72
_RECENT_HOURS = (3, 8, 24)
_FEATURES = [
    "last_hour",
    *[f"last_{hours}h" for hours in _RECENT_HOURS],
    "day_sin",
    "day_cos",
]
# Keeps the system solvable when features are constant or collinear.
_RIDGE_PENALTY = 1e-3


def forecast_volume(bars: DataFrame, test_from: datetime) -> DataFrame:
    """Train on bars before ``test_from`` and forecast the rest that have a bar one hour earlier.

    ``actual`` is ``ln(1 + volume)``, and ``baseline`` is its one-hour lag.
    """
    time = col("datetime")
    cutoff = lit(test_from.isoformat()).cast("timestamp_ntz")
    means, covariance = compute_mean_and_covariance(
        _extract_features(bars.filter(time < cutoff)), [*_FEATURES, "surprise"]
    )
    weights = np.linalg.solve(
        covariance[:-1, :-1] + _RIDGE_PENALTY * np.eye(len(_FEATURES)),
        covariance[:-1, -1],
    )
    predicted = col("level") + linear_predictor(
        weights, _FEATURES, means[-1] - weights @ means[:-1]
    )
    return (
        _extract_features(bars.filter(time >= cutoff - hours_interval(_LEVEL_HOURS)))
        .filter(time >= cutoff)
        .select(
            *BAR_KEY,
            "actual",
            "baseline",
            greatest(predicted, lit(0)).alias("predicted"),
        )
    )


def _extract_features(bars: DataFrame) -> DataFrame:
    """Build features from each bar's time of day and strictly earlier bars in its series."""

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        def rolling_mean(hours: int) -> Column:
            frame = (window, -hours * HOUR_MICROS, -1)
            return try_divide(
                sum_between("actual", *frame), sum_between(lit(1), *frame)
            )

        recent_means = {
            f"last_{hours}h": rolling_mean(hours) for hours in _RECENT_HOURS
        }
        return {
            "baseline": lag_by_hours("actual", window),
            "level": rolling_mean(_LEVEL_HOURS),
            **recent_means,
        }

    level = col("level")
    angle = hour("datetime") * (math.tau / 24)
    targets = bars.select(*BAR_KEY, log1p("volume").alias("actual"))
    return (
        with_window_columns(targets, build_lag_features, _LEVEL_HOURS)
        .filter(col("baseline").isNotNull())
        .withColumns(
            {
                "surprise": col("actual") - level,
                "last_hour": col("baseline") - level,
                **{
                    f"last_{hours}h": col(f"last_{hours}h") - level
                    for hours in _RECENT_HOURS
                },
                "day_sin": sin(angle),
                "day_cos": cos(angle),
            }
        )
    )
