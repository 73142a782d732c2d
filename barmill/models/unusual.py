"""Score bar anomalies by Mahalanobis distance.

The features are a bar's body, two wicks, price offset from its neighbours and volume, each
normalized per series. Their mean and covariance are estimated from inliers, so a rare combination
is detected even if no single feature is extreme.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    ln,
    log1p,
    percentile_approx,
    signum,
    sqrt,
    struct,
    when,
)

from barmill.functions.numbers import all_of, sum_of
from barmill.models.moments import linear_predictor, compute_mean_and_covariance
from barmill.operators.joins import join_lookup
from barmill.operators.versions import is_valid_bar
from barmill.operators.windows import lag_by_hours, with_window_columns
from barmill.schemas import BAR_KEY, PRICES, SERIES_KEY
from barmill.storage import Scratch

_FEATURES = ["body", "upper_wick", "lower_wick", "price_level", "volume"]
# Bars with any feature of at least this magnitude are excluded from the fit.
_INLIER_THRESHOLD = 4.0
# Lower bounds on a series' median log range and a feature's variance, needed for pegged prices.
_MIN_RANGE, _MIN_VARIANCE = 1e-4, 0.01


def score_bar_anomalies(
    bars: DataFrame, scratch: Scratch, threshold: float = 8.0
) -> DataFrame:
    """Return each bar's anomaly ``score`` from 0 to 1 and the ``main_factor`` behind it.

    ``distance`` is the Mahalanobis distance from the inlier mean. At ``threshold`` the score is 0.5
    and ``is_unusual`` becomes true. Bars with missing or invalid values get a null distance and a
    score of 1.
    """
    features = _normalize_by_series(scratch.save(_extract_features(bars)), scratch)
    inliers = features.filter(
        all_of(F.abs(name) < _INLIER_THRESHOLD for name in _FEATURES)
    )
    means, covariance = compute_mean_and_covariance(inliers, _FEATURES)
    covariance += _MIN_VARIANCE * np.eye(len(_FEATURES))

    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    squared_distance = sum_of(
        linear_predictor(row, _FEATURES, -row @ means) ** 2 for row in whitening
    )
    z_scores = [
        struct(
            F.abs(linear_predictor([1 / stddev], [name], -mean / stddev)),
            lit(name).alias("name"),
        )
        for name, mean, stddev in zip(_FEATURES, means, np.sqrt(np.diag(covariance)))
    ]
    distance = col("distance")
    main_factor = when(distance.isNull(), "unusable_values").otherwise(
        greatest(*z_scores)["name"]
    )
    return features.withColumn("distance", sqrt(squared_distance)).select(
        *BAR_KEY,
        coalesce(distance / (distance + threshold), lit(1.0)).alias("score"),
        "distance",
        main_factor.alias("main_factor"),
        coalesce(distance >= threshold, lit(True)).alias("is_unusual"),
    )


def _extract_features(bars: DataFrame) -> DataFrame:
    """Compute each bar's log-scale features and range, treating invalid bars' measures as null."""
    log_bars = bars.select(
        *BAR_KEY,
        *[when(is_valid_bar(), ln(name)).alias(name) for name in PRICES],
        when(is_valid_bar(), log1p("volume")).alias("volume"),
    )

    def get_adjacent_prices(window: WindowSpec) -> dict[str, Column]:
        return {
            "before": lag_by_hours("close", window, 1),
            "after": lag_by_hours("open", window, -1),
        }

    log_open = col("open")
    log_close = col("close")
    gaps = F.abs(log_open - col("before")), F.abs(log_close - col("after"))
    # Use the smaller gap: an outlier has a large gap on both sides, its neighbours on only one.
    offset = when(gaps[0].isNotNull() & gaps[1].isNotNull(), least(*gaps)).otherwise(
        0.0
    )
    return with_window_columns(log_bars, get_adjacent_prices, 1, 1).select(
        *BAR_KEY,
        (log_close - log_open).alias("body"),
        (col("high") - greatest(log_open, log_close)).alias("upper_wick"),
        (least(log_open, log_close) - col("low")).alias("lower_wick"),
        offset.alias("price_level"),
        "volume",
        F.abs(col("high") - col("low")).alias("range"),
    )


def _normalize_by_series(features: DataFrame, scratch: Scratch) -> DataFrame:
    medians = scratch.save(
        features.groupBy(*SERIES_KEY).agg(
            greatest(percentile_approx("range", 0.5), lit(_MIN_RANGE)).alias(
                "usual_range"
            ),
            percentile_approx("volume", 0.5).alias("usual_volume"),
        )
    )

    def scale_by_range(name: str) -> Column:
        return col(name) / col("usual_range")

    # Valid wicks are skewed and non-negative. A signed sqrt reduces skew and exposes negative ones.
    def normalize_wick(name: str) -> Column:
        return signum(name) * sqrt(F.abs(scale_by_range(name)))

    return join_lookup(features, medians, SERIES_KEY, salt_by=["datetime"]).select(
        *BAR_KEY,
        *[scale_by_range(name).alias(name) for name in ("body", "price_level")],
        *[normalize_wick(name).alias(name) for name in ("upper_wick", "lower_wick")],
        (col("volume") - col("usual_volume")).alias("volume"),
    )
