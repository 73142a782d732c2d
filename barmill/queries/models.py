"""Forecasting, clustering and anomaly detection models trained on the raw table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barmill.models import close, day_shapes, unusual, volume
from barmill.operators.versions import closes, latest_bars, get_latest_valid_bars
from barmill.queries.dataset import raw_bars
from barmill.storage import Scratch


def forecast_volume(
    spark: SparkSession, data_dir: str, test_from: datetime = datetime(2025, 1, 9)
) -> DataFrame:
    """Forecast log volume one hour ahead from ``test_from`` onward, training on earlier bars."""
    return volume.forecast_volume(
        get_latest_valid_bars(raw_bars(spark, data_dir)), test_from
    )


def forecast_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' next 24 hourly closes, with a 90% prediction interval."""
    return close.forecast_close(closes(raw_bars(spark, data_dir)))


def backtest_close_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the close forecast on each series' held-out last day, per hourly horizon."""
    return close.backtest_close(closes(raw_bars(spark, data_dir)))


def cluster_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trading day to the nearest of six clusters by intraday shape."""
    return day_shapes.cluster_trading_days(
        get_latest_valid_bars(raw_bars(spark, data_dir)), Scratch(spark)
    )


def score_unusual_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score and its main contributor for the latest version of each bar."""
    return unusual.score_bar_anomalies(
        latest_bars(raw_bars(spark, data_dir)), Scratch(spark)
    )
