"""Tests evaluating the models on held-out data and synthetic data with known patterns."""

from __future__ import annotations

import math
import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from barmill.models import day_shapes
from barmill.models.close import backtest_close, fit_close_models, forecast_close
from barmill.models.day_shapes import cluster_trading_days
from barmill.models.unusual import score_bar_anomalies
from barmill.models.volume import forecast_volume
from barmill.operators.versions import closes, get_latest_valid_bars
from barmill.queries import models, raw, series
from barmill.queries.dataset import raw_bars
from barmill.schemas import BAR_KEY, RAW_WITH_LINEAGE
from tests.support import assert_rows_equal, at, make_df, rows, run_sql, values


def generate_random_walk(symbol, hours, drift=0.0, momentum=0.0):
    """Yield synthetic bars whose hourly log returns have the given drift and momentum."""
    rng = random.Random(symbol)
    close = 100.0
    noise = 0.0
    for hour in range(hours):
        noise = momentum * noise + rng.gauss(0, 0.01)
        open_price = close
        close = close * math.exp(drift + noise)
        high = max(open_price, close) * (1 + abs(rng.gauss(0, 0.004)))
        low = min(open_price, close) * (1 - abs(rng.gauss(0, 0.004)))
        yield [
            1,
            symbol,
            at(0),
            at(hour),
            open_price,
            high,
            low,
            close,
            rng.lognormvariate(8, 0.5),
        ]


def test_volume_forecast_beats_previous_hour_baseline(spark, sample_dir):
    result = models.forecast_volume(spark, sample_dir)
    expected_sql = f"""
        WITH bars AS ({series.VALID_BARS_SQL})
        SELECT feed_id, symbol, bar.datetime, ln(1 + bar.volume), ln(1 + earlier.volume)
        FROM bars bar JOIN bars earlier USING (feed_id, symbol)
        WHERE bar.datetime = earlier.datetime + INTERVAL 1 HOUR AND bar.datetime >= '2025-01-09'
    """
    assert_rows_equal(
        result.drop("predicted"), run_sql(sample_dir, expected_sql), tolerance=1e-9
    )
    actual, baseline, predicted = np.array([row[3:] for row in rows(result)]).T
    assert np.mean((actual - predicted) ** 2) <= 0.75 * np.mean(
        (actual - baseline) ** 2
    )


def test_volume_forecast_is_deterministic_and_has_no_target_leakage(spark, sample_dir):
    bars = get_latest_valid_bars(raw_bars(spark, sample_dir))
    cutoff = expr("TIMESTAMP_NTZ '2025-01-10'")
    inflated_volume = when(col("datetime") >= cutoff, 1e9).otherwise(col("volume"))

    def predict(df):
        result = forecast_volume(df, datetime(2025, 1, 9))
        return result.filter(col("datetime") <= cutoff).select(*BAR_KEY, "predicted")

    assert_rows_equal(
        predict(bars),
        predict(bars.withColumn("volume", inflated_volume).repartition(3)),
    )


def test_volume_forecast_is_finite_without_training_data(spark):
    result = forecast_volume(
        make_df(spark, generate_random_walk("A", 5), RAW_WITH_LINEAGE.schema), at(0)
    )
    assert [math.isfinite(value) for value in values(result, "predicted")] == [True] * 4


def test_close_models_detect_drift_and_momentum_only_when_present(spark):
    bars = [
        *generate_random_walk("drifts", 2000, drift=0.003),
        *generate_random_walk("persists", 2000, momentum=0.5),
    ]
    closes_df = closes(
        make_df(
            spark,
            [*bars, *generate_random_walk("wanders", 2000)],
            RAW_WITH_LINEAGE.schema,
        )
    )
    drift_fit, momentum_fit, random_walk_fit = rows(
        fit_close_models(closes_df).select("symbol", "drift", "momentum")
    )
    assert drift_fit[1:] == (pytest.approx(0.003, rel=0.2), 0)
    assert momentum_fit[2] == pytest.approx(0.5, rel=0.2)
    assert random_walk_fit[1:] == (0, 0)


def test_close_forecast_beats_naive_baseline_on_trending_series(spark):
    bars = [
        bar
        for n in range(40)
        for bar in generate_random_walk(str(n), 600, drift=0.004 * (-1) ** n)
    ]
    scores = np.array(
        rows(backtest_close(closes(make_df(spark, bars, RAW_WITH_LINEAGE.schema))))
    )
    *_, model_error, naive_error, interval_coverage = scores.mean(axis=0)
    assert model_error < 0.7 * naive_error
    assert 0.8 < interval_coverage < 0.97


def test_close_forecast_error_and_coverage_on_held_out_day(spark, sample_dir):
    scores = np.array(rows(models.backtest_close_forecast(spark, sample_dir)))
    *_, model_error, naive_error, interval_coverage = scores.mean(axis=0)
    assert model_error <= 1.02 * naive_error
    assert 0.8 < interval_coverage < 0.99


def test_close_forecast_returns_24_valid_predictions_per_series(spark, data_dir):
    result = models.forecast_close(spark, data_dir)
    expected_sql = f"SELECT DISTINCT feed_id, symbol, 24 FROM ({series.CLOSES_SQL})"
    valid_df = result.filter("predicted_close > 0 AND predicted_close < double('inf')")
    assert_rows_equal(
        valid_df.groupBy("feed_id", "symbol").count(), run_sql(data_dir, expected_sql)
    )


def test_close_forecast_ignores_outlier_in_last_close(spark):
    bars = list(generate_random_walk("A", 100))
    bars[-1][7] *= 10
    result = forecast_close(closes(make_df(spark, bars, RAW_WITH_LINEAGE.schema)))
    assert values(result, "datetime") == [at(hour) for hour in range(100, 124)]
    assert values(result, "predicted_close") == pytest.approx(
        [bars[-2][7]] * 24, rel=0.05
    )


def test_injected_anomalies_get_highest_scores(spark, scratch):
    bars = list(generate_random_walk("A", 1500))
    bars[100][5] *= 10
    bars[200][6] /= 10
    bars[300][8] *= 1e5
    bars[400][4:8] = [price * 10 for price in bars[400][4:8]]
    bars[500][7] = math.nan
    result = score_bar_anomalies(make_df(spark, bars, RAW_WITH_LINEAGE.schema), scratch)
    assert rows(result.filter("is_unusual").select("datetime", "main_factor")) == [
        (at(100), "upper_wick"),
        (at(200), "lower_wick"),
        (at(300), "volume"),
        (at(400), "price_level"),
        (at(500), "unusable_values"),
    ]


def test_every_bar_is_scored_and_anomaly_rate_is_low(spark, data_dir):
    result = models.score_unusual_bars(spark, data_dir)
    keys = run_sql(data_dir, raw.LATEST_BARS_SQL).select(BAR_KEY)
    assert_rows_equal(result.filter("score BETWEEN 0 AND 1").select(*BAR_KEY), keys)
    assert 0 < np.mean(values(result, "is_unusual")) < 0.08


def best_clustering_cost(points, restarts=40):
    rng, costs = np.random.default_rng(1), []
    for _ in range(restarts):
        centroids = rng.choice(np.unique(points, axis=0), 6, replace=False)
        for _ in range(60):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in np.unique(labels)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_day_clustering_cost_is_near_optimal(spark, data_dir):
    result = rows(models.cluster_trading_days(spark, data_dir))
    features_sql = f"""
        SELECT feed_id, symbol, day, (opened - lo) / (hi - lo), (closed - lo) / (hi - lo) FROM (
            SELECT feed_id, symbol, datetime::DATE AS day, arg_min(open, datetime) AS opened,
                   arg_max(close, datetime) AS closed, min(least(open, high, low, close)) AS lo,
                   max(greatest(open, high, low, close)) AS hi
            FROM ({series.VALID_BARS_SQL}) GROUP BY ALL
        ) WHERE hi > lo
    """
    assert_rows_equal([row[:5] for row in result], run_sql(data_dir, features_sql))
    points = np.array([row[3:5] for row in result])
    labels = np.array([row[5] for row in result])
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(6)]
    )
    assert ((points - centroids[labels]) ** 2).sum() <= 1.05 * best_clustering_cost(
        points
    )
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        )
        >= 0.99
    )


def test_clustering_converges_on_all_days_from_one_initial_centroid(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(
        day_shapes, "_seeds", lambda days, clusters: np.array([[0.5, 0.5]])
    )
    result = rows(models.cluster_trading_days(spark, sample_dir))
    points = np.array([row[3:5] for row in result])
    labels = np.array([row[5] for row in result])
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(6)]
    )
    assert ((points - centroids[labels]) ** 2).sum() <= 1.3 * best_clustering_cost(
        points
    )
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        )
        >= 0.99
    )


@pytest.mark.parametrize("distinct, used", [(1, 1), (4, 4), (6, 6), (9, 6)])
def test_near_identical_days_use_as_many_clusters_as_possible(
    spark, scratch, distinct, used
):
    bars = [
        (1, "A", at(0), at(24 * day), 1.5 + 1e-9 * (day % distinct), 2.0, 1.0, 1.5, 1.0)
        for day in range(20)
    ]
    result = cluster_trading_days(
        make_df(spark, bars, RAW_WITH_LINEAGE.schema), scratch
    )
    assert set(values(result, "cluster_no")) == set(range(used))
