"""Brute-force checks for analytics with no SQL reference, and tests for large-data code paths."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import lit

from barmill.analytics.copies import find_duplicate_series_groups
from barmill.analytics.correlations import compute_return_correlations
from barmill.analytics.market import consolidate_prices
from barmill.analytics.series import compute_moving_averages
from barmill.analytics.similarity import find_similar_days
from barmill.analytics.smoothing import compute_emas
from barmill.functions.clock import hour_start
from barmill.operators.history import build_bar_history
from barmill.operators.quality import approx_distinct_bars
from barmill.operators.versions import closes
from barmill.queries import market, raw, series
from barmill.queries.dataset import raw_bars
from barmill.schemas import RAW_WITH_LINEAGE
from tests.support import (
    assert_rows_equal,
    at,
    make_df,
    rows,
    run_sql,
    read_input_rows,
    values,
    write_dataset,
)


def make_flat_bars(symbol, prices, feed_id=1, first_hour=0):
    return [
        (feed_id, symbol, at(0), at(hour), *[float(price)] * 5)
        for hour, price in enumerate(prices, start=first_hour)
    ]


def group_by_series(bars):
    return ((key, list(group)) for key, group in groupby(bars, lambda bar: bar[:2]))


def reference_ema(bars, spans):
    for _, history in group_by_series(bars):
        emas = [history[0][3]] * len(spans)
        for bar in history:
            emas = [
                (2 * bar[3] + (span - 1) * prev_ema) / (span + 1)
                for span, prev_ema in zip(spans, emas)
            ]
            yield *bar, *emas


def test_emas_match_reference_recurrence(spark, data_dir):
    expected = reference_ema(rows(run_sql(data_dir, series.CLOSES_SQL)), [12, 26])
    assert_rows_equal(
        series.exponential_averages(spark, data_dir), expected, tolerance=1e-12
    )


def test_emas_use_full_history(spark):
    closes_df = closes(
        make_df(
            spark, make_flat_bars("A", [1e200] + [1e-6] * 3000), RAW_WITH_LINEAGE.schema
        )
    )
    result = compute_emas(closes_df, [2, 26, 5000])
    assert_rows_equal(
        result, reference_ema(rows(closes_df), [2, 26, 5000]), tolerance=1e-11
    )


def test_outlier_does_not_affect_moving_averages_after_leaving_window(spark):
    closes_df = closes(
        make_df(spark, make_flat_bars("A", [1e30] + [1] * 400), RAW_WITH_LINEAGE.schema)
    )
    means = [(row[4], row[7]) for row in rows(compute_moving_averages(closes_df))]
    assert [day_mean == 1 for day_mean, _ in means] == [
        hour >= 24 for hour in range(401)
    ]
    assert [week_mean == 1 for _, week_mean in means] == [
        hour >= 168 for hour in range(401)
    ]


def test_spike_prefilter_has_no_false_negatives_near_threshold(spark, tmp_path):
    rng = random.Random(9)
    bars = make_flat_bars(
        "erratic", rng.choices([1, 1.01, 1.5, 2, 2.01, 3, 4.1], k=1500)
    )
    bars += make_flat_bars("calm", rng.choices([2] * 90 + [0.999, 1, 4, 4.001], k=1500))
    input_dir = write_dataset(tmp_path, raw_bars=bars)
    result = series.price_spikes(spark, input_dir)
    assert_rows_equal(
        result, run_sql(input_dir, series.PRICE_SPIKES_SQL), tolerance=1e-12
    )
    assert set(values(result.filter("symbol = 'calm'"), "close")) == {0.999, 4.001}


def test_sort_based_median_matches_in_memory_median(spark, data_dir, scratch):
    result = consolidate_prices(
        raw_bars(spark, data_dir), scratch, max_feeds_in_memory=1
    )
    assert_rows_equal(
        result, run_sql(data_dir, market.CONSOLIDATED_PRICES_SQL), tolerance=1e-12
    )


def test_sort_based_history_matches_window_based_history(spark, data_dir, scratch):
    result = build_bar_history(raw_bars(spark, data_dir), scratch, max_loads_per_task=1)
    assert_rows_equal(result, run_sql(data_dir, raw.BAR_HISTORY_SQL))


def test_correlations_are_independent_of_tile_size(spark, data_dir):
    result = compute_return_correlations(closes(raw_bars(spark, data_dir)), tile_size=3)
    assert_rows_equal(
        result, run_sql(data_dir, market.RETURN_CORRELATIONS_SQL), tolerance=1e-9
    )


def test_correlation_is_null_for_constant_returns(spark):
    bars = make_flat_bars("A", [1.5**hour for hour in range(30)]) + make_flat_bars(
        "B", range(50, 80)
    )
    result = compute_return_correlations(
        closes(make_df(spark, bars, RAW_WITH_LINEAGE.schema))
    )
    assert rows(result) == [(1, "A", "B", 29, None)]


@pytest.mark.parametrize("noise", [5e-10, 3e-9])
def test_correlation_is_accurate_for_near_constant_returns(spark, noise):
    shared_noise, *independent_noise = np.random.default_rng(5).normal(
        0, noise, (3, 2500)
    )
    prices = np.exp(
        np.cumsum(
            [
                0.001 + shared_noise + 0.5 * series_noise
                for series_noise in independent_noise
            ],
            axis=1,
        )
    )
    non_overlapping_bars = make_flat_bars("A", [1, 1.3, 1, 1.3], first_hour=-9)
    bars = (
        make_flat_bars("A", prices[0])
        + make_flat_bars("B", prices[1])
        + non_overlapping_bars
    )
    result = compute_return_correlations(
        closes(make_df(spark, bars, RAW_WITH_LINEAGE.schema))
    )
    expected = np.corrcoef(np.log(prices[:, 1:] / prices[:, :-1]))[0, 1]
    assert values(result, "correlation") == pytest.approx([expected], abs=1e-8)


def test_correlation_is_null_when_returns_are_constant_within_overlap(spark):
    constant_overlap_bars = make_flat_bars(
        "A", [1.5**hour for hour in range(30)] + [1e5, 1.1e5, 0.9e5]
    )
    bars = make_df(
        spark,
        constant_overlap_bars + make_flat_bars("B", range(50, 80)),
        RAW_WITH_LINEAGE.schema,
    )
    assert rows(compute_return_correlations(closes(bars))) == [(1, "A", "B", 29, None)]


def test_backtest_trades_match_bar_by_bar_simulation(spark, data_dir):
    spike_keys = {row[:3] for row in rows(run_sql(data_dir, series.PRICE_SPIKES_SQL))}
    bars = [
        bar
        for bar in rows(run_sql(data_dir, series.CLOSES_SQL))
        if bar[:3] not in spike_keys
    ]
    expected = []
    for key, history in group_by_series(reference_ema(bars, [12, 26])):
        trades = []
        in_position = False
        long_signal = False
        equity = 1.0
        for *_, timestamp, close, fast_ema, slow_ema in history:
            if long_signal and not in_position:
                trades.append([timestamp, close, None, None])
            elif in_position and not long_signal:
                trades[-1][2:] = timestamp, close
            in_position = long_signal
            long_signal = fast_ema > 1.000001 * slow_ema
        for trade_number, trade in enumerate(trades, 1):
            growth = (trade[3] or history[-1][3]) / trade[1]
            expected.append(
                (*key, trade_number, *trade, growth, equity := equity * growth)
            )
    assert_rows_equal(
        series.backtest_crossover(spark, data_dir), expected, tolerance=1e-12
    )


@pytest.mark.parametrize("fan_out, crowd", [(1, 1024), (1000, 1), (8, 20)])
def test_duplicate_series_groups_are_exact_regardless_of_partitioning(
    spark, tmp_path, scratch, fan_out, crowd
):
    def make_segment(symbol, feed_id, first_hour, length):
        return make_flat_bars(
            symbol, range(first_hour + 1, first_hour + length + 1), feed_id, first_hour
        )

    bars = [bar for n in range(60) for bar in make_segment("resold", n, 0, 30)]
    bars += [
        bar for n in range(12) for bar in make_segment("chain", n, 1000 + 24 * n, 48)
    ]
    bars += [
        bar for n in range(20) for bar in make_segment("one too few", n, 2000, 23) * 2
    ]
    rng = random.Random(6)
    for feed_id in range(40):
        bars += rng.sample(make_segment("by chance", feed_id, 3000, 60), 35)
    for feed_id in range(2):
        bars += make_segment("restated", feed_id, 4000, 12)
        bars += make_flat_bars("restated", [1] * 12, feed_id, 4000)
    input_dir = write_dataset(tmp_path, raw_bars=bars)

    result = find_duplicate_series_groups(
        raw_bars(spark, input_dir), scratch, fan_out=fan_out, crowd=crowd
    )

    assert_rows_equal(result, run_sql(input_dir, market.COPIED_SERIES_GROUPS_SQL))
    assert {60, 12, 1} < set(values(result, "group_size"))


def compute_full_day_returns(data_dir):
    closes_by_day = defaultdict(list)
    for feed_id, symbol, timestamp, close in rows(run_sql(data_dir, series.CLOSES_SQL)):
        if not (timestamp.minute or timestamp.second or timestamp.microsecond):
            closes_by_day[feed_id, symbol, timestamp.date()].append(close)
    full_days = {
        day: prices for day, prices in closes_by_day.items() if len(prices) == 24
    }
    return {
        day: np.diff(np.log(prices))
        for day, prices in full_days.items()
        if len(set(prices)) > 1
    }


@pytest.mark.parametrize("leaf_size", [4096, 10])
def test_similar_days_has_high_recall(spark, data_dir, scratch, leaf_size):
    result = find_similar_days(
        closes(raw_bars(spark, data_dir)), scratch, leaf_size=leaf_size
    )
    assert_similar_days(result, compute_full_day_returns(data_dir))


def test_similar_days_has_high_recall_on_independent_series(spark, scratch, tmp_path):
    random_walks = np.exp(
        np.random.default_rng(2).normal(0, 0.01, (300, 7 * 24)).cumsum(axis=1)
    )
    bars = [
        bar
        for feed_id, walk in enumerate(random_walks)
        for bar in make_flat_bars("A", walk, feed_id)
    ]
    input_dir = write_dataset(tmp_path, raw_bars=bars)
    result = find_similar_days(
        closes(raw_bars(spark, input_dir)), scratch, leaf_size=50
    )
    assert_similar_days(result, compute_full_day_returns(input_dir))


def assert_similar_days(result, returns_by_day):
    matches_by_series = dict(group_by_series(rows(result)))
    hits = []
    for key, days in group_by_series(sorted(returns_by_day)):
        latest_day = days[-1]
        distances = {
            day: math.dist(returns_by_day[latest_day], returns)
            for day, returns in returns_by_day.items()
            if day[2] < latest_day[2]
        }
        nearest_distances, matches = sorted(distances.values())[
            :5
        ], matches_by_series.pop(key, [])
        assert [row[2:4] for row in matches] == [
            (n + 1, latest_day[2]) for n in range(len(nearest_distances))
        ]
        assert len({row[4:7] for row in matches}) == len(matches)
        assert sorted(row[7] for row in matches) == pytest.approx(
            [distances[row[4:7]] for row in matches]
        )
        hits += [distances[row[4:7]] <= nearest_distances[-1] for row in matches]
    assert not matches_by_series
    assert np.mean(hits) >= 0.9


@pytest.mark.parametrize("days, matches", [(1, 0), (3, 2), (9, 5)])
def test_similar_days_returns_zero_distance_for_identical_days(
    spark, scratch, days, matches
):
    bars = make_df(
        spark, make_flat_bars("A", [*range(1, 25)] * days), RAW_WITH_LINEAGE.schema
    )
    assert values(find_similar_days(closes(bars), scratch), "distance") == [0] * matches


def test_distinct_bar_estimates_are_within_bounds(spark, data_dir):
    bars = read_input_rows(data_dir, "raw_bars")
    distinct_counts = Counter(
        symbol for _, symbol, _ in {(*bar[:2], bar[3]) for bar in bars if bar[3]}
    )
    result = rows(raw.approx_distinct_bars(spark, data_dir))
    assert {symbol: count for symbol, count, _ in result} == Counter(
        bar[1] for bar in bars
    )
    for symbol, _, estimate in result:
        assert abs(estimate - distinct_counts[symbol]) <= 0.05 * distinct_counts[symbol]


def test_high_cardinality_estimate_is_accurate_and_ignores_duplicates(spark):
    bars = spark.range(200_000).select(
        lit(1).alias("feed_id"),
        lit("A").alias("symbol"),
        hour_start("id").alias("datetime"),
    )
    baseline = values(approx_distinct_bars(bars.coalesce(1)), "distinct_bars")
    assert baseline == values(
        approx_distinct_bars(bars.union(bars).repartition(5)), "distinct_bars"
    )
    assert baseline == pytest.approx([200_000], rel=0.03)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    finite_values = defaultdict(list)
    for _, symbol, *_, close, volume in read_input_rows(data_dir, "raw_bars"):
        for measure, value in (("close", close), ("volume", volume)):
            if value is not None and math.isfinite(value):
                finite_values[symbol, measure].append(value)
    result = rows(raw.approx_measure_quantiles(spark, data_dir))
    assert len(result) == 5 * len(finite_values)
    for symbol, measure, percentile, count, estimate in result:
        observations = np.array(finite_values[symbol, measure])
        assert count == len(observations) and estimate in observations
        assert np.mean(observations < estimate) * 100 <= percentile + 0.5
        assert np.mean(observations <= estimate) * 100 >= percentile - 0.5
