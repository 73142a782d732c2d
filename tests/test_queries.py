"""Compare queries with their reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import pytest

from barmill.queries import market, raw, series, streams
from tests.support import assert_rows_equal, run_sql, values

# These queries sum doubles, so floating-point rounding depends on row order.
FLOAT_AGGREGATE_CASES = [
    (raw.profile_raw, raw.MEASURE_PROFILES_SQL),
    (series.resample_bars, series.RESAMPLED_BARS_SQL),
    (series.hourly_returns, series.HOURLY_RETURNS_SQL),
    (series.daily_volatility, series.DAILY_VOLATILITY_SQL),
    (series.moving_average, series.MOVING_AVERAGES_SQL),
    (series.exponential_averages, series.EXPONENTIAL_AVERAGES_SQL),
    (series.price_spikes, series.PRICE_SPIKES_SQL),
    (market.consolidated_prices, market.CONSOLIDATED_PRICES_SQL),
    (market.market_beta, market.MARKET_BETA_SQL),
    (market.return_correlations, market.RETURN_CORRELATIONS_SQL),
    (streams.stream_daily_bars, streams.DAILY_BARS_SQL),
]


def parametrize_queries(cases):
    return pytest.mark.parametrize(
        "query, sql", cases, ids=[query.__name__ for query, _ in cases]
    )


@parametrize_queries(FLOAT_AGGREGATE_CASES)
def test_result_matches_sql_within_tolerance(spark, data_dir, query, sql):
    result = query(spark, data_dir)
    expected = run_sql(data_dir, sql)
    assert result.columns == expected.column_names
    assert_rows_equal(result, expected, tolerance=1e-9)
