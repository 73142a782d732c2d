"""Small test cases with manually computed expected results, independent of any SQL."""

from __future__ import annotations

import math
from datetime import date
from itertools import accumulate

import pytest

from barmill.queries import market, raw, series
from tests.support import assert_rows_equal, at, write_dataset


def make_bar(symbol, hour, close, loaded=0, feed_id=1):
    return (
        feed_id,
        symbol,
        at(loaded),
        None if hour is None else at(hour),
        *[float(close)] * 5,
    )


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, bars, **tables: query(
        spark, write_dataset(tmp_path, raw_bars=bars, **tables)
    )


def test_max_drawdown_starts_at_first_peak(run):
    bars = [
        make_bar("A", hour, close)
        for hour, close in enumerate([8, 6, 10, 10, 4, 4, 9, 10, 20, 9])
    ]
    assert_rows_equal(
        run(series.max_drawdown, [*bars, make_bar("B", 0, 1), make_bar("B", 1, 2)]),
        [(1, "A", 0.6, at(2), at(4), at(7)), (1, "B", 0.0, None, None, None)],
    )


def test_market_beta_for_linearly_related_returns(run):
    # The market return is the mean of r and 3r + 0.002, so r = (market - 0.001) / 2.
    base_returns = [0.01, -0.02] * 12
    bars = [
        make_bar(symbol, hour, math.exp(log_price))
        for symbol, returns in (
            ("A", base_returns),
            ("B", [3 * r + 0.002 for r in base_returns]),
        )
        for hour, log_price in enumerate(accumulate(returns, initial=0))
    ]
    expected = [(1, "A", 24, -0.0005, 0.5), (1, "B", 24, 0.0005, 1.5)]
    assert_rows_equal(run(market.market_beta, bars), expected, tolerance=1e-9)


def test_load_audit_counts_each_row_category(run):
    first_load = [make_bar("A", 0, 1), make_bar("A", 0, 1), make_bar("A", 2, 1)]
    cases = [(None, 1), (0, 1), (0, 1), (2, 5), (1, 1), (3, 1)]
    second_load = [make_bar("A", hour, close, loaded=9) for hour, close in cases] + [
        make_bar("B", 0, 1, loaded=9)
    ]
    expected = [(1, at(0), 3, 0, 0, 0, 0, 3), (1, at(9), 7, 1, 2, 1, 1, 2)]
    assert_rows_equal(run(raw.load_audit, first_load + second_load), expected)


def test_top_movers_use_last_closes_of_consecutive_days(run):
    closes = {
        "A": {0: 9, 5: 2, 30: 3},
        "B": {0: 4, 24: 6},
        "C": {0: 4, 47: 1},
        "D": {0: 1, 48: 9},
    }
    bars = [
        make_bar(symbol, *item)
        for symbol, by_hour in closes.items()
        for item in by_hour.items()
    ]
    returns = {"A": 0.5, "B": 0.5, "C": -0.75}
    expected = [
        (date(2024, 3, 10), side, rank, 1, symbol, returns[symbol])
        for side, symbols in (("best", "ABC"), ("worst", "CAB"))
        for rank, symbol in enumerate(symbols, 1)
    ]
    assert_rows_equal(run(market.top_movers, bars), expected)


def test_forward_fill_is_limited_to_one_day(run):
    filled_rows = [(1, "A", at(hour), 2.0, at(1.5)) for hour in range(2, 26)]
    assert_rows_equal(
        run(
            series.fill_hourly_closes,
            [make_bar("A", 0.5, 1), make_bar("A", 1.5, 2), make_bar("A", 40, 3)],
        ),
        [(1, "A", at(1), 1.0, at(0.5)), *filled_rows, (1, "A", at(40), 3.0, at(40))],
    )


def test_resample_puts_weekend_and_monday_in_separate_weeks(run):
    measures = {0: (2, 5, 1, 3, 10), 1: (3, 4, 2, 4, 20), 48: (4, 9, 3, 8, 5)}
    bars = [
        (1, "A", at(9), at(hour), *map(float, ohlcv))
        for hour, ohlcv in measures.items()
    ]
    saturday = (2, 5, 1, 4, 30, 2)
    monday = (4, 9, 3, 8, 5, 1)
    assert_rows_equal(
        run(series.resample_bars, [*bars, make_bar("A", 0, 99)]),
        [
            (1, "A", "day", date(2024, 3, 9), *saturday),
            (1, "A", "day", date(2024, 3, 11), *monday),
            (1, "A", "week", date(2024, 3, 4), *saturday),
            (1, "A", "week", date(2024, 3, 11), *monday),
            (1, "A", "month", date(2024, 3, 1), 2, 9, 1, 8, 35, 3),
        ],
    )


def test_recovers_only_unambiguous_symbols(run):
    bars = [
        make_bar("A", 0, 1),
        make_bar("A", 0, 1),
        make_bar("A", 0, 1, feed_id=2),
        make_bar("A", None, 3),
    ]
    bars += [make_bar("A", 0, 2, loaded=1), make_bar("a", 0, 2)]
    keyed_rows = [(n, at(0), *[n % 2 + 1] * 5) for n in range(4)]
    assert_rows_equal(
        run(raw.recover_symbols, bars, keyed_bars=[*keyed_rows, (4, None, *[3] * 5)]),
        [(n, "A", None, 1, 2) for n in (0, 2)]
        + [(n, None, 1, 2, 1) for n in (1, 3)]
        + [(4, None, None, 0, 0)],
    )
