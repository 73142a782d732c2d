"""Tests for parsing strings to timestamps and doubles, and converting doubles to decimals."""

from __future__ import annotations

import math
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from barmill.functions import clock
from barmill.functions.conversions import (
    to_bar_time,
    to_measure,
    to_price,
    try_to_bar_time,
    try_to_measure,
    try_to_price,
)
from barmill.operators.bars import select_bar_columns, union_bars
from barmill.schemas import DOUBLE, RAW, TEXT, TIME, columns
from tests import plain
from tests.awkward_data import NUMBER_TEXTS, TIME_TEXTS
from tests.support import assert_rows_equal, configured, make_df


def convert(spark, converter, inputs, data_type=TEXT):
    input_df = make_df(
        spark, [(value,) for value in inputs], columns(given=data_type)
    ).repartition(2)
    return input_df.select("given", converter("given"))


def generate_mutations(texts, alphabet, count=4000):
    """Yield randomly sampled strings with one character inserted, replaced or removed."""
    rng = random.Random(1)
    for text in rng.choices([text for text in texts if text], k=count):
        index = rng.randrange(len(text))
        yield text[:index] + rng.choice([*alphabet, ""]) + text[
            index + rng.randrange(2) :
        ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_parsing_preserves_wall_clock_time_in_any_session_time_zone(spark, zone):
    expected = {
        "2024-01-01T05:00:00-03:00": datetime(2024, 1, 1, 5),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        " 01/02/2024 ": datetime(2024, 1, 2),
        "2024-12-31 23:59:59.9999995": datetime(2025, 1, 1),
        "10.03.2024 02:30": datetime(2024, 3, 10, 2, 30),
        "2024": None,
        "1704067200": None,
    }
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        result = convert(
            spark, lambda text: try_to_bar_time(text, ["dd.MM.yyyy HH:mm"]), expected
        )
        assert_rows_equal(result, expected.items())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_string_parsing_matches_python_reference(spark, ansi):
    times = [*TIME_TEXTS, *generate_mutations(TIME_TEXTS, "0123569 TZ:+-./")]
    numbers = [*NUMBER_TEXTS, *generate_mutations(NUMBER_TEXTS, "019 .eE+-dfn")]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_rows_equal(
            convert(spark, try_to_bar_time, times),
            zip(times, map(plain.bar_time, times)),
        )
        assert_rows_equal(
            convert(spark, try_to_measure, numbers),
            zip(numbers, map(plain.measure, numbers)),
        )


def test_prices_have_no_floating_point_artifacts(spark):
    expected = {
        0.1: Decimal("0.1"),
        0.30000000000000004: Decimal("0.30000000000000004"),
        1e-19: Decimal(0),
        -2.5e-18: Decimal("-3e-18"),
        2.82879384806159e17: Decimal("282879384806159000"),
        math.nan: None,
        None: None,
    }
    assert_rows_equal(convert(spark, to_price, expected, DOUBLE), expected.items())


@pytest.mark.parametrize("scale", [18, 11])
def test_prices_use_shortest_decimal_representation(spark, scale):
    rng = random.Random(2)
    doubles = [rng.choice([-1, 1]) * 10 ** rng.uniform(-20, 21) for _ in range(30_000)]
    doubles += [float(f"{value:.{rng.randint(1, 16)}g}") for value in doubles]
    for power in (2.0**exponent for exponent in range(-70, 70)):
        doubles += [
            power,
            -power,
            math.nextafter(power, 0),
            math.nextafter(power, math.inf),
        ]
    result = convert(spark, lambda value: try_to_price(value, scale), doubles, DOUBLE)
    assert_rows_equal(
        result, [(value, plain.to_decimal_price(value, scale)) for value in doubles]
    )


@pytest.mark.parametrize(
    "function, value, kind, message",
    [
        (to_bar_time, "2024", TEXT, "not a bar time: 2024"),
        (to_bar_time, None, TEXT, "not a bar time"),
        (to_measure, "halted", TEXT, "not a number: halted"),
        (to_price, 1e20, DOUBLE, "too large"),
        (to_price, -math.inf, DOUBLE, "too large"),
    ],
)
def test_strict_conversions_raise_on_invalid_input(
    spark, function, value, kind, message
):
    with pytest.raises(PySparkException, match=message):
        convert(spark, function, [value], kind).collect()


def test_hour_truncation_handles_dst_gap_and_pre_epoch_times(spark):
    times = [datetime(2024, 3, 10, 2, 30), datetime(1969, 12, 31, 23, 59, 59, 999_999)]
    result = convert(
        spark, lambda time: clock.hour_start(clock.epoch_hour(time)), times, TIME
    )
    assert_rows_equal(
        result,
        [(time, time.replace(minute=0, second=0, microsecond=0)) for time in times],
    )


def test_union_without_inputs_returns_empty_dataframe(spark):
    assert union_bars().isEmpty()
    assert union_bars().drop("id").schema == RAW.schema


def test_bar_column_names_are_case_sensitive(spark):
    with pytest.raises(ValueError, match="missing: close"):
        select_bar_columns(
            make_df(spark, [], RAW.schema).withColumnRenamed("close", "Close")
        )
