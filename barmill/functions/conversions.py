"""Conversions from raw strings to timestamps and doubles, and from doubles to exact decimals.

Following Spark's convention, a ``try_`` function returns null for invalid input, while its strict
counterpart fails the job. All of them are native Column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    get,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    regexp_replace,
    rint,
    to_timestamp_ntz,
    transform,
    trim,
    try_to_timestamp,
    when,
)
from pyspark.sql.types import DecimalType

from barmill.functions.clock import microsecond
from barmill.functions.numbers import as_column

# Missing-value markers used by spreadsheet and dataframe exports.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Number of digits before the decimal point in a stored price.
WHOLE_DIGITS = 20

_NUMBER_PATTERN = (
    r"\A *[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf(?:inity)?)) *\z"
)
_YEAR = r"(?!0000)\d{4}"
_HOUR = r"(?:[01]\d|2[0-3])"
_SIXTY = r"[0-5]\d"
_DATE_PATTERN = rf"(?:{_YEAR}-\d\d-\d\d|\d\d/\d\d/{_YEAR})"
_TIME_PATTERN = rf"{_HOUR}:{_SIXTY}(?::{_SIXTY}(?:\.\d++)?)?"
_TIMEZONE_PATTERN = rf"(?:Z|[+-]{_HOUR}(?::{_SIXTY})?)"
_LOCAL_DATETIME_PATTERN = rf"\A *({_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}(?={_TIMEZONE_PATTERN}? *\z)|(?= *\z)))"


def try_to_bar_time(text: Column | str, formats: Sequence[str] = ()) -> Column:
    """Parse a string as a wall-clock timestamp, returning null if it is invalid.

    Accepts a ``YYYY-MM-DD`` or ``MM/DD/YYYY`` date, optionally followed by a time of day and then
    a time zone, which is dropped rather than applied. Fractional seconds are rounded to the nearest
    microsecond. Other strings fall back to ``formats``, which are Spark datetime patterns.
    """
    text = as_column(text)
    local_text = nullif(regexp_extract(text, _LOCAL_DATETIME_PATTERN, 1), lit(""))
    iso_text = regexp_replace(local_text, r"\A(\d\d)/(\d\d)/(\d{4})", "$3-$1-$2")
    rounding_carry = microsecond() * text.rlike(r"\.\d{6}[5-9]").cast("int")
    # try_to_timestamp applies the session time zone, so only use it to check for a pattern match.
    fallbacks = [
        when(
            try_to_timestamp(trim(text), lit(pattern)).isNotNull(),
            to_timestamp_ntz(trim(text), lit(pattern)),
        )
        for pattern in formats
    ]
    return coalesce(iso_text.try_cast("timestamp_ntz") + rounding_carry, *fallbacks)


def to_bar_time(text: Column | str, formats: Sequence[str] = ()) -> Column:
    """Like :func:`try_to_bar_time`, but fail the job on invalid or missing input."""
    return coalesce(
        try_to_bar_time(text, formats), _raise_conversion_error("not a bar time", text)
    )


def try_to_measure(text: Column | str) -> Column:
    """Parse a string as a double, returning NaN if it is missing and null if it is non-numeric."""
    text = as_column(text)
    is_missing = text.isNull() | trim(text).isin(*MISSING_TOKENS)
    return when(text.rlike(_NUMBER_PATTERN), text.cast("double")).when(
        is_missing, math.nan
    )


def to_measure(text: Column | str) -> Column:
    """Like :func:`try_to_measure`, but fail the job on non-numeric input."""
    return coalesce(try_to_measure(text), _raise_conversion_error("not a number", text))


def is_unstorable(value: Column | str) -> Column:
    """Check whether a double is infinite or too large for a decimal price."""
    return F.abs(value).between(10.0**WHOLE_DIGITS, math.inf)


def try_to_price(value: Column | str, scale: int = 18) -> Column:
    """Convert a double to its shortest round-trip decimal, rounded to ``scale`` places.

    For example, 0.1 becomes exactly 0.1. Returns null for null, NaN and out-of-range values.
    """
    value = as_column(value)
    price_type = DecimalType(WHOLE_DIGITS + scale, scale)
    return when(F.abs(value) < 2.0**53, value.cast(price_type)).when(
        F.abs(value) < 10.0**WHOLE_DIGITS,
        _shortest_round_trip_integer(value).cast(price_type),
    )


def to_price(value: Column | str, scale: int = 18) -> Column:
    """Like :func:`try_to_price`, but fail the job on an out-of-range value."""
    overflow_error = _raise_conversion_error("too large for a price", value)
    return when(is_unstorable(value), overflow_error).otherwise(
        try_to_price(value, scale)
    )


def _shortest_round_trip_integer(value: Column) -> Column:
    """Return the integer with the most trailing zeros that round-trips to ``value``.

    From 2**53 upward, Java 17 prints more digits than a double needs, and Spark's cast keeps them.
    Floating-point remainders are exact, and a delta maps to the same double if and only if adding
    it leaves the value unchanged, so no decimal arithmetic is needed. The search uses an array
    because unrolling this rare case would make the generated code too large for the JVM to compile.
    """
    remainder = value % 1e5
    units = lit([1e5, 1e4, 1e3, 1e2, 1e1, 1.0])
    deltas = transform(units, lambda unit: rint(remainder / unit) * unit - remainder)
    best_delta = get(F.filter(deltas, lambda delta: value + delta == value), 0)
    high_bits = (value / 1024).cast("long").cast(DecimalType(WHOLE_DIGITS, 0))
    return high_bits * 1024 + (value % 1024 + best_delta).cast("long")


def _raise_conversion_error(message: str, value: Column | str) -> Column:
    return raise_error(format_string(f"{message}: %s", as_column(value)))
