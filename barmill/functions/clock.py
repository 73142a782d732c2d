"""Wall-clock timestamp arithmetic that is independent of the session time zone.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` first convert a TIMESTAMP_NTZ to an instant,
which shifts timestamps that fall in a daylight-saving gap. These helpers use intervals instead,
so every day has 24 hours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, hour, lit, pmod, unix_date

from barmill.functions.numbers import as_column

HOUR_MICROS = 3_600_000_000
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def hours_interval(hours: int) -> Column:
    return expr(f"INTERVAL {hours:d} HOURS")


def microsecond() -> Column:
    return expr("INTERVAL 1 MICROSECOND")


def floor_div(dividend: Column | str, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full bigint range."""
    dividend = as_column(dividend)
    return call_function("div", dividend - pmod(dividend, divisor), lit(divisor))


def epoch_micros(timestamp: Column | str) -> Column:
    return call_function("div", as_column(timestamp) - expr(_EPOCH), microsecond())


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of hours from the Unix epoch to ``timestamp``, rounded down."""
    return unix_date(day_of(timestamp)).cast("long") * 24 + hour(timestamp)


def hour_start(hour_index: Column | str) -> Column:
    """Return the start timestamp of the given epoch hour."""
    return expr(_EPOCH) + hours_interval(1) * as_column(hour_index)


def is_whole_hour(timestamp: Column | str) -> Column:
    return epoch_micros(timestamp) % HOUR_MICROS == 0


def day_of(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")
