"""Single-pass profiling and data quality checks for the raw table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnan,
    isnull,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from barmill.functions.clock import day_of, is_whole_hour
from barmill.functions.conversions import try_to_price
from barmill.functions.numbers import all_of, any_of, finite_or_null, is_finite
from barmill.operators.versions import has_timestamp
from barmill.schemas import MEASURES, PRICES, SERIES_KEY


def profile_measures(raw: DataFrame) -> DataFrame:
    """Count null, NaN and infinite values and summarize the rest, per symbol and measure."""

    def build_profile(name: str) -> Column:
        return struct(
            lit(name).alias("measure"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            count_if(isnan(name)).alias("nan_count"),
            count_if(F.abs(name) == math.inf).alias("infinite_count"),
            F.min(finite_or_null(name)).alias("min_value"),
            F.max(finite_or_null(name)).alias("max_value"),
            avg(finite_or_null(name)).alias("mean_value"),
        )

    profiles_df = raw.groupBy("symbol").agg(
        array(*map(build_profile, MEASURES)).alias("profiles")
    )
    return profiles_df.select("symbol", inline("profiles"))


def plausibility_rules() -> dict[str, Column]:
    """Return the conditions that flag a row as an invalid hourly bar, keyed by rule name."""
    out_of_range = [
        ~col(name).between(col("low"), col("high")) for name in ("open", "close")
    ]
    return {
        "no_time": ~has_timestamp(),
        "off_hour": ~is_whole_hour("datetime"),
        "not_finite": any_of(finite_or_null(name).isNull() for name in MEASURES),
        "price_not_positive": any_of(finite_or_null(name) <= 0 for name in PRICES),
        "negative_volume": finite_or_null("volume") < 0,
        "outside_range": all_of(map(is_finite, PRICES)) & any_of(out_of_range),
    }


def find_implausible_bars(raw: DataFrame) -> DataFrame:
    """Return one row for each plausibility rule that a raw row violates."""
    rules = plausibility_rules()
    violations = array(*[when(condition, name) for name, condition in rules.items()])
    return (
        raw.filter(any_of(rules.values()))
        .select(
            *SERIES_KEY, "loaded_at", "datetime", explode(violations).alias("rule_name")
        )
        .filter(col("rule_name").isNotNull())
    )


def approx_distinct_bars(raw: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct bar count for each symbol.

    The theta sketch keeps the 2**14 smallest hashes. It is exact up to that many bars, averages
    under 1% error beyond that, and is unaffected by row order or duplicates.
    """
    bar_hash = when(has_timestamp(), xxhash64("feed_id", "datetime"))
    return raw.groupBy("symbol").agg(
        count("*").alias("row_count"),
        theta_sketch_estimate(theta_sketch_agg(bar_hash, 14)).alias("distinct_bars"),
    )


def approx_quantiles(
    raw: DataFrame,
    measures: Sequence[str] = ("close", "volume"),
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate percentiles of each symbol's finite values, within ``1 / accuracy`` rank error."""
    fractions = [percentile / 100 for percentile in percentiles]

    def build_sketch(name: str) -> Column:
        return struct(
            lit(name).alias("measure"),
            count(finite_or_null(name)).alias("value_count"),
            percentile_approx(finite_or_null(name), fractions, accuracy).alias(
                "estimates"
            ),
        )

    estimates_by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        raw.groupBy("symbol")
        .agg(array(*map(build_sketch, measures)).alias("sketches"))
        .select("symbol", inline("sketches"))
        .select("*", explode(estimates_by_percentile).alias("pct", "estimate"))
        .select("symbol", "measure", "pct", "value_count", "estimate")
    )


def reconcile(raw: DataFrame, curated: DataFrame) -> DataFrame:
    """Count the curated table's missing and extra rows per day, relative to the raw table."""
    expected_df = raw.select(
        col("datetime").alias("date"),
        try_to_price("close").alias("price_usd"),
        lit(True).alias("is_raw"),
    )
    count_diff = col("raw_rows") - col("curated_rows")
    return (
        expected_df.unionByName(
            curated.select("date", "price_usd", lit(False).alias("is_raw"))
        )
        .groupBy("date", "price_usd")
        .agg(
            count_if("is_raw").alias("raw_rows"),
            count_if(~col("is_raw")).alias("curated_rows"),
        )
        .groupBy(day_of("date").alias("bar_day"))
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.sum("curated_rows").alias("curated_rows"),
            F.sum(greatest(count_diff, lit(0))).alias("missing_rows"),
            F.sum(greatest(-count_diff, lit(0))).alias("extra_rows"),
        )
    )
