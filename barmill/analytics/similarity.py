"""Find earlier days with similar intraday returns using a tiled nearest-neighbour search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    lit,
    ln,
    max_by,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from barmill.functions.clock import day_of, is_whole_hour
from barmill.functions.numbers import finite_or_null
from barmill.operators.nearest import find_nearest_earlier
from barmill.schemas import SERIES_KEY
from barmill.storage import Scratch

_RETURNS_PER_DAY = 23
_DAY_KEY = [*SERIES_KEY, "bar_day"]
_MATCH_COLUMNS = {
    "match_feed_id": "feed_id",
    "match_symbol": "symbol",
    "match_day": "since",
}


def compute_day_shapes(closes: DataFrame) -> DataFrame:
    """Compute ``shape``, the 23 hourly log returns, for each non-flat day with all 24 closes."""
    prices = col("prices")

    def compute_log_return(hour: Column) -> Column:
        price, prev_price = prices[hour], prices[hour - 1]
        return coalesce(
            finite_or_null(ln(price / prev_price)), ln(price) - ln(prev_price)
        )

    sorted_closes = sort_array(collect_list(struct("datetime", "close")))
    return (
        closes.filter(is_whole_hour("datetime"))
        .groupBy(*SERIES_KEY, day_of("datetime").alias("bar_day"))
        .agg(sorted_closes["close"].alias("prices"))
        .filter(
            (size(prices) == _RETURNS_PER_DAY + 1)
            & (array_min(prices) < array_max(prices))
        )
        .select(
            *_DAY_KEY,
            transform(
                sequence(lit(1), lit(_RETURNS_PER_DAY)), compute_log_return
            ).alias("shape"),
        )
    )


def find_similar_days(
    closes: DataFrame, scratch: Scratch, k: int = 5, leaf_size: int = 1024
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each series' latest complete day.

    Candidates are complete days from any series on earlier dates. Matches and distances are exact,
    with ties broken by ascending feed, symbol and day. Each task compares its queries against
    ``leaf_size`` days at a time, which does not affect the result.
    """
    day_vectors = scratch.save(
        compute_day_shapes(closes).toDF(*SERIES_KEY, "since", "point")
    )
    # Among days with identical vectors, the earliest k are sufficient for any query.
    duplicate_rank = row_number().over(
        Window.partitionBy("point").orderBy("since", *SERIES_KEY)
    )
    candidates = (
        day_vectors.withColumn("age", duplicate_rank)
        .filter(col("age") <= k)
        .drop("age")
    )
    latest_day_aggs = [
        F.max("since").alias("since"),
        max_by("point", "since").alias("point"),
    ]
    queries = scratch.save(day_vectors.groupBy(*SERIES_KEY).agg(*latest_day_aggs))
    neighbours = find_nearest_earlier(
        queries, scratch.save(candidates), k, [*SERIES_KEY, "since"], leaf_size
    )
    return neighbours.select(
        *[col("search")[name].alias(name) for name in SERIES_KEY],
        "place",
        col("search.since").alias("bar_day"),
        *[col("found")[field].alias(name) for name, field in _MATCH_COLUMNS.items()],
        "distance",
    )
