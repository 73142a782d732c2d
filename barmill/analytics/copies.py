"""Detect duplicate series without a full self-join on shared bars.

Each iteration samples pivot series, about ``fan_out`` among those sharing any one bar, and counts
the exact overlap between each pivot and every series outside its group. Pivots are then excluded
from later iterations. Bars whose series all belong to one group cannot add edges and are pruned
too, so a large cluster of duplicates is resolved in one linear pass. The fan-out increases until no
candidates remain, which makes the result exact.

Bars shared by many series are *hot keys* and are salted to spread them across tasks. Since an edge
requires ``min_shared`` bars, each pivot can also skip up to ``min_shared - 1`` of its hottest keys
during candidate generation (prefix filtering). Series that share only those bars are never paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from barmill.functions.numbers import all_of, is_finite
from barmill.operators.components import connected_components
from barmill.operators.joins import join_lookup
from barmill.operators.versions import has_timestamp
from barmill.operators.windows import with_group_aggregates
from barmill.schemas import MEASURES, SERIES_KEY
from barmill.storage import Scratch

# Measures come first because they are more selective, so sort comparisons short-circuit sooner.
_BAR_COLUMNS = [*MEASURES, "datetime"]


def find_duplicate_series_groups(
    raw: DataFrame,
    scratch: Scratch,
    min_shared: int = 24,
    fan_out: int = 4,
    crowd: int = 1024,
) -> DataFrame:
    """Return each series' duplicate group, identified by its smallest key, and the group size.

    Two series are connected if they have identical bars with positive volume at ``min_shared`` or
    more distinct timestamps, in any load. Groups are the connected components of that graph. A bar
    shared by more than ``crowd`` series is treated as a hot key. ``crowd`` and ``fan_out`` affect
    performance only, not the result.
    """
    series = struct(*SERIES_KEY).alias("series")
    is_traded = all_of([has_timestamp(), col("volume") > 0, *map(is_finite, MEASURES)])
    series_bars = _find_shared_bar_candidates(raw.filter(is_traded), scratch).select(
        series, *_BAR_COLUMNS
    )
    all_series = raw.select(*SERIES_KEY).distinct().select(series)
    grouped = _with_group_id(
        all_series,
        _find_series_components(series_bars, scratch, min_shared, fan_out, crowd),
    )
    size_agg = {"group_size": ("sum", lit(1))}
    return with_group_aggregates(
        grouped, ["group"], size_agg, salt_by=["series"]
    ).select(
        "series.*",
        col("group.feed_id").alias("group_feed_id"),
        col("group.symbol").alias("group_symbol"),
        "group_size",
    )


def _find_shared_bar_candidates(df: DataFrame, scratch: Scratch) -> DataFrame:
    """Deduplicate each series' bars and drop those unique to one series (the vast majority)."""
    shared_bars = scratch.save(
        df.groupBy(*_BAR_COLUMNS)
        .agg(
            (F.min(struct(*SERIES_KEY)) < F.max(struct(*SERIES_KEY))).alias("is_shared")
        )
        .filter("is_shared")
    )
    return scratch.save(
        df.select(*SERIES_KEY, *_BAR_COLUMNS)
        .distinct()
        .join(shared_bars, _BAR_COLUMNS, "left_semi")
    )


def _find_series_components(
    series_bars: DataFrame, scratch: Scratch, min_shared: int, fan_out: int, crowd: int
) -> DataFrame:
    """Map each connected series to its component ``root``, omitting the roots themselves."""
    count_agg = {"holders": ("sum", lit(1))}
    bars_with_counts = scratch.save(
        with_group_aggregates(series_bars, _BAR_COLUMNS, count_agg, salt_by=["series"])
    )
    series_bars = bars_with_counts.withColumn("group", col("series"))
    roots = None
    while True:
        is_pivot = pmod(xxhash64("series", lit(fan_out)), F.max("holders")) < fan_out
        candidates = scratch.save(
            series_bars.groupBy("series")
            .agg(count("*").alias("bars"), is_pivot.alias("is_pivot"))
            .filter(col("bars") >= min_shared)
        )
        series_bars = join_lookup(
            series_bars, candidates, ["series"], salt_by=["datetime"]
        )
        edges = _find_pivot_edges(series_bars, min_shared, crowd, scratch)
        roots = connected_components(
            edges if roots is None else edges.union(roots), scratch
        )
        if candidates.filter(~col("is_pivot")).count() < 2:
            return roots

        remaining_bars = _with_group_id(
            series_bars.filter(~col("is_pivot")).select("series", *_BAR_COLUMNS), roots
        )
        bar_aggs = {
            **count_agg,
            "least": ("min", "group"),
            "greatest": ("max", "group"),
        }
        series_bars = scratch.save(
            with_group_aggregates(
                remaining_bars, _BAR_COLUMNS, bar_aggs, salt_by=["series"]
            )
            .filter(col("least") != col("greatest"))
            .drop("least", "greatest")
        )
        if series_bars.isEmpty():
            return roots
        fan_out *= 4


def _find_pivot_edges(
    series_bars: DataFrame, min_shared: int, crowd: int, scratch: Scratch
) -> DataFrame:
    pivots = series_bars.filter("is_pivot").select(
        *_BAR_COLUMNS,
        "holders",
        col("series").alias("pivot"),
        col("group").alias("pivot_group"),
    )
    frequency_rank = row_number().over(
        Window.partitionBy("pivot").orderBy(desc("holders"), *_BAR_COLUMNS)
    )
    hot_bars = pivots.filter(col("holders") > crowd).withColumn("place", frequency_rank)
    skipped_bars = scratch.save(
        hot_bars.filter(col("place") < min_shared).select("pivot", *_BAR_COLUMNS)
    )
    if skipped_bars.isEmpty():
        matches = _find_pivot_matches(pivots, series_bars, crowd)
    else:
        prefix_bars = pivots.join(skipped_bars, ["pivot", *_BAR_COLUMNS], "left_anti")
        prefix_matches = scratch.save(
            _find_pivot_matches(prefix_bars, series_bars, crowd)
        )
        to_verify = (
            prefix_matches.select("pivot", "series")
            .distinct()
            .join(skipped_bars, "pivot")
        )
        matches = prefix_matches.union(
            to_verify.join(series_bars, ["series", *_BAR_COLUMNS], "left_semi").select(
                prefix_matches.columns
            )
        )
    return (
        matches.groupBy("pivot", "series")
        .agg(count_distinct("datetime").alias("times"))
        .filter(col("times") >= min_shared)
        .select("pivot", "series")
    )


def _find_pivot_matches(
    pivots: DataFrame, series_bars: DataFrame, crowd: int
) -> DataFrame:
    """Return ``(pivot, series, datetime)`` for each bar a pivot shares outside its own group."""
    num_salts = ceil(col("holders") / crowd)
    salted_bars = series_bars.withColumn("slice", pmod(xxhash64("series"), num_salts))
    replicated_pivots = pivots.withColumn(
        "slice", explode(sequence(lit(0), num_salts - 1))
    )
    is_canonical_pair = ~col("is_pivot") | (col("pivot") < col("series"))
    return (
        salted_bars.join(replicated_pivots, [*_BAR_COLUMNS, "slice"])
        .filter((col("group") != col("pivot_group")) & is_canonical_pair)
        .select("pivot", "series", "datetime")
    )


def _with_group_id(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots.withColumnRenamed("node", "series"), "series", "left").select(
        *df.columns, coalesce("root", "series").alias("group")
    )
