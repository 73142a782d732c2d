"""Lineage recovery for bars that were stored without their feed and symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when

from barmill.operators.joins import join_lookup
from barmill.schemas import BAR_COLUMNS, MEASURES
from barmill.storage import Scratch


def recover_symbols(
    keyed_df: DataFrame, source_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Count the symbols and feeds in ``source_df`` that match each ``id`` in ``keyed_df``.

    ``symbol`` and ``feed_id`` are each populated only when unambiguous. Bars match if their
    timestamps and all their measures, compared as doubles, are equal; null and NaN never match.
    """
    bars = keyed_df.withColumns({name: col(name).cast("double") for name in MEASURES})
    join_keys_df = scratch.save(bars.select(*BAR_COLUMNS).dropna().distinct())
    complete_df = source_df.dropna(subset=BAR_COLUMNS)
    lineage_df = scratch.save(
        join_lookup(
            complete_df,
            join_keys_df,
            BAR_COLUMNS,
            salt_by=source_df.columns,
            few_match=True,
        )
        .groupBy(*BAR_COLUMNS)
        .agg(
            F.min("symbol").alias("symbol"),
            F.min("feed_id").alias("feed_id"),
            count_distinct("symbol").alias("symbol_count"),
            count_distinct("feed_id").alias("feed_count"),
        )
    )
    return join_lookup(bars, lineage_df, BAR_COLUMNS, "left", salt_by=["id"]).select(
        "id",
        when(col("symbol_count") == 1, col("symbol")).alias("symbol"),
        when(col("feed_count") == 1, col("feed_id")).alias("feed_id"),
        *[
            coalesce(name, lit(0)).alias(name)
            for name in ("symbol_count", "feed_count")
        ],
    )
