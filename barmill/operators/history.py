"""Track changes to bars across loads.

Both operators aggregate duplicate rows before shuffling, and neither requires all loads of a bar
to fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    min_by,
    struct,
    when,
)

from barmill.operators.joins import join_lookup
from barmill.operators.keys import assign_ids
from barmill.operators.versions import TIE_BREAK_COLUMNS, has_timestamp
from barmill.operators.windows import accumulate, time_block, with_group_aggregates
from barmill.schemas import BAR_KEY, MEASURES, SERIES_KEY
from barmill.storage import Scratch

_LOAD_KEY = ["feed_id", "loaded_at"]


def build_bar_history(
    raw: DataFrame, scratch: Scratch, max_loads_per_task: int = 100_000
) -> DataFrame:
    """Return every version of each bar with its validity interval (SCD Type 2).

    A bar's window partition holds one row per load. If any feed has more than
    ``max_loads_per_task`` loads, consecutive loads are paired using a distributed sort instead.
    """
    loads = (
        raw.filter(has_timestamp())
        .groupBy(*BAR_KEY, col("loaded_at").alias("valid_from"))
        .agg(F.max(struct(*TIE_BREAK_COLUMNS)).alias("row"))
    )
    loads_per_feed = raw.select(*_LOAD_KEY).distinct().groupBy("feed_id").count()
    if loads_per_feed.filter(col("count") > max_loads_per_task).isEmpty():
        versions = _build_versions_by_window(loads)
    else:
        versions = _build_versions_by_sort(loads, scratch)
    measures = [f"row.{name}" for name in MEASURES]
    return versions.select(*BAR_KEY, "version_no", *measures, "valid_from", "valid_to")


def audit_loads(raw: DataFrame, scratch: Scratch) -> DataFrame:
    """Count the undated, repeated, restated, late and new rows in each load.

    Instead of comparing rows with their predecessors, aggregate to find the first load containing
    each set of values and each bar, then derive the remaining counts by subtraction.
    """
    timestamped = raw.filter(has_timestamp()).withColumn("rows", lit(1))
    first_seen_values = scratch.save(
        _find_first_load(timestamped, *BAR_KEY, *MEASURES).drop(*MEASURES)
    )
    high_watermarks = accumulate(
        first_seen_values.groupBy(*SERIES_KEY, "loaded_at").agg(
            F.max("datetime").alias("newest")
        ),
        "max",
        "newest",
        "reached",
        keys=SERIES_KEY,
        order="loaded_at",
        block=time_block("loaded_at"),
        include_own=False,
    )
    late_count = when(col("datetime") < col("reached"), col("rows"))
    first_seen_bars = _find_first_load(first_seen_values, *BAR_KEY)
    bar_counts = (
        join_lookup(
            first_seen_bars,
            scratch.save(high_watermarks),
            [*SERIES_KEY, "loaded_at"],
            salt_by=["datetime"],
        )
        .groupBy(*_LOAD_KEY)
        .agg(F.sum("rows").alias("first_bars"), F.sum(late_count).alias("late"))
    )
    value_counts = first_seen_values.groupBy(*_LOAD_KEY).agg(
        F.sum("rows").alias("first_values")
    )

    def zero_if_null(name: str) -> Column:
        return coalesce(name, lit(0))

    return (
        raw.groupBy(*_LOAD_KEY)
        .agg(count("*").alias("row_count"), count("datetime").alias("dated"))
        .join(value_counts, _LOAD_KEY, "left")
        .join(bar_counts, _LOAD_KEY, "left")
        .select(
            *_LOAD_KEY,
            "row_count",
            (zero_if_null("row_count") - zero_if_null("dated")).alias("undated_rows"),
            (zero_if_null("dated") - zero_if_null("first_values")).alias(
                "repeated_rows"
            ),
            (zero_if_null("first_values") - zero_if_null("first_bars")).alias(
                "restated_rows"
            ),
            zero_if_null("late").alias("late_rows"),
            (zero_if_null("first_bars") - zero_if_null("late")).alias("new_rows"),
        )
    )


def _build_versions_by_window(loads: DataFrame) -> DataFrame:
    bar_window = Window.partitionBy(*BAR_KEY).orderBy("valid_from")
    return (
        loads.withColumn("before", lag("row").over(bar_window))
        .filter(~col("row").eqNullSafe(col("before")))
        .withColumn("version_no", F.row_number().over(bar_window))
        .withColumn("valid_to", lead("valid_from").over(bar_window))
    )


def _build_versions_by_sort(loads: DataFrame, scratch: Scratch) -> DataFrame:
    def add_row_numbers(df: DataFrame) -> DataFrame:
        return assign_ids(df, [*BAR_KEY, "valid_from"], scratch, into="number")

    row_number = col("number")
    loads = add_row_numbers(loads)
    previous_loads = loads.select(*BAR_KEY, (row_number + 1).alias("number"), "row")
    versions = add_row_numbers(
        loads.join(previous_loads, previous_loads.columns, "left_anti").drop("number")
    )
    end_times = versions.select(
        *BAR_KEY, (row_number - 1).alias("number"), col("valid_from").alias("valid_to")
    )
    return (
        with_group_aggregates(
            versions, BAR_KEY, {"first": ("min", row_number)}, salt_by=["number"]
        )
        .withColumn("version_no", (row_number - col("first") + 1).cast("int"))
        .join(end_times, [*BAR_KEY, "number"], "left")
    )


def _find_first_load(df: DataFrame, *keys: str) -> DataFrame:
    """Return the earliest load and its row count for each combination of ``keys``."""
    return (
        df.groupBy(*keys, "loaded_at")
        .agg(F.sum("rows").alias("rows"))
        .groupBy(*keys)
        .agg(
            min_by("rows", "loaded_at").alias("rows"),
            F.min("loaded_at").alias("loaded_at"),
        )
    )
