"""Skew-resistant window operations that avoid sending all rows of a key to a single task.

Each one splits a key's rows into blocks. :func:`with_window_columns` and
:func:`with_rolling_aggregates` compute bounded windows by replicating rows into the adjacent block.
:func:`accumulate` computes running aggregates by carrying one partial result per block forward, and
:func:`with_group_aggregates` aggregates over whole groups.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    product,
    sequence,
    when,
)

from barmill.functions.clock import HOUR_MICROS, epoch_micros, floor_div, epoch_hour
from barmill.functions.numbers import as_column
from barmill.operators.evaluation import as_non_nullable
from barmill.operators.partitioning import (
    NUM_SALT_BUCKETS,
    estimate_input_bytes,
    salt,
    estimate_partition_count,
)
from barmill.schemas import SERIES_KEY

BLOCK_HOURS = 1024
# Approximate ratio of the size of bars during a window sort to their size on disk.
_SORTED_SIZE = 16

AggregateKind = Literal["min", "max", "sum", "product"]
# Maps each output column to its aggregate kind and input value.
AggregateSpecs = Mapping[str, tuple[AggregateKind, Column | str]]
# Deduplicates the versions of each bar to one row per value of an extra grouping column.
MergeFunction = Callable[[DataFrame, str], DataFrame]

# For each kind: the aggregate function and a null-safe function to combine two partial results.
_AGGREGATE_FUNCTIONS = {
    "min": (F.min, least),
    "max": (F.max, greatest),
    "sum": (F.sum, lambda left, right: coalesce(left + right, left, right)),
    "product": (product, lambda left, right: coalesce(left * right, left, right)),
}


def time_block(timestamp: Column | str) -> Column:
    """Return the index of the six-week block that contains ``timestamp``."""
    return as_non_nullable(floor_div(epoch_hour(timestamp), BLOCK_HOURS))


def apply_in_overlapping_spans(
    bars: DataFrame,
    transform: Callable[[DataFrame, Sequence[str]], DataFrame],
    hours_before: int,
    hours_after: int = 0,
    merge: MergeFunction | None = None,
) -> DataFrame:
    """Apply ``transform`` to add columns with bounded lookback and lookahead within each series.

    ``transform`` receives the bars in time spans that overlap by those bounds, along with the span
    partition keys. With ``merge``, the input may contain several versions of a bar. Deduplication
    then reuses the window's shuffle instead of requiring its own.
    """
    span_micros = max(BLOCK_HOURS, 4 * (hours_before + hours_after)) * HOUR_MICROS
    ts_micros = epoch_micros("datetime")
    keys = [*SERIES_KEY, "_span"]
    span_ids = sequence(
        floor_div(ts_micros - hours_after * HOUR_MICROS, span_micros),
        floor_div(ts_micros + hours_before * HOUR_MICROS, span_micros),
    )
    spans_df = _repartition_for_sort(bars.withColumn("_span", explode(span_ids)), keys)
    result_df = transform(merge(spans_df, "_span") if merge else spans_df, keys)
    return result_df.filter(col("_span") == floor_div(ts_micros, span_micros)).drop(
        "_span"
    )


def with_window_columns(
    bars: DataFrame,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    hours_before: int,
    hours_after: int = 0,
    merge: MergeFunction | None = None,
) -> DataFrame:
    """Add window columns using :func:`apply_in_overlapping_spans`.

    ``build_columns`` receives a window ordered by ``datetime`` in microseconds and defines its own
    range frames, which must stay within ``hours_before`` and ``hours_after``.
    """

    def add_columns(spans_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        window_cols = dict(build_columns(Window.partitionBy(*keys).orderBy("_at")))
        return (
            spans_df.withColumn("_at", epoch_micros("datetime"))
            .withColumns(window_cols)
            .drop("_at")
        )

    return apply_in_overlapping_spans(
        bars, add_columns, hours_before, hours_after, merge
    )


def lag_by_hours(value: Column | str, window: WindowSpec, hours: int = 1) -> Column:
    """Return the value exactly ``hours`` earlier, or null. Use in :func:`with_window_columns`."""
    return F.max(value).over(
        window.rangeBetween(-hours * HOUR_MICROS, -hours * HOUR_MICROS)
    )


def sum_between(
    value: Column | str, window: WindowSpec, start: int, end: int
) -> Column:
    """Sum ``value`` from ``start`` to ``end`` microseconds after the current row, inclusive.

    Use in :func:`with_window_columns`. The result is the difference of two running sums, so it
    costs O(1) per row for any frame size. It is only precise for values of moderate magnitude,
    such as counts and logarithms.
    """

    def sum_up_to(offset: int) -> Column:
        total = F.sum(value).over(
            window.rangeBetween(Window.unboundedPreceding, offset)
        )
        return coalesce(total, lit(0))

    return sum_up_to(end) - sum_up_to(start - 1)


def with_rolling_aggregates(
    bars: DataFrame,
    hours: int,
    agg_specs: AggregateSpecs,
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Add rolling aggregates per key over the trailing ``hours``, including the current bar.

    Blocks are as long as the window, so each window is a suffix of one block plus a prefix of the
    next, and both are running aggregates. The cost per bar is therefore constant, whereas a sliding
    frame would re-aggregate the whole window, and there is no subtraction to lose precision.
    """
    block_micros = hours * HOUR_MICROS
    ts_micros = epoch_micros("datetime")
    is_original = col("_shift") == 0
    block_window = Window.partitionBy(*keys, "_block")
    running_frame = (Window.unboundedPreceding, 0)
    suffix_window = block_window.orderBy(desc("_offset"), "_shift").rowsBetween(
        *running_frame
    )
    prefix_window = block_window.orderBy("_offset").rowsBetween(*running_frame)
    suffix_aggs, rolling_aggs = {}, {}
    for name, (agg_kind, value) in agg_specs.items():
        aggregate, combine = _AGGREGATE_FUNCTIONS[agg_kind]
        suffix_aggs[name] = aggregate(when(~is_original, as_column(value))).over(
            suffix_window
        )
        rolling_aggs[name] = combine(col(name), aggregate(value).over(prefix_window))
    return (
        bars.withColumns(
            {
                "_block": floor_div(ts_micros, block_micros),
                "_offset": pmod(ts_micros, block_micros),
            }
        )
        .withColumn("_shift", explode(lit([0, 1])))
        .withColumn("_block", col("_block") + col("_shift"))
        .withColumns(suffix_aggs)
        .filter(is_original)
        .withColumns(rolling_aggs)
        .select(*bars.columns, *agg_specs)
    )


def accumulate(
    rows: DataFrame,
    fold: AggregateKind,
    value: Column | str,
    into: str,
    *,
    keys: Sequence[str],
    order: str,
    block: Column,
    include_own: bool = True,
    backwards: bool = False,
) -> DataFrame:
    """Add the running minimum, maximum, sum or product of ``value`` per key, ordered by ``order``.

    ``block`` must be non-decreasing in ``order``, and keys must not be null. ``backwards`` runs
    from the last row to the first. For example, the backwards minimum of ``order`` with
    ``include_own=False`` gives the next row's ``order``.
    """
    aggregate, combine = _AGGREGATE_FUNCTIONS[fold]
    value = as_column(value)
    direction = desc if backwards else asc
    key_window = Window.partitionBy(*keys).orderBy(direction("_block"))
    preceding_blocks = key_window.rowsBetween(Window.unboundedPreceding, -1)
    block_window = Window.partitionBy(*keys, "_block").orderBy(direction(order))

    blocks_df = rows.withColumn("_block", as_non_nullable(block))
    prefix_aggs_df = (
        blocks_df.groupBy(*keys, "_block")
        .agg(aggregate(value).alias("_carried"))
        .withColumn("_carried", aggregate("_carried").over(preceding_blocks))
    )
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, 0 if include_own else -1
    )
    return (
        blocks_df.withColumn(into, aggregate(value).over(running_window))
        .join(prefix_aggs_df, [*keys, "_block"])
        .withColumn(into, combine(col("_carried"), col(into)))
        .select(*rows.columns, into)
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    agg_specs: AggregateSpecs,
    *,
    salt_by: Sequence[str],
    salts: int = NUM_SALT_BUCKETS,
) -> DataFrame:
    """Add the per-key minimum, maximum or sum to each row. Keys must not be null.

    Rows are aggregated and joined back by key and salt, the hash of ``salt_by``. Only a key's
    partial aggregates are combined in a single task, and there are at most ``salts`` of them.
    """
    salted_df = rows.withColumn("_salt", salt(salt_by, salts))
    key_window = Window.partitionBy(*keys)
    agg_funcs = {
        name: _AGGREGATE_FUNCTIONS[agg_kind][0]
        for name, (agg_kind, _) in agg_specs.items()
    }
    group_aggs_df = (
        salted_df.groupBy(*keys, "_salt")
        .agg(
            *[
                agg_funcs[name](value).alias(name)
                for name, (_, value) in agg_specs.items()
            ]
        )
        .withColumns(
            {name: agg_funcs[name](name).over(key_window) for name in agg_specs}
        )
    )
    return salted_df.join(group_aggs_df, [*keys, "_salt"]).select(
        *rows.columns, *agg_specs
    )


def _repartition_for_sort(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` into enough partitions to keep each task's sorts small.

    Spark sizes partitions by compressed bytes and never exceeds its shuffle partition setting, so
    the count is left to Spark only when the input is small or of unknown size.
    """
    num_partitions = estimate_partition_count(
        rows, _SORTED_SIZE * estimate_input_bytes(rows)
    )
    if num_partitions > rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(num_partitions, *keys)
    return rows.repartition(*keys)
