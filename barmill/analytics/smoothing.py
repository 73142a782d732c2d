"""Exponential moving averages (EMAs) over a series' full history, computed in parallel.

The recurrence is linear: ``k`` steps into a segment of bars, the EMA is ``decay**k`` times the EMA
before the segment, plus a weighted sum of the segment's closes. Those sums are computed
independently per segment. The initial EMAs come from a two-level prefix scan: over segment
summaries within each time block, and over block summaries within each series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    element_at,
    inline,
    lit,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from barmill.functions.clock import floor_div
from barmill.operators.windows import time_block
from barmill.schemas import BAR_KEY, SERIES_KEY

# Small enough that decay**_SEGMENT_SIZE stays well clear of underflow for any span >= 2.
_SEGMENT_SIZE = 128
_BLOCK_KEY = [*SERIES_KEY, "block"]


def compute_emas(closes: DataFrame, spans: Sequence[int] = (12, 26)) -> DataFrame:
    """Add ``ema_<span>`` for each span, seeded with the first close and updated once per bar."""
    if min(spans) < 2:
        raise ValueError("a span must be at least 2")
    decays = [1 - 2 / (span + 1) for span in spans]
    close, step = col("close"), col("step")
    position = (
        row_number().over(Window.partitionBy(*_BLOCK_KEY).orderBy("datetime")) - 1
    )
    cumulative_window = (
        Window.partitionBy(*_BLOCK_KEY, "stretch")
        .orderBy("datetime")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    segmented_bars = (
        closes.withColumn("block", time_block("datetime"))
        .withColumn("position", position)
        .withColumn("stretch", floor_div("position", _SEGMENT_SIZE))
        .withColumn("step", col("position") % _SEGMENT_SIZE + 1)
    )

    def weight(decay: float, step_number: Column) -> Column:
        return F.pow(lit(decay), _SEGMENT_SIZE - step_number)

    def weighted_sum(decay: float) -> Column:
        return F.sum(close * (1 - decay) * weight(decay, step))

    summaries = segmented_bars.groupBy(*_BLOCK_KEY, "stretch").agg(
        F.max(step).alias("steps"),
        min_by(close, step).alias("first_close"),
        array(*[weighted_sum(d) / weight(d, F.max(step)) for d in decays]).alias(
            "gains"
        ),
    )

    def build_ema(span_index: int, decay: float) -> Column:
        initial_ema = col("starts")[col("stretch")][span_index]
        segment_sum = col("sums")[span_index] / weight(decay, step)
        ema = segment_sum + initial_ema * F.pow(lit(decay), step)
        return when((step == 1) & (initial_ema == close), close).otherwise(ema)

    return (
        segmented_bars.withColumn(
            "sums",
            array(*[weighted_sum(decay).over(cumulative_window) for decay in decays]),
        )
        .join(_compute_initial_emas(summaries, decays), _BLOCK_KEY)
        .select(
            *BAR_KEY,
            "close",
            *[
                build_ema(i, decays[i]).alias(f"ema_{span}")
                for i, span in enumerate(spans)
            ],
        )
    )


def _compute_initial_emas(summaries: DataFrame, decays: Sequence[float]) -> DataFrame:
    """Return one row per block, with each segment's initial EMAs listed in order in ``starts``."""

    def collect_sorted(*fields: Column | str) -> Column:
        return sort_array(collect_list(struct(*fields)))

    def update_emas(emas: Column, summary: Column) -> Column:
        decayed_emas = [
            emas[i] * F.pow(lit(decay), summary.steps) for i, decay in enumerate(decays)
        ]
        return zip_with(
            array(*decayed_emas),
            summary.gains,
            lambda ema, contribution: ema + contribution,
        )

    def scan_emas(summaries_col: str, initial_emas: Column) -> Column:
        return aggregate(
            summaries_col,
            array(initial_emas),
            lambda acc, summary: array_append(
                acc, update_emas(element_at(acc, -1), summary)
            ),
        )

    blocks = summaries.groupBy(*_BLOCK_KEY).agg(
        collect_sorted("stretch", "steps", "first_close", "gains").alias("stretches"),
        F.sum("steps").alias("steps"),
    )
    block_contributions = aggregate(
        "stretches", lit([0.0] * len(decays)), update_emas
    ).alias("gains")
    first_close = col("stretches")[0].first_close.alias("first_close")
    seed_emas = array_repeat(col("blocks")[0].first_close, len(decays))
    block_start_emas = F.slice(scan_emas("blocks", seed_emas), 1, size("blocks"))
    emas_by_block = (
        blocks.select(*_BLOCK_KEY, "steps", first_close, block_contributions)
        .groupBy(*SERIES_KEY)
        .agg(collect_sorted("block", "steps", "first_close", "gains").alias("blocks"))
        .select(
            *SERIES_KEY,
            inline(arrays_zip("blocks.block", block_start_emas)).alias(
                "block", "start"
            ),
        )
    )
    segment_start_emas = scan_emas("stretches", col("start")).alias("starts")
    return blocks.join(emas_by_block, _BLOCK_KEY).select(
        *_BLOCK_KEY, segment_start_emas
    )
