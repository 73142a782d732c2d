"""Pairwise correlations between the symbols of a feed, using tiled matrix multiplication.

A self-join on timestamp would shuffle one row per symbol pair per hour. Instead, each task
multiplies two tiles of a feed's symbols over one time block and emits each pair's means and central
moments. The number of tiles scales with the number of symbols, so task size does not.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from barmill.analytics.series import compute_clean_returns
from barmill.functions.clock import HOUR_MICROS, epoch_micros, epoch_hour
from barmill.functions.numbers import all_of
from barmill.operators.evaluation import as_non_nullable
from barmill.operators.partitioning import repartition_by_size
from barmill.operators.windows import BLOCK_HOURS, time_block, with_group_aggregates

# Returns are only paired within the same feed, time block and offset from the whole hour.
_PANEL_KEY = ["feed_id", "block", "offset"]
# Per pair: the number of shared hours, both means over those hours, and the co-moments (sums of
# products of deviations from the means).
_MOMENTS = ("n", "a", "b", "aa", "bb", "ab")
# A sum of squared deviations at or below this fraction of the sum of squares it was derived from
# has lost too much precision to catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4
_PAIR_BATCH_SIZE = 1024


def compute_return_correlations(
    closes: DataFrame, min_shared: int = 24, tile_size: int = 512
) -> DataFrame:
    """Compute the Pearson correlation of hourly returns over each symbol pair's shared hours."""
    slot = pmod(epoch_hour("datetime"), BLOCK_HOURS).cast("int")
    offset = as_non_nullable(pmod(epoch_micros("datetime"), HOUR_MICROS))
    return_vectors = (
        compute_clean_returns(closes)
        .groupBy(
            "feed_id",
            time_block("datetime").alias("block"),
            offset.alias("offset"),
            "symbol",
        )
        .agg(collect_list(struct(slot.alias("slot"), "log_return")).alias("cells"))
        .select(*_PANEL_KEY, "symbol", "cells.slot", "cells.log_return")
    )
    num_tiles = ceil(col("symbols") / tile_size)
    tile = col("tile")
    other_tile = col("partner")
    tiled = (
        with_group_aggregates(
            return_vectors, _PANEL_KEY, {"symbols": ("sum", lit(1))}, salt_by=["symbol"]
        )
        .filter(col("symbols") > 1)
        .withColumn("tile", pmod(xxhash64("symbol"), num_tiles))
        .withColumn("partner", explode(sequence(lit(0), num_tiles - 1)))
        .withColumns(
            {"left": least(tile, other_tile), "right": greatest(tile, other_tile)}
        )
    )
    tile_pair_key = [*_PANEL_KEY, "left", "right"]
    schema = "feed_id long, symbol_a string, symbol_b string, " + ", ".join(
        f"{name} double" for name in _MOMENTS
    )
    n = col("shared_count")
    means = {f"mean_{side}": F.sum(col("n") * col(side)) / F.sum("n") for side in "ab"}
    has_variance = all_of(
        (F.max(side * 2) > 0) | (F.min(side) < F.max(side)) for side in "ab"
    )
    correlation = try_divide(
        _merge_comoments("a", "b"),
        sqrt(_merge_comoments("a", "a") * _merge_comoments("b", "b")),
    )
    return (
        repartition_by_size(tiled, *tile_pair_key)
        .groupBy(*tile_pair_key)
        .applyInArrow(_compute_tile_moments, schema)
        .groupBy("feed_id", "symbol_a", "symbol_b")
        .agg(
            F.sum("n").cast("long").alias("shared_count"),
            *[mean.alias(name) for name, mean in means.items()],
            has_variance.alias("varies"),
            collect_list(struct(*_MOMENTS)).alias("panels"),
        )
        .filter(n >= min_shared)
        .select(
            "feed_id",
            "symbol_a",
            "symbol_b",
            n,
            when(col("varies"), greatest(least(correlation, lit(1)), lit(-1))).alias(
                "correlation"
            ),
        )
    )


def _merge_comoments(left: str, right: str) -> Column:
    """Merge a symbol pair's per-panel co-moments into one overall co-moment."""

    def merge_panel(acc: Column, panel: Column) -> Column:
        mean_deltas = (panel[side] - col(f"mean_{side}") for side in (left, right))
        return acc + panel[left + right] + panel.n * math.prod(mean_deltas)

    return aggregate("panels", lit(0.0), merge_panel)


def _compute_tile_moments(strips: pa.Table) -> pa.Table:
    """Compute the moments over shared hours for every pair with one symbol from each tile."""
    strips = strips.sort_by("symbol").combine_chunks()
    indices = (
        pc.list_parent_indices(strips["slot"]).to_numpy(),
        pc.list_flatten(strips["slot"]).to_numpy(),
    )
    values, mask = np.zeros((2, strips.num_rows, BLOCK_HOURS))
    values[indices], mask[indices] = pc.list_flatten(strips["log_return"]).to_numpy(), 1

    tile = strips["tile"].to_numpy()
    is_same_tile = strips["left"][0] == strips["right"][0]
    shared_counts = mask @ mask.T
    a, b = np.nonzero(
        np.triu((shared_counts > 0) & (is_same_tile | (tile[:, None] != tile)), 1)
    )
    moments = _compute_pair_moments(values, mask, shared_counts[a, b], a, b)
    return pa.table(
        {
            "feed_id": strips["feed_id"].take(a),
            "symbol_a": strips["symbol"].take(a),
            "symbol_b": strips["symbol"].take(b),
            **dict(zip(_MOMENTS, moments)),
        }
    )


def _compute_pair_moments(
    values: np.ndarray, mask: np.ndarray, n: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Compute the moments of rows ``a`` and ``b`` over ``n`` shared hours using matrix products.

    Near-constant returns lose precision to catastrophic cancellation. Affected pairs are recomputed
    directly, shifted by their first shared values, so a constant return has exactly zero variance.
    """
    row_means = values.sum(axis=1) / mask.sum(axis=1)
    centred = (values - row_means[:, None]) * mask
    sums = centred @ mask.T
    squares = centred**2 @ mask.T
    products = centred @ centred.T
    offset_a = sums[a, b] / n
    offset_b = sums[b, a] / n
    aa = squares[a, b] - n * offset_a**2
    bb = squares[b, a] - n * offset_b**2
    ab = products[a, b] - n * offset_a * offset_b
    moments = np.stack(
        [n, row_means[a] + offset_a, row_means[b] + offset_b, aa, bb, ab]
    )

    unstable_pairs = np.flatnonzero(
        (aa <= _CANCELLATION_THRESHOLD * squares[a, b])
        | (bb <= _CANCELLATION_THRESHOLD * squares[b, a])
    )
    for start in range(0, len(unstable_pairs), _PAIR_BATCH_SIZE):
        pairs = unstable_pairs[start : start + _PAIR_BATCH_SIZE]
        shared_mask = mask[a[pairs]] * mask[b[pairs]]
        pair_values = values[np.stack([a[pairs], b[pairs]])]
        first_values = pair_values[:, np.arange(len(pairs)), shared_mask.argmax(axis=1)]
        shifted = (pair_values - first_values[..., None]) * shared_mask
        offsets = shifted.sum(axis=2) / n[pairs]
        x, y = (shifted - offsets[..., None]) * shared_mask
        moments[1:, pairs] = [
            *(first_values + offsets),
            *np.sum([x * x, y * y, x * y], axis=2),
        ]
    return moments
