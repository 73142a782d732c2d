"""Multikey quicksort for byte strings (Bentley and Sedgewick, 1997)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from barmill.llm.batches import concat_ranges


def sort_strings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and longest common prefix (LCP) array for substrings of ``data``.

    Each LCP entry is the number of leading bytes a string shares with its predecessor in sorted
    order. The sort is stable, and a prefix sorts before any string that extends it.
    """
    width = 8 * (int(lengths.max(initial=0)) // 8 + 2)
    rows = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        starts
    ]
    rows *= np.arange(width) < lengths[:, None]
    # Each symbol is eight bytes. The last stores the length to distinguish padding from zero bytes.
    symbols = rows.view(">u8")
    symbols[:, -1] = lengths
    order = multikey_quicksort(symbols)

    rows, lengths = rows[order], lengths[order]
    mismatches = rows[1:] != rows[:-1]
    mismatches[:, -1] = True
    lcp = np.zeros(len(order), np.int64)
    lcp[1:] = np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )
    return order, lcp


def multikey_quicksort(symbols: np.ndarray) -> np.ndarray:
    """Return the indices that sort a matrix's rows lexicographically.

    Each segment of rows with a common prefix is partitioned three ways around a random row's
    symbol at the current depth. The partition equal to the pivot advances to the next symbol.
    Instead of recursing, each pass partitions all active segments at once.
    """
    n_rows, width = symbols.shape
    order = np.arange(n_rows)
    rng = np.random.default_rng(0)
    starts, sizes, depths = np.array([[0], [n_rows], [0]])
    while (is_active := (sizes > 1) & (depths < width)).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        positions = concat_ranges(starts, sizes)
        segment_ids = np.repeat(np.arange(len(starts)), sizes)
        row_indices = order[positions]
        keys = symbols[row_indices, depths[segment_ids]]
        pivots = symbols[order[starts + rng.integers(sizes)], depths][segment_ids]
        partition_ids = 3 * segment_ids + (keys >= pivots) + (keys > pivots)
        order[positions] = row_indices[np.argsort(partition_ids, kind="stable")]

        counts = np.bincount(partition_ids, minlength=3 * len(starts)).reshape(-1, 3)
        starts = (starts[:, None] + counts.cumsum(axis=1) - counts).ravel()
        sizes = counts.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order
