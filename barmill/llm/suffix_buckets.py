"""Duplicate window detection within one bucket of anchored suffixes.

See :mod:`barmill.llm.anchors` for terminology. Each window in a segment is identified by its
*shift*: the number of bytes from the start of the window to the anchor.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from barmill.llm.batches import Batches, flatten_bytes
from barmill.llm.documents import KEY_TYPE
from barmill.llm.multikey import sort_strings

SUFFIXES_SCHEMA = f"key {KEY_TYPE}, start int, stop int, lead int, bytes binary"
BUCKET_RESULTS_SCHEMA = f"{SUFFIXES_SCHEMA}, bucket int"

_BUCKET_RESULTS_ARROW_SCHEMA = pa.schema(
    {"key": pa.struct({"doc_id": pa.int64(), "digest": pa.int64()})}
    | dict.fromkeys(("start", "stop", "lead"), pa.int32())
    | {"bytes": pa.binary(), "bucket": pa.int32()}
)
_OUTPUT_BATCH_SIZE = 2048


def get_next_anchor_range(reach: int) -> int:
    return math.ceil(reach / 16)


def search_bucket(length: int, reach: int, batches: Batches) -> Batches:
    """Sort a bucket's suffixes and yield the spans of repeated windows as rows with null ``bytes``.

    ``length`` is the window size and ``reach`` is the anchor range. The bucket's first and last
    prefixes may also occur in adjacent buckets, so the distinct windows with those prefixes are
    emitted too, as shorter segments anchored within the next anchor range.
    """
    batches = [batch for batch in batches if len(batch)]
    if not batches:
        return
    suffixes = pa.concat_batches(batches)
    data, offsets = flatten_bytes(suffixes["bytes"])
    anchors = offsets[:-1] + suffixes["lead"].to_numpy()
    order, forward_lcp = sort_strings(data, anchors, offsets[1:] - anchors)
    keys = suffixes["key"].take(order)
    lead_lengths = suffixes["lead"].to_numpy()[order]
    doc_positions = suffixes["start"].to_numpy()[order] + lead_lengths
    suffix_lengths = (offsets[1:] - anchors)[order]
    anchors = anchors[order]

    def build_span_batch(
        row_indices: np.ndarray,
        min_shifts: np.ndarray,
        max_shifts: np.ndarray,
        **extra_columns,
    ):
        start = doc_positions[row_indices] - max_shifts
        stop = doc_positions[row_indices] - min_shifts + length
        columns = {
            "key": keys.take(row_indices),
            "start": start,
            "stop": stop,
            **extra_columns,
        }
        arrays = [
            columns.get(name, pa.nulls(len(row_indices)))
            for name in _BUCKET_RESULTS_ARROW_SCHEMA.names
        ]
        return pa.record_batch(arrays, _BUCKET_RESULTS_ARROW_SCHEMA.names).cast(
            _BUCKET_RESULTS_ARROW_SCHEMA
        )

    backward_sort = sort_strings(data[::-1], len(data) - anchors, lead_lengths)
    is_repeat, has_earlier_match = _match_windows(
        length, reach, forward_lcp, *backward_sort
    )
    yield build_span_batch(*_runs(is_repeat))

    prefix_length = length - reach + 1
    next_anchor_range = get_next_anchor_range(reach)
    prefix_ids = np.cumsum(forward_lcp < prefix_length)
    shifts = np.arange(reach)
    for prefix_id in {prefix_ids[0], prefix_ids[-1]}:
        group = np.flatnonzero(prefix_ids == prefix_id)
        for chunk in np.array_split(group, math.ceil(len(group) / _OUTPUT_BATCH_SIZE)):
            in_bounds = (shifts <= lead_lengths[chunk, None]) & (
                length - shifts <= suffix_lengths[chunk, None]
            )
            run_rows, min_shifts, max_shifts = _runs(
                in_bounds & ~has_earlier_match[chunk], next_anchor_range
            )
            run_anchors = anchors[chunk[run_rows]]
            yield build_span_batch(
                chunk[run_rows],
                min_shifts,
                max_shifts,
                lead=max_shifts % next_anchor_range,
                bytes=[
                    data[start:stop].tobytes()
                    for start, stop in zip(
                        run_anchors - max_shifts, run_anchors - min_shifts + length
                    )
                ],
                bucket=np.full(len(run_rows), TaskContext.get().partitionId()),
            )


def _match_windows(
    length: int,
    reach: int,
    forward_lcp: np.ndarray,
    backward_order: np.ndarray,
    backward_lcp: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two (suffix, shift) masks: windows with any duplicate, and those with an earlier one.

    Two windows with the same shift are equal if their longest common prefix (LCP) is long enough in
    both directions from the anchor. Suffixes that match after the anchor are adjacent in the
    bucket's sort order. Those that match before it are adjacent in ``backward_order``, which sorts
    by the preceding bytes in reverse.
    """
    num_suffixes = len(backward_order)
    has_later_match, has_earlier_match = np.zeros((2, reach, num_suffixes), bool)
    for shift in range(reach):
        forward_group_ids = np.cumsum(forward_lcp < length - shift)[backward_order]
        group_ids = (
            np.cumsum(backward_lcp < shift) * (num_suffixes + 1) + forward_group_ids
        )
        order = np.argsort(group_ids, kind="stable")
        match_indices = np.flatnonzero(np.diff(group_ids[order]) == 0)
        has_later_match[shift, backward_order[order[match_indices]]] = True
        has_earlier_match[shift, backward_order[order[match_indices + 1]]] = True
    return (has_later_match | has_earlier_match).T, has_earlier_match.T


def _runs(
    mask: np.ndarray, split_every: int | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each True run's row, first and last column, split at multiples of ``split_every``."""
    continues_run = mask[:, 1:] & mask[:, :-1]
    if split_every:
        continues_run[:, split_every - 1 :: split_every] = False
    is_start, is_end = mask.copy(), mask.copy()
    is_start[:, 1:] &= ~continues_run
    is_end[:, :-1] &= ~continues_run
    rows, start_columns = np.divmod(np.flatnonzero(is_start), mask.shape[1])
    return rows, start_columns, np.flatnonzero(is_end) % mask.shape[1]
