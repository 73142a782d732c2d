"""Vectorized helpers for Arrow batches within a task that avoid per-value Python objects."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets. The inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy().astype(np.int64)


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Return the offsets that delimit consecutive slices of the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def slice_by_cost(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices that each cost at most ``limit``, excluding their first item."""
    return (
        slice(*pair)
        for pair in pairwise(find_run_offsets(np.cumsum(costs) // limit).tolist())
    )


def split_batches(
    batches: Batches, column: str, target_bytes: int, overhead: int = 0
) -> Batches:
    """Split batches to about ``target_bytes`` of ``column``, counting ``overhead`` per row."""
    for batch in batches:
        for row_slice in slice_by_cost(
            byte_lengths(batch[column]) + overhead, target_bytes
        ):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Batches,
    get_group_starts: Callable[[pa.RecordBatch], np.ndarray],
    rows: int = 100_000,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows without splitting any group, yielding each batch with its group offsets.

    The rows of a group must be contiguous. ``get_group_starts`` returns the indices in a batch at
    which groups start. Each output batch has about ``rows`` rows, or one group if that is larger.
    """

    def concat_with_offsets(
        chunks: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        combined = pa.concat_batches(chunks)
        return combined, np.append(get_group_starts(combined), len(combined))

    buffer, buffered_rows = [], 0
    for batch in batches:
        if buffered_rows >= rows and (
            split_index := get_group_starts(batch).max(initial=0)
        ):
            yield concat_with_offsets([*buffer, batch[:split_index]])
            buffer = []
            buffered_rows = 0
            batch = batch[split_index:]
        buffer.append(batch)
        buffered_rows += len(batch)
    if buffered_rows:
        yield concat_with_offsets(buffer)
