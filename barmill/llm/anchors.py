"""Minimizer sampling of a small set of suffixes that covers every window of a text.

A *window* is a substring of the minimum duplicate length. Its *anchor* is the position, within its
first ``anchor_range`` bytes, of the 8-byte n-gram with the smallest hash (a minimizer; Roberts et
al., 2004). Identical windows have their anchors at the same offset, and adjacent windows usually
share an anchor. A *segment* spans all windows of one anchor, from ``start`` to ``stop``, with
``lead`` bytes before the anchor. Its *head* is the ``window_length - anchor_range + 1`` bytes
starting at the anchor, which every window anchored there must contain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from barmill.llm.batches import Batches, find_run_offsets
from barmill.llm.documents import KEY_TYPE

NGRAM_SIZE = 8
SEGMENTS_SCHEMA = f"key {KEY_TYPE}, start int, stop int, lead int, head_hash long"

_WINDOW_BATCH_SIZE = 1 << 16
_SEGMENT_BATCH_SIZE = 1 << 16
_MIXER = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64(2**32 - 1)


def get_initial_anchor_range(window_length: int) -> int:
    """Choose a range that balances fewer anchors (longer) against rarer heads (shorter)."""
    return min(window_length * 5 // 8, window_length - NGRAM_SIZE + 1)


def iter_anchor_segments(
    text: bytes, window_length: int, anchor_range: int
) -> Iterator[np.ndarray]:
    """Yield a text's segments in bounded batches, as arrays whose rows are start, stop and lead."""
    for batch_start in range(0, len(text) - window_length + 1, _WINDOW_BATCH_SIZE):
        num_ngrams = (
            min(_WINDOW_BATCH_SIZE, len(text) - window_length + 1 - batch_start)
            + anchor_range
            - 1
        )
        ngrams = np.ndarray(num_ngrams, "<u8", text, batch_start, (1,))
        minimizers = ngrams * _MIXER & ~_PLACE | np.arange(num_ngrams, dtype=np.uint64)
        span = 1
        while span < anchor_range:
            step = min(span, anchor_range - span)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        offsets = find_run_offsets(minimizers)
        leads = (minimizers[offsets[:-1]] & _PLACE).astype(np.int64) - offsets[:-1]
        yield np.array(
            [
                batch_start + offsets[:-1],
                batch_start + offsets[1:] + window_length - 1,
                leads,
            ],
            np.int32,
        )


def extract_segments(
    window_length: int, anchor_range: int, batches: Batches
) -> Batches:
    """Yield the segments of each document with their head hashes.

    Identical segments that are close together in the input, as in copied or periodic text, are
    deduplicated to one hashed row. All their occurrences are known duplicates, so their ranges
    are also emitted as rows with a null hash.
    """
    head_length = window_length - anchor_range + 1
    for batch in batches:
        row_segments = []
        segment_ids = []
        head_hashes = []
        seen = {}
        for row_index, value in enumerate(batch["text"]):
            text = value.as_py()
            for segments in iter_anchor_segments(text, window_length, anchor_range):
                row_segments.append((row_index, segments))
                for start, stop, lead in segments.T.tolist():
                    segment_ids.append(seen.setdefault(text[start:stop], len(seen)))
                    if len(head_hashes) < len(seen):
                        head_hashes.append(
                            xxh3_64_intdigest(
                                text[start + lead : start + lead + head_length]
                            )
                        )
                if len(segment_ids) >= _SEGMENT_BATCH_SIZE:
                    yield from _build_segment_batches(
                        batch["key"], row_segments, segment_ids, head_hashes
                    )
                    row_segments = []
                    segment_ids = []
                    head_hashes = []
                    seen = {}
        if row_segments:
            yield from _build_segment_batches(
                batch["key"], row_segments, segment_ids, head_hashes
            )


def _build_segment_batches(
    keys: pa.Array,
    row_segments: list[tuple[int, np.ndarray]],
    segment_ids: list[int],
    head_hashes: list[int],
) -> Batches:
    column_names = ["key", "start", "stop", "lead", "head_hash"]
    rows = np.repeat(
        [row for row, _ in row_segments],
        [segments.shape[1] for _, segments in row_segments],
    )
    starts, stops, leads = np.hstack([segments for _, segments in row_segments])
    _, unique_idx, counts = np.unique(
        segment_ids, return_index=True, return_counts=True
    )
    signed_hashes = np.array(head_hashes, np.uint64).view(np.int64)
    columns = [
        keys.take(rows[unique_idx]),
        starts[unique_idx],
        stops[unique_idx],
        leads[unique_idx],
        signed_hashes,
    ]
    yield pa.record_batch(columns, column_names)

    is_duplicate = counts[segment_ids] > 1
    offsets = find_run_offsets(2 * rows + is_duplicate)
    first, last = (
        endpoints[is_duplicate[offsets[:-1]]]
        for endpoints in (offsets[:-1], offsets[1:] - 1)
    )
    null_columns = [pa.nulls(len(first), pa.int32()), pa.nulls(len(first), pa.int64())]
    yield pa.record_batch(
        [keys.take(rows[first]), starts[first], stops[last], *null_columns],
        column_names,
    )
