"""Tests that packing places each token exactly once and matches sequential deficit round robin."""

import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from barmill.llm.packing import (
    SHARE_BITS,
    DeficitRoundRobin,
    assemble_sequences,
    pack_documents,
)
from barmill.llm.queries import BYTE_TOKENIZER, mixture_packing, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    ids_of,
    load_reference_tokenizer,
    serialize_token_ids,
    generate_text,
)
from tests.support import rows


def group_by_window(pieces, window_length: int) -> list[list]:
    """Group pieces by window in offset order, asserting that they fill each window without gaps."""
    windows = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.length > 0
        assert piece.offset == sum(
            previous.length for previous in windows[piece.sequence_id]
        )
        windows[piece.sequence_id].append(piece)
    *full_lengths, last_length = (
        sum(piece.length for piece in windows[i]) for i in range(len(windows))
    )
    assert set(full_lengths) <= {window_length} and 0 < last_length <= window_length
    return list(windows.values())


def assert_lossless_packing(pieces, texts: dict[int, str | None]) -> None:
    """Assert, using checksums, that the pieces contain every token of every text exactly once."""
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    packed_counts = Counter()
    tokens_by_doc = {
        doc_id: [*ids_of(tokenizer, text), 1] for doc_id, text in texts.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        packed_counts[piece.doc_id] += piece.length
        expected_ids = tokens_by_doc[piece.doc_id][
            piece.start : packed_counts[piece.doc_id]
        ]
        assert piece.ids_crc32 == zlib.crc32(serialize_token_ids(expected_ids))
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    group_by_window(pieces, 2048)


def count_tokens_by_source(pieces) -> Counter:
    return sum((Counter({piece.source: piece.length}) for piece in pieces), Counter())


@pytest.mark.parametrize("seed", range(20))
def test_window_assignment_matches_sequential_deficit_round_robin(seed):
    rng = random.Random(seed)
    remaining = {queue: rng.randint(1, 900) for queue in range(rng.randint(1, 7))}
    schedule = DeficitRoundRobin(
        remaining, {queue: rng.uniform(0.05, 1) for queue in remaining}, 32
    )
    deficits = Counter()
    expected_windows = defaultdict(list)
    window = 0
    while any(remaining.values()):
        capacity = min(32, sum(remaining.values()))
        for turn, (queue, _, share, _) in enumerate(schedule.turns):
            deficits[queue] += capacity * Fraction(share, 2**SHARE_BITS)
            shortfall = capacity - sum(
                remaining[later_queue] for later_queue, *_ in schedule.turns[turn + 1 :]
            )
            allocated = min(max(deficits[queue] // 1, shortfall, 0), remaining[queue])
            deficits[queue] -= allocated
            remaining[queue] -= allocated
            capacity -= allocated
            expected_windows[queue] += [window] * allocated
        window += 1
    for queue, windows in expected_windows.items():
        positions = np.arange(len(windows))
        assert (
            schedule.window_of(np.full(len(windows), queue), positions).tolist()
            == windows
        )


def test_schedule_scales_to_trillions_of_tokens():
    sizes = {0: 10**13, 1: 2 * 10**13 + 1}
    schedule = DeficitRoundRobin(sizes, sizes, 2048)
    queues = np.array([0, 1])
    before, after = (
        schedule.served(queues, np.full(2, 10**10 + offset))[0] for offset in (0, 1)
    )
    assert (after - before).tolist() in ([682, 1366], [683, 1365])


def test_preserves_sample_corpus_mixture_in_each_window(
    spark, sample_dir, sample_documents
):
    pieces = mixture_packing(spark, sample_dir).collect()
    assert_lossless_packing(
        pieces, {doc_id: text for doc_id, text, *_ in sample_documents}
    )
    window_counts = [
        count_tokens_by_source(window) for window in group_by_window(pieces, 2048)
    ]
    totals = sum(window_counts, Counter())
    for counts in window_counts[:-1]:
        assert all(
            abs(counts[source] - 2048 * totals[source] / totals.total()) < 4
            for source in totals
        )


def test_target_proportions_hold_until_source_is_exhausted(spark):
    records = [
        (i, generate_text(i), "en", "web" if i % 4 else "books") for i in range(40)
    ]
    weights = {"web": 1, "books": 2}
    pieces = pack_documents(
        documents(spark, records), get_tokenizer_path(BYTE_TOKENIZER), 1, 100, weights
    )
    book_token_counts = [
        count_tokens_by_source(window)["books"]
        for window in group_by_window(pieces.collect(), 100)
    ]
    mixed_counts = book_token_counts[: book_token_counts.index(0) - 1]
    assert (
        set(mixed_counts) == {66, 67}
        and abs(sum(mixed_counts) - len(mixed_counts) * 200 / 3) <= 1
    )
    assert not any(book_token_counts[book_token_counts.index(0) :])


def test_edge_case_rows_pack_losslessly_into_padded_sequences(spark):
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    tokenized_docs = [
        (row[0], [*ids_of(tokenizer, row[1]), 1]) for row in EDGE_CASE_ROWS
    ]
    result = pack_documents(
        documents(spark, EDGE_CASE_ROWS),
        get_tokenizer_path(BYTE_TOKENIZER),
        1,
        length=512,
    )
    pieces = result.collect()
    assert Counter(
        (piece.doc_id, piece.doc_tokens, *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece.packed_ids, "<u4").tolist(), piece.start
        )
    ) == Counter(
        (doc_id, len(token_ids), *indexed_token)
        for doc_id, token_ids in tokenized_docs
        for indexed_token in enumerate(token_ids)
    )

    unpadded_sequences = [
        b"".join(piece.packed_ids for piece in window)
        for window in group_by_window(pieces, 512)
    ]
    sequences = assemble_sequences(result, 512, pad_id=9).select(
        "sequence_id", "packed_ids"
    )
    assert rows(sequences) == list(
        enumerate(
            (packed_ids + serialize_token_ids([9] * 512))[:2048]
            for packed_ids in unpadded_sequences
        )
    )


def test_empty_input_returns_no_pieces(spark):
    assert (
        rows(
            pack_documents(documents(spark, []), get_tokenizer_path(BYTE_TOKENIZER), 1)
        )
        == []
    )
