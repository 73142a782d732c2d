"""Tests for SimHash grouping against a bit-by-bit reference fingerprint and all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from barmill.llm.queries import near_duplicates
from barmill.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    generate_repetitive_texts,
    table,
)
from tests.support import rows


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def find_near_duplicate_components(fingerprints, max_distance: int) -> set[frozenset]:
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints, [(a, b) for a, b in pairs if (a ^ b).bit_count() <= max_distance]
    )


def reference_groups(records) -> list[tuple]:
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in records]
    min_doc_ids = {}
    for group in find_near_duplicate_components(
        [value for _, value in fingerprints], 3
    ):
        doc_ids = [
            doc_id
            for doc_id, value in fingerprints
            if value in group and doc_id is not None
        ]
        min_doc_ids.update(dict.fromkeys(group, min(doc_ids, default=None)))
    return rows((doc_id, value, min_doc_ids[value]) for doc_id, value in fingerprints)


def test_sample_corpus_groups_match_reference(spark, sample_dir, sample_documents):
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in reference_groups(sample_documents)
    ]
    assert rows(near_duplicates(spark, sample_dir)) == expected


def test_shingles_span_chunk_boundaries(tiny_pieces):
    for text in generate_repetitive_texts():
        assert compute_simhash(text.encode()) % 2**64 == reference_fingerprint(text)
    assert compute_simhash(b"Same same SAME other", 1) == compute_simhash(b"same")


def test_handles_edge_case_rows(spark):
    result = rows(find_near_duplicate_groups(documents(spark, EDGE_CASE_ROWS)))
    assert rows(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in result
    ) == reference_groups(EDGE_CASE_ROWS)


@pytest.mark.parametrize(
    "distance, tile_rows", [(1, 1024), (3, 1024), (3, 16), (6, 64)]
)
def test_connected_components_match_all_pairs_comparison(
    spark, scratch, distance, tile_rows
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(60)]
    for i in range(700):
        flipped_bits = rng.sample(range(64), rng.choice([distance, distance + 1]))
        fingerprints.append(
            (rng.choice(fingerprints) if i % 2 else fingerprints[0])
            ^ sum(1 << bit for bit in flipped_bits)
        )
    signed_fingerprints = table(
        spark,
        [(value - (value >> 63 << 64),) for value in fingerprints],
        "fingerprint long",
    )
    edges = rows(link_fingerprints(signed_fingerprints, distance, scratch, tile_rows))
    components = find_connected_components(
        fingerprints, [(a % 2**64, b % 2**64) for a, b in edges]
    )
    assert components == find_near_duplicate_components(fingerprints, distance)


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 5000)
    near_duplicate_records = [
        (doc_id, long_text + " tail" * (doc_id % 2)) for doc_id in range(100, 160)
    ]
    other_records = [
        (7, generate_text(2)),
        (7, generate_text(2)),
        (None, generate_text(2)),
        (None, generate_text(3)),
        (8, None),
        (9, ""),
    ]
    docs = documents(spark, near_duplicate_records + other_records)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [
        (None, generate_text(3)),
        (7, generate_text(2)),
        (8, None),
        (100, long_text),
    ]
    assert rows(deduplicated.select("doc_id", "text")) == expected


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicate_groups(documents(spark, []))) == []
