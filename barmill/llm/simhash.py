"""Near-duplicate detection with SimHash (Charikar, 2002), using matching bytes to find candidates.

Two 64-bit fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. An
inverted index from (position, byte) to fingerprints counts the matching bytes for each pair, and
the Hamming distance is computed only for pairs that reach that count.

A single index has only 2,048 posting lists, so the number of pairs would be quadratic in the corpus
size. However, at least half of a pair's matching bytes fall in the same half of the fingerprint,
which allows blocking. Each choice of that many bytes defines a mask (``route``), fingerprints that
are equal under a mask form a block (``cell``), and each block is indexed separately. No
near-duplicate pair is missed, and unrelated fingerprints are rarely compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from barmill.llm.batches import (
    Batches,
    concat_ranges,
    find_run_offsets,
    slice_by_cost,
    rebatch_by_group,
)
from barmill.llm.documents import (
    document_key,
    to_keyed_rows,
    iter_text_chunks,
    text_bytes,
)
from barmill.operators.components import connected_components
from barmill.operators.joins import join_lookup
from barmill.operators.partitioning import (
    repartition_by_size,
    estimate_input_bytes,
    spread,
)
from barmill.storage import Scratch

SEED = 42

# Fingerprint pairs a task processes at a time, assuming every pair in its tiles shares a byte.
_PAIR_BATCH_SIZE = 1 << 19


def compute_simhash(text: bytes, shingle_size: int = 3) -> int:
    """Compute the SimHash: the bits set in over half of the XXH64 hashes of the word shingles.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than
    ``shingle_size`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    bit_counts = np.zeros(64, np.uint32)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_size):
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(bit_counts > num_shingles // 2).tobytes(), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a signed long) and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    minimum id in the row's connected component. The full text is hashed. Null and blank texts have
    fingerprint 0 and are linked like any other. Duplicate rows are preserved. A row with a null id
    can connect other rows but never supplies the component id. Fingerprints are deduplicated before
    the search, so exact duplicates add no search cost.
    """
    scratch = Scratch(docs.sparkSession)
    df = _with_component_roots(docs, shingle_size, max_distance, scratch).select(
        "key.doc_id", "*"
    )
    component_ids = scratch.save(
        df.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    labeled = join_lookup(df, component_ids, ["root"], salt_by=["doc_id"])
    return labeled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the lowest-id row, unchanged, from each group of :func:`find_near_duplicate_groups`.

    Identical rows are also deduplicated. A null-id row is kept only if all ids in its group are null.
    """
    df = _with_component_roots(
        docs, shingle_size, max_distance, Scratch(docs.sparkSession)
    )
    min_key = F.min(struct(isnull("key.doc_id"), "key"))["key"]
    canonical_keys = df.groupBy("root").agg(min_key.cast("string").alias("name"))
    # A string join key needs no cast, so duplicate rows can be dropped without another shuffle.
    keyed_docs = to_keyed_rows(docs).withColumn("name", col("key").cast("string"))
    return (
        keyed_docs.join(canonical_keys, "name", "left_semi")
        .dropDuplicates(["name"])
        .select("row.*")
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: Scratch,
    rows_per_tile: int = 1024,
) -> DataFrame:
    """Return (``node``, ``root``) edges with the same connectivity as all near-duplicate pairs.

    Oversized blocks are split into slices, and each pair of slices forms a tile of about
    ``rows_per_tile`` rows. Each task reduces its pairs to a spanning forest, so a tile of
    near-duplicates emits fewer edges than it has rows.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must be between 0 and 6")
    masks = [
        int.from_bytes(
            bytes(255 * (i in positions) for i in range(8)), "little", signed=True
        )
        for half in (range(4), range(4, 8))
        for positions in combinations(half, math.ceil((8 - max_distance) / 2))
    ]
    distinct_fingerprints = scratch.save(
        fingerprints.select("fingerprint").dropna().distinct()
    )
    entries = distinct_fingerprints.withColumn(
        "route", explode(lit(masks).cast("array<long>"))
    )
    entries = entries.withColumn("cell", col("fingerprint").bitwiseAND(col("route")))
    oversized_blocks = scratch.save(
        entries.groupBy("route", "cell")
        .agg(ceil(2 * count("*") / rows_per_tile).alias("slices"))
        .filter(col("slices") > 2)
    )
    slice_id = pmod(xxhash64("fingerprint"), "slices")
    other_slice_id = col("other")
    tile_id = xxhash64(
        "route",
        "cell",
        least(slice_id, other_slice_id),
        greatest(slice_id, other_slice_id),
    )
    tiles = (
        join_lookup(
            entries,
            oversized_blocks,
            ["route", "cell"],
            "left",
            salt_by=["fingerprint"],
        )
        .withColumn("other", explode_outer(sequence(lit(0), col("slices") - 1)))
        .filter(other_slice_id.isNull() | (other_slice_id != slice_id))
        .select(tile_id.alias("tile"), "route", "fingerprint")
    )
    return (
        repartition_by_size(
            tiles,
            "tile",
            size=4 * len(masks) * estimate_input_bytes(distinct_fingerprints),
        )
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_link_tiles, max_distance), "node long, root long")
    )


def _with_component_roots(
    docs: DataFrame, shingle_size: int, max_distance: int, scratch: Scratch
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``root`` (its component's lowest fingerprint)."""
    texts = spread(docs.select("doc_id", "text"))
    fingerprints = scratch.save(
        texts.select(document_key(), _fingerprint_column(shingle_size))
    )
    roots = connected_components(
        link_fingerprints(fingerprints, max_distance, scratch), scratch
    )
    roots = roots.withColumnRenamed("node", "fingerprint")
    joined = join_lookup(fingerprints, roots, ["fingerprint"], "left", salt_by=["key"])
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def _iter_shingles(
    text: bytes, shingle_size: int
) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield the word shingles of a text, one chunk at a time."""
    words, is_short = [], True
    for chunk in iter_text_chunks(text):
        words += chunk.lower().split()
        if len(words) >= shingle_size:
            yield zip(*(words[offset:] for offset in range(shingle_size)))
            words, is_short = words[len(words) - shingle_size + 1 :], False
    if is_short and words:
        yield [words]


def _fingerprint_column(shingle_size: int) -> Column:
    if shingle_size < 1:
        raise ValueError("a shingle has at least one word")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text.as_py(), shingle_size) for text in texts], pa.int64()
        )

    return simhash(text_bytes()).alias("fingerprint")


def _link_tiles(max_distance: int, batches: Batches) -> Batches:
    def find_tile_starts(batch: pa.RecordBatch) -> np.ndarray:
        return find_run_offsets(batch["tile"].to_numpy())[:-1]

    for batch, offsets in rebatch_by_group(batches, find_tile_starts):
        masks = batch["route"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        sizes = np.diff(offsets)
        starts = offsets[:-1][sizes > 1]
        sizes = sizes[sizes > 1]
        for chunk in slice_by_cost(sizes**2 // 2, _PAIR_BATCH_SIZE):
            row_indices = concat_ranges(starts[chunk], sizes[chunk])
            tile_ids = np.repeat(starts[chunk], sizes[chunk])
            left, right = _find_candidate_pairs(
                tile_ids,
                masks[row_indices],
                fingerprints[row_indices],
                8 - max_distance,
            )
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield pa.record_batch(
                _build_spanning_forest(left[is_match], right[is_match]),
                ["node", "root"],
            )


def _find_candidate_pairs(
    tile_ids: np.ndarray,
    masks: np.ndarray,
    fingerprints: np.ndarray,
    min_shared_bytes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprint pairs within each tile that share at least ``min_shared_bytes`` bytes.

    The bytes selected by a tile's mask match for all its rows, so they count without being indexed.
    """
    in_mask = masks.view(np.uint8).reshape(-1, 8) > 0
    row_indices, positions = np.nonzero(~in_mask)
    byte_values = fingerprints.view(np.uint8).reshape(-1, 8)[row_indices, positions]
    posting_keys = (tile_ids[row_indices] * 8 + positions) * 256 + byte_values
    order = np.argsort(posting_keys, kind="stable")
    row_indices = row_indices[order]
    offsets = find_run_offsets(posting_keys[order])

    next_indices = np.arange(1, len(row_indices) + 1)
    pair_counts = np.repeat(offsets[1:], np.diff(offsets)) - next_indices
    pair_keys = (
        np.repeat(row_indices, pair_counts) * len(fingerprints)
        + row_indices[concat_ranges(next_indices, pair_counts)]
    )
    pairs, match_counts = np.unique(pair_keys, return_counts=True)
    left, right = np.divmod(pairs, len(fingerprints))
    is_candidate = in_mask.sum(axis=1)[left] + match_counts >= min_shared_bytes
    return fingerprints[left[is_candidate]], fingerprints[right[is_candidate]]


def _build_spanning_forest(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Reduce the edges to one per non-root node, pointing to the minimum node in its component."""
    nodes, edges = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
        edges = roots[edges]
    is_non_root = nodes[roots] != nodes
    return [nodes[is_non_root], nodes[roots][is_non_root]]
