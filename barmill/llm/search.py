"""Exact top-k search by inner product, with term-at-a-time accumulation over postings.

Each vector is a row with an ``id`` and two parallel integer arrays, ``terms`` and ``weights``.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from barmill.llm.batches import find_run_offsets

# Number of scores accumulated at a time, small enough to fit in the CPU cache.
_ACCUMULATORS = 1 << 17
_TASKS_PER_CORE = 64
_INT64_INFO = np.iinfo(np.int64)
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()}
)

# Maps each term to the indices of the rows that contain it and their weights.
Postings = dict[int, tuple[np.ndarray | slice, np.ndarray]]


def quantize(
    df: DataFrame, id_column: str, vector_column: str, scale: int = 256
) -> DataFrame:
    """Quantize float arrays to vectors with weights ``floor(scale * x)``, one term per dimension.

    Arrays that are null or contain a null or non-finite value are dropped. Weights are clamped to
    the int64 range.
    """
    vector = col(vector_column).cast("array<double>")
    return df.filter(forall(vector, lambda x: F.abs(x) < math.inf)).select(
        col(id_column).cast("long").alias("id"),
        transform(vector, lambda _, index: index).alias("terms"),
        transform(vector, lambda x: floor(scale * x)).alias("weights"),
    )


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = False,
    entries_per_block: int = 1 << 20,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``id`` and ``score``.

    Both sides are partitioned into blocks of about ``entries_per_block`` weights. Each pair of a
    query block and a candidate block (a tile) is scored in one task, and the local top-k results
    are merged. Nothing is broadcast, and no term can be a hot key.

    Ties go to the smaller id, and a candidate with no shared terms scores 0. Rows with a null id or
    array are ignored, as are null terms and weights. Duplicate terms are summed, duplicate
    candidates are ranked separately, and queries with the same id share one ranking. Scores are
    exact but clamped to the int64 range. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _entries(queries).distinct()
    candidates = _entries(candidates)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_query_blocks = _block_count(queries, entries_per_block)
    num_candidate_blocks = max(
        _block_count(candidates, entries_per_block),
        math.ceil(parallelism / num_query_blocks),
    )
    num_partitions = min(
        2 * num_query_blocks * num_candidate_blocks, _TASKS_PER_CORE * parallelism
    )

    def group_by_tile(
        vectors: DataFrame,
        num_blocks: int,
        stride: int,
        num_other_blocks: int,
        other_stride: int,
    ) -> GroupedData:
        first_tile = pmod(xxhash64("id", "entries"), num_blocks) * stride
        tile_ids = sequence(
            first_tile,
            first_tile + (num_other_blocks - 1) * other_stride,
            lit(other_stride),
        )
        replicated = vectors.withColumn("tile", explode(tile_ids))
        return replicated.repartition(num_partitions, "tile").groupBy("tile")

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_tile(query_block, candidate_block, k, skip_own_id)

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
    return (
        group_by_tile(
            queries, num_query_blocks, num_candidate_blocks, num_candidate_blocks, 1
        )
        .cogroup(
            group_by_tile(
                candidates,
                num_candidate_blocks,
                1,
                num_query_blocks,
                num_candidate_blocks,
            )
        )
        .applyInArrow(search, "query_id long, id long, score long")
        .select("query_id", row_number().over(rank_window).alias("rank"), "id", "score")
        .filter(col("rank") <= k)
    )


def _entries(vectors: DataFrame) -> DataFrame:
    pairs = zip_with(
        col("terms").cast("array<long>"),
        col("weights").cast("array<long>"),
        lambda term, weight: struct(term.alias("term"), weight.alias("weight")),
    )
    entries = F.filter(pairs, lambda pair: pair.term.isNotNull() & (pair.weight != 0))
    valid_vectors = vectors.dropna(subset=["id", "terms", "weights"])
    return valid_vectors.select(
        col("id").cast("long").alias("id"), entries.alias("entries")
    )


def _block_count(vectors: DataFrame, entries_per_block: int) -> int:
    num_entries = vectors.agg(F.sum(size("entries") + 1)).first()[0]
    return math.ceil((num_entries or 1) / entries_per_block)


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    if not (len(queries) and len(candidates)):
        return _HITS_SCHEMA.empty_table()
    candidates = candidates.sort_by("id")
    ids = candidates["id"].to_numpy()
    dtype = _choose_score_dtype(queries, candidates)
    postings = _build_inverted_index(candidates, dtype)
    batch_size = max(1, _ACCUMULATORS // len(ids))
    hits = []
    for start in range(0, len(queries), batch_size):
        query_batch = queries[start : start + batch_size]
        scores = np.zeros((len(query_batch), len(ids)), dtype)
        for term, (rows, query_weights) in _build_inverted_index(
            query_batch, dtype
        ).items():
            if term in postings:
                columns, candidate_weights = postings[term]
                both_sparse = not isinstance(rows, slice) and not isinstance(
                    columns, slice
                )
                scores[rows[:, None] if both_sparse else rows, columns] += (
                    query_weights[:, None] * candidate_weights
                )
        if dtype is object:
            scores = np.clip(scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        for query_id, query_scores in zip(query_batch["id"].to_pylist(), scores):
            eligible = (
                np.flatnonzero(ids != query_id) if skip_own_id else np.arange(len(ids))
            )
            top_indices = eligible[_top_k_indices(query_scores[eligible], k)]
            hits.append(
                np.stack(
                    [
                        np.full(len(top_indices), query_id),
                        ids[top_indices],
                        query_scores[top_indices],
                    ]
                )
            )
    return pa.table(list(np.hstack(hits)), schema=_HITS_SCHEMA)


def _choose_score_dtype(queries: pa.Table, candidates: pa.Table) -> type:
    """Return the narrowest dtype that can accumulate the scores without overflow."""
    upper_bound = 1
    for rows, _, weights in map(_flatten_vectors, (queries, candidates)):
        upper_bound *= np.bincount(rows, np.abs(weights.astype(float))).max(initial=1)
    return (
        np.int32 if upper_bound < 2**30 else np.int64 if upper_bound < 2**62 else object
    )


def _flatten_vectors(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    entries = vectors["entries"].combine_chunks()
    terms, weights = entries.flatten().flatten()
    return (
        entries.value_parent_indices().to_numpy(),
        terms.to_numpy(),
        weights.to_numpy(),
    )


def _build_inverted_index(vectors: pa.Table, dtype: type) -> Postings:
    """Build the postings for each term, storing frequent terms densely to avoid scattered writes."""
    rows, terms, weights = _flatten_vectors(vectors)
    order = np.argsort(terms, kind="stable")
    rows = rows[order]
    terms = terms[order]
    weights = weights[order].astype(dtype)
    postings = {}
    for start, stop in pairwise(find_run_offsets(terms)):
        run_starts = find_run_offsets(rows[start:stop])[:-1]
        row_indices = rows[start:stop][run_starts]
        term_weights = np.add.reduceat(weights[start:stop], run_starts)
        if 4 * len(row_indices) > len(vectors):
            dense_weights = np.zeros(len(vectors), dtype)
            dense_weights[row_indices] = term_weights
            row_indices = slice(None)
            term_weights = dense_weights
        postings[terms[start]] = row_indices, term_weights.astype(dtype, copy=False)
    return postings


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores without sorting, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    return np.append(
        np.flatnonzero(scores > kth_score), np.flatnonzero(scores == kth_score)
    )[:k]
