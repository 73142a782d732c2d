"""Exact k-nearest-neighbor search over tiles of bounded size.

Points are rows with a ``point`` array and a ``since`` value. A query has the same two columns and
only matches points whose ``since`` is less than its own. Squared coordinates must be within
float32 range, which holds for log returns.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from barmill.schemas import DOUBLE

_QUERY_BATCH_SIZE = 512
# Upper bound on the float32 error of a squared distance, per dimension and relative to both norms.
_ROUNDING_TOLERANCE = 2.0**-21


def find_nearest_earlier(
    queries_df: DataFrame,
    points_df: DataFrame,
    k: int,
    id_cols: Sequence[str],
    leaf_size: int = 1024,
    tile_searches: int = 1 << 14,
    tile_points: int = 1 << 17,
) -> DataFrame:
    """Find the ``k`` nearest earlier points for each query.

    Returns ``search`` (the query), ``found`` (the neighbor), ``distance`` and ``place`` (the rank).

    Both inputs should be materialized. They are split into blocks of about ``tile_searches`` and
    ``tile_points`` rows, and each pair of blocks is processed by one task. A task compares
    ``leaf_size`` points at a time and emits only its local top k, so the cross join is never
    materialized. ``id_cols`` identify a row on either side and break ties in distance.
    """
    parallelism = points_df.sparkSession.sparkContext.defaultParallelism
    query_blocks = max(1, math.ceil(queries_df.count() / tile_searches))
    point_blocks = max(
        math.ceil(points_df.count() / tile_points),
        math.ceil(parallelism / query_blocks),
    )

    def assign_tiles(
        df: DataFrame,
        name: str,
        num_blocks: int,
        step: int,
        num_replicas: int,
        stride: int,
    ):
        first_tile = pmod(xxhash64(*id_cols), num_blocks).cast("int") * step
        tile_ids = sequence(
            first_tile, first_tile + (num_replicas - 1) * stride, lit(stride)
        )
        return df.select(
            struct(*df.columns).alias(name), explode(tile_ids).alias("tile")
        )

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        tile = pa.Table.from_batches(batches)
        queries, points = (
            tile[name].drop_null().combine_chunks() for name in ("search", "found")
        )
        if len(queries) and len(points):
            points = points.take(_get_sort_indices(points, id_cols))
            for query_idx, point_idx, distances in _find_nearest_neighbors(
                queries, points, k, leaf_size
            ):
                yield pa.record_batch(
                    [queries.take(query_idx), points.take(point_idx), distances],
                    output_schema.names,
                )

    tiles_df = assign_tiles(
        queries_df, "search", query_blocks, point_blocks, point_blocks, 1
    ).unionByName(
        assign_tiles(points_df, "found", point_blocks, 1, query_blocks, point_blocks),
        allowMissingColumns=True,
    )
    output_schema = StructType(
        [tiles_df.schema["search"], tiles_df.schema["found"]]
    ).add("distance", DOUBLE)
    rank_window = Window.partitionBy(
        *[col("search")[name] for name in id_cols]
    ).orderBy("distance", *[col("found")[name] for name in id_cols])
    return (
        tiles_df.repartitionById(query_blocks * point_blocks, "tile")
        .mapInArrow(search_tile, output_schema)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= k)
    )


def _get_sort_indices(rows: pa.StructArray, sort_cols: Sequence[str]) -> pa.Array:
    return pc.sort_indices(
        pa.Table.from_struct_array(rows), [(c, "ascending") for c in sort_cols]
    )


def _find_nearest_neighbors(
    queries: pa.StructArray, points: pa.StructArray, k: int, leaf_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, neighbor indices and distances, breaking ties by lowest point index.

    A matrix product gives a lower bound for each distance in a leaf. Full-precision distances are
    computed only for the few pairs whose bound is within the query's current k-th best distance.
    """
    (query_vectors, query_since), (point_vectors, point_since) = _to_numpy_arrays(
        queries
    ), _to_numpy_arrays(points)
    shrink_factor = 1 - _ROUNDING_TOLERANCE * (point_vectors.shape[1] + 2)
    # With a random order and small leaves first, the k-th best distance soon prunes most points.
    permutation = np.random.default_rng(0).permutation(len(point_vectors))
    initial_splits = [1 << power for power in range(3, (leaf_size - 1).bit_length())]
    point_terms = np.column_stack(
        [
            -2 * point_vectors,
            shrink_factor * (point_vectors * point_vectors).sum(axis=1),
        ]
    ).astype(np.float32)
    leaves = np.split(
        permutation, [*initial_splits, *range(leaf_size, len(point_vectors), leaf_size)]
    )
    leaves = [
        (leaf, point_terms[leaf].T.copy(), point_since[leaf])
        for leaf in leaves
        if len(leaf)
    ]

    for start in range(0, len(query_vectors), _QUERY_BATCH_SIZE):
        batch, batch_since = (
            arr[start : start + _QUERY_BATCH_SIZE]
            for arr in (query_vectors, query_since)
        )
        query_terms = np.column_stack([batch, np.ones(len(batch))]).astype(np.float32)
        squared_norms = shrink_factor * (batch * batch).sum(axis=1)
        top_distances = np.full((len(batch), k), np.inf)
        top_indices = np.full((len(batch), k), -1)
        for leaf, leaf_terms, leaf_since in leaves:
            bounds = query_terms @ leaf_terms
            thresholds = (top_distances[:, -1] ** 2 - squared_norms).astype(np.float32)
            active_idx = np.flatnonzero(bounds.min(axis=1) <= thresholds)
            query_idx, point_idx = np.divmod(
                np.flatnonzero(bounds[active_idx] <= thresholds[active_idx, None]),
                len(leaf),
            )
            is_earlier = leaf_since[point_idx] < batch_since[active_idx[query_idx]]
            query_idx = active_idx[query_idx[is_earlier]]
            point_idx = leaf[point_idx[is_earlier]]
            if len(query_idx):
                _update_top_k(
                    top_distances,
                    top_indices,
                    query_idx,
                    point_idx,
                    np.linalg.norm(batch[query_idx] - point_vectors[point_idx], axis=1),
                )
        query_idx, rank = np.nonzero(top_indices >= 0)
        yield start + query_idx, top_indices[query_idx, rank], top_distances[
            query_idx, rank
        ]


def _update_top_k(
    top_distances: np.ndarray,
    top_indices: np.ndarray,
    query_idx: np.ndarray,
    point_idx: np.ndarray,
    distances: np.ndarray,
) -> None:
    """Merge candidate pairs into each query's ``top_distances`` and ``top_indices``, in place."""
    updated_idx = np.unique(query_idx)
    k = top_distances.shape[1]
    query_idx = np.append(updated_idx.repeat(k), query_idx)
    point_idx = np.append(top_indices[updated_idx], point_idx)
    distances = np.append(top_distances[updated_idx], distances)
    order = np.lexsort((point_idx, distances, query_idx))
    selected_idx = order[
        np.searchsorted(query_idx[order], updated_idx)[:, None] + np.arange(k)
    ]
    top_distances[updated_idx], top_indices[updated_idx] = (
        distances[selected_idx],
        point_idx[selected_idx],
    )


def _to_numpy_arrays(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    coordinates = rows.field("point").flatten().to_numpy().reshape(len(rows), -1)
    return coordinates, rows.field("since").to_numpy(zero_copy_only=False)
