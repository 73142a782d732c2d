"""Tests comparing the tiled nearest-neighbor search with brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from barmill.operators.nearest import find_nearest_earlier
from barmill.queries import market
from barmill.schemas import DOUBLE, LONG, columns
from tests.support import assert_rows_equal, at, make_df, get_query_plan, write_dataset

POINT_SCHEMA = columns(id=LONG, since=LONG, point=ArrayType(DOUBLE))
NOISE = np.random.default_rng(4).normal(size=(600, 23))


@pytest.mark.parametrize(
    "coordinates",
    [NOISE, 1 + NOISE * 1e-12, np.sign(NOISE[:, :3])],
    ids=["scattered", "apart in their last digits", "tied"],
)
@pytest.mark.parametrize("tile_searches", [250, 1000])
def test_tiled_search_finds_exact_nearest_earlier_neighbors(
    spark, coordinates, tile_searches
):
    points = [
        (point_id, point_id % 200, point)
        for point_id, point in enumerate(coordinates.tolist())
    ]
    points_df = make_df(spark, points, POINT_SCHEMA)
    expected = []
    for query_id, cutoff, query_point in points:
        candidates = [
            (math.dist(query_point, point), n)
            for n, since, point in points
            if since < cutoff
        ]
        expected += [
            (query_id, rank, *neighbor)
            for rank, neighbor in enumerate(sorted(candidates)[:5], 1)
        ]
    result = find_nearest_earlier(
        points_df, points_df, 5, ["id"], 32, tile_searches, tile_points=200
    )
    assert_rows_equal(
        result.select("search.id", "place", "distance", "found.id"), expected, 1e-12
    )


def test_similar_days_avoids_pairwise_join(spark, tmp_path):
    bars = [(1, "A", at(0), at(hour), *[1.0 + hour % 7] * 5) for hour in range(72)]
    result = market.similar_days(spark, write_dataset(tmp_path, raw_bars=bars))
    assert "Join" not in get_query_plan(result)
    assert result.count() == 2
