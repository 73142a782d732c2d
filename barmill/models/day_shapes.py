"""Cluster trading days by the position of their open and close within the daily range.

Each day is a point in the unit square. k-means runs on the full dataset in Spark until convergence.
The initial centroids are the best of several restarts on a coarse grid of the points, which reduces
the number of passes and helps avoid poor local optima.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    struct,
    var_pop,
)

from barmill.functions.clock import day_of
from barmill.functions.numbers import sum_of
from barmill.schemas import PRICES, SERIES_KEY
from barmill.storage import Scratch

_LEVEL_COLUMNS = ("open_level", "close_level")
_SEEDING_CELLS = 8192
# Refine the grid while it is sparse and its quantization error exceeds this fraction of the cost.
_MAX_QUANTIZATION_ERROR = 0.01
_RESTARTS, _MAX_ITERATIONS = 12, 100
# k-means has converged when a centroid update reduces the cost by at most this fraction.
_TOLERANCE = 1e-5


def compute_day_levels(bars: DataFrame) -> DataFrame:
    """Scale each series' daily open and close from 0 (low) to 1 (high), dropping flat days."""
    low, high = col("low"), col("high")
    return (
        bars.groupBy(*SERIES_KEY, day_of("datetime").alias("bar_day"))
        .agg(
            min_by("open", "datetime").alias("first_open"),
            max_by("close", "datetime").alias("last_close"),
            F.min(least(*PRICES)).alias("low"),
            F.max(greatest(*PRICES)).alias("high"),
        )
        .filter(high > low)
        .select(
            *SERIES_KEY,
            "bar_day",
            ((col("first_open") - low) / (high - low)).alias("open_level"),
            ((col("last_close") - low) / (high - low)).alias("close_level"),
        )
    )


def cluster_trading_days(
    bars: DataFrame, scratch: Scratch, num_clusters: int = 6
) -> DataFrame:
    """Return each day's levels and ``cluster_no``, numbering clusters by ascending open level."""
    days = scratch.save(compute_day_levels(bars))
    if days.isEmpty():
        return days.withColumn("cluster_no", lit(0))
    centroids = _run_lloyd_iterations(
        days, _seeds(days, num_clusters).tolist(), num_clusters
    )
    return days.withColumn("cluster_no", _nearest_centroid(sorted(centroids))["number"])


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the nearest centroid's squared distance (``cost``) and index (``number``)."""
    open_level, close_level = map(col, _LEVEL_COLUMNS)
    candidates = [
        struct(
            ((open_level - x) ** 2 + (close_level - y) ** 2).alias("cost"),
            lit(index).alias("number"),
        )
        for index, (x, y) in enumerate(centroids)
    ]
    return array_min(array(*candidates))


def _run_lloyd_iterations(
    days: DataFrame, centroids: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Run Lloyd's algorithm on all days, splitting non-uniform clusters while there are too few."""
    point = struct(*_LEVEL_COLUMNS)
    previous_cost = math.inf
    while True:
        clusters = (
            days.select(*_LEVEL_COLUMNS, _nearest_centroid(centroids).alias("own"))
            .groupBy("own.number")
            .agg(
                array(*map(avg, _LEVEL_COLUMNS)).alias("mean"),
                count("*").alias("days"),
                F.sum("own.cost").alias("cost"),
                array_distinct(array(F.min(point), F.max(point))).alias("ends"),
            )
            .collect()
        )
        cost = sum(cluster.cost for cluster in clusters)
        cost_reduction = sum(
            c.days * math.dist(c.mean, centroids[c.number]) ** 2 for c in clusters
        )
        split_candidate = max(
            clusters, key=lambda cluster: (len(cluster.ends), cluster.cost)
        )
        new_centroids = [
            cluster.mean if len(cluster.ends) > 1 else list(*cluster.ends)
            for cluster in clusters
        ]
        if len(clusters) < num_clusters and len(split_candidate.ends) > 1 and cost > 0:
            new_centroids.remove(split_candidate.mean)
            new_centroids = [*new_centroids, *map(list, split_candidate.ends)]
            cost = math.inf
        elif cost_reduction <= _TOLERANCE * cost or cost >= previous_cost:
            return [centroids[cluster.number] for cluster in clusters]
        centroids, previous_cost = new_centroids, cost


def _seeds(days: DataFrame, num_clusters: int) -> np.ndarray:
    """Return initial centroids from the best of several k-means fits on non-empty grid cells."""
    rng = np.random.default_rng(0)
    grid_size = math.isqrt(_SEEDING_CELLS) - 1.0
    while True:
        cells = _aggregate_grid_cells(days, grid_size)
        points, weights, variances = cells[:, :2], cells[:, 2], cells[:, 3]
        fits = [
            _fit_weighted_kmeans(points, weights, num_clusters, rng)
            for _ in range(_RESTARTS)
        ]
        cost, centroids = min(fits, key=lambda fit: fit[0])
        refinement_factor = math.isqrt(_SEEDING_CELLS // len(cells))
        if (
            weights @ variances <= _MAX_QUANTIZATION_ERROR * cost
            or refinement_factor < 2
        ):
            return centroids
        grid_size *= refinement_factor


def _aggregate_grid_cells(days: DataFrame, grid_size: float) -> np.ndarray:
    """Return the mean open and close levels, day count and variance of each non-empty cell."""
    cell = struct(
        *[col(level) - col(level) % (1 / grid_size) for level in _LEVEL_COLUMNS]
    )
    cells = days.groupBy(cell.alias("cell")).agg(
        *map(avg, _LEVEL_COLUMNS), count("*"), sum_of(map(var_pop, _LEVEL_COLUMNS))
    )
    return np.array(sorted(cells.drop("cell").collect()))


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means once with k-means++ initialization and return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return (points[:, :1] - centroids[:, 0]) ** 2 + (
            points[:, 1:] - centroids[:, 1]
        ) ** 2

    def add_missing_centroids(centroids: np.ndarray) -> np.ndarray:
        while len(centroids) < num_clusters:
            sampling_weights = weights * squared_distances(centroids).min(
                axis=1, initial=2.0
            )
            if not sampling_weights.any():
                break
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
        return centroids

    centroids, labels = add_missing_centroids(np.empty((0, 2))), None
    for _ in range(_MAX_ITERATIONS):
        previous_labels, labels = labels, squared_distances(centroids).argmin(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        cluster_weights = np.bincount(labels, weights)
        sums = np.column_stack(
            [np.bincount(labels, weights * axis) for axis in points.T]
        )
        centroids = add_missing_centroids(
            sums[cluster_weights > 0] / cluster_weights[cluster_weights > 0, None]
        )
    return weights @ squared_distances(centroids).min(axis=1), centroids
