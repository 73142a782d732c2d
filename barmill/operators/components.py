"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, greatest, least, when

from barmill.operators.partitioning import estimate_partition_count
from barmill.operators.windows import with_group_aggregates
from barmill.storage import Scratch


def connected_components(edge_list: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the component's minimum node.

    Roots themselves are omitted. The number of iterations is logarithmic in the longest path
    length, and no node's neighbours need to fit in a single task.
    """
    endpoint_columns = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_columns).alias("node"),
        least(*endpoint_columns).alias("root"),
    )
    edges = edges.filter(col("node") != col("root"))
    while True:
        edges = scratch.save(edges.distinct())
        if _is_star_forest(edges):
            return edges
        # More salts than tasks would not spread a hot key further, only leave its minima unmerged.
        num_salts = estimate_partition_count(edges)
        edges = _apply_small_star(_apply_large_star(edges, num_salts), num_salts)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "other").union(edges.select("root", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            (bool_or(col("other") < col("node")) & (count("*") > 1)).alias("unsettled")
        )
        .filter("unsettled")
        .isEmpty()
    )


def _apply_large_star(edges: DataFrame, num_salts: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    aggregates = {"least": ("min", least("node", "other"))}
    return (
        with_group_aggregates(
            _symmetrize_edges(edges),
            ["node"],
            aggregates,
            salt_by=["other"],
            salts=num_salts,
        )
        .filter(col("other") > col("node"))
        .select(col("other").alias("node"), col("least").alias("root"))
        .distinct()
    )


def _apply_small_star(edges: DataFrame, num_salts: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    aggregates = {"least": ("min", "root")}
    return with_group_aggregates(
        edges, ["node"], aggregates, salt_by=["root"], salts=num_salts
    ).select(source_node.alias("node"), col("least").alias("root"))
