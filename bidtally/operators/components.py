"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). No step increases the edge count, and the
number of iterations is logarithmic in the length of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtally.operators.aggregates import with_group_aggregate
from bidtally.session import checkpointed, get_scratch_folder, scratch_space


def find_connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of an undirected graph to the ``root`` of its component, which is its smallest node.

    ``input_edges_df`` must have two non-null columns. Root nodes get no row of their own.
    """
    outer_scratch_folder = get_scratch_folder(input_edges_df.sparkSession)
    with scratch_space(input_edges_df.sparkSession):
        edges_df = checkpointed(
            _canonicalize_edges(input_edges_df, *input_edges_df.columns)
        )
        while not _is_forest_of_stars(edges_df):
            edges_df = checkpointed(_small_star(_large_star(edges_df)))
        return checkpointed(edges_df.toDF("node", "root"), outer_scratch_folder)


def _canonicalize_edges(edges_df: DataFrame, src: str, dst: str) -> DataFrame:
    non_loop_df = edges_df.filter(f"{src} <> {dst}")
    return non_loop_df.selectExpr(
        f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low"
    ).distinct()


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    neighbours_df = with_group_aggregate(
        _symmetrize_edges(edges_df),
        "node",
        F.expr("min(neighbour) AS smallest"),
        "neighbour",
    )
    return _canonicalize_edges(
        neighbours_df.filter("neighbour > node"), "neighbour", "least(node, smallest)"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smaller_neighbours_df = with_group_aggregate(
        edges_df, "high", F.expr("min(low) AS smallest"), "low"
    )
    return _canonicalize_edges(
        smaller_neighbours_df, "IF(low = smallest, high, low)", "smallest"
    )


def _is_forest_of_stars(edges_df: DataFrame) -> bool:
    """Check for convergence: every node that has a smaller neighbour has degree 1."""
    nodes_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(F.expr("bool_or(neighbour < node) AND count(*) > 1 AS is_inner"))
    )
    return nodes_df.filter("is_inner").isEmpty()
