"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in the length of the longest path, the edge count never grows, and no step collects
a node's full adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import shuffle_lookup_join
from tillhouse.session import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected ``node`` to its ``component`` root (minimum node), omitting the roots."""
    directed_edges = edges.filter(f"{src_col} != {dst_col}").selectExpr(
        f"greatest({src_col}, {dst_col}) AS high", f"least({src_col}, {dst_col}) AS low"
    )
    directed_edges = materialize(directed_edges.distinct(), "links")
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(
            _small_star(_large_star(directed_edges)).distinct(), "links"
        )
    return directed_edges.selectExpr("high AS node", "low AS component")


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.expr("min(low) AS lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges, "low")
    return shuffle_lookup_join(edges, min_neighbours, "low").selectExpr(
        "high", "nvl(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = shuffle_lookup_join(edges, _min_neighbours(edges, "high"), "high")
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("any(points_down) AND count(*) > 1 AS tangled")
    )
    return nodes.filter("tangled").isEmpty()
