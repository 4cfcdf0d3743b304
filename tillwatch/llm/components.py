"""Connected components of an edge list, by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.salting import with_group_minimum
from tillwatch.workspace import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Given edges with ``parent`` < ``node``, return one row per node with its component's minimum node as ``parent``.

    The root itself gets no row. The number of steps is logarithmic in the longest path, and each is materialized, so
    losing an executor costs at most one step. Neighbours are never collected into a list: high-degree nodes are salted
    like any other key.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, parent, parent, node) AS (node, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_minimum(
        _symmetrize_edges(edges), ["node"], "least", F.least("node", "other")
    )
    return neighbours.where("other > node").selectExpr(
        "other AS node", "least AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    parents = with_group_minimum(edges, ["node"], "least", F.col("parent"))
    return parents.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other neighbour."""
    stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("least"))
    )
    return stats.where("least < node AND degree > 1").isEmpty()
