"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration maps every node to the node with the smallest hash among itself and its neighbours. This shrinks the
graph by a constant factor regardless of topology, so even a long chain converges in a logarithmic number of
progressively cheaper iterations. Neighbours are aggregated without building adjacency lists, and high-degree nodes are
salted like any other hot key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.skew import lookup_join
from tillwatch.workspace import Relay, materialize


def components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in ``edges`` (``a``, ``b``) with a representative node of its ``component``."""
    mappings = []
    with Relay(edges.sparkSession) as relay:
        while not (edges := relay.store(_normalize_edges(edges))).isEmpty():
            neighbours = edges.selectExpr(
                "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
            )
            representative = F.min(
                F.struct(F.xxhash64("other", F.lit(len(mappings))), "other")
            )["other"]
            mappings.append(
                materialize(
                    neighbours.groupBy("node").agg(representative.alias("component"))
                )
            )
            edges = _relabel_nodes(
                _relabel_nodes(edges, "a", mappings[-1], edges),
                "b",
                mappings[-1],
                edges,
            )
    if not mappings:
        return edges.sparkSession.range(0).selectExpr("id AS node", "id AS component")
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = materialize(_relabel_nodes(mapping, "component", labels, mapping))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, materialized_df: DataFrame
) -> DataFrame:
    """Replace the node IDs in ``column`` using ``mapping``. ``materialized_df`` holds the same IDs on disk."""
    lookup_df = mapping.select(
        F.col("node").alias(column), F.col("component").alias("_merged")
    )
    joined = lookup_join(
        df, lookup_df, [column], keys_from=materialized_df, salt_by=df.columns
    )
    return joined.withColumn(column, F.coalesce("_merged", column)).drop("_merged")
