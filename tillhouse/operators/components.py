"""Connected components by iterative graph contraction.

Implements LocalContraction from Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale
via Local Contractions" (2018). In each iteration, every node merges into the node with the lowest
hash within two hops. A hub collapses in one iteration and a chain shrinks by a constant factor, so
few iterations are needed and each processes less data than the last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_group_aggregates
from tillhouse.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as a two-column edge list.

    Returns `node` and `component`, the ID of a representative node in the component. Nodes with no
    edge to another node are excluded.
    """
    edges = edges.toDF("node", "neighbour").filter(F.col("node") != F.col("neighbour"))
    bidirectional_expr = (
        "inline(array(struct(node, neighbour), struct(neighbour node, node neighbour)))"
    )
    graph = materialize(edges.selectExpr(bidirectional_expr).distinct())

    mappings = []
    while not graph.isEmpty():
        mappings.append(_choose_representatives(graph, seed=len(mappings)))
        graph = _contract_edges(graph, mappings[-1])

    labels = mappings.pop() if mappings else graph.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "later"), "component", "left"
        ).select("node", F.coalesce("later", "component").alias("component"))
    return labels


def _choose_representatives(graph: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash within two hops."""

    def sort_key(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("hash"), F.col(column).alias("id")
        )

    one_hop_min = F.least(F.min(sort_key("node")), sort_key("neighbour")).alias("best")
    two_hop_candidates = join_group_aggregates(
        graph, ["neighbour"], one_hop_min
    ).groupBy("node")
    return materialize(two_hop_candidates.agg(F.min("best")["id"].alias("component")))


def _contract_edges(graph: DataFrame, representatives: DataFrame) -> DataFrame:
    """Map edge endpoints to their representatives, dropping self-loops and duplicate edges."""
    return materialize(
        graph.join(representatives.toDF("node", "one_end"), "node")
        .join(representatives.toDF("neighbour", "other_end"), "neighbour")
        .filter(F.col("one_end") != F.col("other_end"))
        .selectExpr("one_end AS node", "other_end AS neighbour")
        .distinct()
    )
