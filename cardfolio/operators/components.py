"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from cardfolio.operators.joins import lookup_join
from cardfolio.sources.scratch import materialize


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Select a ``leader`` for each ``node``: the minimum of itself and its neighbours in this iteration's ordering.

    The first iteration uses the nodes' natural ordering, which immediately collapses a star centred on its
    smallest node. After that, each random ordering is used for two iterations: a hub takes the label of its
    lowest-ranked neighbour in the first, and its other neighbours merge into it in the second.
    """

    def build_sort_key(node_col: str) -> Column:
        rank = xxhash64(lit((iteration + 1) // 2), node_col) if iteration else lit(0)
        return struct(rank.alias("rank"), col(node_col).alias("node"))

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(build_sort_key("a"), build_sort_key("b")).alias("first"),
    )
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        edges = lookup_join(
            edges,
            leaders.toDF(endpoint, f"{endpoint}_leader"),
            endpoint,
            spread_by=other_endpoint,
        )
    return (
        edges.filter("a_leader != b_leader")
        .selectExpr(
            "least(a_leader, b_leader) AS a", "greatest(a_leader, b_leader) AS b"
        )
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node in ``edges``, a two-column undirected edge list.

    Each iteration merges every node into a neighbour, so the graph shrinks by a constant factor and
    even a chain of n nodes converges in O(log n) iterations. A component is identified by one of its nodes.
    Every iteration is materialized, which truncates the lineage and lets the job survive executor loss.
    """
    edges = materialize(edges.toDF("a", "b"))
    leader_mappings: list[DataFrame] = []
    while not leader_mappings or not edges.isEmpty():
        leader_mappings.append(
            materialize(_select_leaders(edges, len(leader_mappings)))
        )
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))

    # Propagate labels back from the fully contracted graph: each node inherits its leader's component.
    components = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        joined = lookup_join(
            leaders, components.toDF("leader", "component"), "leader", spread_by="node"
        )
        components = materialize(
            joined.select("node", coalesce("component", "leader").alias("component"))
        )
    return components.toDF("node", "component")
