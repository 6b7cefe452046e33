"""Union-find on DataFrames.

A forest has a (node, root) row for every non-root node, and a tree's root is its smallest node.
Each step is materialized, which keeps the lineage short and tolerates executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from cardfolio.llm.steps import store


def find(df: DataFrame, forest: DataFrame, node_col: str, root_col: str) -> DataFrame:
    """Look up the root of each node in ``node_col`` and add it as ``root_col``."""
    return df.join(forest.toDF(node_col, root_col), node_col, "left").withColumn(
        root_col, coalesce(root_col, node_col)
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node at its root by pointer jumping. Each pass divides the tree depth by three."""
    while True:
        ancestors = find(
            parents.toDF("node", "parent"), parents, "parent", "grandparent"
        )
        ancestors = find(ancestors, parents, "grandparent", "root")
        ancestors = store(
            ancestors.selectExpr("node", "root", "root != grandparent AS moved")
        )
        parents = ancestors.select("node", "root")
        if ancestors.filter("moved").isEmpty():
            return parents


def _find_cross_tree_links(edges: DataFrame, forest: DataFrame) -> DataFrame:
    with_roots = find(find(edges, forest, "a", "root_a"), forest, "b", "root_b").filter(
        "root_a != root_b"
    )
    return store(
        with_roots.selectExpr(
            "least(root_a, root_b) AS a", "greatest(root_a, root_b) AS b"
        ).distinct()
    )


def _hook_to_min_neighbour(edges: DataFrame) -> DataFrame:
    """Attach each node to its smallest neighbour, but only if that is smaller than the node, to prevent cycles."""
    directed_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    return directed_edges.groupBy("node").agg(F.min("root").alias("root"))


def union(edges: DataFrame, forest: DataFrame | None = None) -> DataFrame:
    """Merge the trees connected by ``edges``, a materialized two-column DataFrame, and return the forest.

    All roots are hooked in parallel. A root that neither hooks nor gains a child is the larger endpoint of
    an edge in the next pass, so the number of trees in a component halves every two passes.
    """
    edges = edges.toDF("a", "b")
    if forest is None:
        forest = _compress_paths(store(_hook_to_min_neighbour(edges)))
    while not (edges := _find_cross_tree_links(edges, forest)).isEmpty():
        forest = _compress_paths(
            store(forest.unionByName(_hook_to_min_neighbour(edges)))
        )
    return forest


def assign_leaders(duplicate_groups: DataFrame, forest: DataFrame) -> DataFrame:
    """Add its tree's minimum ``first`` as ``leader`` to each duplicate group (id, first, copies).

    Groups whose tree represents only one row are dropped.
    """
    with_roots = find(duplicate_groups, forest, "id", "root")
    trees = with_roots.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("size")
    )
    return with_roots.join(store(trees.filter("size > 1").drop("size")), "root")
