"""Cluster similar texts from their hash buckets without enumerating all pairs in any bucket.

1. Select a pivot for each bucket. All buckets with the same pivot form its neighbourhood.
2. Compare every member with its pivot. This resolves pairs and groups of close duplicates of any size.
3. In neighbourhoods that still contain several groups, generate every cross-group pair that could meet the
   threshold, using a prefix filter (Xiao et al., WWW 2008) or, optionally, pairwise checks if few members are
   outside the main group. Texts that only share a passage produce no candidates. Neighbourhoods with mostly
   the same members are merged before prefix filtering.

Bucket size is not capped: two similar texts that share a bucket always end up in the same group.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    row_number,
    size,
    struct,
    xxhash64,
)

from cardfolio.llm.steps import evaluate_once, store, stored
from cardfolio.llm.union_find import find, union
from cardfolio.operators.joins import find_hot_keys, union_all

_MEMBER_COLUMNS = ("pivot", "id", "root", "outsider", "size", "in_pivot", "own")


@dataclass(frozen=True)
class JaccardSimilarity:
    """Treats texts as similar if their shingle sets have a Jaccard similarity of at least ``percent``.

    ``shingles`` returns a text's shingles as an array, which may contain duplicates.
    """

    shingles: Callable[[Column], Column]
    percent: int

    def reached(self, overlap: Column, sizes: Column) -> Column:
        """Check whether two sets with summed ``sizes`` and ``overlap`` common elements meet the threshold."""
        return (100 + self.percent) * overlap.cast("long") >= self.percent * sizes.cast(
            "long"
        )


def _with_totals(rows: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add the per-``key`` ``aggregates`` to each row with a single shuffle of the rows.

    Hot keys, which would fill half a partition, are aggregated and broadcast back without shuffling their rows.
    There are fewer than two per partition, which bounds the broadcast. ``rows`` should come from a materialized table.
    """
    window_cols = {
        name: agg.over(Window.partitionBy(key)) for name, agg in aggregates.items()
    }
    hot_keys = [value for value, _ in find_hot_keys(rows, col(key))]
    if not hot_keys:
        return rows.withColumns(window_cols)
    is_hot = col(key).isin(hot_keys)
    hot_rows = rows.filter(is_hot)
    hot_totals = hot_rows.groupBy(key).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return (
        rows.filter(~is_hot)
        .withColumns(window_cols)
        .unionByName(hot_rows.join(broadcast(hot_totals), key))
    )


def with_bucket_sizes(memberships: DataFrame) -> DataFrame:
    """Add the bucket size as ``count`` to each row of a materialized (id, bucket) table."""
    return _with_totals(memberships, "bucket", count=count("*"))


@stored
def neighbourhoods(memberships: DataFrame) -> DataFrame:
    """Pair each ``pivot`` with every other ``id`` in its buckets, given a materialized (id, bucket) table.

    ``buckets`` counts their shared buckets, and ``crowded`` is true if any has more than two members. A bucket's
    pivot is the member with the largest total bucket size, which among edited copies is the closest to the original.
    """
    centrality = F.sum("count").over(Window.partitionBy("id"))
    collisions = store(
        with_bucket_sizes(memberships)
        .filter("count > 1")
        .withColumn("centrality", centrality)
    )
    pivots = store(
        collisions.groupBy("bucket").agg(
            expr("max(struct(centrality, id)).id AS pivot")
        )
    )
    members = collisions.join(pivots, "bucket").filter("id != pivot")
    return members.groupBy("pivot", "id").agg(
        count("*").alias("buckets"), (F.max("count") > 2).alias("crowded")
    )


def get_neighbour_ids(members: DataFrame) -> DataFrame:
    """Return each distinct ``id`` in the ``neighbourhoods``, including the pivots."""
    return members.select(explode(array("pivot", "id")).alias("id")).distinct()


def find_unresolved_pivots(members: DataFrame) -> DataFrame:
    """Find pivots with multiple roots in (pivot, root) rows, with the ``main`` root and row counts in and outside it."""
    groups = members.groupBy("pivot", "root").count()
    totals = groups.groupBy("pivot").agg(
        expr("max(struct(count, root)) AS largest"), expr("sum(count) AS size")
    )
    count_exprs = ("largest.count AS insiders", "size - largest.count AS outsiders")
    return totals.selectExpr("pivot", "largest.root AS main", *count_exprs).filter(
        "outsiders > 0"
    )


def _compare(
    pairs: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Compare the full shingle sets of each (pivot, id) pair. The ``pivot`` join key may be skewed.

    Returns whether they are ``similar``, the ``size`` of the id's set, the intersection size as ``in_pivot`` and,
    for ``crowded`` pairs, the hashes of the id's shingles that are not in the pivot as ``own``.
    """
    pairs = pairs.join(texts.toDF("pivot", "left"), "pivot").join(
        texts.toDF("id", "right"), "id"
    )
    for side in ("left", "right"):
        pairs = pairs.withColumn(side, evaluate_once(similarity.shingles(col(side))))
    # Array set functions only get codegen in a separate projection from the shingling lambdas.
    pairs = pairs.withColumn("own", evaluate_once(array_except("right", "left")))
    pairs = pairs.withColumn("size", evaluate_once(size(array_distinct("right"))))
    overlap = col("size") - size("own")

    def meets_threshold(pivot_size: Column) -> Column:
        return similarity.reached(overlap, pivot_size + col("size"))

    # The overlap and the array length bound the pivot's set size; compute it only if the bounds are inconclusive.
    is_similar = meets_threshold(overlap) & (
        meets_threshold(size("left")) | meets_threshold(size(array_distinct("left")))
    )
    comparisons = pairs.select(
        "pivot",
        "id",
        is_similar.alias("similar"),
        "size",
        overlap.alias("in_pivot"),
        expr("if(crowded, transform(own, shingle -> xxhash64(shingle)), NULL) AS own"),
    )
    return store(comparisons)


def _links(comparisons: DataFrame) -> DataFrame:
    return comparisons.filter("similar").select("pivot", "id")


def _merge_neighbourhoods(
    members: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Merge each neighbourhood of the materialized ``members`` into a larger one that contains most of it, if any.

    The larger a near-duplicate group, the more neighbourhoods each text is in, and each would explode its shingles
    again. Texts that shared a neighbourhood still do; those new to the target (``host``) are compared with its pivot.
    """
    largest = F.max(struct("crowd", "pivot", "main")).over(Window.partitionBy("id"))
    overlap_counts = (
        members.withColumn("host", largest).groupBy("pivot", "crowd", "host").count()
    )
    targets = store(
        overlap_counts.filter("host.pivot != pivot AND 2 * count > crowd").select(
            "pivot", "host"
        )
    )
    members = members.select(*_MEMBER_COLUMNS)
    if targets.isEmpty():
        return members
    unchanged = members.join(targets, "pivot", "left_anti")
    reassigned = members.join(targets, "pivot").selectExpr(
        "host.pivot", "id", "root", "root != host.main AS outsider"
    )
    new_members = store(
        reassigned.distinct().join(unchanged, ["pivot", "id"], "left_anti")
    )
    comparisons = _compare(
        new_members.withColumn("crowded", lit(True)), texts, similarity
    )
    return unchanged.unionByName(
        new_members.join(comparisons, ["pivot", "id"]).select(*_MEMBER_COLUMNS)
    )


def _prefixes(members: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return each member's prefix: the tokens that could be the rarest it shares with a similar text in another group.

    A ``token`` is a shingle scoped to one neighbourhood, except that all of the pivot's shingles collapse into one
    token, ranked most frequent. In ascending frequency order, ``rest`` counts the shingles from this token onward,
    which bounds the overlap, and ``rarer`` is the preceding token.
    """
    tokens = store(
        members.selectExpr("*", "explode(array_append(own, NULL)) AS shingle")
        .withColumns(
            {
                "token": xxhash64("pivot", "shingle"),
                "is_own": col("shingle").isNotNull(),
            }
        )
        .drop("own", "shingle")
    )
    aggregates = {
        "holders": count("*"),
        "smallest": F.min("size"),
        "low": F.min("root"),
        "high": F.max("root"),
    }
    # A token that occurs in only one group cannot contribute to a cross-group overlap.
    cross_group_tokens = _with_totals(tokens, "token", **aggregates).filter(
        "low != high"
    )
    frequency_window = Window.partitionBy("pivot", "id").orderBy(
        "is_own", desc("holders"), "token"
    )
    suffix_size = col("in_pivot") + row_number().over(frequency_window) - 1
    ranked = cross_group_tokens.withColumns(
        {"rest": suffix_size, "rarer": lead("token").over(frequency_window)}
    )
    min_match_size = greatest(
        "smallest", floor(col("size") * (similarity.percent / 100))
    )
    prefix_tokens = ranked.filter(
        similarity.reached(col("rest"), col("size") + min_match_size)
    )
    return prefix_tokens.select(
        "token", "id", "root", "outsider", "size", "rest", "rarer"
    )


def _cross_group_pairs(rows: DataFrame, key: str) -> DataFrame:
    """Self-join on ``key`` into pairs ``a``, ``b`` with different roots. The main group is not joined with itself."""
    pairs = rows.filter("outsider").alias("a").join(rows.alias("b"), key)
    return pairs.filter("a.root != b.root AND (a.id < b.id OR NOT b.outsider)")


def _pairs_by_overlap(members: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return pairs that meet the threshold given their common ``own`` shingles and maximal overlap on the pivot's."""

    def meets_threshold(own_overlap: Column) -> Column:
        return similarity.reached(
            least("a.in_pivot", "b.in_pivot") + own_overlap, expr("a.size + b.size")
        )

    max_overlap = least(size("a.own"), size("b.own"))
    overlap = size(array_intersect("a.own", "b.own"))
    pairs = _cross_group_pairs(members, "pivot").filter(
        meets_threshold(max_overlap) & meets_threshold(overlap)
    )
    return pairs.selectExpr("a.id AS pivot", "b.id AS id")


def _pairs_by_prefix(members: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return pairs that pass the prefix filter."""
    return (
        _cross_group_pairs(store(_prefixes(members, similarity)), "token")
        .filter("(a.rarer = b.rarer) IS NOT TRUE")
        .filter(similarity.reached(least("a.rest", "b.rest"), expr("a.size + b.size")))
        .selectExpr("a.id AS pivot", "b.id AS id")
    )


@stored
def _find_candidate_pairs(
    members: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
    few_outsiders: int,
) -> DataFrame:
    """Return cross-group candidate pairs. Shingles are exploded only above the ``few_outsiders`` limit."""
    members = store(members.select(*_MEMBER_COLUMNS, "main", "outsiders", "crowd"))
    pairs = []
    if few_outsiders:
        use_pairwise = col("outsiders") <= few_outsiders
        pairs.append(_pairs_by_overlap(members.filter(use_pairwise), similarity))
        members = members.filter(~use_pairwise)
    if not (few_outsiders and members.isEmpty()):
        pairs.append(
            _pairs_by_prefix(
                _merge_neighbourhoods(members, texts, similarity), similarity
            )
        )
    return union_all(pairs).distinct().withColumn("crowded", lit(False))


@stored
def group_similar(
    members: DataFrame,
    fetch: Callable[[DataFrame], DataFrame],
    similarity: JaccardSimilarity,
    few_outsiders: int = 0,
) -> DataFrame:
    """Build the union-find forest of similar texts that share a bucket, given the ``neighbourhoods`` as ``members``.

    ``fetch`` maps a table of ids to (id, text), so only texts with a neighbour are materialized.
    A neighbourhood with at most ``few_outsiders`` members outside its main group skips the prefix filter, at
    the cost of that many comparisons per member. Neither strategy misses a match within the neighbourhood.
    """
    texts = store(fetch(get_neighbour_ids(members)))
    comparisons = _compare(members, texts, similarity)
    forest = union(_links(comparisons))

    unresolved_pivots = store(
        find_unresolved_pivots(find(members.filter("crowded"), forest, "id", "root"))
    )
    if unresolved_pivots.isEmpty():
        return forest
    remaining = find(
        comparisons.filter("own IS NOT NULL").join(unresolved_pivots, "pivot"),
        forest,
        "id",
        "root",
    )
    remaining = remaining.withColumns(
        {"outsider": expr("root != main"), "crowd": expr("insiders + outsiders")}
    )
    pairs = _find_candidate_pairs(remaining, texts, similarity, few_outsiders)
    return union(_links(_compare(pairs, texts, similarity)), forest)
