"""Near-duplicate vector detection using p-stable LSH (Datar et al., SoCG 2004) and exact cosine similarity.

Vectors that share a bucket are grouped into neighbourhoods and compared block by block. Tasks return link counts
and spanning edges rather than all pairs. Two optimisations keep the cost linear for large groups of duplicates:
identical vectors are deduplicated first, and vectors within half the threshold angle of a centre form a ball,
whose members are all linked by the triangle inequality and so are counted without being compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
    zip_with,
)

from cardfolio.functions.hashing import DEFAULT_SEED
from cardfolio.llm.batches import combine_hashes, to_list_array, run_starts
from cardfolio.llm.linking import neighbourhoods, find_unresolved_pivots
from cardfolio.llm.steps import store, stored
from cardfolio.llm.union_find import find, assign_leaders, union
from cardfolio.operators.joins import lookup_join
from cardfolio.session import get_shuffle_partitions

_HASH_BATCH_ROWS = 1024
_ROWS_PER_PACK = 4096


@dataclass(frozen=True)
class VectorDedupConfig:
    """Settings for linking vectors that share a label and have a cosine similarity of at least ``cosine``.

    recall: Minimum probability that a pair at the threshold shares a bucket; it is higher for closer pairs.
    chance_meetings: Expected collisions with unrelated vectors, per vector and hash table.
    block: Number of vectors on each side of a matrix multiplication.
    """

    cosine: float = 0.93
    recall: float = 0.995
    chance_meetings: float = 0.1
    block: int = 256
    seed: int = DEFAULT_SEED

    @property
    def distance(self) -> float:
        return math.sqrt(max(2 - 2 * self.cosine, 1e-12))

    @property
    def width(self) -> float:
        return 4 * self.distance

    def _collision(self, distance: float) -> float:
        """Return the collision probability of one quantised Gaussian projection for points ``distance`` apart."""
        ratio = self.width / distance
        return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
            1 - math.exp(-(ratio**2) / 2)
        )

    def layout(self, num_vectors: int) -> tuple[int, int]:
        """Return the number of hash tables and projections per table for a label with ``num_vectors`` vectors."""
        min_projections = math.log(
            self.chance_meetings / max(num_vectors, 1)
        ) / math.log(self._collision(math.sqrt(2)))
        num_projections = max(math.ceil(min_projections), 1)
        table_recall = self._collision(self.distance) ** num_projections
        return (
            math.ceil(math.log1p(-self.recall) / math.log1p(-table_recall)),
            num_projections,
        )


def _dot(left: str, right: str) -> Column:
    products = zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def _unit_vectors(rows: pa.RecordBatch) -> np.ndarray:
    """Return the vectors normalised in double precision. All rows must have the same dimension."""
    return (
        rows["vector"].flatten().to_numpy().reshape(len(rows), -1)
        / rows["norm"].to_numpy()[:, None]
    )


def _split_by_dimension(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    dimensions = rows["vector"].value_lengths().to_numpy()
    return (rows.filter(dimensions == dimension) for dimension in np.unique(dimensions))


def _hash_vectors(
    batches: Iterator[pa.RecordBatch], near: VectorDedupConfig, layout: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    num_tables, num_projections = layout
    for same_dim_rows in (
        rows for batch in batches for rows in _split_by_dimension(batch)
    ):
        rng = np.random.default_rng(near.seed)
        offsets = rng.random(num_projections * num_tables)
        directions = (
            rng.standard_normal(
                (len(same_dim_rows["vector"][0]), num_projections * num_tables)
            )
            / near.width
        )
        for start in range(0, len(same_dim_rows), _HASH_BATCH_ROWS):
            rows = same_dim_rows.slice(start, _HASH_BATCH_ROWS)
            cells = (
                np.floor(_unit_vectors(rows) @ directions + offsets)
                .astype(np.int64)
                .view(np.uint64)
            )
            buckets = combine_hashes(
                rows["space"].to_numpy().view(np.uint64)[:, None],
                np.arange(num_tables, dtype=np.uint64),
            )
            for cell in np.hsplit(cells, num_projections):
                buckets = combine_hashes(buckets, cell)
            bucket_lists = to_list_array(
                buckets.ravel().view(np.int64), np.full(len(rows), num_tables)
            )
            yield pa.record_batch({"id": rows["id"], "buckets": bucket_lists})


@stored
def _build_neighbourhoods(classes: DataFrame, near: VectorDedupConfig) -> DataFrame:
    layout = near.layout(
        classes.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    )
    vectors = classes.select("id", "space", "vector", "norm")
    hashed = store(
        vectors.mapInArrow(
            lambda batches: _hash_vectors(batches, near, layout),
            "id long, buckets array<long>",
        )
    )
    return neighbourhoods(hashed.select("id", explode("buckets").alias("bucket")))


def _assign_ball_centres(
    members: DataFrame, classes: DataFrame, near: VectorDedupConfig
) -> DataFrame:
    """Assign each ``id`` its most frequent pivot as ``centre``, if it is within half the threshold angle."""
    vectors = classes.select("id", "vector", "norm")
    top_pivots = members.groupBy("id").agg(
        expr("max(struct(buckets, pivot)).pivot AS centre")
    )
    paired = top_pivots.join(
        vectors.toDF("centre", "centre_vector", "centre_norm"), "centre"
    ).join(vectors, "id")
    # The margin prevents rounding errors from linking a pair that is just below the threshold.
    half_angle_cosine = math.sqrt((1 + near.cosine) / 2) + 1e-9
    is_in_ball = _dot("vector", "centre_vector") >= half_angle_cosine * col(
        "norm"
    ) * col("centre_norm")
    return paired.filter(is_in_ball).select("id", "centre")


def _assign_tiles(
    members: DataFrame, unresolved_pivots: DataFrame, block_size: int
) -> DataFrame:
    """Hash-partition each neighbourhood into blocks and assign a ``tile`` to each pair of blocks to compare.

    Members outside the main ball fill the first blocks, and only those blocks are compared with all others.
    """
    outer_blocks, inner_blocks = (
        ceil(col(count_col) / block_size) for count_col in ("outsiders", "insiders")
    )
    is_outside_main = col("root") != col("main")
    id_hash = xxhash64("id")
    block_id = when(is_outside_main, pmod(id_hash, outer_blocks)).otherwise(
        outer_blocks + pmod(id_hash, inner_blocks)
    )
    other_block_ids = sequence(
        lit(0),
        when(is_outside_main, outer_blocks + inner_blocks).otherwise(outer_blocks) - 1,
    )
    replicated = members.join(unresolved_pivots, "pivot").withColumns(
        {"block": block_id, "other": explode(other_block_ids)}
    )
    tile_sql = "xxhash64(pivot, least(block, other), greatest(block, other)) AS tile"
    return replicated.selectExpr(
        tile_sql, "int(sign(block - other)) AS side", "id", "root", "earlier"
    )


def _find_similar_pairs(
    rows: pa.RecordBatch, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indexes of pairs within a tile that reach ``min_cosine``. Equal-sized tiles are batched."""
    vectors = _unit_vectors(rows)
    starts = run_starts(rows["tile"].to_numpy())
    sizes = np.diff(starts, append=len(rows))
    pairs = []
    for size in np.unique(sizes):
        tile_starts = starts[sizes == size]
        tiles = vectors[tile_starts[:, None] + np.arange(size)]
        tile, left, right = np.nonzero(
            np.triu(tiles @ tiles.transpose(0, 2, 1) >= min_cosine, 1)
        )
        pairs.append([tile_starts[tile] + left, tile_starts[tile] + right])
    return tuple(np.concatenate(pairs, axis=1))


def _deduplicate_pairs(
    earlier_pivots: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that share an earlier neighbourhood, so that each pair is counted exactly once."""
    pivots = (
        earlier_pivots.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
        << 32
    )
    counts = earlier_pivots.value_lengths().to_numpy()
    starts = np.cumsum(counts) - counts
    memberships = pivots | np.repeat(np.arange(len(counts)), counts)
    for position in range(counts[left].max(initial=0)):
        candidates = np.flatnonzero(counts[left] > position)
        duplicates = candidates[
            np.isin(
                pivots[starts[left[candidates]] + position] | right[candidates],
                memberships,
            )
        ]
        left = np.delete(left, duplicates)
        right = np.delete(right, duplicates)
    return left, right


def _find_component_roots(
    num_rows: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest row index in each row's connected component."""
    roots = np.arange(num_rows)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _compare(rows: pa.RecordBatch, min_cosine: float) -> pa.RecordBatch:
    left, right = _find_similar_pairs(rows, min_cosine)
    ids, side, ball, copies = (
        rows[name].to_numpy() for name in ("id", "side", "root", "copies")
    )
    should_count = (side[left] + side[right] == 0) & (ball[left] != ball[right])
    left, right = _deduplicate_pairs(
        rows["earlier"], left[should_count], right[should_count]
    )
    link_counts = np.zeros(len(rows), np.int64)
    np.add.at(link_counts, np.append(left, right), copies[np.append(right, left)])
    root_ids = ids[_find_component_roots(len(rows), left, right)]
    return pa.record_batch(
        {"id": ids, "joined": root_ids, "links": link_counts}
    ).filter(link_counts > 0)


@stored
def _find_cross_ball_links(
    members: DataFrame, balls: DataFrame, classes: DataFrame, near: VectorDedupConfig
) -> DataFrame:
    """Return spanning edges (``id``, ``joined``) with partial counts of each id's ``links`` outside its ball."""

    def compare_pack(pack: pa.Table) -> pa.Table:
        [rows] = pack.sort_by("tile").combine_chunks().to_batches()
        return pa.Table.from_batches(
            _compare(same_dim_rows, near.cosine)
            for same_dim_rows in _split_by_dimension(rows)
        )

    members = members.select(
        "pivot", explode(array("id", "pivot")).alias("id")
    ).distinct()
    preceding_window = (
        Window.partitionBy("id")
        .orderBy("pivot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    members = store(
        find(members, balls, "id", "root").withColumn(
            "earlier", collect_list("pivot").over(preceding_window)
        )
    )
    tiles = store(
        _assign_tiles(members, store(find_unresolved_pivots(members)), near.block)
    )
    num_packs = max(
        math.ceil(tiles.count() / _ROWS_PER_PACK),
        get_shuffle_partitions(tiles.sparkSession),
    )
    tile_vectors = tiles.join(classes.select("id", "copies", "vector", "norm"), "id")
    by_pack = tile_vectors.withColumn("pack", pmod("tile", lit(num_packs))).groupBy(
        "pack"
    )
    return by_pack.applyInArrow(compare_pack, "id long, joined long, links long")


@stored
def _cluster_distinct_vectors(rows: DataFrame, near: VectorDedupConfig) -> DataFrame:
    """Return the ``fingerprint``, ``n_links`` and ``leader`` of every distinct vector that has a link."""
    classes = store(
        rows.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint", "space", "vector", "norm")
        .agg(F.min("vec_id").alias("first"), count("*").alias("copies"))
        .withColumn("id", xxhash64("fingerprint"))
    )
    members = _build_neighbourhoods(classes, near)
    balls = store(_assign_ball_centres(members, classes, near))
    cross_ball_links = _find_cross_ball_links(members, balls, classes, near)
    forest = union(balls.union(cross_ball_links.select("id", "joined")))

    linked = assign_leaders(classes, forest).select(
        "id", "fingerprint", "copies", "leader"
    )
    linked = store(find(linked, balls, "id", "ball"))
    in_ball_counts = store(
        linked.groupBy("ball").agg((F.sum("copies") - 1).alias("in_ball"))
    )
    link_counts = linked.join(in_ball_counts, "ball").join(
        cross_ball_links.groupBy("id").agg(F.sum("links").alias("beyond")), "id", "left"
    )
    return link_counts.selectExpr(
        "fingerprint", "in_ball + coalesce(beyond, 0) AS n_links", "leader"
    )


def group_near_duplicate_vectors(
    embeddings: DataFrame, near: VectorDedupConfig = VectorDedupConfig()
) -> DataFrame:
    """Group (vec_id, label, embedding) rows into connected components of near-duplicates.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component) and ``kept`` for each row.

    Only vectors with the same label and dimension are compared. A row has no links and is kept if its id, label
    or vector is null, if an element is null, or if its norm is zero or not finite. Duplicate rows link with each
    other and get identical results.
    """
    rows = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "label", "embedding AS vector"
    )
    is_valid_sql = (
        "vec_id IS NOT NULL AND label IS NOT NULL AND norm > 0 AND norm < double('inf')"
    )
    rows = rows.withColumn("norm", sqrt(_dot("vector", "vector"))).selectExpr(
        "*",
        "xxhash64(label, size(vector)) AS space",
        f"if({is_valid_sql}, xxhash64(label, vector) || ' ' || xxhash64(vector, label), NULL) AS fingerprint",
    )
    linked = _cluster_distinct_vectors(rows, near)
    joined = lookup_join(
        rows.select("vec_id", "fingerprint"), linked, "fingerprint", spread_by="vec_id"
    )
    components = joined.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(leader, vec_id) AS component_id",
    )
    return components.withColumn("kept", expr("vec_id <=> component_id"))
