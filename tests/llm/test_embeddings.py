"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow as pa

from cardfolio.llm.embeddings import VectorDedupConfig, group_near_duplicate_vectors
from cardfolio.llm.queries import near_duplicate_vectors
from tests.llm.support import brute_force_components, write_table
from tests.support import sort_rows, collect_sorted_rows

SCHEMA = pa.schema(
    [
        ("vec_id", pa.int64()),
        ("embedding", pa.list_(pa.float32())),
        ("label", pa.int32()),
    ]
    + [(name, pa.int64()) for name in ("id", "norm", "vector", "fingerprint")]
)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_neighbor_counts_and_groups_match_brute_force(spark, tmp_path, no_broadcast):
    rng = np.random.default_rng(0)
    centroid = rng.normal(size=16)
    noise_scales = np.repeat([0, 0.02, 0.2, 0.35, 50], [40, 120, 60, 60, 100])[:, None]
    vectors = (
        centroid + noise_scales * rng.normal(size=(len(noise_scales), 16))
    ).astype(np.float32)
    vectors[50] *= 1000
    labels = np.arange(len(vectors)) % 7 == 0
    adjacency = (
        l2_normalize(vectors.astype(float)) @ l2_normalize(vectors.astype(float)).T
        >= 0.93
    ) & (labels[:, None] == labels)
    components = brute_force_components(
        range(len(vectors)), lambda a, b: adjacency[a, b]
    )
    rows = [
        (vec_id, vector.tolist(), int(labels[vec_id]))
        for vec_id, vector in enumerate(vectors)
    ]
    expected = [
        (
            vec_id,
            adjacency[vec_id].sum() - 1,
            components[vec_id],
            vec_id == components[vec_id],
        )
        for vec_id in components
    ]

    tail = centroid.tolist()[1:]
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [None, *tail],
        [np.nan, *tail],
        [np.inf, *tail],
    ] * 2 + [tail]
    edge_case_rows = [
        *((-n, vector, 0) for n, vector in enumerate(invalid_vectors, 3)),
        (-1, rows[0][1], None),
        (-2, rows[0][1], None),
    ]
    edge_case_rows.append((None, rows[1][1], 0))
    expected += [(vec_id, 0, vec_id, True) for vec_id, *_ in edge_case_rows] + [
        (999, 1, 999, True)
    ] * 2
    embeddings_df = write_table(
        spark,
        tmp_path,
        "embeddings",
        [*rows, *edge_case_rows, *[(999, [1.0, 2.0], 0)] * 2],
        SCHEMA,
    )
    assert collect_sorted_rows(
        group_near_duplicate_vectors(
            embeddings_df, VectorDedupConfig(recall=1 - 1e-7, block=32)
        )
    ) == sort_rows(expected)


def test_high_recall_and_no_false_positives_near_threshold(spark, tmp_path):
    rng = np.random.default_rng(1)
    anchors, noise = l2_normalize(rng.normal(size=(2, 2000, 64)))
    orthogonal = l2_normalize(
        noise - (noise * anchors).sum(axis=1, keepdims=True) * anchors
    )
    cosines = np.repeat([0.9301, 0.9299], 1000)[:, None]
    vectors = np.concatenate(
        [anchors, cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    write_table(
        spark,
        tmp_path,
        "embeddings",
        [(*row, 1) for row in enumerate(vectors.tolist())],
        SCHEMA,
    )
    neighbor_counts = np.array(
        [
            row[1]
            for row in collect_sorted_rows(near_duplicate_vectors(spark, str(tmp_path)))
        ]
    )
    assert (
        neighbor_counts.max() == 1
        and neighbor_counts[:1000].mean() >= 0.985
        and not neighbor_counts[1000:2000].any()
    )


def test_empty_input_returns_no_groups(spark, tmp_path):
    assert group_near_duplicate_vectors(
        write_table(spark, tmp_path, "embeddings", [], SCHEMA)
    ).isEmpty()
