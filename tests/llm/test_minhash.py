"""Tests for near-duplicate detection: MinHash signatures, similarity linking and union-find."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, count, spark_partition_id

from cardfolio.llm import linking
from cardfolio.llm.batches import (
    LOWER_CASE,
    HashedWords,
    combine_hashes,
    iter_text_chunks,
)
from cardfolio.llm.linking import JaccardSimilarity, group_similar, with_bucket_sizes
from cardfolio.llm.minhash import (
    drop_near_duplicates,
    group_near_duplicates,
    super_minhash,
)
from cardfolio.llm.queries import NEAR_DUPLICATE_DOCUMENTS_SQL, near_duplicate_documents
from cardfolio.llm.steps import store
from cardfolio.llm.union_find import union
from cardfolio.sources.tables import literal_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    write_documents,
    apply_random_edits,
    lower,
    generate_text,
    meets_jaccard_threshold,
    split,
    run_duckdb_query,
)
from tests.support import sort_rows, physical_plan, collect_sorted_rows


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.text("aAbé😀\x00 \n\x0b ", max_size=40), min_size=1, max_size=6
    )
)
def test_word_hashes_match_iff_words_match(texts):
    hashed = HashedWords.split(pa.array(texts, pa.string()), LOWER_CASE)
    expected = [split(lower(text)) for text in texts]
    assert hashed.counts.tolist() == list(map(len, expected))
    words = [word for text in expected for word in text]
    assert (
        len(set(zip(words, hashed.hashes)))
        == len(set(words))
        == len(set(hashed.hashes))
    )


def test_chunks_are_bounded_and_preserve_all_rows():
    texts = [None] * 9000 + ["x" * 3_000_000, "y"]
    chunks = list(iter_text_chunks([pa.record_batch({"text": texts})]))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert max(map(len, chunks)) == 4096 and len(chunks[-1]) == 1


def test_early_stopping_matches_full_permutation_signature():
    def compute_reference_signature(elements, size):
        signature = [2**64 - 1] * size
        for element in elements:
            order = list(range(size))
            for rank in range(size):
                high_bits, fraction = divmod(
                    int(combine_hashes(np.array([element]), rank)[0]), 2**40
                )
                swap_index = rank + (high_bits * (size - rank) >> 24)
                order[rank], order[swap_index] = order[swap_index], order[rank]
                signature[order[rank]] = min(
                    signature[order[rank]], rank * 2**40 + fraction
                )
        return signature

    set_ids = np.repeat(np.arange(5), [1, 3, 0, 20, 300])
    elements = np.arange(len(set_ids), dtype=np.uint64)
    assert super_minhash(elements, set_ids, 5, 16).tolist() == [
        compute_reference_signature(elements[set_ids == n], 16) for n in range(5)
    ]


def test_estimates_are_unbiased_with_lower_variance_than_independent_hashes():
    unions = np.random.default_rng(1).integers(2**52, size=(2000, 50), dtype=np.uint64)
    set_ids = np.repeat(np.arange(2000), 45)
    left_signatures, right_signatures = (
        super_minhash(subsets.ravel(), set_ids, 2000, 128)
        for subsets in (unions[:, :45], unions[:, 5:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.003)
    assert estimates.var() < 0.7 * 0.8 * 0.2 / 128


def test_union_find_resolves_shuffled_chain_and_star_components(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (7, 7),
        (2000, 2000),
    ]
    forest_df = union(store(literal_rows(spark, "a long, b long", edges)))
    assert collect_sorted_rows(forest_df) == [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in [*range(101, 400), 999]
    ]


def test_skewed_bucket_is_counted_exactly_across_partitions(spark):
    memberships_df = spark.range(0, 60_000, 1, 6).selectExpr(
        "id", "if(id % 3 = 0, -1, id DIV 3) AS bucket"
    )
    sized_df = with_bucket_sizes(memberships_df).withColumn(
        "task", spark_partition_id()
    )
    assert collect_sorted_rows(
        sized_df.groupBy("count").agg(count("*").alias("rows"))
    ) == [(2, 40_000), (20_000, 20_000)]
    assert sized_df.filter("bucket = -1").select("task").distinct().count() == 6


def test_duplicate_shingles_count_once_in_pivot_and_member(spark):
    texts = [
        "a b c d e " * 9 + "a",
        "a b c d",
        "a b c",
        "d c b a e e e e e e e e e e",
        "a b c d x x",
    ]
    docs_df = store(literal_rows(spark, "id long, text string", enumerate(texts)))
    members_df = docs_df.filter("id > 0").selectExpr(
        "0L AS pivot", "id", "false AS crowded"
    )
    forest_df = group_similar(
        members_df,
        lambda ids: docs_df,
        JaccardSimilarity(lambda text: F.split(text, " "), 80),
    )
    assert collect_sorted_rows(forest_df) == [(1, 0), (3, 0)]


def test_large_bucket_with_dissimilar_pivot_finds_all_links_with_few_comparisons(
    spark, monkeypatch
):
    passage = generate_text("shared", 60)
    texts = [f"{passage} {generate_text(n, 25)}" for n in range(300)]
    texts += [apply_random_edits(texts[n], n, 7 + n % 5) for n in range(1, 41)]
    pair_counts = []
    original_compare = linking._compare
    monkeypatch.setattr(
        linking,
        "_compare",
        lambda *args: pair_counts.append(args[0].count()) or original_compare(*args),
    )

    docs_df = store(literal_rows(spark, "id long, text string", enumerate(texts)))
    similarity = JaccardSimilarity(lambda text: array_distinct(F.split(text, " ")), 80)
    members_df = docs_df.filter("id > 0").selectExpr(
        "0L AS pivot", "id", "true AS crowded"
    )
    forest_df = group_similar(members_df, lambda ids: docs_df, similarity)
    word_sets = [set(text.split()) for text in texts]
    expected = brute_force_components(
        range(len(texts)),
        lambda a, b: meets_jaccard_threshold(word_sets[a], word_sets[b]),
    )
    assert (
        collect_sorted_rows(forest_df)
        == [pair for pair in expected.items() if pair[0] != pair[1]]
        != []
    )
    assert sum(pair_counts) < 2 * len(texts)


def test_high_frequency_shingle_still_links_large_bucket_members(spark):
    texts = ["a b c d x y z", *["a b c d e"] * 2000, "a b c f g"]
    docs_df = store(literal_rows(spark, "id long, text string", enumerate(texts)))
    large_bucket_df = docs_df.filter("id > 0").selectExpr(
        "0L AS pivot", "id", "true AS crowded"
    )
    pivot_matches_df = docs_df.filter("id BETWEEN 2 AND 1999").selectExpr(
        "1L AS pivot", "id", "false AS crowded"
    )
    forest_df = group_similar(
        large_bucket_df.union(pivot_matches_df),
        lambda ids: docs_df,
        JaccardSimilarity(lambda text: F.split(text, " "), 80),
    )
    assert collect_sorted_rows(forest_df) == [(node, 1) for node in range(2, 2001)]


@pytest.mark.parametrize(("strangers", "listings"), [(5, 0), (100, 1)])
def test_large_bucket_shingles_are_exploded_once_and_only_with_many_unmatched_members(
    spark, monkeypatch, strangers, listings
):
    texts = ["a b c d x y z", *["a b c d e"] * 2000, "a b c p q", "a b c p q r"]
    texts += [f"a b c {generate_text(n, 2)}" for n in range(strangers)]
    docs_df = store(literal_rows(spark, "id long, text string", enumerate(texts)))
    large_bucket_df = docs_df.filter("id > 0").selectExpr(
        "0L AS pivot", "id", "true AS crowded"
    )
    pivot_matches_df = docs_df.filter("id BETWEEN 2 AND 1999").selectExpr(
        "1L AS pivot", "id", "false AS crowded"
    )
    original_init = DataFrameWriter.__init__
    plans = []

    def capture_plan(writer, df):
        plans.append(physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    similarity = JaccardSimilarity(lambda text: F.split(text, " "), 80)
    forest_df = group_similar(
        large_bucket_df.union(pivot_matches_df),
        lambda ids: docs_df,
        similarity,
        few_outsiders=64,
    )
    assert collect_sorted_rows(forest_df) == [
        *((node, 1) for node in range(2, 2001)),
        (2002, 2001),
    ]
    assert "".join(plans).count("Generate explode(array_insert(own") == listings


@pytest.mark.parametrize("few_outsiders", [0, 64])
def test_overlapping_candidate_sets_compute_prefixes_once_and_find_all_links(
    spark, monkeypatch, few_outsiders
):
    original = generate_text("original", 60)
    other = generate_text("other", 60)
    texts = [original, *(apply_random_edits(original, n, 12) for n in range(1, 200))]
    # These share only pivot 1 with their near-duplicates: a member of pivot 0, each other, and pivot 0 itself.
    texts += [
        apply_random_edits(texts[50], "a", 1),
        other,
        apply_random_edits(other, "b", 1),
        apply_random_edits(original, "c", 1),
    ]
    members_by_pivot = {
        0: range(1, 200),
        1: [0, *range(10, 100), *range(200, 204)],
        2: range(50, 150),
        3: range(90, 200),
    }
    prefix_doc_ids = []
    original_prefixes = linking._prefixes
    monkeypatch.setattr(
        linking,
        "_prefixes",
        lambda *args: prefix_doc_ids.extend(collect_sorted_rows(args[0], "id"))
        or original_prefixes(*args),
    )

    docs_df = store(literal_rows(spark, "id long, text string", enumerate(texts)))
    rows = [
        (pivot, member, True)
        for pivot, members in members_by_pivot.items()
        for member in members
    ]
    members_df = store(
        literal_rows(spark, "pivot long, id long, crowded boolean", rows)
    )
    forest_df = group_similar(
        members_df,
        lambda ids: docs_df,
        JaccardSimilarity(lambda text: F.split(text, " "), 80),
        few_outsiders,
    )
    assert collect_sorted_rows(forest_df) == [(200, 50), (202, 201), (203, 0)]
    assert prefix_doc_ids == [(doc_id,) for doc_id in range(len(texts))]


def test_groups_match_brute_force_pairwise_comparison(spark, tmp_path, no_broadcast):
    original = generate_text("original", 150)
    long_text = generate_text("long", 30_000)
    base_words = generate_text("edge", 14).split()
    chain = [generate_text("chain", 200)]
    for step in range(6):
        chain.append(apply_random_edits(chain[-1], step, 3))
    texts = [
        *EDGE_CASE_TEXTS,
        *chain[::-1],
        long_text,
        apply_random_edits(long_text, 0, 300).upper().replace("Ü", "ü"),
        *[original] * 60,
    ]
    texts += [apply_random_edits(original, n, 1 + n % 5) for n in range(80)]
    # Sharing 8 of 10 shingles puts the Jaccard similarity exactly at the threshold.
    texts += [
        " ".join(base_words),
        "\n".join(base_words[:12]),
        " ".join(base_words[3:]),
        "la " * 9,
        "la " * 500,
    ]
    rows = [(3 * index - 20, text) for index, text in enumerate(texts)]

    def build_shingles(words):
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        } - {()}

    shingle_sets = {doc_id: build_shingles(split(lower(text))) for doc_id, text in rows}
    component_ids = brute_force_components(
        shingle_sets,
        lambda a, b: meets_jaccard_threshold(shingle_sets[a], shingle_sets[b]),
    )
    rows += rows[10:13]
    expected = [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            doc_id == component_ids[doc_id],
        )
        for doc_id, _ in rows
    ]
    result_df = group_near_duplicates(
        write_documents(spark, tmp_path, [*rows, (None, original)])
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        [*expected, (None, 146, None, True)]
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark, tmp_path):
    text = generate_text(1, 100)
    rows = [
        (2, text, "en"),
        (2, text, "en"),
        (3, f"{text} more"),
        (4, None),
        (5, None),
        (None, text),
        (2, "other"),
    ]
    docs_df = write_documents(spark, tmp_path, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "lang") == [
        (None, None),
        (2, None),
        (2, "en"),
        (4, None),
        (5, None),
    ]


def test_empty_input_returns_no_groups(spark, tmp_path):
    assert group_near_duplicates(write_documents(spark, tmp_path, [])).isEmpty()


def test_query_matches_reference_sql(spark, medium):
    assert collect_sorted_rows(
        near_duplicate_documents(spark, medium)
    ) == run_duckdb_query(medium, NEAR_DUPLICATE_DOCUMENTS_SQL)
