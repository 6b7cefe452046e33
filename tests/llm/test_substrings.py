"""Tests for the FM-index and substring deduplication against brute-force window counts."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardfolio.llm.fm_index import FMIndex, WaveletTree
from cardfolio.llm.queries import REPEATED_PASSAGES_SQL, repeated_passages
from cardfolio.llm.substrings import SubstringDedupConfig, remove_repeated_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_documents,
    apply_random_edits,
    generate_text,
    split,
    run_duckdb_query,
)
from tests.support import sort_rows, collect_sorted_rows


def sequences(alphabet_size):
    return st.lists(
        st.lists(st.integers(1, alphabet_size), min_size=1, max_size=14),
        min_size=1,
        max_size=6,
    )


def concat_with_separators(symbol_sequences):
    return np.array(
        [symbol for sequence in symbol_sequences for symbol in (*sequence, 0)]
    )


def test_wavelet_tree_ranks_match_brute_force_counts():
    symbols = np.random.default_rng(0).integers(37, size=256)
    query_symbols, positions = np.indices((37, 257)).reshape(2, -1)
    expected = [
        (symbols < symbol).sum() + (symbols[:end] == symbol).sum()
        for symbol, end in zip(query_symbols, positions)
    ]
    assert (
        WaveletTree(symbols).sorted_rank(query_symbols, positions).tolist() == expected
    )


@settings(deadline=None, derandomize=True, database=None)
@given(sequences(3), sequences(5), st.integers(1, 3), st.integers(1, 4))
def test_matching_statistics_equal_brute_force_search(
    corpus, extra_queries, min_occurrences, min_length
):
    def find_longest_match_length(query):
        def count_occurrences(pattern):
            return sum(
                text[start : start + len(pattern)] == pattern
                for text in corpus
                for start in range(len(text))
            )

        return max(
            (
                n
                for n in range(min_length, len(query) + 1)
                if count_occurrences(query[:n]) >= min_occurrences
            ),
            default=0,
        )

    queries = corpus + extra_queries
    actual = FMIndex(concat_with_separators(corpus)).matching_statistics(
        concat_with_separators(queries),
        np.full(len(queries), min_occurrences),
        min_length,
    )
    assert actual.tolist() == [
        find_longest_match_length(query[start:])
        for query in queries
        for start in range(len(query) + 1)
    ]


@pytest.mark.parametrize(
    "repeats",
    [
        SubstringDedupConfig(),
        SubstringDedupConfig(window=9, anchor_words=3, shard_passages=20),
    ],
    ids=["roomy", "crowded"],
)
def test_removes_exactly_the_words_in_repeated_windows(
    spark, tmp_path, no_broadcast, repeats
):
    window_size = repeats.window
    long_text = generate_text("long", 30_000)
    passage = generate_text("passage", window_size)
    short_passage = generate_text("short", window_size - 1)
    repeated_passage = generate_text("twice", window_size + 2)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(long_text, 1, 700),
        f"{repeated_passage} between {repeated_passage}",
        passage.upper(),
    ]
    texts += ["la " * window_size, "lo " * (window_size + 1), "a b " * 400]
    texts += [
        f"{generate_text(n, n % 50)}\n{passage if n % 2 else short_passage}\t{generate_text(-n - 0.5, n % 7)}"
        for n in range(150)
    ]
    rows = [
        *enumerate(texts),
        (None, f"{passage} x"),
        (900, generate_text(900, 50)),
        (900, generate_text(900, 50)),
        (900, "other"),
    ]

    def build_windows(words):
        return [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    window_counts = Counter(
        window for _, text in rows for window in build_windows(split(text))
    )

    def build_expected_row(doc_id, words):
        removed_positions = {
            start + n
            for start, window in enumerate(build_windows(words))
            if window_counts[window] > 1
            for n in range(window_size)
        }
        return (
            doc_id,
            len(words),
            [word for n, word in enumerate(words) if n not in removed_positions],
            sorted(removed_positions),
        )

    result = remove_repeated_substrings(
        write_documents(spark, tmp_path, rows), repeats
    ).collect()
    actual = [
        (doc_id, word_count, split(text), [n for span in spans for n in range(*span)])
        for doc_id, text, word_count, spans in result
    ]
    assert sort_rows(actual) == sort_rows(
        build_expected_row(doc_id, split(text)) for doc_id, text in rows
    )
    assert {(row.doc_id, row.text) for row in result if not row.spans} <= set(rows)


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert remove_repeated_substrings(write_documents(spark, tmp_path, [])).isEmpty()


def test_query_matches_reference_sql(spark, medium):
    assert collect_sorted_rows(repeated_passages(spark, medium)) == run_duckdb_query(
        medium, REPEATED_PASSAGES_SQL
    )
