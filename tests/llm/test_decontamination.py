"""Test phrase and proximity matching against a brute-force sliding-window search."""

import random

import pytest

from cardfolio.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_benchmark_matches,
)
from cardfolio.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination
from cardfolio.sources.tables import literal_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_documents,
    lower,
    generate_text,
    run_duckdb_query,
)
from tests.support import sort_rows, collect_sorted_rows

BENCHMARK_SCHEMA = "item_id long, text string"


def split_into_words(text):
    return "".join(
        char if char.isalnum() or not char.isascii() else " " for char in lower(text)
    ).split(" ")


def expected_row(doc_id, text, items, config):
    words = list(filter(None, split_into_words(text)))
    item_ids_by_phrase = {}
    matches = []
    for item_id, item_text in items:
        item_words = list(filter(None, split_into_words(item_text)))
        for start in range(
            max(len(item_words) - config.window + 1, 1) if item_words else 0
        ):
            item_ids_by_phrase.setdefault(
                tuple(item_words[start : start + config.window]), set()
            ).add(item_id)
    for phrase, item_ids in item_ids_by_phrase.items():
        for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
            window_iter = iter(
                enumerate(words[start : start + len(phrase) + config.slop], start + 1)
            )
            ends = [
                next((end for end, word in window_iter if word == term), None)
                for term in phrase
            ]
            if ends[-1]:
                matches.append(
                    (
                        start,
                        ends[-1],
                        ends[-1] - start - len(phrase),
                        sorted(item_ids - {None}),
                    )
                )
    return doc_id, len(words), sorted(matches)


@pytest.mark.parametrize(
    "search",
    [MatchConfig(), MatchConfig(window=5, slop=2, lists=3)],
    ids=["phrase", "proximity"],
)
def test_results_match_brute_force_search(
    spark, tmp_path, native, no_broadcast, search
):
    rng = random.Random(0)
    question = generate_text("question", 14)
    items = [
        (1, question),
        (10, question),
        (2, "É é"),
        (3, "One!"),
        (4, None),
        (5, "?"),
        (None, "x"),
        (1, "la " * 12),
    ]
    items += [(6, "a b a c b b a c c a b"), (7, f"{question} nowhere")]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(1, 30_000)} {question.title()}",
        question.replace(" ", " - ", 6),
        "la " * 300,
        "É é",
    ]
    texts += [
        f"{generate_text(n, 55 + n)} {question.replace(' ', ' gap ', n % 4)}"
        for n in range(12)
    ]
    texts += [" ".join(rng.choices("abcd", k=80)) for _ in range(20)]
    rows = [*enumerate(texts), (None, question), (11, texts[11]), (11, "clean")]

    matches_df = find_benchmark_matches(
        write_documents(spark, tmp_path, rows),
        literal_rows(spark, BENCHMARK_SCHEMA, items),
        search,
    )
    assert collect_sorted_rows(matches_df) == sort_rows(
        expected_row(*row, items, search) for row in rows
    )


def test_drop_contaminated_preserves_clean_rows_and_columns(spark, tmp_path):
    rows = [
        (1, "Say: the answer."),
        (1, "the other answer"),
        (2, None),
        (None, "THE ANSWER"),
    ]
    docs_df = write_documents(spark, tmp_path, rows)
    clean_df = drop_contaminated(
        docs_df, literal_rows(spark, BENCHMARK_SCHEMA, [(1, "the answer")])
    )
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (1, "the other answer"),
        (2, None),
    ]


def test_handles_empty_documents_or_benchmark(spark, tmp_path):
    docs_df = write_documents(spark, tmp_path, [(1, "a b")])
    benchmark_df = literal_rows(spark, BENCHMARK_SCHEMA, [(1, "a")])
    assert collect_sorted_rows(
        find_benchmark_matches(docs_df, benchmark_df.limit(0))
    ) == [(1, 2, [])]
    assert find_benchmark_matches(docs_df.limit(0), benchmark_df).isEmpty()


def test_query_matches_reference_sql(spark, medium):
    result_df = benchmark_contamination(spark, medium).drop("n_near_items")
    assert collect_sorted_rows(result_df) == run_duckdb_query(
        medium, BENCHMARK_CONTAMINATION_SQL
    )
