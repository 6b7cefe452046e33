"""Test the log-frequency Bloom filter and the language model against exact counts."""

import math
import random
import zlib
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from cardfolio.llm import perplexity
from cardfolio.llm.bloom import Codebook, build_filter, lookup_levels
from cardfolio.llm.language_model import (
    LanguageModelConfig,
    TokenizedChunk,
    argsort_with_run_starts,
    train_language_model,
)
from cardfolio.llm.perplexity import score_texts
from cardfolio.llm.queries import language_model_scores, read
from cardfolio.llm.steps import store
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_documents,
    lower,
    generate_text,
    split,
)
from tests.support import assert_same_rows, collect_sorted_rows


def tokens(text):
    return [*split(lower(text)), None]


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    codebook = Codebook(1.5)
    keys = rng.integers(2**64, size=40_000, dtype=np.uint64)
    counts = np.append(rng.zipf(1.6, 20_000), np.zeros(20_000, int))
    levels = codebook.levels(counts)
    assert (np.abs(codebook.counts(levels) - counts) <= 0.23 * counts).all()

    bloom_filter = build_filter(keys, levels, 12)
    errors = (
        lookup_levels(
            bloom_filter,
            keys,
            np.zeros(len(keys), int),
            np.full(len(keys), len(bloom_filter)),
        )
        - levels
    )
    assert (
        errors.min() == 0
        and (errors > 0).mean() < 0.015
        and (errors > 1).mean() < 0.001
    )


@pytest.mark.parametrize("limit", [50, 2**20, 2**64])
def test_sorts_keys_even_if_only_low_bits_differ(limit):
    keys = np.tile(
        np.random.default_rng(0).integers(limit, size=2_000, dtype=np.uint64), 2
    )
    order, run_starts = argsort_with_run_starts(keys)
    assert keys[order].tolist() == sorted(keys) and keys[
        order[run_starts]
    ].tolist() == sorted(set(keys))


def test_baseline_is_exact_and_model_outperforms_it_on_held_out_text(spark, medium):
    tokens_by_id = {
        doc_id: tokens(text)
        for doc_id, text in collect_sorted_rows(
            read(spark, medium, "documents"), "doc_id", "text"
        )
    }
    held_out_ids = {
        doc_id for doc_id in tokens_by_id if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token
        for doc_id in tokens_by_id.keys() - held_out_ids
        for token in tokens_by_id[doc_id]
    )
    total = counts.total()
    smoothing_mass = 0.1 * (len(counts) + 1)

    def build_expected_row(doc_id, doc_tokens):
        baseline = sum(
            math.log10((counts[token] + 0.1) / (total + smoothing_mass))
            for token in doc_tokens
        )
        return (
            doc_id,
            doc_id in held_out_ids,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
            baseline,
        )

    rows = collect_sorted_rows(language_model_scores(spark, medium))
    assert_same_rows(
        [row[:-1] for row in rows],
        [build_expected_row(*entry) for entry in tokens_by_id.items()],
    )
    assert (
        np.mean(
            [
                score > baseline
                for doc_id, *_, baseline, score in rows
                if doc_id in held_out_ids
            ]
        )
        > 0.9
    )


def test_scores_match_smoothing_formula_with_and_without_broadcast(spark, tmp_path):
    rng = random.Random(0)
    vocabulary = generate_text(0, 12).split()
    texts = [
        " ".join(rng.choices(vocabulary, range(1, 13), k=n % 40)) for n in range(300)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "La " * 400_000]),
        (None, texts[9]),
        (7, texts[7]),
    ]
    config = LanguageModelConfig(base=1.01, bits_per_entry=64)
    docs_df = write_documents(
        spark, tmp_path, [*rows, (-1, f"{texts[30]} unseen {texts[20]}")]
    )
    model = train_language_model(docs_df.filter("NOT doc_id <=> -1"), config)

    def extract_ngrams(text):
        padded = [None, *tokens(text)]
        return [
            tuple(padded[max(end - 3, 0) : end]) for end in range(2, len(padded) + 1)
        ]

    counts = Counter(
        ngram[start:]
        for _, text in rows
        for ngram in extract_ngrams(text)
        for start in range(len(ngram))
    )
    discounted_counts = Counter(
        {
            ngram: count if len(ngram) == 1 else count - 0.75
            for ngram, count in counts.items()
        }
    )
    mass_by_context = Counter()
    for ngram, count in discounted_counts.items():
        mass_by_context[ngram[:-1]] += count

    def compute_probability(ngram):
        context_count = counts[ngram[:-1]]
        mass = mass_by_context[ngram[:-1]]
        if len(ngram) == 1:
            return (discounted_counts[ngram] + 0.1) / (
                mass + 0.1 * (model.totals.vocabulary + 1)
            )
        backoff_mass = config.prior + max(context_count - mass, 0.15 * context_count)
        return (
            discounted_counts[ngram] + backoff_mass * compute_probability(ngram[1:])
        ) / (mass + backoff_mass)

    scores = collect_sorted_rows(score_texts(docs_df, model))
    assert len(scores) == len(rows) + 1 and scores == collect_sorted_rows(
        score_texts(docs_df, model, max_broadcast_bytes=0)
    )
    text_by_id = dict(collect_sorted_rows(docs_df, "doc_id", "text"))
    for doc_id, *_, score in scores:
        expected = sum(
            freq * math.log10(compute_probability(ngram))
            for ngram, freq in Counter(extract_ngrams(text_by_id[doc_id])).items()
        )
        assert score == pytest.approx(
            expected, abs=0.005 * len(tokens(text_by_id[doc_id]))
        )


def test_rare_ngrams_score_higher_than_unseen_ngrams(spark, tmp_path):
    seen_once = generate_text(1, 200)
    seen_twice = generate_text(2, 200)
    unseen = " ".join(reversed(seen_once.split()))
    docs_df = write_documents(
        spark,
        tmp_path,
        enumerate(
            [unseen, seen_once, seen_twice, seen_twice, generate_text(3, 20_000)]
        ),
    )
    model = train_language_model(docs_df.filter("doc_id > 0"))
    per_token_scores = [
        score / count
        for _, count, *_, score in collect_sorted_rows(score_texts(docs_df, model))
    ]
    assert per_token_scores[0] < -4
    for freq in (1, 2):
        probability = (freq + 0.1) / (
            model.totals.tokens + 0.1 * (model.totals.vocabulary + 1)
        )
        for _ in ("bigram", "trigram"):
            probability = (freq - 0.75 + 50.75 * probability) / (freq + 50)
        assert per_token_scores[freq] == pytest.approx(
            math.log10(probability), abs=0.02
        )


def test_only_vocabulary_is_broadcast_and_higher_order_lookup_results_are_compact(
    spark, tmp_path
):
    words = random.Random(0).choices([f"w{i}" for i in range(300)], k=50_000)
    docs_df = write_documents(spark, tmp_path, [(1, " ".join(words))])
    model = train_language_model(docs_df)
    sc = spark.sparkContext
    lookup_results = []

    def capture_lookup_results(df):
        stored_df = store(df)
        if "answers" in stored_df.columns:
            lookup_results.extend(stored_df.collect())
        return stored_df

    with (
        mock.patch.object(sc, "broadcast", wraps=sc.broadcast) as broadcast_spy,
        mock.patch.object(perplexity, "store", capture_lookup_results),
    ):
        assert collect_sorted_rows(
            score_texts(docs_df, model), "n_tokens", "n_known"
        ) == [(50_001, 50_001)]
    assert (
        sum(call.args[0]["bits"].nbytes for call in broadcast_spy.call_args_list)
        < 20_000
    )
    for order, bytes_per_ngram in ((2, 2), (3, 1)):
        num_distinct = len(
            set(TokenizedChunk(pa.array([" ".join(words)])).hashes(order))
        )
        assert [len(row.answers) for row in lookup_results if row.order == order] == [
            bytes_per_ngram * num_distinct
        ]


def test_rejects_discount_that_zeroes_ngram_counts():
    with pytest.raises(ValueError, match="below 1"):
        LanguageModelConfig(discount=1)


@pytest.mark.parametrize("limit", [-1, 1 << 20], ids=["shuffled", "broadcast"])
def test_empty_model_scores_zero_and_empty_input_returns_no_scores(
    spark, tmp_path, limit
):
    docs_df = write_documents(spark, tmp_path, [(1, None), (2, "a b")])
    model = train_language_model(docs_df.limit(0))
    assert collect_sorted_rows(score_texts(docs_df, model, limit)) == [
        (1, 1, 0, 0.0, 0.0),
        (2, 3, 0, 0.0, 0.0),
    ]
    assert score_texts(docs_df.limit(0), model, limit).isEmpty()
