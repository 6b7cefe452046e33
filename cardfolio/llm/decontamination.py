"""Detect benchmark contamination in training text using a positional inverted index."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    get,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cardfolio.llm.steps import let, evaluate_once, store, stored
from cardfolio.llm.text import lower_ascii, word_ngrams, extract_words
from cardfolio.operators.joins import lookup_join

# Matches runs of letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Join posting lists on position buckets of this size, so a word repeated throughout a text does not blow up the join.
_POSITION_BUCKET_SIZE = 64


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index with ``postings`` (term, doc, position) for every word and a ``lexicon`` (term, frequency).

    Postings are partitioned by document and sorted by term within each file, so building them needs no
    shuffle and frequent words do not cause skew. Terms are word hashes.
    """

    postings: DataFrame
    lexicon: DataFrame


@dataclass(frozen=True)
class MatchConfig:
    """Phrase matching settings.

    window: Number of consecutive words of a benchmark item to match. Shorter items are matched in full.
    slop: Maximum total number of extra words allowed between them. 0 matches exact phrases only.
    lists: Number of posting lists to intersect, rarest first, before verifying against the text.
    """

    window: int = 10
    slop: int = 0
    lists: int = 2


def _doc_key() -> Column:
    """Return the document join key. Collisions only add candidates, since matches are verified against the text."""
    return coalesce(col("doc_id").cast("long"), xxhash64("text")).alias("doc")


def build_index(docs: DataFrame) -> PositionalIndex:
    """Index every word of ``text``, lowercasing ASCII letters. The index can be reused across benchmarks."""
    words = docs.select(
        _doc_key(),
        posexplode(extract_words(col("text"), _WORD_PATTERN)).alias("position", "word"),
    )
    terms = words.select(
        xxhash64(lower_ascii(col("word"))).alias("term"), "doc", "position"
    )
    postings = store(terms.sortWithinPartitions("term"))
    return PositionalIndex(
        postings, store(postings.groupBy("term").agg(count("*").alias("frequency")))
    )


def _extract_phrases(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each distinct n-gram's ``phrase_id``, its words as ``phrase`` and the ``item_ids`` containing it."""
    items = benchmark.select(
        "item_id",
        evaluate_once(extract_words(lower_ascii(col("text")), _WORD_PATTERN)).alias(
            "words"
        ),
    )
    return (
        items.select(
            "item_id", explode(word_ngrams(col("words"), ngram_size)).alias("joined")
        )
        .groupBy("joined")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .select(
            xxhash64("joined").alias("phrase_id"),
            split("joined", " ").alias("phrase"),
            "item_ids",
        )
    )


def _select_rarest_terms(
    phrases: DataFrame, lexicon: DataFrame, num_terms: int
) -> DataFrame:
    """Select each phrase's ``rarest`` terms and their offsets, dropping phrases with a word not in the corpus."""
    terms = phrases.select("phrase_id", posexplode("phrase").alias("offset", "word"))
    term_frequencies = terms.withColumn("term", xxhash64("word")).join(
        lexicon, "term", "left"
    )
    sorted_terms = sort_array(collect_list(struct("frequency", "offset", "term")))
    rarest_terms = term_frequencies.groupBy("phrase_id").agg(
        F.slice(sorted_terms, 1, num_terms).alias("rarest")
    )
    return rarest_terms.filter("rarest[0].frequency IS NOT NULL")


def _intersect_postings(
    postings: DataFrame, rarest_terms: DataFrame, search: MatchConfig
) -> DataFrame:
    """Return (doc, phrase_id, start) wherever a phrase's rarest terms occur within ``slop`` of their offsets."""
    anchor_terms = rarest_terms.withColumn("term", expr("rarest[0].term"))
    hits = lookup_join(postings, anchor_terms, "term", "inner", spread_by="doc")
    hits = hits.selectExpr(
        "doc", "phrase_id", "rarest", "position - rarest[0].offset AS start"
    )
    for rank in range(1, search.lists):
        probe = expr(f"rarest[least({rank}, size(rarest) - 1)]")
        terms = store(rarest_terms.select(probe["term"].alias("term")).distinct())
        term_postings = lookup_join(
            postings, terms, "term", "left_semi", spread_by="doc"
        ).toDF("term", "listed_doc", "position")
        expected_pos = col("start") + probe["offset"]
        buckets = sequence(
            *(
                floor((expected_pos + shift) / _POSITION_BUCKET_SIZE)
                for shift in (-search.slop, search.slop)
            )
        )
        join_conditions = [
            col("listed_doc") == col("doc"),
            col("term") == col("wanted"),
            floor(col("position") / _POSITION_BUCKET_SIZE) == col("stretch"),
            F.abs(col("position") - col("expected")) <= search.slop,
        ]
        hits = hits.withColumns(
            {
                "wanted": probe["term"],
                "expected": expected_pos,
                "stretch": explode(buckets),
            }
        )
        hits = hits.join(term_postings, join_conditions, "left_semi")
    return hits.select("doc", "phrase_id", "start")


@stored
def _find_candidates(
    benchmark: DataFrame, index: PositionalIndex, search: MatchConfig
) -> DataFrame:
    """Return the ``candidates`` (start, phrase, item_ids) to verify against the text of each ``doc``."""
    phrases = store(_extract_phrases(benchmark, search.window))
    rarest_terms = store(_select_rarest_terms(phrases, index.lexicon, search.lists))
    hits = _intersect_postings(index.postings, rarest_terms, search)
    starts = hits.withColumn(
        "start", explode(sequence(col("start") - search.slop, "start"))
    ).distinct()
    candidates = collect_list(struct("start", "phrase", "item_ids"))
    return (
        starts.join(phrases, "phrase_id")
        .groupBy("doc")
        .agg(candidates.alias("candidates"))
    )


def _verify_candidates(words: Column, candidates: Column, slop: int) -> Column:
    """Keep candidates whose words appear in order from their start, with at most ``slop`` extra words between."""

    def advance_past_word(position: Column, word: Column) -> Column:
        allowed_positions = (position + gap for gap in range(slop + 1))
        return coalesce(
            *(when(get(words, pos) == word, pos + 1) for pos in allowed_positions)
        )

    def match_candidate(candidate: Column) -> Column:
        start = candidate["start"]
        phrase = candidate["phrase"]
        return aggregate(
            phrase,
            when(get(words, start) == phrase[0], start),
            advance_past_word,
            lambda end: struct(
                start.alias("start"),
                end.alias("end"),
                (end - start - size(phrase)).alias("gaps"),
                candidate["item_ids"].alias("item_ids"),
            ),
        )

    return sort_array(
        F.filter(
            transform(candidates, match_candidate), lambda match: match["gaps"] <= slop
        )
    )


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    search: MatchConfig,
    index: PositionalIndex | None,
) -> DataFrame:
    """Return each input row as a ``row`` struct alongside its ``matches``."""
    candidates = _find_candidates(benchmark, index or build_index(docs), search)
    joined = docs.select(_doc_key(), struct("*").alias("row")).join(
        candidates, "doc", "left"
    )
    words = when(
        col("candidates").isNotNull(),
        extract_words(lower_ascii(col("row.text")), _WORD_PATTERN),
    )
    matches = let(
        words, lambda tokens: _verify_candidates(tokens, col("candidates"), search.slop)
    )
    return joined.select("row", coalesce(matches, array()).alias("matches"))


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    search: MatchConfig = MatchConfig(),
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and ``matches`` against a benchmark of (item_id, text) rows.

    A match contains its zero-based word range from ``start`` to ``end`` (exclusive), the number of extra
    words in it as ``gaps`` (0 for an exact phrase) and the ``item_ids`` that contain the phrase. Pass a
    prebuilt ``index`` of these documents to reuse it.

    Each row is matched on its own text, even if its ID is null or duplicated. Null and empty texts match
    nothing, in documents or in the benchmark. An item with a null ID matches but is omitted from ``item_ids``.
    """
    n_words = size(extract_words(col("row.text"), _WORD_PATTERN)).cast("long")
    return _with_matches(docs, benchmark, search, index).select(
        "row.doc_id", n_words.alias("n_words"), "matches"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows in which ``find_benchmark_matches`` finds a match, preserving all input columns."""
    return (
        _with_matches(docs, benchmark, search, None)
        .filter("size(matches) = 0")
        .select("row.*")
    )
