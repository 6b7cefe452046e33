"""Queries that run each corpus operator on the full tables in a directory, returning one row per input row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, expr, length, lit, sha2

from cardfolio.llm.decontamination import MatchConfig, find_benchmark_matches
from cardfolio.llm.embeddings import VectorDedupConfig, group_near_duplicate_vectors
from cardfolio.llm.language_model import train_language_model
from cardfolio.llm.licenses import scan_licenses
from cardfolio.llm.lines import dedup_lines
from cardfolio.llm.minhash import MinHashConfig, group_near_duplicates
from cardfolio.llm.mixing import Margin, Mixture, calibrate, vocabulary_topic
from cardfolio.llm.pages.extraction import main_text
from cardfolio.llm.perplexity import score_texts
from cardfolio.llm.substrings import SubstringDedupConfig, remove_repeated_substrings
from cardfolio.llm.text import extract_words
from cardfolio.llm.toxicity import toxicity_score, train_toxicity


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the one fold out of ``num_folds`` that is held out from training."""
    return crc32(col("doc_id").cast("string")) % num_folds == 0


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 80% Jaccard similarity on four-word shingles."""
    return group_near_duplicates(
        read(spark, data_dir, "documents"), MinHashConfig(words=4, percent=80)
    )


NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i : i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a repeated 35-word window, and hash the remaining words."""
    return remove_repeated_substrings(
        read(spark, data_dir, "documents"), SubstringDedupConfig(window=35)
    ).select(
        "doc_id",
        "n_words",
        expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        sha2(array_join(extract_words(col("text")), " "), 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)) AS run
    FROM placed
), counted AS (
    SELECT *, place + 34 <= n_words AND count(*) OVER (PARTITION BY run) > 1 AS repeats FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM counted
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on the labels of an 80% split."""
    docs = read(spark, data_dir, "documents")
    model = train_toxicity(
        docs, read(spark, data_dir, "labels").filter(~_is_held_out(5))
    )
    scored_df = docs.select(
        "doc_id",
        _is_held_out(5).alias("held_out"),
        toxicity_score(docs, model).alias("score"),
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under trigram and unigram models trained on a 90% split."""
    docs = read(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~_is_held_out(10)))
    train_tokens = lit(model.totals.tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        _is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of an earlier line in the corpus."""
    return dedup_lines(read(spark, data_dir, "documents")).selectExpr(
        "*", "bigint(size(removed)) AS n_removed"
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links (same label, cosine similarity of at least 0.93) and group."""
    return group_near_duplicate_vectors(
        read(spark, data_dir, "embeddings"), VectorDedupConfig(cosine=0.93)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and the benchmark items matched.

    ``n_near_items`` counts additional items that match only when up to two inserted words are allowed.
    """
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    matches_df = find_benchmark_matches(docs, benchmark, MatchConfig(window=10, slop=2))
    return (
        matches_df.withColumn("exact", expr("filter(matches, match -> match.gaps = 0)"))
        .withColumn(
            "hit",
            expr(
                "flatten(transform(exact, match -> sequence(match.start, match.end - 1)))"
            ),
        )
        .withColumn(
            "items",
            expr(
                "sort_array(CAST(array_distinct(flatten(exact.item_ids)) AS array<string>))"
            ),
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(array_distinct(hit))) AS n_hit",
            "bigint(size(items)) AS n_items",
            "sha2(array_join(items, ','), 256) AS items_sha256",
            "size(exact) > 0 AS contaminated",
            "bigint(size(array_distinct(flatten(matches.item_ids))) - size(items)) AS n_near_items",
        )
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item, unnest(range(doc.start, doc.start + doc.width)) AS place
    FROM windows doc JOIN windows item USING (phrase) WHERE item.is_item AND NOT doc.is_item
), totals AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals USING (id) WHERE NOT is_item
"""


def balanced_mixture() -> Mixture:
    """Return a mixture that samples half the tokens and upweights underrepresented sources, languages and topics."""
    return Mixture(
        [Margin("source"), Margin("lang"), Margin(vocabulary_topic(col("text")))],
        fraction=0.5,
    )


def mixing_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated sampling probability for the balanced mixture and whether it was selected."""
    calibrated_df = calibrate(read(spark, data_dir, "documents"), balanced_mixture())
    level_exprs = ("cell[0] AS source", "cell[1] AS lang", "cell[2] AS topic")
    return calibrated_df.selectExpr(
        "doc_id", *level_exprs, "n_tokens", "probability", "selected"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, the highest Dice coefficient and the lines of every match."""
    return scan_licenses(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "sort_array(array_distinct(matches.license)) AS licenses",
        "array_max(matches.dice) AS best_dice",
        "matches",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = read(spark, data_dir, "pages").select(
        "page_id", "url", main_text(col("html")).alias("text")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))
