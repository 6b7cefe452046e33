"""Remove exact and near-duplicate lines from a corpus using MinHash over character shingles."""

from __future__ import annotations

import random
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    bit_or,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    encode,
    explode,
    expr,
    first,
    get,
    greatest,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from cardfolio.functions.hashing import DEFAULT_SEED
from cardfolio.llm.linking import JaccardSimilarity, group_similar, neighbourhoods
from cardfolio.llm.steps import let, evaluate_once, store, stored
from cardfolio.llm.text import WHITE_SPACE, WORD_PATTERN, document_key
from cardfolio.llm.union_find import assign_leaders
from cardfolio.operators.joins import lookup_join
from cardfolio.session import temporary_settings

_SIGNATURE_SPARK_CONF = {
    # Multiplying by an odd number permutes the hashes, but only if overflow wraps around.
    "spark.sql.ansi.enabled": "false",
    # Keep all lines of a partition in the fast first-level map of Spark's two-level hash aggregation.
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19",
}

# Target number of candidate lines per 64-bit bitmap word, exceeded once the bitmap reaches its maximum size.
_LINES_PER_BITMAP_WORD = 8
_MAX_BITMAP_WORDS = 1 << 21


def _encode_fixed_width(text: Column) -> Column:
    """Encode text at four bytes per character, so shingles can be sliced by offset without scanning the line."""
    return encode(make_valid_utf8(text), "UTF-32")


@dataclass(frozen=True)
class LineDedupConfig:
    """MinHash LSH settings for line deduplication.

    Lines match if their sets of ``chars``-character shingles have a Jaccard similarity of at least ``percent``.

    Shingles are hash-partitioned into ``parts``, and each part yields ``bands`` bands of ``rows`` min-hashes, so
    each shingle contributes to only a fraction of the signature. The defaults give twelve bands, with a recall
    of over 99.8% at the threshold and nearly 100% for more similar pairs.
    """

    chars: int = 8
    percent: int = 80
    parts: int = 4
    bands: int = 3
    rows: int = 4

    def offsets(self, encoded: Column) -> Column:
        return sequence(
            lit(1), greatest(length(encoded) - 4 * self.chars + 1, lit(1)), lit(4)
        )

    def shingle_at(self, encoded: Column, offset: Column) -> Column:
        return xxhash64(substring(encoded, offset, 4 * self.chars))

    def shingles(self, text: Column) -> Column:
        def hash_shingles(encoded: Column) -> Column:
            return transform(
                self.offsets(encoded), lambda offset: self.shingle_at(encoded, offset)
            )

        return let(_encode_fixed_width(text), hash_shingles)


def assign_line_buckets(lines: DataFrame, fuzzy: LineDedupConfig) -> DataFrame:
    """Assign (id, text) lines to LSH buckets and return materialized (id, bucket) rows.

    Input already partitioned by id needs no shuffle. Any extra columns are passed through.
    """
    passthrough_cols = lines.drop("text").columns
    encoded = lines.select(
        *passthrough_cols,
        evaluate_once(_encode_fixed_width(col("text"))).alias("encoded"),
    )
    with_offsets = encoded.withColumn("offset", explode(fuzzy.offsets(col("encoded"))))
    shingles = with_offsets.select(
        *passthrough_cols, fuzzy.shingle_at(col("encoded"), col("offset")).alias("hash")
    )
    rng = random.Random(DEFAULT_SEED)
    minhash_exprs = [
        f"min(hash * {rng.getrandbits(63) | 1}L)"
        for _ in range(fuzzy.bands * fuzzy.rows)
    ]
    bands = (
        f"xxhash64(part, {band}, {', '.join(minhash_exprs[band :: fuzzy.bands])})"
        for band in range(fuzzy.bands)
    )
    with temporary_settings(lines.sparkSession, _SIGNATURE_SPARK_CONF):
        parts = shingles.selectExpr(
            "*", f"(hash & 65535) % {fuzzy.parts} AS part"
        ).groupBy(*passthrough_cols, "part")
        signatures = store(
            parts.agg(
                *(expr(band).alias(f"band_{n}") for n, band in enumerate(bands))
            ).drop("part")
        )
    return signatures.unpivot(passthrough_cols, None, "band", "bucket").drop("band")


@stored
def _find_duplicate_candidates(lines: DataFrame, fuzzy: LineDedupConfig) -> DataFrame:
    """Return the ``neighbourhoods`` of the distinct lines, plus a null-pivot row per ``id`` with exact duplicates."""
    distinct_lines = lines.groupBy("id").agg(
        first("text").alias("text"), (count("*") > 1).alias("copied")
    )
    buckets = assign_line_buckets(distinct_lines, fuzzy)
    exact_duplicate_ids = buckets.filter("copied").select("id").distinct()
    return neighbourhoods(buckets.drop("copied")).unionByName(
        exact_duplicate_ids, allowMissingColumns=True
    )


def _trim_line(line: Column) -> Column:
    """Trim leading and trailing whitespace. ``btrim`` scans the whole line, so it is applied only where needed."""
    needs_trim = reduce(
        or_, (line.startswith(space) | line.endswith(space) for space in WHITE_SPACE)
    )
    return when(needs_trim, btrim(line, lit(WHITE_SPACE))).otherwise(line)


def _prefilter_lines(lines: DataFrame, candidate_ids: DataFrame) -> DataFrame:
    """Keep the lines that may be in ``candidate_ids``, a materialized (id, near) table.

    Text is retained only for possible near duplicates. A bounded-size bitmap filters the lines before
    any shuffle, with some false positives but no false negatives.
    """
    num_words = min(
        candidate_ids.count() // _LINES_PER_BITMAP_WORD + 1, _MAX_BITMAP_WORDS
    )
    word = shiftrightunsigned("id", 6) % num_words
    bit = expr("shiftleft(1L, int(id & 63))")
    masks = bit_or(bit).alias("any"), bit_or(when(col("near"), bit)).alias("near")
    joined = lines.withColumn("word", word).join(
        broadcast(candidate_ids.groupBy(word.alias("word")).agg(*masks)), "word"
    )
    text = when(bit.bitwiseAND(col("near")) != 0, col("text"))
    return joined.filter(bit.bitwiseAND(col("any")) != 0).select(
        "id", "place", text.alias("text")
    )


def _find_candidate_occurrences(lines: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return every occurrence (``place``) of each line that has an exact duplicate or a neighbour.

    ``text`` is set only for lines with a neighbour. Lines that are not candidates are never removed.
    """
    endpoints = candidates.selectExpr(
        "explode(array_compact(array(pivot, id))) AS id", "pivot IS NOT NULL AS near"
    )
    candidate_ids = store(endpoints.groupBy("id").agg(F.max("near").alias("near")))
    occurrences = _prefilter_lines(lines, candidate_ids).join(candidate_ids, "id")
    return occurrences.select(
        "id", "place", when(col("near"), col("text")).alias("text")
    )


@stored
def _find_lines_to_remove(docs: DataFrame, fuzzy: LineDedupConfig) -> DataFrame:
    """Return the ``key`` of each document with lines to remove, and their line numbers as ``removed``."""
    lines = (
        docs.select(evaluate_once(document_key()).alias("key"), "text")
        .select("key", posexplode(split("text", "\n")).alias("line", "text"))
        .withColumn("text", evaluate_once(_trim_line(col("text"))))
        .filter("text != ''")
        .select(
            xxhash64("text").alias("id"), struct("key", "line").alias("place"), "text"
        )
    )
    candidates = _find_duplicate_candidates(lines, fuzzy)
    occurrences = store(_find_candidate_occurrences(lines, candidates))
    exact_groups = store(
        occurrences.groupBy("id").agg(
            F.min("place").alias("first"), count("*").alias("copies")
        )
    )

    def fetch_texts(ids: DataFrame) -> DataFrame:
        return (
            occurrences.select("id", "text")
            .dropna()
            .dropDuplicates(["id"])
            .join(ids, "id")
        )

    forest = group_similar(
        candidates.filter("pivot IS NOT NULL"),
        fetch_texts,
        JaccardSimilarity(fuzzy.shingles, fuzzy.percent),
    )
    leaders = store(assign_leaders(exact_groups, forest).select("id", "leader"))
    duplicates = (
        lookup_join(occurrences, leaders, "id", "inner", spread_by="place")
        .filter("place != leader")
        .select("place.*")
    )
    return duplicates.groupBy("key").agg(
        sort_array(collect_set("line")).alias("removed")
    )


def _rewrite_documents(docs: DataFrame, fuzzy: LineDedupConfig) -> DataFrame:
    """Return each input ``row`` as a struct, with the ``removed`` line numbers and the deduplicated ``text``."""

    def join_retained_lines(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), col("removed")
        )
        return array_join(
            transform(retained_indices, lambda index: get(lines, index)), "\n"
        )

    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("row"))
    deduplicated_text = let(split("row.text", "\n"), join_retained_lines)
    return keyed_docs.join(_find_lines_to_remove(docs, fuzzy), "key", "left").select(
        "row",
        when(col("removed").isNull(), col("row.text"))
        .otherwise(deduplicated_text)
        .alias("text"),
        coalesce("removed", array()).alias("removed"),
    )


def dedup_lines(
    docs: DataFrame, fuzzy: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, original ``n_lines`` and ``removed`` line numbers.

    Lines are split on line feeds, numbered from 0 and trimmed before comparison; exact duplicates are identified
    by a 64-bit hash. Each connected component keeps its first line, ordered by id (nulls first) and line number.
    Blank lines are always kept, and a null text stays null with zero lines. Rows with the same id and text are
    treated as one document and get the same result.
    """
    n_lines = coalesce(array_size(split("row.text", "\n")), lit(0)).cast("long")
    return _rewrite_documents(docs, fuzzy).select(
        "row.doc_id", "text", n_lines.alias("n_lines"), "removed"
    )


def drop_duplicate_lines(
    docs: DataFrame, fuzzy: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Deduplicate text as in ``dedup_lines``, preserving all columns and dropping rows that lose all their words."""
    rewritten = _rewrite_documents(docs, fuzzy).filter(
        (size("removed") == 0) | col("text").rlike(WORD_PATTERN)
    )
    return rewritten.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")
