"""Remove every word sequence that occurs more than once in a corpus, using one FM-index per shard.

Querying every document against every shard would be quadratic, so the data is sharded by content. A window's
anchor is its n-gram with the smallest hash (its minimizer), and consecutive windows that share an anchor form a
passage. Equal windows have equal anchors, so a passage is only searched in its anchor's shard, and is skipped if
that anchor is unique. Duplicate passages are indexed once, with their occurrence count.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
)

from cardfolio.llm.batches import (
    VERBATIM,
    HashedWords,
    combine_hashes,
    run_starts,
    iter_text_chunks,
)
from cardfolio.llm.fm_index import FMIndex
from cardfolio.llm.steps import evaluate_once, store, stored
from cardfolio.llm.text import document_key, extract_words
from cardfolio.operators.joins import lookup_join
from cardfolio.session import get_shuffle_partitions

_WORD_AND_SPACE_PATTERN = re.compile(rb"\S+\s*")
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_CLEANED_SCHEMA = "doc_id long, text string, n_words long, spans array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for exact substring deduplication.

    A word is removed if it lies in a ``window`` of consecutive words that also occurs at another position.
    The other fields only affect performance, never the result.

    anchor_words: Anchor length in words. Longer anchors repeat less often by chance, but produce more passages.
    shard_passages: Average passages per shard. An anchor with more is redistributed across all shards by window.
    """

    window: int = 35
    anchor_words: int = 12
    shard_passages: int = 5_000


def _extract_passages(
    batches: Iterator[pa.RecordBatch], repeats: SubstringDedupConfig
) -> Iterator[pa.RecordBatch]:
    ngram_size = min(repeats.anchor_words, repeats.window)
    ngrams_per_window = repeats.window - ngram_size + 1
    for chunk in iter_text_chunks(batches):
        words = HashedWords.split(chunk["text"], VERBATIM)
        ngram_hashes = words.ngrams(ngram_size)

        # Sliding-window minimum by doubling. The position in the low bits breaks ties towards the leftmost n-gram.
        minima = ngram_hashes >> 32 << 32 | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        width = 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step

        window_starts = np.flatnonzero(words.remaining() >= repeats.window)
        anchor_positions = minima[window_starts].astype(np.uint32)
        run_offsets = run_starts(anchor_positions)
        starts = window_starts[run_offsets]
        lengths = np.diff(run_offsets, append=len(window_starts)) + repeats.window - 1
        fingerprints = lengths.astype(np.uint64)
        for offset in range(0, repeats.window + ngrams_per_window, ngram_size):
            fingerprints = combine_hashes(
                fingerprints,
                ngram_hashes[starts + np.minimum(offset, lengths - ngram_size)],
            )

        doc_indices = words.owners()[starts]
        yield pa.record_batch(
            {
                "key": chunk["key"].take(doc_indices),
                "copies": chunk["copies"].take(doc_indices),
                "start": starts - (np.cumsum(words.counts) - words.counts)[doc_indices],
                "length": lengths,
                "anchor": ngram_hashes[anchor_positions[run_offsets]].view(np.int64),
                "fingerprint": fingerprints.view(np.int64),
            }
        )


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Build an FM-index over a shard's passages and return their repeated runs of at least ``window`` words."""
    words = pc.split_pattern(shard["text"].combine_chunks(), " ")
    lengths = words.value_lengths().to_numpy()
    token_ids = np.insert(
        words.flatten().dictionary_encode().indices.to_numpy() + 1,
        np.cumsum(lengths),
        0,
    )

    # A passage always matches itself, which only counts as a repeat if it represents multiple copies.
    min_occurrences = np.where(shard["copies"].to_numpy() > 1, 1, 2)
    match_lengths = FMIndex(token_ids).matching_statistics(
        token_ids, min_occurrences, least=window
    )
    maximal_starts = np.flatnonzero(
        (match_lengths > 0) & (match_lengths >= np.roll(match_lengths, 1))
    )
    passage_starts = np.cumsum(lengths + 1) - lengths - 1
    passage_indices = np.searchsorted(passage_starts, maximal_starts, "right") - 1
    matches = shard.select(["anchor", "fingerprint"]).take(passage_indices)
    return matches.append_column(
        "offset", [maximal_starts - passage_starts[passage_indices]]
    ).append_column("matched", [match_lengths[maximal_starts]])


@stored
def _find_shared_anchor_passages(
    texts: DataFrame, repeats: SubstringDedupConfig
) -> DataFrame:
    """Return the passages whose anchor occurs more than once."""
    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, copies long, start long, length long, anchor long, fingerprint long"
    passages = store(
        texts.mapInArrow(lambda batches: _extract_passages(batches, repeats), schema)
    )
    shared_anchors = (
        passages.groupBy("anchor")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 1")
        .select("anchor")
    )
    return lookup_join(
        passages,
        store(shared_anchors),
        "anchor",
        "left_semi",
        spread_by=["key", "start"],
    )


def _deduplicate_passages(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the ``anchor``, ``fingerprint``, ``copies`` and ``text`` of each distinct passage."""
    first_location = F.min(struct("key", "start", "length")).alias("place")
    distinct_passages = passages.groupBy("anchor", "fingerprint").agg(
        F.sum("copies").alias("copies"), first_location
    )
    passage_list = collect_list(
        struct("anchor", "fingerprint", "copies", "place.start", "place.length")
    )
    passages_by_doc = distinct_passages.groupBy("place.key").agg(
        passage_list.alias("wanted")
    )
    source_docs = (
        texts.select("key", "text").join(passages_by_doc, "key").dropDuplicates(["key"])
    )
    exploded = source_docs.select(
        "wanted", evaluate_once(extract_words(col("text"))).alias("words")
    ).select("words", inline("wanted"))
    text_expr = "array_join(slice(words, int(start) + 1, int(length)), ' ') AS text"
    return exploded.selectExpr("anchor", "fingerprint", "copies", text_expr)


@stored
def _find_repeated_runs(texts: DataFrame, repeats: SubstringDedupConfig) -> DataFrame:
    """Given (key, text, copies) rows, return (key, start, length) runs that cover all repeated windows."""
    passages = _find_shared_anchor_passages(texts, repeats)
    distinct_passages = store(_deduplicate_passages(passages, texts))
    hot_anchors = store(
        distinct_passages.groupBy("anchor")
        .count()
        .filter(col("count") > repeats.shard_passages)
    )

    num_shards = max(
        math.ceil(distinct_passages.count() / repeats.shard_passages),
        get_shuffle_partitions(texts.sparkSession),
    )
    schema = "anchor long, fingerprint long, offset long, matched long"
    matches = (
        lookup_join(
            distinct_passages,
            hot_anchors,
            "anchor",
            "left_anti",
            spread_by="fingerprint",
        )
        .withColumn("shard", pmod("anchor", lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(lambda shard: _search_shard(shard, repeats.window), schema)
    )
    if not hot_anchors.isEmpty():
        # With whole windows as anchors, each anchor has one distinct passage, so this recurses only once.
        hot_passages = lookup_join(
            distinct_passages,
            hot_anchors,
            "anchor",
            "left_semi",
            spread_by="fingerprint",
        )
        hot_passages = hot_passages.select(
            struct("anchor", "fingerprint").alias("key"), "text", "copies"
        )
        runs = _find_repeated_runs(
            hot_passages, replace(repeats, anchor_words=repeats.window)
        )
        matches = matches.union(runs.select("key.*", "start", "length"))

    occurrences = lookup_join(
        passages,
        store(matches),
        ["anchor", "fingerprint"],
        "inner",
        spread_by=["key", "start"],
    )
    return occurrences.selectExpr("key", "start + offset AS start", "matched AS length")


def _merge_runs(starts: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent runs into (start, end) spans. The runs must be sorted by start."""
    max_ends = np.maximum.accumulate(starts + lengths)
    is_span_start = np.append(True, starts[1:] > max_ends[:-1])
    return list(
        zip(
            starts[is_span_start].tolist(),
            max_ends[np.roll(is_span_start, -1)].tolist(),
        )
    )


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    words = _WORD_AND_SPACE_PATTERN.findall(text)
    for start, end in reversed(spans):
        del words[start:end]
    return b"".join(words)


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        texts = chunk["text"].cast(pa.large_binary()).to_pylist()
        spans = [
            (
                _merge_runs(*map(np.asarray, runs.values.flatten()))
                if runs.is_valid
                else []
            )
            for runs in chunk["runs"]
        ]
        cleaned_texts = [
            _remove_spans(text, doc_spans) if doc_spans else text
            for text, doc_spans in zip(texts, spans)
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
                "n_words": pa.array(
                    [len(text.split()) if text else 0 for text in texts], pa.int64()
                ),
                "spans": pa.array(spans, _SPANS_TYPE),
            }
        )


def remove_repeated_substrings(
    docs: DataFrame, repeats: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, cleaned ``text``, original word count ``n_words`` and removed ``spans``.

    Words are split on ASCII whitespace and compared without normalisation. Every occurrence is removed, including
    the first, along with each word's trailing whitespace. Spans are zero-based word ranges [``start``, ``end``).
    Null text stays null and has no words. IDs may be null or duplicated, and duplicate rows count as repeats.
    """
    texts = docs.select(
        document_key().alias("key"), "text", lit(1).cast("long").alias("copies")
    )
    sorted_runs = sort_array(collect_set(struct("start", "length")))
    runs_by_doc = (
        _find_repeated_runs(texts, repeats)
        .groupBy("key")
        .agg(sorted_runs.alias("runs"))
    )
    return (
        texts.join(runs_by_doc, "key", "left")
        .select("key.doc_id", "text", "runs")
        .mapInArrow(_remove_spans_from_batches, _CLEANED_SCHEMA)
    )
