"""Detect near-duplicate documents using SuperMinHash (Ertl, 2017), LSH banding, exact verification and union-find."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    first,
    monotonically_increasing_id,
    struct,
)

from cardfolio.llm.batches import (
    CHUNK_ROW_BITS,
    LOWER_CASE,
    HashedWords,
    combine_hashes,
    to_list_array,
    run_starts,
    iter_text_chunks,
)
from cardfolio.llm.linking import JaccardSimilarity, group_similar, neighbourhoods
from cardfolio.llm.steps import let, store, stored
from cardfolio.llm.text import (
    KEY_TYPE,
    document_key,
    lower_ascii,
    word_ngrams,
    extract_words,
)
from cardfolio.llm.union_find import assign_leaders
from cardfolio.operators.joins import lookup_join

_SIGNATURE_SCHEMA = (
    f"key {KEY_TYPE}, n_shingles long, fingerprint array<long>, buckets array<long>"
)
_EMPTY_SLOT = np.iinfo(np.uint64).max
_FRACTION_BITS = 40
# With many bands, a document falls into many small neighbourhoods, each of which would explode its shingles again.
_MAX_PAIRWISE_OUTSIDERS = 64


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings for document deduplication.

    Documents match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``.

    A pair with similarity s shares no bucket with a probability of about (1 - s ** rows) ** bands.
    With the defaults, this false negative rate is one in twenty million at the threshold.
    """

    words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 4

    def shingles(self, text: Column) -> Column:
        return let(
            extract_words(lower_ascii(text)),
            lambda words: word_ngrams(words, self.words),
        )


def super_minhash(
    elements: np.ndarray, set_ids: np.ndarray, num_sets: int, num_slots: int
) -> np.ndarray:
    """Compute signatures of ``num_slots`` values for a batch of sets, given hashed elements and their set indices.

    Each element visits the slots in its own random order, and each slot keeps the minimum of rank plus a random
    fraction. An element ranks first in only one slot, which gives lower variance than independent hashes.
    A set terminates early once all its slots are filled, since later ranks are larger; large sets need one pass.
    """
    signatures = np.full((num_sets, num_slots), _EMPTY_SLOT, np.uint64)

    def sample_swaps_and_values(rank: int) -> tuple[np.ndarray, np.ndarray]:
        random_bits = combine_hashes(elements, rank)
        swap_index = rank + (
            (random_bits >> _FRACTION_BITS) * (num_slots - rank)
            >> (64 - _FRACTION_BITS)
        )
        return swap_index.view(np.int64), rank << _FRACTION_BITS | random_bits & (
            (1 << _FRACTION_BITS) - 1
        )

    def update_signatures(slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        np.minimum.at(signatures.reshape(-1), set_ids * num_slots + slots, values)
        return (signatures.max(axis=1) == _EMPTY_SLOT)[set_ids]

    swap_indices, values = sample_swaps_and_values(0)
    is_active = update_signatures(swap_indices, values)
    elements, set_ids = elements[is_active], set_ids[is_active]

    # Only elements that are still active need Fisher-Yates shuffle state.
    rows = np.arange(len(elements))
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), (len(elements), 1)
    )
    permutations[rows, swap_indices[is_active]] = 0
    for rank in range(1, num_slots):
        if not len(rows):
            break
        swap_indices, values = sample_swaps_and_values(rank)
        slots, permutations[rows, swap_indices] = (
            permutations[rows, swap_indices],
            permutations[rows, rank],
        )
        is_active = update_signatures(slots, values)
        elements, set_ids, rows = (
            elements[is_active],
            set_ids[is_active],
            rows[is_active],
        )
    return signatures


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text in a chunk, and the text index of each hash."""
    words = HashedWords.split(texts, LOWER_CASE)
    text_ids = words.owners()
    is_start = words.remaining() >= np.minimum(words.counts, width)[text_ids]
    hash_bits = 64 - CHUNK_ROW_BITS
    packed = np.sort(
        text_ids[is_start].astype(np.uint64) << hash_bits
        | words.ngrams(width)[is_start] >> CHUNK_ROW_BITS
    )
    packed = packed[run_starts(packed)]
    return packed & ((1 << hash_bits) - 1), (packed >> hash_bits).view(np.int64)


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], near: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        num_texts = len(chunk)
        shingles, text_ids = _shingle_sets(chunk["text"], near.words)
        fingerprints = np.zeros((2, num_texts), np.uint64)
        for half, seed in zip(fingerprints, (1 << 32, 2 << 32)):
            np.add.at(half, text_ids, combine_hashes(shingles, seed))

        signatures = super_minhash(
            shingles, text_ids, num_texts, near.bands * near.rows
        )
        buckets = np.arange(near.bands, dtype=np.uint64)
        for row in range(near.rows):
            buckets = combine_hashes(buckets, signatures[:, row :: near.rows])
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "n_shingles": np.bincount(text_ids, minlength=num_texts),
                "fingerprint": to_list_array(
                    fingerprints.T.ravel().view(np.int64), np.full(num_texts, 2)
                ),
                "buckets": to_list_array(
                    buckets.ravel().view(np.int64), np.full(num_texts, near.bands)
                ),
            }
        )


@stored
def _cluster_documents(docs: DataFrame, near: MinHashConfig) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and the key of its group's ``leader``."""
    texts = docs.select(document_key().alias("key"), "text")
    signatures = store(
        texts.mapInArrow(
            lambda batches: _compute_signatures(batches, near), _SIGNATURE_SCHEMA
        )
    )
    # Collapse identical shingle sets, identified by a 128-bit fingerprint, into a single row.
    exact_groups = store(
        signatures.filter("n_shingles > 0 AND key.doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            F.min("key").alias("first"),
            count("*").alias("copies"),
            first("buckets").alias("buckets"),
        )
        .withColumn("id", monotonically_increasing_id())
    )

    def fetch_texts(ids: DataFrame) -> DataFrame:
        representatives = exact_groups.join(ids, "id").selectExpr("id", "first AS key")
        return (
            texts.join(representatives, "key")
            .dropDuplicates(["key"])
            .select("id", "text")
        )

    members = neighbourhoods(
        exact_groups.select("id", explode("buckets").alias("bucket"))
    )
    forest = group_similar(
        members,
        fetch_texts,
        JaccardSimilarity(near.shingles, near.percent),
        _MAX_PAIRWISE_OUTSIDERS,
    )
    leaders = store(
        assign_leaders(exact_groups, forest).select("fingerprint", "leader")
    )
    leader_expr = "if(key.doc_id IS NULL, key, coalesce(leader, key)) AS leader"
    return lookup_join(signatures, leaders, "fingerprint", spread_by="key").selectExpr(
        "key", "n_shingles", leader_expr
    )


def group_near_duplicates(
    docs: DataFrame, near: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its component) and ``kept``.

    Words are split on ASCII whitespace with A to Z lowercased, and a text shorter than the shingle width
    is a single shingle. A row with no words, a null text or a null id matches nothing and is kept. Each row
    is evaluated on its own text, so duplicate rows get the same result.
    """
    return _cluster_documents(docs, near).selectExpr(
        "key.doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "key.doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, near: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row per ``group_near_duplicates`` group, with all its columns. Repeated rows are also deduplicated."""
    duplicate_keys = (
        _cluster_documents(docs, near).filter("key != leader").select("key")
    )
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("row"))
    return (
        keyed_docs.join(duplicate_keys, "key", "left_anti")
        .dropDuplicates(["key"])
        .select("row.*")
    )
