"""An n-gram language model that stores its counts in log-frequency Bloom filters.

Smoothing is interpolated absolute discounting. With e the discounted count of an n-gram, E the sum of e over
the n-grams of its context (the context's mass) and R the mass reserved for backoff,

    P(word | context) = (e + R * P(word | shorter context)) / (E + R).

Every n-gram is stored with its undiscounted count, and the discount is applied at scoring time. The mass is derived
from the context's count and its repeat count, the sum of count - 1 over its n-grams: their difference is the number
of distinct n-grams. Most contexts have no repeats, and so need no second entry.

N-grams are identified by 64-bit keys, the order followed by a hash. Each order's keys are range-partitioned into
shards, whose number grows with the corpus, and one task aggregates each shard and builds its filter. Keys are
packed into arrays for the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from cardfolio.llm.batches import (
    LOWER_CASE,
    HashedWords,
    combine_hashes,
    positions_within,
    run_starts,
    iter_text_chunks,
)
from cardfolio.llm.bloom import Codebook, build_filter
from cardfolio.llm.steps import store, stored
from cardfolio.operators.joins import union_all

SHARD_MEGABYTES = 6
_MIN_SHARDS = 8
_CHUNKS_PER_AGGREGATION = 4

# Sentinel used in place of a word hash; any random-looking value works.
_END_TOKEN = 0x5851F42D4C957F2D

_NGRAM_SCHEMA = "shard int, contexts binary, tags binary, counts binary"
_FILTER_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "bits": pa.binary(),
        "words": pa.binary(),
        "counts": pa.binary(),
        "tokens": pa.int64(),
        "rounded_tokens": pa.float64(),
        "sizes": pa.list_(pa.int64()),
    }
)
_REPEATS_SCHEMA = pa.schema(
    {"shard": pa.int32(), "keys": pa.binary(), "repeats": pa.binary()}
)
_FILTER_OR_REPEATS_SCHEMA = pa.unify_schemas([_FILTER_SCHEMA, _REPEATS_SCHEMA])


@dataclass(frozen=True)
class LanguageModelConfig:
    """Hyperparameters of the language model.

    order: Number of tokens in the longest n-gram.
    discount: Subtracted from the count of every n-gram of two or more tokens. Below 1, so counts stay positive.
    prior: Added to each context's backoff mass, so that a rare context mostly backs off to the shorter one.
    floor: Pseudocount added to every token, including the unknown token.
    base: Ratio between consecutive quantised counts.
    bits_per_entry: Size of the Bloom filters. A value of 12 gives a false positive rate of about 1%.
    """

    order: int = 3
    discount: float = 0.75
    prior: float = 50.0
    floor: float = 0.1
    base: float = 1.5
    bits_per_entry: int = 12

    def __post_init__(self):
        if not 0 <= self.discount < 1:
            raise ValueError(
                "The discount must be at least 0 and below 1, or rare n-grams would score as unseen."
            )

    @property
    def order_bits(self) -> int:
        """The number of leading key bits that encode the n-gram order."""
        return self.order.bit_length()

    def keys(self, hashes: np.ndarray, order: int) -> np.ndarray:
        """Convert n-gram hashes of the given order to keys. Sorted hashes give sorted keys."""
        return hashes >> self.order_bits | np.uint64(order << 64 - self.order_bits)


@dataclass(frozen=True)
class TokenTotals:
    """The number of training tokens, the sum of their quantised counts, and the vocabulary size."""

    tokens: int
    rounded_tokens: float
    vocabulary: int


@dataclass(frozen=True)
class LanguageModel:
    """A trained, sharded n-gram model.

    ``filters`` has one row per shard, with its Bloom filter and exact token counts for the unigram baseline.
    ``unigram_bytes`` is the total size of the unigram shards.
    """

    filters: DataFrame
    shards: int
    modelling: LanguageModelConfig
    totals: TokenTotals
    unigram_bytes: int


class TokenizedChunk:
    """A chunk of texts, each tokenised into ASCII-lowercased words followed by an end token.

    An end token is also prepended to each text, at ``depth`` 0, as the context of its first word.
    """

    def __init__(self, texts: pa.Array):
        words = HashedWords.split(texts, LOWER_CASE)
        self.counts = words.counts + 1
        self.depth = positions_within(words.counts + 2)
        self._hashes = np.full(len(self.depth), _END_TOKEN, np.uint64)
        self._hashes[np.arange(len(words.hashes)) + 2 * words.owners() + 1] = (
            words.hashes
        )
        self._ngrams: dict[int, np.ndarray] = {}

    @cached_property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts + 1)

    def parts(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash inputs of the n-gram ending at each token: the context hash and a 32-bit token hash."""
        if order == 1:
            return self._hashes, np.zeros(len(self._hashes), np.uint32)
        return np.roll(self.hashes(order - 1), 1), self._hashes.astype(np.uint32)

    def hashes(self, order: int) -> np.ndarray:
        if order not in self._ngrams:
            self._ngrams[order] = combine_hashes(*self.parts(order))
        return self._ngrams[order]

    def ends_ngram(self, order: int) -> np.ndarray:
        return self.depth >= max(order - 1, 1)


def assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> 32) * shards >> 32).astype(np.int32)


def repeat_keys(context_keys: np.ndarray) -> np.ndarray:
    """Return the keys that store contexts' repeat counts, as opposed to their occurrence counts."""
    return ~context_keys


def pack_by_shard(
    sorted_keys: np.ndarray, shards: int, shards_per_row: int = 1, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per non-empty shard, with its slice of every array packed as bytes.

    Each group of ``shards_per_row`` consecutive shards shares a row, identified by the group's first shard id.
    """
    shard_ids = assign_shards(sorted_keys, shards) // shards_per_row * shards_per_row
    starts = run_starts(shard_ids)

    def pack_column(values: np.ndarray) -> pa.Array:
        offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(starts),
            [None, pa.py_buffer(offsets), pa.py_buffer(values)],
        )

    return pa.record_batch(
        {"shard": shard_ids[starts]}
        | {name: pack_column(values) for name, values in columns.items()}
    )


def unpack_column(column: pa.ChunkedArray, dtype: np.dtype | type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def argsort_with_run_starts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes that sort the hash keys, and the start of each run of equal keys in sorted order.

    Replacing each key's low bits with its index lets a plain sort order nearly all keys correctly, in half the time
    that ``argsort`` takes.
    """
    index_bits = len(keys).bit_length()
    indexed = keys >> index_bits
    indexed <<= index_bits
    indexed |= np.arange(len(keys), dtype=np.uint64)
    indexed.sort()
    indexed &= (1 << index_bits) - 1
    sort_indexes = indexed.view(np.int64)
    sorted_keys = keys[sort_indexes]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        sort_indexes = sort_indexes[np.argsort(sorted_keys, kind="stable")]
        sorted_keys = keys[sort_indexes]
    return sort_indexes, run_starts(sorted_keys)


def _aggregate_by_key(
    keys: np.ndarray, values: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, in key order, and the sum of its ``values`` (or its count if omitted)."""
    sort_indexes, starts = argsort_with_run_starts(keys)
    sums = (
        np.diff(starts, append=len(keys))
        if values is None
        else np.add.reduceat(values[sort_indexes], starts)
    )
    return sort_indexes[starts], sums


def _preaggregate_ngrams(
    batches: Iterator[pa.RecordBatch],
    order: int,
    shards: int,
    modelling: LanguageModelConfig,
) -> Iterator[pa.RecordBatch]:
    """Count n-grams map-side in batches of a few megabytes, so even frequent ones are shuffled once per batch."""
    for chunks in batched(iter_text_chunks(batches), _CHUNKS_PER_AGGREGATION):
        ngram_parts = []
        for chunk in chunks:
            tokens = TokenizedChunk(chunk["text"])
            ngram_parts.append(
                [part[tokens.ends_ngram(order)] for part in tokens.parts(order)]
            )
        contexts, tags = map(np.concatenate, zip(*ngram_parts))
        keys = modelling.keys(combine_hashes(contexts, tags), order)
        unique_indexes, counts = _aggregate_by_key(keys)
        columns = {
            "contexts": contexts[unique_indexes],
            "tags": tags[unique_indexes],
            "counts": counts.astype(np.uint32),
        }
        yield pack_by_shard(keys[unique_indexes], shards, **columns)


def _build_shard(
    shard: pa.Table, order: int, shards: int, modelling: LanguageModelConfig
) -> pa.Table:
    """Build a shard's Bloom filter row, plus rows with the repeat counts its n-grams add to their contexts."""

    def read_column(name: str, dtype: type) -> np.ndarray:
        return (
            unpack_column(shard[name].drop_null(), dtype)
            if name in shard.column_names
            else np.zeros(0, dtype)
        )

    codebook = Codebook(modelling.base)
    contexts = read_column("contexts", np.uint64)
    keys = modelling.keys(
        combine_hashes(contexts, read_column("tags", np.uint32)), order
    )
    unique_indexes, counts = _aggregate_by_key(
        keys, read_column("counts", np.uint32).astype(np.int64)
    )
    keys = keys[unique_indexes]
    contexts = contexts[unique_indexes]

    context_keys = read_column("keys", np.uint64)
    unique_indexes, repeats = _aggregate_by_key(
        context_keys, read_column("repeats", np.int64)
    )
    levels = codebook.levels(np.append(counts, repeats))
    bits = build_filter(
        np.append(keys, repeat_keys(context_keys[unique_indexes])),
        levels,
        modelling.bits_per_entry,
    )
    words, word_counts = (keys, counts) if order == 1 else (keys[:0], counts[:0])
    filter_row = {
        "shard": shard["shard"][0].as_py(),
        "bits": bits.tobytes(),
        "words": words.tobytes(),
        "counts": word_counts.tobytes(),
        "tokens": word_counts.sum(),
        "rounded_tokens": codebook.rounded(word_counts).sum().round(),
        "sizes": [len(bits), len(words)],
    }

    is_repeated = (counts > 1) & (order > 1)
    contexts = modelling.keys(contexts[is_repeated], order - 1)
    unique_indexes, repeats = _aggregate_by_key(
        contexts, np.rint(codebook.rounded(counts[is_repeated])).astype(np.int64) - 1
    )
    repeat_rows = pa.table(
        pack_by_shard(
            contexts[unique_indexes],
            shards,
            keys=contexts[unique_indexes],
            repeats=repeats,
        )
    )
    return pa.concat_tables(
        [pa.Table.from_pylist([filter_row], _FILTER_SCHEMA), repeat_rows],
        promote_options="default",
    )


@stored
def _build_filters(
    texts: DataFrame, shards: int, modelling: LanguageModelConfig
) -> DataFrame:
    def build_for_order(order: int, higher_order_rows: DataFrame | None) -> DataFrame:
        rows = texts.mapInArrow(
            lambda batches: _preaggregate_ngrams(batches, order, shards, modelling),
            _NGRAM_SCHEMA,
        )
        if higher_order_rows is not None:
            rows = rows.unionByName(
                higher_order_rows.select(*_REPEATS_SCHEMA.names).dropna(),
                allowMissingColumns=True,
            )
        by_shard = rows.groupBy("shard")
        schema = from_arrow_schema(_FILTER_OR_REPEATS_SCHEMA)
        return store(
            by_shard.applyInArrow(
                lambda shard: _build_shard(shard, order, shards, modelling), schema
            )
        )

    # Build the highest order first, since its repeat counts go into the filters of the next lower order.
    rows_by_order = {}
    for order in range(modelling.order, 0, -1):
        rows_by_order[order] = build_for_order(order, rows_by_order.get(order + 1))
    return union_all(
        rows.select(*_FILTER_SCHEMA.names).dropna() for rows in rows_by_order.values()
    )


def train_language_model(
    docs: DataFrame, modelling: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Train on all n-grams in each row's full ``text``. Nulls count as empty texts; rows are not deduplicated."""
    texts = docs.select("text")
    text_bytes = (
        texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0] or 0
    )
    shards = (
        max(math.ceil(text_bytes / (SHARD_MEGABYTES << 20)), _MIN_SHARDS)
        << modelling.order_bits
    )
    filters = _build_filters(texts, shards, modelling)
    unigrams = filters.where("tokens > 0")
    sums = unigrams.selectExpr(
        "sum(tokens)",
        "sum(rounded_tokens)",
        "sum(sizes[1])",
        "sum(sizes[0] + 2 * sizes[1])",
    )
    *totals, num_64bit_words = (value or 0 for value in sums.first())
    return LanguageModel(
        filters, shards, modelling, TokenTotals(*totals), 8 * num_64bit_words
    )
