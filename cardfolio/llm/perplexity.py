"""Score texts with a language model by probing its Bloom filters.

Filters for bigrams and higher orders grow in proportion to the corpus, so they stay distributed: each chunk of
texts sends its distinct keys to the shards that hold them and receives one or two bytes per key. The vocabulary
grows far more slowly and most chunks look up the same words, so it is broadcast when it fits within a size limit.
Both lookup strategies produce the same scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from cardfolio.llm.batches import to_list_array, run_starts, iter_text_chunks
from cardfolio.llm.bloom import Codebook, lookup_levels
from cardfolio.llm.language_model import (
    SHARD_MEGABYTES,
    LanguageModel,
    LanguageModelConfig,
    TokenizedChunk,
    TokenTotals,
    argsort_with_run_starts,
    pack_by_shard,
    repeat_keys,
    assign_shards,
    unpack_column,
)
from cardfolio.llm.steps import store, stored
from cardfolio.operators.joins import union_all

_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

# Count and mass are both quantized, so their difference is unreliable below this fraction of the count.
_MIN_BACKOFF_MASS = 0.15

# The keys are several times larger than their text, so texts are split into this many parts and shuffled sequentially.
_SHUFFLED_PARTS = 4

# One row is shuffled per (chunk, shard group) pair. Large chunks and groups avoid producing many small rows.
_CHUNK_MEGABYTES = 4
_SHARDS_PER_GROUP = 8


def _lookup_result_dtype(order: int, config: LanguageModelConfig) -> np.dtype:
    """Return the dtype of an n-gram lookup result: level, repeat level (contexts only) and exact count (unigrams only)."""
    level_dtype = np.min_scalar_type(Codebook(config.base).levels(np.inf))
    fields = [("level", level_dtype)]
    if order < config.order:
        fields.append(("repeat_level", level_dtype))
    if order == 1:
        fields.append(("exact", np.int64))
    return np.dtype(fields)


@dataclass(frozen=True)
class _ShardFilters:
    """Concatenated Bloom filters, sorted tokens and exact counts for consecutive shards starting at ``first``."""

    shards: int
    first: int
    starts: np.ndarray
    bits: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def join(
        cls, rows: Iterable[Mapping], sizes: np.ndarray, num_shards: int, first: int
    ) -> _ShardFilters:
        """Concatenate shards one row at a time. ``sizes`` holds each shard's filter length (64-bit words) and token count."""
        filter_offsets = np.append(0, np.cumsum(np.maximum(sizes[:, 0], 1)))
        token_offsets = np.append(0, np.cumsum(sizes[:, 1]))
        bits = np.zeros(filter_offsets[-1], np.uint64)
        # A trailing sentinel token with count 0 keeps binary search results in bounds.
        token_keys = np.full(token_offsets[-1] + 1, np.iinfo(np.uint64).max, np.uint64)
        counts = np.zeros(len(token_keys), np.int64)
        targets = {
            "bits": (bits, filter_offsets),
            "words": (token_keys, token_offsets),
            "counts": (counts, token_offsets),
        }
        for row in rows:
            for name, (target, offsets) in targets.items():
                values = np.frombuffer(row[name], target.dtype)
                target[offsets[row["shard"] - first] :][: len(values)] = values
        return cls(num_shards, first, filter_offsets, bits, token_keys, counts)

    def answer(self, keys: np.ndarray, result_dtype: np.dtype) -> np.ndarray:
        shard_indexes = assign_shards(keys, self.shards) - self.first
        starts = self.starts[shard_indexes]
        sizes = np.diff(self.starts)[shard_indexes]
        results = np.zeros(len(keys), result_dtype)
        results["level"] = lookup_levels(self.bits, keys, starts, sizes)
        hits = np.flatnonzero(results["level"])
        if "repeat_level" in result_dtype.names:
            results["repeat_level"][hits] = lookup_levels(
                self.bits, repeat_keys(keys[hits]), starts[hits], sizes[hits]
            )
        if "exact" in result_dtype.names:
            positions = np.searchsorted(self.words, keys[hits])
            results["exact"][hits] = self.counts[positions] * (
                self.words[positions] == keys[hits]
            )
        return results


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the index of each input key in that array."""
    (sort_order, starts), inverse = argsort_with_run_starts(keys), np.empty(
        len(keys), np.int64
    )
    inverse[sort_order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(keys))
    )
    return keys[sort_order[starts]], inverse


def _score_chunk(
    chunk: pa.RecordBatch,
    lookup: Callable[[np.ndarray, int], np.ndarray],
    config: LanguageModelConfig,
    totals: TokenTotals,
) -> pa.RecordBatch:
    """Score each text in a chunk. ``lookup`` is called once per n-gram order with the sorted distinct keys and the order."""
    tokens = TokenizedChunk(chunk["text"])
    codebook = Codebook(config.base)
    results_by_order = {}
    for order in range(1, config.order + 1):
        keys, inverse = _unique_with_inverse(config.keys(tokens.hashes(order), order))
        results_by_order[order] = lookup(keys, order).take(inverse)

    smoothing_mass = config.floor * (totals.vocabulary + 1)
    count = codebook.counts(results_by_order[1]["level"])
    probability = (count + config.floor) / (totals.rounded_tokens + smoothing_mass)
    for order in range(2, config.order + 1):
        context_count = np.roll(count, 1) * tokens.ends_ngram(order)
        repeat_count = np.roll(
            codebook.counts(results_by_order[order - 1]["repeat_level"]), 1
        ) * (context_count > 1)
        distinct_count = np.maximum(context_count - repeat_count, context_count > 0)
        discounted_mass = repeat_count + (1 - config.discount) * distinct_count
        # An n-gram cannot be more frequent than its prefix or suffix. This cap removes most false positives.
        count = np.minimum.reduce(
            [codebook.counts(results_by_order[order]["level"]), count, context_count]
        )
        discounted_count = np.clip(count - config.discount, 0, discounted_mass)
        backoff_mass = config.prior + np.maximum(
            context_count - discounted_mass, _MIN_BACKOFF_MASS * context_count
        )
        probability = np.divide(
            discounted_count + backoff_mass * probability,
            discounted_mass + backoff_mass,
            out=probability,
            where=discounted_mass > 0,
        )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(tokens.owners, values * tokens.ends_ngram(1))

    exact_counts = results_by_order[1]["exact"]
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_tokens": tokens.counts,
            "n_known": sum_per_text(exact_counts > 0).astype(np.int64),
            "base_score": sum_per_text(
                np.log10(
                    (exact_counts + config.floor) / (totals.tokens + smoothing_mass)
                )
            ),
            "score": sum_per_text(np.log10(probability)),
        }
    )


def _filters_with_ngram_order(model: LanguageModel) -> DataFrame:
    """Return the model's filters with an n-gram ``order`` column."""
    return model.filters.withColumn(
        "order", expr(f"int(shard div {model.shards >> model.modelling.order_bits})")
    )


def _broadcast_unigrams(model: LanguageModel) -> Broadcast:
    unigrams_df = _filters_with_ngram_order(model).filter("order = 1")
    shards_per_order = model.shards >> model.modelling.order_bits
    sizes = _shard_sizes(
        unigrams_df.select("shard", "sizes").collect(),
        first=shards_per_order,
        count=shards_per_order,
    )
    filters = _ShardFilters.join(
        unigrams_df.toLocalIterator(prefetchPartitions=True),
        sizes,
        model.shards,
        first=shards_per_order,
    )
    return unigrams_df.sparkSession.sparkContext.broadcast(vars(filters))


def _shard_sizes(rows: Iterable[Mapping], first: int, count: int) -> np.ndarray:
    """Return the ``sizes`` of consecutive shards. Shards without n-grams have no input row and default to zero."""
    sizes = np.zeros((count, 2), np.int64)
    for row in rows:
        sizes[row["shard"] - first] = row["sizes"]
    return sizes


@stored
def _score_part(
    texts: DataFrame, model: LanguageModel, unigrams: Broadcast | None
) -> DataFrame:
    config = model.modelling
    totals = model.totals
    num_shards = model.shards
    shuffled_orders = range(1 if unigrams is None else 2, config.order + 1)

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _CHUNK_MEGABYTES):
            yield pa.record_batch(
                {
                    name: to_list_array(chunk[name], [len(chunk)])
                    for name in ("doc_id", "text")
                }
            )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_id, chunk in zip(batch["chunk"], batch["text"]):
                tokens = TokenizedChunk(chunk.values)
                for order in shuffled_orders:
                    keys = np.sort(config.keys(tokens.hashes(order), order))
                    keys = keys[run_starts(keys)]
                    requests = pack_by_shard(
                        keys, num_shards, _SHARDS_PER_GROUP, keys=keys
                    )
                    requests = requests.append_column(
                        "order", pa.repeat(np.int32(order), len(requests))
                    )
                    yield requests.append_column(
                        "chunk", pa.repeat(chunk_id, len(requests))
                    )

    def probe_filters(requests: pa.Table, filter_table: pa.Table) -> pa.Table:
        results = []
        if len(requests):
            rows = filter_table.to_pylist()
            first_shard = requests["shard"][0].as_py()
            filters = _ShardFilters.join(
                rows,
                _shard_sizes(rows, first_shard, _SHARDS_PER_GROUP),
                num_shards,
                first_shard,
            )
            result_dtype = _lookup_result_dtype(requests["order"][0].as_py(), config)
            for batch in requests.combine_chunks().to_batches(
                math.ceil(len(requests) / _SHARDS_PER_GROUP)
            ):
                ends = np.cumsum(pc.binary_length(batch["keys"]).to_numpy() // 8)
                results += np.split(
                    filters.answer(
                        unpack_column(batch["keys"], np.uint64), result_dtype
                    ),
                    ends[:-1],
                )
        packed_results = pa.array([result.tobytes() for result in results], pa.binary())
        return requests.select(["chunk", "order", "shard"]).append_column(
            "answers", packed_results
        )

    def score_group(chunk_row: pa.Table, responses: pa.Table) -> pa.Table:
        def lookup(keys: np.ndarray, order: int) -> np.ndarray:
            result_dtype = _lookup_result_dtype(order, config)
            if order not in shuffled_orders:
                return _ShardFilters(**unigrams.value).answer(keys, result_dtype)
            # Keys are range-partitioned across shards, so sorting responses by shard aligns them with the sorted keys.
            return unpack_column(
                responses.filter(pc.equal(responses["order"], order)).sort_by("shard")[
                    "answers"
                ],
                result_dtype,
            )

        chunk = pa.record_batch(
            {name: chunk_row[name][0].values for name in ("doc_id", "text")}
        )
        return pa.table(_score_chunk(chunk, lookup, config, totals))

    chunks = texts.mapInArrow(pack_chunks, "doc_id array<long>, text array<string>")
    chunks = store(chunks.withColumn("chunk", monotonically_increasing_id()))
    # Each shard serves lookups for about as much text as it was built from. Replicate shards for larger inputs.
    input_megabytes = chunks.count() * _CHUNK_MEGABYTES
    num_replicas = max(
        math.ceil(
            input_megabytes / (2 * SHARD_MEGABYTES * (num_shards >> config.order_bits))
        ),
        1,
    )
    requests = chunks.mapInArrow(
        build_requests, "shard int, keys binary, order int, chunk long"
    )
    requests = requests.withColumn(
        "copy", pmod(F.hash("chunk"), lit(num_replicas))
    ).groupBy("order", "shard", "copy")
    filters = _filters_with_ngram_order(model).filter(
        col("order") >= shuffled_orders.start
    )
    filters = filters.withColumn(
        "first", col("shard") - col("shard") % _SHARDS_PER_GROUP
    )
    filters = filters.withColumn(
        "copy", explode(sequence(lit(0), lit(num_replicas - 1)))
    )
    responses = requests.cogroup(filters.groupBy("order", "first", "copy"))
    responses = store(
        responses.applyInArrow(
            probe_filters, "chunk long, order int, shard int, answers binary"
        )
    )
    return (
        chunks.groupBy("chunk")
        .cogroup(responses.groupBy("chunk"))
        .applyInArrow(score_group, _SCORE_SCHEMA)
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, max_broadcast_bytes: int = 256 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score`` per row.

    ``score`` is the log10 probability of the whole text under the model; ``base_score`` is the same under a unigram
    model with exact counts. Null or empty text is scored as just the end token. IDs may be null or duplicated. A
    model trained on an empty corpus contains only the unknown token and scores every text as 0.

    The vocabulary is broadcast if it fits in ``max_broadcast_bytes``. ``docs`` is scanned several times and must be
    deterministic.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    unigrams = (
        _broadcast_unigrams(model)
        if model.unigram_bytes <= max_broadcast_bytes
        else None
    )
    part_id = pmod(xxhash64("doc_id", "text"), lit(_SHUFFLED_PARTS))
    return union_all(
        _score_part(texts.filter(part_id == i), model, unigrams)
        for i in range(_SHUFFLED_PARTS)
    )
