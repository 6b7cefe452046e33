"""Toxicity scores from a sparse logistic regression, trained by FTRL-Proximal (McMahan et al., KDD 2013)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    get,
    greatest,
    length,
    lit,
    pmod,
    xxhash64,
)

from cardfolio.llm.batches import (
    ALPHANUMERIC,
    HashedWords,
    combine_hashes,
    to_list_array,
    run_starts,
    iter_text_chunks,
)
from cardfolio.llm.steps import store
from cardfolio.sources.scratch import scratch_scope

# Features are unigrams plus word pairs at these distances: bigrams, and skip-grams that skip one or two words.
_PAIR_DISTANCES = (1, 2, 3)
_PREFILTER_BITS = 20


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    sample_chars: Character budget for the training sample, split evenly between the classes. A class
        over its budget is downsampled by a hash of ``doc_id``; sampled texts are never truncated.
    alpha, beta: The per-feature learning rate is alpha / (beta + sqrt(sum of squared gradients)).
    l1, l2: Regularisation strengths. A feature's weight is zero until its accumulated gradient exceeds l1.
    min_documents: Minimum document frequency in the sample. Rarer features get no weight.
    """

    sample_chars: int = 16_000_000
    epochs: int = 4
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.1
    min_documents: int = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted 32-bit feature hashes, their non-zero weights, and the bias.

    The training sample is bounded and yields at most a few features per word, so the model is safe to broadcast.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def hashed_features(
    texts: pa.Array, prefilter: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (text index, feature hash) pairs. ``prefilter`` is a mask of hash prefixes to keep."""
    words = HashedWords.split(texts, ALPHANUMERIC)
    doc_indices = words.owners().astype(np.uint64)
    remaining = words.remaining()
    pairs = []
    for distance in (0, *_PAIR_DISTANCES):
        shifted = words.hashes[distance:]
        features = (
            combine_hashes(words.hashes[: len(shifted)] + distance, shifted) >> 32
        )
        keep_mask = remaining[: len(shifted)] > distance
        if prefilter is not None:
            keep_mask &= prefilter[(features >> (32 - _PREFILTER_BITS)).view(np.int64)]
        pairs.append(doc_indices[: len(shifted)][keep_mask] << 32 | features[keep_mask])
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[run_starts(pairs)]
    return (pairs >> 32).astype(np.int64), pairs.astype(np.uint32)


def _count_features(
    examples: Sequence[np.ndarray], min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that occur in at least ``min_count`` examples, and their document frequencies."""
    all_features = np.concatenate([np.empty(0, np.uint32), *examples])
    all_features.sort()
    shifted = all_features[min_count - 1 :]
    frequent = shifted[shifted == all_features[: len(shifted)]]
    frequent = frequent[run_starts(frequent)]
    return frequent, np.searchsorted(all_features, frequent, "right") - np.searchsorted(
        all_features, frequent
    )


def _lookup_features(
    vocabulary: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the features present in the sorted ``vocabulary``, and their indices in it."""
    indices = np.searchsorted(vocabulary, features)
    is_known = indices < len(vocabulary)
    is_known[is_known] = vocabulary[indices[is_known]] == features[is_known]
    return is_known, indices[is_known].astype(np.int32)


def fit_ftrl(
    examples: Sequence[np.ndarray], labels: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Fit a model with online FTRL updates, in input order. Each example is an array of distinct features.

    A feature's value is its toxic-to-clean log-count ratio minus the standard error, floored at zero
    (after Wang and Manning, ACL 2012). This keeps harmless words from inflating the score of a long text
    or offsetting toxic terms.
    """
    features, doc_freqs = _count_features(examples, config.min_documents)
    examples = [_lookup_features(features, example)[1] for example in examples]
    toxic_doc_freqs = np.zeros(len(features))
    for example, label in zip(examples, labels):
        toxic_doc_freqs[example] += label
    toxic_rate = (labels.sum() + 0.5) / (len(labels) + 2)
    toxic_counts = toxic_doc_freqs + toxic_rate
    clean_counts = doc_freqs - toxic_doc_freqs + 1 - toxic_rate
    prior = np.log(toxic_rate / (1 - toxic_rate))
    values = np.append(
        np.maximum(
            np.log(toxic_counts / clean_counts)
            - prior
            - np.sqrt(1 / toxic_counts + 1 / clean_counts),
            0,
        ),
        1.0,
    )
    examples = [
        np.append(example[values[example] > 0], len(features)) for example in examples
    ]

    grad_sums = np.zeros(len(values))
    grad_sq_sums = np.zeros(len(values))

    def compute_weights(indices: np.ndarray | slice) -> np.ndarray:
        thresholded = (
            np.clip(grad_sums[indices], -config.l1, config.l1) - grad_sums[indices]
        )
        return thresholded / (
            (config.beta + np.sqrt(grad_sq_sums[indices])) / config.alpha + config.l2
        )

    for _ in range(config.epochs):
        for indices, label in zip(examples, labels):
            weights = compute_weights(indices)
            old_sq_sums = grad_sq_sums[indices]
            gradient = (_sigmoid(prior + weights @ values[indices]) - label) * values[
                indices
            ]
            grad_sq_sums[indices] = new_sq_sums = old_sq_sums + gradient**2
            grad_sums[indices] += (
                gradient
                - weights * (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums)) / config.alpha
            )

    weights = compute_weights(slice(None)) * values
    nonzero_indices = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        features[nonzero_indices], weights[nonzero_indices], float(prior + weights[-1])
    )


def _extract_feature_lists(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        doc_indices, features = hashed_features(chunk["text"])
        feature_lists = to_list_array(
            features.view(np.int32), np.bincount(doc_indices, minlength=len(chunk))
        )
        yield pa.record_batch(
            {"draw": chunk["draw"], "toxic": chunk["toxic"], "features": feature_lists}
        )


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, sample_chars: int
) -> DataFrame:
    """Return a stratified sample of labelled documents: ``doc_id``, ``toxic`` and a hash-based random ``draw``."""
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean").cast("int")).alias("toxic"))
        .dropna()
    )
    # Count each text as at least 200 characters so that the budget also bounds the row count.
    doc_lengths = docs.select(
        "doc_id", greatest(length("text"), lit(200)).alias("chars")
    )
    labelled = store(doc_lengths.join(doc_labels, "doc_id"))
    chars_by_label = dict(labelled.groupBy("toxic").sum("chars").collect())
    fractions = array(
        *(lit(sample_chars / 2 / chars_by_label.get(label, 1)) for label in (0, 1))
    )
    random_value = pmod(xxhash64("doc_id"), lit(1 << 53)) / (1 << 53)
    return (
        labelled.select("doc_id", "toxic", random_value.alias("draw"))
        .filter(random_value < get(fractions, "toxic"))
        .distinct()
    )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to the ``text`` of the documents whose ``doc_id`` has a ``toxic`` label.

    Null IDs and null labels are ignored, and a document with conflicting labels counts as toxic. Without
    any toxic example the model classifies nothing as toxic. The fit does not depend on how rows are partitioned.
    """
    with scratch_scope():
        sampled_labels = broadcast(
            _sample_training_docs(docs, labels, config.sample_chars)
        )
        texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
        sample = texts.mapInArrow(
            _extract_feature_lists, "draw double, toxic int, features array<int>"
        ).toArrow()
    examples = [
        features.values.to_numpy().view(np.uint32) for features in sample["features"]
    ]
    order = np.argsort(sample["draw"].to_numpy())
    return fit_ftrl(
        [examples[index] for index in order], sample["toxic"].to_numpy()[order], config
    )


def predict(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Return the probability that each text is toxic."""
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[model.features >> (32 - _PREFILTER_BITS)] = True
    margins = [np.empty(0)]
    for chunk in iter_text_chunks([pa.record_batch({"text": texts})]):
        doc_indices, features = hashed_features(chunk["text"], prefilter)
        is_known, feature_indices = _lookup_features(model.features, features)
        margins.append(
            np.bincount(
                doc_indices[is_known], model.weights[feature_indices], len(chunk)
            )
        )
    return _sigmoid(model.bias + np.concatenate(margins))


def toxicity_score(docs: DataFrame, model: ToxicityModel) -> Column:
    """Return the probability that each row's full ``text`` is toxic. Null and empty texts use only the bias."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(predict(ToxicityModel(**broadcast_model.value), texts))

    return score(docs["text"])


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, with all columns. Duplicates are all kept or all dropped."""
    return docs.filter(toxicity_score(docs, model) < threshold)
