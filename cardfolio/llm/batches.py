"""Vectorized tokenization and hashing with NumPy, for operators that process Arrow batches inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardfolio.llm.text import WHITE_SPACE

CHUNK_ROW_BITS = 12
_CHUNK_BYTES = 1 << 20

# Translation tables for bytes.translate. Bytes mapped to a space act as word delimiters.
VERBATIM = bytes.maketrans(WHITE_SPACE.encode(), b" " * len(WHITE_SPACE))
LOWER_CASE = VERBATIM.lower()
ALPHANUMERIC = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in LOWER_CASE
)

# The increment of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine two hashes element-wise. The result depends on argument order."""
    return mix64(first * _GOLDEN_GAMMA + second)


def positions_within(counts: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(count)`` for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate(([0], np.cumsum(counts))).astype(np.int32), values
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size_mb: int = 1
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into about ``chunk_size_mb`` MB of ``text`` to bound derived array sizes."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + (
            _CHUNK_BYTES >> CHUNK_ROW_BITS
        )
        starts = run_starts(
            (np.cumsum(sizes) - sizes) // (chunk_size_mb * _CHUNK_BYTES)
        )
        for start, count in zip(starts, np.diff(starts, append=len(sizes))):
            yield batch.slice(start, count)


@dataclass(frozen=True)
class HashedWords:
    """A batch of tokenized texts, stored as a flat array of 64-bit word hashes and a word count per text."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> HashedWords:
        """Tokenize texts and hash each word. Null texts are treated as empty."""
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        buffer = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
        is_space = np.frombuffer(buffer, np.uint8) == ord(" ")
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        text_ends = np.cumsum([len(text) + 1 for text in encoded])
        return cls(
            _hash_spans(buffer, starts, ends - starts),
            np.diff(np.searchsorted(starts, text_ends), prepend=0),
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(np.cumsum(self.counts), self.counts) - np.arange(
            len(self.hashes)
        )

    def ngrams(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncating it at the end of its text."""
        remaining = self.remaining()
        hashes = self.hashes.copy()
        for offset in range(1, n):
            hashes *= _GOLDEN_GAMMA
            hashes ^= hashes >> 32
            np.add(
                hashes[:-offset],
                self.hashes[offset:],
                out=hashes[:-offset],
                where=remaining[:-offset] > offset,
            )
        return mix64(hashes)


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans in eight-byte blocks. ``data`` needs at least seven bytes of padding after the last span."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = (
        mix64(blocks[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _GOLDEN_GAMMA
    )

    long_spans = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, tail_block_counts)
    offsets = 8 + 8 * positions_within(tail_block_counts)
    tail_blocks = (
        blocks[starts[span_indices] + offsets]
        & _BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
    )
    np.add.at(
        hashes, span_indices, combine_hashes(offsets.astype(np.uint64), tail_blocks)
    )
    return hashes
