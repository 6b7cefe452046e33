"""A log-frequency Bloom filter (Talbot and Osborne, EMNLP 2007) over 64-bit keys.

Each count is quantized to a level on a logarithmic scale, and its key is inserted once for every level up to that
one. A lookup probes successive levels until the first miss. A quantized count is therefore never underestimated,
and the probability of overestimating it shrinks by the false positive rate with each additional level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cardfolio.llm.batches import combine_hashes, mix64

# All bits of an entry share one 64-bit word, so a probe needs one memory access. Bit patterns are precomputed.
_BITS_PER_PATTERN = 5
_PATTERN_BITS = 14


def _build_bit_patterns() -> np.ndarray:
    random_values = mix64(
        np.arange(1, (_BITS_PER_PATTERN << _PATTERN_BITS) + 1, dtype=np.uint64)
    )
    return np.bitwise_or.reduce(
        np.uint64(1) << (random_values >> 58).reshape(_BITS_PER_PATTERN, -1)
    )


_BIT_PATTERNS = _build_bit_patterns()


@dataclass(frozen=True)
class Codebook:
    """Logarithmic count quantizer. Level 0 is count 0; later levels' lower bounds grow by a factor of ``base``."""

    base: float

    def _starts(self) -> np.ndarray:
        powers = self.base ** np.arange(np.log(2.0**62) / np.log(self.base))
        return np.unique(np.ceil(powers))

    def levels(self, counts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._starts(), counts, "right")

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Decode each level to the geometric mean of its minimum and maximum counts."""
        lower_bounds = self._starts()
        return np.append(0, np.sqrt(lower_bounds[:-1] * (lower_bounds[1:] - 1))).take(
            levels, mode="clip"
        )

    def rounded(self, counts: np.ndarray) -> np.ndarray:
        return self.counts(self.levels(counts))


def _locate_entries(
    keys: np.ndarray, level: int, sizes: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit pattern for each key at a level, in filters of ``sizes`` words."""
    hashes = combine_hashes(keys, level << 32)
    patterns = _BIT_PATTERNS[(hashes & ((1 << _PATTERN_BITS) - 1)).view(np.int64)]
    return ((hashes >> 32) * sizes >> 32).view(np.int64), patterns


def build_filter(
    keys: np.ndarray, levels: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build a filter sized for the given keys and levels, as an array of 64-bit words."""
    words = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        active_indices = np.flatnonzero(levels >= level)
        keys = keys[active_indices]
        levels = levels[active_indices]
        np.bitwise_or.at(words, *_locate_entries(keys, level, len(words)))
    return words


def lookup_levels(
    words: np.ndarray, keys: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Look up each key's level in its filter, the slice of ``words`` given by ``offsets`` and ``sizes``."""
    levels = np.zeros(len(keys), np.uint16)
    active_indices = np.arange(len(keys))
    sizes = sizes.astype(np.uint64)
    level = 0
    while len(active_indices):
        levels[active_indices], level = level, level + 1
        word_indices, patterns = _locate_entries(keys, level, sizes)
        hits = np.flatnonzero(words[offsets + word_indices] & patterns == patterns)
        active_indices = active_indices[hits]
        keys = keys[hits]
        offsets = offsets[hits]
        sizes = sizes[hits]
    return levels
