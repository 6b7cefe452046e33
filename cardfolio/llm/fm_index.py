"""An FM-index (Ferragina and Manzini, 2000) over one shard's word sequences, with batched search."""

from __future__ import annotations

import numpy as np


class _RankBitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int32) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_index = positions >> 6
        return self._before[word_index] + np.bitwise_count(
            self._words[word_index] << 1 << (~positions & 63).view(np.uint64)
        )


class WaveletTree:
    """A pointerless wavelet tree (a wavelet matrix) that stores one bit per symbol at each level."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols >> level & 1).astype(bool)
            self._levels.append(_RankBitVector(bits))
            symbols = np.concatenate((symbols[~bits], symbols[bits]))

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the smaller symbols in the whole sequence plus the equal symbols before each position."""
        for level, bits in enumerate(self._levels):
            ones = bits.ones_before(positions)
            positions = np.where(
                symbols >> level & 1, bits.zeros + ones, positions - ones
            )
        return positions


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and the longest common prefix (LCP) array of adjacent suffixes.

    Every 0 is treated as a unique terminator, so no common prefix crosses the end of a sequence.
    """
    is_terminator = text == 0
    ranks = [
        np.where(
            is_terminator, np.cumsum(is_terminator), text + is_terminator.sum()
        ).astype(np.int32)
    ]
    while True:
        prefix_length = 1 << (len(ranks) - 1)
        keys = ranks[-1].astype(np.int64) << 32
        keys[:-prefix_length] |= ranks[-1][prefix_length:]
        suffix_array = np.argsort(keys)
        is_new_rank = np.diff(keys[suffix_array], prepend=-1) != 0
        if is_new_rank.all():
            break
        ranks.append(np.empty(len(text), np.int32))
        ranks[-1][suffix_array] = np.cumsum(is_new_rank)

    lcp = np.zeros(len(text) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) << level
    return suffix_array, lcp


class FMIndex:
    """An index that stores the Burrows-Wheeler transform in a wavelet tree, along with the LCP array.

    ``text`` holds sequences of positive symbols, each terminated by a 0. The text and suffix array are not retained.
    """

    def __init__(self, text: np.ndarray):
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._size, self._largest = len(text), text.max()
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._shared = np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max(initial=0)))

    def matching_statistics(
        self, query: np.ndarray, min_counts: np.ndarray, least: int = 1
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of ``query``.

        ``query`` has the same layout as the text. ``min_counts`` gives, for each of its sequences, how many times a
        match must occur in the index. Matches shorter than ``least`` are reported as 0. Backward search is
        vectorised across all sequences. When a match cannot be extended to the left, it is truncated to its longest
        prefix that occurs more often, and the search restarts.
        """
        lengths = np.zeros(len(query), np.int64)
        end = np.flatnonzero(query == 0)
        seq_start, start = np.append(0, end + 1)[:-1], end
        full_interval = np.array([[0], [self._size]])
        intervals = np.repeat(full_interval, len(end), axis=1)
        while (active := (start > seq_start) & (end - seq_start >= least)).any():
            seq_start = seq_start[active]
            start = start[active]
            end = end[active]
            min_counts = min_counts[active]
            intervals = intervals[:, active]
            symbols = query[start - 1]
            next_intervals = self._preceding.sorted_rank(symbols, intervals)
            can_extend = (next_intervals[1] - next_intervals[0] >= min_counts) & (
                symbols <= self._largest
            )
            restart_pos = np.where(
                start == end, start - 1, start + self._shared[intervals].max(axis=0)
            )
            start = np.where(can_extend, start - 1, restart_pos)
            end = np.where(can_extend, end, restart_pos)
            intervals = np.where(can_extend, next_intervals, full_interval)
            lengths[start] = np.maximum(lengths[start], end - start)
        return np.where(lengths >= least, lengths, 0)
