"""Suffix arrays and FM-indexes over a single shard's words, with vectorized queries."""

from __future__ import annotations

import numpy as np

from bidtally.llm.arrays import counts_to_offsets

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


def build_suffix_array(
    symbols: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of a sequence by their first ``depth`` symbols, using generalized prefix doubling.

    Returns the suffix start positions in sorted order and a group id for each. Suffixes share a group id if their
    first ``depth`` symbols are equal.
    """
    size = len(symbols)
    ranks = symbols.astype(np.int64) + 1
    prefix_length = 1
    while True:
        rank_bits = int(ranks.max(initial=1)).bit_length()
        next_length = min(depth, prefix_length * (63 // rank_bits))
        padded = np.pad(ranks, (0, next_length))
        keys = ranks
        for shift in np.minimum(
            np.arange(prefix_length, next_length, prefix_length),
            next_length - prefix_length,
        ):
            keys = keys << rank_bits | padded[shift : shift + size]
        order = np.argsort(keys)
        groups = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
        if next_length == depth:
            return order, groups - 1
        ranks[order], prefix_length = groups, next_length


class _RankBitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        self.words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self.ones = counts_to_offsets(np.bitwise_count(self.words))
        self.zeros = len(bits) - self.ones[-1]

    def children(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map positions to the next wavelet tree level, returning their positions in the 0-branch and the 1-branch."""
        word_indices = positions >> 6
        ranks = self.ones.take(word_indices) + np.bitwise_count(
            self.words.take(word_indices) & _LOW_BIT_MASKS.take(positions & 63)
        )
        return positions - ranks, self.zeros + ranks


class WaveletTree:
    """An integer sequence stored as one bit vector per bit position, in the pointerless wavelet matrix layout."""

    def __init__(self, values: np.ndarray):
        self.levels: list[tuple[int, _RankBitVector]] = []
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            is_set = values & (1 << bit) != 0
            self.levels.append((1 << bit, _RankBitVector(is_set)))
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])

    def follow(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map each position to its value's leaf: the leaf's start offset plus the value's rank at that position."""
        for bit_mask, bit_vector in self.levels:
            zero_positions, one_positions = bit_vector.children(positions)
            positions = np.where(values & bit_mask, one_positions, zero_positions)
        return positions

    def minimum(self, bounds: np.ndarray) -> np.ndarray:
        """Return the minimum value in each non-empty range. ``bounds`` is a 2 x n array of starts and ends."""
        min_values = np.zeros(bounds.shape[1], np.int64)
        for bit_mask, bit_vector in self.levels:
            zero_bounds, one_bounds = bit_vector.children(bounds)
            all_set = zero_bounds[0] == zero_bounds[1]
            bounds = np.where(all_set, one_bounds, zero_bounds)
            min_values = min_values + bit_mask * all_set
        return min_values


class FmIndex:
    """An FM-index over passages of at most ``depth`` positive symbols, each terminated by a 0.

    The index stores two wavelet trees instead of the text: one over the Burrows-Wheeler transform for backward search,
    and one over the suffix array, where a range minimum query gives the first occurrence of a match.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        suffix_array, _ = build_suffix_array(symbols, depth)
        self.size = len(symbols)
        self.preceding = WaveletTree(symbols[suffix_array - 1])
        self.starts = WaveletTree(suffix_array.astype(np.int32))
        first_rows = counts_to_offsets(np.bincount(symbols))[:-1]
        self.shifts = first_rows - self.preceding.follow(
            np.arange(len(first_rows)), np.zeros_like(first_rows)
        )

    def matching_statistics(self, stream: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each end position in the indexed stream, return the length of the longest match that also starts earlier.

        While a match's first occurrence can be extended by the same symbol, it remains the first occurrence, so no new
        range minimum query is needed.
        """
        lengths = np.zeros(len(ends), np.int64)
        active_queries = np.arange(len(ends))
        row_ranges = np.tile([[0], [self.size]], len(ends))
        first_occurrences = np.zeros_like(ends)
        while len(active_queries):
            positions = ends[active_queries] - lengths[active_queries] - 1
            first_occurrences = first_occurrences - 1
            symbols = stream[positions]
            row_ranges = (
                self.preceding.follow(symbols, row_ranges) + self.shifts[symbols]
            )
            if len(mismatched := np.flatnonzero(stream[first_occurrences] != symbols)):
                first_occurrences[mismatched] = self.starts.minimum(
                    row_ranges.take(mismatched, axis=1)
                )
            still_active = np.flatnonzero(
                (symbols != 0) & (first_occurrences < positions)
            )
            active_queries = active_queries[still_active]
            row_ranges = row_ranges.take(still_active, axis=1)
            first_occurrences = first_occurrences[still_active]
            lengths[active_queries] += 1
        return lengths
