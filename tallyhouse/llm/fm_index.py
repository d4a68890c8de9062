"""An FM-index over a sequence of integers (Ferragina and Manzini, 2000).

All operations are vectorised: they take arrays and process a batch of queries at once.
"""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    run_start_mask,
)

SUFFIX_SAMPLE_INTERVAL = 16


class BitVector:
    """A packed bit vector that supports rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._set_before = counts_to_offsets(np.bitwise_count(self._words))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        word_indices = positions >> 6
        return self._set_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_bits_mask
        )


class WaveletTree:
    """A wavelet tree stored level by level, as in the wavelet matrix of Claude and Navarro (2012).

    Levels are partitioned by the least significant bit first, so the leaves are in sorted order.
    Descending from a position with a symbol therefore gives the number of smaller symbols plus the
    symbol's rank at that position, which is the LF mapping of an FM-index.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels: list[tuple[BitVector, int]] = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = (symbols & (1 << bit)) != 0
            zero_indices = np.flatnonzero(~is_set)
            self._levels.append((BitVector(is_set), len(zero_indices)))
            symbols = np.concatenate(
                (symbols.take(zero_indices), symbols.take(np.flatnonzero(is_set)))
            )

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map ``positions`` to leaf positions for ``symbols`` (default: the symbols stored there)."""
        for bit, (bits, n_zeros) in enumerate(self._levels):
            goes_right = bits[positions] if symbols is None else symbols >> bit & 1
            rank = bits.rank(positions)
            positions = np.where(goes_right, n_zeros + rank, positions - rank)
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be the only 0."""
    size = len(symbols)
    suffix_array = np.arange(size)
    tied_indices = np.arange(size)
    rank = counts_to_offsets(np.bincount(symbols))[symbols]
    offset = 1
    while len(tied_indices):
        suffixes = suffix_array[tied_indices]
        keys = rank[suffixes] * size + rank.take(suffixes + offset, mode="clip")
        sort_order = np.argsort(keys)
        suffix_array[tied_indices] = suffixes = suffixes[sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(tied_indices * is_run_start)
        tied_indices = tied_indices[~(is_run_start & np.roll(is_run_start, -1))]
        offset *= 2
    return suffix_array


class FMIndex:
    """A phrase search index over positive integers that does not store the original sequence."""

    def __init__(self, symbols: np.ndarray, sample_every: int = SUFFIX_SAMPLE_INTERVAL):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array % sample_every == 0
        self._size = len(symbols)
        self._preceding = WaveletTree(symbols[suffix_array - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def find(
        self, phrases: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start position of every match, using backward search.

        Phrase ``i`` is the first ``lengths[i]`` symbols of row ``i``. Negative symbols never match.
        """
        row_ranges = np.tile([[0], [self._size]], len(phrases))
        for column in reversed(range(phrases.shape[1])):
            active = np.flatnonzero(
                (column < lengths) & (row_ranges[0] < row_ranges[1])
            )
            symbols = phrases[active, column]
            row_ranges[:, active] = self._preceding.descend(
                row_ranges[:, active], symbols
            ) * (symbols > 0)
        counts = row_ranges[1] - row_ranges[0]
        return counts_to_parent_indices(counts), self._locate(
            concat_ranges(row_ranges[0], counts)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by LF-mapping to a sampled suffix and adding the steps."""
        starts = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(pending):
            is_sampled = self._is_sampled[rows]
            starts[pending[is_sampled]] += self._samples[
                self._is_sampled.rank(rows[is_sampled])
            ]
            pending = pending[~is_sampled]
            rows = self._preceding.descend(rows[~is_sampled])
            starts[pending] += 1
        return starts
