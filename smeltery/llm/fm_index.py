"""An FM-index with vectorised matching statistics over batches of sequences.

The index follows Ferragina and Manzini (2000), its wavelet tree the pointer-free layout of Claude
and Navarro (2012), and the matching statistics Ohlebusch, Gog and Kügel (2010).
"""

from __future__ import annotations

import numpy as np

from smeltery.llm.arrays import counts_to_offsets
from smeltery.llm.suffix_array import build_suffix_array

SEPARATOR = 0

_LOW_BITS = np.array([(1 << count) - 1 for count in range(64)], np.uint64)


class WaveletTree:
    """A sequence stored as one packed bit vector per tree level, with precomputed rank counts."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in range(int(symbols.max(initial=0)).bit_length()):
            ones = (symbols >> bit & 1).astype(bool)
            padded = np.concatenate([ones, np.zeros(64 - len(ones) % 64, bool)])
            words = np.packbits(padded, bitorder="little").view("<u8")
            ones_before = counts_to_offsets(np.bitwise_count(words))
            self.levels.append(
                (words, ones_before.astype(np.int32), len(ones) - ones_before[-1])
            )
            symbols = np.concatenate([symbols.compress(~ones), symbols.compress(ones)])

    def sorted_position(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count all smaller symbols plus the symbol's occurrences before the position (LF mapping)."""
        for bit, (words, ones_before, num_zeros) in enumerate(self.levels):
            word_idx = positions >> 6
            ones_in_word = np.bitwise_count(
                words.take(word_idx) & _LOW_BITS.take(positions & 63)
            )
            num_ones = ones_before.take(word_idx) + ones_in_word
            positions = np.where(
                symbols >> bit & 1, num_zeros + num_ones, positions - num_ones
            )
        return positions


class FmIndex:
    """Index over ``SEPARATOR``-terminated sequences. ``ranks`` assigns a rank to each position.

    The text and its suffix array are not retained. The index stores only the Burrows-Wheeler
    transform as a wavelet tree, the parent links of LCP intervals, and a range-minimum rank tree.
    """

    def __init__(self, symbols: np.ndarray, ranks: np.ndarray):
        suffix_array = build_suffix_array(symbols)
        self.rows = len(symbols)
        self.largest_symbol = symbols.max(initial=0)
        self.transform = WaveletTree(symbols[suffix_array - 1])
        self.shared = _build_lcp_array(symbols, suffix_array)
        self.enclosing_low = _find_previous_smaller(self.shared)
        self.enclosing_high = (
            self.rows - _find_previous_smaller(self.shared[::-1])[::-1]
        )
        self.least_ranks = [ranks[suffix_array]]
        while len(level := self.least_ranks[-1]) > 1:
            self.least_ranks.append(np.minimum(level[0:-1:2], level[1::2]))

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        ranks: np.ndarray,
    ) -> np.ndarray:
        """Return the longest match length in lower-ranked indexed text at each sequence position.

        Sequence ``i`` starts at ``starts[i]`` in ``symbols``, with length ``lengths[i]`` and rank
        ``ranks[i]``. All sequences are scanned right to left together. Each backward search step
        extends a match by one symbol; on failure, it retries from the parent interval.
        """
        offsets = counts_to_offsets(lengths)
        statistics = np.zeros(offsets[-1], np.int32)
        active = np.flatnonzero(lengths)
        remaining = lengths[active]
        match_len = np.zeros(len(active), np.int64)
        interval = np.stack([match_len, match_len + self.rows])
        while len(active):
            symbol = symbols[starts[active] + remaining - 1]
            extended = self.transform.sorted_position(symbol, interval)
            can_extend = self._has_rank_below(*extended, ranks[active]) & (
                symbol <= self.largest_symbol
            )
            remaining = remaining - (can_extend | (match_len == 0))

            low, high = interval
            boundary = np.where(self.shared[low] >= self.shared[high], low, high)
            parent = np.stack(
                [self.enclosing_low[boundary], self.enclosing_high[boundary]]
            )
            interval = np.where(can_extend, extended, parent)
            match_len = np.where(can_extend, match_len + 1, self.shared[boundary])
            statistics[(offsets[active] + remaining)[can_extend]] = match_len[
                can_extend
            ]
            if not remaining.all():
                unfinished = remaining > 0
                active = active[unfinished]
                remaining = remaining[unfinished]
                match_len = match_len[unfinished]
                interval = interval[:, unfinished]
        return statistics

    def _has_rank_below(
        self, low: np.ndarray, high: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        found = np.zeros(len(low), bool)
        pending = np.arange(len(low))
        for level in self.least_ranks:
            unresolved = (low < high) & ~found[pending]
            pending = pending[unresolved]
            low = low[unresolved]
            high = high[unresolved]
            if not len(pending):
                break
            found[pending] = np.minimum(level[low], level[high - 1]) < limits[pending]
            low, high = (low + 1) >> 1, high >> 1
        return found


def _build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Build the longest common prefix (LCP) array, stopping at separators. Both ends are 0."""
    lcp = np.zeros(len(suffix_array) + 1, np.int32)
    rows = np.arange(1, len(suffix_array))
    prev_pos = suffix_array[:-1]
    curr_pos = suffix_array[1:]
    while len(rows):
        symbol = symbols[prev_pos]
        is_match = (symbol == symbols[curr_pos]) & (symbol != SEPARATOR)
        rows = rows[is_match]
        prev_pos = prev_pos[is_match] + 1
        curr_pos = curr_pos[is_match] + 1
        lcp[rows] += 1
    return lcp.astype(np.min_scalar_type(lcp.max()))


def _find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each previous smaller value, or 0 for zeros. ``values[0]`` must be 0."""
    nearest = np.where(values > 0, np.arange(-1, len(values) - 1, dtype=np.int32), 0)
    pending = np.flatnonzero(values)
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest
