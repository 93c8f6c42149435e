"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2005)."""

from __future__ import annotations

import numpy as np

from smeltery.llm.arrays import run_start_mask

_SLOTS_PER_BATCH = 2**15


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start offsets, in suffix order, for a sequence of small non-negative integers.

    Suffixes are first bucketed by their leading q symbols, and each suffix points to its bucket. A
    bucket is refined by sorting on the pointers of the suffixes at offset q, then at offset 2q for
    any remaining ties, and so on. Pointers are updated immediately, so each fully sorted bucket
    reduces the work for later ones.
    """
    num_symbols = len(symbols)
    index_bits = num_symbols.bit_length()
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    q = (63 - index_bits) // symbol_bits
    padded = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(q, np.int64)])
    qgrams = np.zeros(num_symbols, np.int64)
    for offset in range(q):
        qgrams <<= symbol_bits
        qgrams |= padded[offset : offset + num_symbols]
    qgrams = np.sort(qgrams << index_bits | np.arange(num_symbols))

    suffix_array = qgrams & ((1 << index_bits) - 1)
    # The extra pointer, 0, belongs to the empty suffix.
    pointers = np.zeros(num_symbols + 1, np.int32)
    tied_slots = _split_buckets(
        suffix_array, pointers, np.arange(num_symbols), qgrams >> index_bits
    )
    batch_ids = pointers[suffix_array[tied_slots]] // _SLOTS_PER_BATCH
    for slots in np.split(tied_slots, np.flatnonzero(run_start_mask(batch_ids))):
        offset = q
        while len(slots):
            suffixes = suffix_array[slots]
            offset_pointers = pointers[np.minimum(suffixes + offset, num_symbols)]
            keys = pointers[suffixes].astype(np.int64) << 32 | offset_pointers
            sort_order = np.argsort(keys)
            suffix_array[slots] = suffixes[sort_order]
            slots = _split_buckets(suffix_array, pointers, slots, keys[sort_order])
            offset += q
    return suffix_array


def _split_buckets(
    suffix_array: np.ndarray, pointers: np.ndarray, slots: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Make each run of equal keys a bucket, and return the slots that still share a bucket."""
    is_run_start = run_start_mask(keys)
    pointers[suffix_array[slots]] = np.maximum.accumulate(slots * is_run_start) + 1
    return slots[~(is_run_start & np.roll(is_run_start, -1))]
