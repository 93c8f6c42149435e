"""Cached tokenization that encodes each distinct segment in a batch of texts once.

A tokenizer never merges certain adjacent bytes, such as a letter and the space after it. Texts are
split at those boundaries, and since words repeat across a corpus, most segments are cache hits.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from smeltery.llm.arrays import counts_to_offsets, build_list_array, concat_ranges
from smeltery.llm.texts import concat_utf8, split_bytes

_REMEMBERED_BYTES = 16 * 2**20


def get_tokenizer_path(name: str) -> str:
    """Return the path to ``name`` in the directory set by the ``TOKENIZER_DIR`` env variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class SegmentEncoder:
    """Encodes texts using a bounded cache of previously encoded segments.

    ``cuts[a, b]`` is true if a text can be split between bytes ``a`` and ``b``. ``encode`` takes an
    array of segments and returns their concatenated token ids and the token count per segment.
    """

    def __init__(
        self,
        cuts: np.ndarray,
        encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    ):
        self.cuts = cuts.T.ravel()
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_binary())
        self.ids = np.zeros(0, np.int32)
        self.id_bounds = np.zeros(1, np.int64)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, text_offsets = concat_utf8(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if len(data) > 1:
            is_boundary[1:-1] = self.cuts[
                np.ndarray(len(data) - 1, "<u2", data, strides=(1,))
            ]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        segments = split_bytes(data, boundaries).dictionary_encode()
        slots = self._slots(segments.dictionary)
        codes = segments.indices.to_numpy()
        starts = self.id_bounds[slots]
        counts = (self.id_bounds[slots + 1] - starts)[codes]
        ids = self.ids[concat_ranges(starts[codes], counts)]
        return build_list_array(
            counts_to_offsets(counts)[np.searchsorted(boundaries, text_offsets)], ids
        )

    def _slots(self, unique_segments: pa.Array) -> np.ndarray:
        """Return each segment's cache slot, encoding and caching any misses."""
        if self.known.nbytes > _REMEMBERED_BYTES:
            self._forget()
        # Build the hash table over the batch, which is much smaller than the cache.
        batch_indices = (
            pc.index_in(self.known, unique_segments).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        slots = np.full(len(unique_segments), -1)
        slots[batch_indices[hits]] = hits
        if len(misses := np.flatnonzero(slots < 0)):
            slots[misses] = len(self.known) + np.arange(len(misses))
            ids, counts = self.encode(new_segments := unique_segments.take(misses))
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.id_bounds = np.append(
                self.id_bounds, self.id_bounds[-1] + np.cumsum(counts)
            )
            self.known = pa.concat_arrays([self.known, new_segments])
        return slots
