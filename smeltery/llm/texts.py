"""Views of a batch of texts as one sequence of bytes or words. Null texts are treated as empty."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from smeltery.llm.arrays import build_list_array, mix64, to_contiguous_array

WHITESPACE = b" \t\n\v\f\r"

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def concat_utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and the offsets that delimit each text."""
    if len(texts) == 0:
        return b"", np.zeros(1, np.int64)
    texts = to_contiguous_array(texts).cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_bytes(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` without copying."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def as_strings(texts: pa.Array) -> list[str]:
    """Return each text as a string, replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


class Bytes:
    """Byte-level view of the texts. Text ``i`` spans units ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.text_bounds = concat_utf8(texts)
        self.bounds = self.text_bounds

    def hashes(self, start: int, end: int) -> np.ndarray:
        """Return a hash of each unit in a range. Hashes are consistent across batches."""
        return np.frombuffer(self.data, np.uint8)[start:end].astype(np.uint64)

    def codes(self) -> np.ndarray:
        """Encode each unit as a small integer that uniquely identifies its value in this batch."""
        return np.frombuffer(self.data, np.uint8).astype(np.int16)

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty unit ranges to byte offsets in ``data``."""
        return starts, ends


class Words:
    """Word-level view of the texts, split on separators, with the interface of :class:`Bytes`."""

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        separators: bytes = WHITESPACE,
        lower_ascii: bool = False,
    ):
        data, self.text_bounds = concat_utf8(texts)
        self.data = data.lower() if lower_ascii else data
        word_byte_table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(self.data.translate(word_byte_table), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self._eight_bytes = np.ndarray(
            len(in_word) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )

    def hashes(self, start: int, end: int) -> np.ndarray:
        """Hash each word's length and first and last 8 bytes. Matches are only candidates."""
        starts = self.starts[start:end]
        ends = self.ends[start:end]
        affix_lengths = np.minimum(ends - starts, 8)
        prefix = self._eight_bytes[starts] & _LOW_BYTES[affix_lengths]
        suffix = self._eight_bytes[ends - affix_lengths] & _LOW_BYTES[affix_lengths]
        return mix64(mix64(prefix) + suffix + (ends - starts).astype(np.uint64))

    def codes(self) -> np.ndarray:
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words = split_bytes(self.data, offsets).take(np.arange(0, len(offsets) - 1, 2))
        return words.dictionary_encode().indices.to_numpy()

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.starts[starts], self.ends[ends - 1]


def get_text_indices(units: Bytes | Words, positions: np.ndarray) -> np.ndarray:
    """Return the index of the text that contains each unit position."""
    return np.searchsorted(units.bounds, positions, side="right") - 1


def to_byte_spans(
    units: Bytes | Words, starts: np.ndarray, ends: np.ndarray, texts: np.ndarray
) -> tuple[pa.ListArray, np.ndarray]:
    """Convert sorted unit ranges to per-text byte spans and counts of the units they cover."""
    num_texts = len(units.bounds) - 1
    offsets = [
        offset - units.text_bounds[texts] for offset in units.byte_spans(starts, ends)
    ]
    spans = pa.StructArray.from_arrays(
        [offset.astype(np.int32) for offset in offsets], ["start", "end"]
    )
    unit_counts = np.bincount(texts, ends - starts, num_texts).astype(np.int64)
    return (
        build_list_array(np.searchsorted(texts, np.arange(num_texts + 1)), spans),
        unit_counts,
    )
