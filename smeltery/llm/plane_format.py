"""File format that stores token ids as separately compressed bit or byte planes.

    chunks      for every ``chunk_ids`` ids, one zstandard frame per plane, lowest plane first
    index       a frame with each plane's offset, followed by the last plane's end offset (64-bit)
    documents   a frame with each document's id, ``has_id`` flag and token count
    trailer     offsets of the index and the documents, total id count, ids per chunk, bits per
                plane, and the magic bytes ``TOKPLNS1``

Integers are little-endian and token ids are 32-bit. Their high bits have much lower entropy than
their low bits, so planes compress better separately than interleaved. Every frame has a checksum.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import zstandard

from smeltery.llm.arrays import counts_to_offsets

DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
PLANE_BITS = (1, 8)

_MAGIC = b"TOKPLNS1"
_TRAILER_FORMAT = "<QQQIB8s"


def to_planes(ids: np.ndarray, plane_bits: int) -> np.ndarray:
    """Split token ids into planes, returning one row of bytes per plane."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    if plane_bits == 1:
        planes = np.packbits(np.unpackbits(planes, axis=0, bitorder="little"), axis=1)
    return np.ascontiguousarray(planes)


def from_planes(planes: np.ndarray, plane_bits: int, n_tokens: int) -> np.ndarray:
    """Reconstruct ``n_tokens`` token ids from ``planes``. Inverse of :func:`to_planes`."""
    if plane_bits == 1:
        planes = np.packbits(
            np.unpackbits(planes, axis=1, count=n_tokens), axis=0, bitorder="little"
        )
    return np.stack(planes, axis=1).view("<u4").ravel()


class PlaneWriter:
    """Writes documents to a stream, buffering less than one chunk of token ids."""

    def __init__(
        self, stream: pa.NativeFile, chunk_ids: int, plane_bits: int, level: int
    ):
        self.stream = stream
        self.chunk_ids = chunk_ids
        self.plane_bits = plane_bits
        self.compress = zstandard.ZstdCompressor(level, write_checksum=True).compress
        self.pending = np.zeros(0, np.uint32)
        self.frame_sizes: list[int] = []
        self.documents = [np.zeros(0, DOCUMENT_DTYPE)]

    def add(self, documents: np.ndarray, ids: np.ndarray) -> None:
        """Append ``DOCUMENT_DTYPE`` records and their token ids."""
        self.documents.append(documents)
        self.pending = np.concatenate([self.pending, ids.astype(np.uint32)])
        while len(self.pending) >= self.chunk_ids:
            self._write_chunk()

    def finish(self) -> tuple[int, int]:
        """Flush the buffer, write the metadata, and return the document and token counts."""
        if len(self.pending):
            self._write_chunk()
        documents = np.concatenate(self.documents)
        n_tokens = int(documents["n_tokens"].sum())
        offsets = []
        for table in (counts_to_offsets(self.frame_sizes).astype("<i8"), documents):
            offsets.append(self.stream.tell())
            self.stream.write(self.compress(table.tobytes()))
        layout = (n_tokens, self.chunk_ids, self.plane_bits)
        self.stream.write(struct.pack(_TRAILER_FORMAT, *offsets, *layout, _MAGIC))
        return len(documents), n_tokens

    def _write_chunk(self) -> None:
        chunk, self.pending = (
            self.pending[: self.chunk_ids],
            self.pending[self.chunk_ids :],
        )
        for plane in to_planes(chunk, self.plane_bits):
            self.frame_sizes.append(self.stream.write(self.compress(plane)))


class PlaneReader:
    """Random-access reader that decompresses only the chunks covering the requested range."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        self.decompress = zstandard.ZstdDecompressor().decompress
        self.trailer_at = file.size() - struct.calcsize(_TRAILER_FORMAT)
        trailer = file.read_at(
            struct.calcsize(_TRAILER_FORMAT), max(self.trailer_at, 0)
        )
        if self.trailer_at < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("not a complete file of token planes")
        (
            index_offset,
            self.documents_at,
            self.count,
            self.chunk_ids,
            self.plane_bits,
            _,
        ) = struct.unpack(_TRAILER_FORMAT, trailer)
        self.offsets = np.frombuffer(
            self._frame(index_offset, self.documents_at), "<i8"
        )

    def documents(self) -> np.ndarray:
        """Return the ``DOCUMENT_DTYPE`` records in the order their tokens appear in the file."""
        return np.frombuffer(
            self._frame(self.documents_at, self.trailer_at), DOCUMENT_DTYPE
        )

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)``."""
        first_chunk, offset = divmod(start, self.chunk_ids)
        chunks = map(self._chunk, range(first_chunk, -(-end // self.chunk_ids)))
        return np.concatenate([np.zeros(0, "<u4"), *chunks])[
            offset : offset + end - start
        ]

    def _chunk(self, chunk_index: int) -> np.ndarray:
        n_planes = 32 // self.plane_bits
        offsets = self.offsets[
            chunk_index * n_planes : (chunk_index + 1) * n_planes + 1
        ]
        data = np.frombuffer(
            self.file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        frames = np.split(data, offsets[1:-1] - offsets[0])
        planes = np.stack(
            [np.frombuffer(self.decompress(frame), np.uint8) for frame in frames]
        )
        n_tokens = min(self.chunk_ids, self.count - chunk_index * self.chunk_ids)
        return from_planes(planes, self.plane_bits, n_tokens)

    def _frame(self, start: int, end: int) -> bytes:
        return self.decompress(self.file.read_at(end - start, start))
