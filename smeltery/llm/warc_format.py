"""WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MEMBER_MAGIC = b"\x1f\x8b\x08"
_RECORD_MAGIC = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_HEADER_FOLD = re.compile(r"\r\n[ \t]+")
_STATUS_LINE = re.compile(rb"HTTP/\S+ +([0-9]{3})")
_READ_BYTES = 2**14
_INFLATE_BYTES = 2**20
_MAX_HEADER_BYTES = 2**24


class Record(NamedTuple):
    """A parsed WARC record. Header names are lowercased, and ``problem`` is None if it is valid.

    The HTTP response status code is stored in ``http_headers`` as ``:status``.
    """

    offset: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes
    problem: str | None


def base32_digest(data: bytes, algorithm: str = "sha1") -> str:
    """Return the base32 digest used in WARC headers, without the algorithm prefix."""
    return base64.b32encode(hashlib.new(algorithm, data).digest()).decode()


def serialize_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as one gzip member.

    Adds the block's digest and length, and omits headers whose value is None.
    """
    block_headers = {
        "WARC-Block-Digest": f"sha1:{base32_digest(block)}",
        "Content-Length": len(block),
    }
    fields = {**headers, **block_headers}.items()
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {v}" for name, v in fields if v is not None)]
    )
    return zlib.compress(
        b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        compression_level,
        _GZIP_WBITS,
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of an archive in order, holding one at a time in memory.

    A record with a digest or length mismatch is reported and reading continues with the next
    member. A corrupt or truncated member has no known end, so it is reported once and ``stream`` is
    scanned for the next member that starts a record. This is the only case that requires seeking.
    """
    offset, compressed = 0, stream.read(_READ_BYTES)
    while compressed:
        member = _GzipMember(stream, compressed)
        try:
            yield from _read_member_records(member, offset)
        except (zlib.error, EOFError) as error:
            yield Record(offset, {}, {}, b"", f"broken gzip member: {error}")
            offset, compressed = _find_next_member(stream, offset + 1)
        else:
            offset += member.consumed - len(member.inflater.unused_data)
            compressed = member.inflater.unused_data or stream.read(_READ_BYTES)


def _find_next_member(stream: BinaryIO, offset: int) -> tuple[int, bytes]:
    """Return the offset and first bytes (empty at EOF) of the next member that starts a record."""
    while True:
        stream.seek(offset)
        compressed = stream.read(_READ_BYTES)
        if len(compressed) < len(_MEMBER_MAGIC):
            return offset, b""
        with suppress(zlib.error):
            prefix = zlib.decompressobj(_GZIP_WBITS).decompress(
                compressed, len(_RECORD_MAGIC)
            )
            if prefix == _RECORD_MAGIC:
                return offset, compressed
        magic_index = compressed.find(_MEMBER_MAGIC, 1)
        # Re-read the trailing bytes in case a magic number spans two reads.
        offset += (
            magic_index if magic_index > 0 else len(compressed) - len(_MEMBER_MAGIC) + 1
        )


class _GzipMember:
    """A single gzip member, decompressed on demand."""

    def __init__(self, stream: BinaryIO, compressed: bytes):
        self.stream = stream
        self.compressed = compressed
        self.consumed = len(compressed)
        self.inflater = zlib.decompressobj(_GZIP_WBITS)
        self.data = bytearray()

    def inflate(self) -> bool:
        """Decompress the next chunk into ``data``. Return False at the end of the member."""
        while not self.inflater.eof:
            chunk = self.inflater.decompress(self.compressed, _INFLATE_BYTES)
            self.compressed = self.inflater.unconsumed_tail
            if chunk:
                self.data += chunk
                return True
            if not self.inflater.eof:
                self.compressed = self.stream.read(_READ_BYTES)
                self.consumed += len(self.compressed)
                if not self.compressed:
                    raise EOFError("the file ends inside it")
        return False

    def take(self, size: int) -> bytes:
        """Read the next ``size`` bytes, or fewer at the end of the member."""
        while len(self.data) < size and self.inflate():
            pass
        chunk = bytes(self.data[:size])
        del self.data[:size]
        return chunk

    def take_head(self) -> bytes:
        """Read up to and including the next blank line. Return empty bytes if none is found."""
        while (end := self.data.find(_BLANK_LINE)) < 0:
            if len(self.data) > _MAX_HEADER_BYTES or not self.inflate():
                return b""
        return self.take(end + len(_BLANK_LINE))

    def skip(self) -> None:
        """Discard the rest of the member."""
        self.data.clear()
        while self.inflate():
            self.data.clear()


def _read_member_records(member: _GzipMember, offset: int) -> Iterator[Record]:
    while member.data or member.inflate():
        header_bytes = member.take_head()
        headers = _parse_headers(header_bytes)
        length = parse_header_int(headers.get("content-length"))
        if not header_bytes.startswith(_RECORD_MAGIC) or length is None or length < 0:
            member.skip()
            yield Record(
                offset, headers, {}, b"", "no WARC header with a Content-Length"
            )
            return
        block = member.take(length)
        if member.take(len(_BLANK_LINE)) != _BLANK_LINE:
            member.skip()
            yield Record(
                offset, headers, {}, b"", "the block does not end at its Content-Length"
            )
            return
        http_header_bytes, payload = b"", block
        if headers.get("content-type", "").startswith("application/http"):
            http_header_bytes, _, payload = block.partition(_BLANK_LINE)
        http_headers = _parse_headers(http_header_bytes)
        if status_match := _STATUS_LINE.match(http_header_bytes):
            http_headers[":status"] = status_match[1].decode()
        yield Record(
            offset,
            headers,
            http_headers,
            payload,
            _verify_digests(headers, block, payload),
        )


def parse_header_int(value: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer, or return None if it is not one."""
    is_integer = value is not None and re.fullmatch(r"-?[0-9]{1,19}", value)
    return int(value) if is_integer and -(2**63) <= int(value) < 2**63 else None


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    lines = _HEADER_FOLD.sub(" ", header_bytes.decode(errors="replace")).split("\r\n")[
        1:
    ]
    fields = (line.partition(":") for line in lines if line)
    return {name.strip().lower(): value.strip(" \t") for name, _, value in fields}


def _verify_digests(
    headers: dict[str, str], block: bytes, payload: bytes
) -> str | None:
    """Verify a record's base32 or hex digests. Return an error message, or None if they match."""
    parts_to_verify = {"block": block}
    # Revisit, truncated and segmented records declare a digest but lack the full payload.
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    if headers.get("warc-type") != "revisit" and not is_partial:
        parts_to_verify["payload"] = payload
    for part, data in parts_to_verify.items():
        if (digest_header := headers.get(f"warc-{part}-digest")) is None:
            continue
        label, _, value = digest_header.partition(":")
        algorithm = label.lower().replace("-", "")
        if algorithm not in ("md5", "sha1", "sha256", "sha512"):
            return f"unknown algorithm in the {part} digest"
        digest = hashlib.new(algorithm, data).digest()
        encoded_digests = (
            base64.b32encode(digest).decode().rstrip("="),
            digest.hex().upper(),
        )
        if value.upper().rstrip("=") not in encoded_digests:
            return f"wrong {part} digest"
    return None
