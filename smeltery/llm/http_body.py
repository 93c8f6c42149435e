"""Decode raw HTTP response bodies captured by a crawler into text."""

from __future__ import annotations

import codecs
import gzip
import io
import re
import zlib
from collections.abc import Mapping
from contextlib import suppress

import zstandard

_CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?\s*([\w:.-]+)""", re.IGNORECASE | re.ASCII)
_META_TAG = re.compile(r"<meta\s[^>]*", re.IGNORECASE)
# HTML requires a page to declare its encoding within this many bytes.
_CHARSET_SNIFF_BYTES = 1024
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Pages often declare these encodings but use a superset, so browsers decode with the superset.
_ENCODING_SUPERSETS = {
    "ascii": "cp1252",
    "euc_kr": "cp949",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "shift_jis": "cp932",
}


class BodyDecodeError(ValueError):
    """Raised when a body's transfer or content encoding cannot be decoded."""


def decode_body(payload: bytes, headers: Mapping[str, str], max_inflated: int) -> str:
    """Dechunk, decompress and decode a body according to its lowercase ``headers``.

    Uses the first recognised charset from the byte-order mark, the content type or a meta tag,
    falling back to UTF-8 if valid and Windows-1252 otherwise. Invalid bytes become U+FFFD.
    Raises :class:`BodyDecodeError` if the decompressed body exceeds ``max_inflated`` bytes.
    """
    encodings = (
        f"{headers.get('content-encoding', '')},{headers.get('transfer-encoding', '')}"
    )
    for coding in reversed(encodings.lower().replace(",", " ").split()):
        if coding == "chunked":
            payload = _decode_chunked(payload)
        elif payload and coding != "identity":
            payload = _decompress(payload, coding, max_inflated)
    return _decode_charset(payload, headers.get("content-type", ""))


def _decode_chunked(payload: bytes) -> bytes:
    # Some crawlers dechunk the body but leave the Transfer-Encoding header in place.
    if not _CHUNK_HEADER.match(payload):
        return payload
    chunks, position = [], 0
    while header := _CHUNK_HEADER.match(payload, position):
        if not (size := int(header[1], 16)):
            return b"".join(chunks)
        position = header.end() + size
        chunks.append(payload[header.end() : position])
    raise BodyDecodeError("the body ends before its last chunk")


def _decompress(payload: bytes, coding: str, limit: int) -> bytes:
    try:
        if coding in ("gzip", "x-gzip"):
            body = gzip.GzipFile(fileobj=io.BytesIO(payload)).read(limit + 1)
        elif coding == "deflate":
            body = _decompress_deflate(payload, limit + 1)
        elif coding == "zstd":
            body = _decompress_zstd(payload, limit + 1)
        else:
            raise BodyDecodeError(f"the coding {coding} is not supported")
    except (EOFError, OSError, zlib.error, zstandard.ZstdError) as error:
        raise BodyDecodeError(f"the body is not valid {coding}") from error
    if len(body) > limit:
        raise BodyDecodeError(f"the body inflates to over {limit} bytes")
    return body


def _decompress_deflate(payload: bytes, max_bytes: int) -> bytes:
    """Decompress deflate data with or without the required zlib header, as servers send both."""
    has_header = (
        payload[0] & 0x0F == zlib.DEFLATED and int.from_bytes(payload[:2]) % 31 == 0
    )
    decompressor = zlib.decompressobj(zlib.MAX_WBITS if has_header else -zlib.MAX_WBITS)
    body = decompressor.decompress(payload, max_bytes)
    if len(body) < max_bytes and not decompressor.eof:
        raise EOFError
    return body


def _decompress_zstd(payload: bytes, max_bytes: int) -> bytes:
    body = (
        zstandard.ZstdDecompressor()
        .stream_reader(payload, read_across_frames=True)
        .read(max_bytes)
    )
    if len(body) < max_bytes:
        # Check for a truncated frame, which the stream reader silently accepts.
        zstandard.decompress(payload, max_output_size=len(body) + 1)
    return body


def _decode_charset(body: bytes, content_type: str) -> str:
    prefix = body[:_CHARSET_SNIFF_BYTES].decode("latin-1")
    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    for label in bom_charsets + _CHARSET.findall(
        " ".join([content_type, *_META_TAG.findall(prefix)])
    ):
        with suppress(LookupError, UnicodeError):
            name = codecs.lookup(label).name
            # Re-encode to reject the lone surrogates that some Python codecs can produce.
            return (
                body.decode(_ENCODING_SUPERSETS.get(name, name), "replace")
                .encode()
                .decode()
            )
    with suppress(UnicodeError):
        return body.decode()
    return body.decode("cp1252", "replace")
