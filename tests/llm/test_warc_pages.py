"""Tests for reading WARC pages, using synthetic records, some deliberately corrupted."""

import gzip
import zlib

import pytest
import zstandard

from smeltery.llm.http_body import BodyDecodeError, decode_body
from smeltery.llm.warc import write_warc
from smeltery.llm.warc_format import base32_digest, serialize_record
from smeltery.llm.warc_pages import read_pages
from smeltery.sources.datasets import read_dataset
from tests.llm.support import assert_rows, read_rows
from tests.support import create_df, rows

PAGE_SCHEMA = "page_id long, url string, html string"
TEXT = "<p>café €5</p>"
BODY = TEXT.encode()
LIMIT = 1000


def chunked(data):
    chunks = [data[offset : offset + 11] for offset in range(0, len(data), 11)]
    return b"".join(
        b"%X;note\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def build_warc_record(record_type, url, http_head, body=b"", digest=None):
    headers = {
        "WARC-Type": record_type,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest and f"sha1:{digest}",
        "Content-Type": "application/http",
    }
    return serialize_record(headers, f"{http_head}\r\n\r\n".encode() + body, 1)


@pytest.mark.parametrize(
    ("payload", "headers"),
    [
        (BODY, {}),
        (TEXT.encode("cp1252"), {}),
        (TEXT.encode("cp1252"), {"content-type": "text/html; charset=ISO-8859-1"}),
        (TEXT.encode("iso8859-15"), {"content-type": 'text/html;Charset="latin9"'}),
        (TEXT.encode("utf-16"), {"content-type": "text/html; charset=utf-8"}),
        (BODY, {"content-type": "text/html; charset=unheard-of"}),
        (BODY, {"content-type": "text/html; charset=base64"}),
        (BODY, {"transfer-encoding": "chunked", "content-encoding": "identity"}),
        (chunked(BODY), {"transfer-encoding": "Chunked"}),
        (chunked(gzip.compress(BODY)), {"transfer-encoding": "gzip, chunked"}),
        (zlib.compress(BODY), {"content-encoding": "deflate"}),
        (zlib.compress(BODY, wbits=-15), {"content-encoding": "deflate"}),
        (zstandard.compress(gzip.compress(BODY)), {"content-encoding": "gzip, zstd"}),
    ],
    ids=lambda value: " ".join(value.values()) if isinstance(value, dict) else "",
)
def test_decode_body_handles_http_encodings_and_charsets(payload, headers):
    assert decode_body(payload, headers, LIMIT) == TEXT


def test_meta_charset_is_used_only_without_header_charset():
    page = '<meta charset="koi8-r">да'
    assert (
        decode_body(page.encode("koi8-r"), {"content-type": "text/html"}, LIMIT) == page
    )
    assert (
        decode_body(page.encode(), {"content-type": "text/html; charset=utf-8"}, LIMIT)
        == page
    )


@pytest.mark.parametrize(
    ("coding", "pack"),
    [("gzip", gzip.compress), ("deflate", zlib.compress), ("zstd", zstandard.compress)],
)
def test_decode_body_rejects_truncated_bodies_and_decompression_bombs(coding, pack):
    headers = {"content-encoding": coding}
    compressed = pack(BODY)
    for payload in [
        pack(bytes(LIMIT + 1)),
        *(compressed[:size] for size in range(1, len(compressed))),
    ]:
        with pytest.raises(BodyDecodeError):
            decode_body(payload, headers, LIMIT)
    assert decode_body(pack(bytes(LIMIT)), headers, LIMIT) == "\0" * LIMIT
    assert decode_body(b"", headers, LIMIT) == ""


def test_pages_round_trip_through_warc(spark, corpus, tmp_path):
    write_warc(read_dataset(spark, corpus, "pages"), str(tmp_path))
    expected = [
        (page_id, html or "")
        for page_id, html in read_rows(corpus, "pages", "page_id", "html")
    ]
    assert_rows(read_pages(spark, str(tmp_path)).select("page_id", "html"), expected)


def test_revisits_of_one_payload_are_resolved_across_partitions(
    spark, tmp_path, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pages = create_df(
        spark, PAGE_SCHEMA, *((page_id, "", TEXT) for page_id in range(64))
    )
    write_warc(pages.repartition(16), str(tmp_path))
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    actual = rows(
        read_pages(spark, str(tmp_path)).selectExpr("html", "spark_partition_id()")
    )
    texts, partition_ids = zip(*actual, strict=True)
    assert texts == (TEXT,) * 64
    assert len(set(partition_ids)) > 2


def test_non_strict_read_returns_pages_and_reports_errors(spark, tmp_path):
    ok_head = "HTTP/1.1 200 OK\r\nContent-Type: text/html"
    compressed = gzip.compress(BODY)
    first_records = [
        build_warc_record("request", "a", "GET / HTTP/1.1"),
        build_warc_record(
            "response", "<a>", f"{ok_head}\r\nContent-Encoding: gzip", compressed
        ),
        build_warc_record("response", "b", "HTTP/1.0 404 Not Found", b"gone"),
        build_warc_record("response", "c", f"{ok_head}\r\nContent-Encoding: br", b"?"),
        build_warc_record(
            "response",
            "d",
            f"{ok_head}\r\nTransfer-Encoding: chunked",
            chunked(BODY)[:20],
        ),
        build_warc_record(
            "response", "logo", "HTTP/1.1 200 OK\r\nContent-Type: image/png", b"\x89PNG"
        ),
    ]
    second_records = [
        build_warc_record("revisit", "e", ok_head, digest=base32_digest(compressed)),
        build_warc_record("revisit", "f", ok_head, digest=base32_digest(b"elsewhere")),
        build_warc_record("response", "g", ok_head, BODY)[:30],
    ]
    (tmp_path / "1.warc.gz").write_bytes(b"".join(first_records))
    (tmp_path / "2.warc.gz").write_bytes(b"".join(second_records))
    assert rows(read_pages(spark, str(tmp_path), strict=False).drop("page_id")) == [
        (None, None, None, "broken gzip member: the file ends inside it"),
        ("a", 200, TEXT, None),
        ("b", 404, "gone", None),
        ("c", 200, None, "the coding br is not supported"),
        ("d", 200, None, "the body ends before its last chunk"),
        ("e", 200, TEXT, None),
        ("f", 200, None, "no readable response has the revisited payload"),
    ]
