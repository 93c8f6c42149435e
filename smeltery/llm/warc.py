"""Write pages to WARC archives, storing duplicates as revisit records, and read any WARC archive."""

from __future__ import annotations

import io
import re
import sys
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2, struct, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery.llm.arrays import iter_batch_slices, get_lengths
from smeltery.llm.columns import null_to_empty
from smeltery.llm.files import create_output_dir, write_task_file
from smeltery.llm.frames import store
from smeltery.llm.warc_format import (
    Record,
    base32_digest,
    serialize_record,
    read_records,
    parse_header_int,
)
from smeltery.operators.joins import lookup_join
from smeltery.sources.datasets import escape_glob_path
from smeltery.sources.task_files import open_file

_SUFFIX = ".warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 4 * 2**20
_RECORDS_SCHEMA = (
    "file string, offset long, record_type string, record_id string, url string, page_id long, "
    "payload binary, payload_bytes long, payload_digest string, refers_to_record string, "
    "refers_to long, headers map<string, string>, problem string"
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    compression_level: int = 4,
) -> DataFrame:
    """Write one WARC record per page to a new or empty directory shared by all executors.

    Among pages with the same payload of at least ``min_revisit_bytes``, the one with the largest id
    becomes a ``response`` and the rest become ``revisit`` records that refer to it. Only digests
    are shuffled to find duplicates. Returns each ``file`` with its ``n_records`` and ``n_bytes``.

    Null HTML is written as an empty payload. A null URL becomes ``about:blank``, and spaces and
    control characters in URLs are percent-encoded. Ids are integers, and null ids sort first. Rows
    that tie for the largest id are all written as responses. Empty input writes no archive. Other
    columns are ignored.
    """
    output_dir = create_output_dir(pages.sparkSession, output_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    rows = pages.select(
        col(key).cast("long").alias("id"),
        col(url).alias("url"),
        null_to_empty(html).cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    originals = store(
        rows.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max(struct("id", "url")).alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies"),
        "repeated_payloads",
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return

        def write(stream: pa.NativeFile) -> tuple[int, int]:
            record_count = 0
            for batch in chain([first_batch], batches):
                record_count += len(batch)
                for batch_slice in iter_batch_slices(
                    get_lengths(batch["payload"]), _BATCH_BYTES
                ):
                    records = (
                        _serialize_page(page, date, compression_level)
                        for page in batch[batch_slice].to_pylist()
                    )
                    stream.write(b"".join(records))
            return record_count, stream.tell()

        file_name, (n_records, n_bytes) = write_task_file(output_dir, _SUFFIX, write)
        yield pa.record_batch(
            {"file": [file_name], "n_records": [n_records], "n_bytes": [n_bytes]}
        )

    joined = lookup_join(rows, originals, "content", "left").drop("content")
    file_stats = joined.mapInArrow(
        write_partition, "file string, n_records long, n_bytes long"
    )
    return store(file_stats, "warc_files")


def read_warc(spark: SparkSession, input_dir: str, *, strict: bool = True) -> DataFrame:
    """Read one row per record from the ``.warc.gz`` files under ``input_dir``, if there are any.

    Each file is read sequentially by a single task, and its digests are verified. A revisit has an
    empty ``payload``, while its ``payload_bytes`` and ``payload_digest`` describe the original.
    ``page_id`` and ``refers_to`` are null for archives not written by :func:`write_warc`. A corrupt
    record fails the read. If ``strict`` is false, it instead produces a row with the error in
    ``problem``, and the valid records after it are still read.
    """
    return scan_warc(spark, input_dir, _row, _RECORDS_SCHEMA, strict=strict)


def scan_warc(
    spark: SparkSession,
    input_dir: str,
    to_row: Callable[[str, Record], dict | None],
    schema_ddl: str,
    *,
    strict: bool,
) -> DataFrame:
    """Read like :func:`read_warc`, with ``to_row(file, record)`` returning a row, or None to skip."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with io.BufferedReader(open_file(path), _BATCH_BYTES) as file:
                for record in read_records(file):
                    if strict and record.problem:
                        raise ValueError(
                            f"{path} at byte {record.offset}: {record.problem}"
                        )
                    if (row := to_row(path, record)) is None:
                        continue
                    rows.append(row)
                    buffered_bytes += sum(map(sys.getsizeof, row.values()))
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    # With only the path selected, binaryFile lists and partitions the files without reading them.
    files = spark.read.load(
        escape_glob_path(input_dir),
        "binaryFile",
        pathGlobFilter=f"*{_SUFFIX}",
        recursiveFileLookup=True,
    )
    return files.select("path").mapInArrow(read_files, schema_ddl)


def _serialize_page(page: dict, date: str, compression_level: int) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = base32_digest(payload)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _build_record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _build_target_uri(page),
        "WARC-Page-ID": page["id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    http_header_bytes = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    if original is None or original["id"] == page["id"]:
        return serialize_record(headers, http_header_bytes + payload, compression_level)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _build_record_id(original, digest, date),
        "WARC-Refers-To-Target-URI": _build_target_uri(original),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["id"],
    }
    return serialize_record(
        headers | revisit_headers, http_header_bytes, compression_level
    )


def _build_target_uri(page: dict) -> str:
    return _INVALID_HEADER_CHARS.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )


def _build_record_id(page: dict, digest: str, date: str) -> str:
    """Build a deterministic id that a revisit can derive without reading the original record.

    Identical captures get the same id.
    """
    name = f"{_build_target_uri(page)} {page['id']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _row(path: str, record: Record) -> dict:
    get_header = record.headers.get
    if get_header("warc-type") == "revisit":
        payload_bytes = parse_header_int(record.http_headers.get("content-length"))
    else:
        payload_bytes = len(record.payload)
    return {
        "file": path,
        "offset": record.offset,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "url": get_header("warc-target-uri"),
        "page_id": parse_header_int(get_header("warc-page-id")),
        "payload": record.payload,
        "payload_bytes": payload_bytes,
        "payload_digest": get_header("warc-payload-digest", "").partition(":")[2]
        or None,
        "refers_to_record": get_header("warc-refers-to"),
        "refers_to": parse_header_int(get_header("warc-refers-to-page-id")),
        "headers": record.headers,
        "problem": record.problem,
    }
