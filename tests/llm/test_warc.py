import gzip
import io
import random
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from smeltery.errors import InvalidInputError
from smeltery.llm.warc import read_warc, write_warc
from smeltery.llm.warc_format import serialize_record, read_records
from tests.support import create_df, records

PAGE_SCHEMA = "page_id long, url string, html string"


def resource(block):
    return serialize_record({"WARC-Type": "resource"}, block, 1)


def corrupt_record(member, old, new):
    """Deliberately corrupt a test record by replacing bytes inside its gzip member."""
    return gzip.compress(gzip.decompress(member).replace(old, new))


def test_reads_records_of_any_size_by_content_length_and_reports_offsets():
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n",
        random.Random(9).randbytes(100_000),
        bytes(5_000_000),
    ]
    archive = b"".join(map(resource, blocks))
    actual = list(read_records(io.BytesIO(archive)))
    assert [(record.payload, record.problem) for record in actual] == [
        (b, None) for b in blocks
    ]
    for record in actual:
        member = zlib.decompressobj(31).decompress(archive[record.offset :])
        assert member.endswith(record.payload + b"\r\n\r\n")


def test_reads_gzip_member_with_multiple_records():
    archive = gzip.compress(gzip.decompress(resource(b"a") + resource(b"b")))
    assert [record.payload for record in read_records(io.BytesIO(archive))] == [
        b"a",
        b"b",
    ]


def test_reports_corrupt_records_and_continues_reading():
    valid = resource(b"hello")
    corrupted = [
        corrupt_record(valid, b"hello", b"jello"),
        corrupt_record(valid, b"Length: 5", b"Length: 4"),
        corrupt_record(valid, b"Length: 5", b"Length: x"),
        serialize_record({"WARC-Payload-Digest": "sha1:AAAA"}, b"hello", 1),
    ]
    actual = read_records(io.BytesIO(b"".join([*corrupted, valid, valid[:-20]])))
    assert [record.problem for record in actual] == [
        "wrong block digest",
        "the block does not end at its Content-Length",
        "no WARC header with a Content-Length",
        "wrong payload digest",
        None,
        "broken gzip member: the file ends inside it",
    ]


def test_corrupt_gzip_member_does_not_affect_other_records():
    first = resource(b"a")
    middle = resource(random.Random(10).randbytes(300))
    last = resource(b"z")
    # Deliberately truncated or corrupted gzip members, and garbage bytes between members.
    corrupted = [middle[:size] for size in range(1, len(middle) - 4)]
    corrupted += [
        middle[:i] + b"\xff" * 4 + middle[i + 4 :] for i in range(10, len(middle) - 4)
    ]
    corrupted += [bytes(size) for size in range(2**14 - 4, 2**14 + 4)]
    corrupted += [b"?" + gzip.compress(b"no record") + b"\x1f\x8b\x08" * 50]
    for part in corrupted:
        actual = list(read_records(io.BytesIO(first + part + last)))
        assert actual[0] == next(read_records(io.BytesIO(first)))
        assert actual[-1] == next(read_records(io.BytesIO(last)))._replace(
            offset=len(first + part)
        )
        assert any(record.problem for record in actual[1:-1])


def test_non_strict_read_continues_after_truncated_member(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        resource(b"a") + resource(b"cut")[:40] + resource(b"z")
    )
    actual = records(read_warc(spark, str(tmp_path), strict=False).orderBy("offset"))
    outcomes = [(record["payload"], record["problem"] is None) for record in actual]
    assert outcomes == [(b"a", True), (b"", False), (b"z", True)]


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_revisit_records_refer_to_max_page_id(
    spark, tmp_path, settings, broadcast_limit
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    pages = [
        (1, "http://a/", "é same"),
        (2, "http://b/ c", "é same"),
        (3, None, "x"),
        (4, "", "x"),
    ]
    output_dir = str(tmp_path / "my 100% [archive]")
    timestamp = datetime(2024, 1, 2, tzinfo=UTC)
    manifest_df = write_warc(
        create_df(spark, PAGE_SCHEMA, *pages),
        output_dir,
        min_revisit_bytes=2,
        captured_at=timestamp,
    )
    assert sum(file["n_records"] for file in records(manifest_df)) == 4

    revisit, response, *small_records = records(
        read_warc(spark, output_dir).orderBy("page_id")
    )
    assert (revisit["record_type"], response["record_type"]) == ("revisit", "response")
    assert (revisit["payload"], revisit["payload_bytes"]) == (b"", 7)
    assert (revisit["refers_to"], revisit["refers_to_record"]) == (
        2,
        response["record_id"],
    )
    assert (response["payload"], response["url"]) == (
        "é same".encode(),
        "http://b/%20c",
    )
    assert dict(response["headers"])["warc-date"] == "2024-01-02T00:00:00Z"
    assert [record["record_type"] for record in small_records] == [
        "response",
        "response",
    ]
    with pytest.raises(InvalidInputError):
        write_warc(create_df(spark, PAGE_SCHEMA, *pages), output_dir)


def test_strict_read_raises_on_corrupt_record(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record(resource(b"hello"), b"hello", b"jello")
    )
    assert (
        read_warc(spark, str(tmp_path), strict=False).first().problem
        == "wrong block digest"
    )
    with pytest.raises(PythonException, match="wrong block digest"):
        read_warc(spark, str(tmp_path)).collect()
