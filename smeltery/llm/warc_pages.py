"""Read HTML pages from WARC archives, resolving revisit records to their original responses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from smeltery.llm.frames import store
from smeltery.llm.http_body import BodyDecodeError, decode_body
from smeltery.llm.warc import scan_warc
from smeltery.llm.warc_format import Record, base32_digest, parse_header_int
from smeltery.operators.joins import lookup_join

_CAPTURES_SCHEMA = (
    "file string, digest string, is_revisit boolean, "
    "page_id long, url string, status long, html string, problem string"
)
_PAGE_COLUMNS = ("page_id", "url", "status", "html", "problem")
_PAGE_CONTENT_TYPES = ("", "text/html", "application/xhtml+xml")


def read_pages(
    spark: SparkSession,
    directory: str,
    *,
    strict: bool = True,
    max_inflated: int = 2**27,
) -> DataFrame:
    """Read the ``page_id``, ``url``, HTTP ``status`` and ``html`` of each page from WARC archives.

    A page is an HTTP response or revisit record with an HTML or unspecified content type. Bodies
    are decoded by :func:`~smeltery.llm.http_body.decode_body`, and ``max_inflated`` protects tasks
    from decompression bombs. A revisit takes its HTML from a response with the same payload digest
    in any archive under ``directory``.

    A page with an unreadable or missing body has a null ``html`` and the reason in ``problem``.
    A corrupt record fails the read if ``strict`` is set, and is otherwise reported the same way.
    An empty body yields an empty string, captures are not deduplicated, and a directory without
    archives yields no rows.
    """
    to_row = partial(_parse_capture, max_inflated=max_inflated)
    captures = store(
        scan_warc(spark, directory, to_row, _CAPTURES_SCHEMA, strict=strict), "captures"
    )
    responses = captures.filter("NOT is_revisit")
    revisits = _resolve_revisits(captures.filter("is_revisit").drop("html"), responses)
    return responses.select(*_PAGE_COLUMNS).union(revisits.select(*_PAGE_COLUMNS))


def _resolve_revisits(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Fill in each revisit's HTML from a response with the same payload digest.

    Bodies are replicated once per referencing archive to avoid skew on frequently revisited pages.
    They are never broadcast, because their compressed size does not bound their size in memory.
    """
    revisit_keys = store(
        revisits.select("digest", "file").dropna().distinct(), "revisited"
    )
    digests = store(revisit_keys.select("digest").distinct(), "revisited_digests")
    readable = responses.select("digest", "html").dropna()
    bodies = (
        lookup_join(readable, digests, "digest")
        .groupBy("digest")
        .agg(F.min("html").alias("html"))
        .join(revisit_keys.hint("merge"), "digest")
    )
    missing_body_error = when(
        col("html").isNull(), "no readable response has the revisited payload"
    )
    return revisits.join(bodies.hint("merge"), ["digest", "file"], "left").withColumn(
        "problem", missing_body_error
    )


def _parse_capture(path: str, record: Record, max_inflated: int) -> dict | None:
    get_header = record.headers.get
    http_headers = record.http_headers
    row = {
        "file": path,
        "is_revisit": False,
        "page_id": parse_header_int(get_header("warc-page-id")),
        "url": get_header("warc-target-uri", "").strip("<>") or None,
        "status": parse_header_int(http_headers.get(":status")),
        "problem": record.problem,
    }
    if record.problem:
        return row
    if (
        http_headers.get("content-type", "").partition(";")[0].strip().lower()
        not in _PAGE_CONTENT_TYPES
    ):
        return None
    digest = get_header("warc-payload-digest", "").partition(":")[2].upper() or None
    if get_header("warc-type") == "revisit":
        return row | {"is_revisit": True, "digest": digest}
    if get_header("warc-type") != "response" or row["status"] is None:
        return None
    try:
        html = decode_body(record.payload, http_headers, max_inflated)
    except BodyDecodeError as error:
        return row | {"problem": str(error)}
    return row | {"digest": digest or base32_digest(record.payload), "html": html}
