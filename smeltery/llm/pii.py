"""Detection and redaction of personally identifiable information (PII) in a text column."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from smeltery.llm.columns import make_batched_udf
from smeltery.llm.pii_parsers import KINDS, Scanner, Span
from smeltery.llm.texts import as_strings

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def find_personal_data(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Add ``pii_spans``: each match's ``kind``, ``start`` and exclusive ``end`` in code points.

    The four base kinds use leftmost matching with no overlap within a kind, and matches that fail
    validation are dropped: ``email``; ``ip``, four octets of at most 255; ``card``, 16 to 19 digits
    that pass the Luhn check; and ``phone``, a plus sign and 8 to 15 digits. The extra kinds never
    replace a base match: ``other_card`` and ``other_phone`` (adjacent to other numbers, or after a
    keyword such as "tel:"), ``ipv6``, ``url_login``, and the keyword-triggered ``iban``, ``ssn``,
    ``account`` and ``secret``. Spans are sorted by kind in the order above and then by start.
    Spans of different kinds may overlap.

    Rows are processed independently, with no shuffle. Null or empty text yields no spans.
    """
    kernel = _PiiScanKernel(lambda content, spans: spans, _SPANS_TYPE)
    result_type = "array<struct<kind: string, start: int, end: int>>"
    return docs.withColumn("pii_spans", make_batched_udf(kernel, result_type)(text))


def redact_personal_data(
    docs: DataFrame, *, text: str = "text", kinds: Collection[str] = KINDS
) -> DataFrame:
    """Replace :func:`find_personal_data` matches of the given kinds with tags such as ``[EMAIL]``.

    Overlapping spans are merged and take the first span's tag. Other text is unchanged, null text
    stays null, and no rows or columns are added or dropped.
    """
    if unknown := set(kinds) - set(KINDS):
        raise ValueError(f"unknown kinds of personal data: {sorted(unknown)}")

    def redact(content: str, spans: list[Span]) -> str | None:
        parts, cursor = [], 0
        for span in sorted(spans, key=lambda span: span.start):
            if span.kind in kinds:
                if span.start >= cursor:
                    parts += [content[cursor : span.start], f"[{span.kind.upper()}]"]
                cursor = max(cursor, span.end)
        # Most texts are unchanged; returning null avoids serializing them back to the JVM.
        return "".join([*parts, content[cursor:]]) if parts else None

    redacted = make_batched_udf(_PiiScanKernel(redact, pa.string()), "string")(text)
    return docs.withColumn(text, coalesce(redacted, text))


class _PiiScanKernel:
    """Batch kernel that applies ``callback`` to each text and its spans (one scanner per task)."""

    def __init__(
        self, callback: Callable[[str, list[Span]], object], result_type: pa.DataType
    ):
        self.use, self.result_type = callback, result_type

    @cached_property
    def scan(self) -> Scanner:
        return Scanner()

    def __call__(self, texts: pa.Array) -> pa.Array:
        results = [
            self.use(content, self.scan(content)) for content in as_strings(texts)
        ]
        return pa.array(results, self.result_type)
