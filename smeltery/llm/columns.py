"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    concat,
    length,
    lit,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from smeltery.llm.arrays import iter_batch_slices, get_lengths

BYTE_SPANS_TYPE = "array<struct<start: int, end: int>>"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def make_batched_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, batch_size: int = 2**20
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that passes ``kernel`` about ``batch_size`` bytes or list items per call."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_batch_slices(get_lengths(batch), batch_size):
                yield kernel(batch[row_slice])
        # The Python worker outlives the task, and its allocator would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()

    # Nondeterministic so the optimiser does not evaluate the UDF twice, for a filter and for output.
    return arrow_udf(apply_kernel, return_type).asNondeterministic()


def evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once even if a lambda in ``fn`` references it."""
    return transform(array(value), lambda x: fn(x))[0]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split the text into words on ASCII whitespace. Null gives an empty array."""
    return array_remove(split(null_to_empty(text), WHITESPACE_PATTERN), "")


def remove_spans(text: Column | str, spans: Column) -> Column:
    """Remove sorted, disjoint UTF-8 byte spans from the text. Nulls are preserved."""

    def concat_gaps(data: Column) -> Column:
        starts = concat(array(lit(0)), spans["end"])
        ends = concat(spans["start"], array(length(data)))
        gaps = zip_with(
            starts, ends, lambda a, b: data.substr(a + 1, b - a).cast("string")
        )
        return when(data.isNotNull(), array_join(gaps, ""))

    return evaluate_once(
        (col(text) if isinstance(text, str) else text).cast("binary"), concat_gaps
    )


def build_row_key(id_col: str, *content_cols: str) -> Column:
    """Build a non-null join key that distinguishes rows even if their ids are null or duplicated.

    Keys sort by id, nulls last. Rows with the same id and content share a key.
    """
    return struct(
        col(id_col).isNull().alias("unnamed"),
        col(id_col).alias("id"),
        xxhash64(*content_cols, *(col(name).isNull() for name in content_cols)).alias(
            "content"
        ),
    )
