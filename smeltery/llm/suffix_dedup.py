"""Byte-level substring deduplication using one suffix array per shard."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, transform, when

from smeltery.llm.arrays import concat_ranges
from smeltery.llm.columns import evaluate_once, null_to_empty, remove_spans
from smeltery.llm.frames import free_name
from smeltery.llm.passages import RepeatSearch, Shard, ShardingConfig
from smeltery.llm.repeats import find_repeats
from smeltery.llm.suffix_array import build_suffix_array
from smeltery.llm.texts import Bytes

_NEIGHBOURS_PER_BATCH = 2**13


def remove_repeated_bytes(
    docs: DataFrame,
    *,
    min_bytes: int = 50,
    key: str = "doc_id",
    text: str = "text",
    sharding: ShardingConfig | None = None,
) -> DataFrame:
    """Remove every ``min_bytes``-byte substring that also occurs in a document with a smaller id.

    Texts are compared as UTF-8. Matches are found in the original input and never span document
    boundaries. Adds the columns ``n_bytes``, ``n_removed``, ``removed_spans`` (the maximal removed
    ranges), ``kept_bytes`` and ``kept_text``. A span may end inside a multi-byte character:
    ``kept_bytes`` is cut at that exact offset, while ``kept_text`` retains every character whose
    first byte is kept.

    All rows are returned. A null text has no bytes and a null ``kept_text``. Ids are integers, and
    null ids sort last. Rows with the same id, such as duplicate rows, are not deduplicated against
    each other, and repeats within a single document do not count as duplicates.
    """
    search = RepeatSearch(
        Bytes,
        min_bytes,
        max(1, min_bytes // 2 - 1),
        _find_repeated_windows,
        sharding or ShardingConfig(),
    )
    repeats_col = free_name(docs, "found")
    spans = col(repeats_col)["spans"]
    output_columns = {
        "n_bytes": col(repeats_col)["units"],
        "n_removed": col(repeats_col)["repeated"],
        "removed_spans": spans,
        "kept_bytes": remove_spans(null_to_empty(text), spans).cast("binary"),
        "kept_text": remove_spans(text, _align_to_char_boundaries(text, spans)),
    }
    return (
        find_repeats(docs, search, key, text, repeats_col)
        .withColumns(output_columns)
        .drop(repeats_col)
    )


def _find_repeated_windows(shard: Shard, length: int) -> np.ndarray:
    """Flag the windows that also occur in an earlier document.

    Equal windows are adjacent in the suffix array, so the minimum rank of each run identifies the
    earliest document that contains the window.
    """
    window_counts = shard.lengths - length + 1
    window_starts = concat_ranges(shard.starts, window_counts)
    is_window_start = np.zeros(len(shard.symbols), bool)
    is_window_start[window_starts] = True
    suffix_array = build_suffix_array(shard.symbols)
    suffix_array = suffix_array[is_window_start[suffix_array]]

    windows = sliding_window_view(shard.symbols, length)
    is_run_start = np.ones(len(suffix_array), bool)
    for start in range(1, len(suffix_array), _NEIGHBOURS_PER_BATCH):
        batch = windows[suffix_array[start - 1 : start + _NEIGHBOURS_PER_BATCH]]
        is_run_start[start : start + _NEIGHBOURS_PER_BATCH] = (
            batch[1:] != batch[:-1]
        ).any(axis=1)
    run_min_ranks = np.minimum.reduceat(
        shard.first_ranks[suffix_array], np.flatnonzero(is_run_start)
    )
    min_ranks = np.zeros_like(shard.first_ranks)
    min_ranks[suffix_array] = run_min_ranks[np.cumsum(is_run_start) - 1]
    return min_ranks[window_starts] < np.repeat(shard.ranks, window_counts)


def _align_to_char_boundaries(text: str, spans: Column) -> Column:
    """Round each span's start and end up to a UTF-8 character boundary."""

    def align_offset(data: Column, offset: Column) -> Column:
        is_continuation_1, is_continuation_2, is_continuation_3 = (
            data.substr(offset + step, lit(1)).between(lit(b"\x80"), lit(b"\xbf"))
            for step in (1, 2, 3)
        )
        return offset + when(~is_continuation_1, 0).when(~is_continuation_2, 1).when(
            ~is_continuation_3, 2
        ).otherwise(3)

    def align_spans(data: Column) -> Column:
        return transform(
            spans,
            lambda span: struct(
                *(
                    align_offset(data, span[field]).alias(field)
                    for field in ("start", "end")
                )
            ),
        )

    return evaluate_once(null_to_empty(text).cast("binary"), align_spans)
