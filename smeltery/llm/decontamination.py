"""Benchmark decontamination using a broadcast hash index of benchmark word windows (n-grams)."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from smeltery.llm.arrays import (
    merge_spans,
    iter_batch_slices,
    get_lengths,
    hash_windows,
)
from smeltery.llm.columns import BYTE_SPANS_TYPE, remove_spans
from smeltery.llm.frames import free_name, store, with_struct_fields
from smeltery.llm.texts import Words, to_byte_spans, get_text_indices

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SEPARATOR_BYTES = _WORD.sub(b"", bytes(range(256)))
_HITS_SCHEMA = f"struct<n_words: long, n_hit: long, hit_items: array<string>, hit_spans: {BYTE_SPANS_TYPE}>"
_SPARE_SLOT_BITS = 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_percent: float = 5,
    text: str = "text",
    broadcast_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Annotate documents with their overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A window is
    any ``window`` consecutive words of an item, or the whole item if it is shorter. A document
    word is a hit if it falls within a matching window. The added columns are ``n_words``,
    ``n_hit``, ``hit_items`` (item ids as sorted strings), ``hit_spans`` (UTF-8 byte offsets) and
    ``contaminated`` (true if there are hits and they make up at least ``min_percent`` of words).

    The documents are not shuffled. At most ``broadcast_bytes`` of items, plus one item, are
    broadcast at once; a larger benchmark is checked in several passes with the same result.

    Null and empty texts in either table have no words. An item with a null id produces hits but
    is not listed. Duplicate items count once, while duplicate documents each keep their row. An
    empty benchmark flags no documents.
    """
    hits_col = free_name(docs, "hits")
    scanned_df = _with_benchmark_hits(
        docs, benchmark, hits_col, window, text, broadcast_bytes
    )
    is_contaminated = _is_contaminated(col(hits_col), min_percent)
    return with_struct_fields(
        scanned_df, col(hits_col).withField("contaminated", is_contaminated)
    ).drop(hits_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_percent: float = 5,
    text: str = "text",
    broadcast_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Drop contaminated documents and remove matching spans from the rest.

    See :func:`find_contamination` for the matching rules. The schema is unchanged, as are texts
    without hits, including nulls. A ``min_percent`` above 100 flags no document as contaminated.

    Removing a span can join the surrounding words into a new match. Edited documents are therefore
    checkpointed, rescanned and dropped if they match again, so no benchmark window remains in the
    result. ``docs`` is read twice and is not shuffled.
    """
    hits_col = free_name(docs, "hits")
    hits = col(hits_col)
    edited_df = (
        _with_benchmark_hits(docs, benchmark, hits_col, window, text, broadcast_bytes)
        .filter((hits["n_hit"] > 0) & ~_is_contaminated(hits, min_percent))
        .withColumn(text, remove_spans(text, hits["hit_spans"]))
        .drop(hits_col)
    )
    # Checkpoint between the two scans, or every task would hold two Python workers.
    candidates_df = docs.union(store(edited_df, "cut_documents"))
    scanned_df = _with_benchmark_hits(
        candidates_df, benchmark, hits_col, window, text, broadcast_bytes
    )
    return scanned_df.filter(hits["n_hit"] == 0).drop(hits_col)


def _is_contaminated(hits: Column, min_percent: float) -> Column:
    return (hits["n_hit"] > 0) & (100 * hits["n_hit"] >= min_percent * hits["n_words"])


def _with_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    hits_col: str,
    window: int,
    text: str,
    broadcast_bytes: int,
) -> DataFrame:
    """Add the struct column ``hits_col`` with each document's hits against the whole benchmark."""
    if window < 1:
        raise ValueError("a window has at least one word")
    scanned_df = docs.withColumn(hits_col, lit(None).cast(_HITS_SCHEMA))
    for chunk_idx, items in enumerate(
        _iter_benchmark_chunks(benchmark, broadcast_bytes)
    ):
        if chunk_idx:
            scanned_df = store(scanned_df, "benchmark_hits")
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _build_window_index(items, window)
        )
        prev_hits = col(hits_col)["hit_items"], col(hits_col)["hit_spans"]
        scanned_df = scanned_df.withColumn(
            hits_col, _make_scan_udf(broadcast_index)(text, *prev_hits)
        )
    return scanned_df


def _iter_benchmark_chunks(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the distinct items into chunks, checking their sizes before collecting any."""
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    num_chunks = 1
    while True:
        chunk_id = pmod(xxhash64("item_id", "text"), num_chunks)
        chunk_sizes = items.groupBy(chunk_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("load")
        )
        if chunk_sizes.filter(col("load") > max_bytes).isEmpty():
            return (items.filter(chunk_id == i).toArrow() for i in range(num_chunks))
        num_chunks *= 2


def _build_window_index(items: pa.Table, window: int) -> dict:
    """Build an index of the items' windows, sorted by hash, with a hash-prefix prefilter.

    Windows are stored as spans of the item text, so the index is a small multiple of its size.
    """
    words = Words(items["text"], _SEPARATOR_BYTES, lower_ascii=True)
    word_hashes = words.hashes(0, words.bounds[-1])
    starts = np.arange(len(word_hashes))
    item_indices = get_text_indices(words, starts)
    lengths = np.minimum(np.diff(words.bounds), window)[item_indices]
    in_bounds = starts + lengths <= words.bounds[item_indices + 1]
    starts = starts[in_bounds]
    item_indices = item_indices[in_bounds]
    lengths = lengths[in_bounds]

    hashes = np.zeros(len(starts), np.uint64)
    for length in np.unique(lengths):
        hashes[lengths == length] = hash_windows(word_hashes, length)[
            starts[lengths == length]
        ]
    shift = np.uint64(64 - max(len(hashes).bit_length() + _SPARE_SLOT_BITS, 20))
    prefix_filter = np.zeros(2 ** (64 - int(shift)), bool)
    prefix_filter[hashes >> shift] = True
    order = np.argsort(hashes)
    spans = np.column_stack(words.byte_spans(starts, starts + lengths))
    return {
        "lengths": np.unique(lengths).tolist(),
        "shift": shift,
        "in_use": prefix_filter,
        "hashes": hashes[order],
        "entries": np.column_stack([spans, item_indices]).astype(np.int32)[order],
        "text": words.data,
        "item_ids": items["item_id"].to_pylist(),
    }


def _make_scan_udf(broadcast_index):
    def scan(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, items, spans in batches:
            for rows in iter_batch_slices(get_lengths(texts), 2**19):
                yield _accumulate_hits(
                    broadcast_index.value, texts[rows], items[rows], spans[rows]
                )

    return arrow_udf(scan, _HITS_SCHEMA).asNondeterministic()


def _accumulate_hits(
    index: dict, texts: pa.Array, items: pa.Array, spans: pa.Array
) -> pa.Array:
    """Find hits against ``index`` and merge them with ``items`` and ``spans`` from earlier passes."""
    words = Words(texts, _SEPARATOR_BYTES, lower_ascii=True)
    matched_ids = [set(prev_ids or ()) for prev_ids in items.to_pylist()]
    hits = []
    for row, first_word, length, item_ids in _iter_window_matches(index, words):
        matched_ids[row] |= item_ids
        hits.append((first_word, first_word + length, row))

    rows = np.repeat(np.arange(len(texts)), get_lengths(spans))
    prev_word_bounds = [
        np.searchsorted(words.starts, words.text_bounds[rows] + byte_offsets.to_numpy())
        for byte_offsets in spans.flatten().flatten()
    ]
    word_spans = np.hstack(
        [np.array(hits, np.int64).reshape(-1, 3).T, [*prev_word_bounds, rows]]
    )
    hit_spans, n_hit = to_byte_spans(words, *merge_spans(*word_spans))
    hit_items = pa.array(
        [sorted(ids - {None}) for ids in matched_ids], pa.list_(pa.string())
    )
    return pa.StructArray.from_arrays(
        [np.diff(words.bounds), n_hit, hit_items, hit_spans],
        ["n_words", "n_hit", "hit_items", "hit_spans"],
    )


def _iter_window_matches(
    index: dict, words: Words
) -> Iterator[tuple[int, int, int, set]]:
    """Yield (row, first word, length, item ids) for each match, ruling out hash collisions."""
    word_hashes = words.hashes(0, words.bounds[-1])
    match_cache: dict[bytes, set] = {}
    for length in index["lengths"]:
        hashes = hash_windows(word_hashes, length)
        starts = np.flatnonzero(
            index["in_use"][(hashes >> index["shift"]).view(np.int64)]
        )
        low = np.searchsorted(index["hashes"], hashes[starts])
        high = np.searchsorted(index["hashes"], hashes[starts], side="right")
        rows = get_text_indices(words, starts)
        candidates = np.column_stack(
            [rows, starts, *words.byte_spans(starts, starts + length), low, high]
        )[(low < high) & (starts + length <= words.bounds[rows + 1])]
        for (
            row,
            first_word,
            start_byte,
            end_byte,
            first_entry,
            end_entry,
        ) in candidates.tolist():
            passage = words.data[start_byte:end_byte]
            if passage not in match_cache:
                match_cache[passage] = {
                    index["item_ids"][item_idx]
                    for item_start, item_end, item_idx in index["entries"][
                        first_entry:end_entry
                    ]
                    if _WORD.findall(index["text"], item_start, item_end)
                    == _WORD.findall(passage)
                }
            if match_cache[passage]:
                yield row, first_word, length, match_cache[passage]
