"""Executor-side logic for each stage of :mod:`smeltery.llm.repeats`, which defines the terms."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from smeltery.llm.arrays import (
    counts_to_offsets,
    flatten_lists,
    group_by_key,
    build_list_array,
    merge_spans,
    concat_ranges,
    run_start_mask,
    mix64,
    get_lengths,
    reduce_sliding_windows,
    to_contiguous_array,
    hash_windows,
)
from smeltery.llm.texts import (
    Bytes,
    Words,
    concat_utf8,
    to_byte_spans,
    split_bytes,
    get_text_indices,
)

_WINDOWS_PER_BATCH = 2**15
_REFERENCE_COLUMNS = ("position", "windows", "same_as")


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings. These do not affect the result.

    A block holds about ``block_bytes`` of documents and a shard about ``shard_units`` bytes or
    words of passages. An anchor is a hot key if it has more than ``hot_uses`` passages.
    """

    block_bytes: int = 4 * 2**20
    shard_units: int = 3 * 2**19
    hot_uses: int = 4096


class Shard(NamedTuple):
    """The data to index and the passages to look up in that index."""

    symbols: (
        np.ndarray
    )  # Distinct passages as positive integers, each terminated by a 0.
    first_ranks: (
        np.ndarray
    )  # Per symbol, the rank of the earliest document containing its passage.
    starts: np.ndarray  # Offset of each input passage in ``symbols``.
    lengths: np.ndarray  # Length of each input passage.
    ranks: np.ndarray  # Rank of each input passage's source document.


@dataclass(frozen=True)
class RepeatSearch:
    """Finds windows of ``length`` units that also occur in an earlier document.

    ``search(shard, length)`` returns a duplicate flag for every window of every passage in a shard,
    in order. Anchors are hashes of ``gram`` units.
    """

    units: type[Bytes | Words]
    length: int
    gram: int
    search: Callable[[Shard, int], np.ndarray]
    sharding: ShardingConfig

    def __post_init__(self):
        if not 1 <= self.gram < self.length:
            raise ValueError(
                "a window has at least two units, and more than its anchor"
            )

    @property
    def reach(self) -> int:
        """The number of windows covering one n-gram, which is also the maximum per passage."""
        return self.length - self.gram + 1

    def _passages(
        self, units: Bytes | Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each passage's start, window count and anchor. Passages never span two texts."""
        run_starts = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        for start in range(0, units.bounds[-1], _WINDOWS_PER_BATCH):
            hashes = units.hashes(start, start + _WINDOWS_PER_BATCH + self.length - 1)
            min_hashes = reduce_sliding_windows(
                hash_windows(hashes, self.gram), self.reach, np.minimum
            )
            run_offsets = np.flatnonzero(run_start_mask(min_hashes))
            run_starts.append(start + run_offsets)
            anchors.append(mix64(min_hashes[run_offsets]))
        run_starts = np.concatenate(run_starts)
        anchors = np.concatenate(anchors).view(np.int64)
        run_starts = run_starts[run_start_mask(anchors)]
        anchors = anchors[run_start_mask(anchors)]

        has_window = np.diff(units.bounds) >= self.length
        lows = units.bounds[:-1][has_window]
        highs = units.bounds[1:][has_window]
        highs = highs - self.length + 1
        first_runs = np.searchsorted(run_starts, lows, side="right") - 1
        counts = np.searchsorted(run_starts, highs) - first_runs
        runs = concat_ranges(first_runs, counts)
        starts = np.maximum(run_starts[runs], np.repeat(lows, counts))
        ends = np.minimum(
            np.append(run_starts, units.bounds[-1])[runs + 1], np.repeat(highs, counts)
        )
        starts, window_counts, source_idx = _split_ranges(
            starts, ends - starts, np.full(len(runs), self.reach)
        )
        return starts, window_counts, anchors[runs[source_idx]]

    def count_anchors(
        self, batches: Iterator[pa.RecordBatch], num_buckets: int
    ) -> Iterator[pa.RecordBatch]:
        """Count passages per distinct anchor in each block, with one row per block and bucket."""
        for batch in batches:
            blocks = batch["block"].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(blocks)), len(blocks)]
            ):
                _, _, anchors = self._passages(self.units(batch["text"][start:end]))
                anchors, passage_counts = np.unique(anchors, return_counts=True)
                # Bucket by the high bits, so the sorted anchors are already grouped.
                bucket = ((anchors >> 32) * num_buckets) >> 32
                bucket, columns = group_by_key(
                    bucket, anchor=anchors, uses=passage_counts.astype(np.int32)
                )
                block = np.full(len(bucket), blocks[start])
                yield pa.record_batch(
                    {"bucket": bucket % num_buckets, "block": block, **columns}
                )

    def keep_shared(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Filter a bucket to its shared anchors, grouped by block, and flag the hot keys."""
        hot_anchors = np.zeros(0, np.int64)

        def resolve(
            anchor_counts: pa.Table, is_last: bool
        ) -> tuple[pa.RecordBatch, np.ndarray]:
            nonlocal hot_anchors
            blocks, anchors, counts = (
                column.to_numpy() for column in anchor_counts.columns
            )
            codes = pa.array(anchors).dictionary_encode().indices.to_numpy()
            totals = np.bincount(codes, counts)[codes]
            is_hot = (totals > self.sharding.hot_uses) | np.isin(anchors, hot_anchors)
            hot_anchors = np.union1d(hot_anchors, anchors[is_hot])
            emit = is_hot | (totals > 1) & is_last
            columns = {
                "anchor": anchors[emit],
                "uses": counts[emit],
                "hot": is_hot[emit],
            }
            block, shared = group_by_key(blocks[emit], **columns)
            return pa.record_batch({"block": block, **shared}), is_hot

        tables = (_explode_lists(batch, "anchor", "uses") for batch in batches)
        return _resolve_incrementally(
            tables, 8 * self.sharding.block_bytes // self.reach, resolve
        )

    def deal_block(
        self, block: pa.Table, shared: pa.Table, num_shards: int
    ) -> pa.Table:
        """Partition a block's passages into one row per shard.

        An extra row with a null shard holds references for the passages deduplicated locally.
        """
        block = block.sort_by("row")
        units = self.units(block["text"])
        ranks = block["rank"].to_numpy()
        starts, window_counts, anchors = self._passages(units)
        shared_anchors = flatten_lists(shared["anchor"])
        candidates = np.flatnonzero(np.isin(anchors, shared_anchors))
        selected, passages, refs = self._stand_ins(
            units, ranks, starts[candidates], window_counts[candidates]
        )
        starts, window_counts, anchors = (
            values[candidates[selected]] for values in (starts, window_counts, anchors)
        )

        is_hot = np.isin(anchors, shared_anchors[flatten_lists(shared["hot"])])
        hot_starts = concat_ranges(starts[is_hot], window_counts[is_hot])
        selected, hot_windows, hot_refs = self._stand_ins(
            units, ranks, hot_starts, np.ones_like(hot_starts)
        )
        positions = np.concatenate([starts[~is_hot], hot_starts[selected]])
        shard_keys = [
            anchors[~is_hot].view(np.uint64),
            self._hashes_of_windows(units, hot_starts[selected]),
        ]
        shard, columns = group_by_key(
            (np.concatenate(shard_keys) % np.uint64(num_shards)).astype(np.int64),
            rank=ranks[get_text_indices(units, positions)],
            position=positions.astype(np.int32),
            passage=pa.concat_arrays([passages.filter(~is_hot), hot_windows]),
        )
        columns |= _compress_passages(columns.pop("passage"))
        ref_columns = [[values] for values in np.hstack([refs, hot_refs])]
        parts = pa.table({"shard": shard, **columns}), pa.table(
            ref_columns, list(_REFERENCE_COLUMNS)
        )
        result = pa.concat_tables(parts, promote_options="default")
        return result.add_column(1, "block", pa.repeat(block["block"][0], len(result)))

    def _stand_ins(
        self,
        units: Bytes | Words,
        text_ranks: np.ndarray,
        starts: np.ndarray,
        window_counts: np.ndarray,
    ) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Deduplicate passages within a block, keeping at most two representatives of each.

        One represents the earliest document containing the passage, the other all later documents.
        Returns the representatives' indices and bytes, and a reference from each dropped passage to
        the representative whose result it shares.
        """
        distinct: dict[bytes, int] = {}
        byte_starts, byte_ends = units.byte_spans(
            starts, starts + window_counts + self.length - 1
        )
        texts = map(
            units.data.__getitem__, map(slice, byte_starts.tolist(), byte_ends.tolist())
        )
        codes = np.fromiter(
            (distinct.setdefault(text, len(distinct)) for text in texts), np.int64
        )
        ranks = text_ranks[get_text_indices(units, starts)]
        dedup_keys = 2 * codes + (ranks > _min_rank_per_code(codes, ranks)[codes])
        _, selected, inverse = np.unique(
            dedup_keys, return_index=True, return_inverse=True
        )
        same_as = starts[selected[inverse]]
        refs = np.stack([starts, window_counts, same_as]).compress(
            same_as != starts, axis=1
        )
        selected = np.sort(selected)
        passages = pa.array(list(distinct), pa.large_binary()).take(codes[selected])
        return selected, passages, refs.astype(np.int32)

    def _hashes_of_windows(
        self, units: Bytes | Words, starts: np.ndarray
    ) -> np.ndarray:
        result = np.zeros(len(starts), np.uint64)
        if len(starts):
            hashes = units.hashes(0, units.bounds[-1])
            for offset in range(self.length):
                result = mix64(result + hashes[starts + offset])
        return result

    def search_shard(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Index a shard's passages and return the runs of repeated windows, grouped by block.

        Fully repeated passages are evicted from the buffer, as earlier ones cover all their windows.
        """
        tables = (
            _explode_lists(batch, "rank", "position").append_column(
                "passage", _decompress_passages(batch)
            )
            for batch in batches
        )
        max_rows = 2 * self.sharding.shard_units // self.length
        return _resolve_incrementally(
            tables, max_rows, lambda table, _: self._search(table)
        )

    def _search(self, table: pa.Table) -> tuple[pa.RecordBatch, np.ndarray]:
        passages = to_contiguous_array(table["passage"]).dictionary_encode()
        codes = passages.indices.to_numpy()
        ranks = np.unique(table["rank"].to_numpy(), return_inverse=True)[1].astype(
            np.int32
        )
        units = self.units(passages.dictionary)
        lengths = np.diff(units.bounds)
        shard = Shard(
            symbols=np.insert(units.codes() + 1, units.bounds[1:], 0),
            first_ranks=np.repeat(_min_rank_per_code(codes, ranks), lengths + 1),
            starts=units.bounds[codes] + codes,
            lengths=lengths[codes],
            ranks=ranks,
        )
        repeated = self.search(shard, self.length)

        window_counts = shard.lengths - self.length + 1
        blocks = np.repeat(table["block"].to_numpy(), window_counts)[repeated]
        positions = concat_ranges(table["position"].to_numpy(), window_counts)[repeated]
        run_starts = np.flatnonzero(
            run_start_mask(blocks) | run_start_mask(positions - np.arange(len(blocks)))
        )
        block, runs = group_by_key(
            blocks[run_starts],
            position=positions[run_starts].astype(np.int32),
            windows=np.diff(run_starts, append=len(blocks)).astype(np.int32),
        )
        fully_repeated = np.logical_and.reduceat(
            repeated, counts_to_offsets(window_counts)[:-1]
        )
        return pa.record_batch({"block": block, **runs}), fully_repeated

    def mark_block(self, block: pa.Table, results: pa.Table) -> pa.Table:
        """Annotate each row of a block with the spans covered by its repeated windows."""
        block = block.sort_by("row")
        units = self.units(block["text"])
        runs = results.filter(results["same_as"].is_null())
        refs = results.filter(results["same_as"].is_valid())
        repeated = np.zeros(units.bounds[-1] + 1, bool)
        repeated[
            concat_ranges(
                flatten_lists(runs["position"]), flatten_lists(runs["windows"])
            )
        ] = True
        positions, window_counts, same_as = (
            flatten_lists(refs[name]) for name in _REFERENCE_COLUMNS
        )
        duplicates = concat_ranges(positions, window_counts)
        representatives = concat_ranges(same_as, window_counts)
        # Two passes: a representative may itself have been split into windows and deduplicated.
        for _ in range(2):
            repeated[duplicates] = repeated[representatives]

        edges = np.flatnonzero(np.diff(repeated, prepend=False))
        starts = edges[0::2]
        ends = edges[1::2] + self.length - 1
        spans, repeated_counts = to_byte_spans(
            units, *merge_spans(starts, ends, get_text_indices(units, starts))
        )
        matches = pa.StructArray.from_arrays(
            [np.diff(units.bounds), repeated_counts, spans],
            ["units", "repeated", "spans"],
        )
        return block.append_column("found", matches)


def _resolve_incrementally(
    tables: Iterator[pa.Table],
    max_rows: int,
    resolve: Callable[[pa.Table, bool], tuple[pa.RecordBatch, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Process a group incrementally, since a skewed one may receive rows from every block.

    Whenever the buffer exceeds ``max_rows``, and at the end, ``resolve`` returns the results so far
    and a mask of the rows to evict. A typical group needs only one call.
    """
    buffer, num_rows = [], 0
    for chunk in tables:
        if num_rows > max_rows:
            table = pa.concat_tables(buffer)
            results, is_resolved = resolve(table, False)
            yield results
            buffer = [table.filter(~is_resolved)]
            num_rows = len(buffer[0])
            max_rows = max(max_rows, 2 * num_rows)
        buffer.append(chunk)
        num_rows += len(chunk)
    yield resolve(pa.concat_tables(buffer), True)[0]


def _explode_lists(batch: pa.RecordBatch, *columns: str) -> pa.Table:
    """Explode equal-length list columns into one row per element, keeping the block id."""
    blocks = np.repeat(batch["block"].to_numpy(), get_lengths(batch[columns[0]]))
    return pa.table(
        {"block": blocks, **{name: batch[name].flatten() for name in columns}}
    )


def _compress_passages(passages: pa.ListArray) -> dict[str, pa.Array]:
    """Compress each passage list into one zstd frame, far smaller than with shuffle compression."""
    data, offsets = concat_utf8(passages.flatten())
    compress = zstandard.ZstdCompressor(level=1).compress
    spans = pairwise(offsets[passages.offsets.to_numpy()].tolist())
    return {
        "passages": pa.array(
            [compress(data[start:end]) for start, end in spans], pa.binary()
        ),
        "size": build_list_array(passages.offsets, np.diff(offsets).astype(np.int32)),
    }


def _decompress_passages(batch: pa.RecordBatch) -> pa.Array:
    frames = map(zstandard.ZstdDecompressor().decompress, batch["passages"].to_pylist())
    return split_bytes(
        b"".join(frames), counts_to_offsets(flatten_lists(batch["size"]))
    )


def _split_ranges(starts: np.ndarray, lengths: np.ndarray, limits: np.ndarray):
    """Split ranges into chunks of at most ``limits``. Return starts, lengths and source indices."""
    chunk_counts = -(-lengths // limits)
    source_idx = np.repeat(np.arange(len(starts)), chunk_counts)
    offsets = concat_ranges(np.zeros_like(starts), chunk_counts) * limits[source_idx]
    return (
        starts[source_idx] + offsets,
        np.minimum(lengths[source_idx] - offsets, limits[source_idx]),
        source_idx,
    )


def _min_rank_per_code(codes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    min_ranks = np.full(
        codes.max(initial=-1) + 1, np.iinfo(ranks.dtype).max, ranks.dtype
    )
    np.minimum.at(min_ranks, codes, ranks)
    return min_ranks
