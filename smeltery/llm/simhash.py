"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

Two fingerprints within a small Hamming distance are even closer in at least one segment (Norouzi,
Punjani and Fleet, 2012), so each segment gets its own hash table. A fingerprint is indexed by its
segment value and probes the values in a small Hamming ball around it. The resulting candidates are
verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    inline,
    lit,
    row_number,
    size,
    struct,
    when,
)

from smeltery.llm.arrays import (
    counts_to_offsets,
    flatten_lists,
    iter_batch_slices,
    concat_ranges,
    get_lengths,
)
from smeltery.llm.columns import make_batched_udf, build_row_key
from smeltery.llm.components import connected_components, reduce_to_stars
from smeltery.llm.frames import free_name, store, temporary_stores, with_group_extreme
from smeltery.llm.texts import as_bytes
from smeltery.operators.joins import lookup_join
from smeltery.session import Stage

SEED = 42

_SHINGLES_PER_BATCH = 2**15
_PAIRS_PER_BATCH = 2**20


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    The text is split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles, counting duplicates. A text with fewer than
    ``shingle_words`` words is a single shingle. Null texts and texts without words hash to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def hash_text(content: bytes) -> bytes:
        words = content.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted, strict=False))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(np.frombuffer(b"".join(map(hash_text, as_bytes(texts))), "<i8"))

    return make_batched_udf(hash_batch, "long")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each document.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id``
    is the smallest id in the connected component. Texts without words, including null texts, are
    duplicates of each other. All rows are returned, including duplicate rows. ``component_id`` is
    null only if every id in the group is null. Other columns are ignored.
    """
    rows, groups = _cluster_fingerprints(docs, shingle_words, max_distance, key, text)
    return lookup_join(rows, groups, "fingerprint").select(
        col("row.id").alias(key), "fingerprint", col("first.id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group of :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept. Null ids sort last and ties are broken by text hash. Among
    rows with the same id and text, the choice is arbitrary.
    """
    _, groups = _cluster_fingerprints(docs, shingle_words, max_distance, key, text)
    row_key_col = free_name(docs, "row")
    row_number_col = free_name(docs, "number")
    representatives = groups.select(col("first").alias(row_key_col)).distinct()
    return (
        # Match the key types exactly so that the window and the join share one shuffle.
        docs.withColumn(
            row_key_col,
            build_row_key(key, text).cast(representatives.schema[row_key_col].dataType),
        )
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(row_key_col).orderBy(row_key_col)),
        )
        .filter(col(row_number_col) == 1)
        .join(representatives.hint("merge"), row_key_col, "left_semi")
        .drop(row_key_col, row_number_col)
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, key: str, text: str
) -> tuple[DataFrame, DataFrame]:
    """Return (row key, fingerprint) pairs and the smallest row key in each fingerprint's group."""
    fingerprint_expr = fingerprint(text, shingle_words).alias("fingerprint")
    rows = store(
        docs.select(build_row_key(key, text).alias("row"), fingerprint_expr),
        "fingerprints",
    )
    with temporary_stores(docs.sparkSession) as stage:
        distinct = stage(
            rows.groupBy("fingerprint").agg(F.min("row").alias("row")), "distinct"
        )
        edges = find_hamming_edges(
            distinct.select("fingerprint"), max_distance, keep=stage
        )
        roots = connected_components(edges, stage).withColumnRenamed(
            "node", "fingerprint"
        )
        members = distinct.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
        groups = with_group_extreme(members, "root", "row", F.min, "first")
        return rows, store(groups.select("fingerprint", "first"), "near_duplicates")


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    max_cell_rows: int = 512,
    keep: Stage = store,
) -> DataFrame:
    """Return edges giving the same components as all fingerprint pairs within ``max_distance``.

    The input fingerprints are distinct. A *cell* is one bucket of one hash table: its entries plus
    the fingerprints that probe it. A cell with more than ``max_cell_rows`` rows is never collected.
    Instead, its remaining bits are split across ``max_distance + 1`` new tables, so any near pair
    must collide in at least one. This repeats until all cells are small, which bounds the work per
    fingerprint without losing any connection.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance is between 0 and 63 bits")
    probes = array(
        *(
            struct(
                _signed_long_literal(mask).alias("mask"),
                _signed_long_literal(flips).alias("flips"),
            )
            for mask, flips in _iter_probe_masks(max_distance)
        )
    )
    segment_value = col("fingerprint").bitwiseAND(col("mask"))
    probe_value = segment_value.bitwiseXOR(col("flips"))
    rows = (
        fingerprints.select("fingerprint", inline(probes))
        # Each pair only needs one comparison, so only the larger value probes the smaller.
        .filter(probe_value <= segment_value).select(
            "mask",
            probe_value.alias("value"),
            "fingerprint",
            (probe_value == segment_value).alias("is_entry"),
        )
    )

    small_cell_dfs = []
    while rows is not None:
        small_cell_df, rows = _split_oversized_cells(
            rows, max_distance, max_cell_rows, keep
        )
        small_cell_dfs.append(
            small_cell_df.select("mask", "value", "fingerprint", "is_entry")
        )
    cells = (
        reduce(lambda acc, df: acc.unionByName(df), small_cell_dfs)
        .groupBy("mask", "value")
        .agg(
            collect_list(when(col("is_entry"), col("fingerprint"))).alias("entries"),
            collect_list("fingerprint").alias("visitors"),
        )
        .filter((size("entries") > 0) & (size("visitors") > 1))
        .select("entries", "visitors")
    )
    return cells.mapInArrow(
        lambda batches: _verify_candidates(batches, max_distance), "a long, b long"
    )


def _iter_probe_masks(max_distance: int) -> Iterator[tuple[int, int]]:
    """Yield (segment mask, bits to flip) for each probe. The search radius is 0 or 1."""
    num_segments = max_distance // 2 + 1
    radius, remainder = divmod(max_distance, num_segments)
    for segment_index, bits in enumerate(np.array_split(np.arange(64), num_segments)):
        bit_masks = [1 << bit for bit in bits.tolist()]
        for num_flips in range(radius + (segment_index <= remainder)):
            for flips in combinations(bit_masks, num_flips):
                yield sum(bit_masks), sum(flips)


def _split_oversized_cells(
    rows: DataFrame, max_distance: int, max_cell_rows: int, keep: Stage
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of small cells, and those of oversized cells (if any) after splitting."""
    cell = struct("mask", "value").alias("cell")
    # A cell with at most max_distance unmasked bits can only hold a few fingerprints.
    can_split = bit_count(bitwise_not("mask")) > max_distance
    oversized_cells = keep(
        rows.groupBy("mask", "value")
        .agg(count("*").alias("rows"), bool_or("is_entry").alias("has_entry"))
        .filter((col("rows") > max_cell_rows) & can_split)
        .select(cell, "has_entry"),
        "crowded_cells",
    )
    # Safe to collect: there is one mask per table, bounded by max_distance rather than data size.
    masks = [
        mask for (mask,) in oversized_cells.select("cell.mask").distinct().collect()
    ]
    if not masks:
        return rows, None

    refined_masks = create_map(
        *(
            item
            for mask in masks
            for item in (
                _signed_long_literal(mask),
                array(*map(_signed_long_literal, _refine_mask(mask, max_distance + 1))),
            )
        )
    )
    joined = lookup_join(rows.select("*", cell), oversized_cells, "cell", "left")
    added_bits = col("fingerprint").bitwiseAND(col("finer").bitwiseXOR(col("mask")))
    refined_rows = (
        joined.filter("has_entry")
        .withColumn("finer", explode(refined_masks[col("mask")]))
        .select(
            col("finer").alias("mask"),
            col("value").bitwiseOR(added_bits).alias("value"),
            "fingerprint",
            "is_entry",
        )
    )
    return joined.filter(col("has_entry").isNull()), keep(refined_rows, "finer_cells")


def _refine_mask(mask: int, num_parts: int) -> list[int]:
    unmasked_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    return [mask | sum(unmasked_bits[part::num_parts]) for part in range(num_parts)]


def _signed_long_literal(bits: int) -> Column:
    return lit((bits + 2**63) % 2**64 - 2**63).cast("long")


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each cell's probes with its entries and emit one edge per matching fingerprint."""
    for batch in batches:
        pair_counts = get_lengths(batch["entries"]) * get_lengths(batch["visitors"])
        for batch_slice in iter_batch_slices(pair_counts, _PAIRS_PER_BATCH):
            entries = batch["entries"][batch_slice]
            probes = batch["visitors"][batch_slice]
            starts = np.repeat(
                counts_to_offsets(get_lengths(probes))[:-1], get_lengths(entries)
            )
            counts = np.repeat(get_lengths(probes), get_lengths(entries))
            left = np.repeat(flatten_lists(entries), counts)
            right = flatten_lists(probes)[concat_ranges(starts, counts)]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield pa.record_batch(
                list(reduce_to_stars(left[is_match], right[is_match])), ["a", "b"]
            )
