"""Distributed search for repeated windows, using shards that each fit in one task.

Looking up every document in every other shard's index would be quadratic. Instead the text is
partitioned by content, so identical windows are always co-located in one shard.

1. Documents are materialized in *blocks* of bounded size. A block and a position identify a window.
2. A window's *anchor* is its minimizer (the minimum hash of its shorter n-grams), so identical
   windows have the same anchor. Adjacent windows usually share an anchor, and together form a
   *passage*. Anchors are counted across the corpus; a passage with a unique anchor cannot contain
   a repeat.
3. The remaining passages are partitioned by anchor. To avoid skew, passages with a hot anchor are
   split into individual windows, which are partitioned by their own hash.
4. Each shard indexes its passages and emits the windows that also occur in an earlier document.
5. Each block converts its repeated windows into document spans.

Hashes are only used for routing. Windows are compared by their content.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from smeltery.llm.columns import BYTE_SPANS_TYPE, null_to_empty
from smeltery.llm.frames import store, temporary_stores
from smeltery.llm.passages import RepeatSearch

_MAX_RANK = 2**63 - 1
_BYTES_PER_ROW = 64

_ANCHOR_COUNTS_SCHEMA = "bucket long, block long, anchor array<long>, uses array<int>"
_SHARED_ANCHORS_SCHEMA = (
    "block long, anchor array<long>, uses array<int>, hot array<boolean>"
)
_PASSAGES_SCHEMA = (
    "shard long, block long, rank array<long>, position array<int>, passages binary, "
    "size array<int>, windows array<int>, same_as array<int>"
)
_REPEATED_RUNS_SCHEMA = "block long, position array<int>, windows array<int>"
_RESULT_SCHEMA = f"found struct<units: long, repeated: long, spans: {BYTE_SPANS_TYPE}>"


def find_repeats(
    docs: DataFrame, search: RepeatSearch, key: str, text: str, output_col: str
) -> DataFrame:
    """Add a struct ``output_col`` of total ``units``, ``repeated`` units and their ``spans``."""
    blocks_df = _materialize_blocks(docs, key, text, search.sharding.block_bytes)
    with temporary_stores(docs.sparkSession) as stage_passages:
        with temporary_stores(docs.sparkSession) as stage_anchors:
            anchors_df = stage_anchors(
                _find_shared_anchors(search, blocks_df), "shared_anchors"
            )
            passages_df = stage_passages(
                _shard_passages(search, blocks_df, anchors_df), "passages"
            )
        repeats_df = store(_search_shards(search, passages_df), "repeated_windows")
    return (
        blocks_df.groupBy("block")
        .cogroup(repeats_df.groupBy("block"))
        .applyInArrow(
            lambda block, repeats: search.mark_block(block, repeats),
            StructType([*blocks_df.schema, *StructType.fromDDL(_RESULT_SCHEMA)]),
        )
        .drop("rank", "size", "row", "block")
        .toDF(*docs.columns, output_col)
    )


def _find_shared_anchors(search: RepeatSearch, blocks_df: DataFrame) -> DataFrame:
    """Return each block's anchors that occur more than once in the corpus."""
    n_buckets = _compute_partition_count(
        blocks_df, col("size"), search.sharding.block_bytes
    )
    return (
        blocks_df.select("block", "text")
        .mapInArrow(
            lambda batches: search.count_anchors(batches, n_buckets),
            _ANCHOR_COUNTS_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(_as_iterator_udf(search.keep_shared), _SHARED_ANCHORS_SCHEMA)
    )


def _shard_passages(
    search: RepeatSearch, blocks_df: DataFrame, anchors_df: DataFrame
) -> DataFrame:
    """Assign passages with shared anchors to shards; those not sent have a null ``shard``."""
    avg_windows = (search.reach + 1) // 2

    def estimate_load(occurrences: Column, is_hot: Column) -> Column:
        units = when(is_hot, avg_windows * search.length).otherwise(
            avg_windows + search.length
        )
        return occurrences.cast("long") * units

    loads_df = anchors_df.select(
        explode(zip_with("uses", "hot", estimate_load)).alias("load")
    )
    n_shards = _compute_partition_count(
        loads_df, col("load"), search.sharding.shard_units
    )
    return (
        blocks_df.select("block", "row", "rank", "text")
        .groupBy("block")
        .cogroup(anchors_df.drop("uses").groupBy("block"))
        .applyInArrow(
            lambda block, anchors: search.deal_block(block, anchors, n_shards),
            _PASSAGES_SCHEMA,
        )
    )


def _search_shards(search: RepeatSearch, passages_df: DataFrame) -> DataFrame:
    """Return each block's runs of repeated windows, plus metadata for its unsharded passages."""
    runs_df = (
        passages_df.filter("shard IS NOT NULL")
        .drop("windows", "same_as")
        .groupBy("shard")
        .applyInArrow(_as_iterator_udf(search.search_shard), _REPEATED_RUNS_SCHEMA)
    )
    unsharded_df = passages_df.filter("shard IS NULL").select(
        "block", "position", "windows", "same_as"
    )
    return runs_df.unionByName(unsharded_df, allowMissingColumns=True)


def _materialize_blocks(
    docs: DataFrame, key: str, text: str, block_bytes: int
) -> DataFrame:
    """Add ``rank``, ``row`` and ``block``, materialized so they are stable across task retries."""

    def assign_block_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for batch in batches:
            sizes = batch.to_numpy()
            yield pa.array(
                partition_id << 32 | (offset + np.cumsum(sizes) - sizes) // block_bytes
            )
            offset += sizes.sum()

    [text] = docs.select(text).columns
    names = [
        "text" if name == text else f"column_{i}" for i, name in enumerate(docs.columns)
    ]
    rank = coalesce(col(key).cast("long"), lit(_MAX_RANK))
    size = octet_length(null_to_empty(text)).cast("long") + _BYTES_PER_ROW
    indexed_df = docs.select("*", rank, size, monotonically_increasing_id())
    block = arrow_udf(assign_block_ids, "long").asNondeterministic()("size")
    return store(
        indexed_df.toDF(*names, "rank", "size", "row").withColumn("block", block),
        "blocks",
    )


def _as_iterator_udf(func: Callable) -> Callable:
    """Wrap ``func`` with iterator type hints so Spark streams each group in batches."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)

    return apply


def _compute_partition_count(df: DataFrame, weight: Column, limit: int) -> int:
    """Return the partition count that keeps the average weight per partition within ``limit``."""
    return (df.agg(F.sum(weight)).first()[0] or 0) // limit + 1
