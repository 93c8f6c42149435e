"""Streaming table sinks. Each resumes from its table's checkpoint with exactly-once semantics.

``every`` is a processing-time trigger interval such as ``"10 seconds"``. If it is omitted, the
query processes all available data and stops.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from smeltery.operators.columns import conform_to_schema
from smeltery.operators.joins import lookup_join
from smeltery.operators.merge import deduplicate_by_key
from smeltery.session import default_settings, temporary_stages
from smeltery.sources.datasets import literal_table
from smeltery.storage import filesystem
from smeltery.storage.tables import SwapTable, Table

_MIN_PARTITIONS = 16
_BATCH_MARKER_PREFIX = "_batch-"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# RocksDB keeps state that grows with the data on executor disks instead of the JVM heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a mounted file system, the default checkpoint file manager shells out for every file rename.
_MOUNTED_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def append_stream(
    stream_df: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Append a stream to ``table``, creating the table or evolving its schema as needed."""
    if table.exists():
        stream_df = conform_to_schema(stream_df, table.widen(stream_df.schema))
    else:
        table.register(stream_df.schema)
    return start(
        stream_df.writeStream.format(table.format).option("path", table.path),
        table,
        every,
    )


def replace_stream(
    agg_df: DataFrame,
    table: SwapTable,
    every: str | None = None,
    *,
    many_groups: bool = False,
) -> StreamingQuery:
    """Overwrite ``table`` with the complete aggregation result after each micro-batch.

    Set ``many_groups`` to use the RocksDB state store when the group count grows with the data.
    """
    table.register(agg_df.schema)
    writer = agg_df.writeStream.outputMode("complete")
    writer = writer.foreachBatch(lambda batch_df, _: table.replace(batch_df))
    return start(writer, table, every, _ROCKSDB_STATE_CONF if many_groups else {})


def refresh_on_change(
    sources: Sequence[Table], table: SwapTable, compute: Callable[[], DataFrame]
) -> StreamingQuery:
    """Overwrite ``table`` with the result of ``compute()``, but only if a source has new files."""
    table.register(compute().schema)
    trigger_df = reduce(
        DataFrame.union, (source.read_stream().select() for source in sources)
    )

    def refresh(batch_df: DataFrame, _: int) -> None:
        if not batch_df.isEmpty():
            table.replace(compute())

    return start(trigger_df.writeStream.foreachBatch(refresh), table)


def upsert_daily_aggregates(
    stream_df: DataFrame,
    table: Table,
    date_col: str,
    aggregate: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
    finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert daily aggregates, accepting arbitrarily late data and rewriting only affected days.

    Without a watermark, a state store would retain and rewrite the entire history. Instead,
    ``aggregate`` computes each batch's totals, ``combine`` merges them into the running totals, and
    ``finalize`` converts those into partitions of ``table``. All three must output ``date_col``.

    Each day's running totals alternate between two directories (slots) and are tagged with the batch
    ID. A retry therefore starts from the same totals, and a batch reads at most two slots per day.
    """
    spark = table.spark
    totals_df = aggregate(stream_df)
    state_path = f"{table.checkpoint}/running_totals"
    state_schema = (
        StructType([*totals_df.schema]).add("_batch", "long").add("_slot", "integer")
    )

    def overwrite_partitions(
        df: DataFrame, path: str, file_format: str, *partition_cols: str
    ) -> None:
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.save(path, file_format, "overwrite", partition_cols)

    def read_state(days: Sequence[date | None]) -> DataFrame:
        paths = [f"{state_path}/{date_col}={day or _NULL_PARTITION}" for day in days]
        existing_paths = [
            path for path in paths if filesystem.glob_names(spark, path, "*")
        ]
        return spark.read.load(
            existing_paths, "parquet", state_schema, basePath=state_path
        )

    def merge_totals(
        delta_df: DataFrame, days: Sequence[date | None], batch_id: int
    ) -> DataFrame:
        prior_df = read_state(days).filter(col("_batch") < batch_id)
        slots = prior_df.groupBy(date_col).agg(max_by("_slot", "_batch")).collect()
        slots = broadcast(literal_table(spark, slots, "_day DATE, _current INT"))
        same_day = col(date_col).eqNullSafe(col("_day"))
        current_df = prior_df.join(
            slots, same_day & (col("_slot") == col("_current")), "semi"
        )
        merged_df = combine(delta_df.unionByName(current_df.select(*totals_df.columns)))
        return merged_df.join(slots, same_day, "left").select(
            *totals_df.columns,
            lit(batch_id).cast("bigint").alias("_batch"),
            coalesce(1 - col("_current"), lit(0)).alias("_slot"),
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_stages(spark) as stage:
            delta_df = stage(aggregate(batch_df), "batch_totals")
            # Safe to collect: the number of distinct days, and therefore of slots, is bounded.
            if not (
                days := [
                    day for (day,) in delta_df.select(date_col).distinct().collect()
                ]
            ):
                return
            state_df = merge_totals(delta_df, days, batch_id).hint(
                "rebalance", date_col
            )
            overwrite_partitions(state_df, state_path, "parquet", date_col, "_slot")
        # Each state file holds a single day, so no second shuffle is needed.
        latest_df = (
            read_state(days)
            .filter(col("_batch") == batch_id)
            .select(*totals_df.columns)
        )
        overwrite_partitions(finalize(latest_df), table.path, table.format, date_col)

    filesystem.make_folder(spark, state_path)
    table.register(finalize(combine(totals_df)).schema)
    return start(stream_df.writeStream.foreachBatch(upsert_batch), table, every)


def merge_stream(
    stream_df: DataFrame,
    table: SwapTable,
    keys: Sequence[str],
    order_by: Sequence[str],
    every: str | None = None,
    *,
    last: bool,
) -> StreamingQuery:
    """Upsert one row per key into ``table``: the last by ``order_by`` if ``last``, else the first.

    Incoming rows are compared with the existing row on ``order_by``. The table is the only state,
    so replays, batch boundaries and late data cannot change the result. A batch with no changes
    skips the table write, and an insert-only batch is appended. The table is rewritten only when a
    batch updates an existing row.
    """
    merge_key = struct(*keys).alias("_key")
    sort_key = struct(*order_by)

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        target_df = table.read()
        source_df = deduplicate_by_key(batch_df, keys, order_by, last=last)
        if not filesystem.has_data(table.spark, table.location):
            table.replace(source_df)
            return
        target_sort_key = col("_held")
        target_keys_df = target_df.select(merge_key, sort_key.alias("_held"))
        joined_df = source_df.select("*", merge_key).join(
            target_keys_df, "_key", "left"
        )
        should_upsert = target_sort_key.isNull() | (
            sort_key > target_sort_key if last else sort_key < target_sort_key
        )
        with temporary_stages(table.spark) as stage:
            changes_df = stage(joined_df.filter(should_upsert), "winners")
            change_count, update_count = changes_df.agg(
                count("*"), count(target_sort_key)
            ).first()
            upserts_df = changes_df.select(*target_df.columns)
            if update_count:
                unchanged_df = target_df.select("*", merge_key).join(
                    changes_df.select("_key"), "_key", "anti"
                )
                table.replace(unchanged_df.drop("_key").unionByName(upserts_df))
            elif change_count:
                upserts_df.write.save(table.location, table.format, "append")
                table.spark.catalog.refreshTable(table.name)

    table.register(stream_df.schema)
    return start(stream_df.writeStream.foreachBatch(merge_batch), table, every)


def buffer_until_matched(
    stream_df: DataFrame,
    lookup_table: Table,
    join_key: str,
    output_table: Table,
    pending_table: SwapTable,
    key_sample_df: DataFrame | None = None,
) -> StreamingQuery:
    """Buffer rows until ``lookup_table`` has their join key, then write them to ``output_table``.

    New rows on either side trigger a batch. Each batch writes to its own ``output_table`` directory,
    then swaps the unmatched rows into ``pending_table`` with a batch ID marker. A retry before the
    swap overwrites that directory, and a retry after the swap is skipped.

    ``key_sample_df`` is a static DataFrame with the stream's key distribution. Providing it avoids
    an extra pass over the stream.
    """
    spark = output_table.spark

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        if (
            filesystem.max_numeric_suffix(
                spark, pending_table.location, _BATCH_MARKER_PREFIX
            )
            == batch_id
        ):
            return
        keys_df = (
            lookup_table.read().select(join_key, lit(True).alias("_known")).distinct()
        )
        pending_df = pending_table.read()
        distribution_df = pending_df.select(join_key).union(
            (batch_df if key_sample_df is None else key_sample_df).select(join_key)
        )
        with temporary_stages(spark) as stage:
            joined_df = stage(
                lookup_join(
                    pending_df.unionByName(batch_df),
                    keys_df,
                    join_key,
                    "left",
                    distribution_df,
                ),
                "marked",
            )
            matched_df = joined_df.filter("_known").select(*stream_df.columns)
            matched_df.write.save(
                f"{output_table.path}/batch-{batch_id}",
                output_table.format,
                "overwrite",
            )
            with pending_table.replacing(
                joined_df.filter("_known IS NULL").select(*stream_df.columns)
            ) as path:
                filesystem.write_line(spark, f"{path}/{_BATCH_MARKER_PREFIX}{batch_id}")

    pending_table.register(stream_df.schema)
    output_table.register(stream_df.schema, options={"recursiveFileLookup": "true"})
    trigger_df = conform_to_schema(
        lookup_table.read_stream().filter(lit(False)).select(join_key), stream_df.schema
    )
    return start(
        stream_df.union(trigger_df).writeStream.foreachBatch(route_batch), output_table
    )


def start(
    writer: DataStreamWriter,
    table: Table,
    every: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming query using the target table's name and checkpoint location.

    ``conf`` applies only to this query and does not override options already set on the session.
    """
    conf = dict(conf or {})
    if filesystem.qualify_path(table.spark, table.checkpoint).startswith("file:"):
        conf |= _MOUNTED_CHECKPOINT_CONF
    # Use one partition per core: streams don't coalesce small ones, and each opens a state store.
    num_partitions = max(table.spark.sparkContext.defaultParallelism, _MIN_PARTITIONS)
    conf["spark.sql.shuffle.partitions"] = str(num_partitions)
    writer = writer.queryName(table.name).option("checkpointLocation", table.checkpoint)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with default_settings(table.spark, conf):
        return writer.start()
