"""Derive current state, SCD Type 2 history and a change feed from full table snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from smeltery.operators.merge import compute_change_feed
from smeltery.sources.datasets import literal_table
from smeltery.storage.maintenance import merge_history, upsert_table
from smeltery.storage.tables import SwapTable


@dataclass(frozen=True)
class SnapshotLog:
    """Full snapshots of one table, each identified by its timestamp in the ``taken_at`` column."""

    rows: DataFrame
    keys: Sequence[str]
    taken_at: str = "_extracted_at"

    def extracts(self) -> list[DataFrame]:
        """Return each snapshot, oldest first. An empty log yields a single empty snapshot."""
        return [self._extract(ts) for ts in self._times()] or [self.rows]

    def upsert_into(self, table: SwapTable) -> None:
        """Upsert new snapshots in order, keeping the latest row per key. Keys are never deleted."""
        for snapshot in self._newer_than(table):
            upsert_table(table, snapshot, self.keys)

    def record_history(self, table: SwapTable, compare_columns: Sequence[str]) -> None:
        """Merge new snapshots in order into an SCD Type 2 table, effective at the snapshot time."""
        for snapshot in self._newer_than(table):
            merge_history(
                table, snapshot, self.keys, compare_columns, col(self.taken_at)
            )

    def change_feed(self) -> DataFrame:
        """Return the inserts, updates and deletes between consecutive snapshots.

        Each row is also shifted to the next snapshot's timestamp to act as its preimage, so a
        single join compares all consecutive pairs.
        """
        df = self.rows.distinct()
        ts_pairs = list(pairwise(self._times()))
        next_ts_lookup = literal_table(
            df.sparkSession, ts_pairs, "_time BIGINT, _next BIGINT"
        )
        joined = df.join(next_ts_lookup, unix_micros(self.taken_at) == col("_time"))
        prev_df = joined.withColumn(self.taken_at, timestamp_micros("_next")).select(
            *df.columns
        )
        changes = compute_change_feed(prev_df, df, [self.taken_at, *self.keys])
        return changes.select(
            self.taken_at, "change_type", *df.drop(self.taken_at).columns
        )

    def _newer_than(self, table: SwapTable) -> list[DataFrame]:
        """Return the snapshots newer than the latest snapshot timestamp stored in ``table``."""
        max_ts = F.max(unix_micros(self.taken_at))
        high_watermark = table.read().agg(max_ts).first()[0] if table.exists() else None
        if high_watermark is None:
            return self.extracts()
        return [self._extract(ts) for ts in self._times() if ts > high_watermark]

    def _extract(self, ts_micros: int) -> DataFrame:
        return self.rows.filter(col(self.taken_at) == timestamp_micros(lit(ts_micros)))

    def _times(self) -> list[int]:
        """Return the sorted, distinct snapshot timestamps in epoch microseconds."""
        timestamps = self.rows.select(unix_micros(self.taken_at)).distinct().collect()
        return sorted(ts for (ts,) in timestamps)
