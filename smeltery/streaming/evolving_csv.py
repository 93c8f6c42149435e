"""Incremental CSV ingestion with schema inference and schema evolution.

A file stream fixes its schema at startup and maps CSV fields by position, so this loader streams
only the paths of new files. Each micro-batch reads them by header name and evolves the table schema.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    flatten,
    from_json,
    inline,
    lit,
    map_entries,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from smeltery.functions.text import quote_name
from smeltery.operators.columns import with_audit_timestamps
from smeltery.sources.csv_types import (
    INTEGER_TYPES,
    try_cast_text,
    infer_type,
    count_observed_types,
    widen_type,
)
from smeltery.sources.files import read_csv_by_header, replace_parquet, stream_paths
from smeltery.storage import filesystem
from smeltery.storage.tables import Table
from smeltery.streaming.sinks import start

_AUDIT_COLUMNS = {
    "rescued_data": "string",
    "surplus_fields": "array<string>",
    "source_file": "string",
    "ingestion_timestamp": "timestamp",
}


@dataclass(frozen=True)
class EvolvingCsvTable:
    """A Parquet table whose schema is inferred from, and evolves with, its source CSV files.

    Column names are lowercased. A column is added when its first value arrives and is null for
    older rows. Its type comes from ``type_hints`` or is inferred from all its values in that batch.
    Integer columns are widened when larger or fractional values arrive. Any other value that fails
    to cast becomes null and is preserved as JSON in ``rescued_data``. Fields beyond the header are
    preserved in ``surplus_fields``. Malformed rows therefore neither fail the load nor lose
    data.
    """

    table: Table
    type_hints: Mapping[str, str] = field(default_factory=dict)

    def load(self, landing_path: str, every: str | None = None) -> StreamingQuery:
        """Start a stream that ingests each file in ``landing_path`` exactly once."""
        paths_df = stream_paths(self.table.spark, landing_path)
        return start(
            paths_df.writeStream.foreachBatch(self._load_batch), self.table, every
        )

    def read(self) -> DataFrame:
        """Read all loaded rows using the latest schema."""
        self._register(self._column_types())
        return self.table.read()

    def _load_batch(self, files_df: DataFrame, batch_id: int) -> None:
        """Infer column types in one pass over the batch, then write the rows in a second."""
        paths = [row.path for row in files_df.collect()]
        raw_df = read_csv_by_header(
            self.table.spark,
            paths,
            "source_file",
            "surplus_fields",
            reserved=_AUDIT_COLUMNS,
        )
        if columns := raw_df.drop(*_AUDIT_COLUMNS).columns:
            known_types = self._column_types(before_batch=batch_id)
            self._write(
                raw_df, columns, self._fit(known_types, raw_df, columns), batch_id
            )

    def _fit(
        self, known_types: Mapping[str, str], raw_df: DataFrame, columns: list[str]
    ) -> dict[str, str]:
        unhinted = [name for name in columns if name not in self.type_hints]
        type_counts = count_observed_types(
            raw_df,
            [n for n in unhinted if known_types.get(n) in (None, *INTEGER_TYPES)],
        )
        types = dict(known_types)
        for name in columns:
            if name in self.type_hints:
                types.setdefault(name, self.type_hints[name])
            elif name in type_counts and name in known_types:
                types[name] = widen_type(known_types[name], type_counts[name])
            elif name in type_counts:
                types[name] = infer_type(type_counts[name])
        return types

    def _write(
        self,
        raw_df: DataFrame,
        columns: list[str],
        types: Mapping[str, str],
        batch_id: int,
    ) -> None:
        raw, typed = col("raw"), col("typed")
        cast_cols = [
            try_cast_text(raw[name], types[name]).alias(name)
            for name in columns
            if name in types
        ]
        parsed_df = raw_df.select(struct("*").alias("raw")).withColumn(
            "typed", struct(*cast_cols)
        )
        failed_casts = {
            name: when(typed[name].isNull(), raw[name]) if name in types else raw[name]
            for name in columns
        }
        rescued_json = to_json(
            struct(*(value.alias(name) for name, value in failed_casts.items()))
        )
        rescued_col = when(
            coalesce(*failed_casts.values()).isNotNull(), rescued_json
        ).alias("rescued_data")
        output_df = parsed_df.select(
            "typed.*", rescued_col, "raw.surplus_fields", "raw.source_file"
        )

        self._record(types, batch_id)
        # Each batch overwrites its own directory, which makes retries idempotent.
        replace_parquet(
            with_audit_timestamps(output_df, "ingestion_timestamp"),
            f"{self.table.path}/batch-{batch_id}",
        )

    @property
    def _schema_folder(self) -> str:
        return f"{self.table.path}/_schemas"

    def _column_types(self, before_batch: float = math.inf) -> dict[str, str]:
        file_names = filesystem.glob_names(
            self.table.spark, self._schema_folder, "*.json"
        )
        batch_ids = [int(name.removesuffix(".json")) for name in file_names]
        latest_id = max(
            (batch_id for batch_id in batch_ids if batch_id < before_batch),
            default=None,
        )
        if latest_id is None:
            return {}
        schema_json = filesystem.read_first_line(
            self.table.spark, f"{self._schema_folder}/{latest_id}.json"
        )
        return json.loads(schema_json or "{}")

    def _record(self, types: Mapping[str, str], batch_id: int) -> None:
        if types != self._column_types():
            path = f"{self._schema_folder}/{batch_id}.json"
            filesystem.write_line(self.table.spark, path, json.dumps(types))
            self.table.unregister()
        self._register(types)

    def _register(self, types: Mapping[str, str]) -> None:
        column_defs = (
            f"{quote_name(name)} {dtype}"
            for name, dtype in (types | _AUDIT_COLUMNS).items()
        )
        schema = StructType.fromDDL(", ".join(column_defs))
        self.table.register(schema, options={"recursiveFileLookup": "true"})


def summarize_rescued_data(df: DataFrame, group_col: str = "source_file") -> DataFrame:
    """Summarize the rescued data of an :class:`EvolvingCsvTable`, grouped by ``group_col``.

    For each ``column_name``, ``rescued_values`` is the count and ``example`` is the minimum value.
    Non-empty fields beyond the header are counted under ``surplus_fields``.
    """
    rescued_entries = map_entries(from_json("rescued_data", "MAP<STRING, STRING>"))
    surplus_entries = transform(
        F.filter("surplus_fields", lambda value: value != ""),
        lambda value: struct(lit("surplus_fields").alias("key"), value.alias("value")),
    )
    entries = flatten(array_compact(array(rescued_entries, surplus_entries)))
    return (
        df.select(col(quote_name(group_col)).alias("sender"), inline(entries))
        .groupBy(col("sender").alias(group_col), col("key").alias("column_name"))
        .agg(count("*").alias("rescued_values"), F.min("value").alias("example"))
    )
