"""Import CSV files into lake tables with nullable string columns, one table per file name."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    isnull,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from smeltery.errors import (
    FAILED,
    SPARK_FAILURES,
    SUCCESS,
    InvalidInputError,
    format_error,
)
from smeltery.functions.text import quote_name
from smeltery.operators.joins import lookup_join
from smeltery.plans.csv_import import headers
from smeltery.session import map_concurrently
from smeltery.sources import csv_text
from smeltery.sources.datasets import literal_table
from smeltery.storage.tables import Table
from smeltery.storage.warehouse import Schema, sanitize_name

log = logging.getLogger(__name__)

_DIRECTORY = "imported_tables"


@dataclass(frozen=True)
class ImportResult:
    """Result of an import: the loaded ``tables`` and the ``errors`` for tables that failed."""

    files: DataFrame
    tables: dict[str, Table]
    errors: dict[str, str]

    def report(self) -> DataFrame:
        """Return one row per file with its ``status``, loaded and bad row counts, and ``error``.

        ``loaded_rows`` is counted from the stored tables. ``bad_record_nos`` are 1-based, excluding
        the header. A file fails if it is unreadable, has no header, or its table write failed.
        """
        table_dfs = {name: table.read() for name, table in self.tables.items()}
        results = [(name, len(df.columns) - 1, None) for name, df in table_dfs.items()]
        results += [(name, None, error) for name, error in self.errors.items()]
        results_schema = "table_name STRING, width INT, table_error STRING"
        results_df = literal_table(self.files.sparkSession, results, results_schema)
        file_id_dfs = (
            df.select(quote_name(df.columns[-1])) for df in table_dfs.values()
        )
        loaded_ids = reduce(
            DataFrame.union, file_id_dfs, self.files.select("file_id").limit(0)
        )

        def get_bad_record_number(record: Column, index: Column) -> Column:
            is_malformed = size(csv_text.fields(record)) != col("width")
            return when(is_malformed, col("records_before") + index + 1)

        missing_header_error = when(isnull("header"), "the file has no header record")
        bad_record_nos = array_compact(
            transform(headers.data_records(), get_bad_record_number)
        )
        file_errors = (
            lookup_join(self.files, results_df, "table_name", "left")
            .groupBy("file_id", "table_name")
            .agg(
                sort_array(flatten(collect_list(bad_record_nos))).alias(
                    "bad_record_nos"
                ),
                F.max(
                    coalesce("read_error", missing_header_error, "table_error")
                ).alias("error"),
            )
        )
        return file_errors.join(
            loaded_ids.groupBy("file_id").count(), "file_id", "left"
        ).select(
            "file_id",
            "table_name",
            when(isnull("error"), SUCCESS).otherwise(FAILED).alias("status"),
            coalesce("count", lit(0)).alias("loaded_rows"),
            size("bad_record_nos").cast("bigint").alias("bad_rows"),
            "bad_record_nos",
            "error",
        )


def import_files(files: DataFrame, schema: Schema) -> ImportResult:
    """Load CSV files into tables keyed by file name, mapping columns by position.

    Records whose field count does not match the table are skipped. Each table's last column holds
    the source file id, so reruns only load new files. Catalog names are sanitized and
    case-insensitive, so the ``imported_tables`` table maps file names to catalog names. A failed
    file or table does not block the others.
    """
    staged = headers.stage_by_table(headers.with_headers(files))
    columns = headers.table_columns(staged)
    tables = _resolve_tables(schema, columns)

    def try_load_table(name: str) -> str | None:
        try:
            _load_table(tables[name], headers.of_table(staged, name), columns[name])
            return None
        except SPARK_FAILURES as exc:
            log.error("cannot load the files named %s: %s", name, format_error(exc))
            return format_error(exc)

    results = zip(
        tables, map_concurrently(schema.spark, try_load_table, tables), strict=True
    )
    errors = {name: error for name, error in results if error}
    return ImportResult(
        staged, {n: table for n, table in tables.items() if n not in errors}, errors
    )


def load_tables(files: DataFrame, schema: Schema) -> dict[str, Table]:
    """Run :func:`import_files` and return the loaded tables, raising if there are none."""
    if not (tables := import_files(files, schema).tables):
        raise InvalidInputError("no table could be created from the files")
    return tables


def read_imported_records(tables: Mapping[str, Table]) -> DataFrame:
    """Union all imported tables into rows of ``table_name``, ``file_id`` and a ``cells`` array."""

    def read_as_cells(name: str) -> DataFrame:
        df = tables[name].read()
        *data_columns, file_id_column = map(quote_name, df.columns)
        cells_df = df.select(lit(name), file_id_column, array(*data_columns))
        return cells_df.toDF("table_name", "file_id", "cells")

    return reduce(DataFrame.union, map(read_as_cells, tables))


def _load_table(table: Table, files: DataFrame, header: list[str]) -> None:
    columns = [*header, headers.free_name("_file_id", header)]
    if table.exists():
        existing_df = table.read()
        columns = existing_df.columns
        loaded_ids = existing_df.select(
            col(quote_name(columns[-1])).alias("file_id")
        ).distinct()
        files = files.join(loaded_ids, "file_id", "anti")
    records = files.select("file_id", explode(headers.data_records()).alias("record"))
    parsed_df = headers.as_columns(records, len(columns) - 1, "file_id").toDF(*columns)
    if not table.create(parsed_df.schema, "Imported from CSV files", seed=parsed_df):
        table.insert(parsed_df)


def _resolve_tables(schema: Schema, names: Collection[str]) -> dict[str, Table]:
    mapping_table = schema.table(_DIRECTORY)
    name_map = dict(mapping_table.read().collect()) if mapping_table.exists() else {}
    new_names = [name for name in names if name not in name_map]
    for name in new_names:
        name_map[name] = headers.free_name(
            sanitize_name(name), [_DIRECTORY, *name_map.values()]
        )
    if new_names:
        pairs = [(name, name_map[name]) for name in new_names]
        new_mappings = literal_table(
            schema.spark, pairs, "file_stem STRING, catalog_name STRING"
        )
        mapping_table.append(new_mappings.coalesce(1))
    return {name: schema.table(name_map[name]) for name in names}
