"""Table profiling: row counts, columns, file counts and sizes from file listings and footers."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.catalog import Table as CatalogTable

from smeltery.errors import SPARK_FAILURES, format_error
from smeltery.functions.text import quote_name
from smeltery.session import map_concurrently
from smeltery.sources.datasets import literal_table
from smeltery.storage.warehouse import Schema

log = logging.getLogger(__name__)

SMALL_TABLE_BYTES = 10 * 1024 * 1024

_PROFILE_SCHEMA = """
    table_name STRING, row_count BIGINT, column_names ARRAY<STRING>, file_count BIGINT,
    size_bytes BIGINT, is_small BOOLEAN, error STRING
"""
_DEFINITION_SCHEMA = (
    "comment STRING, properties MAP<STRING, STRING>, column_types ARRAY<STRING>"
)
# Properties that the metastore sets automatically.
_SYSTEM_PROPERTIES = (
    "transient_lastDdlTime",
    "numFiles",
    "totalSize",
    "bucketing_version",
)


def profile_tables(
    spark: SparkSession, locations: Mapping[str, str], table_format: str = "parquet"
) -> DataFrame:
    """Return one profile row per location. ``is_small`` flags tables small enough to broadcast.

    An unreadable table gets null statistics and an ``error``; the others are still profiled.
    """

    def profile_location(name: str) -> tuple:
        location = locations[name]
        return _profile_table(
            name, location, lambda: spark.read.load(location, table_format)
        )

    return literal_table(
        spark, map_concurrently(spark, profile_location, locations), _PROFILE_SCHEMA
    )


def profile_schema(schema: Schema, pattern: str = "*") -> DataFrame:
    """Profile the tables in a warehouse schema using :func:`list_tables`."""
    return list_tables(schema.spark, schema.name, pattern)


def list_tables(spark: SparkSession, schema: str, pattern: str = "*") -> DataFrame:
    """Return the profile and catalog metadata of each managed or external table in a schema.

    The metadata consists of the ``comment``, user-defined ``properties`` and ``column_types``.
    Views are excluded, and no table is modified.
    """

    def describe_table(table: CatalogTable) -> tuple:
        name = f"{schema}.{quote_name(table.name)}"
        details = {
            row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }
        property_rows = spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
        properties = {
            key: value for key, value in property_rows if key not in _SYSTEM_PROPERTIES
        }
        column_types = [column.dataType for column in spark.catalog.listColumns(name)]

        def read_table() -> DataFrame:
            spark.catalog.refreshTable(name)
            return spark.table(name)

        stats = _profile_table(table.name, details["Location"], read_table)
        return *stats, table.description, properties, column_types

    catalog_entries = spark.catalog.listTables(schema, pattern)
    tables = [
        table for table in catalog_entries if table.tableType in ("EXTERNAL", "MANAGED")
    ]
    rows = map_concurrently(spark, describe_table, tables)
    return literal_table(spark, rows, f"{_PROFILE_SCHEMA}, {_DEFINITION_SCHEMA}")


def _profile_table(
    name: str, location: str, read_table: Callable[[], DataFrame]
) -> tuple:
    try:
        df = read_table()
        files_df = df.sparkSession.read.load(
            location, "binaryFile", recursiveFileLookup=True
        )
        file_count, size_bytes = files_df.agg(
            count("*"), coalesce(F.sum("length"), lit(0))
        ).first()
        return (
            name,
            df.count(),
            df.columns,
            file_count,
            size_bytes,
            size_bytes < SMALL_TABLE_BYTES,
            None,
        )
    except SPARK_FAILURES as error:
        log.warning("cannot profile %s: %s", name, format_error(error))
        return name, None, None, None, None, None, format_error(error)
