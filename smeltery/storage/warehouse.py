"""Catalog schemas and the medallion (bronze, silver, gold) warehouse that jobs write to."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from smeltery.errors import InvalidInputError
from smeltery.session import new_scratch_path
from smeltery.storage import filesystem
from smeltery.storage.tables import SwapTable, Table, quote_sql_string


def sanitize_name(name: str) -> str:
    """Convert ``name`` to a catalog-safe identifier (lowercase letters, digits, underscores)."""
    sanitized = re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")
    return sanitized if sanitized[:1].isalpha() else f"table_{sanitized}"


@dataclass
class Schema:
    """A catalog schema that stores its tables under ``location``. Created if it does not exist."""

    spark: SparkSession
    name: str
    location: str
    table_format: str = "parquet"

    def __post_init__(self) -> None:
        self.location = location = filesystem.qualify_path(self.spark, self.location)
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.name} LOCATION {quote_sql_string(location)}"
        )
        registered = unquote(self.spark.catalog.getDatabase(self.name).locationUri)
        if registered != unquote(location):
            raise InvalidInputError(
                f"the schema {self.name} already exists at {registered}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Schema:
        """Create a uniquely named schema in shared scratch space."""
        location = new_scratch_path(spark, purpose)
        return cls(spark, location.rpartition("/")[2], location)

    def table(self, name: str) -> Table:
        """Return a table for data that is appended or rebuilt from other tables."""
        return self._table(Table, name)

    def swap_table(self, name: str) -> SwapTable:
        """Return a table that supports merges and stays readable while it is replaced."""
        return self._table(SwapTable, name)

    def define_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a persistent view and return it as a DataFrame."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name}.{name} AS {query}")
        return self.spark.table(f"{self.name}.{name}")

    def materialize(self, view: str) -> Table:
        """Materialize a view as the table ``<view>_stored``, replacing any previous snapshot."""
        table = self.swap_table(f"{view}_stored")
        table.replace(self.spark.table(f"{self.name}.{view}"))
        return table

    def _table(self, table_cls: type[Table], name: str):
        path = f"{self.location}/{name}"
        checkpoint = f"{self.location}/_checkpoints/{name}"
        return table_cls(
            self.spark, f"{self.name}.{name}", path, checkpoint, self.table_format
        )


@dataclass(frozen=True)
class Warehouse:
    """The ``<name>_bronze``, ``<name>_silver`` and ``<name>_gold`` schemas under one root path."""

    spark: SparkSession
    name: str
    root: str
    table_format: str = "parquet"

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Warehouse:
        """Create a uniquely named warehouse in shared scratch space."""
        root = new_scratch_path(spark, purpose)
        return cls(spark, root.rpartition("/")[2], root)

    @cached_property
    def bronze(self) -> Schema:
        """Schema for raw ingested data."""
        return self._layer("bronze")

    @cached_property
    def silver(self) -> Schema:
        """Schema for cleaned and joined data."""
        return self._layer("silver")

    @cached_property
    def gold(self) -> Schema:
        """Schema for aggregates and reporting views."""
        return self._layer("gold")

    def _layer(self, layer: str) -> Schema:
        return Schema(
            self.spark,
            f"{self.name}_{layer}",
            f"{self.root}/{layer}",
            self.table_format,
        )
