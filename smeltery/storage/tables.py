"""External catalog tables.

Data is stored at the table's path; the catalog only holds metadata. If a table is missing from
the session's catalog, as happens without a metastore, it is re-registered on first use.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    spark_partition_id,
    timestamp_millis,
    xxhash64,
)
from pyspark.sql.types import StructType

from smeltery.functions.text import quote_name
from smeltery.operators.columns import conform_to_schema
from smeltery.sources.datasets import literal_table
from smeltery.storage import filesystem
from smeltery.storage.evolution import evolve_schema

_SCHEMA_FILE_PREFIX = "_schema-"


def quote_sql_string(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{quote_name(f.name)} {f.dataType.simpleString()}" for f in schema
    )


@dataclass(frozen=True)
class Table:
    """An external table that supports appends and full overwrites.

    ``checkpoint`` is the checkpoint location of the single streaming query that writes to it.
    """

    spark: SparkSession
    name: str
    path: str
    checkpoint: str
    format: str = "parquet"

    @property
    def short_name(self) -> str:
        """The unqualified table name."""
        return self.name.rpartition(".")[2]

    @property
    def location(self) -> str:
        """The directory containing the current data files."""
        return self.path

    def exists(self) -> bool:
        """Return whether the table is registered in the catalog or has data at its location."""
        return self._registered() or filesystem.has_data(self.spark, self.location)

    def read(self) -> DataFrame:
        """Read the current data, refreshing or registering the table first."""
        if self._registered():
            self.spark.catalog.refreshTable(self.name)
        else:
            self.register(self._stored_schema())
        return self.spark.table(self.name)

    def read_stream(self) -> DataFrame:
        """Read the table as a stream. Each run reads only rows appended since the previous run."""
        self.read()
        return self.spark.readStream.table(self.name)

    def unread_by(self, target: Table) -> DataFrame:
        """Return all rows that the stream from this table to ``target`` has not yet processed.

        Only files written since the start of the last committed micro-batch are scanned.
        """
        batch_id = filesystem.max_numeric_suffix(
            self.spark, f"{target.checkpoint}/commits"
        )
        if batch_id is None:
            return self.read()
        batch_start_ms = filesystem.modified_millis(
            self.spark, f"{target.checkpoint}/offsets/{batch_id}"
        )
        modified_at = col("_metadata.file_modification_time")
        return self.read().filter(modified_at >= timestamp_millis(lit(batch_start_ms)))

    def register(
        self,
        schema: StructType,
        comment: str | None = None,
        properties: Mapping[str, str] | None = None,
        options: Mapping[str, str] | None = None,
    ) -> bool:
        """Register the table in the catalog if needed. Return True if it was newly registered."""
        if self._registered():
            return False
        location = self.location
        filesystem.make_folder(self.spark, location)
        clauses = [f"USING {self.format}", f"LOCATION {quote_sql_string(location)}"]
        if comment is not None:
            clauses.append(f"COMMENT {quote_sql_string(comment)}")
        for keyword, settings in (("TBLPROPERTIES", properties), ("OPTIONS", options)):
            if settings:
                assignments = ", ".join(
                    f"{quote_sql_string(k)} = {quote_sql_string(v)}"
                    for k, v in settings.items()
                )
                clauses.append(f"{keyword} ({assignments})")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({_schema_to_ddl(schema)}) {' '.join(clauses)}"
        )
        return True

    def unregister(self) -> None:
        """Drop the table from the catalog without deleting its files."""
        if self._registered():
            self.spark.sql(f"DROP TABLE {self.name}")

    def create(
        self,
        schema: StructType,
        comment: str | None = None,
        properties: Mapping[str, str] | None = None,
        seed: DataFrame | None = None,
    ) -> bool:
        """Create the table if it is missing, with optional ``seed`` data. Return True if created.

        Data is written before the table is registered, so a failed seed write leaves no table.
        """
        is_new = not self.exists()
        if is_new:
            initial_df = (
                literal_table(self.spark, [], schema)
                if seed is None
                else conform_to_schema(seed, schema)
            )
            initial_df.write.save(self.location, self.format, mode="append")
        self.register(schema, comment, properties)
        return is_new

    def widen(self, schema: StructType) -> StructType:
        """Evolve the table to accept rows of ``schema``, and return the resulting schema.

        Existing rows read new columns as null and widened columns as the wider type. The evolved
        schema is saved with the data files. Incompatible types are rejected before any change.
        """
        stored_schema = self.read().schema
        evolved_schema = evolve_schema(stored_schema, schema)
        if evolved_schema.simpleString() != stored_schema.simpleString():
            version = (
                filesystem.max_numeric_suffix(
                    self.spark, self.location, _SCHEMA_FILE_PREFIX
                )
                or 0
            ) + 1
            path = f"{self.location}/{_SCHEMA_FILE_PREFIX}{version}"
            filesystem.write_line(self.spark, path, evolved_schema.json())
            comment = self.spark.catalog.getTable(self.name).description
            properties = dict(
                self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
            )
            self.unregister()
            self.register(evolved_schema, comment, properties)
        return evolved_schema

    def append(self, df: DataFrame) -> None:
        """Append rows by column name, creating the table or evolving its schema as needed."""
        if not self.exists():
            self.create(df.schema)
        self.insert(conform_to_schema(df, self.widen(df.schema)))

    def insert(self, df: DataFrame, *, overwrite: bool = False) -> None:
        """Append or overwrite rows by column position, preserving the table definition."""
        self.read()
        df.write.insertInto(self.name, overwrite=overwrite)

    def replace(self, df: DataFrame, **options: str | int) -> None:
        """Overwrite both the data and the table definition."""
        df.write.saveAsTable(
            self.name, self.format, "overwrite", path=self.path, **options
        )

    def replace_clustered(
        self, df: DataFrame, columns: Sequence[str], rows_per_file: int = 10_000_000
    ) -> None:
        """Overwrite the table with files clustered by ``columns`` to enable data skipping.

        The range key is salted with a hash of the row and its input partition ID, so a skewed value
        can span several tasks. Adaptive query execution coalesces small ranges into fewer files.
        """
        salt = xxhash64(*map(quote_name, df.columns), spark_partition_id())
        partitioned_df = df.withColumn("_spread", salt).repartitionByRange(
            *columns, "_spread"
        )
        sorted_df = partitioned_df.drop("_spread").sortWithinPartitions(*columns)
        self.replace(sorted_df, maxRecordsPerFile=rows_per_file)

    def _stored_schema(self) -> StructType:
        """Return the latest schema saved by :meth:`widen`, or infer it from the data files."""
        version = filesystem.max_numeric_suffix(
            self.spark, self.location, _SCHEMA_FILE_PREFIX
        )
        path = f"{self.location}/{_SCHEMA_FILE_PREFIX}{version}"
        if version and (schema_json := filesystem.read_first_line(self.spark, path)):
            return StructType.fromJson(json.loads(schema_json))
        return self.spark.read.load(self.location, self.format, mergeSchema=True).schema

    def _registered(self) -> bool:
        return self.spark.catalog.tableExists(self.name)


class SwapTable(Table):
    """A table that can be safely overwritten by a query that reads from it.

    Spark cannot overwrite a directory it is reading, and a failed overwrite loses the old data.
    This table alternates between two directories: it writes to the inactive one, adds the next
    version marker and only then updates the catalog location. Concurrent writers are unsupported.
    """

    @property
    def location(self) -> str:
        return self._folder(self._version())

    def replace(self, df: DataFrame, **options: str | int) -> None:
        with self.replacing(df, **options):
            pass

    @contextmanager
    def replacing(self, df: DataFrame, **options: str | int) -> Iterator[str]:
        """Write the next version, yield its directory and commit it when the block succeeds.

        The block may add sidecar files to the directory, with names starting with ``_``.
        """
        version = self._version() + 1
        folder = self._folder(version)
        df.write.save(folder, self.format, "overwrite", **options)
        yield folder
        filesystem.write_line(self.spark, f"{folder}/_version-{version}")
        if self._registered() and self.spark.table(self.name).dtypes == df.dtypes:
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {quote_sql_string(folder)}"
            )
        else:
            self.unregister()
            self.register(df.schema)

    def read(self) -> DataFrame:
        # Version markers are the source of truth: a run may have stopped after writing a marker
        # but before updating the catalog.
        return self.spark.read.load(self.location, self.format, super().read().schema)

    def _folder(self, version: int) -> str:
        return f"{self.path}/{'odd' if version % 2 else 'even'}"

    def _version(self) -> int:
        markers = [
            name
            for version in (0, 1)
            for name in filesystem.glob_names(
                self.spark, self._folder(version), "_version-*"
            )
        ]
        return max((int(name.rpartition("-")[2]) for name in markers), default=0)
