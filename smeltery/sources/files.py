"""Readers and writers for CSV, JSON and Parquet files. Streams ingest each new file once."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Collection, Sequence
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, lit, regexp_count, size, when
from pyspark.sql.types import StructType

from smeltery.errors import InvalidInputError
from smeltery.operators.columns import with_source_file
from smeltery.session import map_concurrently
from smeltery.sources import csv_text
from smeltery.sources.datasets import escape_glob_path, literal_table
from smeltery.storage import filesystem

FILES_PER_BATCH = 1_000

_CORRUPT_RECORD_OPTION = "columnNameOfCorruptRecord"

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    # Defaults to the NUL character, which corrupts any record that contains one.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}


def stream_files(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: StructType | str,
    files_per_batch: int | None = FILES_PER_BATCH,
    **options: str | int | bool,
) -> DataFrame:
    """Stream rows from files as they arrive in ``folder`` or its subdirectories."""
    defaults = {
        "recursiveFileLookup": True,
        # By default, Spark silently skips files more than a week older than the newest one.
        "maxFileAge": "36500d",
    }
    if files_per_batch:
        defaults["maxFilesPerTrigger"] = files_per_batch
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.options(**{**defaults, **options}).load(folder)


def stream_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``path`` of each new file. Each micro-batch includes all pending files."""
    binary_schema = (
        "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    )
    return stream_files(
        spark, folder, "binaryFile", binary_schema, files_per_batch=None
    ).select("path")


def stream_json(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Stream JSON Lines files using an explicit schema."""
    return stream_files(spark, folder, "json", schema)


def stream_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Stream CSV files with headers using an explicit schema. Empty fields are read as null."""
    return stream_files(spark, folder, "csv", schema, multiLine=True, **CSV_DIALECT)


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | str,
    **options: str,
) -> DataFrame:
    """Read CSV files with headers, applying ``schema`` by position. Empty fields are read as null.

    ``multiLine`` prevents Spark from splitting large files across tasks, so it is enabled only if
    a quick scan finds a line with unbalanced quotes.
    """
    line = col("value")
    has_unbalanced_quotes = line.contains('"') & (regexp_count(line, lit('"')) % 2 == 1)
    multi_line = not spark.read.text(paths).filter(has_unbalanced_quotes).isEmpty()
    return spark.read.options(multiLine=multi_line, **CSV_DIALECT, **options).csv(
        paths, schema
    )


def read_csv_by_header(
    spark: SparkSession,
    paths: Sequence[str],
    source_column: str,
    overflow_column: str,
    reserved: Collection[str] = (),
) -> DataFrame:
    """Read CSV files with differing headers as strings and union them by lowercase column name.

    ``source_column`` holds each row's source file, and ``overflow_column`` holds any fields beyond
    the header's width. Blank, duplicate or ``reserved`` column names are suffixed with their
    position.
    """
    headers = map_concurrently(
        spark, lambda path: filesystem.read_first_line(spark, path), paths
    )
    paths_by_header = defaultdict(list)
    for header, path in zip(headers, paths, strict=True):
        if header is not None:
            paths_by_header[header].append(escape_glob_path(path))

    result_df = literal_table(
        spark, [], f"{source_column} STRING, {overflow_column} ARRAY<STRING>"
    )
    for header, group_paths in paths_by_header.items():
        schema = StructType()
        for position, field in enumerate(next(csv.reader([header])), 1):
            name = field.strip().lower()
            while name in (
                "",
                source_column,
                overflow_column,
                *reserved,
                *schema.names,
            ):
                name = f"{name}_{position}"
            schema.add(name, "string")
        num_columns = len(schema)
        # The corrupt record column gets the raw line if its field count differs from the header's.
        raw_df = read_csv(
            spark,
            group_paths,
            schema.add(overflow_column, "string"),
            **{_CORRUPT_RECORD_OPTION: overflow_column},
        )
        fields = csv_text.fields(btrim(overflow_column, lit("\r\n")))
        extra_fields = when(
            size(fields) > num_columns, F.slice(fields, num_columns + 1, size(fields))
        )
        group_df = with_source_file(raw_df, source_column).withColumn(
            overflow_column, extra_fields
        )
        result_df = result_df.unionByName(group_df, allowMissingColumns=True)
    return result_df


def write_csv(df: DataFrame, folder: str) -> None:
    """Write UTF-8 CSV files with headers to a new directory. Nulls are written as empty fields."""
    _validate_folder_contents(df.sparkSession, folder)
    df.write.options(
        emptyValue="",
        # With a single column, an unquoted empty field would be a blank line, which readers skip.
        quoteAll=len(df.columns) == 1,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        **CSV_DIALECT,
    ).csv(folder, "append")


def write_json(df: DataFrame, folder: str) -> None:
    """Write JSON Lines files to a new directory, including null fields."""
    _validate_folder_contents(df.sparkSession, folder)
    df.write.json(folder, "append", ignoreNullFields=False)


def replace_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite Spark's Parquet output in ``folder`` and read the result back.

    A directory containing any other files is rejected, so a mistyped path cannot delete them.
    """
    _validate_folder_contents(df.sparkSession, folder, "part-*.parquet")
    df.write.parquet(folder, "overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _validate_folder_contents(spark: SparkSession, folder: str, *patterns: str) -> None:
    allowed_patterns = ("_SUCCESS", "_temporary", *patterns)
    for name in filesystem.glob_names(spark, folder, "*"):
        if not any(fnmatchcase(name, pattern) for pattern in allowed_patterns):
            raise InvalidInputError(f"{folder} already holds {name}")
