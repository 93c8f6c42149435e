"""Helpers for reading named Parquet datasets and building small DataFrames from literals."""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of ``<name>.parquet``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as a batch DataFrame."""
    return spark.read.parquet(dataset_path(data_dir, name))


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as a streaming DataFrame."""
    schema = read_dataset(spark, data_dir, name).schema
    # The file stream source only accepts a single file if the path is a glob.
    return spark.readStream.schema(schema).parquet(f"{data_dir}/{{{name}.parquet}}")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate for ``df``. For a table, this is its total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a small local relation, so Spark knows its size and starts no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
