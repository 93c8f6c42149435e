"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, pmod, xxhash64

from smeltery.session import Stage, default_settings, stage, temporary_stages

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_STORAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Shuffle files are not read again once the table is written, so free their disk space at once.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a size.

    Spark's default is 64 MB, and every task holds several off-heap copies of a batch.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(8 * 2**20))


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a compressed table in the shared checkpoint directory to truncate lineage."""
    with default_settings(df.sparkSession, _STORAGE_CONF):
        return stage(df, purpose)


@contextmanager
def temporary_stores(spark: SparkSession) -> Iterator[Stage]:
    """Yield a checkpoint function like :func:`store` whose tables are deleted on exit."""
    with default_settings(spark, _STORAGE_CONF), temporary_stages(spark) as checkpoint:
        yield checkpoint


def free_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns of the same name."""
    temp_col = free_name(df, "record")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def with_group_extreme(
    df: DataFrame,
    key_col: str,
    value_col: str,
    agg_fn: Callable[[str], Column],
    output_col: str,
) -> DataFrame:
    """Add to each row the minimum or maximum of ``value_col`` over rows sharing its non-null key.

    Unlike a window over the rows, this avoids sending a skewed group to a single task. Each group
    is salted by a hash of its values, and only one partial aggregate per salt is combined.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_col = free_name(df, "part")
    salted_df = df.withColumn(salt_col, pmod(xxhash64(value_col), num_salts))
    aggregated_df = (
        salted_df.groupBy(key_col, salt_col)
        .agg(agg_fn(value_col).alias(output_col))
        .withColumn(output_col, agg_fn(output_col).over(Window.partitionBy(key_col)))
    )
    return salted_df.join(aggregated_df, [key_col, salt_col]).drop(salt_col)
