"""Skew-aware joins between a large fact table and lookup tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from smeltery.sources.datasets import estimate_size_bytes

_SPLITS_PER_PARTITION = 4


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the size of ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def find_hot_keys(df: DataFrame, key: str, num_splits: int) -> DataFrame:
    """Find the keys that account for more than ``1 / num_splits`` of the rows.

    Returns ``_hot_key`` and ``_ways``, the number of splits the key needs. There are always fewer
    than ``num_splits`` hot keys, so the result is safe to collect into a local table.
    """
    counts = df.groupBy(col(key).alias("_hot_key")).agg(count("*").alias("rows"))
    key_splits = ceil(
        col("rows") * num_splits / counts.agg(F.sum("rows")).scalar()
    ).cast("int")
    hot_keys = counts.select("_hot_key", key_splits.alias("_ways")).filter(
        col("_ways") > 1
    )
    return df.sparkSession.createDataFrame(hot_keys.toArrow(), hot_keys.schema)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left equi-join, using broadcasting or salting to avoid skew.

    A small ``lookup`` is broadcast, so the facts are not shuffled. Otherwise each hot key,
    including null, is salted across several tasks, and only the lookup rows for hot keys are
    replicated. A stream cannot be counted, so for streaming facts pass ``traffic``: a batch
    DataFrame with the same key distribution, such as the stream's source table.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup join is inner or left, not {how!r}")
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), key, how)

    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = find_hot_keys(
        facts if traffic is None else traffic,
        key,
        num_partitions * _SPLITS_PER_PARTITION,
    )
    num_salts = coalesce("_ways", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            broadcast(hot_keys), col(key).eqNullSafe(col("_hot_key")), "left"
        )
        return joined.withColumn("_salt", salt).drop("_hot_key", "_ways")

    # Salt by input partition ID: unlike a hash it separates identical rows, and unlike a random
    # number it is stable across task retries.
    salted_facts = add_salt(facts, spark_partition_id() % num_salts)
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted_facts.join(replicated_lookup, [key, "_salt"], how).drop("_salt")
