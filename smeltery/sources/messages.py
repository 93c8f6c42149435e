"""Readers that normalize partitioned message logs to a transport-agnostic envelope schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    from_json,
    get,
    lit,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from smeltery.operators.columns import with_column_evaluated_once
from smeltery.sources.files import stream_files

ENVELOPE_SCHEMA = """
    body BINARY, event_time TIMESTAMP, source_offset STRING, sequence_number BIGINT,
    partition_id BIGINT
"""
POSITION_COLUMNS = ("event_time", "source_offset", "sequence_number", "partition_id")
ARRIVAL_ORDER = ("event_time", "partition_id", "sequence_number")

_END_OF_BODY_SENTINEL = "_end_of_body"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def stream_message_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream message envelopes that a broker has captured to Parquet files."""
    return stream_files(spark, folder, "parquet", ENVELOPE_SCHEMA)


def stream_kafka(
    spark: SparkSession, bootstrap_servers: str, topic: str, **options: str
) -> DataFrame:
    """Stream a Kafka topic from the earliest offset. Requires Spark's Kafka connector."""
    defaults = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    kafka_df = (
        spark.readStream.format("kafka").options(**{**defaults, **options}).load()
    )
    return kafka_envelopes(kafka_df)


def kafka_envelopes(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka records to the envelope schema."""
    return kafka_df.select(
        col("value").alias("body"),
        col("timestamp").alias("event_time"),
        col("offset").cast("string").alias("source_offset"),
        col("offset").alias("sequence_number"),
        col("partition").cast("bigint").alias("partition_id"),
    )


def get_latest_messages(messages_df: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` messages by broker arrival order."""
    return messages_df.orderBy(*map(desc, ARRIVAL_ORDER)).limit(limit)


def decode_messages(messages_df: DataFrame, schema: StructType | str) -> DataFrame:
    """Parse each JSON body into columns, keeping the position columns. No message is dropped.

    A missing or mistyped field becomes null without affecting the others. If the body is not
    exactly one JSON object, all of its fields are null.
    """
    body_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    # The JSON parser ignores trailing content after a value. To detect it, wrap the body in a
    # two-element array whose second element is a sentinel holding the body's hash.
    text = col("body").cast("string")
    body_hash = xxhash64("body")
    wrapped_json = concat(
        lit("["),
        text,
        lit(f',{{"{_END_OF_BODY_SENTINEL}":'),
        body_hash.cast("string"),
        lit("}]"),
    )
    item_schema = StructType([*body_schema]).add(_END_OF_BODY_SENTINEL, "long")
    parsed_df = with_column_evaluated_once(
        messages_df,
        "items",
        from_json(wrapped_json, ArrayType(item_schema), _STRICT_JSON),
    )
    is_valid = (size("items") == 2) & (
        get("items", 1)[_END_OF_BODY_SENTINEL] == body_hash
    )
    body_columns = (
        when(is_valid, get("items", 0)[name]).alias(name) for name in body_schema.names
    )
    return parsed_df.select(*body_columns, *POSITION_COLUMNS)
