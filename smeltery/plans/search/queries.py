"""Retrieval queries over the metering, request, conversation and embedding datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators.encoders import Encoder
from smeltery.plans.energy.queries import daily_usage
from smeltery.plans.search import context, neighbours, usage
from smeltery.plans.search.requests import read_requests
from smeltery.sources.datasets import read_dataset
from smeltery.storage.maintenance import copy_table
from smeltery.storage.warehouse import Schema

EMBEDDING_DIMENSION = 64


def _read_usage_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_requests(spark, data_dir, "usage", default_k=5)


def search_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the daily usage table with a record key and two search text columns."""
    schema = Schema.scratch(spark, "search")
    source_table = schema.table("daily_usage")
    target_table = schema.table("usage_records")
    source_table.replace(daily_usage(spark, data_dir))
    copy_table(source_table, target_table, usage.build_search_columns())
    return target_table.read()


def filtered_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a keyword search over the daily usage records that match each request's filters."""
    index = usage.word_index(Schema.scratch(spark, "search"))
    index.rebuild(usage.entries(daily_usage(spark, data_dir)))
    return index.search(_read_usage_requests(spark, data_dir)).withColumnRenamed(
        "query_id", "request_id"
    )


def semantic_search(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Run a vector search over the daily usage records that match each request's filters.

    Pass a ``ModelEncoder`` for semantic matching. The default encoder is fitted to the words in the
    search text.
    """
    index = usage.vector_index(Schema.scratch(spark, "search"), encoder)
    index.rebuild(usage.build_unique_entries(daily_usage(spark, data_dir)))
    matches_df = index.search(_read_usage_requests(spark, data_dir)).withColumnRenamed(
        "query_id", "request_id"
    )
    return index.look_up(matches_df, *usage.FILTERS.columns, "search_text")


def answer_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the usage rows retrieved for each request as prompt context."""
    return context.build_answer_context(
        daily_usage(spark, data_dir), _read_usage_requests(spark, data_dir)
    )


def recent_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's latest messages as context for its next question."""
    return context.build_conversation_context(
        read_dataset(spark, data_dir, "conversations")
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each label centroid's exact five nearest vectors, with and without a label filter."""
    vectors_df = read_dataset(spark, data_dir, "embeddings")
    return neighbours.find_nearest_to_label_centroids(vectors_df, EMBEDDING_DIMENSION)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours of each stored vector."""
    return neighbours.find_approximate_neighbours(
        read_dataset(spark, data_dir, "embeddings"), EMBEDDING_DIMENSION
    )
