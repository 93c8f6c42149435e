"""Read a batch of search requests into the query schema that the indexes expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from smeltery.sources.datasets import read_dataset


def read_requests(
    spark: SparkSession, data_dir: str, index_name: str, default_k: int
) -> DataFrame:
    """Read one index's ``search_requests``, using ``default_k`` where ``num_results`` is null."""
    requests_df = read_dataset(spark, data_dir, "search_requests")
    return requests_df.filter(col("index_name") == index_name).select(
        col("request_id").alias("query_id"),
        coalesce("num_results", lit(default_k)).alias("k"),
        col("query_text").alias("text"),
        "customer_id",
        "filter_state",
        "filter_plan_name",
        col("filter_kwh_above").alias("filter_total_kwh_daily"),
    )
