"""Nearest-neighbour search over a table with ``vec_id``, ``embedding`` and ``label`` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    exists,
    explode,
    lit,
    struct,
    when,
)

from smeltery.operators.matches import Filters
from smeltery.operators.ranking import top_k_per_group
from smeltery.operators.vector_search import (
    search_approximate,
    search_exact,
    is_valid_embedding,
)


def find_nearest_to_label_centroids(
    vectors_df: DataFrame, dimension: int, k: int = 5
) -> DataFrame:
    """Find each label centroid's exact ``k`` nearest vectors, with and without a label filter."""
    entries_df = _entries(vectors_df, dimension)
    centroid = array(
        *(avg(col("embedding")[position]) for position in range(dimension))
    )
    queries_df = (
        entries_df.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(centroid.alias("embedding"))
        .filter(exists("embedding", lambda value: value != 0))
        .withColumn("filtered", explode(lit([False, True])))
        .select(
            struct(col("label").alias("query_label"), "filtered").alias("query_id"),
            lit(k).alias("k"),
            "embedding",
            when(col("filtered"), col("label")).alias("filter_label"),
        )
    )
    matches_df = search_exact(entries_df, queries_df, Filters(equal=("label",)))
    return matches_df.select(
        "query_id.*", "match_rank", col("id").alias("vec_id"), "score"
    )


def find_approximate_neighbours(
    vectors_df: DataFrame, dimension: int, k: int = 5
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours of each vector, with exact similarity scores."""
    entries_df = _entries(vectors_df, dimension)
    # Request one extra match because a vector's top match is usually itself.
    matches_df = search_approximate(
        entries_df, entries_df.withColumnRenamed("id", "query_id"), k + 1
    )
    neighbours_df = matches_df.filter("id != query_id")
    ranked_df = top_k_per_group(
        neighbours_df, ["query_id"], [desc("score"), "id"], k, "match_rank"
    )
    return ranked_df.toDF("vec_id", "match_rank", "neighbour_id", "score")


def _entries(vectors_df: DataFrame, dimension: int) -> DataFrame:
    return vectors_df.filter(
        is_valid_embedding(col("embedding"), dimension)
    ).withColumnRenamed("vec_id", "id")
