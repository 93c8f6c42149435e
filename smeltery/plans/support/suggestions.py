"""Find similar tickets and suggest resolutions based on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    md5,
    sort_array,
    struct,
)

from smeltery.functions.vectors import best_word_pairs
from smeltery.operators.encoders import WordEncoder
from smeltery.operators.joins import lookup_join
from smeltery.operators.merge import deduplicate_by_key
from smeltery.operators.vector_search import search_approximate
from smeltery.operators.word_search import WORD_COLUMNS, tokenize_text
from smeltery.session import stage
from smeltery.storage.indexes import VectorIndex, WordIndex

NUM_SIMILAR_TICKETS = 3

_PROFILE_COLUMNS = ("customer_name", "plan_name", "data_usage_gb")
# Projection adds about 0.06 of cosine error, so use a wider search than for unprojected vectors.
_SEARCH_WIDTH = 6


def find_similar_tickets(
    index: WordIndex | VectorIndex, queries_df: DataFrame
) -> DataFrame:
    """Return the top matching tickets for each query, with their issues, resolutions and scores."""
    matches_df = index.look_up(index.search(queries_df), "issue", "resolution")
    return matches_df.selectExpr(
        "query_id AS request_id",
        "match_rank",
        "ticket_id",
        "issue",
        "resolution",
        "score",
    )


def recommend_resolutions(
    index: WordIndex, queries_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Return one row per query: customer profile, top three tickets and the top match's resolution.

    Queries must include a ``customer_id``. Customers are deduplicated by keeping the first row in
    ascending order of the profile columns, with nulls last.
    """
    matches_df = index.search(queries_df.withColumn("k", lit(NUM_SIMILAR_TICKETS)))
    collected_matches = collect_list(
        struct("match_rank", "ticket_id", "score", "resolution")
    )
    matches_by_query = index.look_up(matches_df, "resolution").groupBy("query_id")
    similar_tickets_df = matches_by_query.agg(
        sort_array(collected_matches).alias("similar")
    )
    requesters_df = customers_df.select("customer_id", *_PROFILE_COLUMNS).join(
        queries_df.select("customer_id").distinct(), "customer_id", "semi"
    )
    nulls_last_order = [
        key for name in _PROFILE_COLUMNS for key in (isnull(name), col(name))
    ]
    profiles_df = deduplicate_by_key(
        requesters_df, ["customer_id"], nulls_last_order
    ).withColumn("found", lit(True))
    enriched_queries_df = lookup_join(
        queries_df, stage(profiles_df, "profiles"), "customer_id", "left"
    )
    results_df = enriched_queries_df.join(similar_tickets_df, "query_id", "left")
    return results_df.select(
        col("query_id").alias("request_id"),
        col("found").isNotNull().alias("customer_found"),
        *_PROFILE_COLUMNS,
        coalesce("similar.ticket_id", array()).alias("similar_ticket_ids"),
        col("similar")[0]["score"].alias("best_score"),
        col("similar")[0]["resolution"].alias("recommended_resolution"),
    )


def suggest_backlog_resolutions(tickets_df: DataFrame) -> DataFrame:
    """Match each unresolved ticket to a similar resolved one, with their exact cosine similarity.

    Tickets with identical tokens are deduplicated before searching. Projected word counts select
    the nearest clusters of resolved issues, and those candidates are scored on the original tokens.
    """
    tokenized_df = tokenize_text(
        tickets_df.select("ticket_id", "issue", "resolution").distinct(), "issue"
    )
    tokens_hash = md5(array_join("words", " "))
    tickets_df = stage(
        tokenized_df.withColumn("id", tokens_hash).drop("issue"), "tickets"
    )
    flagged_df = tickets_df.filter("size(words) > 0").withColumn(
        "solved", isnotnull("resolution")
    )
    issues_df = stage(
        deduplicate_by_key(flagged_df, ["id", "solved"], ["ticket_id"]), "issues"
    )
    resolved_df = issues_df.filter("solved")
    unresolved_df = issues_df.filter("NOT solved").withColumnRenamed("id", "query_id")

    embedding = WordEncoder().encode_words(col("words"))
    matches_df = search_approximate(
        resolved_df.withColumn("embedding", embedding),
        unresolved_df.withColumn("embedding", embedding),
        k=1,
        width=_SEARCH_WIDTH,
        best_pairs=best_word_pairs,
        scored_on=WORD_COLUMNS,
    )
    nearest_df = stage(matches_df.drop("match_rank"), "near_issues")

    resolutions_df = resolved_df.selectExpr(
        "id", "ticket_id AS suggested_ticket_id", "resolution AS suggested_resolution"
    )
    suggestions_df = stage(
        lookup_join(nearest_df, resolutions_df, "id").drop("id"), "suggestions"
    )
    backlog_df = tickets_df.filter("resolution IS NULL").selectExpr(
        "ticket_id", "id AS query_id"
    )
    results_df = lookup_join(backlog_df, suggestions_df, "query_id", "left")
    return results_df.select(
        "ticket_id", "suggested_ticket_id", "score", "suggested_resolution"
    )


def find_backlog_matches(
    index: WordIndex, unresolved_df: DataFrame, k: int = NUM_SIMILAR_TICKETS
) -> DataFrame:
    """Find each unresolved ticket's exact top ``k`` matches in an index of resolved tickets.

    Matches are restricted to the ticket's category unless that category is null.
    """
    queries_df = unresolved_df.select(
        col("ticket_id").alias("query_id"),
        lit(k).alias("k"),
        col("issue").alias("text"),
        col("category").alias("filter_category"),
    )
    matches_df = index.look_up(
        index.search(queries_df), "resolution", "satisfaction_score"
    )
    return matches_df.toDF(
        "ticket_id", "match_rank", "match_ticket_id", *matches_df.columns[3:]
    )
