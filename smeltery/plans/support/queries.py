"""Help desk queries over the ticket, subscriber and search request datasets in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators.encoders import Encoder
from smeltery.plans.search.requests import read_requests
from smeltery.plans.support import suggestions
from smeltery.plans.support.job import SupportJob, define_credit_function
from smeltery.sources.datasets import read_dataset
from smeltery.storage.indexes import VectorIndex, WordIndex
from smeltery.storage.warehouse import Schema

TICKETS = "support_tickets"
CUSTOMERS = "support_customers"


def _read_ticket_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_requests(spark, data_dir, "tickets", suggestions.NUM_SIMILAR_TICKETS)


def _read_distinct_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    tickets_df = read_dataset(spark, data_dir, TICKETS)
    return tickets_df.select("ticket_id", "issue", "resolution").distinct()


def _build_word_index(spark: SparkSession, data_dir: str) -> WordIndex:
    index = SupportJob(Schema.scratch(spark, "support")).word_index()
    index.rebuild(_read_distinct_tickets(spark, data_dir))
    return index


def _build_vector_index(
    spark: SparkSession, data_dir: str, encoder: Encoder | None
) -> VectorIndex:
    index = SupportJob(Schema.scratch(spark, "support")).vector_index(encoder)
    index.rebuild(_read_distinct_tickets(spark, data_dir))
    return index


def similarity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tickets most similar to each request using keyword search."""
    return suggestions.find_similar_tickets(
        _build_word_index(spark, data_dir), _read_ticket_requests(spark, data_dir)
    )


def semantic_search(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Find the tickets most similar to each request using embeddings from ``encoder``.

    Pass a ``ModelEncoder`` to use a pretrained model. The default learns topics from the tickets.
    """
    index = _build_vector_index(spark, data_dir, encoder)
    return suggestions.find_similar_tickets(
        index, _read_ticket_requests(spark, data_dir)
    )


def embedding_index(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Return each ticket's stored embedding, which is null if its issue has no tokens."""
    return (
        _build_vector_index(spark, data_dir, encoder)
        .table.read()
        .select("ticket_id", "embedding")
    )


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's customer profile, three similar tickets and recommended resolution."""
    index = _build_word_index(spark, data_dir)
    customers_df = read_dataset(spark, data_dir, CUSTOMERS)
    return suggestions.recommend_resolutions(
        index, _read_ticket_requests(spark, data_dir), customers_df
    )


def backlog_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a resolution for each unresolved ticket from a similar resolved ticket."""
    return suggestions.suggest_backlog_resolutions(
        read_dataset(spark, data_dir, TICKETS)
    )


def backlog_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three most similar resolved tickets in each unresolved ticket's category."""
    columns = ("ticket_id", "issue", "category", "resolution", "satisfaction_score")
    tickets_df = read_dataset(spark, data_dir, TICKETS).select(*columns).distinct()
    index = SupportJob(Schema.scratch(spark, "support")).solved_index()
    index.rebuild(tickets_df.filter("resolution IS NOT NULL"))
    return suggestions.find_backlog_matches(
        index, tickets_df.filter("resolution IS NULL")
    )


def prorated_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate each subscriber's prorated credit for the rest of the billing month."""
    define_credit_function(spark)
    return read_dataset(spark, data_dir, CUSTOMERS).selectExpr(
        "customer_id",
        "monthly_charge",
        "days_remaining",
        "calculate_credit(monthly_charge, days_remaining) AS credit",
    )
