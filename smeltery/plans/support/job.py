"""Help desk tables and indexes. All operations except appends are idempotent."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from smeltery.operators.encoders import Encoder, WordEncoder
from smeltery.operators.matches import Filters
from smeltery.operators.quality import QualityRules
from smeltery.storage.indexes import VectorIndex, WordIndex
from smeltery.storage.tables import Table
from smeltery.storage.warehouse import Schema

TICKET_SCHEMA = """
    ticket_id STRING, customer_id STRING, issue STRING, category STRING, resolution STRING,
    created_date DATE, resolved_date DATE, satisfaction_score INT, status STRING
"""
SUBSCRIBER_SCHEMA = """
    customer_id STRING, customer_name STRING, plan_name STRING, data_usage_gb DOUBLE,
    monthly_charge DOUBLE, days_remaining INT
"""
TICKET_RULES = QualityRules("tickets", {"has_ticket_id": "ticket_id IS NOT NULL"})

BILLING_DAYS = 30


@dataclass(frozen=True)
class SupportJob:
    """Manage the help desk tables and indexes in one schema."""

    schema: Schema

    @property
    def tickets(self) -> Table:
        """The table of all support tickets."""
        return self.schema.table("tickets")

    @property
    def customers(self) -> Table:
        """The table of current subscribers."""
        return self.schema.table("customers")

    def word_index(self) -> WordIndex:
        """Return the keyword index over ticket issues."""
        return WordIndex(self.schema, "ticket_words", "ticket_id", "issue")

    def solved_index(self) -> WordIndex:
        """Return the keyword index over resolved tickets, filterable by category."""
        return WordIndex(
            self.schema, "solved_words", "ticket_id", "issue", Filters(("category",))
        )

    def vector_index(self, encoder: Encoder | None = None) -> VectorIndex:
        """Return the vector index over ticket issues. The default encoder is fitted to them."""
        return VectorIndex(
            self.schema,
            "ticket_vectors",
            "ticket_id",
            "issue",
            encoder=encoder,
            fit=WordEncoder.fit_subjects,
        )

    def create_tickets(self, seed_df: DataFrame) -> bool:
        """Create the ticket table from ``seed_df`` if missing. Return whether it was created."""
        initial_df = None if self.tickets.exists() else TICKET_RULES.require(seed_df)
        comment = "Support tickets with their resolutions"
        return self.tickets.create(
            StructType.fromDDL(TICKET_SCHEMA), comment, {"key": "ticket_id"}, initial_df
        )

    def add_tickets(self, tickets_df: DataFrame) -> None:
        """Append tickets by column position. Reject the whole batch if any ticket ID is null."""
        self.tickets.insert(
            TICKET_RULES.require(tickets_df.toDF(*self.tickets.read().columns))
        )

    def replace_customers(self, customers_df: DataFrame) -> None:
        """Overwrite the subscriber table by column position, creating it if missing."""
        comment = "Subscribers with their plans and usage"
        self.customers.create(
            StructType.fromDDL(SUBSCRIBER_SCHEMA), comment, {"key": "customer_id"}
        )
        self.customers.insert(customers_df, overwrite=True)


def define_credit_function(spark: SparkSession, schema: Schema | None = None) -> None:
    """Register the SQL UDF ``calculate_credit(monthly_charge, days_remaining)``.

    The function is persisted in ``schema`` if given, and is session-scoped otherwise. Spark inlines
    its body, so it adds no overhead over the equivalent expression.
    """
    name = "calculate_credit"
    function_clause = (
        f"TEMPORARY FUNCTION {name}"
        if schema is None
        else f"FUNCTION {schema.name}.{name}"
    )
    spark.sql(f"""
        CREATE OR REPLACE {function_clause}(monthly_charge DOUBLE, days_remaining INT)
        RETURNS DOUBLE
        COMMENT 'The part of a monthly charge that falls on the remaining days'
        RETURN monthly_charge * round(days_remaining / {BILLING_DAYS}, 6)
    """)
