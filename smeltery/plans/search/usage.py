"""Search text and search indexes for daily customer usage records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, replace

from smeltery.functions.text import fill_template, format_plain_decimal, tier
from smeltery.operators.encoders import Encoder
from smeltery.operators.matches import Filters
from smeltery.operators.merge import deduplicate_by_key
from smeltery.storage.indexes import VectorIndex, WordIndex
from smeltery.storage.warehouse import Schema

# Templates for the record key and search text, and each tier's exclusive lower bound in daily kWh.
TEMPLATES = {
    "record_id": "{customer_id}_{compact_date}",
    "search_text": (
        "Customer: {first_name} {last_name}. Location: {city}, {state}. "
        "Energy plan: {plan_name} (Plan ID: {plan_id}). "
        "{tier} energy usage: {total_kwh_daily} kWh per day. "
        "Daily cost: ${calculated_cost_daily} at rate ${rate_per_kwh} per kWh. "
        "Reading date: {date}."
    ),
    "search_text_short": (
        "{first_name} {last_name} customer in {city} {state} on {plan_name} plan "
        "using {total_kwh_daily} kWh daily costing ${calculated_cost_daily}"
    ),
}
TIER_THRESHOLDS = {"High": 20, "Medium": 10}
LOWEST_TIER = "Low"

FILTERS = Filters(equal=("state", "plan_name"), above=("total_kwh_daily",))

_TEXT_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "city",
    "state",
    "plan_id",
    "plan_name",
)
_NUMERIC_COLUMNS = ("total_kwh_daily", "calculated_cost_daily", "rate_per_kwh")


def build_search_columns() -> dict[str, Column]:
    """Build the column expressions that render ``TEMPLATES`` for a daily usage row.

    Null strings render as empty. A null number or date makes every column that uses it null.
    """
    values = {
        **{name: coalesce(name, lit("")) for name in _TEXT_COLUMNS},
        **{name: format_plain_decimal(col(name)) for name in _NUMERIC_COLUMNS},
        "date": col("reading_date").cast("string"),
        "compact_date": replace(col("reading_date").cast("string"), lit("-")),
        "tier": tier(
            col("total_kwh_daily"), TIER_THRESHOLDS, LOWEST_TIER, inclusive=False
        ),
    }
    return {
        name: fill_template(template, **values) for name, template in TEMPLATES.items()
    }


def entries(usage_df: DataFrame) -> DataFrame:
    """Return the key, search text and filter columns, dropping rows with a null date or number."""
    searchable_df = usage_df.dropna(
        subset=["reading_date", *_NUMERIC_COLUMNS]
    ).withColumns(build_search_columns())
    return searchable_df.select("record_id", "search_text", *FILTERS.columns)


def build_unique_entries(usage_df: DataFrame) -> DataFrame:
    """Deduplicate entries by ``record_id``, keeping the one whose search text sorts first."""
    return deduplicate_by_key(
        entries(usage_df), ["record_id"], ["search_text", *FILTERS.columns]
    )


def word_index(schema: Schema) -> WordIndex:
    """Return the keyword index over the search text of :func:`entries`."""
    return WordIndex(schema, "usage_words", "record_id", "search_text", FILTERS)


def vector_index(schema: Schema, encoder: Encoder | None = None) -> VectorIndex:
    """Return the vector index for :func:`build_unique_entries`."""
    return VectorIndex(
        schema, "usage_vectors", "record_id", "search_text", FILTERS, encoder
    )
