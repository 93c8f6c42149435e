"""Gold layer: daily energy usage and cost aggregates, and derived dashboard metrics.

Daily kWh is rounded to two decimal places before pricing, and the cost is rounded again, as on a
bill. Late-arriving readings are always assigned to the UTC date of their event time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from smeltery.functions import exact
from smeltery.functions.times import utc_date
from smeltery.operators.aggregate import facet_counts, get_rows_with_max, summarize
from smeltery.plans.energy.silver import (
    CUSTOMER_COLUMNS,
    READING_RULES,
    TARIFF_COLUMNS,
    join_plans,
)

USAGE_KEYS = (*CUSTOMER_COLUMNS, *TARIFF_COLUMNS, "reading_date")


def customer_day_totals(enriched: DataFrame) -> DataFrame:
    """Aggregate unrounded ``kwh`` and the ``readings`` count per customer, plan and day."""
    return _aggregate_daily_totals(enriched, *CUSTOMER_COLUMNS, *TARIFF_COLUMNS)


def combined_totals(totals: DataFrame) -> DataFrame:
    """Merge partial :func:`customer_day_totals` results into one row per customer, plan and day."""
    return summarize(
        totals, USAGE_KEYS, kwh=exact.total("kwh"), readings="sum(readings)"
    )


def daily_customer_usage(totals: DataFrame) -> DataFrame:
    """Compute usage and cost per customer, plan and day from :func:`combined_totals`."""
    return _with_cost_metrics(totals, "daily")


def daily_plan_usage(enriched: DataFrame) -> DataFrame:
    """Compute usage and cost per plan and day from a batch or stream of enriched readings."""
    return _with_cost_metrics(
        _aggregate_daily_totals(enriched, *TARIFF_COLUMNS), "daily_plan"
    )


def usage_from_readings(
    readings: DataFrame, customers: DataFrame, plans: DataFrame
) -> DataFrame:
    """Compute :func:`daily_customer_usage` without building the enriched readings.

    Readings are pre-aggregated, so the join input has one row per customer and day regardless of
    how many meters a customer has.
    """
    daily_totals = _aggregate_daily_totals(
        READING_RULES.keep_valid(readings), "customer_id"
    )
    joined = join_plans(
        daily_totals.join(customers, "customer_id"), plans, traffic=customers
    )
    return daily_customer_usage(combined_totals(joined))


def peak_usage(usage: DataFrame) -> DataFrame:
    """Return the customer-days with the highest usage, including ties."""
    return get_rows_with_max(usage, "total_kwh_daily")


def named(df: DataFrame, substring: str) -> DataFrame:
    """Return customer or usage rows whose first name contains ``substring`` (case-sensitive)."""
    return df.filter(col("first_name").contains(substring))


def usage_by_state(usage: DataFrame) -> DataFrame:
    """Compute average kWh per reading by state, weighting each customer-day equally."""
    return summarize(
        usage,
        ["state"],
        customer_days="count(*)",
        avg_kwh_per_reading="avg(avg_kwh_per_reading_daily)",
    )


def plan_distribution(usage: DataFrame, condition: Column) -> DataFrame:
    """Count customer-days per plan name, in total and matching the dashboard's ``condition``."""
    counts = facet_counts(usage, ["plan_name"], condition)
    return counts.withColumnsRenamed(
        {"rows": "customer_days", "selected": "selected_days"}
    )


def _aggregate_daily_totals(readings: DataFrame, *keys: str) -> DataFrame:
    day = utc_date(col("reading_timestamp")).alias("reading_date")
    return summarize(
        readings, [*keys, day], kwh=exact.total("kwh_reading"), readings="count(*)"
    )


def _with_cost_metrics(totals: DataFrame, suffix: str) -> DataFrame:
    billed_kwh = exact.round_to_cents("kwh")
    return totals.selectExpr(
        "* EXCEPT (kwh, readings)",
        f"{billed_kwh} AS total_kwh_{suffix}",
        f"readings AS num_readings_{suffix}",
        f"{exact.rounded_ratio('kwh', 'readings')} AS avg_kwh_per_reading_{suffix}",
        f"{exact.round_to_cents(exact.multiply_by_price(billed_kwh, 'rate_per_kwh'))} AS calculated_cost_{suffix}",
    )
