"""The five gold sales aggregates. Each accepts batch or streaming silver orders.

Monetary values are rounded to cents. Distinct counts are approximate for columns whose cardinality
grows with the data, which bounds the state size per group.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, expr, size

from smeltery.functions import exact
from smeltery.functions.text import tier
from smeltery.functions.times import utc_date
from smeltery.operators.aggregate import approx_distinct_count, summarize
from smeltery.streaming.windows import aggregate_daily

# Minimum lifetime spend for each customer segment above the lowest.
SEGMENT_THRESHOLDS = {"High Value": 5000, "Medium Value": 2000}
LOWEST_SEGMENT = "Low Value"


def sales_by_brand_category(details: DataFrame) -> DataFrame:
    """Aggregate orders, revenue, customers and discounts by brand and category."""
    return summarize(
        details,
        ["brand", "category"],
        order_count="count(*)",
        total_quantity="sum(quantity)",
        total_revenue=exact.rounded_sum("total_amount"),
        avg_order_value=exact.rounded_mean("total_amount"),
        min_order_value=exact.round_to_cents("min(total_amount)"),
        max_order_value=exact.round_to_cents("max(total_amount)"),
        unique_customers=approx_distinct_count("customer_id"),
        total_discounts=exact.rounded_sum("discount_amount"),
    )


def location_performance(details: DataFrame) -> DataFrame:
    """Compute revenue, distinct customers, products and brands, and delivery rate by location."""
    delivered_count_expr = "count_if(order_status = 'delivered')"
    return summarize(
        details,
        ["location"],
        order_count="count(*)",
        total_revenue=exact.rounded_sum("total_amount"),
        avg_order_value=exact.rounded_mean("total_amount"),
        total_items_sold="sum(quantity)",
        unique_customers=approx_distinct_count("customer_id"),
        unique_products=approx_distinct_count("product_name"),
        unique_brands=approx_distinct_count("brand"),
        delivered_orders=delivered_count_expr,
        pending_orders="count_if(order_status = 'pending')",
        delivery_rate_pct=exact.rounded_percent(delivered_count_expr, "count(*)"),
    )


def product_performance(details: DataFrame) -> DataFrame:
    """Aggregate sales, prices, discounts, and distinct customers and locations by product."""
    return summarize(
        details,
        ["product_id", "product_name", "brand", "category", "base_price"],
        order_count="count(*)",
        total_quantity_sold="sum(quantity)",
        total_revenue=exact.rounded_sum("total_amount"),
        avg_selling_price=exact.rounded_mean("unit_price"),
        min_selling_price=exact.round_to_cents("min(unit_price)"),
        max_selling_price=exact.round_to_cents("max(unit_price)"),
        unique_customers=approx_distinct_count("customer_id"),
        locations_sold=approx_distinct_count("location"),
        avg_discount_pct=exact.rounded_percent(
            exact.total("discount_pct"), "count(discount_pct)"
        ),
        total_discount_amount=exact.rounded_sum("discount_amount"),
        revenue_per_unit=exact.rounded_ratio(
            exact.total("total_amount"), "sum(quantity)"
        ),
    )


def customer_insights(
    details: DataFrame, segment_floors: Mapping[str, float] = SEGMENT_THRESHOLDS
) -> DataFrame:
    """Compute lifetime spend, purchase variety and value segment by customer ID, name and location.

    Orders with a null customer ID or timestamp are excluded. Segments are based on unrounded spend.
    Brands and categories have bounded cardinality, so they are collected as exact sets.
    """
    customers = summarize(
        details.filter("customer_id IS NOT NULL AND order_timestamp IS NOT NULL"),
        ["customer_id", "customer_name", "location"],
        order_count="count(*)",
        spend=exact.total("total_amount"),
        avg_order_value=exact.rounded_mean("total_amount"),
        total_items_purchased="sum(quantity)",
        first_order_date="min(order_timestamp)",
        last_order_date="max(order_timestamp)",
        unique_products_bought=approx_distinct_count("product_name"),
        brands_purchased="sort_array(collect_set(brand))",
        categories_purchased="sort_array(collect_set(category))",
        avg_discount_pct=exact.rounded_percent(
            exact.total("nvl(discount_pct, 0)"), "count(*)"
        ),
    )
    first_day = utc_date(col("first_order_date"))
    last_day = utc_date(col("last_order_date"))
    segment = tier(col("spend"), segment_floors, LOWEST_SEGMENT, inclusive=True)
    return customers.select(
        "customer_id",
        "customer_name",
        "location",
        "order_count",
        expr(exact.round_to_cents("spend")).alias("total_spent"),
        "avg_order_value",
        "total_items_purchased",
        "first_order_date",
        "last_order_date",
        datediff(last_day, first_day).alias("days_as_customer"),
        "unique_products_bought",
        size("brands_purchased").cast("bigint").alias("unique_brands"),
        size("categories_purchased").cast("bigint").alias("unique_categories"),
        "brands_purchased",
        "categories_purchased",
        "avg_discount_pct",
        segment.alias("customer_segment"),
    )


def daily_summary(details: DataFrame, watermark_delay: str = "1 hour") -> DataFrame:
    """Aggregate sales by UTC day, location and category.

    Batch input returns all days. Streaming input emits a daily window once an order arrives with
    a timestamp ``watermark_delay`` past the end of that window.
    """
    return aggregate_daily(
        details,
        "order_timestamp",
        watermark_delay,
        ["location", "category"],
        order_count="count(*)",
        daily_revenue=exact.rounded_sum("total_amount"),
        avg_order_value=exact.rounded_mean("total_amount"),
        items_sold="sum(quantity)",
        unique_customers=approx_distinct_count("customer_id"),
        unique_products=approx_distinct_count("product_name"),
        highest_order=exact.round_to_cents("max(total_amount)"),
        lowest_order=exact.round_to_cents("min(total_amount)"),
    )


RUNNING_TOTALS = {
    "sales_by_brand_category": sales_by_brand_category,
    "location_performance": location_performance,
    "product_performance": product_performance,
    "customer_insights": customer_insights,
}

# Message body fields required by each aggregate, in addition to the product fields.
BODY_FIELDS = {
    "sales_by_brand_category": ("customer_id", "quantity", "total_amount"),
    "location_performance": (
        "customer_id",
        "location",
        "order_status",
        "quantity",
        "total_amount",
    ),
    "product_performance": (
        "customer_id",
        "location",
        "quantity",
        "discount_pct",
        "total_amount",
    ),
    "customer_insights": (
        "customer_id",
        "customer_name",
        "location",
        "quantity",
        "discount_pct",
        "total_amount",
        "order_timestamp",
    ),
    "daily_summary": (
        "customer_id",
        "location",
        "quantity",
        "total_amount",
        "order_timestamp",
    ),
}
