"""Dashboard datasets and quality checks over the retail tables. No rounding is applied here."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, try_divide

from smeltery.functions import exact
from smeltery.functions.times import utc_hour
from smeltery.operators.aggregate import facet_counts, summarize
from smeltery.sources.messages import ARRIVAL_ORDER, get_latest_messages

_REVENUE = exact.total("total_amount")
_AVG_ORDER_VALUE = exact.mean("total_amount")


def orders_by_location(orders: DataFrame) -> DataFrame:
    """Return order count, revenue and items sold by location from bronze orders."""
    return summarize(
        orders,
        ["location"],
        orders="count(*)",
        revenue=_REVENUE,
        items_sold="sum(quantity)",
    )


def hourly_trend(orders: DataFrame) -> DataFrame:
    """Return order count and revenue by UTC hour of day from bronze orders."""
    hour = utc_hour(col("order_timestamp_parsed")).alias("order_hour")
    return summarize(orders, [hour], orders="count(*)", revenue=_REVENUE)


def top_customers(orders: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` customers by total spend, grouped by customer ID, name and location."""
    customer_keys = ["customer_id", "customer_name", "location"]
    customer_spend = summarize(
        orders,
        customer_keys,
        orders="count(*)",
        total_spent=_REVENUE,
        avg_order=_AVG_ORDER_VALUE,
    )
    return customer_spend.orderBy(desc("total_spent"), *customer_keys).limit(k)


def list_price_discounts(orders: DataFrame) -> DataFrame:
    """Return each product's total discount off the list price at order time.

    Silver's ``discount_amount`` is relative to the product's first unit price, so it also reflects
    price changes. This report uses each message's own ``base_price``, and excludes orders with a
    null product ID, quantity, base price or total amount.
    """
    complete_orders = orders.dropna(
        subset=["product_id", "quantity", "base_price", "total_amount"]
    )
    product_totals = summarize(
        complete_orders.withColumn(
            "at_list", expr(exact.multiply_by_price("quantity", "base_price"))
        ),
        ["product_id"],
        orders="count(*)",
        list_value=exact.total("at_list"),
        revenue=_REVENUE,
    ).withColumn(
        "discount_given", expr(exact.subtract_amounts("list_value", "revenue"))
    )
    return product_totals.withColumn(
        "discount_pct", 100 * try_divide("discount_given", "list_value")
    )


def top_products(product_performance: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by revenue from the gold product table."""
    product_sales = product_performance.dropna(subset="product_id").select(
        "product_id",
        "product_name",
        "brand",
        "category",
        "total_quantity_sold",
        "total_revenue",
    )
    return product_sales.orderBy(desc("total_revenue"), "product_id").limit(k)


def dashboard_facets(details: DataFrame, predicate: Column) -> DataFrame:
    """Count all orders and those matching ``predicate`` for each brand, category and location."""
    facet_values = details.withColumn("chosen", predicate).unpivot(
        "chosen", ["brand", "category", "location"], "facet", "value"
    )
    counts = facet_counts(facet_values, ["facet", "value"], col("chosen"))
    return counts.withColumnsRenamed({"rows": "orders", "selected": "selected_orders"})


def product_mix(products: DataFrame) -> DataFrame:
    """Count products by category and brand."""
    return summarize(products, ["category", "brand"], product_count="count(*)")


def brand_and_category_orders(details: DataFrame) -> DataFrame:
    """Aggregate silver orders by brand and, separately, by category in a single scan."""
    brand_category_totals = summarize(
        details,
        ["brand", "category"],
        orders="count(*)",
        priced="count(total_amount)",
        amount=_REVENUE,
        quantity="sum(quantity)",
    )
    unpivoted_totals = brand_category_totals.unpivot(
        ["orders", "priced", "amount", "quantity"],
        ["brand", "category"],
        "breakdown",
        "group_name",
    )
    return summarize(
        unpivoted_totals,
        ["breakdown", "group_name"],
        orders="sum(orders)",
        revenue=exact.total("amount"),
        avg_order=f"try_divide({exact.total('amount')}, sum(priced))",
        quantity="sum(quantity)",
    )


def hourly_sales(details: DataFrame) -> DataFrame:
    """Return sales and the latest load time by date, hour, category, brand and location."""
    return summarize(
        details,
        ["order_date", "order_hour", "category", "brand", "location"],
        order_count="count(*)",
        revenue=_REVENUE,
        avg_order_value=_AVG_ORDER_VALUE,
        total_items="sum(quantity)",
        last_updated="max(silver_timestamp)",
    )


def day_performance(details: DataFrame, order_date: date | Column) -> DataFrame:
    """Return order count, revenue and latest load time by category and brand for ``order_date``."""
    return summarize(
        details.filter(col("order_date") == order_date),
        ["category", "brand"],
        orders="count(*)",
        revenue=_REVENUE,
        last_updated="max(silver_timestamp)",
    )


def quality_report(details: DataFrame) -> DataFrame:
    """Return a single row with product match counts and the mean quality score of silver orders."""
    return summarize(
        details,
        [],
        total_rows="count(*)",
        complete_rows="count_if(has_product_info)",
        incomplete_rows="count_if(NOT has_product_info)",
        avg_score="avg(data_quality_score)",
        success_rate="nvl(try_divide(100 * count_if(has_product_info), count(*)), 0)",
    )


def latest_orders(details: DataFrame, k: int = 10) -> DataFrame:
    """Return the latest ``k`` silver orders by broker arrival time."""
    projected_orders = details.select(
        *ARRIVAL_ORDER,
        "order_id",
        "customer_name",
        "location",
        "product_name",
        "brand",
        "category",
        "quantity",
        "unit_price",
        "total_amount",
        "order_timestamp",
        "data_quality_score",
    )
    return get_latest_messages(projected_orders, k)


def daily_revenue(daily_summary: DataFrame) -> DataFrame:
    """Return revenue and order count by day from the daily gold table."""
    return summarize(
        daily_summary,
        ["day"],
        revenue=exact.total("daily_revenue"),
        orders="sum(order_count)",
    )


def business_totals(sales_by_brand_category: DataFrame) -> DataFrame:
    """Return the dashboard KPIs as a single row.

    A customer is counted once per brand-category pair purchased, and ``avg_order`` is the
    unweighted mean of those groups' averages.
    """
    return summarize(
        sales_by_brand_category,
        [],
        orders="sum(order_count)",
        revenue=exact.total("total_revenue"),
        avg_order=exact.mean("avg_order_value"),
        customers="sum(unique_customers)",
        discounts=exact.total("total_discounts"),
    )
