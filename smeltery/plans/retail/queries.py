"""Retail queries over the ``order_messages`` dataset in a data directory.

Each query builds only the tables it needs, in a new scratch warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from smeltery.functions.times import utc_date
from smeltery.operators.columns import with_audit_timestamps
from smeltery.plans.retail import bronze, gold, reports, silver
from smeltery.plans.retail.bronze import ORDER_FIELDS, PRODUCT_FIELDS
from smeltery.plans.retail.job import RetailJob
from smeltery.session import map_concurrently, stage
from smeltery.sources.datasets import read_dataset, stream_dataset
from smeltery.sources.messages import POSITION_COLUMNS, get_latest_messages
from smeltery.storage.warehouse import Warehouse
from smeltery.streaming.progress import finish

MESSAGES = "order_messages"


def _create_job(spark: SparkSession) -> RetailJob:
    return RetailJob(Warehouse.scratch(spark, "retail"))


def _stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_dataset(spark, data_dir, MESSAGES)


def _read_orders(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return bronze.decode_orders(read_dataset(spark, data_dir, MESSAGES), *fields)


def silver_orders(
    spark: SparkSession, data_dir: str, *fields: str, messages: DataFrame | None = None
) -> DataFrame:
    """Build silver orders from batch or streaming ``messages``, defaulting to the full dataset.

    Only the products are materialized. If ``fields`` are given, only those order fields and
    ``product_id`` are decoded; the rest are null, as are the columns derived from them.
    """
    product_records = _read_orders(spark, data_dir, "product_id", *PRODUCT_FIELDS)
    products = stage(bronze.first_seen_products(product_records), "products")
    if messages is None:
        messages = read_dataset(spark, data_dir, MESSAGES)
    selected_fields = ("product_id", *fields) if fields else ORDER_FIELDS
    null_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in ORDER_FIELDS.items()
        if name not in selected_fields
    }
    if "order_timestamp" in null_columns:
        null_columns["order_timestamp_parsed"] = lit(None).cast("timestamp")
    orders = bronze.decode_orders(messages, *selected_fields).withColumns(null_columns)
    skew_sample = _read_orders(spark, data_dir, "product_id")
    return with_audit_timestamps(
        silver.order_details(orders, products, skew_sample), "silver_timestamp"
    )


def _silver_orders_for_aggregates(
    spark: SparkSession,
    data_dir: str,
    *aggregate_names: str,
    messages: DataFrame | None = None,
) -> DataFrame:
    fields = {field for name in aggregate_names for field in gold.BODY_FIELDS[name]}
    return silver_orders(spark, data_dir, *sorted(fields), messages=messages)


def _compute_running_totals(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    job = _create_job(spark)
    messages = _stream_messages(spark, data_dir)
    finish(
        job.keep_totals(
            name,
            _silver_orders_for_aggregates(spark, data_dir, name, messages=messages),
        )
    )
    return job.totals(name).read().drop("gold_timestamp")


def _create_job_with_totals(
    spark: SparkSession, data_dir: str, *aggregate_names: str
) -> RetailJob:
    job = _create_job(spark)
    details = _silver_orders_for_aggregates(spark, data_dir, *aggregate_names)
    map_concurrently(
        spark, lambda name: job.rebuild_totals(name, details), aggregate_names
    )
    return job


def bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages into bronze and return the orders with their broker positions."""
    job = _create_job(spark)
    finish(job.load_orders(_stream_messages(spark, data_dir)))
    return job.orders.read().select(
        *ORDER_FIELDS, "order_timestamp_parsed", *POSITION_COLUMNS
    )


def bronze_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest record for each product in the order stream."""
    job = _create_job(spark)
    messages = _stream_messages(spark, data_dir)
    finish(
        job.load_products(bronze.decode_orders(messages, "product_id", *PRODUCT_FIELDS))
    )
    return job.products.read().select("product_id", *PRODUCT_FIELDS)


def order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages through bronze into silver and return the enriched orders."""
    job = _create_job(spark)
    finish(job.load_orders(_stream_messages(spark, data_dir)))
    finish(job.load_products(job.orders.read_stream()))
    finish(job.load_details())
    return job.details.read().drop("silver_timestamp")


def brand_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running sales totals by brand and category."""
    return _compute_running_totals(spark, data_dir, "sales_by_brand_category")


def location_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running revenue, distinct counts and delivery rate by location."""
    return _compute_running_totals(spark, data_dir, "location_performance")


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running sales, prices, distinct counts and discounts by product."""
    return _compute_running_totals(spark, data_dir, "product_performance")


def customer_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running lifetime spend, purchase variety and value segment by customer."""
    return _compute_running_totals(spark, data_dir, "customer_insights")


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh and return daily sales, including late orders and open daily windows."""
    job = _create_job(spark)
    job.refresh_days(_silver_orders_for_aggregates(spark, data_dir, "daily_summary"))
    return job.all_days.read().drop("gold_timestamp")


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialized report of all brands, sorted by descending revenue."""
    job = _create_job_with_totals(spark, data_dir, "sales_by_brand_category")
    return job.refresh_report("top_brands").orderBy(desc("total_revenue"), "brand")


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialized report of revenue, orders, items and customers by category."""
    job = _create_job_with_totals(spark, data_dir, "sales_by_brand_category")
    return job.refresh_report("category_summary")


def location_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialized ranking of locations by revenue."""
    job = _create_job_with_totals(spark, data_dir, "location_performance")
    return job.refresh_report("location_ranking")


def product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view that ranks all products by revenue and by quantity."""
    return _create_job_with_totals(spark, data_dir, "product_performance").define_view(
        "product_ranking"
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialized report of customer segments and their revenue shares."""
    job = _create_job_with_totals(spark, data_dir, "customer_insights")
    return job.refresh_report("customer_segments")


def vip_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialized report of high-value customers."""
    return _create_job_with_totals(spark, data_dir, "customer_insights").refresh_report(
        "vip_customers"
    )


def brand_location_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialized comparison of high-revenue brand-category pairs to each location."""
    job = _create_job_with_totals(
        spark, data_dir, "sales_by_brand_category", "location_performance"
    )
    return job.refresh_report("brand_location_matrix")


def discount_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialized report of all discounted products."""
    job = _create_job_with_totals(spark, data_dir, "product_performance")
    return job.refresh_report("discount_analysis")


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order count by day."""
    return reports.daily_revenue(
        gold.daily_summary(
            _silver_orders_for_aggregates(spark, data_dir, "daily_summary")
        )
    )


def business_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs as a single row."""
    details = _silver_orders_for_aggregates(spark, data_dir, "sales_by_brand_category")
    return reports.business_totals(gold.sales_by_brand_category(details))


def orders_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue and items sold by location."""
    orders = _read_orders(spark, data_dir, "location", "quantity", "total_amount")
    return reports.orders_by_location(orders)


def product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products by category and brand."""
    orders = _read_orders(spark, data_dir, "product_id", *PRODUCT_FIELDS)
    return reports.product_mix(bronze.first_seen_products(orders))


def brand_and_category_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders by brand and, separately, by category."""
    details = silver_orders(spark, data_dir, "quantity", "total_amount")
    return reports.brand_and_category_orders(details)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by total spend."""
    orders = _read_orders(
        spark, data_dir, "customer_id", "customer_name", "location", "total_amount"
    )
    return reports.top_customers(orders)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue from the gold product table."""
    job = _create_job_with_totals(spark, data_dir, "product_performance")
    return reports.top_products(job.totals("product_performance").read())


def list_price_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total discount off list price for each product."""
    orders = _read_orders(
        spark, data_dir, "product_id", "quantity", "base_price", "total_amount"
    )
    return reports.list_price_discounts(orders)


def dashboard_facets(
    spark: SparkSession, data_dir: str, status: str = "delivered"
) -> DataFrame:
    """Count all orders and those matching ``status`` for each dashboard filter value."""
    details = silver_orders(spark, data_dir, "location", "order_status")
    return reports.dashboard_facets(details, col("order_status") == status)


def hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue by hour of day."""
    return reports.hourly_trend(
        _read_orders(spark, data_dir, "order_timestamp", "total_amount")
    )


def hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live dashboard dataset and register it as the temp view ``live_hourly_sales``."""
    fields = ("location", "quantity", "total_amount", "order_timestamp")
    sales = reports.hourly_sales(silver_orders(spark, data_dir, *fields))
    sales.createOrReplaceTempView("live_hourly_sales")
    return sales.drop("last_updated")


def day_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue by category and brand for the latest message's UTC date."""
    latest_date = (
        read_dataset(spark, data_dir, MESSAGES)
        .agg(utc_date(F.max("event_time")))
        .scalar()
    )
    details = silver_orders(spark, data_dir, "total_amount", "order_timestamp")
    return reports.day_performance(details, latest_date).drop("last_updated")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product match counts and the mean quality score across all orders."""
    return reports.quality_report(
        silver_orders(spark, data_dir, "quantity", "total_amount")
    )


def latest_orders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the latest ``k`` orders by broker arrival time."""
    latest_messages = get_latest_messages(read_dataset(spark, data_dir, MESSAGES), k)
    return reports.latest_orders(
        silver_orders(spark, data_dir, messages=latest_messages), k
    )
