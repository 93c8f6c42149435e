"""Spark SQL definitions of the eight reporting views over the gold schema.

The views are persisted in the catalog, so dashboards can query them after the job has finished.
Their metrics are derived from the already rounded values in the gold tables.
"""

from smeltery.functions import exact
from smeltery.operators.ranking import descending_ranks_sql, hash_bucket_sql

_LOCATIONS_PER_BLOCK = 1_000
_BRAND_BLOCKS = 16


def top_brands(gold: str) -> str:
    """Return SQL listing all brands by revenue. Customers count once per category purchased."""
    return f"""
        SELECT brand,
               {exact.total("s.total_revenue")} AS total_revenue,
               sum(order_count) AS total_orders,
               sum(unique_customers) AS total_customers,
               {exact.rounded_ratio(exact.total("s.total_revenue"), "sum(order_count)")}
                   AS avg_order_value
        FROM {gold}.sales_by_brand_category s
        GROUP BY brand
        ORDER BY total_revenue DESC, brand
    """


def category_summary(gold: str) -> str:
    """Return SQL aggregating sales by category.

    Customers count once per brand, and the average order value weights all brands equally.
    """
    return f"""
        SELECT category,
               {exact.total("s.total_revenue")} AS total_revenue,
               sum(order_count) AS total_orders,
               sum(total_quantity) AS total_items_sold,
               sum(unique_customers) AS total_customers,
               {exact.rounded_mean("s.avg_order_value")} AS avg_order_value
        FROM {gold}.sales_by_brand_category s
        GROUP BY category
    """


def location_ranking(gold: str) -> str:
    """Return SQL ranking locations by revenue. Null order amounts lower the average order value."""
    locations_table = f"{gold}.location_performance"
    return f"""
        SELECT location, total_revenue, order_count, unique_customers,
               by_revenue.rank AS revenue_rank,
               {exact.rounded_ratio("total_revenue", "order_count")} AS avg_order_value,
               delivery_rate_pct
        FROM {locations_table}
        JOIN ({descending_ranks_sql(locations_table, "total_revenue")}) by_revenue
            ON total_revenue <=> by_revenue.value
    """


def product_ranking(gold: str) -> str:
    """Return SQL ranking all products by revenue and by quantity sold."""
    products_table = f"{gold}.product_performance"
    bucket_sql = hash_bucket_sql("product_id")
    return f"""
        SELECT product_id, product_name, brand, category, total_revenue, total_quantity_sold,
               order_count,
               by_revenue.rank AS revenue_rank,
               by_quantity.rank AS quantity_rank,
               {exact.rounded_ratio("total_revenue", "total_quantity_sold")} AS revenue_per_unit
        FROM {products_table}
        JOIN ({descending_ranks_sql(products_table, "total_revenue", "product_id")}) by_revenue
            ON total_revenue <=> by_revenue.value AND by_revenue.part = {bucket_sql}
        JOIN ({descending_ranks_sql(products_table, "total_quantity_sold", "product_id")}) by_quantity
            ON total_quantity_sold <=> by_quantity.value AND by_quantity.part = {bucket_sql}
    """


def customer_segments(gold: str) -> str:
    """Return SQL for the per-customer averages and revenue share of the three value segments."""
    return f"""
        WITH segments AS (
            SELECT customer_segment,
                   count(*) AS customer_count,
                   {exact.rounded_mean("total_spent")} AS avg_total_spent,
                   {exact.rounded_ratio("sum(order_count)", "count(*)")} AS avg_order_count,
                   {exact.rounded_mean("c.avg_order_value")} AS avg_order_value,
                   {exact.total("total_spent")} AS segment_total_revenue
            FROM {gold}.customer_insights c
            GROUP BY customer_segment
        )
        SELECT * EXCEPT (revenue),
               {exact.rounded_percent("segment_total_revenue", "revenue")}
                   AS revenue_contribution_pct
        FROM (
            SELECT *, (SELECT {exact.total("total_spent")} FROM {gold}.customer_insights) AS revenue
            FROM segments
        )
    """


def vip_customers(gold: str) -> str:
    """Return SQL listing high-value customers with counts of brands and categories purchased."""
    return f"""
        SELECT customer_id, customer_name, location, total_spent, order_count, avg_order_value,
               customer_segment,
               size(brands_purchased) AS brands_count,
               size(categories_purchased) AS categories_count
        FROM {gold}.customer_insights
        WHERE customer_segment = 'High Value'
    """


def brand_location_matrix(gold: str, min_revenue: float = 1000) -> str:
    """Return SQL comparing each brand-category revenue above ``min_revenue`` with each location's.

    Brand revenue covers all locations, so the percentage is a relative size rather than a share.
    The result is the Cartesian product of two aggregates. Both sides are hashed into blocks and
    joined on the block pair, which distributes the work across tasks without a broadcast.
    """
    return f"""
        WITH blocks AS (
            SELECT count(*) div {_LOCATIONS_PER_BLOCK} + 1 AS n FROM {gold}.location_performance
        ), locations AS (
            SELECT location, total_revenue AS location_revenue,
                   pmod(xxhash64(location), (SELECT n FROM blocks)) AS location_block,
                   explode(sequence(0L, {_BRAND_BLOCKS - 1})) AS brand_block
            FROM {gold}.location_performance
        ), brands AS (
            SELECT /*+ REPARTITION({_BRAND_BLOCKS}, brand_block, location_block) */
                   brand, category, total_revenue AS brand_revenue,
                   pmod(xxhash64(brand, category), {_BRAND_BLOCKS}) AS brand_block,
                   explode(sequence(0, (SELECT n FROM blocks) - 1)) AS location_block
            FROM {gold}.sales_by_brand_category
            WHERE total_revenue > {float(min_revenue)}
        )
        SELECT brand, category, brand_revenue, location, location_revenue,
               {exact.rounded_percent("brand_revenue", "location_revenue")} AS brand_pct_of_location
        FROM brands JOIN locations USING (brand_block, location_block)
    """


def discount_analysis(gold: str) -> str:
    """Return SQL listing discounted products with the discount as a share of gross revenue."""
    gross_revenue_sql = exact.add_amounts("total_revenue", "total_discount_amount")
    return f"""
        SELECT product_id, product_name, brand, category, avg_discount_pct, total_discount_amount,
               total_revenue,
               {exact.rounded_percent("total_discount_amount", gross_revenue_sql)}
                   AS discount_rate_pct,
               order_count
        FROM {gold}.product_performance
        WHERE avg_discount_pct > 0
    """


VIEWS = {
    "top_brands": top_brands,
    "category_summary": category_summary,
    "location_ranking": location_ranking,
    "product_ranking": product_ranking,
    "customer_segments": customer_segments,
    "vip_customers": vip_customers,
    "brand_location_matrix": brand_location_matrix,
    "discount_analysis": discount_analysis,
}
