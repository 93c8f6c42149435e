"""Orders joined to the product catalogue, with calendar fields, line totals and quality flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofweek, expr

from smeltery.functions import exact
from smeltery.functions.times import utc_date, utc_hour
from smeltery.operators.joins import lookup_join
from smeltery.operators.quality import add_quality_score
from smeltery.plans.retail.bronze import ORDER_FIELDS, PRODUCT_FIELDS
from smeltery.sources.messages import POSITION_COLUMNS

QUALITY_CHECKS = {
    "has_product_info": "product_name IS NOT NULL",
    "is_valid_quantity": "quantity > 0",
    "is_valid_amount": "total_amount > 0",
}


def order_details(
    orders: DataFrame, products: DataFrame, skew_sample: DataFrame | None = None
) -> DataFrame:
    """Left join orders to the product catalogue, returning one row per order.

    ``line_total`` is the quantity times the catalogue unit price. ``discount_amount`` is
    ``total_amount - line_total``, so it is negative for an order charged below that price. For
    streaming ``orders``, ``skew_sample`` is a batch of orders used to detect skewed join keys.
    """
    catalogue = products.select("product_id", *PRODUCT_FIELDS)
    joined = lookup_join(
        orders.drop(*PRODUCT_FIELDS), catalogue, "product_id", "left", skew_sample
    )
    order_timestamp = col("order_timestamp_parsed")
    details = joined.select(
        *(
            name
            for name in ORDER_FIELDS
            if name not in ("product_id", "order_timestamp")
        ),
        order_timestamp.alias("order_timestamp"),
        *catalogue.columns,
        *POSITION_COLUMNS,
        utc_date(order_timestamp).alias("order_date"),
        utc_hour(order_timestamp).alias("order_hour"),
        dayofweek(utc_date(order_timestamp)).alias("day_of_week"),
        expr(exact.multiply_by_price("quantity", "unit_price")).alias("line_total"),
    ).withColumn(
        "discount_amount", expr(exact.subtract_amounts("total_amount", "line_total"))
    )
    return add_quality_score(details, QUALITY_CHECKS, "data_quality_score")
