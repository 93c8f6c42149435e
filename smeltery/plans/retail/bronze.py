"""Bronze layer: decode order messages and extract product records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from smeltery.functions.times import parse_iso_time
from smeltery.operators.columns import with_column_evaluated_once
from smeltery.operators.merge import deduplicate_by_key
from smeltery.sources.messages import ARRIVAL_ORDER, decode_messages

# The sixteen optional fields in a message's JSON payload.
ORDER_FIELDS = {
    "order_id": "STRING",
    "customer_id": "STRING",
    "customer_name": "STRING",
    "location": "STRING",
    "product_id": "STRING",
    "order_status": "STRING",
    "payment_method": "STRING",
    "quantity": "INT",
    "discount_pct": "DOUBLE",
    "total_amount": "DOUBLE",
    "order_timestamp": "STRING",
}
PRODUCT_FIELDS = {
    "product_name": "STRING",
    "category": "STRING",
    "brand": "STRING",
    "base_price": "DOUBLE",
    "unit_price": "DOUBLE",
}


def decode_orders(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode the payload ``fields`` (default: all) into one row per message, even if malformed.

    ``order_timestamp`` keeps its raw value; if selected, ``order_timestamp_parsed`` is added too.
    """
    types = ORDER_FIELDS | PRODUCT_FIELDS
    fields = fields or tuple(types)
    orders = decode_messages(
        messages, ", ".join(f"{name} {types[name]}" for name in fields)
    )
    if "order_timestamp" not in fields:
        return orders
    parsed_ts = parse_iso_time(col("order_timestamp"))
    return with_column_evaluated_once(orders, "order_timestamp_parsed", parsed_ts)


def extract_product_records(orders: DataFrame) -> DataFrame:
    """Select the product attributes and arrival order columns from each decoded message."""
    return orders.select("product_id", *PRODUCT_FIELDS, *ARRIVAL_ORDER)


def first_seen_products(orders: DataFrame) -> DataFrame:
    """Deduplicate products by id (including null), keeping the earliest message's record."""
    return deduplicate_by_key(
        extract_product_records(orders), ["product_id"], ARRIVAL_ORDER
    )
