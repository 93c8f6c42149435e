"""The retail job: each step is a checkpointed streaming query from one table to the next."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.streaming import StreamingQuery

from smeltery.functions import exact
from smeltery.operators.columns import with_audit_timestamps
from smeltery.plans.retail import bronze, gold, silver
from smeltery.plans.retail.views import VIEWS
from smeltery.session import map_concurrently
from smeltery.sources.messages import ARRIVAL_ORDER
from smeltery.storage.tables import SwapTable, Table
from smeltery.storage.warehouse import Warehouse
from smeltery.streaming.progress import RunReport, finish
from smeltery.streaming.sinks import append_stream, merge_stream, replace_stream

_HIGH_CARDINALITY_TOTALS = ("product_performance", "customer_insights")


@dataclass(frozen=True)
class RetailJob:
    """The retail tables in a warehouse and the pipeline steps that populate them."""

    warehouse: Warehouse

    @property
    def orders(self) -> Table:
        """Bronze table of all decoded order messages."""
        return self.warehouse.bronze.table("orders")

    @property
    def products(self) -> SwapTable:
        """Bronze table of the earliest record per product, used to price silver orders."""
        return self.warehouse.bronze.swap_table("products")

    @property
    def current_products(self) -> SwapTable:
        """Bronze table of the latest record per product."""
        return self.warehouse.bronze.swap_table("current_products")

    @property
    def details(self) -> Table:
        """Silver table of all orders, enriched with product attributes and quality flags."""
        return self.warehouse.silver.table("order_details")

    @property
    def closed_days(self) -> Table:
        """Append-only gold table of sales for finalized daily windows."""
        return self.warehouse.gold.table("daily_summary")

    @property
    def all_days(self) -> SwapTable:
        """Gold table of sales for all days, including late orders, as of the last refresh."""
        return self.warehouse.gold.swap_table("daily_summary_complete")

    def totals(self, name: str) -> SwapTable:
        """Return the gold table for an aggregate named in ``gold.RUNNING_TOTALS``."""
        return self.warehouse.gold.swap_table(name)

    def run(self, messages: DataFrame) -> dict[str, RunReport]:
        """Process new ``messages`` through every layer, define the views, and stop.

        Each message is read from the broker and decoded once. Products are loaded from the bronze
        orders, so every order's product record is fully loaded before the silver step starts.
        """
        reports = finish(self.load_orders(messages))
        reports |= finish(self.load_products(self.orders.read_stream()))
        reports |= finish(self.load_details())
        details = self.details.read_stream()
        aggregate_queries = [
            self.keep_totals(name, details) for name in gold.RUNNING_TOTALS
        ]
        reports |= finish(*aggregate_queries, self.close_days(details))
        map_concurrently(self.warehouse.spark, self.define_view, VIEWS)
        return reports

    def load_orders(
        self, messages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Decode a stream of message envelopes and append it to the bronze orders table."""
        orders = with_audit_timestamps(
            bronze.decode_orders(messages), "bronze_timestamp"
        )
        return append_stream(orders, self.orders, trigger_interval)

    def load_products(self, orders: DataFrame) -> StreamingQuery:
        """Insert new products from a stream of decoded orders, keeping each one's first record."""
        product_records = with_audit_timestamps(
            bronze.extract_product_records(orders), "bronze_timestamp"
        )
        return merge_stream(
            product_records, self.products, ["product_id"], ARRIVAL_ORDER, last=False
        )

    def track_products(
        self, orders: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Upsert each product's latest name and prices from a stream of decoded orders."""
        product_records = bronze.extract_product_records(orders).filter(
            "product_id IS NOT NULL"
        )
        return merge_stream(
            product_records,
            self.current_products,
            ["product_id"],
            ARRIVAL_ORDER,
            trigger_interval,
            last=True,
        )

    def load_details(self) -> StreamingQuery:
        """Enrich new bronze orders and append them to the silver table."""
        skew_sample = self.orders.unread_by(self.details)
        details = silver.order_details(
            self.orders.read_stream(), self.products.read(), skew_sample
        )
        return append_stream(
            with_audit_timestamps(details, "silver_timestamp"), self.details
        )

    def keep_totals(
        self, name: str, details: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Update one running gold aggregate from a stream of silver orders."""
        totals = with_audit_timestamps(
            gold.RUNNING_TOTALS[name](details), "gold_timestamp"
        )
        return replace_stream(
            totals,
            self.totals(name),
            trigger_interval,
            many_groups=name in _HIGH_CARDINALITY_TOTALS,
        )

    def close_days(
        self, details: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Append daily sales from a stream of silver orders as the watermark closes each window."""
        daily_sales = with_audit_timestamps(
            gold.daily_summary(details), "gold_timestamp"
        )
        return append_stream(daily_sales, self.closed_days, trigger_interval)

    def refresh_days(self, details: DataFrame) -> None:
        """Fully refresh daily sales from a batch of silver orders."""
        self.all_days.replace(
            with_audit_timestamps(gold.daily_summary(details), "gold_timestamp")
        )

    def rebuild_totals(self, name: str, details: DataFrame) -> None:
        """Fully refresh one running gold aggregate from a batch of silver orders."""
        self.totals(name).replace(
            with_audit_timestamps(gold.RUNNING_TOTALS[name](details), "gold_timestamp")
        )

    def define_view(self, name: str) -> DataFrame:
        """Define one of the reporting views over the gold tables, and return its rows."""
        schema = self.warehouse.gold
        return schema.define_view(name, VIEWS[name](schema.name))

    def refresh_report(self, name: str) -> DataFrame:
        """Materialize a reporting view for fast reads, and return its rows."""
        self.define_view(name)
        return self.warehouse.gold.materialize(name).read()

    def table_totals(self) -> DataFrame:
        """Return row counts, order counts and revenue to reconcile the tables :meth:`run` loads."""
        order_sum_expr = "sum(order_count)"
        table_specs = [
            ("bronze", self.orders, "count(*)", "total_amount"),
            ("bronze", self.products, "bigint(NULL)", "double(NULL)"),
            ("silver", self.details, "count(*)", "total_amount"),
            (
                "gold",
                self.totals("sales_by_brand_category"),
                order_sum_expr,
                "total_revenue",
            ),
            (
                "gold",
                self.totals("location_performance"),
                order_sum_expr,
                "total_revenue",
            ),
            (
                "gold",
                self.totals("product_performance"),
                order_sum_expr,
                "total_revenue",
            ),
            ("gold", self.totals("customer_insights"), order_sum_expr, "total_spent"),
            ("gold", self.closed_days, order_sum_expr, "daily_revenue"),
        ]
        totals = (
            table.read().select(
                lit(layer).alias("layer"),
                lit(table.short_name).alias("table_name"),
                count("*").alias("row_count"),
                expr(order_count_expr).alias("order_count"),
                expr(exact.total(revenue_expr)).alias("revenue"),
            )
            for layer, table, order_count_expr, revenue_expr in table_specs
        )
        return reduce(DataFrame.union, totals)
