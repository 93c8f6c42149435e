import json
import re

import pytest
from pyspark.sql.functions import spark_partition_id

from smeltery.plans.retail import bronze, queries
from smeltery.plans.retail.job import RetailJob
from smeltery.plans.retail.views import VIEWS
from smeltery.sources.messages import ENVELOPE_SCHEMA, stream_message_files
from tests.support import column, final_plan, create_df, rows, utc


def deliver(spark, landing_dir, *orders):
    """Append one message per (timestamp, product, unit price, total) order and return the stream."""
    messages = []
    for i, (ts, product, price, total) in enumerate(orders):
        payload = {
            "customer_id": "C1",
            "location": "Oslo",
            "product_id": product,
            "product_name": product,
            "brand": "Acme",
            "quantity": 3,
            "unit_price": price,
            "total_amount": total,
            "discount_pct": 0.1,
            "order_timestamp": ts,
        }
        messages.append((json.dumps(payload).encode(), utc(ts), str(i), i, 0))
    create_df(spark, ENVELOPE_SCHEMA, *messages).coalesce(1).write.parquet(
        str(landing_dir), "append"
    )
    return stream_message_files(spark, str(landing_dir))


def test_job_resumes_with_unregistered_tables_and_broadcast_disabled(
    spark, warehouse, tmp_path, settings
):
    job = RetailJob(warehouse)
    job.run(deliver(spark, tmp_path, ("2024-01-01T10:00:00", "lamp", 0.1, 0.25)))
    assert job.closed_days.read().isEmpty()

    for layer in (warehouse.bronze, warehouse.silver, warehouse.gold):
        for table in spark.catalog.listTables(layer.name):
            if table.tableType == "EXTERNAL":
                layer.table(table.name).unregister()
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    new_orders = [
        ("2024-01-02T01:00:00", "lamp", 9.0, 4999.75),
        ("2024-01-02T02:00:00", None, 1.0, None),
    ]
    messages = deliver(spark, tmp_path, *new_orders)
    assert job.run(messages)[job.details.name].input_rows == 2
    assert not any(report.input_rows for report in job.run(messages).values())

    assert rows(job.details.read(), "product_id", "line_total", "discount_amount") == [
        (None, None, None),
        ("lamp", 0.3, -0.05),
        ("lamp", 0.3, 4999.45),
    ]
    assert rows(job.closed_days.read(), "day", "daily_revenue") == [
        (utc("2024-01-01"), 0.25)
    ]
    assert column(job.table_totals(), "order_count") == [None, 1, 3, 3, 3, 3, 3, 3]
    views = {name: spark.table(f"{warehouse.gold.name}.{name}") for name in VIEWS}
    assert all(view.collect() for view in views.values())
    assert rows(views["vip_customers"], "total_spent", "order_count") == [(5000.0, 3)]
    assert rows(views["product_ranking"], "product_id", "revenue_rank") == [
        (None, 2),
        ("lamp", 1),
    ]


def test_price_changes_update_only_current_products(spark, warehouse, tmp_path):
    job = RetailJob(warehouse)
    for ts, price in [("2024-01-01T10:00:00", 5.0), ("2024-02-01T10:00:00", None)]:
        orders = bronze.decode_orders(
            deliver(spark, tmp_path, (ts, "lamp", price, 1.0))
        )
        job.load_products(orders).awaitTermination()
        job.track_products(orders).awaitTermination()
    assert rows(job.products.read(), "unit_price") == [(5.0,)]
    assert rows(job.current_products.read(), "unit_price") == [(None,)]


def test_refresh_days_is_idempotent(spark, warehouse, awkward_dir):
    job = RetailJob(warehouse)
    details = queries.silver_orders(spark, awkward_dir)
    job.refresh_days(details)
    day_count = job.all_days.read().count()
    job.refresh_days(details)
    assert job.all_days.read().count() == day_count > 0


def test_top_brands_are_sorted_by_revenue_descending(spark, awkward_dir):
    revenues = [
        row.total_revenue for row in queries.top_brands(spark, awkward_dir).collect()
    ]
    assert revenues == sorted(revenues, reverse=True)


@pytest.fixture
def small_shop(spark, tmp_path):
    fields = (
        "product_id",
        "brand",
        "location",
        "order_status",
        "quantity",
        "base_price",
    )
    orders = [
        (("b", "Acme", "Oslo", "delivered", 2, 10.0), 15.0),
        (("b", "Zed", None, "pending", 1, 12.0), 5.0),
        (("a", None, "Oslo", "delivered", 1, 20.0), 20.0),
        (("c", "Acme", "Oslo", None, None, 1.0), None),
        ((None, "Acme", "Oslo", "Delivered", 1, 99.0), 99.0),
    ]
    payloads = [
        dict(zip(fields, order, strict=True), total_amount=total)
        for order, total in orders
    ]
    ts = utc("2024-01-01")
    messages = [
        (json.dumps(payload).encode(), ts, "0", i, 0)
        for i, payload in enumerate(payloads)
    ]
    create_df(spark, ENVELOPE_SCHEMA, *messages).write.parquet(
        str(tmp_path / "order_messages.parquet")
    )
    return str(tmp_path)


def test_top_products_break_ties_by_id_and_sort_null_revenue_last(spark, small_shop):
    top_products = (
        queries.top_products(spark, small_shop)
        .select("product_id", "total_revenue")
        .collect()
    )
    assert top_products == [("a", 20.0), ("b", 20.0), ("c", None)]


def test_list_price_discounts_use_per_order_base_price(spark, small_shop):
    assert rows(queries.list_price_discounts(spark, small_shop)) == [
        ("a", 1, 20.0, 20.0, 0.0, 0.0),
        ("b", 2, 32.0, 20.0, 12.0, 37.5),
    ]


def test_facets_count_null_values_and_match_status_exactly(spark, small_shop):
    assert rows(queries.dashboard_facets(spark, small_shop)) == [
        ("brand", None, 2, 1),
        ("brand", "Acme", 3, 1),
        ("category", None, 5, 2),
        ("location", None, 1, 0),
        ("location", "Oslo", 4, 2),
    ]


def test_quality_report_decodes_only_required_fields(spark, small_shop):
    plan = final_plan(queries.quality_report(spark, small_shop))
    decoded_fields = set(re.findall(r"StructField\(([a-z]\w+)", plan))
    assert decoded_fields == {"product_id", "quantity", "total_amount"}


def test_matrix_and_ranking_views_avoid_partition_skew(spark, warehouse, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    job = RetailJob(warehouse)
    dimension_columns = ("product_id", "product_name", "brand", "category", "location")
    totals = spark.range(300).selectExpr(
        *(f"string(id) AS {name}" for name in dimension_columns),
        "2000D AS total_revenue",
        "1L AS total_quantity_sold",
        "1L AS order_count",
    )
    for table in (
        "sales_by_brand_category",
        "location_performance",
        "product_performance",
    ):
        job.totals(table).replace(totals)

    def get_max_partition_fraction(view):
        df = job.define_view(view).select("*", spark_partition_id().alias("task"))
        partition_sizes = (
            df.toArrow()["task"].value_counts().field("counts").to_pylist()
        )
        return max(partition_sizes) / sum(partition_sizes)

    assert get_max_partition_fraction("brand_location_matrix") < 0.4
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert get_max_partition_fraction("product_ranking") < 0.4
