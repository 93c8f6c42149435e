"""DuckDB reference SQL for the retail queries.

Distinct counts that are approximate in Spark are exact here.
"""

from smeltery.plans.duckdb_dialect import (
    decimal,
    double,
    to_utc_timestamp,
    parse_iso_timestamp,
    divide_to_cents,
)


def _json_text(field: str) -> str:
    return f"j ->> '{field}' AS {field}"


def _json_number(field: str, sql_type: str = "DOUBLE") -> str:
    json_types = "'BIGINT', 'UBIGINT'" + (", 'DOUBLE'" if sql_type == "DOUBLE" else "")
    cast_expr = f"TRY_CAST(j ->> '{field}' AS {sql_type})"
    return f"CASE WHEN json_type(j, '{field}') IN ({json_types}) THEN {cast_expr} END AS {field}"


def _sum(column: str) -> str:
    return f"sum({decimal(column)})"


def _mean_to_cents(column: str) -> str:
    return divide_to_cents(_sum(column), f"count({column})")


_REVENUE = double(_sum("total_amount"))

DECODED_MESSAGES = f"""
    SELECT {_json_text("order_id")}, {_json_text("customer_id")}, {_json_text("customer_name")},
           {_json_text("location")}, {_json_text("product_id")}, {_json_text("order_status")},
           {_json_text("payment_method")}, {_json_number("quantity", "INTEGER")}, {_json_number("discount_pct")},
           {_json_number("total_amount")}, {_json_text("order_timestamp")},
           {parse_iso_timestamp("order_timestamp")} AS order_timestamp_parsed,
           {to_utc_timestamp("event_time")} AS event_time, source_offset, sequence_number, partition_id,
           {_json_text("product_name")}, {_json_text("category")}, {_json_text("brand")},
           {_json_number("base_price")}, {_json_number("unit_price")}
    FROM (SELECT *, TRY(decode(body)) AS text, CASE WHEN json_valid(text) THEN text END AS j
          FROM order_messages)
"""

BRONZE_ORDERS = f"""
    SELECT * EXCLUDE (product_name, category, brand, base_price, unit_price)
    FROM ({DECODED_MESSAGES})
"""

BRONZE_PRODUCTS = f"""
    SELECT product_id, product_name, category, brand, base_price, unit_price
    FROM ({DECODED_MESSAGES})
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY event_time, partition_id, sequence_number) = 1
"""

ORDER_DETAILS = f"""
    SELECT order_id, customer_id, customer_name, location, order_status, payment_method, quantity,
           discount_pct, total_amount, order_timestamp_parsed AS order_timestamp, o.product_id,
           product_name, category, brand, base_price, unit_price,
           event_time, source_offset, sequence_number, partition_id,
           order_timestamp_parsed::DATE AS order_date,
           hour(order_timestamp_parsed)::INTEGER AS order_hour,
           (dayofweek(order_timestamp_parsed) + 1)::INTEGER AS day_of_week,
           {double("quantity * " + decimal("unit_price"))} AS line_total,
           {double(decimal("total_amount") + " - quantity * " + decimal("unit_price"))}
               AS discount_amount,
           product_name IS NOT NULL AS has_product_info,
           quantity > 0 AS is_valid_quantity,
           total_amount > 0 AS is_valid_amount,
           has_product_info::INTEGER + is_valid_quantity::INTEGER + is_valid_amount::INTEGER
               AS data_quality_score
    FROM ({BRONZE_ORDERS}) o LEFT JOIN ({BRONZE_PRODUCTS}) p ON o.product_id = p.product_id
"""

BRAND_CATEGORY_SALES = f"""
    SELECT brand, category, count(*) AS order_count, sum(quantity)::BIGINT AS total_quantity,
           {divide_to_cents(_sum("total_amount"))} AS total_revenue,
           {_mean_to_cents("total_amount")} AS avg_order_value,
           {divide_to_cents(decimal("min(total_amount)"))} AS min_order_value,
           {divide_to_cents(decimal("max(total_amount)"))} AS max_order_value,
           count(DISTINCT customer_id) AS unique_customers,
           {divide_to_cents(_sum("discount_amount"))} AS total_discounts
    FROM ({ORDER_DETAILS}) GROUP BY brand, category
"""

LOCATION_PERFORMANCE = f"""
    SELECT location, count(*) AS order_count,
           {divide_to_cents(_sum("total_amount"))} AS total_revenue,
           {_mean_to_cents("total_amount")} AS avg_order_value,
           sum(quantity)::BIGINT AS total_items_sold,
           count(DISTINCT customer_id) AS unique_customers,
           count(DISTINCT product_name) AS unique_products,
           count(DISTINCT brand) AS unique_brands,
           count(*) FILTER (order_status = 'delivered') AS delivered_orders,
           count(*) FILTER (order_status = 'pending') AS pending_orders,
           {divide_to_cents("100 * delivered_orders", "order_count")} AS delivery_rate_pct
    FROM ({ORDER_DETAILS}) GROUP BY location
"""

PRODUCT_PERFORMANCE = f"""
    SELECT product_id, product_name, brand, category, base_price, count(*) AS order_count,
           sum(quantity)::BIGINT AS total_quantity_sold,
           {divide_to_cents(_sum("total_amount"))} AS total_revenue,
           {_mean_to_cents("unit_price")} AS avg_selling_price,
           {divide_to_cents(decimal("min(unit_price)"))} AS min_selling_price,
           {divide_to_cents(decimal("max(unit_price)"))} AS max_selling_price,
           count(DISTINCT customer_id) AS unique_customers,
           count(DISTINCT location) AS locations_sold,
           {divide_to_cents("100 * " + _sum("discount_pct"), "count(discount_pct)")} AS avg_discount_pct,
           {divide_to_cents(_sum("discount_amount"))} AS total_discount_amount,
           {divide_to_cents(_sum("total_amount"), "sum(quantity)")} AS revenue_per_unit
    FROM ({ORDER_DETAILS}) GROUP BY product_id, product_name, brand, category, base_price
"""

CUSTOMER_INSIGHTS = f"""
    SELECT customer_id, customer_name, location, count(*) AS order_count,
           {divide_to_cents(_sum("total_amount"))} AS total_spent,
           {_mean_to_cents("total_amount")} AS avg_order_value,
           sum(quantity)::BIGINT AS total_items_purchased,
           min(order_timestamp) AS first_order_date, max(order_timestamp) AS last_order_date,
           (max(order_date) - min(order_date))::INTEGER AS days_as_customer,
           count(DISTINCT product_name) AS unique_products_bought,
           count(DISTINCT brand) AS unique_brands, count(DISTINCT category) AS unique_categories,
           list_sort(list_distinct(list(brand))) AS brands_purchased,
           list_sort(list_distinct(list(category))) AS categories_purchased,
           {divide_to_cents("100 * " + _sum("coalesce(discount_pct, 0)"), "count(*)")} AS avg_discount_pct,
           CASE WHEN {_sum("total_amount")} >= 5000 THEN 'High Value'
                WHEN {_sum("total_amount")} >= 2000 THEN 'Medium Value'
                ELSE 'Low Value' END AS customer_segment
    FROM ({ORDER_DETAILS})
    WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL
    GROUP BY customer_id, customer_name, location
"""

DAILY_MEASURES = f"""
    order_date::TIMESTAMP AS day, location, category, count(*) AS order_count,
    {divide_to_cents(_sum("total_amount"))} AS daily_revenue,
    {_mean_to_cents("total_amount")} AS avg_order_value,
    sum(quantity)::BIGINT AS items_sold,
    count(DISTINCT customer_id) AS unique_customers,
    count(DISTINCT product_name) AS unique_products,
    {divide_to_cents(decimal("max(total_amount)"))} AS highest_order,
    {divide_to_cents(decimal("min(total_amount)"))} AS lowest_order
"""

DAILY_SUMMARY_REFRESH = f"""
    SELECT {DAILY_MEASURES} FROM ({ORDER_DETAILS})
    WHERE order_timestamp IS NOT NULL GROUP BY order_date, location, category
"""

TOP_BRANDS = f"""
    SELECT brand, {divide_to_cents(_sum("s.total_revenue"))} AS total_revenue,
           sum(order_count)::BIGINT AS total_orders,
           sum(unique_customers)::BIGINT AS total_customers,
           {divide_to_cents(_sum("s.total_revenue"), "sum(order_count)")} AS avg_order_value
    FROM ({BRAND_CATEGORY_SALES}) s GROUP BY brand
"""

CATEGORY_SUMMARY = f"""
    SELECT category, {divide_to_cents(_sum("s.total_revenue"))} AS total_revenue,
           sum(order_count)::BIGINT AS total_orders,
           sum(total_quantity)::BIGINT AS total_items_sold,
           sum(unique_customers)::BIGINT AS total_customers,
           {_mean_to_cents("s.avg_order_value")} AS avg_order_value
    FROM ({BRAND_CATEGORY_SALES}) s GROUP BY category
"""

LOCATION_RANKING = f"""
    SELECT location, total_revenue, order_count, unique_customers,
           (rank() OVER (ORDER BY total_revenue DESC NULLS LAST))::INTEGER AS revenue_rank,
           {divide_to_cents(decimal("total_revenue"), "order_count")} AS avg_order_value, delivery_rate_pct
    FROM ({LOCATION_PERFORMANCE})
"""

PRODUCT_RANKING = f"""
    SELECT product_id, product_name, brand, category, total_revenue, total_quantity_sold,
           order_count,
           (rank() OVER (ORDER BY total_revenue DESC NULLS LAST))::INTEGER AS revenue_rank,
           (rank() OVER (ORDER BY total_quantity_sold DESC NULLS LAST))::INTEGER AS quantity_rank,
           {divide_to_cents(decimal("total_revenue"), "total_quantity_sold")} AS revenue_per_unit
    FROM ({PRODUCT_PERFORMANCE})
"""

CUSTOMER_SEGMENTS = f"""
    SELECT customer_segment, count(*) AS customer_count,
           {_mean_to_cents("total_spent")} AS avg_total_spent,
           {_mean_to_cents("order_count")} AS avg_order_count,
           {_mean_to_cents("c.avg_order_value")} AS avg_order_value,
           {divide_to_cents(_sum("total_spent"))} AS segment_total_revenue,
           {divide_to_cents("100 * " + _sum("total_spent"), "sum(" + _sum("total_spent") + ") OVER ()")}
               AS revenue_contribution_pct
    FROM ({CUSTOMER_INSIGHTS}) c GROUP BY customer_segment
"""

VIP_CUSTOMERS = f"""
    SELECT customer_id, customer_name, location, total_spent, order_count, avg_order_value,
           customer_segment, unique_brands::INTEGER AS brands_count,
           unique_categories::INTEGER AS categories_count
    FROM ({CUSTOMER_INSIGHTS}) WHERE customer_segment = 'High Value'
"""

BRAND_LOCATION_MATRIX = f"""
    SELECT brand, category, s.total_revenue AS brand_revenue,
           location, l.total_revenue AS location_revenue,
           {divide_to_cents("100::HUGEINT * " + decimal("s.total_revenue"), decimal("l.total_revenue"))}
               AS brand_pct_of_location
    FROM ({BRAND_CATEGORY_SALES}) s, ({LOCATION_PERFORMANCE}) l
    WHERE s.total_revenue > 1000
"""

DISCOUNT_ANALYSIS = f"""
    SELECT product_id, product_name, brand, category, avg_discount_pct, total_discount_amount,
           total_revenue, {divide_to_cents("100 * discount", "revenue + discount")} AS discount_rate_pct,
           order_count
    FROM (SELECT *, {decimal("total_discount_amount")} AS discount,
                 {decimal("total_revenue")} AS revenue
          FROM ({PRODUCT_PERFORMANCE}))
    WHERE avg_discount_pct > 0
"""

DAILY_REVENUE = f"""
    SELECT day, {double(_sum("daily_revenue"))} AS revenue, sum(order_count)::BIGINT AS orders
    FROM ({DAILY_SUMMARY_REFRESH}) GROUP BY day
"""

BUSINESS_TOTALS = f"""
    SELECT sum(order_count)::BIGINT AS orders, {double(_sum("total_revenue"))} AS revenue,
           avg(avg_order_value) AS avg_order, sum(unique_customers)::BIGINT AS customers,
           {double(_sum("total_discounts"))} AS discounts
    FROM ({BRAND_CATEGORY_SALES})
"""

ORDERS_BY_LOCATION = f"""
    SELECT location, count(*) AS orders, {_REVENUE} AS revenue, sum(quantity)::BIGINT AS items_sold
    FROM ({BRONZE_ORDERS}) GROUP BY location
"""

PRODUCT_MIX = f"""
    SELECT category, brand, count(*) AS product_count FROM ({BRONZE_PRODUCTS}) GROUP BY ALL
"""

BRAND_AND_CATEGORY_ORDERS = f"""
    SELECT if(grouping(brand) = 0, 'brand', 'category') AS breakdown,
           coalesce(brand, category) AS group_name, count(*) AS orders, {_REVENUE} AS revenue,
           avg(total_amount) AS avg_order, sum(quantity)::BIGINT AS quantity
    FROM ({ORDER_DETAILS}) GROUP BY GROUPING SETS (brand, category)
"""

TOP_CUSTOMERS = f"""
    SELECT customer_id, customer_name, location, count(*) AS orders, {_REVENUE} AS total_spent,
           avg(total_amount) AS avg_order
    FROM ({BRONZE_ORDERS}) GROUP BY customer_id, customer_name, location
    ORDER BY total_spent DESC NULLS LAST, customer_id NULLS FIRST, customer_name NULLS FIRST,
             location NULLS FIRST
    LIMIT 20
"""

TOP_PRODUCTS = f"""
    SELECT product_id, product_name, brand, category, total_quantity_sold, total_revenue
    FROM ({PRODUCT_PERFORMANCE}) WHERE product_id IS NOT NULL
    ORDER BY total_revenue DESC NULLS LAST, product_id LIMIT 10
"""

LIST_PRICE_DISCOUNTS = f"""
    SELECT product_id, count(*) AS orders, {double("sum(at_list)")} AS list_value,
           {_REVENUE} AS revenue,
           {double("sum(at_list) - " + _sum("total_amount"))} AS discount_given,
           100 * discount_given / nullif(list_value, 0) AS discount_pct
    FROM (SELECT product_id, total_amount, quantity * {decimal("base_price")} AS at_list
          FROM ({DECODED_MESSAGES}))
    WHERE COLUMNS(*) IS NOT NULL GROUP BY product_id
"""

DASHBOARD_FACETS = " UNION ALL ".join(
    f"""SELECT '{facet}' AS facet, {facet} AS value, count(*) AS orders,
               count(*) FILTER (order_status = 'delivered') AS selected_orders
        FROM ({ORDER_DETAILS}) GROUP BY {facet}"""
    for facet in ("brand", "category", "location")
)

HOURLY_TREND = f"""
    SELECT hour(order_timestamp_parsed)::INTEGER AS order_hour, count(*) AS orders,
           {_REVENUE} AS revenue
    FROM ({BRONZE_ORDERS}) GROUP BY order_hour
"""

HOURLY_SALES = f"""
    SELECT order_date, order_hour, category, brand, location, count(*) AS order_count,
           {_REVENUE} AS revenue, avg(total_amount) AS avg_order_value,
           sum(quantity)::BIGINT AS total_items
    FROM ({ORDER_DETAILS}) GROUP BY order_date, order_hour, category, brand, location
"""

DAY_PERFORMANCE = f"""
    SELECT category, brand, count(*) AS orders, {_REVENUE} AS revenue
    FROM ({ORDER_DETAILS})
    WHERE order_date = (SELECT {to_utc_timestamp("max(event_time)")}::DATE FROM order_messages)
    GROUP BY category, brand
"""

QUALITY_REPORT = f"""
    SELECT count(*) AS total_rows, count(product_name) AS complete_rows,
           total_rows - complete_rows AS incomplete_rows, avg(data_quality_score) AS avg_score,
           if(total_rows = 0, 0, 100 * complete_rows / total_rows) AS success_rate
    FROM ({ORDER_DETAILS})
"""

LATEST_ORDERS = f"""
    SELECT event_time, partition_id, sequence_number, order_id, customer_name, location,
           product_name, brand, category, quantity, unit_price, total_amount, order_timestamp,
           data_quality_score
    FROM ({ORDER_DETAILS})
    ORDER BY event_time DESC, partition_id DESC, sequence_number DESC LIMIT 10
"""
