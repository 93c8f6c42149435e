"""DuckDB SQL reference queries for the taxi trip pipeline."""

from smeltery.plans.duckdb_dialect import decimal, double, divide_to_cents


def _time(column: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({column}, '\d\d?/\d\d?/\d\d \d\d?:\d\d')
            THEN try_strptime(regexp_replace({column}, '/(\d\d) ', '/20\1 '), '%m/%d/%Y %H:%M')
        WHEN regexp_full_match({column}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime({column}, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match({column}, '\d\d/\d\d/\d{{4}} \d\d:\d\d:\d\d [AaPp][Mm]')
            THEN try_strptime(upper({column}), '%m/%d/%Y %I:%M:%S %p')
    END"""


def _code_to_name_sql(code_column: str, *names: str) -> str:
    cases = " ".join(f"WHEN {code} THEN '{name}'" for code, name in enumerate(names, 1))
    return f"CASE {code_column} {cases} END"


def _zone(prefix: str) -> str:
    is_known_zone = f"{prefix}_location_id BETWEEN 1 AND 265"
    return f"""CASE WHEN {is_known_zone} THEN 'Zone ' || {prefix}_location_id END AS {prefix}_zone,
               CASE WHEN {is_known_zone} THEN 'Unknown' END AS {prefix}_borough"""


_RATE_CODE_NAMES = (
    "Standard rate",
    "JFK",
    "Newark",
    "Nassau or Westchester",
    "Negotiated fare",
    "Group ride",
)
_PAYMENT_TYPE_NAMES = (
    "Credit card",
    "Cash",
    "No charge",
    "Dispute",
    "Unknown",
    "Voided trip",
)
_REVENUE = double(f"sum({decimal('total_amount')})")
_FROM_2024 = "pickup_date >= DATE '2024-01-01'"
_JANUARY = f"{_FROM_2024} AND pickup_date < DATE '2024-02-01'"

STAR_SCHEMA_BUILD = f"""
    SELECT vendorid AS vendor_id, pickup::DATE AS pickup_date, dropoff::DATE AS dropoff_date,
           pickup AS pickup_time, dropoff AS dropoff_time,
           lpep_pickup_datetime, lpep_dropoff_datetime, ratecodeid AS ratecode_id,
           pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
           passenger_count, trip_distance,
           (epoch(dropoff) - epoch(pickup)) / 60 AS trip_duration_minutes,
           fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge,
           total_amount, payment_type AS payment_type_id, trip_type AS trip_type_id,
           congestion_surcharge, store_and_fwd_flag
    FROM (SELECT *, {_time("lpep_pickup_datetime")} AS pickup,
                 {_time("lpep_dropoff_datetime")} AS dropoff
          FROM taxi_trips)
"""

DATE_DIMENSION = f"""
    SELECT date, year(date)::INTEGER AS year, quarter(date)::INTEGER AS quarter,
           month(date)::INTEGER AS month, monthname(date) AS month_name, day(date)::INTEGER AS day,
           isodow(date)::INTEGER AS day_of_week, dayname(date) AS day_name,
           week(date)::INTEGER AS week_of_year, (isodow(date) > 5)::INTEGER AS is_weekend,
           0 AS is_holiday
    FROM (SELECT unnest(generate_series(least(min(pickup_date), DATE '2023-01-01'),
                                        greatest(max(pickup_date), DATE '2025-12-31'),
                                        INTERVAL 1 DAY))::DATE AS date
          FROM ({STAR_SCHEMA_BUILD}))
"""

ENRICHED_VIEW = f"""
    SELECT *, {_code_to_name_sql("vendor_id", "Corvel Meters, LLC", "Tarnwick Inc.")} AS vendor_name,
           {_code_to_name_sql("vendor_id", "CVM", "TWK")} AS vendor_code,
           {_code_to_name_sql("ratecode_id", *_RATE_CODE_NAMES)} AS ratecode_name,
           {_code_to_name_sql("payment_type_id", *_PAYMENT_TYPE_NAMES)} AS payment_type_name,
           {_code_to_name_sql("trip_type_id", "Street-hail", "Dispatch")} AS trip_type_name,
           year(pickup_date)::INTEGER AS year, month(pickup_date)::INTEGER AS month,
           monthname(pickup_date) AS month_name, isodow(pickup_date)::INTEGER AS day_of_week,
           dayname(pickup_date) AS day_name, (isodow(pickup_date) > 5)::INTEGER AS is_weekend,
           {_zone("pickup")}, {_zone("dropoff")}
    FROM ({STAR_SCHEMA_BUILD})
"""

DAILY_SUMMARY = f"""
    SELECT pickup_date, year, month, day_of_week, is_weekend, vendor_id, vendor_name,
           count(*) AS trip_count, {_REVENUE} AS total_revenue, avg(total_amount) AS avg_fare,
           sum(trip_distance) AS total_distance, avg(trip_distance) AS avg_distance,
           avg(trip_duration_minutes) AS avg_duration, sum(tip_amount) AS total_tips
    FROM ({ENRICHED_VIEW}) WHERE pickup_date IS NOT NULL AND vendor_name IS NOT NULL GROUP BY ALL
"""

PAYMENT_SUMMARY = f"""
    SELECT pickup_date, payment_type_id, payment_type_name, count(*) AS trip_count,
           {_REVENUE} AS total_revenue, avg(total_amount) AS avg_fare,
           sum(tip_amount) AS total_tips, avg(tip_amount) AS avg_tip,
           count(*) FILTER (tip_amount > 0) AS trips_with_tip
    FROM ({ENRICHED_VIEW})
    WHERE pickup_date IS NOT NULL AND payment_type_name IS NOT NULL GROUP BY ALL
"""

FACT_STATISTICS = f"""
    SELECT count(*) AS total_trips, count(DISTINCT vendor_id) AS unique_vendors,
           count(DISTINCT pickup_date) AS unique_days, sum(trip_distance) AS total_distance,
           {_REVENUE} AS total_revenue, avg(trip_distance) AS avg_distance,
           avg(total_amount) AS avg_fare, avg(trip_duration_minutes) AS avg_duration_min,
           min(pickup_date) || ' to ' || max(pickup_date) AS date_range
    FROM ({STAR_SCHEMA_BUILD})
"""

FRESHNESS_CHECK = f"""
    SELECT max(pickup_time) AS max_pickup_time,
           count(*) FILTER (lpep_pickup_datetime LIKE '%2025%') AS trips_mentioning_2025
    FROM ({STAR_SCHEMA_BUILD})
"""

STAR_CHECK = f"""
    SELECT pickup_date, vendor_name, payment_type_name, trip_type_name, count(*) AS trip_count,
           {_REVENUE} AS total_revenue, avg(trip_distance) AS avg_distance
    FROM ({ENRICHED_VIEW})
    WHERE {_FROM_2024} AND vendor_name || payment_type_name || trip_type_name IS NOT NULL
    GROUP BY ALL
    ORDER BY pickup_date, total_revenue DESC NULLS LAST, vendor_name, payment_type_name,
             trip_type_name
    LIMIT 20
"""

VENDOR_PAYMENT_SLICE = f"""
    SELECT pickup_date, vendor_name, payment_type_name, count(*) AS trip_count,
           {_REVENUE} AS total_revenue, avg(trip_distance) AS avg_distance
    FROM ({ENRICHED_VIEW})
    WHERE vendor_id = 1 AND payment_type_id = 1
      AND pickup_date BETWEEN DATE '2000-01-01' AND DATE '2024-01-07'
    GROUP BY ALL
"""

DAILY_VENDOR_REVENUE = f"""
    SELECT pickup_date, day_name, vendor_name, count(*) AS trip_count, {_REVENUE} AS daily_revenue,
           avg(trip_distance) AS avg_distance, avg(trip_duration_minutes) AS avg_duration
    FROM ({ENRICHED_VIEW})
    WHERE vendor_name IS NOT NULL AND pickup_date BETWEEN DATE '2020-01-01' AND DATE '2024-02-09'
    GROUP BY ALL
"""

PAYMENT_ANALYSIS = f"""
    SELECT payment_type_name, count(*) AS trip_count, {_REVENUE} AS total_revenue,
           avg(total_amount) AS avg_fare, avg(tip_amount) AS avg_tip,
           avg(trip_distance) AS avg_distance, count(*) FILTER (tip_amount > 0) AS tips_given,
           {divide_to_cents("100 * tips_given", "trip_count")} AS tip_percentage
    FROM ({ENRICHED_VIEW})
    WHERE payment_type_name IS NOT NULL AND {_FROM_2024} GROUP BY payment_type_name
"""

HOURLY_PATTERN = f"""
    SELECT hour(pickup_time)::INTEGER AS pickup_hour, day_name, count(*) AS trip_count,
           avg(total_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
           median(total_amount) AS median_fare
    FROM ({ENRICHED_VIEW}) WHERE {_JANUARY} GROUP BY ALL
"""

VENDOR_RUNNING_REVENUE = f"""
    SELECT *, sum(daily_revenue) OVER by_day AS running_total_revenue,
           avg(daily_revenue) OVER (by_day ROWS 6 PRECEDING) AS moving_avg_7day
    FROM (SELECT pickup_date, vendor_id, {_REVENUE} AS daily_revenue, count(*) AS daily_trips
          FROM ({STAR_SCHEMA_BUILD}) WHERE {_JANUARY} GROUP BY ALL)
    WINDOW by_day AS (PARTITION BY vendor_id ORDER BY pickup_date)
"""

TOP_ROUTES = f"""
    SELECT pickup_zone, pickup_borough, dropoff_zone, dropoff_borough, count(*) AS trip_count,
           {_REVENUE} AS total_revenue, avg(trip_distance) AS avg_distance,
           avg(trip_duration_minutes) AS avg_duration_min, avg(total_amount) AS avg_fare
    FROM ({ENRICHED_VIEW}) WHERE {_FROM_2024} AND pickup_zone != dropoff_zone
    GROUP BY ALL HAVING count(*) >= 10
    ORDER BY trip_count DESC, min(pickup_location_id), min(dropoff_location_id) LIMIT 50
"""

VENDOR_TOTALS = f"""
    SELECT vendor_name, count(*) AS trip_count, {_REVENUE} AS total_revenue
    FROM ({ENRICHED_VIEW})
    WHERE vendor_name IS NOT NULL AND pickup_date > DATE '2020-01-01' GROUP BY ALL
"""

LONG_BY_RATE = f"""
    SELECT ratecode_id, ratecode_name, count(*) AS trip_count, avg(trip_distance) AS avg_distance
    FROM ({ENRICHED_VIEW}) WHERE trip_distance > 10 AND ratecode_name IS NOT NULL GROUP BY ALL
"""

REVENUE_KPIS = f"""
    WITH trips AS (SELECT * FROM ({ENRICHED_VIEW}) WHERE {_JANUARY}),
    days AS (SELECT count(*) AS n, {_REVENUE} AS revenue, avg(total_amount) AS fare
             FROM trips GROUP BY pickup_date)
    SELECT unnest(['Total Trips', 'Total Revenue', 'Average Daily Trips', 'Average Fare'])
               AS metric,
           unnest([sum(n)::DOUBLE, sum(revenue), avg(n), avg(fare)]) AS value,
           NULL::VARCHAR AS breakdown
    FROM days
    UNION ALL
    SELECT 'Vendor Split', count(*)::DOUBLE, vendor_name
    FROM trips WHERE vendor_name IS NOT NULL GROUP BY vendor_name
"""

WEEKEND_SPLIT = f"""
    SELECT if(is_weekend = 1, 'Weekend', 'Weekday') AS day_type, count(*) AS trip_count,
           {_REVENUE} AS total_revenue, avg(total_amount) AS avg_fare,
           avg(trip_distance) AS avg_distance, avg(trip_duration_minutes) AS avg_duration,
           avg(tip_amount) AS avg_tip
    FROM ({ENRICHED_VIEW}) WHERE {_JANUARY} GROUP BY ALL
"""

TYPE_COMPARISON = f"""
    SELECT trip_type_name, vendor_name, count(*) AS trip_count, {_REVENUE} AS total_revenue,
           avg(trip_distance) AS avg_distance, avg(trip_duration_minutes) AS avg_duration,
           median(total_amount) AS median_fare, median(trip_distance) AS median_distance
    FROM ({ENRICHED_VIEW})
    WHERE {_FROM_2024} AND trip_type_name || vendor_name IS NOT NULL GROUP BY ALL
"""

VENDOR_PAYMENT_DAILY = f"""
    SELECT pickup_date, vendor_name, payment_type_name, count(*) AS trips, {_REVENUE} AS revenue
    FROM ({ENRICHED_VIEW})
    WHERE vendor_id = 1 AND payment_type_name IS NOT NULL
      AND pickup_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-07'
    GROUP BY ALL
"""
