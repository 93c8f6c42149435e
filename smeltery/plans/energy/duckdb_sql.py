"""DuckDB reference queries for the metering pipeline."""

from smeltery.plans.duckdb_dialect import (
    decimal,
    to_utc_timestamp,
    parse_iso_timestamp,
    divide_to_cents,
)


def _parse_us_date(column: str) -> str:
    parsed = f"try_strptime({column}, '%m/%d/%Y')::DATE"
    well_formed = rf"regexp_full_match({column}, '\d\d?/\d\d?/\d{{4}}')"
    return f"CASE WHEN {well_formed} THEN {parsed} END AS {column}"


def _daily_usage_sql(keys: str, suffix: str) -> str:
    kwh = f"sum({decimal('kwh_reading')})"
    billed_kwh = f"{decimal(f'total_kwh_{suffix}')}::DECIMAL(24, 2)"
    return f"""
        SELECT *, {divide_to_cents(f"{billed_kwh} * {decimal('rate_per_kwh')}")} AS calculated_cost_{suffix}
        FROM (SELECT {keys}, reading_timestamp::DATE AS reading_date,
                     {divide_to_cents(kwh)} AS total_kwh_{suffix}, count(*) AS num_readings_{suffix},
                     {divide_to_cents(kwh, "count(*)")} AS avg_kwh_per_reading_{suffix}
              FROM ({ENRICHED_READINGS}) GROUP BY {keys}, reading_date)
    """


def _rule_report_sql(dataset: str, source: str, **rules: str) -> str:
    passes_all = " AND ".join(rules.values())
    return " UNION ALL ".join(
        f"""SELECT '{dataset}' AS dataset, '{name}' AS rule_name, count(*) AS checked_rows,
                   count(*) FILTER (({rule}) IS NOT TRUE) AS failed_rows,
                   count(*) FILTER ({passes_all}) AS kept_rows
            FROM {source}"""
        for name, rule in rules.items()
    )


_EMAIL = r"regexp_matches(email, '(?s)@.*\.')"

PARSED_READINGS = f"""
    SELECT customer_id, kwh_reading, metername, raw_source,
           {parse_iso_timestamp("reading_time")} AS reading_timestamp
    FROM meter_readings
"""

CLEAN_CUSTOMERS = f"""
    SELECT nullif(COLUMNS(*), '') FROM energy_customers WHERE customer_id != '' AND {_EMAIL}
"""

CLEAN_PLANS = f"""
    SELECT plan_id, nullif(plan_name, '') AS plan_name, rate_per_kwh,
           {_parse_us_date("effective_start_date")}, {_parse_us_date("effective_end_date")}
    FROM energy_plans WHERE plan_id != '' AND rate_per_kwh > 0
"""

MATCHED_READINGS = f"""
    SELECT r.customer_id, first_name, last_name, city, state, r.* EXCLUDE (customer_id), p.*
    FROM ({PARSED_READINGS}) r
    JOIN ({CLEAN_CUSTOMERS}) c ON c.customer_id = r.customer_id
    LEFT JOIN ({CLEAN_PLANS}) p ON p.plan_id = c.plan_id
"""

ENRICHED_READINGS = f"SELECT * FROM ({MATCHED_READINGS}) WHERE kwh_reading > 0"

DAILY_CUSTOMER_USAGE = _daily_usage_sql(
    "customer_id, first_name, last_name, city, state, plan_id, plan_name, rate_per_kwh",
    "daily",
)

DAILY_PLAN_USAGE = _daily_usage_sql("plan_id, plan_name, rate_per_kwh", "daily_plan")

RULE_REPORT = " UNION ALL ".join(
    [
        _rule_report_sql(
            "customers",
            "energy_customers",
            valid_customer_id="customer_id != ''",
            valid_email=_EMAIL,
        ),
        _rule_report_sql(
            "plans",
            "energy_plans",
            valid_plan_id="plan_id != ''",
            valid_rate="rate_per_kwh > 0",
        ),
        _rule_report_sql(
            "enriched_readings",
            f"({MATCHED_READINGS})",
            valid_kwh_reading="kwh_reading > 0",
            valid_customer_join="customer_id IS NOT NULL",
        ),
    ]
)

PEAK_USAGE = f"""
    SELECT * FROM ({DAILY_CUSTOMER_USAGE}) QUALIFY total_kwh_daily = max(total_kwh_daily) OVER ()
"""

USAGE_BY_NAME = (
    f"SELECT * FROM ({DAILY_CUSTOMER_USAGE}) WHERE contains(first_name, 'Diamond')"
)

USAGE_BY_STATE = f"""
    SELECT state, count(*) AS customer_days, avg(avg_kwh_per_reading_daily) AS avg_kwh_per_reading
    FROM ({DAILY_CUSTOMER_USAGE}) GROUP BY state
"""

PLAN_DISTRIBUTION = f"""
    SELECT plan_name, count(*) AS customer_days,
           count(*) FILTER (total_kwh_daily > 20) AS selected_days
    FROM ({DAILY_CUSTOMER_USAGE}) GROUP BY plan_name
"""

PENDING_READINGS_REPORT = f"""
    SELECT customer_id,
           if(customer_id IN (SELECT customer_id FROM energy_customers WHERE customer_id != ''),
              'rejected', 'missing') AS reason,
           count(*) AS readings, {divide_to_cents(f"sum({decimal('kwh_reading')})")} AS total_kwh,
           min(landed_at) AS first_arrived_at, max(landed_at) AS last_arrived_at,
           (SELECT {to_utc_timestamp("max(landed_at)")}::DATE FROM meter_readings)
               - {to_utc_timestamp("min(landed_at)")}::DATE AS days_waiting
    FROM meter_readings ANTI JOIN ({CLEAN_CUSTOMERS}) USING (customer_id)
    WHERE customer_id IS NOT NULL AND kwh_reading > 0
    GROUP BY customer_id
"""
