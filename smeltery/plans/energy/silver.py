"""Silver layer: batch and streaming transforms to clean customers and plans and enrich readings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, datediff, expr, lit

from smeltery.functions import exact
from smeltery.functions.times import parse_iso_time, parse_us_date, utc_date
from smeltery.operators.aggregate import summarize
from smeltery.operators.joins import lookup_join
from smeltery.operators.quality import QualityRules
from smeltery.session import stage

CUSTOMER_RULES = QualityRules(
    "customers",
    {
        "valid_customer_id": "customer_id IS NOT NULL",
        "valid_email": "email LIKE '%@%.%'",
    },
)
PLAN_RULES = QualityRules(
    "plans",
    {"valid_plan_id": "plan_id IS NOT NULL", "valid_rate": "rate_per_kwh > 0"},
)
READING_RULES = QualityRules(
    "enriched_readings",
    {
        "valid_kwh_reading": "kwh_reading > 0",
        "valid_customer_join": "customer_id IS NOT NULL",
    },
)

CUSTOMER_COLUMNS = ("customer_id", "first_name", "last_name", "city", "state")
TARIFF_COLUMNS = ("plan_id", "plan_name", "rate_per_kwh")

_VALIDITY_COLUMNS = ("effective_start_date", "effective_end_date")
_READING_COLUMNS = ("kwh_reading", "metername", "raw_source", "reading_timestamp")


def parse_reading_timestamps(readings: DataFrame, timestamp_column: str) -> DataFrame:
    """Parse ISO 8601 reading timestamps. Unparseable values become null and their rows are kept."""
    parsed_df = readings.withColumn(
        "reading_timestamp", parse_iso_time(col(timestamp_column))
    )
    return parsed_df.select("customer_id", *_READING_COLUMNS)


def clean_customers(customers: DataFrame) -> DataFrame:
    """Return customers with an id and a plausible email. Ids are not deduplicated."""
    return CUSTOMER_RULES.keep_valid(_empty_as_null(customers))


def clean_plans(plans: DataFrame) -> DataFrame:
    """Filter to plans with an id and a positive rate, and parse their effective dates."""
    valid_df = PLAN_RULES.keep_valid(_empty_as_null(plans))
    return valid_df.withColumns(
        {name: parse_us_date(col(name)) for name in _VALIDITY_COLUMNS}
    )


def join_plans(
    df: DataFrame, plans: DataFrame, traffic: DataFrame | None = None
) -> DataFrame:
    """Left join plans on ``plan_id``. All plan columns, including the id, are null if unmatched.

    Effective dates are included in the output but are not part of the join condition.
    """
    tariffs = plans.select(
        col("plan_id").alias("_matched"), *TARIFF_COLUMNS, *_VALIDITY_COLUMNS
    )
    joined = lookup_join(df, tariffs, "plan_id", "left", traffic)
    return joined.withColumn("plan_id", col("_matched")).drop("_matched")


def accounts(customers: DataFrame, plans: DataFrame) -> DataFrame:
    """Join cleaned customers to their plans so that enriching readings needs only one join."""
    return join_plans(customers.select(*CUSTOMER_COLUMNS, "plan_id"), plans)


def join_readings_to_accounts(
    readings: DataFrame, accounts: DataFrame, traffic: DataFrame | None = None
) -> DataFrame:
    """Inner join readings to accounts, dropping readings for unknown customers.

    For streaming ``readings``, ``traffic`` is a batch of readings used to detect skewed join keys.
    """
    joined = lookup_join(readings, accounts, "customer_id", "inner", traffic)
    reading_columns = readings.drop("customer_id").columns
    return joined.select(
        *CUSTOMER_COLUMNS, *reading_columns, *TARIFF_COLUMNS, *_VALIDITY_COLUMNS
    )


def enriched_readings(
    readings: DataFrame, accounts: DataFrame, traffic: DataFrame | None = None
) -> DataFrame:
    """Apply :func:`join_readings_to_accounts` and keep only readings with positive kWh."""
    return READING_RULES.keep_valid(
        join_readings_to_accounts(readings, accounts, traffic)
    )


def rule_report(
    readings: DataFrame, customers: DataFrame, plans: DataFrame
) -> DataFrame:
    """Report checked and rejected row counts for all six rules, given raw customers and plans."""
    accounts_df = stage(
        accounts(clean_customers(customers), clean_plans(plans)), "accounts"
    )
    joined = join_readings_to_accounts(readings, accounts_df)
    reports = [
        CUSTOMER_RULES.report(_empty_as_null(customers)),
        PLAN_RULES.report(_empty_as_null(plans)),
        READING_RULES.report(joined),
    ]
    return reduce(DataFrame.unionByName, reports)


def waiting_report(
    readings: DataFrame, customers: DataFrame, arrival_column: str, as_of: Column
) -> DataFrame:
    """Report usage that cannot be billed yet, per customer id with no valid customer record.

    ``customers`` is the raw data. ``reason`` is ``rejected`` if all records for the id fail the
    quality rules, or ``missing`` if there are none. ``days_waiting`` counts UTC days from the
    earliest ``arrival_column`` value to ``as_of``. Readings are aggregated before the join.
    """
    totals = summarize(
        READING_RULES.keep_valid(readings),
        ["customer_id"],
        readings="count(*)",
        kwh=exact.total("kwh_reading"),
        first_arrived_at=f"min({arrival_column})",
        last_arrived_at=f"max({arrival_column})",
    )
    raw_ids = _empty_as_null(customers).select(
        "customer_id", lit("rejected").alias("reason")
    )
    unmatched_df = totals.join(clean_customers(customers), "customer_id", "anti")
    days_waiting = datediff(utc_date(as_of), utc_date(col("first_arrived_at")))
    return unmatched_df.join(raw_ids.distinct(), "customer_id", "left").select(
        "customer_id",
        coalesce("reason", lit("missing")).alias("reason"),
        "readings",
        expr(exact.round_to_cents("kwh")).alias("total_kwh"),
        "first_arrived_at",
        "last_arrived_at",
        days_waiting.cast("long").alias("days_waiting"),
    )


def _empty_as_null(df: DataFrame) -> DataFrame:
    """Convert empty strings to null for all sources, since CSV cannot distinguish the two."""
    return df.replace("", None)
