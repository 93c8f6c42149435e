"""Metering job. Each step is a checkpointed stream from files or a table to a downstream table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, current_timestamp, expr, lit
from pyspark.sql.streaming import StreamingQuery

from smeltery.errors import InvalidInputError
from smeltery.functions import exact
from smeltery.operators.aggregate import summarize
from smeltery.operators.columns import with_audit_timestamps
from smeltery.plans.energy import gold, silver
from smeltery.sources.files import stream_csv, stream_json
from smeltery.storage.maintenance import upsert_table
from smeltery.storage.tables import SwapTable, Table
from smeltery.storage.warehouse import Warehouse
from smeltery.streaming.progress import RunReport, finish, rule_outcomes
from smeltery.streaming.sinks import (
    upsert_daily_aggregates,
    append_stream,
    refresh_on_change,
    buffer_until_matched,
    replace_stream,
)

READING_SCHEMA = """
    customer_id STRING, kwh_reading DOUBLE, metername STRING, raw_source STRING, timestamp STRING
"""
CUSTOMER_SCHEMA = """
    customer_id STRING, first_name STRING, last_name STRING, email STRING, address STRING,
    city STRING, state STRING, zip_code STRING, plan_id STRING
"""
PLAN_SCHEMA = """
    plan_id STRING, plan_name STRING, rate_per_kwh DOUBLE, effective_start_date STRING,
    effective_end_date STRING
"""

_INGESTION_TIMESTAMP_COLUMN = "ingestion_timestamp"


@dataclass(frozen=True)
class EnergyJob:
    """A warehouse's metering tables and the pipeline steps that populate them.

    Readings for unknown customers are dropped or, with ``hold_unknown``, buffered with no expiry
    until the customer arrives. Changing this setting after a warehouse's first run raises an error.
    """

    warehouse: Warehouse
    hold_unknown: bool = False

    @property
    def readings(self) -> Table:
        """Bronze table of all raw meter readings."""
        return self.warehouse.bronze.table("meter_readings")

    @property
    def raw_customers(self) -> Table:
        """Bronze table of all raw customer records."""
        return self.warehouse.bronze.table("customers")

    @property
    def raw_plans(self) -> Table:
        """Bronze table of all raw tariff plan records."""
        return self.warehouse.bronze.table("plans")

    @property
    def customers(self) -> Table:
        """Silver table of customers that pass the quality rules."""
        return self.warehouse.silver.table("customers")

    @property
    def plans(self) -> Table:
        """Silver table of plans that pass the quality rules."""
        return self.warehouse.silver.table("plans")

    @property
    def accounts(self) -> SwapTable:
        """Silver table of cleaned customers joined to their plans."""
        return self.warehouse.silver.swap_table("accounts")

    @property
    def waiting(self) -> SwapTable:
        """Silver table of valid readings with no matching customer yet (``hold_unknown`` only)."""
        return self.warehouse.silver.swap_table("waiting_readings")

    @property
    def released(self) -> Table:
        """Silver table of valid readings with a matching customer (``hold_unknown`` only)."""
        return self.warehouse.silver.table("released_readings")

    @property
    def enriched(self) -> Table:
        """Silver table of valid readings enriched with customer and plan columns."""
        return self.warehouse.silver.table("enriched_meter_readings")

    @property
    def rule_log(self) -> Table:
        """Silver table of checked and rejected row counts per run and quality rule."""
        return self.warehouse.silver.table("rule_log")

    @property
    def meters(self) -> SwapTable:
        """Silver table of each customer's meters, with their first and latest arrival times."""
        return self.warehouse.silver.swap_table("meter_register")

    @property
    def customer_usage(self) -> Table:
        """Gold table of daily usage and cost per customer, partitioned by date."""
        return self.warehouse.gold.table("daily_customer_kwh_summary")

    @property
    def plan_usage(self) -> SwapTable:
        """Gold table of daily usage and cost per plan."""
        return self.warehouse.gold.swap_table("daily_plan_kwh_summary")

    def run(
        self, readings_dir: str, customers_dir: str, plans_dir: str
    ) -> dict[str, RunReport]:
        """Process new files from the three landing directories through all layers, then stop."""
        has_buffer = self.waiting.exists()
        if (has_buffer or self.enriched.exists()) and has_buffer != self.hold_unknown:
            raise InvalidInputError(
                f"this warehouse was first run with hold_unknown={has_buffer}"
            )
        reports = finish(
            self.load_readings(readings_dir),
            self.load_customers(customers_dir),
            self.load_plans(plans_dir),
        )
        reports |= finish(self.clean_customers(), self.clean_plans())
        finish(self.refresh_accounts())
        if self.hold_unknown:
            reports |= finish(self.release_readings())
        source = self.released if self.hold_unknown else self.readings
        reports |= finish(
            self.enrich(source.read_stream(), source.unread_by(self.enriched))
        )
        validated = (
            self.customers,
            self.plans,
            source if self.hold_unknown else self.enriched,
        )
        metrics = rule_outcomes(
            self.warehouse.spark, [reports[table.name] for table in validated]
        )
        self.rule_log.append(with_audit_timestamps(metrics, "checked_at").coalesce(1))
        enriched = self.enriched.read_stream()
        return reports | finish(
            self.keep_customer_usage(enriched), self.keep_plan_usage(enriched)
        )

    def load_readings(
        self, landing_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        """Append new JSON files to bronze, once or on a trigger ``interval`` like "10 seconds"."""
        raw_df = stream_json(self.warehouse.spark, landing_dir, READING_SCHEMA)
        readings = with_audit_timestamps(
            silver.parse_reading_timestamps(raw_df, "timestamp"),
            _INGESTION_TIMESTAMP_COLUMN,
        )
        return append_stream(readings, self.readings, interval)

    def load_customers(self, landing_dir: str) -> StreamingQuery:
        """Append each new customer CSV file to bronze."""
        raw_df = stream_csv(self.warehouse.spark, landing_dir, CUSTOMER_SCHEMA)
        return append_stream(raw_df, self.raw_customers)

    def load_plans(self, landing_dir: str) -> StreamingQuery:
        """Append each new tariff CSV file to bronze."""
        raw_df = stream_csv(self.warehouse.spark, landing_dir, PLAN_SCHEMA)
        return append_stream(
            with_audit_timestamps(raw_df, _INGESTION_TIMESTAMP_COLUMN), self.raw_plans
        )

    def clean_customers(self) -> StreamingQuery:
        """Append new bronze customers that pass the quality rules to silver."""
        customers = silver.clean_customers(self.raw_customers.read_stream())
        return append_stream(customers, self.customers)

    def clean_plans(self) -> StreamingQuery:
        """Append new bronze plans that pass the quality rules to silver."""
        return append_stream(
            silver.clean_plans(self.raw_plans.read_stream()), self.plans
        )

    def refresh_accounts(self) -> StreamingQuery:
        """Rebuild the accounts table if the customers or plans have changed."""
        return refresh_on_change(
            [self.customers, self.plans],
            self.accounts,
            lambda: silver.accounts(self.customers.read(), self.plans.read()),
        )

    def release_readings(self) -> StreamingQuery:
        """Emit new and buffered readings that match a customer, and buffer the rest."""
        valid_df = silver.READING_RULES.keep_valid(self.readings.read_stream())
        skew_sample = self.readings.unread_by(self.released)
        return buffer_until_matched(
            valid_df,
            self.customers,
            "customer_id",
            self.released,
            self.waiting,
            skew_sample,
        )

    def enrich(self, readings: DataFrame, skew_sample: DataFrame) -> StreamingQuery:
        """Join a stream of readings to the current accounts and append the result to silver.

        ``skew_sample`` is a batch of readings used to detect skewed customer keys.
        """
        df = silver.enriched_readings(readings, self.accounts.read(), skew_sample)
        return append_stream(
            with_audit_timestamps(df, "processing_timestamp"), self.enriched
        )

    def keep_customer_usage(
        self, enriched: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Incrementally update daily customer totals from a stream of enriched readings."""
        steps = (
            gold.customer_day_totals,
            gold.combined_totals,
            gold.daily_customer_usage,
        )
        return upsert_daily_aggregates(
            enriched, self.customer_usage, "reading_date", *steps, interval
        )

    def keep_plan_usage(
        self, enriched: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Update daily plan totals from a stream of enriched readings."""
        usage = gold.daily_plan_usage(enriched)
        return replace_stream(usage, self.plan_usage, interval)

    def register_meters(self, batch_df: DataFrame) -> None:
        """Upsert meters from a batch of readings, preserving any existing ``first_landed_at``."""
        keys = ["customer_id", "metername"]
        meters = summarize(
            batch_df,
            keys,
            first_landed_at="min(landed_at)",
            last_landed_at="max(landed_at)",
            last_delivery_kwh=exact.total("kwh_reading"),
        )
        upsert_table(self.meters, meters, keys, ["last_landed_at", "last_delivery_kwh"])

    def waiting_report(self) -> DataFrame:
        """Report buffered readings and their age per unmatched customer (``hold_unknown`` only)."""
        pending = self.waiting.read()
        customers = self.raw_customers.read()
        return silver.waiting_report(
            pending, customers, _INGESTION_TIMESTAMP_COLUMN, current_timestamp()
        )

    def table_totals(self) -> DataFrame:
        """Return row count, kWh and cost totals to reconcile the tables written by :meth:`run`."""
        null_expr = "double(NULL)"
        tables = [
            ("bronze", self.readings, "kwh_reading", null_expr),
            ("bronze", self.raw_customers, null_expr, null_expr),
            ("bronze", self.raw_plans, null_expr, null_expr),
            ("silver", self.customers, null_expr, null_expr),
            ("silver", self.plans, null_expr, null_expr),
            ("silver", self.enriched, "kwh_reading", null_expr),
            ("gold", self.customer_usage, "total_kwh_daily", "calculated_cost_daily"),
            (
                "gold",
                self.plan_usage,
                "total_kwh_daily_plan",
                "calculated_cost_daily_plan",
            ),
        ]
        totals = (
            table.read().select(
                lit(f"{layer}_{table.short_name}").alias("table_name"),
                count("*").alias("row_count"),
                expr(exact.total(kwh)).alias("total_kwh"),
                expr(exact.total(cost)).alias("total_cost"),
            )
            for layer, table, kwh, cost in tables
        )
        return reduce(DataFrame.union, totals)
