"""Queries over the ``taxi_trips`` dataset in a data directory, using fixed reporting periods.

For other periods, call the functions in :mod:`smeltery.plans.trips.reports`.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans.trips import reports
from smeltery.plans.trips.job import TripsJob
from smeltery.plans.trips.star import StarSchema, build_trip_fact
from smeltery.sources.datasets import read_dataset
from smeltery.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

TRIPS = "taxi_trips"

MONTH_START = date(2024, 1, 1)
FIRST_WEEK_END = date(2024, 1, 8)
MONTH_END = date(2024, 2, 1)

_FACT_AUDIT_COLUMNS = ("fact_created_at", "fact_updated_at")


def _create_job(spark: SparkSession) -> TripsJob:
    return TripsJob(Warehouse.scratch(spark, "trips"))


def _read_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, TRIPS)


def _build_star_schema(spark: SparkSession, data_dir: str) -> StarSchema:
    return StarSchema(build_trip_fact(_read_trip_records(spark, data_dir)))


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, log the dimension sizes and return the persisted fact table."""
    job = _create_job(spark)
    job.build_star(_read_trip_records(spark, data_dir))
    for row in job.dimension_report().collect():
        log.info(
            "%s: %s rows, under 10 MB: %s", row.table_name, row.row_count, row.is_small
        )
    return job.fact.read().drop(*_FACT_AUDIT_COLUMNS)


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension table, covering every pickup date."""
    return (
        _create_job(spark)
        .build_calendar(_build_star_schema(spark, data_dir).fact)
        .drop("created_at")
    )


def enriched_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trips enriched with code labels, date attributes and pickup and dropoff zones."""
    job = _create_job(spark)
    job.build_star(_read_trip_records(spark, data_dir))
    return job.define_enriched_view().drop(*_FACT_AUDIT_COLUMNS)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of trip count, revenue, distance and tips per day and vendor."""
    return (
        _create_job(spark)
        .build_summary("daily_summary", _build_star_schema(spark, data_dir))
        .drop("created_at")
    )


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of trip count, revenue and tips per day and payment type."""
    summary_df = _create_job(spark).build_summary(
        "payment_summary", _build_star_schema(spark, data_dir)
    )
    return summary_df.drop("created_at")


def fact_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of summary statistics for all trips."""
    return reports.fact_statistics(_build_star_schema(spark, data_dir).fact)


def freshness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest pickup time and the count of raw pickup strings containing 2025."""
    return reports.freshness(_build_star_schema(spark, data_dir).fact, year=2025)


def star_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 aggregates by day, vendor, payment type and trip type, from 2024 on."""
    return reports.relationship_check(_build_star_schema(spark, data_dir), MONTH_START)


def vendor_payment_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vendor 1's credit card trips by day, reading from the clustered fact table."""
    star_schema = StarSchema(
        _create_job(spark).build_fact(_read_trip_records(spark, data_dir))
    )
    return reports.vendor_payment_slice(
        star_schema, date(2000, 1, 1), FIRST_WEEK_END, vendor_id=1, payment_type_id=1
    )


def daily_vendor_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and revenue per day and vendor, from 2020 through 9 February 2024."""
    return reports.daily_vendor_revenue(
        _build_star_schema(spark, data_dir), date(2020, 1, 1), date(2024, 2, 10)
    )


def payment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare payment types by revenue, fare and tips, from 2024 on."""
    return reports.payment_analysis(_build_star_schema(spark, data_dir), MONTH_START)


def hourly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and fare statistics by pickup hour and day of week for January 2024."""
    return reports.hourly_pattern(
        _build_star_schema(spark, data_dir), MONTH_START, MONTH_END
    )


def vendor_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per vendor for January 2024, with a running total and moving average."""
    return reports.vendor_running_revenue(
        _build_star_schema(spark, data_dir), MONTH_START, MONTH_END
    )


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 routes between different zones by trip count, from 2024 on."""
    return reports.top_routes(_build_star_schema(spark, data_dir), MONTH_START)


def vendor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and revenue per vendor after 1 January 2020."""
    return reports.vendor_totals(
        _build_star_schema(spark, data_dir), after=date(2020, 1, 1)
    )


def long_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips longer than 10 miles by rate code."""
    raw_df = _read_trip_records(spark, data_dir).select("ratecodeid", "trip_distance")
    return reports.long_trips_by_rate(StarSchema(build_trip_fact(raw_df)))


def revenue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue dashboard KPIs for January 2024 in long format."""
    return reports.revenue_kpis(
        _build_star_schema(spark, data_dir), MONTH_START, MONTH_END
    )


def weekend_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday trips in January 2024."""
    return reports.weekend_split(
        _build_star_schema(spark, data_dir), MONTH_START, MONTH_END
    )


def type_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare street-hail and dispatch trips per vendor, from 2024 on."""
    return reports.type_comparison(_build_star_schema(spark, data_dir), MONTH_START)


def vendor_payment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vendor 1's trips by day and payment type for the first week of 2024."""
    return reports.vendor_payment_daily(
        _build_star_schema(spark, data_dir), MONTH_START, FIRST_WEEK_END, vendor_id=1
    )
