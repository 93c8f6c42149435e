"""Metering queries over the reading, customer and plan datasets in a data directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from smeltery.operators.joins import fits_broadcast
from smeltery.plans.energy import gold, silver
from smeltery.plans.energy.job import EnergyJob
from smeltery.session import stage
from smeltery.sources.datasets import read_dataset, stream_dataset
from smeltery.storage.warehouse import Warehouse
from smeltery.streaming.progress import finish

log = logging.getLogger(__name__)

READINGS = "meter_readings"
CUSTOMERS = "energy_customers"
PLANS = "energy_plans"


def _parse_reading_timestamps(readings: DataFrame) -> DataFrame:
    return silver.parse_reading_timestamps(readings, "reading_time")


def _read_clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.clean_customers(read_dataset(spark, data_dir, CUSTOMERS))


def _read_clean_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.clean_plans(read_dataset(spark, data_dir, PLANS))


def _create_job(spark: SparkSession) -> EnergyJob:
    return EnergyJob(Warehouse.scratch(spark, "energy"))


def _stream_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parse_reading_timestamps(stream_dataset(spark, data_dir, READINGS))


def _stream_enriched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    accounts = silver.accounts(
        _read_clean_customers(spark, data_dir), _read_clean_plans(spark, data_dir)
    )
    readings = _stream_readings(spark, data_dir)
    skew_sample = read_dataset(spark, data_dir, READINGS)
    return silver.enriched_readings(readings, stage(accounts, "accounts"), skew_sample)


def compute_daily_usage(readings: DataFrame, data_dir: str) -> DataFrame:
    """Compute daily usage from raw ``readings`` and the customers and plans in ``data_dir``."""
    spark = readings.sparkSession
    customers = _read_clean_customers(spark, data_dir)
    plans = _read_clean_plans(spark, data_dir)
    return gold.usage_from_readings(
        _parse_reading_timestamps(readings), customers, plans
    )


def daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily usage and cost per customer in a single batch."""
    return compute_daily_usage(read_dataset(spark, data_dir, READINGS), data_dir)


def enriched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid readings into silver with customer and plan columns, and return the result."""
    job = _create_job(spark)
    job.customers.replace(_read_clean_customers(spark, data_dir))
    job.plans.replace(_read_clean_plans(spark, data_dir))
    finish(job.refresh_accounts())
    skew_sample = read_dataset(spark, data_dir, READINGS)
    reports = finish(job.enrich(_stream_readings(spark, data_dir), skew_sample))
    log.info("rule counts: %s", reports[job.enriched.name].rule_counts)
    return job.enriched.read().drop("processing_timestamp")


def daily_customer_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily usage and cost per customer from the stream of enriched readings."""
    job = _create_job(spark)
    finish(job.keep_customer_usage(_stream_enriched_readings(spark, data_dir)))
    usage = job.customer_usage.read()
    return usage.select(*gold.USAGE_KEYS, *usage.drop(*gold.USAGE_KEYS).columns)


def daily_plan_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily usage and cost per plan from the stream of enriched readings."""
    job = _create_job(spark)
    finish(job.keep_plan_usage(_stream_enriched_readings(spark, data_dir)))
    return job.plan_usage.read()


def rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report checked and rejected row counts for each of the six quality rules."""
    raw_dfs = (
        read_dataset(spark, data_dir, name) for name in (READINGS, CUSTOMERS, PLANS)
    )
    readings, customers, plans = raw_dfs
    return silver.rule_report(_parse_reading_timestamps(readings), customers, plans)


def waiting_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and rejected customers that have readings, as of the latest ``landed_at``."""
    readings, customers = (
        read_dataset(spark, data_dir, name) for name in (READINGS, CUSTOMERS)
    )
    max_landed_at = readings.agg(F.max("landed_at")).scalar()
    return silver.waiting_report(readings, customers, "landed_at", max_landed_at)


def peak_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer-days with the highest usage, including ties."""
    return gold.peak_usage(stage(daily_usage(spark, data_dir), "usage"))


def usage_by_name(
    spark: SparkSession, data_dir: str, substring: str = "Diamond"
) -> DataFrame:
    """Compute daily usage for customers whose first name contains ``substring``."""
    customers = stage(
        gold.named(_read_clean_customers(spark, data_dir), substring), "customers"
    )
    readings = read_dataset(spark, data_dir, READINGS)
    if fits_broadcast(customers):
        # Filter early so that only these customers' readings are parsed and aggregated.
        readings = readings.join(broadcast(customers), "customer_id", "semi")
    return gold.usage_from_readings(
        _parse_reading_timestamps(readings),
        customers,
        _read_clean_plans(spark, data_dir),
    )


def usage_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average kWh per reading by state."""
    return gold.usage_by_state(daily_usage(spark, data_dir))


def plan_distribution(
    spark: SparkSession, data_dir: str, kwh_threshold: float = 20
) -> DataFrame:
    """Count customer-days per plan, in total and with usage above ``kwh_threshold``."""
    condition = col("total_kwh_daily") > kwh_threshold
    return gold.plan_distribution(daily_usage(spark, data_dir), condition)
