"""Queries over a data directory's address snapshots, and profiling of its raw datasets."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from smeltery.plans.erp.snapshots import SnapshotLog
from smeltery.sources.datasets import dataset_path, read_dataset
from smeltery.sources.files import replace_parquet
from smeltery.storage.profile import profile_tables
from smeltery.storage.warehouse import Schema, Warehouse

log = logging.getLogger(__name__)

ADDRESS_COLUMNS = ("addressline1", "addressline2", "city", "postalcode")
RAW_DATASETS = (
    "order_messages",
    "taxi_trips",
    "meter_readings",
    "energy_customers",
    "energy_plans",
)


def _read_address_snapshots(spark: SparkSession, data_dir: str) -> SnapshotLog:
    df = read_dataset(spark, data_dir, "erp_address_extracts")
    return SnapshotLog(df, ["addressid"], "extracted_at")


def address_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all snapshots and return the latest record per address, including deleted ones."""
    table = Schema.scratch(spark, "erp").swap_table("addresses")
    _read_address_snapshots(spark, data_dir).upsert_into(table)
    return table.read()


def address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of every address."""
    table = Schema.scratch(spark, "erp").swap_table("address_history")
    _read_address_snapshots(spark, data_dir).record_history(table, ADDRESS_COLUMNS)
    return table.read().drop("extracted_at")


def address_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive address snapshots."""
    return _read_address_snapshots(spark, data_dir).change_feed()


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, column, file and byte counts per raw dataset, or nulls if it is unreadable."""
    locations = {name: dataset_path(data_dir, name) for name in RAW_DATASETS}
    return profile_tables(spark, locations).drop("error")
