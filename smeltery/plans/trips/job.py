"""Taxi trip job: ingest new CSV files into bronze, then rebuild the star schema and summaries."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from smeltery.operators.columns import with_audit_timestamps
from smeltery.plans.trips import reports, star
from smeltery.session import map_concurrently
from smeltery.storage.profile import profile_schema
from smeltery.storage.tables import SwapTable
from smeltery.storage.warehouse import Warehouse
from smeltery.streaming.evolving_csv import EvolvingCsvTable
from smeltery.streaming.progress import finish

log = logging.getLogger(__name__)

FACT_CLUSTERING_COLUMNS = ("pickup_date", "vendor_id", "payment_type_id")
SUMMARIES = {
    "daily_summary": reports.daily_summary,
    "payment_summary": reports.payment_summary,
}

# Schema inference from a single file is unreliable for these columns: the timestamps come in
# several formats, and the fee is nearly always null.
_TYPE_HINTS = {
    "lpep_pickup_datetime": "string",
    "lpep_dropoff_datetime": "string",
    "store_and_fwd_flag": "string",
    "ehail_fee": "double",
}
_MEASURED_DIMENSIONS = ("dim_vendor", "dim_payment_type", "dim_date")


@dataclass(frozen=True)
class TripsJob:
    """ETL job that populates a warehouse's bronze, silver and gold trip tables."""

    warehouse: Warehouse

    @property
    def records(self) -> EvolvingCsvTable:
        """The bronze table of raw records from all ingested files."""
        return EvolvingCsvTable(self.warehouse.bronze.table("trips"), _TYPE_HINTS)

    @property
    def fact(self) -> SwapTable:
        """The fact table: one row per trip, clustered by pickup date, vendor and payment type."""
        return self.warehouse.silver.swap_table(star.FACT_TABLE)

    def stored_star(self) -> star.StarSchema:
        """Return the persisted star schema for use with :mod:`reports`."""
        return star.StarSchema(self.fact.read(), self.warehouse.silver)

    def run(self, landing_dir: str) -> DataFrame:
        """Ingest new files from ``landing_dir``, rebuild silver and gold, and return the metrics.

        If a rebuild fails, the previous tables remain readable.
        """
        finish(self.load_files(landing_dir))
        raw_df = self.records.read()
        if cast_failures := star.count_cast_failures(raw_df):
            log.warning(
                "values kept in bronze but null in the fact table: %s", cast_failures
            )
        self.build_star(raw_df)
        star_schema = self.stored_star()
        map_concurrently(
            self.warehouse.spark,
            lambda name: self.build_summary(name, star_schema),
            SUMMARIES,
        )
        self.define_enriched_view()
        return self.metrics()

    def load_files(
        self, landing_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Append each CSV file in ``landing_dir`` to bronze once, with schema evolution."""
        return self.records.load(landing_dir, trigger_interval)

    def build_fact(self, raw_df: DataFrame) -> DataFrame:
        """Overwrite the fact table and return its contents."""
        fact_df = with_audit_timestamps(
            star.build_trip_fact(raw_df), "fact_created_at", "fact_updated_at"
        )
        self.fact.replace_clustered(fact_df, FACT_CLUSTERING_COLUMNS)
        return self.fact.read()

    def build_calendar(self, fact_df: DataFrame) -> DataFrame:
        """Rebuild and return the date dimension, covering every pickup date in ``fact_df``."""
        date_table = self.warehouse.silver.swap_table("dim_date")
        return self._replace(date_table, star.build_date_dimension(fact_df))

    def build_star(self, raw_df: DataFrame) -> None:
        """Overwrite the fact table and all six dimension tables."""
        spark = self.warehouse.spark
        silver = self.warehouse.silver

        def build_table(name: str) -> None:
            if name == star.FACT_TABLE:
                self.build_calendar(self.build_fact(raw_df))
            else:
                self._replace(
                    silver.swap_table(name), star.build_static_dimension(spark, name)
                )

        map_concurrently(spark, build_table, [star.FACT_TABLE, *star.STATIC_DIMENSIONS])

    def build_summary(self, name: str, star_schema: star.StarSchema) -> DataFrame:
        """Overwrite one of the gold tables in ``SUMMARIES`` and return its contents."""
        return self._replace(
            self.warehouse.gold.swap_table(name), SUMMARIES[name](star_schema)
        )

    def define_enriched_view(self) -> DataFrame:
        """Create the denormalized trip view for analysts and return its contents."""
        silver = self.warehouse.silver
        return silver.define_view(
            "enriched_trips", star.enriched_trips_sql(silver.name)
        )

    def dimension_report(self) -> DataFrame:
        """Report each dimension's row count, size in bytes and broadcast eligibility."""
        return profile_schema(self.warehouse.silver, "dim_*")

    def metrics(self) -> DataFrame:
        """Return row count, date range and revenue metrics for the persisted star schema."""
        silver = self.warehouse.silver
        dimensions = {
            name: silver.swap_table(name).read() for name in _MEASURED_DIMENSIONS
        }
        return reports.warehouse_metrics(self.fact.read(), dimensions)

    @staticmethod
    def _replace(table: SwapTable, df: DataFrame) -> DataFrame:
        table.replace(with_audit_timestamps(df, "created_at"))
        return table.read()
