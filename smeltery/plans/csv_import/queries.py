"""Import queries over a data directory's ``csv_files`` dataset, which has one row per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans.csv_import import lake
from smeltery.sources.datasets import read_dataset
from smeltery.storage.warehouse import Schema

FILES = "csv_files"


def directory_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files into lake tables and read back all imported records."""
    files = read_dataset(spark, data_dir, FILES)
    return lake.read_imported_records(
        lake.load_tables(files, Schema.scratch(spark, "imports"))
    )


def import_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the files into lake tables and report status, loaded and rejected records per file."""
    files = read_dataset(spark, data_dir, FILES)
    return lake.import_files(files, Schema.scratch(spark, "imports")).report()
