"""Run a job once, or run a query against a data directory."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from smeltery.errors import FAILED
from smeltery.plans.csv_import.database import bulk_load
from smeltery.plans.csv_import.lake import import_files
from smeltery.plans.energy.job import EnergyJob
from smeltery.plans.erp import job as erp
from smeltery.plans.retail.job import RetailJob
from smeltery.plans.retail.views import VIEWS
from smeltery.plans.trips.job import TripsJob
from smeltery.session import build_session, map_concurrently
from smeltery.sources.csv_text import read_csv_folder
from smeltery.sources.datasets import literal_table
from smeltery.sources.jdbc import Database
from smeltery.sources.messages import stream_kafka, stream_message_files
from smeltery.storage.warehouse import Warehouse
from smeltery.streaming.evolving_csv import summarize_rescued_data
from smeltery.streaming.progress import RunReport

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_ROOT_HELP = "the folder that holds the warehouse"
_CONNECTION_HELP = (
    "a JSON file with the database's url, and optionally its properties and system name"
)


def run_retail(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Process new order messages into the gold tables, and refresh the materialized reports."""
    job = RetailJob(_build_warehouse(spark, args))
    if args.kafka:
        reports = job.run(stream_kafka(spark, args.kafka, args.messages))
    else:
        reports = job.run(stream_message_files(spark, args.messages))
    map_concurrently(spark, job.refresh_report, VIEWS)
    return _build_stream_metrics(spark, reports)


def run_trips(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load new trip files, and rebuild the star schema and its summaries."""
    return TripsJob(_build_warehouse(spark, args)).run(args.landing)


def run_energy(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest new readings, customers and plans, and update daily usage and cost."""
    job = EnergyJob(_build_warehouse(spark, args), args.hold_unknown)
    return _build_stream_metrics(
        spark, job.run(args.readings, args.customers, args.plans)
    )


def report_waiting(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List missing customers that have pending readings, by total kWh descending."""
    report_df = EnergyJob(
        _build_warehouse(spark, args), hold_unknown=True
    ).waiting_report()
    return report_df.orderBy(desc("total_kwh"), "customer_id")


def report_rescued(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List rescued value counts per trip file and column, highest first."""
    report_df = summarize_rescued_data(
        TripsJob(_build_warehouse(spark, args)).records.read()
    )
    return report_df.orderBy(desc("rescued_values"), "source_file", "column_name")


def extract_tables(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append a full extract of each table in a manifest to the bronze layer."""
    manifest = [
        erp.SourceTable.from_entry(entry) for entry in _read_json(args.manifest)
    ]
    return erp.load_manifest(
        _build_database(spark, args), manifest, _build_warehouse(spark, args)
    )


def export_tables(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export every base table of a database to CSV."""
    return erp.export_csv(_build_database(spark, args), args.folder)


def import_to_lake(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a directory of CSV files into bronze tables named after them, and report on each file."""
    files = read_csv_folder(spark, args.folder)
    return import_files(files, _build_warehouse(spark, args).bronze).report()


def import_to_database(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Bulk load a directory of CSV files into database tables named after them."""
    files = read_csv_folder(spark, args.folder)
    return bulk_load(files, _build_database(spark, args), args.schema).files


def answer_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query against a directory of Parquet datasets."""
    query = getattr(import_module(f"smeltery.plans.{args.area}.queries"), args.query)
    return query(spark, args.data)


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the command line into the selected ``command`` and its arguments."""
    parser = argparse.ArgumentParser(prog="smeltery", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Command, **required_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for arg_name, help_text in required_args.items():
            subparser.add_argument(arg_name, help=help_text)
        if "root" in required_args:
            prefix = name.replace("-", "_")
            subparser.add_argument(
                "--name", default=prefix, help="the prefix of the schemas' names"
            )
        subparser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="otherwise, the rows to print"
        )
        return subparser

    retail_parser = add_command(
        "retail",
        run_retail,
        messages="a folder of messages, or a topic",
        root=_ROOT_HELP,
    )
    retail_parser.add_argument(
        "--kafka", metavar="SERVERS", help="read the topic from these brokers"
    )
    add_command(
        "trips",
        run_trips,
        landing="the folder in which CSV files arrive",
        root=_ROOT_HELP,
    )
    add_command("trips-rescued", report_rescued, root=_ROOT_HELP).set_defaults(
        name="trips"
    )
    landing_args = {
        name: f"where {name} arrive" for name in ("readings", "customers", "plans")
    }
    energy_parser = add_command("energy", run_energy, **landing_args, root=_ROOT_HELP)
    energy_parser.add_argument(
        "--hold-unknown",
        action="store_true",
        help="keep readings until their customer arrives",
    )
    add_command("energy-waiting", report_waiting, root=_ROOT_HELP).set_defaults(
        name="energy"
    )
    add_command(
        "extract",
        extract_tables,
        connection=_CONNECTION_HELP,
        manifest="a JSON file",
        root=_ROOT_HELP,
    )
    add_command(
        "export",
        export_tables,
        connection=_CONNECTION_HELP,
        folder="where to write the files",
    )
    add_command("import-csv", import_to_lake, folder="the CSV files", root=_ROOT_HELP)
    target_args = {"connection": _CONNECTION_HELP, "schema": "the schema of the tables"}
    add_command("load-csv", import_to_database, folder="the CSV files", **target_args)
    add_command(
        "query",
        answer_query,
        area="such as retail",
        query="such as top_brands",
        data="the folder",
    )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if it reports a table or file as failed."""
    args = parse_arguments(argv)
    result_df = args.command(SparkSession.getActiveSession() or build_session(), args)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)
    status_columns = [
        name for name in ("status", "load_status") if name in result_df.columns
    ]
    return int(
        any(
            not result_df.filter(col(name) == FAILED).isEmpty()
            for name in status_columns
        )
    )


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.name, args.root)


def _build_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    return Database(spark, **_read_json(args.connection))


def _read_json(path: str) -> dict | list:
    return json.loads(Path(path).read_text())


def _build_stream_metrics(
    spark: SparkSession, reports: Mapping[str, RunReport]
) -> DataFrame:
    metrics = [
        (name, r.input_rows, r.batches, r.rows_per_second)
        for name, r in reports.items()
    ]
    schema = (
        "table_name STRING, input_rows BIGINT, batches BIGINT, rows_per_second DOUBLE"
    )
    return literal_table(spark, metrics, schema)
