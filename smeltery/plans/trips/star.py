"""Trip star schema: a fact table with one row per trip, and six dimension tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    sequence,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructType

from smeltery.functions.times import calendar_fields, parse_utc_time, utc_date
from smeltery.operators.columns import conform_to_schema, with_column_evaluated_once
from smeltery.sources.csv_types import try_cast_lossless
from smeltery.sources.datasets import literal_table
from smeltery.storage.warehouse import Schema

TRIP_RECORD_SCHEMA = """
    file_month DATE, vendorid INT, lpep_pickup_datetime STRING, lpep_dropoff_datetime STRING,
    store_and_fwd_flag STRING, ratecodeid INT, pulocationid INT, dolocationid INT,
    passenger_count INT, trip_distance DOUBLE, fare_amount DOUBLE, extra DOUBLE, mta_tax DOUBLE,
    tip_amount DOUBLE, tolls_amount DOUBLE, ehail_fee DOUBLE, improvement_surcharge DOUBLE,
    total_amount DOUBLE, payment_type INT, trip_type INT, congestion_surcharge DOUBLE
"""

# Lookup tables that map the codes in trip records to their full and short names.
CODE_LISTS = {
    "dim_vendor": (
        "vendor_id INT, vendor_name STRING, vendor_code STRING",
        [(1, "Corvel Meters, LLC", "CVM"), (2, "Tarnwick Inc.", "TWK")],
    ),
    "dim_ratecode": (
        "ratecode_id INT, ratecode_name STRING, ratecode_description STRING",
        [
            (1, "Standard rate", "Standard"),
            (2, "JFK", "JFK Airport"),
            (3, "Newark", "Newark Airport"),
            (4, "Nassau or Westchester", "Nassau/Westchester"),
            (5, "Negotiated fare", "Negotiated"),
            (6, "Group ride", "Group"),
        ],
    ),
    "dim_payment_type": (
        "payment_type_id INT, payment_type_name STRING, payment_type_code STRING",
        [
            (1, "Credit card", "CC"),
            (2, "Cash", "CASH"),
            (3, "No charge", "NC"),
            (4, "Dispute", "DIS"),
            (5, "Unknown", "UNK"),
            (6, "Voided trip", "VOID"),
        ],
    ),
    "dim_trip_type": (
        "trip_type_id INT, trip_type_name STRING, trip_type_description STRING",
        [(1, "Street-hail", "Street"), (2, "Dispatch", "Dispatch")],
    ),
}
STATIC_DIMENSIONS = (*CODE_LISTS, "dim_location")
FACT_TABLE = "fact_trips"

NUM_ZONES = 265
CALENDAR_START = date(2023, 1, 1)
CALENDAR_END = date(2025, 12, 31)


def parse_trip_time(column: Column) -> Column:
    """Parse a string column as a UTC timestamp in any of the three formats used by trip files.

    The format is chosen by length or pattern, as a failed parse costs far more than a valid one.
    """
    return (
        when(length(column) == 19, parse_utc_time(column, "yyyy-MM-dd HH:mm:ss"))
        .when(length(column) == 22, parse_utc_time(column, "MM/dd/yyyy hh:mm:ss a"))
        .when(
            column.rlike(r"\A\d\d?/\d\d?/\d\d \d\d?:\d\d\z"),
            parse_utc_time(column, "M/d/yy H:mm"),
        )
    )


def _cast_mismatched_columns(raw_df: DataFrame) -> dict[str, Column]:
    """Return lossless casts for the columns whose type differs from ``TRIP_RECORD_SCHEMA``."""
    expected_types = {
        f.name: f.dataType.simpleString()
        for f in StructType.fromDDL(TRIP_RECORD_SCHEMA)
    }
    return {
        name: try_cast_lossless(col(name), actual_type, expected_types[name])
        for name, actual_type in raw_df.dtypes
        if expected_types.get(name, actual_type) != actual_type
    }


def count_cast_failures(raw_df: DataFrame) -> dict[str, int]:
    """Count the values that :func:`build_trip_fact` would cast to null, per affected column."""
    count_exprs = [
        count_if(isnotnull(name) & cast_expr.isNull()).alias(name)
        for name, cast_expr in _cast_mismatched_columns(raw_df).items()
    ]
    failure_counts = raw_df.agg(*count_exprs).first().asDict() if count_exprs else {}
    return {name: count for name, count in failure_counts.items() if count}


def build_trip_fact(raw_df: DataFrame) -> DataFrame:
    """Build one fact row per trip record, keeping rows with invalid timestamps or unknown codes.

    Values that cannot be cast losslessly, such as ``NA`` or 1.5 passengers, become null rather
    than being truncated.
    """
    trips_df = with_column_evaluated_once(
        conform_to_schema(
            raw_df.withColumns(_cast_mismatched_columns(raw_df)),
            StructType.fromDDL(TRIP_RECORD_SCHEMA),
        ),
        "pickup_time",
        parse_trip_time(col("lpep_pickup_datetime")),
    ).withColumn("dropoff_time", parse_trip_time(col("lpep_dropoff_datetime")))
    duration_seconds = unix_seconds("dropoff_time") - unix_seconds("pickup_time")
    return trips_df.select(
        col("vendorid").alias("vendor_id"),
        utc_date(col("pickup_time")).alias("pickup_date"),
        utc_date(col("dropoff_time")).alias("dropoff_date"),
        "pickup_time",
        "dropoff_time",
        "lpep_pickup_datetime",
        "lpep_dropoff_datetime",
        col("ratecodeid").alias("ratecode_id"),
        col("pulocationid").alias("pickup_location_id"),
        col("dolocationid").alias("dropoff_location_id"),
        "passenger_count",
        "trip_distance",
        (duration_seconds / 60).alias("trip_duration_minutes"),
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "ehail_fee",
        "improvement_surcharge",
        "total_amount",
        col("payment_type").alias("payment_type_id"),
        col("trip_type").alias("trip_type_id"),
        "congestion_surcharge",
        "store_and_fwd_flag",
    )


def build_static_dimension(spark: SparkSession, name: str) -> DataFrame:
    """Build one of ``STATIC_DIMENSIONS``, with its primary key as the first column."""
    if name == "dim_location":
        return spark.range(1, NUM_ZONES + 1, numPartitions=1).select(
            col("id").cast("int").alias("location_id"),
            concat(lit("Zone "), "id").alias("zone_name"),
            lit("Unknown").alias("borough"),
        )
    schema, rows = CODE_LISTS[name]
    return literal_table(spark, rows, schema)


def build_date_dimension(
    fact_df: DataFrame, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build one row per day from ``start`` through ``end``, extended to cover all pickup dates."""
    min_date = least(F.min("pickup_date"), lit(start))
    max_date = greatest(F.max("pickup_date"), lit(end))
    dates_df = fact_df.agg(sequence(min_date, max_date).alias("days")).select(
        explode("days").alias("date")
    )
    return dates_df.withColumns({**calendar_fields(col("date")), "is_holiday": lit(0)})


def enriched_trips_sql(silver: str) -> str:
    """Return SQL that adds code labels, date attributes and pickup and dropoff zones to all trips.

    All dimensions are broadcast, as their sizes are bounded by the code lists and the date range.
    """
    return f"""
        SELECT /*+ BROADCAST(dim_vendor, dim_ratecode, dim_payment_type, dim_trip_type, dim_date,
                             pickup, dropoff) */
               f.*, vendor_name, vendor_code, ratecode_name, payment_type_name, trip_type_name,
               year, month, month_name, day_of_week, day_name, is_weekend,
               pickup.zone_name AS pickup_zone, pickup.borough AS pickup_borough,
               dropoff.zone_name AS dropoff_zone, dropoff.borough AS dropoff_borough
        FROM {silver}.{FACT_TABLE} f
        LEFT JOIN {silver}.dim_vendor ON dim_vendor.vendor_id = f.vendor_id
        LEFT JOIN {silver}.dim_ratecode ON dim_ratecode.ratecode_id = f.ratecode_id
        LEFT JOIN {silver}.dim_payment_type ON dim_payment_type.payment_type_id = f.payment_type_id
        LEFT JOIN {silver}.dim_trip_type ON dim_trip_type.trip_type_id = f.trip_type_id
        LEFT JOIN {silver}.dim_date ON dim_date.date = f.pickup_date
        LEFT JOIN {silver}.dim_location pickup ON pickup.location_id = f.pickup_location_id
        LEFT JOIN {silver}.dim_location dropoff ON dropoff.location_id = f.dropoff_location_id
    """


@dataclass(frozen=True)
class StarSchema:
    """A trip fact table with the dimensions persisted in ``schema``, or built-in ones if unset."""

    fact: DataFrame
    schema: Schema | None = None

    def dimension(self, name: str) -> DataFrame:
        """Return one of ``STATIC_DIMENSIONS``. Spark broadcasts a persisted one if small enough."""
        if self.schema is None:
            return broadcast(build_static_dimension(self.fact.sparkSession, name))
        return self.schema.swap_table(name).read().drop("created_at")

    def trips(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Return trips with a pickup date from ``start`` (inclusive) to ``end`` (exclusive)."""
        pickup_date = col("pickup_date")
        trips_df = self.fact.filter(
            pickup_date.isNotNull() if start is None else pickup_date >= start
        )
        return trips_df if end is None else trips_df.filter(pickup_date < end)

    def named(self, df: DataFrame, *dimension_names: str) -> DataFrame:
        """Inner join ``df`` to each dimension on its key, dropping unmatched rows."""
        for dimension_df in map(self.dimension, dimension_names):
            df = df.join(dimension_df, dimension_df.columns[0])
        return df
