from datetime import date

import pytest
from pyspark.sql.functions import col

from smeltery import Warehouse
from smeltery.errors import SPARK_FAILURES
from smeltery.plans.trips import queries, reports
from smeltery.plans.trips.job import TripsJob
from smeltery.plans.trips.star import (
    StarSchema,
    count_cast_failures,
    parse_trip_time,
    build_trip_fact,
)
from tests.support import column, final_plan, create_df, rows, utc


def test_parse_trip_time_supports_three_formats(spark):
    valid_cases = {
        "2/29/24 0:05": utc("2024-02-29T00:05"),
        "12/31/99 23:59": utc("2099-12-31T23:59"),
        "2024-01-02 03:04:05": utc("2024-01-02T03:04:05"),
        "01/02/2024 12:00:01 am": utc("2024-01-02T00:00:01"),
        "01/02/2024 12:00:01 PM": utc("2024-01-02T12:00:01"),
    }
    invalid_inputs = [
        "2/29/23 0:05",
        "1/1/24 24:00",
        " 1/1/24 1:00",
        "01/02/2024 00:10:00 AM",
    ]
    expected = valid_cases | dict.fromkeys([*invalid_inputs, "", None])
    df = create_df(spark, "t STRING", *zip(expected))
    assert dict(rows(df.select("t", parse_trip_time(col("t"))))) == expected


@pytest.fixture(scope="module")
def job(spark, tmp_path_factory):
    """Return a TripsJob that has ingested two batches, the second adding and reordering columns."""
    landing_dir = tmp_path_factory.mktemp("landing")
    trips_job = TripsJob(Warehouse.scratch(spark, "test"))
    (landing_dir / "1.csv").write_text(
        "VendorID,lpep_pickup_datetime,lpep_dropoff_datetime,payment_type,total_amount\n"
        "1,2022-12-31 23:50:00,2023-01-01 00:20:00,1,10\n"
    )
    trips_job.run(str(landing_dir))
    (landing_dir / "2.csv").write_text(
        "congestion_surcharge,total_amount,payment_type,lpep_pickup_datetime,VendorID\n"
        "2.75,5.25,1,1/2/23 8:00,1\n"
        ",0.005,9,unknown,2\n"
    )
    trips_job.run(str(landing_dir))
    return trips_job


def test_warehouse_includes_both_batches(job):
    assert dict(rows(job.metrics())) == {
        "Fact Table Records": 3,
        "Date Range (Days)": 2,
        "Total Revenue": 15.26,
        "Average Daily Trips": 2,
        "Dimension: dim_vendor": 2,
        "Dimension: dim_payment_type": 6,
        "Dimension: dim_date": 1097,
    }
    summary = job.warehouse.gold.table("daily_summary").read()
    assert rows(summary, "pickup_date", "total_revenue", "avg_duration") == [
        (date(2022, 12, 31), 10.0, 30.0),
        (date(2023, 1, 2), 5.25, None),
    ]
    assert column(job.dimension_report(), "is_small") == [True] * 6


def test_enriched_view_uses_broadcast_joins_without_shuffle(job):
    plan = final_plan(job.define_enriched_view())
    assert plan.count("BroadcastHashJoin") == 7
    assert "hashpartitioning" not in plan


def test_layout_key_filters_are_pushed_down(job, settings):
    settings("spark.sql.maxMetadataStringLength", "1000")
    report = reports.vendor_payment_slice(
        job.stored_star(), date(2023, 1, 1), date(2024, 1, 1), 1, 1
    )
    assert rows(report, "payment_type_name", "total_revenue") == [("Credit card", 5.25)]
    for pushed_filter in (
        "EqualTo(vendor_id,1)",
        "EqualTo(payment_type_id,1)",
        "LessThan(pickup_date",
    ):
        assert pushed_filter in final_plan(report)


@pytest.mark.parametrize("dirty_delivery", [0, 1])
def test_malformed_values_are_kept_in_bronze_without_failing_job(
    warehouse, tmp_path, dirty_delivery
):
    trips_job = TripsJob(warehouse)
    batches = ["1,2\n"]
    batches.insert(dirty_delivery, '2,NA\n3,1.5\n4,4,EXTRA,"a,b"\n')
    for batch_id, lines in enumerate(batches):
        (tmp_path / f"{batch_id}.csv").write_text(
            "total_amount,passenger_count\n" + lines
        )
        trips_job.run(str(tmp_path))
    bronze = trips_job.records.read()
    assert rows(
        bronze, "total_amount", "passenger_count", "rescued_data", "surplus_fields"
    ) == [
        (1, 2.0, None, None),
        (2, None, '{"passenger_count":"NA"}', None),
        (3, 1.5, None, None),
        (4, 4.0, None, ["EXTRA", "a,b"]),
    ]
    fact_rows = rows(trips_job.fact.read(), "total_amount", "passenger_count")
    assert fact_rows == [(1.0, 2), (2.0, None), (3.0, None), (4.0, 4)]
    assert count_cast_failures(bronze) == {"passenger_count": 1}


def test_column_inferred_as_string_is_cast_to_numeric_in_fact(warehouse, tmp_path):
    (tmp_path / "1.csv").write_text("total_amount,passenger_count\n1,NA\n2,12F\n3,3\n")
    trips_job = TripsJob(warehouse)
    trips_job.run(str(tmp_path))
    assert column(trips_job.records.read(), "passenger_count") == ["12F", "3", "NA"]
    assert column(trips_job.fact.read(), "passenger_count") == [None, None, 3]


def test_failed_rebuild_preserves_previous_fact_table(spark, job):
    with pytest.raises(SPARK_FAILURES):
        job.build_fact(spark.range(2).selectExpr("1D / id AS total_amount"))
    assert job.fact.read().count() == 3


def test_long_by_rate_prunes_timestamp_columns(spark, data_dir):
    assert "lpep_" not in final_plan(queries.long_by_rate(spark, data_dir))


@pytest.mark.parametrize("query", [queries.hourly_pattern, queries.type_comparison])
def test_means_and_medians_read_only_materialized_counts(spark, data_dir, query):
    assert all("counted_trips" in path for path in query(spark, data_dir).inputFiles())


@pytest.fixture(scope="module")
def january(spark):
    """Return (star schema, start, end) for January 2024, with boundary trips, ties, nulls and an unknown vendor."""
    trip_schema = """
        lpep_pickup_datetime STRING, vendorid INT, pulocationid INT, dolocationid INT,
        total_amount DOUBLE
    """
    trips = [
        ("2023-12-31 23:59:59", 1, 1, 2, 100.0),
        ("2024-01-01 00:00:00", 1, 10, 2, 1.0),
        ("2024-01-01 00:30:00", 1, 9, 2, 1.0),
        ("2024-01-08 00:00:00", 1, 9, 9, 4.0),
        ("2024-01-08 00:59:59", 7, 9, None, 10.0),
        ("2024-01-31 23:59:59", 2, 9, 266, None),
        ("2024-02-01 00:00:00", 2, 9, 9, 100.0),
        ("never", 1, 1, 2, 100.0),
    ]
    return (
        StarSchema(build_trip_fact(create_df(spark, trip_schema, *trips))),
        date(2024, 1, 1),
        date(2024, 2, 1),
    )


def test_date_range_includes_start_and_excludes_end(january):
    assert rows(
        reports.daily_vendor_revenue(*january), "pickup_date", "daily_revenue"
    ) == [
        (date(2024, 1, 1), 2.0),
        (date(2024, 1, 8), 4.0),
        (date(2024, 1, 31), None),
    ]
    totals_after_start = reports.vendor_totals(*january[:2])
    assert rows(totals_after_start, "trip_count", "total_revenue") == [
        (1, 4.0),
        (2, 100.0),
    ]


def test_hourly_medians_weight_fares_by_frequency_and_ignore_nulls(january):
    assert rows(reports.hourly_pattern(*january).drop("avg_distance")) == [
        (0, "Monday", 4, 4.0, 2.5),
        (23, "Wednesday", 1, None, None),
    ]


def test_top_routes_break_ties_by_zone_code(january):
    top_routes = reports.top_routes(*january[:2], min_trips=1, k=1)
    assert rows(top_routes, "pickup_zone", "dropoff_zone") == [("Zone 9", "Zone 2")]
