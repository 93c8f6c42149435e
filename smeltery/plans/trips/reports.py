"""Revenue and demand reports over the trip star schema.

Reports aggregate on the compact foreign keys before joining the dimensions, so names are looked up
once per group. Calendar fields are derived from the date and need no join. Date ranges include
``start`` and exclude ``end``. Both revenue and fare refer to ``total_amount``.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, when

from smeltery.functions import exact
from smeltery.functions.times import calendar_fields, utc_hour
from smeltery.operators.aggregate import summarize
from smeltery.operators.ranking import with_medians
from smeltery.plans.trips.star import StarSchema
from smeltery.session import stage

_TRIP_COUNT = "count(*)"
_REVENUE = exact.total("total_amount")
_AVG_FARE = "avg(total_amount)"
_AVG_DISTANCE = "avg(trip_distance)"
_AVG_DURATION = "avg(trip_duration_minutes)"
_AVG_TIP = "avg(tip_amount)"
_TIPPED_TRIP_COUNT = "count_if(tip_amount > 0)"
_AVG_FROM_PARTIAL_SUMS = "try_divide(sum(measure), sum(measured))"


def _preaggregate_trips(
    trips_df: DataFrame, keys: list[str], measure_column: str
) -> DataFrame:
    """Pre-aggregate trips by ``keys`` and stage the result so means and medians share one scan."""
    preagg_df = summarize(
        trips_df,
        keys,
        trips=_TRIP_COUNT,
        revenue=_REVENUE,
        fares="count(total_amount)",
        measure=f"sum({measure_column})",
        measured=f"count({measure_column})",
    )
    return stage(preagg_df, "counted_trips")


def _with_calendar(df: DataFrame) -> DataFrame:
    return df.withColumns(calendar_fields(col("pickup_date")))


def _unpivot_metrics(row: DataFrame) -> DataFrame:
    metric_columns = [
        col(f"`{name}`").cast("double").alias(name) for name in row.columns
    ]
    return row.select(*metric_columns).unpivot([], None, "metric", "value")


def daily_summary(star: StarSchema) -> DataFrame:
    """Return trip count, revenue, distance and tips per day and known vendor."""
    measures = {
        "trip_count": _TRIP_COUNT,
        "total_revenue": _REVENUE,
        "avg_fare": _AVG_FARE,
        "total_distance": "sum(trip_distance)",
        "avg_distance": _AVG_DISTANCE,
        "avg_duration": _AVG_DURATION,
        "total_tips": exact.total("tip_amount"),
    }
    daily_df = summarize(star.trips(), ["pickup_date", "vendor_id"], **measures)
    date_columns = ["pickup_date", "year", "month", "day_of_week", "is_weekend"]
    enriched_df = _with_calendar(star.named(daily_df, "dim_vendor"))
    return enriched_df.select(*date_columns, "vendor_id", "vendor_name", *measures)


def payment_summary(star: StarSchema) -> DataFrame:
    """Return trip count, revenue and tips per day and known payment type."""
    measures = {
        "trip_count": _TRIP_COUNT,
        "total_revenue": _REVENUE,
        "avg_fare": _AVG_FARE,
        "total_tips": exact.total("tip_amount"),
        "avg_tip": _AVG_TIP,
        "trips_with_tip": _TIPPED_TRIP_COUNT,
    }
    keys = ["pickup_date", "payment_type_id"]
    daily_df = star.named(summarize(star.trips(), keys, **measures), "dim_payment_type")
    return daily_df.select(*keys, "payment_type_name", *measures)


def fact_statistics(fact_df: DataFrame) -> DataFrame:
    """Return a single row of summary statistics for the fact table."""
    # (date, vendor) has low cardinality, so pre-aggregate to get both distinct counts in one scan.
    vendor_daily_df = summarize(
        fact_df,
        ["pickup_date", "vendor_id"],
        trips=_TRIP_COUNT,
        distance="sum(trip_distance)",
        distances="count(trip_distance)",
        revenue=_REVENUE,
        fares="count(total_amount)",
        minutes="sum(trip_duration_minutes)",
        durations="count(trip_duration_minutes)",
    )
    return summarize(
        vendor_daily_df,
        [],
        total_trips="nvl(sum(trips), 0)",
        unique_vendors="count(DISTINCT vendor_id)",
        unique_days="count(DISTINCT pickup_date)",
        total_distance="sum(distance)",
        total_revenue=exact.total("revenue"),
        avg_distance="try_divide(sum(distance), sum(distances))",
        avg_fare="try_divide(sum(revenue), sum(fares))",
        avg_duration_min="try_divide(sum(minutes), sum(durations))",
        date_range="concat(min(pickup_date), ' to ', max(pickup_date))",
    )


def freshness(fact_df: DataFrame, year: int) -> DataFrame:
    """Return the latest pickup time and the count of raw pickup strings containing ``year``.

    The count includes strings that cannot be parsed as timestamps.
    """
    match_count = count_if(col("lpep_pickup_datetime").contains(str(year)))
    return fact_df.agg(
        F.max("pickup_time").alias("max_pickup_time"),
        match_count.alias(f"trips_mentioning_{year}"),
    )


def relationship_check(star: StarSchema, start: date, k: int = 20) -> DataFrame:
    """Return the first ``k`` groups matching three dimensions, by date then descending revenue."""
    measures = {
        "trip_count": _TRIP_COUNT,
        "total_revenue": _REVENUE,
        "avg_distance": _AVG_DISTANCE,
    }
    join_keys = ["vendor_id", "payment_type_id", "trip_type_id"]
    name_columns = ["vendor_name", "payment_type_name", "trip_type_name"]
    agg_df = summarize(star.trips(start), ["pickup_date", *join_keys], **measures)
    return (
        star.named(agg_df, "dim_vendor", "dim_payment_type", "dim_trip_type")
        .select("pickup_date", *name_columns, *measures)
        .orderBy("pickup_date", desc("total_revenue"), *name_columns)
        .limit(k)
    )


def vendor_payment_slice(
    star: StarSchema, start: date, end: date, vendor_id: int, payment_type_id: int
) -> DataFrame:
    """Aggregate daily trips for one vendor and payment type, filtering on all clustering keys."""
    trips_df = star.trips(start, end).filter(col("payment_type_id") == payment_type_id)
    measures = {
        "trip_count": _TRIP_COUNT,
        "total_revenue": _REVENUE,
        "avg_distance": _AVG_DISTANCE,
    }
    return _aggregate_vendor_daily(star, trips_df, vendor_id, measures)


def vendor_payment_daily(
    star: StarSchema, start: date, end: date, vendor_id: int
) -> DataFrame:
    """Return one vendor's trip count and revenue per day and known payment type."""
    measures = {"trips": _TRIP_COUNT, "revenue": _REVENUE}
    return _aggregate_vendor_daily(star, star.trips(start, end), vendor_id, measures)


def _aggregate_vendor_daily(
    star: StarSchema, trips_df: DataFrame, vendor_id: int, measures: Mapping[str, str]
) -> DataFrame:
    keys = ["pickup_date", "vendor_id", "payment_type_id"]
    daily_df = summarize(
        trips_df.filter(col("vendor_id") == vendor_id), keys, **measures
    )
    enriched_df = star.named(daily_df, "dim_vendor", "dim_payment_type")
    return enriched_df.select(
        "pickup_date", "vendor_name", "payment_type_name", *measures
    )


def daily_vendor_revenue(star: StarSchema, start: date, end: date) -> DataFrame:
    """Return trip count and revenue per day and known vendor."""
    measures = {
        "trip_count": _TRIP_COUNT,
        "daily_revenue": _REVENUE,
        "avg_distance": _AVG_DISTANCE,
        "avg_duration": _AVG_DURATION,
    }
    daily_df = summarize(
        star.trips(start, end), ["pickup_date", "vendor_id"], **measures
    )
    enriched_df = _with_calendar(star.named(daily_df, "dim_vendor"))
    return enriched_df.select("pickup_date", "day_name", "vendor_name", *measures)


def payment_analysis(star: StarSchema, start: date) -> DataFrame:
    """Return revenue, average fare and the percentage of tipped trips per known payment type."""
    measures = {
        "trip_count": _TRIP_COUNT,
        "total_revenue": _REVENUE,
        "avg_fare": _AVG_FARE,
        "avg_tip": _AVG_TIP,
        "avg_distance": _AVG_DISTANCE,
        "tips_given": _TIPPED_TRIP_COUNT,
        "tip_percentage": exact.rounded_percent(_TIPPED_TRIP_COUNT, _TRIP_COUNT),
    }
    agg_df = summarize(star.trips(start), ["payment_type_id"], **measures)
    return star.named(agg_df, "dim_payment_type").select("payment_type_name", *measures)


def hourly_pattern(star: StarSchema, start: date, end: date) -> DataFrame:
    """Return trip count and the mean and median fare per pickup hour and day of week."""
    trips_df = _with_calendar(star.trips(start, end)).withColumn(
        "pickup_hour", utc_hour(col("pickup_time"))
    )
    keys = ["pickup_hour", "day_of_week"]
    preagg_df = _preaggregate_trips(
        trips_df, [*keys, "day_name", "total_amount"], "trip_distance"
    )
    measures = {
        "trip_count": "sum(trips)",
        "avg_fare": f"try_divide({exact.total('revenue')}, sum(fares))",
        "avg_distance": _AVG_FROM_PARTIAL_SUMS,
    }
    hourly_df = summarize(preagg_df, [*keys, "day_name"], **measures)
    hourly_df = with_medians(
        hourly_df, preagg_df, keys, "trips", median_fare="total_amount"
    )
    return hourly_df.select("pickup_hour", "day_name", *measures, "median_fare")


def vendor_running_revenue(star: StarSchema, start: date, end: date) -> DataFrame:
    """Return daily revenue per vendor ID, with a running total and a seven-row moving average."""
    daily_df = summarize(
        star.trips(start, end),
        ["pickup_date", "vendor_id"],
        daily_revenue=_REVENUE,
        daily_trips=_TRIP_COUNT,
    )
    window = "PARTITION BY vendor_id ORDER BY pickup_date"
    return daily_df.selectExpr(
        "*",
        f"sum(daily_revenue) OVER ({window} ROWS UNBOUNDED PRECEDING) AS running_total_revenue",
        f"avg(daily_revenue) OVER ({window} ROWS 6 PRECEDING) AS moving_avg_7day",
    )


def top_routes(
    star: StarSchema, start: date, min_trips: int = 10, k: int = 50
) -> DataFrame:
    """Return the top ``k`` routes between different known zones, ranked by trip count."""
    measures = {
        "trip_count": _TRIP_COUNT,
        "total_revenue": _REVENUE,
        "avg_distance": _AVG_DISTANCE,
        "avg_duration_min": _AVG_DURATION,
        "avg_fare": _AVG_FARE,
    }
    keys = ["pickup_location_id", "dropoff_location_id"]
    trips_df = star.trips(start).filter("pickup_location_id != dropoff_location_id")
    routes_df = summarize(trips_df, keys, **measures).filter(
        col("trip_count") >= min_trips
    )
    zones_df = star.dimension("dim_location")
    for prefix in ("pickup", "dropoff"):
        join_key = f"{prefix}_location_id"
        routes_df = routes_df.join(
            zones_df.toDF(join_key, f"{prefix}_zone", f"{prefix}_borough"), join_key
        )
    name_columns = ["pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough"]
    return (
        routes_df.orderBy(desc("trip_count"), *keys)
        .limit(k)
        .select(*name_columns, *measures)
    )


def vendor_totals(star: StarSchema, after: date) -> DataFrame:
    """Return trip count and revenue per known vendor for pickup dates later than ``after``."""
    measures = {"trip_count": _TRIP_COUNT, "total_revenue": _REVENUE}
    agg_df = summarize(star.trips(after + timedelta(days=1)), ["vendor_id"], **measures)
    return star.named(agg_df, "dim_vendor").select("vendor_name", *measures)


def long_trips_by_rate(star: StarSchema, threshold_miles: float = 10) -> DataFrame:
    """Return the count and mean distance of trips over ``threshold_miles`` per known rate code."""
    measures = {"trip_count": _TRIP_COUNT, "avg_distance": _AVG_DISTANCE}
    agg_df = summarize(
        star.fact.filter(col("trip_distance") > threshold_miles),
        ["ratecode_id"],
        **measures,
    )
    return star.named(agg_df, "dim_ratecode").select(
        "ratecode_id", "ratecode_name", *measures
    )


def revenue_kpis(star: StarSchema, start: date, end: date) -> DataFrame:
    """Return revenue KPIs as rows of ``metric``, ``value`` and ``breakdown``.

    The average fare is the unweighted mean of the daily averages.
    """
    measures = {
        "trips": _TRIP_COUNT,
        "revenue": _REVENUE,
        "fares": "count(total_amount)",
    }
    vendor_daily_df = summarize(
        star.trips(start, end), ["pickup_date", "vendor_id"], **measures
    )
    vendor_daily_df = stage(vendor_daily_df, "vendor_days")
    daily_df = summarize(
        vendor_daily_df,
        ["pickup_date"],
        trips="sum(trips)",
        revenue=exact.total("revenue"),
        fares="sum(fares)",
    )
    kpis = {
        "Total Trips": "sum(trips)",
        "Total Revenue": exact.total("revenue"),
        "Average Daily Trips": "avg(trips)",
        "Average Fare": "avg(try_divide(revenue, fares))",
    }
    vendor_counts_df = star.named(
        summarize(vendor_daily_df, ["vendor_id"], value="double(sum(trips))"),
        "dim_vendor",
    )
    breakdown_df = vendor_counts_df.selectExpr(
        "'Vendor Split' AS metric", "value", "vendor_name AS breakdown"
    )
    return _unpivot_metrics(summarize(daily_df, [], **kpis)).unionByName(
        breakdown_df, allowMissingColumns=True
    )


def weekend_split(star: StarSchema, start: date, end: date) -> DataFrame:
    """Compare trip metrics between weekends and weekdays."""
    day_type = when(col("is_weekend") == 1, "Weekend").otherwise("Weekday")
    return summarize(
        _with_calendar(star.trips(start, end)),
        [day_type.alias("day_type")],
        trip_count=_TRIP_COUNT,
        total_revenue=_REVENUE,
        avg_fare=_AVG_FARE,
        avg_distance=_AVG_DISTANCE,
        avg_duration=_AVG_DURATION,
        avg_tip=_AVG_TIP,
    )


def type_comparison(star: StarSchema, start: date) -> DataFrame:
    """Compare known trip types per known vendor, including exact median fare and distance."""
    measures = {
        "trip_count": "sum(trips)",
        "total_revenue": exact.total("revenue"),
        "avg_distance": "sum(trips * trip_distance) / sum(nvl2(trip_distance, trips, NULL))",
        "avg_duration": _AVG_FROM_PARTIAL_SUMS,
    }
    medians = {"median_fare": "total_amount", "median_distance": "trip_distance"}
    keys = ["trip_type_id", "vendor_id"]
    preagg_df = _preaggregate_trips(
        star.trips(start), [*keys, *medians.values()], "trip_duration_minutes"
    )
    agg_df = with_medians(
        summarize(preagg_df, keys, **measures), preagg_df, keys, "trips", **medians
    )
    enriched_df = star.named(agg_df, "dim_trip_type", "dim_vendor")
    return enriched_df.select("trip_type_name", "vendor_name", *measures, *medians)


def warehouse_metrics(
    fact_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return fact table statistics and dimension row counts as rows of ``metric`` and ``value``."""
    fact_metrics = {
        "Fact Table Records": _TRIP_COUNT,
        "Date Range (Days)": "datediff(max(pickup_date), min(pickup_date))",
        "Total Revenue": exact.rounded_sum("total_amount"),
        "Average Daily Trips": "round(try_divide(count(*), count(DISTINCT pickup_date)))",
    }
    row_count_dfs = [
        df.agg(count("*").alias(f"Dimension: {name}"))
        for name, df in dimensions.items()
    ]
    return reduce(
        DataFrame.unionByName,
        map(_unpivot_metrics, [summarize(fact_df, [], **fact_metrics), *row_count_dfs]),
    )
