import json
from datetime import date

import pytest

from smeltery.plans.energy import duckdb_sql, queries
from smeltery.plans.energy.job import EnergyJob
from tests.support import (
    assert_matches_sql,
    column,
    delete_last_commit,
    create_df,
    rows,
    utc,
)

# Synthetic customer data.
CUSTOMERS_CSV = """customer_id,first_name,last_name,email,address,city,state,zip_code,plan_id
C1,Ann,Lee,ann@example.com,"1 Main St,
Back",Oslo,QA,007,P1
C2,Bo,Ray,bo@example.com,,Oslo,QA,008,P9
C3,Cy,Fox,no-email,,Oslo,QA,009,P1
"""
PLANS_CSV = """plan_id,plan_name,rate_per_kwh,effective_start_date,effective_end_date
P1,Home,0.5,1/1/2020,12/31/2020
P1,Free,0,,
"""


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_late_readings_update_totals_for_their_event_date(
    spark, warehouse, tmp_path, settings, broadcast_limit
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    job = EnergyJob(warehouse)
    input_dirs = readings_dir, customers_dir, plans_dir = [
        tmp_path / name for name in ("r", "c", "p")
    ]
    for input_dir in input_dirs:
        input_dir.mkdir()
    (customers_dir / "1.csv").write_text(CUSTOMERS_CSV)
    (plans_dir / "1.csv").write_text(PLANS_CSV)
    batches = [[("C1", 1.0), ("C1", -1.0), ("C2", 2.0), ("C3", 2.0)], [("C1", 0.005)]]
    for batch_id, batch in enumerate(batches):
        lines = [
            json.dumps(
                {
                    "customer_id": customer_id,
                    "kwh_reading": kwh,
                    "timestamp": "2024-03-01T23:59:59",
                }
            )
            for customer_id, kwh in batch
        ]
        (readings_dir / str(batch_id)).mkdir()
        (readings_dir / str(batch_id) / "readings.json").write_text("\n".join(lines))
        job.run(*map(str, input_dirs))

    # Pricing the rounded 1.01 kWh gives 0.51; pricing 1.005 kWh would give 0.50.
    usage = job.customer_usage.read()
    assert rows(
        usage, "customer_id", "plan_id", "total_kwh_daily", "calculated_cost_daily"
    ) == [
        ("C1", "P1", 1.01, 0.51),
        ("C2", None, 2.0, None),
    ]
    assert rows(
        job.plan_usage.read(), "plan_id", "reading_date", "num_readings_daily_plan"
    ) == [
        (None, date(2024, 3, 1), 1),
        ("P1", date(2024, 3, 1), 2),
    ]
    kwh_by_table = dict(rows(job.table_totals(), "table_name", "total_kwh"))
    assert kwh_by_table["bronze_meter_readings"] == 4.005
    assert kwh_by_table["silver_enriched_meter_readings"] == 3.005
    failures = dict(rows(job.rule_log.read().groupBy("rule_name").sum("failed_rows")))
    assert failures == {
        "valid_customer_id": 0,
        "valid_email": 1,
        "valid_plan_id": 0,
        "valid_rate": 1,
        "valid_kwh_reading": 1,
        "valid_customer_join": 0,
    }


def test_unmatched_readings_are_held_until_customer_arrives(spark, warehouse, tmp_path):
    job = EnergyJob(warehouse, hold_unknown=True)
    input_dirs = readings_dir, customers_dir, plans_dir = [
        tmp_path / name for name in ("r", "c", "p")
    ]
    for input_dir in input_dirs:
        input_dir.mkdir()
    (plans_dir / "1.csv").write_text(PLANS_CSV)
    lines = [
        json.dumps(
            {
                "customer_id": customer_id,
                "kwh_reading": kwh,
                "timestamp": "2024-03-01T10:00:00",
            }
        )
        for customer_id, kwh in [
            ("C1", 1.0),
            ("C1", 1.0),
            ("C1", 0.0),
            ("C3", 2.0),
            (None, 3.0),
        ]
    ]
    (readings_dir / "1.json").write_text("\n".join(lines))
    job.run(*map(str, input_dirs))
    assert column(job.waiting.read(), "customer_id") == ["C1", "C1", "C3"]
    assert job.enriched.read().isEmpty()

    (customers_dir / "1.csv").write_text(CUSTOMERS_CSV)
    job.run(*map(str, input_dirs))
    accounts_location = job.accounts.location
    delete_last_commit(job.released)
    job.run(*map(str, input_dirs))
    assert job.accounts.location == accounts_location
    assert column(job.waiting.read(), "customer_id") == ["C3"]
    usage = rows(
        job.customer_usage.read(), "customer_id", "reading_date", "total_kwh_daily"
    )
    assert usage == [("C1", date(2024, 3, 1), 2.0)]


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_hold_unknown_scans_each_new_reading_once(
    warehouse, tmp_path, settings, broadcast_limit
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    job = EnergyJob(warehouse, hold_unknown=True)
    input_dirs = readings_dir, customers_dir, plans_dir = [
        tmp_path / name for name in ("r", "c", "p")
    ]
    for input_dir in input_dirs:
        input_dir.mkdir()
    (customers_dir / "1.csv").write_text(CUSTOMERS_CSV)
    (plans_dir / "1.csv").write_text(PLANS_CSV)
    lines = [
        json.dumps({"customer_id": customer_id, "kwh_reading": 1.0})
        for customer_id in ("C1", "C3", None)
    ]
    (readings_dir / "1.json").write_text("\n".join(lines))
    report = job.run(*map(str, input_dirs))[job.released.name]
    assert report.rule_counts["enriched_readings"]["checked_rows"] == 3
    # The stream also reads the two valid customers, since new customers trigger a micro-batch.
    assert report.input_rows == 3 + 2
    assert column(job.enriched.read(), "customer_id") == ["C1"]
    assert column(job.waiting.read(), "customer_id") == ["C3"]


def test_pre_aggregated_usage_matches_reference_sql(spark, either_dir):
    usage = queries.daily_usage(spark, either_dir)
    assert_matches_sql(usage, duckdb_sql.DAILY_CUSTOMER_USAGE, either_dir)


def test_meter_upsert_preserves_first_seen_timestamp(spark, warehouse):
    job = EnergyJob(warehouse)
    first_ts = utc("2024-02-01")
    second_ts = utc("2024-03-01")
    reading_schema = (
        "customer_id STRING, metername STRING, kwh_reading DOUBLE, landed_at TIMESTAMP"
    )
    for kwh, ts in [(1.0, first_ts), (None, second_ts)]:
        job.register_meters(
            create_df(
                spark, reading_schema, ("C1", "m", kwh, ts), ("C1", None, kwh, ts)
            )
        )
    assert rows(job.meters.read()) == [
        ("C1", None, first_ts, first_ts, 1.0),
        ("C1", None, second_ts, second_ts, None),
        ("C1", "m", first_ts, second_ts, None),
    ]
