import gzip
import json
import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from smeltery.operators.aggregate import summarize
from smeltery.operators.joins import find_hot_keys, lookup_join
from smeltery.operators.quality import QualityRules
from smeltery.sources.files import stream_files, stream_json
from smeltery.streaming.evolving_csv import EvolvingCsvTable
from smeltery.streaming.progress import finish, rule_outcomes
from smeltery.streaming.sinks import (
    upsert_daily_aggregates,
    append_stream,
    merge_stream,
    replace_stream,
)
from smeltery.streaming.windows import aggregate_daily
from tests.support import column, final_plan, delete_last_commit, rows, utc


class LandingZone:
    """A landing directory for JSON files with ``key``, ``n`` and ``time`` fields."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.files = 0

    def deliver(self, *records):
        self.files += 1
        path = self.folder / f"{self.files}.json"
        path.write_text("".join(json.dumps(record) + "\n" for record in records))
        return path

    def stream(self):
        return stream_json(
            self.spark, str(self.folder), "key STRING, n INT, time TIMESTAMP"
        )


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path)


def test_append_stream_resumes_without_data_loss_or_duplicates(landing, schema):
    table = schema.table("events")

    def run_stream():
        return finish(append_stream(landing.stream(), table))[table.name]

    assert (run_stream().input_rows, table.read().count()) == (0, 0)
    landing.deliver({"n": 1}, {"n": 1})
    report = run_stream()
    assert (report.input_rows, report.batches) == (2, 1) and report.rows_per_second > 0
    os.utime(landing.deliver({"n": 2}), (0, 86_400))
    assert run_stream().input_rows == 1
    delete_last_commit(table)
    run_stream()
    assert run_stream().batches == 0
    assert column(table.read(), "n") == [1, 1, 2]


def test_detects_hot_key_present_only_in_latest_of_many_files(spark, schema, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    source = schema.table("events")
    target = schema.table("joined")
    lookup_df = spark.range(-1, 6000).selectExpr("id AS key", "id AS value")

    def run_stream():
        unread_df = source.unread_by(target)
        hot_keys = column(find_hot_keys(unread_df, "key", 32), "_hot_key")
        joined_df = lookup_join(
            source.read_stream(), lookup_df, "key", traffic=unread_df
        )
        finish(append_stream(joined_df, target))
        return hot_keys

    source.replace(spark.range(6000).selectExpr("id AS key"), maxRecordsPerFile=10)
    assert (len(source.read().inputFiles()), run_stream()) == (600, [])
    source.append(spark.range(100, numPartitions=1).selectExpr("-1L AS key"))
    assert run_stream() == [-1]
    assert (source.unread_by(target).count(), target.read().count()) == (0, 6100)


def test_stream_with_trigger_interval_stays_active(landing, schema):
    table = schema.table("events")
    query = append_stream(landing.stream(), table, every="1 second")
    try:
        for n in (1, 2):
            landing.deliver({"n": n})
            query.processAllAvailable()
        assert query.isActive
        assert column(table.read(), "n") == [1, 2]
    finally:
        query.stop()


@pytest.mark.parametrize("many_groups", [False, True])
def test_running_aggregate_counts_each_row_exactly_once(landing, schema, many_groups):
    table = schema.swap_table("totals")

    def run_stream():
        totals_df = summarize(landing.stream(), ["key"], total="sum(n)")
        finish(replace_stream(totals_df, table, many_groups=many_groups))

    for records in ([{"key": "a", "n": 1}, {"n": 5}], [{"key": "a", "n": 2}]):
        landing.deliver(*records)
        run_stream()
    delete_last_commit(table)
    run_stream()
    assert rows(table.read()) == [(None, 5), ("a", 3)]


def test_daily_upsert_rewrites_only_affected_partitions(landing, schema):
    table = schema.table("days")

    def run_stream(*events):
        if events:
            landing.deliver(*({"time": time, "n": n} for time, n in events))
        stream_df = landing.stream().selectExpr("date(time) AS day", "n")
        finish(upsert_daily_aggregates(stream_df, table, "day", sum_by_day, sum_by_day))
        return {path for path in table.read().inputFiles() if "2024-01-02" in path}

    def sum_by_day(df):
        return summarize(df, ["day"], n="sum(n)")

    unaffected_files = run_stream(("2024-01-01", 1), ("2024-01-02", 10), (None, 100))
    run_stream(("2024-01-01", 2), (None, 200))
    delete_last_commit(table)
    assert run_stream() == unaffected_files != set()
    assert rows(table.read(), "day", "n") == [
        (None, 300),
        (date(2024, 1, 1), 3),
        (date(2024, 1, 2), 10),
    ]
    assert "PartitionFilters: [isnotnull(day" in final_plan(
        table.read().filter("day > '2024'")
    )


def test_daily_upsert_retains_only_two_state_directories_per_day(landing, schema):
    table = schema.table("days")
    for n in range(1, 7):
        landing.deliver({"time": "2024-01-01", "n": n})
    stream_df = stream_files(
        landing.spark, str(landing.folder), "json", "time DATE, n INT", 1
    )

    def sum_by_day(df):
        return summarize(df, ["time"], n="sum(n)")

    report = finish(
        upsert_daily_aggregates(stream_df, table, "time", sum_by_day, sum_by_day)
    )[table.name]
    assert (report.batches, column(table.read(), "n")) == (6, [21])
    assert (
        len(
            list(
                Path(table.checkpoint.removeprefix("file:")).glob("running_totals/*/*")
            )
        )
        == 2
    )


def test_merge_stream_writes_only_for_new_keys(landing, schema):
    table = schema.swap_table("first_seen")

    def run_stream(*records):
        landing.deliver(*({"key": key, "n": n} for key, n in records))
        finish(
            merge_stream(
                landing.stream().drop("time"), table, ["key"], ["n"], last=False
            )
        )
        return set(table.read().inputFiles())

    initial_files = run_stream(("a", 1), (None, 2))
    assert run_stream(("a", 3), (None, 4)) == initial_files
    assert run_stream(("a", 5), ("b", 6)) > initial_files
    delete_last_commit(table)
    run_stream()
    assert rows(table.read()) == [(None, 2), ("a", 1), ("b", 6)]


@pytest.mark.parametrize(("last", "winner"), [(False, 1), (True, 9)])
def test_merge_result_is_independent_of_batch_boundaries_and_replays(
    landing, schema, last, winner
):
    table = schema.swap_table("current")

    def run_stream():
        finish(
            merge_stream(
                landing.stream().drop("time"), table, ["key"], ["n"], last=last
            )
        )

    for batch_values in ([5, 9], [1], [4]):
        landing.deliver(*({"key": "a", "n": n} for n in batch_values), {"n": 0})
        run_stream()
    delete_last_commit(table)
    run_stream()
    assert rows(table.read()) == [(None, 0), ("a", winner)]

    previous_location = table.location
    landing.deliver()
    run_stream()
    assert table.location == previous_location


def test_daily_windows_close_at_watermark_and_drop_late_events(landing, schema):
    table = schema.table("days")

    def run_stream(*event_times):
        landing.deliver(*({"time": time} for time in event_times))
        daily_df = aggregate_daily(
            landing.stream(), "time", "1 hour", [], events="count(*)"
        )
        query = append_stream(daily_df, table)
        finish(query)
        return rows(table.read()), query.lastProgress.stateOperators[0].numRowsTotal

    pre_epoch_day = utc("1969-12-31")
    jan_1 = utc("2024-01-01")
    jan_2 = utc("2024-01-02")
    closed_windows, _ = run_stream(
        "1969-12-31T23:00:00Z", "2024-01-01T10:00:00Z", "2024-01-02T00:59:59Z", None
    )
    assert closed_windows == [(pre_epoch_day, 1)]
    closed_windows, _ = run_stream("2024-01-01T00:00:00Z", "2024-01-02T01:00:00Z")
    assert closed_windows == [(pre_epoch_day, 1), (jan_1, 2)]
    closed_windows, state_row_count = run_stream(
        "2024-01-01T23:59:59Z", "1969-12-31T23:00:00Z", "2024-01-05T00:00:00Z"
    )
    assert (closed_windows, state_row_count) == (
        [(pre_epoch_day, 1), (jan_1, 2), (jan_2, 2)],
        1,
    )


def test_stream_reports_quality_rule_failure_counts(spark, landing, schema):
    landing.deliver({"key": "a", "n": 1}, {"key": "b"}, {"n": -1})
    rules = QualityRules("events", {"has_key": "key IS NOT NULL", "positive": "n > 0"})
    reports = finish(
        append_stream(rules.keep_valid(landing.stream()), schema.table("events"))
    )
    assert rows(rule_outcomes(spark, reports.values())) == [
        ("events", "has_key", 3, 1, 1),
        ("events", "positive", 3, 2, 1),
    ]


def test_query_failure_stops_other_queries(landing, schema):
    landing.deliver({"n": 0})
    healthy_query = append_stream(
        landing.stream(), schema.table("good"), every="1 second"
    )
    failing_query = append_stream(
        landing.stream().selectExpr("1 / n AS x"), schema.table("bad")
    )
    with pytest.raises(StreamingQueryException):
        finish(failing_query, healthy_query)
    assert not healthy_query.isActive


def test_csv_schema_evolution_matches_columns_by_name_and_widens_types(
    schema, tmp_path
):
    csv_table = EvolvingCsvTable(schema.table("lines"), {"code": "string"})

    def load_files(files):
        for name, content in files.items():
            (tmp_path / name).write_bytes(content)
        finish(csv_table.load(str(tmp_path)))
        return csv_table.read()

    initial_df = load_files(
        {"a [1].csv": b"id,code,fee,day,late\n1,007,2,2024-01-31,\n", "empty.csv": b""}
    )
    assert initial_df.dtypes[:4] == [
        ("id", "int"),
        ("code", "string"),
        ("fee", "int"),
        ("day", "date"),
    ]
    assert "late" not in initial_df.columns

    load_files(
        {
            "b.csv": '\N{BOM}late,FEE,note,id\r\ntrue,0.5,"x,\r\n""y""",2\r\n'.encode(),
            "c.csv.gz": gzip.compress(b"day,id\nsoon,3\n"),
        }
    )
    delete_last_commit(csv_table.table)
    csv_table.table.unregister()
    evolved_df = load_files({})
    assert rows(evolved_df, "id", "code", "fee", "day", "late", "rescued_data") == [
        (1, "007", 2.0, date(2024, 1, 31), None, None),
        (2, None, 0.5, None, True, None),
        (3, None, None, None, None, '{"day":"soon"}'),
    ]
    assert evolved_df.filter("id = 2").first().note.splitlines() == ["x,", '"y"']
    assert evolved_df.filter("id = 3").first().source_file.endswith("c.csv.gz")


@pytest.mark.parametrize("position", [0, 2500])
def test_malformed_value_is_rescued_regardless_of_row_position(
    schema, tmp_path, position
):
    values = ["1.5"] * 3000
    values[position] = "12F"
    (tmp_path / "a.csv").write_text("\n".join(["fee", *values]))
    csv_table = EvolvingCsvTable(schema.table("lines"))
    finish(csv_table.load(str(tmp_path)))
    assert rows(csv_table.read().groupBy("fee", "rescued_data").count()) == [
        (None, '{"fee":"12F"}', 1),
        (1.5, None, 2999),
    ]


def test_existing_files_remain_readable_after_column_type_widens_twice(
    schema, tmp_path
):
    csv_table = EvolvingCsvTable(schema.table("lines"))
    for value in ("1", "9007199254740993", "1.5"):
        (tmp_path / f"{value}.csv").write_text(f"n\n{value}\n")
        finish(csv_table.load(str(tmp_path)))
    assert column(csv_table.read(), "n") == [1, 1.5, 9007199254740993]
