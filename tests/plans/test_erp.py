import pytest

from smeltery.plans.erp import queries
from smeltery.plans.erp.snapshots import SnapshotLog
from smeltery.sources.files import read_csv, replace_parquet
from tests.support import create_df, records, rows, run_sql, utc

SCHEMA = "id BIGINT, note STRING"
ROWS = [(1, 'a,"b"\n'), (2, " NA "), (900, "c\\")]


def test_snapshot_log_is_applied_incrementally(spark, schema):
    weeks = [utc("2015-06-01"), utc("2015-06-08"), utc("2015-06-15")]
    snapshots = [(1, note, week) for note, week in zip("aba", weeks, strict=True)]
    history = schema.swap_table("history")
    for num_snapshots in (2, 3, 3):
        log = SnapshotLog(
            create_df(spark, f"{SCHEMA}, at TIMESTAMP", *snapshots[:num_snapshots]),
            ["id"],
            "at",
        )
        log.record_history(history, ["note"])
    assert rows(
        history.read(), "effective_start_date", "effective_end_date", "note"
    ) == [
        (weeks[0], weeks[1], "a"),
        (weeks[1], weeks[2], "b"),
        (weeks[2], None, "a"),
    ]


def test_table_profile_matches_stored_tables(spark, data_dir):
    profiles = records(queries.table_profile(spark, data_dir))
    assert [profile["table_name"] for profile in profiles] == list(queries.RAW_DATASETS)
    for profile in profiles:
        table = run_sql(f"SELECT * FROM {profile['table_name']}", data_dir)
        assert (profile["row_count"], profile["column_names"]) == (
            len(table),
            table.column_names,
        )
        assert profile["file_count"] > 0 and profile["size_bytes"] > 0
