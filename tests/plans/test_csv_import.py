"""Tests for CSV imports, using Python's CSV reader as the reference."""

import csv
import io
import os
import re
from collections import Counter
from pathlib import Path

import pytest

from smeltery.errors import InvalidInputError
from smeltery.plans.csv_import import queries
from smeltery.plans.csv_import.lake import (
    import_files,
    load_tables,
    read_imported_records,
)
from tests.support import create_df, records, rows, run_sql

FILE_SCHEMA = "file_id BIGINT, file_name STRING, file_text STRING"


def parsed_files(data_dir):
    """Yield (file ID, table name, records, table column count) for each file, ordered by ID."""
    csv.field_size_limit(10**7)
    column_counts = {}
    for file in records(run_sql("SELECT * FROM csv_files ORDER BY file_id", data_dir)):
        buffer = io.StringIO(file["file_text"].removeprefix("\N{BOM}"), newline="")
        table = file["file_name"].rsplit(".", 1)[0]
        csv_records = list(filter(None, csv.reader(buffer)))
        if csv_records:
            column_counts.setdefault(table, len(csv_records[0]))
        yield file["file_id"], table, csv_records, column_counts.get(table)


def test_lake_tables_contain_all_valid_records(spark, either_dir):
    loaded = rows(queries.directory_load(spark, either_dir))
    assert Counter(
        (table, file_id, *fields) for table, file_id, fields in loaded
    ) == Counter(
        (table, file_id, *(field or None for field in record))
        for file_id, table, csv_records, num_columns in parsed_files(either_dir)
        for record in csv_records[1:]
        if len(record) == num_columns
    )


def test_import_report_includes_every_file(spark, either_dir):
    expected = []
    for file_id, table, csv_records, num_columns in parsed_files(either_dir):
        bad_record_nos = [
            i
            for i, record in enumerate(csv_records[1:], 1)
            if len(record) != num_columns
        ]
        status = "SUCCESS" if csv_records else "FAILED"
        loaded_count = len(csv_records[1:]) - len(bad_record_nos)
        expected.append(
            (
                file_id,
                table,
                status,
                loaded_count,
                len(bad_record_nos),
                bad_record_nos,
                not csv_records,
            )
        )
    report = rows(queries.import_report(spark, either_dir))
    assert [(*row[:-1], bool(row[-1])) for row in report] == expected


def test_table_write_failure_marks_all_its_files_failed(spark, schema):
    corrupt_table_dir = Path(schema.table("t").path.removeprefix("file:"))
    corrupt_table_dir.mkdir()
    (corrupt_table_dir / "part-0.parquet").write_text("not Parquet")
    files = create_df(
        spark,
        FILE_SCHEMA,
        (1, "t.csv", "a\n1"),
        (2, "t.csv", "a\n2"),
        (3, "u.csv", "a\n1"),
    )
    report = import_files(files, schema).report()
    assert rows(report, "file_id", "status") == [
        (1, "FAILED"),
        (2, "FAILED"),
        (3, "SUCCESS"),
    ]


def test_load_tables_raises_when_no_file_has_a_header(spark, schema):
    with pytest.raises(InvalidInputError):
        load_tables(create_df(spark, FILE_SCHEMA, (1, "a.csv", "\r\n")), schema)
