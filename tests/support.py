"""Helpers for building test data and comparing Spark results against DuckDB."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa

from smeltery.sources.datasets import literal_table

SEARCH_REQUEST_SCHEMA = """
    request_id BIGINT, index_name STRING, customer_id STRING, query_text STRING,
    filter_state STRING, filter_plan_name STRING, filter_kwh_above DOUBLE, num_results INT
"""
ESTIMATED_COLUMNS = {
    "unique_customers",
    "unique_products",
    "unique_brands",
    "unique_products_bought",
    "locations_sold",
    "total_customers",
    "customers",
}


def utc(iso_string):
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC)


def create_df(spark, schema, *rows):
    return literal_table(spark, rows, schema)


def records(result):
    """Return the rows of a DataFrame or Arrow table as dicts, with timestamps normalized to UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        {
            name: (
                value.replace(tzinfo=value.tzinfo or UTC).astimezone(UTC)
                if isinstance(value, datetime)
                else value
            )
            for name, value in row.items()
        }
        for row in table.to_pylist()
    ]


def rows(df, *columns):
    """Collect the rows as tuples, sorted with nulls first."""
    collected = [
        tuple(row.values()) for row in records(df.select(*columns) if columns else df)
    ]
    return sorted(collected, key=_nulls_first_key)


def column(df, name):
    return [value for (value,) in rows(df, name)]


def final_plan(df):
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def delete_last_commit(table):
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = Path(table.checkpoint.removeprefix("file:"), "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(df, sql, data_dir):
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual, expected):
    """Assert that schemas and rows match. Approximate counts have a tolerance of 20% plus 2."""
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_records(actual), _sorted_records(expected), strict=True
    ):
        for name, value in expected_row.items():
            assert _values_match(
                name, actual_row[name], value
            ), f"{name} differs:\n{actual_row}\n{expected_row}"


def _values_match(column_name, actual, expected):
    if actual is None or expected is None:
        return actual is expected
    if column_name in ESTIMATED_COLUMNS:
        return abs(actual - expected) <= 0.2 * expected + 2
    if isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
    return actual == expected


def _schema_signature(table):
    def normalize_type(data_type):
        if pa.types.is_timestamp(data_type):
            return "timestamp"
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_records(table):
    exact_fields = [f for f in table.schema if f.name not in ESTIMATED_COLUMNS]
    sort_columns = [
        f.name
        for f in sorted(
            exact_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]

    def sort_key(row):
        values = (row[name] for name in sort_columns)
        return _nulls_first_key(
            round(v, 6) if isinstance(v, float) else v for v in values
        )

    return sorted(records(table), key=sort_key)


def _nulls_first_key(values):
    return [
        (
            value is not None,
            _nulls_first_key(value) if isinstance(value, list) else value,
        )
        for value in values
    ]
