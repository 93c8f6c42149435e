"""Column helpers for audit metadata, schema conformance and single evaluation of expressions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, current_timestamp, explode, lit
from pyspark.sql.types import StructField, StructType

from smeltery.functions.text import quote_name


def with_audit_timestamps(
    df: DataFrame, *names: str, timestamp: datetime | None = None
) -> DataFrame:
    """Add audit columns set to ``timestamp``, defaulting to the time of the run or micro-batch."""
    audit_time = current_timestamp() if timestamp is None else lit(timestamp)
    return df.withColumns(dict.fromkeys(names, audit_time))


def with_source_file(df: DataFrame, name: str) -> DataFrame:
    """Add the path of the file that each row was read from."""
    return df.withColumn(name, col("_metadata.file_path"))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match ``schema``, filling missing columns with null."""
    source_columns = {name.lower(): quote_name(name) for name in df.columns}

    def build_cast_expr(field: StructField) -> str:
        value = source_columns.get(field.name.lower(), "NULL")
        return f"CAST({value} AS {field.dataType.simpleString()}) AS {quote_name(field.name)}"

    return df.selectExpr(*map(build_cast_expr, schema))


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, even if later filters reference it.

    Catalyst pushes a filter below a projection by inlining the projected expression into each
    predicate. Wrapping the expression in a generator blocks this predicate pushdown.
    """
    return df.withColumn(name, explode(array(value)))
