"""Aggregation helpers for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr


def summarize(
    df: DataFrame, keys: Sequence[str | Column], /, **measures: str
) -> DataFrame:
    """Group by ``keys`` and compute named SQL aggregates. With no keys, return a single row.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    return df.groupBy(*keys).agg(
        *(expr(sql).alias(name) for name, sql in measures.items())
    )


def approx_distinct_count(text_column: str) -> str:
    """Return a SQL aggregate that estimates the distinct non-null count of a string column.

    The error is about 2%. The HyperLogLog sketch takes a few bytes for a small group and never
    more than 4 KB.
    """
    # Prefix the values because the sketch ignores empty strings.
    return f"hll_sketch_estimate(hll_sketch_agg('-' || {text_column}))"


def facet_counts(
    df: DataFrame, facet_columns: Sequence[str], selection: Column
) -> DataFrame:
    """Count the total ``rows`` and the ``selected`` rows for each value of a dashboard facet."""
    return df.groupBy(*facet_columns).agg(
        count("*").alias("rows"), count_if(selection).alias("selected")
    )


def get_rows_with_max(df: DataFrame, column: str) -> DataFrame:
    """Return all rows tied for the maximum value of ``column``."""
    return df.filter(col(column) == df.agg(F.max(column)).scalar())
