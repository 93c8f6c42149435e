"""Table maintenance: upserts, SCD Type 2 merges, copies and column backfills."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from smeltery.errors import SPARK_FAILURES, InvalidInputError, format_error
from smeltery.operators import merge
from smeltery.storage.tables import SwapTable, Table


def upsert_table(
    table: SwapTable,
    source_df: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str] | None = None,
) -> None:
    """Upsert ``source_df`` into ``table``, creating the table on the first load.

    A source with conflicting rows for the same key is rejected, leaving the table unchanged.
    """
    result_df = merge.require_unique_keys(source_df, keys)
    if table.exists():
        result_df = merge.upsert(table.read(), result_df, keys, update_columns)
    _write_merged(table, result_df)


def merge_history(
    table: SwapTable,
    source_df: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
    effective_from: Column,
) -> None:
    """Merge ``source_df`` into an SCD2 table as of ``effective_from``, creating it if needed."""
    versions_df = merge.open_scd2_versions(
        merge.require_unique_keys(source_df, keys), effective_from
    )
    if table.exists():
        versions_df = merge.merge_scd2_versions(
            table.read(), versions_df, keys, compare_columns
        )
    _write_merged(table, versions_df)


def copy_table(
    source: Table, target: Table, new_columns: Mapping[str, Column] | None = None
) -> None:
    """Snapshot ``source`` into ``target``, computing any ``new_columns`` in the same pass."""
    target.replace(source.read().withColumns(dict(new_columns or {})))


def backfill_columns(table: SwapTable, new_columns: Mapping[str, Column]) -> None:
    """Add columns to a table and backfill them for all existing rows."""
    copy_table(table, table, new_columns)


def _write_merged(table: SwapTable, merged_df: DataFrame) -> None:
    try:
        table.replace(merged_df)
    except SPARK_FAILURES as error:
        if merge.KEY_CONFLICT_MESSAGE in str(error):
            raise InvalidInputError(format_error(error)) from error
        raise
