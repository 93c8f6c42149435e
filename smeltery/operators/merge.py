"""Key-based merge operations: deduplication, upserts, SCD Type 2 and change data feeds."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    max_by,
    min_by,
    raise_error,
    struct,
    to_json,
    when,
    xxhash64,
)

from smeltery.errors import InvalidInputError
from smeltery.operators.columns import with_column_evaluated_once

KEY_CONFLICT_MESSAGE = "the source has different rows for the key"


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    *,
    last: bool = False,
) -> DataFrame:
    """Keep the first (or ``last``) row per key by ``order_by``. Null is treated as a regular key.

    This uses an aggregation, so each task shuffles only one row for a hot key.
    """
    agg_fn = max_by if last else min_by
    value_columns = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(struct(*value_columns), struct(*order_by)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*df.columns)


def require_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop exact duplicates and fail the job if different rows share a fully non-null key.

    The check is part of the query plan and needs no extra pass over the data. The error message
    starts with ``KEY_CONFLICT_MESSAGE``.
    """
    row = struct(*df.columns)
    groups = df.groupBy(*keys, when(~_all_keys_not_null(keys), row))
    min_max_rows = groups.agg(F.min(row).alias("_least"), F.max(row).alias("_greatest"))
    conflict_error = raise_error(
        concat(lit(f"{KEY_CONFLICT_MESSAGE} "), to_json(struct(*keys)))
    )
    validated_row = when(col("_least") == col("_greatest"), col("_least")).otherwise(
        conflict_error
    )
    return with_column_evaluated_once(min_max_rows, "_row", validated_row).select(
        "_row.*"
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert ``source``, which must have one row per key, into ``target``.

    Matched rows take ``update_columns`` (all by default) from the source, including nulls.
    Unmatched source rows are inserted and unmatched target rows are kept. Keys that contain a null
    never match.
    """
    columns_to_update = set(
        target.columns if update_columns is None else update_columns
    )
    if unknown_columns := columns_to_update - set(target.columns):
        raise InvalidInputError(f"the target has no columns {sorted(unknown_columns)}")
    prefer_new = coalesce("new", "old")
    prefer_old = coalesce("old", "new")
    return _join_snapshots(target, source.select(*target.columns), keys).select(
        *(
            (prefer_new if name in columns_to_update else prefer_old)[name].alias(name)
            for name in target.columns
        )
    )


def open_scd2_versions(source: DataFrame, effective_start: Column) -> DataFrame:
    """Add SCD Type 2 columns that mark each row as current from ``effective_start``."""
    return source.withColumns(
        {
            "effective_start_date": effective_start,
            "effective_end_date": lit(None).cast("timestamp"),
            "is_current": lit(True),
        }
    )


def merge_scd2_versions(
    history: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Merge the result of :func:`open_scd2_versions` into a Type 2 slowly changing dimension.

    If any of ``compare_columns`` changed, the current version is closed and the new version is
    inserted in the same pass. New keys are inserted as current versions. Already closed versions
    bypass the join and are never modified.
    """
    old, new = col("old"), col("new")
    changed = old.isNotNull() & new.isNotNull() & _any_column_changed(compare_columns)
    closed = old.withField("effective_end_date", new["effective_start_date"]).withField(
        "is_current", lit(False)
    )
    versions = array(
        when(changed, closed).otherwise(old), when(changed | old.isNull(), new)
    )
    joined = _join_snapshots(
        history.filter("is_current"), updates.select(*history.columns), keys
    )
    return history.filter("NOT is_current").unionByName(
        _explode_non_null_rows(joined, versions)
    )


def compute_change_feed(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the change data feed between two snapshots that each have one row per key.

    ``change_type`` is insert, delete, or an update_preimage and update_postimage pair.
    """

    def build_image(
        side: str, other_side: str, unmatched_type: str, matched_type: str
    ) -> Column:
        change_type = when(col(other_side).isNull(), unmatched_type).otherwise(
            matched_type
        )
        return col(side).withField("change_type", change_type)

    images = array(
        build_image("old", "new", "delete", "update_preimage"),
        build_image("new", "old", "insert", "update_postimage"),
    )
    joined = _join_snapshots(old, new.select(*old.columns), keys)
    return _explode_non_null_rows(
        joined.filter(~col("old").eqNullSafe(col("new"))), images
    )


def _join_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join two snapshots into ``old`` and ``new`` structs, null for a missing side."""

    def prepare_side(df: DataFrame, side: str) -> DataFrame:
        # Keys that contain a null never match, so salt them to avoid skewing a single task.
        salt = when(_all_keys_not_null(keys), lit(0)).otherwise(xxhash64(*df.columns))
        return df.select(*keys, salt.alias("_spread"), struct(*df.columns).alias(side))

    joined = prepare_side(old, "old").join(
        prepare_side(new, "new"), [*keys, "_spread"], "full"
    )
    return joined.select("old", "new")


def _explode_non_null_rows(df: DataFrame, rows: Column) -> DataFrame:
    return (
        df.select(explode(rows).alias("row")).filter("row IS NOT NULL").select("row.*")
    )


def _all_keys_not_null(keys: Sequence[str]) -> Column:
    return reduce(operator.and_, (col(key).isNotNull() for key in keys))


def _any_column_changed(columns: Sequence[str]) -> Column:
    unchanged = (col("old")[name].eqNullSafe(col("new")[name]) for name in columns)
    return ~reduce(operator.and_, unchanged)
