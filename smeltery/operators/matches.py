"""Filtering, tiled scoring and ranking shared by word search and vector search.

A query batch has the columns ``query_id``, ``k`` (the number of matches to return), the search
input, and one ``filter_<column>`` per filtered index column. A null or missing filter matches
everything. Results have the columns ``query_id``, ``match_rank``, ``id`` and ``score``.

All batch sizes use the same code path. Queries are grouped with their candidate entries into
*cells*. Both sides of a cell are split into tiles of bounded size. Each pair of tiles is scored by
a single task, which emits only the top ``k`` matches per query.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    floor,
    isnull,
    lit,
    pmod,
    rint,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from smeltery.functions.vectors import SCORE_DECIMALS
from smeltery.operators.joins import lookup_join
from smeltery.operators.ranking import top_k_per_group
from smeltery.session import stage

TILE_ROWS = 4_096


@dataclass(frozen=True)
class Filters:
    """Index columns that must be ``equal`` to, or strictly ``above``, a query's filter value."""

    equal: tuple[str, ...] = ()
    above: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """The names of the filtered index columns."""
        return (*self.equal, *self.above)

    @property
    def query_columns(self) -> tuple[str, ...]:
        """The names of the query columns that hold the filter values."""
        return tuple(f"filter_{name}" for name in self.columns)

    def used_by(self, queries: DataFrame) -> Filters:
        """Return only the filters that have a corresponding column in ``queries``."""

        def select_used(names: tuple[str, ...]) -> tuple[str, ...]:
            return tuple(name for name in names if f"filter_{name}" in queries.columns)

        return Filters(select_used(self.equal), select_used(self.above))


NO_FILTERS = Filters()


def search_filtered(
    entries: DataFrame,
    queries: DataFrame,
    filters: Filters,
    kernel: Callable,
    tile_rows: int,
    weight: Column | int = 1,
) -> DataFrame:
    """Return the exact top-k entries per query, using a :mod:`smeltery.functions.vectors` kernel.

    Queries with the same equality filters form a cell. Entries are routed only to cells whose
    filters they satisfy, and bounds that apply to all queries are pushed down to the entries scan.
    Each row on either side counts as ``weight`` rows toward ``tile_rows``.
    """
    types = dict(entries.dtypes)
    filter_columns = {name: col(f"filter_{name}") for name in filters.columns}
    query_cell = _build_cell_key(
        [filter_columns[name].try_cast(types[name]) for name in filters.equal]
    )
    queries = stage(queries.filter("k > 0").withColumn("cell", query_cell), "queries")
    # Safe to collect: there is only one row per combination of active filters.
    filter_sets = (
        queries.groupBy(
            *(value.isNotNull().alias(name) for name, value in filter_columns.items())
        )
        .agg(
            F.max("k").alias("k"),
            *(
                array(F.min(v), F.max(v)).alias(f"filter_{name}")
                for name, v in filter_columns.items()
            ),
        )
        .collect()
    )
    for name in filters.columns:
        if filter_sets and all(row[name] for row in filter_sets):
            values = [value for row in filter_sets for value in row[f"filter_{name}"]]
            in_range = col(name).between(min(values), max(values))
            entries = entries.filter(
                in_range if name in filters.equal else col(name) > min(values)
            )

    cells = [
        _build_cell_key([when(lit(row[n]), col(n)) for n in filters.equal])
        for row in filter_sets
    ]
    routed_entries = entries.withColumn(
        "cell", explode(array_distinct(array(*cells).cast("array<bigint>")))
    )
    lower_bounds = {
        f"floor_{name}": when(
            count(filter_columns[name]) == count("*"), F.min(filter_columns[name])
        )
        for name in filters.above
    }
    sizes = compute_cell_sizes(routed_entries, queries, weight, **lower_bounds)
    candidates = lookup_join(routed_entries, sizes, "cell")
    for name, lower_bound in zip(filters.above, lower_bounds, strict=True):
        candidates = candidates.filter(
            isnull(lower_bound) | (col(name) > col(lower_bound))
        )
    cell_queries = lookup_join(queries, sizes.drop(*lower_bounds), "cell")
    scored = score_tiles(
        candidates.drop(*lower_bounds), cell_queries, filters, kernel, tile_rows
    )
    return rank_matches(scored, max((row.k or 1 for row in filter_sets), default=1))


def compute_cell_sizes(
    entries: DataFrame,
    queries: DataFrame,
    weight: Column | int = 1,
    **query_aggs: Column,
) -> DataFrame:
    """Sum the ``weight`` of the ``entries`` and of the ``queries`` in each cell that has both."""
    size = F.sum(lit(weight))
    extra_aggs = (measure.alias(name) for name, measure in query_aggs.items())
    query_sizes = queries.groupBy("cell").agg(size.alias("queries"), *extra_aggs)
    entry_sizes = entries.groupBy("cell").agg(size.alias("entries"))
    return stage(query_sizes.join(entry_sizes, "cell"), "cells")


def score_tiles(
    entries: DataFrame,
    queries: DataFrame,
    filters: Filters,
    kernel: Callable,
    tile_rows: int,
) -> DataFrame:
    """Return each query's top-k entries from every tile of its ``cell``.

    Both inputs must include the size columns from :func:`compute_cell_sizes`.
    """

    def group_by_tile(
        df: DataFrame, key: str, side: str, other_side: str
    ) -> GroupedData:
        num_tiles, num_other_tiles = (
            floor(col(size) / tile_rows) + 1 for size in (side, other_side)
        )
        tiled = df.withColumn(f"{side}_tile", pmod(xxhash64(key), num_tiles))
        other_tile_ids = explode(sequence(lit(0), num_other_tiles - 1))
        replicated = tiled.withColumn(f"{other_side}_tile", other_tile_ids)
        return replicated.drop(side, other_side).groupBy(
            "cell", "entries_tile", "queries_tile"
        )

    fields = [queries.schema["query_id"], queries.schema["k"], entries.schema["id"]]
    schema = StructType([StructField(f.name, f.dataType) for f in fields]).add(
        "score", "double"
    )
    empty_result = to_arrow_schema(schema).empty_table()
    equal = filters.equal
    above = filters.above

    def score(query_tile: pa.Table, entry_tile: pa.Table) -> pa.Table:
        batches = (
            list(kernel(query_tile, entry_tile, equal, above))
            if len(entry_tile)
            else []
        )
        return pa.Table.from_batches(batches) if batches else empty_result

    query_tiles = group_by_tile(queries, "query_id", "queries", "entries")
    entry_tiles = group_by_tile(entries, "id", "entries", "queries")
    return query_tiles.cogroup(entry_tiles).applyInArrow(score, schema)


def rank_matches(scored: DataFrame, max_k: int) -> DataFrame:
    """Return the top ``k`` rows per query, breaking ties at nine decimal places by ascending id."""
    order_by = [col("_rounded").desc(), "id"]
    rounded = scored.withColumn("_rounded", rint(col("score") * 10**SCORE_DECIMALS))
    ranked = top_k_per_group(rounded, ["query_id"], order_by, max_k, "match_rank")
    return ranked.filter("match_rank <= k").select(
        "query_id", "match_rank", "id", "score"
    )


def _build_cell_key(values: list[Column]) -> Column:
    """Hash filter values into a cell key, with null as a wildcard. Kernels recheck the values."""
    return xxhash64(lit(0), *values, *map(isnull, values))
