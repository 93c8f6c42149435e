"""Cosine nearest-neighbor search: exact for query batches, approximate for entire query tables.

Entries and queries each have an id and an ``embedding``; see :mod:`.matches` for the query schema.
All embeddings must be finite, nonzero vectors of the same dimension, as checked by
:func:`is_valid_embedding`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    exists,
    explode,
    forall,
    get,
    lit,
    size,
    xxhash64,
)

from smeltery.errors import InvalidInputError
from smeltery.functions import vectors
from smeltery.operators.joins import lookup_join
from smeltery.operators.matches import (
    NO_FILTERS,
    TILE_ROWS,
    Filters,
    compute_cell_sizes,
    rank_matches,
    score_tiles,
    search_filtered,
)
from smeltery.operators.ranking import top_k_per_group
from smeltery.session import stage

# Enough for the centroids of 2.7e11 entries at 256 dimensions.
_MAX_CENTROID_BYTES = 2**30


def is_valid_embedding(embedding: Column, dimension: int) -> Column:
    """Return whether an embedding has ``dimension`` finite values that are not all zero."""
    all_finite = forall(embedding, lambda x: (F.abs(x) < math.inf).eqNullSafe(True))
    return (
        (size(embedding) == dimension)
        & all_finite
        & exists(embedding, lambda x: x != 0)
    )


def search_exact(
    entries: DataFrame,
    queries: DataFrame,
    filters: Filters = NO_FILTERS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each query's exact nearest neighbors among the entries that pass its filters."""
    filters = filters.used_by(queries)
    entries = entries.select("id", "embedding", *filters.columns)
    queries = queries.select("query_id", "k", "embedding", *filters.query_columns)
    return search_filtered(
        entries, queries, filters, vectors.best_vector_pairs, tile_rows
    )


def search_approximate(
    entries: DataFrame,
    queries: DataFrame,
    k: int,
    width: float = 4,
    tile_rows: int = TILE_ROWS,
    best_pairs: Callable = vectors.best_vector_pairs,
    scored_on: Sequence[str] = ("embedding",),
) -> DataFrame:
    """Return ``k`` approximate nearest neighbors per query, using an inverted file (IVF) index.

    Of ``n`` distinct entries, ``sqrt(n)`` are sampled as centroids, and each entry is assigned to
    the cell of its nearest centroid. A query probes the ``width * log2(cells)`` nearest cells, or
    more if those might not contain ``k`` entries, so the fraction of entries scanned shrinks as the
    index grows. Cells are assigned by embedding; ``best_pairs`` scores the ``scored_on`` columns.
    """
    # Ties are broken by lowest id, so only the first k duplicates of an entry can ever match.
    columns = dict.fromkeys(["id", "embedding", *scored_on])
    hashed = entries.select(*columns, xxhash64(*scored_on).alias("hash"))
    entries = stage(top_k_per_group(hashed, ["hash"], ["id"], k, "copy"), "entries")
    queries = queries.withColumn("k", lit(k))
    centroids = _sample_centroids(entries.filter("copy = 1"))

    nearest_cell = get(_find_nearest_cells(entries, centroids, 1), 0).alias("cell")
    cell_entries = stage(entries.select("id", *scored_on, nearest_cell), "homes")
    target_probes = math.ceil(width * math.log2(max(len(centroids), 1)))
    num_probes = min(
        max(target_probes, _min_probes_for_k(cell_entries, len(centroids), k)),
        len(centroids),
    )
    probe_cells = _find_nearest_cells(queries, centroids, num_probes).alias("cell")
    routed_queries = stage(
        queries.select("query_id", "k", *scored_on, probe_cells), "probes"
    )
    probes = routed_queries.withColumn("cell", explode("cell"))

    sizes = compute_cell_sizes(cell_entries, probes)
    cell_entries = lookup_join(cell_entries, sizes, "cell")
    probes = lookup_join(probes, sizes, "cell")
    return rank_matches(
        score_tiles(cell_entries, probes, NO_FILTERS, best_pairs, tile_rows), k
    )


def _sample_centroids(distinct_entries: DataFrame) -> np.ndarray:
    """Sample ``sqrt(n)`` of the ``n`` entries by hash and return their normalized embeddings."""
    count, dimension = distinct_entries.agg(
        F.count("*"), F.max(size("embedding"))
    ).first()
    if not count:
        return np.zeros((0, 0))
    if 8 * math.isqrt(count) * dimension > _MAX_CENTROID_BYTES:
        raise InvalidInputError(
            f"the leaders of {count} entries are too large to broadcast"
        )
    sample = distinct_entries.orderBy("hash").limit(math.isqrt(count))
    centroids = vectors.to_normalized_matrix(
        sample.select("embedding").toArrow()["embedding"]
    )
    # Deduplicate centroids with the same direction, which would otherwise produce empty cells.
    return centroids[np.unique(centroids.round(4), axis=0, return_index=True)[1]]


def _find_nearest_cells(df: DataFrame, centroids: np.ndarray, count: int) -> Column:
    if not len(centroids):
        return array().cast("array<int>")
    centroids_bc = df.sparkSession.sparkContext.broadcast(centroids)

    def assign(embeddings: pa.Array) -> pa.Array:
        return vectors.matrix_to_list_array(
            vectors.find_nearest_cells(embeddings, centroids_bc.value, count)
        )

    return arrow_udf(assign, "array<int>")("embedding")


def _min_probes_for_k(cell_entries: DataFrame, num_cells: int, k: int) -> int:
    """Return the number of cells that must be probed to cover ``k`` entries in the worst case."""
    sizes = cell_entries.groupBy("cell").count().toArrow()["count"]
    num_empty_cells = num_cells - len(sizes)
    return num_empty_cells + int(np.searchsorted(np.cumsum(np.sort(sizes)), k)) + 1
