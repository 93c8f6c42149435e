"""NumPy kernels that run inside Spark tasks, on one Arrow batch at a time.

This module is pickled by value, so executors do not need the package installed. It must
therefore not import anything else from the package.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCORE_DECIMALS = 9
SLOTS_PER_WORD = 4
SKETCH_BUCKETS = 2**22

# Weight of a word found in every document; positive so a text of only such words has a nonzero vector.
_MIN_WEIGHT = 0.1
_SCORES_PER_BATCH = 1_000_000
_VALUES_PER_BATCH = 250_000
_MATRIX_SIDE = 4_096
# For words shared by at least this fraction of pairs, a dense matrix product is faster than a sparse one.
_COMMON_PAIR_FRACTION = 0.001
# Exceeds the combined error between two cosine scores from float32 and rounding to SCORE_DECIMALS.
_SCREENING_MARGIN = 1e-6
_GROUPS_PER_MATCH = 8


def to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack nonzero vectors of equal dimension into a matrix with L2-normalized rows."""
    matrix = np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def matrix_to_list_array(
    matrix: np.ndarray, missing: np.ndarray | None = None
) -> pa.ListArray:
    """Convert matrix rows to a list array, inserting a null wherever ``missing`` is true."""
    missing = np.zeros(len(matrix), bool) if missing is None else missing
    offsets = np.concatenate([[0], np.cumsum(~missing)]) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=pa.array(missing))


def estimate_document_frequency(
    words: Sequence[str], buckets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Estimate each word's document frequency from the non-empty buckets of a count-min sketch."""
    digests = np.frombuffer(
        b"".join(hashlib.md5(w.encode()).digest()[:8] for w in words), ">u4"
    )
    word_buckets = digests.reshape(-1, 2) % SKETCH_BUCKETS
    indices = np.minimum(
        np.searchsorted(buckets, word_buckets.astype(buckets.dtype)), len(buckets) - 1
    )
    return np.where(buckets[indices] == word_buckets, counts[indices], 0).min(axis=1)


def compute_rarity_weights(
    doc_fractions: np.ndarray, min_doc_fraction: float
) -> np.ndarray:
    """Compute IDF-style weights, down-weighting words rarer than ``min_doc_fraction``."""
    clipped = np.maximum(doc_fractions, min_doc_fraction)
    return np.sqrt(doc_fractions / clipped) * (_MIN_WEIGHT - np.log(clipped))


def iter_word_batches(words: pa.ListArray, dimension: int) -> Iterator[pa.ListArray]:
    """Split word lists into batches that :func:`embed_words` can process in a few megabytes each."""
    row_sizes = dimension + SLOTS_PER_WORD * np.asarray(
        pc.list_value_length(words), np.int64
    )
    return (words[batch] for batch in _slice_by_size(row_sizes, _VALUES_PER_BATCH))


def embed_words(
    words: pa.ListArray,
    sketch: tuple[np.ndarray, np.ndarray],
    num_fitted_docs: int,
    min_doc_fraction: float,
    dimension: int,
    projection: np.ndarray | None,
) -> pa.ListArray:
    """Embed word lists as unit vectors, returning null for lists with no word in the sketch.

    Uses signed feature hashing: each word adds its weight to one slot in each quarter of the vector.
    If ``projection`` is given, vectors are centered on its first row and projected onto the others.
    If ``num_fitted_docs`` is 0, every word is treated as known and has weight 1.
    """
    tokens = pc.dictionary_encode(pc.list_flatten(words))
    vocabulary = tokens.dictionary
    token_ids = np.asarray(tokens.indices)
    doc_freqs = weights = np.ones(len(vocabulary))
    if num_fitted_docs:
        doc_freqs = estimate_document_frequency(vocabulary.to_pylist(), *sketch)
        weights = compute_rarity_weights(
            np.clip(doc_freqs, 1, num_fitted_docs) / num_fitted_docs, min_doc_fraction
        )
    digests = (
        hashlib.blake2b(word.encode(), digest_size=8) for word in vocabulary.to_pylist()
    )
    hashes = np.frombuffer(b"".join(d.digest() for d in digests), "<u2").reshape(
        -1, SLOTS_PER_WORD
    )
    segment_size = dimension // SLOTS_PER_WORD
    slots = (hashes >> 1) % segment_size + np.arange(SLOTS_PER_WORD) * segment_size
    signed_weights = np.where(hashes & 1, 1.0, -1.0) * weights[:, None]

    lengths = np.asarray(pc.list_value_length(words))
    num_docs = np.count_nonzero(lengths)
    doc_indices = np.repeat(np.arange(num_docs), lengths[lengths > 0])
    flat_indices = doc_indices[:, None] * dimension + slots[token_ids]
    sums = np.bincount(
        flat_indices.ravel(), signed_weights[token_ids].ravel(), num_docs * dimension
    )
    matrix = _normalize_rows(sums.reshape(num_docs, dimension))
    if projection is not None:
        # Unlike a matrix product, einsum gives identical texts bitwise-identical vectors.
        matrix = _normalize_rows(
            np.einsum("td,sd->ts", matrix - projection[0], projection[1:])
        )
    missing = lengths == 0
    has_known_word = np.bincount(doc_indices, doc_freqs[token_ids], num_docs) > 0
    missing[lengths > 0] = ~has_known_word
    return matrix_to_list_array(matrix[has_known_word].astype(np.float32), missing)


def embed_texts(
    texts: pa.Array, model: Callable[[list[str]], np.ndarray], chunk_size: int
) -> pa.ListArray:
    """Embed texts as unit vectors, returning null for null text or a zero or non-finite embedding.

    Long texts are chunked, at word boundaries if possible, and chunk embeddings are weighted by length.
    """
    encoded = pc.dictionary_encode(texts)
    if not len(encoded.dictionary):
        return pa.nulls(len(texts), pa.list_(pa.float32()))
    chunk_pattern = re.compile(rf"(?s).{{1,{chunk_size}}}(?!\S)|.{{{chunk_size}}}")
    chunks_by_text = [
        chunk_pattern.findall(text) for text in encoded.dictionary.to_pylist()
    ]
    chunks = list(chain.from_iterable(chunks_by_text))
    weighted = np.asarray(model(chunks), dtype=np.float64) * [
        [len(chunk)] for chunk in chunks
    ]
    matrix = np.add.reduceat(weighted, np.cumsum([0, *map(len, chunks_by_text[:-1])]))
    norms = np.linalg.norm(matrix, axis=1)
    is_valid = np.isfinite(norms) & (norms > 0)
    normalized = matrix[is_valid] / norms[is_valid, None]
    return matrix_to_list_array(normalized.astype(np.float32), missing=~is_valid).take(
        encoded.indices
    )


def compute_second_moments(batches: Iterable[pa.Array]) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of ``[1, *vector]`` over a partition, keyed by flat ``position``."""
    sums = None
    for batch in batches:
        augmented = np.insert(to_normalized_matrix(batch), 0, 1, axis=1)
        sums = augmented.T @ augmented + (0 if sums is None else sums)
    if sums is not None:
        yield pa.record_batch({"position": np.arange(sums.size), "value": sums.ravel()})


def find_nearest_cells(vectors: pa.Array, centroids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each vector's ``k`` nearest centroids, nearest first."""
    matrix = to_normalized_matrix(vectors)
    block_size = max(1, _SCORES_PER_BATCH // len(centroids))
    blocks = []
    for start in range(0, len(matrix), block_size):
        distances = -(matrix[start : start + block_size] @ centroids.T)
        nearest = np.argpartition(distances, k - 1, axis=1)[:, :k]
        order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
        blocks.append(np.take_along_axis(nearest, order, axis=1))
    return np.concatenate(blocks).astype(np.int32)


def best_vector_pairs(
    queries: pa.Table, entries: pa.Table, equal: Sequence[str], above: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top-k entries by ``embedding`` cosine similarity, after filtering."""
    entries = entries.sort_by("id")
    entry_matrix = to_normalized_matrix(entries["embedding"])
    pairs_per_batch = max(1, _VALUES_PER_BATCH // entry_matrix.shape[1])
    for query_block in _iter_query_blocks(queries, entries):
        query_matrix = to_normalized_matrix(query_block["embedding"])
        scores = _mask_filtered_scores(
            query_matrix @ entry_matrix.T, query_block, entries, equal, above
        )
        rows, columns = _select_top_k_columns(scores, pc.max(query_block["k"]).as_py())
        exact_scores = np.empty(len(rows))
        for batch in _slice_by_count(len(rows), pairs_per_batch):
            # Unlike a matrix product, this gives identical vectors bitwise-identical scores.
            exact_scores[batch] = (
                query_matrix[rows[batch]] * entry_matrix[columns[batch]]
            ).sum(axis=1)
        yield from _build_match_batches(
            query_block, rows, entries["id"].take(columns), exact_scores
        )


def best_word_pairs(
    queries: pa.Table, entries: pa.Table, equal: Sequence[str], above: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top-k ids by cosine similarity of the term counts in ``words``.

    Entries must pass the filters and score above 0. Exact dot products are computed for all pairs,
    but only candidates near or above the query's current k-th score are rescored in float64 and ranked.
    """
    if not queries.num_rows:
        return
    entries = entries.sort_by("id")
    encoded_ids = pc.dictionary_encode(entries["id"].combine_chunks(), "encode")
    id_codes = np.asarray(encoded_ids.indices)
    k_values = np.asarray(queries["k"])
    [query_sq_norms], [entry_sq_norms] = (
        _to_float_row(t["squared_norm"]) for t in (queries, entries)
    )
    query_norms = np.sqrt(query_sq_norms)
    inv_entry_norms = 1 / np.sqrt(np.maximum(entry_sq_norms, 1))
    kth_scores = np.zeros(queries.num_rows)
    top_k_by_block = {}
    for query_slice, entry_slice, dots in _iter_word_dot_products(queries, entries):
        scaled = dots * inv_entry_norms[entry_slice].astype(dots.dtype)
        scaled = _mask_filtered_scores(
            scaled, queries[query_slice], entries[entry_slice], equal, above
        )
        thresholds = kth_scores[query_slice] * query_norms[query_slice]
        if len(unfilled_rows := np.flatnonzero(thresholds == 0)):
            thresholds[unfilled_rows] = _top_k_lower_bound(
                scaled[unfilled_rows],
                id_codes[entry_slice],
                k_values[query_slice].max(),
            )
        thresholds = np.maximum(
            thresholds - _SCREENING_MARGIN * query_norms[query_slice],
            inv_entry_norms[entry_slice].min() / 2,
        )
        flat_indices = np.flatnonzero(scaled >= thresholds.astype(dots.dtype)[:, None])
        rows = flat_indices // dots.shape[1] + query_slice.start
        columns = flat_indices % dots.shape[1] + entry_slice.start
        scores = dots.ravel()[flat_indices] / np.sqrt(
            query_sq_norms[rows] * entry_sq_norms[columns]
        )
        candidates = rows, id_codes[columns], scores
        if query_slice.start in top_k_by_block:
            candidates = map(
                np.concatenate,
                zip(top_k_by_block[query_slice.start], candidates, strict=True),
            )
        rows, match_codes, scores, ranks = _select_top_k_ids(*candidates, k_values)
        top_k_by_block[query_slice.start] = rows, match_codes, scores
        is_kth = ranks == k_values[rows]
        kth_scores[rows[is_kth]] = scores[is_kth]
    for rows, match_codes, scores in top_k_by_block.values():
        yield from _build_match_batches(
            queries, rows, encoded_ids.dictionary.take(match_codes), scores
        )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize rows. Hashed weights can cancel out, so zero rows become the first basis vector."""
    matrix[~matrix.any(axis=1), 0] = 1
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``. Oversized items get their own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop_at_limit = np.searchsorted(
            ends, ends[start] - sizes[start] + limit, "right"
        )
        stop = max(int(stop_at_limit), start + 1)
        yield slice(start, stop)
        start = stop


def _iter_query_blocks(queries: pa.Table, entries: pa.Table) -> Iterator[pa.Table]:
    block_size = max(1, _SCORES_PER_BATCH // entries.num_rows)
    return (
        queries.slice(start, block_size)
        for start in range(0, queries.num_rows, block_size)
    )


def _slice_by_count(count: int, batch_size: int) -> list[slice]:
    return [
        slice(start, min(start + batch_size, count))
        for start in range(0, count, batch_size)
    ]


def _iter_word_dot_products(
    queries: pa.Table, entries: pa.Table
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield exact dot products of word counts for each pair of query and entry blocks.

    Common words use a dense matrix product. Rare words are added only to the pairs that share them.
    """
    vocabulary = pc.unique(pc.list_flatten(queries["words"]))
    encoded_words = [
        _to_vocabulary_indices(table["words"], vocabulary)
        for table in (queries, entries)
    ]
    query_counts, entry_counts = (
        np.bincount(docs.values, minlength=len(vocabulary) + 1)
        for docs in encoded_words
    )
    pair_fractions = query_counts * entry_counts / (queries.num_rows * entries.num_rows)
    top_words = np.argsort(-pair_fractions)[:_MATRIX_SIDE]
    common_words = top_words[pair_fractions[top_words] >= _COMMON_PAIR_FRACTION]
    word_to_column = np.full(len(pair_fractions), -1)
    word_to_column[common_words] = np.arange(len(common_words))
    # float32 is exact for integers up to 2**24, and a dot product is at most the product of the norms.
    fits_float32 = (
        np.prod(
            [_to_float_row(table["squared_norm"]).max() for table in (queries, entries)]
        )
        < 2**48
    )
    dtype = np.float32 if fits_float32 else np.float64

    def count_words(docs: pa.ListArray) -> tuple[tuple, tuple]:
        """Return common-word counts by flat matrix index, and rare-word counts sorted by word."""
        words = np.asarray(docs.flatten(), np.int64)
        keys = words * len(docs) + np.repeat(np.arange(len(docs)), docs.value_lengths())
        keys, counts = np.unique(keys[pair_fractions[words] > 0], return_counts=True)
        (words, rows), counts = np.divmod(keys, len(docs)), counts.astype(dtype)
        flat_indices = (rows * len(common_words) + word_to_column[words]).astype(
            np.int32
        )
        is_rare = word_to_column[words] < 0
        return (len(docs), flat_indices[~is_rare], counts[~is_rare]), (
            words[is_rare],
            rows[is_rare],
            counts[is_rare],
        )

    def to_dense_matrix(
        num_docs: int, flat_indices: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        dense = np.zeros(num_docs * len(common_words), dtype)
        dense[flat_indices] = counts
        return dense.reshape(num_docs, len(common_words))

    entry_block_size = min(
        entries.num_rows, _MATRIX_SIDE, _SCORES_PER_BATCH // max(len(common_words), 1)
    )
    query_block_size = min(
        _MATRIX_SIDE, _SCORES_PER_BATCH // max(entry_block_size, len(common_words))
    )
    query_blocks = [
        (query_slice, *count_words(encoded_words[0][query_slice]))
        for query_slice in _slice_by_count(queries.num_rows, query_block_size)
    ]
    for entry_slice in _slice_by_count(entries.num_rows, entry_block_size):
        entry_common, entry_rare = count_words(encoded_words[1][entry_slice])
        entry_matrix = to_dense_matrix(*entry_common)
        for query_slice, query_common, query_rare in query_blocks:
            dots = to_dense_matrix(*query_common) @ entry_matrix.T
            _add_shared_word_products(dots, query_rare, entry_rare)
            yield query_slice, entry_slice, dots


def _to_vocabulary_indices(
    word_lists: pa.ChunkedArray, vocabulary: pa.Array
) -> pa.ListArray:
    """Map words to their ``vocabulary`` index, or to ``len(vocabulary)`` if out of vocabulary."""
    indices = pc.index_in(pc.list_flatten(word_lists), vocabulary).fill_null(
        len(vocabulary)
    )
    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(word_lists))])
    return pa.ListArray.from_arrays(offsets, indices.combine_chunks())


def _add_shared_word_products(
    dots: np.ndarray, query_terms: tuple, entry_terms: tuple
) -> None:
    """Add count products of shared words to ``dots`` in place. Inputs are (words, rows, counts)."""
    (query_words, rows, query_counts), (entry_words, columns, entry_counts) = (
        query_terms,
        entry_terms,
    )
    starts = np.searchsorted(entry_words, query_words)
    match_counts = np.searchsorted(entry_words, query_words, "right") - starts
    for batch in _slice_by_size(match_counts, _VALUES_PER_BATCH):
        query_indices = np.repeat(
            np.arange(batch.start, batch.stop), match_counts[batch]
        )
        offsets = starts[batch] - np.cumsum(match_counts[batch]) + match_counts[batch]
        entry_indices = np.repeat(offsets, match_counts[batch]) + np.arange(
            len(query_indices)
        )
        flat_indices = rows[query_indices] * dots.shape[1] + columns[entry_indices]
        np.add.at(
            dots.ravel(),
            flat_indices,
            query_counts[query_indices] * entry_counts[entry_indices],
        )


def _top_k_lower_bound(
    scores: np.ndarray, sorted_ids: np.ndarray, k: int
) -> np.ndarray:
    """Return a lower bound on each row's k-th best score over distinct ids.

    The ids are split into disjoint groups, and the bound is the k-th largest group maximum.
    """
    group_size = max(1, len(sorted_ids) // (int(k) * _GROUPS_PER_MATCH))
    group_starts = np.unique(np.searchsorted(sorted_ids, sorted_ids[::group_size]))
    if len(group_starts) < k:
        return np.zeros(len(scores))
    return np.partition(np.maximum.reduceat(scores, group_starts, axis=1), -k, axis=1)[
        :, -k
    ]


def _select_top_k_ids(
    rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k_values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each row's top-k distinct ids with their best scores and ranks; ties break by lowest id."""
    pair_keys = rows << 32 | ids
    pair_order = np.lexsort((-scores, pair_keys))
    unique_indices = pair_order[np.diff(pair_keys[pair_order], prepend=-1) != 0]
    order = unique_indices[
        np.lexsort(
            (-np.round(scores[unique_indices], SCORE_DECIMALS), rows[unique_indices])
        )
    ]
    rows = rows[order]
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows) + 1
    in_top_k = ranks <= k_values[rows]
    return (
        rows[in_top_k],
        ids[order[in_top_k]],
        scores[order[in_top_k]],
        ranks[in_top_k],
    )


def _build_match_batches(
    queries: pa.Table, rows: np.ndarray, ids: pa.Array, scores: np.ndarray
) -> list[pa.RecordBatch]:
    matched_queries = queries.select(["query_id", "k"]).take(rows)
    return (
        matched_queries.append_column("id", ids)
        .append_column("score", pa.array(scores))
        .to_batches()
    )


def _mask_filtered_scores(
    scores: np.ndarray,
    queries: pa.Table,
    entries: pa.Table,
    equal: Sequence[str],
    above: Sequence[str],
) -> np.ndarray:
    """Set the score of each entry that fails a query's filters to ``-inf``, in place."""
    for name in (*equal, *above):
        filter_values = queries[f"filter_{name}"]
        entry_values = entries[name]
        if name in equal:
            distinct_values = pc.unique(filter_values).drop_null()
            filter_values = pc.index_in(filter_values, distinct_values)
            entry_values = pc.index_in(entry_values, distinct_values)
            if not len(distinct_values) or (
                len(distinct_values) == 1 and not entry_values.null_count
            ):
                continue
        compare = np.equal if name in equal else np.greater
        passes_filter = compare(
            _to_float_row(entry_values), _to_float_row(filter_values).T
        )
        scores[np.asarray(pc.is_valid(filter_values))[:, None] & ~passes_filter] = (
            -np.inf
        )
    return scores


def _to_float_row(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a column to a float64 row vector. Nulls become NaN, which fails every comparison."""
    return np.asarray(column.cast(pa.float64()))[None, :]


def _select_top_k_columns(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top-k finite scores; ties break by lowest column index."""
    scores, k = np.round(scores, SCORE_DECIMALS), min(k, scores.shape[1])
    thresholds = np.maximum(
        np.partition(scores, -k, axis=1)[:, -k, None], np.finfo(float).min
    )
    rows, columns = np.nonzero(scores >= thresholds)
    order = np.lexsort((columns, -scores[rows, columns], rows))
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
    top_k = order[ranks < k]
    return rows[top_k], columns[top_k]
