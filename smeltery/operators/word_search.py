"""Exact bag-of-words search using cosine similarity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    expr,
    get,
    greatest,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from smeltery.functions.text import words
from smeltery.functions.vectors import best_word_pairs
from smeltery.operators.columns import with_column_evaluated_once
from smeltery.operators.joins import lookup_join
from smeltery.operators.matches import (
    NO_FILTERS,
    TILE_ROWS,
    Filters,
    rank_matches,
    search_filtered,
)
from smeltery.operators.ranking import top_k_per_group
from smeltery.session import stage

WORD_COLUMNS = ("words", "squared_norm")

# Each row is replicated once per tile of the other side, so two large inputs need larger tiles.
_LARGE_TILE_FACTOR = 12
# Texts with more words than this count as multiple rows toward the tile size.
_WORDS_PER_ROW = 32


def tokenize_text(df: DataFrame, text: str) -> DataFrame:
    """Add the sorted ``words`` of a text column and the ``squared_norm`` of their counts."""
    tokenized = with_column_evaluated_once(df, "words", sort_array(words(col(text))))
    return tokenized.withColumn("squared_norm", _squared_norm(col("words")))


def search_words(
    entries: DataFrame,
    queries: DataFrame,
    filters: Filters = NO_FILTERS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the top-k entries that share at least one word with each query.

    Both inputs must come from :func:`tokenize_text`. Entries may share an ``id``, in which case it
    is returned once, with the highest score among those that pass the filters. When the queries
    exceed one tile, texts with the same words are scored only once.
    """
    filters = filters.used_by(queries)
    entries = entries.select("id", *WORD_COLUMNS, *filters.columns)
    queries = queries.select("query_id", "k", *WORD_COLUMNS, *filters.query_columns)
    num_queries, max_k = queries.filter("k > 0").agg(count("*"), F.max("k")).first()
    if num_queries <= tile_rows:
        return search_filtered(entries, queries, filters, best_word_pairs, tile_rows)
    return _search_distinct_queries(
        entries, queries, filters, max_k, tile_rows * _LARGE_TILE_FACTOR
    )


def _search_distinct_queries(
    entries: DataFrame, queries: DataFrame, filters: Filters, max_k: int, tile_rows: int
) -> DataFrame:
    """Search once per distinct query and join the matches back to the original queries."""
    # Ties are broken by lowest id, so only the first k ids among duplicate entries can ever match.
    dedup_columns = ["words", *filters.columns]
    hashed = entries.withColumn("_hash", xxhash64(*dedup_columns))
    candidates = top_k_per_group(
        hashed, ["_hash", *dedup_columns], ["id"], max_k, "_copy", dense=True
    )
    entries = stage(candidates.select(*entries.columns), "entries")

    filter_columns = (
        col(name).cast("string").alias(name) for name in filters.query_columns
    )
    query_hash = unhex(sha2(to_json(struct("k", "words", *filter_columns)), 256))
    hashed_queries = stage(queries.withColumn("_wording", query_hash), "askers")
    distinct_queries = (
        hashed_queries.drop("query_id")
        .withColumnRenamed("_wording", "query_id")
        .distinct()
    )

    weight = greatest(size("words") / _WORDS_PER_ROW, lit(1))
    matches = search_filtered(
        entries, distinct_queries, filters, best_word_pairs, tile_rows, weight
    )
    matches = stage(
        matches.selectExpr("query_id AS _wording", "id", "score"), "answers"
    )
    query_matches = lookup_join(
        hashed_queries.select("query_id", "k", "_wording"), matches, "_wording"
    )
    return rank_matches(query_matches, max_k)


def _squared_norm(sorted_words: Column) -> Column:
    """Sum the squared word counts. Each occurrence adds 1; a word's n-th repeat adds 2n more."""

    def accumulate_repeats(acc: Column, word: Column) -> Column:
        run_length = when(word == acc["word"], acc["run"] + 1).otherwise(1)
        return struct(
            word.alias("word"),
            run_length.alias("run"),
            (acc["sum"] + run_length).alias("sum"),
        )

    repeats = F.filter(
        sorted_words, lambda word, index: word == get(sorted_words, index - 1)
    )
    initial = expr("named_struct('word', string(NULL), 'run', 0, 'sum', 0D)")
    return size(sorted_words) + 2 * aggregate(
        repeats, initial, accumulate_repeats, lambda acc: acc["sum"]
    )
