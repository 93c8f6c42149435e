"""Quality filtering based on text statistics and per-host boilerplate line detection.

Uses only built-in Spark functions, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    explode,
    flatten,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from smeltery.llm.columns import evaluate_once, null_to_empty, build_row_key, words
from smeltery.llm.frames import free_name, store, temporary_stores
from smeltery.operators.joins import lookup_join
from smeltery.session import Stage

_SYMBOL = "[#*$%&|<>]"
_WHITESPACE = " \t\n\v\f\r"
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line is boilerplate for a host if it appears in more than ``line_documents`` of the host's
    documents and in more than ``line_percent`` of them. A document fails the base rules if it has
    fewer than ``min_words`` words, or more than ``repeat_percent`` of them are in repeated
    trigrams. It is flagged ``depleted`` if more than ``removed_percent`` of its words are in
    boilerplate lines.
    """

    line_documents: int = 10
    line_percent: float = 0.1
    min_words: int = 50
    repeat_percent: float = 50
    removed_percent: float = 50


def assess_quality(
    docs: DataFrame,
    limits: QualityThresholds | None = None,
    *,
    key: str = "doc_id",
    host: str = "source",
    text: str = "text",
) -> DataFrame:
    """Add text statistics, boilerplate-free text and quality flags to each document.

    The added columns are the fields of :func:`text_statistics`, ``n_removed_lines``,
    ``n_removed_words``, ``clean_text``, ``base_failed``, ``depleted`` and ``kept`` (true if neither
    flag is set). Lines are compared in lowercase, with whitespace trimmed and collapsed. Documents
    with identical text count once, so exact duplicates do not turn a text into boilerplate.

    All rows are returned, and duplicate rows get identical results. Null or empty text has no words
    and fails the base rules; null text gives a null ``clean_text``. Rows with a null host form one
    group. Blank lines are never removed. Ids may be null or duplicated.
    """
    joined_df, results = _build_quality_columns(
        docs, limits or QualityThresholds(), key, host, text
    )
    temp_cols = joined_df.columns[len(docs.columns) :]
    return joined_df.withColumns(results).drop(*temp_cols)


def filter_quality(
    docs: DataFrame,
    limits: QualityThresholds | None = None,
    *,
    key: str = "doc_id",
    host: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return the documents that pass :func:`assess_quality`, with boilerplate lines removed."""
    joined_df, results = _build_quality_columns(
        docs, limits or QualityThresholds(), key, host, text
    )
    temp_cols = joined_df.columns[len(docs.columns) :]
    return (
        joined_df.filter(results["kept"])
        .withColumn(text, results["clean_text"])
        .drop(*temp_cols)
    )


def text_statistics(text: Column | str) -> Column:
    """Return a struct of text statistics, with words delimited by ASCII whitespace.

    ``n_words`` and ``word_chars`` count the words and their code points, ``n_symbols`` the
    characters in ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words in trigrams that occur more than once.
    """
    content = null_to_empty(text)
    lines = F.filter(
        split(content, "\n"), lambda line: btrim(line, lit(_WHITESPACE)) != ""
    )

    def build_stats(tokens: Column) -> Column:
        values = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": regexp_count(content, lit(_SYMBOL)),
            "n_dup_lines": evaluate_once(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": when(
                size(tokens) > 3, _count_repeated_trigram_words(tokens)
            ).otherwise(0),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    return evaluate_once(words(content), build_stats)


def _count_repeated_trigram_words(tokens: Column) -> Column:
    """Count the words covered by a repeated trigram. Requires more than three tokens.

    Sorting integers is cheap, so a first sort on hashes finds the few candidate duplicates, and a
    second sort on the trigram text rules out hash collisions.
    """

    def get_trigram(position: Column) -> list[Column]:
        return [tokens[position], tokens[position + 1], tokens[position + 2]]

    def encode_trigram(position: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(position)), _POSITION_BITS).bitwiseOR(
            position
        )

    def decode_trigram(code: Column) -> Column:
        position = code.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(position)).alias("words"), position.alias("at")
        )

    codes = transform(sequence(lit(0), size(tokens) - 3), encode_trigram)
    candidates = _keep_duplicates(codes, lambda code: shiftright(code, _POSITION_BITS))
    repeated = _keep_duplicates(
        transform(candidates, decode_trigram), lambda gram: gram["words"]
    )
    covered = transform(repeated["at"], lambda pos: array(pos, pos + 1, pos + 2))
    return size(array_distinct(flatten(covered)))


def _keep_duplicates(items: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Return the items whose key is not unique. Sorting the items must order them by key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key_fn(item) == key_fn(get(sorted_items, i - 1)))
            | (key_fn(item) == key_fn(get(sorted_items, i + 1))),
        )

    return evaluate_once(sort_array(items), keep_adjacent_duplicates)


def _build_quality_columns(
    docs: DataFrame, limits: QualityThresholds, key: str, host: str, text: str
) -> tuple[DataFrame, dict[str, Column]]:
    """Return ``docs`` with temporary columns appended, and the output expressions over them.

    Because the outputs are expressions, no text is shuffled unless the caller reads ``clean_text``.
    """
    row_col, stats_col, removed_col = (
        free_name(docs, name) for name in ("row", "counts", "removed")
    )
    row_key = build_row_key(key, host, text)
    with temporary_stores(docs.sparkSession) as stage:
        lines_df = stage(_hash_lines(docs, row_key, host, text), "lines")
        boilerplate_df = store(
            _find_boilerplate_lines(lines_df, limits, stage).toDF(row_col, removed_col),
            "boilerplate",
        )
    # explode() computes the statistics once; Catalyst would inline a plain column into each filter.
    stats_df = docs.withColumn(stats_col, explode(array(text_statistics(text))))
    # Boilerplate grows with the corpus, so never broadcast it; a hash join avoids sorting the text.
    joined_df = stats_df.withColumn(row_col, row_key).join(
        boilerplate_df.hint("shuffle_hash"), row_col, "left"
    )

    statistics = col(stats_col)
    n_words = statistics["n_words"]
    line_numbers = coalesce(col(removed_col)["lines"], array())
    removed_words = coalesce(col(removed_col)["words"], lit(0))
    base_failed = (n_words < limits.min_words) | (
        100 * statistics["n_repeat_words"] > limits.repeat_percent * n_words
    )
    depleted = 100 * removed_words > limits.removed_percent * n_words
    return joined_df.drop(row_col), {
        **{
            name: statistics[name] for name in stats_df.schema[stats_col].dataType.names
        },
        "n_removed_lines": size(line_numbers).cast("long"),
        "n_removed_words": removed_words,
        "clean_text": _remove_lines(text, line_numbers),
        "base_failed": base_failed,
        "depleted": depleted,
        "kept": ~base_failed & ~depleted,
    }


def _hash_lines(docs: DataFrame, row_key: Column, host: str, text: str) -> DataFrame:
    """Return each non-blank line's row key, host hash, number, per-host hash and word count."""
    return (
        docs.select(
            row_key.alias("row"),
            xxhash64(host).alias("host"),
            split(text, "\n").alias("lines"),
        )
        .select(
            "row",
            "host",
            posexplode(transform("lines", lambda line: words(line))).alias(
                "number", "words"
            ),
        )
        .filter(size("words") > 0)
        .select(
            "row",
            "host",
            "number",
            xxhash64("host", lower(array_join("words", " "))).alias("line"),
            size("words").alias("words"),
        )
    )


def _find_boilerplate_lines(
    lines_df: DataFrame, limits: QualityThresholds, stage: Stage
) -> DataFrame:
    """Return the boilerplate line numbers and their total word count for each affected row key."""
    doc_count = count_distinct("row.content")
    hosts_df = stage(
        lines_df.groupBy("host").agg(doc_count.alias("host_documents")), "hosts"
    )
    recurring_df = stage(
        lines_df.groupBy("host", "line")
        .agg(doc_count.alias("documents"))
        .filter(col("documents") > limits.line_documents),
        "recurring_lines",
    )
    frequent_df = stage(
        lookup_join(recurring_df, hosts_df, "host")
        .filter(100 * col("documents") > limits.line_percent * col("host_documents"))
        .select("line"),
        "frequent_lines",
    )
    return (
        lookup_join(lines_df, frequent_df, "line")
        .select("row", "number", "words")
        .distinct()
        .groupBy("row")
        .agg(
            struct(collect_list("number").alias("lines"), F.sum("words").alias("words"))
        )
    )


def _remove_lines(text: str, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(
        size(line_numbers) > 0, evaluate_once(split(text, "\n"), join_remaining)
    ).otherwise(col(text))
