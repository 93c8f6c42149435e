"""Word-level substring deduplication using one FM-index per shard."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from smeltery.llm.arrays import counts_to_offsets, concat_ranges
from smeltery.llm.columns import remove_spans
from smeltery.llm.fm_index import FmIndex
from smeltery.llm.frames import free_name
from smeltery.llm.passages import RepeatSearch, Shard, ShardingConfig
from smeltery.llm.repeats import find_repeats
from smeltery.llm.texts import Words


def remove_repeated_words(
    docs: DataFrame,
    *,
    min_words: int = 50,
    key: str = "doc_id",
    text: str = "text",
    sharding: ShardingConfig | None = None,
) -> DataFrame:
    """Remove every ``min_words``-word sequence that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Matches are found in the
    original input and never span document boundaries. Adds the columns ``n_words``, ``n_removed``,
    ``removed_spans`` (UTF-8 byte offsets) and ``kept_text``, which preserves the spacing of the
    remaining words.

    All rows are returned. A null text has no words and a null ``kept_text``. Ids are integers, and
    null ids sort last. Rows with the same id, such as duplicate rows, are not deduplicated against
    each other, and repeats within a single document do not count as duplicates.
    """
    search = RepeatSearch(
        Words,
        min_words,
        max(1, min_words // 4),
        _find_repeated_windows,
        sharding or ShardingConfig(),
    )
    repeats_col = free_name(docs, "found")
    output_columns = {
        "n_words": col(repeats_col)["units"],
        "n_removed": col(repeats_col)["repeated"],
        "removed_spans": col(repeats_col)["spans"],
        "kept_text": remove_spans(text, col(repeats_col)["spans"]),
    }
    return (
        find_repeats(docs, search, key, text, repeats_col)
        .withColumns(output_columns)
        .drop(repeats_col)
    )


def _find_repeated_windows(shard: Shard, length: int) -> np.ndarray:
    """Query the index with each passage and flag windows whose match is at least ``length`` long."""
    index = FmIndex(shard.symbols, shard.first_ranks)
    match_lengths = index.matching_statistics(
        shard.symbols, shard.starts, shard.lengths, shard.ranks
    )
    return (
        match_lengths[
            concat_ranges(
                counts_to_offsets(shard.lengths)[:-1], shard.lengths - length + 1
            )
        ]
        >= length
    )
