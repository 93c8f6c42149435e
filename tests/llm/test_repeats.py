"""Tests for the suffix array, the FM-index and the sharded dedup operators built on them."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm.arrays import counts_to_offsets, get_lengths
from smeltery.llm.fm_index import FmIndex
from smeltery.llm.passages import RepeatSearch, ShardingConfig
from smeltery.llm.substring_dedup import remove_repeated_words
from smeltery.llm.suffix_array import build_suffix_array
from smeltery.llm.suffix_dedup import remove_repeated_bytes
from smeltery.llm.texts import Bytes
from tests.llm import brute_force
from tests.llm.support import documents, random_text
from tests.support import records, rows

SEQUENCES = st.lists(
    st.tuples(st.lists(st.integers(1, 3), max_size=12), st.integers(0, 3))
)
# Force many blocks and shards, with a low threshold for treating an anchor as a hot key.
FINE_GRAINED_SHARDING = ShardingConfig(
    block_bytes=3_000, shard_units=20_000, hot_uses=6
)


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 2, 2**30]), max_size=80))
def test_suffix_array_sorts_all_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_suffix_array_sorts_later_buckets_using_sorted_bucket_pointers():
    rng = random.Random(1)
    phrases = [random_text(rng, 12) for _ in range(40)]
    text = " ".join(rng.choices(phrases, k=2000)).encode()
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8)).tolist()
    assert suffix_array == sorted(
        range(len(text)), key=lambda start: text[start : start + 1000]
    )


@settings(deadline=None, database=None)
@given(SEQUENCES.filter(bool), SEQUENCES)
def test_matching_statistics_count_only_lower_ranked_text(indexed, queries):
    def longest_match(suffix, rank):
        earlier = [
            bytes(sequence) for sequence, indexed_rank in indexed if indexed_rank < rank
        ]
        return sum(
            any(bytes(suffix[: n + 1]) in text for text in earlier)
            for n in range(len(suffix))
        )

    index = FmIndex(
        np.array([symbol for sequence, _ in indexed for symbol in [*sequence, 0]]),
        np.array([rank for sequence, rank in indexed for _ in [*sequence, 0]]),
    )
    lengths = np.array([len(sequence) for sequence, _ in queries], np.int64)
    symbols = np.array(
        [symbol for sequence, _ in queries for symbol in sequence], np.int64
    )
    ranks = np.array([rank for _, rank in queries])
    actual = index.matching_statistics(
        symbols, counts_to_offsets(lengths)[:-1], lengths, ranks
    )
    assert actual.tolist() == [
        longest_match(s[i:], rank) for s, rank in queries for i in range(len(s))
    ]


def overlapping_corpus():
    """Build documents with random IDs from overlapping passage slices. A third share one line."""
    rng = random.Random(2)
    passages = [random_text(rng, 90).split() for _ in range(6)]
    shared = random_text(rng, 9)

    def sample_span():
        start = rng.randrange(80)
        return " ".join(rng.choice(passages)[start : start + rng.randint(3, 30)])

    texts = [
        f"{random_text(rng, 8)} {sample_span()}\n{shared * (n % 3 == 0)} {sample_span()}"
        for n in range(150)
    ]
    texts += [texts[0]] * 30 + ["ab " * 200, "b ab" * 90, "ab " * 30]
    return list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))


@pytest.mark.parametrize("width", [2, 50])
def test_byte_dedup_is_independent_of_sharding(spark, width):
    docs = overlapping_corpus()
    df = documents(spark, docs).repartition(5)
    actual = [
        (
            r["doc_id"],
            r["n_bytes"],
            r["n_removed"],
            len(r["removed_spans"]),
            r["kept_bytes"],
        )
        for r in records(
            remove_repeated_bytes(df, min_bytes=width, sharding=FINE_GRAINED_SHARDING)
        )
    ]
    hashed_rows = [(*row[:-1], brute_force.sha256(row[-1])) for row in actual]
    assert sorted(hashed_rows) == sorted(brute_force.repeated_bytes(docs, width))


@pytest.mark.parametrize("width", [2, 12])
def test_word_dedup_is_independent_of_sharding(spark, width):
    docs = overlapping_corpus()
    df = documents(spark, docs).repartition(5)
    result_df = remove_repeated_words(
        df, min_words=width, sharding=FINE_GRAINED_SHARDING
    )
    actual = rows(result_df, "doc_id", "n_words", "n_removed", "kept_text")
    hashed_rows = [
        (*row[:-1], brute_force.sha256(" ".join(row[-1].split()))) for row in actual
    ]
    assert hashed_rows == sorted(brute_force.repeated_words(docs, width))


def test_passage_in_every_block_is_deduplicated_across_batches(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    rng = random.Random(15)
    text = random_text(rng, 14)
    docs = [(doc_id, f"{text} {doc_id % 7}") for doc_id in rng.sample(range(200), 200)]
    sharding = ShardingConfig(block_bytes=100, shard_units=2_000, hot_uses=20)
    result_df = remove_repeated_bytes(documents(spark, docs), sharding=sharding)
    expected = sorted(row[:3] for row in brute_force.repeated_bytes(docs))
    assert rows(result_df, "doc_id", "n_bytes", "n_removed") == expected


def test_line_in_every_document_does_not_skew_shards():
    rng = random.Random(3)
    line = random_text(rng, 7)
    texts = [f"{random_text(rng, 9)} {line} {random_text(rng, 9)}" for _ in range(500)]
    row_ids = np.arange(len(texts))
    block = pa.table(
        {"block": row_ids * 0, "row": row_ids, "rank": row_ids, "text": texts}
    )
    search = RepeatSearch(Bytes, 50, 24, None, ShardingConfig(hot_uses=20))
    shared = pa.Table.from_batches(
        search.keep_shared(search.count_anchors(block.to_batches(), 1))
    )
    shard_sizes = get_lengths(search.deal_block(block, shared, 40)["rank"])
    assert shard_sizes.max() < 2 * shard_sizes.sum() / 40


def test_removal_inside_multibyte_character_leaves_valid_text(spark):
    # In UTF-8, é and ũ share their last byte, and ö and ü their first.
    result_df = remove_repeated_bytes(
        documents(spark, ["éabcdö", "xũabcdüy", None]), min_bytes=4
    )
    assert rows(result_df, "doc_id", "kept_bytes", "kept_text") == [
        (0, "éabcdö".encode(), "éabcdö"),
        (1, b"x\xc5\xbcy", "xũy"),
        (2, b"", None),
    ]


def test_ngrams_do_not_span_documents_and_match_against_original_text(spark):
    texts = ["a b", "c d", "a b c d", "b  c\td e", "x c d e", "p q r p q r"]
    result_df = remove_repeated_words(documents(spark, texts), min_words=3)
    actual = [text for _, text in rows(result_df, "doc_id", "kept_text")]
    assert actual == ["a b", "c d", "a b c d", " e", "x ", "p q r p q r"]
