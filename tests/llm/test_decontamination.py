import random

from smeltery.llm.decontamination import decontaminate, find_contamination
from tests.llm.support import documents, random_text
from tests.support import final_plan, create_df, rows

ITEM_SCHEMA = "item_id long, text string"


def test_contamination_threshold_is_five_percent_of_words(spark):
    benchmark_df = create_df(spark, ITEM_SCHEMA, (1, "Secret answer"))
    df = documents(
        spark, ["x " * 38 + "SECRET, answer!", "x " * 39 + "secret-answer!", "", None]
    )
    result_df = find_contamination(df, benchmark_df)
    assert rows(result_df, "doc_id", "n_words", "n_hit", "contaminated") == [
        (0, 40, 2, True),
        (1, 41, 2, False),
        (2, 0, 0, False),
        (3, 0, 0, False),
    ]
    assert "Exchange" not in final_plan(result_df)
    assert rows(decontaminate(df, benchmark_df)) == [
        (1, "x " * 39 + "!"),
        (2, ""),
        (3, None),
    ]


def test_drops_documents_where_removal_creates_new_ngram_match(spark):
    benchmark_df = create_df(spark, ITEM_SCHEMA, (1, "secret answer"), (2, "one two"))
    filler = "x " * 99
    suffixes = [
        "one secret answer two",
        "secret secret answer answer",
        "one secret answer too",
    ]
    df = documents(spark, [filler + suffix for suffix in suffixes])
    assert rows(decontaminate(df, benchmark_df)) == [(2, f"{filler}one  too")]


def test_hash_collisions_do_not_cause_false_matches(spark):
    benchmark_df = create_df(spark, ITEM_SCHEMA, (1, "aaaaaaaa1bbbbbbbb"))
    df = documents(spark, ["aaaaaaaa1bbbbbbbb", "aaaaaaaa2bbbbbbbb"])
    assert rows(find_contamination(df, benchmark_df), "doc_id", "n_hit") == [
        (0, 1),
        (1, 0),
    ]


def test_lowercases_only_ascii_and_ngrams_do_not_span_documents(spark):
    benchmark_df = create_df(spark, ITEM_SCHEMA, (1, "école one"), (2, "one two"))
    df = documents(spark, ["École one", "two", "éCOLE ONE"]).coalesce(1)
    assert rows(find_contamination(df, benchmark_df), "doc_id", "hit_items") == [
        (0, []),
        (1, []),
        (2, ["1"]),
    ]


def test_benchmark_exceeding_broadcast_limit_gives_same_matches(spark):
    rng = random.Random(4)
    words = random_text(rng, 130).split()
    items = [(n, " ".join(words[10 * n : 10 * n + 20])) for n in range(12)]
    texts = [
        f"é {' '.join(words[start:99])} {random_text(rng, 5)}"
        for start in range(0, 99, 9)
    ]
    df = documents(spark, texts)
    expected = rows(find_contamination(df, create_df(spark, ITEM_SCHEMA, *items)))
    assert expected[0][3:5] == (99, list("012345678"))
    assert (
        rows(
            find_contamination(
                df, create_df(spark, ITEM_SCHEMA, *items), broadcast_bytes=700
            )
        )
        == expected
    )
