import random

import pytest

from smeltery.llm.quality import (
    QualityThresholds,
    assess_quality,
    filter_quality,
    text_statistics,
)
from tests.llm import brute_force
from tests.llm.support import assert_rows, documents
from tests.support import final_plan, create_df, rows

PAGE_SCHEMA = "doc_id long, source string, text string"
LIMITS = QualityThresholds(line_documents=2, min_words=2)


def test_text_statistics_match_brute_force_on_random_texts(spark):
    rng = random.Random(8)
    fragments = ["a", "b", "a ", "b ", "\n", "\r", "\v", "\xa0", "#", "😀", "\x00"]
    docs = list(
        enumerate(
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)
        )
    )
    stats_df = documents(spark, docs).select(
        "doc_id", text_statistics("text").alias("counts")
    )
    assert_rows(
        stats_df.select("doc_id", "counts.*"),
        (row[:-1] for row in brute_force.quality_metrics(docs)),
    )


@pytest.mark.parametrize("percent", [0, 30, 50, 99])
def test_repetition_filter_uses_exact_count(spark, percent):
    rng = random.Random(16)
    texts = [" ".join(rng.choices("abcdef"[: n % 6 + 1], k=n % 41)) for n in range(600)]
    docs = list(
        enumerate([*texts, "a b c a b c 1 2 3 4 5", "a b c a b c 1 2 3 4 5 6", None])
    )
    thresholds = QualityThresholds(min_words=0, repeat_percent=percent)
    counts = (
        (doc_id, total, repeated)
        for doc_id, total, *_, repeated, _ in brute_force.quality_metrics(docs)
    )
    expected = [
        (doc_id,)
        for doc_id, total, repeated in counts
        if 100 * repeated <= percent * total
    ]
    assert_rows(
        filter_quality(documents(spark, docs), thresholds, host="doc_id"), expected
    )


def test_removes_boilerplate_per_host_and_drops_depleted_documents(spark):
    df = create_df(
        spark,
        PAGE_SCHEMA,
        (1, "a", "one two\nSign up\n\nsign up\nthree four"),
        (2, "a", "five six\n  SIGN \t up\r"),
        (3, "a", "seven\nSign up"),
        (4, "b", "eight nine\nSign up"),
        (5, None, "ten eleven\nSign up"),
    )
    quality_df = assess_quality(df, LIMITS)
    assert rows(
        quality_df, "doc_id", "n_removed_lines", "n_removed_words", "depleted", "kept"
    ) == [
        (1, 2, 4, False, True),
        (2, 1, 2, False, True),
        (3, 1, 2, True, False),
        (4, 0, 0, False, True),
        (5, 0, 0, False, True),
    ]
    assert "Python" not in final_plan(quality_df)
    assert rows(filter_quality(df, LIMITS), "doc_id", "text")[:3] == [
        (1, "one two\n\nthree four"),
        (2, "five six"),
        (4, "eight nine\nSign up"),
    ]


def test_duplicate_texts_count_once_and_rows_with_same_id_stay_separate(spark):
    duplicates = [(n, "a", "a copied text") for n in range(5)]
    same_id = [
        (None, None, text) for text in ["x\nb c", "d e\nx", "d e\nx", "f g\nh\nx"]
    ]
    actual = rows(
        filter_quality(create_df(spark, PAGE_SCHEMA, *duplicates, *same_id), LIMITS),
        "text",
    )
    assert [text for (text,) in actual] == ["a copied text"] * 5 + [
        "b c",
        "d e",
        "d e",
        "f g\nh",
    ]


def test_boilerplate_line_must_also_exceed_host_percent_threshold(spark):
    df = create_df(
        spark,
        PAGE_SCHEMA,
        *((n, "a", f"own {n}\n{'rare' * (n < 3)}\nall") for n in range(10)),
    )
    thresholds = QualityThresholds(line_documents=2, line_percent=30, min_words=2)
    assert rows(filter_quality(df, thresholds), "doc_id", "text")[0] == (
        0,
        "own 0\nrare",
    )
