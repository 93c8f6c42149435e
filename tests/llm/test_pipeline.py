"""End-to-end pipeline tests, plus operator tests on edge-case rows and conflicting columns."""

import random

import pytest

import corpus_pipeline
from smeltery.llm.decontamination import find_contamination
from smeltery.llm.pii import find_personal_data
from smeltery.llm.quality import assess_quality
from smeltery.llm.substring_dedup import remove_repeated_words
from smeltery.llm.suffix_dedup import remove_repeated_bytes
from smeltery.sources.datasets import read_dataset
from tests.llm.conftest import CONFLICTING_COLUMNS, write_tables
from tests.llm.support import random_text
from tests.support import records


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(14)
    clean = [random_text(rng, 400) for _ in range(16)]
    footer = random_text(rng, 6)
    item = random_text(rng, 15)
    texts = {n: f"{clean[n]}\n{footer}" for n in range(12)} | {
        20: "too short",
        21: "spam " * 80,
        22: clean[0].replace(" ", "  "),
        23: f"{random_text(rng, 60)} {item}",
        24: f"{clean[12]} {item}",
        # The email address is synthetic test data.
        25: f"{clean[13]} ann@example.org",
    }
    rows = [(doc_id, text, "en", "site", len(text)) for doc_id, text in texts.items()]
    data_dir = write_tables(tmp_path, documents=rows, benchmark=[(1, item)])
    actual = records(corpus_pipeline.run(spark, data_dir))
    expected = dict(enumerate(clean[:12])) | {
        24: f"{clean[12]} ",
        25: f"{clean[13]} [EMAIL]",
    }
    assert {row["doc_id"]: row["text"] for row in actual} == expected
    for row in actual:
        assert row["lossless"] and row["n_tokens"] == len(row["ids"]) > 0
        assert row["n_chars"] == len(row["text"])


@pytest.mark.parametrize(
    ("stage", "kept"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [10, 12, 17, 18, 18], strict=True)),
)
def test_stage_handles_edge_cases_and_empty_tables(
    spark, odd_corpus, empty_corpus, stage, kept
):
    for data_dir, expected_count in [(odd_corpus, kept), (empty_corpus, 0)]:
        df = read_dataset(spark, data_dir, "documents")
        result_df = stage(spark, df, data_dir)
        assert result_df.columns[: len(df.columns)] == df.columns
        assert result_df.columns == df.columns or stage is corpus_pipeline.STAGES[-1][1]
        actual = records(result_df)
        assert len(actual) == expected_count
        assert all(
            row[name] == "extra"
            for row in actual
            for name in CONFLICTING_COLUMNS
            if name != "ids"
        )


@pytest.mark.parametrize(
    ("operator", "replaced"),
    [
        (remove_repeated_bytes, {"N_REMOVED"}),
        (remove_repeated_words, {"n_words", "N_REMOVED"}),
        (assess_quality, {"n_words", "kept"}),
        (find_personal_data, {"pii_spans"}),
        (
            lambda df: find_contamination(df, df.withColumn("item_id", df.doc_id)),
            {"n_words"},
        ),
    ],
)
def test_output_columns_overwrite_only_same_named_columns(
    spark, odd_corpus, operator, replaced
):
    df = read_dataset(spark, odd_corpus, "documents").filter(
        "doc_id IS DISTINCT FROM 11"
    )
    result_df = operator(df)
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    actual = records(result_df)
    assert len(actual) == df.count()
    assert {
        name
        for name in CONFLICTING_COLUMNS
        for row in actual
        if row.get(name) != "extra"
    } == replaced
