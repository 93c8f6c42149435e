"""Test helpers for generating synthetic text and reading dataset rows without Spark."""

from collections import Counter

import pyarrow.parquet as pq

from tests.support import create_df

_SYLLABLES = "ka lo mi ne ru sa ti vo ze dé gü ño Pa Qu".split()


def random_text(rng, n_words):
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edge_case_texts(rng, n_texts):
    """Generate short random strings from fragments that tokenizers handle specially."""
    fragments = [
        *"ab AZ 09 .,'-|<>\n\r\t\x00\x1c\x85\xa0\u2003\u2029\u3000éßàü▁中😀𠜎",
        "  ",
        "the",
    ]
    fragments += ["'s", "'ll", "ing", "<|endoftext|>", "<s>", "<0x41>", "e\u0301"]
    return [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(n_texts)
    ]


def documents(spark, texts):
    """Create a (doc_id, text) DataFrame. Texts without an ID use their zero-based index."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return create_df(spark, "doc_id long, text string", *pairs)


def read_rows(data_dir, dataset, *columns):
    table = pq.read_table(f"{data_dir}/{dataset}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_rows(df, expected):
    """Assert that df has the expected rows, ignoring row order and extra trailing columns."""
    expected = list(expected)
    n_columns = len(expected[0]) if expected else 0
    actual_rows = Counter(
        tuple(row.values())[:n_columns] for row in df.toArrow().to_pylist()
    )
    expected_rows = Counter(expected)
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])
