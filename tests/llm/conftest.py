import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import random_text

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}
# Names of the operators' output and intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row rank size block found hits record quality counts removed number fingerprint first id "
    "content payload line host words n_words N_REMOVED kept ids pii_spans part a.b"
).split()


def write_tables(output_dir, **tables):
    for name, schema in SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, schema)
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array(["extra"] * len(rows), pa.string())
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Write a corpus with nulls, duplicate rows and IDs, long texts and column name conflicts."""
    rng = random.Random(7)
    shared = random_text(rng, 70)
    item = random_text(rng, 30)
    duplicate = random_text(rng, 400)
    # This PII is synthetic test data.
    pii_text = "ann@example.org 10.0.0.1 4111 1111 1111 1111, +1 (555) 555-0100"
    texts = [
        (1, None),
        (2, ""),
        (3, " \t\n\r\v\f"),
        (4, "one"),
        (-5, f"{random_text(rng, 60)}\n{shared}"),
        (6, f"{shared.replace(' ', '  ')} é😀\x00 <|endoftext|> {pii_text}"),
        (7, duplicate),
        (7, duplicate),
        (7, f"{random_text(rng, 80)} {item.encode().upper().decode()}"),
        (8, duplicate + " tail"),
        (None, duplicate),
        (None, None),
        (None, random_text(rng, 90)),
        (9, f"{random_text(rng, 30_000)}\n{item}\n{shared}"),
        (10, "a" * 30_000),
        (11, "a" * 77 + " spam" * 5_000),
        (12, "spam " * 60 + "\nsame line\nsame line\n \n \n#$%"),
        (2**62, f"{random_text(rng, 55)} tiny, Item!"),
    ]
    article = f"<nav>menu</nav><article><p>{random_text(rng, 30_000)}</p><p>é &amp; 😀</p></article>"
    return write_tables(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[
            (key, text, None, "a" if key == 7 else None, None) for key, text in texts
        ],
        benchmark=[
            (10, item),
            (9, item),
            (9, item),
            (1, None),
            (2, "?!"),
            (None, "tiny item"),
        ],
        pages=[
            (1, None, None),
            (2, "", ""),
            (3, "http://a.example/x y\r\nWARC-Type: z", "<p>same</p>"),
            (5, "http://é.example/", "<p>same</p>"),
            (5, "http://é.example/", "<p>same</p>"),
            (None, None, "<p>same</p>"),
            (None, None, "<p>alone\r\n\r\nWARC/1.1</p>"),
            (-6, "http://b.example/", article),
        ],
    )


@pytest.fixture(params=["data_dir", "odd_corpus", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)
