"""Compare each query with a brute-force reference on the sample, edge-case and empty corpora."""

import html
import re
import zlib
from itertools import accumulate

import sentencepiece
from tokenizers import Tokenizer

from smeltery.llm import queries
from smeltery.llm.segments import get_tokenizer_path
from tests.llm import brute_force
from tests.llm.support import assert_rows, read_rows
from tests.support import records


def texts(corpus):
    return read_rows(corpus, "documents", "doc_id", "text")


def test_benchmark_contamination(spark, corpus):
    items = read_rows(corpus, "benchmark", "item_id", "text")
    expected = brute_force.contamination(texts(corpus), items)
    assert_rows(queries.benchmark_contamination(spark, corpus), expected)


def test_token_planes(spark, corpus):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.BYTE_LEVEL_TOKENIZER))
    expected = []
    for doc_id, text in texts(corpus):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append(
            (
                doc_id,
                len(ids),
                zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)),
            )
        )
    result_df = queries.token_planes(spark, corpus)
    assert_rows(result_df.drop("start"), expected)

    rows_by_offset = sorted(records(result_df), key=lambda row: row["start"])
    sort_keys = [(row["doc_id"] is None, row["doc_id"] or 0) for row in rows_by_offset]
    assert sort_keys == sorted(sort_keys)
    offsets = accumulate((row["n_tokens"] for row in rows_by_offset), initial=0)
    assert [row["start"] for row in rows_by_offset] == list(offsets)[:-1]


def test_repeated_bytes(spark, corpus):
    assert_rows(
        queries.repeated_bytes(spark, corpus), brute_force.repeated_bytes(texts(corpus))
    )


def test_page_texts(spark, corpus):
    def extract_text(page):
        article_html = re.sub(r"(?s)^.*<article>|</article>.*$", "", page or "")
        blocks = (
            re.sub("<[^>]*>", "", b) for b in re.split("</?(?:p|h1)>", article_html)
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = read_rows(corpus, "pages", "page_id", "url", "html")
    expected = [
        (key, url, extract_text(page), len(extract_text(page)))
        for key, url, page in pages
    ]
    assert_rows(queries.page_texts(spark, corpus), expected)


def test_archived_pages(spark, corpus):
    expected = brute_force.archive(read_rows(corpus, "pages", "page_id", "html"))
    assert_rows(queries.archived_pages(spark, corpus), expected)


def test_sentence_pieces(spark, corpus):
    reference = sentencepiece.SentencePieceProcessor(
        get_tokenizer_path(queries.SENTENCEPIECE_MODEL)
    )
    expected = []
    for doc_id, text in texts(corpus):
        ids = reference.encode(text or "")
        expected.append(
            (doc_id, str(ids), len(ids), brute_force.sha256(text or ""), True)
        )
    result_df = queries.sentence_pieces(spark, corpus)
    assert_rows(result_df.withColumn("ids", result_df["ids"].cast("string")), expected)


def test_near_duplicates(spark, corpus):
    assert_rows(
        queries.near_duplicates(spark, corpus),
        brute_force.near_duplicates(texts(corpus)),
    )


def test_document_quality(spark, corpus):
    assert_rows(
        queries.document_quality(spark, corpus),
        brute_force.quality_metrics(texts(corpus)),
    )


def test_personal_data(spark, corpus):
    assert_rows(
        queries.personal_data(spark, corpus), brute_force.scan_pii(texts(corpus))
    )


def test_repeated_words(spark, corpus):
    assert_rows(
        queries.repeated_words(spark, corpus), brute_force.repeated_words(texts(corpus))
    )
