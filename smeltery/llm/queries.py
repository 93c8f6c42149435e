"""Queries that run each operator on a full dataset with production settings.

Results are per row. Large outputs are reduced to counts and digests, so that two runs can be
compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from smeltery.llm.columns import null_to_empty, words
from smeltery.llm.decontamination import find_contamination
from smeltery.llm.frames import configure_arrow_batch_size
from smeltery.llm.html_text import extract_main_text
from smeltery.llm.pieces import encode_pieces
from smeltery.llm.pii import find_personal_data
from smeltery.llm.pii_parsers import BASE_KINDS
from smeltery.llm.quality import assess_quality
from smeltery.llm.segments import get_tokenizer_path
from smeltery.llm.simhash import find_near_duplicate_groups
from smeltery.llm.substring_dedup import remove_repeated_words
from smeltery.llm.suffix_dedup import remove_repeated_bytes
from smeltery.llm.token_files import read_token_files, write_token_files
from smeltery.llm.warc import read_warc, write_warc
from smeltery.session import new_scratch_path
from smeltery.sources.datasets import read_dataset

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def _texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return read_dataset(spark, sf_dir, "documents").select("doc_id", "text")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and report the items matched."""
    contamination_df = find_contamination(
        _texts(spark, sf_dir), read_dataset(spark, sf_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("hit_items").cast("long").alias("n_items"),
        sha2(array_join("hit_items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_planes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip all documents through token files and summarize each one."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        _texts(spark, sf_dir), output_dir, get_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    )
    tokens_df = read_token_files(spark, output_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings seen in earlier documents."""
    return remove_repeated_bytes(_texts(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages_df = extract_main_text(read_dataset(spark, sf_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip all pages through WARC files and summarize each record."""
    output_dir = new_scratch_path(spark, "archives")
    write_warc(read_dataset(spark, sf_dir, "pages"), output_dir)
    return read_warc(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def sentence_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode losslessly."""
    model_path = get_tokenizer_path(SENTENCEPIECE_MODEL)
    return encode_pieces(_texts(spark, sf_dir), model_path, decode=True).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
        (col("decoded") == null_to_empty("text")).alias("lossless"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    return find_near_duplicate_groups(_texts(spark, sf_dir)).withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics, boilerplate removal counts and quality flags."""
    return assess_quality(read_dataset(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII match counts per base kind, along with all of its spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return find_personal_data(_texts(spark, sf_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def repeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word passages seen in earlier documents."""
    return remove_repeated_words(_texts(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(array_join(words("kept_text"), " "), 256).alias("kept_sha256"),
    )
