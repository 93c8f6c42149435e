"""Run one step of the pipeline from WARC files to token ids. Each step writes a new directory."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, lower, try_parse_url, xxhash64

from smeltery.llm.decontamination import decontaminate
from smeltery.llm.frames import configure_arrow_batch_size
from smeltery.llm.html_text import extract_main_text
from smeltery.llm.pieces import encode_pieces
from smeltery.llm.pii import redact_personal_data
from smeltery.llm.quality import filter_quality
from smeltery.llm.simhash import drop_near_duplicates
from smeltery.llm.substring_dedup import remove_repeated_words
from smeltery.llm.suffix_dedup import remove_repeated_bytes
from smeltery.llm.token_files import write_token_files
from smeltery.llm.warc import write_warc
from smeltery.llm.warc_pages import read_pages
from smeltery.session import build_session


def archive(spark: SparkSession, pages: str, output: str) -> None:
    """Write a table of page_id, url and html as WARC files."""
    write_warc(spark.read.parquet(pages), output)


def unarchive(spark: SparkSession, archives: str, output: str) -> None:
    """Read WARC files into a table of pages, reporting corrupt records instead of failing."""
    read_pages(spark, archives, strict=False).write.parquet(output)


def extract(spark: SparkSession, pages: str, output: str) -> None:
    """Extract each page's main text into a document, with the URL host as its source."""
    extract_main_text(spark.read.parquet(pages)).select(
        coalesce("page_id", xxhash64("url", "text")).alias("doc_id"),
        "url",
        lower(try_parse_url("url", lit("HOST"))).alias("source"),
        "text",
    ).write.parquet(output)


def quality(spark: SparkSession, documents: str, output: str) -> None:
    """Remove boilerplate lines, and drop short, repetitive and boilerplate-heavy documents."""
    filter_quality(spark.read.parquet(documents)).write.parquet(output)


def near_dedup(spark: SparkSession, documents: str, output: str) -> None:
    """Keep one document from each cluster of near-duplicates."""
    drop_near_duplicates(spark.read.parquet(documents)).write.parquet(output)


def cut_bytes(spark: SparkSession, documents: str, output: str) -> None:
    """Remove 50-byte substrings that also occur in a document with a smaller id."""
    _apply_text_removal(
        spark.read.parquet(documents), remove_repeated_bytes
    ).write.parquet(output)


def cut_words(spark: SparkSession, documents: str, output: str) -> None:
    """Remove 50-word passages that also occur in a document with a smaller id."""
    _apply_text_removal(
        spark.read.parquet(documents), remove_repeated_words
    ).write.parquet(output)


def cut_benchmark(
    spark: SparkSession, documents: str, benchmark: str, output: str
) -> None:
    """Drop documents contaminated by a benchmark, and remove matching spans from the rest."""
    docs = spark.read.parquet(documents)
    benchmark_df = spark.read.parquet(benchmark)
    decontaminate(docs, benchmark_df).write.parquet(output)


def redact(spark: SparkSession, documents: str, output: str) -> None:
    """Replace personal data (PII) with placeholder tags."""
    redact_personal_data(spark.read.parquet(documents)).write.parquet(output)


def pieces(spark: SparkSession, documents: str, model: str, output: str) -> None:
    """Encode each document with a SentencePiece model and add its token ids."""
    encode_pieces(spark.read.parquet(documents), model).write.parquet(output)


def tokens(spark: SparkSession, documents: str, tokenizer: str, output: str) -> None:
    """Write the documents as compressed token files."""
    write_token_files(spark.read.parquet(documents), output, tokenizer)


STEPS = (
    archive,
    unarchive,
    extract,
    quality,
    near_dedup,
    cut_bytes,
    cut_words,
    cut_benchmark,
    redact,
    pieces,
    tokens,
)


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected step on the given paths."""
    parser = argparse.ArgumentParser(prog="smeltery.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for step in STEPS:
        name = step.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=step.__doc__, description=step.__doc__
        )
        subparser.set_defaults(step=step)
        for param_name in list(signature(step).parameters)[1:]:
            subparser.add_argument(param_name)
    step_args = vars(parser.parse_args(arguments))
    selected_step = step_args.pop("step")
    spark = SparkSession.getActiveSession() or build_session()
    configure_arrow_batch_size(spark)
    selected_step(spark, **step_args)


def _apply_text_removal(
    docs: DataFrame, remove_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return remove_fn(docs).withColumn("text", col("kept_text")).to(docs.schema)
