"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the schema of ``docs``, with ``n_chars`` matching the current text length.
Empty input produces empty output, and extra columns pass through regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from smeltery.llm.decontamination import decontaminate
from smeltery.llm.frames import configure_arrow_batch_size, store, temporary_stores
from smeltery.llm.pieces import encode_pieces
from smeltery.llm.pii import redact_personal_data
from smeltery.llm.quality import filter_quality
from smeltery.llm.queries import SENTENCEPIECE_MODEL
from smeltery.llm.segments import get_tokenizer_path
from smeltery.llm.simhash import drop_near_duplicates
from smeltery.sources.datasets import read_dataset


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, and drop short, repetitive and boilerplate-heavy documents.

    Null and empty texts are dropped as too short. Duplicate rows are kept or dropped together.
    """
    return _recompute_char_count(filter_quality(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id (nulls last) in each cluster.

    Identical rows count as duplicates, as do all texts that contain no words.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose benchmark overlap reaches 5% of their words; strip smaller overlaps.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    configure_arrow_batch_size(spark)
    return _recompute_char_count(
        decontaminate(docs, read_dataset(spark, sf_dir, "benchmark"))
    )


def pii_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags. No rows are dropped, and null text stays null."""
    configure_arrow_batch_size(spark)
    return _recompute_char_count(redact_personal_data(docs))


def sentence_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text, adding ``ids``, ``n_tokens`` and a ``lossless`` round-trip flag.

    No rows are dropped, and null or empty text produces no ids. Existing columns with these names
    are overwritten, and any column named ``decoded`` is dropped.
    """
    configure_arrow_batch_size(spark)
    encoded_df = encode_pieces(
        docs, get_tokenizer_path(SENTENCEPIECE_MODEL), decode=True
    )
    is_lossless = col("decoded") == coalesce("text", lit(""))
    new_columns = {"n_tokens": size("ids").cast("long"), "lossless": is_lossless}
    return encoded_df.withColumns(new_columns).drop("decoded")


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", near_dedup),
    ("benchmark_decontamination", decontamination),
    ("pii_redaction", pii_redaction),
    ("sentencepiece_encoding", sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` dataset, materializing each result as Parquet.

    Intermediate results are deleted once the final result has been written.
    """
    docs = read_dataset(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with temporary_stores(spark) as materialize:
        for name, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return store(last_stage(spark, docs, sf_dir), last_name)


def _recompute_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
