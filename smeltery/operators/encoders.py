"""Encoders that embed a text column as unit vectors. Text with no words is encoded as null."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    arrow_udf,
    col,
    conv,
    explode,
    md5,
    substring,
    when,
)

from smeltery.functions import vectors
from smeltery.functions.text import WORD_PATTERN, words

_TOPIC_WORD_FRACTION = 0.02

Model = Callable[[Sequence[str]], np.ndarray]


class Encoder(Protocol):
    """Interface for deterministic encoders from text to fixed-length ``array<float>`` vectors."""

    def encode(self, text: Column) -> Column:
        """Return the embedding of each text."""


@dataclass(frozen=True, eq=False)
class WordEncoder:
    """Encoder that uses a random projection of weighted word counts, with no pretrained model.

    An unfitted encoder weights all words equally, so the cosine similarity of two embeddings
    approximates that of their word counts. A fitted encoder stores the document count in ``texts``
    and document frequencies in a fixed-size count-min sketch: the ``counts`` of its non-empty
    ``buckets``. Text with only out-of-vocabulary words is encoded as null, so a nonsense query
    matches nothing.
    """

    dimension: int = 256
    buckets: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))
    counts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    texts: int = 0
    min_share: float = 0.0
    projection: np.ndarray | None = None

    @classmethod
    def fit_keywords(
        cls, df: DataFrame, text_column: str, min_share: float = 0.0
    ) -> WordEncoder:
        """Fit a keyword search encoder that gives rarer words higher weights.

        Below a relative document frequency of ``min_share``, rarer words get lower weights instead.
        """
        buckets, counts = _build_count_min_sketch(df, text_column)
        if not len(buckets):
            return cls()
        [num_documents] = vectors.estimate_document_frequency(
            [""], buckets, counts
        ).tolist()
        return cls(
            buckets=buckets, counts=counts, texts=num_documents, min_share=min_share
        )

    def knowing(self, df: DataFrame, text_column: str) -> WordEncoder:
        """Return an encoder whose vocabulary also includes the words in ``df``.

        New words get a count of 1, which leaves existing embeddings unchanged.
        """
        if not self.texts:
            return self
        new_buckets = np.setdiff1d(
            _build_count_min_sketch(df, text_column)[0], self.buckets
        )
        indices = np.searchsorted(self.buckets, new_buckets)
        buckets = np.insert(self.buckets, indices, new_buckets)
        counts = np.insert(self.counts, indices, 1)
        return replace(self, buckets=buckets, counts=counts)

    @classmethod
    def fit_subjects(
        cls, df: DataFrame, text_column: str, num_topics: int = 64
    ) -> WordEncoder:
        """Fit a topic encoder using latent semantic analysis (LSA).

        Embeddings are projected onto the top principal components, each scaled by its standard
        deviation. Co-occurring words get similar directions, so documents on the same topic are
        close even if they share no words. Rare words, which are mostly names and case numbers, are
        downweighted.
        """
        keyword_encoder = cls.fit_keywords(df, text_column, _TOPIC_WORD_FRACTION)
        embed_slices = keyword_encoder._slice_embedder()

        # Embedding in a separate step would require a second Python worker per task.
        def accumulate_moments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return vectors.compute_second_moments(
                chunk for b in batches for chunk in embed_slices(b[0])
            )

        tokenized = df.filter(col(text_column).rlike(WORD_PATTERN)).select(
            words(col(text_column)).alias("words")
        )
        partial_sums = tokenized.mapInArrow(
            accumulate_moments, "position BIGINT, value DOUBLE"
        )
        sums = (
            partial_sums.groupBy("position")
            .sum("value")
            .toArrow()
            .sort_by("position")[1]
        )
        if not len(sums):
            return keyword_encoder
        moments = (
            np.asarray(sums).reshape(keyword_encoder.dimension + 1, -1)
            / sums[0].as_py()
        )
        mean = moments[0, 1:]
        variances, components = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))
        loadings = components[:, -num_topics:] * np.sqrt(
            np.abs(variances[-num_topics:])
        )
        return replace(
            keyword_encoder, projection=np.vstack([mean, loadings.T]).copy(order="C")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WordEncoder:
        """Load an encoder written by :meth:`save`."""
        table = spark.read.parquet(path).toArrow()
        [settings] = table.drop_columns(["buckets", "counts"]).to_pylist()
        if settings["projection"] is not None:
            settings["projection"] = np.array(settings["projection"])
        sketch = {
            name: table[name][0].values.to_numpy() for name in ("buckets", "counts")
        }
        return cls(**settings, **sketch)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the encoder to a new directory as a single Parquet row."""
        projection = None if self.projection is None else self.projection.tolist()
        row = {name: [value] for name, value in vars(self).items()}
        row["projection"] = pa.array([projection], pa.list_(pa.list_(pa.float64())))
        spark.createDataFrame(pa.table(row)).coalesce(1).write.parquet(path)

    def encode(self, text: Column) -> Column:
        """Return the embedding of each text."""
        return self.encode_words(words(text))

    def encode_words(self, word_list: Column) -> Column:
        """Return the embedding of each pre-tokenized text."""
        embed_slices = self._slice_embedder()

        def embed(word_lists: pa.Array) -> pa.Array:
            chunks = list(embed_slices(word_lists))
            return pa.chunked_array(chunks, pa.list_(pa.float32())).combine_chunks()

        return arrow_udf(embed, "array<float>")(word_list)

    def _slice_embedder(self) -> Callable[[pa.Array], Iterator[pa.Array]]:
        """Return an executor-side function that embeds a batch of word lists slice by slice."""
        sketch = (self.buckets, self.counts)
        dimension = self.dimension
        settings = (sketch, self.texts, self.min_share, dimension, self.projection)

        def embed_slices(word_lists: pa.Array) -> Iterator[pa.Array]:
            for batch in vectors.iter_word_batches(word_lists, dimension):
                yield vectors.embed_words(batch, *settings)

        return embed_slices


@dataclass(frozen=True)
class ModelEncoder:
    """A pretrained sentence encoder.

    ``load_model`` runs once per task. It returns a function that maps a list of texts to a matrix
    with one row per text, for example ``lambda: SentenceTransformer(path).encode``. Models truncate
    long inputs, so text longer than ``passage_length`` characters is split into passages.
    """

    load_model: Callable[[], Model]
    passage_length: int = 1_000

    def encode(self, text: Column) -> Column:
        """Return the embedding of each text. Each batch is deduplicated before inference."""
        load_model = self.load_model
        passage_length = self.passage_length

        def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = load_model()
            for texts in batches:
                yield vectors.embed_texts(texts, model, passage_length)

        return arrow_udf(embed, "array<float>")(when(text.rlike(WORD_PATTERN), text))


def _build_count_min_sketch(
    df: DataFrame, text_column: str
) -> tuple[np.ndarray, np.ndarray]:
    """Build a two-hash document frequency sketch and return its non-empty buckets and counts."""
    # Append an empty token to every document so that its frequency is the document count.
    tokens = array_append(array_distinct(words(col(text_column))), "")
    counts = df.select(explode(tokens).alias("word")).groupBy("word").count()
    hashes = (
        conv(substring(md5("word"), pos, 8), 16, 10).cast("long") for pos in (1, 9)
    )
    buckets = array_distinct(
        array(*((h % vectors.SKETCH_BUCKETS).cast("int") for h in hashes))
    )
    sums = counts.withColumn("bucket", explode(buckets)).groupBy("bucket").sum("count")
    table = sums.toArrow().sort_by("bucket")
    return table[0].to_numpy(), table[1].to_numpy()
