"""Persistent search indexes over a text column.

Requests have the columns ``query_id``, ``k`` and ``text``, plus any filter values; see
:mod:`smeltery.operators.matches`. Each match identifies its entry by the index's ``key`` column.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from smeltery.operators.columns import with_column_evaluated_once
from smeltery.operators.encoders import Encoder, WordEncoder
from smeltery.operators.joins import lookup_join
from smeltery.operators.matches import NO_FILTERS, Filters
from smeltery.operators.vector_search import search_exact
from smeltery.operators.word_search import search_words, tokenize_text
from smeltery.session import stage, temporary_stages
from smeltery.storage import filesystem
from smeltery.storage.tables import SwapTable
from smeltery.storage.warehouse import Schema

_FITTED_ENCODER_PATH = "_fitted"


@dataclass(frozen=True)
class _Index:
    schema: Schema
    name: str
    key: str
    text: str
    filters: Filters = NO_FILTERS

    @property
    def table(self) -> SwapTable:
        """The backing table, with the source columns and the derived search columns."""
        return self.schema.swap_table(self.name)

    def look_up(self, matches_df: DataFrame, *columns: str) -> DataFrame:
        """Join index columns onto the matches, fetching each matched entry only once."""
        matches_df = stage(matches_df, "matches")
        index_df = self.table.read().select(self.key, *columns)
        lookup_df = stage(
            index_df.join(matches_df.select(self.key).distinct(), self.key, "semi"),
            "found",
        )
        return lookup_join(matches_df, lookup_df, self.key).select(
            *matches_df.columns, *columns
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Sort each partition by the filter columns so that scans can skip pages."""
        return (
            df.sortWithinPartitions(*self.filters.columns)
            if self.filters.columns
            else df
        )

    def _entries(self) -> DataFrame:
        return self.table.read().withColumnRenamed(self.key, "id")


@dataclass(frozen=True)
class WordIndex(_Index):
    """An index that scores by exact cosine similarity of word counts. Allows duplicate keys."""

    def rebuild(self, source_df: DataFrame) -> None:
        """Rebuild the index from ``source_df``."""
        self.table.replace(tokenize_text(self._laid_out(source_df), self.text))

    def search(self, requests_df: DataFrame) -> DataFrame:
        """Return the top matches for each request among entries that share a word with it."""
        matches_df = search_words(
            self._entries(), tokenize_text(requests_df, "text"), self.filters
        )
        return matches_df.withColumnRenamed("id", self.key)


@dataclass(frozen=True)
class VectorIndex(_Index):
    """An index with one ``embedding`` per key. Source keys must be unique and non-null.

    If no ``encoder`` is given, a rebuild calls ``fit`` on the source and saves the fitted encoder
    with the vectors, so that later syncs and searches produce comparable embeddings.
    """

    encoder: Encoder | None = None
    fit: Callable[[DataFrame, str], WordEncoder] = WordEncoder.fit_keywords

    def rebuild(self, source_df: DataFrame) -> None:
        """Rebuild the index, embedding every row of ``source_df``."""
        with temporary_stages(self.schema.spark) as temp_stage:
            input_df = (
                source_df if self.encoder else temp_stage(source_df, "index_source")
            )
            encoder = self.encoder or self.fit(input_df, self.text)
            self._store(self._embedded(input_df, encoder), encoder)

    def sync(self, source_df: DataFrame) -> DataFrame:
        """Sync the index with ``source_df``, embedding only new and changed rows.

        Returns every key with its ``sync_action``: inserted, updated, deleted or unchanged.
        Insert-only changes are appended; any update or delete rewrites the index.
        """
        index_df = self.table.read()
        old, new = col("old"), col("new")
        action = (
            when(old.isNull(), "inserted")
            .when(new.isNull(), "deleted")
            .when(old == new, "unchanged")
            .otherwise("updated")
        )
        row = struct(*source_df.columns)
        joined_df = index_df.select(self.key, row.alias("old")).join(
            source_df.select(self.key, row.alias("new")), self.key, "full"
        )
        row_to_embed = when(~old.eqNullSafe(new), new).alias("new")
        actions_df = stage(
            joined_df.select(self.key, action.alias("sync_action"), row_to_embed),
            "sync",
        )
        with temporary_stages(self.schema.spark) as temp_stage:
            changes_df = temp_stage(
                actions_df.filter("sync_action != 'unchanged'").drop("new"), "changed"
            )
            self._apply(
                index_df, changes_df, actions_df.filter(new.isNotNull()).select("new.*")
            )
        return actions_df.drop("new")

    def search(self, requests_df: DataFrame) -> DataFrame:
        """Return exact nearest neighbors by cosine similarity, skipping requests with no words."""
        embedding = self._encoder().encode(col("text"))
        queries_df = with_column_evaluated_once(
            requests_df, "embedding", embedding
        ).dropna(subset="embedding")
        matches_df = search_exact(
            self._entries().dropna(subset="embedding"), queries_df, self.filters
        )
        return matches_df.withColumnRenamed("id", self.key)

    def _apply(
        self, index_df: DataFrame, changes_df: DataFrame, upserts_df: DataFrame
    ) -> None:
        """Remove the keys in ``changes_df`` from the index, then embed and add ``upserts_df``."""
        if actions := {
            action
            for (action,) in changes_df.select("sync_action").distinct().collect()
        }:
            encoder = self.encoder or self._encoder().knowing(upserts_df, self.text)
            embedded_df = self._embedded(upserts_df, encoder)
            if actions == {"inserted"}:
                self._save(encoder, self.table.location)
                embedded_df.write.save(self.table.location, self.table.format, "append")
            else:
                self._store(
                    embedded_df.unionByName(
                        index_df.join(changes_df, self.key, "anti")
                    ),
                    encoder,
                )

    def _store(self, entries_df: DataFrame, encoder: Encoder) -> None:
        with self.table.replacing(entries_df) as folder:
            self._save(encoder, folder)

    def _save(self, encoder: Encoder, folder: str) -> None:
        """Save a fitted encoder with the vectors, marking it as current only once it is written."""
        if self.encoder is None:
            spark = self.schema.spark
            encoder_dir = f"{folder}/{_FITTED_ENCODER_PATH}"
            version = (
                filesystem.max_numeric_suffix(spark, encoder_dir, "encoder-") or 0
            ) + 1
            encoder.save(spark, f"{encoder_dir}/encoder-{version}")
            filesystem.write_line(spark, f"{encoder_dir}/current-{version}")

    def _encoder(self) -> Encoder:
        spark = self.schema.spark
        encoder_dir = f"{self.table.location}/{_FITTED_ENCODER_PATH}"
        version = filesystem.max_numeric_suffix(spark, encoder_dir, "current-")
        return self.encoder or WordEncoder.load(
            spark, f"{encoder_dir}/encoder-{version}"
        )

    def _embedded(self, df: DataFrame, encoder: Encoder) -> DataFrame:
        return self._laid_out(df).withColumn(
            "embedding", encoder.encode(col(self.text))
        )
