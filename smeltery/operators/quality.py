"""Row-level data quality rules: drop invalid rows, count failures, score rows or reject a batch."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, expr, inline, lit, struct

from smeltery.errors import InvalidInputError


@dataclass(frozen=True)
class QualityRules:
    """Named SQL conditions that each row of ``dataset`` must satisfy. Null counts as a failure."""

    dataset: str
    conditions: Mapping[str, str]

    def keep_valid(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass every rule.

        For streams, metrics are collected in the same pass. The run report lists them under the
        dataset name: ``checked_rows``, ``kept_rows`` and a failure count per rule.
        """
        if df.isStreaming:
            df = df.observe(self.dataset, *self._counts())
        return df.filter(self._passes_all())

    def report(self, df: DataFrame) -> DataFrame:
        """Return one row per rule with its checked and failed counts and the overall kept count."""
        rule_results = [
            struct(lit(name).alias("rule_name"), col(name).alias("failed_rows"))
            for name in self.conditions
        ]
        return (
            df.agg(*self._counts())
            .select(
                lit(self.dataset).alias("dataset"), inline(array(*rule_results)), "*"
            )
            .select("dataset", "rule_name", "checked_rows", "failed_rows", "kept_rows")
        )

    def require(self, df: DataFrame) -> DataFrame:
        """Return ``df`` unchanged, or raise ``InvalidInputError`` if any row fails a rule."""
        if not df.filter(~self._passes_all().eqNullSafe(True)).isEmpty():
            counts = df.agg(*self._counts()).first()
            failures = {name: counts[name] for name in self.conditions if counts[name]}
            raise InvalidInputError(f"rows of {self.dataset} fail rules: {failures}")
        return df

    def _passes_all(self) -> Column:
        return reduce(operator.and_, map(expr, self.conditions.values()))

    def _counts(self) -> list[Column]:
        return [
            count("*").alias("checked_rows"),
            count_if(self._passes_all()).alias("kept_rows"),
            *(
                count_if(~expr(condition).eqNullSafe(True)).alias(name)
                for name, condition in self.conditions.items()
            ),
        ]


def add_quality_score(
    df: DataFrame, checks: Mapping[str, str], score_column: str
) -> DataFrame:
    """Add a flag per check and a score counting passed checks. A null flag makes the score null."""
    flagged = df.withColumns(
        {name: expr(condition) for name, condition in checks.items()}
    )
    check_scores = [col(name).cast("int") for name in checks]
    return flagged.withColumn(score_column, reduce(operator.add, check_scores))
