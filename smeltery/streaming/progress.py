"""Helpers for awaiting streaming queries and summarizing their progress metrics."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from smeltery.sources.datasets import literal_table

# Spark retains only the last 100 progress updates per query, so long runs must be polled.
_POLL_SECONDS = 5

_RULE_OUTCOME_SCHEMA = """
    dataset STRING, rule_name STRING, checked_rows BIGINT, failed_rows BIGINT, kept_rows BIGINT
"""


@dataclass(frozen=True)
class RunReport:
    """Metrics for a single run of a streaming query.

    ``batches`` is the number of non-empty micro-batches. ``rule_counts`` maps each dataset to the
    counts observed by :meth:`smeltery.operators.quality.Rules.keep_valid`.
    """

    input_rows: int
    batches: int
    rows_per_second: float
    rule_counts: dict[str, dict[str, int]]

    @classmethod
    def from_progress(cls, progress: Iterable[StreamingQueryProgress]) -> RunReport:
        """Aggregate progress updates, such as an active query's ``recentProgress``."""
        batches = [batch for batch in progress if batch.numInputRows]
        input_rows = sum(batch.numInputRows for batch in batches)
        seconds = sum(max(batch.batchDuration, 1) for batch in batches) / 1000
        counts = defaultdict(Counter)
        for batch in batches:
            for dataset, metrics in batch.observedMetrics.items():
                counts[dataset].update(metrics.asDict())
        rule_counts = {dataset: dict(totals) for dataset, totals in counts.items()}
        return cls(
            input_rows,
            len(batches),
            input_rows / seconds if input_rows else 0.0,
            rule_counts,
        )


def finish(*queries: StreamingQuery) -> dict[str, RunReport]:
    """Wait for all queries to terminate and return their reports, keyed by table name.

    If a query fails, stop the others and propagate its exception.
    """
    progress = {query.name: {} for query in queries}
    try:
        for awaited_query in queries:
            terminated = False
            while not terminated:
                terminated = awaited_query.awaitTermination(_POLL_SECONDS)
                for query in [awaited_query] if terminated else queries:
                    non_empty = (
                        batch for batch in query.recentProgress if batch.numInputRows
                    )
                    progress[query.name].update(
                        (batch.batchId, batch) for batch in non_empty
                    )
    finally:
        for query in queries:
            if query.isActive:
                query.stop()
    return {
        name: RunReport.from_progress(batches.values())
        for name, batches in progress.items()
    }


def rule_outcomes(spark: SparkSession, reports: Iterable[RunReport]) -> DataFrame:
    """Return one row for each data quality rule evaluated in the reported runs."""
    outcomes = [
        (dataset, rule, counts["checked_rows"], failed_rows, counts["kept_rows"])
        for report in reports
        for dataset, counts in report.rule_counts.items()
        for rule, failed_rows in counts.items()
        if rule not in ("checked_rows", "kept_rows")
    ]
    return literal_table(spark, outcomes, _RULE_OUTCOME_SCHEMA)
