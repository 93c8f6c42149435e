"""Event-time window aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, timestamp_seconds

from smeltery.functions.times import utc_midnight
from smeltery.operators.aggregate import summarize


def aggregate_daily(
    df: DataFrame,
    time_col: str,
    watermark_delay: str,
    keys: Sequence[str],
    /,
    **measures: str,
) -> DataFrame:
    """Aggregate by ``keys`` and ``day``, which is ``time_col`` truncated to UTC midnight.

    Rows with a null event time are dropped. Batch input returns every day. A stream in append mode
    emits each day once, when event time is ``watermark_delay`` past the end of that day. It then
    evicts the day's state and drops any late rows.
    """
    events_df = df.filter(col(time_col).isNotNull()).withColumn(
        "day", utc_midnight(col(time_col))
    )
    if not df.isStreaming:
        return summarize(events_df, ["day", *keys], **measures)
    # Clamp to the epoch: the watermark starts there, so earlier rows would immediately be late.
    clamped_time = greatest(col(time_col), timestamp_seconds(lit(0)))
    watermarked_df = events_df.withColumn("_clock", clamped_time).withWatermark(
        "_clock", watermark_delay
    )
    window = F.window("_clock", "1 day")
    return summarize(watermarked_df, [window, "day", *keys], **measures).drop("window")
