"""Order statistics that avoid sorting an entire table or skewed group in a single task.

Ranks and medians both need the number of rows that precede a value. Rows are first counted per
distinct value, and the values are grouped into narrow range buckets (``band``). One window computes
a running total across buckets, whose number is bounded by the range of a double; another runs
within each bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    dense_rank,
    expr,
    lit,
    posexplode,
    row_number,
    spark_partition_id,
    struct,
    when,
)

_BUCKETS_PER_VALUE = 1024


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str,
    *,
    dense: bool = False,
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based rank in ``rank_column``.

    Each input partition emits at most ``k`` rows per group. Spark applies this limit automatically
    for a small ``k``; a larger ``k`` needs an explicit per-partition step. With ``dense``, rows
    that tie on ``order_by`` share a rank and count once toward ``k``.
    """
    rank_fn = dense_rank() if dense else row_number()

    def take_top_k(rows: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        rank = rank_fn.over(Window.partitionBy(*partition_keys).orderBy(*order_by))
        return rows.withColumn(rank_column, rank).filter(col(rank_column) <= k)

    if k >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("_part", spark_partition_id())
        df = take_top_k(with_partition_id, [*keys, "_part"]).drop("_part", rank_column)
    return take_top_k(df, keys)


def _range_bucket_sql(value: str, width: float) -> str:
    """Return SQL that maps ``value`` to ordered log-scale buckets of relative ``width``."""
    return f"bigint(signum({value}) * floor(log1p(abs({value})) / {width}))"


def hash_bucket_sql(key: str) -> str:
    """Return SQL that hashes ``key`` into the ``part`` buckets of :func:`descending_ranks_sql`."""
    return f"pmod(xxhash64({key}), {_BUCKETS_PER_VALUE})"


def descending_ranks_sql(source: str, column: str, salt_key: str | None = None) -> str:
    """Return SQL that computes the ``rank`` of each distinct ``value`` of a numeric column.

    The largest value has rank 1, ties share a rank and leave gaps, and nulls rank last. With
    ``salt_key``, each value has one row per non-empty hash bucket (``part``) of that key, so
    joining on value and part distributes a frequent value across many tasks.
    """
    salt_sql = f"{hash_bucket_sql(salt_key)} AS part," if salt_key else ""
    return f"""
        WITH value_counts AS (
            SELECT {_range_bucket_sql(column, width=0.02)} AS band, {column} AS value, {salt_sql} count(*) AS n
            FROM {source} GROUP BY ALL
        ), bands AS (
            SELECT band, sum(sum(n)) OVER (ORDER BY band DESC) - sum(n) AS above
            FROM value_counts GROUP BY band
        )
        SELECT v.* EXCEPT (band, n),
               int(above + sum(n) OVER (PARTITION BY v.band ORDER BY value DESC)
                   - sum(n) OVER (PARTITION BY v.band, value) + 1) AS rank
        FROM value_counts v JOIN bands b ON v.band <=> b.band
    """


def with_medians(
    groups: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    weight: str = "1",
    /,
    **columns: str,
) -> DataFrame:
    """Add exact per-group medians of ``rows`` to ``groups``, specified as ``result_name="column"``.

    The median is the middle non-null value or the mean of the two middle values, and is null if
    there are none. Null keys form their own groups. Each row is counted ``weight`` times.
    """
    series_keys = ["_group", "_measure"]
    values = array(*(col(column).cast("double") for column in columns.values()))
    value_counts = (
        rows.withColumn("n", expr(weight))
        .select(*keys, "n", posexplode(values).alias("_measure", "value"))
        .filter(col("value").isNotNull())
        .groupBy(*keys, "_measure", "value")
        .agg(F.sum("n").alias("n"))
        .select(struct(*keys).alias("_group"), "_measure", "value", "n")
        # A nullable join key would make the join below add a filter, causing a second input scan.
        .withColumn(
            "band", coalesce(expr(_range_bucket_sql("value", width=0.001)), lit(0))
        )
    )

    def contains_median(offset: Column) -> Column:
        return (2 * offset <= col("total")) & (col("total") <= 2 * (offset + col("n")))

    series_window = Window.partitionBy(*series_keys)
    median_buckets = (
        value_counts.groupBy(*series_keys, "band")
        .agg(F.sum("n").alias("n"))
        .withColumn("below", F.sum("n").over(series_window.orderBy("band")) - col("n"))
        .withColumn("total", F.sum("n").over(series_window))
        .filter(contains_median(col("below")))
        .drop("n")
    )
    running_count = F.sum("n").over(
        Window.partitionBy(*series_keys, "band").orderBy("value")
    )
    medians = (
        value_counts.join(median_buckets, [*series_keys, "band"])
        .repartition("_group")
        .withColumn("before", col("below") + running_count - col("n"))
        .filter(contains_median(col("before")))
        .groupBy("_group")
        .agg(
            *(
                avg(when(col("_measure") == position, col("value"))).alias(name)
                for position, name in enumerate(columns)
            )
        )
    )
    keyed_groups = groups.withColumn("_group", struct(*keys))
    return keyed_groups.join(medians, "_group", "left").drop("_group")
