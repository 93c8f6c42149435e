import random
import statistics

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, expr, lit, md5, spark_partition_id

from smeltery.errors import InvalidInputError
from smeltery.operators import merge
from smeltery.operators.aggregate import facet_counts, get_rows_with_max
from smeltery.operators.columns import with_column_evaluated_once
from smeltery.operators.joins import find_hot_keys, lookup_join
from smeltery.operators.quality import QualityRules
from smeltery.operators.ranking import (
    descending_ranks_sql,
    top_k_per_group,
    with_medians,
)
from tests.support import column, final_plan, create_df, rows, utc


@pytest.fixture
def skewed_facts(spark):
    """Return facts with skewed join keys: one third 0, one third null, the rest uniform."""
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 1000 END")
    return spark.range(0, 24_000, numPartitions=16).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    return spark.range(1500).selectExpr("id % 900 AS key", "id AS value")


def test_lookup_join_broadcasts_small_lookup(skewed_facts, lookup):
    plan = final_plan(lookup_join(skewed_facts, lookup, "key"))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_mitigates_skew_and_matches_plain_join(
    skewed_facts, lookup, settings, how
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    joined_df = lookup_join(skewed_facts, lookup, "key", how)
    assert rows(joined_df) == rows(skewed_facts.join(lookup, "key", how))
    partition_sizes = column(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_find_hot_keys_returns_only_skewed_keys(skewed_facts):
    assert rows(find_hot_keys(skewed_facts, "key", 32)) == [(None, 11), (0, 11)]


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_returns_ranked_rows_per_group(spark, k):
    df = spark.range(0, 6000, numPartitions=4).selectExpr("id % 2 AS g", "id")
    top_df = top_k_per_group(df, ["g"], ["id"], k, "place")
    assert rows(top_df) == [(g, g + 2 * n, n + 1) for g in (0, 1) for n in range(k)]


def test_top_k_applies_partial_limit_before_shuffle(spark):
    top_df = top_k_per_group(
        spark.range(99).selectExpr("id % 2 AS g", "id"), ["g"], ["id"], 3, "place"
    )
    assert "row_number(), 3, Partial" in final_plan(top_df)


def test_descending_ranks_match_brute_force(spark):
    rng = random.Random(2)
    edge_cases = [None, 0.0, -0.0, 1e-9, -1e300, 1e300, 5.0, 5.0001, -5.0]
    values = [
        rng.choice([*edge_cases, round(rng.uniform(-9, 9), 2)]) for _ in range(500)
    ]
    numbers_df = create_df(spark, "x DOUBLE", *zip(values))
    ranks_df = spark.sql(descending_ranks_sql("{numbers}", "x"), numbers=numbers_df)
    non_null = [value for value in values if value is not None]
    assert dict(rows(ranks_df)) == {
        value: 1 + sum(value is None or other > value for other in non_null)
        for value in values
    }


def test_group_medians_match_statistics_median(spark):
    rng = random.Random(3)
    groups = {
        None: [1.0, 2.0],
        "single": [-4.0],
        "copies": [7.0] * 40 + [1.0, 99.0, None],
        "far apart": [-1e6, 1e9],
        "one band": [1000 + n / 1000 for n in range(100)],
        **{
            str(size): [round(rng.gauss(0, 9), 1) for _ in range(size)]
            for size in range(2, 30)
        },
    }
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = create_df(spark, "g STRING, x DOUBLE", *pairs, ("empty", None))
    medians = dict(rows(with_medians(df.select("g").distinct(), df, ["g"], median="x")))
    assert medians.pop("empty") is None
    assert medians == {
        key: statistics.median(value for value in values if value is not None)
        for key, values in groups.items()
    }


def test_get_rows_with_max_includes_ties(spark):
    df = create_df(spark, "id INT, x INT", (1, 5), (2, 5), (3, 4), (4, None))
    assert column(get_rows_with_max(df, "x"), "id") == [1, 2]
    assert get_rows_with_max(df.limit(0), "x").isEmpty()


def test_facet_counts_include_values_with_no_matches(spark):
    df = create_df(spark, "plan STRING, x INT", ("a", 30), ("a", None), (None, 1))
    assert rows(facet_counts(df, ["plan"], col("x") > 20)) == [
        (None, 1, 0),
        ("a", 2, 1),
    ]


def test_column_evaluated_once_is_not_inlined_into_filters(spark):
    hashed_df = with_column_evaluated_once(
        spark.range(9), "h", md5(col("id").cast("string"))
    )
    assert final_plan(hashed_df.filter("h > '1' AND h < 'e'")).count("md5(") == 1


RULES = QualityRules(
    "people", {"has_name": "name IS NOT NULL", "is_adult": "age >= 18"}
)


def test_quality_rules_treat_null_result_as_failure(spark):
    people_df = create_df(
        spark, "name STRING, age INT", ("a", 20), ("b", None), (None, 3), (None, 30)
    )
    assert rows(RULES.keep_valid(people_df)) == [("a", 20)]
    assert rows(RULES.report(people_df)) == [
        ("people", "has_name", 4, 2, 1),
        ("people", "is_adult", 4, 2, 1),
    ]
    with pytest.raises(InvalidInputError, match="'is_adult': 1"):
        RULES.require(people_df.filter("name IS NOT NULL"))


KEYED_SCHEMA = "id INT, a STRING, b STRING"


def test_upsert_overwrites_with_null_and_never_matches_null_keys(spark):
    target_df = create_df(
        spark,
        KEYED_SCHEMA,
        (1, "old", "old"),
        (2, "kept", "kept"),
        (None, "old", "old"),
    )
    source_df = create_df(
        spark, KEYED_SCHEMA, (1, None, "new"), (3, "new", "new"), (None, "new", "new")
    )
    assert rows(merge.upsert(target_df, source_df, ["id"], ["a"])) == [
        (None, "new", "new"),
        (None, "old", "old"),
        (1, None, "old"),
        (2, "kept", "kept"),
        (3, "new", "new"),
    ]
    assert (1, None, "new") in rows(merge.upsert(target_df, source_df, ["id"]))
    with pytest.raises(InvalidInputError, match="typo"):
        merge.upsert(target_df, source_df, ["id"], ["typo"])


def test_require_unique_keys_deduplicates_and_rejects_conflicts(spark):
    duplicates_df = create_df(
        spark,
        KEYED_SCHEMA,
        (1, "a", None),
        (1, "a", None),
        (None, "x", ""),
        (None, "y", ""),
    )
    assert merge.require_unique_keys(duplicates_df, ["id"]).count() == 3
    with pytest.raises(
        SparkRuntimeException, match='different rows for the key {"id":1}'
    ):
        merge.require_unique_keys(
            duplicates_df.union(create_df(spark, KEYED_SCHEMA, (1, "a", ""))), ["id"]
        ).count()


def test_scd2_tracks_changes_to_and_from_null(spark):
    days = [utc(f"2024-01-0{day}") for day in range(1, 6)]
    states = [
        ("x", "first"),
        ("x", "ignored"),
        (None, "second"),
        (None, "second"),
        ("x", "third"),
    ]
    history_df, *update_dfs = (
        merge.open_scd2_versions(create_df(spark, KEYED_SCHEMA, (1, *state)), lit(day))
        for day, state in zip(days, states, strict=True)
    )
    for update_df in update_dfs:
        history_df = merge.merge_scd2_versions(history_df, update_df, ["id"], ["a"])
    assert rows(
        history_df, "b", "effective_start_date", "effective_end_date", "is_current"
    ) == [
        ("first", days[0], days[2], False),
        ("second", days[2], days[4], False),
        ("third", days[4], None, True),
    ]


def test_change_feed_captures_inserts_updates_and_deletes(spark):
    old_df = create_df(spark, "id INT, a STRING", (1, None), (2, None), (3, "gone"))
    new_df = create_df(spark, "id INT, a STRING", (1, None), (2, ""), (4, "come"))
    assert rows(merge.compute_change_feed(old_df, new_df, ["id"])) == [
        (2, None, "update_preimage"),
        (2, "", "update_postimage"),
        (3, "gone", "delete"),
        (4, "come", "insert"),
    ]
