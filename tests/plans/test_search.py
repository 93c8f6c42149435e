from collections import defaultdict

import numpy as np
import pytest

from smeltery.operators.encoders import ModelEncoder
from smeltery.plans.energy.queries import daily_usage
from smeltery.plans.search import context, duckdb_sql, queries, usage
from smeltery.session import stage
from tests.support import (
    SEARCH_REQUEST_SCHEMA,
    final_plan,
    create_df,
    records,
    rows,
    run_sql,
)


def test_approximate_neighbours_score_close_to_exact_top_five(spark, either_dir):
    valid_rows = records(run_sql(duckdb_sql.VALID_VECTORS, either_dir))
    index_by_id = {row["vec_id"]: i for i, row in enumerate(valid_rows)}
    vectors = np.array([row["v"] for row in valid_rows])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))

    neighbours = defaultdict(list)
    for vec_id, rank, neighbour_id, score in rows(
        queries.approximate_neighbours(spark, either_dir)
    ):
        neighbours[vec_id].append((-score, neighbour_id))
        assert rank == len(neighbours[vec_id])
        assert score == pytest.approx(
            scores[index_by_id[vec_id], index_by_id[neighbour_id]]
        )
    assert neighbours.keys() == index_by_id.keys()
    assert all(
        len(set(top_k)) == 5 and top_k == sorted(top_k) for top_k in neighbours.values()
    )
    mean_score = -np.mean(
        [score for top_k in neighbours.values() for score, _ in top_k]
    )
    assert mean_score >= 0.95 * np.sort(scores)[:, -5:].mean()


def test_semantic_search_applies_filters(spark, data_dir):
    requests = {
        r["request_id"]: r for r in records(run_sql("FROM search_requests", data_dir))
    }
    matches = records(queries.semantic_search(spark, data_dir))
    assert matches
    for match in matches:
        request = requests[match["request_id"]]
        assert request["filter_state"] in (None, match["state"])
        assert request["filter_plan_name"] in (None, match["plan_name"])
        assert match["total_kwh_daily"] > (request["filter_kwh_above"] or 0)
        assert match["match_rank"] <= (request["num_results"] or 5)


def test_search_with_model_encoder_matches_synonyms_within_filters(
    spark, data_dir, tmp_path
):
    def load_model():
        topics = [{"High", "guzzlers"}, {"Medium"}, {"Low"}]
        return lambda texts: [
            [len(topic & set(t.split())) for topic in topics] for t in texts
        ]

    for name in ("meter_readings", "energy_customers", "energy_plans"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{data_dir}/{name}.parquet")
    high_usage = (
        daily_usage(spark, data_dir).dropna().filter("total_kwh_daily > 21").first()
    )
    requests = create_df(
        spark,
        SEARCH_REQUEST_SCHEMA,
        (1, "usage", None, "guzzlers", high_usage.state, high_usage.plan_name, 21.0, 1),
        (2, "usage", None, "guzzlers", "Nowhere", None, None, 1),
    )
    requests.write.parquet(f"{tmp_path}/search_requests.parquet")
    [match] = queries.semantic_search(
        spark, str(tmp_path), ModelEncoder(load_model)
    ).collect()
    assert (match.request_id, match.state, match.plan_name) == (
        1,
        high_usage.state,
        high_usage.plan_name,
    )
    assert (
        match.total_kwh_daily > 21
        and match.score == 1
        and "guzzlers" not in match.search_text
    )


def test_vector_search_finds_customers_by_name(spark, schema, data_dir):
    usage_df = stage(daily_usage(spark, data_dir).dropna(), "usage")
    index = usage.vector_index(schema)
    index.rebuild(usage.build_unique_entries(usage_df))
    name_expr = "first_name || ' ' || last_name"
    requests = usage_df.selectExpr(
        f"{name_expr} AS query_id", f"{name_expr} AS text", "1 AS k"
    ).distinct()
    top_matches = index.search(requests).join(index.table.read(), "record_id")
    hits = [
        query.lower() in text.lower()
        for query, text in rows(top_matches, "query_id", "search_text")
    ]
    assert len(hits) == requests.count()
    assert np.mean(hits) >= 0.95


def test_answer_context_avoids_cross_join(spark, data_dir):
    plan = final_plan(queries.answer_context(spark, data_dir))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_conversation_context_truncates_only_long_answers(spark):
    # Synthetic chat turns.
    turns = [("user", "u" * 151), ("assistant", "a" * 150), ("assistant", "b" * 151)]
    conversations = create_df(
        spark,
        "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
        *((1, i, *turn) for i, turn in enumerate(turns)),
        *((2, i, *turn) for i, turn in enumerate(turns[:2])),
        (3, 0, "system", "Be brief."),
    )
    expected_context = (
        f"User asked: {'u' * 151}\n"
        f"Assistant answered: {'a' * 150}\n"
        f"Assistant answered: {'b' * 150}...\n"
    )
    history = [f"{role}: {text}" for role, text in turns]
    assert rows(context.build_conversation_context(conversations)) == [
        (1, 3, expected_context, history),
        (2, 2, "", history[:2]),
        (3, 0, "", []),
    ]
