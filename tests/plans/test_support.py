import re

import numpy as np
import pytest

from smeltery.errors import InvalidInputError
from smeltery.operators.encoders import ModelEncoder
from smeltery.plans.support import queries
from smeltery.plans.support.job import (
    SUBSCRIBER_SCHEMA,
    TICKET_SCHEMA,
    SupportJob,
    define_credit_function,
)
from smeltery.plans.support.suggestions import suggest_backlog_resolutions
from tests.support import (
    SEARCH_REQUEST_SCHEMA,
    column,
    create_df,
    records,
    rows,
    run_sql,
)


def distinct_tickets(data_dir):
    return records(
        run_sql("SELECT DISTINCT * FROM support_tickets ORDER BY ticket_id", data_dir)
    )


def word_cosine_similarities(tickets):
    token_lists = [re.findall(r"[^\W_]+", ticket["issue"] or "") for ticket in tickets]
    vocabulary = {
        word: i
        for i, word in enumerate({w.lower() for tokens in token_lists for w in tokens})
    }
    counts = np.zeros((len(token_lists), len(vocabulary)))
    for row, tokens in enumerate(token_lists):
        np.add.at(counts[row], [vocabulary[word.lower()] for word in tokens], 1)
    unit_vectors = counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
    return unit_vectors @ unit_vectors.T


def test_backlog_suggestions_score_close_to_exact_search(spark, either_dir):
    tickets = distinct_tickets(either_dir)
    index_by_id = {ticket["ticket_id"]: i for i, ticket in enumerate(tickets)}
    is_resolved = np.array([ticket["resolution"] is not None for ticket in tickets])
    scores = word_cosine_similarities(tickets)
    best_scores = scores[:, is_resolved].max(axis=1)

    suggestions = rows(queries.backlog_suggestions(spark, either_dir))
    assert [index_by_id[row[0]] for row in suggestions] == np.flatnonzero(
        ~is_resolved
    ).tolist()
    for ticket_id, suggested_id, score, resolution in suggestions:
        if best_scores[index_by_id[ticket_id]] == 0:
            assert (suggested_id, score, resolution) == (None, None, None)
        else:
            assert (
                resolution
                == tickets[index_by_id[suggested_id]]["resolution"]
                is not None
            )
            assert score == pytest.approx(
                scores[index_by_id[ticket_id], index_by_id[suggested_id]]
            )
    assert (
        sum(row[2] or 0 for row in suggestions)
        >= 0.95 * best_scores[~is_resolved].sum()
    )


def test_backlog_suggestions_include_low_similarity_matches(spark):
    rng = np.random.default_rng(8)
    issues = [" ".join(map(str, rng.integers(5000, size=20))) for _ in range(800)]
    tickets = [
        (str(i), issue, None if i < 100 else "Fixed.") for i, issue in enumerate(issues)
    ]
    tickets_df = create_df(
        spark, "ticket_id STRING, issue STRING, resolution STRING", *tickets
    )
    best_scores = word_cosine_similarities([{"issue": issue} for issue in issues])[
        :100, 100:
    ].max(axis=1)
    assert column(suggest_backlog_resolutions(tickets_df), "score") == pytest.approx(
        sorted(best_scores)
    )


def test_embeddings_are_unit_vectors_or_null_without_tokens(spark, awkward_dir):
    embeddings = dict(rows(queries.embedding_index(spark, awkward_dir)))
    embedding_by_issue = {}
    tickets = distinct_tickets(awkward_dir)
    assert len(embeddings) == len(tickets)
    for ticket in tickets:
        embedding = embeddings[ticket["ticket_id"]]
        assert embedding_by_issue.setdefault(ticket["issue"], embedding) == embedding
        if re.search(r"[^\W_]", ticket["issue"] or ""):
            assert np.linalg.norm(embedding) == pytest.approx(1, abs=1e-5)
        else:
            assert embedding is None


def test_embedding_category_accuracy_is_close_to_bag_of_words(spark, data_dir):
    embeddings = dict(rows(queries.embedding_index(spark, data_dir)))
    labelled = (ticket for ticket in distinct_tickets(data_dir) if ticket["category"])
    tickets = [ticket for ticket in labelled if embeddings[ticket["ticket_id"]]]
    issues = np.array([ticket["issue"] for ticket in tickets], dtype=object)
    categories = np.array([ticket["category"] for ticket in tickets])
    vectors = np.array([embeddings[ticket["ticket_id"]] for ticket in tickets])

    def compute_nearest_neighbour_accuracy(scores):
        nearest = np.where(issues[:, None] == issues, -2, scores).argmax(axis=1)
        return np.mean(categories[nearest] == categories)

    baseline = compute_nearest_neighbour_accuracy(word_cosine_similarities(tickets))
    assert compute_nearest_neighbour_accuracy(vectors @ vectors.T) >= 0.95 * baseline


def test_semantic_and_lexical_search_agree_on_category(spark, data_dir):
    category_by_id = {
        ticket["ticket_id"]: ticket["category"] for ticket in distinct_tickets(data_dir)
    }
    lexical_matches = rows(
        queries.similarity_search(spark, data_dir), "request_id", "ticket_id"
    )
    lexical_categories = {
        (request_id, category_by_id[ticket_id])
        for request_id, ticket_id in lexical_matches
    }
    top_matches = queries.semantic_search(spark, data_dir).filter("match_rank = 1")
    semantic_categories = {
        (match.request_id, category_by_id[match.ticket_id])
        for match in top_matches.collect()
    }
    assert len(semantic_categories & lexical_categories) >= 0.85 * len(
        dict(lexical_matches)
    )


def test_setup_steps_can_be_rerun(spark, schema):
    def build_tickets(*ids):
        return create_df(
            spark, TICKET_SCHEMA, *((ticket_id, *[None] * 8) for ticket_id in ids)
        )

    job = SupportJob(schema)
    with pytest.raises(InvalidInputError):
        job.create_tickets(build_tickets("T0", None))
    assert job.create_tickets(build_tickets("T1"))
    assert not job.create_tickets(build_tickets("T9"))
    job.add_tickets(build_tickets("T2").toDF(*"abcdefghi"))
    with pytest.raises(InvalidInputError):
        job.add_tickets(build_tickets("T3", None))
    for customer_id in ("S1", "S2"):
        job.replace_customers(
            create_df(spark, SUBSCRIBER_SCHEMA, (customer_id, *[None] * 5))
        )
    assert column(job.tickets.read(), "ticket_id") == ["T1", "T2"]
    assert column(job.customers.read(), "customer_id") == ["S2"]
    assert spark.catalog.getTable(job.customers.name).description


def test_credit_function_can_be_registered_in_schema(spark, schema):
    define_credit_function(spark, schema)
    credit = spark.sql(f"SELECT {schema.name}.calculate_credit(100, 7)").first()[0]
    assert credit == pytest.approx(23.3333, abs=1e-12)


def test_search_with_model_encoder_finds_ticket_without_token_overlap(spark, tmp_path):
    def load_model():
        topics = [{"bill", "invoice"}, {"router", "modem"}]
        return lambda texts: [
            [len(topic & set(t.split())) for topic in topics] for t in texts
        ]

    tickets = [("T1", "dead modem", "Replaced."), ("T2", "wrong invoice", "Refunded.")]
    ticket_schema = "ticket_id STRING, issue STRING, resolution STRING"
    create_df(spark, ticket_schema, *tickets).write.parquet(
        f"{tmp_path}/support_tickets.parquet"
    )
    request = (1, "tickets", None, "my bill", None, None, None, 1)
    create_df(spark, SEARCH_REQUEST_SCHEMA, request).write.parquet(
        f"{tmp_path}/search_requests.parquet"
    )
    matches = queries.semantic_search(spark, str(tmp_path), ModelEncoder(load_model))
    assert rows(matches) == [(1, 1, *tickets[1], 1.0)]
