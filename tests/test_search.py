import math
import tracemalloc
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from smeltery.functions import vectors as kernels
from smeltery.operators import matches, vector_search, word_search
from smeltery.operators.encoders import ModelEncoder, WordEncoder
from smeltery.operators.matches import Filters
from smeltery.operators.word_search import search_words, tokenize_text
from smeltery.storage.indexes import VectorIndex
from tests.support import column, final_plan, create_df, rows

FILTERS = Filters(equal=("state",), above=("size",))
ENTRY_SCHEMA = "id BIGINT, embedding ARRAY<FLOAT>"
QUERY_SCHEMA = "query_id BIGINT, embedding ARRAY<FLOAT>"
DOCUMENT_SCHEMA = "key STRING, body STRING"
REQUEST_SCHEMA = "query_id INT, k INT, text STRING"


def cosine_similarities(queries, entries):
    q, e = (
        np.asarray(vectors, np.float32).astype(float) for vectors in (queries, entries)
    )
    return (q @ e.T) / np.outer(np.linalg.norm(q, axis=1), np.linalg.norm(e, axis=1))


@pytest.mark.parametrize("tile_rows", [1000, 4])
def test_exact_vector_search_matches_brute_force(spark, tile_rows):
    rng = np.random.default_rng(4)
    entry_vectors = rng.normal(size=(300, 8))
    query_vectors = rng.normal(size=(6, 8))
    entry_vectors[::3] = query_vectors[0]
    metadata = [
        ([None, "a", "b"][n % 7 % 3], [None, 1.0, 2.0, 3.0][n % 4]) for n in range(300)
    ]
    query_params = [
        (4, None, None),
        (3, "a", None),
        (2, None, 2.0),
        (50, "b", 1.0),
        (3, "z", None),
    ]
    query_params.append((0, None, None))
    entries_df = create_df(
        spark,
        f"{ENTRY_SCHEMA}, state STRING, size DOUBLE",
        *((n, vector, *metadata[n]) for n, vector in enumerate(entry_vectors.tolist())),
    )
    queries_df = create_df(
        spark,
        f"{QUERY_SCHEMA}, k INT, filter_state STRING, filter_size DOUBLE",
        *(
            (n, vector, *query_params[n])
            for n, vector in enumerate(query_vectors.tolist())
        ),
    )
    result_df = vector_search.search_exact(entries_df, queries_df, FILTERS, tile_rows)

    scores = cosine_similarities(query_vectors, entry_vectors)
    expected = []
    for query, (k, state, size) in enumerate(query_params):
        candidate_ids = [
            n
            for n, attrs in enumerate(metadata)
            if state in (None, attrs[0]) and (size is None or (attrs[1] or 0) > size)
        ]
        top_k = sorted(candidate_ids, key=lambda n: (-round(scores[query, n], 9), n))[
            :k
        ]
        expected += [
            (query, r, n, pytest.approx(scores[query, n]))
            for r, n in enumerate(top_k, 1)
        ]
    assert rows(result_df) == expected
    assert "NestedLoop" not in final_plan(result_df)


@pytest.mark.parametrize("shape", ["uniform", "clustered", "one third copies"])
def test_approximate_search_scores_are_close_to_exact(spark, shape):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(4000, 32))
    if shape == "clustered":
        vectors += 3 * rng.normal(size=(40, 32))[rng.integers(40, size=4000)]
    if shape == "one third copies":
        vectors[::3] = vectors[0]
    entry_vectors = vectors[:3000]
    query_vectors = vectors[3000:]
    entries_df = create_df(spark, ENTRY_SCHEMA, *enumerate(entry_vectors.tolist()))
    queries_df = create_df(spark, QUERY_SCHEMA, *enumerate(query_vectors.tolist()))
    results = rows(
        vector_search.search_approximate(entries_df, queries_df, 5, tile_rows=200)
    )

    scores = cosine_similarities(query_vectors, entry_vectors)
    assert [match[:2] for match in results] == [
        (q, r) for q in range(1000) for r in range(1, 6)
    ]
    assert len({(query, entry) for query, _, entry, _ in results}) == 5000
    assert all(
        math.isclose(score, scores[query, entry]) for query, _, entry, score in results
    )
    assert (
        np.mean([match[3] for match in results])
        >= 0.95 * np.sort(scores)[:, -5:].mean()
    )


def test_approximate_search_handles_empty_inputs(spark):
    entries_df = create_df(spark, ENTRY_SCHEMA, (1, [1.0]))
    queries_df = create_df(spark, QUERY_SCHEMA, (1, [1.0]))
    assert vector_search.search_approximate(
        entries_df.limit(0), queries_df, 3
    ).isEmpty()
    assert vector_search.search_approximate(
        entries_df, queries_df.limit(0), 3
    ).isEmpty()


@pytest.mark.parametrize(
    ("tile_rows", "join_limit"), [(99, "10MB"), (2, "10MB"), (2, "-1")]
)
def test_word_search_matches_brute_force(spark, settings, tile_rows, join_limit):
    settings("spark.sql.autoBroadcastJoinThreshold", join_limit)
    documents = [
        ("a", "the cat"),
        ("a", "the cat"),
        ("a", "dog dog the"),
        ("b", "CAT the"),
    ]
    documents += [
        ("c", None),
        ("d", "bird"),
        *((f"e{n}", f"the {n} {n % 3}") for n in range(40)),
    ]
    query_texts = {
        1: "the the the cat",
        2: "dog",
        3: "fish",
        4: None,
        5: " ".join(map(str, range(999))),
    }
    entry_rows = [(n, *document) for n, document in enumerate(documents)]
    entries_df = tokenize_text(
        create_df(spark, "entry INT, id STRING, text STRING", *entry_rows), "text"
    )
    queries_df = tokenize_text(
        create_df(spark, REQUEST_SCHEMA, *((n, 3, t) for n, t in query_texts.items())),
        "text",
    )
    result_df = search_words(entries_df, queries_df, tile_rows=tile_rows)

    def cosine(*texts):
        a, b = (Counter((text or "").lower().split()) for text in texts)
        dot = sum(a[word] * b[word] for word in a)
        return dot and dot / math.hypot(*a.values()) / math.hypot(*b.values())

    expected = []
    for query, text in query_texts.items():
        scores = {
            key: max(cosine(text, b) for k, b in documents if k == key)
            for key, _ in documents
        }
        top_k = sorted(
            filter(scores.get, scores), key=lambda key: (-round(scores[key], 9), key)
        )[:3]
        expected += [
            (query, r, key, pytest.approx(scores[key]))
            for r, key in enumerate(top_k, 1)
        ]
    assert rows(result_df) == expected
    assert "NestedLoop" not in final_plan(result_df)


def test_word_search_deduplicates_large_batches_before_scoring(spark, monkeypatch):
    texts = ["slow modem", "Modem, slow", "dead modem"]
    entry_rows = [(n // 2, texts[n % 3], "ab"[n % 5 % 2]) for n in range(200)] * 2
    query_rows = [(n, 3, texts[n % 3], [None, "a"][n % 2]) for n in range(60)]
    entries_df = tokenize_text(
        create_df(spark, "id INT, text STRING, state STRING", *entry_rows), "text"
    )
    queries_df = tokenize_text(
        create_df(spark, f"{REQUEST_SCHEMA}, filter_state STRING", *query_rows), "text"
    )
    expected = rows(search_words(entries_df, queries_df, FILTERS))
    scored_pairs = spark.sparkContext.accumulator(0)
    original_kernel = kernels.best_word_pairs

    def counting_kernel(queries, entries, equal, above):
        scored_pairs.add(len(queries) * len(entries["id"].unique()))
        return original_kernel(queries, entries, equal, above)

    monkeypatch.setattr(word_search, "best_word_pairs", counting_kernel)
    assert rows(search_words(entries_df, queries_df, FILTERS, tile_rows=50)) == expected
    assert len(expected) == 60 * 3
    # Upper bound: 2 distinct query bags of words x 3 ids x 2 distinct entry bags of words,
    # across 2 states for unfiltered queries and 1 state for filtered queries.
    assert 0 < scored_pairs.value <= 2 * 3 * 2 * (2 + 1)


@pytest.mark.parametrize("repeats", [1, 5001])
def test_large_tile_with_common_and_rare_terms_is_scored_exactly(repeats):
    rng = np.random.default_rng(7)
    term_counts = rng.poisson(2 / np.arange(1, 201), size=(9300, 200))
    term_counts[::299, 1] += repeats
    squared_norms = (term_counts**2).sum(axis=1).astype(float)
    words = [np.repeat(np.arange(200), row).astype(str).tolist() for row in term_counts]
    texts = pa.table({"words": words, "squared_norm": squared_norms})
    queries = (
        texts[:300]
        .append_column("query_id", [range(300)])
        .append_column("k", [[3] * 300])
    )
    entries = texts[300:].append_column("id", [np.arange(9000) // 3])
    results = pa.Table.from_batches(kernels.best_word_pairs(queries, entries, (), ()))

    dot_products = term_counts[:300].astype(float) @ term_counts[300:].T
    scores = (
        (dot_products / np.sqrt(np.outer(squared_norms[:300], squared_norms[300:])))
        .reshape(300, -1, 3)
        .max(2)
    )
    top_k = np.argsort(-scores.round(9), axis=1, kind="stable")[:, :3]
    expected = [
        (query, 3, n, scores[query, n]) for query in range(300) for n in top_k[query]
    ]
    assert [tuple(match.values()) for match in results.to_pylist()] == expected


@pytest.mark.parametrize("fit", [WordEncoder.fit_keywords, WordEncoder.fit_subjects])
@pytest.mark.parametrize("other", ["the dog", "the cat"])
def test_encoder_save_load_round_trip_preserves_embeddings(spark, tmp_path, fit, other):
    texts_df = create_df(spark, "t STRING", ("the cat",), (other,), ("?",), (None,))
    fitted = fit(texts_df, "t")
    fitted.save(spark, str(tmp_path / "encoder"))
    restored = WordEncoder.load(spark, str(tmp_path / "encoder"))
    input_df = texts_df.union(create_df(spark, "t STRING", ("the unseen",)))
    encoded_df = input_df.select(
        "t", fitted.encode(col("t")), restored.encode(col("t"))
    )
    for text, fitted_vector, restored_vector in encoded_df.collect():
        assert fitted_vector == restored_vector
        assert (fitted_vector is None) == (text in ("?", None))
        assert fitted_vector is None or math.hypot(*fitted_vector) == pytest.approx(1)


def test_fit_subjects_uses_one_python_worker_per_task(spark, monkeypatch):
    texts_df = create_df(spark, "t STRING", ("the cat",), ("the dog",), ("a bird",))
    plans = []
    original_to_arrow = type(texts_df).toArrow

    def to_arrow_spy(df):
        plans.append(final_plan(df))
        return original_to_arrow(df)

    monkeypatch.setattr(type(texts_df), "toArrow", to_arrow_spy)
    WordEncoder.fit_subjects(texts_df, "t")
    assert (
        max(plan.count("ArrowEvalPython") + plan.count("MapInArrow") for plan in plans)
        == 1
    )


def test_embedding_long_texts_uses_bounded_memory(monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda function, _: function)
    texts = pa.array([[str(word) for word in range(n % 400)] for n in range(4000)])
    tracemalloc.start()
    try:
        embeddings = WordEncoder().encode_words(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 20e6
    assert embeddings.equals(kernels.embed_words(texts, (), 0, 0.0, 256, None))


def test_scoring_with_large_k_uses_bounded_memory():
    rng = np.random.default_rng(8)
    query_vectors, entry_vectors = (
        rng.normal(size=(count, 256)).astype(np.float32) for count in (100, 600)
    )
    queries = pa.table(
        {"query_id": range(100), "k": [500] * 100, "embedding": list(query_vectors)}
    )
    entries = pa.table({"id": range(600), "embedding": list(entry_vectors)})
    tracemalloc.start()
    try:
        results = pa.Table.from_batches(
            kernels.best_vector_pairs(queries, entries, (), ())
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 20e6

    scores = cosine_similarities(query_vectors, entry_vectors)
    top_k = np.argsort(-scores.round(9), axis=1, kind="stable")[:, :500]
    assert results["query_id"].to_pylist() == np.repeat(range(100), 500).tolist()
    assert results["id"].to_pylist() == top_k.ravel().tolist()
    assert np.allclose(
        results["score"], np.take_along_axis(scores, top_k, 1).ravel(), 0, 1e-12
    )


def test_search_embeds_each_request_once(spark, schema):
    embedded_count = spark.sparkContext.accumulator(0)

    def model(texts):
        embedded_count.add(len(texts))
        return [[len(text), 1] for text in texts]

    index = VectorIndex(
        schema, "notes", "key", "body", encoder=ModelEncoder(lambda: model)
    )
    index.rebuild(create_df(spark, DOCUMENT_SCHEMA, ("a", "wrong invoice")))
    embedded_count.value = 0
    requests_df = create_df(
        spark,
        REQUEST_SCHEMA,
        (1, 1, "bill"),
        (2, 1, "modem"),
        (3, 1, "?"),
        (4, 1, None),
    )
    assert rows(index.search(requests_df), "query_id", "key") == [(1, "a"), (2, "a")]
    assert embedded_count.value == 2


def test_sync_embeds_only_changes_and_matches_full_rebuild(spark, schema, tmp_path):
    call_log_path = tmp_path / "calls"

    def load_model():
        def model(texts):
            with call_log_path.open("a") as log:
                log.writelines(f"{text}\n" for text in texts)
            return [[len(text), 1] for text in texts]

        return model

    old_df = create_df(
        spark, DOCUMENT_SCHEMA, ("a", "same"), ("b", "old"), ("c", "gone"), ("n", None)
    )
    new_df = create_df(
        spark,
        DOCUMENT_SCHEMA,
        ("a", "same"),
        ("b", "changed"),
        ("d", "added"),
        ("n", None),
    )
    synced_index, rebuilt_index = (
        VectorIndex(schema, name, "key", "body", encoder=ModelEncoder(load_model))
        for name in ("synced", "rebuilt")
    )
    synced_index.rebuild(old_df)
    rebuilt_index.rebuild(new_df)
    call_log_path.write_text("")
    actions = [action for _, action in rows(synced_index.sync(new_df))]
    assert actions == ["unchanged", "updated", "deleted", "inserted", "unchanged"]
    assert set(column(synced_index.sync(new_df), "sync_action")) == {"unchanged"}
    assert sorted(call_log_path.read_text().split()) == ["added", "changed"]
    assert rows(synced_index.table.read()) == rows(rebuilt_index.table.read())


def test_learned_topics_match_texts_without_shared_terms(spark, schema):
    topics = {
        "money": ["bill", "invoice", "refund", "fee"],
        "device": ["modem", "cable", "router", "adapter"],
        "access": ["login", "password", "account", "code"],
        "travel": ["roaming", "abroad", "border", "overseas"],
    }
    documents = [
        (f"{topic} {pair}", " ".join(pair))
        for topic, terms in topics.items()
        for pair in combinations(terms, 2)
    ]
    index = VectorIndex(schema, "subjects", "key", "body", fit=WordEncoder.fit_subjects)
    index.rebuild(create_df(spark, DOCUMENT_SCHEMA, *documents))
    results = rows(
        index.search(create_df(spark, REQUEST_SCHEMA, (1, 24, "bill"))), "key", "score"
    )
    assert len(results) == 24
    assert all((score > 0) == key.startswith("money") for key, score in results)


def test_model_encoder_matches_texts_without_shared_terms(spark, schema):
    def load_model():
        topics = [{"bill", "invoice", "charge"}, {"router", "modem"}]
        return lambda texts: [
            [len(topic & set(t.split())) for topic in topics] for t in texts
        ]

    index = VectorIndex(
        schema, "meanings", "key", "body", encoder=ModelEncoder(load_model)
    )
    index.rebuild(
        create_df(
            spark,
            DOCUMENT_SCHEMA,
            ("a", "wrong invoice"),
            ("b", "dead modem"),
            ("c", "hi"),
        )
    )
    result_df = index.search(
        create_df(
            spark, REQUEST_SCHEMA, (1, 1, "my bill"), (2, 1, "router"), (3, 1, "?")
        )
    )
    assert rows(result_df) == [(1, 1, "a", 1.0), (2, 1, "b", 1.0)]


def test_model_encoder_chunks_long_text_without_truncation(spark):
    def load_model():
        return lambda texts: [
            [text[:8].count("a"), text[:8].count("b")] for text in texts
        ]

    texts_df = create_df(
        spark, "t STRING", ("aaa aaaa bbb bbbb",), ("b" * 8 + "a" * 8,), ("a",)
    )
    encoded_df = texts_df.select(
        ModelEncoder(load_model, passage_length=8).encode(col("t"))
    )
    with_spaces, without_spaces, single_chunk = (
        vector for (vector,) in encoded_df.collect()
    )
    assert min(with_spaces) > 0.4
    assert (without_spaces, single_chunk) == (pytest.approx([0.5**0.5] * 2), [1, 0])


def test_approximate_search_returns_k_matches_with_small_cells(spark):
    vectors = np.random.default_rng(6).normal(size=(700, 4)).tolist()
    entries_df, queries_df = (
        create_df(spark, ddl, *enumerate(vectors))
        for ddl in (ENTRY_SCHEMA, QUERY_SCHEMA)
    )
    assert (
        vector_search.search_approximate(entries_df, queries_df, 300, width=0).count()
        == 700 * 300
    )


def test_fit_keywords_tracks_document_frequency_for_large_vocabulary(spark):
    common_df = spark.range(3 * 60_000).selectExpr("'w' || id % 60000 AS t")
    rare_df = create_df(spark, "t STRING", ("rare",), ("rare",))
    encoder = WordEncoder.fit_keywords(common_df.union(rare_df), "t")
    frequencies = kernels.estimate_document_frequency(
        ["w7", "rare", "unseen"], encoder.buckets, encoder.counts
    )
    assert (encoder.texts, frequencies.tolist()) == (180_002, [3, 2, 0])


@pytest.mark.parametrize("fit", [WordEncoder.fit_keywords, WordEncoder.fit_subjects])
def test_out_of_vocabulary_terms_match_only_after_sync_adds_them(spark, schema, fit):
    index = VectorIndex(schema, "notes", "key", "body", fit=fit)
    documents = [("a", "wrong invoice"), ("b", "dead modem"), ("c", "slow modem")]
    requests_df = create_df(
        spark, REQUEST_SCHEMA, (1, 1, "zzyxq vvorp"), (2, 1, "zzyxq invoice")
    )
    index.rebuild(create_df(spark, DOCUMENT_SCHEMA, *documents))
    assert rows(index.search(requests_df), "query_id", "key") == [(2, "a")]
    files_before = set(index.table.read().inputFiles())
    index.sync(create_df(spark, DOCUMENT_SCHEMA, *documents, ("d", "vvorp zzyxq")))
    assert files_before < set(index.table.read().inputFiles())
    results = rows(
        index.search(requests_df.withColumn("k", lit(4))), "query_id", "key", "score"
    )
    assert (1, "d", pytest.approx(1)) in results


def test_index_cleans_up_scratch_data_except_sync_report(spark, schema):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(scratch_dir.glob("*"))
    index = VectorIndex(schema, "notes", "key", "body")
    index.rebuild(create_df(spark, DOCUMENT_SCHEMA, ("a", "wrong invoice")))
    report_df = index.sync(create_df(spark, DOCUMENT_SCHEMA, ("a", "dead modem")))
    prefixes = {
        path.name.rpartition("_")[0]
        for path in set(scratch_dir.glob("*")) - paths_before
    }
    assert prefixes - {"test"} == {"sync"}
    assert rows(report_df) == [("a", "updated")]
    assert column(
        index.search(create_df(spark, REQUEST_SCHEMA, (1, 1, "modem"))), "key"
    ) == ["a"]


def test_search_filters_before_scoring_and_shuffles_only_top_k(spark, tmp_path):
    spark.range(3000).selectExpr(
        "id",
        "string(id % 10) AS state",
        "double(id) AS size",
        "'energy plan ' || id AS text",
    ).write.parquet(str(tmp_path / "entries"))
    entries_df = tokenize_text(spark.read.parquet(str(tmp_path / "entries")), "text")
    requests_df = spark.range(6000).selectExpr(
        "id AS query_id",
        "2 AS k",
        "'energy' AS text",
        "'3' AS filter_state",
        "999D AS filter_size",
    )
    scored_pairs = spark.sparkContext.accumulator(0)
    emitted_pairs = spark.sparkContext.accumulator(0)
    original_kernel = kernels.best_word_pairs

    def counting_kernel(queries, entries, equal, above):
        scored_pairs.add(len(queries) * len(entries))
        for batch in original_kernel(queries, entries, equal, above):
            emitted_pairs.add(len(batch))
            yield batch

    result_df = matches.search_filtered(
        entries_df, tokenize_text(requests_df, "text"), FILTERS, counting_kernel, 150
    )
    assert "GreaterThanOrEqual(state,3)" in final_plan(result_df)
    assert (scored_pairs.value, emitted_pairs.value) == (6000 * 200, 6000 * 2 * 2)
