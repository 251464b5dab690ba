from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest

from passagework.functions.prompts import REFUSAL
from passagework.models.embedders import HashingEmbedder
from passagework.operators.latent import LatentEmbedder
from passagework.operators.logistic import LogisticModel, fit_logistic
from passagework.plans import learning
from passagework.queries import learning as queries
from passagework.schemas import LOG_RECORD_SCHEMA, QUESTION_SCHEMA, STORE_ROW_SCHEMA
from tests.support import (
    make_df,
    read_sample_rows,
    collect_sorted_tuples,
    with_unit_vectors,
)


def gradient(coefficients, scores, labels) -> np.ndarray:
    """Return the gradient of the L2-regularized log loss, zero only at its unique minimum."""
    features = np.column_stack([np.ones(len(scores)), scores])
    return (
        features.T @ (1 / (1 + np.exp(-features @ coefficients)) - labels)
        + coefficients
    )


def area_under_curve(scores, is_positive) -> float:
    return np.mean(np.subtract.outer(scores[is_positive], scores[~is_positive]) > 0)


def make_log_df(spark, days, scores, refused):
    records = [
        (i, datetime(2025, 3, day), None, None, "q", [(1, "r", 0, score, "")])
        + (REFUSAL if is_refused else "ok",)
        for i, (day, score, is_refused) in enumerate(zip(days, scores, refused))
    ]
    return make_df(spark, records, LOG_RECORD_SCHEMA)


def test_topic_clustering_converges(spark, data_dir):
    feed = {
        row["request_id"]: row for row in read_sample_rows(data_dir, "question_feed")
    }
    requests, vectors = with_unit_vectors([feed[key] for key in sorted(feed)])
    ids, topics, similarity = map(
        np.array, zip(*collect_sorted_tuples(queries.question_topics(spark, data_dir)))
    )
    num_topics = topics.max() + 1
    max_topics = min(12, len(np.unique(vectors, axis=0)))
    assert ids.tolist() == [row["request_id"] for row in requests]
    assert max_topics / 2 <= len(set(topics)) == num_topics <= max_topics

    topic_sums = np.array(
        [vectors[topics == topic].sum(axis=0) for topic in range(num_topics)]
    )
    cosines = vectors @ (topic_sums.T / np.linalg.norm(topic_sums, axis=1))
    assert similarity == pytest.approx(cosines[np.arange(len(ids)), topics])
    assert np.mean(cosines.max(axis=1) <= similarity + 1e-6) >= 0.97
    assert len(set(zip(map(bytes, vectors), topics))) == len(set(map(bytes, vectors)))


def test_calibration_matches_brute_force(spark, data_dir):
    question_rows, query_vectors = with_unit_vectors(
        read_sample_rows(data_dir, "questions")
    )
    store_rows, store_vectors = with_unit_vectors(
        read_sample_rows(data_dir, "vector_store")
    )
    max_scores, labels = {}, defaultdict(int)
    for question, scores in zip(question_rows, query_vectors @ store_vectors.T):
        for idx in np.argsort(scores):
            max_scores[question["query_id"], store_rows[idx]["source"]] = scores[idx]
    for row in read_sample_rows(data_dir, "relevance_labels"):
        labels[row["query_id"], row["source"]] |= row["relevant"] == 1

    rows = collect_sorted_tuples(queries.calibrate_relevance(spark, data_dir))
    pairs = sorted(max_scores.keys() & labels.keys())
    assert [row[:4] for row in rows] == [
        (*p, labels[p], pytest.approx(max_scores[p])) for p in pairs
    ]
    label, score, probability = np.array([row[2:] for row in rows]).T
    coefficients = np.polyfit(score, np.log(probability / (1 - probability)), 1)[::-1]
    assert gradient(coefficients, score, label) == pytest.approx([0, 0], abs=1e-5)


@pytest.mark.parametrize(
    "scores, labels",
    [([], []), ([0.3] * 50, [1] * 50), ([-90.0, -1.0, 2.0, 400.0], [0, 0, 1, 1])],
    ids=["no rows", "all alike", "separable"],
)
def test_logistic_fit_converges_on_degenerate_data(spark, folder, scores, labels):
    model = fit_logistic(
        make_df(spark, zip(scores, labels), "x double, y int"), ["x"], "y"
    )
    assert gradient(model.coefficients, scores, labels) == pytest.approx(
        [0, 0], abs=1e-5
    )
    model.save(spark, folder)
    assert LogisticModel.load(spark, folder) == model


def test_predicts_refusals_on_held_out_days_without_label_leakage(spark, folder):
    rng = np.random.default_rng(0)
    days = rng.integers(1, 29, 2000)
    scores = rng.uniform(0.2, 0.8, 2000)
    refused = rng.random(2000) < 1 / (1 + np.exp(12 * (scores - 0.4)))
    held_out = days > 21

    def forecast(labels):
        log_df = make_log_df(spark, days.tolist(), scores.tolist(), labels)
        return map(
            np.array,
            zip(*collect_sorted_tuples(learning.forecast_refusals(log_df, folder))),
        )

    ids, actual, probability = forecast(refused)
    assert ids.tolist() == np.flatnonzero(held_out).tolist() and np.all(
        actual == refused[ids]
    )
    assert (
        area_under_curve(probability, actual)
        >= area_under_curve(-scores[ids], actual) - 0.01
    )
    assert np.mean((probability - actual) ** 2) < 0.7 * np.var(actual)
    assert list(forecast(refused ^ held_out))[2] == pytest.approx(probability)


def test_refusal_probability_is_half_without_training_data(spark, folder):
    log_df = make_log_df(
        spark, [1, 7, 7], [0.1, 1e300, float("nan")], [True, False, False]
    )
    assert collect_sorted_tuples(learning.forecast_refusals(log_df, folder)) == [
        (0, True, 0.5),
        (1, False, 0.5),
    ]


def test_refusal_predictions_are_valid_probabilities(spark, data_dir):
    rows = queries.predict_refusals(spark, data_dir).collect()
    assert rows and all(0 < row.probability < 1 for row in rows)


def test_fitted_embedder_outperforms_hashing_baseline(spark, sample_dir):
    store_rows = read_sample_rows(sample_dir, "vector_store")
    corpus = sorted(
        {(r["source"], r["chunk_index"], r["chunk_text"]) for r in store_rows}
    )
    corpus = [row for row in corpus if row[2].split()]
    question_rows = [
        row
        for row in read_sample_rows(sample_dir, "questions")
        if (row["question"] or "").split()
    ]
    labels = read_sample_rows(sample_dir, "relevance_labels")
    relevant_pairs = {
        (row["query_id"], row["source"]) for row in labels if row["relevant"] == 1
    }

    def sum_reciprocal_ranks(hits) -> float:
        relevant_hits = sorted(
            (hit for hit in hits if (hit[0], hit[2]) in relevant_pairs), reverse=True
        )
        return sum({query_id: 1 / rank for query_id, rank, _ in relevant_hits}.values())

    corpus_vectors = HashingEmbedder()([text for *_, text in corpus])
    scores = (
        HashingEmbedder()([row["question"] for row in question_rows]) @ corpus_vectors.T
    )
    baseline_hits = [
        (row["query_id"], rank, corpus[idx][0])
        for row, query_scores in zip(
            question_rows, scores / np.linalg.norm(corpus_vectors, axis=1)
        )
        for rank, idx in enumerate(np.argsort(-query_scores, kind="stable")[:10], 1)
    ]
    hits_df = queries.search_with_fitted_embedder(spark, sample_dir)
    hits = collect_sorted_tuples(hits_df, "query_id", "rank", "source")
    assert len(hits) == len(baseline_hits)
    assert sum_reciprocal_ranks(hits) > 1.5 * sum_reciprocal_ranks(baseline_hits)


def test_out_of_vocabulary_texts_score_zero(spark, folder):
    texts = ["Bank loan.", "bond yield", "?!", " ", "bond yield"]
    store_df = make_df(
        spark,
        [("id", "r", texts.index(text), text, None) for text in texts],
        STORE_ROW_SCHEMA,
    )
    question_rows = [(1, "LOAN bank", None), (2, "unheard", None), (3, "", None)]
    questions_df = make_df(spark, question_rows, QUESTION_SCHEMA)
    hits_df = learning.search_with_corpus_model(questions_df, store_df, folder)
    assert collect_sorted_tuples(hits_df, "query_id", "chunk_index", "score") == [
        (
            query_id,
            chunk_index,
            pytest.approx(float((query_id, chunk_index) == (1, 0)), abs=1e-6),
        )
        for query_id in (1, 2)
        for chunk_index in range(3)
    ]
    assert len(LatentEmbedder.load(spark, folder).features) == 5


def test_rare_terms_and_symbols_are_searchable_in_large_vocabulary(spark, folder):
    texts = [
        " ".join(f"t{chunk}x{word}" for word in range(101)) for chunk in range(700)
    ]
    texts[3] += " ✂✂"
    store_df = make_df(
        spark,
        [("id", "r", i, text, None) for i, text in enumerate(texts)],
        STORE_ROW_SCHEMA,
    )
    question_rows = [(699, " ".join(texts[699].split()[-20:]), None), (3, "✂✂", None)]
    hits_df = learning.search_with_corpus_model(
        make_df(spark, question_rows, QUESTION_SCHEMA), store_df, folder, k=3
    )
    assert {(699, 699), (3, 3)} <= set(
        collect_sorted_tuples(hits_df.filter("score > 0.3"), "query_id", "chunk_index")
    )
