import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from passagework.llm.quality_classifier import FtrlTrainer
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_random_text,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def example(doc_id: int) -> str:
    """Build an example text. Both classes share words and word shapes; only one bigram's order differs."""
    bigram = "w1 w2" if doc_id % 2 else "w2 w1"
    return f" {bigram} ".join(
        make_random_text(10 * doc_id + part, 4) for part in range(8)
    )


def scores(model, docs) -> list[float]:
    return [
        row[1]
        for row in sorted(docs.select("doc_id", model.score(F.col("text"))).collect())
    ]


def test_classifies_held_out_texts_by_bigrams(spark, any_limits):
    docs = table(spark, [(n, example(n)) for n in range(400)])
    model = FtrlTrainer().fit(
        docs, table(spark, [(n, n % 2) for n in range(300)], LABELS_SCHEMA)
    )
    held_out_scores = scores(model, docs)[300:]
    assert max(held_out_scores[::2]) < 0.3 and min(held_out_scores[1::2]) > 0.7


def test_training_ignores_partitioning_duplicates_and_invalid_rows(spark):
    rows = [(n, example(n)) for n in range(60)]
    labels = [(n, n % 2) for n in range(60)]
    trainer = FtrlTrainer(max_examples=40, epochs=1)
    baseline_model = trainer.fit(
        table(spark, rows, partitions=1), table(spark, labels, LABELS_SCHEMA)
    )
    docs = with_conflicting_columns(
        table(spark, [*rows[::-1] * 2, (None, "a"), (70, "b")]), "label"
    )
    labels = table(spark, [*labels * 2, (None, 1), (70, None), (70, 5)], LABELS_SCHEMA)
    assert np.array_equal(trainer.fit(docs, labels).weights, baseline_model.weights)
    assert 0 < np.count_nonzero(baseline_model.weights) < 40 * 100


def test_strong_l1_penalty_produces_sparse_weights(spark):
    docs = table(spark, [(n, example(n)) for n in range(100)])
    labels = table(spark, [(n, n % 2) for n in range(100)], LABELS_SCHEMA)
    assert (
        2
        <= np.count_nonzero(FtrlTrainer(l1=3, epochs=1).fit(docs, labels).weights)
        <= 8
    )


def test_trains_on_and_scores_edge_case_texts(spark):
    docs = table(spark, enumerate([*EDGE_CASE_TEXTS, make_random_text(0, 60_000)]))
    labels = table(spark, [(n, 1) for n in range(10)] + [(9, 0)], LABELS_SCHEMA)
    actual = scores(FtrlTrainer(epochs=1).fit(docs, labels), docs)
    assert (
        all(0 < score < 1 for score in actual)
        and actual[0] == actual[1] == actual[2] > 0.5
    )


def test_score_is_one_half_without_training_examples(spark):
    model = FtrlTrainer(epochs=1).fit(table(spark, []), table(spark, [], LABELS_SCHEMA))
    assert scores(model, table(spark, [(1, "a b")])) == [0.5]
    assert scores(model, table(spark, [])) == []


def test_unmatched_labels_do_not_count_towards_max_examples(spark):
    docs = table(spark, [(n, example(n)) for n in range(20)])
    trainer = FtrlTrainer(max_examples=20)
    matched_labels, all_labels = (
        table(spark, [(n, n % 2) for n in range(size)], LABELS_SCHEMA)
        for size in (20, 5000)
    )
    assert np.array_equal(
        trainer.fit(docs, all_labels).weights, trainer.fit(docs, matched_labels).weights
    )


def test_weights_match_reference_ftrl(spark):
    trainer = FtrlTrainer(epochs=1)
    docs = table(
        spark, [(n, example(n), n % 2) for n in range(12)], f"{DOCS_SCHEMA}, y double"
    )
    ordered_rows = docs.orderBy(F.xxhash64("doc_id", "y", "text")).collect()
    z, n = Counter(), Counter()

    def compute_weight(feature: int) -> float:
        thresholded_z = math.copysign(max(abs(z[feature]) - trainer.l1, 0), z[feature])
        return -thresholded_z / (
            (trainer.beta + math.sqrt(n[feature])) / trainer.alpha + trainer.l2
        )

    for row in ordered_rows * trainer.passes:
        vector = dict(zip(*trainer.ngrams.vectors(pa.array([row.text]))[:2]))
        probability = 1 / (
            1
            + math.exp(
                -sum(compute_weight(feature) * x for feature, x in vector.items())
            )
        )
        for feature, x in vector.items():
            gradient = (probability - row.y) * x
            sigma = (
                math.sqrt(n[feature] + gradient**2) - math.sqrt(n[feature])
            ) / trainer.alpha
            z[feature] += gradient - sigma * compute_weight(feature)
            n[feature] += gradient**2
    weights = trainer.fit(docs, docs, "y").weights
    assert np.allclose(weights[list(z)], list(map(compute_weight, z)), atol=1e-5)
