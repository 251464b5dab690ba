"""Compare histogram-based top-k selection with a full sort of the scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from passagework import joins
from passagework.operators import search
from passagework.operators.blocks import JoinLimits
from passagework.operators.encodings import Vectors
from passagework.operators.selection import find_candidates, select_top_k
from tests.support import (
    make_clustered_vectors,
    get_physical_plan,
    collect_sorted_tuples,
    make_vector_df,
)

VECTORS = make_clustered_vectors(3006, 4, 1.0, width=8)
ASKED, STORED = VECTORS[:6], VECTORS[6:]


def brute_force_top_k(store_vectors: np.ndarray, k: int) -> list[tuple]:
    top_k_ids = np.argsort(-(ASKED @ store_vectors.T).round(9), kind="stable")[:, :k]
    return [
        (query_id, row_id)
        for query_id, row_ids in enumerate(top_k_ids)
        for row_id in row_ids
    ]


def crowded() -> np.ndarray:
    """Return unit vectors where a third are duplicates and a third near-duplicates (1e-5 noise)."""
    vectors = STORED.copy()
    vectors[::3], vectors[1::3] = ASKED[0], ASKED[0] + 1e-5 * STORED[1::3]
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(
    "k, limits",
    [
        (1, JoinLimits()),
        (1500, JoinLimits()),
        (5000, JoinLimits()),
        (700, JoinLimits(0, 4, 900)),
    ],
)
def test_selection_matches_full_sort_with_near_duplicates_and_ties(
    spark, settings, k, limits
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 200})
    questions_df = make_vector_df(spark, "id", ASKED)
    store_df = make_vector_df(spark, "row", crowded())
    top_k_df = select_top_k(questions_df, store_df, k, Vectors(8), limits=limits)
    assert collect_sorted_tuples(top_k_df, "id", "row") == sorted(
        brute_force_top_k(crowded(), k)
    )


def test_candidate_count_stays_near_k_when_partitions_are_smaller_than_k(spark):
    questions_df = make_vector_df(spark, "id", ASKED)
    store_df = make_vector_df(spark, "row", STORED)
    candidates_df, max_undecided = find_candidates(
        questions_df, store_df.repartition(12), 400, Vectors(8)
    )
    assert 6 * 400 <= candidates_df.count() <= 6 * 410 and max_undecided <= 20


def test_large_k_uses_distributed_ranking(spark, monkeypatch):
    monkeypatch.setattr(joins, "HEAVY_KEY_ROWS", 300)
    questions_df = make_vector_df(spark, "id", ASKED).withColumn(
        "note", F.lit(None).cast("string")
    )
    hits_df = search.nearest(
        questions_df, make_vector_df(spark, "row", crowded()), 1200, 8
    )
    actual = [
        (query_id, row_id)
        for query_id, _, row_id in collect_sorted_tuples(hits_df, "id", "rank", "row")
    ]
    assert actual == brute_force_top_k(
        crowded(), 1200
    ) and "Window" not in get_physical_plan(hits_df)


def test_selection_is_empty_without_valid_vectors_or_questions(spark):
    questions_df = make_vector_df(spark, "id", ASKED)
    store_df = make_vector_df(spark, "row", STORED * 0)
    assert select_top_k(questions_df, store_df, 3, Vectors(8)).isEmpty()
    assert select_top_k(questions_df.limit(0), store_df, 3, Vectors(8)).isEmpty()
