"""Tests for maximal marginal relevance (MMR) selection against a brute-force greedy reference."""

import pytest

from passagework import joins
from passagework.operators.blocks import JoinLimits
from passagework.operators.diversity import select_diverse_hits
from tests.support import make_clustered_vectors, collect_sorted_tuples, make_vector_df

VECTORS = make_clustered_vectors(156, 4, 0.8)
VECTORS[-50:] = VECTORS[0]
ASKED, STORED = VECTORS[:6], VECTORS[6:]


def brute_force_mmr(query_vector, k: int, depth: int, diversity: float) -> list[int]:
    scores = STORED @ query_vector
    candidates = sorted(
        range(len(STORED)), key=lambda row: (-round(scores[row], 9), row)
    )[:depth]
    selected = [candidates.pop(0)]

    def compute_mmr_score(row: int) -> float:
        max_similarity = max(STORED[row] @ STORED[other] for other in selected)
        return round((1 - diversity) * scores[row] - diversity * max_similarity, 9)

    while candidates and len(selected) < k:
        selected.append(
            candidates.pop(candidates.index(max(candidates, key=compute_mmr_score)))
        )
    return selected


@pytest.mark.parametrize("variety, is_large", [(0, False), (0.6, False), (0.6, True)])
def test_selection_matches_brute_force_mmr(spark, monkeypatch, variety, is_large):
    if is_large:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    input_dfs = make_vector_df(spark, "id", ASKED), make_vector_df(spark, "row", STORED)
    hits = select_diverse_hits(
        *input_dfs,
        7,
        70,
        variety,
        32,
        JoinLimits(0, 4, 60) if is_large else JoinLimits()
    )
    assert collect_sorted_tuples(hits, "id", "rank", "row") == [
        (query_id, *ranked_hit)
        for query_id, query_vector in enumerate(ASKED)
        for ranked_hit in enumerate(brute_force_mmr(query_vector, 7, 70, variety), 1)
    ]


def test_returns_all_rows_when_store_is_smaller_than_k(spark):
    questions_df = make_vector_df(spark, "id", ASKED)
    store_df = make_vector_df(spark, "row", STORED[:2])
    assert select_diverse_hits(questions_df, store_df, 5, width=32).count() == 2 * len(
        ASKED
    )
    assert select_diverse_hits(questions_df, store_df.limit(0), 5, width=32).isEmpty()
    with pytest.raises(ValueError, match="depth"):
        select_diverse_hits(questions_df, store_df, 51)
