"""Tests for pruned search against brute-force search."""

import numpy as np
import pytest
from passagework.operators import centres
from passagework.operators.search import nearest, similarity_join
from passagework.queries.indexes import pruned_search
from tests.support import make_clustered_vectors, collect_sorted_tuples, make_vector_df

HIT_COLUMNS = ("id", "rank", "source", "chunk_index", "chunk_text")


def chunks(spark, vectors: np.ndarray, source: str = "r"):
    columns = (
        f"'{source}' AS source",
        "chunk_index",
        "hex(chunk_index) AS chunk_text",
        "embedding",
    )
    return make_vector_df(spark, "chunk_index", vectors).selectExpr(*columns)


def shares(stats_df) -> dict[str, float]:
    totals = stats_df.drop("id").toPandas().sum()
    assert totals.beyond_radius + totals.beyond_outlines + totals.scored == totals.rows
    return dict(totals / totals.rows)


def test_similarity_join_at_minimum_threshold_returns_all_pairs_across_blocks(spark):
    query_vectors, corpus_vectors = np.split(
        make_clustered_vectors(4300, 3, 0.3, 4), [2100]
    )
    join_inputs = make_vector_df(spark, "id", query_vectors), make_vector_df(
        spark, "row", corpus_vectors
    ).coalesce(1)
    counts = similarity_join(*join_inputs, -1, 4).groupBy("id").count()
    assert collect_sorted_tuples(counts) == [
        (query_id, len(corpus_vectors)) for query_id in range(len(query_vectors))
    ]
