"""Tests for CentreTree against brute-force nearest-centre search."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from passagework import linalg
from passagework.indexes import cells
from passagework.indexes.cells import CellIndex
from passagework.operators import clustering, seeding
from passagework.operators.centre_tree import CentreTree
from passagework.operators.encodings import PackedVectors
from passagework.queries.indexes import index_assignment_work
from tests.support import make_clustered_vectors, collect_sorted_tuples, make_vector_df

coarse_vectors = st.tuples(*[st.sampled_from([-2.0, -1.0, 1.0, 2.0])] * 3)
directions = (
    st.lists(coarse_vectors, min_size=1, max_size=60)
    .map(np.array)
    .map(linalg.unit_rows)
)


@settings(deadline=None)
@given(directions, directions, st.integers(1, 70))
def test_nearest_centres_match_brute_force_and_break_ties_by_lowest_id(
    centres, query_vectors, k
):
    cosines = (query_vectors @ centres.T).round(12)
    actual = CentreTree(5, centres).nearest(query_vectors, k)
    assert np.array_equal(
        actual.numbers - 5, np.argsort(-cosines, kind="stable")[:, :k]
    )
    assert np.allclose(actual.cosines, -np.sort(-cosines)[:, :k])


def test_dot_products_per_row_grow_sublinearly_with_centre_count():
    vectors = make_clustered_vectors(6000, 30, 0.4)
    dot_product_counts = []
    for n_centres in 1024, 4096:
        centres = vectors[:n_centres]
        query_vectors = vectors[-1000:]
        actual = CentreTree(0, centres).nearest(query_vectors)
        assert np.array_equal(
            actual.numbers[:, 0], (query_vectors @ centres.T).argmax(axis=1)
        )
        dot_product_counts.append(actual.products.mean())
    assert (
        dot_product_counts[0] < 1024 / 8
        and dot_product_counts[1] < 3.2 * dot_product_counts[0]
    )


def test_similarity_lower_bound_prunes_branches():
    vectors = make_clustered_vectors(500, 400, 1.0)
    tree = CentreTree(0, vectors[:400])
    query_vectors = vectors[400:]
    assert (
        tree.nearest(query_vectors, floors=1.0).products.mean()
        < tree.nearest(query_vectors).products.mean() / 4
    )


def test_index_fitted_on_sample_assigns_all_rows_and_converges(
    spark, folder, monkeypatch
):
    for module in cells, clustering:
        monkeypatch.setattr(module, "SAMPLE_PER_CLUSTER", 8)
    monkeypatch.setattr(seeding, "TASK_BYTES", 50 * 8 * 32)
    vectors = make_clustered_vectors(6000, 8, 0.3)
    vectors[:2000] = vectors[0]
    index = CellIndex.build(
        make_vector_df(spark, "row", vectors), folder, width=32, cells=144
    )

    cosines = (
        vectors @ np.array([cell.centre for cell in sorted(index.cells().collect())]).T
    )
    assert cosines.shape[1] >= 130
    assert collect_sorted_tuples(index.rows(), "row", "cell") == list(
        enumerate(cosines.argmax(axis=1))
    )
    updated_centres = linalg.normalize_sums(
        linalg.sums_by_label(vectors, cosines.argmax(axis=1))[0]
    )
    assert (vectors @ updated_centres.T).max(axis=1).mean() - cosines.max(
        axis=1
    ).mean() < 0.005
    assert index.assignment_work().first().products < 144 / 3


def test_sampling_compensates_for_duplicates_and_ignores_partitioning(spark):
    vectors = make_clustered_vectors(100, 5, 1.0).repeat(30, axis=0)
    packed_df = (
        PackedVectors(32)
        .pack(make_vector_df(spark, "row", vectors))
        .select("embedding")
    )
    samples = [
        collect_sorted_tuples(seeding.sample_directions(df, 3000, 40, 32).rows, "draw")
        for df in (packed_df, packed_df.repartition(2))
    ]
    assert samples[0] == samples[1] and 20 <= len(samples[0]) < 100


def test_reports_assignment_cost_for_each_index_size(spark, sample_dir):
    sizes, row_counts, dot_product_counts = zip(
        *collect_sorted_tuples(index_assignment_work(spark, sample_dir))
    )
    assert sizes[:2] == pytest.approx((16, 128), rel=0.1) and len(set(row_counts)) == 1
    assert dot_product_counts[1] / dot_product_counts[0] < sizes[1] / sizes[0]
