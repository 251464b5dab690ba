"""Tests for vector indexes and approximate search against exact search in NumPy."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from passagework.indexes.cells import CellIndex
from passagework.indexes.codes import CodeIndex
from passagework.operators import centres
from passagework.operators.blocks import JoinLimits
from passagework.operators.search import nearest
from passagework.queries import indexes as queries
from passagework.queries.store import STORE_AFTER_APPEND_SQL
from tests.comparison import run_sql
from tests.support import (
    make_df,
    get_physical_plan,
    read_sample_rows,
    collect_sorted_tuples,
    with_unit_vectors,
)

ROWS_SCHEMA = "source string, chunk_index long, embedding array<double>"
QUESTIONS_SCHEMA = "query_id long, embedding array<double>"
VECTORS = np.random.default_rng(0).normal(size=(220, 8)).tolist()


@pytest.fixture(scope="module")
def store(spark):
    rows = [("r", n, vector) for n, vector in enumerate(VECTORS[:200])]
    return make_df(
        spark,
        rows + rows[:1] * 100 + [("r", -1, None), ("r", -2, [0.0] * 8)],
        ROWS_SCHEMA,
    )


@pytest.fixture(scope="module")
def questions(spark):
    return make_df(
        spark, enumerate([*VECTORS[200:], VECTORS[0], None]), QUESTIONS_SCHEMA
    )


@pytest.fixture(scope="module")
def index(store, tmp_path_factory):
    return CellIndex.build(store, str(tmp_path_factory.mktemp("index")), width=8)


def compute_recall(
    hits, id_col: str, query_rows: list[dict], store_rows: list[dict], k: int
) -> float:
    """Return recall@k, asserting k ranked, correctly scored hits per query and no extra duplicates."""
    query_rows, query_vectors = with_unit_vectors(
        list({row[id_col]: row for row in query_rows}.values())
    )
    store_rows, store_vectors = with_unit_vectors(store_rows)
    indices_by_chunk = defaultdict(list)
    hits_by_query = defaultdict(list)
    for i, row in enumerate(store_rows):
        indices_by_chunk[row["source"], row["chunk_index"]].append(i)
    for hit in sorted(hits.collect()):
        score = hit.score if "score" in hit else 1 - hit.distance
        hits_by_query[hit[id_col]].append(
            (hit.rank, (hit.source, hit.chunk_index), score)
        )
    assert set(hits_by_query) == {row[id_col] for row in query_rows}

    true_positives = 0
    for row, exact_scores in zip(query_rows, query_vectors @ store_vectors.T):
        ranks, chunks, scores = zip(*hits_by_query[row[id_col]])
        assert ranks == tuple(range(1, k + 1)) and np.all(np.diff(scores) < 1e-9)
        assert all(
            count <= len(indices_by_chunk[chunk])
            for chunk, count in Counter(chunks).items()
        )
        assert all(
            abs(exact_scores[indices_by_chunk[c]] - score).min() < 1e-12
            for c, score in zip(chunks, scores)
        )
        true_positives += np.sum(scores >= np.sort(exact_scores)[-k] - 1e-6)
    return true_positives / (k * len(query_rows))


@pytest.mark.parametrize("per_slice", [1000, 8])
def test_centroids_converge_and_cell_statistics_match_members(
    spark, data_dir, monkeypatch, per_slice
):
    monkeypatch.setattr(centres, "SLICE_BYTES", per_slice * 8 * 768)
    _, vectors = with_unit_vectors(read_sample_rows(data_dir, "vector_store"))
    cells = sorted(queries.train_index_cells(spark, data_dir).collect())
    max_cells = min(math.ceil(math.sqrt(len(vectors))), len(np.unique(vectors, axis=0)))
    assert max_cells / 2 <= len(cells) <= max_cells and [c.cell for c in cells] == list(
        range(len(cells))
    )

    cosines = vectors @ np.array([cell.centre for cell in cells]).T
    member_masks = [cosines.argmax(axis=1) == cell.cell for cell in cells]
    for cell, mask in zip(cells, member_masks):
        assert (
            np.linalg.norm(cell.centre) == pytest.approx(1)
            and cell.members == mask.sum()
        )
        assert cell.mean_cosine == pytest.approx(cosines[mask, cell.cell].mean())
    sums = np.array([vectors[mask].sum(axis=0) for mask in member_masks])
    updated_cosines = vectors @ (sums.T / np.linalg.norm(sums, axis=1))
    assert updated_cosines.max(axis=1).mean() - cosines.max(axis=1).mean() < 0.005


@pytest.mark.parametrize(
    "query, table, key, k",
    [
        (queries.indexed_search, "question_feed", "request_id", 5),
        (queries.compressed_search, "questions", "query_id", 10),
        (queries.quantized_search, "questions", "query_id", 10),
    ],
)
def test_approximate_search_reaches_90_percent_recall(
    spark, data_dir, query, table, key, k
):
    query_rows = read_sample_rows(data_dir, table)
    store_rows = read_sample_rows(data_dir, "vector_store")
    assert compute_recall(query(spark, data_dir), key, query_rows, store_rows, k) >= 0.9


def test_extended_index_finds_existing_and_added_rows(spark, data_dir):
    hits = queries.extend_index(spark, data_dir)
    store_rows = run_sql(data_dir, STORE_AFTER_APPEND_SQL).to_pylist()
    query_rows = read_sample_rows(data_dir, "questions")
    assert compute_recall(hits, "query_id", query_rows, store_rows, 10) >= 0.9
    existing_keys = {
        (row["source"], row["chunk_index"])
        for row in read_sample_rows(data_dir, "vector_store")
    }
    flags = {
        ((hit.source, hit.chunk_index) in existing_keys, hit.added)
        for hit in hits.collect()
    }
    assert flags == {(True, False), (False, True)}

    (query_rows, query_vectors), (store_rows, store_vectors) = with_unit_vectors(
        query_rows
    ), with_unit_vectors(store_rows)
    exact_hits = {
        (query_row["query_id"], store_rows[i]["source"], store_rows[i]["chunk_index"])
        for query_row, scores in zip(query_rows, query_vectors @ store_vectors.T)
        for i in np.flatnonzero(scores > np.sort(scores)[-10])
    }
    added_hits = {hit for hit in exact_hits if hit[1:] not in existing_keys}
    assert len(
        added_hits
        & set(collect_sorted_tuples(hits, "query_id", "source", "chunk_index"))
    ) >= 0.8 * len(added_hits)


def test_default_probing_scans_small_fraction_and_reaches_90_percent_recall(
    spark, folder
):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(500, 32))
    vectors = centroids[rng.integers(500, size=40_100)] + rng.normal(
        0, 0.7, (40_100, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    questions_df, store_df = (
        spark.createDataFrame(
            pa.table({id_col: range(len(embeddings)), "embedding": list(embeddings)})
        )
        for id_col, embeddings in (("query_id", vectors[:100]), ("row", vectors[100:]))
    )
    index = CellIndex.build(store_df, folder, width=32)
    cell_sizes = dict(collect_sorted_tuples(index.cells(), "cell", "members"))
    probes_df = index.probe_for_hits(questions_df, 10)
    rows_scanned = [
        sum(map(cell_sizes.get, cells))
        for (cells,) in collect_sorted_tuples(probes_df, "cell")
    ]
    assert 190 <= len(cell_sizes) <= 200 and np.mean(rows_scanned) < 0.1 * 40_000
    kth_scores = np.sort(vectors[:100] @ vectors[100:].T)[:, -10]
    hits = index.search(questions_df, 10).collect()
    assert (
        sum(hit.score >= kth_scores[hit.query_id] - 1e-6 for hit in hits) >= 0.9 * 1000
    )


def test_slicing_centroids_does_not_change_probed_cells(
    spark, index, questions, monkeypatch
):
    expected = collect_sorted_tuples(index.probe(questions, 3, min_rows=60))
    monkeypatch.setattr(centres, "SLICE_BYTES", 5 * 8 * 8)
    assert (
        collect_sorted_tuples(
            CellIndex(spark, index.folder).probe(questions, 3, min_rows=60)
        )
        == expected
    )


def test_recall_and_scanned_fraction_increase_monotonically_to_one(spark, data_dir):
    n_probes, _, scanned, recall = zip(
        *collect_sorted_tuples(queries.index_recall_curve(spark, data_dir))
    )
    assert n_probes == (1, 2, 4, 8, 16) and scanned[-1] == recall[-1] == 1
    assert list(scanned) == sorted(scanned) and list(recall) == sorted(recall)
    assert scanned[0] < 0.5 and np.all(np.array(recall) >= scanned)


@pytest.mark.parametrize(
    "limits", [JoinLimits(), JoinLimits(0, 8, 30)], ids=["broadcast", "tiled"]
)
def test_probing_all_cells_matches_exact_search(index, questions, store, limits):
    columns = ("query_id", "rank", "chunk_index")
    hits = index.search(questions, 5, n_probe=1000, limits=limits)
    assert collect_sorted_tuples(hits, *columns) == collect_sorted_tuples(
        nearest(questions, store, 5, 8), *columns
    )


def test_search_prunes_unprobed_partitions_and_returns_k_hits(index, questions):
    assert "PartitionFilters: [isnotnull(cell" in get_physical_plan(
        index.search(questions.limit(1), 1, 1)
    )
    assert index.search(questions, 150, n_probe=1).count() == 21 * 150


def test_add_is_append_only_and_idempotent(spark, store, folder):
    index = CellIndex.build(store, folder, width=8, cells=3)
    files_before = set(index.rows().inputFiles())
    cells_before = collect_sorted_tuples(index.cells())
    batch_df = make_df(
        spark,
        [("new", 0, VECTORS[200]), ("new", 1, None), ("r", 1, VECTORS[201])],
        ROWS_SCHEMA,
    )
    assert [
        index.add(batch_df),
        index.add(batch_df),
        CellIndex(spark, folder).add(batch_df),
    ] == [1, 0, 0]
    reloaded = CellIndex(spark, folder)
    assert (
        files_before < set(reloaded.rows().inputFiles())
        and collect_sorted_tuples(reloaded.cells()) == cells_before
    )


def test_empty_index_can_be_extended(store, questions, folder):
    index = CellIndex.build(store.filter("chunk_index < 0"), folder, width=8)
    assert index.cells().isEmpty() and index.search(questions, 2).isEmpty()
    index.add(store)
    assert index.search(questions, 2).count() == 21 * 2


def test_duplicate_and_scaled_vectors_share_a_cell(spark, folder):
    rows = [("r", n, [n + 1.0, 0.0]) for n in range(4000)] + [("r", -1, [0.0, 1.0])]
    rows += [("r", -2, [-1.0, 0.0])] * 500
    index = CellIndex.build(make_df(spark, rows, ROWS_SCHEMA), folder, width=2)
    assert collect_sorted_tuples(index.cells(), "members") == [(1,), (500,), (4000,)]


def test_codes_use_one_bit_per_dimension_and_full_rerank_is_exact(
    spark, store, questions, folder
):
    CodeIndex.build(store, folder, width=8)
    index = CodeIndex(spark, folder)
    columns = ("query_id", "rank", "chunk_index")
    assert [len(code) for (code,) in collect_sorted_tuples(index.codes(), "code")] == [
        1
    ] * 300
    hits = index.search(questions, store, 5, short_list=300)
    assert collect_sorted_tuples(hits, *columns) == collect_sorted_tuples(
        nearest(questions, store, 5, 8), *columns
    )
