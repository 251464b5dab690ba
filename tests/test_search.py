import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from passagework import joins
from passagework.functions.vectors import is_valid_vector, is_zero
from passagework.models.embedders import HashingEmbedder
from passagework.operators.blocks import Block, BlockJoin, JoinLimits
from passagework.operators.embedding import embed
from passagework.operators.encodings import PackedVectors, Vectors
from passagework.operators.kernels import TopKKernel, TopKWithTiesKernel
from passagework.operators.search import (
    nearest,
    nearest_texts,
    compute_score_histogram,
    score_pairs,
)
from passagework.schemas import DOUBLE, LONG, struct
from tests.support import make_df, get_physical_plan, collect_sorted_tuples

QUESTIONS_SCHEMA = "query_id long, source string, embedding array<double>"
STORE_SCHEMA = (
    "source string, chunk_index long, chunk_text string, embedding array<double>"
)
INVALID_VECTORS = [
    None,
    [],
    [1.0],
    [0.0] * 3,
    [1.0, None, 1.0],
    [math.nan, 1.0, 1.0],
    [-math.inf, 1.0, 1.0],
]
TILED_LIMITS = JoinLimits(broadcast_bytes=0, tile_questions=10, tile_rows=60)

both_plans = pytest.mark.parametrize(
    "limits", [JoinLimits(), TILED_LIMITS], ids=["broadcast", "tiled"]
)


def make_small_vectors(seed: int, count: int) -> list[list[float]]:
    """Generate vectors with few distinct directions, so that many scores tie."""
    return (
        np.random.default_rng(seed).choice([-2.0, -1.0, 1.0, 2.0], (count, 3)).tolist()
    )


QUESTION_ROWS = [
    (n, ["hot", "s1", "absent", None][n % 4], v)
    for n, v in enumerate(make_small_vectors(1, 24))
]
STORE_ROWS = [
    (f"s{n % 5}", n, f"text {n % 11}", v)
    for n, v in enumerate(make_small_vectors(2, 80))
]
STORE_ROWS += [
    ("hot", n, f"text {n % 3}", v) for n, v in enumerate(make_small_vectors(3, 80))
]
STORE_ROWS += [("hot", 7, "copied", [1.0, 2.0, 1.0])] * 80


@pytest.fixture(scope="module")
def questions(spark):
    return make_df(
        spark,
        QUESTION_ROWS + [(100 + n, "hot", v) for n, v in enumerate(INVALID_VECTORS)],
        QUESTIONS_SCHEMA,
    )


@pytest.fixture(scope="module")
def store(spark):
    return make_df(
        spark,
        STORE_ROWS + [("hot", -1, "broken", vector) for vector in INVALID_VECTORS],
        STORE_SCHEMA,
        3,
    )


def cosine(left, right) -> float:
    return np.dot(left, right) / math.hypot(*left) / math.hypot(*right)


def brute_force_search(
    k: int, within_source: bool, deduplicate_text: bool
) -> list[tuple]:
    hits = []
    for query_id, source, vector in QUESTION_ROWS:
        candidates = [
            row for row in STORE_ROWS if not within_source or row[0] == source
        ]
        ranked = sorted(
            (-round(cosine(vector, row[3]), 9), *row[:3]) for row in candidates
        )
        if deduplicate_text:
            ranked = sorted({row[3]: row for row in reversed(ranked)}.values())
        hits += [
            (query_id, n + 1, *row[1:], -row[0]) for n, row in enumerate(ranked[:k])
        ]
    return hits


def block_sizes(asked: Block, stored: Block) -> pa.Table:
    return pa.table({"questions": [len(asked)], "rows": [len(stored)]})


@both_plans
@pytest.mark.parametrize(
    "k, within, one_per",
    [
        (7, None, None),
        (1500, None, None),
        (20, "source", None),
        (7, None, "chunk_text"),
    ],
)
def test_search_matches_brute_force(questions, store, limits, k, within, one_per):
    questions_df = questions if within else questions.drop("source")
    hits_df = nearest(
        questions_df, store, k, 3, within=within, one_per=one_per, limits=limits
    )
    rounded_df = hits_df.withColumn("score", F.round("score", 9)).drop("distance")
    assert collect_sorted_tuples(rounded_df) == brute_force_search(
        k, bool(within), bool(one_per)
    )


@both_plans
def test_histogram_matches_brute_force(questions, store, limits):
    expected = Counter(
        (query_id, min(19, math.floor(round(20 * cosine(vector, row[3]), 9))))
        for query_id, _, vector in QUESTION_ROWS
        for row in STORE_ROWS
    )
    histogram_df = compute_score_histogram(
        questions.drop("source"), store, 3, limits=limits
    )
    assert {
        (row.query_id, row.bucket): row.chunk_count for row in histogram_df.collect()
    } == expected


@both_plans
def test_score_pairs_returns_max_score_per_pair(spark, questions, store, limits):
    pairs = [
        (query_id, source)
        for query_id in (0, 1, 103, 999)
        for source in ("hot", "s2", "absent")
    ]
    pairs_df = make_df(spark, pairs * 2, "query_id long, source string")
    scores_df = score_pairs(pairs_df, questions, store, 3, limits)
    assert collect_sorted_tuples(scores_df) == [
        (
            query_id,
            source,
            pytest.approx(
                max(
                    cosine(QUESTION_ROWS[query_id][2], r[3])
                    for r in STORE_ROWS
                    if r[0] == source
                )
            ),
        )
        for query_id in (0, 1)
        for source in ("hot", "s2")
    ]


@both_plans
def test_returns_no_hits_when_either_side_has_no_valid_vectors(
    questions, store, limits
):
    questions_df = questions.drop("source")
    assert not nearest(
        questions_df.filter("query_id >= 100"), store, 3, 3, limits=limits
    ).collect()
    assert not nearest(
        questions_df, store.filter("chunk_index < 0"), 3, 3, limits=limits
    ).collect()
    invalid_df = store.filter("chunk_index < 0")
    assert not nearest(
        questions, invalid_df, 3, 3, within="source", limits=limits
    ).collect()


@pytest.mark.parametrize("within", [None, "source"])
def test_tile_size_is_bounded_despite_skew_from_duplicates(questions, store, within):
    schema = struct(questions=LONG, rows=LONG)
    join = BlockJoin(block_sizes, schema, Vectors(3), within, JoinLimits(0, 8, 20))
    tile_sizes = collect_sorted_tuples(join.run(join.prepare(questions), store))
    num_pairs = sum(
        not within or question[1] == row[0]
        for question in QUESTION_ROWS
        for row in STORE_ROWS
    )
    assert (
        sum(num_questions * num_rows for num_questions, num_rows in tile_sizes)
        == num_pairs
    )
    assert max(num_rows for _, num_rows in tile_sizes) <= 40


@pytest.mark.parametrize(
    "within, one_per", [(None, None), ("source", None), (None, "chunk_text")]
)
def test_search_with_small_batches_and_question_slices_matches_brute_force(
    questions, store, settings, within, one_per
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 9})
    questions_df = questions if within else questions.drop("source")
    hits_df = nearest(
        questions_df,
        store,
        7,
        3,
        within=within,
        one_per=one_per,
        limits=JoinLimits(500),
    )
    assert get_physical_plan(hits_df).count("MapInArrow") > 1
    rounded_df = hits_df.withColumn("score", F.round("score", 9)).drop("distance")
    assert collect_sorted_tuples(rounded_df) == brute_force_search(
        7, bool(within), bool(one_per)
    )


def test_task_emits_at_most_k_rows_per_question(questions, store, settings):
    expected_histogram = collect_sorted_tuples(
        compute_score_histogram(questions.drop("source"), store, 3)
    )
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 9})
    kernel = TopKKernel(5, ["query_id"], ["chunk_index"])
    schema = struct(query_id=LONG, chunk_index=LONG, score=DOUBLE)
    join = BlockJoin(kernel, schema, Vectors(3), merge=kernel.merge)
    emitted_df = join.run(join.prepare(questions), store).select(
        "query_id", F.spark_partition_id()
    )
    assert set(Counter(emitted_df.collect()).values()) == {5}
    assert (
        collect_sorted_tuples(
            compute_score_histogram(questions.drop("source"), store, 3)
        )
        == expected_histogram
    )


def test_scores_are_scale_invariant_even_when_squares_overflow(spark):
    scales = [1e-320, 1e-170, 1.0, 1e170, 4e307]
    store_df = make_df(
        spark,
        [("s", n, "", [3 * s, 4 * s]) for n, s in enumerate(scales)],
        STORE_SCHEMA,
    )
    questions_df = make_df(spark, [(1, None, [1e200, 0.0])], QUESTIONS_SCHEMA).drop(
        "source"
    )
    hits = collect_sorted_tuples(
        nearest(questions_df, store_df, 9, 2),
        "rank",
        "chunk_index",
        "score",
        "distance",
    )
    assert hits == [
        (n + 1, n, pytest.approx(0.6), pytest.approx(0.4)) for n in range(5)
    ]


def test_two_stage_merge_for_single_question_matches_brute_force(questions, store):
    hits_df = nearest(
        questions.filter("query_id = 0").drop("source"), store.repartition(9), 7, 3
    )
    rounded_df = hits_df.withColumn("score", F.round("score", 9)).drop("distance")
    assert collect_sorted_tuples(rounded_df) == brute_force_search(7, False, False)[:7]


@both_plans
def test_inline_embedding_matches_search_on_precomputed_embeddings(store, limits):
    model = HashingEmbedder(6)
    texts_df = store.select("source", "chunk_index", F.col("chunk_text").alias("text"))
    questions_df = texts_df.filter("source = 's1'").select(
        F.col("chunk_index").alias("query_id"), "text"
    )
    embedded_dfs = (
        embed(df, "text", model).drop("text") for df in (questions_df, texts_df)
    )
    hits_df = nearest_texts(questions_df, texts_df, 9, model, limits=limits)
    assert collect_sorted_tuples(hits_df) == collect_sorted_tuples(
        nearest(*embedded_dfs, 9, 6)
    )


def test_k_must_be_positive(questions, store):
    with pytest.raises(ValueError, match="at least 1"):
        nearest(questions, store, 0, 3)


def test_vector_validation_is_consistent_between_jvm_and_numpy(store):
    assert store.filter(is_valid_vector("embedding", 3)).count() == len(STORE_ROWS)
    assert store.filter(~is_valid_vector("embedding", 3)).count() == len(
        INVALID_VECTORS
    )
    assert PackedVectors(3).pack(store).count() == len(STORE_ROWS)


def test_nonzero_vector_with_zero_max_is_valid(spark):
    vectors = [[0.0, -1.0], [-2.0, -1.0], [0.0, -0.0], [0.0, None], [math.inf, 0.0]]
    result_df = make_df(spark, zip(vectors), "v array<float>").select(
        is_valid_vector("v", 2), is_zero("v")
    )
    expected = [
        (True, False),
        (True, False),
        (False, True),
        (False, False),
        (False, False),
    ]
    assert list(map(tuple, result_df.collect())) == expected


def test_vector_packing_is_lossless(spark):
    vectors = [[0.5, -2.0], [0.1, 1.0], [1e300, 1.0]]
    encoding = PackedVectors(2)
    packed = encoding.pack(
        make_df(spark, zip(vectors), "embedding array<double>")
    ).toArrow()[0]
    assert [len(value) for value in packed.to_pylist()] == [8, 16, 16]
    assert encoding.matrix(packed).tolist() == vectors


@pytest.mark.parametrize("one_per", [None, "label"])
def test_prefilter_keeps_hits_indistinguishable_in_float32(one_per):
    rng = np.random.default_rng(0)
    store_vectors = rng.normal(size=(100, 16)).repeat(20, axis=0) + rng.normal(
        0, 3e-8, (2000, 16)
    )
    query_vectors = rng.normal(size=(150, 16))
    labels = np.arange(2000) // (10 if one_per else 1)
    kernel = TopKKernel(3, ["id"], ["row", "label"], one_per)
    store_block = Block(pa.table({"row": range(2000), "label": labels}), store_vectors)
    actual = kernel(Block(pa.table({"id": range(150)}), query_vectors), store_block)[
        "row"
    ].to_numpy()

    scores = (
        query_vectors
        @ store_vectors.T
        / np.outer(*(np.linalg.norm(m, axis=1) for m in (query_vectors, store_vectors)))
    )
    for query_scores, hits in zip(scores.round(9), actual.reshape(150, 3)):
        top_row_by_label = {}
        for row_id in np.argsort(-query_scores, kind="stable")[:100]:
            top_row_by_label.setdefault(labels[row_id], row_id)
        assert set(hits) == set(list(top_row_by_label.values())[:3])


def test_search_with_few_questions_does_not_shuffle_store(questions, store):
    plan = get_physical_plan(nearest(questions.drop("source"), store, 5, 3))
    assert re.findall(r"Exchange|MapInArrow|Partial|Join|Cartesian", plan) == [
        "Exchange",
        "Partial",
        "MapInArrow",
    ]


# Each key has several texts with parallel vectors, so text breaks most ties at the top-k cutoff.
REVISED_ROWS = [
    (source, n % 3, text, [scale * value for value in vector])
    for n, vector in enumerate(make_small_vectors(4, 12))
    for source in ("hot", None)
    for scale, text in enumerate(["b", None, "é", "b", "", f"text {n}", "b"], 1)
]


@pytest.mark.parametrize(
    "limits", [JoinLimits(tile_rows=1), TILED_LIMITS], ids=["broadcast", "tiled"]
)
@pytest.mark.parametrize("k, one_per", [(1, None), (4, None), (4, "chunk_text")])
def test_late_materialized_text_still_breaks_ties(
    spark, questions, settings, monkeypatch, limits, k, one_per
):
    questions_df = questions.drop("source")
    store_df = make_df(spark, REVISED_ROWS, STORE_SCHEMA, 3)
    expected = collect_sorted_tuples(
        nearest(questions_df, store_df, k, 3, one_per=one_per).drop("score", "distance")
    )
    scanned_columns, original_run = [], BlockJoin.run

    def spy_run(join, prepared, df):
        scanned_columns.extend(df.columns)
        return original_run(join, prepared, df)

    monkeypatch.setattr(BlockJoin, "run", spy_run)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limits.broadcast_bytes)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 17})
    hits_df = nearest(questions_df, store_df, k, 3, one_per=one_per, limits=limits)
    assert collect_sorted_tuples(hits_df.drop("score", "distance")) == expected
    assert "embedding" in scanned_columns and "chunk_text" not in scanned_columns


@pytest.mark.parametrize("copies_once", [False, True], ids=["large k", "copies once"])
def test_tiles_exclude_text_with_large_k_or_deduplication(
    spark, questions, monkeypatch, copies_once
):
    expected = []
    scanned_columns = []
    original_run = BlockJoin.run
    for query_id, _, vector in QUESTION_ROWS:
        scored = [(-round(cosine(vector, row[3]), 9), *row[:3]) for row in REVISED_ROWS]
        scored.sort(key=lambda row: [(value is not None, value) for value in row])
        ranked = [row[1:] for row in scored]
        ranked = list(dict.fromkeys(ranked)) if copies_once else ranked
        expected += [(query_id, rank, *row) for rank, row in enumerate(ranked[:9], 1)]

    def spy_run(join, prepared, df):
        scanned_columns.extend(df.columns)
        return original_run(join, prepared, df)

    monkeypatch.setattr(BlockJoin, "run", spy_run)
    monkeypatch.setattr("passagework.operators.search.MAX_RUNNING_K", 5)
    input_dfs = questions.drop("source"), make_df(spark, REVISED_ROWS, STORE_SCHEMA, 3)
    hits_df = nearest(*input_dfs, 9, 3, copies_once=copies_once, limits=TILED_LIMITS)
    assert collect_sorted_tuples(hits_df.drop("score", "distance")) == expected
    assert "embedding" in scanned_columns and "chunk_text" not in scanned_columns


def test_top_k_includes_extra_rows_only_for_ties_at_cutoff():
    table = pa.table(
        {"key": [0] * 50 + [1] * 4 + [2] * 9, "hash": [7] * 50 + [*range(13)]}
    )
    store_block = Block(table, np.array([[1.0, 0.0]] * 50 + [[0.0, 1.0]] * 13))
    kernel = TopKWithTiesKernel(2, ["id"], ["key", "hash"])
    hits = kernel(Block(pa.table({"id": [0, 1]}), np.eye(2)), store_block)
    assert Counter(zip(hits["id"].to_pylist(), hits["key"].to_pylist())) == {
        (0, 0): 2,
        (1, 1): 4,
    }
