"""Tests that peak driver and Python worker memory does not grow with table size."""

from dataclasses import replace
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from passagework import joins
from passagework.indexes.cells import CellIndex
from passagework.indexes.tuning import tune
from passagework.models.calls import CallPolicy
from passagework.models.embedders import HashingEmbedder
from passagework.models.pacing import AdaptivePolicy
from passagework.operators.blocks import Block, BlockJoin
from passagework.operators.embedding import embed_with_schedule, try_embed
from passagework.operators.encodings import PackedVectors, Vectors
from passagework.operators.search import nearest
from passagework.schemas import LONG, struct
from passagework.streaming.batches import Schedule
from tests.support import (
    make_clustered_vectors,
    measure_max_batch_bytes,
    get_physical_plan,
    collect_sorted_tuples,
    make_vector_df,
)

VECTORS = make_clustered_vectors(330, 6, 0.8)
HIT_COLUMNS = ("id", "rank", "source", "chunk_index", "chunk_text")


def questions(spark):
    return make_vector_df(spark, "id", VECTORS[:30])


def chunks(spark):
    columns = (
        "string(chunk_index % 3) AS source",
        "chunk_index",
        "hex(chunk_index) AS chunk_text",
    )
    return make_vector_df(spark, "chunk_index", VECTORS[30:]).selectExpr(
        *columns, "embedding"
    )


def true_hits(k: int, own_source: bool = False) -> list[tuple]:
    hits = []
    for query_id, scores in enumerate(VECTORS[:30] @ VECTORS[30:].T):
        indices = [
            i
            for i in (-scores).argsort().tolist()
            if not own_source or i % 3 == query_id % 3
        ]
        hits += [
            (query_id, rank, str(i % 3), i, f"{i:X}")
            for rank, i in enumerate(indices[:k], 1)
        ]
    return hits


@pytest.fixture
def large_feed(monkeypatch):
    """Report any set of questions as 65 MB and fail if it is collected to the driver."""
    original_prepare = BlockJoin.prepare

    def fail_on_collect(*_):
        raise AssertionError("the questions were collected")

    monkeypatch.setattr(
        BlockJoin,
        "prepare",
        lambda *args: replace(original_prepare(*args), bytes=65 << 20),
    )
    monkeypatch.setattr(BlockJoin, "_scan", fail_on_collect)


def wide_rows(spark):
    """Return 24 MB of vectors in one partition, in a session with no Arrow batch size set."""
    vector = F.array_repeat(F.col("id") + 0.1, 768).alias("embedding")
    return spark.newSession().range(4000, numPartitions=1).select("id", vector)


def test_index_build_reads_vectors_in_small_batches(spark):
    assert measure_max_batch_bytes(PackedVectors(768).pack(wide_rows(spark))) < 9 << 20


def test_respects_configured_batch_size(spark):
    df = wide_rows(spark)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 16 << 20)
    assert measure_max_batch_bytes(PackedVectors(768).pack(df)) > 15 << 20


def test_exact_search_does_not_collect_large_feed(spark, large_feed):
    assert collect_sorted_tuples(
        nearest(questions(spark), chunks(spark), 5, 32), *HIT_COLUMNS
    ) == true_hits(5)


def test_index_search_does_not_collect_large_feed(spark, folder, large_feed):
    index = CellIndex.build(chunks(spark), folder, width=32)
    assert collect_sorted_tuples(
        index.search(questions(spark), 5, index.cell_count), *HIT_COLUMNS
    ) == true_hits(5)


def test_tuned_search_does_not_collect_large_feed(spark, folder, large_feed):
    index = CellIndex.build(chunks(spark), folder, width=32, cells=6)
    tune(index, questions(spark), 5, recall=1)
    assert collect_sorted_tuples(
        index.search(questions(spark), 5), *HIT_COLUMNS
    ) == true_hits(5)


def test_scan_with_few_questions_bounds_store_block_size(spark):
    def measure_block_bytes(question_block: Block, store_block: Block) -> pa.Table:
        return pa.table({"size": [store_block.vectors.nbytes]})

    df = wide_rows(spark)
    join = BlockJoin(measure_block_bytes, struct(size=LONG), Vectors(768))
    sizes = [row.size for row in join.run(join.prepare(df.limit(2)), df).collect()]
    assert max(sizes) < 9 << 20 and sum(sizes) == 4000 * 768 * 8


def test_oversized_lookup_is_not_broadcast_despite_small_estimate(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    joined_df = joins.Lookup.of(questions(spark), ["id"]).join(spark.range(40))
    assert sorted(row.id for row in joined_df.collect()) == [*range(30)]
    assert "SortMergeJoin [id" in get_physical_plan(joined_df)


def test_search_within_source_does_not_collect_large_feed(spark, large_feed):
    questions_df = questions(spark).withColumn("source", F.expr("string(id % 3)"))
    hits_df = nearest(questions_df, chunks(spark), 5, 32, within="source")
    assert collect_sorted_tuples(hits_df, *HIT_COLUMNS) == true_hits(5, own_source=True)


def test_rate_limited_embedding_yields_small_batches(spark, monkeypatch):
    df = spark.sql("SELECT 0L id, 'word' text")
    monkeypatch.setattr(type(df), "mapInArrow", lambda _, func, schema: func)
    task_context = SimpleNamespace(partitionId=lambda: 0)
    monkeypatch.setattr("pyspark.TaskContext.get", lambda: task_context)
    policy = AdaptivePolicy(sleep=lambda seconds: None)
    embed_partition = embed_with_schedule(df, "text", HashingEmbedder(768), policy)
    batches = list(
        embed_partition([pa.record_batch({"id": range(3000), "text": ["word"] * 3000})])
    )
    assert max(batch.nbytes for batch in batches) < 5 << 20
    assert pa.concat_batches(batches)["id"].to_pylist() == [*range(3000)]


def test_embedding_udf_yields_small_batches_and_sends_full_requests(spark, monkeypatch):
    captured_funcs = []
    call_sizes = []
    arrow_udf = F.arrow_udf

    class CountingEmbedder(HashingEmbedder):
        def __call__(self, texts):
            call_sizes.append(len(texts))
            return super().__call__(texts)

    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda f, return_type: captured_funcs.append(f) or arrow_udf(f, return_type),
    )
    try_embed(
        spark.sql("SELECT 'word' text"),
        "text",
        CountingEmbedder(768),
        CallPolicy(batch_size=50),
    )
    batches = list(captured_funcs[0](iter([pa.array(["word", None, " "] * 2000)])))
    assert max(batch.nbytes for batch in batches) < 3 << 20 and call_sizes == [50] * 40
    has_embedding = pa.concat_arrays(batches).field("embedding").is_valid()
    assert has_embedding.to_pylist() == [True, False, False] * 2000


def test_hit_texts_are_not_broadcast_for_large_feed(spark, large_feed):
    hits_df = nearest(questions(spark), chunks(spark), 5, 32).select(*HIT_COLUMNS)
    assert collect_sorted_tuples(hits_df) == true_hits(5)
    assert "SortMergeJoin [_row" in get_physical_plan(
        hits_df
    ) and "BroadcastHashJoin [_row" not in get_physical_plan(hits_df)


def test_hit_texts_are_not_broadcast_for_search_within_source(spark, large_feed):
    questions_df = questions(spark).withColumn("source", F.expr("string(id % 3)"))
    hits_df = nearest(questions_df, chunks(spark), 5, 32, within="source").select(
        *HIT_COLUMNS
    )
    assert collect_sorted_tuples(hits_df) == true_hits(5, own_source=True)
    assert "SortMergeJoin [_row" in get_physical_plan(
        hits_df
    ) and "BroadcastHashJoin [_row" not in get_physical_plan(hits_df)
