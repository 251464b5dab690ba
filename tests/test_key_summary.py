from pathlib import Path

import pytest
from pyspark.sql import functions as F

from passagework.plans import maintenance
from passagework.queries import sql_parts as sql
from passagework.queries.store import screen_insert_keys
from passagework.schemas import CHUNK_KEY, STORE_ROW_SCHEMA
from passagework.session import make_temp_table_name
from passagework.sources.vector_store import VectorStore
from tests.comparison import assert_matches_sql
from tests.support import collect_sorted_tuples


def make_inserts(spark, *range_args: int):
    """Build insert rows across 100 reports, with even and odd IDs interleaved in key order."""
    return spark.range(*range_args, numPartitions=2).selectExpr(
        "id AS insert_id",
        "TIMESTAMP_NTZ '2025-01-01' AS run_at",
        "'id' AS doc_id",
        "'report ' || id DIV 2 % 100 AS source",
        "id AS chunk_index",
        "'' AS chunk_text",
        "array(1D) AS embedding",
    )


@pytest.fixture
def store(spark, folder) -> VectorStore:
    store = VectorStore.open(spark, folder)
    initial_df = make_inserts(spark, 0, 80_000, 2).select(STORE_ROW_SCHEMA.names)
    store.table.append(initial_df.repartitionByRange(40, *CHUNK_KEY))
    return store


def test_summary_is_compact_and_has_no_false_negatives(spark, store):
    screened_df = store.key_summary.screen(make_inserts(spark, 0, 20_000)).keys
    grouped = screened_df.groupBy(F.expr("chunk_index % 2 = 0"), "stored")
    (_, absent_marked_stored, false_positives), stored_group = collect_sorted_tuples(
        grouped.agg(F.count_if("maybe_stored"))
    )
    assert (
        stored_group == (True, True, 10_000)
        and not absent_marked_stored
        and false_positives < 20
    )
    assert store.key_summary.size() < 3 * 40_000


def test_sparse_key_lookup_reads_only_candidate_files(spark, store):
    store.key_summary.refresh()
    (matching_file,) = (
        store.table.read()
        .filter("chunk_index = 0")
        .select("_metadata.file_name")
        .first()
    )
    batch_df = make_inserts(spark, 1, 80_000, 1002).union(make_inserts(spark, 0, 1))
    result = store.key_summary.screen(batch_df)
    assert result.keys.filter("stored").count() == 1 and result.read_share < 0.06

    # Corrupt all other files so that the test fails if any of them is opened.
    for path in Path(store.folder, "rows").rglob("*.parquet"):
        if path.name != matching_file:
            path.write_bytes(b"not Parquet")
    assert (
        store.key_summary.screen(make_inserts(spark, 0, 2))
        .keys.filter("stored")
        .count()
        == 1
    )


def test_summary_stays_consistent_after_appends_and_merges(spark, store):
    summary = store.key_summary
    assert (summary.refresh(), summary.refresh()) == (40_000, 0)
    results = [maintenance.append(store, make_inserts(spark, 0, 100)) for _ in range(2)]
    assert [result["appended"] for result in results] == [
        50,
        0,
    ] and "keys_read" in results[0]

    maintenance.replace_sources(store, make_inserts(spark, 200_001, 200_002))
    assert 0 < summary.refresh() < 2000
    batch_df = make_inserts(spark, 0, 3).union(make_inserts(spark, 200_001, 200_002))
    assert collect_sorted_tuples(
        summary.screen(batch_df).keys.filter("stored"), "chunk_index"
    ) == [(2,), (200_001,)]
    store.table.overwrite(store.read().limit(0))
    assert set(
        collect_sorted_tuples(summary.screen(batch_df).keys, "maybe_stored", "stored")
    ) == {(False, False)}
    assert summary.size() < 300


def test_catalog_backed_store_supports_key_summary(spark, tmp_path):
    store = VectorStore.open(spark, str(tmp_path), make_temp_table_name("chunks"))
    batches = make_inserts(spark, 0, 10), make_inserts(spark, 5, 20)
    assert [
        maintenance.append_with_key_screening(store, batch_df)[1]["appended"]
        for batch_df in batches
    ] == [10, 10]


def test_screen_insert_keys_flags_existing_keys(spark, data_dir):
    reference_sql = f"""
        SELECT DISTINCT source, chunk_index, s.doc_id IS NOT NULL AS stored
        FROM {sql.ACCEPTED_INSERTS} LEFT JOIN vector_store s USING (source, chunk_index)"""
    keys_df = screen_insert_keys(spark, data_dir)
    assert_matches_sql(keys_df.drop("maybe_stored"), data_dir, reference_sql)
    assert keys_df.filter("stored > maybe_stored").isEmpty()
    assert keys_df.filter("stored < maybe_stored").count() <= 3
