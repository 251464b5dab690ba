"""Queries that audit the vector table, or modify a copy of it and return the written rows."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.models.embedders import HashingEmbedder
from passagework.operators import store_audits
from passagework.plans import indexing, maintenance
from passagework.queries import sql_parts as sql
from passagework.schemas import (
    CHUNK_KEY,
    STORE_ROW_SCHEMA,
    STORE_EMBEDDING_DIM,
    STRING,
    struct,
)
from passagework.session import create_temp_folder, make_temp_table_name
from passagework.sources.datasets import read_table
from passagework.sources.snapshots import SplitSnapshot
from passagework.sources.vector_store import VectorStore


def create_temp_store(
    spark: SparkSession, data_dir: str, table_name: str | None = None
) -> VectorStore:
    """Copy the vector table to a temporary store that a query can safely modify."""
    store = VectorStore.open(spark, create_temp_folder(spark, "store"), table_name)
    store.table.append(read_table(spark, data_dir, "vector_store", spread=True))
    return store


def append_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append complete inserts with new keys to a catalog-backed store and return its rows."""
    store = create_temp_store(spark, data_dir, make_temp_table_name("chunks"))
    maintenance.append(store, read_table(spark, data_dir, "store_inserts"))
    return store.read()


STORE_AFTER_APPEND_SQL = f"""
SELECT * FROM vector_store
UNION ALL
SELECT {sql.STORE_COLUMNS}
FROM {sql.ACCEPTED_INSERTS} ANTI JOIN vector_store USING (source, chunk_index)
QUALIFY row_number() OVER (PARTITION BY source, chunk_index ORDER BY insert_id) = 1"""


def screen_insert_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each incoming key matches the store's key summary and whether it exists."""
    store_df = read_table(spark, data_dir, "vector_store")
    store = VectorStore.open(spark, create_temp_folder(spark, "store"))
    # Lookups read whole files, so scale the file count with the square root of the row count.
    store.table.append(
        store_df.repartitionByRange(math.isqrt(store_df.count()) // 2 + 1, *CHUNK_KEY)
    )
    screened, _ = maintenance.append_with_key_screening(
        store, read_table(spark, data_dir, "store_inserts")
    )
    return screened.keys


def upsert_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each re-embedded chunk and return the store with insert ids."""
    store = create_temp_store(spark, data_dir)
    maintenance.upsert(store, read_table(spark, data_dir, "store_inserts"))
    return store.table.read().select(*STORE_ROW_SCHEMA.names, "insert_id")


STORE_AFTER_UPSERT_SQL = f"""
WITH winners AS {sql.LATEST_INSERTS}
SELECT {sql.STORE_COLUMNS}, insert_id FROM winners
UNION ALL
SELECT *, NULL FROM vector_store ANTI JOIN winners USING (source, chunk_index)"""


def replace_reindexed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each re-indexed report with its latest run and return the store with ``run_at``."""
    store = create_temp_store(spark, data_dir)
    maintenance.replace_sources(store, read_table(spark, data_dir, "store_inserts"))
    return store.table.read().select(*STORE_ROW_SCHEMA.names, "run_at")


STORE_AFTER_REINDEX_SQL = f"""
WITH runs AS (
    SELECT * FROM {sql.LATEST_INSERTS} QUALIFY run_at = max(run_at) OVER (PARTITION BY source))
SELECT {sql.STORE_COLUMNS}, run_at FROM runs
UNION ALL
SELECT *, NULL FROM vector_store ANTI JOIN runs USING (source)"""


def purge_deleted_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each stored report's rows before and after purging reports deleted upstream."""
    store = create_temp_store(spark, data_dir)
    counts_before = (
        store.read().groupBy("source").agg(F.count("*").alias("rows_before"))
    )
    deleted_sources = maintenance.purge(
        store, read_table(spark, data_dir, "file_notifications")
    )
    counts_after = store.read().groupBy("source").agg(F.count("*").alias("rows_after"))
    return (
        counts_before.join(counts_after, "source", "left")
        .fillna(0)
        .join(deleted_sources, "source", "left")
    )


PURGED_SOURCES_SQL = f"""
SELECT source, count(*) AS rows_before, count(*) - count(path) AS rows_after,
       max(event_time) AS deleted_at
FROM vector_store LEFT JOIN {sql.LATEST_FILE_EVENTS} ON path = source AND event_type = 'delete'
GROUP BY source"""


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the store to one usable row and a unique id per chunk, and return its rows."""
    store = create_temp_store(spark, data_dir)
    maintenance.compact(store)
    return store.table.read()


COMPACTED_STORE_SQL = f"""
SELECT source || '_' || chunk_index AS doc_id, source, chunk_index, chunk_text, embedding,
       count(*) OVER (PARTITION BY source, chunk_index) AS merged_rows
FROM {sql.usable("vector_store")}
QUALIFY row_number() OVER (PARTITION BY source, chunk_index ORDER BY chunk_text, embedding) = 1"""


def resume_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted index build and return each new row with the reason it was needed."""
    store = create_temp_store(spark, data_dir)
    chunks = read_table(spark, data_dir, "chunks", spread=True)
    indexing.resume_build(chunks, store, HashingEmbedder(STORE_EMBEDDING_DIM))
    return (
        store.table.read()
        .to(struct(STORE_ROW_SCHEMA, reason=STRING))
        .dropna(subset="reason")
    )


RESUMED_ROWS_SQL = f"""
WITH pending AS (
    SELECT source, chunk_index, min(chunk) AS chunk_text
    FROM {sql.gated("chunks", min_words=20)}
    ANTI JOIN {sql.usable("vector_store")} USING (source, chunk_index) GROUP BY ALL)
SELECT source || '_' || chunk_index AS doc_id, *,
       if((source, chunk_index) IN (SELECT (source, chunk_index) FROM vector_store),
          'unusable', 'absent') AS reason
FROM {sql.embedded("pending", "chunk_text", 768)}"""


def reembed_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-embed all rows into a new store with the lower-dimensional hashing model; add its name."""
    target_store = VectorStore.open(spark, create_temp_folder(spark, "store"))
    indexing.reembed(
        read_table(spark, data_dir, "vector_store"), target_store, HashingEmbedder()
    )
    return target_store.read().withColumn(
        "model_id", F.lit(target_store.embedder().name)
    )


REEMBEDDED_STORE_SQL = f"""
SELECT *, 'hashing' AS model_id
FROM {sql.embedded("(SELECT * EXCLUDE (embedding) FROM vector_store)", "chunk_text", 384)}
WHERE embedding IS NOT NULL"""


def snapshot_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the usable rows, export vectors and metadata separately, and read them back."""
    snapshot = SplitSnapshot(spark, create_temp_folder(spark, "snapshot"))
    maintenance.export_snapshot(read_table(spark, data_dir, "vector_store"), snapshot)
    return snapshot.read()


NUMBERED_SNAPSHOT_SQL = f"""
SELECT row_number() OVER (ORDER BY source, chunk_index, chunk_text, doc_id, s.embedding) - 1
           AS position,
       * REPLACE (embedding::FLOAT[] AS embedding)
FROM {sql.usable("vector_store")} s"""


def reconcile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the chunk table with the vector table and return a status per chunk key."""
    chunks = read_table(spark, data_dir, "chunks", spread=True)
    return store_audits.reconcile(chunks, read_table(spark, data_dir, "vector_store"))


KEY_STATUS_SQL = f"""
SELECT source, chunk_index,
       coalesce(len(wanted), 0) AS expected_rows, coalesce(len(held), 0) AS stored_rows,
       CASE WHEN held IS NULL THEN 'missing' WHEN wanted IS NULL THEN 'orphan'
            WHEN NOT list_has_all(wanted, held) THEN 'stale'
            WHEN len(held) > 1 THEN 'repeated' ELSE 'ok' END AS status
FROM (SELECT source, chunk_index, list(chunk) AS wanted
      FROM {sql.gated("chunks", min_words=20)} GROUP BY ALL)
FULL JOIN (SELECT source, chunk_index, list(chunk_text) AS held FROM vector_store GROUP BY ALL)
USING (source, chunk_index)"""


def chunk_index_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each report's stored chunk indexes and count the valid chunks they omit."""
    chunks = read_table(spark, data_dir, "chunks", spread=True)
    return store_audits.find_index_gaps(
        read_table(spark, data_dir, "vector_store"), chunks
    )


INDEX_GAPS_SQL = f"""
WITH gaps AS (
    SELECT source, chunk_index - 1 AS gap_end,
           lag(chunk_index, 1, -1) OVER (PARTITION BY source ORDER BY chunk_index) + 1 AS gap_start
    FROM vector_store WHERE chunk_index >= 0 QUALIFY gap_start <= gap_end)
SELECT g.source, gap_start, gap_end, count(DISTINCT chunk_index) AS known_chunks,
       count(DISTINCT chunk_index) FILTER ({sql.reject_reason(min_words=20)} IS NULL) AS lost_chunks
FROM gaps g LEFT JOIN {sql.with_quality_counts("chunks")} c
  ON c.source = g.source AND chunk_index BETWEEN gap_start AND gap_end
GROUP BY ALL"""


def doc_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that map to more than one chunk, as happens when all reports share an id prefix."""
    return store_audits.find_id_collisions(read_table(spark, data_dir, "vector_store"))


ID_COLLISIONS_SQL = """
SELECT doc_id, count(*) AS row_count, count(DISTINCT (source, chunk_index)) AS key_count,
       count(DISTINCT source) AS source_count, count(DISTINCT chunk_text) AS text_count,
       min(source) AS first_source
FROM vector_store GROUP BY doc_id HAVING key_count > 1"""
