"""Maintenance operations on the vector table. All are idempotent, and merges are atomic.

``inserts`` are embedded rows with an ``insert_id`` and the ``run_at`` of their indexing run. Rows
missing a required field are quarantined without failing the job.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.frames import measure
from passagework.functions.vectors import is_valid_vector
from passagework.joins import KeyedBatch
from passagework.operators import store_rows
from passagework.operators.numbering import number_rows
from passagework.plans.counts import Counts, report
from passagework.schemas import CHUNK_KEY, STORE_EMBEDDING_DIM
from passagework.sources.key_summary import KeyLookupResult
from passagework.sources.snapshots import SplitSnapshot
from passagework.sources.tables import cluster_by_key
from passagework.sources.vector_store import VectorStore


def append(store: VectorStore, inserts: DataFrame) -> Counts:
    """Append the earliest insert for each new key, leaving existing rows unchanged."""
    if store.key_summary.exists():
        return append_with_key_screening(store, inserts)[1]
    batch = KeyedBatch.of(store_rows.get_earliest_inserts(inserts), CHUNK_KEY)
    return report("append", **_append(store, inserts, batch.new_to(store.read())))


def append_with_key_screening(
    store: VectorStore, inserts: DataFrame
) -> tuple[KeyLookupResult, Counts]:
    """Append like ``append``, using the store's key summary to detect existing keys.

    The summary is created if missing and refreshed afterwards. Returns the key lookup result from
    before the append, along with the counts.
    """
    batch = KeyedBatch.of(store_rows.get_earliest_inserts(inserts), CHUNK_KEY)
    lookup_result = store.key_summary.screen(batch.rows)
    existing_keys = lookup_result.keys.filter("stored").select(CHUNK_KEY)
    counts = _append(store, inserts, batch.join_per_key(existing_keys, "left_anti"))
    store.key_summary.refresh()
    return lookup_result, report(
        "append",
        **counts,
        keys_read=lookup_result.keys_read,
        percent_read=round(100 * lookup_result.read_share),
        summary_bytes=store.key_summary.size(),
    )


def _append(store: VectorStore, inserts: DataFrame, new_rows: DataFrame) -> Counts:
    rejected_count = _quarantine_incomplete(store, inserts)
    accepted_count = (
        store_rows.filter_complete_rows(inserts).select("insert_id").distinct().count()
    )
    appended_count = store.table.append(new_rows.drop(*store_rows.VERSION_COLUMNS))
    return {
        "appended": appended_count,
        "skipped": accepted_count - appended_count,
        "rejected": rejected_count,
    }


def upsert(store: VectorStore, inserts: DataFrame) -> Counts:
    """Replace all rows for each key with its latest insert, unless the stored version is newer."""
    rejected_count = _quarantine_incomplete(store, inserts)
    merged_count = _upsert_rows(
        store,
        store_rows.get_latest_inserts(inserts),
        CHUNK_KEY,
        store_rows.VERSION_COLUMNS,
    )
    return report("upsert", merged=merged_count, rejected=rejected_count)


def replace_sources(store: VectorStore, inserts: DataFrame) -> Counts:
    """Replace each report's rows with its latest run, so a shorter report leaves no stale chunks."""
    rejected_count = _quarantine_incomplete(store, inserts)
    merged_count = _upsert_rows(
        store, store_rows.get_latest_runs(inserts), ["source"], ["run_at"]
    )
    return report("replace", merged=merged_count, rejected=rejected_count)


def purge(store: VectorStore, notifications: DataFrame) -> DataFrame:
    """Remove the reports whose latest event is a delete, and return each with its ``deleted_at``."""
    events = store_rows.get_latest_file_events(notifications)
    deleted = events.filter(F.col("event_type") == "delete").select(
        F.col("path").alias("source"), F.col("event_time").alias("deleted_at")
    )
    batch = KeyedBatch.of(deleted, ["source"])
    store.table.replace(batch)
    return batch.rows


def compact(store: VectorStore, width: int = STORE_EMBEDDING_DIM) -> Counts:
    """Rewrite the store in key order, deduplicated to one valid row with a unique id per chunk."""
    rows = store.table.read()
    is_valid = is_valid_vector("embedding", width)
    invalid_rows = rows.filter(~is_valid).withColumn("reason", F.lit("unusable vector"))
    # Quarantine each table version's invalid rows only once, even if the job fails before the rewrite.
    version = store.table.versions.current().number
    quarantined_count = 0
    if store.set_aside.properties().get("compacted_version") != version:
        quarantined_count = store.set_aside.append(
            invalid_rows, compacted_version=version
        )
    compacted_rows = cluster_by_key(
        store_rows.deduplicate_by_chunk_key(rows.filter(is_valid)), CHUNK_KEY
    )
    return report(
        "compact",
        set_aside=quarantined_count,
        kept=store.table.overwrite(compacted_rows),
    )


def export_snapshot(
    rows: DataFrame, snapshot: SplitSnapshot, width: int = STORE_EMBEDDING_DIM
) -> Counts:
    """Assign deterministic row numbers to the rows with valid vectors and save them to ``snapshot``."""
    valid_rows = rows.filter(is_valid_vector("embedding", width))
    numbered_rows = number_rows(
        valid_rows, CHUNK_KEY, ties=["chunk_text", "doc_id", "embedding"]
    )
    return report("export", rows=snapshot.save(numbered_rows))


def _quarantine_incomplete(store: VectorStore, inserts: DataFrame) -> int:
    """Count the incomplete inserts and quarantine any that are not already quarantined."""
    rejected = measure(
        store_rows.filter_incomplete_rows(inserts).dropDuplicates(["insert_id"])
    )
    if rejected.count:
        quarantined_ids = store.set_aside.read().select("insert_id")
        store.set_aside.append(
            rejected.rows.join(quarantined_ids, "insert_id", "left_anti")
        )
    return rejected.count


def _upsert_rows(
    store: VectorStore,
    rows: DataFrame,
    key_columns: Sequence[str],
    version_columns: Sequence[str],
) -> int:
    """Upsert ``rows`` by key, skipping outdated ones, and return the number written."""
    existing_rows = store.table.read()
    batch = KeyedBatch.of(rows, key_columns)
    if set(version_columns) <= set(existing_rows.columns):
        batch = KeyedBatch.of(
            store_rows.drop_outdated_rows(batch, existing_rows, version_columns),
            key_columns,
        )
    store.table.replace(batch, batch.rows)
    return batch.count
