"""Row validation, deduplication and version resolution for the vector table.

Deduplication uses aggregates, so hot keys are partially aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.functions.vectors import is_valid_vector
from passagework.joins import KeyedBatch, Lookup
from passagework.schemas import CHUNK_KEY

REQUIRED_COLUMNS = ("doc_id", "source", "chunk_index", "chunk_text")

# Columns that order the versions of a chunk. Greater values are newer.
VERSION_COLUMNS = ("run_at", "insert_id")


def doc_id(prefix: Column | str = "source") -> Column:
    """Build a chunk's ID, which is unique only if ``prefix`` is unique per report."""
    return F.concat(prefix, F.lit("_"), F.col("chunk_index").cast("string")).alias(
        "doc_id"
    )


def from_chunks(chunks: DataFrame, prefix: Column | str = "source") -> DataFrame:
    """Build one store row per key, without an embedding. Duplicate keys keep the minimum text."""
    texts = chunks.groupBy(CHUNK_KEY).agg(F.min("chunk").alias("chunk_text"))
    return texts.select(doc_id(prefix), *CHUNK_KEY, "chunk_text")


def filter_complete_rows(df: DataFrame) -> DataFrame:
    """Return rows with no nulls in the required columns."""
    return df.dropna(subset=REQUIRED_COLUMNS)


def filter_incomplete_rows(df: DataFrame) -> DataFrame:
    """Return rows with nulls in required columns, with a ``reason`` listing those columns."""
    missing_cols = F.concat_ws(
        ", ", *(F.when(F.col(name).isNull(), name) for name in REQUIRED_COLUMNS)
    )
    return df.filter(missing_cols != "").withColumn(
        "reason", F.concat(F.lit("missing "), missing_cols)
    )


def get_earliest_inserts(inserts: DataFrame) -> DataFrame:
    """Return the complete row with the lowest ``insert_id`` for each key."""
    return _deduplicate_by_key(
        filter_complete_rows(inserts), F.min_by, F.col("insert_id")
    )


def get_latest_inserts(inserts: DataFrame) -> DataFrame:
    """Return the latest complete row for each key."""
    return _deduplicate_by_key(
        filter_complete_rows(inserts), F.max_by, F.struct(*VERSION_COLUMNS)
    )


def get_latest_runs(inserts: DataFrame) -> DataFrame:
    """Return the complete rows of each source's latest run, deduplicated by chunk index."""
    latest_runs = (
        filter_complete_rows(inserts)
        .groupBy("source")
        .agg(F.max("run_at").alias("run_at"))
    )
    return get_latest_inserts(
        Lookup.of(latest_runs, ["source", "run_at"]).join(inserts, "left_semi")
    )


def drop_outdated_rows(
    batch: KeyedBatch, stored: DataFrame, version_cols: Sequence[str]
) -> DataFrame:
    """Drop rows whose key has a newer stored version. A missing version counts as the oldest."""
    stored_versions = batch.select_from(stored.select(*batch.keys.key, *version_cols))
    latest_versions = stored_versions.groupBy(batch.keys.key).agg(
        F.max(F.struct(*version_cols)).alias("_current")
    )
    is_outdated = F.coalesce(F.struct(*version_cols) < F.col("_current"), F.lit(False))
    return (
        batch.join_per_key(latest_versions, "left")
        .filter(~is_outdated)
        .drop("_current")
    )


def find_pending_rows(expected: DataFrame, stored: DataFrame, width: int) -> DataFrame:
    """Return the expected rows whose key has no valid stored vector yet, with a ``reason``."""
    embedding_status = stored.groupBy(CHUNK_KEY).agg(
        F.max(is_valid_vector("embedding", width)).alias("_done")
    )
    reason = F.when(F.col("_done").isNull(), "absent").when(~F.col("_done"), "unusable")
    flagged = (
        expected.join(embedding_status, CHUNK_KEY, "left")
        .withColumn("reason", reason)
        .drop("_done")
    )
    return flagged.dropna(subset="reason")


def deduplicate_by_chunk_key(stored: DataFrame) -> DataFrame:
    """Keep each key's minimum row by text and vector, rebuild its ID and count ``merged_rows``."""
    version_cols = [name for name in VERSION_COLUMNS if name in stored.columns]
    deduplicated = stored.groupBy(CHUNK_KEY).agg(
        F.min(F.struct("chunk_text", "embedding", *version_cols)).alias("kept"),
        F.count("*").alias("merged_rows"),
    )
    return deduplicated.select(doc_id(), *CHUNK_KEY, "kept.*", "merged_rows")


def get_latest_file_events(notifications: DataFrame) -> DataFrame:
    """Return each path's latest write or delete by event time. Supports batch and streaming."""
    return (
        notifications.filter(F.col("event_type").isin("finalize", "delete"))
        .groupBy("path")
        .agg(F.max(F.struct("event_time", "event_id", "event_type")).alias("last"))
        .select("path", "last.*")
    )


def _deduplicate_by_key(df: DataFrame, agg_func, order_col: Column) -> DataFrame:
    value_cols = [name for name in df.columns if name not in CHUNK_KEY]
    deduplicated = df.groupBy(CHUNK_KEY).agg(
        agg_func(F.struct(*value_cols), order_col).alias("_winner")
    )
    return deduplicated.select(*CHUNK_KEY, "_winner.*").select(df.columns)
