"""Consistency checks for the vector table, and reconciliation against its source chunks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passagework.frames import materialize
from passagework.functions import vectors as V
from passagework.functions.text import digest
from passagework.models.calls import RATE_LIMITED_POLICY, CallPolicy
from passagework.operators import quality
from passagework.operators.search import PASSAGE_COLUMNS, nearest
from passagework.operators.store_rows import filter_complete_rows, find_pending_rows
from passagework.schemas import CHUNK_KEY, STORE_EMBEDDING_DIM

# Detect gaps in buckets of 2**16 indexes, so a huge report spans many small window partitions.
_INDEX_BUCKET_BITS = 16


def profile_embeddings(store: DataFrame) -> DataFrame:
    """Return invalid vector counts, valid vector norms and samples per dimension (-1 for null)."""
    state = (
        F.when(F.col("width") <= 0, "absent")
        .when(V.is_finite_nonzero("embedding"), "sound")
        .when(V.is_zero("embedding"), "zero")
        .otherwise("non_finite")
    )
    is_valid = F.col("state") == "sound"
    first_values = F.slice("embedding", 1, 5)
    return (
        store.withColumn("width", F.coalesce(F.array_size("embedding"), F.lit(-1)))
        .withColumn("state", state)
        .withColumn("norm", F.when(is_valid, V.norm("embedding")))
        .groupBy("width")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("state") == "non_finite").alias("non_finite_rows"),
            F.count_if(F.col("state") == "zero").alias("zero_rows"),
            F.min("norm").alias("min_norm"),
            F.avg("norm").alias("mean_norm"),
            F.max("norm").alias("max_norm"),
            F.coalesce(
                F.min(F.when(is_valid, first_values)), F.min(first_values)
            ).alias("first_values"),
        )
    )


def reconcile(
    chunks: DataFrame,
    store: DataFrame,
    quality_gate: quality.QualityGate = quality.CLOUD_GATE,
) -> DataFrame:
    """Classify each chunk key as ``missing``, ``orphan``, ``stale``, ``repeated`` or ``ok``.

    Texts are hashed before the shuffle.
    """
    expected = quality.clean_chunks(chunks, quality_gate).select(
        *CHUNK_KEY, digest("chunk").alias("digest"), F.lit(True).alias("is_expected")
    )
    stored = store.select(*CHUNK_KEY, digest("chunk_text"), F.lit(False))
    status = (
        F.when(F.sum("stored") == 0, "missing")
        .when(F.sum("expected") == 0, "orphan")
        .when(F.min("expected") == 0, "stale")
        .when(F.sum("stored") > 1, "repeated")
        .otherwise("ok")
    )
    return (
        expected.union(stored)
        .groupBy(*CHUNK_KEY, "digest")
        .agg(
            F.count_if("is_expected").alias("expected"),
            F.count_if(~F.col("is_expected")).alias("stored"),
        )
        .groupBy(CHUNK_KEY)
        .agg(
            F.sum("expected").alias("expected_rows"),
            F.sum("stored").alias("stored_rows"),
            status.alias("status"),
        )
    )


def find_index_gaps(
    store: DataFrame,
    chunks: DataFrame,
    quality_gate: quality.QualityGate = quality.CLOUD_GATE,
) -> DataFrame:
    """Find the ranges of missing chunk indexes below each report's highest stored index.

    ``known_chunks`` counts the missing indexes present in ``chunks``. ``lost_chunks`` counts those
    that also pass the quality gate and should have been stored. Missing indexes are never
    enumerated.
    """
    # Pipeline stage per index: 0 if it failed the quality gate, 1 if it passed, 2 if it is stored.
    chunk_stages = quality.with_quality_counts(chunks).select(
        *CHUNK_KEY, quality.passes(quality_gate).cast("int").alias("stage")
    )
    indexes = materialize(
        chunk_stages.union(store.select(*CHUNK_KEY, F.lit(2)))
        .filter(F.col("source").isNotNull() & (F.col("chunk_index") >= 0))
        .groupBy(CHUNK_KEY)
        .agg(F.max("stage").alias("stage"))
        .withColumn("stored_index", F.when(F.col("stage") == 2, F.col("chunk_index")))
        .withColumn("stretch", F.shiftright("chunk_index", _INDEX_BUCKET_BITS))
    )

    def get_previous_stored_index(*partition_cols: str, order_col: str):
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.max("stored_index").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    max_stored_index = F.max("stored_index").alias("stored_index")
    buckets = indexes.groupBy("source", "stretch").agg(max_stored_index)
    prior_bucket_max = buckets.select(
        "source",
        "stretch",
        get_previous_stored_index("source", order_col="stretch").alias("carried"),
    )
    previous_index = F.coalesce(
        get_previous_stored_index("source", "stretch", order_col="chunk_index"),
        "carried",
        F.lit(-1),
    )
    return (
        indexes.join(prior_bucket_max, ["source", "stretch"])
        .withColumn("gap_start", previous_index + 1)
        .groupBy("source", "gap_start")
        .agg(
            (F.min("stored_index") - 1).alias("gap_end"),
            F.count_if(F.col("stage") < 2).alias("known_chunks"),
            F.count_if(F.col("stage") == 1).alias("lost_chunks"),
        )
        .filter(F.col("gap_end") >= F.col("gap_start"))
    )


def find_id_collisions(store: DataFrame) -> DataFrame:
    """Find ``doc_id`` values that map to more than one chunk key."""
    return (
        store.groupBy("doc_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(*CHUNK_KEY).alias("key_count"),
            F.count_distinct("source").alias("source_count"),
            F.count_distinct(digest("chunk_text")).alias("text_count"),
            F.min("source").alias("first_source"),
        )
        .filter(F.col("key_count") > 1)
    )


def estimate_backlog(
    chunks: DataFrame,
    store: DataFrame,
    policy: CallPolicy = RATE_LIMITED_POLICY,
    quality_gate: quality.QualityGate = quality.CLOUD_GATE,
    width: int = STORE_EMBEDDING_DIM,
) -> DataFrame:
    """Count each report's clean chunks without a valid vector and estimate the embedding cost.

    ``paused_seconds`` is the total across callers, so concurrent callers divide it between them.
    """
    lengths = (
        quality.clean_chunks(chunks, quality_gate)
        .groupBy(CHUNK_KEY)
        .agg(F.length(F.min("chunk")).alias("characters"))
    )
    call_count = F.ceil(F.count("*") / policy.batch_size)
    return (
        find_pending_rows(lengths, store, width)
        .groupBy("source")
        .agg(
            F.count("*").alias("pending_chunks"),
            F.sum("characters").alias("characters"),
            call_count.alias("calls"),
            (call_count * float(policy.pause_seconds)).alias("paused_seconds"),
        )
    )


def drift(
    inserts: DataFrame,
    store: DataFrame,
    min_cosine: float = 0.9,
    width: int = STORE_EMBEDDING_DIM,
) -> DataFrame:
    """Summarize cosine similarity of new to stored vectors of unchanged chunks, per indexing run.

    A given model embeds the same text identically, so a mean below ``min_cosine`` flags the run as
    ``drifted``. A chunk with duplicates in the store is compared with the most similar one.
    """
    content_hash = F.sha2(F.to_json(F.struct(*PASSAGE_COLUMNS)), 256).alias("content")
    incoming = filter_complete_rows(inserts).select(
        "insert_id", "source", "run_at", content_hash, "embedding"
    )
    stored = store.select(content_hash, "embedding")
    return (
        nearest(
            incoming.dropDuplicates(["insert_id"]), stored, 1, width, within="content"
        )
        .groupBy("source", "run_at")
        .agg(
            F.count("*").alias("compared_chunks"),
            F.avg("score").alias("mean_cosine"),
            F.min("score").alias("min_cosine"),
        )
        .withColumn("drifted", F.col("mean_cosine") < min_cosine)
    )
