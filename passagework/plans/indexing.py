"""Indexing jobs that filter chunks through a quality gate and embed them for vector search."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.frames import MaterializedFrame, measure
from passagework.functions.text import has_words
from passagework.joins import KeyedBatch, Lookup
from passagework.models.calls import IN_PROCESS_POLICY, RATE_LIMITED_POLICY, CallPolicy
from passagework.models.embedders import Embedder
from passagework.models.pacing import AdaptivePolicy
from passagework.operators import quality, store_rows
from passagework.operators.embedding import (
    embed,
    embed_in_report_batches,
    embed_with_schedule,
    try_embed,
)
from passagework.operators.quality import QualityGate
from passagework.plans.counts import Counts, report
from passagework.plans.instalments import instalments
from passagework.schemas import CHUNK_KEY
from passagework.sources.chunk_files import validate_chunks
from passagework.sources.snapshots import Snapshot
from passagework.sources.tables import get_quarantine_table
from passagework.sources.vector_store import VectorStore


def load_chunk_files(
    spark: SparkSession, chunk_folder: str, output_folder: str
) -> DataFrame:
    """Return the valid records from chunk files and quarantine invalid lines in ``output_folder``."""
    lines = validate_chunks(spark, chunk_folder)
    report(
        "chunk files",
        bad_lines=get_quarantine_table(spark, output_folder).overwrite(lines.bad),
    )
    return lines.good


def save_snapshot(
    chunks: DataFrame,
    snapshot_folder: str,
    embedder: Embedder,
    policy: CallPolicy = IN_PROCESS_POLICY,
    gate: QualityGate = quality.LOCAL_GATE,
) -> Counts:
    """Embed the chunks that pass the quality gate and overwrite the snapshot with them."""
    embedded = embed(quality.clean_chunks(chunks, gate), "chunk", embedder, policy)
    saved_count = Snapshot(chunks.sparkSession, snapshot_folder).save(
        embedded, embedder
    )
    return report("snapshot", embedded=saved_count, width=embedder.width)


def build_snapshot(
    spark: SparkSession,
    chunk_folder: str,
    snapshot_folder: str,
    embedder: Embedder,
    policy: CallPolicy = IN_PROCESS_POLICY,
    gate: QualityGate = quality.LOCAL_GATE,
) -> Counts:
    """Run ``save_snapshot`` on chunk files, quarantining invalid lines in ``snapshot_folder``."""
    chunks = load_chunk_files(spark, chunk_folder, snapshot_folder)
    return save_snapshot(chunks, snapshot_folder, embedder, policy, gate)


def embed_chunk_files(
    spark: SparkSession,
    chunk_folder: str,
    embedder: Embedder,
    policy: CallPolicy = RATE_LIMITED_POLICY,
    gate: QualityGate = quality.NO_DIGITS_GATE,
) -> tuple[DataFrame, Counts]:
    """Embed the chunks in ``chunk_folder`` that pass the quality gate, without saving them."""
    clean_chunks = quality.clean_chunks(validate_chunks(spark, chunk_folder).good, gate)
    embedded = embed(clean_chunks, "chunk", embedder, policy, "double")
    result = measure(embedded, vectors=F.count("embedding"))
    return result.rows, report(
        "embed", clean=result.count, embedded=result.facts["vectors"]
    )


def embed_and_quarantine_failures(
    chunks: DataFrame,
    output_folder: str,
    embedder: Embedder,
    policy: CallPolicy = RATE_LIMITED_POLICY,
) -> DataFrame:
    """Embed chunks in named batches and return both successful and failed rows.

    Chunks that exhaust their retries are also quarantined in ``output_folder``, with a schema
    that lets a later run use them as its ``chunks``.
    """
    results = measure(embed_in_report_batches(chunks, embedder, policy))
    failed_chunks = results.rows.dropna(subset="error").select(
        *CHUNK_KEY, "chunk", "error"
    )
    failed_count = get_quarantine_table(chunks.sparkSession, output_folder).overwrite(
        failed_chunks
    )
    report("embed", sent=results.count, failed=failed_count)
    return results.rows


def embed_under_quota(
    chunks: DataFrame,
    embedder: Embedder,
    policy: AdaptivePolicy,
    gate: QualityGate = quality.CLOUD_GATE,
) -> tuple[DataFrame, Counts]:
    """Embed the chunks that pass the quality gate, adapting the request rate to a changing quota.

    Returns each chunk's key and ``words``, plus the columns added by ``embed_with_schedule``. To
    commit incrementally, pass the same policy to ``build_store`` instead.
    """
    clean_chunks = quality.with_quality_counts(chunks).filter(quality.passes(gate))
    texts = clean_chunks.select(*CHUNK_KEY, "chunk", F.col("word_count").alias("words"))
    results = measure(embed_with_schedule(texts, "chunk", embedder, policy))
    metric_columns = ("refusals", "waited")
    per_caller = results.rows.groupBy("caller").agg(
        *(F.max(name).alias(name) for name in metric_columns)
    )
    refusals, seconds_waited = (
        round(total or 0)
        for total in per_caller.agg(*map(F.sum, metric_columns)).first()
    )
    return results.rows, report(
        "embed",
        embedded=results.count,
        refusals=refusals,
        seconds_waited=seconds_waited,
    )


def build_store(
    spark: SparkSession,
    chunk_folder: str,
    store: VectorStore,
    embedder: Embedder,
    policy: CallPolicy = RATE_LIMITED_POLICY,
    gate: QualityGate = quality.CLOUD_GATE,
) -> Counts:
    """Embed and append the new chunks in ``chunk_folder`` that pass the quality gate.

    Existing keys are never sent to the model, so a rerun resumes where the last run stopped.
    """
    store.bind(embedder)
    chunks = load_chunk_files(spark, chunk_folder, store.folder)
    clean_batch = KeyedBatch.of(
        quality.clean_chunks(chunks, gate).select(*CHUNK_KEY, "chunk"), CHUNK_KEY
    )
    pending = measure(store_rows.from_chunks(clean_batch.new_to(store.read())))
    embedded_count = uploaded_count = 0
    for rows, count in _iter_embedded_batches(pending, store, embedder, policy):
        embedded_count += count
        uploaded_count += store.table.append(store_rows.filter_complete_rows(rows))
    failed_count = pending.count - embedded_count
    return report(
        "index",
        clean=clean_batch.count,
        embedded=embedded_count,
        failed=failed_count,
        uploaded=uploaded_count,
    )


def resume_build(
    chunks: DataFrame,
    store: VectorStore,
    embedder: Embedder,
    policy: CallPolicy = IN_PROCESS_POLICY,
    gate: QualityGate = quality.CLOUD_GATE,
) -> Counts:
    """Embed the chunks that have no valid vector in the store, replacing any invalid rows.

    Each new row has a ``reason`` column recording why it needed embedding.
    """
    store.bind(embedder)
    expected_rows = store_rows.from_chunks(quality.clean_chunks(chunks, gate))
    pending = measure(
        store_rows.find_pending_rows(expected_rows, store.read(), embedder.width)
    )
    embedded_count = 0
    for rows, count in _iter_embedded_batches(pending, store, embedder, policy):
        keys_to_replace = rows.filter(F.col("reason") == "unusable").select(CHUNK_KEY)
        store.table.replace(KeyedBatch.of(keys_to_replace), rows)
        embedded_count += count
    return report(
        "resume", embedded=embedded_count, failed=pending.count - embedded_count
    )


def retry_quarantined_chunks(
    store: VectorStore, embedder: Embedder, policy: CallPolicy = RATE_LIMITED_POLICY
) -> Counts:
    """Embed and append the chunks quarantined for quota errors, skipping those already stored."""
    store.bind(embedder)
    quarantined = (
        store.set_aside.read()
        .filter("reason = 'quota'")
        .select(*store_rows.REQUIRED_COLUMNS)
    )
    quarantined = KeyedBatch.of(quarantined.dropDuplicates(CHUNK_KEY), CHUNK_KEY)
    pending = measure(quarantined.new_to(store.read()))
    batches = _iter_embedded_batches(pending, store, embedder, policy)
    embedded_count = sum(store.table.append(rows) for rows, _ in batches)
    return report(
        "retry", embedded=embedded_count, failed=pending.count - embedded_count
    )


def reembed(
    source_rows: DataFrame,
    target_store: VectorStore,
    embedder: Embedder,
    policy: CallPolicy = IN_PROCESS_POLICY,
) -> Counts:
    """Re-embed ``source_rows`` into ``target_store`` with a different model.

    The source rows are not modified, and ``target_store`` rejects searches until it is complete,
    so the two models are never served together. A rerun skips keys that are already embedded.
    """
    target_store.bind(embedder)
    target_store.table.set_properties(under_construction=True)
    texts = source_rows.select(*store_rows.REQUIRED_COLUMNS)
    empty_texts = texts.filter(~has_words("chunk_text")).withColumn(
        "reason", F.lit("no words")
    )
    quarantined_count = target_store.set_aside.overwrite(empty_texts)

    existing_keys = Lookup.of(
        target_store.read().select(CHUNK_KEY).distinct(), CHUNK_KEY
    )
    pending = measure(
        existing_keys.join(texts.filter(has_words("chunk_text")), "left_anti")
    )
    for batch in instalments(pending, policy, CHUNK_KEY):
        target_store.table.append(
            embed(batch, "chunk_text", embedder, policy, "double")
        )
    target_store.table.set_properties(under_construction=False)
    return report("reembed", embedded=pending.count, set_aside=quarantined_count)


def _iter_embedded_batches(
    pending: MaterializedFrame,
    store: VectorStore,
    embedder: Embedder,
    policy: CallPolicy,
) -> Iterator[tuple[DataFrame, int]]:
    """Yield each batch's embedded rows and their count, quarantining rows that exhaust retries."""
    for batch in instalments(pending, policy, CHUNK_KEY):
        result = measure(
            try_embed(batch, "chunk_text", embedder, policy, "double"),
            failed=F.count("error"),
        )
        if result.facts["failed"]:
            failed_rows = result.rows.dropna(subset="error").drop("reason")
            store.set_aside.append(failed_rows.withColumnRenamed("error", "reason"))
        embedded_rows = result.rows.filter(F.col("error").isNull()).drop("error")
        yield embedded_rows, result.count - result.facts["failed"]
