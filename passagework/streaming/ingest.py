"""Streaming jobs that keep chunks and vectors in sync with incoming reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from passagework.frames import materialize, measure
from passagework.joins import KeyedBatch
from passagework.models.calls import IN_PROCESS_POLICY, CallPolicy
from passagework.models.embedders import Embedder
from passagework.models.extractors import TEXT_LAYER_EXTRACTOR, Extractor
from passagework.operators import quality, store_rows
from passagework.operators.chunking import DEFAULT_CHUNKING, Chunking
from passagework.operators.embedding import try_embed
from passagework.operators.extraction import get_failed_files
from passagework.plans import maintenance
from passagework.schemas import CHUNK_SCHEMA, CHUNK_KEY, LONG, STRING, TIMESTAMP, struct
from passagework.sources.discovery import DEFAULT_SHARDING, Sharding, watch_folder
from passagework.sources.files import Folder, Listing, PathFilter
from passagework.sources.reports import read_reports
from passagework.sources.tables import FolderTable, get_quarantine_table
from passagework.sources.vector_store import VectorStore
from passagework.streaming.arrivals import SUB_BATCH_BYTES, split_file_batch
from passagework.streaming.batches import MicroBatch, Schedule, start

NOTIFIED_CHUNK_SCHEMA = struct(CHUNK_SCHEMA, event_id=LONG)
_PATH_STATE_SCHEMA = struct(
    path=STRING,
    event_time=TIMESTAMP,
    event_id=LONG,
    event_type=STRING,
    error=STRING,
    detail=STRING,
)


def index_arriving_files(
    spark: SparkSession,
    input_folder: str,
    store_folder: str,
    config: Schedule,
    embedder: Embedder,
    *,
    extractor: Extractor = TEXT_LAYER_EXTRACTOR,
    chunking: Chunking = DEFAULT_CHUNKING,
    gate: quality.QualityGate = quality.LOCAL_GATE,
    policy: CallPolicy = IN_PROCESS_POLICY,
    sub_batch_bytes: int = SUB_BATCH_BYTES,
    sharding: Sharding = DEFAULT_SHARDING,
) -> StreamingQuery:
    """Ingest, embed and store each new report in a folder, once per path.

    File discovery is distributed according to ``sharding``, and files are committed in sub-batches
    of about ``sub_batch_bytes``. Chunks that exhaust their embedding retries are quarantined in the
    store's ``set_aside`` table for ``indexing.retry_quarantined_chunks`` to reprocess.
    """
    folder = Folder.at(spark, input_folder)
    store = VectorStore.open(spark, store_folder)
    store.bind(embedder)
    quarantine_table = get_quarantine_table(spark, store_folder)
    path_filter = PathFilter([f"*{extractor.suffix}"])
    new_files_df = watch_folder(
        spark, folder, path_filter, f"{store_folder}/arrivals", sharding
    )

    def index_files(batch: MicroBatch, files: Listing) -> None:
        extracted = measure(
            read_reports(folder, files, [extractor], chunking), failed=F.count("error")
        )
        if extracted.facts["failed"]:
            batch.append_once(quarantine_table, get_failed_files(extracted.rows))
        chunks_df = quality.clean_chunks(
            extracted.spread().select(CHUNK_SCHEMA.names), gate
        )
        rows = chunks_df.select(
            store_rows.doc_id(), *CHUNK_KEY, F.col("chunk").alias("chunk_text")
        )
        embedded = try_embed(rows, "chunk_text", embedder, policy, "double")
        embedded = measure(
            embedded.withColumnRenamed("error", "reason"), failed=F.count("reason")
        )
        if embedded.facts["failed"]:
            batch.append_once(store.set_aside, embedded.rows.dropna(subset="reason"))
        batch.append_once(
            store.table, embedded.rows.filter("reason IS NULL").drop("reason")
        )

    def process_batch(batch: MicroBatch) -> None:
        for sub_batch, files in split_file_batch(batch, store.table, sub_batch_bytes):
            index_files(sub_batch, files)

    return start(
        new_files_df,
        process_batch,
        config,
        [store.table, store.set_aside, quarantine_table],
    )


def stream_file_notifications(
    notifications_df: DataFrame,
    input_folder: str,
    chunk_table_folder: str,
    config: Schedule,
    extractor: Extractor = TEXT_LAYER_EXTRACTOR,
    chunking: Chunking = DEFAULT_CHUNKING,
) -> StreamingQuery:
    """Maintain a table of chunks for every file whose latest event is a write.

    The path state table tracks the last event applied to each path, so a late or redelivered
    message neither overrides a newer one nor rereads the file. The folder is never listed.
    """
    spark = notifications_df.sparkSession
    folder = Folder.at(spark, input_folder)
    chunk_table = FolderTable(spark, chunk_table_folder, NOTIFIED_CHUNK_SCHEMA)
    state_table = get_path_state_table(spark, chunk_table_folder)

    def process_batch(batch: MicroBatch) -> None:
        latest_events = KeyedBatch.of(
            store_rows.get_latest_file_events(batch.rows), ["path"]
        )
        event_order = F.struct("event_time", "event_id")
        applied_df = latest_events.select_from(
            state_table.read().select("path", event_order.alias("followed"))
        )
        is_newer = F.col("followed").isNull() | (event_order > F.col("followed"))
        newer_df = (
            latest_events.join_per_key(applied_df, "left")
            .filter(is_newer)
            .drop("followed")
        )
        new_events = KeyedBatch.of(newer_df, ["path"])

        is_write = F.col("event_type") == "finalize"
        files = folder.look_up(new_events.rows.filter(is_write), new_events.count)
        extracted_df = materialize(read_reports(folder, files, [extractor], chunking))
        chunks_df = extracted_df.dropna(subset="chunk").select(
            NOTIFIED_CHUNK_SCHEMA.names
        )
        chunk_table.replace(new_events.keyed_as("source"), chunks_df)
        status_df = extracted_df.filter("chunk IS NULL").withColumnRenamed(
            "source", "path"
        )
        status_df = status_df.select(_PATH_STATE_SCHEMA.names)
        deletes_df = new_events.rows.filter(~is_write)
        state_table.replace(
            new_events, status_df.unionByName(deletes_df, allowMissingColumns=True)
        )

    return start(notifications_df, process_batch, config, [chunk_table, state_table])


def get_path_state_table(spark: SparkSession, chunk_table_folder: str) -> FolderTable:
    """Return the table of each notified path's latest event and read ``error``, if any."""
    return FolderTable(spark, f"{chunk_table_folder}/paths", _PATH_STATE_SCHEMA)


def upsert_arriving_rows(
    inserts_df: DataFrame, store: VectorStore, config: Schedule
) -> StreamingQuery:
    """Upsert each batch of embedded rows. Row versions make reordering and replays safe."""

    def process_batch(batch: MicroBatch) -> None:
        maintenance.upsert(store, batch.rows)

    return start(inserts_df, process_batch, config, [store.table, store.set_aside])
