"""Incrementally sync a vector store with a folder as reports are added, revised, moved and deleted.

Cheaper checks run first to reduce the input to later steps. The listing is compared with a ledger
of file sizes and modification times; files that differ are hashed; those whose content changed are
chunked; and only texts with no reusable vector from a replaced or deleted report are embedded.

A file's ledger entry is cleared before its rows change and written again afterwards. If a run is
interrupted at any point, the next one recovers, even if the folder has changed in between.
"""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.frames import MaterializedFrame, materialize, measure
from passagework.functions.text import digest
from passagework.joins import KeyedBatch, Lookup
from passagework.models.calls import IN_PROCESS_POLICY, CallPolicy
from passagework.models.embedders import Embedder
from passagework.models.extractors import TEXT_LAYER_EXTRACTOR, Extractor
from passagework.operators import quality, store_rows
from passagework.operators.chunking import DEFAULT_CHUNKING, Chunking
from passagework.operators.embedding import try_embed
from passagework.plans.counts import Counts, report
from passagework.schemas import (
    CHUNK_SCHEMA,
    CHUNK_KEY,
    LONG,
    STORE_ROW_SCHEMA,
    STRING,
    struct,
)
from passagework.sources.files import Folder, Listing
from passagework.sources.reports import read_reports
from passagework.sources.tables import FolderTable
from passagework.sources.vector_store import VectorStore

_LEDGER_SCHEMA = struct(
    path=STRING, length=LONG, modified=LONG, sha256=STRING, error=STRING
)
_CHANGE_TYPES = ("new", "revised", "unchanged", "deleted", "unreadable")


class DeleteThresholdExceeded(RuntimeError):
    """Raised when so many reports are missing that the folder is probably wrong or not mounted."""


@dataclass(frozen=True)
class SyncResult:
    """The ``change`` detected for each ``path``, plus file, chunk and embedding ``counts``."""

    changes: DataFrame
    counts: Counts


def open_sync_ledger(spark: SparkSession, store_folder: str) -> FolderTable:
    """Open the table of a store's tracked files, each with any ``error`` that blocked its chunks."""
    return FolderTable(spark, f"{store_folder}/synced", _LEDGER_SCHEMA)


@dataclass(frozen=True)
class FolderSync:
    """Syncs reports into ``store``, committing changed files in batches of about ``instalment_bytes``.

    A run fails if it would delete more than the fraction ``max_deleted`` of the tracked reports.
    Rows from untracked sources are left unchanged.
    """

    store: VectorStore
    embedder: Embedder
    extractor: Extractor = TEXT_LAYER_EXTRACTOR
    chunking: Chunking = DEFAULT_CHUNKING
    gate: quality.QualityGate = quality.LOCAL_GATE
    policy: CallPolicy = IN_PROCESS_POLICY
    instalment_bytes: int = 64 << 30
    max_deleted: float = 0.5

    def run(
        self, spark: SparkSession, reports: str | Folder, reread: bool = False
    ) -> SyncResult:
        """Update the store to match what a full load of ``reports`` would produce.

        An unreadable file or subfolder keeps its rows until it can be read. A file whose chunks
        failed to embed is retried on the next run. ``reread`` treats every file as revised, which
        is required after changing the chunking or gate; vectors of identical texts are still reused.
        """
        self.store.bind(self.embedder)
        folder = replace(Folder.at(spark, reports), dated=True)
        ledger = open_sync_ledger(spark, self.store.folder)
        tracked_files = ledger.read().filter(
            F.col("path").endswith(self.extractor.suffix)
        )
        if reread:
            tracked_files = tracked_files.select("path").to(_LEDGER_SCHEMA)
        files = _compare(
            folder, folder.find(spark, f"*{self.extractor.suffix}"), tracked_files
        )
        counts = {name: files.facts[name] for name in (*_CHANGE_TYPES, "hashed")}
        if counts["deleted"] > self.max_deleted * files.facts["known"]:
            raise DeleteThresholdExceeded(
                f"{counts['deleted']} of {files.facts['known']} reports are gone"
            )

        deleted_paths = files.rows.filter("change = 'deleted'").select("path")
        counts |= {"chunks": 0, "embedded": 0, "failed": 0}
        if counts["new"] + counts["revised"]:
            changed_files = files.rows.filter(_is_changed()).drop(
                "change", "hashed", "known", "error"
            )
            num_batches = max(
                1, math.ceil(files.facts["changed_bytes"] / self.instalment_bytes)
            )
            for batch_index in range(num_batches):
                listing = Listing.of(
                    changed_files.filter(
                        F.pmod(F.xxhash64("path"), num_batches) == batch_index
                    )
                )
                if listing.count:
                    for name, count in self._take_in(
                        folder, listing, deleted_paths, ledger
                    ).items():
                        counts[name] += count
        # Apply deletes last, so a moved report can reuse its vectors whichever batch it is in.
        if counts["deleted"]:
            paths = KeyedBatch.of(deleted_paths)
            ledger.replace(paths, paths.rows)
            self.store.table.replace(paths.keyed_as("source"))
            ledger.replace(paths)
        if files.facts["touched"]:
            metadata_updates = KeyedBatch.of(
                files.rows.filter(_is_metadata_only_change()).select(
                    _LEDGER_SCHEMA.names
                ),
                ["path"],
            )
            ledger.replace(metadata_updates, metadata_updates.rows)
        return SyncResult(files.rows.select("path", "change"), report("sync", **counts))

    def _take_in(
        self,
        folder: Folder,
        files: Listing,
        deleted_paths: DataFrame,
        ledger: FolderTable,
    ) -> Counts:
        extracted = measure(
            read_reports(folder, files, [self.extractor], self.chunking)
        )
        outcomes = extracted.rows.filter(
            "chunk IS NULL AND error IS DISTINCT FROM 'unreadable'"
        )
        entries = outcomes.selectExpr("source AS path", "error").join(
            files.rows, "path"
        )
        paths = KeyedBatch.of(entries.select(_LEDGER_SCHEMA.names), ["path"])

        chunks = quality.clean_chunks(
            extracted.spread().select(CHUNK_SCHEMA.names), self.gate
        )
        text_columns = F.col("chunk").alias("chunk_text"), digest(F.col("chunk")).alias(
            "digest"
        )
        chunk_batch = KeyedBatch.of(
            chunks.select(store_rows.doc_id(), *CHUNK_KEY, *text_columns), ["digest"]
        )
        reusable_sources = KeyedBatch.of(
            paths.rows.select("path").union(deleted_paths)
        ).keyed_as("source")
        vectors, embed_results = self._vectors(chunk_batch, reusable_sources)
        rows = vectors.join(chunk_batch.rows, salt=F.xxhash64(*CHUNK_KEY))

        ledger.replace(paths, paths.rows.select("path"))
        embedded_rows = rows.filter("error IS NULL").select(STORE_ROW_SCHEMA.names)
        self.store.table.replace(paths.keyed_as("source"), embedded_rows)
        entries = paths.rows
        failed_count = embed_results.facts["failed"]
        if failed_count:
            failures_by_path = rows.dropna(subset="error").groupBy(
                F.col("source").alias("path")
            )
            failed_files = failures_by_path.agg(F.min("error").alias("error"))
            entries = entries.join(failed_files, "path", "left_anti").union(
                failed_files.to(_LEDGER_SCHEMA)
            )
        ledger.replace(paths, entries)
        return {
            "chunks": chunk_batch.count,
            "embedded": embed_results.count - failed_count,
            "failed": failed_count,
        }

    def _vectors(
        self, chunk_batch: KeyedBatch, reusable_sources: KeyedBatch
    ) -> tuple[Lookup, MaterializedFrame]:
        """Reuse stored vectors where possible and embed the remaining texts.

        Returns a lookup of ``embedding`` or ``error`` by ``digest``, and the model call results.
        """
        stored_vectors = reusable_sources.select_from(self.store.read()).dropna(
            subset="embedding"
        )
        stored_vectors = stored_vectors.select(
            digest(F.col("chunk_text")).alias("digest"), "embedding"
        )
        matches_by_digest = chunk_batch.keys.join(stored_vectors, "left_semi").groupBy(
            "digest"
        )
        reused_vectors = materialize(
            matches_by_digest.agg(F.min("embedding").alias("embedding"))
        )
        unique_texts = chunk_batch.rows.groupBy("digest").agg(
            F.min("chunk_text").alias("chunk_text")
        )
        pending_texts = measure(
            unique_texts.join(reused_vectors.select("digest"), "digest", "left_anti")
        ).spread()
        responses = try_embed(
            pending_texts, "chunk_text", self.embedder, self.policy, "double"
        )
        embed_results = measure(
            responses.select("digest", "embedding", "error"), failed=F.count("error")
        )
        return (
            Lookup.of(
                embed_results.rows.unionByName(
                    reused_vectors, allowMissingColumns=True
                ),
                ["digest"],
            ),
            embed_results,
        )


def _is_changed() -> Column:
    return F.col("change").isin("new", "revised")


def _is_metadata_only_change() -> Column:
    return F.col("hashed") & (F.col("change") == "unchanged")


def _compare(folder: Folder, listing: Listing, ledger: DataFrame) -> MaterializedFrame:
    """Classify the ``change`` for each listed or tracked path.

    Only files whose size or modification time does not match the ledger are opened.
    """
    tracked_files = ledger.select(
        "path", F.struct(*_LEDGER_SCHEMA.names).alias("known")
    )
    listed_paths = listing.rows.filter("length IS NOT NULL OR fault IS NOT NULL")
    is_missing = F.col("length").isNull() & F.col("fault").isNull()
    metadata_matches = F.expr(
        "(length = known.length AND modified = known.modified) IS TRUE"
    )
    paths = materialize(listed_paths.join(tracked_files, "path", "full"))

    files_to_hash = Listing.of(paths.filter(~is_missing & ~metadata_matches))
    change_type = (
        F.when(F.col("sha256").isNull(), "unreadable")
        .when(F.col("known").isNull(), "new")
        .when(F.col("sha256") == F.col("known.sha256"), "unchanged")
        .otherwise("revised")
    )
    classified = folder.checksums(files_to_hash.rows, files_to_hash.tasks).withColumn(
        "change", change_type
    )
    unchanged_files = paths.filter(metadata_matches).withColumn(
        "change", F.lit("unchanged")
    )
    missing_files = _classify_missing_files(
        paths.filter(is_missing), listed_paths.filter(F.col("path").endswith("/"))
    )
    for df in unchanged_files, missing_files:
        classified = classified.unionByName(df, allowMissingColumns=True)
    flags = {"hashed": F.col("sha256").isNotNull(), "known": F.col("known").isNotNull()}
    return measure(
        classified.withColumn("error", F.col("known.error")).withColumns(flags),
        **{name: F.count_if(F.col("change") == name) for name in _CHANGE_TYPES},
        **{name: F.count_if(name) for name in flags},
        touched=F.count_if(_is_metadata_only_change()),
        changed_bytes=F.sum(F.when(_is_changed(), F.col("length"))),
    )


def _classify_missing_files(
    missing_files: DataFrame, unreadable_folders: DataFrame
) -> DataFrame:
    """Mark missing files as ``deleted``, or ``unreadable`` if an ancestor folder could not be listed."""
    depths = F.sequence(F.lit(1), F.size(F.split("path", "/")))
    path_prefix = F.call_function(
        "substring_index", F.col("path"), F.lit("/"), F.col("depth")
    )
    ancestors = missing_files.withColumn("depth", F.explode(depths))
    ancestors = ancestors.select(
        "path", F.concat(path_prefix, F.lit("/")).alias("folder")
    )
    folder_lookup = Lookup.of(
        unreadable_folders.selectExpr("path AS folder"), ["folder"]
    )
    unreadable_files = folder_lookup.join(ancestors, "left_semi").select(
        "path", F.lit("unreadable").alias("change")
    )
    return missing_files.join(unreadable_files, "path", "left").fillna(
        "deleted", "change"
    )
