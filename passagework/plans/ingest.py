"""Ingestion jobs that convert reports to chunk files and quarantine unreadable files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.frames import materialize, measure
from passagework.models.extractors import TEXT_LAYER_EXTRACTOR, Extractor
from passagework.operators.chunking import DEFAULT_CHUNKING, Chunking
from passagework.operators.extraction import (
    assemble_documents,
    extract,
    get_failed_files,
    split_pages,
)
from passagework.plans.counts import Counts, report
from passagework.schemas import DOCUMENT_SCHEMA
from passagework.sources.chunk_files import read_chunks, read_outcomes, write_reports
from passagework.sources.files import Folder
from passagework.sources.reports import read_reports
from passagework.sources.tables import FolderTable, get_quarantine_table
from passagework.sources.versions import VersionedFolder

Extractors = Extractor | Sequence[Extractor]


def build_manifest(
    spark: SparkSession, folder: str | Folder, pattern: str
) -> DataFrame:
    """Return the ``path``, ``length`` and ``sha256`` of each non-empty file matching ``pattern``.

    A file or subfolder that cannot be read is listed without a checksum.
    """
    folder = Folder.at(spark, folder)
    listing = folder.find(spark, pattern)
    files = listing.rows.filter(~F.col("length").eqNullSafe(0))
    return folder.checksums(files, listing.tasks).select("path", "length", "sha256")


def get_written_paths(notifications: DataFrame) -> DataFrame:
    """Return the paths from object store ``finalize`` events, as input for ``ingest_paths``."""
    return notifications.filter(F.col("event_type") == "finalize").select("path")


def ingest_folder(
    spark: SparkSession,
    input_folder: str | Folder,
    output_folder: str,
    extractor: Extractors = TEXT_LAYER_EXTRACTOR,
    chunking: Chunking = DEFAULT_CHUNKING,
) -> Counts:
    """Convert the reports under ``input_folder`` to chunk files, overwriting previous output."""
    folder = Folder.at(spark, input_folder)
    extractors = _as_extractor_list(extractor)
    listing = folder.find(spark, *(f"*{e.suffix}" for e in extractors))
    chunk_count = write_reports(
        read_reports(folder, listing, extractors, chunking), output_folder
    )
    quarantined_count = _update_quarantine(spark, output_folder)
    return report(
        "ingest", files=listing.count, quarantined=quarantined_count, chunks=chunk_count
    )


def retry_unreadable(
    spark: SparkSession,
    input_folder: str | Folder,
    output_folder: str,
    extractor: Extractors = TEXT_LAYER_EXTRACTOR,
    chunking: Chunking = DEFAULT_CHUNKING,
) -> Counts:
    """Retry only the files quarantined as ``unreadable``, to recover from a storage failure.

    Their chunks are appended to the existing ones, and they stay quarantined only if they fail again.
    """
    folder = Folder.at(spark, input_folder)
    extractors = _as_extractor_list(extractor)
    quarantine = get_quarantine_table(spark, output_folder)
    version = VersionedFolder(spark, output_folder).current()
    if quarantine.properties().get("as_of") != version.number:
        _update_quarantine(spark, output_folder)
    is_folder = F.col("path").endswith("/")
    unreadable = (
        quarantine.read()
        .filter("error = 'unreadable'")
        .select(F.col("source").alias("path"))
    )
    paths = measure(unreadable, folders=F.count_if(is_folder))
    listing = folder.look_up(paths.rows.filter(~is_folder), paths.count)
    if paths.facts["folders"]:
        patterns = (f"*{e.suffix}" for e in extractors)
        listing += folder.find(spark, *patterns, below=paths.rows.filter(is_folder))
    reports = read_reports(folder, listing, extractors, chunking)
    chunk_count = write_reports(reports, output_folder, keep_earlier=True)
    quarantined_count = _update_quarantine(spark, output_folder)
    return report(
        "retry", files=listing.count, quarantined=quarantined_count, chunks=chunk_count
    )


def ingest_paths(
    paths: DataFrame,
    input_folder: str | Folder,
    output_folder: str,
    extractor: Extractors = TEXT_LAYER_EXTRACTOR,
    chunking: Chunking = DEFAULT_CHUNKING,
) -> DataFrame:
    """Ingest each distinct ``path`` and return its ``status``, ``pages`` and ``chunk_count``.

    The status is the error from ``extract`` if there is one, otherwise ``no_chunks`` or ``ingested``.
    """
    spark = paths.sparkSession
    distinct_paths = measure(paths.select("path").distinct())
    folder = Folder.at(spark, input_folder)
    listing = folder.look_up(distinct_paths.rows, distinct_paths.count)
    chunk_count = write_reports(
        read_reports(folder, listing, _as_extractor_list(extractor), chunking),
        output_folder,
    )
    quarantined_count = _update_quarantine(spark, output_folder)
    report(
        "ingest", paths=listing.count, quarantined=quarantined_count, chunks=chunk_count
    )
    default_status = F.when(F.col("chunk_count") == 0, "no_chunks").otherwise(
        "ingested"
    )
    return file_accounts(spark, output_folder).select(
        F.col("source").alias("path"),
        F.coalesce("error", default_status).alias("status"),
        F.col("pages_count").alias("pages"),
        "chunk_count",
    )


def file_accounts(spark: SparkSession, output_folder: str) -> DataFrame:
    """Return the latest outcome, ``runs`` and ``chunk_count`` of each file in ``output_folder``."""
    chunks_by_source = read_chunks(spark, output_folder).groupBy("source")
    chunk_counts = chunks_by_source.agg(F.count("*").alias("chunk_count"))
    outcomes = read_outcomes(spark, output_folder)
    return outcomes.join(chunk_counts, "source", "left").fillna(0, "chunk_count")


def save_pages(
    files: DataFrame, output_folder: str, extractor: Extractor = TEXT_LAYER_EXTRACTOR
) -> Counts:
    """Write a table with the text of every page of ``files``."""
    spark = files.sparkSession
    extracted = materialize(extract(files, extractor))
    return report(
        "pages",
        quarantined=get_quarantine_table(spark, output_folder).overwrite(
            get_failed_files(extracted)
        ),
        pages=FolderTable(spark, output_folder).overwrite(split_pages(extracted)),
    )


def save_documents(
    files: DataFrame, output_folder: str, extractor: Extractor = TEXT_LAYER_EXTRACTOR
) -> Counts:
    """Write a table with one raw document per readable file in ``files``."""
    spark = files.sparkSession
    documents = materialize(assemble_documents(extract(files, extractor)))
    valid_documents = documents.filter(F.col("error").isNull()).select(
        DOCUMENT_SCHEMA.names
    )
    return report(
        "documents",
        quarantined=get_quarantine_table(spark, output_folder).overwrite(
            get_failed_files(documents)
        ),
        documents=FolderTable(spark, output_folder).overwrite(valid_documents),
    )


def _as_extractor_list(extractor: Extractors) -> list[Extractor]:
    return [extractor] if isinstance(extractor, Extractor) else list(extractor)


def _update_quarantine(spark: SparkSession, output_folder: str) -> int:
    """Overwrite the quarantine table with the failed files and return their count.

    The table records the chunk files' version, so a crash between the two writes is detectable.
    """
    version = VersionedFolder(spark, output_folder).committed().number
    failed_files = get_failed_files(read_outcomes(spark, output_folder))
    return get_quarantine_table(spark, output_folder).overwrite(
        failed_files, as_of=version
    )
