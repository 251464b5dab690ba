"""Streaming jobs over the live query log.

The windowed jobs keep one small state row per window. By default state never expires, so late
records are always counted. With ``watermark_delay``, such as ``"7 days"``, a watermark evicts
older windows, and late records for them are dropped.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from passagework.functions import records as R
from passagework.functions.text import digest
from passagework.functions.times import as_utc, utc_clock
from passagework.joins import KeyedBatch
from passagework.operators.monitoring import aggregate_quality_metrics
from passagework.schemas import BINARY, LOGGED_HITS_TYPE, STRING, TIMESTAMP, struct
from passagework.session import setting
from passagework.sources.discovery import DEFAULT_SHARDING, Sharding, watch_folder
from passagework.sources.files import Folder
from passagework.sources.json_lines import (
    SHARD_FILTER,
    ValidatedLines,
    read_shard_lines,
)
from passagework.sources.log_files import validate_log
from passagework.sources.tables import FolderTable, get_quarantine_table
from passagework.streaming.arrivals import split_file_batch
from passagework.streaming.batches import MicroBatch, Schedule, start

LOADED_LINE_SCHEMA = struct(
    logged_at=TIMESTAMP,
    question=STRING,
    retrieved_chunks=LOGGED_HITS_TYPE,
    answer=STRING,
    line_digest=BINARY,
)
_LINE_KEY = ["logged_at", "line_digest"]

# Windows are partially aggregated before the shuffle, so state stays small at any log volume.
_STATE_PARTITIONS = 2


def load_arriving_log_files(
    spark: SparkSession,
    log_folder: str | Folder,
    table_folder: str,
    config: Schedule,
    sharding: Sharding = DEFAULT_SHARDING,
) -> StreamingQuery:
    """Append deduplicated valid lines from new log files to a table, and quarantine invalid lines.

    Duplicate lines share a timestamp, so deduplication scans only the batch's time range.
    File discovery is distributed according to ``sharding`` and does not depend on how new files are
    named. Files that cannot be read are quarantined as ``unreadable``.
    """
    folder = Folder.at(spark, log_folder)
    table = FolderTable(spark, table_folder, LOADED_LINE_SCHEMA)
    quarantine_table = get_quarantine_table(spark, table_folder)

    def process_batch(batch: MicroBatch) -> None:
        for sub_batch, shards in split_file_batch(batch, table):
            incoming = KeyedBatch.of(
                _identified(read_shard_lines(folder, shards)), _LINE_KEY
            )
            sub_batch.append_once(
                quarantine_table,
                ValidatedLines(incoming.rows, LOADED_LINE_SCHEMA.names).bad,
            )
            new_lines_df = ValidatedLines(
                incoming.new_to(table.read()), LOADED_LINE_SCHEMA.names
            ).good
            sub_batch.append_once(table, new_lines_df.dropDuplicates(_LINE_KEY))

    new_files_df = watch_folder(
        spark, folder, SHARD_FILTER, f"{table_folder}/arrivals", sharding
    )
    return start(new_files_df, process_batch, config, [table, quarantine_table])


def _identified(lines_df: DataFrame) -> DataFrame:
    # Use the read error as a placeholder line so that its row is not dropped as blank.
    parsed_df = validate_log(
        lines_df.withColumn("line", F.coalesce("fault", "line"))
    ).lines
    is_readable = F.col("fault").isNull()
    return parsed_df.withColumn("line_digest", digest("line")).select(
        "file",
        F.when(is_readable, F.col("line")).alias("line"),
        F.when(is_readable, F.col("reason")).otherwise("unreadable").alias("reason"),
        *LOADED_LINE_SCHEMA.names,
    )


def track_quality(
    log_df: DataFrame,
    table_folder: str,
    config: Schedule,
    window_duration: str = "1 hour",
    grace_period: timedelta = timedelta(hours=1),
    watermark_delay: str | None = None,
) -> StreamingQuery:
    """Maintain a table of retrieval quality metrics per tumbling window.

    A record is dropped if its ``loaded_at`` is more than ``grace_period`` after its window ends.
    This depends only on the record, so results are independent of micro-batch boundaries.
    """
    windowed_df = _with_event_time(log_df, watermark_delay).withColumn(
        "window", F.window("event_time", window_duration)
    )
    on_time_df = windowed_df.filter(
        F.col("loaded_at") <= utc_clock(F.col("window.end")) + F.lit(grace_period)
    )
    table = FolderTable(log_df.sparkSession, table_folder)
    return _upsert_windows(
        aggregate_quality_metrics(on_time_df, F.col("window")),
        F.lit(True),
        table,
        config,
    )


def track_refusal_alerts(
    log_df: DataFrame,
    table_folder: str,
    config: Schedule,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
    min_queries: int = 5,
    min_refusal_rate: float = 0.5,
    watermark_delay: str | None = None,
) -> StreamingQuery:
    """Maintain a table of sliding windows with high refusal rates. Later data can clear alerts."""
    windows_df = (
        _with_event_time(log_df, watermark_delay)
        .groupBy(F.window("event_time", window_duration, slide_duration))
        .agg(
            F.count("*").alias("queries"), F.count_if(R.is_refusal()).alias("refusals")
        )
    )
    queries = F.col("queries")
    refusals = F.col("refusals")
    is_alert = (queries >= min_queries) & (refusals >= queries * min_refusal_rate)
    return _upsert_windows(
        windows_df, is_alert, FolderTable(log_df.sparkSession, table_folder), config
    )


def _upsert_windows(
    windows_df: DataFrame, condition: Column, table: FolderTable, config: Schedule
) -> StreamingQuery:
    """Upsert changed windows into ``table``, deleting those that no longer meet ``condition``."""

    def process_batch(batch: MicroBatch) -> None:
        changed_windows = KeyedBatch.of(batch.rows, ["window_start"])
        table.replace(
            changed_windows, changed_windows.rows.filter(condition).hint("rebalance")
        )

    window_start = utc_clock(F.col("window.start")).alias("window_start")
    updates_df = windows_df.select(window_start, "*").drop("window")
    with setting(
        windows_df.sparkSession, "spark.sql.shuffle.partitions", _STATE_PARTITIONS
    ):
        return start(updates_df, process_batch, config, [table], "update")


def _with_event_time(log_df: DataFrame, watermark_delay: str | None) -> DataFrame:
    """Add ``event_time`` by reading ``logged_at`` as UTC, as watermarks need a zoned timestamp."""
    events_df = log_df.withColumn("event_time", as_utc(F.col("logged_at")))
    return (
        events_df.withWatermark("event_time", watermark_delay)
        if watermark_delay
        else events_df
    )
