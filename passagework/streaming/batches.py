"""Shared streaming helpers: query startup and idempotent micro-batch writes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from passagework.session import setting
from passagework.sources.tables import FolderTable, Table

# Without this, a Python source with an availableNow trigger only replays an interrupted batch.
_AVAILABLE_NOW_WRAPPER_KEY = "spark.sql.streaming.triggerAvailableNowWrapper.enabled"


@dataclass(frozen=True)
class Schedule:
    """Checkpoint, trigger and compaction settings for a stream.

    Without an ``interval``, such as ``"1 minute"``, the stream processes available input and stops.
    Small output files are compacted every ``tidy_every`` batches.
    """

    checkpoint: str
    interval: str | None = None
    tidy_every: int = 50

    def tidies_after(self, batch_id: int) -> bool:
        return (batch_id + 1) % self.tidy_every == 0


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch, or a sub-batch (``part``) of it. Spark replays the last one after failure."""

    rows: DataFrame
    stream_id: str
    number: int
    part: int = 0

    def has_appended(self, table: FolderTable) -> bool:
        properties = table.properties()
        last_committed = properties.get(self._marker("batch"), -1), properties.get(
            self._marker("part"), 0
        )
        return last_committed >= (self.number, self.part)

    def append_once(self, table: FolderTable, rows: DataFrame, **properties) -> None:
        """Append ``rows`` idempotently, committing this batch's markers atomically with them."""
        if not self.has_appended(table):
            markers = {
                self._marker("batch"): self.number,
                self._marker("part"): self.part,
            }
            table.append(rows, **markers, **properties)

    def _marker(self, unit: str) -> str:
        return f"last {unit} of {self.stream_id}"


def start(
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    config: Schedule,
    tables: Sequence[Table],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` per batch and periodically compacts ``tables``."""

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(MicroBatch(batch_df, stream_id or config.checkpoint, batch_id))
        if config.tidies_after(batch_id):
            for table in tables:
                table.merge_small_files()

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(on_batch)
    )
    with setting(stream_df.sparkSession, _AVAILABLE_NOW_WRAPPER_KEY, "true"):
        return writer.option("checkpointLocation", config.checkpoint).start()
