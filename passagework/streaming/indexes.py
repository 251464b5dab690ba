"""A streaming job that keeps an IVF index in sync with the vector table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from passagework.frames import materialize
from passagework.indexes.live import MAX_DRIFT, LiveIndex
from passagework.operators import store_rows
from passagework.operators.clustering import MIN_GAIN
from passagework.sources.tables import FolderTable, get_quarantine_table
from passagework.streaming.batches import MicroBatch, Schedule, start


def stream_index_changes(
    inserts_df: DataFrame,
    notifications_df: DataFrame,
    index_folder: str,
    config: Schedule,
    max_drift: float = MAX_DRIFT,
    rebuild: bool = False,
) -> StreamingQuery:
    """Apply streaming inserts and deletes to a saved index, which stays searchable throughout.

    Incomplete rows are quarantined, and each batch appends a row to the drift history table.
    Event order, redelivery and restarts do not affect the result. Each compaction also merges
    the index's layers, so that reads do not slow down with every batch. With ``rebuild``, the
    centroids are refitted after any batch that pushes the drift above ``max_drift``.
    """
    if rebuild and max_drift < MIN_GAIN:
        raise ValueError(
            f"new centres may leave a drift of {MIN_GAIN}; allow at least that much"
        )
    spark = inserts_df.sparkSession
    index, quarantine_table = LiveIndex(spark, index_folder), get_quarantine_table(
        spark, index_folder
    )
    history_table = get_drift_history_table(spark, index_folder)

    def process_batch(batch: MicroBatch) -> None:
        nonlocal index
        changes_df = materialize(batch.rows)
        rows = changes_df.dropna(subset="insert_id").select(inserts_df.columns)
        batch.append_once(
            quarantine_table,
            store_rows.filter_incomplete_rows(rows).dropDuplicates(["insert_id"]),
        )
        index.apply(rows, changes_df.select(notifications_df.columns))
        if config.tidies_after(batch.number):
            index.fold_layers()
        health_df = index.health(max_drift).select("mean_drift", "rebuild").limit(1)
        batch.append_once(
            history_table,
            health_df.withColumn("batch", F.lit(batch.number).cast("long")),
        )
        if rebuild and not health_df.filter("rebuild").isEmpty():
            index = index.rebuild()

    stream_df = inserts_df.unionByName(notifications_df, allowMissingColumns=True)
    return start(stream_df, process_batch, config, [quarantine_table, history_table])


def get_drift_history_table(spark: SparkSession, index_folder: str) -> FolderTable:
    """Return the table that records ``mean_drift`` and the ``rebuild`` flag per ``batch``."""
    return FolderTable(spark, f"{index_folder}/drift")
