"""Read query inputs from a data folder with one ``<name>.parquet`` file or folder per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from passagework import schemas
from passagework.frames import MIN_TASK_BYTES
from passagework.sources.filesystem import FileSystem, escape_glob

TABLE_SCHEMAS = {
    "raw_files": schemas.RAW_FILE_SCHEMA,
    "file_notifications": schemas.NOTIFICATION_SCHEMA,
    "extracted_docs": schemas.DOCUMENT_SCHEMA,
    "chunk_lines": schemas.FILE_LINE_SCHEMA,
    "chunks": schemas.CHUNK_SCHEMA,
    "vector_store": schemas.STORE_ROW_SCHEMA,
    "store_inserts": schemas.STORE_INSERT_SCHEMA,
    "questions": schemas.QUESTION_SCHEMA,
    "question_feed": schemas.REQUEST_SCHEMA,
    "relevance_labels": schemas.RELEVANCE_LABEL_SCHEMA,
    "query_log": schemas.LOG_RECORD_SCHEMA,
    "query_log_lines": schemas.FILE_LINE_SCHEMA,
    "documents": schemas.struct(doc_id=schemas.LONG, text=schemas.STRING),
    "benchmark": schemas.struct(item_id=schemas.LONG, text=schemas.STRING),
}

# The minimum split size that Spark uses when scanning a file.
_MIN_SPLIT_BYTES = 4 << 20


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read one table with its declared schema.

    A scan cannot split a row group, so a single file with few of them leaves most cores idle. Set
    ``spread`` to repartition such a file before costly per-row work. Other tables are not shuffled.
    """
    return read_parquet(
        spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name], spread
    )


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str, spread: bool = False
) -> DataFrame:
    """Read a Parquet file or folder with the given schema. See ``read_table`` for ``spread``."""
    df = spark.read.schema(schema).parquet(escape_glob(path))
    num_partitions = _target_partition_count(spark, path) if spread else None
    return df.repartition(num_partitions) if num_partitions else df


def read_requests(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``request_id`` and ``columns`` from the question feed, deduplicating redeliveries."""
    feed = read_table(spark, data_dir, "question_feed").select("request_id", *columns)
    return feed.dropDuplicates(["request_id"])


def _target_partition_count(spark: SparkSession, path: str) -> int | None:
    """Return a partition count for a single-file table if it at least doubles scan parallelism."""
    filesystem = FileSystem(spark, path)
    if not filesystem.is_file(path):
        return None
    size_bytes = filesystem.size(path)
    scan_tasks = min(filesystem.row_groups(path), size_bytes // _MIN_SPLIT_BYTES + 1)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES
    )
    return num_partitions if num_partitions >= 2 * scan_tasks else None
