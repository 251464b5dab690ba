"""Read and write sharded JSON Lines chunk files, the interchange format for ingest and indexing."""

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from passagework.frames import write_and_count
from passagework.schemas import CHUNK_SCHEMA, LONG, STRING, struct
from passagework.session import setting
from passagework.sources.filesystem import escape_glob
from passagework.sources.json_lines import ValidatedLines, parse_objects, read_lines
from passagework.sources.versions import VersionedFolder, parent

# Older ingest runs misspelled the length field.
_CHUNK_LINE_SCHEMA = struct(CHUNK_SCHEMA, chunk_lenght=LONG)
_OUTCOME_SCHEMA = struct(source=STRING, pages_count=LONG, error=STRING, detail=STRING)


def write_chunks(chunks: DataFrame, folder: str) -> int:
    """Overwrite the chunk files in ``folder`` and return the number of chunks.

    Every line includes all five fields, even when they are null.
    """
    with VersionedFolder(chunks.sparkSession, folder).replacing() as segment:
        return write_and_count(
            chunks.select(CHUNK_SCHEMA.names),
            lambda df: df.write.json(segment, ignoreNullFields=False),
        )


def write_reports(reports: DataFrame, folder: str, keep_earlier: bool = False) -> int:
    """Write the output of ``read_reports`` in one pass and return the number of chunks.

    Per-file outcomes are written alongside the chunk files, and both are committed atomically.
    """
    spark = reports.sparkSession
    observation = Observation()
    versions = VersionedFolder(spark, folder)
    base_version = versions.current()
    segment = versions.new_segment()
    kind = F.when(F.col("chunk").isNull(), "outcomes").otherwise("chunks").alias("kind")
    output_df = reports.select(*CHUNK_SCHEMA.names, "error", "detail", kind)
    # Concurrent writers let Spark skip sorting the rows by the partition column.
    with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", 3):
        writer = output_df.observe(
            observation, F.count("chunk").alias("chunks")
        ).write.partitionBy("kind")
        writer.json(segment, ignoreNullFields=True)
    for partition_value in ("chunks", "outcomes"):
        versions.filesystem.make_folder(f"{segment}/kind={partition_value}")
    versions.commit(
        base_version,
        [*(base_version.paths if keep_earlier else []), f"{segment}/kind=chunks"],
        {},
    )
    return observation.get["chunks"]


def read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the chunks committed to ``folder``. A malformed line fails the job."""
    paths = VersionedFolder(spark, folder).committed().paths
    return spark.read.json(list(map(escape_glob, paths)), CHUNK_SCHEMA, mode="FAILFAST")


def read_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's latest outcome from ``write_reports``, with its attempt count as ``runs``.

    A subfolder listing failure is included only if it also occurred in the latest run.
    """
    run_outcomes = [
        spark.read.json(
            escape_glob(f"{parent(path)}/kind=outcomes"),
            _OUTCOME_SCHEMA,
            mode="FAILFAST",
        ).withColumn("runs", F.lit(run_number))
        for run_number, path in enumerate(
            VersionedFolder(spark, folder).committed().paths, 1
        )
    ]
    if len(run_outcomes) == 1:
        return run_outcomes[0]
    latest = F.max_by(F.struct(*_OUTCOME_SCHEMA.names), "runs").alias("latest")
    return (
        reduce(DataFrame.union, run_outcomes)
        .groupBy("source")
        .agg(
            latest,
            F.count("*").cast("int").alias("runs"),
            F.max("runs").alias("last_run"),
        )
        .filter(
            ~F.col("source").endswith("/") | (F.col("last_run") == len(run_outcomes))
        )
        .select("latest.*", "runs")
    )


def validate_chunks(spark: SparkSession, folder: str) -> ValidatedLines:
    """Read chunk files from any producer, separating valid records from lines to quarantine."""
    reason = (
        F.when(F.col("flaw").isNotNull(), F.col("flaw"))
        .when(F.col("source").isNull(), "source_not_a_string")
        .when(F.col("chunk_index").isNull(), "chunk_index_not_an_integer")
        .when(F.col("chunk").isNull(), "chunk_not_a_string")
    )
    lines = parse_objects(read_lines(spark, folder), _CHUNK_LINE_SCHEMA).withColumns(
        {"chunk_length": F.coalesce("chunk_length", "chunk_lenght"), "reason": reason}
    )
    return ValidatedLines(lines, CHUNK_SCHEMA.names)
