"""Snapshots of chunks and their float32 embeddings, fully overwritten on each save."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.frames import write_and_count
from passagework.models.embedders import Embedder
from passagework.sources.filesystem import escape_glob
from passagework.sources.tables import FolderTable, parquet_writer
from passagework.sources.vector_store import resolve_embedder, model_properties
from passagework.sources.versions import VersionedFolder


class Snapshot:
    """Stores chunks and embeddings in one table, with the model name and embedding dimension."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = FolderTable(spark, folder)

    def save(self, embedded_chunks_df: DataFrame, embedder: Embedder) -> int:
        """Overwrite any existing snapshot and return the number of chunks."""
        return self._table.overwrite(
            _cast_embedding_to_float32(embedded_chunks_df), **model_properties(embedder)
        )

    def read(self) -> DataFrame:
        self._table.versions.committed()
        return self._table.read()

    def embedder(self, embedder: Embedder | None = None) -> Embedder:
        """Return the embedder for queries, rejecting any model that differs from the snapshot's."""
        return resolve_embedder(self._table.versions.committed().properties, embedder)


class SplitSnapshot:
    """Stores vectors and metadata as two datasets with a zero-based ``position`` as the join key.

    Use this layout for tools that expect a raw embedding matrix and a separate list of chunks.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._versions = VersionedFolder(spark, folder)

    def save(self, indexed_df: DataFrame) -> int:
        """Overwrite both datasets atomically and return the row count."""
        base_version = self._versions.current()
        segment = self._versions.new_segment()
        parquet_writer(
            _cast_embedding_to_float32(indexed_df.select("position", "embedding"))
        ).save(f"{segment}/vectors")
        row_count = write_and_count(
            indexed_df.drop("embedding"),
            lambda df: df.write.parquet(f"{segment}/metadata"),
        )
        self._versions.commit(base_version, [segment], {"rows": row_count})
        return row_count

    def read(self) -> DataFrame:
        """Join vectors and metadata after validating that each has every position exactly once."""
        version = self._versions.committed()
        segment = escape_glob(version.paths[0])
        row_count = version.properties["rows"]
        vectors_df = self._spark.read.parquet(f"{segment}/vectors")
        metadata_df = self._spark.read.parquet(f"{segment}/metadata")

        combined_df = vectors_df.select(
            "position", F.lit(True).alias("is_vector")
        ).union(metadata_df.select("position", F.lit(False)))
        is_paired = (F.count("*") == 2) & (F.count_if("is_vector") == 1)
        positions_df = combined_df.groupBy("position").agg(is_paired.alias("paired"))
        is_aligned = F.col("paired") & F.col("position").between(0, row_count - 1)
        if tuple(positions_df.agg(F.count("*"), F.count_if(is_aligned)).first()) != (
            row_count,
            row_count,
        ):
            raise ValueError(
                f"the vectors and metadata in {self._versions.root} do not line up"
            )
        return metadata_df.join(vectors_df, "position")


def _cast_embedding_to_float32(df: DataFrame) -> DataFrame:
    return df.withColumn("embedding", F.col("embedding").cast("array<float>"))
