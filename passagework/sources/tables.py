"""Parquet tables that support append, merge and overwrite.

Merges and overwrites are atomic, so an interrupted job leaves either the old or the new rows.
The schema evolves on write: new columns are added to the table and are null in existing rows.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from passagework.frames import write_and_count
from passagework.joins import KeyedBatch
from passagework.schemas import CHUNK_KEY, struct
from passagework.session import limit_listing_parallelism
from passagework.sources.files import decode_file_uri
from passagework.sources.filesystem import escape_glob
from passagework.sources.versions import Version, VersionedFolder, parent

# A merge rewrites whole files, so limit files with embeddings to a few hundred megabytes.
_VECTORS_PER_FILE = 50_000
_SMALL_FILE_BYTES = 16 << 20


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer, capping records per file if there is an ``embedding`` column."""
    writer = rows.write.format("parquet")
    if "embedding" in rows.columns:
        writer = writer.option("maxRecordsPerFile", _VECTORS_PER_FILE)
    return writer


def cluster_by_key(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Range-partition and sort ``rows`` by ``key_cols`` so that later merges touch few files.

    Chunks keyed by report use the full chunk key, which lets a large report span several tasks.
    """
    sort_cols = (
        CHUNK_KEY
        if list(key_cols) == CHUNK_KEY[:1] and set(CHUNK_KEY) <= set(rows.columns)
        else key_cols
    )
    return rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def _write(rows: DataFrame, path: str, **options: str) -> int:
    return write_and_count(rows, lambda df: parquet_writer(df).save(path, **options))


def _new_fields(schema: StructType, other: StructType) -> StructType:
    return StructType(
        [field for field in other.toNullable() if field.name not in schema.names]
    )


def _merge_rows(
    existing_df: DataFrame, batch: KeyedBatch, rows: DataFrame | None
) -> DataFrame:
    unmatched_df = batch.remove_from(existing_df)
    return (
        unmatched_df
        if rows is None
        else unmatched_df.unionByName(rows, allowMissingColumns=True)
    )


def _collect_file_names(rows: DataFrame) -> set[str]:
    """Collect distinct file paths to the driver, which already lists them to plan the scan."""
    paths_df = (
        rows.select("file_path").distinct().select(decode_file_uri(F.col("file_path")))
    )
    return {path for (path,) in paths_df.collect()}


class Table(ABC):
    """Base class for tables that store their rows and properties in a versioned folder."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | None = None
    ):
        limit_listing_parallelism(spark)
        self._spark = spark
        self._declared = (schema or struct()).toNullable()
        self.versions = VersionedFolder(spark, folder)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table's current rows."""

    @abstractmethod
    def append(self, rows: DataFrame) -> int:
        """Append ``rows`` and return the number of rows written."""

    @abstractmethod
    def overwrite(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows``, which may derive from it, and return the row count."""

    @abstractmethod
    def replace(self, batch: KeyedBatch, rows: DataFrame | None = None) -> None:
        """Delete the rows that match a key in ``batch``, and insert ``rows``."""

    @abstractmethod
    def merge_small_files(self) -> None:
        """Compact the small files left by repeated appends into fewer, larger files."""

    def properties(self) -> dict:
        return self.versions.current().properties

    def set_properties(self, **properties) -> None:
        base = self.versions.current()
        self.versions.commit(base, base.paths, properties)

    def _schema(self, version: Version) -> StructType:
        schema_json = version.properties.get("schema")
        schema = StructType.fromJson(schema_json) if schema_json else struct()
        return struct(schema, _new_fields(schema, self._declared))


class FolderTable(Table):
    """A path-based table that needs no metastore.

    A merge rewrites only the files that contain its keys and clusters the output by key.
    ``merge_small_files`` preserves that clustering. ``options`` are passed to the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | None = None,
        options: dict[str, str] | None = None,
    ):
        super().__init__(spark, folder, schema)
        self._options = options or {}

    def read(self) -> DataFrame:
        version = self.versions.current()
        return self._scan(version, version.paths)

    def append(self, rows: DataFrame, **properties) -> int:
        """Append ``rows`` and set ``properties`` in a single commit."""
        base = self.versions.current()
        return self._commit(base, base.paths, rows, properties)

    def overwrite(self, rows: DataFrame, **properties) -> int:
        """Overwrite all rows and set ``properties`` in a single commit."""
        return self._commit(self.versions.current(), [], rows, properties)

    def replace(self, batch: KeyedBatch, rows: DataFrame | None = None) -> None:
        base = self.versions.current()
        retained_paths = base.paths
        key_cols = batch.keys.key
        if (
            base.paths
            and batch.count
            and (matched_files := self._files_holding(base, batch))
        ):
            rows = _merge_rows(self._scan(base, sorted(matched_files)), batch, rows)
            retained_paths = self._paths_without(base, matched_files)
        if rows is not None:
            self._commit(
                base,
                retained_paths,
                cluster_by_key(rows, key_cols),
                {"order": key_cols},
            )

    def merge_small_files(self) -> None:
        base = self.versions.current()
        if len(base.paths) < 2:
            return
        df = self._scan(base, base.paths).filter(
            F.col("_metadata.file_size") < _SMALL_FILE_BYTES
        )
        small_files = _collect_file_names(df.select("_metadata.file_path"))
        if len(small_files) > 1:
            rows = self._scan(base, sorted(small_files))
            key_cols = base.properties.get("order")
            rows = (
                cluster_by_key(rows, key_cols) if key_cols else rows.hint("rebalance")
            )
            self._commit(base, self._paths_without(base, small_files), rows, {})

    def _scan(self, version: Version, paths: list[str]) -> DataFrame:
        schema = self._schema(version)
        if not paths:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.schema(schema).parquet(*map(escape_glob, paths))

    def _files_holding(self, version: Version, batch: KeyedBatch) -> set[str]:
        keys_df = self._scan(version, version.paths).select(
            *batch.keys.key, "_metadata.file_path"
        )
        return _collect_file_names(batch.select_from(keys_df))

    def _paths_without(self, version: Version, excluded_files: set[str]) -> list[str]:
        segments = {parent(file) for file in excluded_files}
        paths = []
        for path in version.paths:
            paths += (
                self.versions.filesystem.glob(path, "*.parquet")
                if path in segments
                else [path]
            )
        return [path for path in paths if path not in excluded_files]

    def _commit(
        self,
        base: Version,
        retained_paths: list[str],
        rows: DataFrame,
        properties: dict,
    ) -> int:
        schema = self._schema(base) if retained_paths else self._declared
        schema = struct(schema, _new_fields(schema, rows.schema))
        segment = self.versions.new_segment()
        row_count = _write(rows.to(schema), segment, **self._options)
        paths = [*retained_paths, segment] if row_count else retained_paths
        self.versions.commit(base, paths, {**properties, "schema": schema.jsonValue()})
        return row_count


class CatalogTable(Table):
    """A table registered in the catalog as ``namespace.table``. Both are created if missing.

    The catalog stores one location per table, so a merge rewrites the whole table into a new folder
    and then updates the location. Prefer ``FolderTable`` for frequent merges. If the catalog entry
    is lost, as happens with an in-memory catalog, the latest version is registered again.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str, schema: StructType):
        if not re.fullmatch(r"\w+\.\w+", name, re.ASCII):
            raise ValueError(f"{name!r} is not of the form namespace.table")
        if escape_glob(folder) != folder:
            raise ValueError(
                f"the catalog would take the folder {folder!r} for a pattern"
            )
        super().__init__(spark, folder, schema)
        self._name = name
        if not spark.catalog.tableExists(name):
            self._create()

    def read(self) -> DataFrame:
        self._spark.catalog.refreshTable(self._name)
        return self._spark.table(self._name)

    def append(self, rows: DataFrame) -> int:
        return write_and_count(
            self._conform(rows), lambda df: parquet_writer(df).insertInto(self._name)
        )

    def overwrite(self, rows: DataFrame) -> int:
        rows = self._conform(rows)
        with self.versions.replacing(
            schema=rows.schema.toNullable().jsonValue()
        ) as segment:
            row_count = _write(rows, segment)
        self._spark.sql(
            f"ALTER TABLE {self._name} SET LOCATION :path", {"path": segment}
        )
        return row_count

    def replace(self, batch: KeyedBatch, rows: DataFrame | None = None) -> None:
        self.overwrite(_merge_rows(self.read(), batch, rows))

    def merge_small_files(self) -> None:
        self.overwrite(self.read())

    def _create(self) -> None:
        version = self.versions.current()
        location, *extra_paths = version.paths or [self.versions.new_segment()]
        if extra_paths:
            raise ValueError(
                f"{self.versions.root} is in several parts; overwrite it to join them"
            )
        if not version.paths:
            self.versions.filesystem.make_folder(location)
            self.versions.commit(version, [location], {})
        namespace = self._name.partition(".")[0]
        columns = self._schema(version).toDDL()
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION :path",
            {"path": self.versions.root},
        )
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name} ({columns}) USING parquet LOCATION :path",
            {"path": location},
        )

    def _conform(self, rows: DataFrame) -> DataFrame:
        schema = self.read().schema
        if added_fields := _new_fields(schema, rows.schema):
            self._spark.sql(
                f"ALTER TABLE {self._name} ADD COLUMNS ({added_fields.toDDL()})"
            )
        return rows.to(struct(schema, added_fields))


def get_quarantine_table(spark: SparkSession, output_folder: str) -> FolderTable:
    """Return the table of input rejected by the job that writes to ``output_folder``."""
    return FolderTable(spark, f"{output_folder}/quarantine")
