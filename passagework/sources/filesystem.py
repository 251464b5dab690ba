"""Lightweight utilities for any file system that Spark can access."""

import re
import uuid

import pyarrow.fs
from pyspark.sql import SparkSession

_QUALIFIED_PATH_PATTERN = re.compile(r"(\w+):(?://([^/]*))?(.*)", re.DOTALL)


class FileSystem:
    """Wraps the Hadoop file system at ``location``, for manifests and other small files."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualify(self, path: str) -> str:
        """Return ``path`` with its scheme and authority, as Spark's file scans report it."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._hadoop.getFileStatus(self._path(path)).isFile()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def row_groups(self, path: str) -> int:
        """Return the number of row groups in a Parquet file."""
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        return (
            reader.readFooter(self._hadoop.getConf(), self._path(path))
            .getBlocks()
            .size()
        )

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths under ``folder`` that match ``pattern``."""
        matches = (
            self._hadoop.globStatus(self._path(f"{escape_glob(folder)}/{pattern}"))
            or []
        )
        return [status.getPath().toString() for status in matches]

    def read(self, path: str) -> bytes:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path) or not self._hadoop.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def make_temporary_folder(self, path: str) -> None:
        """Create a folder that is deleted on application exit. It must not already exist."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        self._hadoop.deleteOnExit(self._path(path))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def arrow_filesystem(qualified: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a qualified path to an Arrow ``(filesystem, path)`` pair for Python workers."""
    scheme, authority, path = _QUALIFIED_PATH_PATTERN.fullmatch(qualified).groups()
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), path
    arrow_scheme = "s3" if scheme == "s3a" else scheme
    filesystem, root = pyarrow.fs.FileSystem.from_uri(
        f"{arrow_scheme}://{authority or ''}/"
    )
    return filesystem, root.rstrip("/") + path
