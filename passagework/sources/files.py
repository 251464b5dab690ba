"""List and read a folder's files as DataFrame rows, with paths relative to the folder.

All listing and reading runs on executors through Arrow file systems. Unlike Spark's built-in file
scans, no file is skipped because of its name or size, and an unreadable file produces a row with
the error in ``fault``.
"""

import errno
import hashlib
import io
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import cached_property, partial
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import BooleanType

from passagework.frames import (
    MIN_TASK_BYTES,
    MaterializedFrame,
    create_literal_df,
    measure,
)
from passagework.schemas import BINARY, LONG, STRING, struct
from passagework.session import ship_package
from passagework.sources.filesystem import FileSystem, arrow_filesystem

# Spark's size limit for a single value in a row. Larger text files can be read in splits.
MAX_FILE_BYTES = 2_000_000_000
PIECE_BYTES = 32 << 20

# Per-task limits on folder listings and file size lookups. A task that reaches a limit returns
# its remaining paths to be repartitioned across tasks.
FOLDERS_PER_TASK = 1000
LENGTHS_PER_TASK = 10_000

_FILES_PER_TASK = 1000
_BATCH_BYTES = 16 << 20
_MAX_READ_ATTEMPTS = 3
_NOT_FOUND_ERRNOS = (errno.ENOENT, errno.ENAMETOOLONG, errno.ELOOP)
_FILE_STATUS_SCHEMA = struct(length=LONG, fault=STRING)
_LISTING_ENTRY_SCHEMA = struct(
    struct(path=STRING), _FILE_STATUS_SCHEMA, is_left=BooleanType()
)
_SPLIT_SCHEMA = struct(path=STRING, fault=STRING, content=BINARY)


@dataclass(frozen=True)
class PathFilter:
    """Filters paths by glob ``patterns`` on the file name and a regex on the relative path.

    Matching is case-sensitive. A folder that cannot be listed could contain any file name, so it
    matches every glob pattern.
    """

    patterns: Sequence[str] = ("*",)
    path_regex: str = ""

    def accept(self, path: str) -> bool:
        name = path.rpartition("/")[2]
        matches_glob = not name or any(
            fnmatchcase(name, pattern) for pattern in self.patterns
        )
        return matches_glob and bool(re.match(self.path_regex, path, re.DOTALL))


@dataclass(frozen=True)
class Listing:
    """A materialized file listing with ``path``, ``length`` and ``fault`` columns.

    Both ``length`` and ``fault`` are null for a missing file.
    """

    rows: DataFrame
    count: int
    bytes: int
    largest: int

    @classmethod
    def of(cls, rows: DataFrame) -> "Listing":
        files = _measure_files(rows)
        return cls(files.rows, files.count, files.facts["size"], files.facts["largest"])

    def __add__(self, other: "Listing") -> "Listing":
        combined_df = self.rows.unionByName(other.rows)
        largest = max(self.largest, other.largest)
        return Listing(
            combined_df, self.count + other.count, self.bytes + other.bytes, largest
        )

    @property
    def tasks(self) -> int:
        """The number of tasks to use when reading these files."""
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        min_tasks = min(parallelism, self.bytes // MIN_TASK_BYTES)
        return max(
            1, min_tasks, self.bytes // PIECE_BYTES, self.count // _FILES_PER_TASK
        )


@dataclass(frozen=True)
class Folder:
    """A fully qualified ``root`` path and the factory that tasks use to connect to its storage.

    If ``dated`` is set, ``find`` adds a ``modified`` column in nanoseconds since the Unix epoch.
    """

    root: str
    connect: Callable[[str], tuple] = arrow_filesystem
    dated: bool = False

    @classmethod
    def at(cls, spark: SparkSession, folder: "str | Folder") -> "Folder":
        ship_package(spark)
        return (
            folder
            if isinstance(folder, cls)
            else cls(FileSystem(spark, folder).qualify(folder))
        )

    def find(
        self,
        spark: SparkSession,
        *patterns: str,
        path_regex: str = "",
        below: DataFrame | None = None,
    ) -> Listing:
        """Recursively list files whose names match any of the case-sensitive ``patterns``.

        A subfolder that cannot be listed also gets a row, with a trailing slash in its path. Pass
        such paths as ``below`` to list only those folders. ``path_regex`` filters paths further.
        """
        path_filter = PathFilter(patterns, path_regex)
        limits = (FOLDERS_PER_TASK, LENGTHS_PER_TASK)
        schema = (
            struct(_LISTING_ENTRY_SCHEMA, modified=LONG)
            if self.dated
            else _LISTING_ENTRY_SCHEMA
        )

        def list_partition(batches):
            paths = (path for batch in batches for path in batch["path"].to_pylist())
            for entries in batched(self._walk(paths, path_filter, *limits), 10_000):
                yield pa.RecordBatch.from_pylist(entries, to_arrow_schema(schema))

        pending_df = (
            create_literal_df(spark, [{"path": ""}], "path string")
            if below is None
            else below
        )
        listing = None
        while True:
            entries = _measure_files(
                pending_df.mapInArrow(list_partition, schema), left=F.count("is_left")
            )
            size, largest, num_pending = (
                entries.facts[name] for name in ("size", "largest", "left")
            )
            files_df = entries.rows.where(F.col("is_left").isNull()).drop("is_left")
            partial_listing = Listing(
                files_df, entries.count - num_pending, size, largest
            )
            listing = listing + partial_listing if listing else partial_listing
            if not num_pending:
                return listing
            pending_df = _repartition_paths(
                entries.rows.where("is_left").select("path"), num_pending
            )

    def look_up(self, paths: DataFrame, count: int) -> Listing:
        """Look up the file status of each ``path`` without listing any folder.

        ``count`` is the approximate row count. Paths must match exactly, so one that points
        outside the folder is reported as missing.
        """

        def get_statuses(path_batch: pa.Array) -> pa.Array:
            return pa.array(
                map(self._status, path_batch.to_pylist()),
                to_arrow_type(_FILE_STATUS_SCHEMA),
            )

        status = F.arrow_udf(get_statuses, _FILE_STATUS_SCHEMA)("path").alias("_status")
        status_df = _repartition_paths(paths, count).select("*", status)
        return Listing.of(status_df.select(*paths.columns, "_status.*"))

    def fetch(self, files: DataFrame, num_tasks: int, suffix: str = "") -> DataFrame:
        """Add a ``content`` column, reading only the ``files`` whose names end in ``suffix``."""
        return self._read(files, num_tasks, _read_whole_file, suffix)

    def fetch_pieces(
        self, files: DataFrame, num_tasks: int, breaks: bytes
    ) -> DataFrame:
        """Read files in ``PIECE_BYTES`` splits, adding a zero-based ``piece`` and its ``content``.

        Each split extends to the next delimiter byte in ``breaks``, so no record spans two splits.
        """
        last_index = F.call_function(
            "div", F.greatest(F.col("length") - 1, F.lit(0)), F.lit(PIECE_BYTES)
        )
        splits_df = files.withColumn(
            "piece", F.explode(F.sequence(F.lit(0), last_index))
        )
        return self._read(
            splits_df,
            num_tasks,
            partial(_read_split, PIECE_BYTES, re.compile(b"[%s]" % breaks)),
        )

    def fetch_unpacked(self, files: DataFrame, num_tasks: int) -> DataFrame:
        """Decompress files into line-aligned splits with ``path``, ``fault`` and ``content``."""

        def iter_splits(path: str) -> Iterator[dict]:
            filesystem, base_path = self._storage
            try:
                with filesystem.open_input_file(f"{base_path}/{path}") as file:
                    stream = io.BufferedReader(
                        pa.input_stream(file, pa.Codec.detect(path).name)
                    )
                    while content := stream.read(PIECE_BYTES) + stream.readline():
                        yield {"path": path, "content": content}
            except OSError as error:
                yield {"path": path, "fault": ascii(error)}

        def read_partition(batches):
            for path in (
                path for batch in batches for path in batch["path"].to_pylist()
            ):
                for split in iter_splits(path):
                    yield pa.RecordBatch.from_pylist(
                        [split], to_arrow_schema(_SPLIT_SCHEMA)
                    )

        return files.repartition(num_tasks).mapInArrow(read_partition, _SPLIT_SCHEMA)

    def checksums(self, files: DataFrame, num_tasks: int) -> DataFrame:
        """Add a ``sha256`` column. Files are hashed incrementally, so they can be of any size."""
        digests_df = self._read(files, num_tasks, _compute_digest)
        return digests_df.withColumn("sha256", F.lower(F.hex("content"))).drop(
            "content"
        )

    def entries(self, folder: str) -> Iterator[dict]:
        """Yield a subfolder's direct children, or the subfolder with a ``fault`` if listing fails.

        Runs on executors. Each entry has a ``path``, with a trailing slash for folders, and a
        ``length`` if the listing provides one. Mounted storage is scanned lazily, so its folders
        can be of any size.
        """
        filesystem, base_path = self._storage
        try:
            if isinstance(filesystem, LocalFileSystem):
                with os.scandir(f"{base_path}/{folder}") as dir_entries:
                    for entry in dir_entries:
                        is_folder = (
                            os.path.isdir(entry)
                            if entry.is_symlink()
                            else entry.is_dir()
                        )
                        name = os.fsencode(entry.name).decode(errors="replace")
                        yield {"path": folder + name + "/" * is_folder}
            else:
                for entry in filesystem.get_file_info(
                    FileSelector(f"{base_path}/{folder}")
                ):
                    path = (
                        folder
                        + entry.base_name
                        + "/" * (entry.type == FileType.Directory)
                    )
                    yield {"path": path} | self._stamps(entry)
        except OSError as error:
            if not folder:
                raise
            yield {"path": folder, "length": None, "fault": ascii(error)}

    def described(self, entry: dict) -> dict:
        """Convert an entry to a ``Listing`` row on an executor, fetching its status if needed."""
        return entry if "length" in entry else entry | self._status(entry["path"])

    @cached_property
    def _storage(self) -> tuple:
        return self.connect(self.root)

    def _walk(
        self, paths: Iterator[str], names: PathFilter, folders: int, lengths: int
    ) -> Iterator[dict]:
        stack = [({"path": path} for path in paths)]
        while stack:
            for entry in stack.pop():
                if entry["path"][-1:] in ("", "/") and "fault" not in entry:
                    if (folders := folders - 1) >= 0:
                        stack.append(self.entries(entry["path"]))
                    else:
                        yield {"path": entry["path"], "is_left": True}
                elif names.accept(entry["path"]):
                    can_resolve = "length" in entry or (lengths := lengths - 1) >= 0
                    yield (
                        self.described(entry)
                        if can_resolve
                        else entry | {"is_left": True}
                    )

    def _status(self, path: str) -> dict:
        if "\0" in path or {"", ".", ".."} & set(path.split("/")):
            return {}
        filesystem, base_path = self._storage
        try:
            return self._stamps(filesystem.get_file_info(f"{base_path}/{path}"))
        except OSError as error:
            return {} if error.errno in _NOT_FOUND_ERRNOS else {"fault": ascii(error)}

    def _stamps(self, file: FileInfo) -> dict:
        return {"length": file.size} | (
            {"modified": file.mtime_ns} if self.dated else {}
        )

    def _read(
        self, files: DataFrame, num_tasks: int, reader: Callable, suffix: str = ""
    ) -> DataFrame:
        def read_with_retries(row: dict) -> tuple[str | None, bytes | None]:
            if row["length"] is None or not row["path"].endswith(suffix):
                return row["fault"], None
            filesystem, base_path = self._storage
            for _ in range(_MAX_READ_ATTEMPTS):
                try:
                    with filesystem.open_input_file(
                        f"{base_path}/{row['path']}"
                    ) as file:
                        return None, reader(file, row)
                except OSError as error:
                    last_error = ascii(error)
            return last_error, None

        def read_partition(batches):
            for batch in batches:
                start, buffered_bytes, results = 0, 0, []
                for end, row in enumerate(batch.to_pylist(), 1):
                    results.append(read_with_retries(row))
                    buffered_bytes += len(results[-1][1] or b"")
                    if buffered_bytes >= _BATCH_BYTES or end == batch.num_rows:
                        errors, contents = zip(*results)
                        output_batch = batch[start:end].drop_columns("fault")
                        output_batch = output_batch.append_column(
                            "fault", pa.array(errors, pa.string())
                        )
                        yield output_batch.append_column(
                            "content", pa.array(contents, pa.binary())
                        )
                        start, buffered_bytes, results = end, 0, []

        schema = (
            files.drop("fault")
            .withColumns({"fault": F.lit(""), "content": F.lit(b"")})
            .schema
        )
        return files.repartition(num_tasks).mapInArrow(
            read_partition, schema.toNullable()
        )


def decode_file_uri(uri: Column) -> Column:
    """Decode a percent-encoded file URI, as reported by Spark, into a qualified path."""
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, r"^(\w+):///", "$1:/")


def _measure_files(rows: DataFrame, **more: Column) -> MaterializedFrame:
    size, largest = (
        F.coalesce(agg_func("length"), F.lit(0)) for agg_func in (F.sum, F.max)
    )
    return measure(rows, size=size, largest=largest, **more)


def _repartition_paths(paths: DataFrame, count: int) -> DataFrame:
    parallelism = paths.sparkSession.sparkContext.defaultParallelism
    return paths.repartition(max(1, min(count, parallelism), count // _FILES_PER_TASK))


def _range(file, start: int, end: int) -> bytes:
    if end - start > MAX_FILE_BYTES:
        raise OSError(errno.EFBIG, "too large to be read in one piece")
    file.seek(start)
    return file.read(end - start)


def _read_whole_file(file, row: dict) -> bytes:
    return _range(file, 0, file.size())


def _read_split(size: int, breaks: re.Pattern, file, row: dict) -> bytes:
    def find_boundary(split_index: int) -> int:
        position = file.seek(min(split_index * size, row["length"]))
        while split_index and (block := file.read(1 << 16)):
            if match := breaks.search(block):
                return position + match.end()
            position += len(block)
        return position

    return _range(file, find_boundary(row["piece"]), find_boundary(row["piece"] + 1))


def _compute_digest(file, row: dict) -> bytes:
    digest = hashlib.sha256()
    while block := file.read(1 << 20):
        digest.update(block)
    return digest.digest()
