"""Streaming source that discovers new files in a folder, regardless of file name or age.

Spark's built-in file source lists files and tracks every path on the driver. This source instead
hash-partitions paths into shards, each handled by one task with its own log. An offset identifies
one listing. A task that receives the same offset again replays its last log entry, so a replayed
batch contains the same files even if more have arrived since.

The log stores a digest of the shard's last listing. If the digest is unchanged, the task skips
both loading previously seen paths and fetching file metadata.
"""

import json
import time
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, field, replace
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from passagework.sources.files import Folder, PathFilter
from passagework.sources.filesystem import FileSystem, arrow_filesystem

# A shard compacts its seen path keys into one file once its log exceeds this many files.
MAX_LOG_FILES = 32

_PATH_BATCH_SIZE = 10_000
_KEY_ARROW_SCHEMA = pa.schema({"key": pa.binary(16)})
_FILE_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "length": pa.int64(), "fault": pa.string()}
)


@dataclass(frozen=True)
class Sharding:
    """Assigns each path to one of ``shards`` shards by hashing its first ``depth`` components.

    Every task lists entries down to that depth, and only its own folders below it. Choose the
    depth at which the folder fans out, such as 3 for ``year/month/day/report.pdf``, and use one
    shard for every few million files.
    """

    shards: int = 8
    depth: int = 2

    def __post_init__(self):
        if min(self.shards, self.depth) < 1:
            raise ValueError("shards and depth must be at least 1")

    def shard_of(self, path: str) -> int:
        prefix = "/".join(path.split("/")[: self.depth])
        return xxhash.xxh3_64_intdigest(prefix.encode()) % self.shards


DEFAULT_SHARDING = Sharding()


def watch_folder(
    spark: SparkSession,
    folder: Folder,
    names: PathFilter,
    log_folder: str,
    sharding: Sharding = DEFAULT_SHARDING,
) -> DataFrame:
    """Stream one ``Listing`` row per new path. Overwritten files are not emitted again.

    ``log_folder`` must be accessible to all executors and used by one stream at a time. The
    sharding from the first run is persisted there and reused. Disable speculative execution for
    this stream.
    """
    filesystem = FileSystem(spark, log_folder)
    sharding_path = f"{log_folder}/sharding.json"
    if not filesystem.exists(sharding_path):
        filesystem.create(sharding_path, json.dumps(asdict(sharding)).encode())
    sharding = Sharding(**json.loads(filesystem.read(sharding_path)))
    reader = FolderReader(folder, names, filesystem.qualify(log_folder), sharding)

    class NewFilesDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return f"new_files_{xxhash.xxh3_64_hexdigest(reader.log_folder.encode())}"

        def schema(self) -> str:
            return "path string, length long, fault string"

        def streamReader(self, schema) -> DataSourceStreamReader:
            return reader

    spark.dataSource.register(NewFilesDataSource)
    return spark.readStream.format(NewFilesDataSource.name()).load()


@dataclass(frozen=True)
class FolderReader(DataSourceStreamReader):
    """Stream reader that runs one listing per trigger, with one input partition per shard."""

    folder: Folder
    names: PathFilter
    log_folder: str
    sharding: Sharding

    def initialOffset(self) -> dict:
        return {"listing": 0}

    def latestOffset(self) -> dict:
        return {"listing": time.time_ns()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [
            InputPartition((shard, end["listing"]))
            for shard in range(self.sharding.shards)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        shard, listing_id = partition.value
        log = _ShardLog(f"{self.log_folder}/{shard}")
        head = log.head()
        if head.listing != listing_id:
            next_head = replace(head, listing=listing_id, new=None)
            if sum(map(_key, self._paths(shard))) != head.digest:
                next_head = self._with_new_files(log, next_head, shard)
            head = log.advance(head, next_head)
        if head.new:
            yield from log.batches(head.new, _FILE_ARROW_SCHEMA.names)

    def _with_new_files(self, log: "_ShardLog", head: "_Head", shard: int) -> "_Head":
        seen_keys, digests, log_files = log.keys(head.files), [], head.files

        def iter_new_rows() -> Iterator[list[dict]]:
            for entries in batched(self._paths(shard), _PATH_BATCH_SIZE):
                digests.append(sum(map(_key, entries)))
                keys = [_key(entry).to_bytes(16) for entry in entries]
                left, right = (
                    seen_keys.searchsorted(keys, side) for side in ("left", "right")
                )
                if new_indices := np.flatnonzero(left == right).tolist():
                    yield [
                        {**self.folder.described(entries[i]), "key": keys[i]}
                        for i in new_indices
                    ]

        schema = pa.unify_schemas([_FILE_ARROW_SCHEMA, _KEY_ARROW_SCHEMA])
        new_file = log.write(
            pa.RecordBatch.from_pylist(rows, schema) for rows in iter_new_rows()
        )
        if len(log_files) > MAX_LOG_FILES:
            log_files = [
                log.write(
                    batch
                    for name in log_files
                    for batch in log.batches(name, _KEY_ARROW_SCHEMA.names)
                )
            ]
        return _Head(
            head.listing,
            sum(digests),
            [*log_files, new_file] if new_file else log_files,
            new_file,
        )

    def _paths(self, shard: int, below: str = "") -> Iterator[dict]:
        """Yield an entry for each of the shard's files and for each folder it fails to list."""
        for entry in self.folder.entries(below):
            path = entry["path"]
            in_shard = self.sharding.shard_of(path) == shard
            if path.endswith("/") and path != below:
                if in_shard or path.count("/") < self.sharding.depth:
                    yield from self._paths(shard, path)
            elif in_shard and self.names.accept(path):
                yield entry


def _key(entry: dict) -> int:
    return xxhash.xxh3_128_intdigest(entry["path"].encode())


@dataclass(frozen=True)
class _Head:
    """A shard's checkpoint as of its last ``listing``.

    ``files`` names the log files covering all seen paths, and ``new`` the one with the new paths.
    """

    listing: int = 0
    digest: int = 0
    files: list[str] = field(default_factory=list)
    new: str | None = None


class _ShardLog:
    """Parquet log of seen paths. A log file is committed once the head references it."""

    def __init__(self, folder: str):
        self._storage, self._base = arrow_filesystem(folder)
        self._storage.create_dir(self._base)

    def head(self) -> _Head:
        try:
            with self._storage.open_input_stream(f"{self._base}/head.json") as stream:
                return _Head(**json.loads(stream.read()))
        except FileNotFoundError:
            return _Head()

    def advance(self, before: _Head, after: _Head) -> _Head:
        """Commit ``after`` unless another task attempt committed first; return the current head."""
        temp_path = f"{self._base}/{uuid.uuid4().hex}.draft"
        with self._storage.open_output_stream(temp_path) as stream:
            stream.write(json.dumps(asdict(after)).encode())
        if self.head() == before:
            self._storage.move(temp_path, f"{self._base}/head.json")
        if (committed_head := self.head()).listing != after.listing:
            raise RuntimeError(f"another stream is using {self._base}")
        return committed_head

    def write(self, batches: Iterator[pa.RecordBatch]) -> str | None:
        """Write ``batches`` to a new log file and return its name, or None if there are none."""
        if (first_batch := next(batches, None)) is None:
            return None
        name = f"{uuid.uuid4().hex}.parquet"
        with pq.ParquetWriter(
            f"{self._base}/{name}", first_batch.schema, self._storage
        ) as writer:
            writer.write_batch(first_batch)
            for batch in batches:
                writer.write_batch(batch)
        return name

    def batches(self, name: str, columns: list[str]) -> Iterator[pa.RecordBatch]:
        with self._storage.open_input_file(f"{self._base}/{name}") as file:
            yield from pq.ParquetFile(file).iter_batches(
                _PATH_BATCH_SIZE, columns=columns
            )

    def keys(self, names: Iterable[str]) -> np.ndarray:
        """Load the 16-byte path keys from the given log files into a sorted array."""
        key_batches = (
            batch[0].to_pylist()
            for name in names
            for batch in self.batches(name, ["key"])
        )
        return np.sort(np.frombuffer(b"".join(map(b"".join, key_batches)), "S16"))
