"""Versioned folders with atomic commits.

Spark writes data into a new subfolder of ``data``. A numbered manifest in ``_versions`` then lists
the active paths. Uncommitted writes are invisible, and a running reader keeps its snapshot.
Nothing is deleted: ``unused_paths`` lists the data that a retention job may remove. Manifests must
be retained, because the latest is found by a binary search on version numbers.

A folder supports one writer at a time. A concurrent writer fails on a version number conflict.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from passagework.sources.filesystem import FileSystem


@dataclass(frozen=True)
class Version:
    """A snapshot of a folder. Version 0 is the empty state before the first commit."""

    number: int = 0
    paths: list[str] = field(default_factory=list)
    properties: dict = field(default_factory=dict)


class VersionedFolder:
    def __init__(self, spark: SparkSession, folder: str):
        self.filesystem = FileSystem(spark, folder)
        self.root = self.filesystem.qualify(folder)
        self._latest = 0

    def current(self) -> Version:
        """Return the latest version."""
        step = 1
        while step:
            exists = self.filesystem.exists(self._manifest(self._latest + step))
            self._latest += step if exists else 0
            step = 2 * step if exists else step // 2
        if not self._latest:
            return Version()
        manifest = json.loads(self.filesystem.read(self._manifest(self._latest)))
        paths = [f"{self.root}/{path}" for path in manifest["paths"]]
        return Version(manifest["number"], paths, manifest["properties"])

    def committed(self) -> Version:
        """Return the latest version, or raise if nothing has been committed."""
        version = self.current()
        if not version.number:
            raise FileNotFoundError(f"nothing has been saved in {self.root}")
        return version

    def new_segment(self) -> str:
        """Return a unique path for a new data segment."""
        return f"{self.root}/data/{uuid.uuid4().hex}"

    def commit(self, base: Version, paths: list[str], properties: dict) -> None:
        """Commit ``paths`` as the next version, merging ``properties`` into those of ``base``."""
        manifest = {
            "number": base.number + 1,
            "paths": [path.removeprefix(f"{self.root}/") for path in paths],
            "properties": {**base.properties, **properties},
        }
        self.filesystem.create(
            self._manifest(manifest["number"]), json.dumps(manifest).encode()
        )

    @contextmanager
    def replacing(self, **properties) -> Iterator[str]:
        """Yield a new segment path, and commit it as a full overwrite if the block succeeds."""
        base, segment = self.current(), self.new_segment()
        yield segment
        self.commit(base, [segment], properties)

    def unused_paths(self) -> Iterator[str]:
        """Yield the data paths not referenced by the latest version. Call only between writes."""
        active_paths = set(self.current().paths)
        partial_segments = set(map(parent, active_paths))
        for segment in self.filesystem.glob(self.root, "data/*"):
            if segment in partial_segments:
                yield from sorted(
                    set(self.filesystem.glob(segment, "*.parquet")) - active_paths
                )
            elif segment not in active_paths:
                yield segment

    def _manifest(self, version_number: int) -> str:
        return f"{self.root}/_versions/{version_number:012d}.json"


def parent(path: str) -> str:
    return path.rpartition("/")[0]
