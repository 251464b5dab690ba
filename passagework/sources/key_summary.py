"""A compact data-skipping index that maps keys to candidate files and rules out most new keys.

Per-file min/max statistics cannot prune files when incoming keys are scattered. The summary is
instead a sorted table of truncated hashes and file IDs. Parquet delta-encodes the sorted hashes in
about two bytes each, close to the size of a Bloom filter. Unlike per-file Bloom filters, it needs
one lookup per key regardless of file count, and false positives do not accumulate across files.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.frames import is_one_of, create_literal_df, measure
from passagework.joins import Lookup
from passagework.schemas import CHUNK_KEY, INT, LONG, struct
from passagework.sources.tables import FolderTable, Table, cluster_by_key

# Hash bits beyond those needed to represent the key count, giving a false positive rate below
# 1 in 1,000. Each doubling of the table through appends adds the same amount to that rate.
EXTRA_HASH_BITS = 10
MAX_PARTS = 50

_ENTRY_SCHEMA = struct(hash=LONG, file=INT)
_DELTA_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class KeyLookupResult:
    """``keys`` flagged with ``maybe_stored`` and ``stored``, plus table scan metrics."""

    keys: DataFrame
    keys_read: int
    keys_stored: int

    @property
    def read_share(self) -> float:
        return self.keys_read / max(1, self.keys_stored)


class KeySummary:
    """Hash index over the non-null ``key`` columns of ``table``, stored in ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: Table,
        key: Sequence[str] = CHUNK_KEY,
    ):
        self._spark = spark
        self._table = table
        self._key = list(key)
        self._entries = FolderTable(
            spark, folder, _ENTRY_SCHEMA, _DELTA_ENCODING_OPTIONS
        )

    def exists(self) -> bool:
        return bool(self._entries.properties())

    def size(self) -> int:
        """Return the size in bytes of the index entries and the file list."""
        filesystem = self._entries.versions.filesystem
        version = self._entries.versions.current()
        return sum(map(filesystem.size, version.paths)) + len(
            json.dumps(version.properties)
        )

    def refresh(self) -> int:
        """Index the table's new files without reading the others; return the number of keys added.

        The index is rebuilt once most of its keys belong to files that merges have replaced.
        """
        (key_counts, widths), table_df = self._state(), self._table.read()
        live_files = _get_file_names(table_df)
        is_stale = 2 * sum(
            key_counts[name] for name in live_files & key_counts.keys()
        ) < sum(key_counts.values())
        if is_stale or not self.exists():
            key_counts, widths = {}, []
            self._entries.overwrite(
                self._entries.read().limit(0), files=key_counts, widths=widths
            )
        if not (new_files := sorted(live_files - key_counts.keys())):
            return 0

        file_rows = [
            {"name": name, "file": file_id}
            for file_id, name in enumerate(new_files, len(key_counts))
        ]
        file_lookup = Lookup.of(
            create_literal_df(self._spark, file_rows, "name string, file int"), ["name"]
        )
        hashes = self._keys_in(table_df, new_files).select(
            F.xxhash64(*self._key).alias("hash"), "name"
        )
        hashes = measure(file_lookup.join(hashes.distinct(), salt=F.col("hash")))
        key_counts |= dict.fromkeys(new_files, 0) | dict(
            hashes.rows.groupBy("name").count().collect()
        )
        width = sum(key_counts.values()).bit_length() + EXTRA_HASH_BITS
        entries_df = hashes.rows.select(
            _hash_prefix(F.col("hash"), width).alias("hash"), "file"
        )
        sort_columns = ["hash"]
        widths = sorted({*widths, width})
        self._entries.append(
            cluster_by_key(entries_df, sort_columns),
            files=key_counts,
            widths=widths,
            order=sort_columns,
        )
        if len(self._entries.versions.current().paths) > MAX_PARTS:
            self._entries.merge_small_files()
        return hashes.count

    def screen(self, keys_df: DataFrame) -> KeyLookupResult:
        """Probe the index with the distinct keys, then verify candidates against their files."""
        self.refresh()
        (key_counts, widths), table_df, key_columns = (
            self._state(),
            self._table.read(),
            self._key,
        )
        live_files = _get_file_names(table_df)
        keys_df = measure(
            keys_df.select(key_columns)
            .to(table_df.select(key_columns).schema)
            .distinct()
        ).rows
        if not key_counts:
            false_flags = dict.fromkeys(["maybe_stored", "stored"], F.lit(False))
            return KeyLookupResult(keys_df.withColumns(false_flags), 0, 0)

        hashes = F.array(
            *(_hash_prefix(F.xxhash64(*key_columns), width) for width in widths)
        )
        probes_df = measure(keys_df.withColumn("hash", F.explode(hashes))).for_join()
        is_live = is_one_of(
            "file",
            (file_id for file_id, name in enumerate(key_counts) if name in live_files),
        )
        matches = self._entries.read().filter(is_live).join(probes_df, "hash")
        matches, file_names = measure(matches, files=F.collect_set("file")), list(
            key_counts
        )
        candidate_files = [file_names[file_id] for file_id in matches.facts["files"]]
        candidates = Lookup.of(matches.rows.select(key_columns).distinct(), key_columns)
        existing_df = candidates.join(
            self._keys_in(table_df, candidate_files).select(key_columns), "left_semi"
        ).distinct()
        for flag_name, matched_df in ("maybe_stored", candidates.rows), (
            "stored",
            existing_df,
        ):
            flags = Lookup(
                matched_df.withColumn(flag_name, F.lit(True)),
                key_columns,
                candidates.is_small,
            )
            keys_df = flags.join(keys_df, "left", salt=F.lit(0)).fillna(
                False, flag_name
            )
        keys_read, keys_stored = (
            sum(key_counts[name] for name in files)
            for files in (candidate_files, live_files)
        )
        return KeyLookupResult(measure(keys_df).rows, keys_read, keys_stored)

    def _state(self) -> tuple[dict[str, int], list[int]]:
        """Return the key count per indexed file, in file ID order, and the hash widths in use."""
        properties = self._entries.properties()
        return properties.get("files", {}), properties.get("widths", [])

    def _keys_in(self, table_df: DataFrame, file_names: list[str]) -> DataFrame:
        """Read keys from the given files. The file name filter lets Spark skip all other files."""
        keys_df = table_df.select(
            *self._key, F.col("_metadata.file_name").alias("name")
        )
        return keys_df.filter(is_one_of("name", file_names))


def _get_file_names(table_df: DataFrame) -> set[str]:
    """Return the input file names, which are unique because Spark includes the write job ID."""
    return {path.rpartition("/")[2] for path in table_df.inputFiles()}


def _hash_prefix(key_hash: Column, width: int) -> Column:
    """Return the top ``width`` bits with a leading 1 bit, so different widths never collide."""
    return F.shiftrightunsigned(key_hash, 64 - width) + (1 << width)
