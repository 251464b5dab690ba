"""Skew-aware joins between a large table and a lookup table with one row per join key.

The lookup table is broadcast if its measured size is small enough. Otherwise, skewed keys are
detected by row count and salted to distribute their rows across as many tasks as needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.frames import MAX_BROADCAST_BYTES, measure, total_bytes, with_salt

# A key with more rows than this is treated as skewed and salted.
HEAVY_KEY_ROWS = 200_000


@dataclass(frozen=True)
class HeavyKeys:
    """The ``count`` skewed keys that have too many rows for one task, identified by hash."""

    key: list[str]
    count: int
    parts: DataFrame

    @classmethod
    def of(cls, table: DataFrame, key: Sequence[str]) -> "HeavyKeys":
        num_parts = F.ceil(F.count("*") / HEAVY_KEY_ROWS).alias("_parts")
        key_parts_df = table.groupBy(F.xxhash64(*key).alias("_hash")).agg(num_parts)
        skewed_keys = measure(key_parts_df.filter(F.col("_parts") > 1))
        return cls(list(key), skewed_keys.count, skewed_keys.for_join())

    def with_parts(self, rows: DataFrame) -> DataFrame:
        """Add ``_parts``, the number of salt buckets for each row's key."""
        hashed_df = rows.withColumn("_hash", F.xxhash64(*self.key))
        return (
            hashed_df.join(self.parts, "_hash", "left")
            .fillna(1, "_parts")
            .drop("_hash")
        )


@dataclass(frozen=True)
class Lookup:
    """A lookup table with at most one row per ``key``, broadcast in joins if ``is_small``."""

    rows: DataFrame
    key: list[str]
    is_small: bool

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str]) -> "Lookup":
        """Materialise ``rows`` and check their size against the broadcast threshold."""
        measured = measure(rows)
        return cls(measured.rows, list(key), measured.bytes <= MAX_BROADCAST_BYTES)

    def join(
        self, table: DataFrame, how: str = "inner", salt: Column | None = None
    ) -> DataFrame:
        """Join ``table`` to this lookup with an inner, left, left semi or left anti join.

        ``salt`` is a hash that distinguishes the rows of a skewed key. Providing it avoids a sort.
        """
        if self.is_small:
            joined_df = table.join(F.broadcast(self.rows), self.key, how)
        else:
            joined_df = self._join_split(table, how, salt)
        added_columns = [
            name for name in joined_df.columns if name not in table.columns
        ]
        return joined_df.select(*table.columns, *added_columns)

    def _join_split(self, table: DataFrame, how: str, salt: Column | None) -> DataFrame:
        if table.select(self.key).dtypes != self.rows.select(self.key).dtypes:
            raise TypeError(
                f"{self.key} must have the same types on both sides to hash alike"
            )
        skewed_keys = HeavyKeys.of(table, self.key)
        num_parts = F.col("_parts")
        salt_bucket = F.pmod("_salt", num_parts)
        all_salt_buckets = F.explode(F.sequence(F.lit(0).cast("long"), num_parts - 1))
        salted_df = (
            with_salt(table, "_salt")
            if salt is None
            else table.withColumn("_salt", salt)
        )
        bucketed_df = skewed_keys.with_parts(salted_df).withColumn("_part", salt_bucket)
        replicated_df = skewed_keys.with_parts(self.rows).withColumn(
            "_part", all_salt_buckets
        )
        # Force a sort-merge join: the lookup is large, but Spark's estimate ignores array and string lengths.
        joined_df = bucketed_df.join(
            replicated_df.hint("merge"), [*self.key, "_part"], how
        )
        return joined_df.drop("_salt", "_part", "_parts")


@dataclass(frozen=True)
class KeyedBatch:
    """Materialised ``rows``, prepared for looking up their ``keys`` in a much larger table.

    ``span``, the min and max of the first key column, is pushed down to that table's scan, so most
    data is skipped if the table is roughly sorted by that column.
    """

    rows: DataFrame
    count: int
    keys: Lookup
    span: tuple[Column, Column]

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str] | None = None) -> "KeyedBatch":
        """Materialise ``rows`` and collect stats on ``key`` (default: all columns) in one pass."""
        key = list(key or rows.columns)
        key_fields = [rows.schema[name] for name in key]
        batch = measure(
            rows,
            key_bytes=total_bytes(key_fields),
            low=F.min(key[0]).cast("string"),
            high=F.max(key[0]).cast("string"),
        )
        is_small = batch.facts["key_bytes"] <= MAX_BROADCAST_BYTES
        # Duplicates do not affect a semi or anti join, so deduplicate only keys that get shuffled.
        keys_df = batch.rows.select(key)
        keys = Lookup(keys_df if is_small else keys_df.distinct(), key, is_small)
        low, high = (
            F.lit(batch.facts[bound]).cast(key_fields[0].dataType)
            for bound in ("low", "high")
        )
        return cls(batch.rows, batch.count, keys, (low, high))

    def keyed_as(self, *key: str) -> "KeyedBatch":
        """Return this batch with its key columns renamed to ``key``."""
        renamed_df = self.rows.withColumnsRenamed(dict(zip(self.keys.key, key)))
        keys = replace(self.keys, rows=self.keys.rows.toDF(*key), key=list(key))
        return replace(self, rows=renamed_df, keys=keys)

    def select_from(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` whose key is in this batch."""
        return self.keys.join(
            table.filter(F.col(self.keys.key[0]).between(*self.span)), "left_semi"
        )

    def remove_from(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` whose key is not in this batch."""
        return self.keys.join(table, "left_anti")

    def new_to(self, table: DataFrame) -> DataFrame:
        """Return the rows of this batch whose key is not in ``table``."""
        existing_keys_df = self.select_from(table.select(self.keys.key)).distinct()
        return self.join_per_key(existing_keys_df, "left_anti")

    def join_per_key(self, lookup_df: DataFrame, how: str) -> DataFrame:
        """Join the batch to ``lookup_df``, which holds at most one narrow row per batch key."""
        return replace(self.keys, rows=lookup_df).join(self.rows, how)
