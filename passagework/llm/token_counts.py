"""Incrementally maintained token totals by source, language and tokenizer version.

A journal records each inserted count with sign +1 and each retracted count with sign -1. A batch
reads only the journal rows for its own documents and adds its net delta to the totals, so the
corpus is never recounted. A single manifest records the new journal segment, the new totals and
the batch id, which makes commits atomic and idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from passagework.joins import KeyedBatch
from passagework.llm.byte_bpe import ByteBpe
from passagework.llm.corpus import save
from passagework.sources.filesystem import escape_glob
from passagework.sources.versions import Version, VersionedFolder
from passagework.streaming.batches import MicroBatch, Schedule, start

GROUP = ["source", "lang", "tokenizer"]

_COUNT_COLUMNS = ["doc_id", *GROUP, "n_tokens"]
_GROUP_FIELDS = "source string, lang string, tokenizer string"
_JOURNAL_SCHEMA = f"doc_id long, {_GROUP_FIELDS}, n_tokens long, sign long"
_TOTALS_SCHEMA = f"{_GROUP_FIELDS}, n_documents long, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer: ByteBpe, *extra_columns: str) -> DataFrame:
    """Return ``doc_id``, ``GROUP``, ``n_tokens`` and ``extra_columns``. Null text counts as empty."""
    version = F.lit(tokenizer.version)
    n_tokens = tokenizer.count(F.col("text"))
    return docs.select(
        "doc_id", "source", "lang", version, n_tokens, *extra_columns
    ).toDF(*_COUNT_COLUMNS, *extra_columns)


class TokenRollup:
    """Token totals and their journal, stored in ``folder``. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.versions = VersionedFolder(spark, folder)

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` for each non-empty ``GROUP``."""
        return self._totals(self.versions.current())

    def counts(self) -> DataFrame:
        """Return the current per-document counts, with the same columns as ``count_tokens``."""
        current_df = _compact_journal(self._journal(self.versions.current()))
        return current_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "sign"))
        ).select(_COUNT_COLUMNS)

    def commit(
        self,
        batch_id: int,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
        feed: str | None = None,
    ) -> bool:
        """Apply a batch and return True, or return False if ``feed`` already committed this id.

        Deletes are applied first: each ``doc_id`` in ``deleted`` is removed for all tokenizers, and
        unknown ids are ignored. ``counts`` is then upserted by document and tokenizer, updating the
        count, source and language. For duplicate keys, the largest count is kept. A null count is
        treated as zero, and a null source, language or tokenizer is a valid grouping key. Rows with
        a null id are appended and cannot be retracted. Extra columns are ignored, and an empty
        batch leaves the data unchanged but is still recorded as committed.
        """
        base = self.versions.current()
        property_key = f"batches of {feed}" if feed else "batches"
        committed_ranges = base.properties.get(property_key, [])
        if any(first <= batch_id <= last for first, last in committed_ranges):
            return False
        empty_df = self._read([], _JOURNAL_SCHEMA)
        upserts = empty_df if counts is None else save(_to_journal_rows(counts)).rows
        deleted = (empty_df if deleted is None else deleted).select(
            F.col("doc_id").cast("long")
        )
        changes = _compact_journal(
            upserts.union(self._taken_back(base, upserts, deleted))
        )

        journal_path = self.versions.new_segment()
        totals_path = self.versions.new_segment()
        _write_journal(changes, journal_path)
        deltas = self._read([journal_path], _JOURNAL_SCHEMA).select(
            *GROUP, "sign", F.expr("sign * n_tokens")
        )
        sums = (F.sum(name).alias(name) for name in ("n_documents", "n_tokens"))
        updated_totals = self._totals(base).union(deltas).groupBy(GROUP).agg(*sums)
        updated_totals.filter("n_documents > 0").write.parquet(totals_path)
        paths = [totals_path, *base.paths[1:], journal_path]
        self.versions.commit(
            base, paths, {property_key: _add_to_ranges(committed_ranges, batch_id)}
        )
        return True

    def follow(
        self, changes: DataFrame, tokenizer: ByteBpe, config: Schedule
    ) -> StreamingQuery:
        """Commit each micro-batch of a change feed and periodically ``compact`` the journal.

        ``changes`` contains documents with ``is_deleted`` and ``change_id``, and must arrive in
        ascending ``change_id`` order. Only the latest change per document in a batch is applied,
        with deletes winning ties. A null ``is_deleted`` is false; a null ``change_id`` sorts first.
        """

        def process_batch(batch: MicroBatch) -> None:
            counts = count_tokens(batch.rows, tokenizer, "change_id", "is_deleted")
            latest_df = _get_latest_changes(
                save(counts.fillna(False, "is_deleted")).rows
            )
            upserts = latest_df.filter("NOT is_deleted")
            deleted = latest_df.filter("is_deleted")
            self.commit(batch.number, upserts, deleted, batch.stream_id)
            if config.tidies_after(batch.number):
                self.compact()

        return start(changes, process_batch, config, [])

    def compact(self) -> None:
        """Rewrite the journal as a single segment, dropping rows that net to zero."""
        base = self.versions.committed()
        journal_path = self.versions.new_segment()
        _write_journal(_compact_journal(self._journal(base)), journal_path)
        self.versions.commit(base, [base.paths[0], journal_path], {})

    def _taken_back(
        self, base: Version, upserts: DataFrame, deleted: DataFrame
    ) -> DataFrame:
        """Return retractions: the current counts that the batch deletes or updates, sign negated."""
        if not base.paths:
            return self._journal(base)
        upsert_keys = upserts.select("doc_id", "tokenizer", F.lit(False)).toDF(
            "doc_id", "only", "all"
        )
        affected_keys = upsert_keys.union(
            deleted.select("doc_id", F.lit(None), F.lit(True)).distinct()
        )
        batch = KeyedBatch.of(
            affected_keys.filter(F.col("doc_id").isNotNull()), ["doc_id"]
        )
        current_df = _compact_journal(batch.select_from(self._journal(base)))
        join_condition = F.expr("doc_id = named AND (all OR only <=> tokenizer)")
        matched_df = current_df.join(
            batch.rows.withColumnRenamed("doc_id", "named"), join_condition, "semi"
        )
        return matched_df.withColumn("sign", -F.col("sign"))

    def _totals(self, version: Version) -> DataFrame:
        return self._read(version.paths[:1], _TOTALS_SCHEMA)

    def _journal(self, version: Version) -> DataFrame:
        return self._read(version.paths[1:], _JOURNAL_SCHEMA)

    def _read(self, paths: list[str], schema: str) -> DataFrame:
        if not paths:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.schema(schema).parquet(*map(escape_glob, paths))


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each document, plus all changes with a null id."""
    change = F.struct("change_id", "is_deleted", "n_tokens", *GROUP)
    latest_df = (
        changes.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.max(change).alias("last"))
    )
    return latest_df.select("doc_id", "last.*").unionByName(
        changes.filter("doc_id IS NULL")
    )


def _to_journal_rows(counts: DataFrame) -> DataFrame:
    """Convert ``counts`` to journal rows. Identical null-id rows merge, with their count as sign."""
    source, lang, tokenizer = (F.col(name).cast("string").alias(name) for name in GROUP)
    n_tokens = F.coalesce(F.col("n_tokens").cast("long"), F.lit(0)).alias("n_tokens")
    doc_id = F.col("doc_id").cast("long")
    entry = F.struct(n_tokens, source, lang)
    return (
        counts.groupBy(
            doc_id.alias("doc_id"), tokenizer, F.when(doc_id.isNull(), entry)
        )
        .agg(F.max(entry).alias("entry"), F.count_if(doc_id.isNull()).alias("copies"))
        .select(
            "doc_id",
            "tokenizer",
            "entry.*",
            F.greatest("copies", F.lit(1)).alias("sign"),
        )
        .select(*_COUNT_COLUMNS, "sign")
    )


def _compact_journal(journal: DataFrame) -> DataFrame:
    return (
        journal.groupBy(_COUNT_COLUMNS)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )


def _write_journal(df: DataFrame, path: str) -> None:
    """Write rows sorted by ``doc_id`` so that later batches can skip files outside their id range."""
    df.repartitionByRange("doc_id").sortWithinPartitions("doc_id").write.parquet(path)


def _add_to_ranges(ranges: list[list[int]], batch_id: int) -> list[list[int]]:
    """Add ``batch_id`` to sorted inclusive ranges, merging adjacent ranges to save space."""
    merged = []
    for first, last in sorted([*ranges, [batch_id, batch_id]]):
        if merged and merged[-1][1] + 1 == first:
            merged[-1][1] = last
        else:
            merged.append([first, last])
    return merged
