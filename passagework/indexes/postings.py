"""A persisted inverted index for keyword search, with incremental updates and MaxScore pruning.

Each update appends a segment containing the new passages, their postings bucketed by term,
tombstones for deleted passages, and a document frequency delta for each term. Scores therefore
always use exact statistics for the live passages, and earlier segments are never rewritten.

A search first scores a query's rarest terms and takes the k-th score as a lower bound. The most
frequent terms, which account for most postings, cannot reach that bound together and are skipped
(MaxScore; Turtle and Flood, 1995). Only passages that could still reach the top k with the skipped
terms are fetched and fully scored.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passagework.frames import MaterializedFrame, is_one_of, materialize, measure
from passagework.functions.text import extract_terms, terms
from passagework.functions.vectors import SCORE_SCALE
from passagework.joins import KeyedBatch, Lookup
from passagework.operators.keywords import Bm25, inverse_document_frequency
from passagework.operators.search import PASSAGE_COLUMNS, select_top_hits, row_digest
from passagework.schemas import BINARY, CHUNK_KEY, INT, LONG, STRING, struct
from passagework.session import limit_listing_parallelism
from passagework.sources.filesystem import escape_glob
from passagework.sources.versions import VersionedFolder

# Target number of term occurrences per postings bucket in a segment.
BUCKET_OCCURRENCES = 8_000_000

# Use an index lookup only if the query terms fit in this many bytes and need at most this many
# postings per term occurrence in the index. Otherwise a full scan of the passages is cheaper.
MAX_LOOKUP_BYTES = 1 << 20
MAX_POSTINGS_PER_OCCURRENCE = 3

# The lower bound is computed from at least _SEEDS_PER_HIT postings per hit. Terms are skipped while
# their combined maximum score is below _SKIPPED_SHARE of that bound. A higher fraction reads fewer
# postings but fetches more passages.
_SEEDS_PER_HIT = 4
_SKIPPED_SHARE = 0.5
# Scores within this margin may tie when ranked.
_SCORE_MARGIN = 2 / SCORE_SCALE

_LOCATION_COLUMNS = ["segment", "row"]
_TABLE_SCHEMAS = {
    "passages": struct(
        source=STRING,
        chunk_index=LONG,
        chunk_text=STRING,
        id=BINARY,
        segment=INT,
        row=LONG,
        part=INT,
    ),
    "postings": struct(
        segment=INT, row=LONG, length=INT, term=STRING, count=INT, bucket=INT
    ),
    "terms": struct(term=STRING, holders=LONG, count=INT, length=INT, bucket=INT),
    "removed": struct(segment=INT, row=LONG),
}


@dataclass(frozen=True)
class UpdateCounts:
    """The number of passages ``added`` and ``removed`` by an update."""

    added: int
    removed: int


class KeywordIndex:
    """A snapshot of the index in ``folder`` at the time it is opened; empty for a new folder.

    A passage consists of a source, a chunk index and non-null text. Duplicates are indexed once.
    """

    def __init__(self, spark: SparkSession, folder: str, ranking: Bm25 | None = None):
        self._spark = spark
        self._ranking = ranking or Bm25()
        self.versions = VersionedFolder(spark, folder)
        self._version = self.versions.current()
        self._listed: dict[tuple[str, str], DataFrame] = {}
        self._removed: Lookup | None = None
        limit_listing_parallelism(spark)

    def passages(self) -> DataFrame:
        """Return the live passages, excluding deleted ones."""
        return self._standing(self._read("passages")).select(PASSAGE_COLUMNS)

    def update(
        self, passages: DataFrame, within: KeyedBatch | None = None
    ) -> UpdateCounts:
        """Sync the index to match ``passages``, optionally only for the keys in ``within``.

        Only the changes are written, and they are committed atomically. Updates are idempotent,
        so a stream can safely replay a batch.
        """
        incoming = passages.select(PASSAGE_COLUMNS).to(
            struct(_TABLE_SCHEMAS["passages"][: len(PASSAGE_COLUMNS)])
        )
        incoming = incoming.dropna(subset="chunk_text").withColumn(
            "id", row_digest(PASSAGE_COLUMNS)
        )
        existing = self._standing(self._read("passages"))
        if within is not None:
            incoming, existing = within.select_from(incoming), within.select_from(
                existing
            )
        if not self._total("passages"):
            return self._commit(added=_measure_passages(incoming.distinct()))
        # Compare only digests to avoid shuffling the text of unchanged passages.
        sides = (
            side.select("id", F.lit(sign))
            for side, sign in ((incoming, 1), (existing, -1))
        )
        signs = reduce(DataFrame.union, sides).toDF("id", "sign").groupBy("id")
        deltas = signs.agg((F.min("sign") + F.max("sign")).alias("balance"))
        changed_ids = Lookup.of(deltas.filter("balance != 0").select("id"), ["id"])
        added = _measure_passages(changed_ids.join(incoming, "left_semi").distinct())
        return self._commit(
            added,
            _measure_passages(
                changed_ids.join(existing, "left_semi", salt=F.col("row"))
            ),
        )

    def remove(self, keys: KeyedBatch) -> UpdateCounts:
        """Delete the passages matching ``keys``, such as all passages of a report."""
        existing = self._standing(self._read("passages"))
        return self._commit(removed=_measure_passages(keys.select_from(existing)))

    def merge_segments(self) -> None:
        """Compact all segments into one and purge deleted passages. Results are unaffected."""
        if len(self._version.paths) > 1:
            existing = self._standing(self._read("passages")).select(
                *PASSAGE_COLUMNS, "id"
            )
            self._commit(added=_measure_passages(existing), keep_segments=False)

    def search(self, questions: DataFrame, k: int) -> DataFrame:
        """Return the same hits as ``Bm25.search`` over all ``passages``, even when scores tie.

        ``read_share`` is the fraction of a query's postings that were read. It is 1 when the
        queries are so numerous or unselective that the search falls back to a full scan.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        query_terms = self._needed_terms(questions, k)
        if query_terms is None:
            hits = self._ranking.search(questions, self.passages(), k)
            hits = hits.withColumn("read_share", F.lit(1.0))
        else:
            hits = self._looked_up(query_terms, k)
        return hits.select("query_id", "rank", *PASSAGE_COLUMNS, "score", "read_share")

    def _needed_terms(self, questions: DataFrame, k: int) -> DataFrame | None:
        """Return weighted query terms with a score lower bound (``floor``) and ``is_needed`` flag.

        The result is small enough to broadcast. Return ``None`` if a full scan is cheaper.
        """
        term = F.explode(terms(F.col("question"))).alias("term")
        query_terms = measure(questions.select("query_id", term))
        max_postings = MAX_POSTINGS_PER_OCCURRENCE * self._total("occurrences")
        if query_terms.bytes > MAX_LOOKUP_BYTES or not max_postings:
            return None
        is_seed = F.col("rarer_postings") < _SEEDS_PER_HIT * k
        weighted = measure(
            self._weighed(query_terms.rows), postings=_count_postings_where(is_seed)
        )
        if weighted.facts["postings"] > max_postings:
            return None
        bounds = _get_kth_score(
            self._partial_scores(weighted.rows.filter(is_seed)), k, "floor"
        )
        with_bounds = weighted.rows.join(
            F.broadcast(bounds), "query_id", "left"
        ).fillna(0.0, "floor")
        is_needed = is_seed | (
            F.col("reach") + _SCORE_MARGIN >= _SKIPPED_SHARE * F.col("floor")
        )
        flagged = with_bounds.withColumn("is_needed", is_needed)
        materialized = measure(
            flagged, postings=_count_postings_where(F.col("is_needed"))
        )
        return (
            materialized.rows
            if materialized.facts["postings"] <= max_postings
            else None
        )

    def _weighed(self, asked: DataFrame) -> DataFrame:
        """Return indexed query terms with document frequency (``holders``) and IDF (``rarity``).

        ``reach`` is an upper bound on the combined score of a term and the more frequent terms in
        its query.
        """
        term_stats = _aggregate_term_stats(self._read("terms", asked)).filter(
            "holders > 0"
        )
        idf = inverse_document_frequency(F.col("holders"), self._total("passages"))
        window = Window.partitionBy("query_id").orderBy("holders", "term")
        suffix_window = window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        return (
            term_stats.withColumn("rarity", idf)
            .join(F.broadcast(asked), "term")
            .withColumn("reach", F.sum(self._gain()).over(suffix_window))
            .withColumn(
                "rarer_postings", F.sum("holders").over(window) - F.col("holders")
            )
            .drop("count", "length")
        )

    def _partial_scores(self, asked: DataFrame) -> DataFrame:
        """Compute each matching passage's partial ``score`` from the terms in ``asked``."""
        postings = self._standing(self._read("postings", asked))
        return self._summed(postings.join(F.broadcast(asked), "term"))

    def _looked_up(self, asked: DataFrame, k: int) -> DataFrame:
        is_needed = F.col("is_needed")
        query_stats = asked.groupBy("query_id").agg(
            F.max("floor").alias("floor"),
            F.max(F.when(is_needed, 0.0).otherwise(F.col("reach"))).alias("unread"),
            (_count_postings_where(is_needed) / F.sum("holders")).alias("read_share"),
        )
        partial_scores = materialize(self._partial_scores(asked.filter(is_needed)))
        thresholds = query_stats.join(
            _get_kth_score(partial_scores, k, "kth"), "query_id", "left"
        )
        is_candidate = F.col("score") + F.col("unread") + _SCORE_MARGIN >= F.greatest(
            "floor", "kth"
        )
        candidates = partial_scores.join(F.broadcast(thresholds), "query_id").filter(
            is_candidate
        )
        # The collected set has at most one value per partition directory in the index.
        pairs = measure(
            candidates.select("query_id", *_LOCATION_COLUMNS),
            parts=F.collect_set(_part()),
        )

        stored = self._read("passages").filter(is_one_of("part", pairs.facts["parts"]))
        locations = Lookup.of(
            pairs.rows.select(_LOCATION_COLUMNS).distinct(), _LOCATION_COLUMNS
        )
        fetched = locations.join(
            stored.select(*_LOCATION_COLUMNS, *PASSAGE_COLUMNS),
            "left_semi",
            salt=F.col("row"),
        )
        texts = Lookup.of(fetched, _LOCATION_COLUMNS)
        postings = _postings(texts.rows).join(
            F.broadcast(asked.select("term")), "term", "left_semi"
        )
        candidate_terms = pairs.rows.join(F.broadcast(asked), "query_id")
        scores = self._summed(
            candidate_terms.join(postings, [*_LOCATION_COLUMNS, "term"])
        )
        hits = select_top_hits(
            texts.join(scores, salt=F.xxhash64("query_id")),
            k,
            ["query_id"],
            PASSAGE_COLUMNS,
        )
        return hits.join(
            F.broadcast(query_stats.select("query_id", "read_share")), "query_id"
        )

    def _summed(self, postings: DataFrame) -> DataFrame:
        return postings.groupBy("query_id", *_LOCATION_COLUMNS).agg(
            F.sum(self._gain()).alias("score")
        )

    def _gain(self) -> Column:
        mean_length = self._total("occurrences") / self._total("passages")
        return F.col("rarity") * self._ranking.weight(
            F.col("count"), F.col("length"), mean_length
        )

    def _commit(
        self,
        added: MaterializedFrame | None = None,
        removed: MaterializedFrame | None = None,
        keep_segments: bool = True,
    ) -> UpdateCounts:
        counts = UpdateCounts(*(side.count if side else 0 for side in (added, removed)))
        if not (added or removed):
            return counts
        base = self._version
        segment = self.versions.new_segment()
        added_tokens, removed_tokens = (
            side.facts["occurrences"] if side else 0 for side in (added, removed)
        )
        buckets = 1 + (added_tokens + removed_tokens) // BUCKET_OCCURRENCES
        tables = ["terms"]
        deltas = []
        if added:
            _assign_row_ids(added, base.number).write.partitionBy("part").parquet(
                f"{segment}/passages"
            )
            postings = _postings(self._table(segment, "passages"))
            _write_by_term(postings, buckets, f"{segment}/postings")
            tables += ["passages", "postings"]
            deltas += [
                self._table(segment, "postings").select(*postings.columns, F.lit(1))
            ]
        if removed:
            removed.rows.select(_LOCATION_COLUMNS).coalesce(
                removed.tasks
            ).write.parquet(f"{segment}/removed")
            tables += ["removed"]
            deltas += [_postings(removed.rows).select("*", F.lit(-1))]
        term_deltas = reduce(DataFrame.union, deltas).toDF(
            *_LOCATION_COLUMNS, "length", "term", "count", "holders"
        )
        _write_by_term(_aggregate_term_stats(term_deltas), buckets, f"{segment}/terms")

        paths = [segment]
        properties = {
            "passages": counts.added - counts.removed,
            "removed": counts.removed,
            "occurrences": added_tokens - removed_tokens,
            "segments": [{"buckets": buckets, "tables": tables}],
        }
        if keep_segments and self._total("passages"):
            paths = base.paths + paths
            properties = {
                name: base.properties[name] + value
                for name, value in properties.items()
            }
        self.versions.commit(base, paths, properties)
        self._version, self._removed = self.versions.current(), None
        return counts

    def _total(self, name: str) -> int:
        return self._version.properties.get(name, 0)

    def _standing(self, rows: DataFrame) -> DataFrame:
        if not self._total("removed"):
            return rows
        self._removed = self._removed or Lookup.of(
            self._read("removed"), _LOCATION_COLUMNS
        )
        return self._removed.join(rows, "left_anti", salt=F.xxhash64(*rows.columns))

    def _read(self, name: str, asked: DataFrame | None = None) -> DataFrame:
        """Read a table across all segments, optionally filtered to the small term set ``asked``."""
        hashes = (
            {}
            if asked is None
            else dict(asked.select("term", F.xxhash64("term")).collect())
        )
        tables = []
        for path, segment in zip(
            self._version.paths, self._version.properties.get("segments", [])
        ):
            if name in segment["tables"]:
                buckets = {
                    term_hash % segment["buckets"] for term_hash in hashes.values()
                }
                table = self._table(path, name)
                tables.append(
                    table
                    if asked is None
                    else table.filter(is_one_of("bucket", buckets))
                )
        rows = reduce(DataFrame.union, tables) if tables else self._nothing(name)
        return rows if asked is None else rows.filter(is_one_of("term", hashes))

    def _table(self, segment: str, name: str) -> DataFrame:
        """Read a segment's table. Segments are immutable, so files are listed only once."""
        if (segment, name) not in self._listed:
            reader = self._spark.read.schema(_TABLE_SCHEMAS[name])
            self._listed[segment, name] = reader.parquet(
                escape_glob(f"{segment}/{name}")
            )
        return self._listed[segment, name]

    def _nothing(self, name: str) -> DataFrame:
        return self._spark.createDataFrame([], _TABLE_SCHEMAS[name]).limit(0)


def _measure_passages(passages: DataFrame) -> MaterializedFrame | None:
    """Materialize passages and count their term ``occurrences``, or return ``None`` if empty."""
    materialized = measure(
        passages, occurrences=F.sum(F.size(extract_terms(F.col("chunk_text"))))
    )
    return materialized if materialized.count else None


def _assign_row_ids(passages: MaterializedFrame, segment: int) -> DataFrame:
    """Sort passages by key and assign each a unique (``segment``, ``row``) location."""
    sort_keys = [*CHUNK_KEY, "id"]
    ordered = passages.rows.repartitionByRange(
        passages.tasks, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    location_columns = {
        "segment": F.lit(segment),
        "row": F.monotonically_increasing_id(),
    }
    return ordered.withColumns(location_columns).withColumn("part", _part())


def _part() -> Column:
    """Extract the Spark partition ID from ``row``. It determines the passage's output partition."""
    return F.shiftright("row", 33).cast("int")


def _postings(passages: DataFrame) -> DataFrame:
    """Compute each passage's length and term counts by run-length encoding its sorted terms."""
    sorted_terms = F.col("ordered")
    boundaries = F.col("borders")

    def is_boundary(position: Column) -> Column:
        return ~F.get(sorted_terms, position).eqNullSafe(
            F.get(sorted_terms, position - 1)
        )

    def encode_run(start: Column, run_index: Column) -> Column:
        count = F.get(boundaries, run_index + 1) - start
        return F.struct(F.get(sorted_terms, start).alias("term"), count.alias("count"))

    return (
        passages.withColumn("ordered", F.sort_array(extract_terms(F.col("chunk_text"))))
        .withColumn("length", F.size(sorted_terms))
        .withColumn("borders", F.filter(F.sequence(F.lit(0), "length"), is_boundary))
        .select(
            *_LOCATION_COLUMNS, "length", F.inline(F.transform(boundaries, encode_run))
        )
        .filter(F.col("term").isNotNull())
    )


def _aggregate_term_stats(rows: DataFrame) -> DataFrame:
    """Sum ``holders`` per term, with the max ``count`` and min ``length`` that bound its score."""
    bounds = F.max("count").alias("count"), F.min("length").alias("length")
    return rows.groupBy("term").agg(F.sum("holders").alias("holders"), *bounds)


def _write_by_term(rows: DataFrame, buckets: int, path: str) -> None:
    """Write sorted rows partitioned by term bucket, splitting skewed buckets across files."""
    bucketed = rows.withColumn("bucket", F.pmod(F.xxhash64("term"), F.lit(buckets)))
    ordered = bucketed.hint("rebalance", "bucket").sortWithinPartitions(
        "bucket", "term"
    )
    ordered.write.partitionBy("bucket").parquet(path)


def _count_postings_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("holders"))), F.lit(0))


def _get_kth_score(scores: DataFrame, k: int, name: str) -> DataFrame:
    """Return the k-th highest score for each query with at least ``k`` hits."""
    kth_hits = select_top_hits(scores, k, ["query_id"], _LOCATION_COLUMNS).filter(
        F.col("rank") == k
    )
    return kth_hits.select("query_id", F.col("score").alias(name))
