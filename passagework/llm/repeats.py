"""Find text spans whose fingerprints occur more than once in a corpus.

Tasks emit fingerprints, one shuffle co-locates equal ones, and a second groups the duplicate spans
by document. Each task resolves its local duplicates map-side and emits each fingerprint only once,
so even a passage shared by a third of all documents does not cause bucket skew.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from passagework.frames import MaterializedFrame
from passagework.llm import arrays
from passagework.llm.arrays import (
    assign_buckets,
    pack_by_bucket,
    flatten_lists,
    list_lengths,
    to_list_array,
    mix_hash,
    runs,
)
from passagework.llm.corpus import choose_group_count, group_by_bucket, save
from passagework.llm.texts import to_struct_array

_BOUNDS_SCHEMA = "doc long, bounds array<int>"
_SPANS_SCHEMA = "bucket long, doc array<long>, start array<int>, length array<int>"
CANDIDATE_SPANS_SCHEMA = f"{_SPANS_SCHEMA}, fingerprint array<long>, is_settled boolean"
SPAN_LIST_TYPE = "array<struct<start: int, end: int>>"


class Spans(NamedTuple):
    """Document spans stored as parallel arrays."""

    doc: np.ndarray
    start: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Spans":
        return cls(*(flatten_lists(table[name]) for name in cls._fields))

    def take(self, selection: np.ndarray) -> "Spans":
        return Spans(*(values[selection] for values in self))

    def merged(self) -> "Spans":
        """Merge overlapping or adjacent spans, grouped by document and sorted by start."""
        docs = pa.array(self.doc).dictionary_encode()
        starts = (np.asarray(docs.indices, np.int64) << 32) + self.start
        starts, ends = np.sort(starts), np.sort(starts + self.length)
        is_gap = np.ones(len(starts) + 1, bool)
        is_gap[1:-1] = starts[1:] > ends[:-1]
        starts = starts[is_gap[:-1]]
        ends = ends[is_gap[1:]]
        return Spans(
            np.asarray(docs.dictionary)[starts >> 32],
            starts & 0xFFFFFFFF,
            ends - starts,
        )

    def rows(self, bucket: np.ndarray, **extra_cols: np.ndarray) -> pa.RecordBatch:
        start = self.start.astype(np.int32)
        length = self.length.astype(np.int32)
        return pack_by_bucket(
            bucket, doc=self.doc, start=start, length=length, **extra_cols
        )


class Occurrences(NamedTuple):
    """Spans with two content hashes: ``route`` for bucketing, ``fingerprint`` for comparison."""

    route: np.ndarray
    fingerprint: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    length: np.ndarray

    @classmethod
    def to_screen(cls, hashes: np.ndarray, spans: Spans) -> "Occurrences":
        """Use 32-bit fingerprints: no false negatives, but one false positive per 7,000 spans."""
        return cls(hashes, hashes & 0xFFFFFFFF, *spans)


@dataclass(frozen=True)
class RepeatSearch:
    """Duplicate span search. ``spare_first`` exempts the first occurrence by document and start."""

    buckets: int
    spare_first: bool

    @classmethod
    def sized(
        cls, df: DataFrame, n_occurrences: int, spare_first: bool = False
    ) -> "RepeatSearch":
        return cls(
            choose_group_count(df, n_occurrences, arrays.BUCKET_RECORDS), spare_first
        )

    def submit(self, occurrences: Iterable[Occurrences]) -> Iterator[pa.RecordBatch]:
        """Yield ``CANDIDATE_SPANS_SCHEMA`` rows for occurrences to compare. Runs in a task."""
        for routing_hash, fingerprint, *span_fields in arrays.coalesce_chunks(
            occurrences
        ):
            spans = Spans(*span_fields)
            bucket = assign_buckets(routing_hash, self.buckets)
            is_first, is_duplicate = self._compare(
                fingerprint + (bucket.astype(np.uint64) << 32), spans
            )
            batch = spans.take(is_first).rows(
                bucket[is_first], fingerprint=fingerprint[is_first]
            )
            yield arrays.with_constant_column(batch, "is_settled", False)
            yield self.settle(spans.take(is_duplicate))

    def settle(self, spans: Spans) -> pa.RecordBatch:
        """Return ``CANDIDATE_SPANS_SCHEMA`` rows for known duplicate spans. Runs in a task."""
        spans = spans.merged()
        batch = spans.rows(self._home(spans), fingerprint=np.zeros_like(spans.doc))
        return arrays.with_constant_column(batch, "is_settled", True)

    def repeats(self, candidates: DataFrame) -> MaterializedFrame:
        """Return ``doc`` and its merged duplicate spans as ``bounds``: [start, end, start, ...]."""

        def find_duplicates(table: pa.Table) -> pa.Table:
            is_confirmed = np.asarray(table["is_settled"])
            confirmed = Spans.of(table.filter(is_confirmed))
            pending = table.filter(~is_confirmed)
            spans = Spans.of(pending)
            spans = spans.take(
                self._compare(flatten_lists(pending["fingerprint"]), spans)[1]
            )
            spans = Spans(*map(np.concatenate, zip(confirmed, spans))).merged()
            return pa.table(spans.rows(self._home(spans)))

        def collect_bounds(table: pa.Table) -> pa.Table:
            doc, start, length = Spans.of(table).merged()
            doc_starts, counts = runs(doc)
            bounds = np.column_stack([start, start + length]).ravel().astype(np.int32)
            return pa.table(
                {"doc": doc[doc_starts], "bounds": to_list_array(bounds, 2 * counts)}
            )

        duplicates = group_by_bucket(candidates, self.buckets).applyInArrow(
            find_duplicates, _SPANS_SCHEMA
        )
        return save(
            duplicates.groupBy("bucket").applyInArrow(collect_bounds, _BOUNDS_SCHEMA)
        )

    def _home(self, spans: Spans) -> np.ndarray:
        return assign_buckets(mix_hash(spans.doc), self.buckets)

    def _compare(
        self, fingerprints: np.ndarray, spans: Spans
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks for the first occurrence of each fingerprint and for the duplicates."""
        order = np.argsort(fingerprints)
        _, sizes = runs(fingerprints[order])
        shared_idx, sizes = order[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]
        group_starts = arrays.lengths_to_offsets(sizes)[:-1]

        def is_group_min(values: np.ndarray, mask: np.ndarray | bool) -> np.ndarray:
            values = np.where(mask, values, np.iinfo(values.dtype).max)
            return mask & (
                values == np.repeat(np.minimum.reduceat(values, group_starts), sizes)
            )

        is_earliest = is_group_min(
            spans.start[shared_idx], is_group_min(spans.doc[shared_idx], True)
        )
        is_first = np.ones(len(order), bool)
        is_duplicate = np.zeros(len(order), bool)
        is_first[shared_idx] = is_group_min(shared_idx, is_earliest)
        is_duplicate[shared_idx] = ~is_earliest if self.spare_first else True
        return is_first, is_duplicate


def to_global_bounds(bounds: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Flatten ``bounds`` into one array, shifting each value by its document's offset."""
    return flatten_lists(bounds) + np.repeat(offsets[:-1], list_lengths(bounds))


def describe_removal(bounds: pa.ListArray) -> dict[str, pa.Array | np.ndarray]:
    """Compute ``n_removed`` and ``removed_spans`` for each document."""
    starts, ends = flatten_lists(bounds).reshape(-1, 2).T
    counts = list_lengths(bounds) // 2
    return {
        "n_removed": np.diff(
            arrays.lengths_to_offsets(ends - starts)[arrays.lengths_to_offsets(counts)]
        ),
        "removed_spans": to_list_array(to_struct_array(start=starts, end=ends), counts),
    }
