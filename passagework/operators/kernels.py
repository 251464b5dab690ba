"""Per-task kernels that score a block of queries against a block of stored rows."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from passagework import linalg
from passagework.functions.vectors import SCORE_SCALE
from passagework.operators.blocks import Block

# Queries per rescoring batch, and the minimum sizes at which float32 screening pays off.
_RESCORE_BATCH_SIZE = 16
_MIN_SCREENED_QUESTIONS = 128
_MIN_SCREENED_ROWS_PER_HIT = 200


@dataclass(frozen=True)
class TopKKernel:
    """Select the top ``k`` rows of a block per query, returning ``keys``, ``payload`` and score.

    Ties are broken by the payload columns. If ``one_per`` is set, rows are deduplicated on that
    column, keeping the best match.
    """

    k: int
    keys: list[str]
    payload: list[str]
    one_per: str | None = None

    def __call__(self, asked: Block, stored: Block) -> pa.Table:
        sort_keys = [(name, "ascending") for name in self.payload]
        tie_order = pc.sort_indices(
            stored.rows, sort_keys, null_placement="at_start"
        ).to_numpy()
        tie_rank = np.argsort(tie_order)
        num_rows = len(stored)
        labels = _factorize(stored.rows[self.one_per]) if self.one_per else None

        vectors, inverse_indices = asked.distinct
        hit_indices, scores = [], []
        for queries, candidates in self._contenders(vectors, stored.vectors, labels):
            cosines = linalg.cosines(queries, stored.vectors[candidates])
            # Pack the score and the tie-break rank into a single integer sort key.
            cost = (
                tie_rank[candidates]
                - np.rint(cosines * SCORE_SCALE).astype(np.int64) * num_rows
            )
            lowest_costs = self._lowest(
                cost, None if labels is None else labels[candidates]
            )
            hit_indices.append(tie_order[lowest_costs % num_rows])
            columns = np.searchsorted(np.arange(num_rows)[candidates], hit_indices[-1])
            scores.append(np.take_along_axis(cosines, columns, axis=1))

        hit_indices, scores = (
            np.vstack(parts)[inverse_indices] for parts in (hit_indices, scores)
        )
        query_keys = asked.rows.select(self.keys).take(
            np.arange(len(asked)).repeat(hit_indices.shape[1])
        )
        matches = stored.rows.select(self.payload).take(hit_indices.ravel())
        names = [*self.keys, *self.payload, "score"]
        return pa.table([*query_keys.columns, *matches.columns, scores.ravel()], names)

    def merge(self, hits: pa.Table) -> pa.Table:
        """Merge hits from multiple blocks, keeping the top ``k`` per query."""
        order, ranking = self._ranked(hits)
        return hits.take(order[_positions_within_groups(ranking, 1) < self.k])

    def _ranked(self, hits: pa.Table) -> tuple[np.ndarray, pa.Table]:
        """Return the sorted indices of eligible hits and their sort keys (query, cost, payload)."""
        cost = -np.rint(hits["score"].to_numpy() * SCORE_SCALE).astype(np.int64)
        ranking = pa.table({"question": _group_labels(hits, self.keys), "cost": cost})
        for i, name in enumerate(self.payload):
            ranking = ranking.append_column(f"tie_{i}", hits[name])
        sort_keys = [(name, "ascending") for name in ranking.column_names]
        order = pc.sort_indices(
            ranking, sort_keys, null_placement="at_start"
        ).to_numpy()
        if self.one_per:
            dedup_labels = _group_labels(hits, [*self.keys, self.one_per])[order]
            order = order[np.sort(np.unique(dedup_labels, return_index=True)[1])]
        return order, ranking.take(order)

    def _contenders(
        self, queries: np.ndarray, stored: np.ndarray, labels: np.ndarray | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray | slice]]:
        """Yield batches of queries, each with the candidate rows for their top ``k``.

        Large blocks are screened in float32, which is twice as fast. The margin covers the
        worst-case rounding error, so screening never drops a true hit.
        """
        blocks = linalg.iter_row_blocks(len(queries), len(stored))
        too_few_rows = len(stored) < self.k * _MIN_SCREENED_ROWS_PER_HIT
        if too_few_rows or len(queries) < _MIN_SCREENED_QUESTIONS:
            yield from ((queries[block], slice(None)) for block in blocks)
            return
        margin = (stored.shape[1] + 4) * np.finfo(np.float32).eps
        negated_vectors = -linalg.unit_rows(stored).astype(np.float32)
        for block in blocks:
            cost = (
                linalg.unit_rows(queries[block]).astype(np.float32) @ negated_vectors.T
            )
            is_candidate = (
                cost <= self._lowest(cost, labels).max(axis=1, keepdims=True) + margin
            )
            for start in range(0, len(is_candidate), _RESCORE_BATCH_SIZE):
                batch = slice(start, start + _RESCORE_BATCH_SIZE)
                yield queries[block][batch], np.flatnonzero(
                    is_candidate[batch].any(axis=0)
                )

    def _lowest(self, cost: np.ndarray, labels: np.ndarray | None) -> np.ndarray:
        """Return the ``k`` lowest costs in each row, unsorted, with at most one per label."""
        if labels is not None:
            _, order, starts = linalg.runs(labels)
            cost = np.minimum.reduceat(cost[:, order], starts, axis=1)
        k = min(self.k, cost.shape[1])
        return np.partition(cost, k - 1, axis=1)[:, :k]


class TopKWithTiesKernel(TopKKernel):
    """A ``TopKKernel`` whose last payload column is a hash of wide columns that are fetched later.

    The hash cannot break ties, so rows tied with the k-th on all other columns are also kept. At
    most ``k`` duplicates of any one row are kept.
    """

    def __call__(self, asked: Block, stored: Block) -> pa.Table:
        tie_groups = _group_labels(stored.rows, self.payload[:-1])
        _, unique_indices = np.unique(
            _group_labels(stored.rows, self.payload), return_index=True
        )
        max_tied = np.bincount(tie_groups)[
            np.bincount(tie_groups[unique_indices]) > 1
        ].max(initial=1)
        kernel = TopKKernel(
            self.k + max_tied - 1, self.keys, self.payload, self.one_per
        )
        if max_tied == 1:
            return kernel(asked, stored)
        blocks = (
            np.arange(len(asked))[block]
            for block in linalg.iter_row_blocks(len(asked), 8 * kernel.k)
        )
        return pa.concat_tables(
            self.merge(kernel(asked.take(block), stored)) for block in blocks
        )

    def merge(self, hits: pa.Table) -> pa.Table:
        order, ranking = self._ranked(hits)
        rank, tie_rank, duplicate_rank = (
            _positions_within_groups(ranking, n) for n in (1, -1, None)
        )
        return hits.take(order[(rank - tie_rank < self.k) & (duplicate_rank < self.k)])


@dataclass(frozen=True)
class ThresholdKernel:
    """Return ``keys``, ``payload`` and score for every pair scoring at least ``min_score``."""

    min_score: float
    keys: list[str]
    payload: list[str]

    def __call__(self, asked: Block, stored: Block) -> pa.Table:
        cosines = linalg.cosines(asked.vectors, stored.vectors)
        threshold = round(self.min_score * SCORE_SCALE)
        query_indices, hit_indices = np.nonzero(
            np.rint(cosines * SCORE_SCALE) >= threshold
        )
        query_keys = asked.rows.select(self.keys).take(query_indices)
        matches = stored.rows.select(self.payload).take(hit_indices)
        names = [*self.keys, *self.payload, "score"]
        return pa.table(
            [
                *query_keys.columns,
                *matches.columns,
                cosines[query_indices, hit_indices],
            ],
            names,
        )


@dataclass(frozen=True)
class HistogramKernel:
    """Compute a score histogram per query, returning its ``keys`` and the row count per bucket."""

    keys: list[str]
    buckets_per_unit: int

    def __call__(self, asked: Block, stored: Block) -> pa.Table:
        per_unit = self.buckets_per_unit
        vectors, inverse_indices = asked.distinct
        histograms = []
        for block in linalg.iter_row_blocks(len(vectors), len(stored)):
            cosines = linalg.cosines(vectors[block], stored.vectors)
            buckets = np.floor(np.rint(cosines * per_unit * SCORE_SCALE) / SCORE_SCALE)
            bins = np.minimum(buckets, per_unit - 1).astype(np.intp) + per_unit
            histograms += [np.bincount(row, minlength=2 * per_unit) for row in bins]
        counts = np.array(histograms)[inverse_indices]
        query_indices, bin_indices = counts.nonzero()
        query_keys = asked.rows.select(self.keys).take(query_indices)
        columns = [
            *query_keys.columns,
            (bin_indices - per_unit).astype(np.int32),
            counts[query_indices, bin_indices],
        ]
        return pa.table(columns, [*self.keys, "bucket", "chunk_count"])

    def merge(self, counts: pa.Table) -> pa.Table:
        """Sum the bucket counts from multiple blocks."""
        groups = _group_labels(counts, [*self.keys, "bucket"])
        totals = np.bincount(groups, counts["chunk_count"].to_numpy()).astype(np.int64)
        distinct = counts.drop_columns("chunk_count").take(
            np.unique(groups, return_index=True)[1]
        )
        return distinct.append_column("chunk_count", pa.array(totals))


def _positions_within_groups(table: pa.Table, num_columns: int | None) -> np.ndarray:
    """Number sorted rows from 0 within each group, keyed by the first ``num_columns`` columns."""
    groups = _group_labels(table, table.column_names[:num_columns])
    return np.arange(len(table)) - np.unique(groups, return_index=True)[1][groups]


def _group_labels(table: pa.Table, key_cols: list[str]) -> np.ndarray:
    """Return a dense, zero-based group label for each row, grouping by ``key_cols``."""
    groups = np.zeros(len(table), np.int64)
    for name in key_cols:
        groups = np.unique(groups << 32 | _factorize(table[name]), return_inverse=True)[
            1
        ]
    return groups


def _factorize(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().dictionary_encode("encode").indices.to_numpy()
