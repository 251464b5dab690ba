"""Voronoi partitioning by Jaccard distance for the sets within a single task.

Each set is assigned to its nearest pivot. By the triangle inequality, it can only link to a set in
another region if that region's pivot is at most twice the radius further away. It is then
replicated to that region, in one direction only (Jacox and Samet, 2008; Das Sarma et al., 2014).

Each set has a bitmask with two flags per split: ``GUEST`` if it is a replica, and ``LINKED`` if it
is linked to the pivot. Pairs that share a set bit can be skipped, because they are either compared
in another region or already connected.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from passagework.linalg import iter_row_blocks
from passagework.llm.arrays import (
    flatten_lists,
    list_lengths,
    mix_hash,
    lengths_to_offsets,
    concat_ranges,
    runs,
)

NUM_PIVOTS = 8
LINKED, GUEST = 1, 2

# A region that retains more than this fraction of its parent is not worth splitting again.
MAX_SHARE = 0.75

_LEAF_SETS = 16
_TOLERANCE = 1e-9


class MetricSpace:
    """Sets (``doc``, ``size``, ``tokens``, ``weights``), linked at or above ``similarity``."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, similarity: Fraction):
        self.docs = np.asarray(rows["doc"])
        self._sizes = np.asarray(rows["size"])
        self._similarity = similarity
        self._window = 2 * float(1 - similarity) + _TOLERANCE
        self._lengths = list_lengths(rows["tokens"])
        self._weights = flatten_lists(rows["weights"])
        self._starts = lengths_to_offsets(self._lengths)
        vocabulary, self._tokens = np.unique(
            flatten_lists(rows["tokens"]), return_inverse=True
        )
        self._is_held = np.zeros(len(vocabulary), bool)

    def compare(self, query: int, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return distances from ``query`` to ``targets``, and a link mask using exact integer math."""
        query_tokens = self._tokens[self._starts[query] : self._starts[query + 1]]
        lengths = self._lengths[targets]
        entries = concat_ranges(self._starts[targets], lengths)
        self._is_held[query_tokens] = True
        shared_weights = self._weights[entries] * self._is_held[self._tokens[entries]]
        self._is_held[query_tokens] = False
        overlap = np.add.reduceat(shared_weights, lengths_to_offsets(lengths)[:-1])
        union = self._sizes[query] + self._sizes[targets] - overlap
        is_link = (
            overlap * self._similarity.denominator >= union * self._similarity.numerator
        )
        return 1 - overlap / union, is_link

    def split(
        self, members: np.ndarray, parent_flags: np.ndarray, candidates: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Partition ``members`` into regions, yielding each region's pivot, members and flags.

        A candidate pivot within twice the radius of an earlier pivot is skipped, since their
        regions would only replicate each other.
        """
        pivots = []
        while len(candidates):
            pivots.append(candidates[0])
            candidates = candidates[
                self.compare(candidates[0], candidates)[0] > self._window
            ]
        distances, is_link = map(
            np.array, zip(*(self.compare(p, members) for p in pivots))
        )
        tie_break = (
            mix_hash(
                mix_hash(self.docs[pivots])[:, None] + mix_hash(self.docs[members])
            )
            * 2.0**-104
        )
        nearest_pivot = np.argmin(distances + tie_break, axis=0)
        min_distance = distances.min(axis=0)
        for index, pivot in enumerate(pivots):
            is_replica = (nearest_pivot < index) & (
                distances[index] - min_distance <= self._window
            )
            in_region = is_replica | (nearest_pivot == index)
            flags = parent_flags << 2 | GUEST * is_replica | LINKED * is_link[index]
            yield pivot, members[in_region], flags[in_region]

    def connect(self, initial_flags: np.ndarray) -> np.ndarray:
        """Return each set's connected component root, splitting regions while that reduces work."""
        roots = np.arange(len(self.docs))

        def merge_components(node: int, neighbours: np.ndarray) -> None:
            should_merge = np.zeros(len(roots), bool)
            should_merge[roots[neighbours]] = True
            roots[should_merge[roots]] = roots[node]

        def join_brute_force(members: np.ndarray) -> None:
            is_link = np.triu(self._links_among(members), 1)
            for i in np.flatnonzero(is_link.any(axis=1)):
                if (roots[members[is_link[i]]] != roots[members[i]]).any():
                    merge_components(members[i], members[is_link[i]])

        pending = [(roots.copy(), initial_flags)]
        while pending:
            parent, parent_flags = pending.pop()
            candidates, regions = parent[:: -(-len(parent) // NUM_PIVOTS)], []
            for pivot, members, flags in self.split(parent, parent_flags, candidates):
                merge_components(pivot, members[flags & LINKED != 0])
                if len(members) > 1 and not np.bitwise_and.reduce(flags):
                    regions.append((members, flags))
            # Heavily overlapping regions can contain more pairs in total than their parent.
            if (
                sum(len(members) ** 2 for members, _ in regions)
                > MAX_SHARE * len(parent) ** 2
            ):
                join_brute_force(parent)
                continue
            for members, flags in regions:
                if len(members) > _LEAF_SETS:
                    pending.append((members, flags))
                else:
                    join_brute_force(members)
        return roots

    def _links_among(self, members: np.ndarray) -> np.ndarray:
        """Compute a leaf region's adjacency matrix using matrix products over shared tokens."""
        entries = concat_ranges(self._starts[members], self._lengths[members])
        member_idx = np.repeat(np.arange(len(members)), self._lengths[members])
        order = np.argsort(self._tokens[entries])
        starts, doc_freqs = runs(self._tokens[entries[order]])
        starts = starts[doc_freqs > 1]
        doc_freqs = doc_freqs[doc_freqs > 1]
        overlap = np.zeros((len(members), len(members)), np.int64)
        for block in iter_row_blocks(len(starts), 4 * len(members)):
            shared_idx = order[concat_ranges(starts[block], doc_freqs[block])]
            weights = np.zeros((len(members), len(starts[block])))
            token_idx = np.arange(weights.shape[1]).repeat(doc_freqs[block])
            weights[member_idx[shared_idx], token_idx] = self._weights[
                entries[shared_idx]
            ]
            overlap += (weights @ np.sign(weights).T).astype(np.int64)
        union = self._sizes[members, None] + self._sizes[members] - overlap
        return (
            overlap * self._similarity.denominator >= union * self._similarity.numerator
        )
