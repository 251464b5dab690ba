"""Exact nearest-centre search with triangle-inequality pruning.

The ``n`` centres are partitioned into about ``sqrt(n)`` branches. A centre at angle ``a`` from its
branch's pivot is at least ``b - a`` from a query at angle ``b`` from that pivot. After searching a
query's nearest branch, this bound prunes the inner centres of other branches, and usually entire
branches. If the centres are not clustered, nothing is pruned and the only overhead is the pivots.
"""

import math
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

from passagework import linalg

# Cosines are compared to 12 decimal places, and angles have a tolerance for rounding error.
_QUANTIZATION_SCALE = 1e12
_ANGLE_MARGIN = 1e-5
# This limit ensures that a quantised cosine and a centre index fit in one 64-bit integer.
MAX_CENTRES = 1 << 20


class NearestCentres(NamedTuple):
    """Per-query nearest centre IDs, cosine similarities, and number of dot products computed."""

    numbers: np.ndarray
    cosines: np.ndarray
    products: np.ndarray


class CentreTree:
    """Search index over unit ``vectors``, with consecutive IDs starting at ``first``."""

    def __init__(self, first: int, vectors: np.ndarray):
        self.first, self.vectors = first, vectors
        self._pivots = _pivots(vectors, math.isqrt(len(vectors)))
        angles = linalg.cosines_to_angles(vectors @ self._pivots.T)
        descending_order = np.argsort(-angles.min(axis=1), kind="stable")
        branch_ids = angles.argmin(axis=1)[descending_order]
        self._members = [
            descending_order[branch_ids == branch_id]
            for branch_id in range(len(self._pivots))
        ]
        self._angles = [
            angles[members, branch_id]
            for branch_id, members in enumerate(self._members)
        ]

    def nearest(
        self, unit_vectors: np.ndarray, count: int = 1, floors: ArrayLike = -1.0
    ) -> NearestCentres:
        """Return each query's top ``count`` centres by descending cosine, with ties by lowest ID.

        Centres with a cosine below the query's threshold in ``floors`` may be pruned.
        """
        num_centres = len(self.vectors)
        count = min(count, len(self.vectors))
        floors = np.broadcast_to(floors, len(unit_vectors))
        sort_keys = np.empty((len(unit_vectors), count), np.int64)
        product_counts = np.empty(len(unit_vectors), np.int64)
        for row_slice in linalg.iter_row_blocks(
            len(unit_vectors), count + max(map(len, self._members))
        ):
            sort_keys[row_slice], product_counts[row_slice] = self._search(
                unit_vectors[row_slice], count, floors[row_slice]
            )
        sort_keys.sort(axis=1)
        centre_ids = (self.first + sort_keys % num_centres).astype(np.int32)
        return NearestCentres(
            centre_ids,
            -(sort_keys // num_centres) / _QUANTIZATION_SCALE,
            product_counts,
        )

    def _search(
        self, unit_vectors: np.ndarray, count: int, floors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        num_centres = len(self.vectors)
        pivot_angles = linalg.cosines_to_angles(unit_vectors @ self._pivots.T)
        # A single integer sort key orders by descending cosine, then by centre index.
        best_keys = np.full(
            (len(unit_vectors), count), int(2 * _QUANTIZATION_SCALE) * num_centres
        )
        product_counts = np.full(len(unit_vectors), len(self._pivots))

        def update_top_k(row_indices: np.ndarray, centre_indices: np.ndarray) -> None:
            cosines = unit_vectors[row_indices] @ self.vectors[centre_indices].T
            sort_keys = (
                centre_indices
                - np.rint(cosines * _QUANTIZATION_SCALE).astype(np.int64) * num_centres
            )
            best_keys[row_indices] = np.partition(
                np.hstack([best_keys[row_indices], sort_keys]), count - 1
            )[:, :count]
            product_counts[row_indices] += len(centre_indices)

        nearest_branch = pivot_angles.argmin(axis=1)
        for branch_id, members in enumerate(self._members):
            update_top_k(np.flatnonzero(nearest_branch == branch_id), members)
        for branch_id, (members, angles) in enumerate(zip(self._members, self._angles)):
            search_radius = linalg.cosines_to_angles(
                np.maximum(
                    -(best_keys[:, -1] // num_centres) / _QUANTIZATION_SCALE, floors
                )
            )
            candidate_counts = np.searchsorted(
                -angles, search_radius + _ANGLE_MARGIN - pivot_angles[:, branch_id]
            )
            row_indices = np.flatnonzero(
                (candidate_counts > 0) & (nearest_branch != branch_id)
            )
            # Batch queries with similar candidate counts into one matrix multiplication.
            buckets = np.ceil(2 * np.log2(candidate_counts[row_indices]))
            for bucket_rows in (
                row_indices[buckets == bucket] for bucket in np.unique(buckets)
            ):
                update_top_k(
                    bucket_rows, members[: candidate_counts[bucket_rows].max()]
                )
        return best_keys, product_counts


def _pivots(vectors: np.ndarray, count: int) -> np.ndarray:
    """Seed pivots by farthest-first traversal to keep branches narrow, then refine with k-means."""
    seed_indices = [0]
    max_similarity = vectors @ vectors[0]
    while len(seed_indices) < count:
        seed_indices.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, vectors @ vectors[seed_indices[-1]])
    return linalg.refine_centroids(vectors, vectors[seed_indices], steps=3)
