"""Conversions between Arrow lists and NumPy matrices, and cosine similarity helpers for tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Maximum number of values in a temporary matrix that a task builds at once.
MAX_BLOCK_VALUES = 1 << 22

_CANDIDATES_PER_CENTROID = 4
# Squared distances below this are treated as rounding error.
_SAME_POINT_TOLERANCE = 1e-11


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert non-null lists of ``width`` values each to a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = (
            vectors.chunk(0) if vectors.num_chunks == 1 else vectors.combine_chunks()
        )
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(-1, width)


def to_lists(matrix: np.ndarray, present: np.ndarray | None = None) -> pa.ListArray:
    """Convert each matrix row to a list, or to null where ``present`` is false."""
    if present is None:
        present = np.ones(len(matrix), bool)
    offsets = np.concatenate([[0], np.cumsum(present) * matrix.shape[1]])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()),
        pa.array(matrix[present].ravel()),
        mask=pa.array(~present),
    )


def iter_row_blocks(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Yield row slices that split a matrix of the given shape into blocks of bounded size."""
    step = max(1, MAX_BLOCK_VALUES // max(1, num_columns))
    return (slice(start, start + step) for start in range(0, num_rows, step))


def rescale_with_norms(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows, rescaled if necessary, and their L2 norms.

    If squaring would overflow or underflow, rows are first scaled by powers of two, which is exact.
    """
    with np.errstate(over="ignore"):
        sq_norms = np.einsum("ij,ij->i", matrix, matrix)
    if not np.all((sq_norms > 1e-200) & (sq_norms < 1e200)):
        exponents = np.frexp(np.abs(matrix).max(axis=1))[1]
        matrix = np.ldexp(matrix, -exponents[:, None])
        sq_norms = np.einsum("ij,ij->i", matrix, matrix)
    return matrix, np.sqrt(sq_norms)


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row. All rows must be nonzero."""
    matrix, norms = rescale_with_norms(matrix)
    return matrix / norms[:, None]


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the cosine similarity matrix of ``left`` and ``right``. All rows must be nonzero."""
    (left, left_norms), (right, right_norms) = rescale_with_norms(
        left
    ), rescale_with_norms(right)
    products = left @ right.T
    products /= np.outer(left_norms, right_norms)
    return products.clip(-1, 1, out=products)


def paired_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise cosine similarity of the unit vectors in ``left`` and ``right``."""
    return np.einsum("ij,ij->i", left, right).clip(-1, 1)


def runs(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct labels, the stable sort indices, and the start of each sorted run."""
    order = np.argsort(labels, kind="stable")
    distinct, starts = np.unique(labels[order], return_index=True)
    return distinct, order, starts


def cosines_to_angles(similarities: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to angles, clipping to [-1, 1] to allow for rounding error."""
    return np.arccos(np.clip(similarities, -1, 1))


def sums_by_label(
    vectors: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum and count of the vectors for each label, in ascending label order."""
    _, order, starts = runs(labels)
    groups = np.split(order, starts[1:])
    return np.array([vectors[group].sum(axis=0) for group in groups]), np.diff(
        [*starts, len(vectors)]
    )


def normalize_sums(sums: np.ndarray) -> np.ndarray:
    """L2-normalise vector sums. A zero sum has no direction, so it gets an arbitrary one."""
    return unit_rows(np.where(sums.any(axis=1, keepdims=True), sums, 1.0))


def init_centroids(vectors: np.ndarray, num_centroids: int) -> np.ndarray:
    """Select up to ``num_centroids`` distinct initial centroids (greedy k-means++; Arthur, 2007).

    Each is the best of a few candidates sampled in proportion to their squared distance from the
    nearest centroid selected so far.
    """
    rng = np.random.default_rng(0)
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    selected = []
    min_sq_dists = np.full(len(vectors), 4 * sq_norms.max() + 1)
    while len(selected) < num_centroids and min_sq_dists.any():
        candidates = rng.choice(
            len(vectors), _CANDIDATES_PER_CENTROID, p=min_sq_dists / min_sq_dists.sum()
        )
        sq_dists = np.minimum(
            min_sq_dists,
            sq_norms[candidates, None] + sq_norms - 2 * vectors[candidates] @ vectors.T,
        )
        best = sq_dists.sum(axis=1).argmin()
        selected.append(candidates[best])
        min_sq_dists = np.where(
            sq_dists[best] > _SAME_POINT_TOLERANCE, sq_dists[best], 0
        )
    return vectors[selected]


def refine_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray, steps: int
) -> np.ndarray:
    """Run ``steps`` iterations of spherical k-means, dropping the centroids of empty clusters."""
    for _ in range(steps):
        blocks = iter_row_blocks(len(unit_vectors), len(centroids))
        labels = np.concatenate(
            [(unit_vectors[block] @ centroids.T).argmax(axis=1) for block in blocks]
        )
        centroids = normalize_sums(sums_by_label(unit_vectors, labels)[0])
    return centroids
