"""Unit-length cluster centres, broadcast in bounded-size slices for comparison with packed rows.

Each slice is broadcast as a ``CentreTree``, and the number of slices is unlimited. Each additional
slice costs one pass over the rows, with their best match so far checkpointed between passes. That
match prunes most of the search in subsequent trees.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework import linalg
from passagework.frames import materialize
from passagework.functions.vectors import sum_vectors
from passagework.operators.centre_tree import MAX_CENTRES, CentreTree
from passagework.operators.encodings import PackedVectors, Vectors
from passagework.schemas import DOUBLE, INT
from passagework.session import ship_package

SLICE_BYTES = 256 << 20

_UNASSIGNED_DEFAULTS = {"cluster": 0, "similarity": -2.0, "products": 0}
_CLUSTER_SUMS_SCHEMA = (
    "cluster int, members long, cosines double, marked long, total array<double>"
)


def centres_per_slice(width: int) -> int:
    """Return the maximum number of centres in a slice."""
    return max(1, min(SLICE_BYTES // (8 * width), MAX_CENTRES))


def collect_slices(
    rows: DataFrame, number: str, count: int, width: int
) -> Iterator[pa.Table]:
    """Collect centres with IDs below ``count`` slice by slice, sorted by ID column ``number``."""
    slice_size = centres_per_slice(width)
    rows = materialize(rows) if count > slice_size else rows
    for start in range(0, count, slice_size):
        yield rows.filter(
            F.col(number).between(start, start + slice_size - 1)
        ).toArrow().sort_by(number)


def unpack_unit_vectors(packed: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return linalg.unit_rows(PackedVectors(width).matrix(packed))


@dataclass(frozen=True)
class Centres:
    width: int
    slices: tuple[Broadcast, ...] = ()
    bounds: tuple[int, ...] = (0,)

    @property
    def count(self) -> int:
        return self.bounds[-1]

    def extended(self, spark: SparkSession, vectors: np.ndarray) -> "Centres":
        """Return the centres with ``vectors`` appended as a new broadcast slice."""
        if not len(vectors):
            return self
        ship_package(spark)
        broadcast = spark.sparkContext.broadcast(CentreTree(self.count, vectors))
        bounds = (*self.bounds, self.count + len(vectors))
        return Centres(self.width, (*self.slices, broadcast), bounds)

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of ``cluster`` and ``centre``, with one partition per slice."""
        slices = self.slices

        def expand_slices(batches):
            for index in (
                index for batch in batches for index in batch["id"].to_pylist()
            ):
                tree = slices[index].value
                cluster_ids = tree.first + np.arange(len(tree.vectors), dtype=np.int32)
                yield pa.record_batch(
                    {"cluster": cluster_ids, "centre": linalg.to_lists(tree.vectors)}
                )

        slice_ids_df = spark.range(len(slices), numPartitions=max(1, len(slices)))
        return slice_ids_df.mapInArrow(
            expand_slices, "cluster int, centre array<double>"
        )

    def assign(self, rows: DataFrame, given: Vectors | None = None) -> DataFrame:
        """Add each row's nearest ``cluster`` and cosine ``similarity``, breaking ties by lowest ID.

        If a source encoding is passed as ``given``, valid rows are packed in the same step.
        """
        packed_encoding = PackedVectors(self.width)
        if given is None or self._is_large:
            rows = packed_encoding.pack(rows, given) if given else rows
            return self.assign_counting(rows).drop("products")

        def assign_clusters(matrix: np.ndarray) -> list[np.ndarray]:
            return self._nearest(linalg.unit_rows(matrix))

        return packed_encoding.pack(
            rows, given, assign_clusters, cluster=INT, similarity=DOUBLE
        )

    def assign_counting(self, rows: DataFrame) -> DataFrame:
        """Assign clusters like ``assign``, and add each row's dot product count as ``products``."""
        return self.fold(
            rows.withColumns({k: F.lit(v) for k, v in _UNASSIGNED_DEFAULTS.items()}),
            _update_assignments,
        )

    def vectors(self, cluster_ids: np.ndarray) -> np.ndarray:
        """Look up centres by ID within a task, returning zero vectors for unknown IDs."""
        centres = np.zeros((len(cluster_ids), self.width))
        for broadcast, (start, end) in zip(self.slices, pairwise(self.bounds)):
            # Fetch a broadcast slice only if this task needs it.
            if (in_slice := (cluster_ids >= start) & (cluster_ids < end)).any():
                centres[in_slice] = broadcast.value.vectors[
                    cluster_ids[in_slice] - start
                ]
        return centres

    def similarity(self, rows: DataFrame) -> DataFrame:
        """Set ``similarity`` to the cosine between each row and its assigned ``cluster`` centre."""
        return self.fold(rows, _update_similarity)

    def summarize(
        self,
        rows: DataFrame,
        marked: Column | None = None,
        given: Vectors | None = None,
    ) -> DataFrame:
        """Assign clusters as in ``assign``, then aggregate as in ``compute_cluster_sums``."""
        if marked is not None or self._is_large:
            return compute_cluster_sums(self.assign(rows, given), self.width, marked)
        encoding = given or PackedVectors(self.width)

        def assign_clusters(batches):
            for batch in filter(len, batches):
                unit_vectors = linalg.unit_rows(encoding.usable(pa.table(batch))[1])
                if len(unit_vectors):
                    yield unit_vectors, *self._nearest(unit_vectors), np.zeros(
                        len(unit_vectors)
                    )

        rows = rows.filter(encoding.fits())
        return _merge_partial_sums(
            rows.mapInArrow(
                lambda batches: _compute_partial_sums(assign_clusters(batches)),
                _CLUSTER_SUMS_SCHEMA,
            )
        )

    def fold(
        self, rows: DataFrame, transform: Callable[[DataFrame, Broadcast], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` once per slice, so no task loads more than a full slice of centres."""
        for index, broadcast in enumerate(self.slices):
            rows = transform(
                materialize(rows) if index and self._is_large else rows, broadcast
            )
        return rows

    def _nearest(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        """Return each vector's nearest cluster ID and similarity. Runs within a task."""
        best = [
            np.full(len(unit_vectors), value) for value in _UNASSIGNED_DEFAULTS.values()
        ]
        for broadcast in self.slices:
            best = _update_nearest_centres(unit_vectors, broadcast.value, *best)
        return [best[0].astype(np.int32), best[1]]

    @property
    def _is_large(self) -> bool:
        return self.count > centres_per_slice(self.width)


def compute_cluster_sums(
    rows: DataFrame, width: int, marked: Column | None = None
) -> DataFrame:
    """Aggregate by ``cluster``, counting all rows (``members``) and flagged rows (``marked``).

    ``cosines`` is the sum of the members' ``similarity``, and ``total`` sums their unit vectors.
    """

    def unpack_batches(batches):
        for batch in filter(len, batches):
            yield unpack_unit_vectors(batch[0], width), *map(
                np.asarray, batch.columns[1:]
            )

    ship_package(rows.sparkSession)
    rows = rows.select(
        "embedding", "cluster", "similarity", F.lit(0) if marked is None else marked
    )
    return _merge_partial_sums(
        rows.mapInArrow(
            lambda batches: _compute_partial_sums(unpack_batches(batches)),
            _CLUSTER_SUMS_SCHEMA,
        )
    )


def _compute_partial_sums(
    assigned_batches: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition by cluster, flushing early if the sums exceed the slice size."""
    sums = {}

    def flush() -> pa.RecordBatch:
        cluster_ids = np.array(list(sums), np.int32)
        matrix = np.array(list(sums.values()))
        sums.clear()
        member_counts = matrix[:, 0].astype(int)
        cosine_sums = matrix[:, 1]
        marked_counts = matrix[:, 2].astype(int)
        columns = [
            cluster_ids,
            member_counts,
            cosine_sums,
            marked_counts,
            linalg.to_lists(matrix[:, 3:]),
        ]
        return pa.record_batch(
            columns, ["cluster", "members", "cosines", "marked", "total"]
        )

    for unit_vectors, cluster, similarity, marked in assigned_batches:
        cluster_ids, order, starts = linalg.runs(cluster)
        for cluster_id, row_indices in zip(
            cluster_ids.tolist(), np.split(order, starts[1:])
        ):
            stats = [
                len(row_indices),
                similarity[row_indices].sum(),
                marked[row_indices].sum(),
            ]
            sums[cluster_id] = sums.get(cluster_id, 0) + np.append(
                stats, unit_vectors[row_indices].sum(axis=0)
            )
        if len(sums) > centres_per_slice(unit_vectors.shape[1]):
            yield flush()
    if sums:
        yield flush()


def _merge_partial_sums(parts: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("members", "cosines", "marked"))
    return parts.groupBy("cluster").agg(*sum_exprs, sum_vectors("total").alias("total"))


def _update_nearest_centres(
    unit_vectors: np.ndarray,
    tree: CentreTree,
    cluster: np.ndarray,
    similarity: np.ndarray,
    products: np.ndarray,
) -> list[np.ndarray]:
    nearest = tree.nearest(unit_vectors, floors=similarity)
    centre_ids = nearest.numbers[:, 0]
    cosines = nearest.cosines[:, 0]
    cluster = np.where(cosines > similarity, centre_ids, cluster).astype(np.int32)
    return [cluster, np.maximum(similarity, cosines), products + nearest.products]


def _update_assignments(rows: DataFrame, shared: Broadcast) -> DataFrame:
    def update_batch(packed: pa.Array, *previous_best: pa.Array) -> pa.Array:
        unit_vectors = unpack_unit_vectors(packed, shared.value.vectors.shape[1])
        best = _update_nearest_centres(
            unit_vectors, shared.value, *map(np.asarray, previous_best)
        )
        return pa.StructArray.from_arrays(best, list(_UNASSIGNED_DEFAULTS))

    schema = "cluster int, similarity double, products long"
    best = F.arrow_udf(update_batch, schema)("embedding", *_UNASSIGNED_DEFAULTS)
    return rows.withColumn("_best", best).select(
        *rows.drop(*_UNASSIGNED_DEFAULTS).columns, "_best.*"
    )


def _update_similarity(rows: DataFrame, shared: Broadcast) -> DataFrame:
    def compute_similarity(
        packed: pa.Array, cluster: pa.Array, similarity: pa.Array
    ) -> pa.Array:
        vectors = shared.value.vectors
        offsets = np.asarray(cluster) - shared.value.first
        assigned_centres = vectors.take(offsets, axis=0, mode="clip")
        cosines = linalg.paired_cosines(
            unpack_unit_vectors(packed, vectors.shape[1]), assigned_centres
        )
        return pa.array(
            np.where((offsets >= 0) & (offsets < len(vectors)), cosines, similarity)
        )

    similarity_col = F.arrow_udf(compute_similarity, "double")(
        "embedding", "cluster", "similarity"
    )
    return rows.withColumn("similarity", similarity_col)
