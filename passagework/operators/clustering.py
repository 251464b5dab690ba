"""Spherical k-means (Dhillon and Modha, 2001) over packed vectors.

The same algorithm is used at every data size. Tasks seed the centres in two levels, from a sample
of ``SAMPLE_PER_CLUSTER`` rows per cluster. Each iteration assigns rows to their exact nearest
centre, using a tree of the centres, and sums each cluster. The centres converge on the sample
first, so the full dataset usually needs only two more scans.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework import linalg
from passagework.operators.centres import Centres, collect_slices
from passagework.operators.encodings import Vectors
from passagework.operators.seeding import sample_directions, seed_centres

SAMPLE_PER_CLUSTER = 128

# Convergence tolerance: stop once an iteration would raise the mean cosine by less than this.
MIN_GAIN = 0.004

_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class Clusters:
    """Fitted ``centres``, with each one's row count (``members``) and sum of ``cosines``.

    Empty clusters are excluded and the rest get contiguous IDs. ``directions`` holds each
    cluster's normalised vector sum, indexed by that ID.
    """

    centres: Centres
    members: np.ndarray
    cosines: np.ndarray
    directions: Centres
    moved: int = 0

    @property
    def mean_cosine(self) -> float:
        return self.cosines.sum() / self.members.sum()

    def label(self, rows: DataFrame, given: Vectors | None = None) -> DataFrame:
        """Add each clustered row's ``cluster``, and its ``similarity`` to the centre."""
        assigned = self.centres.assign(rows, given)
        if self.members.all():
            return assigned
        cluster_ids = F.from_json(F.lit(str(self._numbers.tolist())), "array<int>")
        return assigned.withColumn("cluster", cluster_ids[F.col("cluster")])

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return ``cluster``, ``centre``, ``members`` and ``mean_cosine`` for each cluster."""
        cluster_ids = self._numbers
        members = self.members
        cosines = self.cosines

        def add_counts(batches):
            for batch in batches:
                batch = batch.filter(members[np.asarray(batch["cluster"])] > 0)
                idx = np.asarray(batch["cluster"])
                columns = [
                    cluster_ids[idx],
                    batch["centre"],
                    members[idx],
                    cosines[idx] / members[idx],
                ]
                yield pa.record_batch(
                    columns, ["cluster", "centre", "members", "mean_cosine"]
                )

        schema = "cluster int, centre array<double>, members long, mean_cosine double"
        return self.centres.rows(spark).mapInArrow(add_counts, schema)

    @property
    def _numbers(self) -> np.ndarray:
        return np.cumsum(self.members > 0, dtype=np.int32) - 1


def fit_clusters(
    packed: DataFrame,
    row_count: int,
    cluster_count: int,
    width: int,
    min_gain: float = MIN_GAIN,
    max_moved: float | None = None,
    given: Vectors | None = None,
) -> Clusters:
    """Fit at most ``cluster_count`` centres to all ``packed`` rows, iterating until convergence.

    The centres have converged when a trial iteration raises the mean cosine by less than
    ``min_gain`` and, if ``max_moved`` is set, reassigns at most that fraction of the rows.
    Unpacked rows are read directly, using the ``given`` encoding.
    """
    if row_count == 0:
        return Clusters(
            Centres(width), np.empty(0, np.int64), np.empty(0), Centres(width)
        )
    vectors = packed.select("embedding")
    sample_size = SAMPLE_PER_CLUSTER * cluster_count
    sample = sample_directions(vectors, row_count, sample_size, width, given)
    centres = seed_centres(sample, cluster_count, width)
    if row_count > 2 * sample_size:
        centres = _iterate_until_converged(
            sample.rows.select("embedding"), centres, min_gain
        ).directions
    return _iterate_until_converged(vectors, centres, min_gain, max_moved, given)


def _iterate_until_converged(
    vectors: DataFrame,
    centres: Centres,
    min_gain: float,
    max_moved: float | None = None,
    given: Vectors | None = None,
) -> Clusters:
    current = _run_iteration(vectors, centres, given=given)
    for _ in range(_MAX_ITERATIONS):
        previous = None if max_moved is None else current
        candidate = _run_iteration(vectors, current.directions, previous, given)
        gain = candidate.mean_cosine - current.mean_cosine
        if (
            gain < min_gain
            and candidate.moved <= (max_moved or 0) * current.members.sum()
        ):
            return current
        current = candidate
    raise RuntimeError(f"the centres did not settle in {_MAX_ITERATIONS} passes")


def _run_iteration(
    vectors: DataFrame,
    centres: Centres,
    previous: Clusters | None = None,
    given: Vectors | None = None,
) -> Clusters:
    """Run one k-means iteration from ``centres``, counting rows reassigned since ``previous``."""
    if previous is None:
        sums = centres.summarize(vectors, given=given)
    else:
        labelled = previous.label(vectors, given).selectExpr(
            "embedding", "cluster AS before"
        )
        sums = centres.summarize(labelled, marked=F.col("cluster") != F.col("before"))
    members = np.zeros(centres.count, np.int64)
    cosines = np.zeros(centres.count)
    directions = Centres(centres.width)
    reassigned_count = 0
    for batch in collect_slices(sums, "cluster", centres.count, centres.width):
        idx = np.asarray(batch["cluster"])
        members[idx], cosines[idx] = batch["members"], batch["cosines"]
        reassigned_count += np.asarray(batch["marked"]).sum()
        totals = linalg.to_matrix(batch["total"], centres.width)
        directions = directions.extended(
            vectors.sparkSession, linalg.normalize_sums(totals)
        )
    return Clusters(centres, members, cosines, directions, reassigned_count)
