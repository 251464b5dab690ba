"""Distributed two-level k-means initialization from a sample of bounded size.

One task clusters a small subsample into coarse clusters. Each coarse cluster is allocated a share
of the centroids, which a separate task fits to its rows. No step compares all rows with all
centroids.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework import linalg
from passagework.frames import MaterializedFrame, literal_array, measure
from passagework.operators.centres import Centres, collect_slices, unpack_unit_vectors
from passagework.operators.encodings import PackedVectors, Vectors
from passagework.session import limit_batch_bytes, ship_package

# Maximum bytes of vector data per task when fitting centroids.
TASK_BYTES = 192 << 20

_ROWS_PER_BRANCH = 64


def sample_directions(
    vectors: DataFrame,
    row_count: int,
    size: int,
    width: int,
    given: Vectors | None = None,
) -> MaterializedFrame:
    """Sample about ``size`` packed ``vectors`` with distinct directions, or all if fewer exist.

    A row's ``draw`` is a hash of its direction, so copies and scaled copies are deduplicated and
    the sample is independent of partitioning. If ``given`` specifies another input encoding, only
    the sampled vectors are packed.
    """
    packed_encoding = PackedVectors(width)
    encoding = given or packed_encoding

    def sample_batches(fraction: float, batches):
        for batch in batches:
            _, matrix = encoding.usable(pa.table(batch))
            directions = linalg.unit_rows(matrix).round(9) + 0.0
            hashes = np.array(
                [xxhash.xxh3_64_intdigest(row) / 2**64 for row in directions]
            )
            mask = hashes <= fraction
            yield from packed_encoding.attached(
                pa.table({"draw": hashes[mask]}), matrix[mask]
            ).to_batches()

    ship_package(vectors.sparkSession)
    limit_batch_bytes(vectors.sparkSession)
    candidates, fraction = vectors.select("embedding").filter(
        encoding.fits()
    ), size / max(1, row_count)
    while True:
        sampled_rows = candidates.mapInArrow(
            partial(sample_batches, fraction), "draw double, embedding binary"
        )
        sample = measure(
            sampled_rows.groupBy("draw").agg(F.min("embedding").alias("embedding"))
        )
        if fraction >= 1 or 2 * sample.count >= size:
            return sample
        fraction *= min(16, size / max(1, sample.count))


def seed_centres(sample: MaterializedFrame, count: int, width: int) -> Centres:
    """Fit at most ``count`` centroids to a non-empty result of ``sample_directions``."""
    count = min(count, sample.count)
    max_task_rows = max(1, TASK_BYTES // (8 * width))
    coarse_count = math.ceil(math.sqrt(count))
    row_hash = F.xxhash64("draw")
    downsample_factor = max(
        1, sample.count // min(max_task_rows, _ROWS_PER_BRANCH * coarse_count)
    )
    subsample = sample.rows.filter(F.pmod(row_hash, F.lit(downsample_factor)) == 0)
    single_group_cols = {"first": F.lit(0), "count": F.lit(coarse_count)}
    coarse_centroids = _fit_groups(
        subsample.withColumns(single_group_cols), coarse_count, width
    )

    assigned = coarse_centroids.assign(sample.rows)
    sizes = dict(assigned.groupBy("cluster").count().collect())
    sizes = np.array([sizes.get(cluster, 0) for cluster in range(max(sizes) + 1)])
    allocations = literal_array(
        _allocate_centres(sizes, count, max_task_rows),
        "first long, count long, parts long",
    )
    allocation = allocations[F.col("cluster")]
    # A coarse cluster too large for one task is split across several, which divide its centroids.
    shard = F.pmod(row_hash, allocation["parts"])
    start, end = (
        F.floor(allocation["count"] * bound / allocation["parts"])
        for bound in (shard, shard + 1)
    )
    groups = assigned.withColumns(
        {"first": allocation["first"] + start, "count": end - start}
    )
    return _fit_groups(groups, count, width)


def _allocate_centres(sizes: np.ndarray, count: int, max_task_rows: int) -> list[dict]:
    """Allocate one centroid per non-empty cluster, and the rest in proportion to remaining rows."""
    is_nonempty = sizes > 0
    cumulative_remaining = np.cumsum(sizes - is_nonempty)
    ends = np.cumsum(is_nonempty) + cumulative_remaining * (
        count - is_nonempty.sum()
    ) // max(1, cumulative_remaining[-1])
    counts = np.diff(ends, prepend=0)
    shard_counts = np.minimum(counts, -(-sizes // max_task_rows))
    return pa.table(
        {"first": ends - counts, "count": counts, "parts": shard_counts}
    ).to_pylist()


def _fit_groups(rows: DataFrame, total: int, width: int) -> Centres:
    """Group rows by ``first`` and fit ``count`` centroids per group, numbered from ``first``.

    Spark sorts the rows and streams them in batches, so a task holds only one copy of its group,
    as unit vectors.
    """

    def iter_rows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        for first_ids, counts, packed in (batch.columns for batch in batches):
            yield from zip(
                first_ids.to_pylist(),
                counts.to_pylist(),
                unpack_unit_vectors(packed, width),
            )

    def fit_group(key: tuple[int, int], group: Iterator[tuple]) -> pa.RecordBatch:
        (first_id, count), unit_vectors = key, np.fromiter(
            map(itemgetter(2), group), (float, (width,))
        )
        centroids = linalg.refine_centroids(
            unit_vectors, linalg.init_centroids(unit_vectors, count), steps=10
        )
        centroid_ids = first_id + np.arange(len(centroids))
        return pa.record_batch(
            {"number": centroid_ids, "centre": linalg.to_lists(centroids)}
        )

    sorted_rows = rows.repartition("first").sortWithinPartitions("first", "draw")
    fitted = sorted_rows.select("first", "count", "embedding").mapInArrow(
        lambda batches: starmap(
            fit_group, groupby(iter_rows(batches), itemgetter(0, 1))
        ),
        "number long, centre array<double>",
    )
    centroids = Centres(width)
    for batch in collect_slices(fitted, "number", total, width):
        centroids = centroids.extended(
            rows.sparkSession, linalg.to_matrix(batch["centre"], width)
        )
    return centroids
