"""Tests that centroid initialization holds one copy of a group's vectors regardless of batching."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from passagework import linalg
from passagework.operators import seeding
from passagework.operators.encodings import PackedVectors
from tests.support import make_clustered_vectors, make_vector_df

ARROW_BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def peak_bytes(spark, tmp_path, monkeypatch):
    """Return a function that reports the peak Python and NumPy memory usage of any Arrow task."""
    peaks_path = tmp_path / "peaks"

    def run_with_tracemalloc(func, data):
        # Arrow imports pandas on creating its first array; keep that out of the measurement.
        pa.array([0])
        tracemalloc.start()
        try:
            result = func(data)
            return result if isinstance(result, pa.Table) else iter(list(result))
        finally:
            with peaks_path.open("a") as file:
                print(tracemalloc.get_traced_memory()[1], file=file)
            tracemalloc.stop()

    def instrument_method(cls: type, method_name: str) -> None:
        original_method = getattr(cls, method_name)

        def wrapper(self, func, schema):
            return original_method(
                self, lambda data: run_with_tracemalloc(func, data), schema
            )

        monkeypatch.setattr(cls, method_name, wrapper)

    instrument_method(type(spark.range(0)), "mapInArrow")
    instrument_method(type(spark.range(0).groupBy()), "applyInArrow")
    return lambda: max(map(int, peaks_path.read_text().split()))


def test_task_holds_single_copy_of_vectors_for_large_group(spark, settings, peak_bytes):
    settings({ARROW_BATCH_ROWS_KEY: 100})
    vector = F.transform(
        F.sequence(F.lit(1), F.lit(256)), lambda i: F.sin(i * F.col("draw"))
    )
    df = spark.range(1, 6001).toDF("draw").withColumn("embedding", vector)
    group_df = (
        PackedVectors(256).pack(df).withColumns({"first": F.lit(0), "count": F.lit(40)})
    )
    assert seeding._fit_groups(group_df, 40, 256).count == 40
    assert peak_bytes() < 1.7 * 6000 * 256 * 8


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_fits_centroids_per_group_on_rows_sorted_by_draw(spark, settings, batch_rows):
    settings({ARROW_BATCH_ROWS_KEY: batch_rows})
    vectors = make_clustered_vectors(300, 6, 0.8)
    columns = "-row AS draw", "row % 3 * 4 AS first", "4 AS count", "embedding"
    packed_df = PackedVectors(32).pack(
        make_vector_df(spark, "row", vectors).selectExpr(*columns)
    )
    groups = (vectors[group_id::3][::-1] for group_id in range(3))
    expected = [
        linalg.refine_centroids(group, linalg.init_centroids(group, 4), 10)
        for group in groups
    ]
    actual = seeding._fit_groups(packed_df, 12, 32).vectors(np.arange(12))
    assert np.allclose(actual, np.vstack(expected), rtol=0, atol=1e-12)
