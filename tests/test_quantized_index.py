"""Compare product quantization with a NumPy reference on the uncompressed vectors."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from passagework import linalg
from passagework.indexes import quantized
from passagework.indexes.quantized import QuantizedIndex
from passagework.operators.blocks import JoinLimits
from passagework.operators.search import nearest
from passagework.queries.indexes import quantize_index
from tests.support import (
    make_clustered_vectors,
    read_sample_rows,
    collect_sorted_tuples,
    make_vector_df,
    with_unit_vectors,
)

VECTORS = make_clustered_vectors(4030, 40, 0.7, width=64)
VECTORS[-1000:] = VECTORS[0]
ASKED, STORED = VECTORS[:30], VECTORS[30:]


@pytest.fixture(scope="module")
def store(spark):
    return make_vector_df(spark, "chunk_index", STORED).select(
        F.lit("r").alias("source"), "*"
    )


@pytest.fixture(scope="module")
def index(spark, store, tmp_path_factory):
    index_dir = str(tmp_path_factory.mktemp("index"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quantized, "SAMPLE_ROWS", 2000)
        QuantizedIndex.build(store, index_dir, width=64).codes()
    return QuantizedIndex(spark, index_dir)


def test_codes_reference_and_decode_to_nearest_codewords(index):
    _, _, cells, codes, decoded, errors = map(
        np.array, zip(*collect_sorted_tuples(index.decoded()))
    )
    centroids = np.array(
        [
            centroid
            for _, centroid in collect_sorted_tuples(index.cells(), "cell", "centre")
        ]
    )
    codebooks = index.encoding.entries
    residuals = (STORED - centroids[cells]).reshape(-1, 4, 1, 16)
    assert np.array_equal(
        codes[::9], np.square(residuals[::9] - codebooks).sum(axis=3).argmin(axis=2)
    )
    assert np.allclose(
        decoded, centroids[cells] + codebooks[range(4), codes].reshape(-1, 64)
    )
    assert np.allclose(errors, np.square(STORED - decoded).sum(axis=1))
    sums, counts = linalg.sums_by_label(STORED, cells)
    assert (
        errors.mean()
        < 0.7 * np.square(STORED - (sums.T / counts).T[cells]).sum(axis=1).mean()
    )


def test_lookup_table_scores_match_dot_products_with_decoded_vectors(index):
    codes = np.random.default_rng(0).integers(256, size=(50, 4))
    cells = np.full(50, 3)
    scores = index.encoding.scores(7 * ASKED, pa.table({"cell": cells}), codes)
    assert np.allclose(
        scores, (ASKED @ index.encoding.decode(codes, cells).T).clip(-1, 1)
    )


def test_recorded_recall_reaches_90_percent_with_small_scan_fraction(spark, index):
    index.record_quality(make_vector_df(spark, "query_id", ASKED))
    (metrics,) = index.quality.read().collect()
    assert (
        metrics.question_count == 30
        and metrics.recall >= 0.9
        and metrics.read_share < 0.25
    )


@pytest.mark.parametrize(
    "limits", [JoinLimits(), JoinLimits(0, 8, 500)], ids=["broadcast", "tiled"]
)
def test_exhaustive_index_search_matches_exact_search(spark, index, store, limits):
    questions_df = make_vector_df(spark, "query_id", ASKED[:3])
    columns = ("query_id", "rank", "chunk_index")
    hits_df = index.search(questions_df, 5, 1000, limits, short_list=len(STORED))
    assert collect_sorted_tuples(hits_df, *columns) == collect_sorted_tuples(
        nearest(questions_df, store, 5, 64), *columns
    )


def test_empty_index_has_no_codes_until_rows_are_added(spark, store, folder):
    index = QuantizedIndex.build(store.limit(0), folder, width=64)
    questions_df = make_vector_df(spark, "query_id", ASKED)
    index.record_quality(questions_df)
    assert index.decoded().isEmpty() and index.add(store.limit(4)) == 4
    assert index.search(questions_df, 9).count() == 30 * 4


def test_quantize_index_encodes_each_valid_vector_in_48_bytes(spark, data_dir):
    rows, _ = with_unit_vectors(read_sample_rows(data_dir, "vector_store"))
    actual = collect_sorted_tuples(
        quantize_index(spark, data_dir), "source", "chunk_index", F.size("code")
    )
    assert actual == sorted((row["source"], row["chunk_index"], 48) for row in rows)
