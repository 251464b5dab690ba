"""Binary quantization for candidate selection: one bit per dimension, or 64x compression."""

import math
from collections.abc import Iterable
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework import linalg
from passagework.frames import materialize
from passagework.functions.vectors import sum_vectors
from passagework.operators.encodings import PackedVectors, Vectors
from passagework.operators.search import rescore
from passagework.operators.selection import select_top_k
from passagework.schemas import CHUNK_KEY, STORE_EMBEDDING_DIM
from passagework.session import ship_package
from passagework.sources.tables import FolderTable

# A key can have multiple vectors, so each code identifies its source vector by a hash.
_ROW_COLUMNS = [*CHUNK_KEY, "fingerprint"]


@dataclass(frozen=True)
class SignCodes(PackedVectors):
    """A binary encoding with a bit set wherever the unit vector exceeds the corpus ``mean``.

    Each dimension decodes to ``mean + spread`` if its bit is set and ``mean - spread`` otherwise.
    """

    mean: list[float]
    spread: list[float]

    def to_bytes(self, matrix: np.ndarray) -> Iterable[bytes]:
        return map(bytes, np.packbits(linalg.unit_rows(matrix) > self.mean, axis=1))

    def matrix(self, column: pa.ChunkedArray) -> np.ndarray:
        codes = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(
            len(column), -1
        )
        bits = np.unpackbits(codes, axis=1, count=self.width)
        return bits * np.multiply(2, self.spread) + np.subtract(self.mean, self.spread)


class CodeIndex:
    """Persisted binary codes for a vector store, with the parameters needed to decode them."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = FolderTable(spark, folder)
        properties = self._table.versions.committed().properties
        self.encoding = SignCodes(**properties["encoding"])
        self._rows = properties["row_count"]

    @classmethod
    def build(
        cls, store: DataFrame, folder: str, width: int = STORE_EMBEDDING_DIM
    ) -> "CodeIndex":
        """Encode the valid rows of ``store`` in two scans, without shuffling them."""
        spark = store.sparkSession
        count, encoding = _fit_sign_codes(store, width)
        codes = encoding.pack(_identified(store)).withColumnRenamed("embedding", "code")
        FolderTable(spark, folder).overwrite(
            codes, encoding=asdict(encoding), row_count=count
        )
        return cls(spark, folder)

    def codes(self) -> DataFrame:
        return self._table.read()

    def search(
        self,
        questions: DataFrame,
        store: DataFrame,
        k: int,
        short_list: int | None = None,
    ) -> DataFrame:
        """Select ``short_list`` candidates per query from the codes and rerank by exact score.

        ``short_list`` defaults to 0.1% of the rows, with a minimum of 200. The results are exact
        when it covers all rows.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        short_list = max(k, short_list or max(200, self._rows // 1000))
        questions = questions.select("query_id", "embedding")
        codes = self.codes().withColumnRenamed("code", "embedding")
        candidates = select_top_k(questions, codes, short_list, self.encoding)
        pairs = materialize(candidates.select("query_id", *_ROW_COLUMNS))
        hits = rescore(pairs, questions, _identified(store), k, self.encoding.width)
        return hits.select("query_id", "rank", *CHUNK_KEY, "score")


def _identified(store: DataFrame) -> DataFrame:
    return store.select(
        *CHUNK_KEY, F.xxhash64("embedding").alias("fingerprint"), "embedding"
    )


def _fit_sign_codes(vectors: DataFrame, width: int) -> tuple[int, SignCodes]:
    """Return the vector count and the best-fit encoding, assuming normally distributed values."""
    ship_package(vectors.sparkSession)
    input_encoding = Vectors(width)

    def compute_moments(batches):
        for batch in batches:
            normed = linalg.unit_rows(input_encoding.usable(pa.table(batch))[1])
            sums = np.concatenate(
                [[len(normed)], normed.sum(axis=0), np.square(normed).sum(axis=0)]
            )
            yield pa.record_batch({"sums": linalg.to_lists(sums[None])})

    embeddings = vectors.select("embedding").filter(input_encoding.fits())
    partial_sums = embeddings.mapInArrow(compute_moments, "sums array<double>")
    total = (
        partial_sums.groupBy(F.lit(True)).agg(sum_vectors("sums").alias("sums")).first()
    )
    if total is None:
        return 0, SignCodes(width, [0.0] * width, [1.0] * width)
    count, *sums = total.sums
    mean, mean_square = np.reshape(sums, (2, width)) / count
    spread = np.sqrt((mean_square - mean**2).clip(0) * 2 / math.pi)
    return int(count), SignCodes(width, mean.tolist(), spread.tolist())
