"""An IVF index searched with compact product quantization (PQ) codes (Jégou, 2011).

Each unit vector's residual from its cell centroid is split into subvectors, and each subvector is
stored as the index of the nearest of 256 learned codewords. For each query, the dot products of its
subvectors with all codewords are computed once, so a row's score is a sum of table lookups. Only
the resulting candidates are rescored with full vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from passagework import linalg
from passagework.frames import is_one_of, measure
from passagework.indexes.live import Form, LiveIndex
from passagework.joins import KeyedBatch
from passagework.operators.blocks import DEFAULT_LIMITS, JoinLimits
from passagework.operators.centres import Centres, unpack_unit_vectors
from passagework.operators.encodings import PackedVectors
from passagework.operators.search import nearest, rescore
from passagework.operators.selection import select_top_k
from passagework.schemas import BINARY, CHUNK_KEY, DOUBLE, INT, LONG, VECTOR, struct
from passagework.sources.tables import FolderTable

SUBVECTOR_WIDTH = 16
CODEBOOK_SIZE = 256
# Approximate sample size for fitting the codebooks. All rows are encoded.
SAMPLE_ROWS = 256 * CODEBOOK_SIZE

_KMEANS_ITERATIONS = 12
# A key can have multiple texts and vectors, so each code identifies its source row by a hash.
_ROW_COLUMNS = [*CHUNK_KEY, "fingerprint", "cell"]


@dataclass(frozen=True)
class ProductCodes(PackedVectors):
    """PQ codes with one byte per subvector, indexing ``entries``. Rows also need their ``cell``."""

    entries: np.ndarray
    centres: Centres

    def encode(self, unit_vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Encode each residual subvector as its nearest codeword, breaking ties by lowest index."""
        subvectors = np.split(
            unit_vectors - self.centres.vectors(cells), len(self.entries), axis=1
        )
        return np.column_stack(
            list(map(_find_nearest_codewords, subvectors, self.entries))
        ).astype(np.uint8)

    def decode(self, codes: np.ndarray, cells: np.ndarray) -> np.ndarray:
        codewords = self.entries[np.arange(len(self.entries)), codes]
        return self.centres.vectors(cells) + codewords.reshape(len(codes), self.width)

    def matrix(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(
            -1, len(self.entries)
        )

    def usable(self, table: pa.Table) -> tuple[pa.Table, np.ndarray]:
        return table.drop_columns("embedding"), self.matrix(table["embedding"])

    def scores(
        self, questions: np.ndarray, rows: pa.Table, matrix: np.ndarray
    ) -> np.ndarray:
        """Estimate cosine similarities as dot products with the decoded rows of a single cell."""
        unit_vectors = linalg.unit_rows(questions)
        lookup_tables = self.entries @ unit_vectors.T.reshape(
            len(self.entries), SUBVECTOR_WIDTH, -1
        )
        centroid = self.centres.vectors(np.asarray(rows["cell"][:1]))
        scores = (centroid @ unit_vectors.T).repeat(len(rows), axis=0)
        for lookup_table, codes in zip(lookup_tables, matrix.T):
            scores += lookup_table[codes]
        return scores.T.clip(-1, 1)


class QuantizedIndex(LiveIndex):
    """An IVF-PQ index. Codes are written on first use and kept in sync with inserts and deletes."""

    def codes(self) -> DataFrame:
        """Return each row's key, ``fingerprint``, ``code``, squared ``error`` and ``cell``."""
        return self._rows_and(self._code_form())[1]

    def decoded(self) -> DataFrame:
        """Return the codes as integer arrays, with their reconstructed vectors in ``decoded``."""
        encoding = self.encoding

        def decode(codes: pa.Array, cells: pa.Array) -> pa.Array:
            code_matrix = encoding.matrix(codes)
            columns = code_matrix.astype(np.int32), encoding.decode(
                code_matrix, np.asarray(cells)
            )
            return pa.StructArray.from_arrays(
                list(map(linalg.to_lists, columns)), schema.names
            )

        schema = struct(code=ArrayType(INT), decoded=VECTOR)
        decoded = self.codes().withColumn(
            "opened", F.arrow_udf(decode, schema)("code", "cell")
        )
        return decoded.select(*CHUNK_KEY, "cell", "opened.*", "error")

    def search(
        self,
        questions: DataFrame,
        k: int,
        n_probe: int | None = None,
        limits: JoinLimits = DEFAULT_LIMITS,
        short_list: int | None = None,
    ) -> DataFrame:
        """Return the top ``k`` hits per query by reranking PQ candidates from its probed cells.

        ``short_list`` is the candidate count and defaults to 0.2% of the rows, with a minimum of
        200. Scores are always exact. The results are also exact when ``n_probe`` covers all cells
        and ``short_list`` covers all rows.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        short_list = max(k, short_list or max(200, self._built_rows // 500))
        questions = questions.select("query_id", "embedding")
        probed = self.probe_for_hits(questions, k, n_probe)
        rows, codes = self._rows_and(self._code_form())
        payload_columns = rows.drop("embedding").columns
        codes = codes.select(*_ROW_COLUMNS, F.col("code").alias("embedding"))
        candidates = select_top_k(
            probed, codes, short_list, self.encoding, within="cell", limits=limits
        )
        pairs = measure(candidates.drop("score"), cells=F.collect_set("cell"))
        rows = self._identified(rows.filter(is_one_of("cell", pairs.facts["cells"])))
        hits = KeyedBatch.of(
            rescore(pairs.rows, questions, rows, k, self._encoding), _ROW_COLUMNS
        )
        payloads = hits.select_from(rows.drop("embedding")).dropDuplicates(_ROW_COLUMNS)
        hits = hits.join_per_key(payloads, "inner").withColumn(
            "distance", 1 - F.col("score")
        )
        return hits.select("query_id", "rank", *payload_columns, "score", "distance")

    def record_quality(
        self, questions: DataFrame, k: int = 10, n_probe: int | None = None
    ) -> None:
        """Evaluate a search against exact results and append a row of metrics to ``quality``.

        ``recall`` is the fraction of hits scoring at least the exact k-th score minus 1e-6.
        ``read_share`` is the mean fraction of codes scanned per query.
        """
        questions = questions.select("query_id", "embedding")
        exact = nearest(
            questions, self.rows().select("cell", "embedding"), k, self._encoding
        )
        ground_truth = exact.groupBy("query_id").agg(
            F.min("score").alias("kth"), F.count("*").alias("k")
        )
        hits = (
            self.search(questions, k, n_probe)
            .join(ground_truth, "query_id")
            .groupBy("query_id")
        )
        recalls = hits.agg(
            F.count_if(F.col("score") >= F.col("kth") - 1e-6) / F.max("k")
        )
        sizes = measure(self.codes().groupBy("cell").count(), total=F.sum("count"))
        probed = self.probe_for_hits(questions, k, n_probe).withColumn(
            "cell", F.explode("cell")
        )
        scan_counts = (
            probed.join(sizes.for_join(), "cell")
            .groupBy("query_id")
            .agg(F.sum("count"))
        )
        query_stats = recalls.join(scan_counts, "query_id").toDF(
            "query_id", "recall", "read"
        )
        metrics = query_stats.agg(
            F.lit(k).alias("k"),
            F.lit(n_probe).cast("int").alias("n_probe"),
            F.count("*").alias("question_count"),
            F.avg("recall").alias("recall"),
            (F.avg("read") / F.lit(sizes.facts["total"])).alias("read_share"),
        )
        self.quality.append(metrics)

    @property
    def quality(self) -> FolderTable:
        """The metrics written by ``record_quality`` since the index was built."""
        return FolderTable(self._spark, f"{self._version.paths[0]}/quality")

    @cached_property
    def encoding(self) -> ProductCodes:
        if self.width % SUBVECTOR_WIDTH:
            raise ValueError(
                f"vectors of {self.width} values have no slices of {SUBVECTOR_WIDTH}"
            )
        codebooks = self._learned("entries", self._fit_entries)
        return ProductCodes(
            self.width,
            codebooks.reshape(-1, CODEBOOK_SIZE, SUBVECTOR_WIDTH),
            self._centres,
        )

    def _code_form(self) -> Form:
        encoding, width = self.encoding, self.width
        schema = struct(code=BINARY, error=DOUBLE)

        def encode(packed: pa.Array, cells: pa.Array) -> pa.Array:
            unit_vectors = unpack_unit_vectors(packed, width)
            cells = np.asarray(cells)
            codes = encoding.encode(unit_vectors, cells)
            errors = np.square(unit_vectors - encoding.decode(codes, cells)).sum(axis=1)
            columns = [pa.array(map(bytes, codes), pa.binary()), errors]
            return pa.StructArray.from_arrays(columns, schema.names)

        def encode_rows(rows: DataFrame) -> DataFrame:
            encoded = F.arrow_udf(encode, schema)("embedding", "cell")
            rows = self._identified(rows).withColumn("coded", encoded)
            return rows.withColumns(
                {name: F.col("coded")[name] for name in schema.names}
            )

        return Form("codes", struct(struct(fingerprint=LONG), schema), encode_rows)

    def _identified(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("fingerprint", F.xxhash64(*self._schema.names))

    def _fit_entries(self) -> np.ndarray:
        """Fit codebooks in parallel on a sample and return one flattened row per subspace."""
        centroids = self._centres
        width = self.width
        subspace_count = self.width // SUBVECTOR_WIDTH

        def split_residuals(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for packed, cells in (batch.columns for batch in batches):
                residuals = unpack_unit_vectors(packed, width) - centroids.vectors(
                    np.asarray(cells)
                )
                subvectors = [
                    part.tobytes()
                    for part in np.split(residuals, subspace_count, axis=1)
                ]
                yield pa.record_batch(
                    {"at": np.arange(subspace_count, dtype="i4"), "rows": subvectors}
                )

        def fit_subspace(group: pa.Table) -> pa.Table:
            rows = np.frombuffer(b"".join(group["rows"].to_pylist())).reshape(
                -1, SUBVECTOR_WIDTH
            )
            codebook = _fit_codebook(rows[np.lexsort(rows.T)]).reshape(1, -1)
            return pa.table(
                {"at": group["at"][:1], "entries": linalg.to_lists(codebook)}
            )

        sample = centroids.assign(self._sample(SAMPLE_ROWS)).select(
            "embedding", "cluster"
        )
        partition_count = min(
            subspace_count, self._spark.sparkContext.defaultParallelism
        )
        subvectors = sample.mapInArrow(
            split_residuals, "at int, rows binary"
        ).repartitionById(partition_count, "at")
        fitted = (
            subvectors.groupBy("at")
            .applyInArrow(fit_subspace, "at int, entries array<double>")
            .toArrow()
        )
        codebooks = np.zeros((subspace_count, CODEBOOK_SIZE * SUBVECTOR_WIDTH))
        codebooks[np.asarray(fitted["at"])] = linalg.to_matrix(
            fitted["entries"], codebooks.shape[1]
        )
        return codebooks


def _fit_codebook(rows: np.ndarray) -> np.ndarray:
    """Fit a codebook with k-means.

    If there are too few distinct rows, pad it with copies of the first codeword. The copies are
    never selected because ties go to the lowest index.
    """
    codebook = linalg.init_centroids(rows, CODEBOOK_SIZE)
    for _ in range(_KMEANS_ITERATIONS):
        sums, counts = linalg.sums_by_label(
            rows, _find_nearest_codewords(rows, codebook)
        )
        codebook = sums / counts[:, None]
    return np.vstack(
        [codebook, codebook[:1].repeat(CODEBOOK_SIZE - len(codebook), axis=0)]
    )


def _find_nearest_codewords(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    _, unique_ids = np.unique(entries, axis=0, return_index=True)
    unique_ids.sort()
    weights = np.vstack(
        [entries[unique_ids].T, -np.square(entries[unique_ids]).sum(axis=1) / 2]
    )
    augmented = np.column_stack([rows, np.ones(len(rows))])
    batches = np.array_split(augmented, len(rows) // 512 + 1)
    return unique_ids[
        np.concatenate([(batch @ weights).argmax(axis=1) for batch in batches])
    ]
