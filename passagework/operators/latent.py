"""An embedding model trained on the corpus using latent semantic analysis of TF-IDF weights.

The leading singular vectors are computed by subspace iteration (Halko, Martinsson and Tropp, 2011).
Each iteration is one pass over the texts, with partial results summed in Spark. Feature hashing
bounds the model size without dropping any terms from the vocabulary.
"""

import hashlib
import re
import zlib
from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework import linalg
from passagework.functions.vectors import sum_vectors
from passagework.session import ship_package
from passagework.sources.tables import FolderTable

NUM_FEATURES = 1 << 17

# A term is a lowercased alphanumeric run, or a whitespace-delimited token with no alphanumerics.
_TERM_RE = re.compile(r"[^\W_]+|(?<!\S)(?:[^\w\s]|_)++(?!\S)")


@dataclass(frozen=True)
class LatentEmbedder:
    """An LSA model. ``features`` maps each hashed feature to its row in ``idf`` and ``basis``."""

    features: dict[int, int]
    idf: np.ndarray
    basis: np.ndarray

    @property
    def name(self) -> str:
        """An identifier specific to this fit, as vectors from different fits are not comparable."""
        return f"latent:{hashlib.sha256(self.basis.tobytes()).hexdigest()[:16]}"

    @property
    def width(self) -> int:
        return self.basis.shape[1]

    def __call__(self, texts: list[str]) -> np.ndarray:
        """Embed ``texts``. A text with no known terms maps to the zero vector."""
        return np.array(
            [
                weights @ self.basis[indices]
                for indices, weights in map(self.weigh, texts)
            ]
        )

    def weigh(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and L2-normalised TF-IDF weights of a text's known terms."""
        counts = Counter(map(self.features.get, _hash_terms(text)))
        counts.pop(None, None)
        indices = np.fromiter(counts, np.intp)
        weights = (1 + np.log(np.fromiter(counts.values(), float))) * self.idf[indices]
        return indices, (weights / np.sqrt(weights @ weights)).astype(np.float32)

    def save(self, spark: SparkSession, folder: str) -> None:
        columns = {
            "feature": pa.array(self.features.keys(), pa.int64()),
            "idf": self.idf,
            "vector": linalg.to_lists(self.basis),
        }
        df = spark.createDataFrame(pa.table(columns))
        FolderTable(spark, folder).overwrite(df, width=self.width)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LatentEmbedder":
        table = FolderTable(spark, folder)
        width = table.versions.committed().properties["width"]
        saved = table.read().toArrow().sort_by("feature")
        basis = linalg.to_matrix(saved["vector"], width).astype(np.float32)
        return cls(
            _build_feature_index(saved["feature"]), saved["idf"].to_numpy(), basis
        )


def fit_latent_embedder(
    df: DataFrame, text_col: str, width: int = 128, num_iterations: int = 2
) -> LatentEmbedder:
    """Fit an LSA model on all terms in ``text_col``."""
    ship_package(df.sparkSession)
    texts = df.select(F.col(text_col).alias("text")).dropna()
    counts = texts.mapInArrow(
        _count_document_frequencies, "feature long, texts long"
    ).groupBy("feature")
    doc_freqs = counts.agg(F.sum("texts").alias("texts")).toArrow().sort_by("feature")
    idf = np.log((texts.count() + 1) / doc_freqs["texts"].to_numpy())
    initial_basis = np.random.default_rng(0).standard_normal(
        (len(doc_freqs), width), np.float32
    )
    model = LatentEmbedder(
        _build_feature_index(doc_freqs["feature"]), idf, initial_basis
    )
    for _ in range(num_iterations if model.features else 0):
        model = replace(
            model, basis=_orthonormalize(_multiply_by_gram_matrix(texts, model))
        )
    return model


def _hash_terms(text: str) -> list[int]:
    return [
        zlib.crc32(term.encode()) % NUM_FEATURES
        for term in _TERM_RE.findall(text.lower())
    ]


def _count_document_frequencies(batches):
    """Yield the document frequency of each feature within a partition."""
    counts = np.zeros(NUM_FEATURES, np.int64)
    for batch in batches:
        for text in batch["text"].to_pylist():
            counts[_hash_terms(text)] += 1
    nonzero_features = np.flatnonzero(counts)
    yield pa.record_batch(
        {"feature": nonzero_features, "texts": counts[nonzero_features]}
    )


def _multiply_by_gram_matrix(texts: DataFrame, model: LatentEmbedder) -> np.ndarray:
    """Compute ``A.T @ A @ basis``, where ``A`` is the TF-IDF matrix with one row per text."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast(model)

    def multiply_partition(batches):
        model = broadcast_model.value
        product = np.zeros(model.basis.shape, np.float32)
        for batch in batches:
            for indices, weights in map(model.weigh, batch["text"].to_pylist()):
                product[indices] += np.outer(weights, weights @ model.basis[indices])
        nonzero_rows = np.flatnonzero(product.any(axis=1))
        yield pa.record_batch(
            {"row": nonzero_rows, "part": linalg.to_lists(product[nonzero_rows])}
        )

    partial_products = texts.mapInArrow(
        multiply_partition, "row long, part array<float>"
    )
    sums = (
        partial_products.groupBy("row")
        .agg(sum_vectors("part").alias("total"))
        .toArrow()
    )
    broadcast_model.destroy()
    product = np.zeros(model.basis.shape)
    product[sums["row"].to_numpy()] = linalg.to_matrix(sums["total"], model.width)
    return product


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for the column space of ``matrix``, zero-padded to its shape."""
    left_vectors, singular_values, _ = np.linalg.svd(matrix, full_matrices=False)
    basis = np.zeros(matrix.shape, np.float32)
    basis[:, : len(singular_values)] = left_vectors * (
        singular_values > singular_values[0] * 1e-6
    )
    return basis


def _build_feature_index(features: pa.ChunkedArray) -> dict[int, int]:
    return {feature: index for index, feature in enumerate(features.to_pylist())}
