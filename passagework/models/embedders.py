"""Embedding models. Each is a small picklable object that loads its weights once per worker."""

import functools
import hashlib
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from numpy.typing import ArrayLike

from passagework.models.onnx import OnnxEmbedder
from passagework.models.optional import (
    genai_client,
    genai_quota,
    import_optional_dependency,
)
from passagework.schemas import SNAPSHOT_EMBEDDING_DIM, STORE_EMBEDDING_DIM


class Embedder(Protocol):
    """Maps each text to a ``width``-dimensional vector. ``name`` is saved with the vectors."""

    name: str
    width: int

    def __call__(self, texts: list[str]) -> ArrayLike: ...


def validate_embeddings(
    embedder: Embedder, embeddings: ArrayLike, n_texts: int
) -> np.ndarray:
    """Return ``embeddings`` as a matrix, checking its shape so vectors stay aligned with texts."""
    matrix = np.asarray(embeddings)
    if matrix.shape != (n_texts, embedder.width):
        raise ValueError(
            f"{embedder.name} was asked for {n_texts} vectors of width {embedder.width} "
            f"but returned the shape {matrix.shape}"
        )
    return matrix


@dataclass(frozen=True)
class HashingEmbedder:
    """Signed feature hashing (Weinberger et al., ICML 2009), a baseline that needs no weights.

    It captures lexical rather than semantic similarity. Each word occurrence adds 1 or -1 at an
    index determined by the word's MD5 hash.
    """

    width: int = SNAPSHOT_EMBEDDING_DIM
    name = "hashing"

    def __call__(self, texts: list[str]) -> np.ndarray:
        n_buckets = 2 * self.width
        counts = np.empty((len(texts), n_buckets))
        for row_idx, text in enumerate(texts):
            hashes = np.fromiter(map(_hash_word, text.split()), np.int64)
            counts[row_idx] = np.bincount(hashes % n_buckets, minlength=n_buckets)
        return counts[:, : self.width] - counts[:, self.width :]


@functools.lru_cache(maxsize=1 << 17)
def _hash_word(word: str) -> int:
    return int.from_bytes(
        hashlib.md5(word.encode(), usedforsecurity=False).digest()[:4], "big"
    )


@dataclass(frozen=True)
class SentenceEmbedder:
    """A pretrained ``sentence-transformers`` model that runs on the workers."""

    model: str = "all-MiniLM-L6-v2"
    width: int = SNAPSHOT_EMBEDDING_DIM

    def __post_init__(self):
        import_optional_dependency("sentence_transformers", "sentence-transformers")

    @property
    def name(self) -> str:
        return f"sentence:{self.model}"

    def __call__(self, texts: list[str]) -> np.ndarray:
        return _load_sentence_model(self.model).encode(texts, batch_size=len(texts))


@functools.cache
def _load_sentence_model(model: str):
    return import_optional_dependency(
        "sentence_transformers", "sentence-transformers"
    ).SentenceTransformer(model)


@dataclass(frozen=True)
class GenAIEmbedder:
    """A hosted model called via the Google Gen AI client. Use with a rate-limited call policy."""

    model: str = "text-embedding-004"
    width: int = STORE_EMBEDDING_DIM

    def __post_init__(self):
        import_optional_dependency("google.genai", "google-genai")

    @property
    def name(self) -> str:
        return f"genai:{self.model}"

    def __call__(self, texts: list[str]) -> list[list[float]]:
        with genai_quota():
            response = genai_client().models.embed_content(
                model=self.model, contents=texts
            )
        return [embedding.values for embedding in response.embeddings]


_EMBEDDER_FAMILIES = {
    "sentence": SentenceEmbedder,
    "onnx": OnnxEmbedder,
    "genai": GenAIEmbedder,
}


def create_embedder(name: str, width: int) -> Embedder:
    """Create a built-in embedder by name: ``hashing`` or ``<family>:<model>``."""
    if name == HashingEmbedder.name:
        return HashingEmbedder(width)
    family, _, model = name.partition(":")
    if family not in _EMBEDDER_FAMILIES or not model:
        raise ValueError(f"{name!r} is not a built-in embedding model")
    return _EMBEDDER_FAMILIES[family](model, width)
