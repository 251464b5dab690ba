"""Encodings of the ``embedding`` column and their conversion to NumPy matrices."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from passagework import linalg
from passagework.models.calls import IN_PROCESS_POLICY
from passagework.models.embedders import Embedder, validate_embeddings
from passagework.schemas import BINARY, struct
from passagework.session import limit_batch_bytes, ship_package


@dataclass(frozen=True)
class Vectors:
    """Plain arrays of ``width`` numbers. Other encodings override ``fits`` and ``matrix``."""

    width: int

    @classmethod
    def of(cls, encoding: "int | Vectors") -> "Vectors":
        """Return ``encoding`` unchanged, or a plain array encoding if given an integer width."""
        return cls(encoding) if isinstance(encoding, int) else encoding

    def fits(self) -> Column:
        """Return a predicate for rows whose ``embedding`` can be decoded by ``matrix``."""
        return F.array_size("embedding") == self.width

    def matrix(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return linalg.to_matrix(column, self.width)

    def scores(
        self, questions: np.ndarray, rows: pa.Table, matrix: np.ndarray
    ) -> np.ndarray:
        """Compute the cosine similarity of each question to each row returned by ``usable``."""
        return linalg.cosines(questions, matrix)

    def usable(self, table: pa.Table) -> tuple[pa.Table, np.ndarray]:
        """Filter to rows with finite, non-zero vectors and return the rows and vectors separately.

        Validating the values here is much cheaper than in the JVM.
        """
        rows = table.drop_columns("embedding")
        matrix = self.matrix(table["embedding"])
        valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
        return (
            (rows, matrix)
            if valid.all()
            else (rows.take(np.flatnonzero(valid)), matrix[valid])
        )


@dataclass(frozen=True)
class EmbeddedTexts(Vectors):
    """Texts embedded on read by an in-process model, so no vector enters the JVM."""

    embedder: Embedder

    def fits(self) -> Column:
        return F.col("embedding").isNotNull()

    def matrix(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        texts = column.to_pylist()
        matrix = np.zeros((len(column), self.width))
        non_blank_indices = (i for i, text in enumerate(texts) if text.strip())
        for indices in map(
            list, batched(non_blank_indices, IN_PROCESS_POLICY.batch_size)
        ):
            response = self.embedder([texts[i] for i in indices])
            matrix[indices] = validate_embeddings(self.embedder, response, len(indices))
        return matrix


@dataclass(frozen=True)
class PackedVectors(Vectors):
    """Valid vectors serialised as raw bytes, in single precision where that is lossless.

    Spark copies binary values in bulk but arrays element by element, so vectors that are shuffled
    or read repeatedly are packed first.
    """

    def pack(
        self,
        df: DataFrame,
        input_encoding: Vectors | None = None,
        derive: Callable[[np.ndarray], list[np.ndarray]] | None = None,
        **fields: DataType,
    ) -> DataFrame:
        """Convert ``embedding`` from ``input_encoding`` to bytes, dropping invalid rows.

        ``derive`` computes additional ``fields`` from the vector matrix. Running it as a separate
        step would need a second Python worker per core.
        """
        input_encoding = input_encoding or Vectors(self.width)

        def pack_batches(batches):
            for batch in batches:
                rows, matrix = input_encoding.usable(pa.table(batch))
                if len(matrix):
                    packed = self.attached(rows, matrix)
                    columns = [*packed.columns, *(derive(matrix) if derive else [])]
                    yield from pa.table(
                        columns, [*packed.column_names, *fields]
                    ).to_batches()

        ship_package(df.sparkSession)
        limit_batch_bytes(df.sparkSession)
        schema = struct(
            df.drop("embedding").schema, embedding=BINARY, **fields
        ).toNullable()
        return df.filter(input_encoding.fits()).mapInArrow(pack_batches, schema)

    def attached(self, rows: pa.Table, matrix: np.ndarray) -> pa.Table:
        """Append ``matrix`` to ``rows`` as a packed ``embedding`` column. Runs inside a task."""
        columns = [*rows.columns, pa.array(self.to_bytes(matrix), pa.binary())]
        return pa.table(columns, [*rows.column_names, "embedding"])

    def to_bytes(self, matrix: np.ndarray) -> Iterable[bytes]:
        with np.errstate(over="ignore"):
            matrix_f32 = matrix.astype("<f4")
        lossless = (matrix_f32 == matrix).all(axis=1)
        return [
            (matrix_f32 if exact else matrix)[i].tobytes()
            for i, exact in enumerate(lossless)
        ]

    def fits(self) -> Column:
        return F.lit(True)

    def matrix(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        matrix = np.empty((len(column), self.width))
        for row, value in zip(matrix, column):
            packed = value.as_buffer()
            row[:] = np.frombuffer(
                packed, "<f4" if len(packed) == 4 * self.width else "<f8"
            )
        return matrix
