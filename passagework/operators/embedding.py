"""Embed a text column. Only that column is sent to Python.

Null or blank text gets a null ``embedding``. Spark repeats model calls with every action, so
materialise any result that is reused.
"""

from collections.abc import Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.joins import Lookup
from passagework.linalg import to_lists
from passagework.models.calls import IN_PROCESS_POLICY, CallPolicy, QuotaExceeded
from passagework.models.embedders import Embedder, validate_embeddings
from passagework.models.pacing import AdaptivePolicy
from passagework.operators.numbering import number_rows
from passagework.schemas import DOUBLE, INT, LONG, VECTOR, struct
from passagework.session import ship_package

# Vectors can be far larger than their texts, so tasks emit them in slices of this many values.
MAX_VALUES_PER_SLICE = 1 << 19

_DTYPES = {"float": np.float32, "double": np.float64}
_RESULT_TYPE_TEMPLATE = (
    "struct<embedding: array<{}>, error: string, attempts: int, waited_seconds: int>"
)
_SCHEDULED_RESULT_SCHEMA = struct(
    embedding=VECTOR,
    caller=INT,
    call_no=LONG,
    sent_at=DOUBLE,
    refusals=LONG,
    waited=DOUBLE,
)


def try_embed(
    df: DataFrame,
    text_col: str,
    embedder: Embedder,
    policy: CallPolicy = IN_PROCESS_POLICY,
    precision: str = "float",
) -> DataFrame:
    """Add ``embedding`` and ``error``. Rows that exhaust retries are kept, with ``error`` set."""

    def embed_batch(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        indices = np.flatnonzero(_non_blank_mask(values))
        size = policy.batch_size
        request_indices = [
            indices[start : start + size] for start in range(0, len(indices), size)
        ]
        return _call_model(values, request_indices, embedder, policy, precision)

    def embed_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        step = policy.batch_size * _calls_per_slice(embedder, policy)
        for texts in batches:
            boundaries = np.flatnonzero(_non_blank_mask(texts.to_pylist()))[step::step]
            for start, end in pairwise([0, *boundaries.tolist(), len(texts)]):
                yield embed_batch(texts[start:end])

    ship_package(df.sparkSession)
    # Mark the UDF nondeterministic so the optimiser does not duplicate it in downstream filters.
    embed_udf = F.arrow_udf(
        embed_slices, _RESULT_TYPE_TEMPLATE.format(precision)
    ).asNondeterministic()
    return (
        policy.assign_callers(df)
        .withColumn("_outcome", embed_udf(text_col))
        .withColumns({name: F.col("_outcome")[name] for name in ("embedding", "error")})
        .drop("_outcome")
    )


def embed(
    df: DataFrame,
    text_col: str,
    embedder: Embedder,
    policy: CallPolicy = IN_PROCESS_POLICY,
    precision: str = "float",
) -> DataFrame:
    """Add ``embedding``. The job fails if any row exhausts its retries."""
    failure = F.raise_error(
        F.concat(F.lit("the embedding model kept failing: "), "error")
    )
    checked = F.when(F.col("error").isNull(), F.col("embedding")).otherwise(failure)
    embedded = try_embed(df, text_col, embedder, policy, precision)
    return embedded.withColumn("embedding", checked).drop("error")


def embed_distinct(
    df: DataFrame,
    text_col: str,
    embedder: Embedder,
    policy: CallPolicy = IN_PROCESS_POLICY,
) -> DataFrame:
    """Add ``embedding``, sending each distinct text to the model once."""
    vectors = embed(df.select(text_col).distinct(), text_col, embedder, policy)
    return Lookup.of(vectors, [text_col]).join(df.drop("embedding"), "left")


def embed_in_report_batches(
    chunks: DataFrame, embedder: Embedder, policy: CallPolicy
) -> DataFrame:
    """Embed each report's chunks in consecutive batches and record the result of every batch.

    Batching is independent of input partitioning, so a failed batch can be identified and
    retried. Each chunk gets its ``batch_no`` and ``slot``, the batch's ``attempts``,
    ``waited_seconds`` and ``error``, and its ``embedding``.
    """

    def embed_batches(batches: pa.Array) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(batches.value_lengths())])
        request_indices = [np.arange(start, end) for start, end in pairwise(offsets)]
        results = _call_model(
            batches.flatten().to_pylist(), request_indices, embedder, policy, "double"
        )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), results)

    ship_package(chunks.sparkSession)
    embed_udf = F.arrow_udf(
        embed_batches, f"array<{_RESULT_TYPE_TEMPLATE.format('double')}>"
    )
    texts = chunks.filter(F.col("chunk").isNotNull()).select(
        "source", "chunk_index", "chunk"
    )
    numbered = number_rows(
        texts, ["chunk_index"], ties=["chunk"], within=["source"]
    ).withColumn(
        "batch_no", F.call_function("div", F.col("position"), F.lit(policy.batch_size))
    )
    batch_chunks = F.sort_array(
        F.collect_list(F.struct("position", "chunk_index", "chunk"))
    )
    return (
        policy.assign_callers(numbered, "source", "batch_no")
        .groupBy("source", "batch_no")
        .agg(batch_chunks.alias("member"))
        .withColumn("outcome", embed_udf.asNondeterministic()("member.chunk"))
        .select(
            "*", F.posexplode(F.arrays_zip("member", "outcome")).alias("slot", "row")
        )
        .select(
            "source",
            "batch_no",
            "slot",
            "row.member.chunk_index",
            "row.member.chunk",
            "row.outcome.*",
        )
    )


def embed_with_schedule(
    df: DataFrame, text_col: str, embedder: Embedder, policy: AdaptivePolicy
) -> DataFrame:
    """Replace ``text_col``, which must be non-blank, with ``embedding`` and request metadata.

    Each row gets its ``caller``, that caller's zero-based ``call_no``, the ``sent_at`` time, and
    the caller's cumulative ``refusals`` and seconds ``waited``. The job fails if any row exhausts
    its retries.
    """
    passthrough = df.drop(text_col).schema

    def embed_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        response = policy.call(embedder, batch[text_col].to_pylist())
        caller = policy.caller
        if response.error:
            raise QuotaExceeded(f"{response.attempts} calls in a row were refused")
        vectors = validate_embeddings(embedder, response.value, len(batch)).astype(
            np.float64
        )
        partition_id = np.int32(TaskContext.get().partitionId())
        metadata = (
            partition_id,
            caller.calls - 1,
            float(caller.sent_at),
            caller.refusals,
            caller.waited,
        )
        result_cols = to_lists(vectors), *(
            np.full(len(batch), value) for value in metadata
        )
        return pa.record_batch(
            [*batch.select(passthrough.names), *result_cols],
            passthrough.names + _SCHEDULED_RESULT_SCHEMA.names,
        )

    def embed_partition(batches):
        for batch in batches:
            starts = range(0, len(batch), policy.batch_size)
            for slice_starts in batched(starts, _calls_per_slice(embedder, policy)):
                yield pa.concat_batches(
                    [
                        embed_batch(batch.slice(start, policy.batch_size))
                        for start in slice_starts
                    ]
                )

    ship_package(df.sparkSession)
    return policy.assign_callers(df).mapInArrow(
        embed_partition, struct(passthrough, _SCHEDULED_RESULT_SCHEMA).toNullable()
    )


def _calls_per_slice(embedder: Embedder, policy: CallPolicy) -> int:
    return max(1, MAX_VALUES_PER_SLICE // (embedder.width * policy.batch_size))


def _non_blank_mask(texts: list[str | None]) -> np.ndarray:
    return np.array([bool(text) and not text.isspace() for text in texts], bool)


def _call_model(
    texts: list[str | None],
    request_indices: list[np.ndarray],
    embedder: Embedder,
    policy: CallPolicy,
    precision: str,
) -> pa.StructArray:
    """Send one request per index array in ``request_indices`` and return a result per text."""
    vectors = np.empty((len(texts), embedder.width), _DTYPES[precision])
    succeeded = np.zeros(len(texts), bool)
    errors = np.full(len(texts), None)
    attempts, waited_seconds = np.zeros((2, len(texts)), np.int32)
    for indices in request_indices:
        response = policy.call(embedder, [texts[i] for i in indices])
        attempts[indices], waited_seconds[indices] = (
            response.attempts,
            response.waited_seconds,
        )
        errors[indices] = response.error
        if response.error is None:
            vectors[indices] = validate_embeddings(
                embedder, response.value, len(indices)
            )
            succeeded[indices] = True
    columns = {
        "embedding": to_lists(vectors, succeeded & _non_blank_mask(texts)),
        "error": pa.array(errors, pa.string()),
        "attempts": pa.array(attempts),
        "waited_seconds": pa.array(waited_seconds),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
