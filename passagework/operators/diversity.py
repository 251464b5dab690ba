"""Rerank hits for diversity with maximal marginal relevance (MMR; Carbonell and Goldstein, 1998).

Revised and republished reports add many near-duplicate passages to a store, which can fill a prompt
with redundant content. Their texts differ, so they can only be detected by vector similarity.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework import linalg
from passagework.functions.vectors import SCORE_SCALE
from passagework.joins import KeyedBatch, Lookup
from passagework.operators.blocks import DEFAULT_LIMITS, JoinLimits
from passagework.operators.encodings import PackedVectors
from passagework.operators.search import nearest
from passagework.schemas import DOUBLE, INT, STORE_EMBEDDING_DIM, struct


def select_diverse_hits(
    questions: DataFrame,
    store: DataFrame,
    k: int,
    depth: int = 50,
    variety: float = 0.3,
    width: int = STORE_EMBEDDING_DIM,
    limits: JoinLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Select ``k`` of each question's top ``depth`` hits by MMR. Inputs are as for ``nearest``.

    The top hit is selected first. Each subsequent selection maximises
    ``(1 - variety) * score - variety * overlap``, where ``overlap`` is the highest cosine
    similarity to any hit already selected. Ties go to the lower ``plain_rank`` (the original rank
    by score), so ``variety=0`` preserves the original order.

    A task holds the ``depth`` vectors of one question at a time, and no text.
    """
    if not 1 <= k <= depth or not 0 <= variety <= 1:
        raise ValueError("k must be from 1 to depth, and variety from 0 to 1")
    keys, payload_cols = (df.drop("embedding").columns for df in (questions, store))
    encoding = PackedVectors(width)
    schema = struct(
        questions.select(keys).schema, plain_rank=INT, rank=INT, overlap=DOUBLE
    )

    def rerank(hits: pa.Table) -> pa.Table:
        hits = hits.sort_by("rank")
        unit_vectors = linalg.unit_rows(encoding.matrix(hits["embedding"]))
        order, overlaps = _select_by_mmr(
            np.asarray(hits["score"]), unit_vectors, k, variety
        )
        selected = hits.select([*keys, "rank"]).take(order).columns
        ranks = np.arange(1, len(order) + 1, dtype=np.int32)
        return pa.table(
            [*selected, ranks, pa.array(overlaps, pa.float64())], schema.names
        )

    hashed_store = store.select(
        *payload_cols, F.xxhash64("embedding").alias("_vector"), "embedding"
    )
    candidates = KeyedBatch.of(
        nearest(questions, hashed_store, depth, width, limits=limits), ["_vector"]
    )
    vectors = encoding.pack(
        candidates.select_from(hashed_store.select("_vector", "embedding"))
    )
    vectors = Lookup.of(vectors.dropDuplicates(["_vector"]), ["_vector"])
    hit_lists = candidates.rows.select(*keys, "rank", "score", "_vector")
    hit_lists = vectors.join(hit_lists, salt=F.xxhash64(*keys)).groupBy(keys)
    reranked = hit_lists.applyInArrow(rerank, schema.toNullable())
    hits = candidates.rows.withColumnRenamed("rank", "plain_rank").join(
        reranked, [*keys, "plain_rank"]
    )
    return hits.select(*keys, "rank", *payload_cols, "score", "plain_rank", "overlap")


def _select_by_mmr(
    scores: np.ndarray, unit_vectors: np.ndarray, k: int, variety: float
) -> tuple[list[int], list[float | None]]:
    order = [0]
    overlaps = [None]
    max_similarity = np.full(len(scores), -1.0)
    while len(order) < min(k, len(scores)):
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[order[-1]]
        ).clip(max=1)
        mmr_scores = np.rint(
            ((1 - variety) * scores - variety * max_similarity) * SCORE_SCALE
        )
        mmr_scores[order] = -np.inf
        order.append(int(mmr_scores.argmax()))
        overlaps.append(max_similarity[order[-1]])
    return order, overlaps
