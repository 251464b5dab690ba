"""Exact search by cosine similarity.

Queries and stored rows are included only if their ``embedding`` has the expected dimension, is
finite and is non-zero.
"""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passagework import linalg
from passagework.frames import MaterializedFrame, materialize, measure
from passagework.functions.text import digest
from passagework.functions.vectors import is_valid_vector, ranking_score
from passagework.joins import KeyedBatch, Lookup
from passagework.models.embedders import Embedder
from passagework.operators.blocks import DEFAULT_LIMITS, BlockJoin, JoinLimits
from passagework.operators.embedding import embed
from passagework.operators.encodings import EmbeddedTexts, Vectors
from passagework.operators.kernels import (
    TopKKernel,
    TopKWithTiesKernel,
    HistogramKernel,
    ThresholdKernel,
)
from passagework.operators.selection import find_candidates, rank_hits, select_top_k
from passagework.schemas import DOUBLE, INT, LONG, STORE_EMBEDDING_DIM, struct
from passagework.session import ship_package

# Chunk columns returned with each hit, in tie-breaking order.
PASSAGE_COLUMNS = ["source", "chunk_index", "chunk_text"]

# Above this k, Spark no longer pushes the window rank limit below the shuffle.
MAX_RUNNING_K = 1000


def nearest(
    questions: DataFrame,
    store: DataFrame,
    k: int,
    vectors: int | Vectors = STORE_EMBEDDING_DIM,
    *,
    within: str | None = None,
    one_per: str | None = None,
    copies_once: bool = False,
    limits: JoinLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Join each query to its ``k`` most similar stored rows.

    The result has the columns of both sides except ``embedding``, plus ``rank`` (1-based),
    ``score`` and ``distance`` (1 minus the score). The query columns must uniquely identify a
    query. Ties are broken by the store's columns, in order. Duplicate rows each get their own rank.

    ``vectors`` is the vector dimension or encoding. ``within`` names an equi-join key between
    queries and rows. ``one_per`` keeps only the best row for each value of that column.
    ``copies_once`` does the same for rows that are identical except for their vector.

    Each task keeps a running top ``k`` per query, and only those rows are shuffled. For large query
    batches, ``chunk_text`` and later columns are fetched only for the final hits (late
    materialization). A very large ``k`` uses histogram-based selection, which also defers the text.
    All strategies return the same result.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    if one_per and copies_once:
        raise ValueError("give one_per or copies_once, not both")
    encoding = Vectors.of(vectors)
    keys = [name for name in questions.columns if name not in ("embedding", within)]
    payload = tiebreakers = [name for name in store.columns if name != "embedding"]
    if copies_once:
        one_per = "_copy"
        tiebreakers = [*payload, "_copy"]
        store = store.select(*payload, row_digest(payload).alias(one_per), "embedding")
    late_cols = (
        tiebreakers[tiebreakers.index("chunk_text") :]
        if "chunk_text" in tiebreakers[1:]
        else []
    )
    if k > MAX_RUNNING_K and not one_per and late_cols:
        narrow_store = _replace_late_columns_with_hash(store, late_cols, within)
        pairs, max_contenders = find_candidates(
            questions, narrow_store, k, encoding, within=within, limits=limits
        )
        hits = rank_hits(
            _fetch_late_columns(pairs, keys, store, late_cols),
            keys,
            tiebreakers,
            k + max_contenders,
        )
        hits = hits.filter(F.col("rank") <= k)
    elif k > MAX_RUNNING_K and not one_per:
        pairs = select_top_k(
            questions, store, k, encoding, within=within, limits=limits
        )
        hits = rank_hits(pairs, keys, tiebreakers, k)
    else:
        join = BlockJoin(
            TopKKernel(k, keys, tiebreakers, one_per),
            struct(),
            encoding,
            within,
            limits,
        )
        queries = join.prepare(questions)
        is_bulk = limits.call_for_tiles(queries) or queries.count * k > limits.tile_rows
        if (
            is_bulk
            and late_cols
            and (copies_once or not one_per or late_cols == [one_per])
        ):
            hits = select_top_hits(
                _search_with_late_materialization(join, queries, store, late_cols),
                k,
                keys,
                tiebreakers,
            )
        else:
            hits = _scan_top_k(join, queries, store, tiebreakers, F.row_number())
    return hits.select(
        *keys, "rank", *payload, "score", (1 - F.col("score")).alias("distance")
    )


def row_digest(columns: list[str]) -> Column:
    """Return a null-safe 32-byte hash of ``columns``."""
    return digest(F.to_json(F.struct(*columns)))


def select_top_hits(
    hits: DataFrame,
    k: int,
    keys: list[str],
    tiebreakers: list[str],
    rank_expr: Column | None = None,
) -> DataFrame:
    """Keep hits with ``rank <= k`` by score and ``tiebreakers``, using row_number by default."""
    window = Window.partitionBy(*keys).orderBy(
        ranking_score(F.col("score")).desc(), *tiebreakers
    )
    ranked = hits.withColumn(
        "rank", (F.row_number() if rank_expr is None else rank_expr).over(window)
    )
    return ranked.filter(F.col("rank") <= k)


def _scan_top_k(
    join: BlockJoin,
    queries: MaterializedFrame,
    store: DataFrame,
    tiebreakers: list[str],
    rank_expr: Column,
) -> DataFrame:
    kernel = join.kernel
    k, keys = kernel.k, kernel.keys
    input_schemas = (
        queries.rows.select(keys).schema,
        store.select(kernel.payload).schema,
    )
    schema = struct(*input_schemas, score=DOUBLE).toNullable()
    hits = replace(join, schema=schema, merge=kernel.merge).run(queries, store)
    if kernel.one_per:
        hits = select_top_hits(hits, 1, [*keys, kernel.one_per], tiebreakers)
    # With fewer queries than cores, merge in two stages so no task receives every block's hits.
    num_salts = store.sparkSession.sparkContext.defaultParallelism // max(
        1, queries.count
    )
    if num_salts > 1:
        hits = hits.withColumn("_lane", F.spark_partition_id() % num_salts)
        hits = select_top_hits(hits, k, [*keys, "_lane"], tiebreakers, rank_expr)
    return select_top_hits(hits, k, keys, tiebreakers, rank_expr)


def _search_with_late_materialization(
    join: BlockJoin, queries: MaterializedFrame, store: DataFrame, late_cols: list[str]
) -> DataFrame:
    """Return the top k hits plus ties at the cutoff, scanning with a hash of ``late_cols``."""
    k = join.kernel.k
    keys = join.kernel.keys
    early_cols = join.kernel.payload[: -len(late_cols)]
    narrow_store = _replace_late_columns_with_hash(store, late_cols, join.within)
    kernel = TopKWithTiesKernel(
        k, keys, [*early_cols, "_rest"], join.kernel.one_per and "_rest"
    )
    hits = _scan_top_k(
        replace(join, kernel=kernel), queries, narrow_store, early_cols, F.rank()
    )
    hits = select_top_hits(hits, k, [*keys, *kernel.payload], [])
    hits = materialize(hits.select(*keys, *kernel.payload, "score"))
    return _fetch_late_columns(
        hits, keys, store, late_cols, shuffled=join.limits.call_for_tiles(queries)
    )


def _hash_late_columns(late_cols: list[str]) -> Column:
    return F.xxhash64(*late_cols, *map(F.isnull, late_cols)).alias("_rest")


def _replace_late_columns_with_hash(
    store: DataFrame, late_cols: list[str], within: str | None
) -> DataFrame:
    """Replace the store's ``late_cols`` with the hash column ``_rest``."""
    early_cols = store.drop(*late_cols, "embedding").columns
    return store.select(
        *early_cols,
        *{within} & {*late_cols},
        _hash_late_columns(late_cols),
        "embedding",
    )


def _fetch_late_columns(
    hits: DataFrame,
    keys: list[str],
    store: DataFrame,
    late_cols: list[str],
    shuffled: bool = False,
) -> DataFrame:
    """Join the store's ``late_cols`` back onto materialized ``hits``, replacing their hash.

    If ``shuffled`` is set, those columns never pass through the driver, regardless of their size.
    """
    early_cols = store.drop(*late_cols, "embedding").columns
    hits = hits.select(*keys, "score", F.struct(*early_cols, "_rest").alias("_row"))
    hit_keys = Lookup.of(hits.select("_row").distinct(), ["_row"])
    keyed_store = store.select(
        F.struct(*early_cols, _hash_late_columns(late_cols)).alias("_row"), *late_cols
    )
    lookup = Lookup.of(
        hit_keys.join(keyed_store, "left_semi").dropDuplicates(["_row"]), ["_row"]
    )
    if shuffled:
        lookup = replace(lookup, is_small=False)
    joined = lookup.join(hits, salt=F.xxhash64(*keys))
    return joined.select(*keys, "_row.*", *late_cols, "score")


def nearest_passages(
    questions: DataFrame,
    store: DataFrame,
    k: int,
    width: int = STORE_EMBEDDING_DIM,
    key: str = "query_id",
) -> DataFrame:
    """Run ``nearest`` on the standard schemas: queries identified by ``key``, and chunk rows."""
    store = store.select(*PASSAGE_COLUMNS, "embedding")
    return nearest(questions.select(key, "embedding"), store, k, width)


def nearest_texts(
    questions: DataFrame, store: DataFrame, k: int, embedder: Embedder, **options
) -> DataFrame:
    """Run ``nearest`` on inputs that both have a ``text`` column instead of ``embedding``.

    An in-process model embeds the store during the search, and its vectors are not persisted.
    """
    queries = embed(questions, "text", embedder, precision="double").drop("text")
    stored = store.withColumnRenamed("text", "embedding")
    return nearest(
        queries, stored, k, EmbeddedTexts(embedder.width, embedder), **options
    )


def nearest_distinct_passages(
    questions: DataFrame, store: DataFrame, k: int, width: int = STORE_EMBEDDING_DIM
) -> DataFrame:
    """Return each query's top ``k`` distinct texts, with the number of stored ``copies``."""
    hits = nearest(
        questions,
        store.select(*PASSAGE_COLUMNS, "embedding"),
        k,
        width,
        one_per="chunk_text",
    )
    hit_batch = KeyedBatch.of(hits, ["chunk_text"])
    copy_count = F.count_if(is_valid_vector("embedding", width)).alias("copies")
    return hit_batch.join_per_key(
        hit_batch.select_from(store).groupBy("chunk_text").agg(copy_count), "inner"
    )


def similarity_join(
    questions: DataFrame,
    store: DataFrame,
    min_score: float,
    vectors: int | Vectors = STORE_EMBEDDING_DIM,
    *,
    within: str | None = None,
    limits: JoinLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Join each query to every stored row whose ``score`` is at least ``min_score``.

    Arguments and output columns match ``nearest``, without rank and distance. The number of matches
    is unbounded, so pass narrow rows. Each task holds only a bounded number of matches at a time.
    """
    keys = [name for name in questions.columns if name not in ("embedding", within)]
    payload = store.drop("embedding").schema
    max_tile_side = math.isqrt(linalg.MAX_BLOCK_VALUES)
    schema = struct(questions.select(keys).schema, payload, score=DOUBLE).toNullable()
    tile_questions = min(max_tile_side, limits.tile_questions)
    tile_rows = min(max_tile_side, limits.tile_rows)
    limits = replace(limits, tile_questions=tile_questions, tile_rows=tile_rows)
    kernel = ThresholdKernel(min_score, keys, payload.names)
    join = BlockJoin(kernel, schema, Vectors.of(vectors), within, limits)
    return join.run(join.prepare(questions), store)


def compute_score_histogram(
    questions: DataFrame,
    store: DataFrame,
    width: int = STORE_EMBEDDING_DIM,
    buckets_per_unit: int = 20,
    limits: JoinLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Count stored rows per query and score bucket, with a running total from the top bucket."""
    keys = [name for name in questions.columns if name != "embedding"]
    schema = struct(
        questions.select(keys).schema, bucket=INT, chunk_count=LONG
    ).toNullable()
    kernel = HistogramKernel(keys, buckets_per_unit)
    join = BlockJoin(kernel, schema, Vectors(width), limits=limits, merge=kernel.merge)
    counts = join.run(join.prepare(questions), store.select("embedding"))
    cumulative_window = Window.partitionBy(*keys).orderBy(F.desc("bucket"))
    return (
        counts.groupBy(*keys, "bucket")
        .agg(F.sum("chunk_count").alias("chunk_count"))
        .withColumn("at_or_above", F.sum("chunk_count").over(cumulative_window))
    )


def rescore(
    candidates: DataFrame,
    questions: DataFrame,
    store: DataFrame,
    k: int,
    vectors: int | Vectors,
) -> DataFrame:
    """Return each query's top ``k`` materialized candidates by exact ``score``, with ``rank``.

    ``candidates`` holds pairs as in ``score_pairs``. A pair listed twice can occupy two ranks.
    """
    scores = score_pairs(candidates, questions, store, vectors)
    tiebreakers = candidates.drop("query_id").columns
    top_hits = select_top_hits(scores, k, ["query_id"], tiebreakers)
    return select_top_hits(
        candidates.join(top_hits, candidates.columns), k, ["query_id"], tiebreakers
    )


def score_pairs(
    pairs: DataFrame,
    questions: DataFrame,
    store: DataFrame,
    vectors: int | Vectors = STORE_EMBEDDING_DIM,
    limits: JoinLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return each distinct pair with its query's highest ``score`` among the matching stored rows.

    ``pairs`` has ``query_id`` and the store columns to use as join keys. If the queries are small
    enough to broadcast, each stored vector is transferred once, with the list of its query IDs.
    """
    ship_package(store.sparkSession)
    join_keys = [name for name in pairs.columns if name != "query_id"]
    encoding = Vectors.of(vectors)
    stored = store.select(*join_keys, "embedding")
    valid_queries = questions.filter(is_valid_vector("embedding", encoding.width))
    queries = measure(valid_queries.select("query_id", "embedding"))
    if queries.bytes <= limits.broadcast_bytes:
        scores = _score_against_broadcast(
            pairs, queries.rows, stored, join_keys, encoding
        )
        return scores.groupBy(pairs.columns).agg(F.max("score").alias("score"))

    # Otherwise, treat each pair as a separate query that searches only the rows with its join key.
    serialized_key = F.to_json(F.struct(*join_keys)).alias("_named")
    pair_queries = Lookup(queries.rows, ["query_id"], is_small=False).join(
        pairs.dropna().distinct()
    )
    inputs = pair_queries.select("*", serialized_key), stored.select(
        serialized_key, "embedding"
    )
    top_hits = nearest(*inputs, 1, encoding, within="_named", limits=limits)
    return top_hits.select(*pairs.columns, "score")


def _score_against_broadcast(
    pairs: DataFrame,
    questions: DataFrame,
    store: DataFrame,
    join_keys: list[str],
    encoding: Vectors,
) -> DataFrame:
    broadcast_queries = store.sparkSession.sparkContext.broadcast(questions.toArrow())

    def score_batches(batches):
        query_vectors = linalg.unit_rows(
            linalg.to_matrix(broadcast_queries.value["embedding"], encoding.width)
        )
        for batch in batches:
            stored, vectors = encoding.usable(pa.table(batch))
            vectors, norms = linalg.rescale_with_norms(vectors)
            query_id_lists = stored["askers"].combine_chunks()
            query_ids = query_id_lists.flatten()
            row_indices = query_id_lists.value_parent_indices().to_numpy()
            query_indices = pc.index_in(
                query_ids, broadcast_queries.value["query_id"]
            ).to_numpy()
            unique_query_indices, order, starts = linalg.runs(query_indices)
            dot_products = np.empty(len(row_indices))
            for query_index, pair_indices in zip(
                unique_query_indices, np.split(order, starts[1:])
            ):
                dot_products[pair_indices] = (
                    vectors[row_indices[pair_indices]] @ query_vectors[query_index]
                )
            scores = pa.array((dot_products / norms[row_indices]).clip(-1, 1))
            result = (
                stored.select(join_keys)
                .take(row_indices)
                .append_column("query_id", query_ids)
            )
            yield from result.append_column("score", scores).to_batches()

    # Each list is bounded by the number of queries, which the caller has already checked.
    matched_pairs = pairs.join(
        F.broadcast(questions.select("query_id")), "query_id", "left_semi"
    )
    query_ids_by_key = matched_pairs.groupBy(join_keys).agg(
        F.collect_set("query_id").alias("askers")
    )
    schema = struct(
        pairs.select(*join_keys, "query_id").schema, score=DOUBLE
    ).toNullable()
    return (
        Lookup.of(query_ids_by_key, join_keys)
        .join(store.filter(encoding.fits()))
        .mapInArrow(score_batches, schema)
    )
