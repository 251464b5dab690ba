"""BM25 keyword search (Robertson and Zaragoza, 2009) and hybrid keyword and vector search.

The first scan computes the document frequency of each query term. In the second, each task builds
postings for its own passages, scores all queries, and keeps a running top k. This avoids producing
a row for every query-passage pair when a term is common.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.frames import MAX_BROADCAST_BYTES, measure
from passagework.functions.text import extract_terms, terms
from passagework.functions.vectors import SCORE_SCALE
from passagework.joins import Lookup
from passagework.operators.kernels import TopKKernel
from passagework.operators.search import PASSAGE_COLUMNS, select_top_hits, nearest
from passagework.schemas import DOUBLE, STORE_EMBEDDING_DIM, struct
from passagework.session import ship_package


@dataclass(frozen=True)
class Bm25:
    """BM25 with term frequency ``saturation`` (k1) and length normalisation ``length_bias`` (b)."""

    saturation: float = 1.2
    length_bias: float = 0.75
    broadcast_bytes: int = MAX_BROADCAST_BYTES

    def search(self, questions: DataFrame, passages: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` passages per ``query_id`` that share a term with its ``question``.

        The result has ``rank``, ``score``, and the passage columns, which break ties. Terms are
        extracted from ``chunk_text``. Every row counts as a passage, and null text has no terms.
        Each ``broadcast_bytes`` of queries requires another scan of the passages.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        ship_package(passages.sparkSession)
        corpus = measure(
            passages, length=F.avg(F.size(extract_terms(F.col("chunk_text"))))
        )
        passages, mean_length = corpus.spread(), corpus.facts["length"]
        queries = measure(_compute_term_weights(questions, passages, corpus.count))
        num_batches = max(1, math.ceil(queries.bytes / self.broadcast_bytes))
        batch_id = F.pmod(F.xxhash64("query_id"), F.lit(num_batches))
        batches = (queries.rows.filter(batch_id == i) for i in range(num_batches))
        hits = reduce(
            DataFrame.union, (self._scan(q, passages, k, mean_length) for q in batches)
        )
        return select_top_hits(hits, k, ["query_id"], passages.columns)

    def weight[T: (np.ndarray, Column)](
        self, term_freq: T, length: T, mean_length: float
    ) -> T:
        """Return the BM25 weight, before IDF, of a term in a passage of ``length`` terms."""
        length_norm = 1 - self.length_bias + self.length_bias * length / mean_length
        return (
            (self.saturation + 1)
            * term_freq
            / (term_freq + self.saturation * length_norm)
        )

    def _scan(
        self, queries: DataFrame, passages: DataFrame, k: int, mean_length: float
    ) -> DataFrame:
        broadcast_queries = passages.sparkSession.sparkContext.broadcast(
            queries.toArrow()
        )
        kernel = TopKKernel(k, ["query_id"], passages.columns)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_hits = []
            for batch in batches if len(broadcast_queries.value) else ():
                hits = self._best_of(
                    broadcast_queries.value, pa.table(batch), k, mean_length
                )
                top_hits = [kernel.merge(pa.concat_tables([*top_hits, hits]))]
            return (batch for hits in top_hits for batch in hits.to_batches())

        schema = struct(
            queries.select("query_id").schema, passages.schema, score=DOUBLE
        )
        with_terms = passages.withColumn("_terms", extract_terms(F.col("chunk_text")))
        return with_terms.mapInArrow(search_partition, schema.toNullable())

    def _best_of(
        self, queries: pa.Table, batch: pa.Table, k: int, mean_length: float
    ) -> pa.Table:
        sort_keys = [(name, "ascending") for name in batch.column_names[:-1]]
        batch = batch.take(pc.sort_indices(batch, sort_keys, null_placement="at_start"))
        passage_terms = batch["_terms"].combine_chunks()
        query_terms = queries["terms"].combine_chunks()
        encoded = query_terms.flatten().dictionary_encode()
        postings, weights = self._postings(
            passage_terms, encoded.dictionary, mean_length
        )

        term_idfs = zip(
            encoded.indices.to_pylist(),
            pc.list_flatten(queries["rarities"]).to_pylist(),
        )
        hit_indices, scores = [], []
        for term_count in query_terms.value_lengths().to_pylist():
            totals = np.zeros(len(batch))
            for term_id, idf in islice(term_idfs, term_count):
                totals[postings[term_id]] += idf * weights[term_id]
            candidates = np.flatnonzero(totals)
            costs = -np.rint(totals[candidates] * SCORE_SCALE)
            hit_indices.append(candidates[np.argsort(costs, kind="stable")[:k]])
            scores.append(totals[hit_indices[-1]])
        query_ids = queries["query_id"].take(
            np.arange(len(queries)).repeat(list(map(len, hit_indices)))
        )
        hits = batch.drop_columns("_terms").take(np.concatenate(hit_indices))
        return hits.add_column(0, "query_id", query_ids).append_column("score", scores)

    def _postings(
        self, passage_terms: pa.ListArray, vocabulary: pa.Array, mean_length: float
    ) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Build posting lists (passage indices and term weights) for each ``vocabulary`` term."""
        term_ids = np.asarray(
            pc.index_in(passage_terms.flatten(), vocabulary).fill_null(-1), np.int64
        )
        pairs = term_ids * len(passage_terms) + np.asarray(
            passage_terms.value_parent_indices()
        )
        pairs, term_freqs = np.unique(pairs[term_ids >= 0], return_counts=True)
        term_ids, passage_indices = np.divmod(pairs, len(passage_terms))
        lengths = np.asarray(passage_terms.value_lengths())[passage_indices]
        weights = self.weight(term_freqs, lengths, mean_length)
        split_points = np.searchsorted(term_ids, np.arange(1, len(vocabulary)))
        return np.split(passage_indices, split_points), np.split(weights, split_points)


def inverse_document_frequency(doc_freq: Column, passage_count: int) -> Column:
    """Return the IDF of a term that occurs in ``doc_freq`` passages. Always positive."""
    return F.log(1 + (passage_count - doc_freq + 0.5) / (doc_freq + 0.5))


def _compute_term_weights(
    questions: DataFrame, passages: DataFrame, passage_count: int
) -> DataFrame:
    """Return the ``terms`` found in the corpus and their IDFs (``rarities``) per ``query_id``."""
    query_terms = questions.select(
        "query_id", F.explode(terms(F.col("question"))).alias("term")
    )
    texts = passages.select(
        F.xxhash64(*passages.columns).alias("passage"), "chunk_text"
    )
    passage_terms = texts.select(
        "passage", F.explode(terms(F.col("chunk_text"))).alias("term")
    )
    vocabulary = Lookup.of(query_terms.select("term").distinct(), ["term"])
    doc_freqs = (
        vocabulary.join(passage_terms, salt=F.col("passage")).groupBy("term").count()
    )
    idf = inverse_document_frequency(F.col("count"), passage_count)
    idf_lookup = Lookup.of(doc_freqs.select("term", idf.alias("rarity")), ["term"])
    term_idfs = F.sort_array(F.collect_list(F.struct("term", "rarity")))
    per_query = idf_lookup.join(query_terms, salt=F.xxhash64("query_id")).groupBy(
        "query_id"
    )
    return per_query.agg(
        term_idfs["term"].alias("terms"), term_idfs["rarity"].alias("rarities")
    )


def fuse_rankings(
    rankings: Mapping[str, DataFrame], k: int, offset: int = 60
) -> DataFrame:
    """Return the top ``k`` passages per query by reciprocal rank fusion (Cormack et al., 2009).

    A passage's ``score`` is the sum of ``1 / (offset + rank)`` over the rankings that contain it.
    Its rank in each ranking is returned in a column named after that ranking.
    """
    group_cols = ["query_id", *PASSAGE_COLUMNS]
    ranked = [
        hits.select(*group_cols, "rank", F.lit(name).alias("list"))
        for name, hits in rankings.items()
    ]
    ranks = (
        F.min(F.when(F.col("list") == name, F.col("rank"))).alias(name)
        for name in rankings
    )
    score = F.sum(1 / (offset + F.col("rank"))).alias("score")
    fused = reduce(DataFrame.union, ranked).groupBy(group_cols).agg(*ranks, score)
    return select_top_hits(fused, k, ["query_id"], PASSAGE_COLUMNS)


def hybrid_search(
    questions: DataFrame,
    store: DataFrame,
    unembedded: DataFrame,
    k: int = 10,
    depth: int = 50,
    width: int = STORE_EMBEDDING_DIM,
) -> DataFrame:
    """Fuse the top ``depth`` results of BM25 and of ``embedding`` search for each query.

    BM25 also searches the ``unembedded`` passages. Duplicate passages count once, using their
    best-scoring vector, and rows with null text are dropped.
    """
    store = store.dropna(subset="chunk_text")
    passages = store.select(PASSAGE_COLUMNS).union(
        unembedded.select(PASSAGE_COLUMNS).dropna(subset="chunk_text")
    )
    queries = questions.select("query_id", "embedding")
    stored = store.select(*PASSAGE_COLUMNS, "embedding")
    rankings = {
        "keyword_rank": Bm25().search(questions, passages.distinct(), depth),
        "vector_rank": nearest(queries, stored, depth, width, copies_once=True),
    }
    return fuse_rankings(rankings, k).select(
        "query_id", "rank", *PASSAGE_COLUMNS, *rankings, "score"
    )
