"""Queries that evaluate retrieval against the analysts' relevance judgments."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.frames import materialize, measure
from passagework.models.embedders import HashingEmbedder
from passagework.operators import evaluation
from passagework.operators.bootstrap import POISSON_CDF
from passagework.operators.search import (
    PASSAGE_COLUMNS,
    nearest_passages,
    nearest_texts,
)
from passagework.queries import sql_parts as sql
from passagework.sources.datasets import read_table

_CHUNK_SIZES = (50, 100, 200, 400)
_K_VALUES = [3, 5, 8, 10]
_DOCUMENTS_SQL = "(SELECT DISTINCT source, text FROM extracted_docs)"
_RELEVANT_PAIRS_SQL = (
    "(SELECT DISTINCT query_id, source FROM relevance_labels WHERE relevant = 1)"
)


def _question_metrics_sql(hits: str, corpus: str, k_values: list[int]) -> str:
    return f"""(
    WITH ranks AS (
        SELECT query_id, source, min(rank) AS rank
        FROM {_RELEVANT_PAIRS_SQL} LEFT JOIN {hits} USING (query_id, source)
        WHERE source IN (SELECT source FROM {corpus})
          AND query_id IN (SELECT query_id FROM questions) GROUP BY ALL)
    SELECT k, query_id, max(coalesce(rank <= k, false)::DOUBLE) AS hit_rate,
           avg(coalesce(rank <= k, false)::INT) AS recall, max(if(rank <= k, 1 / rank, 0)) AS mrr
    FROM (SELECT *, unnest({k_values}) AS k FROM ranks) GROUP BY k, query_id)"""


def _metrics_sql(hits: str, corpus: str, k_values: list[int]) -> str:
    return f"""(
    SELECT k, count(query_id) AS question_count, avg(hit_rate) AS hit_rate,
           avg(recall) AS recall, avg(mrr) AS mrr
    FROM (SELECT unnest({k_values}) AS k)
    LEFT JOIN {_question_metrics_sql(hits, corpus, k_values)} USING (k) GROUP BY k)"""


def _corpus_hits_sql(chunks: str) -> str:
    scores = sql.scored(
        sql.EMBEDDED_QUESTIONS, sql.embedded(chunks, "chunk", 384), width=384
    )
    return sql.best(scores, 10, ties="source")


def _corpus_metrics_sql(chunks: str, k_values: list[int]) -> str:
    return _metrics_sql(_corpus_hits_sql(chunks), "extracted_docs", k_values)


def _load_distinct_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = read_table(spark, data_dir, "extracted_docs")
    return measure(documents.select("source", "text").distinct()).spread()


def _get_hits_and_judgments(
    spark: SparkSession, data_dir: str, corpora: DataFrame, variants: list[str]
) -> tuple[DataFrame, DataFrame]:
    questions = read_table(spark, data_dir, "questions")
    labels = read_table(spark, data_dir, "relevance_labels")
    documents = read_table(spark, data_dir, "extracted_docs")
    relevant_pairs = evaluation.get_retrievable_pairs(labels, questions, documents)
    return (
        evaluation.search_corpora(corpora, variants, questions, HashingEmbedder(), 10),
        relevant_pairs,
    )


def _evaluate_by_chunk_size(
    spark: SparkSession, data_dir: str, metrics_fn: Callable
) -> DataFrame:
    corpora = evaluation.build_chunk_size_variants(
        _load_distinct_documents(spark, data_dir), _CHUNK_SIZES
    )
    variants = [str(size) for size in _CHUNK_SIZES]
    metrics = metrics_fn(
        *_get_hits_and_judgments(spark, data_dir, corpora, variants),
        _K_VALUES,
        variants,
    )
    return metrics.select(F.col("variant").cast("int").alias("chunk_size"), "*").drop(
        "variant"
    )


def top_k_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate, recall and mean reciprocal rank (MRR) on the vector store at each k."""
    questions = read_table(spark, data_dir, "questions")
    store = read_table(spark, data_dir, "vector_store")
    labels = read_table(spark, data_dir, "relevance_labels")
    hits = nearest_passages(questions, store, 10).withColumn("variant", F.lit("stored"))
    relevant_pairs = evaluation.get_retrievable_pairs(labels, questions, store)
    metrics = evaluation.retrieval_metrics(
        hits, relevant_pairs, [1, 3, 5, 8, 10], ["stored"]
    )
    return metrics.drop("variant")


METRICS_BY_K_SQL = (
    f"SELECT * FROM {_metrics_sql(sql.TOP_TEN_HITS, 'vector_store', [1, 3, 5, 8, 10])}"
)


def retrieval_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retrieval metrics after re-chunking and re-embedding at four chunk sizes."""
    return _evaluate_by_chunk_size(spark, data_dir, evaluation.retrieval_metrics)


METRICS_BY_CHUNK_SIZE_SQL = " UNION ALL ".join(
    f"""SELECT {size} AS chunk_size, *
        FROM {_corpus_metrics_sql(sql.split_into_long_chunks(_DOCUMENTS_SQL, size), _K_VALUES)}"""
    for size in _CHUNK_SIZES
)


def chunk_size_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare chunk sizes to the 100-word baseline, with a 95% bootstrap CI per difference."""
    return _evaluate_by_chunk_size(
        spark, data_dir, partial(evaluation.gains_over, "100")
    )


_QUESTION_METRICS_BY_CHUNK_SIZE_SQL = " UNION ALL ".join(
    f"SELECT {size} AS chunk_size, * FROM {_question_metrics_sql(hits, 'extracted_docs', _K_VALUES)}"
    for size in _CHUNK_SIZES
    for hits in [_corpus_hits_sql(sql.split_into_long_chunks(_DOCUMENTS_SQL, size))]
)

CHUNK_SIZE_INTERVALS_SQL = f"""
WITH measured AS MATERIALIZED (
    UNPIVOT ({_QUESTION_METRICS_BY_CHUNK_SIZE_SQL}) ON hit_rate, recall, mrr INTO NAME measure VALUE value),
gains AS (
    SELECT own.chunk_size, k, measure, query_id, own.value - base.value AS gain
    FROM measured own JOIN measured base USING (k, measure, query_id)
    WHERE base.chunk_size = 100 AND own.chunk_size <> 100),
weights AS (
    SELECT *, ('0x' || md5(b || ':' || query_id)[1:8])::BIGINT / 4294967296 AS draw,
           len([p FOR p IN {POISSON_CDF}::DOUBLE[] IF p <= draw]) AS weight
    FROM (SELECT DISTINCT query_id FROM gains), range(1, 1001) resamples(b)),
resampled AS (
    SELECT chunk_size, k, measure, list(mean ORDER BY mean) AS means
    FROM (SELECT chunk_size, k, measure, b, sum(weight * gain) / sum(weight) AS mean
          FROM gains JOIN weights USING (query_id) WHERE weight > 0 GROUP BY ALL)
    GROUP BY ALL),
observed AS (
    SELECT chunk_size, k, measure, count(*) AS n, avg(gain) AS gain FROM gains GROUP BY ALL)
SELECT chunk_size, k, measure, coalesce(n, 0) AS question_count, round(gain, 9) AS difference,
       round(means[(len(means) + 39) // 40], 9) AS low,
       round(means[(39 * len(means) + 39) // 40], 9) AS high,
       CASE WHEN low > 0 THEN 'better' WHEN high < 0 THEN 'worse' ELSE 'unclear' END AS verdict
FROM (FROM unnest([50, 200, 400]) a(chunk_size), unnest({_K_VALUES}) b(k),
           unnest({list(evaluation.MEASURES)}) c(measure))
LEFT JOIN observed USING (chunk_size, k, measure)
LEFT JOIN resampled USING (chunk_size, k, measure)"""


def cleaning_effect_on_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics at k = 10 on raw text, after date code removal, then after quality filters."""
    corpora = materialize(
        evaluation.build_cleaning_variants(_load_distinct_documents(spark, data_dir))
    )
    variants = list(evaluation.CLEANING_VARIANTS)
    chunk_counts = corpora.groupBy("variant").agg(F.count("*").alias("chunk_count"))
    hits_and_judgments = _get_hits_and_judgments(spark, data_dir, corpora, variants)
    metrics = evaluation.retrieval_metrics(*hits_and_judgments, [10], variants).drop(
        "k"
    )
    return chunk_counts.join(metrics, "variant", "right").fillna(0, "chunk_count")


METRICS_BY_CLEANING_SQL = " UNION ALL ".join(
    f"""SELECT '{variant}' AS variant, (SELECT count(*) FROM {chunks}) AS chunk_count, * EXCLUDE (k)
        FROM {_corpus_metrics_sql(chunks, [10])}"""
    for variant, chunks in {
        "raw": sql.split_into_long_chunks(_DOCUMENTS_SQL, cleaned=False),
        "cleaned": sql.split_into_long_chunks(_DOCUMENTS_SQL),
        "gated": sql.gated(sql.split_into_long_chunks(_DOCUMENTS_SQL)),
    }.items()
)


def compare_embedders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each question's hits using stored and hashing embeddings of the same chunks."""
    questions = read_table(spark, data_dir, "questions")
    store = read_table(spark, data_dir, "vector_store")
    question_texts = questions.select("query_id", F.col("question").alias("text"))
    passage_texts = store.select(*PASSAGE_COLUMNS, F.col("chunk_text").alias("text"))
    hits_by_embedder = {
        "hosted": nearest_passages(questions, store, 10),
        "local": nearest_texts(question_texts, passage_texts, 10, HashingEmbedder()),
    }
    relevant_pairs = evaluation.get_relevant_pairs(
        read_table(spark, data_dir, "relevance_labels")
    )
    return evaluation.compare_hit_lists(questions, hits_by_embedder, relevant_pairs)


EMBEDDER_OVERLAP_SQL = f"""
WITH unembedded AS (SELECT * EXCLUDE (embedding) FROM vector_store),
hashed AS {sql.embedded("unembedded", "chunk_text", 384)},
hosted_hits AS (SELECT DISTINCT query_id, source, chunk_index, true AS h FROM {sql.TOP_TEN_HITS}),
local_hits AS (
    SELECT DISTINCT query_id, source, chunk_index, true AS l
    FROM {sql.best(sql.scored(sql.EMBEDDED_QUESTIONS, "hashed", width=384), 10)})
SELECT query_id, count(h)::INT AS hosted_keys, count(l)::INT AS local_keys,
       count(h AND l)::INT AS shared_keys,
       count(h AND r)::INT AS hosted_relevant, count(l AND r)::INT AS local_relevant
FROM questions
LEFT JOIN (SELECT * FROM hosted_hits FULL JOIN local_hits USING (query_id, source, chunk_index))
    USING (query_id)
LEFT JOIN (SELECT *, true AS r FROM {_RELEVANT_PAIRS_SQL}) USING (query_id, source)
GROUP BY query_id"""
