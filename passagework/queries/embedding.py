"""Queries that generate or inspect embeddings. The hashing embedder is used by default."""

from pyspark.sql import DataFrame, SparkSession

from passagework.models.embedders import Embedder, HashingEmbedder
from passagework.operators import store_audits
from passagework.operators.embedding import embed, embed_distinct
from passagework.queries import sql_parts as sql
from passagework.schemas import CHUNK_KEY
from passagework.sources.datasets import read_table


def embed_chunks(
    spark: SparkSession, data_dir: str, embedder: Embedder | None = None
) -> DataFrame:
    """Embed every chunk without applying quality filters."""
    chunks = read_table(spark, data_dir, "chunks", spread=True)
    return embed(chunks, "chunk", embedder or HashingEmbedder()).select(
        *CHUNK_KEY, "embedding"
    )


CHUNK_VECTORS_SQL = f"""
SELECT source, chunk_index, embedding::FLOAT[] AS embedding
FROM {sql.embedded("chunks", "chunk", 384)}"""


def embed_questions(
    spark: SparkSession, data_dir: str, embedder: Embedder | None = None
) -> DataFrame:
    """Return an embedding for each request in the feed, computed once per distinct question."""
    requests = read_table(spark, data_dir, "question_feed").select(
        "request_id", "question"
    )
    embedded = embed_distinct(
        requests.distinct(), "question", embedder or HashingEmbedder()
    )
    return embedded.select("request_id", "embedding")


REQUEST_VECTORS_SQL = f"""
SELECT request_id, embedding::FLOAT[] AS embedding
FROM {sql.embedded("(SELECT DISTINCT request_id, question FROM question_feed)", "question", 384)}"""


def embedding_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile stored embeddings by dimension to detect mixed models and invalid vectors."""
    return store_audits.profile_embeddings(read_table(spark, data_dir, "vector_store"))


WIDTH_PROFILE_SQL = """
SELECT width::INT AS width, count(*) AS row_count, count(*) FILTER (broken) AS non_finite_rows,
       count(*) FILTER (zero) AS zero_rows,
       min(norm) AS min_norm, avg(norm) AS mean_norm, max(norm) AS max_norm,
       coalesce(min(embedding[1:5]) FILTER (norm NOT NULL), min(embedding[1:5])) AS first_values
FROM (SELECT embedding, coalesce(len(embedding), -1) AS width,
             len([x FOR x IN embedding IF isfinite(x)]) < width AS broken,
             width > 0 AND len([x FOR x IN embedding IF x = 0]) = width AS zero,
             if(broken OR zero, NULL, sqrt(list_sum([x * x FOR x IN embedding]))) AS norm
      FROM vector_store)
GROUP BY width"""


def embedding_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unembedded chunks per source and estimate the model calls and throttling time."""
    chunks = read_table(spark, data_dir, "chunks", spread=True)
    return store_audits.estimate_backlog(
        chunks, read_table(spark, data_dir, "vector_store")
    )


BACKLOG_SQL = f"""
SELECT source, count(*) AS pending_chunks, sum(length(text))::BIGINT AS characters,
       (count(*) + 4) // 5 AS calls, calls * 10::DOUBLE AS paused_seconds
FROM (SELECT source, min(chunk) AS text
      FROM {sql.gated("chunks", min_words=20)}
      ANTI JOIN {sql.usable("vector_store")} USING (source, chunk_index)
      GROUP BY source, chunk_index)
GROUP BY source"""


def embedding_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect embedding drift in unchanged chunks per pending run, e.g. after a model change."""
    inserts = read_table(spark, data_dir, "store_inserts")
    return store_audits.drift(inserts, read_table(spark, data_dir, "vector_store"))


_SAME_CHUNK_CONDITION = " AND ".join(
    f"q.{name} = s.{name}" for name in (*CHUNK_KEY, "chunk_text")
)

RUN_DRIFT_SQL = f"""
WITH scores AS {sql.scored(sql.ACCEPTED_INSERTS, "vector_store", "insert_id", on=_SAME_CHUNK_CONDITION)}
SELECT source, run_at, count(*) AS compared_chunks, avg(best) AS mean_cosine,
       min(best) AS min_cosine, mean_cosine < 0.9 AS drifted
FROM (SELECT insert_id, source, max(score) AS best FROM scores GROUP BY ALL)
JOIN (SELECT DISTINCT insert_id, run_at FROM store_inserts) USING (insert_id)
GROUP BY source, run_at"""
