"""Queries on individual query log records: prompts, reports, citations and hits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.operators import citations, logged_hits
from passagework.operators.answering import with_reports
from passagework.operators.search import nearest_passages
from passagework.queries import sql_parts as sql
from passagework.sources.datasets import read_table


def rebuild_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each logged answer's prompt using the full text of its hits from the vector store."""
    log = read_table(spark, data_dir, "query_log")
    return logged_hits.rebuild_prompts(log, read_table(spark, data_dir, "vector_store"))


LOGGED_PROMPTS_SQL = f"""
WITH hits AS (
    SELECT log_id, rank, h.chunk_index, min(chunk_text) AS found,
           coalesce(found, chunk) AS chunk_text
    FROM {sql.LOGGED_HITS} h LEFT JOIN vector_store s
      ON s.source = h.source AND s.chunk_index = h.chunk_index
         AND substr(chunk_text, 1, 200) = chunk
    GROUP BY log_id, rank, h.chunk_index, chunk)
SELECT log_id, count(rank)::INT AS hit_count, count(found)::INT AS resolved_hits,
       {sql.PROMPT_BODY} AS prompt_body
FROM query_log LEFT JOIN hits USING (log_id) GROUP BY log_id, question"""


def render_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each logged question, its ranked hit scores and its answer as a readable report."""
    log = read_table(spark, data_dir, "query_log").withColumn(
        "hits", F.col("retrieved_chunks")
    )
    return with_reports(log).select("log_id", "report")


LOGGED_REPORTS_SQL = f"""
WITH lines AS (
    SELECT log_id, string_agg(
        concat('  Rank ', rank, ' — Score: ', if(isfinite(score), printf('%.4f', score), 'nan'),
               ' — Chunk ', chunk_index, '\n'), '' ORDER BY rank) AS hit_lines
    FROM {sql.LOGGED_HITS} GROUP BY log_id)
SELECT log_id,
       concat('Question: ', question, '\n\nRetrieved chunks:\n', hit_lines, '\nAnswer:\n', answer)
           AS report
FROM query_log LEFT JOIN lines USING (log_id)"""


def answer_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged answer's citations against its retrieved chunks."""
    return citations.check_citations(read_table(spark, data_dir, "query_log"))


CITATIONS_SQL = f"""
WITH mentions AS (
    SELECT DISTINCT log_id, lower(regexp_extract(m, '^[a-zA-Z]+')) AS kind,
           regexp_extract(m, ' ([0-9]{{1,18}})$', 1) AS number
    FROM (SELECT log_id, unnest(regexp_extract_all(answer, '[a-zA-Z]+ +[0-9]+')) AS m
          FROM query_log)
    WHERE kind IN ('source', 'chunk') AND number <> '')
SELECT c.log_id, kind, cited, count(rank)::INT AS matches,
       ['unmatched', 'matched', 'ambiguous'][least(matches, 2) + 1] AS status,
       if(matches = 1, min(rank), NULL) AS hit_rank
FROM (SELECT DISTINCT log_id, kind, number::BIGINT AS cited FROM mentions) c
LEFT JOIN {sql.LOGGED_HITS} h
  ON h.log_id = c.log_id AND cited = if(kind = 'source', rank, chunk_index)
GROUP BY c.log_id, kind, cited"""


def answer_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each logged answer's lexical overlap with its retrieved and its cited chunks."""
    log = read_table(spark, data_dir, "query_log", spread=True)
    return logged_hits.measure_answer_support(
        log, read_table(spark, data_dir, "vector_store")
    )


def resolve_hit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve a logged hit's missing source when its chunk index and preview match exactly one."""
    log = read_table(spark, data_dir, "query_log")
    return logged_hits.resolve_sources(log, read_table(spark, data_dir, "vector_store"))


HIT_SOURCES_SQL = f"""
SELECT log_id, rank, h.chunk_index, count(DISTINCT s.source) AS candidates,
       if(candidates = 1, min(s.source), NULL) AS source
FROM {sql.LOGGED_HITS} h LEFT JOIN vector_store s
  ON s.chunk_index = h.chunk_index AND substr(chunk_text, 1, 200) = chunk
WHERE present AND h.source IS NULL GROUP BY log_id, rank, h.chunk_index"""


def replay_logged_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logged standing questions to check if their chunks are still stored and retrieved."""
    questions = read_table(spark, data_dir, "questions")
    store = read_table(spark, data_dir, "vector_store")
    hits = nearest_passages(questions, store, 10)
    return logged_hits.replay_logged_queries(
        read_table(spark, data_dir, "query_log"), questions, hits, store
    )


REPLAYED_RECORDS_SQL = f"""
WITH today AS MATERIALIZED {sql.TOP_TEN_HITS},
keys AS (
    SELECT DISTINCT log_id, source, chunk_index FROM {sql.LOGGED_HITS}
    WHERE source IS NOT NULL AND chunk_index IS NOT NULL)
SELECT log_id, query_id,
       (SELECT count(*)::INT FROM keys k WHERE k.log_id = l.log_id) AS logged_keys,
       (SELECT count(*)::INT FROM keys k SEMI JOIN vector_store USING (source, chunk_index)
        WHERE k.log_id = l.log_id) AS still_stored,
       (SELECT count(DISTINCT (source, chunk_index))::INT
        FROM keys k JOIN today t USING (source, chunk_index)
        WHERE k.log_id = l.log_id AND t.query_id = q.query_id) AS still_retrieved,
       {sql.TOP_SCORE} AS logged_top_score,
       (SELECT score FROM today t WHERE t.query_id = q.query_id AND rank = 1) AS current_top_score
FROM query_log l
JOIN (SELECT question, min(query_id) AS query_id FROM questions GROUP BY ALL) q USING (question)"""
