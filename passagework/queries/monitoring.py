"""Queries that aggregate the query log: quality over time, grounding and corpus usage."""

from pyspark.sql import DataFrame, SparkSession

from passagework.functions import records
from passagework.operators import citations, logged_hits, monitoring
from passagework.queries import sql_parts as sql
from passagework.queries.log import CITATIONS_SQL
from passagework.sources.datasets import read_table


def retrieval_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate query volume, scores, empty results and refusals by day."""
    return monitoring.aggregate_quality_metrics(
        read_table(spark, data_dir, "query_log"), records.day()
    )


DAILY_QUALITY_SQL = f"""
SELECT logged_at::DATE AS day, {sql.QUALITY_METRICS} FROM query_log GROUP BY day"""


def quality_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's mean top score, flagging drops of over 0.05 from the prior 7-day mean."""
    return monitoring.detect_score_drops(read_table(spark, data_dir, "query_log"))


SCORE_DROPS_SQL = f"""
WITH tops AS (
    SELECT logged_at::DATE AS day, {sql.TOP_SCORE} AS top FROM query_log WHERE top IS NOT NULL)
SELECT d.*, count(t.top) AS baseline_queries, avg(t.top) AS baseline_score,
       coalesce(round(baseline_score - mean_top_score, 9) > 0.05, false) AS alert
FROM (SELECT day, count(*) AS queries, avg(top) AS mean_top_score FROM tops GROUP BY day) d
LEFT JOIN tops t ON d.day - t.day BETWEEN 1 AND 7 GROUP BY d.day, queries, mean_top_score"""


def grounding_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count grounded, unsupported, uncited, refused and missing answers per day."""
    return citations.summarize_daily_grounding(read_table(spark, data_dir, "query_log"))


DAILY_GROUNDING_SQL = f"""
SELECT *, queries / sum(queries) OVER (PARTITION BY day) AS share
FROM (SELECT logged_at::DATE AS day,
             CASE WHEN answer IS NULL THEN 'no_answer' WHEN {sql.IS_REFUSAL} THEN 'refused'
                  WHEN fewest IS NULL THEN 'uncited' WHEN fewest = 0 THEN 'unsupported'
                  ELSE 'grounded' END AS verdict,
             count(*) AS queries
      FROM query_log
      LEFT JOIN (SELECT log_id, min(matches) AS fewest FROM ({CITATIONS_SQL}) GROUP BY log_id)
      USING (log_id) GROUP BY day, verdict)"""


def citation_rank_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize citations by hit rank to show the impact of reducing k."""
    return citations.summarize_rank_usage(read_table(spark, data_dir, "query_log"))


RANK_USAGE_SQL = f"""
SELECT rank, count(DISTINCT log_id) AS shown,
       count(DISTINCT log_id) FILTER (hit_rank = rank) AS cited,
       count(DISTINCT log_id) FILTER (hit_rank = rank) / shown AS cited_share,
       count(DISTINCT log_id) FILTER (hit_rank > rank) AS cited_beyond
FROM {sql.LOGGED_HITS} LEFT JOIN ({CITATIONS_SQL}) USING (log_id) GROUP BY rank"""


def unanswered_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return questions whose latest answer is a refusal, with how often each was asked."""
    return monitoring.find_unanswered_questions(
        read_table(spark, data_dir, "query_log")
    )


UNANSWERED_SQL = f"""
SELECT translate(array_to_string({sql.words("question")}, ' '),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS question_key,
       count(*) AS asks, count(*) FILTER ({sql.IS_REFUSAL}) AS refusals,
       min(logged_at) AS first_asked, max(logged_at) AS last_asked,
       max({sql.TOP_SCORE}) AS best_score
FROM query_log WHERE question_key <> '' AND answer IS NOT NULL
GROUP BY question_key HAVING last({sql.IS_REFUSAL} ORDER BY logged_at, log_id)"""


def source_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize retrieval coverage per stored source, including sources that have no hits."""
    store = read_table(spark, data_dir, "vector_store")
    return logged_hits.summarize_source_usage(
        store, read_table(spark, data_dir, "query_log")
    )


SOURCE_USAGE_SQL = f"""
SELECT source, count(DISTINCT chunk_index) AS stored_chunks,
       count(DISTINCT chunk_index) FILTER (present) AS used_chunks, count(log_id) AS hits,
       count(DISTINCT log_id) AS queries, max(logged_at) AS last_retrieved
FROM (SELECT DISTINCT source, chunk_index FROM vector_store)
LEFT JOIN {sql.LOGGED_HITS} USING (source, chunk_index) GROUP BY source"""


def most_retrieved_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 20 chunks by distinct question count. High counts suggest noise."""
    return logged_hits.get_most_retrieved_chunks(
        read_table(spark, data_dir, "query_log")
    )


WEEKLY_TOP_CHUNKS_SQL = f"""
SELECT week, row_number() OVER (PARTITION BY week ORDER BY distinct_questions DESC, queries DESC,
                                source, chunk_index)::INT AS rank, * EXCLUDE (week)
FROM (SELECT date_trunc('week', logged_at)::DATE AS week, source, chunk_index,
             count(DISTINCT question) AS distinct_questions, count(DISTINCT log_id) AS queries
      FROM {sql.LOGGED_HITS} WHERE source IS NOT NULL AND chunk_index IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 20"""


def result_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hit overlap between consecutive log records for the same question."""
    return monitoring.measure_result_stability(read_table(spark, data_dir, "query_log"))


HIT_OVERLAP_SQL = """
WITH records AS (
    SELECT *, [to_json((h.chunk_index, h.chunk))::VARCHAR FOR h IN retrieved_chunks] AS hits
    FROM query_log WHERE question IS NOT NULL AND len(retrieved_chunks) > 0)
SELECT log_id, previous_log_id, len(list_intersect(hits, earlier))::INT AS shared_hits,
       shared_hits / list_unique(hits || earlier) AS overlap, hits[1] = earlier[1] AS same_top
FROM (SELECT *, lag(log_id) OVER asked AS previous_log_id, lag(hits) OVER asked AS earlier
      FROM records WINDOW asked AS (PARTITION BY question ORDER BY logged_at, log_id))
WHERE previous_log_id IS NOT NULL"""


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily score quantiles at each rank."""
    return monitoring.estimate_score_quantiles(read_table(spark, data_dir, "query_log"))


def approx_distinct_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct question and chunk counts per day and over the trailing week."""
    return monitoring.estimate_distinct_usage(read_table(spark, data_dir, "query_log"))
