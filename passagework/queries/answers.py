"""Question-answering queries. The offline answerer is used unless a model is provided."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.models.embedders import Embedder, HashingEmbedder
from passagework.operators.answering import OFFLINE_ANSWERER, Answerer, prompt_sizes
from passagework.operators.search import nearest_passages
from passagework.plans import maintenance
from passagework.plans.asking import ask, ask_snapshot
from passagework.plans.indexing import save_snapshot
from passagework.plans.standing import StandingAnswers
from passagework.queries import sql_parts as sql
from passagework.queries.store import STORE_AFTER_UPSERT_SQL, create_temp_store
from passagework.schemas import CHUNK_KEY
from passagework.session import create_temp_folder
from passagework.sources.datasets import read_table
from passagework.sources.log_files import append_log, flatten_hits, read_log

_LOG_TIMES = (datetime(2025, 4, 1, 9, 30, 0, 123), datetime(2025, 4, 1, 10, 30))


def ask_local(
    spark: SparkSession,
    data_dir: str,
    embedder: Embedder | None = None,
    answerer: Answerer = OFFLINE_ANSWERER,
) -> DataFrame:
    """Snapshot the clean chunks, then answer and log each question using its top 10 hits."""
    temp_dir = create_temp_folder(spark, "ask")
    snapshot_dir = f"{temp_dir}/snapshot"
    log_dir = f"{temp_dir}/log"
    chunks = read_table(spark, data_dir, "chunks", spread=True)
    save_snapshot(chunks, snapshot_dir, embedder or HashingEmbedder())
    questions = read_table(spark, data_dir, "questions")
    return ask_snapshot(
        questions, snapshot_dir, answerer=answerer, log_folder=log_dir
    ).select(
        "query_id",
        F.size("hits").alias("hit_count"),
        F.get("hits.score", 0).alias("top_score"),
        "context",
        "prompt",
        "answer",
    )


SNAPSHOT_ANSWERS_SQL = f"""
WITH saved AS {sql.embedded(sql.gated("chunks"), "chunk", 384)},
hits AS {sql.best(sql.scored(sql.EMBEDDED_QUESTIONS, "saved", width=384), 10)}
SELECT query_id, count(rank)::INT AS hit_count, arg_min(score, rank) AS top_score,
       {sql.CONTEXT} AS context, {sql.PROMPT} AS prompt, {sql.EXTRACTIVE_ANSWER} AS answer
FROM questions LEFT JOIN hits USING (query_id) GROUP BY query_id, question"""


def ask_store(
    spark: SparkSession, data_dir: str, answerer: Answerer = OFFLINE_ANSWERER
) -> DataFrame:
    """Answer each question from its top 5 vector store hits and format a readable report.

    If the model fails, the answer is null and the error is appended to the report.
    """
    questions = read_table(spark, data_dir, "questions")
    answers = ask(
        questions, read_table(spark, data_dir, "vector_store"), answerer=answerer
    )
    error_suffix = F.concat(F.lit("(failed: "), "error", F.lit(")"))
    return answers.withColumn("report", F.concat_ws("", "report", error_suffix)).select(
        "query_id",
        F.size("hits").alias("hit_count"),
        F.get("hits.distance", 0).alias("best_distance"),
        "context",
        "hit_lines",
        "prompt",
        "answer",
        "report",
    )


STORE_ANSWERS_SQL = f"""
WITH hits AS {sql.best(sql.scored("questions", "vector_store"), 5)}
SELECT * EXCLUDE (question),
       concat('Question: ', question, '\n\nRetrieved chunks:\n', hit_lines, '\nAnswer:\n', answer)
           AS report
FROM (SELECT query_id, question, count(rank)::INT AS hit_count,
             arg_min(distance, rank) AS best_distance, {sql.CONTEXT} AS context,
             coalesce(string_agg(printf('  Rank %d — Distance: %.4f — Chunk %d\n',
                                        rank, distance, chunk_index), '' ORDER BY rank), '')
                 AS hit_lines,
             {sql.PROMPT} AS prompt, {sql.EXTRACTIVE_ANSWER} AS answer
      FROM questions LEFT JOIN hits USING (query_id) GROUP BY query_id, question)"""


def append_query_log(
    spark: SparkSession, data_dir: str, timestamps: tuple[datetime, ...] = _LOG_TIMES
) -> DataFrame:
    """Append all answers to a log once per timestamp and return the log with one row per hit."""
    questions = read_table(spark, data_dir, "questions")
    answers = ask(questions, read_table(spark, data_dir, "vector_store"), k=10)
    log_dir = f"{create_temp_folder(spark, 'ask')}/log"
    for timestamp in timestamps:
        append_log(answers, log_dir, clock=lambda timestamp=timestamp: timestamp)
    hits = flatten_hits(read_log(spark, log_dir)).fillna(0, "rank")
    return hits.select(
        "logged_at",
        "query_id",
        "rank",
        "question",
        *CHUNK_KEY,
        "score",
        "preview",
        "answer",
    )


APPENDED_LOG_SQL = f"""
WITH hits AS (SELECT * FROM questions LEFT JOIN {sql.TOP_TEN_HITS} USING (query_id))
SELECT unnest({[time.isoformat() for time in _LOG_TIMES]})::TIMESTAMP AS logged_at, query_id,
       coalesce(rank, 0) AS rank, question, source, chunk_index, score,
       substr(chunk_text, 1, 200) AS preview, answer
FROM hits JOIN (SELECT query_id, {sql.EXTRACTIVE_ANSWER} AS answer FROM hits GROUP BY query_id)
USING (query_id)"""


def prompt_size_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure prompt length at each k, to weigh the cost of a larger k against its recall gain."""
    questions = read_table(spark, data_dir, "questions")
    hits = nearest_passages(questions, read_table(spark, data_dir, "vector_store"), 10)
    return prompt_sizes(questions, hits, [1, 3, 5, 8, 10])


PROMPT_SIZES_SQL = f"""
SELECT k, count(*) AS question_count, avg(size) AS mean_length, max(size) AS max_length,
       avg(sources) AS mean_sources
FROM (SELECT k, length({sql.PROMPT}) AS size, count(DISTINCT source) AS sources
      FROM (SELECT query_id, question, unnest([1, 3, 5, 8, 10]) AS k FROM questions) q
      LEFT JOIN {sql.TOP_TEN_HITS} h ON h.query_id = q.query_id AND rank <= k
      GROUP BY k, q.query_id, question)
GROUP BY k"""


def refresh_standing_answers(
    spark: SparkSession, data_dir: str, answerer: Answerer = OFFLINE_ANSWERER
) -> DataFrame:
    """Refresh standing answers after pending inserts and deletes, flagging those regenerated."""
    store = create_temp_store(spark, data_dir)
    standing_answers = StandingAnswers(spark, create_temp_folder(spark, "standing"))
    standing_answers.add(read_table(spark, data_dir, "questions"))
    standing_answers.refresh(store.read(), answerer)
    maintenance.upsert(store, read_table(spark, data_dir, "store_inserts"))
    maintenance.purge(store, read_table(spark, data_dir, "file_notifications"))
    standing_answers.refresh(store.read(), answerer)
    result_columns = ["refreshed", "gained", "lost", "best_distance", "context"]
    return standing_answers.table.read().select("query_id", *result_columns, "answer")


def _evidence_sql(store: str) -> str:
    return f"""(
    SELECT query_id, arg_min(distance, rank) AS best_distance, {sql.CONTEXT} AS context,
           coalesce(list((source, chunk_index, chunk_text) ORDER BY rank) FILTER (rank > 0), [])
               AS evidence,
           {sql.EXTRACTIVE_ANSWER} AS answer
    FROM questions LEFT JOIN {sql.best(sql.scored("questions", store), 5)} USING (query_id)
    GROUP BY query_id)"""


REFRESHED_ANSWERS_SQL = f"""
WITH updated AS (
    SELECT * FROM ({STORE_AFTER_UPSERT_SQL})
    WHERE source NOT IN (SELECT path FROM {sql.LATEST_FILE_EVENTS} WHERE event_type = 'delete'))
SELECT query_id, now.evidence <> was.evidence AS refreshed,
       list_unique([p FOR p IN now.evidence IF NOT list_contains(was.evidence, p)])::INT AS gained,
       list_unique([p FOR p IN was.evidence IF NOT list_contains(now.evidence, p)])::INT AS lost,
       now.best_distance, now.context, now.answer
FROM {_evidence_sql("vector_store")} was JOIN {_evidence_sql("updated")} now USING (query_id)"""
