"""Queries that build an index and search a subset of it. Tests compare them with exact search."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.indexes.bounded import BoundedIndex
from passagework.indexes.cells import CellIndex
from passagework.indexes.codes import CodeIndex
from passagework.indexes.live import LiveIndex
from passagework.indexes.postings import KeywordIndex
from passagework.indexes.quantized import QuantizedIndex
from passagework.indexes.tuning import tune
from passagework.joins import KeyedBatch
from passagework.operators.search import PASSAGE_COLUMNS
from passagework.operators.store_rows import (
    get_latest_file_events,
    get_earliest_inserts,
    get_latest_inserts,
)
from passagework.queries import sql_parts as sql
from passagework.schemas import CHUNK_KEY
from passagework.session import create_temp_folder
from passagework.sources.datasets import read_requests, read_table


def _build_cell_index[Index: CellIndex](
    spark: SparkSession,
    data_dir: str,
    cells: int | None = None,
    kind: type[Index] = CellIndex,
) -> Index:
    store = read_table(spark, data_dir, "vector_store").select(*CHUNK_KEY, "embedding")
    return kind.build(store, create_temp_folder(spark, "index"), cells=cells)


def train_index_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an index on the vector store and return each cell's centroid, size and cohesion."""
    return _build_cell_index(spark, data_dir).cells()


def indexed_search(
    spark: SparkSession, data_dir: str, k: int = 5, n_probe: int | None = None
) -> DataFrame:
    """Return each request's approximate top ``k`` chunks from its ``n_probe`` nearest cells."""
    requests = read_requests(spark, data_dir, "embedding")
    hits = _build_cell_index(spark, data_dir).search(requests, k, n_probe)
    return hits.select("request_id", "rank", *CHUNK_KEY, "distance")


def index_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure recall and search cost when probing 1 to 16 cells of a 16-cell index."""
    index = _build_cell_index(spark, data_dir, cells=16)
    return index.recall_curve(
        read_table(spark, data_dir, "questions"), 10, [1, 2, 4, 8, 16]
    )


def extend_index(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Add pending inserts to an index without rebuilding it and return each question's hits."""
    index = _build_cell_index(spark, data_dir)
    inserts = read_table(spark, data_dir, "store_inserts")
    store = read_table(spark, data_dir, "vector_store")
    index.add(KeyedBatch.of(get_earliest_inserts(inserts), CHUNK_KEY).new_to(store))
    questions = read_table(spark, data_dir, "questions").select("query_id", "embedding")
    return index.search(questions, k).select(
        "query_id", "rank", *CHUNK_KEY, "score", "added"
    )


def compressed_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each question's top ``k`` hits among candidates selected using 96-byte codes."""
    store = read_table(spark, data_dir, "vector_store")
    index = CodeIndex.build(store, create_temp_folder(spark, "codes"))
    return index.search(read_table(spark, data_dir, "questions"), store, k)


def index_assignment_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dot products needed to assign a row to a cell with 16, 128 and 1,024 cells."""
    costs = (
        _build_cell_index(spark, data_dir, cells).assignment_work()
        for cells in (16, 128, 1024)
    )
    return reduce(DataFrame.union, costs)


def pruned_search(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each request's exact nearest chunks and the fraction of rows skipped by pruning."""
    store = read_table(spark, data_dir, "vector_store").select(
        *PASSAGE_COLUMNS, "doc_id", "embedding"
    )
    index = BoundedIndex.build(store, create_temp_folder(spark, "index"))
    result = index.search_exactly(read_requests(spark, data_dir, "embedding"), k)
    skipped_share = (1 - F.col("scored") / F.col("rows")).alias("skipped_share")
    hits = result.hits.join(result.work.hint("merge"), "request_id")
    return hits.select(
        "request_id", "rank", "doc_id", *PASSAGE_COLUMNS, "distance", skipped_share
    )


def quantize_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored vector's learned 48-byte code, reconstruction and quantization error.

    Also searches the codes with the standing questions and records their recall in the index.
    """
    index = _build_cell_index(spark, data_dir, kind=QuantizedIndex)
    index.record_quality(read_table(spark, data_dir, "questions"))
    return index.decoded()


def quantized_search(
    spark: SparkSession, data_dir: str, k: int = 10, n_probe: int | None = None
) -> DataFrame:
    """Return approximate top ``k`` hits per question, shortlisted by probed cells' 48-byte codes."""
    index = _build_cell_index(spark, data_dir, kind=QuantizedIndex)
    return index.search(read_table(spark, data_dir, "questions"), k, n_probe)


def _build_updated_index[Index: LiveIndex](
    spark: SparkSession, data_dir: str, columns: list[str], kind: type[Index]
) -> Index:
    store = read_table(spark, data_dir, "vector_store").select(*columns, "embedding")
    index = kind.build(store, create_temp_folder(spark, "index"))
    inserts = read_table(spark, data_dir, "store_inserts")
    index.apply(inserts, read_table(spark, data_dir, "file_notifications"))
    return index


def search_live_index(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each question's exact hits after applying inserts and deletes to the index."""
    index = _build_updated_index(spark, data_dir, PASSAGE_COLUMNS, BoundedIndex)
    questions = read_table(spark, data_dir, "questions").select("query_id", "embedding")
    return index.search(questions, k).select(
        "query_id", "rank", *PASSAGE_COLUMNS, "score"
    )


HITS_AFTER_CHANGES_SQL = f"""
SELECT query_id, rank, source, chunk_index, chunk_text, score
FROM {sql.best(sql.scored("questions", sql.UPDATED_STORE), 10)}"""


def rebuild_live_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-cell size, cohesion and drift of an updated index, before and after a rebuild."""
    index = _build_updated_index(spark, data_dir, CHUNK_KEY, LiveIndex)
    stages = {"before": index.health(), "after": index.rebuild().health()}
    columns = "cell", "members", "inserted", "mean_cosine", "drift", "mean_drift"
    stats = (
        cells.select(F.lit(name).alias("stage"), *columns)
        for name, cells in stages.items()
    )
    return reduce(DataFrame.union, stats)


def keyword_index_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each question's top BM25 hits after applying inserts and deletes to the index.

    ``read_share`` is the fraction of the question's term postings that had to be scanned.
    """
    index = KeywordIndex(spark, create_temp_folder(spark, "keywords"))
    index.update(read_table(spark, data_dir, "vector_store"))
    inserts = read_table(spark, data_dir, "store_inserts").drop("embedding")
    upserts = KeyedBatch.of(
        get_latest_inserts(inserts).select(PASSAGE_COLUMNS), CHUNK_KEY
    )
    index.update(upserts.rows, within=upserts)
    events = get_latest_file_events(read_table(spark, data_dir, "file_notifications"))
    index.remove(
        KeyedBatch.of(
            events.filter("event_type = 'delete'").selectExpr("path AS source")
        )
    )
    return index.search(read_table(spark, data_dir, "questions"), k)


KEYWORD_HITS_AFTER_CHANGES_SQL = f"""
SELECT query_id, rank, source, chunk_index, chunk_text, score
FROM {sql.best(sql.bm25_scores(sql.UPDATED_STORE), 10)}"""


def tune_index_effort(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return standing-question recall per ``n_probe``, flagging the tuned value as ``chosen``."""
    tuning = tune(
        _build_cell_index(spark, data_dir), read_table(spark, data_dir, "questions"), k
    )
    return tuning.curve.withColumn("chosen", F.col("n_probe") == tuning.n_probe)


def tuned_search(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Run approximate search for each request with ``n_probe`` tuned on the standing questions."""
    index = _build_cell_index(spark, data_dir)
    n_probe = F.lit(tune(index, read_table(spark, data_dir, "questions"), k).n_probe)
    hits = index.search(read_requests(spark, data_dir, "embedding"), k)
    return hits.select(
        "request_id", "rank", *CHUNK_KEY, "distance", n_probe.alias("n_probe")
    )


def search_recent_reports(
    spark: SparkSession, data_dir: str, k: int = 10, days: int = 14
) -> DataFrame:
    """Return exact hits per question in reports written within ``days`` of the latest event."""
    events = get_latest_file_events(read_table(spark, data_dir, "file_notifications"))
    cutoff = events.agg(F.max("event_time")).scalar() - F.make_dt_interval(F.lit(days))
    recent_events = events.filter(
        (F.col("event_type") == "finalize") & (F.col("event_time") >= cutoff)
    )
    index = _build_updated_index(spark, data_dir, PASSAGE_COLUMNS, BoundedIndex)
    questions = read_table(spark, data_dir, "questions").select("query_id", "embedding")
    hits = index.restricted_to(recent_events.selectExpr("path AS source")).search(
        questions, k
    )
    return hits.select("query_id", "rank", *PASSAGE_COLUMNS, "score")


_RECENT_ROWS_SQL = f"""(
    SELECT * FROM {sql.UPDATED_STORE} WHERE source IN (
        SELECT path FROM {sql.LATEST_FILE_EVENTS}
        QUALIFY event_type = 'finalize'
            AND event_time >= max(event_time) OVER () - INTERVAL 14 DAY))"""
HITS_IN_RECENT_REPORTS_SQL = f"""
SELECT query_id, rank, source, chunk_index, chunk_text, score
FROM {sql.best(sql.scored("questions", _RECENT_ROWS_SQL), 10)}"""


def evidence_by_report(
    spark: SparkSession, data_dir: str, min_score: float = 0.5
) -> DataFrame:
    """Count and locate the chunks scoring at least ``min_score``, per question and report."""
    index = _build_cell_index(spark, data_dir, kind=BoundedIndex)
    questions = read_table(spark, data_dir, "questions").select("query_id", "embedding")
    hits_by_report = index.search_above(questions, min_score).hits.groupBy(
        "query_id", "source"
    )
    return hits_by_report.agg(
        F.count("*").alias("matches"),
        F.min("chunk_index").alias("first_chunk"),
        F.max("chunk_index").alias("last_chunk"),
        F.max("score").alias("top_score"),
    )


EVIDENCE_BY_REPORT_SQL = f"""
SELECT query_id, source, count(*) AS matches, min(chunk_index) AS first_chunk,
       max(chunk_index) AS last_chunk, max(score) AS top_score
FROM {sql.scored("questions", "vector_store")} WHERE round(score, 9) >= 0.5 GROUP BY ALL"""
