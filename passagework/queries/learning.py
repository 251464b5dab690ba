"""Queries that fit a model. Tests check held-out accuracy or compare with brute-force results."""

from pyspark.sql import DataFrame, SparkSession

from passagework.plans import learning
from passagework.schemas import CHUNK_KEY
from passagework.session import create_temp_folder
from passagework.sources.datasets import read_requests, read_table


def question_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster incoming questions into 12 topics and score how well each fits its topic."""
    return learning.cluster_into_topics(read_requests(spark, data_dir, "embedding"))


def search_with_fitted_embedder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's top 10 chunks using an embedder trained only on the stored texts."""
    hits = learning.search_with_corpus_model(
        read_table(spark, data_dir, "questions"),
        read_table(spark, data_dir, "vector_store"),
        create_temp_folder(spark, "model"),
    )
    return hits.select("query_id", "rank", *CHUNK_KEY, "score")


def calibrate_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each labeled question-source pair's score to a calibrated relevance probability."""
    return learning.calibrate_scores(
        read_table(spark, data_dir, "relevance_labels"),
        read_table(spark, data_dir, "questions"),
        read_table(spark, data_dir, "vector_store"),
        create_temp_folder(spark, "model"),
    )


def predict_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict refusal probabilities for the log's last week, training on the earlier weeks."""
    log = read_table(spark, data_dir, "query_log")
    return learning.forecast_refusals(log, create_temp_folder(spark, "model"))
