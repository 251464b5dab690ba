"""Jobs that train and apply models using the corpus, relevance judgments or query log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.frames import materialize, measure
from passagework.functions import records as R
from passagework.functions.text import has_words
from passagework.functions.vectors import is_zero
from passagework.operators.clustering import fit_clusters
from passagework.operators.embedding import embed
from passagework.operators.encodings import PackedVectors
from passagework.operators.latent import LatentEmbedder, fit_latent_embedder
from passagework.operators.logistic import LogisticModel, fit_logistic
from passagework.operators.search import PASSAGE_COLUMNS, nearest_passages, score_pairs
from passagework.schemas import STORE_EMBEDDING_DIM


def cluster_into_topics(
    questions: DataFrame, num_topics: int = 12, width: int = STORE_EMBEDDING_DIM
) -> DataFrame:
    """Assign each valid question a ``topic`` and its ``similarity`` to that topic's centroid."""
    packed = measure(PackedVectors(width).pack(questions))
    clusters = fit_clusters(
        packed.rows, packed.count, num_topics, width, max_moved=0.02
    )
    assignments = clusters.directions.similarity(clusters.label(packed.rows))
    return assignments.withColumnRenamed("cluster", "topic").drop("embedding")


def search_with_corpus_model(
    questions: DataFrame, store: DataFrame, model_folder: str, k: int = 10
) -> DataFrame:
    """Train an embedder on the store's texts, save it, and use it to search those texts."""
    spark = store.sparkSession
    corpus = measure(
        store.select(PASSAGE_COLUMNS).filter(has_words("chunk_text")).distinct()
    ).spread()
    fit_latent_embedder(corpus, "chunk_text").save(spark, model_folder)
    model = LatentEmbedder.load(spark, model_folder)

    # Fully out-of-vocabulary text embeds to a zero vector. Add one indicator dimension for such
    # questions and another for such chunks, so they score 0 against everything and are not dropped.
    oov_flag = is_zero("embedding").cast("float")
    zero = F.lit(0).cast("float")

    def embed_with_extra_dims(
        rows: DataFrame, text_column: str, *extra_dims
    ) -> DataFrame:
        extended_embedding = F.concat("embedding", F.array(*extra_dims))
        return embed(rows, text_column, model).withColumn(
            "embedding", extended_embedding
        )

    embedded_questions = embed_with_extra_dims(questions, "question", oov_flag, zero)
    embedded_corpus = embed_with_extra_dims(corpus, "chunk_text", zero, oov_flag)
    return nearest_passages(embedded_questions, embedded_corpus, k, model.width + 2)


def calibrate_scores(
    labels: DataFrame,
    questions: DataFrame,
    store: DataFrame,
    model_folder: str,
    width: int = STORE_EMBEDDING_DIM,
) -> DataFrame:
    """Train and save a logistic model that maps a report's best score to a relevance probability.

    Returns each labeled query-report pair with its ``label``, ``score`` and ``probability``.
    """
    labeled_pairs = labels.groupBy("query_id", "source").agg(
        F.max(F.col("relevant") == 1).cast("int").alias("label")
    )
    scores = score_pairs(labels.select("query_id", "source"), questions, store, width)
    examples = materialize(labeled_pairs.join(scores, ["query_id", "source"]))
    model = fit_logistic(examples, ["score"], "label")
    model.save(store.sparkSession, model_folder)
    return examples.withColumn("probability", model.probability())


def forecast_refusals(
    log: DataFrame, model_folder: str, test_days: int = 7
) -> DataFrame:
    """Train and save a logistic model that predicts refusals from hit scores.

    The last ``test_days`` days of the log are held out as a test set. Returns ``refused`` and the
    predicted ``probability`` for each test record.
    """
    spark = log.sparkSession
    mean_score = F.try_divide(R.score_sum(), F.size(R.scores()))
    features = {"top_score": R.top_score(), "mean_score": mean_score}
    clamped_features = {
        name: F.greatest(F.lit(-1.0), F.least(F.lit(1.0), name)) for name in features
    }
    records = measure(
        log.withColumns(features).select(
            "log_id",
            R.day(),
            F.when(F.col("answer").isNotNull(), R.is_refusal()).alias("refused"),
            *features,
        ),
        last_day=F.max(F.unix_date("day")),
    )
    examples = records.rows.dropna().withColumns(clamped_features)
    is_holdout = F.unix_date("day") > F.lit(records.facts["last_day"]) - test_days
    fit_logistic(examples.filter(~is_holdout), features, "refused", 0.1).save(
        spark, model_folder
    )
    probability = LogisticModel.load(spark, model_folder).probability()
    return examples.filter(is_holdout).select(
        "log_id", "refused", probability.alias("probability")
    )
