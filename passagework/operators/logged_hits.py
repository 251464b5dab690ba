"""Join the hits in the query log back to their chunks in the vector table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passagework.functions import prompts
from passagework.functions import records as R
from passagework.functions.text import digest, terms
from passagework.joins import Lookup
from passagework.schemas import CHUNK_KEY


def rebuild_prompts(log: DataFrame, store: DataFrame) -> DataFrame:
    """Rebuild each record's prompt, using a hit's full text if still stored, else its preview."""
    hit = F.struct(
        "rank", "chunk_index", F.coalesce("full_text", "chunk").alias("chunk_text")
    )
    contexts = (
        _build_full_text_lookup(log, store)
        .join(_explode_ranked_hits(log), "left")
        .groupBy("log_id")
        .agg(
            F.count("full_text").cast("int").alias("resolved_hits"),
            prompts.context(F.sort_array(F.collect_list(hit))).alias("context"),
        )
    )
    records = log.select("log_id", "question", R.hit_count().alias("hit_count"))
    return records.join(contexts, "log_id", "left").select(
        "log_id",
        "hit_count",
        F.coalesce("resolved_hits", F.lit(0)).alias("resolved_hits"),
        prompts.prompt_body(F.col("context"), F.col("question")).alias("prompt_body"),
    )


def measure_answer_support(log: DataFrame, store: DataFrame) -> DataFrame:
    """Count each answer's distinct terms that occur in its retrieved hits and in its cited hits.

    Refusals and null answers are excluded, and citations do not count as terms. Hit text is
    resolved as in ``rebuild_prompts``. Low ``support`` flags an answer not grounded in its context.
    """
    answered = log.filter(F.col("answer").isNotNull() & ~R.is_refusal())
    unambiguous_ranks = F.filter(
        R.extract_citations().ranks, lambda ranks: F.size(ranks) == 1
    )
    records = answered.select(
        "log_id",
        terms(R.strip_citations()),
        F.flatten(unambiguous_ranks),
        "retrieved_chunks",
    ).toDF("log_id", "terms", "cited", "hits")
    hits = records.select("*", F.posexplode_outer("hits").alias("position", "hit"))
    hits = hits.select("log_id", "terms", "cited", "position", "hit.*")

    def count_distinct_terms(term_arrays: Column) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_list(term_arrays))))

    is_cited = F.array_contains("cited", F.col("position") + 1)
    return (
        _build_full_text_lookup(answered, store)
        .join(hits, "left")
        .withColumn(
            "shared",
            F.array_intersect("terms", terms(F.coalesce("full_text", "chunk"))),
        )
        .groupBy("log_id")
        .agg(
            (F.count("position") - F.count("full_text"))
            .cast("int")
            .alias("unresolved_hits"),
            F.max(F.size("terms")).alias("terms"),
            count_distinct_terms(F.col("shared")).alias("in_context"),
            count_distinct_terms(F.when(is_cited, F.col("shared"))).alias("in_cited"),
        )
        .withColumn("support", F.try_divide("in_context", "terms"))
    )


def resolve_sources(log: DataFrame, store: DataFrame) -> DataFrame:
    """Count the reports matching each hit with a null source, and set the source if unique."""
    candidates = (
        store.select(*CHUNK_KEY, prompts.preview("chunk_text").alias("chunk"))
        .distinct()
        .groupBy("chunk_index", "chunk")
        .agg(F.count("*").alias("candidates"), F.min("source").alias("candidate"))
    )
    unresolved_hits = _explode_ranked_hits(log).filter(
        F.col("present") & F.col("source").isNull()
    )
    matched = Lookup.of(candidates, ["chunk_index", "chunk"]).join(
        unresolved_hits, "left"
    )
    return matched.select(
        "log_id",
        "rank",
        "chunk_index",
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("candidate")).alias("source"),
    )


def summarize_source_usage(store: DataFrame, log: DataFrame) -> DataFrame:
    """Return chunk coverage, retrieval counts and last retrieval time for each stored report."""
    stored_keys = Lookup.of(store.select(CHUNK_KEY).distinct(), CHUNK_KEY)
    usage = (
        stored_keys.join(
            log.select("log_id", "logged_at", F.inline(R.hit_keys())), "left_semi"
        )
        .groupBy("source")
        .agg(
            F.count_distinct("chunk_index").alias("used_chunks"),
            F.count("*").alias("hits"),
            F.count_distinct("log_id").alias("queries"),
            F.max("logged_at").alias("last_retrieved"),
        )
    )
    chunk_counts = stored_keys.rows.groupBy("source").agg(
        F.count("*").alias("stored_chunks")
    )
    return chunk_counts.join(usage, "source", "left").fillna(0)


def get_most_retrieved_chunks(log: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` chunks per week by number of distinct questions that retrieved them."""
    week_start = F.trunc(R.day(), "week")
    order_by = [F.desc("distinct_questions"), F.desc("queries"), *CHUNK_KEY]
    rank = F.row_number().over(Window.partitionBy("week").orderBy(*order_by))
    return (
        log.withColumns(
            {"week": week_start, "question": digest("question"), "keys": R.hit_keys()}
        )
        .select("week", "question", F.inline(F.array_distinct("keys")))
        .groupBy("week", *CHUNK_KEY)
        .agg(
            F.count_distinct("question").alias("distinct_questions"),
            F.count("*").alias("queries"),
        )
        .select("week", rank.alias("rank"), *CHUNK_KEY, "distinct_questions", "queries")
        .filter(F.col("rank") <= top_n)
    )


def replay_logged_queries(
    log: DataFrame, questions: DataFrame, hits: DataFrame, store: DataFrame
) -> DataFrame:
    """Compare each log record matching one of ``questions`` with its current ``hits``."""
    query_ids = questions.groupBy("question").agg(F.min("query_id").alias("query_id"))
    current_results = hits.groupBy("query_id").agg(
        F.collect_set(F.struct(*CHUNK_KEY)).alias("current_keys"),
        F.min_by("score", "rank").alias("current_top_score"),
    )
    logged_results = log.select(
        "log_id",
        "question",
        R.hit_keys().alias("keys"),
        R.top_score().alias("logged_top_score"),
    )
    logged_keys = (
        Lookup.of(query_ids.join(current_results, "query_id", "left"), ["question"])
        .join(logged_results)
        .withColumn("key", F.explode_outer(F.array_distinct("keys")))
        .withColumn("is_retrieved", F.array_contains("current_keys", F.col("key")))
    )
    stored_keys = Lookup.of(
        store.groupBy(CHUNK_KEY).agg(F.count("*").alias("copies")), CHUNK_KEY
    )
    id_cols = ["log_id", "query_id"]
    score_cols = ["logged_top_score", "current_top_score"]
    return (
        stored_keys.join(
            logged_keys.select(*id_cols, *score_cols, "key.*", "is_retrieved"), "left"
        )
        .groupBy(id_cols)
        .agg(
            F.count("source").cast("int").alias("logged_keys"),
            F.count("copies").cast("int").alias("still_stored"),
            F.count_if("is_retrieved").cast("int").alias("still_retrieved"),
            *(F.max(name).alias(name) for name in score_cols),
        )
    )


def _build_full_text_lookup(log: DataFrame, store: DataFrame) -> Lookup:
    """Build a lookup of full text by chunk key and preview. Only logged chunks are shuffled."""
    logged_keys = Lookup.of(log.select(F.inline(R.hit_keys())).distinct(), CHUNK_KEY)
    texts = (
        logged_keys.join(store.select(*CHUNK_KEY, "chunk_text"), "left_semi")
        .groupBy(*CHUNK_KEY, prompts.preview("chunk_text").alias("chunk"))
        .agg(F.min("chunk_text").alias("full_text"))
    )
    return Lookup.of(texts, [*CHUNK_KEY, "chunk"])


def _explode_ranked_hits(log: DataFrame) -> DataFrame:
    """Explode to one row per hit. Rank is derived from array position, ignoring any logged rank."""
    exploded = log.select(
        "log_id", F.posexplode("retrieved_chunks").alias("position", "hit")
    )
    return exploded.select(
        "log_id",
        (F.col("position") + 1).alias("rank"),
        F.col("hit").isNotNull().alias("present"),
        "hit.source",
        "hit.chunk_index",
        "hit.chunk",
    )
