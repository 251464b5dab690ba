"""Retrieval and answer quality metrics over time, computed from the query log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.functions import records as R
from passagework.functions.text import digest
from passagework.functions.vectors import is_finite
from passagework.operators.numbering import number_rows

# HyperLogLog sketches with 2**14 registers have a standard error below 1%.
_SKETCH_BITS = 14


def aggregate_quality_metrics(log: DataFrame, period: Column) -> DataFrame:
    """Aggregate query volume, scores, and empty-result and refusal rates per ``period``.

    Supports batch and streaming input. Hits are reduced within each record rather than exploded,
    so the single aggregation sees one row per record.
    """
    records = log.withColumns(
        {"_top": R.top_score(), "_sum": R.score_sum(), "_scored": F.size(R.scores())}
    )
    return records.groupBy(period).agg(
        F.count("*").alias("queries"),
        F.avg("_top").alias("mean_top_score"),
        F.min("_top").alias("min_top_score"),
        F.try_divide(F.sum("_sum"), F.sum("_scored")).alias("mean_hit_score"),
        _fraction_where(R.hit_count() == 0).alias("no_hit_share"),
        _fraction_where(R.is_refusal()).alias("refusal_share"),
    )


def detect_score_drops(
    log: DataFrame, baseline_days: int = 7, max_drop: float = 0.05
) -> DataFrame:
    """Flag days whose mean top score is more than ``max_drop`` below the trailing baseline."""
    daily = (
        log.select(R.day(), R.top_score().alias("top"))
        .groupBy("day")
        .agg(F.count("top").alias("records"), F.sum("top").alias("total"))
    )

    def sum_period(col_name: str, baseline: bool) -> Column:
        return F.sum(
            F.when((F.col("age") > 0) == baseline, F.col(col_name)).otherwise(0)
        )

    def mean_score(baseline: bool) -> Column:
        return F.try_divide(
            sum_period("total", baseline), sum_period("records", baseline)
        )

    score_drop = F.round(F.col("baseline_score") - F.col("mean_top_score"), 9)
    return (
        _explode_trailing_window(daily, baseline_days)
        .groupBy("day")
        .agg(
            sum_period("records", baseline=False).alias("queries"),
            mean_score(baseline=False).alias("mean_top_score"),
            sum_period("records", baseline=True).alias("baseline_queries"),
            mean_score(baseline=True).alias("baseline_score"),
        )
        .filter(F.col("queries") > 0)
        .withColumn("alert", F.coalesce(score_drop > max_drop, F.lit(False)))
    )


def estimate_score_quantiles(log: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p05, p50 and p95 scores per day and rank, within ``1 / accuracy`` rank error."""
    quantiles = F.percentile_approx("score", [0.05, 0.5, 0.95], accuracy)
    return (
        log.select(
            R.day(), F.posexplode("retrieved_chunks.score").alias("position", "score")
        )
        .filter(is_finite(F.col("score")))
        .groupBy("day", (F.col("position") + 1).alias("rank"))
        .agg(
            F.count("*").alias("hit_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(("p05", "p50", "p95"))),
        )
    )


def estimate_distinct_usage(log: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate distinct question and chunk counts per day and over a trailing window.

    The log is scanned once to build daily HyperLogLog sketches, which are unioned for each window.
    """
    hits = log.select(
        R.day(), "question", F.posexplode_outer(R.hit_keys()).alias("place", "key")
    )
    is_first_in_record = F.coalesce("place", F.lit(0)) == 0

    def build_sketch(col_name: str, condition: Column) -> Column:
        hashed = F.when(condition & F.col(col_name).isNotNull(), F.xxhash64(col_name))
        return F.hll_sketch_agg(hashed, _SKETCH_BITS)

    def estimate_union(sketches: Column) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(sketches, allowDifferentLgConfigK=True)
        )

    daily = hits.groupBy("day").agg(
        F.count_if(is_first_in_record).alias("queries"),
        build_sketch("question", is_first_in_record).alias("distinct_questions"),
        build_sketch("key", F.lit(True)).alias("distinct_chunks"),
    )
    sketch_cols = ("distinct_questions", "distinct_chunks")
    is_same_day = F.col("age") == 0
    return (
        _explode_trailing_window(daily, trailing_days - 1)
        .groupBy("day")
        .agg(
            F.sum(F.when(is_same_day, F.col("queries"))).alias("queries"),
            *(
                F.max(F.when(is_same_day, F.hll_sketch_estimate(name))).alias(name)
                for name in sketch_cols
            ),
            *(
                estimate_union(F.col(name)).alias(f"{name}_{trailing_days}d")
                for name in sketch_cols
            ),
        )
        .dropna(subset="queries")
    )


def find_unanswered_questions(log: DataFrame) -> DataFrame:
    """Return questions whose latest answer is a refusal, ignoring whitespace and ASCII case."""
    return (
        log.dropna(subset=["question", "answer"])
        .select(
            R.question_key().alias("question_key"),
            "logged_at",
            "log_id",
            R.is_refusal().alias("refused"),
            R.top_score().alias("top_score"),
        )
        .groupBy("question_key")
        .agg(
            F.count("*").alias("asks"),
            F.count_if("refused").alias("refusals"),
            F.min("logged_at").alias("first_asked"),
            F.max("logged_at").alias("last_asked"),
            F.max("top_score").alias("best_score"),
            F.max_by("refused", F.struct("logged_at", "log_id")).alias("still_refused"),
        )
        .filter(F.col("still_refused") & (F.col("question_key") != ""))
        .drop("still_refused")
    )


def measure_result_stability(log: DataFrame) -> DataFrame:
    """Measure the hit overlap between each record and the previous record for the same question.

    Hits are identified by chunk index and preview because older records lack sources. Records are
    numbered and self-joined on adjacent positions, so a frequent question does not skew one task.
    """
    hit_ids = F.zip_with(
        "retrieved_chunks.chunk_index",
        "retrieved_chunks.chunk",
        lambda index, preview: F.struct(
            index.alias("index"), F.xxhash64(preview).alias("preview")
        ),
    )
    records = log.filter(F.col("question").isNotNull() & (R.hit_count() > 0)).select(
        digest("question").alias("question"),
        "logged_at",
        "log_id",
        hit_ids.alias("hits"),
    )
    numbered = number_rows(records, ["question", "logged_at", "log_id"])
    previous = numbered.select(
        "question",
        (F.col("position") + 1).alias("position"),
        F.col("log_id").alias("previous_log_id"),
        F.col("hits").alias("previous_hits"),
    )
    shared_count = F.size(F.array_intersect("hits", "previous_hits"))
    return numbered.join(previous, ["position", "question"]).select(
        "log_id",
        "previous_log_id",
        shared_count.alias("shared_hits"),
        (shared_count / F.size(F.array_union("hits", "previous_hits"))).alias(
            "overlap"
        ),
        (F.col("hits")[0] == F.col("previous_hits")[0]).alias("same_top"),
    )


def _fraction_where(condition: Column) -> Column:
    return F.count_if(condition) / F.count("*")


def _explode_trailing_window(daily: DataFrame, days: int) -> DataFrame:
    """Replicate each row for its own day and the next ``days`` days, with ``age`` as the offset."""
    exploded = daily.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days))))
    return exploded.withColumn("day", F.date_add("day", "age"))
