"""Validate answer citations against retrieved hits. Log records hold both, so no join is needed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passagework.functions import records as R


def check_citations(log: DataFrame) -> DataFrame:
    """Classify each answer's distinct citations as ``unmatched``, ``matched`` or ``ambiguous``."""
    matches = F.size("ranks")
    status = (
        F.when(matches == 0, "unmatched")
        .when(matches == 1, "matched")
        .otherwise("ambiguous")
    )
    return log.select("log_id", F.inline(R.extract_citations())).select(
        "log_id",
        "kind",
        "cited",
        matches.alias("matches"),
        status.alias("status"),
        F.when(matches == 1, F.get("ranks", 0)).alias("hit_rank"),
    )


def summarize_daily_grounding(log: DataFrame) -> DataFrame:
    """Count missing, refused, uncited, unsupported and grounded answers per day."""
    min_matches = F.array_min(
        F.transform(R.extract_citations(), lambda citation: F.size(citation.ranks))
    )
    verdict = (
        F.when(F.col("answer").isNull(), "no_answer")
        .when(R.is_refusal(), "refused")
        .when(F.col("fewest_matches").isNull(), "uncited")
        .when(F.col("fewest_matches") == 0, "unsupported")
        .otherwise("grounded")
    )
    return (
        log.withColumn("fewest_matches", min_matches)
        .groupBy(R.day(), verdict.alias("verdict"))
        .agg(F.count("*").alias("queries"))
        .withColumn(
            "share", F.col("queries") / F.sum("queries").over(Window.partitionBy("day"))
        )
    )


def summarize_rank_usage(log: DataFrame) -> DataFrame:
    """For each rank, count the records that show it, cite it, or cite a lower-ranked hit."""
    matched_ranks = F.filter(
        R.extract_citations().ranks, lambda ranks: F.size(ranks) == 1
    )
    records = log.select(
        R.hit_count().alias("hit_count"), F.flatten(matched_ranks).alias("cited_ranks")
    )
    rank = F.col("rank")
    cited_count = F.count_if(F.array_contains("cited_ranks", rank))
    return (
        records.filter(F.col("hit_count") > 0)
        .withColumn("rank", F.explode(F.sequence(F.lit(1), "hit_count")))
        .groupBy("rank")
        .agg(
            F.count("*").alias("shown"),
            cited_count.alias("cited"),
            (cited_count / F.count("*")).alias("cited_share"),
            F.count_if(F.array_max("cited_ranks") > rank).alias("cited_beyond"),
        )
    )
