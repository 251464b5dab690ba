"""Reports on how cleaning, chunking and the quality gate affect a corpus."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.frames import literal_array, create_literal_df
from passagework.functions import text as T
from passagework.operators import quality
from passagework.operators.chunking import DEFAULT_CHUNKING, Chunking, cut
from passagework.operators.quality import QualityGate

_THRESHOLD_FIELDS = "max_digit_pct double, min_words int, max_hyphen_pct double"


def count_by_stage(
    documents: DataFrame,
    chunking: Chunking = DEFAULT_CHUNKING,
    gate: QualityGate = quality.LOCAL_GATE,
) -> DataFrame:
    """Return per-source counts at each stage, from extracted text to embedding-ready chunks."""
    chunks = quality.with_quality_counts(
        cut(documents.select("source", "text"), chunking)
    )
    is_clean = F.col("kept") & quality.passes(gate)
    stage_counts = chunks.groupBy("source").agg(
        F.count("*").alias("chunk_count"),
        F.sum("word_count").alias("word_count"),
        F.count_if("kept").alias("long_chunks"),
        F.count_if(is_clean).alias("clean_chunks"),
        _sum_if(is_clean, "word_count").alias("clean_words"),
    )
    document_counts = documents.groupBy("source").agg(
        F.count("*").alias("document_count")
    )
    return document_counts.join(stage_counts, "source", "left").fillna(0)


def count_by_verdict(
    chunks: DataFrame, profiles: Mapping[str, QualityGate] = quality.GATE_PROFILES
) -> DataFrame:
    """Count chunks, words and sources per profile and verdict, computing text statistics once."""
    gates = [{"profile": name, **asdict(gate)} for name, gate in profiles.items()]
    gate = F.explode(literal_array(gates, f"profile string, {_THRESHOLD_FIELDS}"))
    verdict = F.coalesce(quality.reject_reason(F.col("gate")), F.lit("pass"))
    counts = (
        quality.with_quality_counts(chunks)
        .withColumn("gate", gate)
        .groupBy("gate.profile", verdict.alias("verdict"))
        .agg(
            F.count("*").alias("chunk_count"),
            F.sum("word_count").alias("word_count"),
            F.count_distinct("source").alias("source_count"),
        )
    )
    grid_rows = [
        {"profile": name, "verdict": outcome}
        for name in profiles
        for outcome in ("pass", *quality.REJECT_REASONS)
    ]
    grid = create_literal_df(
        chunks.sparkSession, grid_rows, "profile string, verdict string"
    )
    return grid.join(counts, grid.columns, "left").fillna(0)


def sweep_thresholds(chunks: DataFrame, gates: Sequence[QualityGate]) -> DataFrame:
    """For each gate, count the chunks and words retained and the sources filtered out entirely.

    A source's chunks that pass the same gates are pre-aggregated before exploding by gate.
    """
    settings = [{"gate": gate_id, **asdict(gate)} for gate_id, gate in enumerate(gates)]
    schema = f"gate int, {_THRESHOLD_FIELDS}"
    pass_flags = F.transform(
        literal_array(settings, schema),
        lambda gate: quality.reject_reason(gate).isNull(),
    )
    totals = (
        quality.with_quality_counts(chunks)
        .groupBy("source", pass_flags.alias("passed"))
        .agg(F.count("*").alias("chunks"), F.sum("word_count").alias("words"))
        .select(
            "source", "chunks", "words", F.posexplode("passed").alias("gate", "passes")
        )
        .groupBy("source", "gate")
        .agg(
            *(
                _sum_if(F.col("passes"), name).alias(name)
                for name in ("chunks", "words")
            )
        )
        .groupBy("gate")
        .agg(
            F.sum("chunks").alias("kept_chunks"),
            F.sum("words").alias("kept_words"),
            F.count_if(F.col("chunks") == 0).alias("lost_sources"),
        )
    )
    grid = create_literal_df(chunks.sparkSession, settings, schema)
    return grid.join(totals, "gate", "left").fillna(0).drop("gate")


def audit_date_cleaning(
    documents: DataFrame, date_pattern: str = T.DATE_CODE
) -> DataFrame:
    """List each word changed by date cleaning, its remainder, and whether it is a chart date."""
    word = F.col("word")
    return (
        documents.select("source", F.explode(T.words("text")).alias("word"))
        .filter(word.rlike(date_pattern))
        .groupBy("word")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("source").alias("source_count"),
        )
        .select(
            "word",
            T.strip_date_codes(word, date_pattern).alias("remainder"),
            "occurrences",
            "source_count",
            word.rlike(rf"\A{T.CHART_DATE}\z").alias("is_chart_date"),
        )
    )


def _sum_if(condition: Column, value_col: str) -> Column:
    return F.sum(F.when(condition, F.col(value_col)).otherwise(0))
