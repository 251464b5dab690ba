"""Evaluate retrieval against analysts' relevance judgments.

Judgments refer to reports, not chunks, so they stay valid when the corpus is re-chunked.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.frames import literal_array, create_literal_df
from passagework.functions import text as T
from passagework.models.embedders import Embedder
from passagework.operators import quality
from passagework.operators.bootstrap import bootstrap_mean_intervals
from passagework.operators.chunking import Chunking, long_chunks
from passagework.operators.search import nearest_texts
from passagework.schemas import CHUNK_KEY

CLEANING_VARIANTS = ("raw", "cleaned", "gated")
MEASURES = ("hit_rate", "recall", "mrr")

_PAIR_KEY = ["query_id", "source"]
_SETTINGS_SCHEMA = "variant string, k int"


def get_relevant_pairs(labels: DataFrame) -> DataFrame:
    """Return the distinct (question, report) pairs judged relevant at least once."""
    return labels.filter(F.col("relevant") == 1).select(_PAIR_KEY).distinct()


def get_retrievable_pairs(
    labels: DataFrame, questions: DataFrame, corpus: DataFrame
) -> DataFrame:
    """Return the relevant pairs whose question is in ``questions`` and report is in ``corpus``."""
    return (
        get_relevant_pairs(labels)
        .join(questions.select("query_id"), "query_id", "left_semi")
        .join(corpus.select("source").distinct(), "source", "left_semi")
    )


def compute_question_metrics(
    hits: DataFrame, relevant: DataFrame, ks: Sequence[int], variants: Sequence[str]
) -> DataFrame:
    """Compute ``MEASURES`` for each variant, k and question in ``relevant``.

    ``hits`` has ``variant``, ``query_id``, ``rank`` and ``source``. Questions without hits score 0.
    """
    hit_stats = (
        hits.join(relevant, _PAIR_KEY, "left_semi")
        .withColumn("k", F.explode(F.lit(list(ks))))
        .filter(F.col("rank") <= F.col("k"))
        .groupBy("variant", "k", "query_id")
        .agg(
            F.size(F.collect_set("source")).alias("found"),
            F.min("rank").alias("first_rank"),
        )
    )
    return (
        relevant.groupBy("query_id")
        .agg(F.count("*").alias("wanted"))
        .select(
            "*",
            F.inline(
                literal_array(_build_settings_grid(variants, ks), _SETTINGS_SCHEMA)
            ),
        )
        .join(hit_stats, ["variant", "k", "query_id"], "left")
        .fillna(0, "found")
        .select(
            "variant",
            "k",
            "query_id",
            (F.col("found") > 0).cast("double").alias("hit_rate"),
            (F.col("found") / F.col("wanted")).alias("recall"),
            F.coalesce(1 / F.col("first_rank"), F.lit(0.0)).alias("mrr"),
        )
    )


def retrieval_metrics(
    hits: DataFrame, relevant: DataFrame, ks: Sequence[int], variants: Sequence[str]
) -> DataFrame:
    """Average ``compute_question_metrics`` into hit rate, recall and MRR per variant and k."""
    grouped = compute_question_metrics(hits, relevant, ks, variants).groupBy(
        "variant", "k"
    )
    avg_exprs = (F.avg(name).alias(name) for name in MEASURES)
    means = grouped.agg(F.count("*").alias("question_count"), *avg_exprs)
    grid = create_literal_df(
        hits.sparkSession, _build_settings_grid(variants, ks), _SETTINGS_SCHEMA
    )
    return grid.join(means, grid.columns, "left").fillna(0, "question_count")


def gains_over(
    baseline: str,
    hits: DataFrame,
    relevant: DataFrame,
    ks: Sequence[int],
    variants: Sequence[str],
    resamples: int = 1000,
) -> DataFrame:
    """Compute the mean ``difference`` from ``baseline`` for each other variant, k and ``measure``.

    ``low`` and ``high`` bound a 95% confidence interval, bootstrapped over questions. All three
    are rounded to nine decimals. ``verdict`` is ``better`` or ``worse`` if the interval excludes 0,
    and ``unclear`` otherwise.
    """
    settings = _build_settings_grid(
        [variant for variant in variants if variant != baseline], ks
    )
    comparisons = [
        setting | {"measure": name} for setting in settings for name in MEASURES
    ]
    entry = F.struct(F.concat_ws(" ", "k", "variant"), F.struct(*MEASURES))
    metrics = compute_question_metrics(hits, relevant, ks, variants).groupBy("query_id")
    metrics = metrics.agg(F.map_from_entries(F.collect_list(entry)).alias("results"))

    def compute_gain(variant: str, k: int, measure: str) -> Column:
        value, baseline_value = (
            F.col("results")[f"{k} {name}"][measure] for name in (variant, baseline)
        )
        return value - baseline_value

    intervals = bootstrap_mean_intervals(
        metrics, "query_id", [compute_gain(**row) for row in comparisons], resamples
    )
    grid_rows = [
        row | {"position": position} for position, row in enumerate(comparisons)
    ]
    grid = create_literal_df(
        hits.sparkSession,
        grid_rows,
        f"{_SETTINGS_SCHEMA}, measure string, position int",
    )
    difference, low, high = (F.round(name, 9) for name in ("mean", "low", "high"))
    verdict = F.when(low > 0, "better").when(high < 0, "worse").otherwise("unclear")
    return grid.join(intervals, "position", "left").select(
        *grid.drop("position").columns,
        F.coalesce("count", F.lit(0)).alias("question_count"),
        difference.alias("difference"),
        low.alias("low"),
        high.alias("high"),
        verdict.alias("verdict"),
    )


def _build_settings_grid(variants: Sequence[str], ks: Sequence[int]) -> list[dict]:
    return [{"variant": variant, "k": k} for variant in variants for k in ks]


def build_chunk_size_variants(documents: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Clean the text once and build a ``variant`` per size, keeping chunks over half that size."""
    chunks_by_size = [
        F.struct(
            F.lit(size).alias("size"),
            T.split_into_word_chunks("text", size).alias("chunks"),
        )
        for size in sizes
    ]
    return (
        documents.withColumn("text", T.clean_text("text"))
        .select("source", F.inline(F.array(*chunks_by_size)))
        .select("source", "size", F.explode("chunks").alias("chunk"))
        .filter(2 * T.normalized_word_count("chunk") > F.col("size"))
        .select(F.col("size").cast("string").alias("variant"), "source", "chunk")
    )


def build_cleaning_variants(
    documents: DataFrame, gate: quality.QualityGate = quality.LOCAL_GATE
) -> DataFrame:
    """Build chunks for each ``variant``: raw, date-cleaned, and date-cleaned plus quality-gated."""
    raw, cleaned, gated = CLEANING_VARIANTS
    raw_chunks = long_chunks(documents, Chunking(date_pattern=None))
    variants = F.when(quality.passes(gate), F.lit([cleaned, gated])).otherwise(
        F.lit([cleaned])
    )
    return raw_chunks.select(F.lit(raw).alias("variant"), "source", "chunk").union(
        quality.with_quality_counts(long_chunks(documents)).select(
            F.explode(variants), "source", "chunk"
        )
    )


def search_corpora(
    variant_chunks: DataFrame,
    variants: Sequence[str],
    questions: DataFrame,
    embedder: Embedder,
    k: int,
) -> DataFrame:
    """Embed and search all corpus variants together, returning hits per question and variant."""
    corpus = F.col("variant").alias("corpus")
    queries = questions.withColumn("variant", F.explode(F.lit(list(variants)))).select(
        "query_id", "variant", corpus, F.col("question").alias("text")
    )
    store = variant_chunks.select(corpus, "source", F.col("chunk").alias("text"))
    return nearest_texts(queries, store, k, embedder, within="corpus")


def compare_hit_lists(
    questions: DataFrame, hit_lists: Mapping[str, DataFrame], relevant: DataFrame
) -> DataFrame:
    """Per question, count each list's total and relevant chunks, and those shared by all lists."""
    tagged_hits = [
        hits.select("query_id", *CHUNK_KEY, F.lit(name).alias("list"))
        for name, hits in hit_lists.items()
    ]
    membership = {name: F.array_contains("lists", name) for name in hit_lists}
    conditions = {
        **{f"{name}_keys": in_list for name, in_list in membership.items()},
        "shared_keys": F.size("lists") == len(hit_lists),
        **{
            f"{name}_relevant": in_list & F.col("relevant")
            for name, in_list in membership.items()
        },
    }
    counts = (
        reduce(DataFrame.union, tagged_hits)
        .groupBy("query_id", *CHUNK_KEY)
        .agg(F.collect_set("list").alias("lists"))
        .join(relevant.withColumn("relevant", F.lit(True)), _PAIR_KEY, "left")
        .groupBy("query_id")
        .agg(
            *(
                F.count_if(condition).cast("int").alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    return questions.select("query_id").join(counts, "query_id", "left").fillna(0)
