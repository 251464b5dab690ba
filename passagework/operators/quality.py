"""Chunk quality gate that filters out numeric tables, fragments and axis labels before indexing."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.functions.text import digit_count, words

# Hyphenated words of up to this many characters, such as "q-o-q", are treated as chart labels.
SHORT_WORD = 6

REJECT_REASONS = ("empty", "digit_ratio", "min_words", "hyphen_ratio")


@dataclass(frozen=True)
class QualityGate:
    """Chunk quality thresholds. A value exactly on a threshold passes."""

    max_digit_pct: float = 20
    min_words: int = 40
    max_hyphen_pct: float = 30


LOCAL_GATE = QualityGate()
CLOUD_GATE = QualityGate(min_words=20)
NO_DIGITS_GATE = QualityGate(max_digit_pct=0)
GATE_PROFILES = {"local": LOCAL_GATE, "cloud": CLOUD_GATE, "no_digits": NO_DIGITS_GATE}


def with_quality_counts(chunks: DataFrame) -> DataFrame:
    """Add the four count columns used by the quality gate. A null ``chunk`` is treated as empty."""
    text = F.coalesce("chunk", F.lit(""))
    chart_labels = F.filter(
        "_words", lambda word: word.contains("-") & (F.length(word) <= SHORT_WORD)
    )
    counts = F.struct(
        F.length(text).cast("long").alias("char_count"),
        digit_count(text).alias("digit_count"),
        F.size("_words").cast("long").alias("word_count"),
        F.size(chart_labels).cast("long").alias("hyphen_words"),
    )
    # Inlining a one-element array blocks predicate pushdown, so filters don't recompute the counts.
    with_counts = chunks.withColumn("_words", words(text)).select(
        "*", F.inline(F.array(counts))
    )
    return with_counts.drop("_words")


def reject_reason(thresholds: dict | Column) -> Column:
    """Return the first rule that a chunk's quality counts violate, or null if there is none.

    ``thresholds`` must have the fields of ``QualityGate``.
    """
    num_chars = F.col("char_count")
    num_digits = F.col("digit_count")
    num_words = F.col("word_count")
    num_chart_labels = F.col("hyphen_words")
    return (
        F.when(num_words == 0, "empty")
        .when(num_digits * 100 > num_chars * thresholds["max_digit_pct"], "digit_ratio")
        .when(num_words < thresholds["min_words"], "min_words")
        .when(
            num_chart_labels * 100 > num_words * thresholds["max_hyphen_pct"],
            "hyphen_ratio",
        )
    )


def passes(gate: QualityGate) -> Column:
    """Return whether a chunk passes ``gate``. Requires the quality count columns."""
    return reject_reason(asdict(gate)).isNull()


def assess_quality(chunks: DataFrame, gate: QualityGate = LOCAL_GATE) -> DataFrame:
    """Add the quality counts and ``reject_reason`` to every chunk."""
    return with_quality_counts(chunks).withColumn(
        "reject_reason", reject_reason(asdict(gate))
    )


def clean_chunks(chunks: DataFrame, gate: QualityGate = LOCAL_GATE) -> DataFrame:
    """Filter to the chunks that pass ``gate``. They are not modified, so indexes may have gaps."""
    return with_quality_counts(chunks).filter(passes(gate)).select(chunks.columns)
