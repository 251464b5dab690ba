"""Finds collocations: phrases whose words occur together far more often than separately.

The counts of all frequent phrases are kept as two sorted streams. Merging the prefix-ordered
stream gives each phrase the counts of its prefixes and right extensions, and the suffix-ordered
stream gives those of its suffixes and left extensions. A sort-merge join combines the two.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.llm.corpus import column, save
from passagework.llm.phrase_streams import (
    count_phrases,
    phrase_label,
    reverse_phrase,
    with_prefix_counts,
    phrase_words,
)
from passagework.operators.numbering import MERGE_FAN_IN, top_k_per_group

# Punctuation and line breaks that act as phrase boundaries.
BREAKS = b".,;:!?\n\v\f\r"
UNKNOWN_LANGUAGE = "und"

# The maximum score, reached by a phrase whose parts occur nowhere else.
FULL_SCORE = 1_000_000


def score_phrases(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """Score each ``phrase`` of 2 to ``max_words`` words with count ``a >= min_count`` per ``lang``.

    Words are delimited by spaces, tabs and ``BREAKS``, and A-Z is lowercased. Overlapping
    occurrences are counted. Each two-way split of a phrase has part counts ``l`` and ``r`` and a
    Dice coefficient in millionths, rounded down. ``score`` is the minimum over all splits, and
    ``cut`` is the number of words before the first split with that score. ``n`` is the language's
    word count, and ``extension`` is the highest ``a`` of a longer phrase containing this one, or 0.

    Null text is treated as empty, and a null language as ``und``. Duplicate rows are counted, and
    texts are never truncated. Other columns are ignored. Empty input produces empty output.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("min_count must be at least 1, and max_words at least 2")
    lang = F.coalesce(column(lang_column).cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts_df = docs.select(F.hex(lang), F.make_valid_utf8(column(text_column))).toDF(
        "label", "text"
    )
    counts = count_phrases(texts_df, BREAKS, max_words, min_count)
    phrase = F.col("phrase")

    prefix_df = with_prefix_counts(counts.rows, counts.tasks).toDF(
        "phrase", "heads", "to_the_right"
    )
    suffix_df = with_prefix_counts(
        counts.rows.withColumn("phrase", reverse_phrase(phrase)), counts.tasks
    )
    suffix_df = suffix_df.toDF("phrase", "tails", "to_the_left")

    prefix_counts = F.col("heads")
    suffix_counts = F.col("tails")
    num_words = F.size("heads") - 1

    def score_split(position: Column) -> Column:
        left_count = prefix_counts[position]
        right_count = suffix_counts[num_words - position]
        phrase_count, left_decimal = (
            n.cast("decimal(20)") for n in (prefix_counts[num_words], left_count)
        )
        score = F.call_function(
            "div", 2 * FULL_SCORE * phrase_count, left_decimal + right_count
        )
        return F.struct(
            score.alias("score"),
            position.alias("cut"),
            left_count.alias("l"),
            right_count.alias("r"),
        )

    split_scores = F.transform(F.sequence(F.lit(1), num_words - 1), score_split)
    return (
        prefix_df.filter(num_words >= 2)
        .join(
            suffix_df.withColumn("phrase", reverse_phrase(phrase)).hint("merge"),
            "phrase",
        )
        .withColumn("weakest", F.array_min(split_scores))
        .select(
            F.unhex(phrase_label(phrase)).cast("string").alias("lang"),
            F.array_join(phrase_words(phrase), " ").alias("phrase"),
            prefix_counts[num_words].alias("a"),
            "weakest.l",
            "weakest.r",
            prefix_counts[0].alias("n"),
            "weakest.score",
            "weakest.cut",
            F.greatest("to_the_left", "to_the_right").alias("extension"),
        )
    )


def top_collocations(
    phrases: DataFrame, limit: int = 2000, fragment_percent: int = 80
) -> DataFrame:
    """Return the top ``limit`` scored ``phrases`` per language, with a 1-based ``rank``.

    Phrases are ranked by descending score, then descending count, then byte order. A phrase is
    excluded as a fragment if a single longer phrase accounts for at least ``fragment_percent``
    percent of its occurrences.
    """
    phrase_count, extension_count = (
        F.col(name).cast("decimal(20)") for name in ("a", "extension")
    )
    candidates = save(
        phrases.filter(100 * extension_count < fragment_percent * phrase_count)
    )
    num_partitions = max(1, -(-candidates.count // (MERGE_FAN_IN * limit)))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    ranked_df = top_k_per_group(
        candidates.rows.repartition(num_partitions, "phrase"),
        limit,
        ["lang"],
        order,
        num_partitions,
    )
    return ranked_df.select(
        "lang", F.col("rank").cast("long"), *phrases.drop("lang").columns
    )
