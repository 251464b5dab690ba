"""Column expressions derived from a query log record's hits, question and answer."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from passagework.functions.prompts import REFUSAL
from passagework.functions.text import normalize_whitespace
from passagework.functions.vectors import is_finite

# Matches "Source 2" or "chunk 14", ignoring ASCII case. The 18-digit cap avoids bigint overflow.
_CITATION = r"(?i)(?<![a-z])(?:source|chunk) ++[0-9]{1,18}+(?![0-9])"


def hit_count() -> Column:
    """Count the hits. Referencing a single nested field lets the scan prune the others."""
    return F.coalesce(F.array_size("retrieved_chunks.score"), F.lit(0))


def scores() -> Column:
    """Return the finite hit scores."""
    return F.filter(F.coalesce("retrieved_chunks.score", F.array()), is_finite)


def top_score() -> Column:
    """Return the highest finite score, or null if there is none."""
    return F.array_max(scores())


def score_sum() -> Column:
    """Sum the finite scores."""
    return F.aggregate(scores(), F.lit(0.0), lambda acc, score: acc + score)


def hit_keys() -> Column:
    """The (source, chunk_index) of each hit that has both, repeats included."""
    keys = F.zip_with(
        "retrieved_chunks.source",
        "retrieved_chunks.chunk_index",
        lambda source, index: F.struct(
            source.alias("source"), index.alias("chunk_index")
        ),
    )
    non_null_keys = F.filter(
        keys, lambda key: key.source.isNotNull() & key.chunk_index.isNotNull()
    )
    return F.coalesce(non_null_keys, F.array())


def is_refusal() -> Column:
    """Check whether the answer contains the refusal message. False for a null answer."""
    return F.coalesce(F.col("answer").contains(REFUSAL), F.lit(False))


def day() -> Column:
    """Return the date the record was logged."""
    return F.col("logged_at").cast("date").alias("day")


def question_key() -> Column:
    """Normalize the question by collapsing whitespace and lowercasing ASCII letters."""
    normalized = normalize_whitespace("question")
    return F.translate(normalized, string.ascii_uppercase, string.ascii_lowercase)


def strip_citations() -> Column:
    """Replace each citation in the answer with a space."""
    return F.regexp_replace("answer", _CITATION, " ")


def extract_citations() -> Column:
    """Extract the answer's distinct citations as (kind, cited, ranks) structs.

    ``ranks`` lists the hits a citation may refer to: ``Source N`` resolves to the Nth hit, and
    ``chunk N`` to every hit with that chunk index.
    """
    chunk_indexes = F.coalesce("retrieved_chunks.chunk_index", F.array())

    def parse_citation(match: Column) -> Column:
        return F.struct(
            F.lower(F.substring_index(match, " ", 1)).alias("kind"),
            F.substring_index(match, " ", -1).cast("long").alias("cited"),
        )

    def resolve_ranks(citation: Column) -> Column:
        def rank_if_cited(chunk_index: Column, position: Column) -> Column:
            label = F.when(citation.kind == "source", position + 1).otherwise(
                chunk_index
            )
            return F.when(label == citation.cited, position + 1)

        return citation.withField(
            "ranks", F.array_compact(F.transform(chunk_indexes, rank_if_cited))
        )

    matches = F.regexp_extract_all(F.coalesce("answer", F.lit("")), F.lit(_CITATION), 0)
    return F.transform(
        F.array_distinct(F.transform(matches, parse_citation)), resolve_ranks
    )
