"""Format a question's search hits as context, prompts, reports and log previews.

``hits`` is always an array of structs, ordered best first. A hit's rank is its 1-based position.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from passagework.functions.vectors import is_finite

# The exact sentence a model uses to decline to answer. Monitoring matches on it in the query log.
REFUSAL = "I cannot find this in the provided documents."

INSTRUCTIONS = (
    "You help financial analysts find facts in reports.\n"
    "Base your reply on the passages below and on nothing else.\n"
    "Name each passage that you rely on by its source number.\n"
    f'When the passages do not settle the question, reply exactly: "{REFUSAL}"'
)

CONTEXT_HEADING = "Context:\n"
PREVIEW_LENGTH = 200


def _text(*parts: Column | str) -> Column:
    """Concatenate string literals and column values, skipping nulls."""
    columns = [
        F.lit(part) if isinstance(part, str) else part.cast("string") for part in parts
    ]
    return F.concat_ws("", *columns)


def _render_hits(hits: Column, render: Callable[[Column, Column], Column]) -> Column:
    return F.concat_ws(
        "", F.transform(hits, lambda hit, position: render(hit, position + 1))
    )


def context(hits: Column) -> Column:
    """Concatenate the full text of all hits, each under a label that an answer can cite."""

    def format_passage(hit: Column, rank: Column) -> Column:
        return _text(
            "Source ", rank, " (chunk ", hit.chunk_index, "):\n", hit.chunk_text, "\n\n"
        )

    return _render_hits(hits, format_passage)


def prompt_body(passages: Column, question: Column) -> Column:
    """Build a prompt without the instructions."""
    return _text(CONTEXT_HEADING, passages, "\n\nQuestion: ", question, "\n\nAnswer:")


def prompt(
    passages: Column, question: Column, instructions: str = INSTRUCTIONS
) -> Column:
    """Build the full LLM prompt from the instructions, context and question."""
    return _text(instructions, "\n\n", prompt_body(passages, question))


def format_four_decimals(value: Column) -> Column:
    """Format a double's exact value to four decimals (half-even); ``nan`` if null or non-finite."""
    magnitude = F.abs(value)
    # Java treats the double nearest to 0.00005 as a rounding tie, although it is slightly larger.
    adjusted = F.when(magnitude == 0.00005, value * 2).otherwise(value)
    # Java also prints only 17 digits, so split large values into integer and fractional parts.
    fraction = _format_number(magnitude % 1)
    int_part = _format_exact_integer(
        magnitude - magnitude % 1 + F.left(fraction, F.lit(1)).cast("int")
    )
    large_str = F.concat_ws(
        "", F.when(value < 0, "-"), int_part, F.substring(fraction, 2, 5)
    )
    return (
        F.when(magnitude < 1e9, _format_number(adjusted))
        .when(is_finite(value), large_str)
        .otherwise("nan")
    )


def _format_number(value: Column) -> Column:
    return F.call_function("format_number", value, F.lit("0.0000"))


def _format_exact_integer(value: Column) -> Column:
    """Format a positive integral double exactly by doubling its leading bits in 18-digit limbs."""
    base = 10**18
    exponent = F.greatest(F.floor(F.log2(value)).cast("int") - 55, F.lit(0))
    leading_bits = (value / F.pow(F.lit(2), exponent)).cast("long")

    def double_limbs(limbs: Column, _: Column) -> Column:
        def double_with_carry(limb: Column, index: Column) -> Column:
            return limb * 2 % base + F.when(
                F.get(limbs, index + 1) * 2 >= base, 1
            ).otherwise(0)

        return F.transform(limbs, double_with_carry)

    initial_limbs = F.array_append(
        F.array_repeat(F.lit(0).cast("long"), 17), leading_bits
    )
    limbs = F.aggregate(F.array_repeat(F.lit(0), exponent), initial_limbs, double_limbs)
    digits = F.concat_ws(
        "", F.transform(limbs, lambda limb: F.lpad(limb.cast("string"), 18, "0"))
    )
    return F.ltrim(digits, F.lit("0"))


def hit_lines(hits: Column, metric: str = "score") -> Column:
    """Format one line per hit with its rank, chunk index and ``metric`` (score or distance)."""

    def format_line(hit: Column, rank: Column) -> Column:
        label = f" — {metric.capitalize()}: "
        value = format_four_decimals(hit[metric])
        return _text("  Rank ", rank, label, value, " — Chunk ", hit.chunk_index, "\n")

    return _render_hits(hits, format_line)


def report(question: Column, lines: Column, answer: Column) -> Column:
    """Format a question, its ``hit_lines`` and its answer as a human-readable report."""
    return _text(
        "Question: ", question, "\n\nRetrieved chunks:\n", lines, "\nAnswer:\n", answer
    )


def preview(text: Column | str) -> Column:
    """Truncate chunk text to the preview stored in the query log."""
    return F.substring(text, 1, PREVIEW_LENGTH)


def to_logged_hits(hits: Column) -> Column:
    """Convert hits to the query log schema."""
    return F.transform(
        hits,
        lambda hit: F.struct(
            *(
                hit[name].alias(name)
                for name in ("rank", "source", "chunk_index", "score")
            ),
            preview(hit.chunk_text).alias("chunk"),
        ),
    )
