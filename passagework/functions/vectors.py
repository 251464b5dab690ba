"""Validation and aggregation expressions for embedding columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compare scores at nine decimal places so floating-point summation order cannot affect rankings.
SCORE_SCALE = 1e9


def is_finite(value: Column) -> Column:
    """Check that a number is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def is_zero(vector: Column | str) -> Column:
    """Check whether a vector is non-empty and all zeros. Never returns null."""
    bounds_are_zero = F.array_max(vector).eqNullSafe(0) & F.array_min(
        vector
    ).eqNullSafe(0)
    return bounds_are_zero & ~_has_null_or_minus_infinity(vector)


def is_finite_nonzero(vector: Column | str) -> Column:
    """Check whether all elements are finite and at least one is nonzero. Never returns null.

    The maximum detects NaN and positive infinity. Since log(0) is null, the minimum is evaluated
    only when the maximum is zero.
    """
    log_magnitude = F.coalesce(
        F.log(F.abs(F.array_max(vector))), F.log(-F.array_min(vector))
    )
    return ~_has_null_or_minus_infinity(vector) & (log_magnitude < math.inf).eqNullSafe(
        True
    )


def is_valid_vector(vector: Column | str, dim: int) -> Column:
    """Check whether a vector has ``dim`` elements and is finite and nonzero. Never returns null."""
    return F.array_size(vector).eqNullSafe(dim) & is_finite_nonzero(vector)


def _has_null_or_minus_infinity(vector: Column | str) -> Column:
    """Detect null or -inf in one scan: ``array_contains`` is null on a miss if nulls exist."""
    return F.coalesce(
        F.array_contains(vector, F.lit(-math.inf).cast("float")), F.lit(True)
    )


def norm(vector: Column | str) -> Column:
    """Compute the L2 norm, avoiding intermediate overflow."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, value: F.hypot(acc, value))


def ranking_score(score: Column) -> Column:
    """Scale and round a score to the precision used for ranking."""
    return F.rint(score * SCORE_SCALE)


def sum_vectors(vector_col: str) -> Column:
    """Sum vectors of equal dimension element-wise, with partial aggregation before the shuffle."""
    # Import lazily because Python workers also load this module, and Spark ML is slow to import.
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    return vector_to_array(Summarizer.sum(array_to_vector(F.col(vector_col))))
