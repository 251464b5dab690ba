import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from passagework.operators.bootstrap import bootstrap_mean_intervals
from passagework.operators.evaluation import gains_over
from tests.support import make_df, collect_sorted_tuples


def weight(resample_id: int, unit_id: int) -> int:
    uniform_draw = (
        int(hashlib.md5(f"{resample_id}:{unit_id}".encode()).hexdigest()[:8], 16)
        / 2**32
    )
    count = 0
    while (uniform_draw := uniform_draw - math.exp(-1) / math.factorial(count)) >= 0:
        count += 1
    return count


@pytest.mark.parametrize("count", [1, 2, 60])
def test_intervals_match_numpy_with_same_weights(spark, count):
    values = np.random.default_rng(0).normal(size=(count, 2))
    df = make_df(
        spark, zip(range(count), *values.T.tolist()), "id long, a double, b double"
    )
    weights = np.array(
        [[weight(b, unit_id) for unit_id in range(count)] for b in range(1, 1001)]
    )
    weights = weights[weights.any(axis=1)]
    means = np.sort(weights @ values / weights.sum(axis=1, keepdims=True), axis=0)
    low, high = (
        means[math.ceil(len(means) * numerator / 40) - 1] for numerator in (1, 39)
    )
    expected = np.column_stack([[0, 1], [count] * 2, values.mean(axis=0), low, high])
    assert np.allclose(
        collect_sorted_tuples(
            bootstrap_mean_intervals(df, "id", [F.col("a"), F.col("b")])
        ),
        expected,
    )


def test_verdict_is_unclear_unless_confidence_interval_excludes_zero(spark):
    hit_query_ids = {
        "base": range(20),
        "more": range(35),
        "less": range(5),
        "other": range(19, 40),
    }
    hits = [
        (variant, n, 1, "s")
        for variant, query_ids in hit_query_ids.items()
        for n in query_ids
    ]
    hits = make_df(
        spark, hits, "variant string, query_id long, rank int, source string"
    )
    relevance_labels = make_df(
        spark, [(n, "s") for n in range(40)], "query_id long, source string"
    )
    gains = gains_over("base", hits, relevance_labels, [1], list(hit_query_ids)).filter(
        "measure = 'mrr'"
    )
    assert collect_sorted_tuples(
        gains, "variant", "question_count", "difference", "verdict"
    ) == [
        ("less", 40, -0.375, "worse"),
        ("more", 40, 0.375, "better"),
        ("other", 40, 0.025, "unclear"),
    ]
    gains_without_labels = gains_over(
        "base", hits, relevance_labels.limit(0), [1], ["base", "more"]
    )
    assert (
        collect_sorted_tuples(gains_without_labels, "question_count", "low", "verdict")
        == [(0, None, "unclear")] * 3
    )
