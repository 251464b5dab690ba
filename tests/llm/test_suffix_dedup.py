from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from passagework.llm.suffix_arrays import (
    compute_lcp_array,
    doubling_sort,
    two_stage_sort,
)
from passagework.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    make_overlapping_texts,
    make_random_text,
    table,
    with_conflicting_columns,
)

REPETITIVE_BYTES_STRATEGY = st.lists(
    st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab" * 9, b"b" * 20])
)


@settings(deadline=None)
@given(REPETITIVE_BYTES_STRATEGY.map(b"".join), st.integers(1, 40))
def test_two_stage_sort_and_lcp_array(data, depth):
    order = two_stage_sort(data, depth)
    prefixes = [data[start : start + depth].ljust(depth, b"\0") for start in order]
    assert sorted(order) == list(range(len(data))) and prefixes == sorted(prefixes)
    expected = [len(commonprefix(pair)) for pair in pairwise([b"", *prefixes])]
    assert list(compute_lcp_array(data, order, depth)) == expected


@given(st.lists(st.integers(0, 2)), st.integers(1, 9))
def test_doubling_sort(tokens, depth):
    order, ranks = doubling_sort(np.array(tokens, np.uint64), depth)
    prefixes = [tokens[start : start + depth] for start in order]
    assert prefixes == sorted(prefixes)
    assert [a == b for a, b in pairwise(prefixes)] == [
        a == b for a, b in pairwise(ranks)
    ]


@pytest.mark.parametrize("length", [50, 200])
def test_deduplication_matches_brute_force(spark, any_limits, length):
    boundary_text = make_random_text("edge", 200)
    long_text = make_random_text("long", 60_000)
    texts = [
        *make_overlapping_texts(2, 40),
        *EDGE_CASE_TEXTS,
        *(f"{marker}{boundary_text[:length]}{marker}" for marker in "<>"),
        *(f"{marker}{boundary_text[1 - length :]}{marker}" for marker in "<>"),
        *("z" * length, "y" * (length + 1), "pq" * (length // 2 + 1)),
        *(long_text, long_text[-300:]),
    ]
    actual = sorted(
        remove_repeated_bytes(table(spark, enumerate(texts)), length).collect()
    )
    for row, (kept_bytes, spans) in zip(
        actual, brute_force.remove_duplicate_substrings(texts, length), strict=True
    ):
        assert (row.kept_bytes, row.removed_spans) == (kept_bytes, spans)
        assert (
            row.n_bytes
            == len((row.text or "").encode())
            == len(kept_bytes) + row.n_removed
        )


def test_matches_stay_within_documents_and_every_row_counts_as_an_occurrence(spark):
    rows = [
        (1, "abcd"),
        (2, "efgh"),
        (3, "abcdefgh"),
        (4, "said twice"),
        (4, "said twice"),
        (None, "1234567é"),
        (5, "+1234567è"),
        (5, "shares its id"),
    ]
    docs = with_conflicting_columns(table(spark, rows, partitions=1), "n_bytes")
    actual = collect_and_check_passthrough(remove_repeated_bytes(docs, length=8))
    assert sorted(row.kept_bytes for row in actual) == sorted(
        [b"abcd", b"efgh", b"abcdefgh", b"", b"", b"\xa9", b"+\xa8", b"shares its id"]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(table(spark, [])).collect() == []
