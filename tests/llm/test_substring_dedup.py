import pyarrow as pa
import pytest

from passagework.llm.substring_dedup import (
    DIFFERENCE_COVERS,
    DifferenceCover,
    remove_repeated_passages,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    make_overlapping_texts,
    make_random_text,
    table,
    with_conflicting_columns,
)


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_only_cover_positions_are_hashed():
    batch = pa.record_batch({"doc": [1], "text": [make_random_text(0, 1307)]})
    assert (
        sum(len(anchors.doc) for anchors in DifferenceCover(20).anchors([batch])) == 400
    )


@pytest.mark.parametrize("window", [3, 20])
def test_deduplication_matches_brute_force(spark, any_limits, window):
    shared_passage = make_random_text("twenty", 20)
    shifted_texts = [
        f"{make_random_text(shift, shift)} {shared_passage}" for shift in range(14)
    ]
    long_text = make_random_text("long", 60_000)
    texts = [
        *make_overlapping_texts(1, 40),
        *EDGE_CASE_TEXTS * 2,
        *shifted_texts,
        f"{long_text} {shared_passage}",
        long_text[-900:],
    ]
    rows = list(enumerate(texts, -5))[::-1]
    actual = sorted(remove_repeated_passages(table(spark, rows), window).collect())
    for row, expected_words in zip(
        actual, brute_force.deduplicate_word_windows(texts, window), strict=True
    ):
        assert brute_force.words(row.kept_text) == expected_words
        assert (
            row.n_words
            == len(brute_force.words(row.text))
            == len(expected_words) + row.n_removed
        )


def test_keeps_first_occurrence_and_whitespace_with_null_and_duplicate_ids(spark):
    rows = [
        (2, "x  a b\nc\ty\n"),
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c z"),
        (0, "q a b c"),
        (0, "only a b"),
        (3, None),
    ]
    docs = with_conflicting_columns(table(spark, rows), "n_words", "kept_text")
    actual = collect_and_check_passthrough(remove_repeated_passages(docs, window=3))
    assert len(actual) == 7
    assert {row.text: (row.kept_text, row.removed_spans) for row in actual} == {
        "x  a b\nc\ty\n": ("x  y\n", [(1, 4)]),
        "a b c": ("a b c", []),
        "a b c z": ("z", [(0, 3)]),
        "q a b c": ("q ", [(1, 4)]),
        "only a b": ("only a b", []),
        None: ("", []),
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []
