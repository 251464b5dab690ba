"""Tests for spelling normalization. The misspellings are synthetic test data."""

from passagework.llm.spelling_variants import normalize_spelling
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    table,
    with_conflicting_columns,
)

VARIANT_GROUPS = [
    ("goverment", "government"),
    ("government", "government"),
    ("éleves", "élèves"),
]
RESPELLING_CASES = {
    "Goverment,\tGOVERMENT2 goverment\n": ("Government,\tGOVERNMENT2 government\n", 3),
    "goverments government 😀éleves": ("goverments government 😀élèves", 1),
    "a goverment " * 20_000: ("a government " * 20_000, 20_000),
    **{text: (text, 0) for text in EDGE_CASE_TEXTS},
}


def test_replaces_only_whole_words_and_preserves_case(spark, any_limits):
    rows = [*enumerate(RESPELLING_CASES), *[(None, next(iter(RESPELLING_CASES)))] * 12]
    docs = with_conflicting_columns(
        table(spark, rows), "n_respelled", "word", "_variants"
    )
    groups = table(
        spark,
        [*VARIANT_GROUPS, *VARIANT_GROUPS, (None, None)],
        "word string, root string",
    )
    actual = [
        (r.doc_id, r.text, r.n_respelled)
        for r in collect_and_check_passthrough(normalize_spelling(docs, groups))
    ]
    expected = [(doc_id, *RESPELLING_CASES[text]) for doc_id, text in rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_docs_or_groups_are_a_no_op(spark):
    docs = table(spark, [(1, "éleves")])
    groups = table(spark, VARIANT_GROUPS, "word string, root string")
    assert normalize_spelling(docs.limit(0), groups).isEmpty()
    assert list(map(tuple, normalize_spelling(docs, groups.limit(0)).collect())) == [
        (1, "éleves", 0)
    ]
