"""Tests for collocation joining against a regex-based reference implementation."""

import re

import pytest
from pyspark.sql import functions as F

from passagework.llm import phrase_joining
from passagework.llm.phrase_joining import join_collocations
from passagework.llm.queries import texts_with_joined_collocations, read
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    table,
    with_conflicting_columns,
)
from tests.llm.test_collocations import brute_force_collocations as mined
from tests.llm.test_collocations import make_multilingual_rows
from tests.support import collect_sorted_tuples

DOCS_SCHEMA = "doc_id long, lang string, text string"
PHRASES_SCHEMA = "lang string, rank long, phrase string"
WORD_CHAR_PATTERN = rb"[^ \t.,;:!?\n-\r]"


def join_phrases_with_regex(lang: str | None, text: str, phrases: list[tuple]) -> tuple:
    data, spans = text.encode(), []
    for phrase_lang, _, phrase in sorted(phrases):
        phrase_pattern = rb"[ \t]+".join(map(re.escape, phrase.encode().split(b" ")))
        pattern = rb"(?<!%s)(?=(%s)(?!%s))" % (
            WORD_CHAR_PATTERN,
            phrase_pattern,
            WORD_CHAR_PATTERN,
        )
        for start, end in (
            match.span(1) for match in re.finditer(pattern, data.lower())
        ):
            is_disjoint = all(end <= a or b <= start for a, b in spans)
            if is_disjoint and phrase_lang == ("und" if lang is None else lang):
                spans.append((start, end))
    joined_word_count = sum(len(data[start:end].split()) for start, end in spans)
    for start, end in sorted(spans, reverse=True):
        data = data[:start] + b"_".join(data[start:end].split()) + data[end:]
    return data.decode(), len(spans), joined_word_count


@pytest.mark.parametrize("slice_bytes", [phrase_joining.SLICE_BYTES, 1000])
def test_joined_texts_match_regex_reference(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(phrase_joining, "SLICE_BYTES", slice_bytes)
    rows = make_multilingual_rows(60)
    phrases = [row[:3] for row in mined(rows, 3, 20)]
    docs = table(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], DOCS_SCHEMA
    )
    actual = collect_sorted_tuples(
        join_collocations(docs, table(spark, phrases * 2, PHRASES_SCHEMA)).drop("lang")
    )
    assert actual == [
        (doc_id, *join_phrases_with_regex(*row, phrases))
        for doc_id, row in enumerate(rows)
    ]
    assert sum(row[2] for row in actual) > 200


def test_handles_edge_case_texts_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, None, text) for text in [*EDGE_CASE_TEXTS, "La la " * 50_000 + "la"]
    ] * 2
    docs = with_conflicting_columns(
        table(spark, rows, DOCS_SCHEMA), "n_phrases", "_places"
    )
    phrases = table(spark, [("und", 1, "la la"), (None, None, None)], PHRASES_SCHEMA)
    actual = collect_and_check_passthrough(join_collocations(docs, phrases))
    expected = [(text, 0) for text in EDGE_CASE_TEXTS] + [
        ("La_la " * 50_000 + "la", 50_000)
    ]
    assert [(row.text, row.n_phrases) for row in actual] == expected * 2
    assert collect_sorted_tuples(
        join_collocations(docs, phrases.limit(0)), "text"
    ) == collect_sorted_tuples(docs, "text")
    assert join_collocations(docs.limit(0), phrases).isEmpty()


def test_query_only_changes_word_separators(spark, sample_dir):
    joined_df = texts_with_joined_collocations(spark, sample_dir)
    normalized_text = F.regexp_replace("text", "[_ \t]+", " ")
    original_df = read(spark, sample_dir, "documents").select("doc_id", normalized_text)
    assert collect_sorted_tuples(
        joined_df.select("doc_id", normalized_text)
    ) == collect_sorted_tuples(original_df)
    assert not joined_df.filter("n_phrases > 0").isEmpty()
