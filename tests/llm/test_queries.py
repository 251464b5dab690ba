"""Tests for the queries on the sample tables against SQL, brute force and held-out labels."""

import html
import re
import zlib
from collections import Counter

import pytest

from passagework.llm import queries
from tests.comparison import assert_matches_sql
from tests.llm import brute_force
from tests.support import read_sample_rows, collect_sorted_tuples

SQL_BY_QUERY = {
    queries.repeated_passages: queries.REPEATED_PASSAGES_SQL,
    queries.boilerplate_lines: queries.BOILERPLATE_LINES_SQL,
    queries.texts_without_boilerplate: queries.TEXTS_WITHOUT_BOILERPLATE_SQL,
    queries.near_duplicates: queries.NEAR_DUPLICATE_GROUPS_SQL,
    queries.spelling_groups: queries.SPELLING_GROUPS_SQL,
    queries.collocations: queries.TOP_COLLOCATIONS_SQL,
}


@pytest.fixture(scope="module")
def docs(sample_dir) -> list[dict]:
    return sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )


@pytest.fixture(scope="module")
def texts(docs) -> list[str]:
    return [doc["text"] for doc in docs]


@pytest.fixture(scope="module")
def quality(sample_dir) -> dict:
    return {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), sample_dir, SQL_BY_QUERY[query])


def test_token_totals(spark, sample_dir, docs, texts):
    expected = Counter()
    for doc, ids in zip(docs, brute_force.token_ids(texts)):
        expected[doc["source"], doc["lang"]] += len(ids)
    actual = queries.token_totals(spark, sample_dir).collect()
    assert {(row.source, row.lang): row.n_tokens for row in actual} == expected


def test_bpe_round_trip(spark, sample_dir, texts):
    assert [
        row[1:]
        for row in collect_sorted_tuples(queries.bpe_round_trip(spark, sample_dir))
    ] == [
        (len(ids), brute_force.ids_digest(ids), brute_force.sha256(text))
        for text, ids in zip(texts, brute_force.token_ids(texts))
    ]


def test_quality_verdicts_agree_with_labels(spark, sample_dir, texts, quality):
    actual = sorted(queries.quality_verdicts(spark, sample_dir).collect())
    assert [row[1:6] for row in actual] == list(map(brute_force.quality_counts, texts))
    eval_rows = [row for row in actual if row.doc_id in quality and row.n_words >= 50]
    assert sum(row.kept == quality[row.doc_id] for row in eval_rows) >= 0.98 * len(
        eval_rows
    )


def test_repeated_bytes(spark, sample_dir, texts):
    assert [
        row[3:]
        for row in collect_sorted_tuples(queries.repeated_bytes(spark, sample_dir))
    ] == [
        (len(spans), brute_force.sha256(kept_bytes))
        for kept_bytes, spans in brute_force.remove_duplicate_substrings(texts, 200)
    ]


def test_benchmark_leaks(spark, sample_dir, texts):
    items = [item["text"] for item in read_sample_rows(sample_dir, "benchmark")]
    rows = sorted(queries.benchmark_leaks(spark, sample_dir).collect())
    actual = [row.contaminated for row in rows]
    assert actual == [any(item in text for item in items) for text in texts] and any(
        actual
    )


def test_predicts_held_out_quality_labels(spark, sample_dir, quality):
    actual = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in actual
    )
    eval_rows = [row for row in actual if row.held_out and row.doc_id in quality]
    assert sum(row.predicted == quality[row.doc_id] for row in eval_rows) >= 0.97 * len(
        eval_rows
    )


def test_main_texts_match_article_content(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_sample_rows(sample_dir, "pages")
    }
    assert (
        dict(
            collect_sorted_tuples(
                queries.main_texts(spark, sample_dir), "page_id", "text"
            )
        )
        == expected
    )


def test_license_labels_include_versions(spark, sample_dir, texts):
    labelled_df = queries.license_labels(spark, sample_dir)
    assert_matches_sql(
        labelled_df.drop("labels", "score"), sample_dir, queries.NAMED_LICENSES_SQL
    )
    for notice, label in ("CC BY-NC 4.0", "cc-by-nc-4.0"), (
        "License, version 3",
        "gpl-3.0",
    ):
        actual = [
            label in labels.split(",")
            for _, labels in collect_sorted_tuples(labelled_df, "doc_id", "labels")
        ]
        assert actual == [notice in text for text in texts] and any(actual)
