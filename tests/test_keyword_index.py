"""Tests for the persisted inverted index against brute-force BM25 over the expected live passages."""

import random
import re

import pytest
from pyspark.sql import functions as F

from passagework import joins
from passagework.indexes import postings
from passagework.indexes.postings import UpdateCounts, KeywordIndex
from passagework.joins import KeyedBatch
from passagework.queries.indexes import (
    KEYWORD_HITS_AFTER_CHANGES_SQL,
    keyword_index_search,
)
from passagework.schemas import CHUNK_KEY
from tests.comparison import assert_matches_sql
from tests.support import make_df, get_physical_plan, repeat_word, collect_sorted_tuples
from tests.test_keywords import PASSAGES_SCHEMA, brute_force_bm25

QUESTIONS_SCHEMA = "query_id long, question string"
WORDS = ["the", "Of", "été", *(f"w{i}" for i in range(60))]


def make_random_texts(seed: int, count: int, word_limit: int = 25) -> list[str]:
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, len(WORDS) + 1)]
    return [
        " ".join(rng.choices(WORDS, weights, k=rng.randrange(word_limit)))
        for _ in range(count)
    ]


QUESTION_TEXTS = [*make_random_texts(0, 20, 8), "the", "absent", "the absent", ""]


def passages(spark, texts: dict[int, str]):
    return make_df(spark, [("r", *item) for item in texts.items()], PASSAGES_SCHEMA)


def assert_matches_brute_force(
    spark, index: KeywordIndex, texts: dict[int, str], k: int = 4
) -> list[float]:
    """Assert that all hits match brute-force BM25 and return each hit's `read_share`."""
    hits = collect_sorted_tuples(
        index.search(make_df(spark, enumerate(QUESTION_TEXTS), QUESTIONS_SCHEMA), k)
    )
    chunk_indices, corpus = zip(*sorted(texts.items()))
    assert [hit[:-1] for hit in hits] == [
        (query_id, rank, "r", chunk_indices[i], corpus[i], score)
        for query_id, question in enumerate(QUESTION_TEXTS)
        for rank, (i, score) in enumerate(brute_force_bm25(question, corpus, k), 1)
    ]
    return [hit[-1] for hit in hits]


def test_keyword_index_search_matches_reference_sql(spark, data_dir):
    hits = keyword_index_search(spark, data_dir).drop("read_share")
    assert_matches_sql(hits, data_dir, KEYWORD_HITS_AFTER_CHANGES_SQL)


def test_search_is_correct_after_upserts_deletes_reinserts_and_segment_merge(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(postings, "BUCKET_OCCURRENCES", 400)
    initial = dict(enumerate(make_random_texts(1, 200) + ["the w3 w9 w9"] * 100))
    index = KeywordIndex(spark, folder)
    assert index.update(passages(spark, initial)) == UpdateCounts(300, 0)

    upserts = {
        chunk_index: f"w59 {text}"
        for chunk_index, text in enumerate(make_random_texts(2, 30), 290)
    }
    batch = KeyedBatch.of(passages(spark, upserts), CHUNK_KEY)
    assert index.update(batch.rows, within=batch) == UpdateCounts(30, 10)
    assert index.update(batch.rows, within=batch) == UpdateCounts(0, 0)
    deletes = {chunk_index: initial[chunk_index] for chunk_index in range(0, 250, 2)}
    assert index.remove(
        KeyedBatch.of(passages(spark, deletes), CHUNK_KEY)
    ) == UpdateCounts(0, 125)
    remaining = {
        chunk_index: text
        for chunk_index, text in (initial | upserts).items()
        if chunk_index not in deletes
    }
    assert (
        min(assert_matches_brute_force(spark, KeywordIndex(spark, folder), remaining))
        < 0.5
    )

    assert index.update(passages(spark, initial)) == UpdateCounts(135, 30)
    assert_matches_brute_force(spark, index, initial)
    index.merge_segments()
    assert len(index.versions.current().paths) == 1
    assert_matches_brute_force(spark, index, initial, k=150)


@pytest.mark.parametrize(
    "module, limit",
    [(postings, "MAX_LOOKUP_BYTES"), (joins, "MAX_BROADCAST_BYTES")],
    ids=["scanned", "shuffled"],
)
def test_large_input_plans_match_brute_force(spark, folder, monkeypatch, module, limit):
    monkeypatch.setattr(module, limit, -1)
    texts = dict(enumerate(make_random_texts(3, 60)))
    index = KeywordIndex(spark, folder)
    index.update(passages(spark, texts | {99: "the w1 absent"}))
    index.update(passages(spark, texts))
    assert_matches_brute_force(spark, index, texts)


def test_term_lookup_uses_partition_pruning_and_predicate_pushdown(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(postings, "BUCKET_OCCURRENCES", 100)
    index = KeywordIndex(spark, folder)
    index.update(passages(spark, dict(enumerate(make_random_texts(4, 100)))))
    postings_df = index._read("postings", spark.sql("SELECT 'w7' AS term"))
    assert re.search(
        r"PartitionFilters: \[[^]]*bucket#\d+ = ", get_physical_plan(postings_df)
    )
    assert (
        "EqualTo(term,w7)" in get_physical_plan(postings_df)
        and not postings_df.isEmpty()
    )


def test_failed_update_leaves_index_unchanged(spark, folder, monkeypatch):
    def raise_storage_error(*_):
        raise OSError("a made-up storage fault")

    index = KeywordIndex(spark, folder)
    index.update(passages(spark, {0: "loan"}))
    monkeypatch.setattr(postings, "_write_by_term", raise_storage_error)
    with pytest.raises(OSError, match="made-up"):
        index.update(passages(spark, {0: "bond"}))
    assert collect_sorted_tuples(KeywordIndex(spark, folder).passages()) == [
        ("r", 0, "loan")
    ]


def test_handles_nulls_duplicates_long_texts_and_empty_index(spark, folder):
    index = KeywordIndex(spark, folder)
    questions_df = make_df(spark, [(1, "Loan?"), (2, None), (3, "?")], QUESTIONS_SCHEMA)
    assert index.search(questions_df, 3).isEmpty()
    rows = [(None, None, "loan")] * 2 + [("r", 0, None), ("r", 1, "")]
    rows = make_df(
        spark, [*rows, ("r", 2, repeat_word(50_000, "loan"))], PASSAGES_SCHEMA
    )
    assert index.update(rows.withColumn("row", F.lit("other"))) == UpdateCounts(3, 0)
    assert collect_sorted_tuples(
        index.search(questions_df, 3), "rank", "chunk_index"
    ) == [(1, 2), (2, None)]
    assert index.search(questions_df.filter("query_id > 1"), 3).isEmpty()
    assert index.update(rows.limit(0)) == UpdateCounts(0, 3)
    assert index.search(questions_df, 3).isEmpty()
