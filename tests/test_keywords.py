import math
import random

import pytest

from passagework.operators.keywords import Bm25, hybrid_search
from passagework.schemas import QUESTION_SCHEMA
from tests.support import make_df, collect_sorted_tuples

PASSAGES_SCHEMA = "source string, chunk_index long, chunk_text string"


def brute_force_bm25(question: str, texts: list[str], k: int) -> list[tuple]:
    passages, scores = [text.lower().split() for text in texts], []
    mean_length = sum(map(len, passages)) / len(passages)
    for i, terms in enumerate(passages):
        score = 0
        for term in set(question.lower().split()) & set(terms):
            doc_freq = sum(term in passage for passage in passages)
            term_freq = terms.count(term)
            idf = math.log(1 + (len(passages) - doc_freq + 0.5) / (doc_freq + 0.5))
            score += (
                idf
                * 2.2
                * term_freq
                / (term_freq + 1.2 * (0.25 + 0.75 * len(terms) / mean_length))
            )
        scores += [(-round(score, 9), i)] if score else []
    return [(i, pytest.approx(-score)) for score, i in sorted(scores)[:k]]


@pytest.mark.parametrize(
    "ranking", [Bm25(), Bm25(broadcast_bytes=300)], ids=["whole", "sliced"]
)
def test_keyword_search_matches_brute_force(spark, settings, ranking):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rng = random.Random(0)
    words = ["the"] * 9 + "Bank bank loan 2024 été risk q3 yield".split()
    texts = [" ".join(rng.choices(words, k=rng.randrange(8))) for _ in range(90)]
    question_texts = [*texts[:12], "absent", ""]
    questions_df = make_df(
        spark, enumerate(question_texts), "query_id long, question string"
    )
    passages_df = make_df(
        spark, [("r", *item) for item in enumerate(texts)], PASSAGES_SCHEMA
    )
    hits = ranking.search(questions_df, passages_df, 6)
    assert collect_sorted_tuples(hits, "query_id", "rank", "chunk_index", "score") == [
        (query_id, rank, *hit)
        for query_id, question in enumerate(question_texts)
        for rank, hit in enumerate(brute_force_bm25(question, texts, 6), 1)
    ]


def test_hybrid_search_fuses_rankings_and_finds_passages_without_embeddings(spark):
    store_rows = [("r", 0, "Basel III", [0.0, 1.0]), ("r", 0, "Basel III", [1.0, 1.0])]
    store_rows.append(("r", 1, "capital", [1.0, 0.0]))
    store_df = make_df(spark, store_rows, f"{PASSAGES_SCHEMA}, embedding array<double>")
    chunks_df = make_df(
        spark,
        [("n", 0, "BASEL, basel"), ("n", 1, None), store_rows[0][:3]],
        PASSAGES_SCHEMA,
    )
    questions_df = make_df(
        spark, [(1, "basel?", [1.0, 0.0]), (2, None, None)], QUESTION_SCHEMA
    )
    assert collect_sorted_tuples(
        hybrid_search(questions_df, store_df, chunks_df, width=2).drop("chunk_text")
    ) == [
        (1, 1, "r", 0, 2, 2, 2 / 62),
        (1, 2, "n", 0, 1, None, 1 / 61),
        (1, 3, "r", 1, None, 1, 1 / 61),
    ]
    assert hybrid_search(
        questions_df, store_df.limit(0), chunks_df.limit(0), width=2
    ).isEmpty()
