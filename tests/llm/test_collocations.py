import random
import re
from collections import Counter

import pytest

from passagework.frames import measure
from passagework.llm import collocations, phrase_streams
from passagework.llm.collocations import score_phrases, top_collocations
from tests.llm.support import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_tuples

TEXTS_SCHEMA = "lang string, text string"
RESULT_COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def brute_force_collocations(
    rows, min_count: int, limit: int, max_words: int = 4
) -> list[tuple]:
    freq_by_lang = {}
    for lang, text in rows:
        freq = freq_by_lang.setdefault("und" if lang is None else lang, Counter())
        for segment in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            words = tuple(re.findall(rb"[^ \t]+", segment))
            freq[()] += len(words)
            for size in range(1, max_words + 1):
                freq.update(words[i : i + size] for i in range(len(words) - size + 1))
    result = []
    for lang, freq in sorted(freq_by_lang.items()):
        padded = {
            p: b" %s " % b" ".join(p)
            for p in freq
            if len(p) > 1 and freq[p] >= min_count
        }
        scored = []
        for p, text in padded.items():
            if not any(
                q != p and 100 * freq[q] >= 80 * freq[p] and text in padded[q]
                for q in padded
            ):
                splits = [
                    (2_000_000 * freq[p] // (freq[p[:k]] + freq[p[k:]]), k)
                    for k in range(1, len(p))
                ]
                score, k = min(splits)
                scored.append((-score, -freq[p], text[1:-1], freq[p[:k]], freq[p[k:]]))
        for rank, (score, neg_count, text, left, right) in enumerate(
            sorted(scored)[:limit], 1
        ):
            result.append(
                (lang, rank, text.decode(), -neg_count, left, right, freq[()], -score)
            )
    return result


def make_multilingual_rows(n_rows: int) -> list[tuple]:
    """Generate rows whose characters sort before and after a space, with edge-case languages."""
    rng = random.Random(0)
    words = ["the"] * 6 + [
        "The",
        "a",
        "a\1",
        "a!",
        "ab",
        "É",
        "é",
        "😀",
        "￮",
        "new york city",
        "\0",
    ]
    separators = [" "] * 9 + ["\t ", ". ", "\n", "\v"]
    return [
        (
            rng.choice(["en"] * 4 + ["en gb", "", None, "und"]),
            "".join(
                rng.choice(words) + rng.choice(separators)
                for _ in range(rng.randrange(80))
            ),
        )
        for _ in range(n_rows)
    ]


@pytest.mark.parametrize("min_count, limit, max_words", [(3, 2000, 4), (2, 3, 6)])
def test_collocations_match_brute_force(
    spark, any_limits, monkeypatch, min_count, limit, max_words
):
    monkeypatch.setattr(phrase_streams, "RANGE_BYTES", 1500)
    rows = make_multilingual_rows(60)
    actual = top_collocations(
        score_phrases(table(spark, rows, TEXTS_SCHEMA), min_count, max_words), limit
    )
    assert collect_sorted_tuples(actual, *RESULT_COLUMNS) == brute_force_collocations(
        rows, min_count, limit, max_words
    )


def test_drops_phrase_when_an_extension_covers_at_least_80_percent(spark):
    text = "a b c." * 40 + "a b." * 10 + "x y z." * 40 + "y z." * 11 + "rare pair." * 29
    scored = score_phrases(table(spark, [("en", text)], TEXTS_SCHEMA))
    assert collect_sorted_tuples(
        top_collocations(scored), "rank", "phrase", "score", "cut", "extension"
    ) == [
        (1, "y z", 1_000_000, 1, 40),
        (2, "a b c", 888_888, 1, 0),
        (3, "x y z", 879_120, 1, 0),
    ]
    assert set(re.findall(r"\w+Join", get_physical_plan(scored))) == {"SortMergeJoin"}


def test_scores_are_exact_when_products_exceed_64_bits(spark, monkeypatch):
    phrase_count, word_count = 2**62 - 1, 2**62
    counts = [
        ("656E ", 2**63 - 1),
        ("656E a ", word_count),
        ("656E b ", word_count),
        ("656E a b ", phrase_count),
    ]
    stub_counts = measure(table(spark, counts, "phrase string, count long"))
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: stub_counts)
    actual = top_collocations(score_phrases(table(spark, [], TEXTS_SCHEMA)))
    assert collect_sorted_tuples(actual, "phrase", "a", "score") == [
        ("a b", phrase_count, 999_999)
    ]


def test_handles_edge_case_long_and_duplicate_texts_with_conflicting_columns(spark):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] * 30 + [
        ("en", "tick tock tack " * 50_000)
    ]
    docs = with_conflicting_columns(
        table(spark, rows, TEXTS_SCHEMA), "phrase", "label", "score"
    )
    assert collect_sorted_tuples(
        top_collocations(score_phrases(docs)), *RESULT_COLUMNS
    ) == brute_force_collocations(rows, 30, 2000)


@pytest.mark.parametrize("rows", [[], [("en", None), (None, " . ")]])
def test_input_without_words_returns_no_phrases(spark, rows):
    assert (
        top_collocations(score_phrases(table(spark, rows, TEXTS_SCHEMA))).collect()
        == []
    )
