import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from passagework.llm import spelling_variants as module
from passagework.llm.fm_index import LEFT, RIGHT, FmIndex
from passagework.llm.spelling_variants import (
    group_variants,
    find_spelling_variants,
    explode_words,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

WORD_COUNTS_SCHEMA = "word string, n long"


def is_one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted([a, b], key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def brute_force_groups(counts: dict[str, int], min_ratio: int = 10) -> list[tuple]:
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    parents = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        parents[word] = (
            best if best and counts[best] >= min_ratio * counts[word] else None
        )

    def find_root(word: str) -> str:
        return find_root(parents[word]) if parents[word] else word

    return [
        (
            word,
            parents[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(parents[word]),
        )
        for word, n in sorted(counts.items())
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.sets(st.text("ab\0é😀", min_size=1, max_size=5), min_size=1, max_size=60),
    st.lists(st.sampled_from([LEFT, RIGHT]), min_size=1, max_size=4),
)
def test_any_range_split_finds_each_one_edit_pair_once(vocabulary, sides):
    words = sorted(vocabulary)
    index, actual = FmIndex(words), []
    for part, side in enumerate(sides):
        starts, ends = (index.lengths * i // len(sides) for i in (part, part + 1))
        actual += zip(*index.one_edit_away(np.arange(len(words)), starts, ends, side))
    pairs = itertools.combinations(range(len(words)), 2)
    assert sorted(map(sorted, actual)) == [
        [a, b] for a, b in pairs if is_one_edit_apart(words[a], words[b])
    ]


def test_groups_match_brute_force(spark, any_limits):
    rng = random.Random(0)
    affixes = ["", "", "common", "ÿ"]
    words = {
        rng.choice(affixes)
        + "".join(rng.choices("abé", k=rng.randint(1, 6)))
        + rng.choice(affixes)
        for _ in range(500)
    }
    counts = {word: rng.choice([2, 2, 19, 20, 200, 2000]) for word in sorted(words)}
    actual = collect_sorted_tuples(
        group_variants(table(spark, counts.items(), WORD_COUNTS_SCHEMA))
    )
    assert actual == brute_force_groups(counts)
    assert any(parent not in (None, root) for _, parent, root, *_ in actual)


def test_splits_skewed_bucket_of_words_with_shared_prefix(spark, monkeypatch):
    monkeypatch.setattr(module, "SHARD_LETTERS", 2000)
    counts = {
        "prefix" + "".join(suffix): 2 for suffix in itertools.product("abc", repeat=6)
    }
    words = table(spark, counts.items(), WORD_COUNTS_SCHEMA)
    bucket_sizes = (
        module._build_search_ranges(words)
        .groupBy(module._exact_match_hash())
        .agg(F.sum("length"))
    )
    assert max(letter_count for _, letter_count in bucket_sizes.collect()) < 1100
    assert {row.n_near for row in group_variants(words).collect()} == {12}


def test_words_are_split_on_non_letters_and_counted_across_rows(spark):
    texts = [
        "Separate " * 20 + "seperate,SEPERATE9seperat",
        "ÉCOLIERS école",
        "ÉCOLIERS école",
    ]
    assert collect_sorted_tuples(
        find_spelling_variants(table(spark, [(None, text) for text in texts]))
    ) == [
        ("separate", None, "separate", 20, 1, None),
        ("seperate", "separate", "separate", 2, 1, 20),
        ("Écoliers", None, "Écoliers", 2, 0, None),
    ]


def test_handles_edge_case_texts_long_words_and_conflicting_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS * 20,
        *["x" * 2999, "y" * 50_000] * 2,
        "lengthy " * 100_000,
    ]
    docs = with_conflicting_columns(table(spark, enumerate(texts)), "word", "n")
    counts = dict.fromkeys(["x" * 3000, "leading", "trailing", "separator"], 20)
    counts |= {"x" * 2999: 2, "y" * 50_000: 2, "lengthy": 100_000}
    assert collect_sorted_tuples(find_spelling_variants(docs)) == brute_force_groups(
        counts
    )
    assert {
        row.word for row in collect_and_check_passthrough(explode_words(docs.limit(9)))
    } < set(counts)


def test_handles_invalid_rows_duplicates_empty_input_and_large_counts(spark):
    rows = [
        (None, 5),
        ("", 5),
        ("a", None),
        ("b", 0),
        ("c", 2**62),
        ("d", 2**61),
        ("d", 2**61),
    ]
    expected = brute_force_groups({"c": 2**62, "d": 2**62})
    assert (
        collect_sorted_tuples(group_variants(table(spark, rows, WORD_COUNTS_SCHEMA)))
        == expected
    )
    assert find_spelling_variants(table(spark, [])).collect() == []
    with pytest.raises(ValueError, match="min_ratio"):
        group_variants(table(spark, rows, WORD_COUNTS_SCHEMA), min_ratio=1)
