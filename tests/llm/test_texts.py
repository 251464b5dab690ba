import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from passagework.llm.arrays import mix_hash, window_hashes
from passagework.llm.corpus import FIRST_SURROGATE_ID, Corpus
from passagework.llm.repeats import Spans
from passagework.llm.texts import Texts, row_slices
from tests.llm import brute_force
from tests.llm.support import table


@given(st.lists(st.none() | st.text("ab \n\0é😀 ", max_size=60), min_size=1))
def test_tokenizes_and_hashes_words_without_collisions(texts):
    words = Texts.of(pa.array(["cut off", *texts], pa.string())[1:]).words()
    expected = [brute_force.words(text) for text in texts]
    actual = [
        words.texts.data[start:end].decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == sum(expected, []) and list(words.counts) == list(
        map(len, expected)
    )
    assert (
        len(set(zip(actual, words.hashes)))
        == len(set(actual))
        == len(set(words.hashes))
    )


@given(st.lists(st.integers(0, 1), max_size=200), st.integers(1, 21))
def test_window_hashes_match_only_for_equal_windows(items, width):
    windows = brute_force.sliding_windows(tuple(items), width)
    hashes = window_hashes(mix_hash(np.array(items, np.int64)), width)
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_adjacent_and_overlapping_spans_merge_only_within_a_document():
    spans = Spans(
        *np.array([(7, 5, 5), (-1, 10, 1), (7, 0, 5), (7, 2, 1), (7, 11, 2)]).T
    )
    assert sorted(zip(*spans.merged())) == [(-1, 10, 1), (7, 0, 10), (7, 11, 2)]


def test_row_slices_cover_each_row_once():
    assert row_slices(np.array([4, 4, 50, 0, 0, 3]), 10) == [slice(0, 3), slice(3, 6)]


def test_only_null_and_conflicting_ids_get_surrogate_keys(spark):
    rows = [
        (-5, "a"),
        (1, "b"),
        (1, "b"),
        (2, "c"),
        (2, "d"),
        (None, "e"),
        (None, None),
    ]
    corpus = Corpus.of(table(spark, rows))
    keys = {row.text: row.doc for row in corpus.texts().collect()}
    assert (keys.pop("a"), keys.pop("b"), corpus.text_bytes) == (-5, 1, 6)
    assert len(set(keys.values())) == 4 and min(keys.values()) >= FIRST_SURROGATE_ID


def test_map_texts_order_is_deterministic_within_a_partition(spark):
    corpus = Corpus.of(table(spark, [(3, "c"), (1, "a"), (2, "b")], partitions=1))
    actual = corpus.map_texts(
        lambda batches: batches, "doc long, text string"
    ).collect()
    assert actual == [(1, "a"), (2, "b"), (3, "c")]
