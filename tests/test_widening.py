"""Tests comparing hit context expansion with a brute-force reference implementation."""

import random

import pytest

from passagework.operators.widening import expand_hit_context
from tests.support import make_df, collect_sorted_tuples

CHUNKS_SCHEMA = "source string, chunk_index long, chunk_text string"
HITS_SCHEMA = f"query_id long, rank int, {CHUNKS_SCHEMA}, score double, distance double"
PASSAGE_COLUMNS = "query_id rank source chunk_index first_chunk last_chunk hit_count chunk_text".split()


def brute_force_passages(
    hits: list[tuple], chunks: list[tuple], neighbours: int
) -> list[tuple]:
    text_by_key = {
        (source, index): text
        for source, index, text in sorted(chunks, reverse=True) + hits[::-1]
    }
    offsets = range(-neighbours, neighbours + 1)
    context_keys = {
        (source, index + offset) for source, index, _ in hits for offset in offsets
    } & text_by_key.keys()
    passages = {}
    for source, index, _ in hits:
        first = last = index
        while (source, first - 1) in context_keys:
            first -= 1
        while (source, last + 1) in context_keys:
            last += 1
        passages.setdefault((source, first, last), []).append(index)
    result = []
    for rank, ((source, first, last), hit_indexes) in enumerate(passages.items(), 1):
        text = " ".join(text_by_key[source, index] for index in range(first, last + 1))
        result.append(
            (rank, source, hit_indexes[0], first, last, len(hit_indexes), text)
        )
    return result


@pytest.mark.parametrize("neighbours", [0, 1, 3])
def test_passages_match_brute_force_with_gaps_and_duplicate_keys(spark, neighbours):
    rng = random.Random(0)
    indexes = [*range(25), 2**63 - 2, 2**63 - 1, -(2**63)]
    chunks = [
        (rng.choice("ab"), rng.choice(indexes), f"t{rng.random():.3f}")
        for _ in range(90)
    ]
    hits_by_query = [rng.choices(chunks, k=8) for _ in range(30)]
    ranked_hits = [
        (query_id, rank, *hit, 1 / rank, 1 - 1 / rank)
        for query_id, hits in enumerate(hits_by_query)
        for rank, hit in enumerate(hits, 1)
    ]
    passages_df = expand_hit_context(
        make_df(spark, ranked_hits, HITS_SCHEMA),
        make_df(spark, chunks, CHUNKS_SCHEMA),
        neighbours,
    )
    assert collect_sorted_tuples(passages_df, *PASSAGE_COLUMNS) == [
        (query_id, *passage)
        for query_id, hits in enumerate(hits_by_query)
        for passage in brute_force_passages(hits, chunks, neighbours)
    ]


def test_hit_is_preserved_when_source_chunks_are_missing(spark):
    hits_df = make_df(spark, [(1, 1, "a", 4, "own", 1.0, 0.0)], HITS_SCHEMA)
    empty_chunks_df = make_df(spark, [], CHUNKS_SCHEMA)
    assert collect_sorted_tuples(
        expand_hit_context(hits_df, empty_chunks_df), *PASSAGE_COLUMNS
    ) == [(1, 1, "a", 4, 4, 4, 1, "own")]
    assert expand_hit_context(hits_df.limit(0), empty_chunks_df).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        expand_hit_context(hits_df, empty_chunks_df, -1)
