import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from passagework.llm import jaccard_join
from passagework.llm.components import find_connected_components
from passagework.llm.corpus import FIRST_SURROGATE_ID
from passagework.llm.jaccard_join import drop_near_duplicates, group_near_duplicates
from passagework.llm.voronoi import MetricSpace
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    replace_random_words,
    make_random_text,
    table,
    with_conflicting_columns,
)


def compute_groups(spark, texts: list, **options) -> dict:
    rows = group_near_duplicates(table(spark, enumerate(texts)), **options).collect()
    return {row.doc_id: (row.n_shingles, row.component_id) for row in rows}


@pytest.mark.parametrize("seed", range(12))
def test_region_components_match_all_pairs_comparison(seed):
    rng = random.Random(seed)
    threshold = Fraction(5 + seed % 5, 10)
    starts = [rng.randrange(600) for _ in range(250)]
    sets = [set(range(start, start + rng.randrange(20, 40))) for start in starts]
    columns = {"doc": range(250), "size": map(len, sets), "tokens": map(list, sets)}
    columns["weights"] = ([1] * len(tokens) for tokens in sets)
    space = MetricSpace(
        pa.table({name: list(values) for name, values in columns.items()}), threshold
    )
    expected_edges = [
        (a, b)
        for a, b in combinations(range(250), 2)
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= threshold
    ]
    actual_edges = enumerate(space.connect(np.zeros(250, np.int64)))
    assert brute_force.connected_components(
        range(250), actual_edges
    ) == brute_force.connected_components(range(250), expected_edges)


@pytest.mark.parametrize(
    "load", [jaccard_join.REGION_LOAD, 4000], ids=["whole", "split and tiled"]
)
def test_groups_match_brute_force(spark, monkeypatch, load):
    monkeypatch.setattr(jaccard_join, "REGION_LOAD", load)
    base = make_random_text("base", 100)
    words = make_random_text("river", 500).split()
    long_text = make_random_text("long", 60_000)
    texts = [replace_random_words(base, n, n % 5) for n in range(80)]
    texts += [
        replace_random_words(make_random_text("loose", 100), n, 1 + n % 2)
        for n in range(40)
    ]
    texts += [" ".join(words[i : i + 60]) for i in range(0, 400, 5) if i % 95]
    texts += [
        f"{make_random_text(n, n)} {make_random_text('common', 60)}" for n in range(30)
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        long_text,
        replace_random_words(long_text, 0, 1000),
        replace_random_words(long_text, 1, 2000),
        base.upper(),
    ]
    random.Random(0).shuffle(texts)
    assert compute_groups(spark, texts) == brute_force.jaccard_groups(
        dict(enumerate(texts)), "0.8", 5
    )


def test_threshold_is_inclusive_and_short_texts_are_one_shingle(spark, cramped):
    texts = ["a b c d e f", "A B\nC  d e", "p q r s t", "p q r s", "é", "É", "é"]
    assert compute_groups(spark, texts, shingle_words=2) == dict(
        enumerate([(5, 0), (4, 0), (4, 2), (3, 3), (1, 4), (1, 5), (1, 4)])
    )


def test_handles_null_and_duplicate_ids_and_preserves_columns(spark):
    rows = [
        (3, "a"),
        (3, "a"),
        (None, "a"),
        (7, "a"),
        (1, "a"),
        (1, "b"),
        (8, None),
        (9, None),
    ]
    docs = with_conflicting_columns(table(spark, rows), "component_id")
    grouped = collect_and_check_passthrough(group_near_duplicates(docs))
    roots = sorted(
        (row.text or "", min(row.component_id, FIRST_SURROGATE_ID)) for row in grouped
    )
    assert roots == [("", 8), ("", 9), *[("a", 3)] * 5, ("b", FIRST_SURROGATE_ID)]
    deduplicated = collect_and_check_passthrough(drop_near_duplicates(docs))
    assert sorted(row[:2] for row in deduplicated) == [
        (1, "b"),
        (3, "a"),
        (8, None),
        (9, None),
    ]


def test_texts_with_shared_paragraphs_match_brute_force(spark):
    rng = random.Random(0)
    paragraphs = [make_random_text(n, 30) for n in range(14)]
    texts = [" ".join(sorted(rng.sample(paragraphs, 7 + n % 2))) for n in range(200)]
    assert compute_groups(spark, texts) == brute_force.jaccard_groups(
        dict(enumerate(texts)), "0.8", 5
    )


def test_supports_string_ids(spark):
    rows = [("urn:a", "x"), ("urn:b", "x"), ("urn:c", "y"), ("urn:d", "z"), ("7", "z")]
    deduplicated = drop_near_duplicates(
        table(spark, rows, "doc_id string, text string")
    ).collect()
    assert (
        sorted(row.text for row in deduplicated) == ["x", "y", "z"]
        and ("7", "z") in deduplicated
    )


def test_empty_input_returns_no_rows(spark):
    assert compute_groups(spark, []) == {}


def test_connected_components_of_long_paths_in_any_node_order(spark):
    nodes = random.Random(0).sample(range(-20, 20), 40)
    edges = [pair for i, pair in enumerate(zip(nodes, nodes[1:])) if i != 25]
    edges += [(n, n + 1) for n in range(100, 110)] + [(5, 5)]
    expected = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = find_connected_components(
        table(spark, edges, "a long, b long")
    ).rows.collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
