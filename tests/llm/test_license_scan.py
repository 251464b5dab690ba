import random
import re
from itertools import pairwise

import pytest

from passagework.llm.license_notices import NoticeTemplate
from passagework.llm.license_scan import LicenseScanner
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    replace_random_words,
    make_random_text,
    table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_tuples

RESULT_COLUMNS = [
    "n_words",
    "n_base",
    "first_word",
    "last_word",
    "base_labels",
    "labels",
    "score",
]

LICENSE_HEADER = """/*
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU Affero General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 */"""


def extract_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_matches(scanner: LicenseScanner, text: str | None) -> list[tuple]:
    bigrams = list(pairwise(extract_words(text)))
    matches = []
    for start in range(0, len(bigrams), scanner.stride):
        block_bigrams = set(bigrams[start : start + 2 * scanner.stride])
        for template_id, (family, label, template_text) in enumerate(scanner.templates):
            template_bigrams = set(pairwise(extract_words(template_text)))
            if (
                containment := len(block_bigrams & template_bigrams)
                / len(template_bigrams)
            ) >= scanner.min_containment:
                matches.append((start, template_id, family, label, containment))
    return matches


def brute_force_scan(scanner: LicenseScanner, text: str | None) -> tuple:
    words = extract_words(text)
    matches = [m[2:] for m in brute_force_matches(scanner, text)]
    names = [(extract_words(name), label) for name, label in scanner.names.items()]
    name_matches = [
        (i, label)
        for i in range(len(words))
        for name, label in names
        if words[i : i + len(name)] == name
    ]
    base_labels = {label for _, label in name_matches}
    best_labels = {
        label
        for f, label, s in matches
        if not any(g == f and t > s for g, _, t in matches)
    }
    span = (name_matches[0][0], name_matches[-1][0]) if name_matches else (None, None)
    score = max((containment for *_, containment in matches), default=0.0)
    return (
        len(words),
        len(name_matches),
        *span,
        sorted(base_labels),
        sorted(base_labels | best_labels),
        score,
    )


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_containment_join_matches_brute_force(spark, any_limits, threshold):
    rng = random.Random(0)
    templates = [
        NoticeTemplate(f"f{n % 5}", f"l{n}", make_random_text(n, 2 + n, 9))
        for n in range(14)
    ]
    scanner = LicenseScanner(
        templates, {"w1 w1": "twice", "W2, w3 w2": "back"}, threshold
    )

    def make_passage() -> str:
        notice = replace_random_words(
            rng.choice(templates).text, rng.random(), rng.randrange(3)
        )
        return f"{make_random_text(rng.random(), rng.randrange(25), 9)} {notice}"

    texts = [
        "\n".join(make_passage() for _ in range(rng.randrange(4))) for _ in range(60)
    ]
    docs = table(spark, enumerate(texts))
    assert collect_sorted_tuples(scanner.matching_blocks(docs)) == [
        (n, *match)
        for n, text in enumerate(texts)
        for match in brute_force_matches(scanner, text)
    ]
    expected = [(n, *brute_force_scan(scanner, text)) for n, text in enumerate(texts)]
    assert (
        collect_sorted_tuples(scanner.scan(docs), "doc_id", *RESULT_COLUMNS) == expected
    )


def test_identifies_licenses_regardless_of_formatting(spark):
    expected = {
        f"{make_random_text(0, 57)}\n{LICENSE_HEADER}\n{make_random_text(1, 90)}": [
            "agpl-3.0"
        ],
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc-4.0"],
        "Distributed under the APACHE LICENSE,\nversion 2.0": ["apache", "apache-2.0"],
        "All rights reserved. Code under the MIT license.": [
            "all-rights-reserved",
            "mit",
        ],
        "Reserved seats give all guests rights. Admit licensed visitors.": [],
        "The mit\xa0license and the MİT license are other words.": [],
    }
    actual = LicenseScanner().scan(table(spark, enumerate(expected))).collect()
    assert {row.text: row.labels for row in actual} == expected


def test_handles_edge_case_long_and_duplicate_rows_with_conflicting_columns(
    spark, any_limits
):
    scanner = LicenseScanner()
    texts = [
        *EDGE_CASE_TEXTS,
        *[LICENSE_HEADER] * 30,
        "cc by " * 100,
        f"{make_random_text(0, 40_000)} mit license",
    ]
    docs = table(spark, [(n % 2 or None, text) for n, text in enumerate(texts)])
    actual = collect_and_check_passthrough(
        scanner.scan(with_conflicting_columns(docs, "score", "marks", "0"))
    )
    assert len(actual) == len(texts)
    for row in actual:
        assert tuple(row[name] for name in RESULT_COLUMNS) == brute_force_scan(
            scanner, row.text
        )


def test_handles_empty_inputs_and_uses_no_python_udfs(spark):
    docs = table(spark, [(1, "Released under the MIT License.")])
    scanned = LicenseScanner(templates=[]).scan(docs)
    assert collect_sorted_tuples(scanned, "labels", "score") == [(["mit"], 0.0)]
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(scanned))
    assert collect_sorted_tuples(
        LicenseScanner(names={}).scan(docs), "n_base", "score"
    ) == [(0, 1.0)]
    assert LicenseScanner().scan(table(spark, [])).collect() == []
    with pytest.raises(ValueError, match="two words"):
        LicenseScanner(names={"gpl": "gpl"})
