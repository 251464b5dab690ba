"""Check license notice spans against a brute-force search over all word spans."""

import random
from itertools import combinations, pairwise

from passagework.llm.license_notices import NoticeTemplate
from passagework.llm.license_scan import LicenseScanner
from tests.llm.support import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import repeat_word, collect_sorted_tuples

NOTICE_WORDS = "a b c a d e".split()


def brute_force_notice_spans(words: list[str]) -> list[tuple]:
    template_bigrams = set(pairwise(NOTICE_WORDS))
    spans = []
    for start in range(0, len(words), len(NOTICE_WORDS)):
        positions = range(start, min(len(words), start + 2 * len(NOTICE_WORDS) + 1))
        containment = {
            (first, last): len(
                template_bigrams & set(pairwise(words[first : last + 1]))
            )
            / len(template_bigrams)
            for first, last in combinations(positions, 2)
        }
        if max(containment.values(), default=0) >= 0.6:
            best = min(
                containment,
                key=lambda span: (-containment[span], span[1] - span[0], span),
            )
            spans.append((*best, (containment[best], -start)))
    return [
        (first, last, priority[0])
        for first, last, priority in spans
        if not any(
            a <= last and first <= b and other_priority > priority
            for a, b, other_priority in spans
        )
    ]


def test_spans_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [" ".join(NOTICE_WORDS), "a b c", "a d", "d e", "x", "x x x", "c"]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(60)]
    scanner = LicenseScanner(
        [NoticeTemplate("f", "l", " ".join(NOTICE_WORDS))], {}, 0.6
    )
    actual = scanner.notices(table(spark, enumerate(texts)))
    expected = [
        (n, *span)
        for n, text in enumerate(texts)
        for span in brute_force_notice_spans(text.split())
    ]
    assert collect_sorted_tuples(
        actual, "doc_id", "first_word", "last_word", "containment"
    ) == sorted(expected)
    assert len(expected) > 50


def test_reports_notice_once_at_any_offset(spark):
    notice = (
        "# This is free and unencumbered software\n# released into the public domain."
    )
    starts = [*range(70), 50_000, 50_000]
    rows = [
        (start, f"{repeat_word(start)} {notice} {repeat_word(40)}") for start in starts
    ]
    docs = with_conflicting_columns(
        table(spark, rows + [(None, text) for text in EDGE_CASE_TEXTS]), "label"
    )
    actual = collect_sorted_tuples(
        LicenseScanner().notices(docs), "doc_id", "first_word", "last_word", "label"
    )
    assert actual == [(start, start, start + 10, "unlicense") for start in starts]
    assert LicenseScanner().notices(docs.limit(0)).isEmpty()


def test_labels_each_notice_with_only_its_own_version(spark):
    notice = "Licensed under the GNU General Public License, version"
    actual = LicenseScanner().notices(
        table(spark, [(1, f"{notice} 3. {repeat_word(200)} {notice} 2.")])
    )
    assert collect_sorted_tuples(actual, "first_word", "label") == [
        (0, "gpl-3.0"),
        (209, "gpl-2.0"),
    ]
