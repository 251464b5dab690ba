import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from passagework.llm.line_dedup import extract_host, remove_boilerplate_lines
from tests.llm.support import (
    collect_and_check_passthrough,
    make_random_text,
    table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_tuples

PAGES_SCHEMA = "doc_id long, source string, text string"


def test_removes_line_only_where_document_frequency_exceeds_ratio(spark, any_limits):
    long_text = "\n".join(map(str, range(50_000)))
    expected = {
        (1, "small", "menu\nhalf\n\nfirst"): ("half\n\nfirst", 4, 1),
        (2, "small", "half\n  menu\r\nsecond\n\nmenu"): ("half\nsecond\n", 5, 2),
        (3, "small", "menu"): ("", 1, 1),
        (4, "small", "\nown\nown\nown"): ("\nown\nown\nown", 4, 0),
        (5, "large", "menu\na"): ("menu\na", 2, 0),
        (6, "large", "menu\nb"): ("menu\nb", 2, 0),
        (7, "large", None): (None, 0, 0),
        (8, "large", ""): ("", 1, 0),
        (9, "single", "menu"): ("menu", 1, 0),
        (None, None, f"{long_text}\nnameless"): (long_text, 50_001, 1),
        (9, None, "nameless\nd"): ("d", 2, 1),
        (10, "", "nameless"): ("nameless", 1, 0),
        (11, "twice", "repeated row"): ("repeated row", 1, 0),
    }
    rows = [*expected, (11, "twice", "repeated row")]
    docs = with_conflicting_columns(table(spark, rows, PAGES_SCHEMA), "n_lines")
    cleaned = collect_and_check_passthrough(
        remove_boilerplate_lines(docs, ratio=0.5, min_pages=2)
    )
    actual = [
        (row[:2], (row.text, row.n_lines, row.n_removed_lines)) for row in cleaned
    ]
    assert sorted(actual, key=repr) == sorted(
        ((r[:2], expected[r]) for r in rows), key=repr
    )


def test_removes_only_site_boilerplate_from_duplicate_pages(spark, any_limits):
    article = [make_random_text(f"paragraph {n}", 30) for n in range(5)]
    near_duplicates = [
        [*article[: n % 5], f"edit {n}", *article[n % 5 + 1 :]] for n in range(20)
    ]
    bodies = ["\n".join(lines) for lines in [*[article] * 20, *near_duplicates]]
    bodies += [*["a short copied text"] * 20, *map(str, range(20))]
    expected = [
        *((f"the site's menu\n{body}", body) for body in bodies),
        ("the site's menu", ""),
    ]
    expected += [(None, None), ("", "")]
    rows = [(doc_id, "site", text) for doc_id, (text, _) in enumerate(expected)]
    docs = with_conflicting_columns(table(spark, rows, PAGES_SCHEMA))
    actual = collect_and_check_passthrough(remove_boilerplate_lines(docs, ratio=0.1))
    assert [row.text for row in sorted(actual)] == [text for _, text in expected]


@pytest.mark.parametrize(
    "menu", ["m" * 255, "m" * 256, make_random_text(0, 900).replace(" ", "\n")], ids=len
)
def test_removes_menu_of_any_length_from_short_pages_and_keeps_duplicates(spark, menu):
    bodies = [*map(str, range(200)), *["an article\nin many copies"] * 100]
    docs = table(
        spark,
        [(n, "site", f"{menu}\n{body}") for n, body in enumerate(bodies)],
        PAGES_SCHEMA,
    )
    assert collect_sorted_tuples(
        remove_boilerplate_lines(docs), "doc_id", "text"
    ) == list(enumerate(bodies))


def brute_force_boilerplate(texts: list[str], ratio: float) -> set[str]:
    pages = [{line.strip() for line in text.split("\n")} - {""} for text in set(texts)]

    def find_frequent_lines(line_sets: list[set]) -> set[str]:
        page_counts = Counter(line for page in line_sets for line in page)
        return {
            line for line, n in page_counts.items() if n >= 3 and n / len(pages) > ratio
        }

    def is_duplicate(page: set) -> bool:
        comparable_pages = (
            other for other in pages if len(other) == len(page) and other <= candidates
        )
        return 2 * len(page & set().union(*comparable_pages)) > len(page)

    candidates = find_frequent_lines(pages)
    return find_frequent_lines(
        [
            *(p for p in pages if not is_duplicate(p)),
            set().union(*filter(is_duplicate, pages)),
        ]
    )


def test_result_matches_brute_force(spark):
    rng = random.Random(0)

    def make_text() -> str:
        lines = (int(rng.paretovariate(0.4)) for _ in range(rng.randrange(12)))
        return "\n".join(f"{line}{rng.choice(['', ' ', chr(10)])}" for line in lines)

    sites = {
        site: [make_text() for _ in range(size)] * 2
        for site, size in enumerate([4, 30, 150])
    }
    rows, expected = [], []
    for site, texts in sites.items():
        boilerplate = brute_force_boilerplate(texts, 0.1)
        for input_text in texts:
            rows.append((len(rows), str(site), input_text))
            expected.append(
                "\n".join(
                    x for x in input_text.split("\n") if x.strip() not in boilerplate
                )
            )
    actual = remove_boilerplate_lines(table(spark, rows, PAGES_SCHEMA), ratio=0.1)
    assert (
        collect_sorted_tuples(actual, "doc_id", "text") == list(enumerate(expected))
        and boilerplate
    )


def test_extracts_host_from_url(spark):
    hosts = {
        "HTTPS://user@WWW.Example.com:8080/a?b#c": "www.example.com",
        "http://example.com?to=//other@example.org": "example.com",
        "//[::1]:80/": "[::1]",
        "no url": None,
        None: None,
    }
    urls = table(spark, zip(hosts), "url string")
    assert dict(urls.select("url", extract_host(F.col("url"))).collect()) == hosts


def test_plan_has_no_python_udfs_or_text_shuffle(spark):
    plan = get_physical_plan(
        remove_boilerplate_lines(table(spark, [(1, "a", "b")], PAGES_SCHEMA))
    )
    assert not any(
        node in plan for node in ("Python", "Arrow", "Pandas", "hashpartitioning")
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate_lines(table(spark, [], PAGES_SCHEMA)).collect() == []
