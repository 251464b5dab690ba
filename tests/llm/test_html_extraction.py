"""Tests for HTML main text extraction. All pages are synthetic."""

import time
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from passagework.llm import html_extraction
from passagework.llm.arrays import window_hashes
from passagework.llm.html_blocks import Page
from passagework.llm.html_extraction import MainTextExtractor
from passagework.llm.main_text import select_main_blocks
from passagework.llm.queries import main_texts
from passagework.llm.texts import Texts
from tests.llm.support import (
    collect_and_check_passthrough,
    make_random_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
FRAGMENTS = [
    *"<>=\"'x& \n",
    "</",
    "<p>",
    "</p>",
    "<h1>",
    "<main>",
    "<a",
    "<!--",
    "<nav>",
]
FRAGMENTS += [
    "<article>",
    "</article>",
    "<form>",
    "<div>",
    "</div>",
    "<h2>Comments</h2>",
]


def extract_main_texts(html: str) -> list[str]:
    page = Page(html)
    return [
        page.blocks[i].text
        for i in select_main_blocks(page, [False] * len(page.blocks))
    ]


def make_non_semantic_page(site: str, page_id: int, body: str) -> str:
    """Build a page with no semantic markup to distinguish the template from the content."""
    return (
        f"<div>Welcome to {site}, all the news that fits</div><div>Front page</div><div>Sport</div>"
        f"<div><p>{body}</p></div><div>{make_random_text(f'{site} offer {page_id % 3}', 9)}</div>"
        f"<div>Copyright by {site} and its many partners, all rights reserved, page {page_id}</div>"
    )


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p>a &amp;amp; b&#x21; &lt;i&gt;\n\t c</p>", ["a &amp; b! <i> c"]),
        (
            "<P>un<b>bro</B>ken<br>line<p>next<li>1 < 2",
            ["unbroken", "line", "next", "1 < 2"],
        ),
        (
            '<title>t</title><script>a="</p>"</script><style>p{}</style>x<!-- <p>y -->z',
            ["xz"],
        ),
        ('<p title="a > b">text<script>never closed', ["text"]),
        (
            "<nav>n</nav><header>h</header><aside>s</aside><form>f</form><footer>e</footer>x",
            ["x"],
        ),
        (
            '<div class="cookie-notice"><div>a</div>b</div><div class="download">c</div>',
            ["c"],
        ),
        ('<div class="gdpr-notice">a</div><div class="share-price">b</div>', ["b"]),
        ('<p>a <button>b</button><span class="ad">c</span>d<p hidden>e', ["a d"]),
        ('<p><span class="ad">first</span> second', ["second"]),
        ("<ul><li><a>Home</a><li>see <a>this</a> report</ul>", ["see this report"]),
        ("<article><header><h1>T</h1>by me</header><p>x</article>", ["T", "x"]),
        (
            '<form><div class="has-sidebar"><article><h1>T</h1>x</article></div></form>',
            ["T", "x"],
        ),
        (
            '<article>x<section id="comments"><article>y</article></section></article>',
            ["x"],
        ),
        ("<p>x<div><h3>2 Comments</h3><div><p>y</div></div><p>z", ["x", "z"]),
    ],
)
def test_extracts_main_blocks(page, blocks):
    assert extract_main_texts(page) == blocks


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_produces_well_formed_outline(fragments):
    page = Page("".join(fragments))
    for line, block in zip(page.outline().splitlines(), page.blocks, strict=True):
        assert " ".join(line.split(" ")[1:-1]) == block.text != ""
    selected = select_main_blocks(page, [i % 3 == 0 for i in range(len(page.blocks))])
    assert selected == sorted(set(selected))


ARTICLE_HTML = (
    "<p>The first paragraph of the story.</p><p>The second one, which ends it.</p>"
)
TEASER_HTML = "<article><h2>Also</h2><p>Read on.</p></article>"


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="has-sidebar">{ARTICLE_HTML}<div class="sidebar">More</div></div>',
        f'<div class="layout-sidebar-wide">{ARTICLE_HTML}<div class="ad">Buy</div></div>',
        f'<form>{ARTICLE_HTML}<div id="comments">{"<p>A long remark." * 30}</div></form>',
        f'<article class="post category-social">{ARTICLE_HTML}</article>',
        f'<article class="sponsored">{ARTICLE_HTML}</article>',
        f'<article><section id="related-work">{ARTICLE_HTML}</section><p id="related-posts">x</article>',
        f"<div>{ARTICLE_HTML}</div>{TEASER_HTML}",
        f"<main>{TEASER_HTML}<div>{ARTICLE_HTML}</div></main>",
        f"{TEASER_HTML}<article>{ARTICLE_HTML}</article>{TEASER_HTML}",
    ],
)
def test_keeps_article_despite_misleading_markup_and_teasers(page):
    assert extract_main_texts(page) == extract_main_texts(ARTICLE_HTML)


def test_article_keeps_responses_section_and_empty_article_stays_empty():
    assert extract_main_texts("<article><p>a<h2>Responses</h2><p>b</article>") == [
        "a",
        "Responses",
        "b",
    ]
    assert (
        extract_main_texts(
            '<div class="ad">Buy this now</div><article><h1></h1></article>'
        )
        == []
    )


@pytest.mark.parametrize(
    "story", ["<article><p>Brief</p></article>", "<div><h1>Brief</h1></div>"]
)
def test_prefers_short_article_over_long_boilerplate(story):
    assert extract_main_texts(
        f'{story}<div class="sidebar">{ARTICLE_HTML}</div><div class="ad">{ARTICLE_HTML}'
    ) == ["Brief"]


def test_handles_oversized_character_references_and_unclosed_tags():
    assert extract_main_texts(f"a&#{'9' * 5000};&#{'0' * 5000}66;") == [
        "a\N{REPLACEMENT CHARACTER}B"
    ]
    start_time = time.process_time()
    assert extract_main_texts(
        f"<nav>{'<b>x' * 50_000}</nav><main>{'<div><h1></h1>' * 20_000}y"
    ) == ["y"]
    assert time.process_time() - start_time < 5


def test_templates_match_brute_force_ngram_counts(spark, any_limits):
    pages = [
        make_non_semantic_page("a", n, make_random_text(n, 30, vocabulary=2))
        for n in range(25)
    ]
    page_counts = Counter()
    for tokens in (Page(html).outline().split() for html in pages):
        page_counts.update(
            {" ".join(tokens[i : i + 6]) for i in range(len(tokens) - 5)}
        )
    frequent = {ngram: count for ngram, count in page_counts.items() if count >= 5}
    hashes = window_hashes(Texts.of(pa.array(list(frequent))).words().hashes, 6)[
        ::6
    ].view("i8")
    templates = MainTextExtractor().learn(
        table(spark, [(0, "//a", page) for page in pages], PAGES_SCHEMA)
    )
    assert collect_sorted_tuples(templates, "run", "pages") == sorted(
        zip(hashes.tolist(), frequent.values())
    )


def test_query_requires_learned_templates_for_non_semantic_pages(
    spark, tmp_path, monkeypatch
):
    bodies = {n: make_random_text(n, 40) for n in range(12)}
    rows = [
        (n, "//a.example", make_non_semantic_page("a", n, body))
        for n, body in bodies.items()
    ]
    table(spark, rows, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert (
        dict(collect_sorted_tuples(main_texts(spark, str(tmp_path)), "page_id", "text"))
        == bodies
    )
    original_learn = MainTextExtractor.learn
    monkeypatch.setattr(
        MainTextExtractor, "learn", lambda *args: original_learn(*args).limit(0)
    )
    assert all(
        "Copyright" in row.text for row in main_texts(spark, str(tmp_path)).collect()
    )


def test_learns_and_removes_template_per_host(spark, any_limits):
    bodies = {n: make_random_text(n, 40) for n in range(40)}
    bodies[1], bodies[30] = bodies[0], "Welcome to big, all the news that fits"
    sites = {n: "big" if n < 30 else "small" for n in bodies}
    rows = [
        (n, f"//{s}.example/{n}", make_non_semantic_page(s, n, bodies[n]))
        for n, s in sites.items()
    ]
    actual = MainTextExtractor().extract(table(spark, rows, PAGES_SCHEMA)).collect()
    assert {row.page_id: row.text for row in actual} == bodies
    block_counts = {
        (row.n_blocks, row.n_template_blocks, row.n_kept_blocks) for row in actual
    }
    assert block_counts == {(6, 5, 1)}


def test_cohorts_learn_the_same_template_as_one_suffix_array(spark, monkeypatch):
    rows = [
        (
            n,
            "//a.example",
            make_non_semantic_page("a", n, make_random_text(n % 5 or -n, 12)),
        )
        for n in range(40)
    ]
    expected = sorted(
        MainTextExtractor().learn(table(spark, rows, PAGES_SCHEMA)).collect()
    )
    monkeypatch.setattr(html_extraction, "COHORT_BYTES", 2500)
    monkeypatch.setattr(html_extraction, "MIN_COHORT_PAGES", 1)
    assert (
        sorted(MainTextExtractor().learn(table(spark, rows, PAGES_SCHEMA)).collect())
        == expected
    )
    assert {8, 13, 14, 40} <= {row.pages for row in expected}


def test_removes_blocks_inside_article_tag_only_if_on_most_pages(spark):
    quote = "a saying that a third of the articles quote"
    promo = "please do subscribe to our paper"
    texts = {n: [make_random_text(n, 20), *[quote] * (n % 3 == 0)] for n in range(12)}
    rows = [
        (
            n,
            "//a.example",
            f"<div>{n}</div><article><p>{'<p>'.join(text)}<p>{promo}</article>",
        )
        for n, text in texts.items()
    ]
    actual = MainTextExtractor().extract(table(spark, rows, PAGES_SCHEMA)).collect()
    assert {row.page_id: row.text.split("\n") for row in actual} == texts


def test_removes_unmarked_comments_and_teasers_outside_titled_section(spark):
    def make_page(page_id: int, paragraphs: list[str]) -> str:
        title, *body = paragraphs
        return (
            f"<div><h1>The Paper</h1><p>{make_random_text('motto', 70)}</p></div>"
            f"<div><div><h1>{title}</h1></div><div><p>{'<p>'.join(body)}</div></div>"
            f"<div><div><p>{make_random_text(f'remark {page_id}', 20 * bool(page_id))}</div></div>"
        )

    texts = {
        n: [make_random_text(f"{n} {i}", 30 if n else 5) for i in range(5)]
        for n in range(6)
    }
    rows = [(n, "//a.example", make_page(n, text)) for n, text in texts.items()]
    actual = MainTextExtractor().extract(table(spark, rows, PAGES_SCHEMA)).collect()
    assert {row.page_id: row.text.split("\n") for row in actual} == texts


def test_handles_edge_case_pages(spark):
    long_text = make_random_text(0, 100_000)
    duplicate = make_random_text(1, 30)
    texts = {
        None: "",
        "": "",
        "<nav>menu</nav>": "",
        "\0 é": "\0 é",
        "<div>" * 9000 + long_text: long_text,
    }
    rows = [(None, None, html) for html in texts] + [(1, "//a.example", duplicate)] * 6
    pages = with_conflicting_columns(table(spark, rows, PAGES_SCHEMA), "text")
    actual = collect_and_check_passthrough(MainTextExtractor().extract(pages))
    assert len(actual) == 11 and {row.html: row.text for row in actual} == {
        **texts,
        duplicate: duplicate,
    }


def test_empty_input_returns_no_rows(spark):
    assert MainTextExtractor().extract(table(spark, [], PAGES_SCHEMA)).collect() == []
