"""Tests for article extraction. All pages, hosts and reader comments are synthetic."""

from __future__ import annotations

import html
import re

import pytest

from tallylake.llm.extraction import (
    extract_articles,
    induce_wrappers,
    extract_main_text,
)
from tallylake.llm.page_trees import align, match, merge
from tallylake.llm.queries import page_articles
from tests.llm.support import documents, random_words, read_sample_rows
from tests.support import assert_rows

PAGE_SCHEMA = "page_id long, url string, html string"
BOILERPLATE_NOTICE = (
    "This site is run by volunteers and stores a small file on your computer. " * 12
)
# Layouts whose markup does not distinguish content from boilerplate.
LAYOUTS = {
    "divs": """<div class=c1><h1>The Daily Made-Up</h1><a href=/>Home</a> <a href=/x>{word}</a></div><div>{notice}</div>
        <div class=c2><div class=c3><h1>{title}</h1><div class=c4>{body}<p>Thank you for reading.</p></div>
        <div class=c5><a href=/1>{word} story</a><br><a href=/2>more {word}</a></div></div>
        <div class=c6>Try {word} today</div></div><div>All rights reserved</div>""",
    "table": "<table><tr><td><a href=/>Home</a><td><h1>{title}</h1>{body}<td>{notice}</table><div>Seen {word}</div>",
    "flat": "<ul><li><a href=/>Home</a><li><a href=/x>{word}</a></ul><h1>{title}</h1>{body}<div>{notice}</div>",
    "article": """<div>{notice}</div><article><h1>{title}</h1>{body}<div>Print this page</div></article>
        <div class=c7><div class=c8>I liked {word}</div><div class=c8>So did I, {word}</div></div>""",
}


def site(layout: str, page_ids: range):
    for page_id in page_ids:
        blocks = [
            " ".join(random_words((layout, page_id, index), 4 if index == 0 else 25))
            for index in range(2 + page_id % 4)
        ]
        body = "".join(f"<p>{block}</p>" for block in blocks[1:])
        page = LAYOUTS[layout].format(
            title=blocks[0],
            body=body,
            word=random_words(page_id, 1)[0],
            notice=BOILERPLATE_NOTICE,
        )
        banner = "<section>Holiday opening hours</section>" * (page_id % 3 == 0)
        yield (
            page_id,
            f"https://{layout}.example/{page_id}",
            f"<html><body>{banner}{page}",
        ), "\n".join(blocks)


def test_wrappers_extract_articles_from_non_semantic_layouts_and_unseen_pages(spark):
    train_pages, holdout_pages = (
        [page for layout in LAYOUTS for page in site(layout, page_ids)]
        for page_ids in (range(18), range(18, 24))
    )
    wrappers = induce_wrappers(
        documents(spark, [row for row, _ in train_pages], PAGE_SCHEMA)
    )
    actual_df = extract_articles(
        documents(spark, [row for row, _ in train_pages + holdout_pages], PAGE_SCHEMA),
        wrappers,
    )
    assert_rows(
        actual_df, [(*row[:2], text) for row, text in train_pages + holdout_pages]
    )
    assert not any(
        extract_main_text(row[2], None, {}) == text for row, text in train_pages
    )


def test_rare_layouts_get_templates_when_dominant_layout_has_many_variants(spark):
    def generate_host_pages(layout, page_ids, num_variants):
        for (page_id, url, page), text in site(layout, page_ids):
            adverts = "<div class=advert>Buy</div>" * (page_id % num_variants)
            yield (page_id, url.replace("//", "//one.example/"), page + adverts), text

    train_pages = [
        *generate_host_pages("divs", range(600), 20),
        *generate_host_pages("article", range(180), 20),
        *generate_host_pages("table", range(20), 10),
    ]
    holdout_pages = [
        page
        for layout in ("divs", "article", "table")
        for page in generate_host_pages(layout, range(700, 730), 30)
    ]
    wrappers = induce_wrappers(
        documents(spark, [row for row, _ in train_pages], PAGE_SCHEMA)
    )
    actual_df = extract_articles(
        documents(spark, [row for row, _ in train_pages + holdout_pages], PAGE_SCHEMA),
        wrappers,
    )
    assert_rows(
        actual_df, [(*row[:2], text) for row, text in train_pages + holdout_pages]
    )


def test_page_articles_returns_each_sample_article(spark, data_root):
    def extract_expected_text(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read_sample_rows(
        data_root, "pages", "page_id", "url", "html", scale="sf0.1"
    )
    expected = [
        (page_id, url, extract_expected_text(page), len(extract_expected_text(page)))
        for page_id, url, page in pages
    ]
    assert_rows(page_articles(spark, str(data_root / "sf0.1")), expected)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "plain &lt;text&gt; &amp;amp; 1 < 2 &#x1F600;&nbsp;&eacute;",
            "plain <text> &amp; 1 < 2 😀 é",
        ),
        (
            "<P>one<b>\n\t two</B>s<p>three<br>four</p></i></div>five",
            "one twos\nthree\nfour\nfive",
        ),
        (
            "<title>t</title><script>'</p><p>x'</script><style>p{}</style><!-- <p>y --><p title='a>b'>z",
            "z",
        ),
        (
            "<nav>menu</nav><header>top</header><p>kept</p><aside>side</aside><form>ask</form><footer>end",
            "kept",
        ),
        (
            "<p>a<span class='ad'>b<span>c</span>d</span><button>e</button>f<p hidden>g<div id=comments>h</div>",
            "af",
        ),
        (
            "<form><div class=has-sidebar><h1>Title</h1><p>The longer body</p></div></form>",
            "Title\nThe longer body",
        ),
        (
            "<article><header><h1>Title</h1></header><ul><li>a<li><a href=x>b</a></ul>c</article>",
            "Title\na\nb\nc",
        ),
        (
            "<nav>only a menu</nav><div class='ad'>and an advert</div><article></article>",
            "",
        ),
        (
            "<main><header><h1>Title</h1></header><pre>x = 1 <span class=comment># one</span>",
            "Title\nx = 1 # one",
        ),
        ("<p>cut off <a href='", "cut off"),
        ("<div>" * 3_000 + "deep", "deep"),
        ("<div>wide</div>" * 3_000, "\n".join(["wide"] * 3_000)),
    ],
    ids=range(12),
)
def test_extracts_main_text_without_wrapper(page, text):
    assert extract_main_text(page, None, {}) == text


@pytest.mark.parametrize(
    "page",
    [
        "<div class='layout sidebar-left'><div><h2>Title</h2><p>The body</p></div><div class=sidebar>Side</div></div>",
        "<form id=page><div><h2>Title</h2><p>The body</p></div></form>",
        "<nav>Home</nav><div class=content-sidebar-wrap><article><h2>Title</h2><p>The body</p></article></div>",
        """<div class=content-sidebar-wrap><article><h1>Title</h1><p>The body</p></article></div>
        <div class=comments><article><p>A comment that is longer than the article</p></article></div>""",
        "<div class=menu-open><main><h2>Title</h2><p>The body</p></main></div><footer>A footer of some length</footer>",
    ],
    ids=range(5),
)
def test_keeps_article_inside_container_named_like_boilerplate(page):
    assert extract_main_text(page, None, {}) == "Title\nThe body"


@pytest.mark.parametrize(
    "furniture",
    [
        "<div class=related><article><h1>Next</h1><p>Teaser</p></article></div>",
        "<div class=modal><main class=modal-body><p>Sign up for a letter that is sent every week</p></main></div>",
        "<div class=comments><article><p>A comment that is longer than the article itself</p></article></div>",
    ],
    ids=range(3),
)
def test_ignores_landmarks_inside_boilerplate(furniture):
    page = f"<div><h2>Title</h2><p>The longer body</p></div>{furniture}"
    assert extract_main_text(page, None, {}) == "Title\nThe longer body"


def test_empty_article_does_not_fall_back_to_comments():
    page = "<nav>Home</nav><article></article><div class=comments><article><p>First!</p></article></div>"
    assert extract_main_text(page, None, {}) == ""


def test_removes_notices_inside_article_and_keeps_anchored_headings():
    page = """<article><h1>Title</h1><div role=alert>We store a file</div><h2 id=related-work>Related work</h2>
        <p>The body<p style='visibility: hidden'>Unseen</p><ol class=commentlist><li>Me too</ol></article>"""
    assert extract_main_text(page, None, {}) == "Title\nRelated work\nThe body"


def test_handles_edge_case_rows_and_host_with_duplicate_articles(spark):
    long_text = " ".join(random_words("long", 40_000))
    rows = [
        (1, None, "<p>no address"),
        (2, "https://a.example", None),
        (None, "?", ""),
        (3, "https://a.example", long_text),
    ]
    rows += [
        (4, "https://copies.example", f"<nav>{i % 3}</nav><h1>Same</h1><p>article")
        for i in range(9)
    ]
    expected_texts = ["no address", "", "", long_text] + ["Same\narticle"] * 9
    for row_count in (len(rows), 0):
        pages_df = documents(spark, rows[:row_count], PAGE_SCHEMA)
        expected = [
            (*row[:2], text) for row, text in zip(rows[:row_count], expected_texts)
        ]
        assert_rows(extract_articles(pages_df, induce_wrappers(pages_df)), expected)


def test_simple_tree_matching_preserves_order_and_prefers_larger_match():
    a, b, c = (("a", ()), ("b", ()), ("c", ()))
    left_tree = ("r", (("d", (a, b)), c))
    right_tree = ("r", (c, ("d", (a,)), ("d", (a, c, b))))
    assert match(left_tree, right_tree) == (4, ((0, 2),))
    assert align(left_tree, right_tree) == {
        "": "",
        "/0": "/2",
        "/0/0": "/2/0",
        "/0/1": "/2/2",
    }
    assert merge(left_tree, right_tree) == ("r", (c, ("d", (a,)), ("d", (a, c, b)), c))
