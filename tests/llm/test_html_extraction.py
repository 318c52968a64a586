"""The main text of pages with and without helpful markup. All pages are made up for the tests."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sonolake.llm import queries
from sonolake.llm.html_extraction import extract_main_text, extract_page_text
from tests.llm.support import make_df, read_table_rows, with_clashing_columns
from tests.support import assert_same_rows

LONG_PARAGRAPH = " ".join(
    ["The tide in the bay is high at noon, and the boats of the village go out."] * 4
)
OTHER_PARAGRAPH = " ".join(
    ["We use it to tell you that this is not a part of the story at all."] * 4
)
MEDIUM_PARAGRAPH = (
    "It was the first of the boats to come back, and it was full to the brim with fish."
)
NAV_LINKS_HTML = "<div><a href='/'>Home</a> | <a href='/news'>News</a> | <a href='/us'>About us</a></div>"
MARKUP_PIECES = "< </ > <![ <!-- <? & &# 9 x ; = ' p a br article nav svg".split()
KEYWORDS = " ".join(["boats tides nets harbours cheap offers"] * 7)


def test_classifies_unmarked_blocks_by_text_and_context():
    page = f"""{NAV_LINKS_HTML}<div>Sign in</div>{NAV_LINKS_HTML}<h1>Title</h1><div>{LONG_PARAGRAPH}</div><div>Indeed.</div>
        <div>{LONG_PARAGRAPH}</div><div>{MEDIUM_PARAGRAPH}</div><div>Print</div><h3>More</h3>{NAV_LINKS_HTML}<div>{MEDIUM_PARAGRAPH}</div>
        <div>{KEYWORDS}</div><div>© 2031 {OTHER_PARAGRAPH}</div>"""
    assert extract_page_text(page).split("\n") == [
        "Title",
        LONG_PARAGRAPH,
        "Indeed.",
        LONG_PARAGRAPH,
        MEDIUM_PARAGRAPH,
    ]


def test_removes_unmarked_notices_and_comments_outside_title_container():
    page = f"""<div class="x"><div>{OTHER_PARAGRAPH}</div>{NAV_LINKS_HTML}<div><div><h1>Title</h1><p>{MEDIUM_PARAGRAPH}</div>
        <p>{LONG_PARAGRAPH}<p>{KEYWORDS}<p>End.</div><div><div>Ann said<p>{OTHER_PARAGRAPH}</div></div></div>"""
    assert extract_page_text(page).split("\n") == [
        "Title",
        MEDIUM_PARAGRAPH,
        LONG_PARAGRAPH,
        KEYWORDS,
        "End.",
    ]


@pytest.mark.parametrize(
    "furniture",
    [
        "<nav>{}</nav>",
        "<aside><p>{}</aside>",
        "<footer>{}</footer>",
        "<form><label>{}</label><input></form>",
        "<div class='cookie-notice'>{}</div>",
        "<div id='adSlot'><p>{}</p></div>",
        "<section id='comments'><article><p>{}</p></article></section>",
        "<div role='complementary'>{}</div>",
        "<p hidden>{}</p>",
        "<script>var end = '</p>{}';</script>",
        "<!-- {} -->",
    ],
)
@pytest.mark.parametrize(
    "wrapper", ["<article>{}</article>", "<div class='has-sidebar'>{}</div>"]
)
def test_removes_marked_boilerplate_regardless_of_text_quality(furniture, wrapper):
    boilerplate = furniture.format(OTHER_PARAGRAPH)
    page = (
        boilerplate
        + wrapper.format(
            f"<h1>Title</h1><p>{LONG_PARAGRAPH}</p>{boilerplate}<p>{LONG_PARAGRAPH}<p>End."
        )
        + boilerplate
    )
    assert extract_page_text(page).split("\n") == [
        "Title",
        LONG_PARAGRAPH,
        LONG_PARAGRAPH,
        "End.",
    ]


@pytest.mark.parametrize(
    "wrapper",
    [
        "<div class='content-sidebar-wrap'><article>{}</article>{}</div>",
        "<div class='page header-fixed'><div id='navPush'><div>{}</div>{}</div></div>",
        "<article class='post comments-open'>{}{}</article>",
    ],
)
def test_keeps_article_in_layout_wrapper_with_boilerplate_like_name(wrapper):
    boilerplate = f"<div class='sidebar-left'><p>{OTHER_PARAGRAPH}</div><div id='comments'><h1>3</h1>{OTHER_PARAGRAPH}</div>"
    page = NAV_LINKS_HTML + wrapper.format(
        f"<h1>Title</h1><p>{LONG_PARAGRAPH}</p>", boilerplate
    )
    assert extract_page_text(page).split("\n") == ["Title", LONG_PARAGRAPH]


@pytest.mark.parametrize(
    "layout",
    [
        "<article>{story}<section><article>{other}</article></section></article>",
        "<article>{other}</article><article>{story}</article><article>{other}</article>",
        "<article>{story}"
        + "<article><h4>Ann</h4>{other}</article>" * 20
        + "</article>",
        "<article>{story}<h2>3 Comments</h2>{other}<h2>Leave a Reply</h2>{other}</article>",
        "<article>{story}<section><h3>Kommentare (2)</h3>{other}{other}</section></article>",
        "<div>{story}<div><h2>Reader comments</h2></div><div>{other}{other}</div></div>",
        "{story}<h3>12 responses to “Title”</h3>{other}",
    ],
)
def test_removes_comments_and_teasers_without_class_hints(layout):
    page = NAV_LINKS_HTML + layout.format(
        story=f"<h1>Title</h1><p>{LONG_PARAGRAPH}</p>",
        other=f"<p>{OTHER_PARAGRAPH}</p>",
    )
    assert extract_page_text(page + NAV_LINKS_HTML).split("\n") == [
        "Title",
        LONG_PARAGRAPH,
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            f"<article><h1>Title</h1><article><p>{LONG_PARAGRAPH}</p></article></article>",
            ["Title", LONG_PARAGRAPH],
        ),
        (
            "<article><h1>Live</h1>" + f"<article>{LONG_PARAGRAPH}</article>" * 2,
            ["Live", LONG_PARAGRAPH, LONG_PARAGRAPH],
        ),
        (
            f"<article><h1>Title</h1><p>{MEDIUM_PARAGRAPH}</p><article><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}</article>",
            ["Title", MEDIUM_PARAGRAPH, LONG_PARAGRAPH, LONG_PARAGRAPH],
        ),
        (
            f"<article><h1>Syntax</h1>{LONG_PARAGRAPH}<h2>Comments</h2>{MEDIUM_PARAGRAPH}<h2>Loops</h2>{LONG_PARAGRAPH}",
            [
                "Syntax",
                LONG_PARAGRAPH,
                "Comments",
                MEDIUM_PARAGRAPH,
                "Loops",
                LONG_PARAGRAPH,
            ],
        ),
        (
            f"<article><h1>Comments</h1><p>{LONG_PARAGRAPH}",
            ["Comments", LONG_PARAGRAPH],
        ),
        (
            f"<article><h1>Title</h1><h4>2 comments</h4><p>{LONG_PARAGRAPH}",
            ["Title", "2 comments", LONG_PARAGRAPH],
        ),
    ],
)
def test_article_sections_are_not_misclassified_as_comments(page, blocks):
    assert extract_page_text(page).split("\n") == blocks


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<p>{OTHER_PARAGRAPH}</p><article><h1>Yes</h1><p>No.</article>", "Yes\nNo."),
        (
            "<article><header><h1>Title</h1>By me</header><p>Text</p></article>",
            "Title\nText",
        ),
        (
            "<article>a &amp;lt; &#233;\t&nbsp;<b>b</b>c<br>d<br> <br>e",
            "a &lt; é bc d\ne",
        ),
        (f"<form><article><p>{KEYWORDS}</p></article></form>", KEYWORDS),
        (
            f"<article><p>{LONG_PARAGRAPH}</p><h3>Related</h3>{NAV_LINKS_HTML}</article>",
            LONG_PARAGRAPH,
        ),
        (
            f"<div>{LONG_PARAGRAPH}</div><article><a href='/next'>Next story</a></article>",
            LONG_PARAGRAPH,
        ),
        (
            f"<title>Title</title>{NAV_LINKS_HTML}<p>{MEDIUM_PARAGRAPH}</p>{NAV_LINKS_HTML}",
            MEDIUM_PARAGRAPH,
        ),
        (NAV_LINKS_HTML, ""),
        (
            f"<div class='cookie-notice'><h1>Cookies</h1><p>{OTHER_PARAGRAPH}</p></div>",
            "",
        ),
        (
            f"<aside class='sidebar-left'><h1>About</h1><p>{OTHER_PARAGRAPH}</p></aside>",
            "",
        ),
    ],
)
def test_extracts_text_from_small_pages(page, text):
    assert extract_page_text(page) == text


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(st.lists(st.sampled_from(MARKUP_PIECES)))
def test_malformed_markup_does_not_raise(fragments):
    text = extract_page_text("<article>" + "".join(fragments))
    assert text == "\n".join(" ".join(line.split()) for line in text.splitlines())


def test_handles_edge_case_rows_and_empty_input(spark):
    nested_html = "<article>" + f"<div><b>{LONG_PARAGRAPH}" * 3000
    rows = [
        (1, None),
        (2, ""),
        (None, nested_html),
        (None, nested_html),
        (3, f"<article>&#{'9' * 5000};"),
    ]
    pages_df = with_clashing_columns(
        make_df(spark, rows, "page_id long, html string")
    ).selectExpr("*", "1 text")
    expected = [
        (1, ""),
        (2, ""),
        *[(None, "\n".join([LONG_PARAGRAPH] * 3000))] * 2,
        (3, "�"),
    ]
    assert_same_rows(extract_main_text(pages_df).select("page_id", "text"), expected)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_query_returns_article_text_for_each_page(spark, corpus):
    expected = []
    for page_id, url, page in read_table_rows(
        corpus, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, corpus), expected)
