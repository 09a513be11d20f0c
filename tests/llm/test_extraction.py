"""Tests for main text extraction. Apart from the sample table, all pages are synthetic."""

import html
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quaymark.llm import jobs
from quaymark.llm.extraction import extract_main_text
from quaymark.llm.markup import extract_text_lines
from tests.llm.support import (
    make_documents,
    random_prose,
    evaluate_on_texts,
    with_clashing_columns,
)
from tests.support import as_multiset, sample_data_dir

FIRST, SECOND = (" ".join(random_prose(seed, 60).split()) for seed in (1, 2))
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}<p>Short.</p><ul><li>One<li>Two</ul><p>{SECOND}</p><p>End.</p>"
ARTICLE_TEXT = "\n\n".join(["Title", FIRST, "Short.", "One", "Two", SECOND, "End."])
MARKUP_FRAGMENTS = "< > </ <! <![ <!-- <? p div li article main br a & &# x / =".split()
MARKUP_FRAGMENTS += (
    "<a> </a> <b> </b> <p> </p> <h1> </h2> <button> </button> <main> <div/>".split()
)
LINKS = "".join(f'<li><a href="/{n}">{random_prose(n, 8)}</a></li>' for n in range(40))


def extract_texts(spark, *pages):
    return evaluate_on_texts(spark, list(pages), extract_main_text("text"))


def test_extracts_exact_article_text_from_sample_pages(spark):
    def build_expected_row(page):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        return page.page_id, page.url, text, len(text)

    data_dir = sample_data_dir("sf0.01")
    pages = jobs.read_table(spark, data_dir, "pages").collect()
    assert as_multiset(jobs.extract_page_texts(spark, data_dir)) == as_multiset(
        map(build_expected_row, pages)
    )


def test_text_distribution_identifies_article_without_semantic_tags(spark):
    sections = [
        f"<ul>{LINKS}</ul>",
        "Welcome back!",
        ARTICLE_HTML,
        random_prose(3, 18),
        "All rights reserved.",
    ]
    page = "".join(f"<div><div>{section}</div></div>" for section in sections)
    assert extract_texts(spark, page) == [ARTICLE_TEXT]


def test_finds_article_among_containers_with_opaque_class_names(spark):
    comments = "".join(
        f'<div class="r"><b>Jo</b><p>{random_prose(n, 40)}</div>' for n in range(6)
    )
    content_by_class = {
        "k": random_prose(5, 30),
        "css-1ad9x": f"{ARTICLE_HTML}<ul>{LINKS}</ul><p>Postscript.",
        "m": comments,
        "p": random_prose(6, 30),
    }
    page = "".join(
        f'<div class="{name}">{content}</div>'
        for name, content in content_by_class.items()
    )
    assert extract_texts(spark, page) == [f"{ARTICLE_TEXT}\n\nPostscript."]


def test_extracts_article_split_by_ads(spark):
    advert = '<div class="ad-slot"><div>Buy now</div></div>'
    page = (
        f"<div><p>{FIRST}</div>{advert}<div>Short.</div>{advert}<div><p>{SECOND}</div>"
    )
    assert extract_texts(spark, page) == [f"{FIRST}\n\nShort.\n\n{SECOND}"]


def test_removes_boilerplate_regardless_of_length(spark):
    filler = random_prose(4, 400)
    boilerplate = (
        f"<nav>{filler}</nav><aside>{filler}</aside><form><p>{filler}<input></form>"
        f'<div id="cookieBar2">{filler}</div><script>var t = "</p>{filler}";</script>'
        f'<style>p {{}}</style><!-- {filler} --><p style="display: none">{filler}</p>'
        f'<section class="comments"><article>{filler}</article></section><footer>{filler}</footer>'
    )
    prefix = f'<title>{filler}</title><body class="menu-open"><header>{filler}</header>{boilerplate}'
    tagged_page = f'{prefix}<article class="tag-cookies">{ARTICLE_HTML}{boilerplate}</article>{boilerplate}'
    untagged_page = (
        f'{prefix}<div class="has-sidebar">{ARTICLE_HTML}</div>{boilerplate}'
    )
    short_article_page = f"{prefix}<article>Hi.</article><div>{filler}</div>"
    assert extract_texts(spark, tagged_page, untagged_page, short_article_page) == [
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "Hi.",
    ]


def test_page_wrapper_is_not_boilerplate(spark):
    content = f"<nav>Home</nav><div>{ARTICLE_HTML}</div><form><p>Subscribe to us</form>"
    pages = [
        f'<form id="page">{content}</form>',
        f'<form><div class="layout sidebar-right">{content}',
        f'<article class="post comments-open">{ARTICLE_HTML}<div class="comments">Nice!</div></article>',
    ]
    assert extract_texts(spark, *pages) == [ARTICLE_TEXT] * len(pages)


def test_boilerplate_with_heading_is_not_a_page_wrapper(spark):
    masthead = '<div class="masthead"><h1>Site</h1><p>Our motto</div>'
    comments = f'<div class="comments"><h1>Comments</h1><p>{random_prose(7, 900)}</div>'
    assert extract_texts(
        spark, masthead, f"{masthead}<div>{ARTICLE_HTML}</div>{comments}"
    ) == ["", ARTICLE_TEXT]


def test_prefers_main_content_over_teasers_in_article_tags(spark):
    teasers = "".join(
        f"<article><h3>More</h3><p>{random_prose(n, 20)}</article>" for n in range(9)
    )
    pages = [
        f"<div>{ARTICLE_HTML}</div>{teasers}",
        f"<main>{ARTICLE_HTML}{teasers}</main>",
    ]
    page_with_intro = f"<h1>Site</h1><p>{random_prose(8, 70)}<article>{FIRST}</article>"
    page_with_main_role = (
        f'<p>{SECOND}<table role="main"><tr><td>{FIRST}</table><p>{SECOND}'
    )
    assert (
        extract_texts(spark, *pages, page_with_intro, page_with_main_role)
        == [ARTICLE_TEXT] * 2 + [FIRST] * 2
    )


def test_heading_anchors_and_highlighted_code_are_not_boilerplate(spark):
    page = '<article><h2 id="social-life">Social life</h2><pre>x <i class="comment"># one</i></pre>'
    assert extract_texts(spark, page) == ["Social life\n\nx # one"]


def test_normalizes_html_entities_whitespace_and_inline_markup(spark):
    page = "<p> a&amp;b &lt;p&gt;&#x1F3AC;&eacute;\n\t c<b>d</b> <a href='>'>e</a><br>f<br> <br>g"
    assert extract_texts(spark, page) == ["a&b <p>🎬é cd e f\n\ng"]


def test_removes_inline_boilerplate_including_nested_blocks(spark):
    snippets = [
        "<button><div>Click me</div></button>",
        "<noscript><p>Enable scripts</p></noscript>",
        '<span class="ad"><div>Buy now</div></span>',
        '<ins class="adsbygoogle">Buy now</ins>',
        '<span aria-hidden="true">icon</span>',
    ]
    pages = [
        f"<article><p>{FIRST} {snippet}{SECOND}</p></article>" for snippet in snippets
    ]
    assert extract_texts(spark, *pages) == [f"{FIRST} {SECOND}"] * len(pages)


def test_removes_site_header_and_keeps_article_header(spark):
    site_header = f'<div class="site-header"><p>{random_prose(9, 300)}</div><div role="search">{FIRST}</div>'
    article_with_header = (
        f'<article><div class="top header"><h1>Title</h1></div><p>{SECOND}</article>'
    )
    pages = [f"{site_header}<div><p>{SECOND}</div>", site_header + article_with_header]
    assert extract_texts(spark, *pages) == [SECOND, f"Title\n\n{SECOND}"]


def test_content_after_unclosed_anchor_is_not_link_text(spark):
    prefixes = ['<a name="top">', '<a href="/">Home<a href="/news">News</a>']
    pages = [f"{prefix}<div>{ARTICLE_HTML}</div>" for prefix in prefixes]
    assert extract_texts(spark, *pages) == [ARTICLE_TEXT] * len(pages)


def test_parses_misplaced_end_tags_like_a_browser(spark):
    cases = {
        "<b><article><p>one</b> two</p><p>three</p></article>": "one two\n\nthree",
        "<article><h2>one</h3>two</p>three</article>": "one\n\ntwo\n\nthree",
        "<article>one</br>two<br/>three</article>": "one two three",
    }
    assert extract_texts(spark, *cases) == list(cases.values())


def test_handles_edge_case_pages(spark):
    blank_pages = [
        None,
        "",
        " ",
        "<html></html>",
        f"<ul>{LINKS}</ul>",
        "<script>never closed",
    ]
    assert extract_texts(spark, *blank_pages) == [""] * len(blank_pages)
    nested_page = "<div>" * 20_000 + "deep"
    large_page = "<p>block" * 50_000
    texts = extract_texts(
        spark, "plain", "plain", nested_page, large_page, f"&#{'9' * 5000};"
    )
    assert texts == [
        "plain",
        "plain",
        "deep",
        "\n\n".join(["block"] * 50_000),
        "\ufffd",
    ]
    assert (
        with_clashing_columns(make_documents(spark, []))
        .select(extract_main_text("text"))
        .collect()
        == []
    )


@settings(deadline=None, max_examples=2000)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_arbitrary_markup_yields_valid_line_weights(fragments):
    assert all(
        0 <= line.weight <= len(line.text)
        for line in extract_text_lines("".join(fragments))
    )
