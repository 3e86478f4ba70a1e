"""Tests for main text extraction from HTML. All inline pages are synthetic."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.llm import queries
from eventlens.llm.pages import extract_main_text, main_text
from tests.comparison import assert_same_rows
from tests.llm.made_up_corpus import split_words

FIRST_PARAGRAPH = "The harbour was dredged last spring, and larger ships have been calling ever since then."
SECOND_PARAGRAPH = "Traders on the quay say that business has doubled, although the noise keeps them awake."
ARTICLE_HTML = (
    f"<h1>Harbour</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
)
ARTICLE_TEXT = f"Harbour {FIRST_PARAGRAPH} Yes. {SECOND_PARAGRAPH}"
LINKS_HTML = "<ul>" + "<li><a href='/more'>Another page</a>" * 8 + "</ul>"

LAYOUTS = {
    "named parts": (
        f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article></main>"
        f"<aside>{FIRST_PARAGRAPH * 3}</aside><footer>{SECOND_PARAGRAPH * 3}</footer>"
    ),
    "plain boxes": f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>More: {LINKS_HTML}</div><div>© Us</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>{LINKS_HTML}</table>",
    "long comments": (
        f"<div class='post'>{ARTICLE_HTML}</div><div id='readerComments'>"
        f"{f'<article><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article>' * 9}</div>"
    ),
    "clutter inside": (
        f"<article><header><h1>Harbour</h1></header><p>{FIRST_PARAGRAPH}<div class='ad top'>{SECOND_PARAGRAPH}</div>"
        f"<p>Yes.<span hidden>No.</span><form>Sign up <input></form><p>{SECOND_PARAGRAPH}</article>"
    ),
    "wrappers": f"<form><div class='with-sidebar'><div>{ARTICLE_HTML}</div>{LINKS_HTML}</div></form>",
    "notices": f"<div class='cookie-notice'>{FIRST_PARAGRAPH}</div><p role=alert>{FIRST_PARAGRAPH}<div>{ARTICLE_HTML}</div>",
    "sections": (
        f"{LINKS_HTML}<div><h1>Harbour</h1><div><p>{FIRST_PARAGRAPH}</p><p>Yes.</p></div>{LINKS_HTML}"
        f"<div><p>{SECOND_PARAGRAPH}</p></div></div>"
    ),
    "cut off": f"<title>T</title><script>'</p><p>x'</script><![if x]><!--<p>y--><div>{ARTICLE_HTML}<a hr",
    "endless comment": f"<div>{ARTICLE_HTML}<!-- <p>{FIRST_PARAGRAPH}</p>",
    "unclosed controls": (
        "<div><button>Menu</div><div><span hidden><div>x</div>y</div>"
        f"<form><select><option>z</form><article>{ARTICLE_HTML}</article>"
    ),
    "end tags in a template": f"<div><template></div>{FIRST_PARAGRAPH}</template>{ARTICLE_HTML}</div>",
    "inline adverts": f"<article><ins class=advert>Buy</ins>{ARTICLE_HTML}<a class=ad>Now</a></article>",
    "qualified names": (
        f"<div class='page-with-sidebar'><article class='post hasComments'>{ARTICLE_HTML}</article></div>"
        f"<div class='comments-with-replies'>{f'<p>{FIRST_PARAGRAPH}' * 9}</div>"
    ),
    "layout names": f"<div class='sidebar-layout'><div>{ARTICLE_HTML}</div>{LINKS_HTML}</div>",
    "page in a form": f"<form>{LINKS_HTML}<article>{ARTICLE_HTML.replace('h1', 'h2')}</article></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("just text", "just text"),
        ("<pre>x <span class=comment># y</span></pre>", "x # y"),
        pytest.param(f"a&#{'9' * 5000};", "a\ufffd", id="endless reference"),
        (f"<nav>{LINKS_HTML}</nav><footer>Imprint</footer>", ""),
        (
            "<p> a\t\r\n b<br>c<b>d</b>&amp;lt;&#233;&nbsp;1 < 2</p>",
            "a b cd&lt;é\xa01 < 2",
        ),
        (
            f"<div class=ad>{FIRST_PARAGRAPH}</div><article><h1>A</h1><p><b>A<br></article>",
            "A A",
        ),
        (
            "<article><p>See <a href=x>this</a>.<p><a href=y>Link</a></article>",
            "See this. Link",
        ),
    ],
)
def test_extracts_text_from_small_pages(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "frame",
    [
        "<main><h1>T</h1><p>{}</p>{}<p>{}</p></main>",
        "<main><h1>T</h1><div>{}</div><div>{}</div><div><p>{}</p></div></main>",
        "<div><h1>T</h1><p>{}</p>{}<div>{}</div></div>",
        "<div><h1>T</h1><p>{}</p><div>{}</div><p>{}</p></div>",
        "<h1>T</h1><p>{}</p>{}<p>{}</p>",
    ],
)
def test_preserves_lead_and_closing_paragraphs_around_denser_section(frame):
    lead = f"{FIRST_PARAGRAPH} {FIRST_PARAGRAPH}"
    closing = f"{SECOND_PARAGRAPH} {SECOND_PARAGRAPH}"
    section_text = " ".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 2)
    article = frame.format(
        lead, f"<section>{f'<p>{section_text}</p>' * 5}</section>", closing
    )
    page = f"<nav>{LINKS_HTML}</nav>{article}<div>© Us</div>"
    assert main_text(page) == " ".join(["T", lead, *[section_text] * 5, closing])


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert main_text("<div>" * 20_000 + ARTICLE_HTML) == ARTICLE_TEXT
    assert main_text(f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}") == " ".join(
        [FIRST_PARAGRAPH] * 20_000
    )


@pytest.mark.parametrize("flood", ["<li></li>", "<a ", "<!-- >", "</", "<?", "<a b='"])
def test_pathological_markup_does_not_take_quadratic_time(flood):
    start_time = time.process_time()
    assert (
        main_text(
            f"<article>{ARTICLE_HTML}</article>{'<div>' * 30_000}{flood * 30_000}"
        )
        == ARTICLE_TEXT
    )
    assert time.process_time() - start_time < 10


HTML_FRAGMENTS = [*re.findall("<[^>]*>", "".join(LAYOUTS.values())), *"<>&x ", "<!["]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(sorted(set(HTML_FRAGMENTS)))))
def test_malformed_html_does_not_raise(fragments):
    assert "  " not in main_text("".join(fragments))


def test_extraction_preserves_other_columns(spark):
    rows = [(1, None, "old"), (None, "<p>a", "old"), (None, "<p>a", "old")]
    pages_df = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert_same_rows(
        extract_main_text(pages_df).drop("html"), [(1, ""), (None, "a"), (None, "a")]
    )


def test_extracts_article_elements_from_sample_pages(spark, medium_tables):
    expected = []
    for page in queries.read_table(spark, medium_tables, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(split_words(html.unescape(re.sub("<[^>]*>", " ", article))))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, medium_tables), expected)
