"""Test main-text extraction on synthetic pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from repostnet.llm import extraction, queries
from repostnet.llm.extraction import extract_main_text
from repostnet.llm.markup import Page
from tests import brute_force
from tests.llm.samples import make_pages_df, generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows

ONE = generate_text(1, 40)
TWO = generate_text(2, 30)
NOISE = generate_text(3, 25)
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"
MENU_HTML = "<ul>" + '<li><a href="/">Section</a>' * 40 + "</ul>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{MENU_HTML}</header><main><article>{ARTICLE_HTML}</article>"
    f"<aside>{NOISE}</aside></main><footer>{NOISE}</footer>",
    "header in the article": f"<article><header><h1>Title</h1><p>By a writer</p></header>"
    f"<section><p>{ONE}</section><section><p>{TWO}</section><footer>Tags</footer></article>",
    "classes": f'<div class="cookieBanner">{NOISE}</div><div id="page" class="has-sidebar">'
    f'<div class="post post-1207">{ARTICLE_HTML}</div><div class="sidebar">{NOISE * 9}</div></div>',
    "furniture in the article": f'<article><h1>Title</h1><p>{ONE}<div class="ad-slot">{NOISE}</div>'
    f'<p>{TWO}<span hidden>x</span><form>{NOISE}<input></form><div style="display: none">y</div>'
    f'<section id="comments"><article><p>{NOISE * 9}</article></section></article>',
    "no names": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><p>{NOISE}</p></div><div>{NOISE}</div>",
    "opaque names": f"<div class=c1><h1>Title</h1><div class=f3ad9c><p>{ONE}<p>{TWO}</div></div>"
    f'<div class="c3"><div class="c4">{NOISE}</div><div class="c4">{NOISE}</div></div>',
    "long replies": f'<div class="c1">{ARTICLE_HTML}{MENU_HTML}<div class="c2"><a href="/">Buy</a></div></div>'
    f'<div class="c3"><div class="c4"><p>{NOISE * 6}</div></div>',
    "table": f"<table><tr><td>{MENU_HTML}<td><b>Title</b><br>{ONE}<br><br>{TWO}<tr><td>{NOISE}</table>",
    "form around everything": f"<form><nav>{MENU_HTML}</nav><div class=text>{ARTICLE_HTML}</div></form>",
}


def main_text(source):
    page = Page(source)
    return page.text(page.choose())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_common_layouts(layout):
    source = f"<html><head><title>T</title><body>{LAYOUTS[layout]}"
    assert main_text(source) == f"Title\n{ONE}\n{TWO}"


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p> a \n\t<b>b</b>c&nbsp;&amp;lt; &#233;&#x1F35C; </p>", "a bc &lt; é🍜"),
        (
            '<P title="a > b">1 < 2<SCRIPT>x = "</p><p>no"</script > 3<!-- <p>no --> 4',
            "1 < 2 3 4",
        ),
        (
            "<p>a</span></div><ul><li>b<li>c <a href=x>d</a></ul>e<script>never closed",
            "a\nb\nc d\ne",
        ),
        (f"<nav>{NOISE}</nav>{MENU_HTML}", ""),
        ('<h2 id="related">R</h2><pre>x <i class="comment"># y</i></pre>', "R\nx # y"),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd"),
        ("<div>" * 20_000 + "deep" + "</i>" * 20_000, "deep"),
    ],
    ids=[
        "references",
        "not markup",
        "broken",
        "no article",
        "names about text",
        "endless",
        "deep",
    ],
)
def test_text_is_decoded_and_split_into_blocks(source, text):
    assert main_text(source) == text


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ / p td tr li div body article script h1 ! -- = ' & x".split()
            + [" "]
        )
    )
)
def test_parses_arbitrary_malformed_markup(fragments):
    assert "\n\n" not in main_text("".join(fragments))


@pytest.mark.parametrize("room", [100, 0], ids=["broadcast", "joined"])
def test_host_consensus_overrides_wrong_page_level_container(spark, monkeypatch, room):
    monkeypatch.setattr(extraction, "MAX_BROADCAST_KEYS", room)

    def make_html(node_id, article):
        return f'<div class="a node-{node_id}"><p>{article}</div><div class="b"><p>{NOISE}</div>'

    pages = [(f"https://One.example/{n}", make_html(n, ONE)) for n in range(3)]
    pages += [
        (url, make_html(9, "Short."))
        for url in ("http://one.example:80/9", "//two.example", None)
    ]
    pages += [
        ("https://one.example/other", f"<main><p>{TWO}"),
        ("https://one.example/gone", None),
    ]
    pages += [("https://one.example/blank", make_html(5, ""))]
    pages_df = with_conflicting_columns(make_pages_df(spark, pages))
    extracted_df = extract_main_text(pages_df.union(pages_df.filter("page_id = 0")))
    assert [
        (text, consensus)
        for _, _, text, _, consensus in collect_sorted_rows(extracted_df)
    ] == [
        *[(ONE, True)] * 4,
        ("Short.", True),
        *[(NOISE, False)] * 2,
        (TWO, False),
        *[("", False)] * 2,
    ]


def test_consensus_is_computed_per_host_template(spark, many_tasks):
    articles = [ONE, ONE, ONE, "Short."]
    pages = [
        (
            "https://one.example/",
            f"<div class=t{template}><p>{text}</div><div class=b><p>{NOISE}",
        )
        for template in range(60)
        for text in articles
    ]
    rows = collect_sorted_rows(extract_main_text(make_pages_df(spark, pages)))
    assert [(text, consensus) for _, _, text, _, consensus in rows] == [
        (a, True) for a in articles
    ] * 60


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(extract_main_text(make_pages_df(spark, []))) == []


def test_corpus_main_text_matches_article_element(spark, crawl):
    expected = []
    for row in brute_force.records(crawl, "pages"):
        blocks = re.split(
            "</?(?:p|br|h1)>", re.search("(?s)<article>(.*)</article>", row["html"])[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert [
        row[:4] for row in collect_sorted_rows(queries.main_texts(spark, crawl))
    ] == sorted(expected)
