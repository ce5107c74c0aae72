"""HTML text extraction tests. The pages are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import split_words
from tripwatch.llm import queries, recipe
from tripwatch.llm.html_text import parse_main_text

FIRST_PARAGRAPH = (
    "The river rose through the night and by morning it had reached the old mill. " * 4
    + "End."
)
SECOND_PARAGRAPH = (
    "Farmers moved their herds to the hills while the town filled bags with sand. " * 3
    + "End."
)
ASIDE_TEXT = (
    "Somebody has a long opinion about all of this and shares it with everyone. " * 3
)
MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "World", "Sport", "Arts")
)
ARTICLE_HTML = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{SECOND_PARAGRAPH}</p>"
)
EXPECTED_TEXT = f"Flood\n\n{FIRST_PARAGRAPH}\n\nShort.\n\n{SECOND_PARAGRAPH}"

LAYOUTS = {
    "semantic": f"""<head><title>Site</title><style>p {{}}</style></head>
        <header><h1>Site</h1></header>
        <nav><ul>{MENU_HTML}</ul></nav><main><article>{ARTICLE_HTML}</article><section id="comments">
        <article><p>{ASIDE_TEXT * 9}</p></article></section></main><aside><p>{ASIDE_TEXT}</p></aside>
        <form><label>{ASIDE_TEXT}</label><input></form><footer>{ASIDE_TEXT}</footer>""",
    "named": f"""<div class="cookieNotice">{ASIDE_TEXT}</div><div class="page sidebar-left">
        <div class="text">{ARTICLE_HTML}<div class="ad">{ASIDE_TEXT}</div></div>
        <div class="sidebar"><p>{ASIDE_TEXT}</p></div></div>""",
    "unnamed": f"""<div><ul>{MENU_HTML}</ul></div><div>Buy our boots.</div><div>{ARTICLE_HTML}</div>
        <div><ul>{MENU_HTML}</ul></div><div>All rights reserved. <a href="/i">Imprint</a></div>""",
    "table": f"<table><tr><td><ul>{MENU_HTML}</ul><td>{ARTICLE_HTML}<tr><td>All rights reserved.</table>",
    "sections": f"""<ul>{MENU_HTML}</ul><article><header><h1>Flood</h1></header><section><p>{FIRST_PARAGRAPH}
        </section><section><p>Short.</section><ul>{MENU_HTML}</ul><section><p>{SECOND_PARAGRAPH}</article>""",
    "two parts": f"""<div><ul>{MENU_HTML}</ul></div><h1>Flood</h1><div><p>{FIRST_PARAGRAPH}<p>Short.</div>
        <div><ul>{MENU_HTML}</ul></div><div><p>{SECOND_PARAGRAPH}</div><div><ul>{MENU_HTML}</ul></div>""",
    "lead": f"""<div><ul>{MENU_HTML * 3}</ul></div><div><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>
        <div><p>Short.</p><p><b>{SECOND_PARAGRAPH}</b></p></div></div>""",
    "site name": f"<h1>Site</h1><article>{ARTICLE_HTML}</article><p>{ASIDE_TEXT}</p>",
    "one form": f"<form><ul>{MENU_HTML}</ul><div>{ARTICLE_HTML}</div><button>Send</button></form>",
    "hidden": f"""<script>write("<p>{ASIDE_TEXT}</p>")</script><article>{ARTICLE_HTML}<!-- {ASIDE_TEXT} -->
        <p hidden>{ASIDE_TEXT}</p><div style="display: none">{ASIDE_TEXT}</div><noscript>No</noscript>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert parse_main_text(LAYOUTS[layout]) == EXPECTED_TEXT


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("no markup", "no markup"),
        (f"<nav>{MENU_HTML}</nav><footer>{ASIDE_TEXT}</footer>", ""),
        (
            "<p> a&amp;b &lt;p&gt;\n\t&#233;&#x1F642; &amp;amp; </p>",
            "a&b <p> é🙂 &amp;",
        ),
        (
            "<p>un<b>cu</b>t<br>line <a href=x>link</a><p><b>next",
            "uncut line link\n\nnext",
        ),
        ("<div>before<p>in</p>after</div></span></div>", "before\n\nin\n\nafter"),
        ("<p>a<![odd]>b &#" + "9" * 5000 + ";", "ab \ufffd"),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        ('<div class="post tag-social has-comments"><p>kept</div>', "kept"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(10),
)
def test_parses_minimal_and_malformed_pages(page, text):
    assert parse_main_text(page) == text


def test_keeps_short_sibling_sections_of_main_content():
    page = f"""<ul>{MENU_HTML}</ul><main><h1>Flood</h1><section>{f"<p>{FIRST_PARAGRAPH}" * 5}</section>
        <section><h2>Outlook</h2><p>Short.</section><section><a href="/on">Read on</a></section>
        <section class="shop"><p>Buy our boots.</section></main>"""
    assert parse_main_text(page).split("\n\n") == [
        "Flood",
        *[FIRST_PARAGRAPH] * 5,
        "Outlook",
        "Short.",
    ]


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a href> <li> <nav> <td> <! <!-- & &# < > x y".split()
        )
    )
)
def test_arbitrary_markup_does_not_raise(fragments):
    text = parse_main_text(" ".join(fragments))
    assert text == text.strip() and "  " not in text


def test_query_extracts_each_sample_article(spark, sample_dir):
    expected = []
    for page_id, url, page in collect_sorted_rows(
        recipe.read_table(spark, sample_dir, "pages")
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", block) for block in re.split("<p>|<h1>", article)
        )
        text = "\n\n".join(
            filter(None, (" ".join(split_words(html.unescape(b))) for b in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.html_extraction(spark, sample_dir)) == expected
