"""Test main-text extraction on synthetic pages with various layouts and on the sample pages."""

import html
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import assert_rows_equal
from tests.support import read_input_rows, get_physical_plan, values
from zonemetrics.llm import queries
from zonemetrics.llm.html_blocks import split_blocks
from zonemetrics.llm.html_extraction import extract_main_text

MAIN_PARAGRAPH = "The river rose in the night, and by the morning most of the lower town was standing in a foot of brown water."
SECOND_PARAGRAPH = "It is not known when the bridge will open again, but the council has said that it is a matter of a few weeks."
COOKIE_NOTICE = "We use cookies to give you the best of our site, and by staying on it you agree to all of the terms of use."
NAV_LINKS = '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>'
NON_ENGLISH_TEXT = (
    "Joki nousi yöllä, ja aamulla suurin osa alakaupungista seisoi ruskeassa vedessä."
)

PAGES = {
    "marked": (
        f"<title>T</title><header><h1>Site</h1></header><nav>{NAV_LINKS}</nav><div class='cookieBar'>{COOKIE_NOTICE}</div>"
        f"<article><header><h1>Flood</h1><p>By someone</p></header><p>{MAIN_PARAGRAPH}<div class='ad-slot'>{COOKIE_NOTICE}</div>"
        f"<p>Short.</p><aside>{COOKIE_NOTICE}</aside><p>{SECOND_PARAGRAPH}<p>End.{NAV_LINKS}"
        f"<section id=comments><article><p>{COOKIE_NOTICE}</article></section></article>"
        f"<div>{COOKIE_NOTICE}</div><form><p>{COOKIE_NOTICE}</p></form><footer>{COOKIE_NOTICE}",
        ["Flood", MAIN_PARAGRAPH, "Short.", SECOND_PARAGRAPH, "End."],
    ),
    "unmarked": (
        f"<div>Welcome</div>{NAV_LINKS}<div><h2>Flood</h2></div><div><p>First.</p><p>{MAIN_PARAGRAPH}</p><div>Between.</div>"
        f"<p>{SECOND_PARAGRAPH}</p><ul><li>Last.</ul></div><div>Buy now</div>{NAV_LINKS}<div>&copy; 2020</div>",
        ["Flood", "First.", MAIN_PARAGRAPH, "Between.", SECOND_PARAGRAPH, "Last."],
    ),
    "table": (
        f"<table><tr><td>{NAV_LINKS}<td>{MAIN_PARAGRAPH}<br><br>One<br>line.<td>{NAV_LINKS}</table>",
        [MAIN_PARAGRAPH, "One line."],
    ),
    "between links": (
        f"<main><p>{MAIN_PARAGRAPH}</p>{NAV_LINKS}<p>See also</p>{NAV_LINKS}</main>",
        [MAIN_PARAGRAPH],
    ),
    "inline": (
        "<ARTICLE><P> a&amp;b\n\t<B>c</B>d &lt;p&gt; &#233;&#x1F600;&nbsp;&amp;lt; <a href=x>e</a><!-- <p>no -->"
        '<script>var t="</p>";</script><style>p{}</style><span hidden>no</span> f</ARTICLE>',
        ["a&b cd <p> é😀 &lt; e f"],
    ),
    "wrapped": (
        f"<body class=sidebar><form><div class=has-sidebar><article class=tag-social>{MAIN_PARAGRAPH}",
        [MAIN_PARAGRAPH],
    ),
    "no stop words": (
        f"{NAV_LINKS}<div><p>{NON_ENGLISH_TEXT}<p>Loppu.</div><div>Yhteys</div>",
        [NON_ENGLISH_TEXT, "Loppu."],
    ),
    "only furniture": (
        f"<nav>{NAV_LINKS}</nav><article></article><footer>{COOKIE_NOTICE}</footer>",
        [],
    ),
    "deep and long": (
        "<div>" * 5000 + f"<p>{MAIN_PARAGRAPH}</p><p>x</p>" * 10_000,
        [MAIN_PARAGRAPH, "x"] * 10_000,
    ),
    "cut off in a tag": (f"<p>{MAIN_PARAGRAPH}" + "<a " * 100_000, [MAIN_PARAGRAPH]),
    "cut off in a comment": (
        f"<p title='a>b'>{MAIN_PARAGRAPH}" + "<!--" * 100_000,
        [MAIN_PARAGRAPH],
    ),
    "bare signs": (
        f"<article>1 < 2 & 3 > 2 &#{'9' * 5000}; &amp",
        ["1 < 2 & 3 > 2 \N{REPLACEMENT CHARACTER} &"],
    ),
    "empty": ("", []),
    "null": (None, []),
}


def test_extracts_main_text_from_each_layout(spark):
    rows = [
        (None, name, page, "extra", "extra") for name, (page, _) in PAGES.items()
    ] + [(1, None, MAIN_PARAGRAPH, "", "")] * 2
    pages_df = spark.createDataFrame(
        rows, "page_id BIGINT, url STRING, html STRING, text STRING, blocks STRING"
    )
    actual = values(extract_main_text(pages_df), "url", "text", "n_chars")
    assert len(actual) == len(rows) and all(
        len(text) == n_chars for _, text, n_chars in actual
    )
    text_by_url = {url: text for url, text, _ in actual}
    assert text_by_url[None] == MAIN_PARAGRAPH
    for name, (_, expected_blocks) in PAGES.items():
        assert text_by_url[name] == "\n".join(expected_blocks), name


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <![ <!-- --> <p> </p> <div <br> <svg> &# &amp x = ' <script> \0".split(
                " "
            )
        )
    )
)
def test_malformed_html_yields_trimmed_nonempty_blocks(fragments):
    assert all(
        block.text and block.text == block.text.strip()
        for block in split_blocks("".join(fragments))
    )


def test_query_extracts_articles_without_shuffle(spark, sample_dir):
    def extract_article(page):
        paragraphs = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<b>|<br>", "", paragraph)).split())
            for paragraph in paragraphs
        )
        return "\n".join(filter(None, blocks))

    extracted_df = queries.html_extraction(spark, sample_dir)
    expected = [
        (page["page_id"], page["url"], extract_article(page["html"]))
        for page in read_input_rows(sample_dir, "pages")
    ]
    assert_rows_equal(extracted_df.drop("n_chars"), expected)
    assert "Exchange" not in get_physical_plan(extracted_df)
