"""Tests for layout-preserving HTML text extraction. All markup, including malformed HTML, is synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgeline.llm import queries
from lodgeline.llm.html_text import extract_text, render_page
from lodgeline.sources.tables import create_small_dataframe
from tests.llm.building import (
    assert_conflicting_columns_unchanged,
    with_conflicting_columns,
)

LAYOUT_CASES = {
    "<h1>Title</h1><p>one\n  <b>two</b><i> three </i> four<p>five<br>six": "Title\n\none two three four\n\nfive\nsix",
    "<div>a<div>b</div></div><div></div>c<hr>d</p>e": "a\nb\nc\n\nd\n\ne",
    "<ul><li>a<ol start=9><li>b<li>c<br>d<li value=3>e</ol><li>f</ul>": "- a\n  9. b\n  10. c\n      d\n  3. e\n- f",
    "<ol reversed><li>a<li hidden>x<li>b</ol>": "2. a\n1. b",
    "<dl><dt>term<dd>meaning<dt>next</dl>": "term\n    meaning\nnext",
    "said<blockquote><p>a<p>b</blockquote>": "said\n\n    a\n\n    b",
    "<pre>\n  if a:\n    <b>b</b>\n</pre>after": "  if a:\n    b\n\nafter",
    "<table><tr><th>Name<th>Age<tr><td>Alexandra<td>7<tr><td><td>12</table>": (
        "Name       Age\nAlexandra  7\n           12"
    ),
    "<table><td colspan=2>wide cell<td>c<tr><td rowspan=2>a<td>b<td>c<tr><td>d<br>e<td>f": (
        "wide cell  c\na  b       c\n   d       f\n   e"
    ),
    "<table><caption>Cap<tfoot><td>end<tbody><td>中文<td>x<tr><td>ab<td>y</table>": "Cap\n中文  x\nab    y\nend",
    "<table>stray<tr><td>a<table><td>b<td>c</table><td>d</table>": "stray\n\na     d\n\nb  c",
    "<head><title>t</title><script>'</p>'</script>shown<!-- no --><template><p>no</template>": "shown",
    "<p hidden>no<p style='DISPLAY: none !important'>no<p>yes": "yes",
    "<style>.ad, #top {display:none}</style><p class='x ad'>no<p id=top>no<p>yes": "yes",
    "<style>@media print {p {display:none}} /* p {display:none} */</style><p>yes": "yes",
    "<div style='visibility:hidden'>no <b style='visibility:visible'>yes</b></div>": "yes",
    "<details><summary>more</summary>no</details><details open>yes</details><dialog>no</dialog>": "more\nyes",
    "<b><p>one</b> two</p><svg><title/><text>three</text></svg>": "one two\n\nthree",
    "1 < 2 &amp;&nbsp;&copy; &#x41; <a title='a>b' href=x>link</a> &am <a href=\"cut": "1 < 2 & © A link &am",
    "kept<!-- never closed <p>no": "kept",
}


@pytest.mark.parametrize("markup", LAYOUT_CASES)
def test_renders_expected_layout(markup):
    assert render_page(markup) == LAYOUT_CASES[markup]


TAGS = "p div b a ul ol li dl dd table caption tbody tr td th pre h1 h2 br blockquote select option svg body".split()
HTML_FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "", "/")] + [
    "<td rowspan=2 colspan=2>"
]


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    markup = "".join(f"{tag} w{index} " for index, tag in enumerate(tags))
    assert sorted(re.findall(r"w\d+", render_page(markup))) == sorted(
        f"w{index}" for index in range(len(tags))
    )


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<p>", "< ", "&#" + "1" * 50]
)
def test_renders_long_and_deeply_nested_pages(opening):
    assert render_page(f"{opening}x " * 3000).count("x") == 3000


def test_extract_text_handles_null_empty_and_duplicate_pages(spark):
    rows = [
        (1, None, "old"),
        (2, "", "old"),
        (3, "<p>twice", "old"),
        (3, "<p>twice", "old"),
    ]
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id bigint, html string, text string")
    )
    result = sorted(extract_text(pages_df).collect())
    assert [row.text for row in result] == ["", "", "twice", "twice"]
    assert_conflicting_columns_unchanged(result)


def test_preserves_visible_characters_in_sample_pages(spark, sample_dir):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet").drop("url")
    for row in (
        queries.page_texts(spark, sample_dir).join(pages_df, "page_id").collect()
    ):
        visible_text = html.unescape(
            re.sub(r"<head>.*</head>|<[/!a-z][^>]*>?", "", row.html, flags=re.DOTALL)
        )
        assert re.sub(r"[\s-]", "", row.text) == re.sub(r"[\s-]", "", visible_text)
