import random
import re
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from quayside.llm import queries
from quayside.llm.html_text import extract_text, render_html
from tests.helpers import sort_rows, rows

SPACING_CASES = {
    "<h1>Title</h1><p>one\n  two<p>three</p>four": "Title\n\none two\n\nthree\n\nfour",
    "<div>a</div><div><div> b </div></div>c<br>d<br><br>e<br>": "a\nb\nc\nd\n\ne",
    "un<b>broken</b> <i> and </i> apart": "unbroken and apart",
    "<p>a</p><pre>\n  x  y\r\n\n\tz</pre>b": "a\n\n  x  y\n\n\tz\n\nb",
    "<blockquote><p>a<p>b</blockquote>": "  a\n\n  b",
    "a<hr>b<span style='display:block'>c</span><div style='display: inline'>d</div>e": "a\n\nb\nc\nde",
    "&lt;&amp;&copy &#x41;&nbsp;1 < 2 &bogus;": "<&© A\xa01 < 2 &bogus;",
}
IMPLIED_TAG_CASES = {
    "<!DOCTYPE html><head><title>t</title><meta charset=utf-8>text": "text",
    "<p hidden>a<div>b</div>": "b",
    "<p><b>a<br><p>b</p>": "a\n\nb",
    "a</p>b</br>c</div></td>d": "a\n\nb\ncd",
    "<b><p>a</b>b</p>c": "ab\n\nc",
    "<h1>a<h2>b</h1>c": "a\n\nb\n\nc",
    "<dl><dt>term<dd>meaning<dt>next</dl>": "term\n  meaning\nnext",
    "<select><option>a<option hidden>b<option>c</select>": "a\nc",
    '<a title="a > b" href=x>link</a><A HREF=\'y\'>ed</A><i class="never closed': "linked",
}
VISIBILITY_CASES = {
    "<script>if (a<b) s = '</p>';</script><style>p {}</STYLE >a<!-- <p>b --><!-->c": "ac",
    "<template><p>a<table><td>b</template><noscript>b</noscript><svg><title/><text>c</text></svg>": "c",
    "<div hidden>a<p>b</div><p style='color:red; DISPLAY : none !important'>c</p>d": "d",
    "<p style='visibility:hidden'>a <b style='visibility:visible'>b</b> c</p>": "b",
    "<details><summary>a</summary>b</details><details open><summary>c</summary>d</details>": "a\nc\nd",
    "<dialog>a</dialog><p aria-hidden=true class=hidden>b<textarea><i>&lt;</textarea>": "b\n<i><",
}
LIST_CASES = {
    "<p>a<ul><li>b<li>c<ul><li>d<br>e</ul><li>f</ul>g": "a\n\n- b\n- c\n  - d\n    e\n- f\n\ng",
    "<ol start=9><li>a<li hidden>x<li>b<br>c<li value=20>d<li>e</ol>": "9. a\n10. b\n    c\n20. d\n21. e",
    "<ol reversed><li>a<ol><li>b</ol><li>c</ol>": "2. a\n   1. b\n1. c",
}
TABLE_CASES = {
    "<table><tr><th>item<th>n<tr><td>a<td>100<tr><td><td>2</table>": "item  n\na     100\n      2",
    "<table><td>a<br>bbb<td>c<tr><td>漢字<td>d</table>": "a     c\nbbb\n漢字  d",
    "<table><tr><td colspan=2>spanning<td>x<tr><td>a<td>b<td>c</table>": "spanning  x\na  b      c",
    "<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>": "a  b\n   c\nd  e",
    "<table><caption>cap</caption><tr hidden><td>x<tbody><tr><td>a</td>stray<td>b</table>": "cap\nstray\na  b",
    "<table><tr><td><table><tr><td>a<td>b<tr><td>cc<td>d</table><td>e</table>f": "a   b  e\ncc  d\n\nf",
}


@pytest.mark.parametrize(
    ("html", "text"),
    (
        SPACING_CASES | IMPLIED_TAG_CASES | VISIBILITY_CASES | LIST_CASES | TABLE_CASES
    ).items(),
)
def test_renders_expected_layout(html, text):
    assert render_html(html) == text


def test_malformed_html_does_not_drop_or_duplicate_words():
    # Fuzz the renderer with synthetic malformed markup.
    rng = random.Random(18)
    tags = "a b br caption col colgroup dd div h1 li ol option p pre table tbody td th tr ul".split()
    for _ in range(1500):
        attributes = ["", " colspan=3", " rowspan=2", " start=x", "/"]
        random_tags = (
            f"<{rng.choice(['', '', '/'])}{rng.choice(tags)}{rng.choice(attributes)}>"
            for _ in range(25)
        )
        html = "".join(f"{tag}w{index}w" for index, tag in enumerate(random_tags))
        assert sorted(map(int, re.findall(r"w(\d+)w", render_html(html)))) == list(
            range(25)
        ), html


@pytest.mark.parametrize(
    "piece",
    [
        "<div>x",
        "<ul><li>x",
        "<table><td>x",
        "<b>x",
        "<td colspan=999999999 rowspan=99999>x<tr>",
        "x&#" + "9" * 30,
    ],
)
def test_pathological_html_preserves_text_with_bounded_output_size(piece):
    text = render_html("<table>" + piece * 5000 + "&#" + "1" * 5000)
    assert text.count("x") == 5000 and len(text) < 5000 * 1100


def test_extract_text_returns_one_row_per_edge_case_page(spark):
    pages = [
        (1, None),
        (2, ""),
        (3, "<p>a"),
        (3, "<p>a"),
        (None, "\ufeffb\0"),
        (4, "<p>long" * 100_000),
    ]
    pages_df = spark.createDataFrame(pages, "page_id long, html string").withColumns(
        {"text": F.lit(0), "a.b": F.lit(1)}
    )
    expected_texts = ["", "", "a", "a", "b", "\n\n".join(["long"] * 100_000)]
    assert rows(extract_text(pages_df)) == sort_rows(
        (page_id, text, 1) for (page_id, _), text in zip(pages, expected_texts)
    )
    assert rows(extract_text(pages_df.limit(0))) == []


class VisibleTextParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.text, self.shown = "", True
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.shown = tag not in ("script", "style", "title")
        self.text += "-" * (tag == "li")

    def handle_data(self, data):
        self.text += data * self.shown


def test_sample_pages_preserve_all_visible_characters(spark, medium_dir):
    pages = rows(spark.read.parquet(f"{medium_dir}/pages.parquet"), "page_id", "html")
    actual = rows(queries.page_texts(spark, medium_dir), "page_id", "text")
    assert [(page_id, "".join(text.split())) for page_id, text in actual] == [
        (page_id, "".join(VisibleTextParser(html).text.split()))
        for page_id, html in pages
    ]
