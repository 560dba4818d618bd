"""Layout of rendered pages, and pages that are not well formed."""

import random
import time

import pytest
from pyspark.sql import functions as F

from riskloom.llm.rendering import render, rendered_text


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain  text\n here", "plain text here"), ("a&amp;b &copy; &#233;", "a&b © é"),
    ("<p>one<p>two<br>three", "one\n\ntwo\nthree"), ("<div>a</div><div>b</div>c", "a\nb\nc"),
    ("<title>no</title><p>yes<script>var t='</p>'</script><style>p{}</style><!-- no -->", "yes"),
    ("<p hidden>no</p><p style='Display: none'>no</p><div>a<span style='visibility:hidden'>no</span>b</div>", "ab"),
    ("<ul><li>a<li>b<ol start=3><li>c<li>d</ol><li>e</ul>", "- a\n- b\n\n  3. c\n  4. d\n- e"),
    ("<table><tr><th>Name<th>No<tr><td>longer name<td>1<tr><td>x<td>22</table>", "Name         No\nlonger name  1\nx            22"),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td colspan=2>w<td>z</table>", "a  b\n   c\nw     z"),
    ("<table><tr><td>a<br>b<td>c</table>", "a  c\nb"), ("<pre>\n a  b\n  c</pre>", " a  b\n  c"),
    ("<b>bo</b>ld <i>it", "bold it"), ("</p></table>x</li>", "x"), ("a<unknown>b</unknown>c", "abc"),
    ("<html><head><title>no</title><p>Text", "Text"), ("<head><meta charset=utf-8>\n<style>p{}</style>\nText<p>more", "Text\n\nmore"),
    ("<dialog>no</dialog><dialog open>yes</dialog>", "yes"), ("<ol><li>a<li value=7>b<li>c</ol>", "1. a\n7. b\n8. c"),
    ("<div style='visibility:hidden'>no<b style='visibility:visible'>yes<i>too</i></b>no</div>", "yestoo"),
    ("<p>a<svg width=1 />b<svg><text>no</text><svg/>no</svg>c", "abc"), ("<p>a<math hidden/>b", "ab"),
])
def test_layout(html, text):
    assert render(html) == text


def test_broken_and_deep_pages_lose_no_text():
    assert render("<div>" * 5000 + "deep" + "</div>" * 10 + "after").split() == ["deep", "after"]
    assert render("<ul><li>" * 3000 + "deep").split()[-1] == "deep"
    rng = random.Random(1)
    parts = ["<", ">", "<!", "<![", "]]>", "<!--", "-->", "</", "<p", "<td>", "<tr>", "<table>", "<li>", "</ul>", "&", "&#", "&#x110000;", "'", '"',
             " a=", "word", "<?", "<!doctype", "<colspan=", "\x00", "<td colspan='9999999999'>", "<td rowspan=7>", "<select><option>"]
    for _ in range(3000):
        assert isinstance(render("".join(rng.choices(parts, k=rng.randrange(25)))), str)


def test_column(spark):
    pages = spark.createDataFrame([("<p>a",), (None,), ("<p>a",)], "html string")
    assert [r[0] for r in pages.select(rendered_text(F.col("html"))).collect()] == ["a", "", "a"]


@pytest.mark.parametrize("hidden", ["<script>no</script>", "<style>no</style>", "<p hidden>no<b>no</b></p>", "<i style='display:none'><b>no<u>no</u></b></i>",
                                    "<template><div><p>no</div></template>", "<span style='visibility:hidden'>no</span>"])
def test_hidden_text_stays_hidden_at_any_depth(hidden):
    for depth in (1, 148, 149, 150, 151, 200, 5000):
        assert render("<div>" * depth + "a" + hidden + "b" + "</div>" * depth + "c").split() in (["ab", "c"], ["a", "b", "c"])


def test_size_of_a_rendered_table_is_bounded():
    long_cell = "<table><tr><td>" + "x" * 200_000 + "<td>y" + "<tr><td>a<td>b" * 2000 + "</table>"
    text = render(long_cell)
    assert text.count("x") == 200_000 and len(text) < 200_000 + 2000 * 100
    assert text.splitlines()[1] == "a" + " " * 81 + "b"
    wide = "<table><tr>" + ("<td>" + "w" * 80) * 1000 + "<tr><td colspan=1000>a<td>b" * 2000 + "</table>"
    text = render(wide)
    assert text.count("w") == 80_000 and text.count("b") == 2000 and len(text) < 2000 * 1200 + 100_000


def test_very_many_open_elements_take_linear_time():
    started = time.time()
    for page in ("<div>" * 200_000, "<p><table>" + "<span>" * 100_000 + "<div>" * 100_000, "<b>" * 100_000 + "</i>" * 100_000 + "end"):
        render(page)
    assert time.time() - started < 30
