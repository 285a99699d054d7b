"""Layout of small pages, and pages that are broken on purpose."""

import random

import pytest

from arclake.llm.html_layout import page_texts, visible_text

CASES = {
    "<title>t</title><p>One\n two<p>Three<br>four<br><br>five": "One two\n\nThree\nfour\n\nfive",
    "a<script>var t='</p>';</script> b<!-- c --><style>p{}</style>&amp;<span hidden>x</span>": "a b&",
    "<div style='display: none'>no<p>no</div><div>yes</div>too": "yes\ntoo",
    "<p>List:<ul><li>one<li>two<ol start=3><li>in<li>ner</ol></ul><p>end": "List:\n\n- one\n- two\n  3. in\n  4. ner\n\nend",
    "<table><tr><th>Name<th>No<tr><td>Al<td>1<tr><td>Barbara<td>22</table>after": "Name     No\nAl       1\nBarbara  22\n\nafter",
    "<table><tr><td>a<br>b<td>c<tr><td colspan=2>wide<td>d</table>": "a     c\nb\nwide     d",
    "<pre>x  y\n  z</pre>done": "x  y\n  z\n\ndone",
    "<dl><dt>k<dd>v<dt>l<dd>w</dl>": "k\nv\nl\nw",
    "<td>cell</td> text </b></table>": "cell text",
    "<h1>T</h1>x<p><b>y<p>z</b>": "T\n\nx\n\ny\n\nz",
    "<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>": "a  b\n   c\nd  e",
    "<table><tr><td colspan=2 rowspan=2>a<td>b<tr><td>c</table>": "a    b\n     c",
    "<div style='visibility:hidden'>no<p style='visibility: visible'>yes</p>no</div>": "yes",
    "<svg><title>t</title><text>one</text><text>two</text></svg>": "one\ntwo",
    "<input value=shown><input type=hidden value=x><input type=submit value='Send it'>": "shown Send it",
    "<dialog>x</dialog><dialog open>a</dialog><details>x<summary>b</summary>x<p>x</details><details open><summary>c</summary>d</details>":
        "a\nb\nc\nd",
    "<style>.no, #nor { display: none } @media print { p { display: none } } b.x{display:none}</style>"
    "<p class='a no'>x<p id=nor>x<p>a <b class=x>b</b>": "a b",
    "a<!-- <p>b</p> c": "a", "a<p class='b": "a", "1 < 2": "1 < 2",
    "": "", "<p></p>": "", "plain & simple": "plain & simple",
}


@pytest.mark.parametrize("html", CASES)
def test_layout(html):
    assert visible_text(html) == CASES[html]


def test_wide_columns_are_aligned():
    wide = " ".join(["word"] * 40)
    lines = visible_text(f"<table><tr><td>{wide}<td>x<tr><td>{'l' * 90}<td>y<tr><td>a<td>{wide}</table>").split("\n")
    assert [line.find("x") for line in lines if "x" in line] == [lines[-1].find("word")] and max(map(len, lines[:3])) <= 63
    assert " ".join(" ".join(lines).split()).count("word") == 80 and "l" * 90 + "  y" in lines


def random_page(rng, depth, shown, words):
    """Made-up nested markup; ``words`` collects what it shows."""
    parts = []
    for _ in range(rng.randrange(1, 4)):
        word = f"w{rng.randrange(10**9)}"
        parts.append(f" {word} ")
        if shown:
            words.append(word)
        if depth:
            tag = rng.choice(["div", "span", "p", "b", "section"] if depth > 1 else ["b", "span"])
            kind, inner = rng.choice([
                ("", shown), ("style='color: red'", shown), ("hidden", None), ("style='display:none'", None), ("class='off a'", None),
                ("style='visibility:hidden'", False), ("style='visibility:visible'", True)])
            unseen = []
            parts.append(f"<{tag} {kind}>{random_page(rng, depth - 1, bool(inner), unseen if inner is None or shown is None else words)}</{tag}>")
    return "".join(parts)


def test_random_pages_show_what_their_markup_says():
    rng = random.Random(14)
    for _ in range(300):
        words = []
        page = random_page(rng, 4, True, words).replace("<p", "<div").replace("</p", "</div")
        assert visible_text(f"<style>.off {{display: none}}</style>{page}").split() == words


def test_every_word_of_a_deep_page_stays():
    html = "".join(f"<div><b><table><tr><td>w{i}<ul><li>v{i}" for i in range(1500))
    words = set(visible_text(html).split())
    assert {f"w{i}" for i in range(1500)} | {f"v{i}" for i in range(1500)} <= words


def test_pages(spark):
    rows = [(1, "<p>a", "u"), (1, "<p>a", "u"), (2, None, None), (None, "b" * 500_000, "u")]
    pages = spark.createDataFrame(rows, "page_id bigint, html string, text string")
    got = sorted((r.page_id or 0, len(r.text)) for r in page_texts(pages).collect())
    assert got == [(0, 500_000), (1, 1), (1, 1), (2, 0)]
    assert page_texts(pages.limit(0)).count() == 0
