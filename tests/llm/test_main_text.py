"""Test that extraction keeps the full article and removes boilerplate, using synthetic pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockloom.llm.kernels.outline import PageOutline
from stockloom.llm.queries import page_articles

FILLER = "Words that are no part of the article. " * 20
CASES = {
    "references and white space": (
        "<p> a&amp;b&nbsp;\n c&#233; &lt;p&gt; <i>d</i>e<br>f</p><p> </p><p>1 < 2",
        "a&b cé <p> de f\n\n1 < 2",
    ),
    "raw text": (
        '<title>t</title><SCRIPT>x="</p><p>no"</script><style>p{}</style>'
        '<!-- <p>no --><p title="a>b">yes',
        "yes",
    ),
    "furniture by tag": (
        f"<header>{FILLER}</header><nav>{FILLER}</nav><article><h1>T</h1><aside>{FILLER}</aside>"
        f"<p>a <a href=x>link</a></p><form><p>{FILLER}</form></article><footer>{FILLER}",
        "T\n\na link",
    ),
    "furniture by name": (
        f'<div class="cookieNotice">{FILLER}</div><div class="post has-sidebar tag-ads">a'
        f"<div class='ad-slot'>{FILLER}</div>b<p hidden>c<p style='display: none'>d</div>"
        f"<section id=comments><article><p>{FILLER}</article></section>",
        "a\n\nb",
    ),
    "a form around the page": (
        "<form><div><h1>Title</h1><p>text</div></form>",
        "Title\n\ntext",
    ),
    "an article in sections": (
        f"<div>beside</div><article><h1>T</h1><div><div><p>{FILLER}</div></div>"
        "<section>end</section></article>",
        f"T\n\n{FILLER.strip()}\n\nend",
    ),
    "unclosed items": (
        "<article><ul><li class=share>x<li>a<li>b</ul>"
        "<table><tr><td>c<td>d<tr><td>e</table></b></div>f",
        "a\n\nb\n\nc\n\nd\n\ne\n\nf",
    ),
    "only furniture": (f"<nav>{FILLER}</nav><div class=ad>{FILLER}</div>", ""),
    "a nameless menu": (
        "<div><a>1</a> | <a>2</a> | <a>3</a></div><ul><li><a>kept</ul>x",
        "kept\n\nx",
    ),
    "names that are topics": (
        "<h2 id=related-work>Related work</h2><pre><span class=comment># code</span></pre>",
        "Related work\n\n# code",
    ),
    "no markup": ("just text", "just text"),
    "deep nesting": ("<div>" * 50_000 + "x", "x"),
    "never closed": ("a" + "<p x='" * 50_001, "a"),
    "a huge reference": ("a&#" + "1" * 5000 + ";", "a\ufffd"),
}


@pytest.mark.parametrize("case", CASES)
def test_extracts_main_text_from_page(case):
    page, expected = CASES[case]
    assert PageOutline(page).text([]) == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/='\" &;#!-x",
                "<div",
                "<p>",
                "</div>",
                "<td>",
                "<a>",
                "<nav>",
                "<script",
            ]
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    outline = PageOutline("".join(fragments))
    blocks = outline.text([outline.best_path()]).split("\n\n")
    assert blocks == [" ".join(block.split()) for block in blocks]
