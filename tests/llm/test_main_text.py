"""Tests for main text extraction from web pages, using synthetic pages and hosts."""

import html
import re

import pytest

from reelstats.llm import queries
from reelstats.llm.html_blocks import extract_article_blocks, read_page
from reelstats.llm.site_templates import extract_main_text
from tests.helpers import make_df, rows
from tests.llm.texts import collect_by_id, random_text, with_clashing_columns

ARTICLE_TEXT = random_text(40, seed=1)

BLOCK_EXTRACTION_CASES = {
    "references and white space": (
        "<p> a&amp;b\n\t&#233;&#x20AC; &lt;p&gt;</p>",
        ["a&b é€ <p>"],
    ),
    "inline markup": ("<p>un<b>bro</b>ken <i>and</i><br>on</p>", ["unbroken and on"]),
    "missing end tags": (
        "<p><b>a<br><p>b<ul><li>c<li>d</ul>e",
        ["a", "b", "c", "d", "e"],
    ),
    "misnested end tag": ("<b><p>a</b>b</p></div>", ["ab"]),
    "scripts and comments": (
        '<script>"</p>x"</SCRIPT><p>a<!-- <p>y -->b<style>z</style>',
        ["ab"],
    ),
    "signs that are no tags": ('<p title="a>b">1 < 2 > 0 <3', ["1 < 2 > 0 <3"]),
    "cut off in a tag": ('<p>a</p><a href="x', ["a"]),
    "hidden things": (
        '<p>a<i hidden>x</i><button>y</button>b<p style="display: none">z',
        ["ab"],
    ),
    "tables": ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
    "page furniture": (
        '<header><h1>Site</h1></header><nav>m</nav><div id="cookieBar">c</div><div class="top ad">'
        "x</div><p>text</p><aside>s</aside><form>f</form><div role=contentinfo>i</div>",
        ["text"],
    ),
    "names that only resemble furniture": (
        '<div class="lead shadow"><h2 id="comments">a</h2></div><div class="tag-social">b</div>',
        ["a", "b"],
    ),
    "an article among other things": (
        f"<div>stray</div><article><header><h1>Title</h1><p>by me</p></header><p>{ARTICLE_TEXT}</p>"
        '<div class="share">s</div><p><a href=x>source</a></p><section id="comments">'
        f"<article>{ARTICLE_TEXT * 3}</article></section></article>",
        ["Title", ARTICLE_TEXT, "source"],
    ),
    "a form around everything": (
        f"<form><h1>Title</h1><p>{ARTICLE_TEXT}</p></form>",
        ["Title", ARTICLE_TEXT],
    ),
    "a layout class around everything": (
        f'<div class="sidebar-layout"><main>{ARTICLE_TEXT}</main><div class="sidebar">s</div></div>',
        [ARTICLE_TEXT],
    ),
    "an unnamed menu": (
        f"<div><a href=/>Home</a> | <a href=/n>News</a></div><p>{ARTICLE_TEXT}",
        [ARTICLE_TEXT],
    ),
    "a headline above the content": (
        f'<h1>Title</h1><div class="post-body">{ARTICLE_TEXT}</div><div>small print</div>',
        ["Title", ARTICLE_TEXT],
    ),
    "unnamed comments and teasers": (
        f'<div class=k1>teaser</div><div class="c7ad3f"><h1>Title</h1><p>{ARTICLE_TEXT}<ul><li>a</div>'
        + f'<div class="k3"><b>reader</b><p>{ARTICLE_TEXT} and more</div>' * 5,
        ["Title", ARTICLE_TEXT, "a"],
    ),
    "an unnamed article in parts": (
        f'<p>notice<h1>Title</h1><div class="k1">a</div><div class="k1">{ARTICLE_TEXT}</div>'
        '<div class="k1">b</div><div class="k2">small print</div>',
        ["Title", "a", ARTICLE_TEXT, "b"],
    ),
    "two line breaks": ("<div>a<br> <br>b<br>c<br>d</div>", ["a", "b c d"]),
    "a comment in code": ('<pre>a <span class="comment"># b</span></pre>', ["a # b"]),
    "articles that are comments": (
        f'<article class="comments-open"><h1>Title</h1>a<article>{ARTICLE_TEXT}</article></article>'
        f"<article>{ARTICLE_TEXT}</article>",
        ["Title", "a"],
    ),
    "a table layout": (
        f"<table><tr><td class=l>links<td><h1>Title</h1>{ARTICLE_TEXT}<br>end<td class=r>offers</table>",
        ["Title", f"{ARTICLE_TEXT} end"],
    ),
    "an anchor that is never closed": (
        f"<a name=top><p>{ARTICLE_TEXT}",
        [ARTICLE_TEXT],
    ),
    "an overlong reference": ("<p>&#" + "9" * 5000 + ";", ["�"]),
    "deep nesting": ("<div><b>" * 50_000 + "a" + "</i>" * 50_000, ["a"]),
    "many open brackets": ("<p>a</p>" + "<x " * 100_000, ["a"]),
    "plain text": ("just text", ["just text"]),
    "nothing": ("", []),
}


def pages(spark, records):
    return with_clashing_columns(
        make_df(spark, records, "page_id long, url string, html string")
    )


def make_non_semantic_page(site, *paragraphs):
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<div><h1>{site}</h1><div>Our motto</div></div><div>{body}</div>All about {site}"


@pytest.mark.parametrize("case", BLOCK_EXTRACTION_CASES)
def test_extracts_blocks_from_single_page(case):
    markup, expected_blocks = BLOCK_EXTRACTION_CASES[case]
    assert extract_article_blocks(read_page(markup), template=()) == (
        expected_blocks,
        0,
    )


def test_sample_matches_article_element_text(spark, sample_landing):
    result = collect_by_id(queries.main_text(spark, sample_landing))
    for page_id, url, markup in rows(
        queries.read_corpus_table(spark, sample_landing, "pages")
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        assert list(result[page_id].values())[:4] == [page_id, url, text, len(text)]


def test_removes_only_subtrees_frequent_within_host(spark, either_join):
    articles = [
        [random_text(20, page_id), *["A common quote"] * (page_id < 4)]
        for page_id in range(10)
    ]
    records = [
        (
            page_id,
            f"https://u@A.example:{page_id}/x",
            make_non_semantic_page("A", *article),
        )
        for page_id, article in enumerate(articles)
    ]
    records += [(10, "http://b.example/", make_non_semantic_page("A", ARTICLE_TEXT))]
    records += [
        (page_id, None, make_non_semantic_page("A", str(page_id)))
        for page_id in range(11, 15)
    ]
    result = collect_by_id(extract_main_text(pages(spark, records)))
    assert [result[page_id]["text"] for page_id in range(10)] == [
        "\n\n".join(article) for article in articles
    ]
    assert [row["template_blocks"] for _, row in sorted(result.items())] == [3] * 10 + [
        0
    ] * 5


def test_removes_boilerplate_from_article_element_but_keeps_headings(spark):
    markup = (
        "<article><h1>{0}</h1><h2>Ingredients</h2><p>{0}</p><p>Follow us!</p></article>"
    )
    records = [
        (page_id, "http://a.example/", markup.format(page_id)) for page_id in range(6)
    ]
    assert rows(extract_main_text(pages(spark, records)), "text") == [
        (f"{page_id}\n\nIngredients\n\n{page_id}",) for page_id in range(6)
    ]


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    records = [
        (page_id, "http://a.example/", make_non_semantic_page("A", max(page_id, 20)))
        for page_id in range(24)
    ]
    result = rows(extract_main_text(pages(spark, records)), "page_id", "text")
    assert result == [(page_id, str(max(page_id, 20))) for page_id in range(24)]


def test_handles_edge_case_rows(spark):
    paragraphs = [f"line {i}" for i in range(60_000)]
    records = [
        (1, None, None),
        (2, "?", ""),
        (3, "u", "<p>😀"),
        (3, "u", "<p>😀"),
        (None, "u", "x"),
    ]
    records.append((4, "http://a.example", "<p>" + "<p>".join(paragraphs)))
    assert rows(
        extract_main_text(pages(spark, records)), "page_id", "url", "text", "n_chars"
    ) == [
        (1, None, "", 0),
        (2, "?", "", 0),
        (3, "u", "😀", 1),
        (4, "http://a.example", "\n\n".join(paragraphs), len("\n\n".join(paragraphs))),
    ]
    assert rows(extract_main_text(pages(spark, []))) == []
