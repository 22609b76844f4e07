"""Tests for HTML parsing, decoding and extraction accuracy on held-out pages. All pages are synthetic."""

import itertools

import numpy as np
import pytest

from millrace.llm.extraction.dom import Forest
from millrace.llm.extraction.extractor import (
    generate_synthetic_pages,
    decode,
    extract_main_text,
    fit_extractor,
)
from millrace.llm.extraction.layouts import compose_page
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows

TITLE = "The mill wheel turns again"
FIRST_PARAGRAPH = "After eleven years of standing still, the wheel of the old mill turned on Sunday, watched by half the village."
SECOND = "Volunteers had cleared the race, rebuilt the sluice and replaced forty paddles. It cost them two summers."
THIRD_PARAGRAPH = "Flour will be ground once a month, and sold to pay for the roof."
READER_COMMENT = "I remember the mill from my childhood, and I never thought that I would hear it again. Well done, all of you!"
MENU = '<a href="/">Home</a> <a href="/news">News</a> <a href="/sport">Sport</a>'
BODY = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND}</p>{{}}<p>{THIRD_PARAGRAPH}</p>"
# Layouts that use semantic tags, descriptive class names, opaque class names and table cells, respectively.
SITE_LAYOUTS = [
    f"""<header><h1><a href=/>Valley Post</a></h1><nav>{MENU}</nav></header><main><article>
    {BODY.format('<aside>Boots for all seasons, now at half price.</aside>')}<footer>Filed under local news</footer>
    </article><section id=comments><h2>Comments</h2><article><p>{READER_COMMENT}</p></article></section></main>
    <footer>© Valley Post</footer>""",
    f"""<div id=cookieBar><p>We use cookies to improve the site, and to count visits.</p><button>OK</button></div>
    <div class=site-menu>{MENU}</div><div class="post-body">{BODY.format('<div class=ad-slot>Try our app today.</div>')}
    </div><div class=comment-list><div class=comment-body><p>{READER_COMMENT}</p><p>{READER_COMMENT}</p></div></div>
    <div class=site-footer>All rights reserved.</div>""",
    f"""<div class=a1>{MENU}</div><div class=b2><div class=c3>{BODY.format('')}</div><div class=d4><h3>Most read</h3>
    <ul><li><a href=/1>Bridge closed for a week</a><li><a href=/2>School fair raises a record sum</a></ul></div></div>
    <div class=e5><h3>2 responses</h3><div><b>Kim</b><p>{READER_COMMENT}</p></div><div><b>Sam</b><p>Lovely news.</p></div></div>
    <div class=f6>© Valley Post. <a href=/terms>Terms</a></div>""",
    f"""<TABLE><TR><TD>{MENU}<TD>{BODY.format('')}<FORM><P>Get the news by mail, every week.<INPUT></FORM>
    <TR><TD>Last changed in May.</TABLE>""",
]


@pytest.fixture(scope="module")
def trees(spark):
    return fit_extractor(generate_synthetic_pages(spark))


def _extract_text_blocks(page: str) -> list[str]:
    return list(filter(None, Forest([page]).texts.values()))


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p> a\n\tb <b>c</b>d&nbsp;&amp;lt; &#233;&#x1F600; &lt;p&gt;",
            ["a b cd &lt; é😀 <p>"],
        ),
        (
            "<title>t</title><script>s='</p>'</script><style>p{}</style><!-- <p>c -->a<br>b",
            ["a", "b"],
        ),
        (
            '<p title="1>2">a < b<p hidden>h<div style="display: none">h<p>h</div><p>c<svg/>d',
            ["a < b", "cd"],
        ),
        (
            "<ul><li>a<ul><li>b</ul>c<li>d</ul></div>e<select><option>o</select><a href='",
            ["a", "b", "c", "d", "e"],
        ),
        ("a&#" + "9" * 5000 + ";", ["a�"]),
    ],
    ids=["inline", "raw text", "attributes", "broken", "long reference"],
)
def test_parses_text_blocks(page, blocks):
    assert _extract_text_blocks(page) == blocks


def test_decode_finds_optimal_consistent_labels():
    forest = Forest(["<div><p>a</p><div>b<p>c</p></div></div><div></div>d"])
    parent = forest.nodes.parent
    is_leaf = forest.nodes.chars > 0

    def is_consistent(labels):
        has_selected_child = np.bincount(parent[1:], labels[1:], len(parent)) > 0
        return (labels[parent] & (is_leaf | has_selected_child))[labels].all()

    candidates = list(
        filter(
            is_consistent,
            map(np.array, itertools.product([False, True], repeat=len(parent))),
        )
    )
    for log_odds in np.random.default_rng(1).normal(size=(200, len(parent))):
        assert (
            decode(forest, log_odds).tolist()
            == max(candidates, key=lambda labels: log_odds @ labels).tolist()
        )


def test_extraction_accuracy_on_held_out_pages(spark, trees):
    pages = make_df(
        spark,
        map(compose_page, range(10**6, 10**6 + 300)),
        "html string, main_text string",
    )
    actual, expected = (
        set("\n".join(texts).split("\n"))
        for texts in zip(
            *extract_main_text(pages, trees).select("text", "main_text").collect()
        )
    )
    assert sum(map(len, actual & expected)) > 0.97 * sum(map(len, actual | expected))


def test_extracts_article_from_handwritten_layouts(spark, trees):
    extracted = extract_main_text(
        make_df(spark, zip(SITE_LAYOUTS), "html string"), trees
    )
    assert [row.text.split("\n") for row in extracted.collect()] == [
        [TITLE, FIRST_PARAGRAPH, SECOND, THIRD_PARAGRAPH]
    ] * len(SITE_LAYOUTS)


def test_extraction_handles_edge_case_pages(spark, trees):
    long_page = f"<article>{f'<p>{FIRST_PARAGRAPH}' * 5000}</article>"
    nested_page = "<div>" * 3000 + f"<p>{FIRST_PARAGRAPH}<p>{SECOND}"
    expected = [
        (None, ""),
        ("", ""),
        ("<", "<"),
        (f"<nav>{MENU}</nav>", ""),
        (FIRST_PARAGRAPH, FIRST_PARAGRAPH),
        (FIRST_PARAGRAPH, FIRST_PARAGRAPH),
    ]
    expected += [
        (long_page, "\n".join([FIRST_PARAGRAPH] * 5000)),
        (nested_page, f"{FIRST_PARAGRAPH}\n{SECOND}"),
    ]
    pages = make_df(
        spark, [(html, "old") for html, _ in expected], "html string, text string"
    )
    assert_same_rows(extract_main_text(pages, trees), expected)
    assert extract_main_text(pages.limit(0), trees).count() == 0
