"""Tests for main-text extraction on hand-written pages, held-out layouts and malformed HTML."""

import html
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cardfolio.llm.pages.boosting import BoostingConfig, fit_trees, predict_log_odds
from cardfolio.llm.pages.extraction import (
    decode,
    general_extractor,
    main_text,
    extract_main_texts,
    train_extractor,
)
from cardfolio.llm.pages.layouts import made_up_page
from cardfolio.llm.queries import page_texts, read
from cardfolio.sources.tables import literal_rows
from tests.llm.support import generate_text
from tests.support import collect_sorted_rows

# All pages and reader comments here are synthetic test data.
FIRST = generate_text(1, 60)
SECOND = generate_text(2, 35)
CHATTER = generate_text(3, 150)
ARTICLE_HTML = f"<h1>The title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/a>News</a><li><a href='/b?x=>'>About us</a></ul>"
PAGES = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><h2>2 replies</h2><article><p>{CHATTER}</p></article></section></main>
        <aside><article><h3>Also</h3><p>{generate_text(4, 40)}</p></article></aside><footer>&copy; Site</footer>""",
    "named": f"""<div class="cookie-bar">{generate_text(5, 30)}<button>OK</button></div><div id="topNav">{MENU_HTML}</div>
        <div class="wrap"><div class="entry-content">{ARTICLE_HTML}</div><div class="sidebar"><p>{CHATTER}</p></div></div>
        <div class="comments"><div><p>{CHATTER}</p></div></div><div id="footer"><p>{generate_text(6, 20)}</p></div>""",
    "unnamed": f"""<div class="x1">{MENU_HTML}</div><div class="x2">{generate_text(7, 12)}</div><div class="x3">{ARTICLE_HTML}</div>
        <div class="x4"><div><b>Reader</b><p>{CHATTER}</p></div></div><div class="x5">{generate_text(8, 9)}</div>""",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{generate_text(9, 8)}<tr><td colspan=3>Imprint</table>",
    "bare": f"<nav>{MENU_HTML}</nav>{ARTICLE_HTML}<footer><p>{generate_text(9, 18)}</p></footer>",
    "in a form": f"<form><div class='menu'>{MENU_HTML}</div><div id='content'>{ARTICLE_HTML}</div><p>Imprint</p></form>",
    "interrupted": f"""<article><header><h1>The title</h1></header><p>{FIRST}<div class="ad-slot">{generate_text(10, 25)}</div>
        <p>Short.<script>document.write("<p>no</p>")</script><!-- <p>no --><aside><p>{generate_text(11, 30)}</aside>
        <p style="display: none">no<p>{SECOND}<form><p>Sign up now</p><input></form><footer>Share</footer>
        <div class="comment-list"><p>{CHATTER}</p></div></article>""",
}
MALFORMED_HTML_FRAGMENTS = [
    *"<>/'\"= x&#;!-\x00",
    "<p>",
    "</div>",
    "<div ",
    "<![",
    "<!--",
    "<script>",
    "<a>",
    "9" * 5000,
]


def extract_page_text(page):
    return extract_main_texts([page], general_extractor())[0]


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_text(layout):
    page = f"<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style></head><body>{PAGES[layout]}"
    assert extract_page_text(page) == f"The title\n{FIRST}\nShort.\n{SECOND}"


def test_splits_blocks_decodes_entities_and_normalizes_whitespace():
    page = f"""<ARTICLE><p>{FIRST}<P> a &lt;b&gt;\n\t&amp;amp; c&#233;&#x1F600;
        1 < 2 un<b>bro</b>ken <i>and</i> <a href=/>so</a>
        <ul><li>one<li>two</ul><p></p><blockquote>x<br/>y</blockquote><table><tr><td>3<td>4</table></article>"""
    assert (
        extract_page_text(page)
        == f"{FIRST}\na <b> &amp; cé😀 1 < 2 unbroken and so\none\ntwo\nx\ny\n3\n4"
    )


def test_generalizes_to_held_out_layouts():
    pages, texts = zip(*map(made_up_page, range(10_000, 10_300)))
    actual_words, expected_words = (
        set(" ".join(corpus).split())
        for corpus in (extract_main_texts(pages, general_extractor()), texts)
    )
    assert len(actual_words & expected_words) > 0.98 * max(
        len(actual_words), len(expected_words)
    )


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(MALFORMED_HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_blocks(fragments):
    assert all(
        line and line == " ".join(line.split())
        for line in extract_page_text("".join(fragments)).splitlines()
    )


def test_long_deeply_nested_pages_are_not_truncated():
    assert (
        extract_page_text(
            "<div>" * 20_000 + "<article>" + f"<p>{SECOND}" * 20_000
        ).split("\n")
        == [SECOND] * 20_000
    )


@given(
    st.lists(st.tuples(st.integers(0, 6), st.integers(-5, 5)), min_size=1, max_size=7)
)
@settings(deadline=None, derandomize=True, database=None)
def test_decode_finds_highest_scoring_selection_without_orphan_nodes(nodes):
    parents = [raw_parent % max(node, 1) for node, (raw_parent, _) in enumerate(nodes)]
    log_odds = [score for _, score in nodes]
    masks = itertools.product([False, True], repeat=len(nodes))
    valid_masks = [
        mask
        for mask in masks
        if all(mask[node] <= mask[parent] for node, parent in enumerate(parents))
    ]
    mask = tuple(decode(parents, log_odds))
    assert mask in valid_masks and np.dot(mask, log_odds) == max(
        np.dot(valid_masks, log_odds)
    )


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).integers(10, size=(4, 6000)).astype(np.float32)
    labels = (features[0] > 2) ^ (features[1] > 6)
    trees = fit_trees(
        features[:, :4000], labels[:4000], BoostingConfig(trees=10, depth=3)
    )
    assert ((predict_log_odds(trees, features[:, 4000:]) > 0) == labels[4000:]).all()


def test_extractor_learns_site_specific_labels_and_handles_edge_cases(spark):
    def make_labeled_page(seed):
        return (
            f"<article><p>{generate_text(seed, 30)}</article><footer>{generate_text(-seed - 0.5, 9)}</footer>",
            generate_text(-seed - 0.5, 9),
        )

    schema = "html string, text string"
    trees = train_extractor(
        literal_rows(spark, schema, [*map(make_labeled_page, range(60)), (None, "x")]),
        max_pages=40,
    )
    pages_df = literal_rows(
        spark,
        schema,
        [
            make_labeled_page(99),
            make_labeled_page(99),
            (None, ""),
            ("", ""),
            ("<p> </p>", ""),
        ],
    )
    assert collect_sorted_rows(
        pages_df.select(main_text(col("html"), trees))
    ) == collect_sorted_rows(pages_df, "text")
    assert pages_df.limit(0).select(main_text(col("html"), trees)).isEmpty()


def test_query_returns_article_text_for_each_page(spark, large):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*?)(</article>|$)", page, re.DOTALL)[
            1
        ].replace("<b>", "")
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("</?(?:p|h1|br)>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    expected = [
        (page_id, url, text := extract_article_text(page), len(text))
        for page_id, url, page in collect_sorted_rows(read(spark, large, "pages"))
    ]
    assert collect_sorted_rows(page_texts(spark, large)) == expected
