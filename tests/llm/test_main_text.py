"""Tests for main text extraction on hand-written and held-out pages. All pages are synthetic."""

from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import prose, with_conflicting_columns
from tests.support import assert_rows, make_df
from tillwatch.llm.html_examples import generate_synthetic_pages
from tillwatch.llm.main_text import (
    WEIGHT_SIGNS,
    find_max_subarray,
    default_weights,
    extract_main_text,
    train_weights,
    with_main_text,
)

FIRST = prose(1, 40)
SECOND = prose(2, 30)
CHATTER = prose(3, 200)
MENU = "<ul>" + "<li><a href='/'>Home page</a></li>" * 6 + "</ul>"
PAGES = {
    "marked up": (
        f"<title>Site</title><script>x = '</p><p>no'</script><nav>{MENU}</nav><!-- <p>no</p> -->"
        f"<div class=ad>{CHATTER}</div><ARTICLE><header><h1>Hi</h1></header><p>{FIRST}<br><p>Be.</ARTICLE>"
        f"<section id='comments'><article><p>{CHATTER}</p></article></section><footer>&copy; us",
        f"Hi\n{FIRST}\nBe.",
    ),
    "without hints": (
        f"<div>{MENU}</div><div><p>{FIRST}</p><p>{SECOND}</p></div><div>{MENU}</div><div>By us</div>",
        f"{FIRST}\n{SECOND}",
    ),
    "furniture inside": (
        f"<div class='post'><p>{FIRST}</p><aside>{MENU}</aside><form><p>Join us</p></form><p>End</p></div>",
        f"{FIRST}\nEnd",
    ),
    "misleading wrappers": (
        f"<body class='nav-open'><form><div class='has-sidebar'><article><p>{FIRST}</p></article>",
        FIRST,
    ),
    "references and inline tags": (
        "<article><p title='a>b'> a&amp;b&nbsp;\n&#233;&#x1F689; &amp;lt; un<b>bro</b>ken 1 < 2 &lt;p&gt;",
        "a&b é🚉 &lt; unbroken 1 < 2 <p>",
    ),
    "only furniture": (f"<nav>{MENU}</nav><footer>{FIRST}</footer>", ""),
    "plain text": ("just words", "just words"),
    "a state among the names": (
        f"<article class='post comments-open'><p>{FIRST}</p></article>",
        FIRST,
    ),
    "a wrapper named for both columns": (
        f"<div class='content-sidebar-wrap'><div class=post><p>{FIRST}</p></div><div class=sidebar>{MENU}</div></div>",
        FIRST,
    ),
    "a form around the page": (
        f"<form><nav>{MENU}</nav><div class=content><p>{FIRST}</p></div></form>",
        FIRST,
    ),
    "sections named for their subjects": (
        f"<article><section id='related-work'><h2>Work</h2><p>{FIRST}</p></section><p title='a hidden gem'>Gem</p>"
        f"<div class='share-buttons'>Tell your friends</div><p hidden>No</p><p style='display: none'>No</p>"
        f"<section id='market-share'><p>{SECOND}</p></section><div class='related-posts'>{MENU}</div>"
        f"<div class='promo-carousel'>{MENU}</div><ol class='acme-comments'><li><p>{CHATTER}</p></ol></article>",
        f"Work\n{FIRST}\nGem\n{SECOND}",
    ),
    "a very long attribute": (
        f"<article><p data-x=\"{'x' * 9000}> leaked\">{FIRST}</p></article>",
        FIRST,
    ),
}


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    start, end = find_max_subarray(np.array(scores))
    bounds = itertools.combinations_with_replacement(range(len(scores) + 1), 2)
    assert sum(scores[start:end]) == max(sum(scores[a:b]) for a, b in bounds)


def test_max_subarray_returns_first_on_tie():
    assert find_max_subarray(np.array([0, 2, 0, -9, 2])) == (1, 2)


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text_from_hand_written_pages(name):
    html, expected = PAGES[name]
    assert extract_main_text(html, default_weights()) == expected


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "<a b='",
        "<!--",
        "<script>",
        "</i>",
        "<",
        "<p><b>",
        "&#99999",
        "<a b=\"'",
    ],
)
def test_malformed_html_parses_in_linear_time(piece):
    assert (
        extract_main_text(
            f"<article><p>{FIRST}</p></article>{piece * 30_000}", default_weights()
        )
        == FIRST
    )


def test_precision_and_recall_on_held_out_pages():
    assert (default_weights() * WEIGHT_SIGNS > 0).all()
    actual_words = Counter()
    expected_words = Counter()
    for html, text in generate_synthetic_pages(300, seed=1):
        actual_words.update(extract_main_text(html, default_weights()).split())
        expected_words.update(text.split())
    assert (actual_words & expected_words).total() > 0.97 * max(
        actual_words.total(), expected_words.total()
    )


def test_learns_weights_from_labelled_pages(spark):
    pages = [
        (f"<p>{prose(i, 30)}</p><ul><li>{prose(-i, 9)}</li></ul>", prose(-i, 9))
        for i in range(1, 41)
    ]
    weights = train_weights(
        make_df(spark, "html string, main_text string", *pages[1:], (None, None))
    )
    assert (
        extract_main_text(pages[0][0], weights)
        == pages[0][1]
        != extract_main_text(pages[0][0], default_weights())
    )


def test_handles_edge_case_rows_and_very_long_pages(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "<p>é🚉"),
        (2, "<p>é🚉"),
        (3, "<article>" + "<p>word</p>" * 50_000),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id long, html string", *rows), "text"
    )
    expected = [
        (None, "", 0),
        (1, "", 0),
        *[(2, "é🚉", 2)] * 2,
        (3, "\n".join(["word"] * 50_000), 249_999),
    ]
    assert_rows(with_main_text(pages_df).select("page_id", "text", "n_chars"), expected)
