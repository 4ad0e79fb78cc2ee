"""Tests for HTML text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import itertools
import re

import numpy as np
import pytest

from clickhub.llm.dom import DomForest
from clickhub.llm.html_extraction import (
    decode,
    extract_main_text,
    predict_main_texts,
    train_extractor,
)
from clickhub.llm.page_examples import generate_pages
from clickhub.llm.queries import page_main_texts
from tests.llm import corpora
from tests.llm.corpora import values_sorted_by_id
from tests.support import values

ARTICLE_PARAGRAPH = (
    "The ferry left at dawn, and the harbour was quiet again by noon. " * 3
)
COMMENT_TEXT = (
    "I took that ferry last year, and I must say that the coffee was dreadful. " * 3
)
ARTICLE_HTML = f"<h1>Tides &amp; times</h1><p>{ARTICLE_PARAGRAPH}<p>It <b>re</b>turned<br>at\n dusk&#33;</p><p>{ARTICLE_PARAGRAPH}</p>"
EXPECTED_TEXT = f"Tides & times\n{ARTICLE_PARAGRAPH.strip()}\nIt returned at dusk!\n{ARTICLE_PARAGRAPH.strip()}"
NAV_LINKS_HTML = (
    '<a href="/">Home</a> | <a href="/news">News</a> | <a href="/shop">Shop</a>'
)
COMMENT_HTML = f"<div><span>ann</span><p>{COMMENT_TEXT}</p></div>"
PAGE_LAYOUTS = [
    f"<header><h1>Coast News</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section id='comments'><article><p>{COMMENT_TEXT}</p></article></section></main>"
    f"<aside><p>{COMMENT_TEXT}</p></aside><footer>&copy; Coast News</footer>",
    f"<div id='menu'>{NAV_LINKS_HTML}</div><div class='cookie-banner'>{COMMENT_TEXT}</div><div class='post'>{ARTICLE_HTML}"
    f"<div class='ad'>Buy a boat today.</div></div><div class='comments'><p>{COMMENT_TEXT * 9}</p></div>",
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}</table><div class='footer'><p>{COMMENT_TEXT}</p></div>",
    f"<div class='x1'>{NAV_LINKS_HTML}</div><div class='x2'>{ARTICLE_HTML}</div>"
    "<div class='x3'>All rights reserved.</div>",
    f"<article>{ARTICLE_HTML}<form><p>Get our letter.</p><input></form><p hidden>{COMMENT_TEXT}</p>"
    f"<aside>{COMMENT_TEXT}</aside>"
    f"<div class='comment-list'><div class='comment'>{COMMENT_TEXT}</div></div></article>",
    f"<title>Coast</title><style>p {{}}</style><script>'</p><p>no'</script><!-- <p>no -->{ARTICLE_HTML}",
    f"<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div><h3>3 thoughts</h3>"
    f"{COMMENT_HTML * 3}</div></div>",
    f"<main>{ARTICLE_HTML}<section class='comments'><h2>Comments</h2><p>{COMMENT_TEXT * 8}</p></section></main>",
    f"<div>We use cookies.</div><article class='post tag-news comments-open'>{ARTICLE_HTML}</article>",
]


@pytest.fixture(scope="module")
def model():
    return train_extractor()


@pytest.mark.parametrize("layout", range(len(PAGE_LAYOUTS)))
def test_extracts_article_from_handwritten_layouts(model, layout):
    assert predict_main_texts([PAGE_LAYOUTS[layout]], model) == [EXPECTED_TEXT]


def test_generalizes_to_held_out_pages(model):
    pages, expected_blocks = zip(*generate_pages(300, seed=1))
    pairs = [
        (set(text.split("\n")), set(blocks))
        for text, blocks in zip(predict_main_texts(pages, model), expected_blocks)
    ]
    assert sum(len(predicted & expected) for predicted, expected in pairs) > 0.96 * sum(
        len(predicted | expected) for predicted, expected in pairs
    )


def test_decode_finds_highest_scoring_consistent_labeling():
    forest = DomForest(["<div><p>a<p>b</div><div>c<div><p>d</div></div>"])
    labelings = np.array(
        list(itertools.product([False, True], repeat=len(forest.parents)))
    )
    consistent = labelings[(labelings <= labelings[:, forest.parents]).all(axis=1)]
    for logits in np.random.default_rng(0).normal(size=(50, len(forest.parents))):
        assert (
            decode(forest, logits).tolist()
            == consistent[(consistent @ logits).argmax()].tolist()
        )


def test_extracts_articles_from_sample_pages(sample):
    expected = []
    for row in corpora.read_table_rows(sample.path, "pages"):
        article = re.search("(?s)<article>(.*)</article>", row["html"])[1].replace(
            "<br>", " "
        )
        blocks = (
            html.unescape(re.sub("<.*?>", "", x)).split()
            for x in re.split("</?(?:p|h1)>", article)
        )
        expected.append("\n".join(" ".join(words) for words in blocks if words))
    actual = values_sorted_by_id(
        page_main_texts(sample.spark, sample.path),
        "text",
        "n_chars",
        id_column="page_id",
    )
    assert actual == [(text, len(text)) for text in expected]


def test_handles_malformed_html(model):
    pages = [
        "<",
        "</p></div>",
        "<![if x]><a",
        "&#0;&#x110000;&#" + "9" * 5000,
        "<div>" * 5000 + "x",
    ]
    assert len(predict_main_texts(pages, model)) == len(pages)


def test_handles_edge_cases_conflicting_columns_and_empty_input(spark, model):
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article>{f'<p>{ARTICLE_PARAGRAPH}' * 5000}</article>"
    rows = [
        (1, None),
        (2, ""),
        (3, PAGE_LAYOUTS[0]),
        (3, PAGE_LAYOUTS[0]),
        (None, long_page),
    ]
    pages = corpora.with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string"), "text"
    )
    assert values(extract_main_text(pages, model), "page_id", "text") == [
        (None, "\n".join([ARTICLE_PARAGRAPH.strip()] * 5000)),
        (1, ""),
        (2, ""),
        (3, EXPECTED_TEXT),
        (3, EXPECTED_TEXT),
    ]
    assert extract_main_text(pages.where("page_id < 0"), model).collect() == []
