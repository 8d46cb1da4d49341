"""Main text of web pages: exact messages, accuracy on layouts that were not trained on, and broken pages. All pages are made up."""

import itertools

import numpy as np
import pytest

from fleet_spark.llm import page_text
from fleet_spark.llm.labelled_pages import labelled_pages


@pytest.fixture(scope="module")
def model():
    return page_text.fit(labelled_pages(500))


def text_of(model, html):
    return model.texts([page_text.Page(html)])[0]


def test_messages_give_the_exact_probabilities():
    pages = [page_text.Page(h) for h in ("<div><p>a</p><ul><li>b<li>c</ul></div><p>d", "<p>x")]
    trees = page_text.forest(pages, {"<p": 0, "<li": 1})
    rng = np.random.default_rng(1)
    weights, ties = rng.normal(size=trees.looks.shape[1]), rng.normal(size=(2, 2))
    got, pairs = page_text.marginals(trees, weights, ties)
    score, n = trees.looks @ weights, len(trees.parent)
    total, single, double = 0.0, np.zeros(n), np.zeros((n, 2, 2))
    for states in itertools.product((0, 1), repeat=n):
        chance = np.exp(sum(s * v for s, v in zip(states, score)) + sum(ties[states[p], s] for p, s in zip(trees.parent, states) if p >= 0))
        total += chance
        single += chance * np.array(states)
        for i, p in enumerate(trees.parent):
            if p >= 0:
                double[i, states[p], states[i]] += chance
    assert got == pytest.approx(single / total) and pairs == pytest.approx(double / total)


def test_most_text_of_unseen_pages_is_judged_right(model):
    pages = [page_text.Page(h) for h in labelled_pages(200, seed=77)]
    chance, _ = page_text.marginals(page_text.forest(pages, model.names), model.weights, model.ties)
    elements = [e for p in pages for e in p.elements]
    size = np.array([e.size for e in elements])
    right = (chance > 0.5) == np.array([e.labelled for e in elements])
    assert size[right].sum() > 0.97 * size.sum()


def test_an_article_without_its_surroundings(model):
    page = """<!DOCTYPE html><html><head><title>T</title><script>if (a < b) "</p><p>no";</script><style>p{}</style></head><body>
    <nav><ul><li><a href="/">Home</a></li><li><a>News</a></li></ul></nav><div class="ad">Buy now, it is cheap.</div>
    <article><h1>A &amp; B</h1><p><b>First <i>long</i>er text,<br>with   a break.<p>Second&#33; 1 < 2<form class="signup"><label>Mail</label></form>
    </article><div class="comments"><div class="comment"><p>I like it, thanks.</p></div></div><footer>&copy; us</footer></body></html>"""
    assert text_of(model, page) == "A & B\n\nFirst longer text, with a break.\n\nSecond! 1 < 2"


def test_broken_and_odd_pages(spark, model):
    long = "word " * 200_000
    deep = "<div>" * 3000 + "<p>deep"
    pages = [None, "", "<", "<p", "<!-- never closed", "<html><head><title>x<body><article><p>Shown, as it should.", f"<article><p>{long}</article>", deep, "<script>x"]
    df = spark.createDataFrame([(i, h, "old", 1) for i, h in enumerate([*pages, pages[5]])], "page_id long, html string, text string, row int")
    got = page_text.extracted(df, model)
    assert got.columns == ["page_id", "row", "text"]
    texts = {r.page_id: r.text for r in got.collect()}
    assert [texts[i] for i in (0, 1, 4, 8)] == [""] * 4 and all(t is not None for t in texts.values())
    assert texts[5] == texts[9] and texts[6] == long.strip()
    assert page_text.extracted(df.limit(0), model).count() == 0
