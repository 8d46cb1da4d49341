"""Labelled web pages for training: layouts as they are common on the web, filled with random text.

An element with the attribute ``data-main`` belongs to the main text; every other element does not. In a layout,
``S`` stands for sentences, ``s`` for a few words, ``L`` for a list of links and ``P`` for the paragraphs of an article.
"""

from __future__ import annotations

import random
import re

HEADS = """
<nav><ul>L</ul></nav>
<header><a>s</a><nav><ul>L</ul></nav></header>
<header class="site-header" id="masthead"><div class="logo">s</div><div class="menu">L</div></header>
<div id="header"><div class="branding">s</div><ul class="navigation main-menu">L</ul></div>
<div class="top-bar"><p>s</p></div><div class="navbar" role="navigation"><ul>L</ul></div>
<div class="breadcrumbs breadcrumb"><ul>L</ul></div>
<div class="cookie-notice consent" id="cookie-banner"><p>S</p><button>s</button></div>
<div class="notice alert message"><p>S</p></div>
<div class="popup modal overlay"><p>S</p><form class="login"><label>s</label><input><button>s</button></form></div>
"""

BODIES = """
<article data-main><h1 data-main>s</h1>P</article>
<article data-main><h1 data-main>S</h1>P</article>
<article data-main>P</article>
<article data-main><h1 data-main>s</h1>P<div class="ad">S</div>P</article>
<article class="post entry" data-main><h2 class="title" data-main>s</h2><div class="entry-content" data-main>P</div><div class="share social">L</div></article>
<main data-main><h1 data-main>s</h1><section data-main><h2 data-main>s</h2>P</section><section data-main>P</section></main>
<main data-main><article data-main>P<aside class="related"><h3>s</h3><ul>L</ul></aside>P</article></main>
<div id="content" class="main-content" data-main><h1 data-main>s</h1>P<ul data-main><li data-main>S</li><li data-main>S</li></ul>P</div>
<div class="wrapper container" data-main><div class="article-body story text" data-main><h1 data-main>s</h1>P<blockquote data-main><p data-main>S</p></blockquote>P</div></div>
<div class="post-body" data-main>P<table data-main><tr data-main><td data-main>s</td><td data-main>s</td></tr></table><pre data-main>s</pre>P<figure data-main><figcaption data-main>s</figcaption></figure></div>
<div data-main><h1 data-main>s</h1><div data-main>S</div><div data-main>S</div><div data-main>S</div></div>
<div data-main>P</div>
<div class="story" data-main><h1 data-main>s</h1><div class="byline author meta date">s</div><div class="story-body" data-main>P<div class="advert">S</div>P</div></div>
<div class="article news" data-main><h1 data-main>s</h1><p class="lead intro summary" data-main>S</p>P<div class="tags categories">L</div></div>
<article class="post" data-main><header class="entry-header" data-main><h1 class="entry-title" data-main>s</h1></header><div class="entry-content" data-main>P</div><footer class="entry-footer">L</footer></article>
<section data-main><h1 data-main>s</h1>P<form class="newsletter signup subscribe"><p>S</p><label>s</label><input><button>s</button></form>P</section>
<table class="layout" data-main><tr data-main><td class="left menu"><ul>L</ul></td><td data-main><h1 data-main>s</h1>P</td></tr></table>
"""

SIDES = """
<aside><h3>s</h3><p>S</p><ul>L</ul></aside>
<aside class="sidebar" id="sidebar"><div class="widget"><h3>s</h3><p>S</p></div><div class="widget recent-posts"><ul>L</ul></div></aside>
<div class="sidebar side right-column"><h4>s</h4><p>S</p></div>
<div class="ad">S</div>
<div class="ads advert advertisement banner sponsored promo"><p>S</p></div>
<section class="comments" id="comments"><h2>s</h2><div class="comment"><p>S</p></div><div class="comment reply"><p>S</p><p>S</p></div></section>
<div id="comments" class="comment-list responses discussion"><ol><li class="comment">S</li><li class="comment">S</li></ol></div>
<div class="comments-area"><h2 class="comments-title">s</h2><ol><li class="comment"><article><p>S</p></article></li></ol><form class="comment-form respond"><p>s</p></form></div>
<div class="comments"><article class="comment"><p>S</p></article><article class="comment"><p>S</p></article></div>
<form><label>s</label><select><option>s</option><option>s</option></select><textarea>s</textarea><button>s</button></form>
<form class="search" role="search"><p>s</p><input><button>s</button></form>
"""

FEET = """
<footer>s</footer>
<footer>S</footer>
<footer class="site-footer" id="footer"><p>S</p><ul>L</ul></footer>
<div id="footer" class="footer bottom"><div class="copyright legal"><p>S</p></div><ul>L</ul></div>
<div class="copyright">S</div>
"""

WRAPPERS = ["", ' class="page site"', ' class="container"', ' id="wrapper"', ' class="layout content-area"']

_LETTERS = re.compile(r"(?<=>)([SsLP]+)(?=<)")


def _sentences(rng: random.Random, most: int = 9) -> str:
    end = rng.choice(["end, more. ", "end. ", "end "])
    return " ".join("word " * rng.randrange(1, 20) + end for _ in range(rng.randrange(1, most)))


def _filled(layout: str, rng: random.Random) -> str:
    def text(match):
        out = ""
        for kind in match[1]:
            if kind == "P":
                texts = [_sentences(rng) if rng.random() < 0.8 else "word." for _ in range(rng.choice([1, 1, 2, 3, 5, 9]))]
                out += "".join(f"<p data-main>{t}</p>" for t in texts)
            elif kind == "L":
                out += "".join(f"<li><a>{'word ' * rng.randrange(1, 5)}</a></li>" for _ in range(rng.randrange(2, 12)))
            else:
                out += _sentences(rng, 4) if kind == "S" else "word " * rng.randrange(1, 8)
        return out

    return _LETTERS.sub(text, layout)


def labelled_pages(n: int = 800, seed: int = 1) -> list[str]:
    """Pages with parts drawn from the layouts above."""
    rng = random.Random(seed)
    kinds = {k: v.strip().splitlines() for k, v in (("head", HEADS), ("body", BODIES), ("side", SIDES), ("foot", FEET))}
    pages = []
    for _ in range(n):
        parts = rng.sample(kinds["head"], rng.randrange(3)) + rng.sample(kinds["side"], rng.randrange(2))
        body = rng.choice(kinds["body"])
        if rng.random() < 0.4:  # the same article on a site that names its parts otherwise
            body = re.sub(r' class="[^"]*" data-main', " data-main", body)
        parts += [body] + rng.sample(kinds["side"], rng.randrange(4)) + rng.sample(kinds["foot"], rng.randrange(2))
        if rng.random() < 0.4:  # an element around the whole page is no more main text than its body
            parts = [f"<div{rng.choice(WRAPPERS)}>", *parts, "</div>"]
        pages.append("<html><body>" + "".join(_filled(f">{p}<"[1:-1], rng) for p in parts) + "</body></html>")
    return pages
