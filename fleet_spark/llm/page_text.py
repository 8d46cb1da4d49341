"""The main text of web pages, told from menus, adverts, comments and the like by a graphical model of the page.

The block elements of a page form a tree, and each is either part of the main text or not. How it looks by itself (its
tag, the words of its class and id, its text and links) speaks for one or the other, and so do its parent and its
children, whose states go together. Messages passed up and down the tree add all of that up exactly: they
give the probability that an element is main text, given the whole page.

The weights are learned from labelled pages by maximum likelihood, with the same message passing.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_spark.llm.labelled_pages import labelled_pages

LABEL = "data-main"
# Elements that are never shown as text.
UNSEEN = frozenset("head script style template noscript svg canvas iframe object audio video math".split())
# Elements that stand on lines or in cells of their own; all others are part of the text around them.
BLOCKS = frozenset(
    "html body address article aside blockquote button caption dd details dialog div dl dt fieldset figcaption figure footer form h1 "
    "h2 h3 h4 h5 h6 header hr label legend li main menu nav ol optgroup option p pre section select summary table tbody td textarea tfoot th "
    "thead tr ul".split()
)
# An opening tag ends an open element of these kinds first, unless one of the second kinds lies between.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"), "td": ("td th", "table tr"),
        "th": ("td th", "table tr"), "option": ("option", "select")}
ENDS = {tag: tuple(frozenset(names.split()) for names in pair) for tag, pair in ENDS.items()}
WITHIN_P = frozenset("button label option optgroup select textarea".split())
NAME = re.compile(r"[a-z]+")
STATES = 2


@dataclass
class Element:
    tag: str
    names: tuple[str, ...]
    parent: int
    depth: int
    labelled: bool
    size: int = 0  # letters of its own text
    linked: int = 0  # those inside links
    stops: int = 0  # its full stops and commas

    def marks(self) -> tuple[str, ...]:
        """Its names and its tag; a tag without any names is a mark of another kind."""
        return ("<" + self.tag, *self.names) if self.names else ("<" + self.tag, f"<{self.tag}>")


class Page(HTMLParser):
    """Block elements of a page in page order, and its pieces of text with the element that each lies in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("page", (), -1, 0, False)]
        self.open, self.pieces, self.text = [0], [], []
        self.links, self.unseen = 0, []
        self.feed(html)
        self.close()
        self._end_piece()

    def _end_piece(self) -> None:
        words = " ".join("".join(self.text).split())
        if words:
            self.pieces.append((self.open[-1], words))
        self.text = []

    def _leave(self, tags: frozenset, within: frozenset) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.elements[self.open[at]].tag
            if tag in tags:
                self._end_piece()
                del self.open[at:]
                return
            if tag in within:
                return

    def handle_starttag(self, tag, attrs):
        if self.unseen == ["head"] and tag in BLOCKS:  # a head that nothing closed ends where the body begins
            self.unseen = []
        if self.unseen:
            if tag == self.unseen[-1] or self.unseen == ["head"] and tag in UNSEEN:
                self.unseen.append(tag)
            return
        if tag in UNSEEN:
            self.unseen = [tag]
        elif tag == "a":
            self.links = 1
        elif tag in ("br", "img", "input", "wbr"):
            self.text.append(" " if tag != "wbr" else "")
        elif tag in BLOCKS:
            if tag in ENDS:
                self._leave(*ENDS[tag])
            elif tag not in WITHIN_P:
                self._leave(frozenset("p"), frozenset(("button", "td", "th", "table")))
            self._end_piece()
            self.links = 0
            if tag == "hr":
                return
            given = dict(attrs)
            names = " ".join(given.get(k) or "" for k in ("class", "id", "role")).lower()
            parent = self.elements[self.open[-1]]
            self.open.append(len(self.elements))
            self.elements.append(Element(tag, tuple(set(NAME.findall(names))), self.open[-2], parent.depth + 1, LABEL in given))

    def handle_startendtag(self, tag, attrs):
        if tag not in UNSEEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.unseen:
            if tag == self.unseen[-1]:
                self.unseen.pop()
        elif tag == "a":
            self.links = 0
        elif tag in BLOCKS:
            self._leave(frozenset((tag,)), frozenset(("td", "th")) if tag not in ("table", "tr", "tbody", "thead", "tfoot", "td", "th") else frozenset())
            self.links = 0

    def handle_data(self, data):
        if self.unseen:
            return
        self.text.append(data)
        own, size = self.elements[self.open[-1]], len(data) - data.count(" ")
        own.size += size
        own.linked += size * self.links
        own.stops += data.count(".") + data.count(",")


@dataclass
class Forest:
    """The trees of many pages together: parents, numbers of the elements at each depth, and what each looks like."""

    parent: np.ndarray
    levels: list[np.ndarray]
    looks: np.ndarray


NUMBERS = 9


def forest(pages: list[Page], names: dict[str, int]) -> Forest:
    elements = [e for p in pages for e in p.elements]
    first = np.concatenate([[0], np.cumsum([len(p.elements) for p in pages])])[:-1]
    shift = np.repeat(first, [len(p.elements) for p in pages])
    parent = np.array([e.parent for e in elements], np.int64)
    parent = np.where(parent < 0, -1, parent + shift)
    depth = np.array([e.depth for e in elements])
    levels = [np.flatnonzero(depth == d) for d in range(depth.max(initial=0) + 1)]
    own = np.array([(e.size, e.linked, e.stops) for e in elements], np.float64).reshape(-1, 3)
    below = own.copy()
    for level in levels[:0:-1]:
        np.add.at(below, parent[level], below[level])
    looks = np.zeros((len(elements), NUMBERS + len(names)))
    looks[:, 0] = 1
    for at, counts in ((1, own), (5, below)):
        size = counts[:, 0]
        looks[:, at] = size > 0
        looks[:, at + 1] = np.log1p(size) / 5
        looks[:, at + 2] = counts[:, 1] / np.maximum(size, 1)
        looks[:, at + 3] = np.minimum(20 * counts[:, 2] / np.maximum(size, 1), 2)
    for i, e in enumerate(elements):
        for name in e.marks():
            if name in names:
                looks[i, NUMBERS + names[name]] = 1
    return Forest(parent, levels, looks)


def marginals(trees: Forest, weights: np.ndarray, ties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each element to be main text, and of each pair of states of its parent and itself.

    ``weights`` score an element's looks for the state "main text"; ``ties[a, b]`` scores a parent in state a
    with a child in state b.
    """
    n = len(trees.parent)
    up = np.zeros((n, STATES))
    up[:, 1] = trees.looks @ weights
    to_parent = np.zeros((n, STATES))
    for level in trees.levels[:0:-1]:
        to_parent[level] = np.logaddexp(ties[:, 0] + up[level, :1], ties[:, 1] + up[level, 1:])
        np.add.at(up, trees.parent[level], to_parent[level])
    belief, pairs = up.copy(), np.zeros((n, STATES, STATES))
    for level in trees.levels[1:]:
        above = belief[trees.parent[level]] - to_parent[level]  # what the rest of the page says about the parent
        joint = above[:, :, None] + ties + up[level][:, None, :]
        belief[level] = np.logaddexp(joint[:, 0], joint[:, 1])
        joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
        pairs[level] = joint / joint.sum(axis=(1, 2), keepdims=True)
    return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), pairs


@dataclass
class PageModel:
    names: dict[str, int]
    weights: np.ndarray
    ties: np.ndarray = field(default_factory=lambda: np.zeros((STATES, STATES)))

    def texts(self, pages: list[Page]) -> list[str]:
        """Main text of each page, its pieces joined by an empty line."""
        chance, _ = marginals(forest(pages, self.names), self.weights, self.ties)
        out, first = [], 0
        for page in pages:
            out.append("\n\n".join(words for at, words in page.pieces if chance[first + at] > 0.5))
            first += len(page.elements)
        return out


def fit(labelled: Iterable[str], rounds: int = 400, penalty: float = 1e-4, rate: float = 0.05) -> PageModel:
    """Learns from pages whose elements of main text carry the attribute ``data-main``; a few hundred are enough.

    Tags and names that occur on fewer than three elements are left out. Each round moves the weights along the
    difference between the labels and what the model expects, with step sizes adapted to each weight.
    """
    pages = [Page(html) for html in labelled]
    elements = [e for p in pages for e in p.elements]
    seen: dict[str, int] = {}
    for e in elements:
        for name in e.marks():
            seen[name] = seen.get(name, 0) + 1
    names = {name: i for i, name in enumerate(sorted(n for n, k in seen.items() if k > 2))}
    trees = forest(pages, names)
    truth = np.array([e.labelled for e in elements], np.int64)
    below = trees.parent >= 0
    known = np.zeros((STATES, STATES))
    np.add.at(known, (truth[trees.parent[below]], truth[below]), 1)
    size = trees.looks.shape[1]
    place, speed, spread = np.zeros(size + STATES**2), 0.0, 0.0
    for k in range(1, rounds + 1):
        chance, pairs = marginals(trees, place[:size], place[size:].reshape(STATES, STATES))
        slope = np.concatenate([trees.looks.T @ (truth - chance), (known - pairs.sum(axis=0)).ravel()]) / len(elements) - penalty * place
        speed, spread = 0.9 * speed + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        place = place + rate * (speed / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.99**k)) + 1e-8)
    return PageModel(names, place[:size], place[size:].reshape(STATES, STATES))


TOGETHER = 1 << 20  # letters of HTML whose trees are searched together


def extracted(df: DataFrame, model: PageModel, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (default: all but the page itself) and ``text``, the main text of each page.

    White space inside a piece of text becomes one space. Null, empty and textless pages have an empty text. A
    column named ``text`` in the input is replaced.
    """
    keep = [c for c in (df.columns if keep is None else keep) if c not in (html, "text")]
    rows = df.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{html}`").cast("string").alias("text"))

    def extract(batches):
        for batch in batches:
            texts, waiting, size = [], [], 0
            for value in batch.column(len(keep)):
                page = value.as_py() or ""
                waiting.append(Page(page))
                size += len(page)
                if size > TOGETHER:
                    texts += model.texts(waiting)
                    waiting, size = [], 0
            texts += model.texts(waiting) if waiting else []
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*keep, "text"])

    return rows.mapInArrow(extract, rows.schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all ``pages`` and its length in code points."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extracted(pages, fit(labelled_pages()), keep=["page_id", "url"]).withColumn("n_chars", F.char_length("text").cast("long"))
