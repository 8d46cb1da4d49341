"""Periodic runs of words: passages that repeat the same words over and over, as menus, logs and stuck generators do.

A run is a stretch of words with a smallest period q, at least ``LEAST`` words and three periods long, that no
neighbouring word extends. Texts are searched whole, many at a time, each ended by a word of its own:

1. Runs of period q are long, so every one of them holds both i and i + q for some i of a grid with steps of at
   least 2q. The grids of all periods together have about (n / 2) log n places, and only those with equal words count.
2. How far the words from i and from i + q agree, forwards and backwards, is found with a difference cover: every
   pair of places reaches a pair of sampled ones within fewer than ``len`` = 31 words. Only sampled suffixes are
   sorted, as strings of 31-word blocks; a sparse table of minima over their common prefixes gives the blocks that
   two of them share, and the last few words are compared one by one.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fleet_spark.llm.text import VISIBLE, annotated, mixed, word_spans, words

LEAST = 24
COVER = np.array([1, 5, 11, 24, 25, 27])  # the differences of these six give every number modulo 31
BLOCK = 31
PAIRS = 1 << 20  # grid places looked at together

_SHIFT = np.full((BLOCK, BLOCK), BLOCK)
for _step in range(BLOCK - 1, -1, -1):  # the smallest step that takes two remainders into the cover
    _into = np.isin((np.arange(BLOCK) + _step) % BLOCK, COVER)
    _SHIFT[np.ix_(_into, _into)] = _step


class CommonPrefixes:
    """Lengths of the common prefixes of suffixes of ``codes``, whose last code stands nowhere else."""

    def __init__(self, codes: np.ndarray):
        self.codes = np.concatenate([codes, np.zeros(2 * BLOCK, codes.dtype)])
        n = len(codes)
        sizes = [max(0, -(-(n - r) // BLOCK)) for r in COVER]
        self.base = np.zeros(BLOCK, np.int64)
        self.base[COVER] = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        place = np.concatenate([r + BLOCK * np.arange(size) for r, size in zip(COVER, sizes)])
        name = np.zeros(len(place), np.uint64)
        for k in range(BLOCK):
            name = mixed(name * np.uint64(0x9E3779B97F4A7C15) + self.codes[place + k])
        self._sort(np.unique(name, return_inverse=True)[1].astype(np.int64))

    def _sort(self, rank: np.ndarray) -> None:
        """Sorts the sampled suffixes by their blocks and notes how many blocks neighbours share."""
        m, size, levels = len(rank), 1, [rank]
        while m and rank.max() < m - 1:
            after = np.zeros(m, np.int64)
            after[: m - size] = rank[size:] + 1
            rank = np.unique(rank * (m + 1) + after, return_inverse=True)[1]
            levels.append(rank)
            size *= 2
        self.rank = rank
        order = np.argsort(rank)
        a, b = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(max(m - 1, 0), np.int32)
        for level in range(len(levels) - 2, -1, -1):
            size = 1 << level
            same = (np.maximum(a, b) < m) & (levels[level][np.minimum(a, m - 1)] == levels[level][np.minimum(b, m - 1)])
            shared += same * np.int32(size)
            a, b = a + same * size, b + same * size
        self.minima = [shared]
        while 2 << (len(self.minima) - 1) <= len(shared):
            last, step = self.minima[-1], 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-step], last[step:]))

    def _blocks(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whole blocks that the suffixes from the sampled places ``i`` and ``j`` share."""
        x, y = (self.rank[self.base[p % BLOCK] + p // BLOCK] for p in (i, j))
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.zeros(len(i), np.int64)
        for k in np.unique(level):
            here = level == k
            table = self.minima[k]
            out[here] = np.minimum(table[low[here]], table[high[here] - (1 << k)])
        return out

    def _agreeing(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal codes from ``i`` and ``j`` on, compared one by one, up to ``most``."""
        out, left = np.zeros(len(i), np.int64), np.arange(len(i))
        for k in range(int(most.max(initial=0))):
            left = left[(most[left] > k) & (self.codes[i[left] + k] == self.codes[j[left] + k])]
            if not len(left):
                break
            out[left] += 1
        return out

    def length(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Codes that the suffixes from ``i`` and from ``j`` have in common; ``i`` and ``j`` differ everywhere."""
        step = _SHIFT[i % BLOCK, j % BLOCK]
        out = self._agreeing(i, j, step)
        far = np.flatnonzero(out == step)
        a, b = i[far] + step[far], j[far] + step[far]
        whole = BLOCK * self._blocks(a, b)
        out[far] += whole + self._agreeing(a + whole, b + whole, np.full(len(far), BLOCK))
        return out


def _grid(size: np.ndarray):
    """Places and periods to try, for texts of ``size`` words: (text, place in it, period) in parts of about ``PAIRS``."""
    periods = np.where(size >= LEAST, size // 3, 0)
    text = np.repeat(np.arange(len(size)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    step = np.maximum(LEAST, 3 * period) - period
    count = -(-(size[text] - period) // step)
    upto = np.cumsum(count)
    i = 0
    while i < len(text):
        j = max(i + 1, int(np.searchsorted(upto, upto[i] - count[i] + PAIRS, "right")))
        c = count[i:j]
        k = np.arange(c.sum()) - np.repeat(np.cumsum(c) - c, c)
        yield np.repeat(text[i:j], c), k * np.repeat(step[i:j], c), np.repeat(period[i:j], c)
        i = j


def runs(codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, length and period of every run, by text, start and period. Text t has the codes ``first[t]`` to ``first[t + 1]``."""
    size = np.diff(first)
    ended = first[:-1] + np.arange(len(size))  # places once every text is followed by an end of its own
    all_codes = np.zeros(len(codes) + len(size), np.uint64)
    ends = ended + size
    inside = np.ones(len(all_codes), bool)
    inside[ends] = False
    all_codes[inside] = codes
    all_codes[ends] = mixed(np.arange(len(size), dtype=np.uint64) + np.uint64(1 << 40))
    last, ahead, back = len(all_codes) - 1, None, None
    found = [np.zeros((0, 4), np.int64)]
    for text, place, period in _grid(size):
        at = ended[text] + place
        same = all_codes[at] == all_codes[at + period]
        text, at, period = text[same], at[same], period[same]
        if not len(at):
            continue
        if ahead is None:  # backwards: the same codes in reverse, with an end of their own
            ahead = CommonPrefixes(all_codes)
            back = CommonPrefixes(np.append(all_codes[::-1], mixed(np.array([1 << 41], np.uint64))))
        after = ahead.length(at, at + period)
        before = back.length(last - at, last - at - period) - 1
        long = after + before >= np.maximum(LEAST, 3 * period) - period
        stretch = np.stack([text, at - before - ended[text], after + before + period, period], axis=1)[long]
        found.append(_smallest_period(stretch))
    text, start, length, period = _smallest_period(np.concatenate(found)).T
    order = np.lexsort((period, start, text))
    return text[order], start[order], length[order], period[order]


def _smallest_period(stretches: np.ndarray) -> np.ndarray:
    """Rows of text, start, length and period, each stretch once: a multiple of its period finds it again."""
    rows = stretches[np.lexsort(stretches.T[::-1])]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:, :3] != rows[:-1, :3]).any(axis=1)
    return rows[new]


def _joined(data: np.ndarray, start: np.ndarray, end: np.ndarray, first: np.ndarray) -> list[bytes]:
    """Words of each text joined by one space; text t has the words ``first[t]`` to ``first[t + 1]``."""
    size = end - start + 1
    upto = np.cumsum(size)
    out = np.full(upto[-1] if len(upto) else 0, 32, np.uint8)
    inside = np.arange(len(out)) - np.repeat(upto - size, size)
    word = inside < np.repeat(size - 1, size)
    out[word] = data[(np.repeat(start, size) + inside)[word]]
    edges = np.concatenate([[0], upto])[first]
    return [out[a : max(a, b - 1)].tobytes() for a, b in zip(edges[:-1], edges[1:])]


RUN = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])


def _found(data: np.ndarray, offsets: np.ndarray) -> tuple[list[list[tuple[int, int, int]]], list[bytes]]:
    """For each text its runs, as start, length and period, and the text without their repetitions."""
    start, end = word_spans(data, offsets, VISIBLE)
    codes, first = words(data, offsets, VISIBLE, fold=False)
    text, begin, length, period = runs(codes, first)
    steps = np.zeros(len(codes) + 1, np.int64)
    np.add.at(steps, first[text] + begin + period, 1)
    np.add.at(steps, first[text] + begin + length, -1)
    kept = np.cumsum(steps[:-1]) == 0
    before = np.concatenate([[0], np.cumsum(kept)])[first]
    edges = np.searchsorted(text, np.arange(len(first)))
    listed = [list(zip(*(x[a:b].tolist() for x in (begin, length, period)))) for a, b in zip(edges[:-1], edges[1:])]
    return listed, _joined(data, start[kept], end[kept], before)


def collapsed(df: DataFrame, text: str = "text") -> DataFrame:
    """Rows as ``row``, the ``runs`` of their texts by start and period, and ``collapsed``: the text with one period of each run.

    Places, lengths and periods count words. The words that stay are joined by one space. Null texts and texts
    without words have no runs and collapse to an empty text; rows may repeat.
    """

    def work():
        def find(data, offsets):
            listed, texts = _found(data, offsets)
            return [[[dict(zip(RUN.names, r)) for r in found] for found in listed], [t.decode("utf-8", "replace") for t in texts]]

        return find

    return annotated(df, text, {"runs": T.ArrayType(RUN), "collapsed": T.StringType()}, work)


def _summary(data: np.ndarray, offsets: np.ndarray) -> list:
    listed, texts = _found(data, offsets)
    most = [max(found, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3) for found in listed]
    lines = ["".join("%d,%d,%d\n" % r for r in found) for found in listed]
    return [
        [len(found) for found in listed],
        *map(list, zip(*most)),
        [None if r[0] is None else 1000 * r[1] // r[2] for r in most],
        [hashlib.sha256(line.encode()).hexdigest() for line in lines],
        [hashlib.sha256(t).hexdigest() for t in texts],
    ]


def run_report(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its key, the number of runs, the run with the most repetitions, and checksums of all runs and of the collapsed text.

    ``exponent_milli`` is length / period in thousandths. Of equally repetitive runs the first counts, then the one
    with the smaller period. Texts without runs have nulls there.
    """
    numbers = ("n_runs", "start", "length", "period", "exponent_milli")
    fields = {c: T.LongType() for c in numbers} | {"runs_sha256": T.StringType(), "collapsed_sha256": T.StringType()}
    return annotated(df.select(key, text), text, fields, lambda: _summary, [key]).select(f"row.{key}", *fields)
