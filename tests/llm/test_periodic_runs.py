"""Periodic runs against a search that tries every period at every word; the words are made up for the test."""

import hashlib
import random
from fractions import Fraction

import pytest

from fleet_spark.llm import periodic_runs


def slow_runs(words):
    found = []
    for p in range(1, len(words) // 3 + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            length = i - start + p
            if length >= max(24, 3 * p) and not any(r[:2] == (start, length) for r in found):
                found.append((start, length, p))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng):
    kinds = rng.choice([1, 2, 3, 80])
    words = [f"w{rng.randrange(kinds)}" for _ in range(rng.randrange(200))]
    for _ in range(rng.randrange(4)):
        unit = [f"w{rng.randrange(kinds)}" for _ in range(rng.randrange(1, 50))]
        at = rng.randrange(len(words) + 1)
        words[at:at] = (unit * 200)[: rng.randrange(250)]
    return words


def test_cover_brings_any_two_places_together():
    assert (periodic_runs._SHIFT < periodic_runs.BLOCK).all()


@pytest.mark.parametrize("seed", range(3))
def test_runs_match_a_slow_search(documents, seed):
    rng = random.Random(seed)
    listed = [repetitive(rng) for _ in range(60)]
    listed += [["the"] * 23, ["the"] * 24, ["The", "the"] * 11, ["a", "b"] * 12, ["x"] * 9000, listed[0], listed[0], []]
    texts = [rng.choice([" ", "\n", "\t  "]).join(words) for words in listed] + [None, " \x0b ", "é ü " * 30]
    listed += [[], [], ["é ü"] * 30]
    rows = {r.row.doc_id: r for r in periodic_runs.collapsed(documents(texts)).collect()}
    report = {r.doc_id: r for r in periodic_runs.run_report(documents(texts)).collect()}
    for i, words in enumerate(listed):
        want = slow_runs(words) if len(words) < 9000 else [(0, 9000, 1)]
        assert [tuple(r) for r in rows[i].runs] == want
        gone = {k for start, length, period in want for k in range(start + period, start + length)}
        text = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert rows[i].collapsed == text and report[i].collapsed_sha256 == hashlib.sha256(text.encode()).hexdigest()
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in want)
        assert report[i].runs_sha256 == hashlib.sha256(lines.encode()).hexdigest() and report[i].n_runs == len(want)
        best = min(want, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None, None, None))
        assert (report[i].start, report[i].length, report[i].period) == best
        assert report[i].exponent_milli == (None if best[0] is None else 1000 * best[1] // best[2])


def test_an_empty_table_has_no_runs(documents):
    assert periodic_runs.run_report(documents([])).count() == 0
