"""Spelling variants against a comparison of all pairs of words; the words are made up for the test."""

import random
from collections import Counter

import pytest

from fleet_spark.llm import spelling


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def edited(word, rng):
    i, letter = rng.randrange(len(word) + 1), rng.choice("abcéÿ")
    return rng.choice([word[:i] + letter + word[i:], word[:i] + letter + word[i + 1 :], word[:i] + word[i + 1 :]])


def slow_variants(counts, times=5):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= times * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while form[root] is not None:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return out


@pytest.mark.parametrize("seed", range(3))
def test_variants_match_a_comparison_of_all_pairs(spark, seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abc", k=rng.randrange(6, 9))) for _ in range(60)] + ["aaaaaa", "aaaaaaa", "aaaaaaaa", "éééééé", "a" * 5000]
    for _ in range(3):
        words += [edited(w, rng) for w in words]
    counts = {w: rng.choice([5, 6, 25, 30, 125, 700, 4000]) for w in set(words) if len(w) >= 6}
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {r.word: tuple(r)[1:] for r in got.collect()} == slow_variants(counts)


def test_words_of_texts_are_counted(documents):
    texts = ["Étoiles étoiles ÉTOILES straße1Straße", "naïveté×naïveté short LONGER longer " * 3, None, "", "longer\nlonger don'tlonger", "longer" * 3000]
    want = Counter()
    for t in texts:
        folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
        want.update("".join(c if "a" <= c <= "z" or "À" <= c <= "ÿ" else " " for c in folded).split())
    got = {r.word: r.n for r in spelling.word_counts(documents(texts), rarest=2).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 6 and n >= 2}


def test_no_words_have_no_variants(documents):
    assert spelling.spelling_variants(spelling.word_counts(documents([None, ""]))).count() == 0
