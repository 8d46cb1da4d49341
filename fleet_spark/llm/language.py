"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Grams of one to three characters are hashed into ``BUCKETS`` features. Document frequencies
come from every training document; weights are learned with follow-the-regularised-leader
updates under an elastic-net penalty from at most ``fit_docs`` documents, spread evenly over
the languages; a temperature fitted on documents kept out of the updates calibrates the scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleet_spark.llm.text import annotated, slices, utf8

BUCKETS = 1 << 15
ORDERS = 3
FIT_DOCS = 4000
NO_LANGUAGE = "und"

_TABLE = 0x3000  # characters from here on have no case


def _letters() -> np.ndarray:
    """Lower-case code of each character below ``_TABLE``; everything but letters becomes a space."""
    lower = [c.lower() if c.isalpha() else " " for c in map(chr, range(_TABLE))]
    return np.array([ord(c) if len(c) == 1 else i for i, c in enumerate(lower)], np.uint32)


def _characters(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray):
    """Folded characters, offsets in characters, and which texts hold a letter."""
    leads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    offsets = leads[offsets]
    folded = codes.copy()
    low = codes < _TABLE
    folded[low] = letters[codes[low]]
    is_letter = folded != 32
    if not low.all():
        high = np.flatnonzero(~low)
        kinds, same = np.unique(codes[high], return_inverse=True)
        is_letter[high] = np.array([chr(c).isalpha() for c in kinds])[same]
        folded[~is_letter] = 32
    seen = np.concatenate([[0], np.cumsum(is_letter)])
    return folded, offsets, np.diff(seen[offsets]) > 0


def _grams(codes: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Feature of the gram that starts at each character; ``BUCKETS`` where it would leave its text."""
    h = np.full(len(codes), order, np.uint32)
    for k in range(order):
        h[: len(codes) - k] = (h[: len(codes) - k] ^ codes[k:]) * np.uint32(0x9E3779B1)
        h ^= h >> np.uint32(15)
    h %= np.uint32(BUCKETS)
    for k in range(1, order):  # the last characters of each text
        ends = offsets[1:] - k
        h[ends[ends >= offsets[:-1]]] = BUCKETS
    return h


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    out = np.zeros(len(offsets) - 1, np.float64)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        out[full] = np.add.reduceat(values, offsets[full])
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # one row per feature with its inverse document frequency applied; the last row is zero
    bias: np.ndarray
    temperature: float

    def logits(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        columns = np.ascontiguousarray(self.weights.T)
        for order in range(1, ORDERS + 1):
            h = _grams(codes, offsets, order)
            for c, column in enumerate(columns):
                total[:, c] += _sums(column[h], offsets)
        return total / np.maximum(np.diff(offsets), 1)[:, None] + self.bias


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _document_frequencies(df: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """In how many of all texts each feature occurs, and the number of texts."""

    def count(batches):
        letters, total, docs = _letters(), np.zeros(BUCKETS + 1, np.int64), 0
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            docs += len(offsets) - 1
            for i, j in slices(offsets):
                codes, places, _ = _characters(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], letters)
                grams = [_grams(codes, places, o) for o in range(1, ORDERS + 1)]
                for a, b in zip(places[:-1], places[1:]):
                    seen = np.zeros(BUCKETS + 1, bool)
                    for g in grams:
                        seen[g[a:b]] = True
                    total += seen
        total[BUCKETS] = docs
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["feature", "docs"])

    counted = df.select(text).mapInArrow(count, "feature long, docs long").groupBy("feature").agg(F.sum("docs").alias("docs"))
    out = np.zeros(BUCKETS + 1, np.int64)
    for row in counted.collect():  # at most BUCKETS + 1 rows
        out[row.feature] = row.docs
    return out[:-1], int(out[-1])


def _examples(df: DataFrame, text: str, label: str, limit: int) -> list:
    """Features and language of at most about ``limit`` texts, chosen by hash, evenly over languages."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    share = limit / max(len(counts), 1)
    rate = F.lit(0.0)
    for name, n in counts.items():
        rate = F.when(F.col(label) == name, F.lit(share / n)).otherwise(rate)
    draw = F.shiftrightunsigned(F.xxhash64(text), 11) / F.lit(float(2**53))

    def extract(batches):
        letters = _letters()
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            for k in range(len(offsets) - 1):
                part = data[offsets[k] : offsets[k + 1]]
                codes, places, _ = _characters(part, np.array([0, len(part)]), letters)
                grams = np.concatenate([_grams(codes, places, o) for o in range(1, ORDERS + 1)])
                features, times = np.unique(grams[grams < BUCKETS], return_counts=True)
                values = (times / max(len(codes), 1)).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(k, 1), pa.array([features.astype(np.int32)]), pa.array([values])],
                    ["label", "features", "values"],
                )

    chosen = df.where(draw < rate).select(text, F.col(label).alias("label"))
    table = chosen.mapInArrow(extract, "label string, features array<int>, values array<float>").toArrow()
    rows = [
        (a.as_py(), np.asarray(b.values), np.asarray(c.values, np.float64))
        for a, b, c in zip(table["label"], table["features"], table["values"])
    ]
    return sorted(rows, key=lambda r: (len(r[1]), r[0], r[1].tobytes()))


def fit(
    df: DataFrame,
    text: str = "text",
    label: str = "lang",
    fit_docs: int = FIT_DOCS,
    rate: float = 0.3,
    l1: float = 1e-4,
    l2: float = 1e-3,
    epochs: int = 3,
    seed: int = 7,
) -> LanguageModel:
    """A model from labelled texts; rows with a null text or label teach nothing."""
    df = df.where(F.col(text).isNotNull() & F.col(label).isNotNull())
    seen, docs = _document_frequencies(df, text)
    idf = np.log((1 + docs) / (1 + seen)) + 1
    rows = _examples(df, text, label, fit_docs)
    languages = sorted({r[0] for r in rows})
    if not languages:
        return LanguageModel([NO_LANGUAGE], np.zeros((BUCKETS + 1, 1)), np.zeros(1), 1.0)
    order = np.random.default_rng(seed).permutation(len(rows))
    kept_out, learning = order[: len(rows) // 5], order[len(rows) // 5 :]
    k = len(languages)
    # follow the regularised leader: z holds the adjusted gradient sums, n the squared ones; the last row is the bias
    z, n, w = (np.zeros((BUCKETS + 1, k)) for _ in range(3))

    def example(i):
        name, features, values = rows[i]
        values = values * idf[features]
        values = values / max(np.linalg.norm(values), 1e-12)
        return languages.index(name), np.append(features, BUCKETS), np.append(values, 1.0)

    for _ in range(epochs):
        for i in learning:
            y, f, x = example(i)
            shrunk = np.sign(z[f]) * l1 - z[f]
            now = np.where(np.abs(z[f]) <= l1, 0.0, shrunk / ((1 + np.sqrt(n[f])) / rate + l2))
            p = _softmax((x @ now)[None])[0]
            p[y] -= 1
            g = x[:, None] * p
            z[f] += g - (np.sqrt(n[f] + g * g) - np.sqrt(n[f])) / rate * now
            n[f] += g * g
            w[f] = now
    w = np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))
    # texts are scored by gram frequencies; one scale stands for the length that training divides by
    norms = [np.linalg.norm(rows[i][2] * idf[rows[i][1]]) for i in learning]
    scale = 1 / max(float(np.median(norms)) if norms else 1.0, 1e-12)
    weights = np.vstack([w[:-1] * idf[:, None] * scale, np.zeros(k)])
    held = list(kept_out) or list(learning)
    logits = np.array([rows[i][2] @ weights[rows[i][1]] + w[-1] for i in held])
    truth = np.array([languages.index(rows[i][0]) for i in held])
    grid = np.geomspace(0.05, 20, 60)
    losses = [-np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in grid]
    return LanguageModel(languages, weights.astype(np.float32), w[-1], float(grid[int(np.argmin(losses))]))


def predicted(df: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Rows as ``row`` with ``language`` and ``score``, the calibrated probability of that language.

    A null text and one without any letter are ``und`` with score 0.
    """
    sent = df.sparkSession.sparkContext.broadcast(model)

    def work():
        letters, m = _letters(), sent.value

        def score(data, offsets):
            codes, places, some = _characters(data, offsets, letters)
            p = _softmax(m.logits(codes, places) / m.temperature)
            best = p.argmax(axis=1)
            names = [m.languages[b] if s else NO_LANGUAGE for b, s in zip(best, some)]
            return [names, np.where(some, p[np.arange(len(p)), best], 0.0)]

        return score

    return annotated(df, text, {"language": T.StringType(), "score": T.DoubleType()}, work, keep)


def remainder(key: str, n: int):
    """crc32 of a key's decimal text modulo ``n``: a split that neither order nor partitioning changes."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % n


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each of ``documents``; a quarter of them is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = remainder("doc_id", 4) == 2
    model = fit(docs.where(~held_out))
    return predicted(docs.select("doc_id", "text"), model, keep=["doc_id"]).select(
        "row.doc_id", (F.crc32(F.col("row.doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out"),
        F.col("language").alias("lang_pred"), "score",
    )
