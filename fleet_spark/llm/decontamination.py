"""Finding benchmark passages in training text with suffix arrays, and removing affected documents.

Each task takes its documents in shards of a few megabytes. Words become ids of the
benchmark's vocabulary, and the shard's suffixes that could hold a match are sorted into a
suffix array. Every suffix of every benchmark text is then found in it by binary search,
which gives all places where it stands verbatim. Nothing is shuffled: a shard answers for
its own documents, however many of them share a passage.

A benchmark suffix counts once ``window`` words of it match, or the whole text if that is shorter; longer matches
appear as overlapping ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleet_spark.llm.text import ALPHANUMERIC, annotated, utf8, words
from fleet_spark.operators.ranking import materialize

BLOCK = 16 << 20  # bytes of benchmark text sent to the executors at a time


@dataclass
class Suffixes:
    """Benchmark suffixes cut to the window: the vocabulary, sorted keys by length, and the items of each."""

    width: int
    vocabulary: np.ndarray
    keys: np.ndarray
    lengths: np.ndarray
    item_starts: np.ndarray
    items: np.ndarray
    names: list[str]


def _keys(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """Ids from each start on as fixed-width text that sorts like the ids."""
    place = np.arange(width)
    padded = np.concatenate([ids, np.zeros(width, ids.dtype)])
    out = np.where(place < lengths[:, None], padded[starts[:, None] + place], 0).astype(">u4")
    return np.ascontiguousarray(out).view(f"S{4 * width}").ravel()


def benchmark_suffixes(texts: list[str | None], names: list[str], width: int) -> Suffixes:
    hashes, first = words(*utf8(pa.array(texts, pa.string())), ALPHANUMERIC)
    vocabulary, ids = np.unique(hashes, return_inverse=True)
    ids = ids.astype(np.uint32) + 1
    count = np.diff(first)
    item = np.repeat(np.arange(len(texts)), count)
    start = np.arange(len(ids))
    length = np.minimum(width, count[item])
    whole = start + length <= first[item + 1]
    start, length, item = start[whole], length[whole], item[whole]
    keys, same = np.unique(_keys(ids, start, length, width), return_inverse=True)
    lengths = np.zeros(len(keys), np.int64)
    lengths[same] = length
    pairs = np.unique(np.stack([same, item]), axis=1) if len(same) else np.zeros((2, 0), int)
    return Suffixes(width, vocabulary, keys, lengths, np.searchsorted(pairs[0], np.arange(len(keys) + 1)), pairs[1], names)


def find(s: Suffixes, data: np.ndarray, offsets: np.ndarray) -> list:
    """Per text: number of words, words inside matches, most matched words in a row, and matching items."""
    hashes, first = words(data, offsets, ALPHANUMERIC)
    n_docs, n = len(offsets) - 1, len(hashes)
    hit, found = np.zeros(n, bool), [[] for _ in range(n_docs)]
    if len(s.keys) and n:
        place = np.minimum(np.searchsorted(s.vocabulary, hashes), len(s.vocabulary) - 1)
        ids = np.where(s.vocabulary[place] == hashes, place + 1, 0).astype(np.uint32)
        stops = np.unique(np.concatenate([np.flatnonzero(ids == 0), first[1:]]))  # no match goes on past these
        run = stops[np.searchsorted(stops, np.arange(n), "right")] - np.arange(n) if n else stops
        run[ids == 0] = 0
        starts = np.flatnonzero(run >= s.lengths.min())
        suffixes = _keys(ids, starts, run[starts], s.width)
        order = np.argsort(suffixes, kind="stable")
        suffixes, starts = suffixes[order], starts[order]
        after = np.frombuffer(s.keys.tobytes(), np.uint8).reshape(len(s.keys), -1).copy()
        after[np.arange(4 * s.width) >= 4 * s.lengths[:, None]] = 255  # after all suffixes that begin with the key
        low = np.searchsorted(suffixes, s.keys, "left")
        high = np.searchsorted(suffixes, after.view(f"S{4 * s.width}").ravel(), "right")
        times = high - low
        which = np.repeat(np.arange(len(s.keys)), times)
        at = starts[np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times) + low[which]]
        steps = np.zeros(n + 1, np.int64)
        np.add.at(steps, at, 1)
        np.add.at(steps, at + s.lengths[which], -1)
        hit = np.cumsum(steps[:-1]) > 0
        doc = np.searchsorted(first, at, "right") - 1
        for d, k in np.unique(np.stack([doc, which]), axis=1).T:
            found[d].extend(s.items[s.item_starts[k] : s.item_starts[k + 1]])
    so_far = np.concatenate([[0], np.cumsum(hit)])
    edge = np.zeros(n + 1, bool)
    edge[first] = True
    begins = np.flatnonzero(hit & (~np.concatenate([[False], hit[:-1]]) | edge[:-1]))[:n]
    longest = np.zeros(n_docs, np.int64)
    if len(begins):
        misses = np.unique(np.concatenate([np.flatnonzero(~hit), first[1:]]))
        np.maximum.at(longest, np.searchsorted(first, begins, "right") - 1, misses[np.searchsorted(misses, begins, "right")] - begins)
    return [np.diff(first), np.diff(so_far[first]), longest, [sorted({s.names[i] for i in x}) for x in found], hit, first]


FIELDS = {
    "n_words": T.LongType(),
    "n_hit": T.LongType(),
    "longest": T.LongType(),
    "items": T.ArrayType(T.StringType()),
}


def benchmark_matches(
    df: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    keep: list[str] | None = None,
    block: int = BLOCK,
) -> DataFrame:
    """Rows as ``row`` with what of the benchmark stands in their text.

    ``n_words``; ``n_hit``, words inside a match; ``longest``, matched words in a row; ``items``, ids of
    the matching benchmark texts, sorted. Null texts have no words; an item without id counts under the
    empty name. The benchmark goes to the executors in blocks of at most ``block`` bytes of text (or one
    item), so its size is not limited; documents are read once for each block.
    """
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("name"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block) or 1

    def sent(b: int):
        rows = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == b).collect()
        suffixes = benchmark_suffixes([r.text for r in rows], [r.name for r in rows], window)
        return df.sparkSession.sparkContext.broadcast(suffixes)

    if blocks == 1:
        only = sent(0)
        return annotated(df, text, FIELDS, lambda: lambda data, offsets: find(only.value, data, offsets)[:4], keep)
    seen = df.select(
        F.struct(*[F.col(f"`{c}`") for c in (keep or df.columns)]).alias("row"),
        F.col(text).alias("body"),
        F.array().cast("array<binary>").alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    for b in range(blocks):
        one = sent(b)
        fields = {"hit": T.BinaryType(), "more": T.ArrayType(T.StringType())}
        found = annotated(seen, "body", fields, lambda one=one: lambda data, offsets: _bits(find(one.value, data, offsets)))
        hits, names = F.array_append("row.hits", F.col("hit")), F.array_union("row.items", F.col("more"))
        seen = materialize(found.select("row.row", "row.body", hits.alias("hits"), names.alias("items")))
    return seen.mapInArrow(_union, T.StructType([seen.schema["row"], *[T.StructField(n, t) for n, t in FIELDS.items()]]))


def _bits(found: list) -> list:
    hit, first = found[4], found[5]
    return [[hit[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], found[3]]


def _union(batches):
    for batch in batches:
        n_words, n_hit, longest = [], [], []
        for blocks in batch.column("hits").to_pylist():
            hit = np.any([np.frombuffer(b, bool) for b in blocks], axis=0)
            misses = np.concatenate([[-1], np.flatnonzero(~hit), [len(hit)]])
            n_words.append(len(hit)), n_hit.append(int(hit.sum())), longest.append(int(np.diff(misses).max()) - 1)
        items = [sorted(x) for x in batch.column("items").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), *[pa.array(x, pa.int64()) for x in (n_words, n_hit, longest)], pa.array(items, pa.list_(pa.string()))],
            ["row", *FIELDS],
        )


def is_contaminated():
    """A document is contaminated if at least a twentieth of its words stand in benchmark matches."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def decontaminated(df: DataFrame, benchmark: DataFrame, text: str = "text", **how) -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    return benchmark_matches(df, benchmark, text, **how).where(~is_contaminated()).select("row.*")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each of ``documents`` stands verbatim in ``benchmark``, and in which items."""
    docs, benchmark = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return benchmark_matches(docs, benchmark, keep=["doc_id"]).select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "longest",
    )
