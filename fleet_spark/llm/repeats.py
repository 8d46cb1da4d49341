"""Removing byte strings that repeat anywhere in a corpus, however far apart.

Every ``LENGTH``-byte string of every text is judged. Strings that are equal pick the same anchor: the
``GRAM``-byte gram inside them with the lowest hash. Neighbouring strings mostly share an anchor, so a text
becomes a short list of segments, each a run of strings around one anchor.

1. Segments whose anchor stands nowhere else hold no repeated string.
2. Equal segments repeat as a whole and are judged once.
3. Different segments around one anchor are searched together: the Burrows-Wheeler transform of their
   text is extended backwards, breadth first. Each level finds the neighbours in suffix order whose common
   prefix has just that length, and the search stops at ``LENGTH``: neighbours that are still
   undivided share that many bytes or more.

An anchor with very many different segments is cut into parts that meet in pairs, so no task holds them all.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_spark.llm.blocks import cells, paired_parts
from fleet_spark.llm.text import mixed, slices, utf8
from fleet_spark.operators.ranking import materialize

LENGTH = 200
GRAM = 48
BLOCK = 4096  # different segments of one anchor that are searched at a time
CELL = 2000  # segments per suffix array; larger ones no longer fit the cache
TOGETHER = 1 << 20  # bytes of text hashed at a time; their working arrays take about a hundred times as much
PACKED = 7  # bytes that the first sort compares

_PLACE = np.uint64((1 << 28) - 1)


def _segments(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Text number, anchor, content hash, first string and number of strings of each segment."""
    n = len(data)
    if n < LENGTH:
        return [np.zeros(0, np.int64)] * 5
    join = lambda a, step: mixed(a[: len(a) - step] * np.uint64(0x9E3779B97F4A7C15) + a[step:])
    h = {1: mixed(data.astype(np.uint64) + np.uint64(1))}
    for size in (1, 2, 4, 8, 16, 32, 64):
        h[2 * size] = join(h[size], size)
    count = n - GRAM + 1
    gram = mixed(h[32][:count] * np.uint64(0xC2B2AE3D27D4EB4F) + h[16][32 : 32 + count])
    low, span, width = (gram & ~_PLACE) | np.arange(count, dtype=np.uint64), 1, LENGTH - GRAM + 1
    while 2 * span <= width:
        low, span = np.minimum(low[: len(low) - span], low[span:]), 2 * span
    strings = n - LENGTH + 1
    at = (np.minimum(low[:strings], low[width - span : width - span + strings]) & _PLACE).astype(np.int64)
    doc = np.searchsorted(offsets, np.arange(strings), "right") - 1
    whole = np.arange(strings) + LENGTH <= offsets[doc + 1]
    new = np.ones(strings + 1, bool)
    new[1:-1] = (at[1:] != at[:-1]) | (doc[1:] != doc[:-1]) | (whole[1:] != whole[:-1])
    edges = np.flatnonzero(new)
    start, run = edges[:-1], np.diff(edges)
    start, run = start[whole[start]], run[whole[start]]
    size = run + LENGTH - 1
    content = mixed(h[128][start] + size.astype(np.uint64))
    for place in (start + LENGTH - 128 + 40, start + size - 128):
        content = mixed(content * np.uint64(0x9E3779B97F4A7C15) + h[128][np.minimum(place, start + size - 128)])
    return [doc[start], gram[at[start]].view(np.int64), content.view(np.int64), start - offsets[doc[start]], run]


def _anchored(batches):
    for batch in batches:
        data, offsets = utf8(batch.column(1))
        for i, j in slices(offsets, TOGETHER):
            doc, *columns = _segments(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(i + doc)), *map(pa.array, columns)], ["id", "anchor", "content", "start", "run"]
            )


def suffix_order(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes sorted by their first ``LENGTH`` or more codes, and where the first ``PACKED`` codes differ.

    Code 0 ends a text. Every end counts as a character of its own, so no two suffixes agree beyond one.
    Suffixes that meet their ends together stay in order of place at every length: stepping back from a
    range has to lead to neighbours again.
    """
    n = len(codes)
    padded = np.concatenate([codes, np.zeros(PACKED, codes.dtype)]).astype(np.int64)
    key, ended = np.zeros(n, np.int64), np.zeros(n, bool)
    for k in range(PACKED):
        key = (key << 9) | np.where(ended, 0, padded[k : k + n])
        ended |= padded[k : k + n] == 0
    order = np.argsort(key, kind="stable")
    new = np.ones(n, bool)
    new[1:] = (key[order[1:]] != key[order[:-1]]) | ended[order[1:]]
    first, size = new.copy(), PACKED
    while True:
        rank = np.empty(n + 1, np.int64)
        rank[order] = np.cumsum(new)
        rank[n] = 0
        if size >= LENGTH or new.all():
            return order, first
        key = rank[:n] * (n + 1) + rank[np.minimum(np.arange(n) + size, n)]
        order = np.argsort(key)
        new[1:] = key[order[1:]] != key[order[:-1]]
        size *= 2


def repeated_strings(codes: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For each place: whether the ``length`` codes from there on also start elsewhere."""
    n = len(codes)
    order, first = suffix_order(codes)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    before, back = codes[order - 1], place[order - 1]  # the transform, and where it leads
    divided = np.append(first, True)
    edges = np.flatnonzero(divided)
    start, end = edges[:-1], edges[1:]
    for _ in range(PACKED, length):
        size = end - start
        inside = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
        group = np.repeat(np.arange(len(size)), size) * 257 + before[inside]
        going = before[inside] > 0
        to, group = back[inside[going]], group[going]
        if not len(to):
            break
        o = np.argsort(to)
        to, group = to[o], group[o]
        new = np.flatnonzero(group[1:] != group[:-1]) + 1
        start, end = to[np.append(0, new)], to[np.append(new, len(to)) - 1] + 1
        fresh = ~divided[end]
        start, end = start[fresh], end[fresh]
        divided[end] = True
    out = np.zeros(n, bool)
    out[order] = ~(divided[:-1] & divided[1:])
    return out


def _search(table):
    """Repeated strings among the different segments of one cell, as ranges of string numbers."""
    names = np.stack([table["anchor"].to_numpy(), table["content"].to_numpy()])
    _, once = np.unique(names, axis=1, return_index=True)  # a segment in several blocks must not match itself
    table = table.take(pa.array(once)).combine_chunks()
    texts = table["bytes"].to_pylist()
    ends = np.cumsum([len(t) + 1 for t in texts])
    codes = np.zeros(ends[-1], np.int16)
    is_end = np.zeros(len(codes), bool)
    is_end[ends - 1] = True
    codes[~is_end] = np.frombuffer(b"".join(texts), np.uint8).astype(np.int16) + 1
    found = np.append(repeated_strings(codes), False)
    change = np.flatnonzero(np.diff(np.concatenate([[False], found]).astype(np.int8)))
    a, b = change[::2], change[1::2]
    row = np.searchsorted(ends, a, "right")
    begin = (ends - [len(t) + 1 for t in texts])[row]
    return pa.table(
        {"anchor": table["anchor"].take(pa.array(row)), "content": table["content"].take(pa.array(row)), "a": a - begin, "b": b - begin}
    )


def _cut(batches):
    for batch in batches:
        data, offsets = utf8(batch.column(1))
        for k, pieces in enumerate(batch.column(2).to_pylist()):
            text = data[offsets[k] : offsets[k + 1]]
            yield pa.RecordBatch.from_arrays(
                [
                    *[pa.array([p[c] for p in pieces], pa.int64()) for c in ("anchor", "content")],
                    pa.array([text[p["start"] : p["start"] + p["run"] + LENGTH - 1].tobytes() for p in pieces], pa.binary()),
                ],
                ["anchor", "content", "bytes"],
            )


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """(``id``, ``ranges``): byte ranges, from and to, of each text that lie in strings that repeat. Texts without any are left out."""
    segment = ["anchor", "content"]
    found = materialize(docs.mapInArrow(_anchored, "id long, anchor long, content long, start long, run long"))
    again = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    found = materialize(found.join(again, "anchor"))
    kinds = found.groupBy(*segment).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "start", "run")).alias("at"))
    kinds = materialize(kinds)
    mixed_up = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("anchor")
    pieces = kinds.join(mixed_up, "anchor").groupBy("at.id").agg(F.collect_list(F.struct(*segment, "at.start", "at.run")).alias("pieces"))
    texts = materialize(docs.join(pieces, "id").select("id", "text", "pieces").mapInArrow(_cut, "anchor long, content long, bytes binary"))
    met = paired_parts(texts, ["anchor"], "content", BLOCK)
    parts = cells(met, ["anchor", "one", "two"], CELL).applyInArrow(_search, "anchor long, content long, a long, b long")
    whole = kinds.where("n > 1").select(*segment, F.lit(0).cast("long").alias("a"), F.col("at.run").alias("b"))
    repeated = parts.join(kinds.where("n > 1"), segment, "left_anti").unionByName(whole)
    repeated = repeated.groupBy(*segment).agg(F.collect_set(F.struct("a", "b")).alias("ranges"))
    span = lambda r: F.struct((F.col("start") + r["a"]).alias("a"), (F.col("start") + r["b"] + LENGTH - 1).alias("b"))
    spans = found.join(repeated, segment).select("id", F.transform("ranges", span).alias("ranges"))
    return spans.groupBy("id").agg(F.flatten(F.collect_list("ranges")).alias("ranges"))


def _removed(batches):
    for batch in batches:
        data, offsets = utf8(batch.column(1))
        out = []
        for k, ranges in enumerate(batch.column(2).to_pylist()):
            text = data[offsets[k] : offsets[k + 1]]
            steps = np.zeros(len(text) + 1, np.int64)
            for r in ranges or []:
                steps[r["a"]] += 1
                steps[r["b"]] -= 1
            gone = np.cumsum(steps[:-1]) > 0
            spans = np.count_nonzero(gone & ~np.concatenate([[False], gone[:-1]]))
            out.append((len(text), int(gone.sum()), int(spans), text[~gone].tobytes()))
        columns = list(zip(*out)) or [[]] * 4
        types = [pa.int64()] * 3 + [pa.binary()]
        yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, t) for c, t in zip(columns, types)]], ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per text: ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the remaining bytes.

    A byte goes if a ``LENGTH``-byte string over it also starts anywhere else, in the same text or another;
    strings are judged on the input. A cut can fall inside a UTF-8 character, so the rest is bytes. Null
    texts are empty. Keys are longs that may repeat or be null: each row is a text of its own.
    """
    docs = df.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    docs = materialize(docs.withColumn("id", F.monotonically_increasing_id()))
    joined = docs.join(repeated_ranges(docs.select("id", "text")), "id", "left").select("key", "text", "ranges")
    return joined.mapInArrow(_removed, "id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each of ``documents`` repeats in 200-byte strings, and a checksum of what is left."""
    found = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
