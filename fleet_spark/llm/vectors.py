"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by random signs and fast Hadamard transforms, and its hash is the coordinate
axis it then lies closest to, with its sign. Two turns make a bucket, and ``TABLES`` pairs of turns
are used. Each vector is put into its own bucket and, for each of the two turns, into the one
with the second closest axis, so that a pair on both sides of a border still meets. Pairs that
share a bucket and a label are compared by cosine in double precision.

Equal vectors are compared once. A bucket with more than ``BLOCK`` vectors is cut into parts and each two
parts meet in a task of their own. Only counts and one link per vector leave a task, never its pairs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_spark.llm.blocks import block_edges, cells, paired_parts
from fleet_spark.llm.components import components, forest
from fleet_spark.operators.ranking import materialize

TABLES = 10
PROBES = 3
BLOCK = 2048
IN_BLOCK = ["label", "width", "bucket", "one", "two"]


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width = x.shape
    step = 1
    while step < width:
        x = x.reshape(n, -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        step *= 2
    return x.reshape(n, width)


def buckets(x: np.ndarray, seed: int = 11) -> np.ndarray:
    """Bucket numbers of unit vectors: one row per vector, one column per table and probe."""
    width = 1 << max(x.shape[1] - 1, 1).bit_length()
    padded = np.zeros((len(x), width))
    padded[:, : x.shape[1]] = x
    rng, out = np.random.default_rng(seed), []
    for table in range(TABLES):
        best = []
        for _ in range(2):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * rng.choice([-1.0, 1.0], width)) / np.sqrt(width)
            near = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            size = np.take_along_axis(turned, near, 1)
            swap = np.abs(size[:, 0]) < np.abs(size[:, 1])
            near[swap], size[swap] = near[swap, ::-1], size[swap, ::-1]
            best.append(2 * near + (size < 0))
        (a, a2), (b, b2) = best[0].T, best[1].T
        out += [(table * 2 * width + p) * 2 * width + q for p, q in ((a, b), (a2, b), (a, b2))]
    return np.stack(out, axis=1)


def _usable(values) -> np.ndarray | None:
    """The vector scaled to length 1, or None if it cannot be compared."""
    if values is None or not len(values) or any(v is None for v in values):
        return None
    x = np.asarray(values, np.float64)
    size = np.abs(x).max()
    if not np.isfinite(size) or size == 0:
        return None
    x = x / size
    return x / np.sqrt(x @ x)


def _units(batches):
    for batch in batches:
        found = [_usable(v) for v in batch.column("vector").to_pylist()]
        digests = [None if x is None else hashlib.md5(x.tobytes()).digest() for x in found]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("label"), pa.array(found, pa.list_(pa.float64())), pa.array(digests, pa.binary())],
            ["id", "label", "unit", "digest"],
        )


def _entries(batches):
    for batch in batches:
        rows = batch.column("unit").to_pylist()
        for width in {len(r) for r in rows}:  # vectors of different widths never meet
            chosen = [i for i, r in enumerate(rows) if len(r) == width]
            codes = buckets(np.array([rows[i] for i in chosen]))
            part = batch.take(pa.array(chosen))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array([width] * len(part), pa.int32()), pa.array(list(codes), pa.list_(pa.int64()))],
                [*part.schema.names, "width", "codes"],
            )


def _linked(units, codes, left, right, bucket: int, threshold: float):
    """Pairs of rows from ``left`` and ``right`` at or above the threshold for which ``bucket`` is the first that they share."""
    table_of = np.arange(codes.shape[1]) // PROBES
    here = table_of[np.argmax(codes[left[0]] == bucket)]
    for start in range(0, len(left), 256):
        rows = left[start : start + 256]
        a, b = np.nonzero(units[rows] @ units[right].T >= threshold)
        a, b = rows[a], right[b]
        if left is right:
            a, b = a[a < b], b[a < b]
        for at in range(0, len(a), 1 << 16):
            p, q = a[at : at + (1 << 16)], b[at : at + (1 << 16)]
            first = np.ones(len(p), bool)
            for t in range(here + 1):
                x, y = codes[p][:, table_of == t], codes[q][:, table_of == t]
                shared = (x[:, :, None] == y[:, None, :]).any(axis=2)
                first &= ~(shared & ((x < bucket) | (t < here))).any(axis=1)
            yield p[first], q[first]


def _compare(threshold: float):
    def blocks(table):
        """Compares the vectors of each block of one cell."""
        table, edges = block_edges(table, IN_BLOCK)
        ids, copies, part, bucket, one, two = (table[c].to_numpy() for c in ("id", "copies", "part", "bucket", "one", "two"))
        codes = np.stack(table["codes"].to_numpy())
        links, pairs = np.zeros(len(ids), np.int64), [np.zeros((2, 0), np.int64)]
        vectors = table["unit"].to_numpy()
        for i, j in zip(edges[:-1], edges[1:]):
            if j - i < 2:
                continue
            rows = np.arange(j - i)
            left = rows if one[i] == two[i] else rows[part[i:j] == one[i]]
            right = left if one[i] == two[i] else rows[part[i:j] == two[i]]
            if not len(left) or not len(right):
                continue
            for p, q in _linked(np.stack(vectors[i:j]), codes[i:j], left, right, bucket[i], threshold):
                np.add.at(links, i + p, copies[i + q])
                np.add.at(links, i + q, copies[i + p])
                pairs.append(np.stack([i + p, i + q]))
        root = forest(len(ids), *np.concatenate(pairs, axis=1))
        some = np.flatnonzero(links)
        return pa.table({"id": ids[some], "links": links[some], "other": ids[root[some]]})

    return blocks


def near_duplicates(df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", threshold: float = 0.93) -> DataFrame:
    """One row per vector: ``id``, ``n_links``, ``component`` and ``kept`` (it is the smallest id of its component).

    Vectors link if their labels are equal and their cosine is at least ``threshold``. Rows whose label or
    vector is null, or whose vector is empty, zero or holds a null or non-finite value, link with nothing.
    """
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    units = materialize(rows.mapInArrow(_units, "id long, label string, unit array<double>, digest binary"))
    usable = units.where("digest is not null and label is not null")
    distinct = usable.groupBy("label", "digest").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("unit").alias("unit"))
    distinct = materialize(distinct)
    schema = "id long, label string, copies long, unit array<double>, width int, codes array<long>"
    entries = distinct.select("id", "label", "copies", "unit").mapInArrow(_entries, schema)
    entries = materialize(entries).withColumn("bucket", F.explode(F.array_distinct("codes")))
    place = ["label", "width", "bucket"]
    met = paired_parts(entries, place, "id", BLOCK)
    found = cells(met, IN_BLOCK).applyInArrow(_compare(threshold), "id long, links long, other long")
    found = materialize(found)
    roots = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = distinct.select("label", "digest", F.col("id").alias("first"), "copies")
    classes = classes.join(links.withColumnRenamed("id", "first"), "first", "left").join(roots.withColumnRenamed("node", "first"), "first", "left")
    out = units.join(classes, ["label", "digest"], "left").select(
        "id",
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).cast("long").alias("n_links"),
        F.coalesce("root", "first", "id").alias("component"),
    )
    return out.withColumn("kept", F.col("component") == F.col("id"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all ``embeddings``."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")
