"""Near-duplicate texts: an exact Jaccard join of word n-gram sets behind an R-tree of count vectors.

1. Texts with equal sets form one class, and one document stands for it.
2. Classes are dealt into cells by ``BANDS`` keys of ``ROWS`` minimum hashes each. Two sets with a
   similarity of 0.75 share no cell with a chance of 3 in 10 billion, and more similar ones with less.
3. Each set is compared with the lowest of the first members of its cells, then with those among the others that
   are still unconnected with it. That links most copies of a text in steps proportional to their number.
4. Cells that still hold members of several components are searched in full: n-grams are hashed into
   ``GROUPS`` groups, a set's counts per group are a point, and the points are packed into an R-tree.
   The sum of the smaller coordinates bounds what two sets, or a set and all sets below a node, can
   have in common; only pairs that pass the bound are verified on their sets.

Only links that join components matter to the result, so copies are never expanded into all pairs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleet_spark.llm.blocks import block_edges, cells, paired_parts
from fleet_spark.llm.components import components
from fleet_spark.llm.rows import bucketed, packed
from fleet_spark.llm.text import VISIBLE, annotated, mixed, words
from fleet_spark.operators.ranking import materialize

BANDS, ROWS = 40, 3
GROUPS = 256
FAN = 16
BLOCK = 4096
IN_BLOCK = ["band", "cell", "one", "two"]


def ngram_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed n-grams of each text, sorted, end to end, and their offsets. Shorter texts are one n-gram."""
    hashes, first = words(data, offsets, VISIBLE)
    count = np.diff(first)
    doc = np.repeat(np.arange(len(count)), count)
    start = np.arange(len(hashes))
    length = np.minimum(n, count[doc])
    whole = start + length <= first[doc + 1]
    whole &= (length == n) | (start == first[doc])
    start, length, doc = start[whole], length[whole], doc[whole]
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    total = length.astype(np.uint64)
    for k in range(n):
        word = np.where(k < length, padded[start + k], np.uint64(0))
        total = mixed(total * np.uint64(0x9E3779B97F4A7C15) + word)
    order = np.lexsort((total, doc))
    total, doc = total[order], doc[order]
    new = np.ones(len(total), bool)
    new[1:] = (total[1:] != total[:-1]) | (doc[1:] != doc[:-1])
    return total[new], np.searchsorted(doc[new], np.arange(len(count) + 1))


def _signatures(n: int):
    factors = np.random.default_rng(5).integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(data, offsets):
        sets, first = ngram_sets(data, offsets, n)
        size = np.diff(first)
        some = np.flatnonzero(size)
        keys = np.zeros((len(size), BANDS), np.uint64)
        for k, factor in enumerate(factors if len(some) else []):
            low = np.minimum.reduceat(sets * factor, first[some])
            keys[some, k // ROWS] = mixed(keys[some, k // ROWS] + low + np.uint64(k))
        digests = [hashlib.md5(sets[a:b].tobytes()).digest() if a < b else None for a, b in zip(first[:-1], first[1:])]
        return [size, digests, list(keys.view(np.int64))]

    return sign


def _sets(n: int):
    def build(data, offsets):
        sets, first = ngram_sets(data, offsets, n)
        rows = [sets[a:b] for a, b in zip(first[:-1], first[1:])]
        counts = [np.bincount((r >> np.uint64(40)).astype(np.int64) % GROUPS, minlength=GROUPS).astype(np.uint32).tobytes() for r in rows]
        return [[r.tobytes() for r in rows], counts]

    return build


def _verified(percent: int):
    def check(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return check


class CountTree:
    """R-tree of count vectors. Nodes hold the largest count of each group and the smallest set size below them."""

    def __init__(self, counts: np.ndarray):
        size = counts.sum(axis=1, dtype=np.int64)
        self.order = np.lexsort((*counts.T[:4], size))  # neighbours have like sizes, then like counts
        top, small = counts[self.order], size[self.order]
        self.levels = [(top, small)]
        while len(top) > FAN:
            edges = np.arange(0, len(top), FAN)
            top, small = np.maximum.reduceat(top, edges), np.minimum.reduceat(small, edges)
            self.levels.append((top, small))

    def search(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Points whose bound allows the wanted similarity with ``query``: overlap / union >= percent / 100."""
        size, nodes = query.sum(dtype=np.int64), np.arange(len(self.levels[-1][0]))
        for level, (top, small) in reversed(list(enumerate(self.levels))):
            bound = np.minimum(top[nodes], query).sum(axis=1, dtype=np.int64)
            nodes = nodes[(100 + percent) * bound >= percent * (size + small[nodes])]
            if level:
                below = len(self.levels[level - 1][0])
                nodes = (nodes[:, None] * FAN + np.arange(FAN)).ravel()
                nodes = nodes[nodes < below]
        return self.order[nodes]


def _searched(percent: int):
    def search(table):
        table, edges = block_edges(table, IN_BLOCK)
        ids, root, part, one, two = (table[c].to_numpy() for c in ("id", "root", "part", "one", "two"))
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint32).reshape(-1, GROUPS)
        band, keys = table["band"].to_numpy(), table["keys"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
        pairs = [np.zeros((2, 0), np.int64)]
        for i, j in zip(edges[:-1], edges[1:]):
            left, right = (i + np.flatnonzero(part[i:j] == side) for side in (one[i], two[i]))
            # a pair between components has a member outside the largest one, and that member is searched for
            names, often = np.unique(root[i:j], return_counts=True)
            largest = names[np.argmax(often)]
            for rows, others in ((left, right), (right, left))[: 1 + (one[i] != two[i])]:
                rows = rows[root[rows] != largest]
                tree = CountTree(counts[others]) if len(rows) and len(others) else None
                for row in rows if tree else []:
                    near = others[tree.search(counts[row], percent)]
                    near = near[root[near] != root[row]]
                    # a pair that meets in several cells is named in the first of them
                    near = near[np.argmax(keys[near] == keys[row], axis=1) == band[row]]
                    pairs.append(np.stack([np.full(len(near), ids[row]), ids[near]]))
        a, b = np.unique(np.sort(np.concatenate(pairs, axis=1), axis=0), axis=1)
        return pa.table({"a": a, "b": b})

    return search


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: ``id``, ``size`` (of its n-gram set) and ``component`` (smallest id that links reach).

    Two texts link if their sets' intersection is at least ``percent`` hundredths of their union. A text of fewer
    than ``n`` words is one n-gram; null texts and texts without words have an empty set and link with nothing.
    Keys are unique longs; a row with a null key links with nothing.
    """
    docs = df.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("body"))
    fields = {"size": T.LongType(), "digest": T.BinaryType(), "keys": T.ArrayType(T.LongType())}
    signed = materialize(annotated(docs, "body", fields, lambda: _signatures(n), ["id"]).select("row.id", *fields))
    classes = signed.where("digest is not null").groupBy("digest").agg(F.min("id").alias("id"), F.any_value("keys").alias("keys"))
    entries = materialize(classes.where("id is not null").select("id", F.posexplode("keys").alias("band", "cell")))
    firsts = entries.groupBy("band", "cell").agg(F.min("id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    shared = materialize(entries.join(firsts, ["band", "cell"]))
    wanted = shared.select("id").distinct()
    fields = {"set": T.BinaryType(), "counts": T.BinaryType()}
    sets = bucketed(annotated(docs.join(wanted, "id"), "body", fields, lambda: _sets(n), ["id"]).select("row.id", *fields), "id")

    def verified(pairs: DataFrame) -> DataFrame:
        side = lambda c: sets.select(F.col("id").alias(c), F.col("set").alias(f"set_{c}"))
        return materialize(pairs.distinct().join(side("a"), "a").join(side("b"), "b").mapInArrow(_verified(percent), "a long, b long"))

    def rooted(links: DataFrame) -> DataFrame:
        roots = components(links).withColumnRenamed("node", "id")
        return shared.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))

    # most members link with the lowest of all first ones that they meet; only the others need to try the rest
    links = verified(shared.where("a < id").groupBy(F.col("id").alias("b")).agg(F.min("a").alias("a")).select("a", "b"))
    known = materialize(rooted(links))
    firsts = known.select(F.col("id").alias("a"), F.col("root").alias("first_root")).distinct()
    apart = known.join(firsts, "a").where("a < id and root != first_root")
    links = materialize(links.unionByName(verified(apart.select("a", F.col("id").alias("b")))))
    known = materialize(rooted(links))
    open_cells = known.groupBy("band", "cell").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    left = known.join(open_cells.select("band", "cell"), ["band", "cell"]).select("band", "cell", "id", "root")
    points = materialize(sets.select("id", "counts").join(signed.select("id", "keys"), "id"))
    met = paired_parts(left, ["band", "cell"], "id", BLOCK).join(points, "id")
    found = cells(met, IN_BLOCK).applyInArrow(_searched(percent), "a long, b long")
    roots = components(links.unionByName(verified(found)))
    members = classes.select("digest", F.col("id").alias("first")).join(roots.withColumnRenamed("node", "first"), "first", "left")
    return signed.join(members, "digest", "left").select("id", "size", F.coalesce("root", "first", "id").alias("component"))


def without_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """One document of each component, unchanged: the one with the smallest key, nulls last. Keys may repeat."""
    rows = bucketed(packed(df, at=F.monotonically_increasing_id()), "at")
    linked = near_duplicates(rows, "at", f"row.`{text}`", **how).where("component < id").select(F.col("id").alias("at"), "component")
    linked = materialize(linked)
    members = linked.unionByName(linked.select(F.col("component").alias("at"), "component").distinct())
    order = F.struct(F.col("key").isNull(), "key", "at")
    kept = rows.select("at", F.col(f"row.`{key}`").alias("key")).join(members, "at").groupBy("component").agg(F.min(order)["at"].alias("at"))
    gone = materialize(members.join(kept, "at", "left_anti").select("at"))
    return rows.join(gone, "at", "left_anti").select("row.*")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set size and component of each of ``documents``, for five words and a similarity of 0.75."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))
