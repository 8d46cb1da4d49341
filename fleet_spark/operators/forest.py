"""Random forests whose trees are grown by tasks and kept as a table, so neither rows nor trees pass through the driver.

Every feature is cut into at most 32 bins. As long as a node holds more rows than one task should take, all tasks count
its rows per bin and the best split follows from the sums. Smaller nodes get their rows together, and one task finishes
each. All counts are whole numbers and all draws come from hashes, so a forest does not depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_spark.operators.ranking import materialize

BINS = 32
EDGE_ROWS = 10_000  # the edges of the bins come from about so many rows
TOGETHER = 50_000  # a node of at most so many rows is finished by one task; counts of 2**17 rows fit into `_counts`
SLICE_ROWS = 400_000  # rows that meet a group of trees in one task when they are scored
TREES_TOGETHER = 20
ONE = 1 << 40  # leaf shares are summed as whole multiples of 1 / ONE, in any order

NODE = np.dtype([("feature", "i2"), ("bin", "u1"), ("left", "i4"), ("share", "f8")])  # feature -1: a leaf; right = left + 1
DRAWS = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(8)])  # a bootstrap takes a row 0, 1, 2, ... times


def _weights(keys: np.ndarray, tree: int) -> np.ndarray:
    """How often the bootstrap sample of a tree holds each row."""
    with np.errstate(over="ignore"):
        z = keys.view(np.uint64) + np.uint64(tree + 1) * np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z = z ^ (z >> np.uint64(31))
    return np.searchsorted(DRAWS, (z >> np.uint64(11)) * 2.0**-53, side="right")


def _tried(seed: int, tree: int, place: int, level: int, nodes: int, width: int) -> np.ndarray:
    """The features that each node of a level may split on: the square root of their number, drawn per node."""
    draws = np.random.default_rng([seed, tree, place, level]).random((nodes, width))
    return np.argsort(draws, axis=1)[:, : math.ceil(math.sqrt(width))]


def _counts(flat: np.ndarray, start: np.ndarray, slot: np.ndarray, packed: np.ndarray, tried: np.ndarray) -> np.ndarray:
    """Rows, weight and positive weight per node, tried feature and bin; ``packed`` holds all three in one exact double."""
    out = np.empty((3, *tried.shape, BINS), np.int64)
    for j in range(tried.shape[1]):
        at = slot * BINS + flat[start + tried[slot, j]]
        sums = np.bincount(at, packed, len(tried) * BINS).astype(np.int64).reshape(-1, BINS)
        out[0, :, j], out[1, :, j], out[2, :, j] = sums & 0x1FFFF, sums >> 17 & 0x3FFFF, sums >> 35
    return out


def _packed(weight: np.ndarray, positive: np.ndarray) -> np.ndarray:
    return (1 + (weight << 17) + (weight * positive << 35)).astype(np.float64)


def _best(counts: np.ndarray, tried: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature (-1 if no split lowers the Gini impurity) and bin per node, and the counts of its left and right side."""
    left = counts.cumsum(axis=3)
    right = left[..., -1:] - left

    def purity(side):
        return (side[2] ** 2.0 + (side[1] - side[2]) ** 2.0) / np.maximum(side[1], 1)

    gain = purity(left) + purity(right) - purity(left[..., -1:])
    gain[(left[0] < least) | (right[0] < least)] = -1
    gain = gain.reshape(len(tried), -1)
    at = gain.argmax(axis=1)
    nodes, (j, cut) = np.arange(len(tried)), np.divmod(at, BINS)
    feature = np.where(gain[nodes, at] > 1e-9 * left[1, :, 0, -1], tried[nodes, j], -1)
    return feature, cut, left[:, nodes, j, cut], right[:, nodes, j, cut]


def _split(nodes: np.ndarray, which: np.ndarray, best) -> tuple[np.ndarray, np.ndarray]:
    """Splits the nodes numbered ``which``; returns all nodes, and the counts of the new ones, which are the last."""
    feature, cut, left, right = best
    inner = feature >= 0
    new = np.zeros(2 * int(inner.sum()), NODE)
    counts = np.stack([left[:, inner], right[:, inner]], axis=2).reshape(3, -1)
    new["feature"], new["share"] = -1, counts[2] / np.maximum(counts[1], 1)
    at = which[inner]
    nodes["feature"][at], nodes["bin"][at] = feature[inner], cut[inner]
    nodes["left"][at] = len(nodes) + 2 * np.arange(len(at))
    return np.concatenate([nodes, new]), counts


def _open(counts: np.ndarray, least: int) -> np.ndarray:
    return (counts[0] >= 2 * least) & (counts[2] > 0) & (counts[2] < counts[1])


def _finished(x: np.ndarray, weight: np.ndarray, positive: np.ndarray, least: int, seed: int, tree: int, place: int) -> np.ndarray:
    """The nodes of the tree over some rows, level by level, its root first."""
    nodes = np.zeros(1, NODE)
    nodes["feature"], nodes["share"] = -1, (weight * positive).sum() / max(weight.sum(), 1)
    width, flat = x.shape[1], x.ravel()
    start, slot, packed = np.arange(len(x)) * width, np.zeros(len(x), np.int64), _packed(weight, positive)
    which, level = np.zeros(1, np.int64), 1
    while len(which) and len(start):
        tried = _tried(seed, tree, place, level, len(which), width)
        best = _best(_counts(flat, start, slot, packed, tried), tried, least)
        size = len(nodes)
        nodes, counts = _split(nodes, which, best)
        going = _open(counts, least)
        # a row goes on if its node was split and the side it falls on may be split again
        row = best[0][slot] >= 0
        start, slot, packed = start[row], slot[row], packed[row]
        side = nodes["left"][which[slot]] - size + (flat[start + best[0][slot]] > best[1][slot])
        row = going[side]
        start, packed = start[row], packed[row]
        slot = (np.cumsum(going) - 1)[side[row]]
        which, level = size + np.flatnonzero(going), level + 1
    return nodes


def _leaves(nodes: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The leaf of each row."""
    feature, cut, left = (np.ascontiguousarray(nodes[c]) for c in ("feature", "bin", "left"))
    at, flat, rows = np.zeros(len(x), np.int64), x.ravel(), np.arange(len(x))
    while True:
        now = at[rows]
        inner = feature[now] >= 0
        rows, now = rows[inner], now[inner]
        if not len(rows):
            return at
        at[rows] = left[now] + (flat[rows * x.shape[1] + feature[now]] > cut[now])


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def _blocks(batches: Iterator[pa.RecordBatch], width: int):
    """Bins, key and label of up to about ``TOGETHER`` rows at a time."""
    held = []

    def block():
        t = pa.Table.from_batches(held)
        return _matrix(t["bins"], width), t["key"].to_numpy(), t["label"].to_numpy().astype(np.int64)

    for batch in batches:
        if held and sum(b.num_rows for b in held) + batch.num_rows > TOGETHER:
            yield block()
            held = []
        held.append(batch)
    if sum(b.num_rows for b in held):
        yield block()


def _binned(rows: DataFrame, edges: list[np.ndarray]) -> DataFrame:
    """Replaces the vector ``features`` by ``bins``, one byte per feature."""
    keep = [c for c in rows.columns if c != "features"]

    def run(batches):
        for b in batches:
            values = b["features"].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(edges))
            bins = np.stack([np.searchsorted(e, values[:, i], side="left") for i, e in enumerate(edges)], axis=1)
            data = bins.astype(np.uint8).tobytes()
            cells = [data[i : i + len(edges)] for i in range(0, len(data), len(edges))]
            yield pa.RecordBatch.from_arrays([*[b[c] for c in keep], pa.array(cells, pa.binary())], names=[*keep, "bins"])

    table = rows.select(*keep, vector_to_array("features").alias("features"))
    return table.mapInArrow(run, table.select(*keep, F.lit(b"").alias("bins")).schema)


def _edges(rows: DataFrame, n: int) -> list[np.ndarray]:
    """Per feature the upper edges of all bins but the last, halfway between values of rows drawn by their key."""
    drawn = rows if n <= EDGE_ROWS else rows.where(F.pmod("key", F.lit(1 << 30)) < F.lit(int((1 << 30) * EDGE_ROWS / n)))
    values = np.array([r[0] for r in drawn.select(vector_to_array("features")).collect()])
    edges = []
    for column in values.T:
        known = np.unique(column)
        if len(known) > BINS:
            known = np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1), method="lower"))[:BINS]
        edges.append((known[:-1] + known[1:]) / 2)
    return edges


class Forest:
    """A fitted forest: the upper nodes of each tree, and a table of the parts below them."""

    def __init__(self, edges: list[np.ndarray], tops: list[np.ndarray], parts: DataFrame):
        self.edges, self.tops, self.parts = edges, tops, parts

    def score(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` without their vector ``features``, with the mean share of positives in the leaves they reach."""
        keep = [c for c in rows.columns if c != "features"]
        table = materialize(_binned(rows, self.edges).withColumn("_row", F.monotonically_increasing_id()))
        slices = math.ceil(table.count() / SLICE_ROWS) or 1
        tops, width, groups = self.tops, len(self.edges), math.ceil(len(self.tops) / TREES_TOGETHER)
        numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        left = table.select("_row", "bins", F.pmod(F.xxhash64("_row"), F.lit(slices)).cast("int").alias("slice"), numbers(groups).alias("group"))
        right = self.parts.select("tree", "place", "nodes", F.pmod("tree", F.lit(groups)).cast("int").alias("group"), numbers(slices).alias("slice"))

        def run(key, some, parts):
            x = _matrix(some["bins"], width)
            total = np.zeros(len(x), np.int64)
            below = {}
            for part in parts.select(["tree", "place", "nodes"]).to_pylist():
                below.setdefault(part["tree"], []).append((part["place"], np.frombuffer(part["nodes"], NODE)))
            for tree in range(key[0].as_py(), len(tops), groups) if len(x) else ():
                whole, size = [tops[tree].copy()], len(tops[tree])
                for place, nodes in below.get(tree, ()):
                    nodes = nodes.copy()
                    nodes["left"] += size
                    whole[0][place] = nodes[0]
                    whole.append(nodes)
                    size += len(nodes)
                nodes = np.concatenate(whole)
                total += np.rint(nodes["share"] * ONE).astype(np.int64)[_leaves(nodes, x)]
            return pa.table({"_row": some["_row"], "part": total})

        met = left.groupBy("group", "slice").cogroup(right.groupBy("group", "slice")).applyInArrow(run, "_row long, part long")
        share = met.groupBy("_row").agg((F.sum("part") / F.lit(float(ONE * len(tops)))).alias(name))
        return table.join(share, "_row").select(*keep, name)


def fit(rows: DataFrame, label: str, trees: int, least: int, seed: int) -> Forest:
    """Grows ``trees`` trees on bootstrap samples of ``rows``, whose vector ``features`` predicts the 0/1 ``label``.

    Each leaf holds at least ``least`` different rows; nothing bounds the depth.
    """
    spark = rows.sparkSession
    others = [F.col(c) for c in rows.columns if c != "features"]
    keyed = rows.select("features", F.col(label).cast("int").alias("label"), F.xxhash64(F.lit(seed), *others).alias("key"))
    n = keyed.count()
    edges = _edges(keyed, n)
    width = len(edges)
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(n / TOGETHER))
    table = materialize(_binned(keyed, edges)).repartition(tasks)

    tops = [np.array([(-1, 0, 0, 0.0)], NODE) for _ in range(trees)]
    small = [[0] if n <= TOGETHER else [] for _ in tops]  # nodes that one task finishes
    large = [[] if n <= TOGETHER else [0] for _ in tops]  # nodes that all tasks count
    level = 0
    while any(large):
        level += 1
        for t, found in _counted_splits(table, tops, large, width, least, seed, level):
            size = len(tops[t])
            tops[t], counts = _split(tops[t], np.array(large[t]), found)
            going = _open(counts, least)
            small[t] += (size + np.flatnonzero(going & (counts[0] <= TOGETHER))).tolist()
            large[t] = (size + np.flatnonzero(going & (counts[0] > TOGETHER))).tolist()

    def deal(batches):
        for x, key, y in _blocks(batches, width):
            for t, top in enumerate(tops):
                weight = _weights(key, t)
                rows = np.flatnonzero(weight)
                at = _leaves(top, x[rows])
                order = np.argsort(at, kind="stable")
                rows, at = rows[order], at[order]
                ends = [(p, *np.searchsorted(at, [p, p + 1])) for p in small[t]]
                cells = [(p, x[rows[a:b]].tobytes(), (2 * weight + y)[rows[a:b]].astype(np.uint8).tobytes()) for p, a, b in ends if a < b]
                if cells:
                    place, bins, drawn = zip(*cells)
                    arrays = [pa.array([t] * len(cells), pa.int32()), pa.array(place, pa.int32()), pa.array(bins, pa.binary()), pa.array(drawn, pa.binary())]
                    yield pa.RecordBatch.from_arrays(arrays, names=["tree", "place", "bins", "drawn"])

    def finish(key, some):
        tree, place = (k.as_py() for k in key)
        drawn = np.frombuffer(b"".join(some["drawn"].to_pylist()), np.uint8).astype(np.int64)
        nodes = _finished(_matrix(some["bins"], width), drawn >> 1, drawn & 1, least, seed, tree, place)
        return pa.table({"tree": pa.array([tree], pa.int32()), "place": pa.array([place], pa.int32()), "nodes": pa.array([nodes.tobytes()], pa.binary())})

    dealt = table.mapInArrow(deal, "tree int, place int, bins binary, drawn binary")
    parts = dealt.groupBy("tree", "place").applyInArrow(finish, "tree int, place int, nodes binary")
    return Forest(edges, tops, materialize(parts))


def _counted_splits(table: DataFrame, tops, large, width: int, least: int, seed: int, level: int):
    """The best split of every large node, by tree, from counts that all tasks add up."""

    def tried(t):
        return _tried(seed, t, 0, level, len(large[t]), width)

    def count(batches):
        sums = {}
        for x, key, y in _blocks(batches, width):
            for t, which in enumerate(large):
                if which:
                    weight = _weights(key, t)
                    slots = np.full(len(tops[t]), -1)
                    slots[which] = np.arange(len(which))
                    rows = np.flatnonzero(weight)
                    slot = slots[_leaves(tops[t], x[rows])]
                    rows, slot = rows[slot >= 0], slot[slot >= 0]
                    found = _counts(x.ravel(), rows * width, slot, _packed(weight[rows], y[rows]), tried(t))
                    sums[t] = sums[t] + found if t in sums else found
        for t, found in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([t], pa.int32()), pa.array([found.tobytes()], pa.binary())], names=["tree", "counts"])

    def choose(key, some):
        t = key[0].as_py()
        shape = (3, *tried(t).shape, BINS)
        total = sum(np.frombuffer(c.as_py(), np.int64).reshape(shape) for c in some["counts"])
        feature, cut, left, right = _best(total, tried(t), least)
        found = np.concatenate([[feature, cut], left, right]).astype(np.int64)
        return pa.table({"tree": pa.array([t], pa.int32()), "best": pa.array([found.tobytes()], pa.binary())})

    counted = table.mapInArrow(count, "tree int, counts binary")
    for r in counted.groupBy("tree").applyInArrow(choose, "tree int, best binary").collect():  # a few numbers per large node
        found = np.frombuffer(r["best"], np.int64).reshape(8, -1)
        yield r["tree"], (found[0], found[1], found[2:5], found[5:8])
