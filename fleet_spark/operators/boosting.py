"""Gradient-boosted trees from sums that tasks take over rows they keep in memory.

Features are cut into bins as for forests. One short job per level of a tree adds up the slopes of the loss per node and
bin; the best splits follow from these sums. All sums are whole numbers, so the trees do not depend on partitioning.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_spark.operators import forest
from fleet_spark.operators.ranking import materialize

ONE = 1 << 20  # slopes of the loss are summed as whole multiples of 1 / ONE
NO_CUT = 255  # all rows of the node go left
KEPT = 10  # after so many rounds the rows' scores are kept, so that tasks apply no more trees than these


def _down(x: np.ndarray, at: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """The place of each row one level below, among twice as many nodes; ``x`` holds a line per feature."""
    return 2 * at + (x[feature[at], np.arange(len(at))] > cut[at])


def _values(x: np.ndarray, trees) -> np.ndarray:
    """Sum over trees, each given as features and cuts per level and values per leaf, of the values that the rows reach."""
    total = np.zeros(x.shape[1])
    for levels, value in trees:
        at = np.zeros(x.shape[1], np.int64)
        for feature, cut in levels:
            at = _down(x, at, feature, cut)
        total += value[at]
    return total


@dataclass
class Boosted:
    edges: list[np.ndarray]
    start: float
    trees: list

    def score(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` without their vector ``features``, with the probability of a positive."""
        table = forest._binned(rows, self.edges)
        keep = [c for c in table.columns if c != "bins"]
        width, start, trees = len(self.edges), self.start, self.trees

        def run(batches):
            for b in batches:
                x = np.ascontiguousarray(forest._matrix(b["bins"], width).T)
                p = np.exp(-np.logaddexp(0, -start - _values(x, trees)))
                yield pa.RecordBatch.from_arrays([*[b[c] for c in keep], pa.array(p)], names=[*keep, name])

        return table.mapInArrow(run, table.select(*keep, F.lit(0.0).alias(name)).schema)


def _splits(sums: np.ndarray, first: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature and cut per node, and the sums of its left and right side, from sums per slope, node and bin.

    ``of`` is the feature of each bin and ``first`` the first bin of each feature.
    """
    upto = np.concatenate([np.zeros((*sums.shape[:2], 1), np.int64), sums.cumsum(axis=2)], axis=2)
    left = upto[..., 1:] - upto[..., first[of]]
    whole = upto[..., [first[1] if len(first) > 1 else len(of)]]
    right = whole - left

    def fit(side):
        return side[0].astype(np.float64) ** 2 / (side[1] + ONE)

    gain = fit(left) + fit(right) - fit(whole)
    best = gain.argmax(axis=1)
    nodes = np.arange(len(best))
    split = gain[nodes, best] > 1e-9 * ONE
    cut = np.where(split, best - first[of[best]], NO_CUT)
    left = np.where(split, left[:, nodes, best], whole[..., 0])
    return of[best], cut, np.stack([left, whole[..., 0] - left], axis=2).reshape(2, -1)


def _sums(x: np.ndarray, y: np.ndarray, total: np.ndarray, levels, sizes: np.ndarray) -> np.ndarray:
    """First and second slopes of the loss, summed per node below ``levels`` and bin."""
    at = np.zeros(len(y), np.int64)
    for feature, cut in levels:
        at = _down(x, at, feature, cut)
    p = np.exp(-np.logaddexp(0, -total))
    slopes, nodes = (np.rint((y - p) * ONE), np.rint(p * (1 - p) * ONE)), 2 ** len(levels)
    cells = [at * size + column for size, column in zip(sizes, x)]
    found = [[np.bincount(c, slope, nodes * size).reshape(nodes, size) for c, size in zip(cells, sizes)] for slope in slopes]
    return np.stack([np.concatenate(f, axis=1) for f in found]).astype(np.int64)


def fit(rows: DataFrame, label: str, rounds: int, depth: int, rate: float, seed: int) -> Boosted:
    """Each round fits a regression tree to the slopes of the log loss and moves every row by ``rate`` times its leaf's value."""
    others = [F.col(c) for c in rows.columns if c != "features"]
    keyed = rows.select("features", F.col(label).cast("int").alias("label"), F.xxhash64(F.lit(seed), *others).alias("key"))
    n, positives = keyed.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not n:
        raise ValueError("no rows to fit boosted trees on")
    edges = forest._edges(keyed, n)
    sizes = np.array([len(e) + 1 for e in edges])
    first, of = sizes.cumsum() - sizes, np.repeat(np.arange(len(sizes)), sizes)
    start, width = math.log((positives + 0.5) / (n - positives + 0.5)), len(edges)

    def pack(batches):
        for x, _, y in forest._blocks(batches, width):
            cells = [np.ascontiguousarray(x.T).tobytes(), y.astype(np.float64).tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([c], pa.binary()) for c in cells], names=["x", "y"])

    def unpack(block):
        y = np.frombuffer(block["y"])
        return np.frombuffer(block["x"], np.uint8).reshape(width, -1), y, np.full(len(y), start)

    # a level takes little time, so small tables go to few tasks
    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks = min(math.ceil(n / forest.TOGETHER), max(cores, math.ceil(n / forest.SLICE_ROWS)))
    packed = materialize(forest._binned(keyed, edges)).repartition(tasks).mapInArrow(pack, "x binary, y binary")
    blocks = packed.rdd.map(unpack).persist(StorageLevel.MEMORY_AND_DISK)
    held, trees, new = [blocks], [], []

    def added(levels) -> np.ndarray:
        def run(some):
            own = sum(_sums(x, y, total + _values(x, new), levels, sizes) for x, y, total in some)
            return [] if isinstance(own, int) else [zlib.compress(own.tobytes(), 1)]

        parts = held[-1].mapPartitions(run).collect()  # sums per bin, whatever the number of rows
        return sum(np.frombuffer(zlib.decompress(p), np.int64) for p in parts).reshape(2, 2 ** len(levels), -1)

    for _ in range(rounds):
        levels = []
        for _ in range(depth):
            feature, cut, sides = _splits(added(levels), first, of)
            levels.append((feature, cut))
        new.append((levels, rate * sides[0] / (sides[1] + ONE)))
        if len(new) == KEPT:
            trees, last = trees + new, list(new)
            held.append(held[-1].map(lambda b, last=last: (b[0], b[1], b[2] + _values(b[0], last))).persist(StorageLevel.MEMORY_AND_DISK))
            new.clear()
            if len(held) > 2:
                held.pop(0).unpersist()
    for kept in held:
        kept.unpersist()
    return Boosted(edges, start, trees + new)
