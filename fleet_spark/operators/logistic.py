"""Logistic regression by Newton steps. Tasks add up what a step needs, so a fit reads its rows about ten times."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_spark.operators.ranking import materialize


@dataclass
class Logistic:
    coefficients: DenseVector
    intercept: float

    def score(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` without their vector ``features``, with the probability of a positive."""
        weights = F.array(*[F.lit(float(w)) for w in self.coefficients])
        terms = F.zip_with(vector_to_array("features"), weights, lambda x, w: x * w)
        z = F.aggregate(terms, F.lit(float(self.intercept)), lambda a, b: a + b)
        return rows.withColumn(name, F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).drop("features")


def _sums(table: DataFrame, w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log loss, its gradient and its second derivatives over all rows at intercept and coefficients ``w``."""

    def run(batches):
        total = np.zeros(1 + len(w) + len(w) ** 2)
        for b in batches:
            x = b["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(w) - 1)
            x, y = np.c_[np.ones(len(x)), x], b["y"].to_numpy()
            z = x @ w
            p = np.exp(-np.logaddexp(0, -z))
            loss = (np.logaddexp(0, z) - y * z).sum()
            total += np.concatenate([[loss], x.T @ (p - y), (x.T @ (x * (p * (1 - p))[:, None])).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], names=["sums"])

    total = sum(np.array(r[0]) for r in table.mapInArrow(run, "sums array<double>").collect())  # one short row per task
    return total[0], total[1 : 1 + len(w)], total[1 + len(w) :].reshape(len(w), len(w))


def fit(rows: DataFrame, label: str, c: float, max_iter: int) -> Logistic:
    """Minimises the sum of log losses + ||coefficients||^2 / (2c); the intercept is free."""
    table = materialize(rows.select(vector_to_array("features").alias("x"), F.col(label).cast("double").alias("y")))
    n, positives, width = table.agg(F.count(F.lit(1)), F.sum("y"), F.max(F.size("x"))).first()
    if not n:
        raise ValueError("no rows to fit a logistic model on")
    if positives in (0, n):  # the loss falls without end as the intercept grows
        return Logistic(DenseVector(np.zeros(width)), float("inf") if positives else float("-inf"))
    w = np.zeros(1 + width)
    w[0] = np.log(positives / (n - positives))
    penalty = np.full(1 + width, 1.0 / c)
    penalty[0] = 0.0

    def at(w):
        loss, gradient, second = _sums(table, w)
        return loss + penalty @ w**2 / 2, gradient + penalty * w, second + np.diag(penalty)

    loss, gradient, second = at(w)
    for _ in range(max_iter):
        step = np.linalg.solve(second, gradient)
        if gradient @ step < 1e-12:  # twice what the loss may still fall
            return Logistic(DenseVector((w - step)[1:]), float((w - step)[0]))
        found = at(w - step)
        while found[0] > loss * (1 + 1e-12):
            step = step / 2
            found = at(w - step)
        w, (loss, gradient, second) = w - step, found
    return Logistic(DenseVector(w[1:]), float(w[0]))
