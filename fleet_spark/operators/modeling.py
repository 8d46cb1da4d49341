"""Model preparation and fitting: seeded splits, scaling, one-hot columns and MLlib estimators.

Feature columns are built as JVM expressions from scalars learnt on training rows
(means, deviations, category lists), so the same ``FeatureSpec`` scores training,
test and permuted rows alike, and test rows never influence a fit.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_spark.operators import boosting, forest, logistic
from fleet_spark.operators.ranking import row_numbers

NULL_CATEGORY = "nan"


def seeded_hash(key: str, seed: int, salt: str = "") -> Column:
    """Reproducible pseudo-random order key: md5 of 'seed:[salt:]key'; the same on every engine."""
    prefix = f"{seed}:{salt}:" if salt else f"{seed}:"
    return F.md5(F.concat(F.lit(prefix), F.col(key).cast("string")))


def test_quotas(counts: dict, test_share: float) -> dict:
    """Test rows per class: ceil(share * n) in all, split by largest remainder."""
    total_n = sum(counts.values())
    total = math.ceil(test_share * total_n)
    base = {c: math.floor(test_share * n) for c, n in counts.items()}
    rest = total - sum(base.values())
    order = sorted(counts, key=lambda c: (-(test_share * counts[c] - base[c]), str(c)))
    for c in order[: max(rest, 0)]:
        base[c] += 1
    return base


def seeded_split(
    df: DataFrame, key: str, test_share: float = 0.2, seed: int = 42, label: str | None = None
) -> DataFrame:
    """Adds ``is_test``: exactly ceil(share * n) rows with the smallest seeded hash of the key.

    With ``label``, the quota is split across label values by largest remainder and rows
    are drawn within each value (a stratified split). Membership depends only on the seed,
    the key and the label, never on partitioning or input order.
    """
    narrow = df.select(key, *([label] if label else []), seeded_hash(key, seed).alias("_h"))
    groups = [label] if label else []
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()} if label else {None: df.count()}
    quotas = test_quotas(counts, test_share)
    # only keys, labels and hashes are ranked; the last test row of each label then decides for whole rows
    ranked = row_numbers(narrow, [("_h", True), (key, True)], "_r", group_by=groups)
    quota = F.lit(quotas.get(None, 0))
    for value, size in quotas.items():
        quota = F.when(F.col(label) == F.lit(value), F.lit(size)).otherwise(quota) if value is not None else quota
    is_test = F.lit(False)
    for last in ranked.where(F.col("_r") == quota).collect():
        h = seeded_hash(key, seed)
        upto = (h < F.lit(last["_h"])) | (h == F.lit(last["_h"])) & (F.col(key) <= F.lit(last[key]))
        is_test = is_test | (upto & (F.col(label) == F.lit(last[label])) if label else upto)
    return df.withColumn("is_test", F.coalesce(is_test, F.lit(False)))


def bounded_rows(df: DataFrame, key: str, most: int | None, seed: int = 42) -> DataFrame:
    """All rows if there are at most ``most`` or it is None, else about that many, drawn by a seeded hash of the key."""
    if most is None:
        return df
    n = df.count()
    if n <= most:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 30)) < F.lit(int((1 << 30) * most / n)))


@dataclass
class FeatureSpec:
    """Learnt feature transformation: scaled numerics then one 0/1 column per training category."""

    numerics: list[str]
    means: list[float]
    scales: list[float]
    categoricals: list[str]
    categories: dict[str, list[str]]

    @property
    def names(self) -> list[str]:
        out = list(self.numerics)
        for c in self.categoricals:
            out += [f"{c}_{v}" for v in self.categories[c]]
        return out

    def columns(self) -> list[Column]:
        cols = []
        for name, mean, scale in zip(self.numerics, self.means, self.scales):
            cols.append(((F.col(name).cast("double") - F.lit(mean)) / F.lit(scale)).alias(name))
        for c in self.categoricals:
            value = F.coalesce(F.col(c).cast("string"), F.lit(NULL_CATEGORY))
            for v in self.categories[c]:
                cols.append(F.when(value == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)).alias(f"{c}_{v}"))
        return cols

    def transform(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """``keep`` columns plus a ``features`` vector."""
        wide = df.select(*keep, *self.columns())
        names = self.names
        renamed = wide.toDF(*keep, *[f"_f{i}" for i in range(len(names))])
        assembler = VectorAssembler(inputCols=[f"_f{i}" for i in range(len(names))], outputCol="features")
        return assembler.transform(renamed).select(*keep, "features")


def fit_feature_spec(train: DataFrame, numerics: Sequence[str], categoricals: Sequence[str]) -> FeatureSpec:
    """Training means and population deviations (1 when constant), and sorted training categories."""
    numerics = list(numerics)
    stats = train.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(numerics)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(numerics)],
    ).first()
    means = [float(stats[f"m{i}"]) if stats[f"m{i}"] is not None else 0.0 for i in range(len(numerics))]
    scales = []
    for i in range(len(numerics)):
        s = stats[f"s{i}"]
        scales.append(1.0 if s is None or s == 0.0 else float(s))
    categories = {}
    for c in categoricals:
        value = F.coalesce(F.col(c).cast("string"), F.lit(NULL_CATEGORY))
        categories[c] = sorted(r[0] for r in train.select(value.alias("v")).distinct().collect())
    return FeatureSpec(numerics, means, scales, list(categoricals), categories)


def fit_ridge(train_features: DataFrame, label: str, alpha: float = 1.0):
    """Ridge with intercept minimising sum of squared errors + alpha * ||w||^2 (intercept free).

    MLlib's normal-equation solver scales the penalty by the label's population deviation
    and divides the loss by n, so regParam = alpha * sd(y) / n gives the same optimum.
    """
    stats = train_features.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(label).alias("sd")).first()
    n, sd = stats["n"], stats["sd"] or 0.0
    reg = alpha * sd / n if n and sd > 0 else 0.0
    lr = LinearRegression(
        featuresCol="features",
        labelCol=label,
        predictionCol="prediction",
        regParam=reg,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        solver="normal",
    )
    return lr.fit(train_features)


def content_folds(df: DataFrame, key: str, folds: int = 5, seed: int = 42) -> Column:
    """Fold 1..folds of each row by a seeded hash of all it holds but its key, so that equal entries share a fold."""
    content = [F.col(c) for c in df.columns if c != key]
    return (F.pmod(F.xxhash64(F.lit(seed), *content), F.lit(folds)) + 1).cast("int")


def _ridge_from_sums(n: float, sums: np.ndarray, products: np.ndarray, scaled: int, alpha: float) -> tuple[float, np.ndarray]:
    """Intercept and coefficients from sums over rows of features followed by the label; the first ``scaled`` are standardised."""
    mean = sums / n
    spread = products - n * np.outer(mean, mean)
    scale = np.ones(len(mean) - 1)
    deviation = np.sqrt(np.maximum(np.diag(spread)[:scaled], 0) / n)
    constant = deviation <= 1e-9 * (1 + np.abs(mean[:scaled]))
    scale[:scaled] = np.where(constant, 1.0, deviation)
    left = spread[:-1, :-1] / np.outer(scale, scale) + alpha * np.eye(len(scale))
    coefficients = np.linalg.solve(left, spread[:-1, -1] / scale) / scale
    return float(mean[-1] - coefficients @ mean[:-1]), coefficients


def cross_fitted_ridge(
    df: DataFrame, label: str, fold: str, numerics: Sequence[str], categoricals: Sequence[str], alpha: float = 1.0
) -> DataFrame:
    """Adds ``prediction``: that of the ridge model fitted on all folds but the row's own.

    The normal equations are summed once per fold; each fit takes the total less its own fold, so the rows are
    read for sums once, however many folds there are. Without rows in the other folds the prediction is null.
    """
    spec = fit_feature_spec(df, numerics, categoricals)
    centre = df.agg(*[F.avg(F.col(c).cast("double")) for c in [*numerics, label]]).first()
    centre = [c or 0.0 for c in centre]  # sums of centred values keep their precision
    raw = [F.col(c).cast("double") - F.lit(m) for c, m in zip(numerics, centre)] + spec.columns()[len(numerics):]
    values = [*raw, F.col(label).cast("double") - F.lit(centre[-1])]
    d = len(values)
    rows = df.select(F.col(fold).alias("_fold"), *[v.alias(f"_{i}") for i, v in enumerate(values)])
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    summed = rows.groupBy("_fold").agg(
        F.count(F.lit(1)).cast("double"), *[F.sum(f"_{i}") for i in range(d)], *[F.sum(F.col(f"_{i}") * F.col(f"_{j}")) for i, j in pairs]
    ).collect()  # one row per fold
    sums = {r[0]: np.array(r[1:], np.float64) for r in summed}
    total = sum(sums.values(), np.zeros(1 + d + len(pairs)))
    models = []
    for k, own in sums.items():
        rest = total - own
        if rest[0] > 0:
            products = np.zeros((d, d))
            for (i, j), v in zip(pairs, rest[1 + d :]):
                products[i, j] = products[j, i] = v
            intercept, coefficients = _ridge_from_sums(rest[0], rest[1 : 1 + d], products, len(numerics), alpha)
            models.append((k, intercept + centre[-1], coefficients.tolist()))
    fitted = df.sparkSession.createDataFrame(models, "_fold int, _intercept double, _coefficients array<double>")
    terms = F.zip_with(F.array(*raw), "_coefficients", lambda x, w: x * w)
    joined = df.join(F.broadcast(fitted), F.col(fold) == F.col("_fold"), "left")
    prediction = F.col("_intercept") + F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)
    return joined.withColumn("prediction", prediction).select(*df.columns, "prediction")


def fit_logistic(train_features: DataFrame, label: str, c: float = 1.0, max_iter: int = 1000) -> logistic.Logistic:
    """L2 logistic regression minimising sum of log losses + ||w||^2 / (2C) (intercept free)."""
    return logistic.fit(train_features, label, c, max_iter)


def fit_random_forest(train_features: DataFrame, label: str, trees: int = 300, min_leaf: int = 20, seed: int = 42) -> forest.Forest:
    """Bootstrap forest, sqrt features per split, at least ``min_leaf`` rows per leaf, no depth limit."""
    return forest.fit(train_features, label, trees, min_leaf, seed)


def fit_gradient_boosting(
    train_features: DataFrame, label: str, rounds: int = 100, depth: int = 3, rate: float = 0.1, seed: int = 42
) -> boosting.Boosted:
    """Gradient-boosted depth-3 regression trees on log loss."""
    return boosting.fit(train_features, label, rounds, depth, rate, seed)


def positive_probability(model, features: DataFrame, name: str = "churn_probability") -> DataFrame:
    """Scores rows with a fitted classifier; adds P(label = 1)."""
    return model.score(features, name)
