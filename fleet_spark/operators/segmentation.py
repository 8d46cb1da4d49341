"""RFM scores, rule-based asset tiers, K-means clusters and their profiles."""

from __future__ import annotations

import warnings
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_spark.config import DEFAULT, Scenario
from fleet_spark.functions.numerics import money_mean, round_exact, round_half_even
from fleet_spark.operators.modeling import seeded_hash
from fleet_spark.operators.ranking import equal_count_bin, materialize, row_numbers

TIERS = ("active_high_spend", "active_low_cost", "dormant_high_cost", "dormant_review")


def add_rfm_scores(features: DataFrame, bins: int = 4, key: str = "vehicle_id") -> DataFrame:
    """R, F and M scores 1..bins from equal-count cuts of unique global ranks, and their total.

    Recency ranks descending (recent vehicles score high); frequency and spend ascending;
    ties break by the vehicle id as text. The three rankings run as one distributed
    ranking over an unpivoted (metric, value, id) table.
    """
    long = features.select(
        key,
        F.stack(
            F.lit(3),
            F.lit("R"), (-F.col("recency_months")).cast("double"),
            F.lit("F"), F.col("frequency").cast("double"),
            F.lit("M"), F.col("monetary").cast("double"),
        ).alias("metric", "value"),
    )
    n = features.count()
    ranked = row_numbers(long, [("value", True), (key, True)], "_rank", group_by=["metric"])
    scored = ranked.withColumn("score", equal_count_bin(F.col("_rank"), F.lit(n), bins))
    wide = scored.groupBy(key).pivot("metric", ["R", "F", "M"]).agg(F.first("score"))
    wide = wide.select(
        key,
        F.col("R").cast("int").alias("R_score"),
        F.col("F").cast("int").alias("F_score"),
        F.col("M").cast("int").alias("M_score"),
    ).withColumn("RFM_total", F.col("R_score") + F.col("F_score") + F.col("M_score"))
    return features.join(wide, key, "inner")


def label_asset_tier(r="R_score", f="F_score", m="M_score") -> Column:
    """Active if (R + F) / 2 >= 3, high spend if M >= 3; four tiers."""
    active = (F.col(r) + F.col(f)) / 2.0 >= 3
    high = F.col(m) >= 3
    return (
        F.when(active & high, F.lit("active_high_spend"))
        .when(active, F.lit("active_low_cost"))
        .when(high, F.lit("dormant_high_cost"))
        .otherwise(F.lit("dormant_review"))
    )


def group_profile(segments: DataFrame, by: str) -> DataFrame:
    """Size, mean recency, frequency and spend, and churn rate (3 decimals) per group, riskiest first."""
    agg = segments.groupBy(by).agg(
        F.count(F.lit(1)).alias("vehicle_cnt"),
        round_half_even(F.avg("recency_months"), 3).alias("avg_recency"),
        round_half_even(F.avg("frequency"), 3).alias("avg_frequency"),
        round_half_even(money_mean("monetary"), 3).alias("avg_monetary"),
        round_half_even(F.avg(F.col("churned").cast("double")), 3).alias("churn_rate"),
    )
    return agg.orderBy(F.col("churn_rate").desc(), by)


Z_COLUMNS = ("z_recency", "z_frequency", "z_log_monetary")


def standardized_rfm(features: DataFrame) -> DataFrame:
    """z-scores of recency, frequency and log(1 + spend) over all vehicles (population deviation)."""
    base = features.select(
        "vehicle_id",
        F.col("recency_months").cast("double").alias("_r"),
        F.col("frequency").cast("double").alias("_f"),
        # ln(1 + spend) is undefined for a net credit of -1 or less; such spend counts as zero
        F.coalesce(F.when(F.col("monetary") > -1, F.log1p("monetary")), F.lit(0.0)).alias("_m"),
    )
    stats = base.agg(
        *[F.avg(c).alias(f"mean{c}") for c in ("_r", "_f", "_m")],
        *[F.stddev_pop(c).alias(f"sd{c}") for c in ("_r", "_f", "_m")],
    )
    joined = base.crossJoin(F.broadcast(stats))

    def z(c: str) -> Column:
        sd = F.col(f"sd{c}")
        scale = F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)
        return (F.col(c) - F.col(f"mean{c}")) / scale

    return joined.select("vehicle_id", z("_r").alias("z_recency"), z("_f").alias("z_frequency"), z("_m").alias("z_log_monetary"))


def run_kmeans(points: DataFrame, k: int = 4, starts: int = 10, seed: int = 42, max_iter: int = 300):
    """Best of ``starts`` seeded K-means fits (lowest inertia), fitted concurrently on one cached table.

    Returns (assignment with a renumbered ``cluster``, inertia). Clusters are renumbered
    0..k-1 by ascending centroid z_recency, then z_frequency.
    """
    assembler = VectorAssembler(inputCols=list(Z_COLUMNS), outputCol="features")
    data = materialize(assembler.transform(points))

    def fit(i: int):
        km = KMeans(k=k, seed=seed + i, maxIter=max_iter, tol=0.0, featuresCol="features", predictionCol="_c")
        model = km.fit(data)
        return model.summary.trainingCost, i, model

    workers = max(1, min(starts, 4))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        fits = list(pool.map(fit, range(starts)))
    _, _, best = min(fits, key=lambda t: (t[0], t[1]))
    if best.summary.numIter >= max_iter:
        warnings.warn(f"K-means stopped after {max_iter} iterations; centroids may not be the means of their members")
    centers = [tuple(float(x) for x in c) for c in best.clusterCenters()]
    order = sorted(range(len(centers)), key=lambda j: (centers[j][0], centers[j][1], j))
    renumber = {old: new for new, old in enumerate(order)}
    mapping = F.create_map(*[x for old, new in renumber.items() for x in (F.lit(old), F.lit(new))])
    assigned = best.transform(data).select(
        "vehicle_id", *Z_COLUMNS, F.element_at(mapping, F.col("_c")).cast("int").alias("cluster")
    )
    inertia = _inertia(assigned)
    return assigned, inertia


def _inertia(assigned: DataFrame) -> float:
    """Sum of squared distances of each point to the mean of its own cluster."""
    cent = assigned.groupBy("cluster").agg(*[F.avg(c).alias(f"c_{c}") for c in Z_COLUMNS])
    joined = assigned.join(F.broadcast(cent), "cluster")
    sq = sum(((F.col(c) - F.col(f"c_{c}")) ** 2 for c in Z_COLUMNS), F.lit(0.0))
    return float(joined.agg(F.sum(sq)).first()[0] or 0.0)


def silhouette(assigned: DataFrame, sample: int = 5000, seed: int = 42) -> tuple[float | None, int]:
    """Mean Euclidean silhouette over a seeded sample of at most ``sample`` points.

    The sample is bounded by ``sample`` rows, so it is broadcast to the tasks; each task
    computes, for its share of sampled points, the mean distance to every cluster with NumPy.
    No pair table is ever materialised.
    """
    spark = assigned.sparkSession
    first = assigned.orderBy(seeded_hash("vehicle_id", seed), "vehicle_id").limit(sample)
    picked = materialize(first.select("vehicle_id", *Z_COLUMNS, "cluster"))
    local = picked.select(*Z_COLUMNS, "cluster").toPandas()
    size = len(local)
    if size == 0:
        return None, 0
    points = local[list(Z_COLUMNS)].to_numpy(dtype=float)
    labels = local["cluster"].to_numpy()
    shared = spark.sparkContext.broadcast((points, labels))

    def scores(batches):
        pts, labs = shared.value
        clusters = np.unique(labs)
        counts = {c: int((labs == c).sum()) for c in clusters}
        for pdf in batches:
            x_all = pdf[list(Z_COLUMNS)].to_numpy(dtype=float)
            own_all = pdf["cluster"].to_numpy()
            out = np.zeros(len(x_all))
            # distances in chunks of 256 points, so a task holds at most 256 x sample of them
            for start in range(0, len(x_all), 256):
                x = x_all[start : start + 256]
                d = np.sqrt(((x[:, None, :] - pts[None, :, :]) ** 2).sum(axis=2))
                sums = {c: d[:, labs == c].sum(axis=1) for c in clusters}
                for j in range(len(x)):
                    c = own_all[start + j]
                    others = [sums[o][j] / counts[o] for o in clusters if o != c and counts[o] > 0]
                    if counts[c] <= 1 or not others:
                        continue
                    a = sums[c][j] / (counts[c] - 1)
                    b = min(others)
                    m = max(a, b)
                    out[start + j] = 0.0 if m == 0 else (b - a) / m
            yield pd.DataFrame({"s": out})

    s = picked.select(*Z_COLUMNS, "cluster").repartition(max(1, spark.sparkContext.defaultParallelism)).mapInPandas(
        scores, "s double"
    )
    mean = s.agg(F.avg("s")).first()[0]
    shared.unpersist()
    return mean, size


def kmeans_result(assigned: DataFrame, inertia: float) -> DataFrame:
    return assigned.withColumn("inertia", round_exact(F.lit(inertia), 1))
