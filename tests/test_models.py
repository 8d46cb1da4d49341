"""Model fits against closed forms and planted signal; rank AUC against brute force."""

import itertools
from types import SimpleNamespace

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from fleet_spark.config import CHURN_CATEGORICALS, RFM_ONLY_FEATURES
from fleet_spark.operators import evaluation, forest, modeling, segmentation
from fleet_spark.plans.churn import permutation_importance


def planted(spark, n=600, seed=7):
    rng = np.random.default_rng(seed)
    x1, x2, noise = rng.normal(size=n), rng.normal(size=n), rng.normal(size=n)
    cat = rng.choice(["a", "b", "c"], size=n)
    logit = 1.5 * x1 - 1.0 * x2 + (cat == "a") * 0.8
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    pdf = pd.DataFrame({"id": [f"v{i}" for i in range(n)], "x1": x1, "x2": x2, "noise": noise, "cat": cat, "y": y})
    return spark.createDataFrame(pdf), pdf


def test_ridge_equals_closed_form(spark):
    df, pdf = planted(spark)
    df = df.withColumn("target", F.col("x1") * 3 + F.col("x2") + F.lit(10.0))
    spec = modeling.fit_feature_spec(df, ["x1", "x2", "noise"], ["cat"])
    feats = spec.transform(df, ["id", "target"])
    model = modeling.fit_ridge(feats, "target", alpha=1.0)
    m = feats.select(vector_to_array("features").alias("f"), "target").toPandas()
    X, y = np.array(m.f.tolist()), m.target.to_numpy()
    Xc, yc = X - X.mean(0), y - y.mean()
    w = np.linalg.solve(Xc.T @ Xc + np.eye(X.shape[1]), Xc.T @ yc)
    assert np.allclose(model.coefficients.toArray(), w, atol=1e-8)
    cats = [i for i, n in enumerate(spec.names) if n.startswith("cat_")]
    assert abs(model.coefficients.toArray()[cats].sum()) < 1e-8


def test_logistic_equals_newton_solve(spark):
    df, _ = planted(spark)
    df = df.withColumn("label", F.col("y").cast("double"))
    spec = modeling.fit_feature_spec(df, ["x1", "x2", "noise"], ["cat"])
    feats = spec.transform(df, ["id", "label"])
    model = modeling.fit_logistic(feats, "label", c=1.0)
    m = feats.select(vector_to_array("features").alias("f"), "label").toPandas()
    X = np.c_[np.ones(len(m)), np.array(m.f.tolist())]
    y = m.label.to_numpy()
    beta = np.zeros(X.shape[1])
    pen = np.eye(X.shape[1])
    pen[0, 0] = 0
    for _ in range(50):
        p = 1 / (1 + np.exp(-X @ beta))
        grad = X.T @ (p - y) + pen @ beta
        hess = X.T @ (X * (p * (1 - p))[:, None]) + pen
        beta -= np.linalg.solve(hess, grad)
    assert np.allclose(model.coefficients.toArray(), beta[1:], atol=1e-5)
    assert abs(model.intercept - beta[0]) < 1e-5


def test_auc_equals_pair_count(spark):
    rng = np.random.default_rng(1)
    y = rng.integers(0, 2, 80)
    s = np.round(rng.random(80) + y * 0.3, 1)
    df = spark.createDataFrame(pd.DataFrame({"y": y, "s": s}))
    got = evaluation.auc_by_group(df, "y", "s").first()["auc"]
    pos, neg = s[y == 1], s[y == 0]
    pairs = [1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg)]
    assert abs(got - np.mean(pairs)) < 1e-12


def test_roc_curve_laws(spark):
    rng = np.random.default_rng(2)
    y = rng.integers(0, 2, 60)
    s = np.round(rng.random(60), 1)
    df = spark.createDataFrame(pd.DataFrame({"y": y, "s": s}))
    roc = evaluation.roc_curve(df, "y", "s").orderBy("point").toPandas()
    assert roc.iloc[0][["fpr", "tpr"]].tolist() == [0.0, 0.0]
    assert roc.iloc[-1][["fpr", "tpr"]].tolist() == [1.0, 1.0]
    assert (np.diff(roc.fpr) >= 0).all() and (np.diff(roc.tpr) >= 0).all()
    area = np.trapezoid(roc.tpr, roc.fpr)
    assert abs(area - evaluation.auc_by_group(df, "y", "s").first()["auc"]) < 1e-12


def test_decile_lift_sizes_and_capture(spark):
    df = spark.range(4314).select(F.col("id").cast("string").alias("vehicle_id"), (F.col("id") % 3 == 0).cast("int").alias("churned"),
                                  (F.col("id") / 4314.0).alias("p"))
    lift = evaluation.decile_lift(df, "churned", "p", "vehicle_id").toPandas()
    assert lift.vehicles.tolist() == [432, 431, 431, 432, 431, 431, 432, 431, 431, 432]
    assert lift.cum_capture_rate.iloc[-1] == 1.0


def test_forest_and_boosting_beat_chance(spark):
    df, _ = planted(spark, n=800)
    df = df.withColumn("label", F.col("y").cast("double"))
    split = modeling.seeded_split(df, "id", 0.25, 42, label="y")
    train, test = split.where(~F.col("is_test")), split.where(F.col("is_test"))
    spec = modeling.fit_feature_spec(train, ["x1", "x2", "noise"], ["cat"])
    tr, te = spec.transform(train, ["id", "label"]), spec.transform(test, ["id", "label"])
    for model in (modeling.fit_random_forest(tr, "label", trees=30), modeling.fit_gradient_boosting(tr, "label", rounds=20)):
        scored = modeling.positive_probability(model, te, "p")
        assert evaluation.auc_by_group(scored, "label", "p").first()["auc"] > 0.7


def test_stratified_split_quotas(spark):
    df, pdf = planted(spark, n=503)
    split = modeling.seeded_split(df, "id", 0.2, 42, label="y").toPandas()
    assert split.is_test.sum() == int(np.ceil(0.2 * 503))
    for _, g in split.groupby("y"):
        assert abs(g.is_test.sum() - 0.2 * len(g)) < 1
    again = modeling.seeded_split(df.repartition(5), "id", 0.2, 42, label="y").toPandas()
    assert set(split[split.is_test].id) == set(again[again.is_test].id)


def test_kmeans_recovers_planted_clusters(spark):
    rng = np.random.default_rng(5)
    centers = np.array([[0, 0, 0], [6, 0, 0], [0, 6, 0], [0, 0, 6]], dtype=float)
    pts = np.vstack([c + rng.normal(scale=0.3, size=(50, 3)) for c in centers])
    pdf = pd.DataFrame(pts, columns=list(segmentation.Z_COLUMNS))
    pdf.insert(0, "vehicle_id", [f"{i:04d}" for i in range(len(pdf))])
    assigned, inertia = segmentation.run_kmeans(spark.createDataFrame(pdf), k=4, starts=3)
    got = assigned.toPandas().sort_values("vehicle_id")
    groups = got.cluster.to_numpy().reshape(4, 50)
    assert all(len(set(g)) == 1 for g in groups) and len({g[0] for g in groups}) == 4
    sil, size = segmentation.silhouette(assigned, 5000, 42)
    assert size == 200 and sil > 0.8


def test_only_columns_that_a_model_reads_matter_when_shuffled(spark):
    columns = [((F.col("id") * 7 + k) % 101).alias(c) for k, c in enumerate((*RFM_ONLY_FEATURES, *CHURN_CATEGORICALS))]
    rows = spark.range(300).select(F.col("id").cast("string").alias("vehicle_id"), *columns)
    rows = rows.withColumn("churned", (F.col("recency_months") > 50).cast("int"))
    score = lambda features, model, df, keep: df.select(*keep, (F.col("recency_months") / 101).alias("churn_probability"))
    scored = score(None, None, rows, ("vehicle_id", "churned"))
    models = SimpleNamespace(best=("RFM_only", "m"), models={("RFM_only", "m"): None}, test=rows, score=score, best_scores=lambda: scored)
    got = {r.feature: (r.auc_drop, r["std"]) for r in permutation_importance(models).collect()}
    assert len(got) == 10 and got.pop("recency_months")[0] > 0.4
    assert set(got.values()) == {(0.0, 0.0)}


def test_a_forest_is_the_same_on_any_partitioning_and_when_all_tasks_split_its_large_nodes(spark, monkeypatch):
    df, _ = planted(spark, n=900)
    df = df.withColumn("label", F.col("y").cast("double"))
    spec = modeling.fit_feature_spec(df, ["x1", "x2", "noise"], ["cat"])
    rows = spec.transform(df, ["id", "label"])
    monkeypatch.setattr(forest, "TOGETHER", 150)
    scores = []
    for parts in (2, 5):
        model = modeling.fit_random_forest(rows.repartition(parts), "label", trees=12)
        assert all(len(top) > 1 for top in model.tops) and model.parts.groupBy("tree").count().count() == 12
        scored = modeling.positive_probability(model, rows.repartition(parts), "p")
        assert scored.count() == 900 and evaluation.auc_by_group(scored, "label", "p").first()["auc"] > 0.75
        scores.append({r.id: r.p for r in scored.collect()})
    assert scores[0] == scores[1]


def test_leaves_hold_enough_rows_and_their_share_of_positives():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 32, (3000, 7)).astype(np.uint8)
    y = (rng.random(3000) < x[:, 2] / 31).astype(np.int64)
    weight = rng.integers(1, 4, 3000)
    nodes = forest._finished(x, weight, y, 20, 42, 0, 0)
    leaf = forest._leaves(nodes, x)
    sizes = np.bincount(leaf, minlength=len(nodes))
    assert sizes[sizes > 0].min() >= 20 and (sizes > 0).sum() == (nodes["feature"] < 0).sum() > 40
    share = np.bincount(leaf, weight * y, len(nodes)) / np.maximum(np.bincount(leaf, weight, len(nodes)), 1)
    assert np.allclose(share[sizes > 0], nodes["share"][sizes > 0])


def test_boosted_trees_are_the_same_on_any_partitioning_and_take_one_job_per_level(spark, monkeypatch):
    df, _ = planted(spark, n=900)
    df = df.withColumn("label", F.col("y").cast("double"))
    spec = modeling.fit_feature_spec(df, ["x1", "x2", "noise"], ["cat"])
    rows = spec.transform(df, ["id", "label"])
    scores, jobs = [], []
    for together, rounds in ((900, 12), (100, 12), (100, 22)):
        monkeypatch.setattr(forest, "TOGETHER", together)
        group = f"boosting-{together}-{rounds}"
        spark.sparkContext.setJobGroup(group, group)
        model = modeling.fit_gradient_boosting(rows.repartition(3), "label", rounds=rounds)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
        scores.append({r.id: r.p for r in modeling.positive_probability(model, rows, "p").collect()})
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert scores[0] == scores[1] and len(scores[0]) == 900
    assert jobs[2] - jobs[1] == 3 * 10


def test_a_logistic_fit_reads_its_rows_a_few_times_only(spark):
    df, _ = planted(spark)
    df = df.withColumn("label", F.col("y").cast("double"))
    spec = modeling.fit_feature_spec(df, ["x1", "x2", "noise"], ["cat"])
    spark.sparkContext.setJobGroup("logistic", "logistic")
    modeling.fit_logistic(spec.transform(df, ["id", "label"]), "label")
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("logistic"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs < 20
    one_class = spec.transform(df.where("y = 1"), ["id", "label"])
    scored = modeling.positive_probability(modeling.fit_logistic(one_class, "label"), one_class, "p")
    assert [r.p for r in scored.select("p").distinct().collect()] == [1.0]
