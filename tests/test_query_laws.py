"""Queries whose result SQL cannot fix: checked against their laws, brute force and identities."""

import itertools

import numpy as np
import pytest

from fleet_spark.config import CHURN_CATEGORICALS, FEATURE_SETS
from fleet_spark.plans import churn, jobs, pricing


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def rank_error_ok(values, edge, target, n):
    idx = [i for i, v in enumerate(values) if v == edge]
    return bool(idx) and min(abs(i - target) for i in idx) <= 0.001 * n


def test_approx_mileage_quartiles_laws(spark, sf):
    q = pricing.approx_mileage_quartiles(spark, sf).toPandas()
    clean = pricing.clean_listings(spark, sf).toPandas()
    v = sorted(clean.mileage)
    n = len(v)
    edges = q.upper_edge.tolist()[:3]
    for k, e in enumerate(edges, start=1):
        assert rank_error_ok(v, e, k * (n - 1) / 4, n)
    assert q.mileage_bin.tolist() == ["Q1_low", "Q2", "Q3", "Q4_high"] and q.listings.sum() == n


def test_kmeans_laws_and_profile(spark, sf):
    km = churn.rfm_kmeans(spark, sf).toPandas()
    pts = km[["z_recency", "z_frequency", "z_log_monetary"]].to_numpy()
    labels = km.cluster.to_numpy()
    assert sorted(set(labels)) == [0, 1, 2, 3]
    cents = np.array([pts[labels == c].mean(0) for c in range(4)])
    assert (np.diff(cents[:, 0]) >= 0).all()
    nearest = ((pts[:, None, :] - cents[None]) ** 2).sum(2).argmin(1)
    assert (nearest == labels).mean() > 0.999
    inertia = ((pts - cents[labels]) ** 2).sum()
    assert abs(round(inertia, 1) - km.inertia.iloc[0]) <= 0.1
    prof = churn.cluster_profile(spark, sf).toPandas()
    feats = churn.churn_features(spark, sf).toPandas()
    assert prof.vehicle_cnt.sum() == len(feats)
    assert abs((prof.churn_rate * prof.vehicle_cnt).sum() / len(feats) - feats.churned.mean()) < 0.01


def test_silhouette_equals_brute_force(spark, sf):
    km = churn.rfm_kmeans(spark, sf).toPandas()
    got = churn.cluster_silhouette(spark, sf).first()
    pts = km[["z_recency", "z_frequency", "z_log_monetary"]].to_numpy()
    lab = km.cluster.to_numpy()
    assert got["sample_size"] == min(5000, len(km))
    d = np.sqrt(((pts[:, None, :] - pts[None]) ** 2).sum(2))
    s = []
    for i in range(len(pts)):
        own = lab == lab[i]
        if own.sum() <= 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    assert abs(round(float(np.mean(s)), 3) - got["silhouette"]) < 1e-9


def test_churn_split_and_models(spark, sf):
    split = churn.churn_stratified_split(spark, sf).toPandas()
    assert split.is_test.sum() == int(np.ceil(0.2 * len(split)))
    for _, g in split.groupby("churned"):
        assert abs(g.is_test.sum() - 0.2 * len(g)) < 1
    test_ids = set(split[split.is_test].vehicle_id)
    board = churn.churn_model_leaderboard(spark, sf).toPandas()
    assert len(board) == 6 and list(board.AUC) == sorted(board.AUC, reverse=True)
    for query in (churn.churn_logistic, churn.churn_random_forest, churn.churn_gradient_boosting):
        scored = query(spark, sf).toPandas()
        assert set(scored.vehicle_id) == test_ids and scored.churn_probability.between(0, 1).all()
        for fs, g in scored.groupby("feature_set"):
            pos, neg = g[g.churned == 1].churn_probability.to_numpy(), g[g.churned == 0].churn_probability.to_numpy()
            auc = np.mean([1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg)])
            model = {churn.churn_logistic: "Logistic", churn.churn_random_forest: "RandomForest"}.get(query, "GradientBoosting")
            row = board[(board.feature_set == fs) & (board.model == model)].iloc[0]
            assert abs(round(auc, 3) - row.AUC) < 1e-9
            assert auc > 0.55


def test_roc_decile_and_risk_list(spark, sf):
    roc = churn.churn_roc_curve(spark, sf).toPandas()
    for _, g in roc.groupby(["feature_set", "model"]):
        g = g.sort_values("point")
        assert (np.diff(g.fpr) >= 0).all() and (np.diff(g.tpr) >= 0).all()
        assert g.iloc[-1][["fpr", "tpr"]].tolist() == [1.0, 1.0] and pd_isnull(g.iloc[0].threshold)
    lift = churn.churn_decile_lift(spark, sf).toPandas()
    n = lift.vehicles.sum()
    sizes = [sum(1 for r in range(1, n + 1) if min(d for d in range(1, 11) if r <= 1 + d * (n - 1) / 10) == k) for k in range(1, 11)]
    assert lift.vehicles.tolist() == sizes and lift.cum_capture_rate.iloc[-1] == 1.0
    risk = churn.churn_risk_list(spark, sf).toPandas()
    assert risk.risk_rank.tolist() == list(range(1, len(risk) + 1))
    assert (np.diff(risk.churn_probability) <= 1e-4).all()


def pd_isnull(v):
    return v is None or (isinstance(v, float) and np.isnan(v))


def test_coefficient_identities(spark, sf):
    coef = churn.logistic_coefficients(spark, sf).toPandas()
    assert len(coef) >= len(FEATURE_SETS["RFM_plus_trend"])
    for c in CHURN_CATEGORICALS:
        assert abs(coef[coef.feature.str.startswith(c + "_")].coef.sum()) < 1e-3
    rent = pricing.rent_feature_importance(spark, sf).toPandas()
    for c in ("car_type_", "fuel_"):
        assert abs(rent[rent.feature.str.startswith(c)].coef.sum()) < 1e-6
    imp = churn.churn_permutation_importance(spark, sf).toPandas()
    assert (imp["std"] >= 0).all() and len(imp) in (10, 19)


def test_metric_identities(spark, sf):
    metrics = {r["model"]: r for r in pricing.rent_model_metrics(spark, sf).collect()}
    gain = pricing.pricing_model_gain(spark, sf).first()
    assert gain["mape_gain_points"] == metrics["Baseline"]["MAPE_pct"] - metrics["Ridge"]["MAPE_pct"]
    assert gain["mape_gain_relative"] == gain["mape_gain_points"] / gain["baseline_mape"]
    exported = {(r["metric"], r["model"]): r["value"] for r in jobs.metrics_json_export(spark, sf).collect()}
    assert exported == {(m, k): metrics[k][m] for m in ("MAPE_pct", "RMSE", "MAE", "R2") for k in metrics}
    fsg = churn.feature_set_gain(spark, sf).first()
    assert fsg["auc_gain"] == round(fsg["best_auc_plus_trend"] - fsg["best_auc_rfm_only"], 3)
