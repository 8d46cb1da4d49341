"""Jobs that fit models: fleet scoring, backtest, rent guidance, and the whole refresh, on the smallest tables."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleet_spark.config import DEFAULT, RENT_CATEGORICALS, RENT_NUMERIC_FEATURES
from fleet_spark.plans import churn, pricing

QUICK = replace(DEFAULT, forest_trees=5, boosting_rounds=3, kmeans_starts=2)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def test_windows_move_with_the_anchor():
    moved = DEFAULT.as_of("2023-01")
    assert (moved.observe_start, moved.observe_end, moved.outcome_start, moved.outcome_end) == ("2021-08", "2023-01", "2023-02", "2023-09")
    assert DEFAULT.as_of(DEFAULT.observe_end) == DEFAULT


def test_the_bound_on_fitting_leaves_all_test_vehicles_scored(spark, data_dir):
    models = churn.ChurnModels(churn.ChurnData(spark, data_dir, replace(QUICK, max_fit_vehicles=40)))
    train, test = models.split.where("not is_test").count(), models.split.where("is_test").count()
    assert 15 < models.train.count() < 80 < train
    assert [r["count"] for r in models.scored.groupBy("feature_set", "model").count().collect()] == [test] * 6


def test_only_the_models_that_a_result_needs_are_fitted_on_all_training_vehicles(spark, data_dir):
    models = churn.ChurnModels(churn.ChurnData(spark, data_dir, QUICK))
    assert churn.logistic_coefficients_of(models, spark).count() > 17
    assert list(models.models) == [("RFM_plus_trend", "Logistic")]
    models.scores_of("Logistic")
    assert {m for _, m in models.models} == {"Logistic"} and DEFAULT.max_fit_vehicles is None
    assert models.train.count() == models.split.where("not is_test").count()


def test_expected_rents_come_from_the_other_folds(spark, data_dir):
    clean = pricing.clean_listings(spark, data_dir)
    reposts = clean.limit(7).withColumn("listing_id", F.col("listing_id") + 10**6)
    clean = clean.unionByName(reposts)
    guidance, report = pricing.price_guidance(clean)
    rows = guidance.toPandas().set_index("listing_id").join(clean.toPandas().set_index("listing_id").drop(columns="rental_price_per_day"))
    for key in rows.index[rows.index >= 10**6]:
        assert rows.fold[key] == rows.fold[key - 10**6] and rows.predicted_rent[key] == pytest.approx(rows.predicted_rent[key - 10**6])
    x = rows[list(RENT_NUMERIC_FEATURES)].to_numpy(float)
    y = rows.rental_price_per_day.to_numpy(float)
    for fold in range(1, 6):
        own = (rows.fold == fold).to_numpy()
        scale = x[~own].std(axis=0)
        parts = [(x - x[~own].mean(axis=0)) / np.where(scale == 0, 1, scale)]
        for c in RENT_CATEGORICALS:
            text = rows[c].fillna("nan")
            parts += [(text == v).to_numpy(float)[:, None] for v in sorted(set(text[~own]))]
        z = np.hstack(parts)
        centred = z[~own] - z[~own].mean(axis=0)
        w = np.linalg.solve(centred.T @ centred + np.eye(z.shape[1]), centred.T @ (y[~own] - y[~own].mean()))
        want = y[~own].mean() + (z[own] - z[~own].mean(axis=0)) @ w
        assert rows.predicted_rent[own].to_numpy() == pytest.approx(want, abs=1e-6)
    residual = y - rows.predicted_rent
    low, high = np.quantile(residual, [0.1, 0.9])
    assert (report["residual_q10"], report["residual_q90"]) == pytest.approx((low, high))
    assert ((residual < low) == (rows.position == "below")).all() and ((residual > high) == (rows.position == "above")).all()


def test_reported_features_and_predictions_follow_the_models(spark, data_dir):
    predictions = pricing.rent_predictions(spark, data_dir).toPandas()
    baseline = pricing.rent_median_baseline(spark, data_dir).toPandas().set_index("listing_id")
    ridge = pricing.rent_ridge_model(spark, data_dir).toPandas().set_index("listing_id")
    rows = predictions.set_index("listing_id")
    assert len(rows) == len(baseline) == len(ridge) and (rows.error_baseline == baseline.error_baseline[rows.index]).all()
    assert rows.y_pred_model.to_numpy() == pytest.approx(ridge.y_pred_model[rows.index].to_numpy())
    assert rows.error_model.to_numpy() == pytest.approx((rows.y_true - rows.y_pred_model).to_numpy())
    top = churn.churn_top_features(spark, data_dir).collect()
    rent = [(r.feature, r.value) for r in top if r.source == "rent_coefficient"]
    assert rent == [(r.feature, r.coef) for r in pricing.rent_feature_importance(spark, data_dir).limit(5).collect()]
    drops = [(r.feature, r.value) for r in top if r.source == "churn_auc_drop"]
    assert drops == [(r.feature, r.auc_drop) for r in churn.churn_permutation_importance(spark, data_dir).limit(8).collect()]
