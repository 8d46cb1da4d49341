"""Budget, restated profit and feature drift against the same figures computed another way."""

import datetime as dt

import numpy as np
import pytest

from fleet_spark.config import CHURN_CATEGORICALS, RFM_PLUS_TREND_FEATURES
from fleet_spark.operators import assets, billing, evaluation, features
from fleet_spark.sources.tables import INVOICE_SCHEMA
from oracle import connect


def test_forecasts_know_nothing_that_came_later(spark):
    # made up for the test: city 1 spends 120 a month from 2020-09 on and 240 from 2021-09 on, city 2 starts in the backtest year
    rows, key = [], 0
    for i in range(36):
        month = dt.datetime(2020 + (8 + i) // 12, (8 + i) % 12 + 1, 5)
        key += 1
        rows.append((key, "1", None, None, None, None, None, 1, month, 120.0 if i < 12 else 240.0, month.replace(tzinfo=dt.timezone.utc), "f"))
    late = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    rows += [rows[20], (90, "2", None, None, None, None, None, 2, dt.datetime(2022, 10, 1), 60.0, late, "f")]
    rows += [(91, "3", None, None, None, None, None, 1, dt.datetime(2022, 1, 1), 9999.0, late, "f"), (92, "3", None, None, None, None, None, None, dt.datetime(2022, 1, 1), None, late, "f")]
    df = spark.createDataFrame(rows, INVOICE_SCHEMA)
    got = {(r.city_id, r.month): (r.actual, r.forecast) for r in billing.monthly_budget(df, ("2022-09-01", "2023-09-01")).collect()}
    assert len(got) == 3 * 24
    assert got[1, "2022-09"] == (240.0, 480.0) and got[2, "2022-10"] == (60.0, 0.0) and got[None, "2022-10"] == (0.0, 0.0)
    growth = (12 * 240 + 60) / (12 * 240 + 9999)
    assert got[1, "2024-08"] == (None, pytest.approx(240 * growth)) and got[2, "2023-09"] == (None, pytest.approx(5 * growth))


def test_drift_is_the_largest_difference_between_distributions(spark):
    rng = np.random.default_rng(2)
    rows = [(t, float(x), float(x > 3), str(s)) for t, n, shift in (("a", 90, 0), ("b", 70, 1), ("c", 50, 0))
            for x, s in zip(rng.integers(0, 9, n) + shift, rng.integers(0, 3 + shift, n))]
    df = spark.createDataFrame(rows, "at string, x double, y double, s string")
    got = {(r["at"], r.feature): r for r in evaluation.feature_drift(df, "at", "a", ["x", "y"], ["s"]).collect()}
    assert len(got) == 6
    of = lambda t, c: np.array([r[c] for r in rows if r[0] == t])
    for t in "bc":
        for c, name in ((1, "x"), (2, "y")):
            values = np.unique(np.concatenate([of("a", c), of(t, c)]))
            want = max(abs((of("a", c) <= v).mean() - (of(t, c) <= v).mean()) for v in values)
            assert got[t, name].drift == pytest.approx(want) and got[t, name].current_mean == pytest.approx(of(t, c).mean())
        kinds = set(of("a", 3)) | set(of(t, 3))
        assert got[t, "s"].drift == pytest.approx(sum(abs((of("a", 3) == k).mean() - (of(t, 3) == k).mean()) for k in kinds) / 2)
        assert got[t, "s"].fitted_mean is None and got[t, "s"].vehicles == len(of(t, 1))
    assert evaluation.feature_drift(df.where("at != 'a'"), "at", "a", ["x"], ["s"]).count() == 0
    assert len(RFM_PLUS_TREND_FEATURES) + len(CHURN_CATEGORICALS) == 19


def test_vehicles_are_not_broadcast_to_their_features(spark):
    # made up for the test: one vehicle with one invoice
    day = dt.datetime(2022, 1, 3)
    row = (1, "v", "Brand", "Model", "B", 2015, "Petrol", 1, day, 10.0, day.replace(tzinfo=dt.timezone.utc), "f")
    lines = spark.createDataFrame([row], INVOICE_SCHEMA)
    found = features.churn_features(features.vehicle_features(assets.vehicle_month_maintenance(lines)), assets.vehicle_asset(lines))
    assert found.count() == 1 and "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_snapshots_expand_vehicles_only_after_their_months_have_met(spark):
    # made up for the test: one vehicle seen twice and again after a long break, one seen once outside the first window
    rows = [("a", "2020-01", 10.0), ("a", "2020-03", 5.5), ("a", "2022-01", 1.0), ("b", "2018-07", 2.0)]
    df = features.rolling_rfm_snapshots(spark.createDataFrame(rows, "vehicle_id string, month string, maintenance double"), "2020-01", "2020-08")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Aggregate")
    got = {(r.vehicle_id, r.anchor_month): tuple(r)[2:] for r in df.collect()}
    assert len(got) == 8 and {v for v, _ in got} == {"a"}
    assert got["a", "2020-01"] == (0, 1, 10.0, 1, 0) and got["a", "2020-03"] == (0, 2, 15.5, 3, 1)
    assert got["a", "2020-08"] == (5, 2, 15.5, 8, 1)
