"""A small hand-made fleet whose results were worked out by hand from the scenario rules.

The rows are made up for the test: four vehicles that hit the boundaries (first non-null
attribute, the model-year price floor, a missing segment, a line exactly on the disposal
cutoff, activity after the outcome window) and five listings.
"""

import datetime as dt

import pytest
from pyspark.sql import Row

from fleet_spark.plans import churn, pricing, store
from fleet_spark.sources.tables import INVOICE_SCHEMA, LISTING_SCHEMA, RENTAL_SCHEMA

INVOICES = [
    (1, "1", None, "m1", "B", 2018, "Diesel", 1, "2021-01-15", 100.00),
    (2, "1", "b1", "m1", "B", 2018, "Diesel", 1, "2021-01-20", 50.50),
    (3, "1", "b1", "m1", "B", 2018, "Diesel", 2, "2022-06-30", 300.00),
    (4, "1", "b1", "m1", "B", 2018, "Diesel", 1, "2022-07-01", 50.00),
    (5, "2", "b2", "m2", "F", 2005, "Petrol", 1, "2021-12-31", 80.00),
    (6, "3", "b3", "m3", None, 2020, "Hybrid", 1, "2022-01-01", 10000.00),
    (7, "10", "b1", "m4", "C", 2019, "Diesel", 2, "2021-09-10", 40.00),
    (8, "10", "b1", "m4", "C", 2019, "Diesel", 3, "2023-03-01", 60.00),
]
LISTINGS = [(0, "sedan", 1000.0, 100.0, 100.0), (1, "coupe", 2000.0, 150.0, 140.0), (2, "pickup", 3000.0, 120.0, 600.0),
            (3, "hatchback", 0.0, 70.0, 90.0), (4, "subcompact", 4000.0, 60.0, 0.0)]


@pytest.fixture(scope="module")
def fleet_dir(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("hand-fleet"))
    inv = [
        (i, c, b, m, s, y, f, city, dt.datetime.fromisoformat(d), t, dt.datetime(2023, 9, 1), "f1")
        for i, c, b, m, s, y, f, city, d, t in INVOICES
    ]
    spark.createDataFrame(inv, INVOICE_SCHEMA).write.parquet(f"{root}/maintenance_invoices.parquet")
    lst = [(i, "k", mil, pw, "diesel", "red", ct, False, False, False, False, False, False, False, price)
           for i, ct, mil, pw, price in LISTINGS]
    spark.createDataFrame(lst, LISTING_SCHEMA).write.parquet(f"{root}/rental_listings.parquet")
    spark.createDataFrame([], RENTAL_SCHEMA).write.parquet(f"{root}/rental_activity.parquet")
    return root


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_vehicle_master(spark, fleet_dir):
    v = by_key(store.vehicle_asset(spark, fleet_dir), "vehicle_id")
    assert v["1"]["brand"] == "b1"
    assert {k: r["purchase_price"] for k, r in v.items()} == {"1": 20000.0, "2": 51000.0, "3": 26000.0, "10": 25500.0}
    assert v["1"]["purchase_date"] == dt.date(2020, 12, 16)
    assert v["10"]["city_id"] == 2


def test_parking_tiers(spark, fleet_dir):
    t = by_key(store.city_parking_tier(spark, fleet_dir), "city_id")
    assert {k: r["tier"] for k, r in t.items()} == {1: "large", 2: "small", 3: "small"}


def test_cost_monthly(spark, fleet_dir):
    rows = store.cost_monthly(spark, fleet_dir).collect()
    dep = {r["vehicle_id"]: r["depreciation"] for r in rows}
    park = {r["vehicle_id"]: r["parking"] for r in rows}
    assert dep == {"1": 216.67, "2": 552.5, "3": 281.67, "10": 276.25}
    assert park == {"1": 180.0, "2": 180.0, "3": 180.0, "10": 80.0}
    m = {(r["vehicle_id"], r["month"]): r["maintenance"] for r in rows}
    assert m[("1", "2021-01")] == 150.5
    assert len(rows) == 7


def test_disposal(spark, fleet_dir):
    d = by_key(store.disposal(spark, fleet_dir), "vehicle_id")
    assert set(d) == {"2"}
    assert d["2"]["residual_value"] == 17850.0
    assert d["2"]["disposal_date"] == dt.date(2021, 12, 31)


def test_benchmark_and_market_rent(spark, fleet_dir):
    b = by_key(store.segment_rent_benchmark(spark, fleet_dir), "segment")
    assert (b["B"]["median_daily_rent"], b["B"]["median_monthly_rent"]) == (45.0, 1350.0)
    assert (b["C"]["median_daily_rent"], b["C"]["median_monthly_rent"]) == (140.0, 4200.0)
    assert store.global_monthly_rent(spark, fleet_dir).first()["monthly_rent"] == 3000.0
    kept = sorted(r["listing_id"] for r in pricing.clean_listings(spark, fleet_dir).collect())
    assert kept == [0, 1, 3]


def test_churn_features_and_scores(spark, fleet_dir):
    f = by_key(churn.ChurnData(spark, fleet_dir).features, "vehicle_id")
    assert {k: (r["recency_months"], r["frequency"], r["monetary"]) for k, r in f.items()} == {
        "1": (0, 2, 450.5), "2": (6, 1, 80.0), "3": (5, 1, 10000.0), "10": (9, 1, 40.0)}
    assert {k: r["tenure_months"] for k, r in f.items()} == {"1": 18, "2": 7, "3": 6, "10": 10}
    assert {k: r["maint_trend_ratio"] for k, r in f.items()} == {"1": 1.987, "2": 81.0, "3": 10001.0, "10": 0.024}
    assert {k: r["churned"] for k, r in f.items()} == {"1": 0, "2": 1, "3": 1, "10": 1}
    s = by_key(churn.ChurnData(spark, fleet_dir).scores, "vehicle_id")
    assert {k: (r["R_score"], r["F_score"], r["M_score"]) for k, r in s.items()} == {
        "1": (4, 4, 3), "2": (2, 2, 2), "3": (3, 3, 4), "10": (1, 1, 1)}
