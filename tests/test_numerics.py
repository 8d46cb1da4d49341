"""The three rounding rules against their definitions in Python and NumPy."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fleet_spark.functions.numerics import round_exact, round_half_even, round_half_up, safe_divide


@settings(max_examples=1, deadline=None)
@given(st.just(0))
def test_rounding_rules(spark, _):
    values = [i / 1000 for i in range(1, 20001, 7)] + [-0.015, -0.001, 2.675, 1.005, 0.125, 100.005]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", round_half_even("x", 2).alias("e"), round_exact("x", 2).alias("p"), round_half_up("x", 2).alias("u")).collect()
    for r in rows:
        assert r["e"] == float(np.round(r["x"], 2)) + 0.0
        assert r["p"] == round(r["x"], 2) + 0.0
    u = {r["x"]: r["u"] for r in rows}
    assert u[100.005] == 100.01 and u[2.675] == 2.68 and u[-0.015] == -0.02


def test_no_negative_zero_and_safe_divide(spark):
    r = spark.createDataFrame([(-0.001, 0.0)], "x double, z double").select(
        round_exact("x", 2).alias("a"), round_half_even("x", 2).alias("b"), safe_divide("x", "z").alias("c")
    ).first()
    assert str(r["a"]) == "0.0" and str(r["b"]) == "0.0" and r["c"] is None
