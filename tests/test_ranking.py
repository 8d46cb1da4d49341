"""Distributed ranks, running sums and exact quantiles against pandas and NumPy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleet_spark.operators.ranking import cumulative_sums, equal_count_bin, exact_quantiles, row_numbers


def frame(spark, n=500, seed=3, parts=7):
    rng = np.random.default_rng(seed)
    # heavy ties: one value holds about a third of the rows
    values = np.where(rng.random(n) < 0.33, 5.0, rng.integers(0, 40, n).astype(float))
    pdf = pd.DataFrame({"key": [f"{i:05d}" for i in rng.permutation(n)], "value": values, "grp": rng.integers(0, 3, n)})
    return spark.createDataFrame(pdf).repartition(parts), pdf


@pytest.mark.parametrize("parts", [1, 7])
def test_row_numbers_match_sorted_positions(spark, parts):
    df, pdf = frame(spark, parts=parts)
    got = {r["key"]: r["rank"] for r in row_numbers(df, [("value", False), ("key", True)], "rank").collect()}
    want = pdf.sort_values(["value", "key"], ascending=[False, True]).reset_index(drop=True)
    assert got == {k: i + 1 for i, k in enumerate(want["key"])}


def test_grouped_cumulative_sums(spark):
    df, pdf = frame(spark)
    out = cumulative_sums(df, [("value", True), ("key", True)], {"run": F.col("value")}, group_by=["grp"]).toPandas()
    pdf = pdf.sort_values(["grp", "value", "key"])
    pdf["run"] = pdf.groupby("grp")["value"].cumsum()
    merged = out.merge(pdf, on="key", suffixes=("", "_want"))
    assert np.allclose(merged["run"], merged["run_want"])


@pytest.mark.parametrize("distinct", [2000, 7, 1])
def test_exact_quantiles_match_numpy(spark, distinct):
    df, pdf = frame(spark, n=2000)
    df, pdf = df.withColumn("value", df.value % distinct), pdf.assign(value=np.fmod(pdf["value"], distinct))
    probs = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = exact_quantiles(df, "value", probs)
    want = np.quantile(pdf["value"].to_numpy(), probs)
    assert np.allclose(got, want)


def test_exact_quantiles_skip_nulls_and_empty(spark):
    df = spark.createDataFrame([(1.0,), (None,), (3.0,)], "value double")
    assert exact_quantiles(df, "value", [0.5]) == [2.0]
    assert exact_quantiles(df.where("value > 10"), "value", [0.5]) == [None]


def test_equal_count_bins_sizes(spark):
    for n in (1, 2, 7, 10, 4314):
        df = spark.range(1, n + 1).withColumn("b", equal_count_bin(F.col("id"), F.lit(n), 10))
        got = [r["b"] for r in df.orderBy("id").collect()]
        want = [next(d for d in range(1, 11) if r <= 1 + d * (n - 1) / 10) if n > 1 else 1 for r in range(1, n + 1)]
        assert got == want
    sizes = spark.range(1, 4315).withColumn("b", equal_count_bin(F.col("id"), F.lit(4314), 10)).groupBy("b").count()
    assert [r["count"] for r in sizes.orderBy("b").collect()] == [432, 431, 431, 432, 431, 431, 432, 431, 431, 432]


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_ranks_hold_when_range_partitions_are_merged(spark, adaptive):
    df, pdf = frame(spark, n=3000, parts=5)
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        got = {r["key"]: r["rank"] for r in row_numbers(df, [("value", True), ("key", True)], "rank").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    want = pdf.sort_values(["value", "key"]).reset_index(drop=True)
    assert got == {k: i + 1 for i, k in enumerate(want["key"])}
