"""Inputs, the store, CSV and JSON exports."""

import pytest
from pyspark.sql import functions as F

from fleet_spark.sources import export
from fleet_spark.sources.tables import read_invoices
from fleet_spark.sources.store import read_table, write_table


def test_missing_input_is_an_error(spark, workdir):
    with pytest.raises(FileNotFoundError):
        read_invoices(spark, f"{workdir}/nothing-here")


def test_csv_roundtrip_is_exact(spark, workdir):
    # made-up rows with text that needs quoting, Unicode, nulls and awkward doubles
    rows = [("a,b", 0.1 + 0.2, 1, "Ibéralta"), ('say "hi"', None, None, None), ("", 1e-300, 3, "x\ny")]
    df = spark.createDataFrame(rows, "s string, d double, n bigint, t string")
    path = export.write_csv(df, f"{workdir}/out")
    back = export.read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_metrics_json_roundtrip(spark, workdir):
    m = spark.createDataFrame([("Baseline", 12.5, 3.25), ("Ridge", 8.0, 1.0 / 3)], "model string, MAPE_pct double, RMSE double")
    path = export.write_metrics_json(m, f"{workdir}/m")
    back = {(r["metric"], r["model"]): r["value"] for r in export.read_metrics_json(spark, path).collect()}
    assert back == {("MAPE_pct", "Baseline"): 12.5, ("MAPE_pct", "Ridge"): 8.0, ("RMSE", "Baseline"): 3.25, ("RMSE", "Ridge"): 1.0 / 3}


def test_store_write_replaces_and_tags(spark, workdir):
    write_table(spark.range(5), workdir, "t", tag="src")
    write_table(spark.range(2), workdir, "t", tag="src")
    assert read_table(spark, workdir, "t").count() == 2
    assert read_table(spark, workdir, "t", with_tag=True).select(F.collect_set("data_source")).first()[0] == ["src"]
