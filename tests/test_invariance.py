"""Results do not depend on the number of shuffle partitions or on input partitioning."""

import pytest

from fleet_spark.plans import churn
from frames import spark_rows


@pytest.mark.parametrize("query", [churn.rfm_scores, churn.rfm_describe])
def test_partition_count_does_not_change_results(spark, data_root, query):
    data_dir = f"{data_root}/sf0.001"
    results = []
    for parts in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append(spark_rows(query(spark, data_dir), digits=12))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_outcome_months_never_change_features(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    src = f"{data_root}/sf0.001"
    lines = spark.read.parquet(f"{src}/maintenance_invoices.parquet")
    # drop every line dated after the observation window: features must not move, labels may
    kept = lines.where(F.col("InvoiceDate").isNull() | (F.col("InvoiceDate") < F.lit("2022-07-01").cast("timestamp_ntz")))
    kept.write.parquet(f"{tmp_path}/maintenance_invoices.parquet")
    spark.read.parquet(f"{src}/rental_listings.parquet").write.parquet(f"{tmp_path}/rental_listings.parquet")
    cols = ["vehicle_id", "frequency", "monetary", "recency_months", "tenure_months", "maint_trend_ratio"]
    full = churn.ChurnData(spark, src).features.select(*cols)
    cut = churn.ChurnData(spark, str(tmp_path)).features.select(*cols)
    assert spark_rows(full) == spark_rows(cut)
