"""Results follow their input, and exports and stored tables come back as they were written."""

from pyspark.sql import functions as F

from fleet_spark.plans import churn, jobs, pricing
from fleet_spark.sources import export
from fleet_spark.sources.tables import read_invoices


def test_csv_keeps_blanks_at_the_ends_of_text(spark, workdir):
    df = spark.createDataFrame([(" sedan", 1), ("sedan", 2), ("E ", 3), ("", 4), (None, 5)], "name string, n int")
    path = export.write_csv(df, f"{workdir}/out")
    assert sorted(export.read_csv(spark, path, df.schema).collect(), key=lambda r: r.n) == df.collect()


def test_listings_fall_back_to_the_latest_stored_table(spark, data_root, workdir):
    source = f"{data_root}/sf0.001"
    for _ in range(2):
        jobs.load_store(spark, source, f"{workdir}/store")
    stored = pricing.pricing_source_fallback(spark, workdir)
    listings = pricing.pricing_source_fallback(spark, source)
    assert "has_gps" in listings.columns and "has_gps" not in stored.columns
    assert stored.count() == listings.count()


def test_churn_follows_appended_invoices(spark, data_root, workdir):
    invoices = read_invoices(spark, f"{data_root}/sf0.001")
    path = f"{workdir}/maintenance_invoices.parquet"
    invoices.write.parquet(path)
    before = churn.churn_features(spark, workdir).count()
    renamed = invoices.withColumn("CARID", F.concat(F.lit("9000000"), "CARID")).withColumn("invoice_id", F.col("invoice_id") + 10**9)
    renamed.write.mode("append").parquet(path)
    assert churn.churn_features(spark, workdir).count() == 2 * before
    assert churn.churn_stratified_split(spark, workdir).count() == churn.churn_model_features(spark, workdir).count()
