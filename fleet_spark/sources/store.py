"""The fleet store: one versioned Parquet table per derived table under a store folder.

Writing a table makes a new version that replaces the previous one for every reader (a
rerun never appends), while the older versions stay on storage untouched. Every stored row
carries a constant ``data_source`` tag naming where it came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_spark.sources.versions import read_version, write_version

STORE_TABLES = (
    "vehicle_asset",
    "cost_monthly",
    "city_factor",
    "disposal",
    "getaround_pricing",
    "getaround_rental_activity",
    "segment_rent_benchmark",
)

# Constant lineage tag of each stored table.
SOURCE_TAGS = {
    "vehicle_asset": "maintenance_invoices",
    "cost_monthly": "maintenance_invoices + scenario parameters",
    "city_factor": "maintenance_invoices + rental_listings median rent",
    "disposal": "maintenance_invoices",
    "getaround_pricing": "rental_listings",
    "getaround_rental_activity": "rental_activity",
    "segment_rent_benchmark": "rental_listings",
    "data_source": "load job",
}


def table_location(store_dir: str, name: str) -> str:
    return f"{store_dir.rstrip('/')}/{name}"


def write_table(df: DataFrame, store_dir: str, name: str, tag: str | None = None) -> str:
    """Replaces stored table ``name`` with ``df`` plus its constant source tag (as a new version)."""
    tagged = df.withColumn("data_source", F.lit(tag if tag is not None else SOURCE_TAGS.get(name, name)))
    return write_version(tagged, table_location(store_dir, name))


def read_table(spark: SparkSession, store_dir: str, name: str, with_tag: bool = False) -> DataFrame:
    df = read_version(spark, table_location(store_dir, name))
    return df if with_tag else df.drop("data_source")


def register_views(spark: SparkSession, store_dir: str, tables=STORE_TABLES) -> None:
    """Exposes the stored tables to SQL as temporary views."""
    for name in tables:
        read_table(spark, store_dir, name).createOrReplaceTempView(name)
