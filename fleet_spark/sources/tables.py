"""Declared schemas of the three raw inputs and their readers.

Inputs are read with an explicit schema (no inference), so a column that
changes type upstream fails loudly instead of silently re-typing a report.
A missing input path is an error, never an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleet_spark.sources.export import CSV_OPTIONS, read_csv

INVOICE_SCHEMA = T.StructType(
    [
        T.StructField("invoice_id", T.LongType()),
        T.StructField("CARID", T.StringType()),
        T.StructField("Brand", T.StringType()),
        T.StructField("Model", T.StringType()),
        T.StructField("Segment", T.StringType()),
        T.StructField("Year", T.LongType()),
        T.StructField("FuelType", T.StringType()),
        T.StructField("CityID", T.LongType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
        T.StructField("GrandTotal", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("model_key", T.StringType()),
        T.StructField("mileage", T.DoubleType()),
        T.StructField("engine_power", T.DoubleType()),
        T.StructField("fuel", T.StringType()),
        T.StructField("paint_color", T.StringType()),
        T.StructField("car_type", T.StringType()),
        T.StructField("private_parking_available", T.BooleanType()),
        T.StructField("has_gps", T.BooleanType()),
        T.StructField("has_air_conditioning", T.BooleanType()),
        T.StructField("automatic_car", T.BooleanType()),
        T.StructField("has_getaround_connect", T.BooleanType()),
        T.StructField("has_speed_regulator", T.BooleanType()),
        T.StructField("winter_tires", T.BooleanType()),
        T.StructField("rental_price_per_day", T.DoubleType()),
    ]
)

RENTAL_SCHEMA = T.StructType(
    [
        T.StructField("rental_id", T.LongType()),
        T.StructField("car_id", T.LongType()),
        T.StructField("checkin_type", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("delay_at_checkout_in_minutes", T.DoubleType()),
        T.StructField("previous_ended_rental_id", T.LongType()),
        T.StructField("time_delta_with_previous_rental_in_minutes", T.DoubleType()),
    ]
)

INVOICES = "maintenance_invoices"
LISTINGS = "rental_listings"
RENTALS = "rental_activity"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if the path exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def input_version(spark: SparkSession, path: str) -> tuple:
    """Name, size and time of every file under a path; it changes whenever the input does."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hadoop_path, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


def read_input(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, path):
        raise FileNotFoundError(f"input not found: {path}")
    return spark.read.schema(schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintenance invoice lines of the fleet (largest input)."""
    return read_input(spark, table_path(data_dir, INVOICES), INVOICE_SCHEMA)


def read_listing_export(spark: SparkSession, path: str) -> DataFrame:
    """Market listings from the export as it is delivered: CSV files whose first, unnamed column is the listing id.

    Columns are typed by the declared schema and found by the names in the header, in whatever order they
    come; a missing or unknown one is an error. Text is kept as written, line breaks inside quotes included,
    which is why one file is one task: a large export should come in several files.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"input not found: {path}")
    header = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(path).columns
    types = {"_c0" if f.name == "listing_id" else f.name: f.dataType for f in LISTING_SCHEMA}
    if set(header) != set(types):
        raise ValueError(f"columns of {path} differ from the declared ones: {sorted(set(header) ^ set(types))}")
    rows = read_csv(spark, path, T.StructType([T.StructField(c, types[c]) for c in header]))
    return rows.withColumnRenamed("_c0", "listing_id").select(*LISTING_SCHEMA.names)


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market rental listings with their equipment flags, from the landed table or else from the CSV export beside it."""
    export = f"{data_dir.rstrip('/')}/{LISTINGS}.csv"
    if not path_exists(spark, table_path(data_dir, LISTINGS)) and path_exists(spark, export):
        return read_listing_export(spark, export)
    return read_input(spark, table_path(data_dir, LISTINGS), LISTING_SCHEMA)


def read_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market rental checkouts."""
    return read_input(spark, table_path(data_dir, RENTALS), RENTAL_SCHEMA)
