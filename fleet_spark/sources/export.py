"""Result exports: CSV with a header (read back with its schema) and a metrics JSON document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",  # text keeps its blanks
    "ignoreTrailingWhiteSpace": "false",
}
# an empty string is written quoted, so it reads back as empty text and not as null
WRITE_OPTIONS = dict(CSV_OPTIONS, emptyValue='""')


def write_csv(df: DataFrame, path: str) -> str:
    """One CSV file with a header row; text is quoted as needed and nulls stay empty.

    The folder must not exist yet: an export never replaces earlier files.
    """
    df.coalesce(1).write.options(**WRITE_OPTIONS).csv(path)
    return path


_EMPTY = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads an exported CSV back with the schema it was written with.

    An unquoted empty field is null and a quoted empty field is empty text; the reader
    marks the latter with a NUL character, which is turned back into empty text.
    """
    reader = spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST")
    df = reader.option("emptyValue", _EMPTY).csv(path)
    cols = [
        F.when(F.col(f.name) == F.lit(_EMPTY), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


def write_metrics_json(metrics: DataFrame, path: str, key: str = "model") -> str:
    """Writes ``{metric: {model: value}}`` as one JSON document from a model x metric table."""
    metric_cols = [c for c in metrics.columns if c != key]
    long = metrics.select(
        key, F.explode(F.create_map(*[x for c in metric_cols for x in (F.lit(c), F.col(c).cast("double"))])).alias("metric", "value")
    )
    inner = long.groupBy("metric").agg(F.map_from_entries(F.collect_list(F.struct(key, "value"))).alias("by_model"))
    doc = inner.agg(F.map_from_entries(F.collect_list(F.struct("metric", "by_model"))).alias("doc"))
    doc.select(F.to_json("doc").alias("value")).coalesce(1).write.text(path)
    return path


def read_metrics_json(spark: SparkSession, path: str) -> DataFrame:
    """The metrics document read back as (metric, model, value) rows."""
    raw = spark.read.text(path)
    parsed = raw.select(F.from_json("value", "map<string, map<string, double>>").alias("doc"))
    outer = parsed.select(F.explode("doc").alias("metric", "by_model"))
    return outer.select("metric", F.explode("by_model").alias("model", "value"))
