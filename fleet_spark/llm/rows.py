"""Helpers shared by the corpus operators: whole input rows beside working columns, and text sizes."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_spark.session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"  # a word is a run of anything but ASCII white space


def packed(df: DataFrame, **work: Column) -> DataFrame:
    """The input row as one struct ``row`` plus working columns, so that no input name can clash with them."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), *[c.alias(n) for n, c in work.items()])


def word_count(text: str) -> Column:
    """Words of a text column; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def bucketed(df: DataFrame, key: str) -> DataFrame:
    """Writes ``df`` in buckets of ``key`` and reads it back: later joins on the key leave its rows where they are.

    Worth it where whole texts meet several narrow tables: the texts are shuffled once, however large those are.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"bucketed_{uuid.uuid4().hex}"
    written = df.repartition(parts, key).write.bucketBy(parts, key).format("parquet")
    written.option("path", scratch_path(spark, "buckets")).saveAsTable(name)
    return spark.table(name)
