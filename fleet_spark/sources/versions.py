"""Immutable table versions: every write goes to a new folder and nothing is ever deleted.

A versioned table is a folder of version folders named ``v=<sortable id>``; a version is
complete once Spark has written its ``_SUCCESS`` marker, and the current version is the
latest complete one. Replacing a table therefore never removes the previous data.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from fleet_spark.sources.tables import path_exists


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_names(spark: SparkSession, path: str) -> list[str]:
    if not path_exists(spark, path):
        return []
    p, fs = _fs(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(p))


def new_version_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def write_version(df: DataFrame, root: str) -> str:
    """Writes ``df`` as a new version of the table at ``root``; returns its folder."""
    folder = f"{root.rstrip('/')}/v={new_version_id()}"
    df.write.parquet(folder)
    return folder


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the latest complete version, or None."""
    for name in reversed(list_names(spark, root)):
        if name.startswith("v=") and path_exists(spark, f"{root.rstrip('/')}/{name}/_SUCCESS"):
            return f"{root.rstrip('/')}/{name}"
    return None


def read_version(spark: SparkSession, root: str) -> DataFrame:
    folder = current_version(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no complete version of {root}")
    return spark.read.parquet(folder)


def write_text_once(spark: SparkSession, path: str, text: str) -> None:
    """Creates a small text file; never replaces an existing one."""
    p, fs = _fs(spark, path)
    out = fs.create(p, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
