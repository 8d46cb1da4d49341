"""Raw XLSX workbooks as a DataFrame: the first sheet of every file, header row first.

Spark has no XLSX source, so each workbook is read whole by one task (``binaryFile`` then
``mapInPandas``): a workbook is a zip archive and cannot be split. The task reads the shared
strings and the first worksheet with the standard library, maps header names to the declared
schema, and yields rows in batches. Each row carries its file and row number, so a line id can
be derived from arrival file and position. Land the result as Parquet once; do not re-parse.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleet_spark.sources.tables import path_exists

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_EPOCH = dt.datetime(1899, 12, 30)
_BATCH = 10000


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _first_sheet(book: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    first = workbook.find("m:sheets/m:sheet", _NS)
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels if r.get("Id") == first.get(_REL))
    return target.lstrip("/") if target.startswith("/") else f"xl/{target}"


def sheet_rows(content: bytes):
    """Cell values of the first sheet, row by row (shared and inline strings resolved)."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        names = set(book.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            shared = [_text(si) for si in ET.fromstring(book.read("xl/sharedStrings.xml")).findall("m:si", _NS)]
        sheet = ET.fromstring(book.read(_first_sheet(book)))
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        values = {}
        for cell in row.findall("m:c", _NS):
            kind, v = cell.get("t"), cell.find("m:v", _NS)
            if kind == "s" and v is not None:
                values[_column_index(cell.get("r"))] = shared[int(v.text)]
            elif kind == "inlineStr":
                values[_column_index(cell.get("r"))] = _text(cell)
            elif v is not None:
                values[_column_index(cell.get("r"))] = v.text
        yield values


def _convert(value, data_type: T.DataType):
    if value is None or value == "":
        return None
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        try:
            stamp = _EPOCH + dt.timedelta(days=float(value))
        except ValueError:
            stamp = dt.datetime.fromisoformat(value)
        return stamp.isoformat(sep=" ")
    if isinstance(data_type, T.BooleanType):
        return str(value).strip().lower() in ("1", "true")
    return value


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """First sheet of every workbook under ``path``, columns by header name, typed by ``schema``.

    Adds ``source_path`` and ``row_number`` (1 = first data row). A missing path is an error.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"input not found: {path}")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true").load(path)
    fields = list(schema.fields)
    text_schema = T.StructType(
        [T.StructField(f.name, T.BooleanType() if isinstance(f.dataType, T.BooleanType) else T.StringType()) for f in fields]
        + [T.StructField("source_path", T.StringType()), T.StructField("row_number", T.LongType())]
    )

    def parse(batches):
        for pdf in batches:
            for file_path, content in zip(pdf["path"], pdf["content"]):
                rows = sheet_rows(bytes(content))
                header = next(rows, {})
                position = {str(name).strip(): i for i, name in header.items()}
                out = []
                for n, values in enumerate(rows, start=1):
                    record = {f.name: _convert(values.get(position.get(f.name)), f.dataType) for f in fields}
                    record["source_path"], record["row_number"] = file_path, n
                    out.append(record)
                    if len(out) >= _BATCH:
                        yield pd.DataFrame(out, columns=text_schema.fieldNames())
                        out = []
                if out:
                    yield pd.DataFrame(out, columns=text_schema.fieldNames())

    text = files.select("path", "content").repartition(max(1, spark.sparkContext.defaultParallelism), "path")
    parsed = text.mapInPandas(parse, text_schema)
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in fields]
    return parsed.select(*typed, "source_path", "row_number")
