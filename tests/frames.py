"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def rows_of(records, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def spark_rows(df, digits: int = 9):
    return df.columns, rows_of([tuple(r) for r in df.collect()], digits)


def duck_rows(con, sql: str, digits: int = 9):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, rows_of(cur.fetchall(), digits)


def _close(x, y) -> bool:
    return x == y or isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)


def first_difference(a: list[tuple], b: list[tuple], rounded: bool = True):
    """The first pair of unequal rows; results that are not rounded may differ in their last digits."""
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y and (rounded or not all(map(_close, x, y))):
            return i, x, y
    if len(a) != len(b):
        return min(len(a), len(b)), None, None
    return None
