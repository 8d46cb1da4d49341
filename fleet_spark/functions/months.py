"""Month keys: 'YYYY-MM' text, and a month index that makes month arithmetic exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleet_spark.functions.numerics import _col


def month_key(ts) -> Column:
    """'YYYY-MM' of a timestamp or date; null stays null."""
    return F.date_format(_col(ts), "yyyy-MM")


def month_to_index(month) -> Column:
    """12 * year + month number of a 'YYYY-MM' key."""
    m = _col(month)
    return F.substring(m, 1, 4).cast("long") * F.lit(12) + F.substring(m, 6, 2).cast("long")


def index_to_month(index) -> Column:
    """Inverse of month_to_index."""
    i = _col(index) - F.lit(1)
    year = F.floor(i / F.lit(12)).cast("long")
    month = (i - year * F.lit(12) + F.lit(1)).cast("long")
    return F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("-"), F.lpad(month.cast("string"), 2, "0"))
