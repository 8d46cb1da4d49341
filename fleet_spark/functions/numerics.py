"""Rounding and ratio expressions with well-defined behaviour on doubles.

Three rounding rules appear in the fleet reports and they disagree on values
that sit on, or very near, a half:

* ``round_half_even`` scales by 10^d, rounds half to even and scales back, the
  way array libraries round a whole column;
* ``round_exact`` rounds the exact binary value of the double to d decimals,
  the way a scalar float is rounded (an exact half goes to even);
* ``round_half_up`` rounds the shortest decimal form half away from zero, the
  way SQL ``ROUND`` does in most engines.

All three add ``0.0`` so a negative zero never leaks into a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, digits: int) -> Column:
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def round_exact(c, digits: int) -> Column:
    text = F.regexp_replace(F.format_number(_col(c).cast("double"), digits), ",", "")
    return text.cast("double") + F.lit(0.0)


def round_half_up(c, digits: int) -> Column:
    return F.round(_col(c).cast("double"), digits) + F.lit(0.0)


def safe_divide(num, den) -> Column:
    """num / den, or null when den is zero or null (never raises under ANSI mode)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


MONEY_SCALE = 10000.0


def money_units(c) -> Column:
    """Money in exact integer units of 1/10,000 USD (rents x utilisation have four decimals)."""
    return F.round(_col(c) * F.lit(MONEY_SCALE)).cast("long")


def money_mean(c) -> Column:
    """Mean of a money column computed from an exact integer sum, so it does not depend on order."""
    return F.sum(money_units(c)) / F.lit(MONEY_SCALE) / F.count(_col(c))
