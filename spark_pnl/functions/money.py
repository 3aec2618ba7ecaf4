"""Money and ratio helpers.

Money stays ``decimal`` through every sum; it is cast to double only for
output columns and ratios. Ratios divide by the *signed* base and are NULL on a
zero or missing base, never an error and never infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double; NULL when den is 0 or NULL (signed: -10 / -100 = +0.1)."""
    d = _col(den).cast("double")
    return F.when(d != 0, _col(num).cast("double") / d)


def diff(a: Column | str, b: Column | str) -> Column:
    """a - b, NULL when either side is NULL."""
    return _col(a) - _col(b)


def round_money(c: Column | str, scale: int = 2, type_: str = "decimal(18,2)") -> Column:
    """Round half up at ``scale`` places (Spark's ``round`` on decimals is HALF_UP)."""
    return F.round(_col(c), scale).cast(type_)


def sum_or_zero(c: Column) -> Column:
    """Sum that is 0 instead of NULL over an empty or all-NULL group."""
    return F.coalesce(F.sum(c), F.lit(0).cast("decimal(28,2)"))
