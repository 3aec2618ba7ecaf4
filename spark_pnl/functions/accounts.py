"""Account classification rules: fixed code lists and code ranges.

Two rules exist side by side. The KPI views use explicit lists of codes, the
measure glossary uses numeric ranges. They agree on the core chart but differ
on codes such as 4003 or 6010, which only the ranges pick up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed code lists of the monthly KPI views (codes compared exactly as stored).
REVENUE_CODES = ["4001", "4002", "4010"]
COGS_CODES = ["5001", "5002", "5003"]
OPEX_CODES = ["6001", "6002", "6003", "6004", "6005", "6006"]
OTHER_CODES = ["7001", "7002"]

# Code ranges of the measure glossary: (group, lowest code, highest code).
GROUP_RANGES = [
    ("Revenue", 4000, 4999),
    ("COGS", 5000, 5999),
    ("Opex", 6000, 6999),
    ("Other", 7000, 7999),
]

PNL_GROUP_ORDER = ["Revenue", "COGS", "Opex", "Other"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def group_by_list(code: Column | str = "account_code") -> Column:
    """P&L group by exact code list, else NULL."""
    c = _col(code)
    return (
        F.when(c.isin(REVENUE_CODES), F.lit("Revenue"))
        .when(c.isin(COGS_CODES), F.lit("COGS"))
        .when(c.isin(OPEX_CODES), F.lit("Opex"))
        .when(c.isin(OTHER_CODES), F.lit("Other"))
    )


def code_number(code: Column | str = "account_code") -> Column:
    """The code stripped of spaces as an integer when it is only ASCII digits, else NULL."""
    t = F.trim(_col(code))
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("bigint"))


def group_by_range(code: Column | str = "account_code") -> Column:
    """P&L group by numeric range (4000s revenue ... 7000s other), else NULL."""
    n = code_number(code)
    expr = None
    for name, lo, hi in GROUP_RANGES:
        cond = n.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr
