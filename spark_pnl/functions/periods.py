"""Calendar expressions: quarters, month indexes and the monthly calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MONTH_ABBR = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Reporting calendar of the model: monthly, January 2020 to December 2025.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)


def quarter_label(date_col: Column | str) -> Column:
    """'Q1'..'Q4' from a date; a NULL date falls into 'Q4' as in the SQL views."""
    m = F.month(F.col(date_col) if isinstance(date_col, str) else date_col)
    return (
        F.when(m.between(1, 3), F.lit("Q1"))
        .when(m.between(4, 6), F.lit("Q2"))
        .when(m.between(7, 9), F.lit("Q3"))
        .otherwise(F.lit("Q4"))
    )


def month_index(date_col: Column | str) -> Column:
    """year * 12 + month - 1: a gap-safe integer for calendar shifts (prior year = -12)."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.year(d) * 12 + F.month(d) - 1


def month_end_from_index(idx: Column) -> Column:
    """Inverse of :func:`month_index`: the month-end date of an index."""
    return F.last_day(F.make_date((idx / 12).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1)))


def build_calendar(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per month: integer key yyyyMMdd of the month end, month end and start,
    year, month number and name, quarter and 'yyyy-MM'.

    Generated from ``sequence`` over month starts (never from month ends, which drift).
    """
    starts = F.explode(
        F.sequence(F.lit(start.replace(day=1)), F.lit(end.replace(day=1)), F.expr("interval 1 month"))
    )
    cal = spark.range(1).select(starts.alias("month_start_date"))
    return cal.select(
        F.date_format(F.last_day("month_start_date"), "yyyyMMdd").cast("int").alias("date_key"),
        F.last_day("month_start_date").alias("month_end_date"),
        F.year("month_start_date").alias("year"),
        F.month("month_start_date").alias("month_number"),
        F.date_format("month_start_date", "MMM").alias("month_name"),
        quarter_label("month_start_date").alias("quarter"),
        "month_start_date",
        F.date_format("month_start_date", "yyyy-MM").alias("year_month"),
    )
