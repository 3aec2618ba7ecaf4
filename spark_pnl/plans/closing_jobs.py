"""Jobs on the closed ledger: closing itself, and the reports that build on it."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from ..operators import closing, quality
from ..session import new_run_dir
from ..sources.tables import gl_postings, read_table


def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return gl_postings(spark, base), read_table(spark, base, "accounts"), read_table(spark, base, "entities")


def close_ledger(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Close the ledger and return the reporting fact as read back from its files.

    Written under ``root``: ``lines`` (current lines by ``status``, those set aside
    with their reasons), ``fact`` (the reporting fact) and ``coverage`` (which months
    and scenarios it holds).
    """
    root = root or new_run_dir(spark, "closed-ledger")
    gl, accounts, entities = _inputs(spark, base)
    flagged = closing.checked_lines(gl, accounts, entities)
    clean = quality.write_by_status(flagged, os.path.join(root, "lines"))["clean"]
    closing.sum_lines(clean).write.mode("overwrite").parquet(os.path.join(root, "fact"))
    fact = spark.read.parquet(os.path.join(root, "fact"))
    now = dt.datetime.now(dt.timezone.utc)
    quality.coverage_report(fact, now).write.mode("overwrite").parquet(os.path.join(root, "coverage"))
    return fact


def management_pack(spark: SparkSession, base: str) -> DataFrame:
    """Monthly KPIs of the group, its regions and its entities against Budget and prior year."""
    gl, accounts, entities = _inputs(spark, base)
    return closing.management_pack(closing.closed_ledger(gl, accounts, entities), accounts, entities)


def product_profitability(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and margin of every product by region and month."""
    gl, accounts, entities = _inputs(spark, base)
    return closing.product_profitability(closing.closed_ledger(gl, accounts, entities), accounts, entities)


def cost_center_spend(spark: SparkSession, base: str) -> DataFrame:
    """Operating expenses of every cost centre, in all and per head."""
    gl, accounts, entities = _inputs(spark, base)
    fact = closing.closed_ledger(gl, accounts, entities)
    return closing.cost_center_spend(fact, accounts, read_table(spark, base, "headcount_ops"))


def full_year_outlook(spark: SparkSession, base: str) -> DataFrame:
    """Actual so far and Budget to go of every entity and account."""
    return closing.full_year_outlook(closing.closed_ledger(*_inputs(spark, base)))


def forecast_actuals(spark: SparkSession, base: str) -> DataFrame:
    """Actual of every entity and account for the next twelve months, with a back-test."""
    return closing.forecast_actuals(closing.closed_ledger(*_inputs(spark, base)))


def restated_periods(spark: SparkSession, base: str) -> DataFrame:
    """What each resent ledger period changed."""
    return closing.restated_periods(gl_postings(spark, base))


def kpis_as_reported(spark: SparkSession, base: str) -> DataFrame:
    """Monthly KPIs as they stood at each past month end."""
    return closing.kpis_as_reported(*_inputs(spark, base))


def delivery_status(spark: SparkSession, base: str) -> DataFrame:
    """Arrival of every expected ledger delivery."""
    return closing.delivery_status(gl_postings(spark, base))


def price_volume_bridge(spark: SparkSession, base: str) -> DataFrame:
    """Revenue change of every product by volume, price and new or lost sales."""
    return closing.price_volume_bridge(read_table(spark, base, "sales_ops"), read_table(spark, base, "products"))
