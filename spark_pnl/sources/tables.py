"""Readers for the stored model inputs (one Parquet dataset per table).

Each reader selects only the columns its callers need so that the Parquet scan
prunes the rest, and leaves filters to the callers so Catalyst pushes them into
the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

GL_POSTINGS_COLUMNS = [
    "posting_id", "load_id", "source", "loaded_at", "month_end_date", "scenario",
    "entity", "cost_center", "product", "account_code", "amount", "memo",
]
SHEET_CELLS_COLUMNS = ["source", "sheet", "sheet_idx", "row_idx", "cells", "loaded_at"]


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the folder ``base``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``base``, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def gl_postings(spark: SparkSession, base: str) -> DataFrame:
    """The ledger journal lines as delivered, every row including repeats."""
    return read_table(spark, base, "gl_postings")


def sheet_cells(spark: SparkSession, base: str) -> DataFrame:
    """The raw workbook grid: one row per sheet row, cells as untyped text."""
    return read_table(spark, base, "sheet_cells")


def reference_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The small reference tables: accounts, products, entities, cost centres, rates."""
    names = ["accounts", "products", "entities", "cost_centers", "driver_rates"]
    return {n: read_table(spark, base, n) for n in names}
