"""Streaming jobs over the stored tables: the table files are watched as a
stream of deliveries, processed to completion, and the sink is returned.

Each job takes the folder of its sink and checkpoint as ``root``; a later run with
the same folder reads only new files. Without it a run starts from nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.refresh import LEDGER_COLUMNS
from ..streaming import ledger_stream as ls


def stream_refresh_periods(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Current ledger kept up to date from a stream of ledger deliveries."""
    root = root or ls.new_stream_root(spark, "stream-refresh")
    table = ls.stream_refresh_periods(ls.table_stream(spark, base, "gl_postings"), root)
    return spark.read.parquet(table).select(*LEDGER_COLUMNS)


def stream_kpi_pack(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The KPI variance pack maintained while ledger lines stream in."""
    root = root or ls.new_stream_root(spark, "stream-kpi")
    state = ls.stream_kpi_pack(ls.table_stream(spark, base, "gl_postings"), root)
    return ls.read_kpi_pack(spark, state)


STATEMENT_FACT_COLUMNS = [
    "source", "sheet", "row_idx", "scenario", "year", "account", "line_item", "month", "month_number",
    "amount", "month_start_date", "month_end_date", "quarter", "year_month",
]


def stream_statement_ingest(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Long statement fact kept up to date from a stream of workbook versions."""
    root = root or ls.new_stream_root(spark, "stream-statements")
    ls.stream_statement_ingest(ls.table_stream(spark, base, "sheet_cells"), root)
    return ls.read_statement_fact(spark, root).select(*STATEMENT_FACT_COLUMNS)

