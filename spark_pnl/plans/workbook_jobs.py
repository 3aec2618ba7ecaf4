"""Workbook jobs: layout discovery, cleaning and statement facts over the stored
grid of sheet cells. Each job reads the grid under a folder and keeps only
each source's latest workbook version, except the inventory of all versions."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean, kpis, layout, quality
from ..session import new_run_dir, staged
from ..sources.tables import gl_postings, read_table, sheet_cells


def current_grid(spark: SparkSession, base: str, stage: bool = False) -> DataFrame:
    """The grid of each source's latest workbook version; ``stage`` writes it
    once to the shared working folder for jobs that read it many times."""
    grid = layout.latest_versions(sheet_cells(spark, base))
    return staged(grid, "current-grid") if stage else grid


def _promoted_inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Staged current grid and staged per-sheet header table."""
    grid = current_grid(spark, base)
    return grid, staged(layout.detect_header_row(grid), "sheet-headers")


def sheet_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Every sheet of every workbook version with raw row and column counts."""
    return layout.sheet_inventory(sheet_cells(spark, base))


def match_statement_sheets(spark: SparkSession, base: str) -> DataFrame:
    """Statement sheets with scenario and year; fails when there are none."""
    return layout.require_statement_sheets(layout.match_statement_sheets(current_grid(spark, base)))


def classify_sheets(spark: SparkSession, base: str) -> DataFrame:
    """Sheets labelled skipped, statement or structured."""
    return layout.classify_sheets(current_grid(spark, base))


def score_header_rows(spark: SparkSession, base: str) -> DataFrame:
    """Header scores of each sheet's first 60 rows."""
    return layout.score_header_rows(current_grid(spark, base))


def detect_header_row(spark: SparkSession, base: str) -> DataFrame:
    """Each sheet's best header row with its top candidates."""
    return layout.detect_header_row(current_grid(spark, base))


def detect_header_by_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Header rows of tidy tables found by expected column tokens."""
    return layout.detect_header_by_tokens(current_grid(spark, base))


def first_account_row(spark: SparkSession, base: str) -> DataFrame:
    """Where each sheet's account rows start."""
    return layout.first_account_row(current_grid(spark, base))


def first_numeric_row(spark: SparkSession, base: str) -> DataFrame:
    """Each sheet's first row starting with a number."""
    return layout.first_numeric_row(current_grid(spark, base))


def banner_lines(spark: SparkSession, base: str) -> DataFrame:
    """Title lines at the top of each sheet."""
    return layout.banner_lines(current_grid(spark, base))


def blank_columns(spark: SparkSession, base: str) -> DataFrame:
    """Wholly empty columns of sheets with a detected header."""
    grid, headers = _promoted_inputs(spark, base)
    return layout.blank_columns(grid, headers)


def promote_header(spark: SparkSession, base: str) -> DataFrame:
    """Sheets with a header as long (row, column, name, value) tables."""
    grid, headers = _promoted_inputs(spark, base)
    return layout.promote_header(grid, headers)


def detect_column_roles(spark: SparkSession, base: str) -> DataFrame:
    """Month, account and line-item columns of promoted sheets."""
    grid, headers = _promoted_inputs(spark, base)
    return layout.detect_column_roles(grid, headers)


def infer_positional_columns(spark: SparkSession, base: str) -> DataFrame:
    """Statement column names from sheet width."""
    return layout.infer_positional_columns(current_grid(spark, base))


def profile_columns(spark: SparkSession, base: str) -> DataFrame:
    """Exact profile of every promoted column."""
    grid, headers = _promoted_inputs(spark, base)
    return layout.profile_columns(grid, headers=headers)


def approx_profile_columns(spark: SparkSession, base: str) -> DataFrame:
    """Profile of every promoted column with an approximate distinct count."""
    grid, headers = _promoted_inputs(spark, base)
    return layout.profile_columns(grid, approximate=True, headers=headers)


def preview_rows(spark: SparkSession, base: str) -> DataFrame:
    """The first 35 raw rows of every statement sheet."""
    return layout.preview_rows(current_grid(spark, base))


def workbook_inspection(spark: SparkSession, base: str) -> DataFrame:
    """Per-sheet class, banner, first numeric row and token header row."""
    return layout.workbook_inspection(current_grid(spark, base))


def flag_account_rows(spark: SparkSession, base: str) -> DataFrame:
    """Statement rows with their account cell and account-row flag."""
    return clean.flag_account_rows(current_grid(spark, base))


def clean_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Every month and total cell of the statements, parsed."""
    return clean.clean_amounts(current_grid(spark, base))


def clean_statements(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Cleaned wide statement rows; writes an error note for each statement that can't
    be read to ``root/errors``."""
    grid = current_grid(spark, base)
    root = root or new_run_dir(spark, "clean-statements")
    clean.statement_errors(grid).write.mode("overwrite").parquet(os.path.join(root, "errors"))
    return clean.clean_statements(grid)


def non_account_rows(spark: SparkSession, base: str) -> DataFrame:
    """Section, subtotal and label rows of the cleaned statements."""
    return clean.non_account_rows(clean.clean_statements(current_grid(spark, base)))


def count_row_types(spark: SparkSession, base: str) -> DataFrame:
    """Row-class counts of each cleaned statement."""
    return clean.count_row_types(clean.clean_statements(current_grid(spark, base)))


def write_statements(grid: DataFrame, root: str) -> DataFrame:
    """Clean all statements of a grid, write every result under ``root`` and return the long fact.

    Written tables: ``wide`` (cleaned rows), ``non_account`` (headings, subtotals and
    other rows that the fact leaves out), ``fact``, ``summary`` (structure of each
    statement) and ``errors`` (statements without an account row).
    """

    def write(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(root, name)
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)

    wide = write(clean.clean_statements(grid), "wide")
    write(clean.non_account_rows(wide), "non_account")
    write(clean.structure_summary(grid, wide), "summary")
    write(clean.statement_errors(grid), "errors")
    return write(clean.statements_to_fact(wide), "fact")


def statements_to_fact(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Long fact rows (account x month) from every statement sheet; see :func:`write_statements`."""
    grid = current_grid(spark, base)
    layout.require_statement_sheets(layout.match_statement_sheets(grid))
    return write_statements(grid, root or new_run_dir(spark, "statements"))


def take_in_submissions(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The long fact after taking in the submitted statements that can be read.

    Written under ``root``: ``submitted`` (all results on the submissions, with their
    error notes), ``fact`` (the refreshed long fact, which is returned) and ``coverage``.
    """
    root = root or new_run_dir(spark, "submissions")
    submitted = layout.latest_versions(read_table(spark, base, "submitted_sheets"))
    new = write_statements(submitted, os.path.join(root, "submitted"))
    kept = clean.statements_to_fact(clean.clean_statements(current_grid(spark, base)))
    path = os.path.join(root, "fact")
    clean.take_in_statements(kept, new).write.mode("overwrite").parquet(path)
    fact = spark.read.parquet(path)
    now = dt.datetime.now(dt.timezone.utc)
    quality.coverage_report(fact, now).write.mode("overwrite").parquet(os.path.join(root, "coverage"))
    return fact


def recover_submissions(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The long fact of submitted statements that the standard reading gives up on;
    writes an error note for each sheet that still gives no rows to ``root/errors``."""
    grid = layout.latest_versions(read_table(spark, base, "submitted_sheets"))
    fact, errors = clean.recover_statements(grid, read_table(spark, base, "accounts"))
    errors.write.mode("overwrite").parquet(os.path.join(root or new_run_dir(spark, "recovered"), "errors"))
    return fact


def structure_summary(spark: SparkSession, base: str) -> DataFrame:
    """One summary row per statement sheet."""
    grid = current_grid(spark, base)
    return clean.structure_summary(grid, clean.clean_statements(grid))


def derive_account_dim(spark: SparkSession, base: str) -> DataFrame:
    """Account dimension derived from the statements."""
    grid = current_grid(spark, base)
    return clean.derive_account_dim(clean.statements_to_fact(clean.clean_statements(grid)))


def statement_tie_out(spark: SparkSession, base: str) -> DataFrame:
    """Printed subtotals checked against the account cells they cover."""
    grid = current_grid(spark, base)
    return clean.statement_tie_out(clean.clean_statements(grid), layout.sheets(grid))


def scan_table(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows of the tidy sales extract sheets."""
    return clean.scan_table(current_grid(spark, base), "sales extract")


def statement_fact_for_kpis(fact: DataFrame) -> DataFrame:
    """Statement fact rows shaped as ledger lines for the KPI pack."""
    return fact.select(
        "month_end_date",
        F.upper(F.col("scenario")).alias("scenario"),
        F.col("account").alias("account_code"),
        "amount",
    )


def statements_kpi_pack(spark: SparkSession, base: str) -> DataFrame:
    """The monthly KPI variance pack computed from the statement sheets."""
    grid = current_grid(spark, base)
    fact = clean.statements_to_fact(clean.clean_statements(grid))
    return kpis.kpi_variance_pack(statement_fact_for_kpis(fact))


def reconcile_statements_to_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Statement amounts against ledger amounts per entity, scenario, month and account."""
    grid = current_grid(spark, base)
    fact = clean.statements_to_fact(clean.clean_statements(grid))
    return clean.reconcile_statements_to_ledger(fact, gl_postings(spark, base))


def workbook_audit(spark: SparkSession, base: str) -> DataFrame:
    """One nested audit record per sheet of the current workbooks."""
    return layout.workbook_audit(current_grid(spark, base))


def write_audit_json(audit: DataFrame, out_dir: str) -> None:
    """Write audit records as JSON lines, keeping NULL fields visible."""
    audit.write.mode("overwrite").option("ignoreNullFields", "false").json(out_dir)


def export_audit_json(spark: SparkSession, base: str) -> DataFrame:
    """Write the audit records of the current workbooks as JSON lines under the
    shared working folder and return them as read back from the files."""
    audit = layout.workbook_audit(current_grid(spark, base))
    out = new_run_dir(spark, "audit-json")
    write_audit_json(audit, out)
    return spark.read.schema(audit.schema).json(out)


def statement_errors(spark: SparkSession, base: str) -> DataFrame:
    """Statement sheets that cannot be cleaned, with their error note."""
    return clean.statement_errors(current_grid(spark, base))


def preview_data_start(spark: SparkSession, base: str) -> DataFrame:
    """A 5 x 8 window of cells from each sheet's data start, for review."""
    return layout.preview_data_start(current_grid(spark, base))


def preview_under_header(spark: SparkSession, base: str) -> DataFrame:
    """The five rows under each tidy table's header, for review."""
    return layout.preview_under_header(current_grid(spark, base))
