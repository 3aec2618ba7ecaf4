"""Ledger reporting jobs: each reads the stored tables under a folder and returns
a DataFrame. The operators they call know nothing about file locations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import kpis, measures, quality, statements
from ..session import new_run_dir
from ..sources.tables import gl_postings, read_table, reference_tables


def kpi_variance_pack(spark: SparkSession, base: str) -> DataFrame:
    """Monthly KPI variance pack (Actual vs Budget) over the whole ledger."""
    return kpis.kpi_variance_pack(gl_postings(spark, base))


def monthly_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Revenue, COGS, OPEX and EBITDA per month and normalised scenario."""
    return kpis.monthly_kpis(gl_postings(spark, base))


def ytd_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Year-to-date KPI variance pack (Actual vs Budget) per month."""
    return kpis.ytd_kpis(gl_postings(spark, base))


def ltm_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Trailing-twelve-month KPI variance pack (Actual vs Budget) per month."""
    return kpis.ltm_kpis(gl_postings(spark, base))


def pivot_scenarios(spark: SparkSession, base: str) -> DataFrame:
    """Actual and Budget KPIs side by side per month."""
    return kpis.pivot_scenarios(gl_postings(spark, base))


def entity_variance_pack(spark: SparkSession, base: str) -> DataFrame:
    """The KPI variance pack per entity and month."""
    return kpis.entity_variance_pack(gl_postings(spark, base))


def standardized_fact(spark: SparkSession, base: str) -> DataFrame:
    """Typed, normalised view of the ledger."""
    return kpis.standardized_fact(gl_postings(spark, base))


def _gl_acc(spark: SparkSession, base: str):
    return gl_postings(spark, base), read_table(spark, base, "accounts")


def range_kpis(spark: SparkSession, base: str) -> DataFrame:
    """KPIs by account code range, Actual and Budget, per month."""
    return measures.range_kpis(gl_postings(spark, base))


def scenario_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Actual and Budget totals per entity and month."""
    return measures.scenario_amounts(gl_postings(spark, base))


def budget_variance(spark: SparkSession, base: str) -> DataFrame:
    """Actual vs Budget per year and account code."""
    return measures.budget_variance(gl_postings(spark, base))


def prior_year(spark: SparkSession, base: str) -> DataFrame:
    """Each KPI's Actual beside the same calendar month a year earlier."""
    return measures.prior_year(gl_postings(spark, base))


def yoy_change(spark: SparkSession, base: str) -> DataFrame:
    """Year-over-year change of revenue and EBITDA per month."""
    return measures.yoy_change(gl_postings(spark, base))


def gross_margin(spark: SparkSession, base: str) -> DataFrame:
    """Gross margin per year against Budget and the prior year."""
    return measures.gross_margin(gl_postings(spark, base))


def kpi_cards(spark: SparkSession, base: str) -> DataFrame:
    """One summary row of headline KPIs for 2025."""
    return measures.kpi_cards(gl_postings(spark, base), 2025)


def kpi_trend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly Actual and Budget revenue and EBITDA over the reporting calendar."""
    return measures.kpi_trend(gl_postings(spark, base))


def variance_bridge(spark: SparkSession, base: str) -> DataFrame:
    """Budget-to-Actual walk per year by P&L group."""
    return measures.variance_bridge(*_gl_acc(spark, base))


def pnl_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Actual vs Budget at every level of the account hierarchy per year."""
    return measures.pnl_matrix(*_gl_acc(spark, base))


def top_variance_accounts(spark: SparkSession, base: str) -> DataFrame:
    """The ten accounts with the largest absolute variance to budget."""
    return measures.top_variance_accounts(gl_postings(spark, base), 10)


def drill_through(spark: SparkSession, base: str) -> DataFrame:
    """Ledger lines behind the group holding's operating expenses of June 2024."""
    return measures.drill_through(*_gl_acc(spark, base), entity="GRP-HOLD", month_end=dt.date(2024, 6, 30))


def month_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """KPIs of June 2025 against budget and June 2024."""
    return measures.month_snapshot(gl_postings(spark, base), dt.date(2025, 6, 30))


def slice_by_dimensions(spark: SparkSession, base: str) -> DataFrame:
    """Actual and Budget by entity region and year."""
    return measures.slice_by_dimensions(gl_postings(spark, base), read_table(spark, base, "entities"))


def classify_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Every ledger line's P&L group under the list and the range rule."""
    return statements.classify_accounts(gl_postings(spark, base))


def enrich_fact(spark: SparkSession, base: str) -> DataFrame:
    """Ledger lines with account attributes and calendar columns."""
    return statements.enrich_fact(*_gl_acc(spark, base))


def trial_balance(spark: SparkSession, base: str) -> DataFrame:
    """Debit, credit and net per month, scenario, entity, cost centre and account."""
    return statements.trial_balance(*_gl_acc(spark, base))


def pivot_account_months(spark: SparkSession, base: str) -> DataFrame:
    """Accounts spread over twelve month columns per year and scenario."""
    return statements.pivot_account_months(gl_postings(spark, base))


def statement_subtotals(spark: SparkSession, base: str) -> DataFrame:
    """Group totals, gross profit, EBITDA and net income per month."""
    return statements.statement_subtotals(*_gl_acc(spark, base))


def statement_layout(spark: SparkSession, base: str) -> DataFrame:
    """The ordered statement lines and the accounts feeding each."""
    return statements.statement_layout(read_table(spark, base, "accounts"))


def build_statement(spark: SparkSession, base: str) -> DataFrame:
    """The laid-out consolidated P&L per year and scenario."""
    return statements.build_statement(*_gl_acc(spark, base))


def format_statement(spark: SparkSession, base: str) -> DataFrame:
    """The laid-out statement rendered as report text."""
    return statements.format_statement(statements.build_statement(*_gl_acc(spark, base)))


def duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Normalised month, scenario and account keys on more than one line."""
    return quality.duplicate_keys(gl_postings(spark, base))


def missing_periods(spark: SparkSession, base: str) -> DataFrame:
    """Calendar months without Actual or Budget lines."""
    return quality.missing_periods(gl_postings(spark, base))


# Refresh time stamped on the coverage report when none is given.
DEFAULT_REFRESHED_AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def coverage_report(spark: SparkSession, base: str) -> DataFrame:
    """Month and scenario completeness of the ledger with a refresh time."""
    return quality.coverage_report(gl_postings(spark, base), DEFAULT_REFRESHED_AT)


def quarantine_invalid_postings(spark: SparkSession, base: str) -> DataFrame:
    """Split the ledger into clean and quarantined lines (one write) and return
    the quarantined lines with their reasons."""
    gl, acc = _gl_acc(spark, base)
    ent = read_table(spark, base, "entities")
    lines = quality.split_invalid_postings(gl, acc, ent, new_run_dir(spark, "quarantine"))
    return lines["quarantined"].select("posting_id", "load_id", "reasons")


def validate_reference_tables(spark: SparkSession, base: str) -> DataFrame:
    """Repeated keys and overlapping rate periods in the reference tables."""
    return quality.validate_reference_tables(**reference_tables(spark, base))
