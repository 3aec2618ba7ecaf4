"""Data-quality checks on the ledger and the reference tables.

Expected (month, scenario) pairs are generated from the calendar with an
``inline`` of the two scenarios, never a join; the ledger side is always
aggregated (and filtered to the calendar) before it meets the expected pairs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.periods import CALENDAR_END, CALENDAR_START, build_calendar
from ..functions.text import norm_scenario, strip_ws

PLAN_SCENARIOS = ["ACTUAL", "BUDGET"]


def duplicate_keys(gl: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Normalised (month, scenario, account) keys seen on more than one row, most
    frequent first. The key is an argument: the default suits a consolidated fact."""
    cols = key or ["month_end_date", "scenario", "account_code"]
    exprs = [norm_scenario("scenario").alias("scenario") if c == "scenario" else F.col(c) for c in cols]
    counts = gl.groupBy(*exprs).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("row_count") > 1).orderBy(F.col("row_count").desc(), *cols)


def expected_periods(spark, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Calendar month ends times ACTUAL and BUDGET (generated, no join)."""
    cal = build_calendar(spark, start, end).select("month_end_date")
    return cal.select("month_end_date", F.explode(F.array(*[F.lit(s) for s in PLAN_SCENARIOS])).alias("scenario"))


def _calendar_counts(gl: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Row and NULL-amount counts per (month, scenario), restricted to the calendar."""
    scen = norm_scenario("scenario")
    rows = gl.where(F.col("month_end_date").between(F.lit(start), F.lit(end))).select(
        "month_end_date", scen.alias("scenario"), "amount"
    ).where(F.col("scenario").isin(PLAN_SCENARIOS))
    return rows.groupBy("month_end_date", "scenario").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("amount").isNull()).alias("null_amount_count"),
    )


def missing_periods(gl: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Calendar month x {ACTUAL, BUDGET} pairs without any ledger row (a month of
    NULL amounts counts as present)."""
    present = _calendar_counts(gl, start, end).select("month_end_date", "scenario")
    # At most (months x 2) rows survive the calendar filter: a proven bound.
    expected = expected_periods(gl.sparkSession, start, end)
    return expected.join(F.broadcast(present), ["month_end_date", "scenario"], "left_anti").orderBy(
        "month_end_date", "scenario"
    )


def coverage_report(
    gl: DataFrame,
    refreshed_at: dt.datetime,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> DataFrame:
    """Month and scenario completeness against the calendar, with NULL-amount
    counts and the caller's refresh time on every row. Pass a time-zone-aware
    ``refreshed_at``; a naive one is read in the session time zone."""
    counts = _calendar_counts(gl, start, end)
    expected = expected_periods(gl.sparkSession, start, end)
    out = expected.join(F.broadcast(counts), ["month_end_date", "scenario"], "left")
    rc = F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint")
    return out.select(
        "month_end_date",
        "scenario",
        rc.alias("row_count"),
        F.coalesce(F.col("null_amount_count"), F.lit(0)).cast("bigint").alias("null_amount_count"),
        (rc > 0).alias("is_present"),
        F.lit(refreshed_at).cast("timestamp").alias("refreshed_at"),
    ).orderBy("month_end_date", "scenario")


def flag_invalid_postings(gl: DataFrame, accounts: DataFrame, entities: DataFrame) -> DataFrame:
    """The ledger with ``reasons``: every reason a line cannot be reported on, in a
    fixed order; an empty array for a clean line."""
    acc = accounts.select("account_code").distinct().withColumn("_acct_ok", F.lit(True))
    ent = entities.select(F.col("entity_code").alias("entity")).distinct().withColumn("_ent_ok", F.lit(True))
    j = gl.join(acc, "account_code", "left").join(ent, "entity", "left")
    d = F.col("month_end_date")
    checks = [
        (d.isNull(), "no month"),
        (d.isNotNull() & (d != F.last_day(d)), "not a month end"),
        (~F.coalesce(norm_scenario("scenario").isin(PLAN_SCENARIOS), F.lit(False)), "unknown scenario"),
        (F.col("_acct_ok").isNull(), "unknown account"),
        (F.col("_ent_ok").isNull(), "unknown entity"),
        (F.col("amount").isNull(), "no amount"),
    ]
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(r)) for c, r in checks]))
    return j.withColumn("reasons", reasons).drop("_acct_ok", "_ent_ok").select(*gl.columns, "reasons")


def quarantine_invalid_postings(gl: DataFrame, accounts: DataFrame, entities: DataFrame) -> DataFrame:
    """posting_id, load_id and reasons of every line with at least one reason."""
    flagged = flag_invalid_postings(gl, accounts, entities)
    return flagged.where(F.size("reasons") > 0).select("posting_id", "load_id", "reasons")


def split_invalid_postings(gl: DataFrame, accounts: DataFrame, entities: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write the ledger once, partitioned by ``status``, and return the ``clean`` lines,
    unchanged, and the ``quarantined`` ones with their ``reasons``. Either may be empty.
    """
    return write_by_status(flag_invalid_postings(gl, accounts, entities), out_dir)


def write_by_status(flagged: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write lines with ``reasons`` once, partitioned by ``status``, and read both parts back."""
    status = F.when(F.size("reasons") > 0, F.lit("quarantined")).otherwise(F.lit("clean"))
    split = flagged.withColumn("status", status)
    split.write.mode("overwrite").partitionBy("status").parquet(out_dir)
    written = flagged.sparkSession.read.schema(split.schema).parquet(out_dir)
    return {
        "clean": written.where("status = 'clean'").drop("reasons", "status"),
        "quarantined": written.where("status = 'quarantined'").drop("status"),
    }


def validate_reference_tables(
    accounts: DataFrame,
    products: DataFrame,
    entities: DataFrame,
    cost_centers: DataFrame,
    driver_rates: DataFrame,
) -> DataFrame:
    """Repeated dimension keys and empty or overlapping rate periods: each would
    silently multiply or drop money in the posting joins. Clean tables give no rows."""

    def keys(df: DataFrame, table: str, columns: dict[str, Column]) -> DataFrame:
        pairs = F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), e.cast("string").alias("key")) for c, e in columns.items()])
        )
        return df.select(F.lit(table).alias("table_name"), pairs)

    # Every key column of every dimension in one stream, counted by ONE aggregation.
    all_keys = (
        keys(accounts, "accounts", {"account_code": F.col("account_code")})
        .unionByName(keys(products, "products", {
            "product_key": F.col("product_key"), "product": F.lower(strip_ws(F.col("product")))}))
        .unionByName(keys(entities, "entities", {
            "entity_key": F.col("entity_key"), "entity_code": F.col("entity_code")}))
        .unionByName(keys(cost_centers, "cost_centers", {
            "cost_center_key": F.col("cost_center_key"), "cost_center": F.col("cost_center")}))
    )
    duplicates = all_keys.groupBy("table_name", "column_name", "key").count().where("count > 1").select(
        "table_name", "column_name", "key", F.lit("duplicate key").alias("problem")
    )
    r = driver_rates
    empty = r.where(F.col("valid_from") > F.col("valid_to")).select(
        F.lit("driver_rates").alias("table_name"), F.lit("rate_id").alias("column_name"),
        F.col("rate_id").cast("string").alias("key"), F.lit("empty period").alias("problem"),
    )
    a, b = r.alias("a"), r.alias("b")
    cond = (
        (F.col("a.rate_kind") == F.col("b.rate_kind"))
        & F.col("a.scenario").eqNullSafe(F.col("b.scenario"))
        & F.col("a.account_code").eqNullSafe(F.col("b.account_code"))
        & (F.col("a.rate_id") < F.col("b.rate_id"))
        & (F.col("a.valid_from") <= F.col("b.valid_to"))
        & (F.col("b.valid_from") <= F.col("a.valid_to"))
        & (F.col("a.valid_from") <= F.col("a.valid_to"))
        & (F.col("b.valid_from") <= F.col("b.valid_to"))
    )
    overlap = a.join(b, cond).select(
        F.lit("driver_rates").alias("table_name"), F.lit("rate_id").alias("column_name"),
        F.concat_ws("/", F.col("a.rate_id").cast("string"), F.col("b.rate_id").cast("string")).alias("key"),
        F.lit("overlapping period").alias("problem"),
    )
    out = duplicates
    for c in [empty, overlap]:
        out = out.unionByName(c)
    return out


def require_valid_reference_tables(**tables: DataFrame) -> None:
    """Stop a dependent posting job when any reference-table problem exists."""
    problems = validate_reference_tables(**tables).limit(20).collect()
    if problems:
        raise ValueError("reference tables are not safe to join: " + "; ".join(
            f"{p.table_name}.{p.column_name}={p.key}: {p.problem}" for p in problems
        ))


# DuckDB statements over views of the stored tables, stating the same results.
DUPLICATE_KEYS_SQL = """
SELECT month_end_date, upper(trim(scenario, ' ')) AS scenario, account_code, count(*) AS row_count
FROM gl_postings GROUP BY ALL HAVING count(*) > 1
"""

_CALENDAR_PAIRS = """
cal AS (
  SELECT CAST(last_day(d) AS DATE) AS month_end_date, s.scenario
  FROM range(DATE '2020-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(d),
       (VALUES ('ACTUAL'), ('BUDGET')) s(scenario)
)
"""

MISSING_PERIODS_SQL = "WITH " + _CALENDAR_PAIRS + """
SELECT month_end_date, scenario FROM cal
WHERE NOT EXISTS (
  SELECT 1 FROM gl_postings g
  WHERE g.month_end_date = cal.month_end_date AND upper(trim(g.scenario, ' ')) = cal.scenario
)
ORDER BY 1, 2
"""

COVERAGE_REPORT_SQL = "WITH " + _CALENDAR_PAIRS + """,
c AS (
  SELECT month_end_date, upper(trim(scenario, ' ')) AS scenario, count(*) AS n,
         count(*) FILTER (WHERE amount IS NULL) AS n_null
  FROM gl_postings GROUP BY ALL
)
SELECT cal.month_end_date, cal.scenario, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count,
  CAST(coalesce(c.n_null, 0) AS BIGINT) AS null_amount_count, coalesce(c.n, 0) > 0 AS is_present,
  TIMESTAMP '2026-01-01 00:00:00' AS refreshed_at
FROM cal LEFT JOIN c ON c.month_end_date = cal.month_end_date AND c.scenario = cal.scenario
ORDER BY 1, 2
"""

QUARANTINE_INVALID_POSTINGS_SQL = """
WITH r AS (
  SELECT posting_id, load_id, list_filter([
    CASE WHEN month_end_date IS NULL THEN 'no month' END,
    CASE WHEN month_end_date IS NOT NULL AND month_end_date <> last_day(month_end_date) THEN 'not a month end' END,
    CASE WHEN coalesce(upper(trim(scenario, ' ')) NOT IN ('ACTUAL', 'BUDGET'), true) THEN 'unknown scenario' END,
    CASE WHEN account_code IS NULL OR account_code NOT IN (SELECT account_code FROM accounts) THEN 'unknown account' END,
    CASE WHEN entity NOT IN (SELECT entity_code FROM entities) THEN 'unknown entity' END,
    CASE WHEN amount IS NULL THEN 'no amount' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM gl_postings
)
SELECT posting_id, load_id, reasons FROM r WHERE len(reasons) > 0
"""
