"""Report measures: KPIs by code range, budget and prior-year comparisons,
margins, trend, bridge, hierarchy matrix, top-k, drill-through and snapshots.

Every measure aggregates the ledger once, with conditional sums, before any
join or window; joins and windows then only see the small aggregated rows.
Ratios are taken after summing, divide by the signed base and are NULL on a
zero or missing base.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.accounts import PNL_GROUP_ORDER, group_by_range
from ..functions.money import ratio
from ..functions.periods import CALENDAR_END, CALENDAR_START, build_calendar, month_end_from_index, month_index
from ..functions.text import norm_scenario

RANGE_GROUPS = {"revenue": "Revenue", "cogs": "COGS", "opex": "Opex"}
RANGE_KPIS = ["revenue", "cogs", "opex", "gross_profit", "ebitda"]
SCEN = {"actual": "ACTUAL", "budget": "BUDGET"}


def null_safe_sum(*cols: Column) -> Column:
    """Sum where a NULL part counts as 0, unless every part is NULL."""
    total = None
    for c in cols:
        total = F.coalesce(c, F.lit(0)) if total is None else total + F.coalesce(c, F.lit(0))
    any_set = F.lit(False)
    for c in cols:
        any_set = any_set | c.isNotNull()
    return F.when(any_set, total)


def _range_sums(scenarios: dict[str, str]) -> list[Column]:
    """Conditional sums of each range group per scenario: ``_{kpi}_{suffix}``."""
    grp, scen, amt = F.col("_grp"), F.col("_scen"), F.col("amount")
    aggs = []
    for suffix, value in scenarios.items():
        for kpi, name in RANGE_GROUPS.items():
            aggs.append(F.sum(F.when((scen == value) & (grp == name), amt)).alias(f"{kpi}_{suffix}"))
    return aggs


def _with_derived(df: DataFrame, suffixes) -> DataFrame:
    for s in suffixes:
        df = df.withColumn(f"gross_profit_{s}", null_safe_sum(F.col(f"revenue_{s}"), F.col(f"cogs_{s}")))
        df = df.withColumn(
            f"ebitda_{s}", null_safe_sum(F.col(f"revenue_{s}"), F.col(f"cogs_{s}"), F.col(f"opex_{s}"))
        )
    return df


def _prepared(gl: DataFrame, *grain: Column | str) -> DataFrame:
    return gl.select(
        *grain,
        "amount",
        norm_scenario("scenario").alias("_scen"),
        group_by_range("account_code").alias("_grp"),
    )


def range_kpi_frame(gl: DataFrame, grain: list[Column | str], scenarios: dict[str, str] = SCEN) -> DataFrame:
    """Decimal range KPIs (revenue, cogs, opex, gross_profit, ebitda) per scenario and grain."""
    base = _prepared(gl, *grain)
    agg = base.groupBy(*base.columns[: len(grain)]).agg(*_range_sums(scenarios))
    return _with_derived(agg, scenarios)


def range_kpis(gl: DataFrame) -> DataFrame:
    """Revenue, COGS, OPEX, gross profit and EBITDA by code range, Actual and Budget, per month."""
    k = range_kpi_frame(gl, ["month_end_date"])
    cols = [F.col(f"{kpi}_{s}").cast("double").alias(f"{kpi}_{s}") for kpi in RANGE_KPIS for s in SCEN]
    return k.select("month_end_date", *cols)


def scenario_amounts(gl: DataFrame, grain: list[str] | None = None) -> DataFrame:
    """Sum of Actual and of Budget amounts at any grain (default: entity and month)."""
    grain = grain or ["entity", "month_end_date"]
    scen = norm_scenario("scenario")
    return gl.groupBy(*grain).agg(
        F.sum(F.when(scen == "ACTUAL", F.col("amount"))).cast("double").alias("actual"),
        F.sum(F.when(scen == "BUDGET", F.col("amount"))).cast("double").alias("budget"),
    )


def budget_variance(gl: DataFrame) -> DataFrame:
    """Actual, Budget, variance and variance over signed budget per year and account code."""
    scen = norm_scenario("scenario")
    agg = gl.groupBy(F.year("month_end_date").alias("year"), "account_code").agg(
        F.sum(F.when(scen == "ACTUAL", F.col("amount"))).alias("a"),
        F.sum(F.when(scen == "BUDGET", F.col("amount"))).alias("b"),
    )
    var = F.col("a") - F.col("b")
    return agg.select(
        "year",
        "account_code",
        F.col("a").cast("double").alias("actual"),
        F.col("b").cast("double").alias("budget"),
        var.cast("double").alias("variance"),
        ratio(var, F.col("b")).alias("variance_pct"),
    )


def _actual_by_month(gl: DataFrame) -> DataFrame:
    """Long (month index, kpi, value) of the Actual range KPIs; NULL months left out."""
    k = range_kpi_frame(
        gl.where(F.col("month_end_date").isNotNull()),
        [month_index("month_end_date").alias("mi")],
        {"actual": "ACTUAL"},
    )
    stacked = F.inline(
        F.array(*[F.struct(F.lit(kpi).alias("kpi"), F.col(f"{kpi}_actual").alias("value")) for kpi in RANGE_KPIS])
    )
    return k.select("mi", stacked).where(F.col("value").isNotNull())


def prior_year(gl: DataFrame) -> DataFrame:
    """Each KPI's Actual and its Actual in the same calendar month a year earlier.

    Months are matched by ``year * 12 + month`` so 2021-02-28 finds 2020-02-29 and
    a missing month never shifts the comparison. A month with a prior-year value
    but no current rows still appears (keys are the union of both sides).
    """
    cur = _actual_by_month(gl)
    keys = cur.select("mi", "kpi").union(cur.select((F.col("mi") + 12).alias("mi"), "kpi")).distinct()
    a = cur.select("mi", "kpi", F.col("value").alias("actual"))
    p = cur.select((F.col("mi") + 12).alias("mi"), "kpi", F.col("value").alias("py"))
    out = keys.join(a, ["mi", "kpi"], "left").join(p, ["mi", "kpi"], "left")
    return out.select(
        "kpi",
        month_end_from_index(F.col("mi")).alias("month_end_date"),
        F.col("actual").cast("double").alias("actual"),
        F.col("py").cast("double").alias("py"),
    )


def yoy_change(gl: DataFrame) -> DataFrame:
    """Revenue and EBITDA: Actual minus prior year, and that over the prior year."""
    py = prior_year(gl).where(F.col("kpi").isin("revenue", "ebitda"))
    aggs = []
    for kpi in ["revenue", "ebitda"]:
        is_k = F.col("kpi") == kpi
        aggs += [
            F.max(F.when(is_k, F.col("actual"))).alias(f"{kpi}_actual"),
            F.max(F.when(is_k, F.col("py"))).alias(f"{kpi}_py"),
        ]
    w = py.groupBy("month_end_date").agg(*aggs)
    cols = []
    for kpi in ["revenue", "ebitda"]:
        a, p = F.col(f"{kpi}_actual"), F.col(f"{kpi}_py")
        cols += [a, p, (a - p).alias(f"{kpi}_yoy"), ratio(a - p, p).alias(f"{kpi}_yoy_pct")]
    return w.select("month_end_date", *cols)


def gross_margin(gl: DataFrame) -> DataFrame:
    """Gross margin per year for Actual, Budget and prior-year Actual, with
    percentage-point gaps (difference of ratios x 100)."""
    k = range_kpi_frame(gl, [F.year("month_end_date").alias("year")])
    m = k.select(
        "year",
        ratio(F.col("gross_profit_actual"), F.col("revenue_actual")).alias("gp_pct_actual"),
        ratio(F.col("gross_profit_budget"), F.col("revenue_budget")).alias("gp_pct_budget"),
    )
    prev = m.select((F.col("year") + 1).alias("year"), F.col("gp_pct_actual").alias("gp_pct_py"))
    out = m.join(prev, "year", "left")
    return out.select(
        "year",
        "gp_pct_actual",
        "gp_pct_budget",
        "gp_pct_py",
        ((F.col("gp_pct_actual") - F.col("gp_pct_budget")) * 100).alias("gap_budget_pp"),
        ((F.col("gp_pct_actual") - F.col("gp_pct_py")) * 100).alias("gap_py_pp"),
    )


def kpi_cards(gl: DataFrame, year: int = 2025) -> DataFrame:
    """One summary row for ``year``: revenue, gross profit, margin, EBITDA and the
    revenue variance to budget; costs shown as absolute values."""
    base = _prepared(gl.where(F.year("month_end_date") == year))
    k = _with_derived(base.agg(*_range_sums(SCEN)), SCEN)
    var = F.col("revenue_actual") - F.col("revenue_budget")
    return k.select(
        F.col("revenue_actual").cast("double").alias("revenue"),
        F.col("gross_profit_actual").cast("double").alias("gross_profit"),
        ratio(F.col("gross_profit_actual"), F.col("revenue_actual")).alias("gp_pct"),
        F.col("ebitda_actual").cast("double").alias("ebitda"),
        var.cast("double").alias("variance"),
        ratio(var, F.col("revenue_budget")).alias("variance_pct"),
        F.abs(F.col("cogs_actual")).cast("double").alias("cogs_abs"),
        F.abs(F.col("opex_actual")).cast("double").alias("opex_abs"),
    )


def kpi_trend(gl: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Monthly Actual and Budget revenue and EBITDA over the full calendar; months
    without rows of a scenario are NULL, never 0. The calendar bounds are pushed
    into the ledger scan."""
    in_range = F.col("month_end_date").between(F.lit(start), F.lit(end))
    k = range_kpi_frame(gl.where(in_range), ["month_end_date"])
    cal = build_calendar(gl.sparkSession, start, end).select("month_end_date")
    out = cal.join(k, "month_end_date", "left")
    cols = [F.col(f"{kpi}_{s}").cast("double").alias(f"{kpi}_{s}") for kpi in ["revenue", "ebitda"] for s in SCEN]
    return out.select("month_end_date", *cols).orderBy("month_end_date")


def _group_sums_by_year(gl: DataFrame, accounts: DataFrame) -> DataFrame:
    """Actual and Budget sums per year and P&L group (exact code join, NULL months out)."""
    per_code = (
        gl.where(F.col("month_end_date").isNotNull())
        .select(
            F.year("month_end_date").alias("year"),
            "account_code",
            "amount",
            norm_scenario("scenario").alias("_scen"),
        )
        .groupBy("year", "account_code")
        .agg(
            F.sum(F.when(F.col("_scen") == "ACTUAL", F.col("amount"))).alias("a"),
            F.sum(F.when(F.col("_scen") == "BUDGET", F.col("amount"))).alias("b"),
        )
    )
    acc = accounts.select("account_code", "pnl_group", "level1", "level2", "sort_order")
    return per_code.join(acc, "account_code")


def variance_bridge(gl: DataFrame, accounts: DataFrame) -> DataFrame:
    """Walk from Budget to Actual per year: a Budget step, one step per P&L group of the
    chart of accounts in the order of its smallest sort_order, and an Actual step, with
    running values."""
    money = "decimal(28,2)"
    order = accounts.groupBy("pnl_group").agg(F.min("sort_order").alias("first")).orderBy("first", "pnl_group")
    groups = [r["pnl_group"] for r in order.collect()]  # a handful of headings
    zero = F.lit(0).cast(money)
    total = lambda c: F.coalesce(F.sum(c), zero).cast(money)
    delta = F.coalesce("a", zero) - F.coalesce("b", zero)
    yearly = _group_sums_by_year(gl, accounts).groupBy("year").agg(
        total("b").alias("budget"), total("a").alias("actual"),
        *[total(F.when(F.col("pnl_group").eqNullSafe(F.lit(g)), delta)).alias(f"_{i}") for i, g in enumerate(groups)],
    )

    def step(number: int, label: str, delta: Column, start: Column) -> Column:
        return F.struct(
            F.lit(number).alias("step_order"), F.lit(label).alias("step_label"), delta.cast(money).alias("delta"),
            start.cast(money).alias("start_value"), (start + delta).cast(money).alias("end_value"),
        )

    steps, reached = [step(1, "Budget", F.col("budget"), zero)], F.col("budget")
    for i, group in enumerate(groups):
        steps.append(step(i + 2, group, F.col(f"_{i}"), reached))
        reached = (reached + F.col(f"_{i}")).cast(money)
    steps.append(step(len(groups) + 2, "Actual", F.col("actual"), zero))
    return yearly.select("year", F.inline(F.array(*steps)))


def pnl_matrix(gl: DataFrame, accounts: DataFrame) -> DataFrame:
    """Actual, Budget, variance and variance % at every level of the account
    hierarchy per year: account (3), level2 (2), level1 (1) and total (0).

    The ledger is first reduced to (year, account) sums, so the rollup's
    expansion only multiplies those few rows, never raw ledger lines.
    """
    per = _group_sums_by_year(gl, accounts)
    money = "decimal(28,2)"
    r = per.rollup("year", "level1", "level2", "account_code").agg(
        F.coalesce(F.sum("a"), F.lit(0)).cast(money).alias("actual"),
        F.coalesce(F.sum("b"), F.lit(0)).cast(money).alias("budget"),
        F.grouping("year").alias("g_year"),
        (F.grouping("level1") + F.grouping("level2") + F.grouping("account_code")).alias("g_depth"),
    )
    var = (F.col("actual") - F.col("budget")).cast("decimal(29,2)")
    return r.where(F.col("g_year") == 0).select(
        "year",
        (F.lit(3) - F.col("g_depth")).cast("int").alias("level"),
        "level1",
        "level2",
        "account_code",
        "actual",
        "budget",
        var.alias("variance"),
        ratio(var, F.col("budget")).alias("variance_pct"),
    )


def top_variance_accounts(gl: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` account codes with the largest absolute variance to budget.

    Ties break on the code (code-point order). Spark runs this as a per-partition
    top-k followed by one merge of ``k`` rows per partition.
    """
    scen = norm_scenario("scenario")
    per = gl.where(F.col("account_code").isNotNull()).groupBy("account_code").agg(
        F.coalesce(F.sum(F.when(scen == "ACTUAL", F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("actual"),
        F.coalesce(F.sum(F.when(scen == "BUDGET", F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("budget"),
    )
    per = per.withColumn("variance", (F.col("actual") - F.col("budget")).cast("decimal(29,2)"))
    order = [F.abs(F.col("variance")).desc(), F.col("account_code").asc()]
    top = per.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "account_code", "actual", "budget", "variance")


def drill_through(
    gl: DataFrame,
    accounts: DataFrame,
    entity: str = "GRP-HOLD",
    month_end: dt.date = dt.date(2024, 6, 30),
    pnl_group: str = "Opex",
    scenarios: tuple[str, ...] = ("ACTUAL", "BUDGET"),
) -> DataFrame:
    """The ledger lines behind one report figure (entity, month, P&L group, scenarios)."""
    lines = gl.where((F.col("entity") == entity) & (F.col("month_end_date") == F.lit(month_end))).withColumn(
        "scenario", norm_scenario("scenario")
    ).where(F.col("scenario").isin(*scenarios))
    acc = accounts.where(F.col("pnl_group") == pnl_group).select("account_code", "account_name")
    return lines.join(acc, "account_code").select(
        "posting_id", "scenario", "cost_center", "product", "account_code", "account_name", "amount"
    )


def month_snapshot(gl: DataFrame, month_end: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """KPIs for one month end with budget and prior-year comparisons, one row per KPI."""
    prior_end = F.last_day(F.lit(dt.date(month_end.year - 1, month_end.month, 1)))
    sel = gl.where(F.col("month_end_date").isin(F.lit(month_end), prior_end))
    is_cur = F.col("month_end_date") == F.lit(month_end)
    base = sel.select(
        F.when(is_cur, F.lit("cur")).otherwise(F.lit("py")).alias("_p"),
        "amount",
        norm_scenario("scenario").alias("_scen"),
        group_by_range("account_code").alias("_grp"),
    )
    grp, scen, per, amt = F.col("_grp"), F.col("_scen"), F.col("_p"), F.col("amount")
    aggs = []
    for tag, p_val, s_val in [("actual", "cur", "ACTUAL"), ("budget", "cur", "BUDGET"), ("py", "py", "ACTUAL")]:
        for kpi, name in RANGE_GROUPS.items():
            aggs.append(F.sum(F.when((per == p_val) & (scen == s_val) & (grp == name), amt)).alias(f"{kpi}_{tag}"))
    k = _with_derived(base.agg(*aggs), ["actual", "budget", "py"])
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(kpi).alias("kpi"),
                    F.col(f"{kpi}_actual").alias("a"),
                    F.col(f"{kpi}_budget").alias("b"),
                    F.col(f"{kpi}_py").alias("p"),
                )
                for kpi in RANGE_KPIS
            ]
        )
    )
    long = k.select(rows)
    a, b, p = F.col("a"), F.col("b"), F.col("p")
    return long.select(
        "kpi",
        a.cast("double").alias("actual"),
        b.cast("double").alias("budget"),
        (a - b).cast("double").alias("variance"),
        ratio(a - b, b).alias("variance_pct"),
        p.cast("double").alias("py"),
        (a - p).cast("double").alias("yoy"),
        ratio(a - p, p).alias("yoy_pct"),
    )


def slice_by_dimensions(gl: DataFrame, entities: DataFrame, regions: list[str] | None = None) -> DataFrame:
    """Actual and Budget totals by entity region and year.

    The ledger is reduced to (entity, year) sums first, then joined to the
    entity dimension, so the join sees a few rows per entity instead of lines.
    Filters flow from the dimension to the fact: unknown entities drop out.
    """
    scen = norm_scenario("scenario")
    per = gl.groupBy("entity", F.year("month_end_date").alias("year")).agg(
        F.sum(F.when(scen == "ACTUAL", F.col("amount"))).alias("a"),
        F.sum(F.when(scen == "BUDGET", F.col("amount"))).alias("b"),
    )
    dim = entities.select(F.col("entity_code").alias("entity"), "region")
    if regions is not None:
        dim = dim.where(F.col("region").isin(regions))
    joined = per.join(dim, "entity")
    return joined.groupBy("region", "year").agg(
        F.sum("a").cast("double").alias("actual"), F.sum("b").cast("double").alias("budget")
    )


# DuckDB statements over views of the stored tables, stating the same results
# independently: per-scenario aggregates joined on their keys.
_RANGE_BASE = """
f AS (
  SELECT month_end_date, entity, upper(trim(scenario, ' ')) AS scen, amount,
         CASE WHEN regexp_full_match(trim(account_code, ' '), '[0-9]+')
              THEN TRY_CAST(trim(account_code, ' ') AS BIGINT) END AS n
  FROM gl_postings
),
g AS (
  SELECT *, CASE WHEN n BETWEEN 4000 AND 4999 THEN 'rev' WHEN n BETWEEN 5000 AND 5999 THEN 'cogs'
                 WHEN n BETWEEN 6000 AND 6999 THEN 'opex' END AS grp
  FROM f
)
"""


def _nsum(*parts: str) -> str:
    any_ = " OR ".join(f"{p} IS NOT NULL" for p in parts)
    tot = " + ".join(f"coalesce({p}, 0)" for p in parts)
    return f"CASE WHEN {any_} THEN {tot} END"


RANGE_KPIS_SQL = "WITH " + _RANGE_BASE + """,
s AS (
  SELECT month_end_date, scen,
         sum(amount) FILTER (WHERE grp = 'rev') AS revenue,
         sum(amount) FILTER (WHERE grp = 'cogs') AS cogs,
         sum(amount) FILTER (WHERE grp = 'opex') AS opex
  FROM g GROUP BY ALL
),
k AS (SELECT *, """ + _nsum("revenue", "cogs") + " AS gross_profit, " + _nsum("revenue", "cogs", "opex") + """ AS ebitda FROM s),
months AS (SELECT DISTINCT month_end_date FROM gl_postings)
SELECT x.month_end_date,
  CAST(a.revenue AS DOUBLE) AS revenue_actual, CAST(b.revenue AS DOUBLE) AS revenue_budget,
  CAST(a.cogs AS DOUBLE) AS cogs_actual, CAST(b.cogs AS DOUBLE) AS cogs_budget,
  CAST(a.opex AS DOUBLE) AS opex_actual, CAST(b.opex AS DOUBLE) AS opex_budget,
  CAST(a.gross_profit AS DOUBLE) AS gross_profit_actual, CAST(b.gross_profit AS DOUBLE) AS gross_profit_budget,
  CAST(a.ebitda AS DOUBLE) AS ebitda_actual, CAST(b.ebitda AS DOUBLE) AS ebitda_budget
FROM months x
LEFT JOIN k a ON a.month_end_date IS NOT DISTINCT FROM x.month_end_date AND a.scen = 'ACTUAL'
LEFT JOIN k b ON b.month_end_date IS NOT DISTINCT FROM x.month_end_date AND b.scen = 'BUDGET'
"""

SCENARIO_AMOUNTS_SQL = """
SELECT entity, month_end_date,
  CAST(sum(amount) FILTER (WHERE upper(trim(scenario, ' ')) = 'ACTUAL') AS DOUBLE) AS actual,
  CAST(sum(amount) FILTER (WHERE upper(trim(scenario, ' ')) = 'BUDGET') AS DOUBLE) AS budget
FROM gl_postings GROUP BY ALL
"""

BUDGET_VARIANCE_SQL = """
WITH s AS (
  SELECT CAST(year(month_end_date) AS INTEGER) AS year, account_code,
    sum(amount) FILTER (WHERE upper(trim(scenario, ' ')) = 'ACTUAL') AS a,
    sum(amount) FILTER (WHERE upper(trim(scenario, ' ')) = 'BUDGET') AS b
  FROM gl_postings GROUP BY ALL
)
SELECT year, account_code, CAST(a AS DOUBLE) AS actual, CAST(b AS DOUBLE) AS budget,
  CAST(a - b AS DOUBLE) AS variance, CAST(a - b AS DOUBLE) / NULLIF(CAST(b AS DOUBLE), 0) AS variance_pct
FROM s
"""

_ACTUAL_LONG = "WITH " + _RANGE_BASE + """,
s AS (
  SELECT month_end_date,
         sum(amount) FILTER (WHERE grp = 'rev') AS revenue,
         sum(amount) FILTER (WHERE grp = 'cogs') AS cogs,
         sum(amount) FILTER (WHERE grp = 'opex') AS opex
  FROM g WHERE scen = 'ACTUAL' AND month_end_date IS NOT NULL GROUP BY ALL
),
k AS (SELECT *, """ + _nsum("revenue", "cogs") + " AS gross_profit, " + _nsum("revenue", "cogs", "opex") + """ AS ebitda FROM s),
lng AS (
  SELECT * FROM (
    SELECT month_end_date, 'revenue' AS kpi, revenue AS v FROM k UNION ALL
    SELECT month_end_date, 'cogs', cogs FROM k UNION ALL
    SELECT month_end_date, 'opex', opex FROM k UNION ALL
    SELECT month_end_date, 'gross_profit', gross_profit FROM k UNION ALL
    SELECT month_end_date, 'ebitda', ebitda FROM k
  ) WHERE v IS NOT NULL
),
py AS (
  SELECT COALESCE(c.kpi, p.kpi) AS kpi,
         COALESCE(c.month_end_date, last_day(p.month_end_date + INTERVAL 1 YEAR)) AS month_end_date,
         CAST(c.v AS DOUBLE) AS actual, CAST(p.v AS DOUBLE) AS py
  FROM lng c FULL OUTER JOIN lng p
    ON p.kpi = c.kpi AND last_day(p.month_end_date + INTERVAL 1 YEAR) = c.month_end_date
)
"""

PRIOR_YEAR_SQL = _ACTUAL_LONG + "SELECT kpi, CAST(month_end_date AS DATE) AS month_end_date, actual, py FROM py"

YOY_CHANGE_SQL = _ACTUAL_LONG + """
SELECT CAST(month_end_date AS DATE) AS month_end_date,
  max(actual) FILTER (WHERE kpi = 'revenue') AS revenue_actual,
  max(py) FILTER (WHERE kpi = 'revenue') AS revenue_py,
  max(actual) FILTER (WHERE kpi = 'revenue') - max(py) FILTER (WHERE kpi = 'revenue') AS revenue_yoy,
  (max(actual) FILTER (WHERE kpi = 'revenue') - max(py) FILTER (WHERE kpi = 'revenue'))
     / NULLIF(max(py) FILTER (WHERE kpi = 'revenue'), 0) AS revenue_yoy_pct,
  max(actual) FILTER (WHERE kpi = 'ebitda') AS ebitda_actual,
  max(py) FILTER (WHERE kpi = 'ebitda') AS ebitda_py,
  max(actual) FILTER (WHERE kpi = 'ebitda') - max(py) FILTER (WHERE kpi = 'ebitda') AS ebitda_yoy,
  (max(actual) FILTER (WHERE kpi = 'ebitda') - max(py) FILTER (WHERE kpi = 'ebitda'))
     / NULLIF(max(py) FILTER (WHERE kpi = 'ebitda'), 0) AS ebitda_yoy_pct
FROM py WHERE kpi IN ('revenue', 'ebitda') GROUP BY ALL
"""

GROSS_MARGIN_SQL = "WITH " + _RANGE_BASE + """,
y AS (
  SELECT CAST(year(month_end_date) AS INTEGER) AS year,
    sum(amount) FILTER (WHERE grp = 'rev' AND scen = 'ACTUAL') AS ra,
    sum(amount) FILTER (WHERE grp = 'cogs' AND scen = 'ACTUAL') AS ca,
    sum(amount) FILTER (WHERE grp = 'rev' AND scen = 'BUDGET') AS rb,
    sum(amount) FILTER (WHERE grp = 'cogs' AND scen = 'BUDGET') AS cb
  FROM g GROUP BY ALL
),
r AS (
  SELECT year,
    CAST(""" + _nsum("ra", "ca") + """ AS DOUBLE) / NULLIF(CAST(ra AS DOUBLE), 0) AS gp_pct_actual,
    CAST(""" + _nsum("rb", "cb") + """ AS DOUBLE) / NULLIF(CAST(rb AS DOUBLE), 0) AS gp_pct_budget
  FROM y
)
SELECT r.year, r.gp_pct_actual, r.gp_pct_budget, p.gp_pct_actual AS gp_pct_py,
  (r.gp_pct_actual - r.gp_pct_budget) * 100 AS gap_budget_pp,
  (r.gp_pct_actual - p.gp_pct_actual) * 100 AS gap_py_pp
FROM r LEFT JOIN r p ON p.year = r.year - 1
"""

KPI_CARDS_SQL = "WITH " + _RANGE_BASE + """,
y AS (
  SELECT
    sum(amount) FILTER (WHERE grp = 'rev' AND scen = 'ACTUAL') AS ra,
    sum(amount) FILTER (WHERE grp = 'cogs' AND scen = 'ACTUAL') AS ca,
    sum(amount) FILTER (WHERE grp = 'opex' AND scen = 'ACTUAL') AS oa,
    sum(amount) FILTER (WHERE grp = 'rev' AND scen = 'BUDGET') AS rb
  FROM g WHERE year(month_end_date) = 2025
)
SELECT CAST(ra AS DOUBLE) AS revenue,
  CAST(""" + _nsum("ra", "ca") + """ AS DOUBLE) AS gross_profit,
  CAST(""" + _nsum("ra", "ca") + """ AS DOUBLE) / NULLIF(CAST(ra AS DOUBLE), 0) AS gp_pct,
  CAST(""" + _nsum("ra", "ca", "oa") + """ AS DOUBLE) AS ebitda,
  CAST(ra - rb AS DOUBLE) AS variance,
  CAST(ra - rb AS DOUBLE) / NULLIF(CAST(rb AS DOUBLE), 0) AS variance_pct,
  CAST(abs(ca) AS DOUBLE) AS cogs_abs, CAST(abs(oa) AS DOUBLE) AS opex_abs
FROM y
"""

KPI_TREND_SQL = "WITH " + _RANGE_BASE + """,
cal AS (
  SELECT CAST(last_day(d) AS DATE) AS month_end_date
  FROM range(DATE '2020-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(d)
),
s AS (
  SELECT month_end_date, scen,
         sum(amount) FILTER (WHERE grp = 'rev') AS revenue,
         sum(amount) FILTER (WHERE grp = 'cogs') AS cogs,
         sum(amount) FILTER (WHERE grp = 'opex') AS opex
  FROM g GROUP BY ALL
)
SELECT cal.month_end_date,
  CAST(a.revenue AS DOUBLE) AS revenue_actual, CAST(b.revenue AS DOUBLE) AS revenue_budget,
  CAST(""" + _nsum("a.revenue", "a.cogs", "a.opex") + """ AS DOUBLE) AS ebitda_actual,
  CAST(""" + _nsum("b.revenue", "b.cogs", "b.opex") + """ AS DOUBLE) AS ebitda_budget
FROM cal
LEFT JOIN s a ON a.month_end_date = cal.month_end_date AND a.scen = 'ACTUAL'
LEFT JOIN s b ON b.month_end_date = cal.month_end_date AND b.scen = 'BUDGET'
ORDER BY 1
"""

TOP_VARIANCE_ACCOUNTS_SQL = """
WITH s AS (
  SELECT account_code,
    CAST(coalesce(sum(amount) FILTER (WHERE upper(trim(scenario, ' ')) = 'ACTUAL'), 0) AS DECIMAL(28,2)) AS actual,
    CAST(coalesce(sum(amount) FILTER (WHERE upper(trim(scenario, ' ')) = 'BUDGET'), 0) AS DECIMAL(28,2)) AS budget
  FROM gl_postings WHERE account_code IS NOT NULL GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY abs(actual - budget) DESC, account_code COLLATE "binary") AS INTEGER) AS rank,
  account_code, actual, budget, CAST(actual - budget AS DECIMAL(29,2)) AS variance
FROM s ORDER BY rank LIMIT 10
"""

DRILL_THROUGH_SQL = """
SELECT g.posting_id, upper(trim(g.scenario, ' ')) AS scenario, g.cost_center, g.product, g.account_code,
       a.account_name, g.amount
FROM gl_postings g JOIN accounts a ON a.account_code = g.account_code
WHERE g.entity = 'GRP-HOLD' AND g.month_end_date = DATE '2024-06-30' AND a.pnl_group = 'Opex'
  AND upper(trim(g.scenario, ' ')) IN ('ACTUAL', 'BUDGET')
"""

MONTH_SNAPSHOT_SQL = "WITH " + _RANGE_BASE + """,
s AS (
  SELECT
    sum(amount) FILTER (WHERE grp = 'rev' AND scen = 'ACTUAL' AND month_end_date = DATE '2025-06-30') AS ra,
    sum(amount) FILTER (WHERE grp = 'cogs' AND scen = 'ACTUAL' AND month_end_date = DATE '2025-06-30') AS ca,
    sum(amount) FILTER (WHERE grp = 'opex' AND scen = 'ACTUAL' AND month_end_date = DATE '2025-06-30') AS oa,
    sum(amount) FILTER (WHERE grp = 'rev' AND scen = 'BUDGET' AND month_end_date = DATE '2025-06-30') AS rb,
    sum(amount) FILTER (WHERE grp = 'cogs' AND scen = 'BUDGET' AND month_end_date = DATE '2025-06-30') AS cb,
    sum(amount) FILTER (WHERE grp = 'opex' AND scen = 'BUDGET' AND month_end_date = DATE '2025-06-30') AS ob,
    sum(amount) FILTER (WHERE grp = 'rev' AND scen = 'ACTUAL' AND month_end_date = DATE '2024-06-30') AS rp,
    sum(amount) FILTER (WHERE grp = 'cogs' AND scen = 'ACTUAL' AND month_end_date = DATE '2024-06-30') AS cp,
    sum(amount) FILTER (WHERE grp = 'opex' AND scen = 'ACTUAL' AND month_end_date = DATE '2024-06-30') AS op
  FROM g
),
l AS (
  SELECT 'revenue' AS kpi, ra AS a, rb AS b, rp AS p FROM s UNION ALL
  SELECT 'cogs', ca, cb, cp FROM s UNION ALL
  SELECT 'opex', oa, ob, op FROM s UNION ALL
  SELECT 'gross_profit', """ + _nsum("ra", "ca") + ", " + _nsum("rb", "cb") + ", " + _nsum("rp", "cp") + """ FROM s UNION ALL
  SELECT 'ebitda', """ + _nsum("ra", "ca", "oa") + ", " + _nsum("rb", "cb", "ob") + ", " + _nsum("rp", "cp", "op") + """ FROM s
)
SELECT kpi, CAST(a AS DOUBLE) AS actual, CAST(b AS DOUBLE) AS budget, CAST(a - b AS DOUBLE) AS variance,
  CAST(a - b AS DOUBLE) / NULLIF(CAST(b AS DOUBLE), 0) AS variance_pct, CAST(p AS DOUBLE) AS py,
  CAST(a - p AS DOUBLE) AS yoy, CAST(a - p AS DOUBLE) / NULLIF(CAST(p AS DOUBLE), 0) AS yoy_pct
FROM l
"""

SLICE_BY_DIMENSIONS_SQL = """
SELECT e.region, CAST(year(g.month_end_date) AS INTEGER) AS year,
  CAST(sum(g.amount) FILTER (WHERE upper(trim(g.scenario, ' ')) = 'ACTUAL') AS DOUBLE) AS actual,
  CAST(sum(g.amount) FILTER (WHERE upper(trim(g.scenario, ' ')) = 'BUDGET') AS DOUBLE) AS budget
FROM gl_postings g JOIN entities e ON e.entity_code = g.entity
GROUP BY ALL
"""

_GROUP_YEAR = """
k AS (
  SELECT CAST(year(g.month_end_date) AS INTEGER) AS year, a.pnl_group, a.level1, a.level2, a.account_code, a.sort_order,
    coalesce(sum(g.amount) FILTER (WHERE upper(trim(g.scenario, ' ')) = 'ACTUAL'), 0) AS act,
    coalesce(sum(g.amount) FILTER (WHERE upper(trim(g.scenario, ' ')) = 'BUDGET'), 0) AS bud
  FROM gl_postings g JOIN accounts a ON a.account_code = g.account_code
  WHERE g.month_end_date IS NOT NULL GROUP BY ALL
)
"""

PNL_MATRIX_SQL = "WITH " + _GROUP_YEAR + """,
r AS (
  SELECT year, 3 AS level, level1, level2, account_code, sum(act) AS actual, sum(bud) AS budget FROM k GROUP BY ALL
  UNION ALL SELECT year, 2, level1, level2, NULL, sum(act), sum(bud) FROM k GROUP BY year, level1, level2
  UNION ALL SELECT year, 1, level1, NULL, NULL, sum(act), sum(bud) FROM k GROUP BY year, level1
  UNION ALL SELECT year, 0, NULL, NULL, NULL, sum(act), sum(bud) FROM k GROUP BY year
)
SELECT year, CAST(level AS INTEGER) AS level, level1, level2, account_code,
  CAST(actual AS DECIMAL(28,2)) AS actual, CAST(budget AS DECIMAL(28,2)) AS budget,
  CAST(actual - budget AS DECIMAL(29,2)) AS variance,
  CAST(actual - budget AS DOUBLE) / NULLIF(CAST(budget AS DOUBLE), 0) AS variance_pct
FROM r
"""

VARIANCE_BRIDGE_SQL = "WITH " + _GROUP_YEAR + """,
grp AS (SELECT pnl_group, min(sort_order) AS ms FROM accounts GROUP BY 1),
yrs AS (SELECT year, sum(bud) AS bt, sum(act) AS act_t FROM k GROUP BY 1),
d AS (
  SELECT y.year, grp.pnl_group, grp.ms,
    coalesce((SELECT sum(act) - sum(bud) FROM k WHERE k.year = y.year AND k.pnl_group = grp.pnl_group), 0) AS delta,
    y.bt
  FROM yrs y, grp
),
steps AS (
  SELECT year, CAST(1 + row_number() OVER (PARTITION BY year ORDER BY ms) AS INTEGER) AS step_order, pnl_group AS step_label,
    delta, bt + sum(delta) OVER (PARTITION BY year ORDER BY ms ROWS UNBOUNDED PRECEDING) - delta AS start_value,
    bt + sum(delta) OVER (PARTITION BY year ORDER BY ms ROWS UNBOUNDED PRECEDING) AS end_value
  FROM d
)
SELECT year, step_order, step_label, CAST(delta AS DECIMAL(28,2)) AS delta,
  CAST(start_value AS DECIMAL(28,2)) AS start_value, CAST(end_value AS DECIMAL(28,2)) AS end_value FROM steps
UNION ALL SELECT year, 1, 'Budget', CAST(bt AS DECIMAL(28,2)), 0, CAST(bt AS DECIMAL(28,2)) FROM yrs
UNION ALL SELECT year, 6, 'Actual', CAST(act_t AS DECIMAL(28,2)), 0, CAST(act_t AS DECIMAL(28,2)) FROM yrs
"""
