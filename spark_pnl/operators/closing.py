"""The closed ledger: one clean fact from all deliveries, and the reports on it.

Raw deliveries hold resent periods, repeated lines and lines that no report can use.
Closing keeps the newest delivery of each period, counts every line once, sets unusable
lines aside and sums the rest per reporting key. The reports here take that fact, so
nothing in them counts twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import ratio
from ..functions.periods import CALENDAR_END, CALENDAR_START
from ..functions.text import strip_ws
from ..session import staged
from .common import require_unique, tasks_for
from .postings import headcount_drivers
from .quality import PLAN_SCENARIOS, expected_periods, flag_invalid_postings

MONEY = "decimal(28,2)"
WIDER = "decimal(29,2)"
PERIOD = ["source", "scenario", "month_end_date"]
FACT_KEY = ["month_end_date", "scenario", "entity", "cost_center", "product", "account_code"]
KPIS = ["revenue", "cogs", "gross_profit", "opex", "ebitda"]


def cleaned_lines(gl: DataFrame, columns: list[str]) -> DataFrame:
    """Every ledger line once, with ``columns`` only: rows of one posting_id are copies.

    Scenarios lose white space around them and become upper case; account codes lose
    white space and a final '.0'. Finding copies sorts all lines of a task, so the lines
    are dealt out by posting_id first.
    """
    clean = {
        "scenario": F.upper(strip_ws("scenario")),
        "account_code": F.regexp_replace(strip_ws("account_code"), r"\.0$", ""),
    }
    wanted = ["posting_id", *[c for c in columns if c != "posting_id"]]
    lines = gl.select(*[clean.get(c, F.col(c)).alias(c) for c in wanted])
    return lines.repartition(tasks_for(gl), "posting_id").dropDuplicates(["posting_id"])


def newest_deliveries(lines: DataFrame) -> DataFrame:
    """The lines of each period's newest delivery: the one that arrived last, then the higher load id.

    Periods are reduced to one row before they meet the lines again, so a period with
    very many lines is never gathered in one task.
    """
    newest = lines.groupBy(*PERIOD).agg(F.max(F.struct("loaded_at", "load_id"))["load_id"].alias("_load"))
    a, b = lines.alias("a"), newest.alias("b")
    same = F.col("a.load_id") == F.col("b._load")
    for c in PERIOD:
        same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    return a.join(b, same, "left_semi")


def checked_lines(gl: DataFrame, accounts: DataFrame, entities: DataFrame) -> DataFrame:
    """Current lines with ``reasons``: why a line can't be reported on; empty for good ones."""
    lines = cleaned_lines(gl, ["load_id", "source", "loaded_at", *FACT_KEY, "amount"])
    return flag_invalid_postings(newest_deliveries(lines), accounts, entities)


def sum_lines(lines: DataFrame) -> DataFrame:
    """The reporting fact: amount and number of lines per key. No product is ''."""
    return lines.withColumn("product", F.coalesce("product", F.lit(""))).groupBy(*FACT_KEY).agg(
        F.sum("amount").cast(MONEY).alias("amount"), F.count(F.lit(1)).alias("n_lines")
    )


def closed_ledger(gl: DataFrame, accounts: DataFrame, entities: DataFrame) -> DataFrame:
    """The reporting fact straight from the deliveries, without writing anything."""
    return sum_lines(checked_lines(gl, accounts, entities).where(F.size("reasons") == 0))


def _with_group(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    return fact.join(accounts.select("account_code", "pnl_group"), "account_code")


def _with_region(rows: DataFrame, entities: DataFrame) -> DataFrame:
    require_unique(entities, "entity_code", "entities")
    return rows.join(entities.select(F.col("entity_code").alias("entity"), "region"), "entity")


def _scenario_sum(scenario: str, *groups: str) -> Column:
    """Sum of the scenario's amounts in these groups: NULL without any row of the
    scenario, 0 without one in the groups."""
    own = F.col("scenario") == scenario
    total = F.sum(F.when(own & F.col("pnl_group").isin(*groups), F.col("amount")))
    return F.when(F.count_if(own) > 0, F.coalesce(total, F.lit(0))).cast(MONEY)


def add_prior_year(rows: DataFrame, keys: list[str], values: dict[str, str]) -> DataFrame:
    """Add the values of the same calendar month one year earlier, without a join.

    ``values`` maps columns to the names of their prior-year columns. Every row is
    emitted for its own month and for the month a year later, and both meet in one
    aggregation. Only months with a row of their own stay.
    """
    others = [c for c in rows.columns if c not in keys and c != "month_end_date"]
    now = F.struct(
        F.col("month_end_date"), F.struct(*others).alias("now"), F.lit(None).cast(rows.select(F.struct(*values)).schema[0].dataType).alias("then")
    )
    later = F.struct(
        F.last_day(F.add_months("month_end_date", 12)).alias("month_end_date"),
        F.lit(None).cast(rows.select(F.struct(*others)).schema[0].dataType).alias("now"), F.struct(*values).alias("then"),
    )
    both = rows.select(*keys, F.inline(F.array(now, later))).groupBy(*keys, "month_end_date").agg(
        F.first("now", ignorenulls=True).alias("now"), F.first("then", ignorenulls=True).alias("then")
    )
    return both.where(F.col("now").isNotNull()).select(
        *keys, "month_end_date", "now.*", *[F.col(f"then.{c}").alias(name) for c, name in values.items()]
    )


def management_pack(fact: DataFrame, accounts: DataFrame, entities: DataFrame) -> DataFrame:
    """Monthly KPIs against Budget and prior year for the group, each region and each entity.

    The fact is summed per entity and month first; grouping sets then add up all three
    levels at once.
    """
    rows = _with_region(_with_group(fact, accounts), entities)
    small = rows.groupBy("region", "entity", "month_end_date", "scenario", "pnl_group").agg(F.sum("amount").alias("amount"))
    levels = [["month_end_date"], ["region", "month_end_date"], ["region", "entity", "month_end_date"]]
    parts = {"revenue": "Revenue", "cogs": "COGS", "opex": "Opex"}
    sums = [
        _scenario_sum(scenario, group).alias(f"{part}_{name}")
        for part, group in parts.items() for scenario, name in (("ACTUAL", "actual"), ("BUDGET", "budget"))
    ]
    totals = small.groupingSets(levels, "region", "entity", "month_end_date").agg(
        F.when(F.grouping("region") == 1, "group").when(F.grouping("entity") == 1, "region").otherwise("entity").alias("level"), *sums
    )

    def kpi(name: str, *of: str) -> Column:
        sides = [sum((F.col(f"{p}_{side}") for p in of[1:]), F.col(f"{of[0]}_{side}")).cast(MONEY).alias(side) for side in ("actual", "budget")]
        return F.struct(F.lit(name).alias("kpi"), *sides)

    kpis = F.inline(F.array(
        kpi("revenue", "revenue"), kpi("cogs", "cogs"), kpi("gross_profit", "revenue", "cogs"), kpi("opex", "opex"),
        kpi("ebitda", "revenue", "cogs", "opex"),
    ))
    key = ["level", "region", "entity", "kpi"]
    out = add_prior_year(totals.select("level", "region", "entity", "month_end_date", kpis), key, {"actual": "py"})
    variance, yoy = (F.col("actual") - F.col("budget")).cast(WIDER), (F.col("actual") - F.col("py")).cast(WIDER)
    return out.select(
        "level", "region", "entity", "month_end_date", "kpi", "actual", "budget", variance.alias("variance"),
        ratio(variance, "budget").alias("variance_pct"), "py", yoy.alias("yoy"), ratio(yoy, "py").alias("yoy_pct"),
    )


def product_profitability(fact: DataFrame, accounts: DataFrame, entities: DataFrame) -> DataFrame:
    """Revenue, gross profit and margin per region, product and month, with gaps in
    percentage points to Budget and prior year."""
    rows = _with_region(_with_group(fact.where("product != ''"), accounts).where(F.col("pnl_group").isin("Revenue", "COGS")), entities)
    totals = rows.groupBy("region", "product", "month_end_date").agg(*[
        _scenario_sum(scenario, *groups).alias(f"{measure}_{name}")
        for measure, groups in (("revenue", ["Revenue"]), ("gross_profit", ["Revenue", "COGS"]))
        for scenario, name in (("ACTUAL", "actual"), ("BUDGET", "budget"))
    ])
    out = add_prior_year(
        totals, ["region", "product"], {"revenue_actual": "revenue_py", "gross_profit_actual": "gross_profit_py"}
    )
    sides = ["actual", "budget", "py"]
    out = out.withColumns({f"gp_pct_{s}": ratio(f"gross_profit_{s}", f"revenue_{s}") for s in sides})
    return out.select(
        "region", "product", "month_end_date", *[f"{m}_{s}" for m in ("revenue", "gross_profit", "gp_pct") for s in sides],
        ((F.col("gp_pct_actual") - F.col("gp_pct_budget")) * 100).alias("gap_budget_pp"),
        ((F.col("gp_pct_actual") - F.col("gp_pct_py")) * 100).alias("gap_py_pp"),
    )


def cost_center_spend(fact: DataFrame, accounts: DataFrame, headcount_ops: DataFrame) -> DataFrame:
    """Operating expenses per cost centre, entity and month against Budget and prior
    year, and per head. A cost centre with heads but no spend has its row, too."""
    key = ["entity", "cost_center"]
    opex = _with_group(fact, accounts).where("pnl_group = 'Opex'")
    spend = opex.select("month_end_date", *key, "scenario", "pnl_group", "amount", F.lit(None).cast("decimal(18,2)").alias("headcount"))
    heads = headcount_drivers(headcount_ops).select(
        "month_end_date", *key, F.lit("").alias("scenario"), F.lit("").alias("pnl_group"), F.lit(None).cast(MONEY).alias("amount"),
        F.col("headcount").cast("decimal(18,2)").alias("headcount"),
    )
    totals = spend.unionByName(heads).groupBy("month_end_date", *key).agg(
        _scenario_sum("ACTUAL", "Opex").alias("actual"), _scenario_sum("BUDGET", "Opex").alias("budget"), F.max("headcount").alias("headcount")
    )
    variance = (F.col("actual") - F.col("budget")).cast(WIDER)
    return add_prior_year(totals, key, {"actual": "py"}).select(
        "month_end_date", *key, "actual", "budget", variance.alias("variance"), ratio(variance, "budget").alias("variance_pct"),
        "py", "headcount", ratio("actual", "headcount").alias("actual_per_head"),
    )


def full_year_outlook(fact: DataFrame) -> DataFrame:
    """Actual of the closed months and Budget of the open ones, per year, entity and account.

    A month is closed for an entity once it has any Actual row there.
    """
    actual, budget = F.col("scenario") == "ACTUAL", F.col("scenario") == "BUDGET"
    months = fact.groupBy(F.year("month_end_date").alias("year"), "entity", "account_code", F.month("month_end_date").alias("month")).agg(
        F.count_if(actual).alias("n_actual"), F.sum(F.when(actual, F.col("amount"))).alias("actual"), F.sum(F.when(budget, F.col("amount"))).alias("budget")
    )
    closed = months.groupBy("year", "entity").agg(F.collect_set(F.when(F.col("n_actual") > 0, F.col("month"))).alias("closed"))
    open_ = ~F.array_contains("closed", F.col("month"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)
    out = months.join(closed, ["year", "entity"]).groupBy("year", "entity", "account_code").agg(
        F.max(F.size("closed")).alias("closed_months"), total(F.col("actual")).alias("actual_to_date"),
        total(F.when(open_, F.col("budget"))).alias("budget_to_go"), total(F.col("budget")).alias("budget"),
    )
    outlook = (F.col("actual_to_date") + F.col("budget_to_go")).cast(WIDER)
    return out.select(
        "year", "entity", "account_code", "closed_months", "actual_to_date", "budget_to_go", outlook.alias("outlook"), "budget",
        (outlook - F.col("budget")).cast("decimal(30,2)").alias("variance"),
    )


def _middle(values: list[Column]) -> Column:
    """Median of the values that aren't NULL."""
    known = F.array_sort(F.filter(F.array(*values), lambda v: v.isNotNull()))
    n = F.size(known)
    return (F.get(known, F.floor((n - 1) / 2).cast("int")) + F.get(known, F.floor(n / 2).cast("int"))) / 2


def forecast_actuals(fact: DataFrame) -> DataFrame:
    """Actual of every entity and account for the next twelve months, with a back-test.

    ``kind`` is 'forecast' for the twelve months after the last Actual month and
    'backtest' for the twelve months up to it, which are forecast from earlier months only.

    A month is forecast from the same calendar month of the last three years. Older years
    are raised to the level of the last one by their typical (median) month-by-month
    ratio, so that single odd months don't count, and the median of the three carries on
    half of the yearly growth. A calendar month without history gets the median month of
    the last year, and 0 if that year has no rows.
    """
    sums = staged(
        fact.where("scenario = 'ACTUAL' AND month_end_date IS NOT NULL").groupBy("entity", "account_code", "month_end_date")
        .agg(F.sum("amount").cast(MONEY).alias("amount")), "actual-months",
    )
    last = sums.agg(F.max("month_end_date")).scalar()
    age = F.round(F.months_between(last, "month_end_date")).cast("int")
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), (age - shift).alias("age")) for kind, shift in (("forecast", 0), ("backtest", 12))])
    back, slot = F.floor(F.col("age") / 12), 12 - F.pmod("age", F.lit(12))
    years = [F.max(F.when(back == i, F.col("amount"))).alias(name) for i, name in ((-1, "actual"), (0, "y1"), (1, "y2"), (2, "y3"))]
    months = sums.select("*", F.inline(kinds)).where("kind = 'backtest' OR age >= 0").groupBy(
        "entity", "account_code", "kind", slot.cast("int").alias("slot")
    ).agg(*years, F.max("age").alias("oldest"))

    def ratio_to(year: str) -> Column:
        typical = F.median(F.try_divide(F.col("y1").cast("double"), F.col(year).cast("double")))
        return F.when(typical > 0, typical).otherwise(1.0)

    series = months.groupBy("entity", "account_code", "kind").agg(
        ratio_to("y2").alias("r2"), ratio_to("y3").alias("r3"), F.median(F.col("y1").cast("double")).alias("level"),
        F.max("oldest").alias("oldest"), F.map_from_entries(F.collect_list(F.struct("slot", F.struct("actual", "y1", "y2", "y3")))).alias("by_slot"),
    ).where("oldest >= 0")
    rows = series.withColumn("slot", F.explode(F.sequence(F.lit(1), F.lit(12)))).withColumn("m", F.element_at("by_slot", F.col("slot")))
    same_month = _middle([F.col("m.y1").cast("double"), F.col("m.y2").cast("double") * F.col("r2"), F.col("m.y3").cast("double") * F.col("r3")])
    growth = 1 + (F.sqrt("r3") - 1) / 2
    ahead = F.when(F.col("kind") == "forecast", F.col("slot")).otherwise(F.col("slot") - 12)
    return rows.select(
        "entity", "account_code", F.last_day(F.add_months(last, ahead)).alias("month_end_date"), "kind",
        (F.coalesce(same_month, "level", F.lit(0.0)) * growth).alias("forecast"), F.col("m.y1").alias("last_year"), "m.actual",
    )


def restated_periods(gl: DataFrame) -> DataFrame:
    """What each resent period changed: amounts per account in its first and its newest delivery."""
    lines = cleaned_lines(gl, ["load_id", "source", "loaded_at", "month_end_date", "scenario", "account_code", "amount"])
    lines = lines.where(F.col("scenario").isin(PLAN_SCENARIOS) & F.col("month_end_date").isNotNull())
    sums = lines.groupBy(*PERIOD, "account_code", "load_id").agg(F.sum("amount").alias("amount"), F.max("loaded_at").alias("loaded_at"))
    deliveries = sums.groupBy(*PERIOD, "load_id").agg(F.max("loaded_at").alias("loaded_at"))
    order = F.struct("loaded_at", "load_id")
    resent = deliveries.groupBy(*PERIOD).agg(
        F.min(order)["load_id"].alias("first_load"), F.max(order).alias("last"), F.count(F.lit(1)).alias("n_deliveries")
    ).where("n_deliveries > 1")
    first, last = F.col("load_id") == F.col("first_load"), F.col("load_id") == F.col("last.load_id")
    out = sums.drop("loaded_at").join(resent, PERIOD).where(first | last).groupBy(*PERIOD, "account_code").agg(
        F.sum(F.when(first, F.col("amount"))).cast(MONEY).alias("first_amount"),
        F.sum(F.when(last, F.col("amount"))).cast(MONEY).alias("current_amount"),
        F.max("n_deliveries").alias("n_deliveries"), F.max("last.loaded_at").alias("restated_at"),
    )
    change = F.coalesce("current_amount", F.lit(0).cast(MONEY)) - F.coalesce("first_amount", F.lit(0).cast(MONEY))
    return out.select(*PERIOD, "account_code", "first_amount", "current_amount", change.cast(WIDER).alias("change"), "n_deliveries", "restated_at")


def kpis_as_reported(gl: DataFrame, accounts: DataFrame, entities: DataFrame) -> DataFrame:
    """Monthly KPIs as they stood at the end of each month in which lines arrived.

    A delivery counts from the month of its arrival until the next one for its period.
    Each is reduced to what it adds when it comes and takes away when it is replaced;
    running sums over these few changes give every past state.
    """
    lines = cleaned_lines(gl, ["load_id", "source", "loaded_at", "month_end_date", "scenario", "entity", "account_code", "amount"])
    arrival = lambda at: F.last_day(F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86400).cast("int")))
    dates = sorted(r["as_of"] for r in gl.select(arrival("loaded_at").alias("as_of")).distinct().collect())  # one a month
    kept = lines.where(F.col("month_end_date").isNotNull() & F.col("scenario").isin(PLAN_SCENARIOS))
    checked = flag_invalid_postings(kept, accounts, entities).join(accounts.select("account_code", "pnl_group"), "account_code", "left")
    good = F.size("reasons") == 0
    groups = {"revenue": "Revenue", "cogs": "COGS", "opex": "Opex"}
    values = [*groups, "n"]
    parts = checked.groupBy(*PERIOD, "load_id", arrival("loaded_at").alias("as_of")).agg(
        F.max("loaded_at").alias("loaded_at"), F.count_if(good).cast("decimal(28,0)").alias("n"),
        *[F.coalesce(F.sum(F.when(good & (F.col("pnl_group") == g), F.col("amount"))), F.lit(0)).cast(MONEY).alias(k) for k, g in groups.items()],
    )
    newest = parts.groupBy(*PERIOD, "as_of").agg(F.max(F.struct("loaded_at", "load_id"))["load_id"].alias("load_id"))
    newest = newest.withColumn("until", F.lead("as_of").over(Window.partitionBy(*PERIOD).orderBy("as_of")))
    # a delivery may arrive in parts: those up to each date count
    held = newest.join(parts.withColumnRenamed("as_of", "came"), [*PERIOD, "load_id"]).where("came <= as_of")
    changes = held.select("month_end_date", "scenario", F.inline(F.array(
        F.struct("as_of", *values), F.struct(F.col("until").alias("as_of"), *[(-F.col(v)).alias(v) for v in values])
    ))).where("as_of IS NOT NULL").groupBy("month_end_date", "scenario", "as_of").agg(*[F.sum(v).alias(v) for v in values])
    frame = changes.select("month_end_date", "scenario").distinct().select("*", F.explode(F.lit(dates)).alias("as_of"))
    so_far = Window.partitionBy("month_end_date", "scenario").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    state = frame.join(changes, ["month_end_date", "scenario", "as_of"], "left").select(
        "as_of", "month_end_date", "scenario", *[F.sum(v).over(so_far).alias(v) for v in values]
    ).where("n > 0")
    money = lambda c, name: c.cast(MONEY).alias(name)
    gross = F.col("revenue") + F.col("cogs")
    return state.select(
        "as_of", "month_end_date", "scenario", money(F.col("revenue"), "revenue"), money(F.col("cogs"), "cogs"),
        money(gross, "gross_profit"), money(F.col("opex"), "opex"), money(gross + F.col("opex"), "ebitda"),
    )


def delivery_status(gl: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """For every feed, calendar month and scenario: whether its delivery arrived, when, and how often."""
    lines = cleaned_lines(gl, ["load_id", "source", "loaded_at", "month_end_date", "scenario"])
    loads = lines.groupBy(*PERIOD, "load_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last")
    )
    arrived = loads.groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("n_deliveries"), F.sum("n").alias("n_lines"),
        F.min("first").alias("first_loaded_at"), F.max("last").alias("last_loaded_at"),
    )
    months = [r["month_end_date"] for r in expected_periods(gl.sparkSession, start, end).select("month_end_date").distinct().collect()]
    frame = gl.select("source").distinct().select("source", F.explode(F.lit(sorted(months))).alias("month_end_date")).select(
        "*", F.explode(F.lit(PLAN_SCENARIOS)).alias("scenario")
    )
    n = F.coalesce("n_deliveries", F.lit(0))
    # the UTC date, whatever the session's time zone
    day = F.date_from_unix_date(F.floor(F.unix_seconds("first_loaded_at") / 86400).cast("int"))
    return frame.join(arrived, PERIOD, "left").select(
        "source", "month_end_date", "scenario", F.when(n == 0, "missing").when(n == 1, "received").otherwise("resent").alias("status"),
        n.alias("n_deliveries"), F.coalesce("n_lines", F.lit(0)).alias("n_lines"), "first_loaded_at", "last_loaded_at",
        F.datediff(day, "month_end_date").alias("days_to_arrival"),
    )


def price_volume_bridge(sales_ops: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly revenue change of each product by volume, price, and new or lost sales.

    Effects are taken per month, entity and product against the same month a year
    earlier, and then summed. Volume is valued at last year's price; the price effect
    takes the rest. Sales without a counterpart, or with 0 units a year earlier, are
    new or lost.
    """
    catalogue = products.select(F.lower(strip_ws("product")).alias("_key"), F.col("product").alias("_name"))
    known = sales_ops.where("units IS NOT NULL AND avg_price IS NOT NULL").join(
        catalogue, F.lower(strip_ws("product")) == F.col("_key")
    )
    month = F.year("month_end_date") * 12 + F.month("month_end_date")
    sums = known.groupBy(month.alias("month"), "entity", F.col("_name").alias("product")).agg(
        F.sum("units").alias("q"), F.sum(F.col("units") * F.col("avg_price")).alias("r")
    )
    none = F.lit(None)
    sides = F.inline(F.array(
        F.struct(F.col("month").alias("at"), "q", "r", none.alias("q0"), none.alias("r0")),
        F.struct((F.col("month") + 12).alias("at"), none.alias("q"), none.alias("r"), F.col("q").alias("q0"), F.col("r").alias("r0")),
    ))
    pairs = sums.select("entity", "product", sides).groupBy("at", "entity", "product").agg(*[F.max(c).cast("double").alias(c) for c in ("q", "r", "q0", "r0")])
    both = F.col("r").isNotNull() & F.col("r0").isNotNull() & (F.col("q0") != 0)
    r, r0 = (F.coalesce(c, F.lit(0.0)) for c in ("r", "r0"))
    volume = F.when(both, F.col("r0") * F.try_divide(F.col("q") - F.col("q0"), "q0")).otherwise(0.0)
    years = sales_ops.agg(F.year(F.min("month_end_date")).alias("low"), F.year(F.max("month_end_date")).alias("high")).first()
    effects = pairs.select(
        F.floor((F.col("at") - 1) / 12).cast("int").alias("year"), "product", r0.alias("r0"), r.alias("r"), volume.alias("volume"),
        F.when(both, r - r0 - volume).otherwise(0.0).alias("price"), F.when(both, 0.0).otherwise(r - r0).alias("new"),
    ).where((F.col("year") > years["low"]) & (F.col("year") <= years["high"]))
    return effects.groupBy("year", "product").agg(
        F.sum("r0").alias("revenue_py"), F.sum("volume").alias("volume_effect"), F.sum("price").alias("price_effect"),
        F.sum("new").alias("new_lost_effect"), F.sum("r").alias("revenue"),
    )


# DuckDB statements over views of the stored tables, stating the same results.
_LINES = r"""
l AS (
  SELECT DISTINCT ON (posting_id) * REPLACE (
    upper(regexp_replace(scenario, '^\s+|\s+$', '', 'g')) AS scenario,
    regexp_replace(regexp_replace(account_code, '^\s+|\s+$', '', 'g'), '\.0$', '') AS account_code)
  FROM gl_postings
)"""

_FACT = _LINES + """,
d AS (
  SELECT *, first_value(load_id) OVER (PARTITION BY source, scenario, month_end_date ORDER BY loaded_at DESC, load_id DESC) AS newest FROM l
),
f AS (
  SELECT month_end_date, scenario, entity, cost_center, coalesce(product, '') AS product, account_code,
    CAST(sum(amount) AS DECIMAL(28,2)) AS amount, count(*) AS n_lines
  FROM d WHERE load_id = newest AND month_end_date = last_day(month_end_date) AND scenario IN ('ACTUAL', 'BUDGET')
    AND account_code IN (SELECT account_code FROM accounts) AND entity IN (SELECT entity_code FROM entities) AND amount IS NOT NULL
  GROUP BY ALL
)"""

CLOSE_LEDGER_SQL = "WITH " + _FACT + " SELECT * FROM f"

MANAGEMENT_PACK_SQL = "WITH " + _FACT + """,
g AS (SELECT f.*, a.pnl_group AS g, e.region FROM f JOIN accounts a USING (account_code) JOIN entities e ON e.entity_code = f.entity),
lev AS (
  SELECT 'group' AS level, NULL AS region, NULL AS entity, * EXCLUDE (region, entity) FROM g
  UNION ALL SELECT 'region', region, NULL, * EXCLUDE (region, entity) FROM g
  UNION ALL SELECT 'entity', region, entity, * EXCLUDE (region, entity) FROM g
),
k AS (SELECT * FROM (VALUES ('revenue', ['Revenue']), ('cogs', ['COGS']), ('gross_profit', ['Revenue', 'COGS']), ('opex', ['Opex']),
  ('ebitda', ['Revenue', 'COGS', 'Opex'])) t(kpi, groups)),
v AS (
  SELECT level, region, entity, month_end_date, kpi,
    CASE WHEN count(*) FILTER (scenario = 'ACTUAL') > 0 THEN coalesce(sum(amount) FILTER (scenario = 'ACTUAL' AND list_contains(groups, g)), 0) END AS actual,
    CASE WHEN count(*) FILTER (scenario = 'BUDGET') > 0 THEN coalesce(sum(amount) FILTER (scenario = 'BUDGET' AND list_contains(groups, g)), 0) END AS budget
  FROM lev, k GROUP BY ALL
)
SELECT v.level, v.region, v.entity, v.month_end_date, v.kpi, v.actual, v.budget, v.actual - v.budget AS variance,
  CAST(v.actual - v.budget AS DOUBLE) / nullif(CAST(v.budget AS DOUBLE), 0) AS variance_pct, p.actual AS py, v.actual - p.actual AS yoy,
  CAST(v.actual - p.actual AS DOUBLE) / nullif(CAST(p.actual AS DOUBLE), 0) AS yoy_pct
FROM v LEFT JOIN v p ON p.level = v.level AND p.region IS NOT DISTINCT FROM v.region AND p.entity IS NOT DISTINCT FROM v.entity
  AND p.kpi = v.kpi AND last_day(p.month_end_date + INTERVAL 1 YEAR) = v.month_end_date
"""

FULL_YEAR_OUTLOOK_SQL = "WITH " + _FACT + """,
c AS (SELECT DISTINCT entity, month_end_date FROM f WHERE scenario = 'ACTUAL'),
n AS (SELECT entity, year(month_end_date) AS year, count(*) AS n FROM c GROUP BY ALL),
s AS (
  SELECT CAST(year(month_end_date) AS INTEGER) AS year, entity, account_code,
    coalesce(sum(amount) FILTER (scenario = 'ACTUAL'), 0) AS a, coalesce(sum(amount) FILTER (scenario = 'BUDGET'), 0) AS b,
    coalesce(sum(amount) FILTER (scenario = 'BUDGET' AND (entity, month_end_date) NOT IN (SELECT (entity, month_end_date) FROM c)), 0) AS togo
  FROM f GROUP BY ALL
)
SELECT s.year, s.entity, account_code, CAST(coalesce(n, 0) AS INTEGER) AS closed_months, a AS actual_to_date, togo AS budget_to_go,
  a + togo AS outlook, b AS budget, a + togo - b AS variance
FROM s LEFT JOIN n ON n.entity = s.entity AND n.year = s.year
"""

RESTATED_PERIODS_SQL = "WITH " + _LINES + """,
o AS (
  SELECT source, scenario, month_end_date, load_id, max(loaded_at) AS newest FROM l
  WHERE scenario IN ('ACTUAL', 'BUDGET') AND month_end_date IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT source, scenario, month_end_date, arg_min(load_id, row(newest, load_id)) AS lo, arg_max(load_id, row(newest, load_id)) AS hi, count(*) AS n_deliveries, max(newest) AS restated_at
  FROM o GROUP BY ALL HAVING count(*) > 1
)
SELECT source, scenario, month_end_date, account_code, sum(amount) FILTER (load_id = lo) AS first_amount, sum(amount) FILTER (load_id = hi) AS current_amount,
  coalesce(sum(amount) FILTER (load_id = hi), 0) - coalesce(sum(amount) FILTER (load_id = lo), 0) AS change, n_deliveries, restated_at
FROM l JOIN r USING (source, scenario, month_end_date) WHERE load_id IN (lo, hi) GROUP BY ALL
"""

DELIVERY_STATUS_SQL = "WITH " + _LINES + """,
fr AS (
  SELECT source, CAST(last_day(m) AS DATE) AS month_end_date, scenario
  FROM (SELECT DISTINCT source FROM gl_postings), range(DATE '2020-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(m), (VALUES ('ACTUAL'), ('BUDGET')) s(scenario)
),
c AS (
  SELECT source, month_end_date, scenario, count(DISTINCT load_id) AS d, count(*) AS n, min(loaded_at) AS lo, max(loaded_at) AS hi FROM l GROUP BY ALL
)
SELECT source, month_end_date, scenario, CASE coalesce(d, 0) WHEN 0 THEN 'missing' WHEN 1 THEN 'received' ELSE 'resent' END AS status,
  coalesce(d, 0) AS n_deliveries, coalesce(n, 0) AS n_lines, lo AS first_loaded_at, hi AS last_loaded_at,
  CAST(CAST(lo AS DATE) - month_end_date AS INTEGER) AS days_to_arrival
FROM fr LEFT JOIN c USING (source, month_end_date, scenario)
"""

PRICE_VOLUME_BRIDGE_SQL = """
WITH s AS (
  SELECT year(month_end_date) AS y, month(month_end_date) AS m, entity, p.product, sum(units) AS q, sum(units * avg_price) AS r
  FROM sales_ops o JOIN products p ON lower(trim(o.product)) = lower(trim(p.product)) WHERE units IS NOT NULL AND avg_price IS NOT NULL GROUP BY ALL
),
b AS (
  SELECT coalesce(a.y, p.y + 1) AS year, coalesce(a.product, p.product) AS product, CAST(a.q AS DOUBLE) AS q, CAST(a.r AS DOUBLE) AS r,
    CAST(p.q AS DOUBLE) AS q0, CAST(p.r AS DOUBLE) AS r0
  FROM s a FULL JOIN s p ON p.y + 1 = a.y AND p.m = a.m AND p.entity = a.entity AND p.product = a.product
),
e AS (
  SELECT *, CASE WHEN r IS NOT NULL AND r0 IS NOT NULL AND q0 <> 0 THEN r0 * (q - q0) / q0 END AS vol FROM b
  WHERE year > (SELECT min(year(month_end_date)) FROM sales_ops) AND year <= (SELECT max(year(month_end_date)) FROM sales_ops)
)
SELECT CAST(year AS INTEGER) AS year, product, sum(coalesce(r0, 0)) AS revenue_py, sum(coalesce(vol, 0)) AS volume_effect,
  sum(CASE WHEN vol IS NULL THEN 0 ELSE r - r0 - vol END) AS price_effect,
  sum(CASE WHEN vol IS NULL THEN coalesce(r, 0) - coalesce(r0, 0) ELSE 0 END) AS new_lost_effect, sum(coalesce(r, 0)) AS revenue
FROM e GROUP BY ALL
"""
