import datetime as dt
from decimal import Decimal

import pytest

from spark_pnl.operators import closing
from spark_pnl.plans import closing_jobs
from tests.duckdb_compare import assert_same, duck

REPORTS = {
    "close_ledger": closing.CLOSE_LEDGER_SQL,
    "management_pack": closing.MANAGEMENT_PACK_SQL,
    "full_year_outlook": closing.FULL_YEAR_OUTLOOK_SQL,
    "restated_periods": closing.RESTATED_PERIODS_SQL,
    "delivery_status": closing.DELIVERY_STATUS_SQL,
    "price_volume_bridge": closing.PRICE_VOLUME_BRIDGE_SQL,
}


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_reports_against_duckdb(spark, request, scale, name):
    base = request.getfixturevalue(scale)
    assert_same(getattr(closing_jobs, name)(spark, base), duck(base), REPORTS[name])


LINES = (
    "posting_id bigint, load_id bigint, source string, loaded_at timestamp, month_end_date date, scenario string, "
    "entity string, cost_center string, product string, account_code string, amount decimal(18,2)"
)
FACT = (
    "month_end_date date, scenario string, entity string, cost_center string, product string, account_code string, "
    "amount decimal(28,2), n_lines bigint"
)
EARLY, LATE = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
JAN23, JAN, FEB = dt.date(2023, 1, 31), dt.date(2024, 1, 31), dt.date(2024, 2, 29)
D = Decimal


@pytest.fixture
def dimensions(spark):
    accounts = spark.createDataFrame(
        [("4001", "Revenue"), ("5001", "COGS"), ("6001", "Opex"), ("7001", "Other")], "account_code string, pnl_group string"
    )
    return accounts, spark.createDataFrame([("E1", "North"), ("E2", "North"), ("E3", "South")], "entity_code string, region string")


def test_closing_keeps_newest_delivery_and_counts_lines_once(spark, dimensions):
    rows = [
        (1, 10, "S", EARLY, JAN, "Actual", "E1", None, None, "4001", D(5)),
        (2, 11, "S", LATE, JAN, "\tactual ", "E1", None, None, " 4001", D(7)),  # resent: replaces line 1
        (2, 11, "S", LATE, JAN, "\tactual ", "E1", None, None, " 4001", D(7)),  # the same line again
        (3, 12, "S", LATE, FEB, "Actual", "E1", "Sales", "", "4001.0", D(1)),
        (4, 13, "S", LATE, FEB, "Actual", "E1", "Sales", "", "4001", D(2)),  # same arrival: the higher load id counts
        (5, 13, "S", LATE, FEB, "Actual", "E1", "Sales", None, "4001.0", D(3)),
        (6, 14, "T", LATE, FEB, "Forecast", "E1", "Sales", "", "4001", D(9)),
        (7, 15, "T", LATE, FEB, "Budget", "E9", "Sales", "", "400", None),
        (8, 16, "T", LATE, dt.date(2024, 1, 30), "Budget", "E1", "Sales", "", "4001", D(1)),
        (9, 17, "T", LATE, None, "Budget", "E1", "Sales", "", "4001", D(1)),
    ]
    gl = spark.createDataFrame(rows, LINES)
    assert {tuple(r) for r in closing.closed_ledger(gl, *dimensions).collect()} == {
        (JAN, "ACTUAL", "E1", None, "", "4001", D(7), 1), (FEB, "ACTUAL", "E1", "Sales", "", "4001", D(5), 2),
    }
    aside = {r["posting_id"]: r["reasons"] for r in closing.checked_lines(gl, *dimensions).where("size(reasons) > 0").collect()}
    assert aside == {
        6: ["unknown scenario"], 7: ["unknown account", "unknown entity", "no amount"], 8: ["not a month end"], 9: ["no month"],
    }
    restated = {tuple(r)[2:7] for r in closing.restated_periods(gl).collect()}
    assert restated == {(JAN, "4001", D(5), D(7), D(2)), (FEB, "4001", D(1), D(5), D(4))}


def test_management_levels_and_prior_year(spark, dimensions):
    fact = spark.createDataFrame([
        (JAN23, "ACTUAL", "E1", "Sales", "", "4001", D(50), 1),
        (JAN, "ACTUAL", "E1", "Sales", "", "4001", D(100), 1), (JAN, "ACTUAL", "E2", "Sales", "", "5001", D(-40), 1),
        (JAN, "BUDGET", "E1", "Sales", "", "4001", D(80), 1), (JAN, "ACTUAL", "E3", "Sales", "", "7001", D(-1), 1),
    ], FACT)
    found = {(r.level, r.region, r.entity, r.month_end_date, r.kpi): tuple(r)[5:] for r in closing.management_pack(fact, *dimensions).collect()}
    assert len(found) == 5 * (2 + 3 + 4)  # group, regions and entities in their months
    assert found["group", None, None, JAN, "ebitda"] == (D(60), D(80), D(-20), -0.25, D(50), D(10), 0.2)
    assert found["region", "North", None, JAN, "cogs"] == (D(-40), D(0), D(-40), None, D(0), D(-40), None)
    assert found["entity", "North", "E2", JAN, "revenue"] == (D(0), None, None, None, None, None, None)
    assert found["entity", "South", "E3", JAN, "opex"][:2] == (D(0), None)
    accounts, entities = dimensions
    with pytest.raises(ValueError):
        closing.management_pack(fact, accounts, entities.unionByName(entities))


def test_product_margins_and_spend_per_head(spark, dimensions):
    fact = spark.createDataFrame([
        (JAN23, "ACTUAL", "E1", "Sales", "A", "4001", D(200), 1), (JAN23, "ACTUAL", "E1", "Sales", "A", "5001", D(-100), 1),
        (JAN, "ACTUAL", "E1", "Sales", "A", "4001", D(100), 1), (JAN, "ACTUAL", "E2", "Sales", "A", "5001", D(-25), 1),
        (JAN, "BUDGET", "E1", "Sales", "A", "5001", D(-10), 1), (JAN, "ACTUAL", "E1", "Sales", "", "4001", D(9), 1),
        (JAN23, "ACTUAL", "E1", None, "", "6001", D(-20), 1), (JAN, "ACTUAL", "E1", None, "", "6001", D(-30), 1),
        (JAN, "BUDGET", "E1", None, "", "6001", D(-25), 1),
    ], FACT)
    rows = {r.month_end_date: tuple(r)[3:] for r in closing.product_profitability(fact, *dimensions).collect()}
    assert rows[JAN] == (D(100), D(0), D(200), D(75), D(-10), D(100), 0.75, None, 0.5, None, 25.0)
    heads = spark.createDataFrame(
        [(JAN, "E1", None, D(4), D(1)), (JAN, "E1", None, D(6), D(1)), (FEB, "E1", "Ops", D(3), None)],
        "month_end_date date, entity string, cost_center string, headcount decimal(18,2), avg_monthly_salary decimal(18,2)",
    )
    spend = {tuple(r)[:3]: tuple(r)[3:] for r in closing.cost_center_spend(fact, dimensions[0], heads).collect()}
    assert spend == {
        (JAN23, "E1", None): (D(-20), None, None, None, None, None, None),
        (JAN, "E1", None): (D(-30), D(-25), D(-5), 0.2, D(-20), D(5), -6.0),
        (FEB, "E1", "Ops"): (None, None, None, None, None, D(3), None),
    }


def test_outlook_takes_budget_only_for_open_months(spark):
    fact = spark.createDataFrame([
        (JAN, "ACTUAL", "E1", "", "", "4001", D(10), 1), (JAN, "BUDGET", "E1", "", "", "6001", D(-4), 1),
        (FEB, "BUDGET", "E1", "", "", "6001", D(-5), 1), (JAN, "BUDGET", "E2", "", "", "6001", D(-3), 1),
    ], FACT)
    found = {tuple(r)[1:3]: tuple(r)[3:] for r in closing.full_year_outlook(fact).collect()}
    assert found == {
        ("E1", "4001"): (1, D(10), D(0), D(10), D(0), D(10)), ("E1", "6001"): (1, D(0), D(-5), D(-5), D(-9), D(4)),
        ("E2", "6001"): (0, D(0), D(-3), D(-3), D(-3), D(0)),
    }


def test_price_and_volume_effects_by_hand(spark):
    sales = spark.createDataFrame([
        (JAN23, "E1", "A ", D(10), D(2)), (JAN, "E1", "a", D(15), D(3)),  # 20 -> 45: 10 by volume, 15 by price
        (JAN, "E2", "A", D(4), D(1)), (JAN23, "E3", "A", D(5), D(1)), (JAN, "E1", "A", None, D(9)),
    ], "month_end_date date, entity string, product string, units decimal(18,2), avg_price decimal(18,2)")
    products = spark.createDataFrame([("A",)], "product string")
    assert [tuple(r) for r in closing.price_volume_bridge(sales, products).collect()] == [(2024, "A", 25.0, 10.0, 15.0, -1.0, 49.0)]


def test_past_states_equal_closing_what_had_arrived(spark, sf001):
    from pyspark.sql import functions as F

    gl, accounts, entities = closing_jobs._inputs(spark, sf001)
    reported = closing.kpis_as_reported(gl, accounts, entities)
    dates = sorted({r.as_of for r in reported.select("as_of").distinct().collect()})
    for as_of in (dates[3], dates[len(dates) // 2], dates[-1]):
        arrived = gl.where(F.col("loaded_at") < F.lit(as_of + dt.timedelta(days=1)).cast("timestamp"))
        fact = closing.closed_ledger(arrived, accounts, entities).join(accounts, "account_code")
        total = lambda *groups: F.coalesce(F.sum(F.when(F.col("pnl_group").isin(*groups), F.col("amount"))), F.lit(0))
        expected = fact.groupBy("month_end_date", "scenario").agg(
            total("Revenue"), total("COGS"), total("Revenue", "COGS"), total("Opex"), total("Revenue", "COGS", "Opex")
        )
        found = reported.where(F.col("as_of") == F.lit(as_of)).drop("as_of")
        assert {tuple(r) for r in found.collect()} == {tuple(r) for r in expected.collect()}


def test_copies_are_found_in_several_tasks(spark):
    rows = [(i // 2, 1, "S", EARLY, JAN, "Actual", "E1", None, None, "4001", D(1)) for i in range(400)]
    lines = closing.cleaned_lines(spark.createDataFrame(rows, LINES).coalesce(1), ["load_id"])
    assert lines.rdd.getNumPartitions() > 1
    assert sorted(r.posting_id for r in lines.collect()) == list(range(200))
