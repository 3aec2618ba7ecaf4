import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from spark_pnl.operators import quality
from spark_pnl.session import new_run_dir
from spark_pnl.sources.tables import reference_tables


def test_clean_reference_tables_give_no_rows(spark, sf01):
    assert quality.validate_reference_tables(**reference_tables(spark, sf01)).count() == 0


def test_planted_reference_problems_are_found(spark, sf001):
    t = reference_tables(spark, sf001)
    # Made-up faults for this test: a repeated account, a product that differs
    # only by case and padding, an empty rate period and an overlapping one.
    accounts = t["accounts"].unionByName(t["accounts"].limit(1))
    products = t["products"].unionByName(
        t["products"].limit(1).select(
            (F.col("product_key") + 1000).alias("product_key"),
            F.concat(F.lit(" "), F.upper("product"), F.lit(" ")).alias("product"),
            "base_price", "cogs_rate", "revenue_account",
        )
    )
    extra = spark.createDataFrame(
        [
            (900, "payroll_tax", None, dt.date(2030, 1, 1), dt.date(2029, 1, 1), "6002", Decimal("0.1")),
            (901, "payroll_tax", None, dt.date(2030, 1, 1), dt.date(2030, 12, 31), "6002", Decimal("0.1")),
        ],
        t["driver_rates"].schema,
    )
    out = quality.validate_reference_tables(
        accounts, products, t["entities"], t["cost_centers"], t["driver_rates"].unionByName(extra)
    )
    got = {(r.table_name, r.column_name, r.problem) for r in out.collect()}
    assert ("accounts", "account_code", "duplicate key") in got
    assert ("products", "product", "duplicate key") in got
    assert ("driver_rates", "rate_id", "empty period") in got
    assert ("driver_rates", "rate_id", "overlapping period") in got
    overlap = [r.key for r in out.collect() if r.problem == "overlapping period"]
    assert all(int(a) < int(b) for a, b in (k.split("/") for k in overlap))


def test_missing_periods_and_coverage_agree(spark, odd):
    from spark_pnl.sources.tables import gl_postings

    gl = gl_postings(spark, odd)
    cov = quality.coverage_report(gl, dt.datetime(2026, 1, 1))
    assert cov.count() == 144
    missing = {(r.month_end_date, r.scenario) for r in quality.missing_periods(gl).collect()}
    absent = {(r.month_end_date, r.scenario) for r in cov.where(~F.col("is_present")).collect()}
    assert missing == absent


def test_ledger_without_invalid_lines_has_an_empty_quarantine(spark):
    lines = spark.createDataFrame(
        [(1, 7, dt.date(2024, 1, 31), "Actual", "E1", "4001", Decimal("5.00"))],
        "posting_id bigint, load_id bigint, month_end_date date, scenario string, entity string, account_code string, amount decimal(18,2)",
    )
    accounts = spark.createDataFrame([("4001",)], "account_code string")
    entities = spark.createDataFrame([("E1",)], "entity_code string")
    split = quality.split_invalid_postings(lines, accounts, entities, new_run_dir(spark, "no-quarantine"))
    assert split["quarantined"].count() == 0 and split["clean"].collect() == lines.collect()
