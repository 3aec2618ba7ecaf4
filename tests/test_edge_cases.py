import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spark_pnl.functions.text import is_account_code, is_number_text, parse_amount, strip_ws
from spark_pnl.operators import clean, layout, measures

D = Decimal
GRID = "source string, sheet string, sheet_idx int, row_idx int, cells array<string>, loaded_at timestamp"
T0 = dt.datetime(2026, 1, 1)


def _values(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("12,345", D("12345.00")), ("(2,119,020)", D("-2119020.00")), ("-7.5", D("-7.50")), ("1e3", D("1000.00")),
        ("", None), ("-", None), (" - ", None), ("()", None), ("abc", None), ("€5", None), ("n/a", None),
        ("#REF!", None), ("nan", None), ("inf", None), ("1_000", None), (None, None),
        ("(5", D("5.00")), ("(-5)", D("5.00")), ("1,5", D("15.00")), ("1.234,56", D("1.23")),
        ("2.675", D("2.68")), ("-2.675", D("-2.68")), ("  42\t", D("42.00")),
    ],
)
def test_parse_amount(spark, text, expected):
    assert _values(spark, parse_amount, [text]) == [expected]


def test_account_codes(spark):
    good = ["400", "400100", " 4001 ", "\t4001 "]
    bad = ["40", "4001000", "4001.0", "４００１", "4O01", None, ""]
    assert _values(spark, is_account_code, good) == [True] * len(good)
    assert _values(spark, is_account_code, bad) == [False] * len(bad)


def test_number_text(spark):
    assert _values(spark, is_number_text, ["4001", "4001.0", "-3.5", "1e3", " 7 "]) == [True] * 5
    assert _values(spark, is_number_text, ["NaN", "inf", "abc", "", None, "1d"]) == [False] * 6


def test_strip_keeps_inner_white_space(spark):
    assert _values(spark, strip_ws, ["  a  b\t\n"]) == ["a  b"]


def _grid(spark, sheets):
    rows = []
    for src, name, idx, cells_rows in sheets:
        for r, cells in enumerate(cells_rows):
            rows.append((src, name, idx, r, cells, T0))
    return spark.createDataFrame(rows, GRID)


def test_statement_names(spark):
    names = ["budget p&l 2021", " ACTUAL  P&L 2024 ", "Actual_P_L_2021", "Budget PnL FY2023",
             "Actual P&L 2024 (old)", "Actual P&L 20245", "Notes"]
    grid = _grid(spark, [("S", n, i, [["x"]]) for i, n in enumerate(names)])
    got = {(r.sheet, r.scenario, r.year) for r in layout.match_statement_sheets(grid).collect()}
    assert got == {("budget p&l 2021", "Budget", 2021), (" ACTUAL  P&L 2024 ", "Actual", 2024)}
    classes = {r.sheet: r.sheet_class for r in layout.classify_sheets(grid).collect()}
    assert classes["Actual_P_L_2021"] == "skipped" and classes["Budget PnL FY2023"] == "statement"
    assert classes["Notes"] == "structured"


def test_header_scores(spark):
    months = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
    full = [" account", "Line Items", *months, "TOTAL"]
    grid = _grid(spark, [("S", "A", 0, [["banner jan"], full, full[:-1]])])
    scores = {r.row_idx: r.score for r in layout.score_header_rows(grid).collect()}
    assert scores == {1: 22, 2: 20}  # "banner jan" is not exactly a month name
    (h,) = layout.detect_header_row(grid).collect()
    assert (h.header_row, h.header_score, [c.row_idx for c in h.candidates]) == (1, 22, [1, 2])


def test_first_account_row_limit(spark):
    rows79 = [[None]] * 79 + [["4001"]]
    rows80 = [[None]] * 80 + [["4001"]]
    grid = _grid(spark, [("S", "a", 0, rows79), ("S", "b", 1, rows80)])
    got = {r.sheet: r.first_account_row for r in layout.first_account_row(grid).collect()}
    assert got == {"a": 79, "b": None}


def test_width_14_and_16_statements(spark):
    months = [str(i) for i in range(12)]
    w14 = [["Banner"] + [None] * 13, ["4001", "  Sales", *months]]
    w16 = [["Banner"] + [None] * 15, ["4001", "  Sales", *months, "99", "note"]]
    grid = _grid(spark, [("S", "Actual P&L 2024", 0, w14), ("S", "Budget P&L 2024", 1, w16)])
    fact = clean.statements_to_fact(clean.clean_statements(grid)).collect()
    assert {r.sheet for r in fact} == {"Actual P&L 2024"} and len(fact) == 12
    wide = clean.clean_statements(grid).collect()
    assert wide[0].total is None and wide[0].line_item == "  Sales"


def test_prior_year_finds_leap_day(spark):
    gl = spark.createDataFrame(
        [(dt.date(2020, 2, 29), "Actual", "4001", D("10.00")), (dt.date(2021, 2, 28), "Actual", "4001", D("12.00"))],
        "month_end_date date, scenario string, account_code string, amount decimal(18,2)",
    )
    rows = {(r.month_end_date, r.kpi): (r.actual, r.py) for r in measures.prior_year(gl).collect()}
    assert rows[(dt.date(2021, 2, 28), "revenue")] == (12.0, 10.0)
    assert rows[(dt.date(2022, 2, 28), "revenue")] == (None, 12.0)  # prior year only


def test_preview_windows_are_per_sheet(spark):
    body = [["4001", "a", "1", "2", "3", "4", "5", "6", "7", "8"]] * 9
    grid = _grid(spark, [("S", "A", 0, [["t"]] * 2 + body), ("S", "B", 1, [["t"]] * 4 + body[:3]), ("S", "C", 2, [["t"]])])
    rows = layout.preview_data_start(grid).collect()
    per = {}
    for r in rows:
        per.setdefault(r.sheet, []).append(r)
    assert sorted(per) == ["A", "B"]  # C has no account row
    assert [r.row_idx for r in sorted(per["A"], key=lambda r: r.row_idx)] == [2, 3, 4, 5, 6]
    assert len(per["B"]) == 3 and all(len(r.cells) == 8 for r in rows)
