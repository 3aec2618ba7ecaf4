import datetime as dt
from decimal import Decimal

import pytest

from spark_pnl.operators import closing
from spark_pnl.plans import closing_jobs

FACT = "month_end_date date, scenario string, entity string, account_code string, amount decimal(28,2)"


def month_end(k):
    """The k-th month end, counted from January 2020 as 0."""
    return dt.date(2020 + (k + 1) // 12, (k + 1) % 12 + 1, 1) - dt.timedelta(days=1)


def forecasts(spark, rows):
    fact = spark.createDataFrame([(month_end(k), s, "E1", a, Decimal(v)) for k, s, a, v in rows], FACT)
    return {(r.account_code, r.kind, r.month_end_date): r for r in closing.forecast_actuals(fact).collect()}


def test_forecasts_of_hand_worked_series(spark):
    rows = [(k, "ACTUAL", "flat", 100) for k in range(48)]
    rows += [(k, "ACTUAL", "doubling", -(2 ** (k // 12)) * (k % 12 + 1)) for k in range(48)]
    rows += [(k, "ACTUAL", "new", 5) for k in range(40, 48)] + [(0, "ACTUAL", "old", 5), (60, "BUDGET", "flat", 9)]
    found = forecasts(spark, rows)
    assert len(found) == 4 * 12 + 3 * 12  # "new" has nothing to back-test on
    assert {r.forecast for (a, _, _), r in found.items() if a == "flat"} == {100.0}
    for k in range(12):
        # every older year is raised to the last one, and half of the yearly doubling goes on
        assert found["doubling", "forecast", month_end(48 + k)].forecast == pytest.approx(-8 * (k + 1) * 1.5)
        test = found["doubling", "backtest", month_end(36 + k)]
        assert test.forecast == pytest.approx(-4 * (k + 1) * 1.5)
        assert (test.last_year, test.actual) == (-4 * (k + 1), -8 * (k + 1))
        new = found["new", "forecast", month_end(48 + k)]
        assert (new.forecast, new.last_year, new.actual) == (5.0, 5 if k >= 4 else None, None)
        assert found["old", "forecast", month_end(48 + k)].forecast == 0


def test_back_test_ignores_later_months(spark):
    early = [(k, "ACTUAL", "4001", 50 + 7 * k % 31) for k in range(36)]
    one = forecasts(spark, early + [(k, "ACTUAL", "4001", 60) for k in range(36, 48)])
    two = forecasts(spark, early + [(k, "ACTUAL", "4001", 9000) for k in range(36, 48)])
    tested = [key for key in one if key[1] == "backtest"]
    assert len(tested) == 12 and all(one[key].forecast == two[key].forecast for key in tested)


def test_no_actual_rows_give_no_forecast(spark):
    assert forecasts(spark, [(0, "BUDGET", "4001", 1)]) == {}


def test_forecast_beats_last_year(spark, sf01):
    rows = [r for r in closing_jobs.forecast_actuals(spark, sf01).collect()]
    assert len({(r.entity, r.account_code, r.month_end_date) for r in rows}) == len(rows)
    both = [r for r in rows if r.kind == "backtest" and None not in (r.actual, r.last_year)]
    miss = sum(abs(r.forecast - float(r.actual)) for r in both)
    assert miss <= 0.85 * sum(abs(float(r.last_year - r.actual)) for r in both)
