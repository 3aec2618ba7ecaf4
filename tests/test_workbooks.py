import pytest

from spark_pnl.operators import clean, layout
from spark_pnl.plans import workbook_jobs as jobs
from tests.duckdb_compare import assert_same, duck

CASES = [
    (jobs.sheet_inventory, layout.SHEET_INVENTORY_SQL, True),
    (jobs.match_statement_sheets, layout.MATCH_STATEMENT_SHEETS_SQL, False),
    (jobs.classify_sheets, layout.CLASSIFY_SHEETS_SQL, False),
    (jobs.first_account_row, layout.FIRST_ACCOUNT_ROW_SQL, False),
    (jobs.first_numeric_row, layout.FIRST_NUMERIC_ROW_SQL, False),
    (jobs.banner_lines, layout.BANNER_LINES_SQL, False),
    (jobs.score_header_rows, layout.SCORE_HEADER_ROWS_SQL, False),
    (jobs.detect_header_by_tokens, layout.DETECT_HEADER_BY_TOKENS_SQL, False),
    (jobs.flag_account_rows, clean.FLAG_ACCOUNT_ROWS_SQL, False),
    (jobs.clean_amounts, clean.CLEAN_AMOUNTS_SQL, False),
    (jobs.statements_to_fact, clean.STATEMENTS_TO_FACT_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_duckdb(spark, request, scale, job, sql, ordered):
    base = request.getfixturevalue(scale)
    assert_same(job(spark, base), duck(base), sql, ordered=ordered)


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_approximate_profile_within_bound(spark, request, scale):
    base = request.getfixturevalue(scale)
    exact = {(r.source, r.sheet, r.col_idx): r for r in jobs.profile_columns(spark, base).collect()}
    approx = {(r.source, r.sheet, r.col_idx): r for r in jobs.approx_profile_columns(spark, base).collect()}
    assert exact.keys() == approx.keys() and exact
    for k, e in exact.items():
        a = approx[k]
        assert abs(a.distinct_count - e.distinct_count) <= max(1, 0.05 * e.distinct_count)
        assert (a.null_fraction, a.examples, a.column_name) == (e.null_fraction, e.examples, e.column_name)
