"""Workbook jobs against straightforward Python over the same Parquet rows.

Each function here walks the sheet rows one by one with plain Python rules,
independently of the DataFrame code, and the test compares whole results.
"""

import os
import re
from collections import defaultdict
from decimal import Decimal
from functools import lru_cache

import pyarrow.parquet as pq
import pytest

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from spark_pnl.functions.text import parse_amount
from spark_pnl.plans import workbook_jobs as jobs
from spark_pnl.sources.tables import sheet_cells

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
NAME = re.compile(r"(actual|budget)\s+p&l\s+([0-9]{4})", re.IGNORECASE)


@lru_cache
def amounts(base):
    """What the amount reader gives for every cell text; its rules have their own tests."""
    grid = sheet_cells(SparkSession.getActiveSession(), base)
    cells = grid.select(F.explode("cells").alias("cell")).distinct()
    return {r["cell"]: r["amount"] for r in cells.withColumn("amount", parse_amount("cell")).collect()}


def current_rows(base):
    rows = pq.read_table(os.path.join(base, "sheet_cells.parquet")).to_pylist()
    newest = {}
    for r in rows:
        newest[r["source"]] = max(newest.get(r["source"], r["loaded_at"]), r["loaded_at"])
    sheets = defaultdict(list)
    for r in rows:
        if r["loaded_at"] == newest[r["source"]]:
            sheets[(r["source"], r["sheet"])].append(r)
    return sheets


def first_cell(row):
    """The stripped first cell of a sheet row, '' when missing."""
    cells = row["cells"]
    return (cells[0] or "").strip() if cells else ""


def clean_statements(base):
    out = []
    for (source, sheet), rows in current_rows(base).items():
        m = NAME.fullmatch(sheet.strip())
        if not m:
            continue
        rows.sort(key=lambda r: r["row_idx"])
        width = max(len(r["cells"]) for r in rows)
        starts = [r["row_idx"] for r in rows if r["row_idx"] < 80 and re.fullmatch(r"[0-9]{3,6}", first_cell(r))]
        if width not in (14, 15) or not starts:
            continue
        for r in rows:
            c = r["cells"]
            if r["row_idx"] < min(starts) or all(v is None for v in c):
                continue

            def get(i, c=c):
                return c[i] if i < len(c) else None

            account = (get(0) or "").strip()
            months = [amounts(base).get(get(i + 2)) for i in range(12)]
            total = amounts(base).get(get(14)) if width == 15 else None
            out.append(dict(
                source=source, sheet=sheet, row_idx=r["row_idx"], account=account, line_item=get(1),
                months=months, total=total, is_account_row=bool(re.fullmatch(r"[0-9]{3,6}", account)),
                scenario=m.group(1).lower().capitalize(), year=int(m.group(2)),
            ))
    return out


def _spark_wide(spark, base):
    rows = []
    for r in jobs.clean_statements(spark, base).collect():
        d = r.asDict()
        rows.append(dict(
            source=d["source"], sheet=d["sheet"], row_idx=d["row_idx"], account=d["account"], line_item=d["line_item"],
            months=[d[m.lower()] for m in MONTHS], total=d["total"], is_account_row=d["is_account_row"],
            scenario=d["scenario"], year=d["year"],
        ))
    return rows


def _key(d):
    return (d["source"], d["sheet"], d["row_idx"])


@pytest.fixture(params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_clean_statements(spark, base):
    want = sorted(clean_statements(base), key=_key)
    got = sorted(_spark_wide(spark, base), key=_key)
    assert len(got) == len(want) and got == want


def test_count_row_types(spark, base):
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for d in clean_statements(base):
        label = (d["line_item"] or "").strip()
        c = want[(d["source"], d["sheet"])]
        c[0] += 1
        if d["is_account_row"]:
            c[1] += 1
            continue
        low = label.lower()
        c[2] += any(ch.isalpha() for ch in label) and not any(ch.islower() for ch in label)
        c[3] += low.startswith("total") or any(t in low for t in ("gross profit", "ebitda", "net income"))
        c[4] += 1
    got = {
        (r.source, r.sheet): [r.rows_total, r.rows_account, r.rows_section, r.rows_subtotal, r.rows_other_nonaccount]
        for r in jobs.count_row_types(spark, base).collect()
    }
    assert got == dict(want)


def test_statement_tie_out(spark, base):
    by_sheet = defaultdict(list)
    for d in clean_statements(base):
        by_sheet[(d["source"], d["sheet"])].append(d)
    widths = {k: max(len(r["cells"]) for r in rows) for k, rows in current_rows(base).items()}
    want = {}
    for key, rows in by_sheet.items():
        rows.sort(key=lambda d: d["row_idx"])
        cols = MONTHS + (["Total"] if widths[key] == 15 else [])
        section_start = 0
        for i, d in enumerate(rows):
            label = (d["line_item"] or "").strip()
            values = d["months"] + [d["total"]]
            if not d["is_account_row"] and label and all(v is None for v in values):
                section_start = i + 1
                continue
            low = label.lower()
            calc = low in ("gross profit", "ebitda", "net income")
            if d["is_account_row"] or not (low.startswith("total") or calc):
                continue
            covered = [r for r in rows[(0 if calc else section_start):i] if r["is_account_row"]]
            for j, col in enumerate(cols):
                cells = [(r["months"] + [r["total"]])[j] for r in covered]
                known = [v for v in cells if v is not None]
                computed = sum(known) if known else None
                printed = values[j]
                diff = None if printed is None or computed is None else printed - computed
                want[(*key, d["row_idx"], col)] = (label, printed, computed, diff, len(cells) - len(known))
    got = {
        (r.source, r.sheet, r.row_idx, r.column): (r.label, r.printed, r.computed, r.difference, r.n_lost)
        for r in jobs.statement_tie_out(spark, base).collect()
    }
    assert got == want


def test_statements_kpi_pack(spark, base):
    lists = {
        "revenue": {"4001", "4002", "4010"},
        "cogs": {"5001", "5002", "5003"},
        "opex": {"6001", "6002", "6003", "6004", "6005", "6006"},
    }
    sums = defaultdict(lambda: {k: Decimal(0) for k in lists})
    for d in clean_statements(base):
        if not d["is_account_row"]:
            continue
        for i, v in enumerate(d["months"]):
            s = sums[(d["year"], i + 1, d["scenario"].upper())]
            for k, codes in lists.items():
                if d["account"] in codes and v is not None:
                    s[k] += v
    months = sorted({(y, m) for y, m, _ in sums})
    got = {(r.month_end_date.year, r.month_end_date.month): r for r in jobs.statements_kpi_pack(spark, base).collect()}
    assert sorted(got) == months
    for ym in months:
        for scen, suffix in (("ACTUAL", "actual"), ("BUDGET", "budget")):
            s = sums.get((*ym, scen))
            for k in lists:
                v = getattr(got[ym], f"{k}_{suffix}")
                assert (v is None) if s is None else v == pytest.approx(float(s[k]))
            e = getattr(got[ym], f"ebitda_{suffix}")
            assert (e is None) if s is None else e == pytest.approx(float(sum(s.values())))
