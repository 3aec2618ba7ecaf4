import io
import os
import tempfile
import zipfile

from spark_pnl.operators.clean import take_in_statements, typed_rows
from spark_pnl.plans import workbook_jobs
from spark_pnl.sources.workbooks import date_text, read_workbooks
from tests.duckdb_compare import spark_rows

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(rows: str) -> bytes:
    """A small workbook: style 1 is a built-in date, 2 a custom one, 3 a number with 'd' in quotes only."""
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets><sheet name="People" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="a" Target="worksheets/one.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}"><si><t>45322</t></si><si><r><t>Sa</t></r><r><t>les </t></r></si></sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="170" formatCode="[$-407]yyyy\\-mm"/>'
        '<numFmt numFmtId="171" formatCode="0.00&quot; d&quot;"/></numFmts><cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>',
        "xl/worksheets/one.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return buffer.getvalue()


def test_cells_come_back_with_their_types(spark):
    text = lambda t: f'<c t="inlineStr"><is><t>{t}</t></is></c>'
    rows = "<row>" + "".join(map(text, ["from", "upto", "rate", "code", "team", "open"])) + "</row>"
    rows += '<row><c s="1"><v>45322</v></c><c s="2"><v>45351</v></c><c s="3"><v>45322.25</v></c><c t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="b"><v>1</v></c></row>'
    rows += '<row><c r="C3"><v>0.1</v></c><c r="D3" t="inlineStr"><is><t>2024-01-31</t></is></c><c r="F3" t="b"><v>0</v></c></row>'
    folder = tempfile.mkdtemp(prefix="workbooks-")
    with open(os.path.join(folder, "E1.xlsx"), "wb") as file:
        file.write(workbook(rows))
    columns = {"open": "boolean", "team": "string", "code": "string", "from": "date", "upto": "date", "rate": "decimal(18,2)", "none": "int"}
    found = spark_rows(typed_rows(read_workbooks(spark, folder), columns))
    assert found == [(True, "Sales ", "45322", "2024-01-31", "2024-02-29", 45322.25, None), (False, None, "2024-01-31", None, None, 0.1, None)]


def test_day_numbers():
    assert [date_text(n) for n in ("1", "59", "61", "45322.5")] == ["1900-01-01", "1900-02-28", "1900-03-01", "2024-01-31 12:00:00"]
    assert date_text("0", from_1904=True) == "1904-01-01"


def test_submitted_statements_replace_whole_years(spark):
    schema = "source string, scenario string, year int, account string, amount int"
    kept = spark.createDataFrame([("A", "Actual", 2023, "1", 1), ("A", "Actual", 2024, "1", 2), ("B", "Actual", 2024, "1", 3)], schema)
    new = spark.createDataFrame([("A", "Actual", 2024, "2", None), ("A", "Budget", 2024, "2", 5)], schema)
    once = take_in_statements(kept, new)
    assert set(spark_rows(once)) == {
        ("A", "Actual", 2023, "1", 1, "kept"), ("B", "Actual", 2024, "1", 3, "kept"),
        ("A", "Actual", 2024, "2", None, "submitted"), ("A", "Budget", 2024, "2", 5, "submitted"),
    }
    assert set(spark_rows(take_in_statements(once.drop("origin"), new))) == set(spark_rows(once))
    assert {r[-1] for r in spark_rows(take_in_statements(kept, new.limit(0)))} == {"kept"}


def test_statement_job_writes_all_its_tables(spark, odd):
    root = tempfile.mkdtemp(prefix="statements-")
    fact = workbook_jobs.statements_to_fact(spark, odd, root)
    written = {name: spark.read.parquet(os.path.join(root, name)).count() for name in sorted(os.listdir(root))}
    assert list(written) == ["errors", "fact", "non_account", "summary", "wide"]
    assert written["fact"] == fact.count() == 12 * (written["wide"] - written["non_account"])
    assert written["errors"] == spark.read.parquet(os.path.join(root, "summary")).where("error IS NOT NULL").count()


def test_sheet_files_lie_where_spark_finds_them(spark):
    from spark_pnl.sources.sheet_files import write_sheet_files

    rows = [("A/B: 1% [x]", "q=1.csv", i, f'"{i}","a\n""b"') for i in range(20)] + [("B", "é 2.csv", 0, "")]
    out = tempfile.mkdtemp(prefix="sheet-files-")
    lines = spark.createDataFrame(rows, "source string, file_name string, row_idx int, value string").repartition(5)
    assert set(spark_rows(write_sheet_files(lines, out, escape='"'))) == {("A/B: 1% [x]", "q=1.csv", 20), ("B", "é 2.csv", 1)}
    back = spark.read.csv(out, multiLine=True, escape='"').where("source != 'B'")
    assert sorted(spark_rows(back)) == sorted((str(i), 'a\n"b', "A/B: 1% [x]", "q=1.csv") for i in range(20))


def test_statements_with_shifted_columns_and_odd_codes_are_recovered(spark):
    from spark_pnl.operators.clean import recover_statements

    months = [str(n) for n in range(1, 13)]
    cells = [
        [" ", None, None] + [None] * 12, [None, "AC-4001.0", " Product Sales"] + months, ["", None, " travel "] + months,
        [None, "x", "Rent"] + months, [None, None, "Total"] + months,
    ]
    rows = [("A", "Actual P&L 2024", 0, i + 90, c) for i, c in enumerate(cells)]
    rows += [("B", "Actual P&L 2024", 0, 0, ["4001", "Read as usual"] + months), ("C", "Actual P&L 2024", 0, 0, ["Nothing here"])]
    grid = spark.createDataFrame(rows, "source string, sheet string, sheet_idx int, row_idx int, cells array<string>")
    accounts = spark.createDataFrame(
        [("4001", "Revenue - Sales"), ("6005", "Opex - Travel"), ("6003", "Opex - Rent"), ("6004", "Other - Rent")], "account_code string, account_name string"
    )
    fact, errors = recover_statements(grid, accounts)
    found = {(r.source, r.row_idx, r.account, r.line_item, r.found_by) for r in fact.collect()}
    assert found == {("A", 91, "4001", " Product Sales", "code"), ("A", 92, "6005", " travel ", "label")}
    assert fact.count() == 24 and [r.source for r in errors.collect()] == ["C"]
