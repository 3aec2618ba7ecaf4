"""Layout discovery on the raw workbook grid.

The grid holds one row per sheet row: ``source, sheet, sheet_idx, row_idx,
cells array<string>, loaded_at``. Thousands of differently shaped sheets share
this one DataFrame; what is inferred about a sheet (its header row, data start,
width, column names) is data in a per-sheet table, never a per-sheet schema.

Per-sheet facts come from aggregations grouped by ``(source, sheet)`` (partial
aggregation, no raw-row shuffle) and are joined back to rows on that key.
Array work uses Spark's higher-order functions, which stay in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.periods import MONTH_ABBR
from ..functions.text import WS_CLASS, cell_text, is_account_code, is_number_text, strip_ws

SHEET = ["source", "sheet"]
MONTHS_UPPER = [m.upper() for m in MONTH_ABBR]

# Sheet names always skipped by the inspector, exactly as written.
SKIPPED_SHEETS = ["Actual_P_L_2021", "Actual P&L 2021"]
# Expected column tokens of tidy extract tables (lower-case substrings).
HEADER_TOKENS = [
    "account", "scenario", "amount", "month", "monthend", "monthenddate",
    "date", "year", "quarter", "department", "product", "entity",
]
STATEMENT_NAME = rf"(?i)^(actual|budget){WS_CLASS}+p&l{WS_CLASS}+([0-9]{{4}})\z"

HEADER_SEARCH_ROWS = 60
TOKEN_SEARCH_ROWS = 30
ACCOUNT_SEARCH_ROWS = 80
NUMERIC_SEARCH_ROWS = 60
BANNER_ROWS = 3
PREVIEW_CELLS = 15
TOP_CANDIDATES = 10


# --- versions and sheets ----------------------------------------------------


def latest_versions(grid: DataFrame) -> DataFrame:
    """Rows of each source's latest ``loaded_at``: a resent workbook replaces the
    earlier one, including sheets the new version no longer has.

    The per-source maximum is a small aggregate joined back with a semi join;
    adaptive execution broadcasts it once its real size is measured, so a hot
    source is never funnelled through one task.
    """
    latest = grid.groupBy("source").agg(F.max("loaded_at").alias("loaded_at"))
    return grid.join(latest, ["source", "loaded_at"], "left_semi")


def sheet_inventory(grid: DataFrame) -> DataFrame:
    """Every sheet of every workbook version with raw row and column counts."""
    inv = grid.groupBy("source", "loaded_at", "sheet").agg(
        F.min("sheet_idx").alias("sheet_idx"),
        (F.max("row_idx") + 1).cast("int").alias("n_rows"),
        F.max(F.size("cells")).cast("int").alias("n_cols"),
    )
    return inv.select("source", "loaded_at", "sheet", "sheet_idx", "n_rows", "n_cols").orderBy(
        "source", "loaded_at", "sheet_idx"
    )


def sheets(grid: DataFrame) -> DataFrame:
    """One row per sheet: position, width (largest cell count) and raw row count."""
    return grid.groupBy(*SHEET).agg(
        F.min("sheet_idx").alias("sheet_idx"),
        F.max(F.size("cells")).cast("int").alias("width"),
        (F.max("row_idx") + 1).cast("int").alias("n_rows"),
    )


def is_statement_name(sheet_col: Column | str = "sheet") -> Column:
    """The stripped name is Actual or Budget, white space, 'P&L', white space and
    exactly four digits, in any case and with nothing around it."""
    return strip_ws(sheet_col).rlike(STATEMENT_NAME)


def statement_name_parts(sheet_col: Column | str = "sheet") -> list[Column]:
    """Title-case scenario and integer year of a statement sheet name."""
    name = strip_ws(sheet_col)
    return [
        F.initcap(F.lower(F.regexp_extract(name, STATEMENT_NAME, 1))).alias("scenario"),
        F.regexp_extract(name, STATEMENT_NAME, 2).cast("int").alias("year"),
    ]


def match_statement_sheets(grid: DataFrame) -> DataFrame:
    """Statement sheets by name ('Actual P&L 2024', any case and inner white
    space) with their title-case scenario and year."""
    names = grid.where(is_statement_name()).select(*SHEET).distinct()
    return names.select(*SHEET, *statement_name_parts())


def require_statement_sheets(matched: DataFrame) -> DataFrame:
    """Fail when no sheet name matches the statement pattern."""
    if not matched.limit(1).collect():
        raise ValueError("no sheet name matches the statement pattern '<Actual|Budget> P&L <yyyy>'")
    return matched


def sheet_class(sheet_col: Column) -> Column:
    """'skipped' (exact names), 'statement' (name mentions actual or budget) or 'structured'."""
    n = F.lower(strip_ws(sheet_col))
    return (
        F.when(sheet_col.isin(SKIPPED_SHEETS), F.lit("skipped"))
        .when(n.contains("actual") | n.contains("budget"), F.lit("statement"))
        .otherwise(F.lit("structured"))
    )


def classify_sheets(grid: DataFrame) -> DataFrame:
    """Label each sheet skipped, statement or structured from its name."""
    return grid.select(*SHEET).distinct().select(*SHEET, sheet_class(F.col("sheet")).alias("sheet_class"))


# --- header rows --------------------------------------------------------------


# Cells of a row joined into one string with a separator no cell contains, so
# per-cell tests become anchored regular expressions over one value (native
# code) instead of lambdas over the array (interpreted).
_SEP = "\u0000"
_CELL_START = r"(?:^|\x{0})"
_CELL_END = r"(?=\x{0}|\z)"


def joined_cells(cells: Column) -> Column:
    """The row's cells joined by a separator (NULL cells hold nothing)."""
    return F.concat_ws(_SEP, cells)


def _whole_cell(body: str) -> str:
    """Regex matching one whole cell, surrounding white space allowed."""
    return f"{_CELL_START}{WS_CLASS}*(?:{body}){WS_CLASS}*{_CELL_END}"


_LINE_ITEM = " *".join("LINEITEM") + " *(?:S *)?"


def header_score(cells: Column) -> Column:
    """Header likeness of a row: 4 for ACCOUNT, 4 for LINE ITEM(S) (spaces
    ignored), 1 per month name, 2 for TOTAL, each on stripped, upper-cased
    cells; a full statement header scores 22."""
    up = F.upper(joined_cells(cells))
    account = up.rlike(_whole_cell("ACCOUNT"))
    line = up.rlike(_whole_cell(_LINE_ITEM))
    months = F.regexp_count(up, F.lit(_whole_cell("|".join(MONTHS_UPPER))))
    total = up.rlike(_whole_cell("TOTAL"))
    return (
        F.when(account, 4).otherwise(0) + F.when(line, 4).otherwise(0) + months + F.when(total, 2).otherwise(0)
    ).cast("int")


def score_header_rows(grid: DataFrame) -> DataFrame:
    """Rows among each sheet's first 60 with a positive header score."""
    scored = grid.where(F.col("row_idx") < HEADER_SEARCH_ROWS).select(
        *SHEET, "row_idx", header_score(F.col("cells")).alias("score")
    )
    return scored.where(F.col("score") > 0)


def _preview(cells: Column) -> Column:
    return F.transform(F.slice(cells, 1, PREVIEW_CELLS), lambda x: cell_text(x))


def detect_header_row(grid: DataFrame, min_score: int = 1) -> DataFrame:
    """Each sheet's best header row (highest score, then earliest) with the top
    ten candidates for review; NULL and an empty list when none reaches ``min_score``.

    One aggregation over the grid gives every sheet its row, candidates or not;
    candidates come only from the first 60 rows, so each sheet's list is bounded.
    """
    score = header_score(F.col("cells"))
    is_cand = (F.col("row_idx") < HEADER_SEARCH_ROWS) & (score > 0) & (score >= min_score)
    cand = F.when(
        is_cand,
        F.struct((-score).alias("neg"), F.col("row_idx"), score.alias("score"), _preview(F.col("cells")).alias("preview")),
    )
    ranked = grid.groupBy(*SHEET).agg(F.sort_array(F.collect_list(cand)).alias("c"))
    return ranked.select(
        *SHEET,
        F.get(F.col("c"), 0)["row_idx"].alias("header_row"),
        F.get(F.col("c"), 0)["score"].alias("header_score"),
        F.transform(
            F.slice("c", 1, TOP_CANDIDATES),
            lambda x: F.struct(x["row_idx"].alias("row_idx"), x["score"].alias("score"), x["preview"].alias("preview")),
        ).alias("candidates"),
    )


def token_hits(cells: Column) -> Column:
    """Number of expected column tokens found as substrings of a row's cells
    (a token never spans two cells: the separator is in no token)."""
    low = F.lower(joined_cells(cells))
    hits = None
    for t in HEADER_TOKENS:
        h = F.when(F.instr(low, t) > 0, 1).otherwise(0)
        hits = h if hits is None else hits + h
    return hits


def detect_header_by_tokens(grid: DataFrame) -> DataFrame:
    """Header row of tidy tables: the first of 30 rows with at least 2 token hits, else 0."""
    hits = F.when((F.col("row_idx") < TOKEN_SEARCH_ROWS) & (token_hits(F.col("cells")) >= 2), F.col("row_idx"))
    return grid.groupBy(*SHEET).agg(F.coalesce(F.min(hits), F.lit(0)).cast("int").alias("header_row"))


# --- data start and banners ---------------------------------------------------


def first_cell() -> Column:
    return F.get(F.col("cells"), 0)


def first_account_row(grid: DataFrame) -> DataFrame:
    """First of each sheet's first 80 rows whose first cell is an account code, else NULL."""
    hit = F.when((F.col("row_idx") < ACCOUNT_SEARCH_ROWS) & is_account_code(first_cell()), F.col("row_idx"))
    return grid.groupBy(*SHEET).agg(F.min(hit).cast("int").alias("first_account_row"))


def first_numeric_row(grid: DataFrame) -> DataFrame:
    """First of each sheet's first 60 rows whose first cell is any finite number."""
    hit = F.when((F.col("row_idx") < NUMERIC_SEARCH_ROWS) & is_number_text(first_cell()), F.col("row_idx"))
    agg = grid.groupBy(*SHEET).agg(F.min(hit).cast("int").alias("row_index"))
    return agg.withColumn("row_number", (F.col("row_index") + 1).cast("int"))


def banner_lines(grid: DataFrame) -> DataFrame:
    """The non-blank stripped first cells of each sheet's first three rows, in row order."""
    text = strip_ws(first_cell())
    top = grid.where(F.col("row_idx") < BANNER_ROWS).select(*SHEET, "row_idx", text.alias("t"))
    lines = top.groupBy(*SHEET).agg(
        F.sort_array(F.collect_list(F.when(F.col("t") != "", F.struct("row_idx", "t")))).alias("l")
    )
    all_sheets = grid.select(*SHEET).distinct()
    out = all_sheets.join(lines, SHEET, "left")
    return out.select(
        *SHEET, F.coalesce(F.transform("l", lambda x: x["t"]), F.array().cast("array<string>")).alias("lines")
    )


# --- header promotion ---------------------------------------------------------


def _header_sheet_cells(grid: DataFrame, headers: DataFrame) -> DataFrame:
    """Long cells of sheets with a detected header: one row per cell with its
    position, the sheet's header row and whether its row is kept (below the
    header, with at least one non-NULL cell). The per-sheet header table is
    small; it meets the rows in one join."""
    h = headers.where(F.col("header_row").isNotNull()).select(*SHEET, "header_row")
    rows = grid.join(h, SHEET).select(
        *SHEET,
        "row_idx",
        "header_row",
        ((F.col("row_idx") > F.col("header_row")) & (F.size(F.array_compact("cells")) > 0)).alias("kept"),
        "cells",
    )
    return rows.select(
        *SHEET, "row_idx", "header_row", "kept", F.posexplode("cells").alias("col_idx", "value")
    ).withColumn("col_idx", F.col("col_idx").cast("int"))


def _column_facts(cells: DataFrame) -> DataFrame:
    """Per column of a header sheet: blank (every cell NULL or white space, header
    and banner rows included) and its name (the stripped header cell)."""
    blank = F.coalesce(strip_ws("value") == "", F.lit(True))
    return cells.groupBy(*SHEET, "col_idx").agg(
        F.bool_and(blank).alias("blank"),
        F.max(F.when(F.col("row_idx") == F.col("header_row"), cell_text("value"))).alias("column_name"),
    )


def blank_columns(grid: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Columns wholly NULL or white space (a mix of both is blank too), by position
    over all rows of sheets with a detected header, named Column1, Column2, ..."""
    headers = headers if headers is not None else detect_header_row(grid)
    facts = _column_facts(_header_sheet_cells(grid, headers))
    return facts.where("blank").select(
        *SHEET,
        "col_idx",
        F.concat(F.lit("Column"), (F.col("col_idx") + 1).cast("string")).alias("column_name"),
    )


def header_columns(grid: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Kept columns of sheets with a header: (col_idx, stripped header name), blank
    columns removed. Names may repeat or be empty; col_idx identifies a column."""
    headers = headers if headers is not None else detect_header_row(grid)
    facts = _column_facts(_header_sheet_cells(grid, headers))
    return facts.where(~F.col("blank")).select(*SHEET, "col_idx", F.coalesce("column_name", F.lit("")).alias("column_name"))


def promote_header(grid: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Long table of promoted sheets: rows below the header with at least one
    non-NULL cell, blank columns dropped, one row per kept row and column."""
    headers = headers if headers is not None else detect_header_row(grid)
    cells = _header_sheet_cells(grid, headers)
    cols = _column_facts(cells).where(~F.col("blank")).select(
        *SHEET, "col_idx", F.coalesce("column_name", F.lit("")).alias("column_name")
    )
    return cells.where("kept").join(cols, SHEET + ["col_idx"]).select(
        *SHEET, "row_idx", "col_idx", "column_name", "value"
    )


def detect_column_roles(grid: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Per promoted sheet: all kept names, month names (JAN..DEC as written, in
    order), and the first account and line-item columns."""
    cols = header_columns(grid, headers)
    per = cols.groupBy(*SHEET).agg(F.sort_array(F.collect_list(F.struct("col_idx", "column_name"))).alias("c"))
    names = F.transform("c", lambda x: x["column_name"])
    acct = F.filter(names, lambda n: F.lower(strip_ws(n)) == "account")
    line = F.filter(
        names, lambda n: F.replace(F.lower(strip_ws(n)), F.lit(" "), F.lit("")).isin("lineitem", "lineitems")
    )
    return per.select(
        *SHEET,
        names.alias("columns"),
        F.filter(names, lambda n: F.upper(strip_ws(n)).isin(MONTHS_UPPER)).alias("month_columns"),
        F.get(acct, 0).alias("account_column"),
        F.get(line, 0).alias("line_column"),
    )


def profile_columns(grid: DataFrame, approximate: bool = False, headers: DataFrame | None = None) -> DataFrame:
    """Per promoted column: NULL fraction, distinct count of raw non-NULL values
    (exact, or HyperLogLog++ when ``approximate``), and the first three distinct
    stripped non-empty values in row order.

    The examples use a row_number filter, which Spark applies as a per-partition
    group limit before the shuffle, so a wide column never collects its values.
    """
    cells = promote_header(grid, headers)
    key = SHEET + ["col_idx"]
    distinct = (
        F.approx_count_distinct("value", 0.01) if approximate else F.count_distinct("value")
    ).cast("bigint")
    stats = cells.groupBy(*key).agg(
        F.first("column_name").alias("column_name"),
        (F.count_if(F.col("value").isNull()) / F.count(F.lit(1))).cast("double").alias("null_fraction"),
        distinct.alias("distinct_count"),
    )
    ex = cells.select(*key, "row_idx", strip_ws("value").alias("v")).where(F.col("v") != "")
    first_seen = ex.groupBy(*key, "v").agg(F.min("row_idx").alias("r"))
    w = Window.partitionBy(*key).orderBy("r", "v")
    top3 = first_seen.withColumn("n", F.row_number().over(w)).where(F.col("n") <= 3)
    examples = top3.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("r", "v"))).alias("e"))
    out = stats.join(examples, key, "left")
    return out.select(
        *key, "column_name", "null_fraction", "distinct_count",
        F.coalesce(F.transform("e", lambda x: x["v"]), F.array().cast("array<string>")).alias("examples"),
    )


# --- statement column names by width -----------------------------------------


def positional_names(width: Column) -> Column:
    """Account, Line Item, then Jan..Dec (+ Total at width 15), or Col3..ColN."""
    months = F.array(*[F.lit(m) for m in MONTH_ABBR])
    base = F.array(F.lit("Account"), F.lit("Line Item"))
    other = F.transform(F.sequence(F.lit(3), F.greatest(width, F.lit(3))), lambda i: F.concat(F.lit("Col"), i.cast("string")))
    return (
        F.when(width == 15, F.concat(base, months, F.array(F.lit("Total"))))
        .when(width == 14, F.concat(base, months))
        .otherwise(F.concat(base, F.when(width >= 3, other).otherwise(F.array().cast("array<string>"))))
    )


def infer_positional_columns(grid: DataFrame) -> DataFrame:
    """Column names of statement sheets from their width (15, 14 or other)."""
    w = grid.where(is_statement_name()).groupBy(*SHEET).agg(F.max(F.size("cells")).cast("int").alias("width"))
    width = F.col("width")
    return w.select(
        *SHEET,
        width.alias("width"),
        positional_names(width).alias("column_names"),
        width.isin(14, 15).alias("has_months"),
        (width == 15).alias("has_total"),
    )


def preview_rows(grid: DataFrame, n_rows: int = 35) -> DataFrame:
    """The first ``n_rows`` raw rows of every statement-class sheet, as stored."""
    st = classify_sheets(grid).where(F.col("sheet_class") == "statement").select(*SHEET)
    return grid.where(F.col("row_idx") < n_rows).join(st, SHEET, "left_semi").select(*SHEET, "row_idx", "cells")


def workbook_inspection(grid: DataFrame) -> DataFrame:
    """Per sheet: class, banner lines, first numeric row and token header row."""
    s = sheets(grid).select(*SHEET, "sheet_idx")
    out = (
        s.join(banner_lines(grid), SHEET, "left")
        .join(first_numeric_row(grid), SHEET, "left")
        .join(detect_header_by_tokens(grid), SHEET, "left")
    )
    return out.select(
        *SHEET,
        "sheet_idx",
        sheet_class(F.col("sheet")).alias("sheet_class"),
        F.col("lines").alias("banner_lines"),
        F.col("row_index").alias("first_numeric_row"),
        F.col("row_number").alias("first_numeric_row_1"),
        F.col("header_row").alias("token_header_row"),
    )


# DuckDB statements over a view ``sheet_cells``, stating the same results.
LATEST_GRID_SQL = """
g AS (
  SELECT * FROM sheet_cells s
  WHERE loaded_at = (SELECT max(loaded_at) FROM sheet_cells t WHERE t.source = s.source)
)
"""
# White space as stripped from cells, in DuckDB's regular-expression dialect.
SQL_WS = r"[\s\x{0B}\pZ\x{1C}-\x{1F}\x{85}]"


def sql_strip(x: str) -> str:
    """DuckDB expression stripping white space at both ends of ``x``."""
    return f"regexp_replace({x}, '^{SQL_WS}+|{SQL_WS}+$', '', 'g')"


SHEET_INVENTORY_SQL = """
SELECT source, loaded_at, sheet, CAST(min(sheet_idx) AS INTEGER) AS sheet_idx,
  CAST(max(row_idx) + 1 AS INTEGER) AS n_rows, CAST(max(len(cells)) AS INTEGER) AS n_cols
FROM sheet_cells GROUP BY source, loaded_at, sheet
ORDER BY source, loaded_at, sheet_idx
"""

MATCH_STATEMENT_SHEETS_SQL = "WITH " + LATEST_GRID_SQL + f""",
n AS (SELECT DISTINCT source, sheet, {sql_strip('sheet')} AS s FROM g)
SELECT source, sheet,
  upper(substr(regexp_extract(s, '(?i)^(actual|budget)', 1), 1, 1))
    || lower(substr(regexp_extract(s, '(?i)^(actual|budget)', 1), 2)) AS scenario,
  CAST(regexp_extract(s, '([0-9]{{4}})$', 1) AS INTEGER) AS year
FROM n WHERE regexp_full_match(s, '(?i)(actual|budget){SQL_WS}+p&l{SQL_WS}+[0-9]{{4}}')
"""

CLASSIFY_SHEETS_SQL = "WITH " + LATEST_GRID_SQL + f"""
SELECT DISTINCT source, sheet,
  CASE WHEN sheet IN ('Actual_P_L_2021', 'Actual P&L 2021') THEN 'skipped'
       WHEN contains(lower({sql_strip('sheet')}), 'actual') OR contains(lower({sql_strip('sheet')}), 'budget')
         THEN 'statement'
       ELSE 'structured' END AS sheet_class
FROM g
"""

FIRST_ACCOUNT_ROW_SQL = "WITH " + LATEST_GRID_SQL + f"""
SELECT source, sheet,
  CAST(min(row_idx) FILTER (WHERE row_idx < 80 AND regexp_full_match({sql_strip('cells[1]')}, '[0-9]{{3,6}}')) AS INTEGER)
    AS first_account_row
FROM g GROUP BY source, sheet
"""

FIRST_NUMERIC_ROW_SQL = "WITH " + LATEST_GRID_SQL + f""",
f AS (
  SELECT source, sheet, min(row_idx) FILTER (WHERE row_idx < 60 AND regexp_full_match({sql_strip('cells[1]')},
    '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')) AS r
  FROM g GROUP BY source, sheet
)
SELECT source, sheet, CAST(r AS INTEGER) AS row_index, CAST(r + 1 AS INTEGER) AS row_number FROM f
"""

BANNER_LINES_SQL = "WITH " + LATEST_GRID_SQL + f""",
t AS (SELECT source, sheet, row_idx, {sql_strip('cells[1]')} AS line FROM g)
SELECT source, sheet,
  coalesce(list(line ORDER BY row_idx) FILTER (WHERE row_idx < 3 AND line <> ''), []) AS lines
FROM t GROUP BY source, sheet
"""

_CELL_X = "coalesce(x, '')"
_UPPER_CELLS = f"list_transform(cells, lambda x: upper({sql_strip(_CELL_X)}))"

SCORE_HEADER_ROWS_SQL = "WITH " + LATEST_GRID_SQL + f""",
u AS (SELECT source, sheet, row_idx, {_UPPER_CELLS} AS c FROM g WHERE row_idx < 60),
s AS (
  SELECT source, sheet, row_idx, CAST(
    CASE WHEN list_contains(c, 'ACCOUNT') THEN 4 ELSE 0 END
    + CASE WHEN len(list_filter(c, lambda x: replace(x, ' ', '') IN ('LINEITEM', 'LINEITEMS'))) > 0 THEN 4 ELSE 0 END
    + len(list_filter(c, lambda x: x IN ('JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC')))
    + CASE WHEN list_contains(c, 'TOTAL') THEN 2 ELSE 0 END AS INTEGER) AS score
  FROM u
)
SELECT * FROM s WHERE score > 0
"""

DETECT_HEADER_BY_TOKENS_SQL = "WITH " + LATEST_GRID_SQL + """,
h AS (
  SELECT source, sheet, row_idx,
    len(list_filter(['account','scenario','amount','month','monthend','monthenddate','date','year','quarter',
                     'department','product','entity'],
        lambda t: len(list_filter(cells, lambda c: coalesce(contains(lower(c), t), false))) > 0)) AS hits
  FROM g
)
SELECT source, sheet, CAST(coalesce(min(row_idx) FILTER (WHERE row_idx < 30 AND hits >= 2), 0) AS INTEGER) AS header_row
FROM h GROUP BY source, sheet
"""


def workbook_audit(grid: DataFrame) -> DataFrame:
    """One nested audit record per sheet: raw shape, detected header with its
    candidates, extracted shape and columns, month columns, removed blank
    columns, row-type counts of the promoted table and a per-column profile.

    Every part is a per-sheet aggregate; they meet in left joins on the sheet
    key, so sheets without a header keep empty derived fields.
    """
    from .clean import is_section_label, is_subtotal_label

    headers = detect_header_row(grid)
    raw = sheets(grid)
    cells = promote_header(grid, headers)
    extracted = cells.groupBy(*SHEET).agg(
        F.count_distinct("row_idx").cast("int").alias("x_rows"),
        F.count_distinct("col_idx").cast("int").alias("x_cols"),
    )
    roles = detect_column_roles(grid, headers)
    blanks = blank_columns(grid, headers).groupBy(*SHEET).agg(
        F.sort_array(F.collect_list(F.struct("col_idx", "column_name"))).alias("b")
    )
    # Row types need both an account and a line-item column in the promoted table.
    cols = header_columns(grid, headers).join(roles.select(*SHEET, "account_column", "line_column"), SHEET)
    first_idx = cols.groupBy(*SHEET).agg(
        F.min(F.when(F.col("column_name") == F.col("account_column"), F.col("col_idx"))).alias("a_idx"),
        F.min(F.when(F.col("column_name") == F.col("line_column"), F.col("col_idx"))).alias("l_idx"),
    ).where(F.col("a_idx").isNotNull() & F.col("l_idx").isNotNull())
    per_row = cells.join(first_idx, SHEET).groupBy(*SHEET, "row_idx").agg(
        F.max(F.when(F.col("col_idx") == F.col("a_idx"), F.col("value"))).alias("acct"),
        F.max(F.when(F.col("col_idx") == F.col("l_idx"), F.col("value"))).alias("label"),
    )
    label = cell_text(F.col("label"))
    is_acct = is_account_code(F.col("acct"))
    types = per_row.groupBy(*SHEET).agg(
        F.map_from_arrays(
            F.array(*[F.lit(k) for k in ["rows_total", "rows_account", "rows_section", "rows_subtotal", "rows_other_nonaccount"]]),
            F.array(
                F.count(F.lit(1)),
                F.count_if(is_acct),
                F.count_if(~is_acct & is_section_label(label)),
                F.count_if(~is_acct & is_subtotal_label(label)),
                F.count_if(~is_acct),
            ),
        ).alias("pnl_row_type_counts")
    )
    prof = profile_columns(grid, headers=headers).groupBy(*SHEET).agg(
        F.sort_array(
            F.collect_list(F.struct("col_idx", "column_name", "null_fraction", "distinct_count", "examples"))
        ).alias("profile")
    )
    out = (
        raw.join(headers, SHEET, "left")
        .join(extracted, SHEET, "left")
        .join(roles, SHEET, "left")
        .join(blanks, SHEET, "left")
        .join(types, SHEET, "left")
        .join(prof, SHEET, "left")
    )
    return out.select(
        *SHEET,
        "sheet_idx",
        F.struct(F.col("n_rows").alias("rows"), F.col("width").alias("cols")).alias("raw_shape"),
        F.col("header_row").alias("detected_header_row"),
        F.struct("header_score", "candidates").alias("header_debug"),
        F.when(
            F.col("header_row").isNotNull(),
            F.struct(F.coalesce("x_rows", F.lit(0)).alias("rows"), F.coalesce("x_cols", F.lit(0)).alias("cols")),
        ).alias("extracted_shape"),
        "columns",
        "month_columns",
        F.transform("b", lambda x: x["column_name"]).alias("blank_columns_removed"),
        "pnl_row_type_counts",
        "profile",
    )


def preview_window(grid: DataFrame, starts: DataFrame, n_rows: int = 5, n_cols: int = 8) -> DataFrame:
    """``n_rows`` rows from each sheet's ``start_row`` (a per-sheet table), first
    ``n_cols`` cells of each, with the offset of the row inside the window.
    Per sheet, never a global limit: every sheet with a start contributes."""
    s = starts.where(F.col("start_row").isNotNull()).select(*SHEET, "start_row")
    rows = grid.join(s, SHEET).where(
        (F.col("row_idx") >= F.col("start_row")) & (F.col("row_idx") < F.col("start_row") + n_rows)
    )
    return rows.select(
        *SHEET, "row_idx", (F.col("row_idx") - F.col("start_row")).cast("int").alias("offset"),
        F.slice("cells", 1, n_cols).alias("cells"),
    )


def preview_data_start(grid: DataFrame, n_rows: int = 5, n_cols: int = 8) -> DataFrame:
    """A 5 x 8 window of cells from each sheet's first account row."""
    starts = first_account_row(grid).withColumnRenamed("first_account_row", "start_row")
    return preview_window(grid, starts, n_rows, n_cols)


def preview_under_header(grid: DataFrame, n_rows: int = 5, n_cols: int = 8) -> DataFrame:
    """The rows right under each tidy table's token-detected header row."""
    starts = detect_header_by_tokens(grid).select(*SHEET, (F.col("header_row") + 1).alias("start_row"))
    return preview_window(grid, starts, n_rows, n_cols)
