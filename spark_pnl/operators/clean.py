"""Cleaning untidy statement sheets into wide rows and a long fact.

A statement sheet is located by name (scenario and year), its data start is
the first account-code row, and its columns are named by width. All of this
is per-sheet data joined to the rows on ``(source, sheet)``; amounts are parsed
with native expressions, never a Python UDF, and lost cells stay NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.periods import MONTH_ABBR, quarter_label
from ..functions.text import cell_text, is_account_code, parse_amount, strip_ws
from .layout import (
    ACCOUNT_SEARCH_ROWS,
    LATEST_GRID_SQL,
    SHEET,
    SQL_WS,
    detect_header_by_tokens,
    is_statement_name,
    sql_strip,
    statement_name_parts,
)

AMOUNT_COLS = [m.lower() for m in MONTH_ABBR] + ["total"]
WIDE_COLUMNS = (
    SHEET + ["row_idx", "account", "line_item"] + AMOUNT_COLS + ["is_account_row", "scenario", "year"]
)


def statement_sheet_info(grid: DataFrame) -> DataFrame:
    """Per statement sheet: scenario, year, position, width, raw rows and data
    start, all from ONE aggregation over the rows of statement-named sheets."""
    hit = F.when(
        (F.col("row_idx") < ACCOUNT_SEARCH_ROWS) & is_account_code(F.get(F.col("cells"), 0)), F.col("row_idx")
    )
    facts = grid.where(is_statement_name()).groupBy(*SHEET).agg(
        F.min("sheet_idx").alias("sheet_idx"),
        F.max(F.size("cells")).cast("int").alias("width"),
        (F.max("row_idx") + 1).cast("int").alias("n_rows"),
        F.min(hit).cast("int").alias("first_account_row"),
    )
    return facts.select(*SHEET, *statement_name_parts(), "sheet_idx", "width", "n_rows", "first_account_row")


def flag_account_rows(grid: DataFrame) -> DataFrame:
    """Every row of statement sheets with its stripped account cell and whether it
    carries an account code (3 to 6 ASCII digits)."""
    rows = grid.where(is_statement_name())
    acct = cell_text(F.get(F.col("cells"), 0))
    return rows.select(*SHEET, "row_idx", acct.alias("account"), is_account_code(acct).alias("is_account_row"))


def _data_rows(grid: DataFrame) -> DataFrame:
    """Rows from the data start of statement sheets of width 14 or 15."""
    info = statement_sheet_info(grid).where(
        F.col("width").isin(14, 15) & F.col("first_account_row").isNotNull()
    )
    return grid.join(info.select(*SHEET, "scenario", "year", "width", "first_account_row"), SHEET).where(
        F.col("row_idx") >= F.col("first_account_row")
    )


def clean_amounts(grid: DataFrame) -> DataFrame:
    """Each month and Total cell from the data start on, raw and parsed."""
    rows = _data_rows(grid)
    names = [*MONTH_ABBR, "Total"]
    pairs = F.inline(
        F.array(*[F.struct(F.lit(n).alias("column"), F.get(F.col("cells"), i + 2).alias("raw")) for i, n in enumerate(names)])
    )
    long = rows.select(*SHEET, "row_idx", "width", pairs)
    long = long.where((F.col("column") != "Total") | (F.col("width") == 15))
    return long.select(*SHEET, "row_idx", "column", "raw", parse_amount(F.col("raw")).alias("amount"))


def clean_statements(grid: DataFrame) -> DataFrame:
    """Each statement's cleaned wide rows: from the data start, non-empty rows,
    amounts parsed, account flagged, scenario and year added; labels keep their
    indentation. Sheets without an account row give no rows (see
    :func:`statement_errors`)."""
    rows = _data_rows(grid).where((F.size(F.array_compact("cells")) > 0))
    acct = cell_text(F.get(F.col("cells"), 0))
    amounts = [parse_amount(F.get(F.col("cells"), i + 2)).alias(c) for i, c in enumerate(AMOUNT_COLS[:12])]
    total = F.when(F.col("width") == 15, parse_amount(F.get(F.col("cells"), 14))).alias("total")
    return rows.select(
        *SHEET,
        "row_idx",
        acct.alias("account"),
        F.get(F.col("cells"), 1).alias("line_item"),
        *amounts,
        total,
        is_account_code(acct).alias("is_account_row"),
        "scenario",
        "year",
    )


def statement_errors(grid: DataFrame) -> DataFrame:
    """Error notes for statement sheets that cannot be cleaned."""
    info = statement_sheet_info(grid)
    return info.where(F.col("first_account_row").isNull()).select(*SHEET, F.lit("no account row").alias("error"))


def non_account_rows(wide: DataFrame) -> DataFrame:
    """Section, subtotal, heading and label-only rows of the cleaned statements."""
    return wide.where(~F.col("is_account_row"))


def _label() -> Column:
    return cell_text(F.col("line_item"))


def is_section_label(label: Column) -> Column:
    """At least one letter and no lower-case letter ('REVENUE', 'EBITDA')."""
    return label.rlike(r"\p{L}") & ~label.rlike(r"\p{Ll}")


def is_subtotal_label(label: Column) -> Column:
    """Starts with 'Total' or mentions Gross Profit, EBITDA or Net Income, any case."""
    low = F.lower(label)
    return low.startswith("total") | low.contains("gross profit") | low.contains("ebitda") | low.contains("net income")


def count_row_types(wide: DataFrame) -> DataFrame:
    """Overlapping row-class counts per cleaned statement ('EBITDA' is both a
    section and a subtotal; every non-account row is 'other')."""
    label = _label()
    non = ~F.col("is_account_row")
    return wide.groupBy(*SHEET).agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(F.col("is_account_row")).alias("rows_account"),
        F.count_if(non & is_section_label(label)).alias("rows_section"),
        F.count_if(non & is_subtotal_label(label)).alias("rows_subtotal"),
        F.count_if(non).alias("rows_other_nonaccount"),
    )


def statements_to_fact(wide: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One long fact row per account row and month (Total and non-account rows
    never appear); NULL amounts are kept, never imputed. ``extra`` columns come along."""
    acct = wide.where(F.col("is_account_row"))
    months = F.inline(
        F.array(
            *[
                F.struct(F.lit(m).alias("month"), F.lit(i).alias("month_number"), F.col(m.lower()).alias("amount"))
                for i, m in enumerate(MONTH_ABBR, 1)
            ]
        )
    )
    long = acct.select(*SHEET, "row_idx", "scenario", "year", "account", "line_item", *extra, months)
    start = F.make_date(F.col("year"), F.col("month_number"), F.lit(1))
    return long.select(
        *SHEET, "row_idx", "scenario", "year", "account", "line_item", "month",
        F.col("month_number").cast("int").alias("month_number"),
        "amount",
        start.alias("month_start_date"),
        F.last_day(start).alias("month_end_date"),
        quarter_label(start).alias("quarter"),
        F.date_format(start, "yyyy-MM").alias("year_month"),
        *extra,
    )


def recover_statements(grid: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The long fact of statements that the standard reading gives up on, and the sheets
    that still give no rows, with an error note.

    Blank columns at the left edge are skipped and all rows are read. An account is
    found by its code, also behind letters or before '.0', or else by its label, if just
    one account has it; ``found_by`` tells which.
    """
    info = statement_sheet_info(grid).where(~(F.col("width").isin(14, 15) & F.col("first_account_row").isNotNull()))
    filled = F.array_position(F.transform("cells", lambda c: cell_text(c) != ""), F.lit(True))
    rows = grid.join(info.select(*SHEET, "scenario", "year", "width"), SHEET).withColumn("_first", F.nullif(filled, F.lit(0)))
    edges = rows.groupBy(*SHEET).agg(F.min("_first").cast("int").alias("_edge"))
    rows = rows.join(edges, SHEET).where((F.col("width") - F.col("_edge") + 1).isin(14, 15))
    cell = lambda i: F.get("cells", F.col("_edge") - 1 + i)
    rows = rows.select(
        *SHEET, "row_idx", "scenario", "year", cell(1).alias("line_item"),
        F.nullif(F.regexp_extract(cell_text(cell(0)), r"^[A-Za-z-]*([0-9]{3,6})(?:\.0)?\z", 1), F.lit("")).alias("_code"),
        F.lower(cell_text(cell(1))).alias("_label"), *[parse_amount(cell(i + 2)).alias(c) for i, c in enumerate(AMOUNT_COLS[:12])],
    )
    names = accounts.where(F.contains("account_name", F.lit(" - "))).select(
        F.lower(F.regexp_extract("account_name", r"(?s)^.*? - (.*)$", 1)).alias("_label"), "account_code"
    ).groupBy("_label").agg(F.min("account_code").alias("_named"), F.count(F.lit(1)).alias("_n")).where("_n = 1")
    found = rows.join(names, "_label", "left").withColumns({
        "account": F.coalesce("_code", "_named"), "found_by": F.when(F.col("_code").isNotNull(), "code").otherwise("label"),
    }).where("account IS NOT NULL").withColumn("is_account_row", F.lit(True))
    errors = info.join(found.select(*SHEET).distinct(), SHEET, "left_anti").select(*SHEET, F.lit("no account found").alias("error"))
    return statements_to_fact(found, ("found_by",)), errors


def structure_summary(grid: DataFrame, wide: DataFrame) -> DataFrame:
    """One row per statement sheet: data start, shape, row counts, month columns,
    total flag and the first five account codes and labels; sorted by sheet."""
    info = statement_sheet_info(grid)
    counts = wide.groupBy(*SHEET).agg(
        F.count(F.lit(1)).cast("int").alias("rows_after_start"),
        F.count_if(F.col("is_account_row")).cast("int").alias("account_rows"),
        F.count_if(~F.col("is_account_row")).cast("int").alias("non_account_rows"),
    )
    w = Window.partitionBy(*SHEET).orderBy("row_idx")
    first5 = (
        wide.where(F.col("is_account_row"))
        .select(*SHEET, "row_idx", "account", "line_item", F.row_number().over(w).alias("n"))
        .where(F.col("n") <= 5)
        .groupBy(*SHEET)
        .agg(F.sort_array(F.collect_list(F.struct("row_idx", "account", "line_item"))).alias("s"))
    )
    width = F.col("width")
    months = F.when(width.isin(14, 15), F.array(*[F.lit(m) for m in MONTH_ABBR])).otherwise(F.array().cast("array<string>"))
    out = info.join(counts, SHEET, "left").join(first5, SHEET, "left")
    zero = F.lit(0).cast("int")
    empty = F.array().cast("array<string>")
    return out.select(
        *SHEET,
        F.col("first_account_row").alias("first_data_row_index"),
        width.alias("ncols"),
        F.col("n_rows").alias("nrows_raw"),
        F.coalesce("rows_after_start", zero).alias("rows_after_start"),
        F.coalesce("account_rows", zero).alias("account_rows"),
        F.coalesce("non_account_rows", zero).alias("non_account_rows"),
        months.alias("detected_month_cols"),
        (width == 15).alias("has_total"),
        F.coalesce(F.transform("s", lambda x: x["account"]), empty).alias("sample_accounts"),
        F.coalesce(F.transform("s", lambda x: x["line_item"]), empty).alias("sample_lines"),
        F.when(F.col("first_account_row").isNull(), F.lit("no account row")).alias("error"),
    ).orderBy("sheet", "source")


def derive_account_dim(fact: DataFrame) -> DataFrame:
    """Account dimension from the statements: the label most used in the latest
    year an account appears (ties to the smallest text), and a sort order by the
    numeric code. Windows run on per-account aggregates only."""
    labels = fact.select("account", "year", strip_ws("line_item").alias("label"))
    per = labels.groupBy("account", "year", "label").agg(F.count(F.lit(1)).alias("n"))
    latest = labels.groupBy("account").agg(F.max("year").alias("year"))
    cand = per.join(latest, ["account", "year"])
    w = Window.partitionBy("account").orderBy(F.col("n").desc(), F.col("label").asc_nulls_last())
    best = cand.withColumn("rk", F.row_number().over(w)).where(F.col("rk") == 1)
    order = Window.orderBy(F.col("account").cast("decimal(38,0)"), "account")
    return best.select(
        "account", F.col("label").alias("line_item"), F.row_number().over(order).cast("int").alias("sort_order")
    )


def statement_tie_out(wide: DataFrame, widths: DataFrame) -> DataFrame:
    """Printed subtotals against the sum of the account cells they cover.

    'Total ...' rows cover the account rows since the previous label-only
    heading; Gross Profit, EBITDA and Net Income cover every account row above.
    Running sums over each sheet's rows (a sheet is a few dozen rows) give both.
    ``widths`` holds each sheet's width: the Total column exists only at 15.
    """
    label = _label()
    amounts_null = F.lit(True)
    for c in AMOUNT_COLS:
        amounts_null = amounts_null & F.col(c).isNull()
    acct = F.col("is_account_row")
    rows = wide.select(
        "*",
        label.alias("_label"),
        ((~acct) & (label != "") & amounts_null).cast("int").alias("_heading"),
    )
    w_sheet = Window.partitionBy(*SHEET).orderBy("row_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_sec", F.sum("_heading").over(w_sheet))
    w_sec = Window.partitionBy(*SHEET, "_sec").orderBy("row_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = []
    for c in AMOUNT_COLS:
        v = F.when(acct, F.col(c))
        lost = F.when(acct & F.col(c).isNull(), 1).otherwise(0)
        sums += [
            F.sum(v).over(w_sec).alias(f"_sec_sum_{c}"),
            F.sum(lost).over(w_sec).alias(f"_sec_lost_{c}"),
            F.sum(v).over(w_sheet).alias(f"_all_sum_{c}"),
            F.sum(lost).over(w_sheet).alias(f"_all_lost_{c}"),
        ]
    low = F.lower(F.col("_label"))
    is_total = (~acct) & low.startswith("total")
    is_calc = (~acct) & low.isin("gross profit", "ebitda", "net income")
    r = rows.select("*", *sums).where(is_total | is_calc).withColumn("_calc", is_calc)
    items = []
    for c, name in zip(AMOUNT_COLS, [*MONTH_ABBR, "Total"]):
        computed = F.when(F.col("_calc"), F.col(f"_all_sum_{c}")).otherwise(F.col(f"_sec_sum_{c}"))
        lost = F.when(F.col("_calc"), F.col(f"_all_lost_{c}")).otherwise(F.col(f"_sec_lost_{c}"))
        items.append(
            F.struct(
                F.lit(name).alias("column"),
                F.col(c).alias("printed"),
                computed.cast("decimal(28,2)").alias("computed"),
                F.coalesce(lost, F.lit(0)).cast("bigint").alias("n_lost"),
            )
        )
    out = r.join(widths.select(*SHEET, "width"), SHEET).select(
        *SHEET, "row_idx", F.col("_label").alias("label"), "width", F.inline(F.array(*items))
    )
    return out.where((F.col("column") != "Total") | (F.col("width") == 15)).select(
        *SHEET, "row_idx", "label", "column", "printed", "computed",
        (F.col("printed") - F.col("computed")).cast("decimal(29,2)").alias("difference"), "n_lost",
    )


def scan_table(grid: DataFrame, sheet_name: str = "sales extract") -> DataFrame:
    """Typed rows of tidy extract sheets below their token-detected header row.

    Columns are found by header name (stripped, lower case); cells are cast
    leniently, so text that does not parse gives NULL.
    """
    target = grid.where(F.lower(strip_ws("sheet")) == sheet_name)
    hdr = detect_header_by_tokens(target)
    header_cells = target.join(hdr.withColumnRenamed("header_row", "row_idx"), SHEET + ["row_idx"], "left_semi").select(
        *SHEET, F.transform("cells", lambda x: F.lower(cell_text(x))).alias("names")
    )
    rows = target.join(hdr, SHEET).where(
        (F.col("row_idx") > F.col("header_row")) & (F.size(F.array_compact("cells")) > 0)
    ).join(header_cells, SHEET)

    def cell(name: str) -> Column:
        pos = F.array_position(F.col("names"), name)
        return F.when(pos > 0, strip_ws(F.get(F.col("cells"), (pos - 1).cast("int"))))

    def money(c: Column) -> Column:
        return F.round(c.try_cast("decimal(38,10)"), 2).try_cast("decimal(18,2)")

    return rows.select(
        *SHEET,
        "row_idx",
        F.try_to_date(cell("monthenddate"), "yyyy-MM-dd").alias("month_end_date"),
        cell("year").try_cast("int").alias("year"),
        cell("quarter").alias("quarter"),
        cell("entity").alias("entity"),
        cell("product").alias("product"),
        money(cell("units")).alias("units"),
        money(cell("amount")).alias("amount"),
    )


def typed_rows(grid: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Rows of sheets with their header in the first row, as a table with these columns and types.

    Columns are found by their header, wherever they stand, and a missing one is NULL.
    Text stays as it is; other cells that don't fit their type are NULL.
    """
    header = grid.where("row_idx = 0").select(*SHEET, F.col("cells").alias("_names"))
    rows = grid.where((F.col("row_idx") > 0) & (F.size(F.array_compact("cells")) > 0)).join(header, SHEET)

    def cell(name: str, type_: str) -> Column:
        at = F.array_position("_names", F.lit(name))
        value = F.when(at > 0, F.get("cells", (at - 1).cast("int")))
        if type_.startswith("decimal"):
            scale = int(type_.rstrip(")").split(",")[1])
            return F.round(value.try_cast("decimal(38,10)"), scale).try_cast(type_)
        return value.try_cast(type_)

    return rows.select(*[cell(name, type_).alias(name) for name, type_ in columns.items()])


def take_in_statements(kept: DataFrame, submitted: DataFrame) -> DataFrame:
    """The long fact after new statements came in: for each source, scenario and year with
    submitted rows exactly these, else the kept ones; ``origin`` tells which."""
    key = ["source", "scenario", "year"]
    stay = kept.join(submitted.select(*key).distinct(), key, "left_anti")
    return submitted.withColumn("origin", F.lit("submitted")).unionByName(stay.select(*submitted.columns, F.lit("kept").alias("origin")))


def reconcile_statements_to_ledger(fact: DataFrame, gl: DataFrame) -> DataFrame:
    """Statement amounts (source as entity) against ledger amounts per entity,
    normalised scenario, month and stripped account code, as a full outer join
    of the two aggregates; ``n_lost`` counts the statement's lost cells."""
    keys = ["entity", "scenario", "month_end_date", "account"]
    sheet_side = fact.groupBy(
        F.col("source").alias("entity"),
        F.upper(F.trim(F.col("scenario"))).alias("scenario"),
        "month_end_date",
        "account",
    ).agg(
        F.sum("amount").cast("decimal(28,2)").alias("sheet_amount"),
        F.count_if(F.col("amount").isNull()).alias("n_lost"),
    )
    ledger_side = gl.groupBy(
        "entity",
        F.upper(F.trim(F.col("scenario"))).alias("scenario"),
        "month_end_date",
        strip_ws("account_code").alias("account"),
    ).agg(F.sum("amount").cast("decimal(28,2)").alias("ledger_amount"))
    s, g = sheet_side.alias("s"), ledger_side.alias("g")
    cond = None
    for k in keys:
        c = F.col(f"s.{k}").eqNullSafe(F.col(f"g.{k}"))
        cond = c if cond is None else cond & c
    j = s.join(g, cond, "full_outer")
    return j.select(
        *[F.coalesce(F.col(f"s.{k}"), F.col(f"g.{k}")).alias(k) for k in keys],
        "sheet_amount",
        "ledger_amount",
        (F.col("sheet_amount") - F.col("ledger_amount")).cast("decimal(29,2)").alias("difference"),
        "n_lost",
    )


# DuckDB statements over a view ``sheet_cells``, stating the same results.
def _sql_parse(x: str) -> str:
    """DuckDB expression parsing accounting text ``x`` into decimal(18,2)."""
    s = sql_strip(x)
    body = sql_strip(f"regexp_replace({s}, '[(),]', '', 'g')")
    num = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'"
    sign = f"CASE WHEN starts_with({s}, '(') AND ends_with({s}, ')') THEN -1 ELSE 1 END"
    return (
        f"CASE WHEN {s} IN ('', '-') OR NOT regexp_full_match({body}, {num}) THEN NULL "
        f"ELSE CAST(round(CAST(TRY_CAST({body} AS DOUBLE) AS DECIMAL(38,10)) * {sign}, 2) AS DECIMAL(18,2)) END"
    )


_STATEMENT_ROWS_SQL = "WITH " + LATEST_GRID_SQL + f""",
st AS (
  SELECT source, sheet,
    upper(substr(regexp_extract(s, '(?i)^(actual|budget)', 1), 1, 1))
      || lower(substr(regexp_extract(s, '(?i)^(actual|budget)', 1), 2)) AS scenario,
    CAST(regexp_extract(s, '([0-9]{{4}})$', 1) AS INTEGER) AS year
  FROM (SELECT DISTINCT source, sheet, {sql_strip('sheet')} AS s FROM g)
  WHERE regexp_full_match(s, '(?i)(actual|budget){SQL_WS}+p&l{SQL_WS}+[0-9]{{4}}')
),
info AS (
  SELECT g.source, g.sheet, max(len(g.cells)) AS width,
    min(g.row_idx) FILTER (WHERE g.row_idx < 80 AND regexp_full_match({sql_strip('g.cells[1]')}, '[0-9]{{3,6}}')) AS start
  FROM g JOIN st USING (source, sheet) GROUP BY g.source, g.sheet
),
r AS (
  SELECT g.*, st.scenario, st.year, info.width
  FROM g JOIN st USING (source, sheet) JOIN info USING (source, sheet)
  WHERE info.width IN (14, 15) AND info.start IS NOT NULL AND g.row_idx >= info.start
)
"""

FLAG_ACCOUNT_ROWS_SQL = "WITH " + LATEST_GRID_SQL + f""",
st AS (
  SELECT DISTINCT source, sheet FROM g
  WHERE regexp_full_match({sql_strip('sheet')}, '(?i)(actual|budget){SQL_WS}+p&l{SQL_WS}+[0-9]{{4}}')
)
SELECT source, sheet, row_idx, {sql_strip("coalesce(cells[1], '')")} AS account,
  regexp_full_match({sql_strip("coalesce(cells[1], '')")}, '[0-9]{{3,6}}') AS is_account_row
FROM g JOIN st USING (source, sheet)
"""

CLEAN_AMOUNTS_SQL = _STATEMENT_ROWS_SQL + """,
c AS (
  SELECT source, sheet, row_idx, width, unnest(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec','Total']) AS "column",
    unnest(cells[3:15]) AS raw
  FROM r
)
SELECT source, sheet, row_idx, "column", raw, """ + _sql_parse("raw") + """ AS amount
FROM c WHERE "column" <> 'Total' OR width = 15
"""

STATEMENTS_TO_FACT_SQL = _STATEMENT_ROWS_SQL + f""",
a AS (
  SELECT source, sheet, row_idx, scenario, year, {sql_strip("coalesce(cells[1], '')")} AS account,
    cells[2] AS line_item,
    unnest(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']) AS month,
    unnest(range(1, 13)) AS month_number,
    unnest(cells[3:14]) AS raw
  FROM r WHERE regexp_full_match({sql_strip("coalesce(cells[1], '')")}, '[0-9]{{3,6}}')
)
SELECT source, sheet, row_idx, scenario, year, account, line_item, month, CAST(month_number AS INTEGER) AS month_number,
  """ + _sql_parse("raw") + """ AS amount,
  make_date(year, CAST(month_number AS INTEGER), 1) AS month_start_date,
  CAST(last_day(make_date(year, CAST(month_number AS INTEGER), 1)) AS DATE) AS month_end_date,
  'Q' || CAST((month_number + 2) // 3 AS VARCHAR) AS quarter,
  strftime(make_date(year, CAST(month_number AS INTEGER), 1), '%Y-%m') AS year_month
FROM a
"""
