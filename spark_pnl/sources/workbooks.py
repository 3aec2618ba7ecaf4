"""Reading a folder of XLSX workbooks into the grid of untyped cells.

Spark has no spreadsheet source, so files are loaded with the ``binaryFile``
source and decoded on the executors by ``mapInArrow``: each file is read once,
files are spread over tasks, and only grid rows come back. Decoding uses the
standard library (``zipfile`` and ``xml.etree``); a workbook is a zip of XML
parts, cells are shared strings, inline strings or plain values.

The grid keeps positions: ``row_idx`` runs from 0 to the sheet's last
non-empty row (interior blank rows included, as all-NULL rows) and ``cells``
is padded with NULL to the sheet's width (its declared dimension or widest
row). ``source`` is the file name without extension, URL-decoded.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import re
import urllib.parse
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GRID_SCHEMA = "source string, sheet string, sheet_idx int, row_idx int, cells array<string>"
_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
_ARROW_SCHEMA = pa.schema(
    [
        ("source", pa.string()),
        ("sheet", pa.string()),
        ("sheet_idx", pa.int32()),
        ("row_idx", pa.int32()),
        ("cells", pa.list_(pa.string())),
    ]
)


def _q(tag: str) -> str:
    return f"{{{_MAIN}}}{tag}"


def _unescape(text: str) -> str:
    """Decode the ``_xHHHH_`` escapes spreadsheet files use for control characters."""
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(el) -> str:
    return _unescape("".join(t.text or "" for t in el.iter(_q("t"))))


# Built-in number formats that show dates or times
DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_NOT_FORMAT = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]|_.|General')


def date_styles(xml: bytes) -> set[int]:
    """Numbers of the cell styles whose number format shows a date or time."""
    root = ET.fromstring(xml)
    codes = {int(f.get("numFmtId")): f.get("formatCode", "") for f in root.iter(_q("numFmt"))}
    dated = DATE_FORMATS | {i for i, code in codes.items() if re.search("[ymdhs]", _NOT_FORMAT.sub("", code), re.IGNORECASE)}
    styles = root.find(_q("cellXfs"))
    return {i for i, xf in enumerate(styles if styles is not None else []) if int(xf.get("numFmtId", 0)) in dated}


def date_text(serial: str, from_1904: bool = False) -> str:
    """A day number as a date. Day 60, a 29 February 1900 that never was, reads as the day before."""
    seconds = round(float(serial) * 86400)
    days, rest = divmod(seconds, 86400)
    first = dt.datetime(1904, 1, 1) if from_1904 else dt.datetime(1899, 12, 31 if days < 60 else 30)
    when = first + dt.timedelta(days=days, seconds=rest)
    return when.strftime("%Y-%m-%d" if not rest else "%Y-%m-%d %H:%M:%S")


def _sheet_rows(xml: bytes, shared: list[str], max_rows: int | None, dated: set[int], from_1904: bool) -> tuple[dict[int, dict[int, str]], int]:
    root = ET.fromstring(xml)
    width = 0
    dim = root.find(_q("dimension"))
    if dim is not None and dim.get("ref"):
        last = dim.get("ref").split(":")[-1]
        m = _CELL_REF.match(last)
        if m:
            width = _column_index(m.group(1)) + 1
    rows: dict[int, dict[int, str]] = {}
    data = root.find(_q("sheetData"))
    next_row = 0
    for row in (data if data is not None else []):
        r = int(row.get("r")) - 1 if row.get("r") else next_row
        next_row = r + 1
        if max_rows is not None and r >= max_rows:
            break
        cells: dict[int, str] = {}
        next_col = 0
        for c in row.findall(_q("c")):
            ref = c.get("r")
            col = _column_index(_CELL_REF.match(ref).group(1)) if ref else next_col
            next_col = col + 1
            kind = c.get("t")
            v = c.find(_q("v"))
            if kind == "s" and v is not None:
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                is_ = c.find(_q("is"))
                value = _text_of(is_) if is_ is not None else ""
            elif v is None or v.text is None:
                continue
            elif kind == "b":
                value = "true" if v.text == "1" else "false"
            elif kind in (None, "n") and int(c.get("s", 0)) in dated:
                value = date_text(v.text, from_1904)
            else:
                value = _unescape(v.text)
            cells[col] = value
        if cells:
            rows[r] = cells
            width = max(width, max(cells) + 1)
    return rows, width


def parse_workbook(content: bytes, sheet_pattern: str | None = None, max_rows: int | None = None):
    """Yield (sheet_idx, sheet name, row_idx, cells) for every sheet row of one
    XLSX file; ``sheet_pattern`` (a regular expression) and ``max_rows`` let a
    caller skip sheets and rows it will not use."""
    z = zipfile.ZipFile(io.BytesIO(content))
    names = set(z.namelist())
    shared: list[str] = []
    if "xl/sharedStrings.xml" in names:
        for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall(_q("si")):
            shared.append(_text_of(si))
    targets = {r.get("Id"): r.get("Target") for r in ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))}
    book = ET.fromstring(z.read("xl/workbook.xml"))
    sheets, settings = book.find(_q("sheets")), book.find(_q("workbookPr"))
    from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
    dated = date_styles(z.read("xl/styles.xml")) if "xl/styles.xml" in names else set()
    pattern = re.compile(sheet_pattern) if sheet_pattern else None
    for idx, sh in enumerate(sheets):
        name = sh.get("name")
        if pattern is not None and not pattern.search(name):
            continue
        target = targets[sh.get(f"{{{_REL}}}id")]
        part = target.lstrip("/") if target.startswith("/") else "xl/" + target
        rows, width = _sheet_rows(z.read(part), shared, max_rows, dated, from_1904)
        last = max(rows) if rows else -1
        for r in range(last + 1):
            cells = rows.get(r, {})
            yield idx, name, r, [cells.get(c) for c in range(width)]


def _decode_files(sheet_pattern: str | None, max_rows: int | None):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            for path, content in zip(paths, contents):
                stem = os.path.basename(urllib.parse.urlparse(path).path)
                source = urllib.parse.unquote(stem.rsplit(".", 1)[0])
                out = {k: [] for k in ("source", "sheet", "sheet_idx", "row_idx", "cells")}
                for idx, name, r, cells in parse_workbook(content, sheet_pattern, max_rows):
                    out["source"].append(source)
                    out["sheet"].append(name)
                    out["sheet_idx"].append(idx)
                    out["row_idx"].append(r)
                    out["cells"].append(cells)
                    if len(out["row_idx"]) >= 4096:
                        yield pa.RecordBatch.from_pydict(out, schema=_ARROW_SCHEMA)
                        out = {k: [] for k in out}
                if out["row_idx"]:
                    yield pa.RecordBatch.from_pydict(out, schema=_ARROW_SCHEMA)

    return decode


def read_workbooks(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.xlsx",
    sheet_pattern: str | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """The grid of every workbook in ``folder``: one row per sheet row."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", file_glob).load(folder).select("path", "content")
    return files.mapInArrow(_decode_files(sheet_pattern, max_rows), GRID_SCHEMA).select(
        "source", "sheet", F.col("sheet_idx").cast("int"), F.col("row_idx").cast("int"), "cells"
    )
