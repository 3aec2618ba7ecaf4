"""Text cleaning expressions for spreadsheet cells and ledger codes.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: ASCII blanks and controls, the
# information separators 0x1C-0x1F, NEL, and the Unicode space separators
# (no-break space, en/em spaces, ideographic space, ...).
WS_CHARS = "".join(
    chr(c)
    for c in [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
              *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
# The same set as a regular-expression class, for patterns around white space.
WS_CLASS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space (spaces, tabs, newlines, no-break spaces) at both ends."""
    return F.btrim(_col(c), F.lit(WS_CHARS))


def cell_text(c: Column | str) -> Column:
    """A cell as text: NULL becomes the empty string, then white space is stripped."""
    return strip_ws(F.coalesce(_col(c), F.lit("")))


def norm_scenario(c: Column | str = "scenario") -> Column:
    """Upper-case and trim spaces only; tabs and other blanks survive on purpose."""
    return F.upper(F.trim(_col(c)))


def is_account_code(c: Column | str) -> Column:
    """True when the stripped text is exactly 3 to 6 ASCII digits (NULL gives False)."""
    return F.coalesce(strip_ws(_col(c)).rlike(r"^[0-9]{3,6}\z"), F.lit(False))


# A finite decimal or exponent number with an optional sign, as Python's float()
# reads it, minus the spellings we reject on purpose (nan, inf, 1_000).
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_number_text(c: Column | str) -> Column:
    """True when the stripped text reads as a finite number ('4001.0', '-3.5', '1e3')."""
    return F.coalesce(strip_ws(_col(c)).rlike(NUMBER_PATTERN), F.lit(False))


# Characters a plain decimal or exponent number may use (ASCII only).
NUMBER_CHARS = "0123456789+-.eE"


def parse_amount(c: Column | str) -> Column:
    """Parse accounting text into ``decimal(18,2)``; lost or junk cells give NULL.

    Commas and every parenthesis are removed; the value is negated only when the
    stripped text both starts with '(' and ends with ')'. Blank, '-', 'n/a',
    '#REF!', 'nan', 'inf' and '1_000' give NULL; nothing is imputed as 0.
    Values are parsed exactly as decimals and rounded half up to 2 places.

    The text must hold only ASCII number characters (checked with ``translate``)
    and parse as a decimal (``try_cast``); both are native expressions, so a
    wide row of cells stays in generated code.
    """
    s = strip_ws(_col(c))
    parens = s.startswith("(") & s.endswith(")")
    body = strip_ws(F.translate(s, "(),", ""))
    ascii_number = F.translate(body, NUMBER_CHARS, "") == ""
    num = F.when(ascii_number, body.try_cast("decimal(38,10)"))
    signed = F.when(parens, F.negative(num)).otherwise(num)
    return F.when(s.isin("", "-"), F.lit(None)).otherwise(F.round(signed, 2).try_cast("decimal(18,2)"))


def slug(c: Column | str) -> Column:
    """File-name slug: runs of non-alphanumerics become '_', edges trimmed, lower case."""
    s = F.regexp_replace(_col(c), r"[^A-Za-z0-9]+", "_")
    return F.lower(F.regexp_replace(s, r"^_+|_+$", ""))
