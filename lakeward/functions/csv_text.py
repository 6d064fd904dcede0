"""Expressions that parse CSV text into rows and cells.

Spark's CSV source matches columns across files by position and cannot report an unclosed quote at
the end of a file. These expressions support a different header per file within a single scan.

Dialect: cells are comma-delimited, rows end with LF or CRLF, and empty lines are skipped. A cell that
starts with a quote extends to the next unescaped (not doubled) quote, and any text after that quote
is appended to the cell. All other quotes, backslashes and spaces are literal characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_extract_all,
    replace,
    startswith,
    substr,
    try_element_at,
    try_validate_utf8,
    when,
)

from lakeward.functions.sql_text import in_values

# Values treated as null, whether quoted or not. These are the default NA values in pandas.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Inferred value types, from narrowest to widest.
EMPTY, INTEGER, DECIMAL, TEXT = range(4)

# A doubled quote closes one quoted segment and opens the next. No pattern backtracks beyond a segment, so
# matching takes linear time and constant stack space for any cell length. The range ``#`` to ``~`` is tried
# first only as a fast path: Java matches a single character range much faster than a negated class.
_CELL_PATTERN = r'(?:"(?>[^"]*)")*+(?!")(?>[^,\n]*)'
_LENIENT_CELL_PATTERN = r'(?:"[#-~]*"|"[^"]*"?)*+[^,\n]*'
_QUOTED_CELL_PATTERN = r'(?s)\A"([^"]*+(?:""[^"]*+)*+)"?(.*)'


def text_of(body: Column) -> Column:
    """Decode ``body`` as UTF-8 and normalize CRLF to LF; null if it is not valid UTF-8."""
    return replace(try_validate_utf8(body.cast("string")), lit("\r\n"), lit("\n"))


def strip_bom(body: Column) -> Column:
    """Strip the leading UTF-8 byte order mark (BOM) that some editors add."""
    bom = "\N{BYTE ORDER MARK}".encode()
    return when(startswith(body, lit(bom)), substr(body, lit(len(bom) + 1))).otherwise(
        body
    )


def split_rows(text: Column | str) -> Column:
    """Split ``text`` into non-empty rows. An unclosed quote extends its row to the end of the text."""
    return regexp_extract_all(
        text, lit(rf"(?=[^\n]){_LENIENT_CELL_PATTERN}(?:,{_LENIENT_CELL_PATTERN})*+"), 0
    )


def has_unclosed_quote(rows: Column | str) -> Column:
    """Check whether the last row from :func:`split_rows` has an unclosed quote."""
    last_row = coalesce(try_element_at(rows, lit(-1)), lit(""))
    return ~last_row.rlike(rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z")


def split_cells(row: Column | str) -> Column:
    """Split a row into cells, preserving quotes."""
    return regexp_extract_all(
        concat(lit(","), row), lit(f",({_LENIENT_CELL_PATTERN})"), 1
    )


def unquote(cell: str) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes in column ``cell``."""
    return expr(_unquote_sql(cell))


def unquote_all(cells: str) -> Column:
    """Apply :func:`unquote` to every element of the array column ``cells``."""
    return expr(f"transform({cells}, cell -> {_unquote_sql('cell')})")


def _unquote_sql(cell: str) -> str:
    """Build SQL to unquote a cell. Most end at their closing quote and are byte-sliced to avoid regex and decoding."""
    inner = f"string(substr(binary({cell}), 2, octet_length({cell}) - 2))"
    regexp_args = f"{cell}, r'{_QUOTED_CELL_PATTERN}'"
    return f"""CASE
        WHEN NOT startswith({cell}, '"') THEN {cell}
        WHEN endswith({cell}, '"') AND NOT contains(replace({inner}, '""'), '"') THEN replace({inner}, '""', '"')
        ELSE replace(regexp_extract({regexp_args}, 1), '""', '"') || regexp_extract({regexp_args}, 2)
        END"""


def null_if_missing(col_name: str) -> Column:
    """Replace ``NULL_TOKENS`` with null in a column of unquoted cells."""
    return when(~in_values(col_name, NULL_TOKENS), col(col_name))


def infer_value_kind(col_name: str) -> Column:
    """Infer the narrowest type of each value; the maximum over many values is their common type."""
    return (
        when(col(col_name).isNull(), EMPTY)
        .when(col(col_name).rlike(r"\A[+-]?[0-9]++\z"), INTEGER)
        .when(col(col_name).rlike(r"\A[+-]?[0-9]++\.[0-9]++\z"), DECIMAL)
        .otherwise(TEXT)
    )
