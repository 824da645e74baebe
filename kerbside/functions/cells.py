"""Column expressions for lossless parsing of semicolon-delimited CSV text.

A double-quoted cell may contain semicolons, doubled quotes and line breaks. Quotes that do not
enclose a whole cell are literal characters. Concatenating `extract_preamble` and `records` restores
the text. Joining `split_raw_cells` with semicolons and appending `extract_line_ending` restores a record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    substr,
    substring,
    transform,
    when,
)

SEPARATOR = ";"

_QUOTED_CELL = r'"(?:[^"]++|"")*+"'
_CELL = rf"(?:{_QUOTED_CELL}(?![^;\r\n])|[^;\r\n]*+)"
# An optional byte order mark (decoded as UTF-8 or read as raw bytes), followed by any empty lines.
_PREAMBLE = r"\A(?:﻿|\xEF\xBB\xBF)?+[\r\n]*+"


def extract_preamble(text: Column) -> Column:
    """Extract any byte order mark and empty lines before the first record."""
    return regexp_extract(text, _PREAMBLE, 0)


def records(text: Column) -> Column:
    """Split CSV text into header and data records, each with its line ending and trailing empty lines."""
    record_pattern = rf"(?!\z)({_CELL}(?:;{_CELL})*+[\r\n]*+)"
    return regexp_extract_all(text, lit(rf"\G(?:{_PREAMBLE})?+{record_pattern}"), 1)


def split_raw_cells(record: Column) -> Column:
    """Split a record into raw cells, preserving quotes and escapes."""
    return regexp_extract_all(concat(lit(SEPARATOR), record), lit(rf"\G;({_CELL})"), 1)


def extract_line_ending(record: Column) -> Column:
    """Extract the line breaks after a record's last cell."""
    return substr(record, length(_strip_line_ending(record)) + 1)


def is_quoted(cell: Column) -> Column:
    """Return whether a raw cell is enclosed in double quotes."""
    return cell.startswith('"') & cell.rlike(rf"\A{_QUOTED_CELL}\z")


def cell_text(cell: Column) -> Column:
    """Return the unquoted, unescaped value of a raw cell."""
    unquoted = substring(cell, 2, length(cell) - 2)
    return when(is_quoted(cell), replace(unquoted, lit('""'), lit('"'))).otherwise(cell)


def cell_texts(record: Column) -> Column:
    """Parse a record into an array of unquoted, unescaped cell values."""
    simple_split = split(_strip_line_ending(record), SEPARATOR)
    return when(
        record.contains('"'), transform(split_raw_cells(record), cell_text)
    ).otherwise(simple_split)


def _strip_line_ending(record: Column) -> Column:
    return rtrim(record, lit("\r\n"))
