"""Column expressions that split CSV text into records and cells.

Spark's CSV reader applies one header to all files and pads or truncates records to match. Supporting
files with different headers and counting malformed records both require the original cells.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    transform,
    when,
)

_QUOTED_PATTERN = '"(?:[^"]++|"")*+"'


def _cell_pattern(delimiter: str) -> str:
    return rf"(?:{_QUOTED_PATTERN})?+[^{re.escape(delimiter)}\n]*+"


def complete_record_pattern(delimiter: str) -> str:
    """Return a regex matching one newline-terminated record with no unclosed quoted cells."""
    cell_pattern = rf'(?:{_QUOTED_PATTERN}|(?!"))[^{re.escape(delimiter)}\n]*+'
    return rf"{cell_pattern}(?:{re.escape(delimiter)}{cell_pattern})*+\n"


def csv_records(text: Column, delimiter: str) -> Column:
    """Split CSV text into non-empty records on LF or CRLF, preserving line breaks inside quoted cells."""
    pattern = rf"{_cell_pattern(delimiter)}(?:{re.escape(delimiter)}{_cell_pattern(delimiter)})*+\n?"
    lines = transform(
        regexp_extract_all(text, lit(pattern), 0),
        lambda line: regexp_replace(line, r"\r?\n\z", ""),
    )
    return array_remove(lines, "")


def csv_cells(record: Column, delimiter: str) -> Column:
    """Split a record into cells and unquote them, without trimming whitespace."""

    def unquote(cell: Column) -> Column:
        unescaped = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
        return when(cell.like('"%"'), unescaped).otherwise(cell)

    pattern = f"({_cell_pattern(delimiter)}){re.escape(delimiter)}"
    return transform(
        regexp_extract_all(concat(record, lit(delimiter)), lit(pattern), 1), unquote
    )
