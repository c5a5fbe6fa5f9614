"""Column expressions for parsing and writing RFC 4180 CSV text stored in a string column.

Spark's CSV reader requires a single schema for all files and silently repairs malformed quoting.
Delivered files each have their own header and must be rejected if their quoting is malformed, so
they are parsed with regular expressions instead. The patterns use possessive quantifiers, which
keep matching time linear and stack depth constant for files of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockloom.functions.text import ColumnOrName, as_column, or_empty

_BYTE_ORDER_MARK = "\ufeff"
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"?|\r(?!\n))++'
_QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+"'
_NEEDS_QUOTES_PATTERN = r'[",\r\n]'


def strip_byte_order_mark(text: ColumnOrName) -> Column:
    """Remove a leading byte order mark. Null becomes an empty string."""
    text = or_empty(text)
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def split_records(text: ColumnOrName) -> Column:
    """Split CSV text into records without line terminators, skipping empty lines.

    Malformed quoting does not raise an error. Use :func:`is_well_formed` to detect it.
    """
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def is_well_formed(record: ColumnOrName, delimiter: str = ",") -> Column:
    """Return whether a record has no stray quotes, unclosed quotes or unquoted line breaks."""
    cell_regex = _cell_pattern(delimiter)
    return as_column(record).rlike(rf"\A{cell_regex}(?:[{delimiter}]{cell_regex})*+\z")


def count_cells(record: ColumnOrName, delimiter: str = ",") -> Column:
    """Count the cells in a well-formed record."""
    return F.length(F.regexp_replace(record, rf'"[^"]*+"|[^"{delimiter}]++', "")) + 1


def split_cells(record: ColumnOrName, delimiter: str = ",") -> Column:
    """Split a well-formed record into unquoted cells, without trimming whitespace."""
    record = as_column(record)
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(delimiter), record),
        F.lit(f"[{delimiter}]({_cell_pattern(delimiter)})"),
        1,
    )
    plain_cells = F.split(record, "\\" + delimiter)
    return F.when(record.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        plain_cells
    )


def quote_cell(cell: ColumnOrName) -> Column:
    """Escape a cell for CSV output, quoting only if needed. Null becomes an empty string."""
    cell = or_empty(cell)
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(cell, quote, F.lit('""')), quote)
    return F.when(cell.rlike(_NEEDS_QUOTES_PATTERN), quoted).otherwise(cell)


def join_cells(cells: ColumnOrName) -> Column:
    """Serialize an array of cells as a comma-separated record."""
    return F.array_join(F.transform(cells, quote_cell), ",")


def _cell_pattern(delimiter: str) -> str:
    return rf'(?:{_QUOTED_CELL_PATTERN}|[^"{delimiter}\r\n]*+)'


def _unquote(cell: Column) -> Column:
    unescaped = F.replace(
        F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unescaped).otherwise(cell)
