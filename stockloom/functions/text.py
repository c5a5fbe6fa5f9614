"""Column expressions and helpers for the text of spreadsheet cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Matches from the first to the last character that is not Unicode whitespace.
_TRIMMED_TEXT_PATTERN = r"(?Us)\S(?:.*\S)?"


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark resolves names such as ``8.5``."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def as_column(value: ColumnOrName) -> Column:
    """Return a Column unchanged, or resolve a string as an exact column name."""
    return value if isinstance(value, Column) else F.col(quoted(value))


def prevent_filter_pushdown(expensive_expr: Column) -> Column:
    """Wrap a ``withColumn`` expression so that it is not inlined into downstream filters.

    Catalyst pushes a filter below a projection by inlining the expression at every reference. It
    cannot push a filter below the generator that produces the column. The value is unchanged.
    """
    return F.explode(F.array(expensive_expr))


def is_blank(cell: ColumnOrName) -> Column:
    """Return whether a cell is null or empty. Whitespace-only cells are not blank."""
    return or_empty(cell) == ""


def or_empty(cell: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(as_column(cell), F.lit(""))


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return F.regexp_extract(text, _TRIMMED_TEXT_PATTERN, 0)
