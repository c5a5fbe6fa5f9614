"""Column expressions for parsing, aggregating and formatting stock quantities."""

import math
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockloom.functions.text import ColumnOrName, as_column, is_blank

# Matches a decimal number. Spark's cast is too lenient: it also accepts "5d", "2f" and "NaN".
NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"

_DOUBLE_DIGITS = 17
_MAX_EXACT_INTEGER = float(2**53)


def parse_quantity(cell: ColumnOrName) -> Column:
    """Parse a cell as a double, returning null if it is blank, non-numeric or overflows."""
    cell = as_column(cell)
    number = cell.try_cast("double")
    # Fast path: nearly all cells contain only digits, which is cheaper to check without the regex.
    is_number = (F.ltrim(cell, F.lit(string.digits)) == "") | cell.rlike(NUMBER_PATTERN)
    return F.when(is_number & (F.abs(number) < math.inf), number)


def cell_quantity(cell: ColumnOrName) -> Column:
    """Parse a quantity cell, returning 0 if it is blank and null if it is unparseable."""
    return F.when(is_blank(cell), 0.0).otherwise(parse_quantity(cell))


def units_in_stock(quantity: ColumnOrName) -> Column:
    """Return the quantity, replacing negative and null values with 0."""
    return F.greatest(as_column(quantity), F.lit(0.0))


def sum_units(quantity: ColumnOrName) -> Column:
    """Sum the positive quantities in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(units_in_stock(quantity)), F.lit(0.0))


def null_to_infinity(quantity: ColumnOrName) -> Column:
    """Replace null with infinity so that unparseable quantities propagate through ``max``."""
    return F.coalesce(as_column(quantity), F.lit(math.inf))


def infinity_to_null(value: ColumnOrName) -> Column:
    """Replace infinity with null, reversing :func:`null_to_infinity`."""
    return F.nullif(value, F.lit(math.inf))


def kept_quantity(quantity: ColumnOrName, among: Column | None = None) -> Column:
    """Aggregate duplicate lines to their maximum quantity, or null if any quantity is null.

    If ``among`` is given, only rows matching that condition are included. Returns 0 if none match.
    """
    value = null_to_infinity(quantity)
    return infinity_to_null(
        F.coalesce(F.max(value if among is None else F.when(among, value)), F.lit(0.0))
    )


def format_quantity(quantity: ColumnOrName) -> Column:
    """Format a quantity as the shortest round-trip decimal with no exponent, e.g. 5, 0.5, -2."""
    quantity = as_column(quantity)
    magnitude = F.abs(quantity)
    is_integer = (quantity == F.rint(quantity)) & (magnitude <= _MAX_EXACT_INTEGER)
    sign = F.when(quantity < 0, "-").otherwise("")
    return F.when(is_integer, quantity.cast("long").cast("string")).when(
        quantity.isNotNull(), F.concat(sign, _format_shortest_decimal(magnitude))
    )


def _format_shortest_decimal(magnitude: Column) -> Column:
    """Format a positive double, increasing the precision until the string round-trips."""

    def try_precision(acc: Column, precision: Column) -> Column:
        text = F.printf(
            F.concat(F.lit("%."), precision.cast("string"), F.lit("e")), magnitude
        )
        return F.coalesce(acc, F.when(text.cast("double") == magnitude, text))

    precisions = F.sequence(F.lit(0), F.lit(_DOUBLE_DIGITS))
    return F.aggregate(
        precisions,
        F.lit(None).cast("string"),
        try_precision,
        _expand_scientific_notation,
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = F.replace(F.substring_index(scientific, "e", 1), F.lit("."), F.lit(""))
    integer_digits = F.substring_index(scientific, "e", -1).cast("int") + 1
    return (
        F.when(
            integer_digits <= 0,
            F.concat(F.rpad(F.lit("0."), 2 - integer_digits, "0"), digits),
        )
        .when(integer_digits >= F.length(digits), F.rpad(digits, integer_digits, "0"))
        .otherwise(F.overlay(digits, F.lit("."), integer_digits + 1, 0))
    )
