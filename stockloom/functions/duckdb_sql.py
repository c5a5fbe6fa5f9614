"""DuckDB SQL equivalents of the column expressions, used in the reference queries for tests."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_NUMBER_PATTERN = r"[\t-\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t-\r ]*"


def strip_whitespace_sql(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def strip_annotation_sql(text: str) -> str:
    """Return SQL that removes a parenthesized annotation."""
    return rf"regexp_replace({text}, '\(.*\)', '', 'g')"


def normalize_sku_sql(sku: str) -> str:
    """Return SQL that uppercases and trims a SKU.

    The sharp s is replaced explicitly because DuckDB's ``upper`` does not expand it to ``SS``.
    """
    return strip_whitespace_sql(f"upper(replace({sku}, 'ß', 'SS'))")


def parent(sku: str) -> str:
    """Return SQL that derives the parent SKU from a normalized SKU."""
    return f"split_part({strip_annotation_sql(sku)}, '-', 1)"


def style(text: str) -> str:
    """Return SQL that normalizes a style code to its canonical key."""
    return normalize_sku_sql(strip_annotation_sql(text))


def is_blank_sql(cell: str) -> str:
    """Return SQL that checks whether a cell is null or empty."""
    return f"(coalesce({cell}, '') = '')"


def number(cell: str) -> str:
    """Return SQL that parses a cell as a finite double, or null if it is invalid."""
    value = f"TRY_CAST({strip_whitespace_sql(cell)} AS DOUBLE)"
    return f"if(regexp_full_match({cell}, '{_NUMBER_PATTERN}') AND isfinite({value}), {value}, NULL)"


def kept(quantity: str) -> str:
    """Return a SQL aggregate for the maximum quantity, or null if any quantity is null."""
    return f"CASE WHEN count({quantity}) = count(*) THEN max({quantity}) END"


def units(condition: str = "true") -> str:
    """Return a SQL aggregate summing positive ``quantity`` where ``condition`` holds, or 0."""
    return f"coalesce(sum(quantity) FILTER (quantity > 0 AND {condition}), 0)"


def seconds(start: str, end: str) -> str:
    """Return SQL for the seconds elapsed between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"
