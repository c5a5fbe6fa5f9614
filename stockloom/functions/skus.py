"""Column expressions that normalize manually entered style codes and SKUs into join keys.

Variant SKUs have the form ``PARENT-SIZE``. Wholesalers add annotations in parentheses, as in
``AB12 (sale)``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockloom.functions.text import ColumnOrName, strip

# Greedy match from the first opening parenthesis to the last closing one on the same line.
ANNOTATION_PATTERN = r"\([^\n]*\)"
SIZE_SEPARATOR = "-"


def strip_annotation(text: ColumnOrName) -> Column:
    """Remove the parenthesized annotation, preserving any space before it."""
    return F.regexp_replace(text, ANNOTATION_PATTERN, "")


def normalize_sku(sku: ColumnOrName) -> Column:
    """Uppercase and trim a SKU, preserving its annotation."""
    return strip(F.upper(sku))


def append_size(base_style: ColumnOrName, size: ColumnOrName) -> Column:
    """Append a size suffix to a style code whose annotation has already been removed."""
    return strip(F.concat(base_style, F.lit(SIZE_SEPARATOR), size))


def build_variant_sku(style: ColumnOrName, size: ColumnOrName) -> Column:
    """Build a variant SKU from a style and size: ``AB12(sale)`` and ``S`` give ``AB12-S``."""
    return append_size(strip_annotation(style), size)


def derive_parent_sku(normalized_sku: ColumnOrName) -> Column:
    """Return the parent SKU: the text before the first hyphen, after removing the annotation."""
    return F.substring_index(strip_annotation(normalized_sku), SIZE_SEPARATOR, 1)


def extract_size_suffix(sku: ColumnOrName) -> Column:
    """Return the text after the last hyphen of a SKU."""
    return F.substring_index(sku, SIZE_SEPARATOR, -1)


def normalize_style_code(style: ColumnOrName) -> Column:
    """Normalize a style code to its canonical key: ``ab-12 (x)`` gives ``AB-12``."""
    return normalize_sku(strip_annotation(style))


def derive_style_parent_sku(style: ColumnOrName) -> Column:
    """Return the parent SKU used to look up a raw style code in the catalog."""
    return derive_parent_sku(normalize_sku(style))


def to_fuzzy_match_key(normalized_sku: ColumnOrName) -> Column:
    """Remove the annotation and non-alphanumeric characters: ``AB1 -S(X)`` gives ``AB1S``."""
    return F.regexp_replace(strip_annotation(normalized_sku), r"[^\p{L}\p{N}]+", "")
