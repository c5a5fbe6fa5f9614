"""Column names and ordering for stock sheets, catalogs, and the export and report outputs."""

from collections.abc import Sequence

# Stock sheet headers. Any number of size columns may appear between the second and the last.
STYLE_HEADER = "STYLE NO"
ONE_SIZE_HEADER = "SIZE F"
TOTAL_HEADER = "TOTAL"
STOCK_HEADERS = {
    "style_no": STYLE_HEADER,
    "size_f": ONE_SIZE_HEADER,
    "total": TOTAL_HEADER,
}

# Catalog column names mapped to their file headers. Options 2 and 3 may be missing.
CATALOG_HEADERS = {
    "handle": "Handle",
    "title": "Title",
    "option1_name": "Option1 Name",
    "option1_value": "Option1 Value",
    "option2_name": "Option2 Name",
    "option2_value": "Option2 Value",
    "option3_name": "Option3 Name",
    "option3_value": "Option3 Value",
    "sku": "SKU",
}
CATALOG_COLUMNS = tuple(CATALOG_HEADERS)
REQUIRED_CATALOG_COLUMNS = ("handle", "title", "option1_name", "option1_value", "sku")
OPTION_COLUMNS = tuple(name for name in CATALOG_COLUMNS if name.startswith("option"))

# Output columns, in the order that shops expect.
EXPORT_COLUMNS = (
    "handle",
    "sku",
    *OPTION_COLUMNS,
    "quantity",
    "parent_sku",
    "wholesaler_sku",
)
REPORT_COLUMNS = ("parent_sku", "wholesaler_sku", "quantity", "sku", "missing_type")

# Lineage metadata for each line. These columns are not part of the source sheet.
LINE_METADATA_COLUMNS = ("feed_id", "file_id", "counted_at", "received_at", "row_ord")

FEED_KEY = ("feed_id",)
SKU_KEY = ("feed_id", "sku")
PARENT_KEY = ("feed_id", "parent_sku")
LINE_KEY = ("feed_id", "row_ord")
SNAPSHOT_KEY = ("feed_id", "counted_at")


class LayoutError(ValueError):
    """Raised when an input does not have the columns required for its sheet type."""


def get_line_metadata_columns(columns: Sequence[str]) -> list[str]:
    """Return the line metadata columns present in ``columns``."""
    return [name for name in LINE_METADATA_COLUMNS if name in columns]


def size_columns(columns: Sequence[str]) -> list[str]:
    """Return a stock sheet's size columns: those between the one-size and total columns.

    Raises :class:`LayoutError` unless style comes first, one-size second and total last.
    """
    data_columns = [name for name in columns if name not in LINE_METADATA_COLUMNS]
    if data_columns[:2] + data_columns[-1:] != list(STOCK_HEADERS):
        raise LayoutError(
            f"a stock sheet needs style first, one-size second and total last; found {data_columns}"
        )
    return data_columns[2:-1]


def get_quantity_columns(columns: Sequence[str]) -> list[str]:
    """Return a stock sheet's quantity columns: the one-size column and the size columns."""
    return ["size_f", *size_columns(columns)]


def size_label(column: str) -> str:
    """Return the size label used in SKUs and reports for a quantity column."""
    return STOCK_HEADERS.get(column, column.upper())


def validate_catalog_columns(columns: Sequence[str]) -> None:
    """Raise :class:`LayoutError` if a catalog is missing a required column."""
    missing = [name for name in REQUIRED_CATALOG_COLUMNS if name not in columns]
    if missing:
        raise LayoutError(
            f"a catalog needs the columns {missing}; found {list(columns)}"
        )
