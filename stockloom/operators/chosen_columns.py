"""Build an export with a user-selected set of columns."""

import re
from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.functions.text import or_empty
from stockloom.layout import CATALOG_HEADERS, LINE_METADATA_COLUMNS
from stockloom.operators.matching import is_matched

# These names resolve to the export's own columns, even if the catalog has a column of that name.
EXPORT_COLUMN_MAP = {
    "SKU": "sku",
    "quantity": "quantity",
    "parent_sku": "parent_sku",
    "wholesaler_sku": "wholesaler_sku",
}


def build_custom_export(
    reconciled: DataFrame,
    lines: DataFrame,
    column_names: Sequence[str],
    resolve_column: Callable[[str], Column],
) -> DataFrame:
    """Return the export rows with ``feed_id`` and the requested columns, renamed to snake case.

    ``resolve_column`` maps a name to an expression over the catalog ``lines``. These columns are
    joined by line number after matching, so they neither affect the match nor add to its shuffles.
    """
    passthrough_aliases = {
        name: f"cell_{i}"
        for i, name in enumerate(column_names)
        if name not in EXPORT_COLUMN_MAP
    }
    passthrough_df = lines.select(
        "feed_id",
        F.col("row_ord").alias("catalog_row_ord"),
        *(
            resolve_column(name).alias(alias)
            for name, alias in passthrough_aliases.items()
        ),
    )
    joined = reconciled.where(is_matched()).join(
        passthrough_df, ["feed_id", "catalog_row_ord"]
    )
    return joined.select(
        "feed_id", *map((EXPORT_COLUMN_MAP | passthrough_aliases).get, column_names)
    ).toDF(*_deduplicate_column_names(column_names))


def build_custom_export_from_table(
    reconciled: DataFrame, catalog: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Run :func:`build_custom_export` on a catalog table, resolving columns by name or header.

    Blank values become empty strings, and columns missing from the table are null.
    """
    columns_by_header = {
        CATALOG_HEADERS.get(c, c): c
        for c in catalog.columns
        if c not in LINE_METADATA_COLUMNS
    }

    def resolve_column(name: str) -> Column:
        return (
            or_empty(columns_by_header[name])
            if name in columns_by_header
            else F.lit(None).cast("string")
        )

    return build_custom_export(
        reconciled,
        catalog,
        [CATALOG_HEADERS.get(n, n) for n in column_names],
        resolve_column,
    )


def _deduplicate_column_names(column_names: Sequence[str]) -> list[str]:
    """Return ``feed_id`` and the names in snake case, suffixing collisions with _2, _3, etc."""
    unique_names = ["feed_id"]
    for name in column_names:
        base_name = re.sub(r"\W+", "_", name.lower()).strip("_") or "column"
        candidates = (
            f"{base_name}_{suffix}" if suffix > 1 else base_name for suffix in count(1)
        )
        unique_names.append(
            next(candidate for candidate in candidates if candidate not in unique_names)
        )
    return unique_names
