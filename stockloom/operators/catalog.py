"""Prepare a shop's catalog for matching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stockloom.functions.skus import derive_parent_sku, normalize_sku
from stockloom.functions.text import or_empty
from stockloom.layout import (
    CATALOG_COLUMNS,
    LINE_KEY,
    PARENT_KEY,
    SKU_KEY,
    validate_catalog_columns,
)
from stockloom.operators.groups import first_per_group

# Lines of a feed that agree in these cells are one variant, whatever their SKUs.
VARIANT_DEDUP_COLUMNS = ("handle", "title", "option1_value")


def conform_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exactly the given columns in their order, with null text for those that are absent."""
    present = set(rows.columns)
    return rows.selectExpr(
        *(
            name if name in present else f"CAST(NULL AS string) AS {name}"
            for name in columns
        )
    )


def to_catalog_lines(catalog: DataFrame) -> DataFrame:
    """The catalog with all nine cells: empty text where blank, null where it has no such column."""
    validate_catalog_columns(catalog.columns)
    cells = [name for name in CATALOG_COLUMNS if name in catalog.columns]
    lines = catalog.selectExpr(*LINE_KEY, *cells).fillna("")
    return conform_columns(lines, LINE_KEY + CATALOG_COLUMNS)


def dedup_catalog_variants(
    lines: DataFrame, cells: Sequence[str] = VARIANT_DEDUP_COLUMNS
) -> DataFrame:
    """The first of the lines of a feed that agree in ``cells``."""
    return first_per_group(lines, ["feed_id", *cells], ["row_ord"]).selectExpr(
        *lines.columns
    )


def with_match_keys(rows: DataFrame) -> DataFrame:
    """Normalize ``sku`` and add its ``parent_sku``, as both sides of the match need."""
    # Keys that cannot be null spare each join a null filter that would compute them again.
    normalized = rows.withColumn("sku", or_empty(normalize_sku("sku")))
    return normalized.withColumn("parent_sku", or_empty(derive_parent_sku("sku")))


def to_variants(
    lines: DataFrame, cells: Sequence[str] = VARIANT_DEDUP_COLUMNS
) -> DataFrame:
    """The *variants* of :func:`catalog_lines`: no repeats, and with the keys for matching."""
    return with_match_keys(dedup_catalog_variants(lines, cells))


def first_variant_per_sku(variants: DataFrame) -> DataFrame:
    """The variant that receives the stock of each SKU."""
    return first_per_group(variants, SKU_KEY, ["row_ord"])


def first_variant_per_parent(variants: DataFrame) -> DataFrame:
    """The variant that receives the one-size stock of each product."""
    return first_per_group(variants, PARENT_KEY, ["row_ord"])


def get_listed_parents(variants: DataFrame) -> DataFrame:
    """One row per feed and product that its catalog knows."""
    return variants.select(*PARENT_KEY).distinct()
