"""Match long-format stock to catalog variants, producing one row per SKU.

Both sides are deduplicated on the join key before each join. A skewed SKU or parent, even one
covering a third of a table, therefore reaches the join as a single row, and no join fans out. This
also partitions and sorts both sides by the key, so a sort-merge join adds no shuffle or sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.functions.skus import derive_parent_sku
from stockloom.layout import FEED_KEY, PARENT_KEY, SKU_KEY
from stockloom.operators.catalog import (
    first_variant_per_parent,
    first_variant_per_sku,
    with_match_keys,
)
from stockloom.operators.groups import first_per_group
from stockloom.operators.joins import lookup

# Values of the ``source_data`` column.
MATCHED = "both"
UNMATCHED = "missing"

_STOCK_COLUMNS = ("row_ord", "size_label", "one_size", "sku", "quantity")

# Nulls first, then the largest quantity. Ties prefer sized rows, then the earliest line.
_DEDUP_ORDER = ("-quantity", "one_size", "row_ord")


def reconcile(
    long_stock: DataFrame,
    variants: DataFrame,
    *,
    sheet_key: Sequence[str] = FEED_KEY,
    report_unmatched_one_size: bool = False,
) -> DataFrame:
    """Return the *reconciled* stock, one row per sheet and SKU, from which both outputs derive.

    In addition to the export columns, each row has ``source_data``, the ``row_ord``, ``size_label``
    and ``one_size`` of the retained stock row, and the ``catalog_row_ord`` of its variant.

    ``sheet_key`` lists the columns that identify a sheet, so that multiple sheets of a feed can be
    matched against its catalog at once. One-size items missing from the catalog have a null SKU
    and collapse into one row, unless ``report_unmatched_one_size`` preserves their original SKUs.
    """
    stock = long_stock.selectExpr(*sheet_key, *_STOCK_COLUMNS)
    one_size, sized = route_by_size_kind(with_match_keys(stock))
    parent_lookup = build_one_size_lookup(variants)

    if report_unmatched_one_size:
        one_size_joined = join_one_size_on_parent(one_size, parent_lookup)
        one_size_joined = one_size_joined.withColumn(
            "sku", F.coalesce("sku", "wholesaler_sku")
        )
    else:
        one_size_deduped = first_per_group(
            one_size, [*sheet_key, "parent_sku"], _DEDUP_ORDER
        )
        one_size_joined = one_size_deduped.join(
            parent_lookup.hint("merge"), list(PARENT_KEY), "left"
        )

    # Recomputing parent_sku is cheaper than carrying it through the largest shuffle.
    candidates = union_join_results(one_size_joined, sized).drop("parent_sku")
    deduped = coalesce_wholesaler_sku(max_quantity_per_sku(candidates, sheet_key))
    joined = deduped.join(
        build_sku_lookup(variants).hint("merge"), list(SKU_KEY), "left"
    )
    return match_indicator(joined).withColumn(
        "parent_sku", derive_parent_sku("wholesaler_sku")
    )


def build_one_size_lookup(variants: DataFrame) -> DataFrame:
    """Map each feed and ``parent_sku`` to the ``sku`` that one-size stock is assigned to."""
    first_variants = first_variant_per_parent(
        variants.selectExpr(*PARENT_KEY, "row_ord", "sku")
    )
    return first_variants.drop("row_ord")


def build_sku_lookup(variants: DataFrame) -> DataFrame:
    """Return the catalog attributes used to enrich stock, one row per feed and ``sku``."""
    first_variants = first_variant_per_sku(variants.drop("title", "parent_sku"))
    return first_variants.withColumnRenamed("row_ord", "catalog_row_ord")


def route_by_size_kind(stock: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split long-format stock that has match keys into one-size and sized rows.

    One-size rows later get their SKU from the catalog, so theirs is renamed to ``wholesaler_sku``.
    """
    one_size = stock.where("one_size").withColumnRenamed("sku", "wholesaler_sku")
    return one_size, stock.where("NOT one_size")


def join_one_size_on_parent(one_size: DataFrame, parent_lookup: DataFrame) -> DataFrame:
    """Add the SKU of the product's first variant to each one-size row, or null if unmatched."""
    return lookup(one_size, parent_lookup, PARENT_KEY)


def join_sized_on_sku(sized: DataFrame, sku_lookup: DataFrame) -> DataFrame:
    """Left join each sized row to the first variant with the same SKU."""
    return lookup(sized, sku_lookup, SKU_KEY)


def union_join_results(one_size: DataFrame, sized: DataFrame) -> DataFrame:
    """Union one-size and sized candidate rows. ``wholesaler_sku`` is null for sized rows."""
    return one_size.unionByName(sized, allowMissingColumns=True)


def build_match_candidates(long_stock: DataFrame, variants: DataFrame) -> DataFrame:
    """Return every long-format stock row with its resolved SKU, before deduplication."""
    one_size, sized = route_by_size_kind(with_match_keys(long_stock))
    return union_join_results(
        join_one_size_on_parent(one_size, build_one_size_lookup(variants)), sized
    )


def max_quantity_per_sku(
    df: DataFrame, sheet_key: Sequence[str] = FEED_KEY
) -> DataFrame:
    """Deduplicate by SKU, keeping an unparseable quantity, else the largest. Never sums them."""
    return first_per_group(df, [*sheet_key, "sku"], _DEDUP_ORDER)


def match_indicator(joined: DataFrame) -> DataFrame:
    """Add ``source_data``, indicating whether the row's SKU exists in the catalog."""
    has_match = F.isnotnull("catalog_row_ord")
    return joined.withColumn(
        "source_data", F.when(has_match, MATCHED).otherwise(UNMATCHED)
    )


def coalesce_wholesaler_sku(df: DataFrame) -> DataFrame:
    """Fill ``wholesaler_sku`` from ``sku`` where it is null, as it is for sized rows."""
    return df.withColumn("wholesaler_sku", F.coalesce("wholesaler_sku", "sku"))


def is_matched() -> Column:
    """Return whether a reconciled row's SKU exists in the catalog."""
    return F.expr(f"source_data = '{MATCHED}'")
