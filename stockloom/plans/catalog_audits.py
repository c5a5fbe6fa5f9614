"""Audit the catalog for lines that receive no stock, or incorrect stock, from the main job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.functions.skus import normalize_sku
from stockloom.layout import FEED_KEY, LINE_KEY, PARENT_KEY, SKU_KEY
from stockloom.operators.catalog import VARIANT_DEDUP_COLUMNS, to_catalog_lines
from stockloom.operators.graphs import find_connected_components
from stockloom.operators.joins import lookup
from stockloom.operators.reports import filter_missing_in_stock, to_export
from stockloom.plans.export import catalog_variants, match_inputs
from stockloom.sources.inputs import InputTables
from stockloom.sources.scratch import materialize


def catalog_dropped_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-empty SKUs dropped by variant deduplication, with any stock reported as missing."""
    inputs = InputTables(spark, data_dir)
    lines = to_catalog_lines(inputs.shop_catalog())
    _, _, variants, reconciled = match_inputs(inputs)
    sku_stats = lines.groupBy("feed_id", normalize_sku("sku").alias("sku")).agg(
        F.min(F.struct("row_ord", *VARIANT_DEDUP_COLUMNS)).alias("first"),
        F.expr("count(*) AS dropped_rows"),
    )
    dropped_skus = (
        sku_stats.join(variants.select(*SKU_KEY).distinct(), list(SKU_KEY), "left_anti")
        .where("sku != ''")
        .select(*SKU_KEY, "first.*", "dropped_rows")
    )
    variant_key = ["feed_id", *VARIANT_DEDUP_COLUMNS]
    retained_variants = variants.selectExpr(
        *variant_key, "row_ord AS kept_row_ord", "sku AS kept_sku"
    )
    reported_missing = filter_missing_in_stock(reconciled)
    return (
        lookup(dropped_skus, retained_variants, variant_key, "inner")
        .join(
            reported_missing.selectExpr(*SKU_KEY, "quantity AS reported_quantity"),
            list(SKU_KEY),
            "left",
        )
        .drop(*VARIANT_DEDUP_COLUMNS)
    )


def catalog_sku_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKUs shared by multiple variants, of which only the first receives stock."""
    variants = catalog_variants(spark, data_dir).where("sku != ''")
    # Pre-aggregate by handle so that each SKU collects only one row per distinct handle.
    handle_stats = variants.groupBy(*SKU_KEY, "handle").agg(
        F.expr("count(*) AS variants"), F.expr("min(row_ord) AS row_ord")
    )
    sku_stats = handle_stats.groupBy(*SKU_KEY).agg(
        F.expr("sum(variants) AS variant_count"),
        F.expr("min(row_ord) AS first_row_ord"),
        F.expr("min_by(handle, row_ord) AS first_handle"),
        F.expr("sort_array(collect_list(handle)) AS handles"),
    )
    return sku_stats.where("variant_count >= 2")


def unstocked_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return variants left with stale stock because the export never updates them, with a reason."""
    sheet, _, variants, reconciled = match_inputs(InputTables(spark, data_dir))
    export = to_export(reconciled)
    exported_products = export.selectExpr(
        *PARENT_KEY, "true AS has_exported_sibling"
    ).distinct()
    feeds_with_sheet = sheet.selectExpr("feed_id", "true AS has_sheet").distinct()
    reason_sql = """
        CASE
            WHEN sku = '' THEN 'no_sku'
            WHEN has_sheet IS NULL THEN 'no_sheet'
            WHEN has_exported_sibling THEN 'variant'
            ELSE 'product'
        END AS reason
    """
    return (
        lookup(variants, export.select(*SKU_KEY), SKU_KEY, "left_anti")
        .transform(lookup, exported_products, PARENT_KEY)
        .transform(lookup, feeds_with_sheet, FEED_KEY)
        .selectExpr(*LINE_KEY, "handle", "sku", "parent_sku", reason_sql)
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components, linked directly or transitively by shared SKUs."""
    variants = catalog_variants(spark, data_dir).where("handle != ''")
    listings = materialize(variants.select(*SKU_KEY, "handle"))
    # Link each handle to its SKU's minimum handle, which connects them without generating all pairs.
    shared_skus = (
        listings.where("sku != ''")
        .groupBy(*SKU_KEY)
        .agg(F.expr("min(handle) AS low"), F.expr("max(handle) AS highest"))
        .where("low != highest")
    )
    edges = lookup(listings, shared_skus, SKU_KEY, "inner").where("handle != low")
    components = find_connected_components(
        edges.selectExpr("feed_id", "handle AS high", "low")
    )
    component_sizes = components.groupBy("feed_id", "root").agg(
        F.expr("count(*) + 1 AS size")
    )
    members = lookup(components, component_sizes, ["feed_id", "root"]).unionByName(
        component_sizes.selectExpr("*", "root AS node")
    )
    handles = listings.selectExpr("feed_id", "handle AS node").distinct()
    return handles.join(members, ["feed_id", "node"], "left").selectExpr(
        "feed_id",
        "node AS handle",
        "coalesce(root, node) AS family_handle",
        "coalesce(size, 1) AS family_size",
    )
