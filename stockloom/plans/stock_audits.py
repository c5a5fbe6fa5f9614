"""Data quality checks for stock sheet entries that the main job drops or exports incorrectly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.functions.quantities import kept_quantity, parse_quantity
from stockloom.functions.skus import (
    normalize_sku,
    normalize_style_code,
    derive_style_parent_sku,
)
from stockloom.layout import LINE_KEY, PARENT_KEY, SKU_KEY
from stockloom.operators.catalog import first_variant_per_sku
from stockloom.operators.joins import lookup
from stockloom.operators.matching import build_match_candidates, is_matched
from stockloom.operators.reports import filter_missing_in_stock
from stockloom.operators.reshape import (
    unpivot_non_blank_cells,
    filter_sized_styles,
    to_long_stock,
    with_line_totals,
)
from stockloom.plans.export import catalog_variants, match_inputs
from stockloom.sources.inputs import InputTables
from stockloom.sources.scratch import output_folder
from stockloom.sources.stored_table import StoredTable

TOTAL_TOLERANCE = 1e-6

_FAULT_SCHEMA = "feed_id long, row_ord long, style_no string, size_label string, cell string, fault string"


def stock_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock lines whose stated total is blank, unparseable or not the sum of their cells."""
    lines = with_line_totals(InputTables(spark, data_dir).stock_sheet())
    problem_expr = f"""
        CASE
            WHEN coalesce(total, '') = '' THEN 'no_total'
            WHEN stated_total IS NULL THEN 'unreadable_total'
            WHEN abs(stated_total - cell_sum) > {TOTAL_TOLERANCE} THEN 'differs'
        END AS problem
    """
    return (
        lines.withColumn("stated_total", parse_quantity("total"))
        .selectExpr(
            *LINE_KEY,
            "style_no",
            "stated_total",
            "cell_sum",
            "unreadable_cells",
            problem_expr,
        )
        .where("problem IS NOT NULL")
    )


def stock_cell_faults(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine stock cells that would be dropped or exported incorrectly, with the reason."""
    cells = unpivot_non_blank_cells(InputTables(spark, data_dir).stock_sheet())
    fault_expr = """
        CASE
            WHEN quantity = 0 THEN NULL
            WHEN skipped IS NOT NULL THEN skipped
            WHEN quantity IS NULL THEN 'unreadable'
            WHEN quantity < 0 THEN 'negative'
            WHEN quantity != rint(quantity) THEN 'fraction'
        END AS fault
    """
    table = StoredTable(
        output_folder(spark, output_dir) / "quarantined_cells", _FAULT_SCHEMA
    )
    return table.overwrite(cells.selectExpr("*", fault_expr).where("fault IS NOT NULL"))


def repeated_sku_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sized SKUs with stock on multiple lines, with their retained and summed quantities."""
    sized_df = to_long_stock(InputTables(spark, data_dir).stock_sheet()).where(
        "NOT one_size"
    )
    sku_stats = sized_df.groupBy("feed_id", normalize_sku("sku").alias("sku")).agg(
        F.expr("count(*) AS line_count"),
        F.expr("count_if(quantity IS NULL) AS unreadable_lines"),
        F.expr("min(row_ord) AS first_row_ord"),
        F.expr("sum(quantity) AS summed_quantity"),
        kept_quantity("quantity").alias("kept_quantity"),
        F.expr("count_if(quantity IS DISTINCT FROM 0) AS competing_lines"),
    )
    return sku_stats.where("competing_lines >= 2").drop("competing_lines")


def parent_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parent SKUs shared by multiple styles due to truncation at the first hyphen."""
    lines = InputTables(spark, data_dir).stock_sheet().where("style_no != ''")
    parent_stats = (
        lines.withColumns(
            {
                "parent_sku": derive_style_parent_sku("style_no"),
                "style": normalize_style_code("style_no"),
            }
        )
        .groupBy(*PARENT_KEY)
        .agg(
            F.expr("count(DISTINCT style) AS style_count"),
            F.expr("count(*) AS line_count"),
            F.expr("count_if(size_f != '') AS one_size_lines"),
            F.expr("min(style) AS first_style"),
            F.expr("max(style) AS last_style"),
        )
    )
    return parent_stats.where("style_count >= 2")


def stock_unit_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each stock sheet's units by outcome: exported, reported missing, or drop reason."""
    sheet, long_stock, variants, reconciled = match_inputs(InputTables(spark, data_dir))
    cell_key = [*LINE_KEY, "size_label"]
    retained_df = reconciled.where("quantity > 0").select(*cell_key, "source_data")
    outcome = (
        F.when(F.isnull("sku"), "unknown_one_size")
        .when(F.isnull("source_data"), "superseded")
        .when(is_matched(), "exported")
        .otherwise("reported")
    )
    candidates_df = build_match_candidates(long_stock, variants).join(
        retained_df, cell_key, "left"
    )
    skipped_df = unpivot_non_blank_cells(sheet).where("skipped IS NOT NULL")
    return (
        candidates_df.select("feed_id", outcome.alias("fate"), "quantity")
        .unionByName(skipped_df.selectExpr("feed_id", "skipped AS fate", "quantity"))
        .where("quantity > 0")
        .groupBy("feed_id", "fate")
        .agg(F.expr("count(*) AS cell_count"), F.expr("sum(quantity) AS units"))
    )


def phantom_zero_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find variants exported as 0 only because a blank one-size cell was matched to them.

    Each row includes any negative quantity masked by the zero, and the product's missing units.
    """
    sheet, long_stock, variants, reconciled = match_inputs(InputTables(spark, data_dir))
    negative_quantities = (
        build_match_candidates(long_stock.where("quantity < 0"), variants)
        .groupBy(*SKU_KEY)
        .agg(F.expr("min(quantity) AS hidden_quantity"))
    )
    missing_units = (
        filter_missing_in_stock(reconciled)
        .groupBy(*PARENT_KEY)
        .agg(F.expr("sum(quantity) AS missing_units"))
    )
    return (
        reconciled.where(is_matched() & F.col("one_size"))
        .join(filter_sized_styles(sheet).select(*LINE_KEY), list(LINE_KEY))
        .join(negative_quantities, list(SKU_KEY), "left")
        .join(missing_units, list(PARENT_KEY), "left")
        .selectExpr(
            *SKU_KEY,
            "handle",
            "row_ord AS stock_row_ord",
            "hidden_quantity",
            "coalesce(missing_units, 0) AS missing_units",
        )
    )


def ambiguous_one_size_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-size lines whose product has multiple SKUs; the first gets the full quantity."""
    lines = (
        InputTables(spark, data_dir)
        .stock_sheet()
        .where("style_no != '' AND size_f != ''")
    )
    items = lines.select(
        *LINE_KEY,
        derive_style_parent_sku("style_no").alias("parent_sku"),
        parse_quantity("size_f").alias("quantity"),
    )
    variants = catalog_variants(spark, data_dir).select(
        *PARENT_KEY, "sku", "handle", "row_ord"
    )
    variants_by_parent = first_variant_per_sku(variants).groupBy(*PARENT_KEY)
    first_variants = variants_by_parent.agg(
        F.expr("min_by(sku, row_ord) AS chosen_sku"),
        F.expr("min_by(handle, row_ord) AS handle"),
        F.expr("count(*) - 1 AS other_skus"),
    )
    return lookup(items, first_variants.where("other_skus > 0"), PARENT_KEY, "inner")
