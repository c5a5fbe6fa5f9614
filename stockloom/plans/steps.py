"""Intermediate results of the main job, for tracing an input line to its output row.

Each function is named after the operator or expression whose result it returns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.functions import quantities, skus, times
from stockloom.layout import (
    CATALOG_COLUMNS,
    FEED_KEY,
    LINE_KEY,
    REQUIRED_CATALOG_COLUMNS,
    SKU_KEY,
    size_columns,
    size_label,
)
from stockloom.operators import catalog, matching, reports, reshape
from stockloom.operators.ordered import position, with_running_aggregates
from stockloom.plans.export import catalog_variants, reconciled_rows
from stockloom.sources.inputs import InputTables

_CELL_KEY = (*LINE_KEY, "size_label")
_LONG_STOCK_COLUMNS = (*_CELL_KEY, "sku", "cell")
_KEYED_STOCK_COLUMNS = (
    *_CELL_KEY,
    "one_size",
    "sku",
    "parent_sku",
    "wholesaler_sku",
    "quantity",
)


def scan_stock_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stock sheets as strings and validate their column layout."""
    return InputTables(spark, data_dir).stock_sheet()


def fill_blank_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the blank quantity cells of the stock sheets with 0."""
    return reshape.fill_blank_cells(scan_stock_sheet(spark, data_dir))


def filter_sized_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sized stock lines, i.e. those whose one-size cell is blank."""
    return reshape.filter_sized_styles(scan_stock_sheet(spark, data_dir))


def select_size_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the style and the zero-filled size columns of the sized lines."""
    sized_df = reshape.fill_blank_cells(filter_sized_styles(spark, data_dir))
    return reshape.select_size_columns(sized_df)


def unpivot_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each sized line that has a style into one row per size."""
    wide_df = select_size_columns(spark, data_dir).where("wholesaler_sku != ''")
    return reshape.unpivot_sizes(wide_df).select(*_LONG_STOCK_COLUMNS)


def unpivot_one_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for the one-size cell of each line that has a style."""
    lines = fill_blank_cells(spark, data_dir).where("style_no != ''")
    return reshape.unpivot_one_size(lines).select(*_LONG_STOCK_COLUMNS)


def union_stock_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the sized and one-size rows and parse the quantity in each cell."""
    sized_df = unpivot_sizes(spark, data_dir)
    one_size_df = unpivot_one_size(spark, data_dir)
    return reshape.union_stock_rows(sized_df, one_size_df)


def strip_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock line's style with and without its annotation."""
    bare_style = skus.strip_annotation("style_no").alias("bare_style")
    return scan_stock_sheet(spark, data_dir).select(*LINE_KEY, "style_no", bare_style)


def build_variant_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the variant SKU for each stock line's style and each size in the sheet."""
    sheet = scan_stock_sheet(spark, data_dir).where("style_no != ''")
    labels = F.lit([size_label(size) for size in size_columns(sheet.columns)])
    sizes = sheet.select(*LINE_KEY, "style_no", F.explode(labels).alias("size_label"))
    return sizes.withColumn("sku", skus.build_variant_sku("style_no", "size_label"))


def parse_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct non-blank cell value with its frequency and parsed quantity."""
    cells = reshape.unpivot_non_blank_cells(scan_stock_sheet(spark, data_dir))
    value_counts = cells.groupBy("cell").agg(F.expr("count(*) AS cell_count"))
    return value_counts.withColumn("quantity", quantities.parse_quantity("cell"))


def scan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalogs as strings, with empty strings for blank cells."""
    return catalog.to_catalog_lines(InputTables(spark, data_dir).shop_catalog())


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the required catalog columns to the full schema, as if optional ones were absent."""
    required_df = scan_catalog(spark, data_dir).select(
        *LINE_KEY, *REQUIRED_CATALOG_COLUMNS
    )
    return catalog.conform_columns(required_df, LINE_KEY + CATALOG_COLUMNS)


def normalize_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog line's raw SKU and the normalized SKU used for matching."""
    normalized_sku = skus.normalize_sku("sku").alias("normalized_sku")
    return scan_catalog(spark, data_dir).select(*LINE_KEY, "sku", normalized_sku)


def derive_parent_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog line's normalized SKU and parent SKU."""
    return catalog.with_match_keys(
        scan_catalog(spark, data_dir).select(*LINE_KEY, "sku")
    )


def dedup_catalog_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalog lines, keeping the first occurrence with its raw SKU."""
    return catalog.dedup_catalog_variants(scan_catalog(spark, data_dir))


def first_variant_per_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first variant of each product, to which one-size stock is assigned."""
    return catalog.first_variant_per_parent(catalog_variants(spark, data_dir))


def route_by_size_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return long-format stock with ``sku`` on sized rows and ``wholesaler_sku`` on the rest."""
    return matching.union_join_results(*_route_stock_rows(spark, data_dir)).select(
        *_KEYED_STOCK_COLUMNS
    )


def join_one_size_on_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each one-size row to the SKU of its product's first variant."""
    one_size_df, _ = _route_stock_rows(spark, data_dir)
    parent_lookup = matching.build_one_size_lookup(catalog_variants(spark, data_dir))
    return matching.join_one_size_on_parent(one_size_df, parent_lookup).select(
        *_KEYED_STOCK_COLUMNS
    )


def join_sized_on_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sized row to the first catalog variant with the same SKU."""
    _, sized_df = _route_stock_rows(spark, data_dir)
    sku_lookup = matching.build_sku_lookup(catalog_variants(spark, data_dir))
    joined_df = matching.join_sized_on_sku(sized_df, sku_lookup)
    return joined_df.select(*_CELL_KEY, "sku", "quantity", "catalog_row_ord", "handle")


def match_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each sized row as found in the catalog or missing from it."""
    return matching.match_indicator(join_sized_on_sku(spark, data_dir))


def union_join_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stock rows keyed by their resolved SKU, before deduplication."""
    long_stock = reshape.to_long_stock(scan_stock_sheet(spark, data_dir))
    return matching.build_match_candidates(
        long_stock, catalog_variants(spark, data_dir)
    ).select(*_KEYED_STOCK_COLUMNS)


def max_quantity_per_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stock rows by quantity, keeping one row per SKU."""
    return matching.max_quantity_per_sku(union_join_results(spark, data_dir))


def coalesce_wholesaler_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in the wholesaler's SKU on each deduplicated row."""
    return matching.coalesce_wholesaler_sku(max_quantity_per_sku(spark, data_dir))


def filter_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export rows without persisting them."""
    return reports.to_export(reconciled_rows(spark, data_dir))


def classify_missing_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reconciled row with the ``missing_type`` it would be reported under."""
    classified_df = reports.classify_missing_type(reconciled_rows(spark, data_dir))
    return classified_df.select(*SKU_KEY, "parent_sku", "source_data", "missing_type")


def filter_missing_in_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing report rows without persisting them."""
    return reports.to_missing_report(reconciled_rows(spark, data_dir))


def sort_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the reconciled rows within each feed, ordered by SKU."""
    df = reconciled_rows(spark, data_dir).select(*SKU_KEY)
    return _with_row_number(df, reports.sku_order())


def sort_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the export rows within each feed, in published order."""
    df = filter_matched(spark, data_dir).select(*SKU_KEY, "quantity")
    return _with_row_number(df, reports.export_order())


def sort_missing_by_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the missing report rows within each feed, in published order."""
    df = filter_missing_in_stock(spark, data_dir).select(*SKU_KEY, "parent_sku")
    return _with_row_number(df, reports.report_order())


def format_run_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of each refresh flag write in run log format, for searching the log."""
    flag_writes = InputTables(spark, data_dir).table("refresh_requests")
    log_time = times.format_run_timestamp("set_at").alias("log_time")
    return flag_writes.select("request_id", "feed_id", log_time).distinct()


def _route_stock_rows(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    long_stock = reshape.to_long_stock(scan_stock_sheet(spark, data_dir))
    return matching.route_by_size_kind(catalog.with_match_keys(long_stock))


def _with_row_number(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    return with_running_aggregates(df, FEED_KEY, order, position=position())
