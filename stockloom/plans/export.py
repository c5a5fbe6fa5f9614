"""The main job: build the inventory export and missing report from stock sheets and catalogs."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stockloom.layout import EXPORT_COLUMNS, LINE_KEY, SKU_KEY
from stockloom.operators.catalog import (
    VARIANT_DEDUP_COLUMNS,
    to_catalog_lines,
    to_variants,
)
from stockloom.operators.chosen_columns import build_custom_export_from_table
from stockloom.operators.matching import reconcile
from stockloom.operators.reports import fill_handles, to_missing_report
from stockloom.operators.reshape import to_long_stock
from stockloom.sources.csv_dumps import read_catalog_dump, read_stock_dump
from stockloom.sources.folders import Folder
from stockloom.sources.inputs import InputTables
from stockloom.sources.outputs import OutputTables, store_chosen_export, store_outputs
from stockloom.sources.scratch import output_folder, staged


class MatchingStages(NamedTuple):
    """Intermediate DataFrames of the main job. A plan using several of them reuses their shuffles."""

    sheet: DataFrame
    long_stock: DataFrame
    variants: DataFrame
    reconciled: DataFrame


def match_inputs(
    inputs: InputTables, *, report_unmatched_one_size: bool = False
) -> MatchingStages:
    """Reconcile the stock sheets and catalogs of a data folder."""
    sheet = inputs.stock_sheet()
    stock = to_long_stock(sheet)
    variants = to_variants(to_catalog_lines(inputs.shop_catalog()))
    reconciled = reconcile(
        stock, variants, report_unmatched_one_size=report_unmatched_one_size
    )
    return MatchingStages(sheet, stock, variants, reconciled)


def reconcile_sheets(sheet: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reconcile wide-format stock sheets with raw catalogs."""
    return reconcile(to_long_stock(sheet), to_variants(to_catalog_lines(catalog)))


@contextmanager
def computed_report(inputs: InputTables) -> Iterator[DataFrame]:
    """Yield the missing report, reconciling the inputs once before the ``with`` block starts.

    The report reads the reconciled rows twice, so they are staged. Export-only columns are
    pruned explicitly, as Spark would otherwise carry them through every shuffle.
    """
    stock = to_long_stock(inputs.stock_sheet())
    lines = to_catalog_lines(inputs.shop_catalog()).select(
        *LINE_KEY, *VARIANT_DEDUP_COLUMNS, "sku"
    )
    reconciled = reconcile(stock, to_variants(lines).drop(*VARIANT_DEDUP_COLUMNS))
    pruned = reconciled.select(
        *SKU_KEY, "parent_sku", "wholesaler_sku", "quantity", "source_data"
    )
    with staged(pruned, compression="zstd") as staged_rows:
        yield to_missing_report(staged_rows)


def reconciled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reconciled stock with each row's source stock line and catalog line."""
    return match_inputs(InputTables(spark, data_dir)).reconciled


def inventory_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Write each shop's inventory export and missing report, and return the export.

    Both come from a single read of the inputs and overwrite the previous outputs. An invalid input
    schema fails the job before anything is written. If ``columns`` is given, an export with only
    those columns is written to ``chosen_export`` instead; any catalog column may be requested.
    """
    reconciled = reconciled_rows(spark, data_dir)
    folder = output_folder(spark, output_dir)
    if not columns:
        return store_outputs(reconciled, folder).export
    catalog = InputTables(spark, data_dir).shop_catalog()
    return store_chosen_export(
        build_custom_export_from_table(reconciled, catalog, columns), folder
    )


def missing_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the in-stock items not in the catalog, classified as missing size or missing product."""
    with computed_report(InputTables(spark, data_dir)) as report:
        return OutputTables(output_folder(spark, output_dir)).report.overwrite(report)


def export_csv_dumps(
    spark: SparkSession,
    stock_dir: str,
    catalog_dir: str,
    output_dir: str,
    *,
    line_breaks_in_cells: bool = True,
) -> DataFrame:
    """Run the main job on two folders of CSV dumps, using line order as the sheet row order."""
    sheet = read_stock_dump(spark, stock_dir, line_breaks_in_cells)
    catalog = read_catalog_dump(spark, catalog_dir, line_breaks_in_cells)
    return store_outputs(
        reconcile_sheets(sheet, catalog), Folder(spark, output_dir)
    ).export


def stock_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the stock sheets to one row per line and size, with its SKU and quantity."""
    long_stock = to_long_stock(InputTables(spark, data_dir).stock_sheet())
    return long_stock.select(
        "feed_id", "row_ord", "size_label", "sku", "cell", "quantity"
    )


def catalog_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated catalog variants with normalized SKUs and parent SKUs."""
    return to_variants(to_catalog_lines(InputTables(spark, data_dir).shop_catalog()))


def reconcile_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per feed and SKU in the stock sheets, flagged as matched or missing."""
    return reconciled_rows(spark, data_dir).select(
        "feed_id", *EXPORT_COLUMNS, "source_data"
    )


def missing_report_with_one_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing report including unmatched one-size items, which are omitted by default."""
    stages = match_inputs(InputTables(spark, data_dir), report_unmatched_one_size=True)
    return to_missing_report(stages.reconciled, extra=["one_size"])


def group_fill_handle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reconciled SKU, filling null handles from a matched SKU with the same parent."""
    rows = reconciled_rows(spark, data_dir).dropna(subset="sku")
    return fill_handles(
        rows.select("feed_id", "sku", "parent_sku", "quantity", "handle")
    )
