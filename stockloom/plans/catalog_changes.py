"""Process change data capture (CDC) inserts, updates and deletes for shop catalogs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.layout import LINE_KEY, SKU_KEY
from stockloom.operators.edits import (
    edited_catalog,
    export_differences,
    line_versions,
    retired_skus,
)
from stockloom.operators.graphs import resolve_chains
from stockloom.operators.key_sets import KeySet
from stockloom.plans.export import reconcile_sheets
from stockloom.sources.folders import Folder
from stockloom.sources.inputs import CATALOG_CELL_SCHEMA, InputTables
from stockloom.sources.loads import one_commit
from stockloom.sources.outputs import OutputTables, computed_outputs, store_outputs
from stockloom.sources.scratch import materialize, output_folder
from stockloom.sources.stored_catalog import CatalogStore
from stockloom.sources.stored_table import StoredTable

_VERSION_SCHEMA = (
    f"feed_id long, row_ord long, version_no int, {CATALOG_CELL_SCHEMA}, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz"
)
_CHANGE_SCHEMA = (
    "feed_id long, sku string, change string, old_handle string, new_handle string, "
    "old_quantity double, new_quantity double, was_reported boolean, from_version long"
)


def get_changes_table(folder: Folder) -> StoredTable:
    """Return the export changelog table. ``from_version`` identifies and orders its change sets."""
    return StoredTable(folder / "export_changes", _CHANGE_SCHEMA)


def apply_catalog_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the shops' edits into the stored catalog and return the resulting lines."""
    inputs = InputTables(spark, data_dir)
    catalog = CatalogStore(output_folder(spark, output_dir))
    catalog.adopt(inputs.shop_catalog())
    catalog.merge(inputs.table("catalog_edits"))
    return catalog.lines()


def catalog_row_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of every catalog line, with each version's validity period."""
    inputs = InputTables(spark, data_dir)
    folder = output_folder(spark, output_dir) / "catalog_versions"
    versions = line_versions(inputs.shop_catalog(), inputs.table("catalog_edits"))
    return StoredTable(folder, _VERSION_SCHEMA, LINE_KEY).overwrite(versions)


def export_changes_after_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored outputs from catalog edits; return the changed export rows.

    Only feeds with edits are recomputed. Each is reconciled in full, because editing one line can
    change which variant comes first for another. If ``output_dir`` has no outputs yet, the pre-edit
    outputs are built first. The changes and both outputs are committed atomically, so a failure
    cannot lose changes.
    """
    inputs = InputTables(spark, data_dir)
    sheet = inputs.stock_sheet()
    catalog = inputs.shop_catalog()
    edits = inputs.table("catalog_edits")
    folder = output_folder(spark, output_dir)
    tables = OutputTables(folder)
    if not (tables.export.exists() and tables.report.exists()):
        store_outputs(reconcile_sheets(sheet, catalog), folder)

    edited_feeds = materialize(edits.select("feed_id").distinct())
    edited_keys = KeySet.of(edited_feeds)
    old_outputs = tables.read(edited_keys)
    reported_skus = old_outputs.report.selectExpr(*SKU_KEY, "true AS was_reported")
    reconciled = reconcile_sheets(
        edited_keys.pick(sheet), edited_catalog(edited_keys.pick(catalog), edits)
    )
    with computed_outputs(reconciled) as new_outputs, one_commit(folder):
        differences = export_differences(old_outputs.export, new_outputs.export)
        changes = get_changes_table(folder).append(
            differences.join(reported_skus, list(SKU_KEY), "left")
            .fillna({"was_reported": False})
            .withColumn("from_version", F.lit(tables.export.version()))
        )
        tables.replace(edited_feeds, new_outputs)
    return changes.drop("from_version")


def sku_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every retired SKU to its final successor, following renames transitively."""
    inputs = InputTables(spark, data_dir)
    retired = retired_skus(inputs.shop_catalog(), inputs.table("catalog_edits"))
    final_successors = resolve_chains(
        retired.withColumnsRenamed({"sku": "node", "successor": "target"})
    )
    return final_successors.selectExpr(
        "feed_id",
        "node AS sku",
        "retired_at",
        "target AS final_sku",
        "int(hops) AS hops",
    )
