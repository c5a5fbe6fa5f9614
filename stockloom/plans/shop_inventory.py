"""Compare the export with the shops' inventory levels and upsert it into them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.functions.skus import normalize_sku
from stockloom.layout import SKU_KEY
from stockloom.operators.edits import newer_rows
from stockloom.operators.groups import last_per_group
from stockloom.operators.joins import of_feeds, with_wholesaler
from stockloom.operators.reports import to_export
from stockloom.plans.export import match_inputs, reconciled_rows
from stockloom.sources.folders import Folder
from stockloom.sources.inputs import InputTables
from stockloom.sources.outputs import EXPORT_SCHEMA
from stockloom.sources.scratch import output_folder, staged
from stockloom.sources.stored_table import StoredTable

READING_ORDER = ("updated_at", "level_id")

_LEVEL_SCHEMA = (
    "feed_id long, sku string, quantity double, updated_at timestamp_ntz, level_id long"
)
_OUTCOME_SCHEMA = f"{_LEVEL_SCHEMA}, old_quantity double, outcome string"
_IMPORTABLE_FILTER = "sku != '' AND quantity IS NOT NULL"


def get_levels_table(folder: Folder) -> StoredTable:
    """Return the table of current levels per SKU, versioned by the last ingested shop reading."""
    return StoredTable(folder / "current_levels", _LEVEL_SCHEMA, SKU_KEY)


def upsert_shop_levels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the export into the stored shop levels and return the outcome for each SKU.

    Readings newer than those stored are ingested first. SKUs absent from the export keep their
    level. Export rows without a SKU or a quantity are quarantined in ``rejected_levels``.
    """
    folder = output_folder(spark, output_dir)
    levels_table = get_levels_table(folder)
    readings_df = _read_shop_levels(InputTables(spark, data_dir)).selectExpr(
        *SKU_KEY, "double(available) AS quantity", *READING_ORDER
    )
    with staged(to_export(reconciled_rows(spark, data_dir))) as export_df:
        levels_table.upsert(
            newer_rows(readings_df, levels_table.read(), SKU_KEY, READING_ORDER)
        )
        rejected_df = export_df.where(f"NOT ({_IMPORTABLE_FILTER})")
        StoredTable(folder / "rejected_levels", EXPORT_SCHEMA).overwrite(rejected_df)
        merged_df = _merge_export_into_levels(
            levels_table.read(), export_df.where(_IMPORTABLE_FILTER)
        )
        outcomes_df = StoredTable(folder / "last_import", _OUTCOME_SCHEMA).overwrite(
            merged_df
        )
    levels_table.upsert(outcomes_df.where("outcome IN ('inserted', 'updated')"))
    return outcomes_df.select(*SKU_KEY, "old_quantity", "quantity", "outcome")


def oversold_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKUs whose available quantity in a shop exceeds the wholesaler's stock.

    Feeds without a stock sheet and SKUs with an unparseable quantity are excluded because their
    supply is unknown.
    """
    inputs = InputTables(spark, data_dir)
    match_result = match_inputs(inputs)
    export_df = to_export(match_result.reconciled)
    oversold_df = (
        last_per_group(_read_shop_levels(inputs), SKU_KEY, READING_ORDER)
        .join(
            export_df.selectExpr(*SKU_KEY, "quantity", "true AS exported"),
            list(SKU_KEY),
            "left",
        )
        .where("exported IS NULL OR quantity IS NOT NULL")
        .selectExpr(
            *SKU_KEY,
            "available",
            "greatest(quantity, 0) AS supply",
            "available - greatest(quantity, 0) AS excess",
            "exported IS NOT NULL AS exported",
            "updated_at",
        )
        .where("excess > 0")
    )
    return of_feeds(oversold_df, match_result.sheet.select("feed_id").distinct())


def overcommitted_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKUs whose combined availability across several shops exceeds the wholesaler's stock.

    Each shop's export contains the wholesaler's full quantity, so this can happen even when no
    single shop oversells. Supply is the maximum valid quantity across their exports. Every shop's
    available quantity counts against it, even if the SKU is absent from that shop's export.
    """
    inputs = InputTables(spark, data_dir)
    item_key = ["wholesaler_id", "sku"]
    export_df = with_wholesaler(
        to_export(reconciled_rows(spark, data_dir)), inputs.table("feeds")
    )
    supply_df = export_df.groupBy(*item_key).agg(
        F.expr("max(if(quantity < 0, 0, quantity)) AS supply")
    )
    available_df = last_per_group(
        _read_shop_levels(inputs), SKU_KEY, READING_ORDER
    ).where("available > 0")
    return (
        with_wholesaler(available_df, inputs.table("feeds"))
        .groupBy(*item_key)
        .agg(F.expr("count(*) AS shops_offering"), F.expr("sum(available) AS offered"))
        .join(supply_df, item_key)
        .selectExpr("*", "offered - supply AS excess")
        .where("shops_offering >= 2 AND excess > 0")
    )


def _read_shop_levels(inputs: InputTables) -> DataFrame:
    return (
        inputs.table("shop_levels")
        .withColumn("sku", normalize_sku("sku"))
        .where("sku != ''")
    )


def _merge_export_into_levels(levels_df: DataFrame, export_df: DataFrame) -> DataFrame:
    outcome_expr = """
        CASE
            WHEN known IS NULL THEN 'inserted'
            WHEN incoming IS NULL THEN 'untouched'
            WHEN incoming = quantity THEN 'unchanged'
            ELSE 'updated'
        END AS outcome
    """
    return (
        levels_df.selectExpr("*", "true AS known")
        .join(
            export_df.selectExpr(*SKU_KEY, "quantity AS incoming"),
            list(SKU_KEY),
            "full",
        )
        .selectExpr(
            *SKU_KEY,
            *READING_ORDER,
            outcome_expr,
            "quantity AS old_quantity",
            "coalesce(incoming, quantity) AS quantity",
        )
    )
