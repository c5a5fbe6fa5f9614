"""Fill gaps in the main export using manual match reviews and historical stock snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.functions.skus import (
    derive_parent_sku,
    normalize_sku,
    normalize_style_code,
)
from stockloom.layout import EXPORT_COLUMNS, FEED_KEY, SKU_KEY
from stockloom.operators.groups import first_per_group
from stockloom.operators.joins import lookup
from stockloom.operators.levels import SERIES_KEY, to_dated_levels
from stockloom.operators.matching import build_sku_lookup
from stockloom.operators.reports import filter_missing_in_stock, to_export
from stockloom.operators.snapshots import get_adjacent_level
from stockloom.plans.export import match_inputs, reconciled_rows
from stockloom.sources.inputs import InputTables, repartition_if_small


def export_with_confirmed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export plus missing items that reviewers matched to another catalog SKU.

    A pair is confirmed if more reviews approve it than reject it. Each item maps to the catalog
    SKU with the largest vote margin, and is used if the export has no row for that SKU or a lower
    quantity. These rows are flagged ``confirmed`` and have the item as their ``wholesaler_sku``.
    """
    inputs = InputTables(spark, data_dir)
    _, _, variants_df, reconciled_df = match_inputs(inputs)
    item_key = ["feed_id", "wholesaler_sku"]
    reviews_by_pair = inputs.table("match_reviews").groupBy(
        "feed_id",
        normalize_sku("stock_sku").alias("wholesaler_sku"),
        normalize_sku("catalog_sku").alias("sku"),
    )
    vote_margins_df = reviews_by_pair.agg(
        F.expr("count_if(same_item) - count_if(NOT same_item) AS majority")
    )
    catalog_matches_df = lookup(
        vote_margins_df.where("majority > 0"),
        build_sku_lookup(variants_df),
        SKU_KEY,
        "inner",
    )
    recovered_df = (
        filter_missing_in_stock(reconciled_df)
        .select(*item_key, "quantity")
        .join(
            first_per_group(
                catalog_matches_df.where("sku != ''"), item_key, ["-majority", "sku"]
            ),
            item_key,
        )
        .withColumn("parent_sku", derive_parent_sku("sku"))
        .selectExpr("feed_id", *EXPORT_COLUMNS, "true AS confirmed")
    )
    candidates_df = (
        to_export(reconciled_df)
        .selectExpr("*", "false AS confirmed")
        .unionByName(recovered_df)
    )
    deduplicated_df = first_per_group(
        candidates_df, SKU_KEY, ["-quantity", "confirmed", "wholesaler_sku"]
    )
    return deduplicated_df.selectExpr(*candidates_df.columns)


def unreadable_count_stand_ins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last valid stock level and its date for export rows with an unparseable quantity.

    An item absent from a snapshot has level 0. Both values are null if no earlier snapshot
    gives a valid level for the item.
    """
    history_df = InputTables(spark, data_dir).stock_history()
    export_df = to_export(reconciled_rows(spark, data_dir))
    unparseable_df = export_df.where("quantity IS NULL").select(
        *SKU_KEY,
        "handle",
        "wholesaler_sku",
        normalize_style_code("wholesaler_sku").alias("item"),
    )
    latest_snapshots_df = history_df.groupBy("feed_id").agg(
        F.expr("max(counted_at) AS latest_at")
    )
    return (
        lookup(
            unparseable_df,
            _get_last_readable_levels(
                to_dated_levels(repartition_if_small(history_df))
            ),
            ["feed_id", "item"],
        )
        .transform(lookup, latest_snapshots_df, FEED_KEY)
        .selectExpr(
            *SKU_KEY,
            "handle",
            "wholesaler_sku",
            "CASE WHEN on_latest THEN last.level WHEN latest_at IS NOT NULL THEN 0 END AS stand_in",
            "if(on_latest, last.at, latest_at) AS counted_at",
        )
    )


def _get_last_readable_levels(levels_df: DataFrame) -> DataFrame:
    """Flag items in the latest snapshot (``on_latest``) and return their ``last`` valid level."""
    valid_level_expr = """
        CASE
            WHEN quantity IS NOT NULL THEN struct(counted_at AS at, quantity AS level)
            WHEN previous_at IS NOT NULL AND before IS NOT NULL
                THEN struct(previous_at AS at, before AS level)
        END
    """
    return (
        levels_df.withColumn("before", get_adjacent_level(-1))
        .groupBy(*SERIES_KEY)
        .agg(
            F.expr("any(next_at IS NULL) AS on_latest"),
            F.expr(f"max({valid_level_expr}) AS last"),
        )
        .selectExpr("feed_id", "sku AS item", "on_latest", "last")
    )
