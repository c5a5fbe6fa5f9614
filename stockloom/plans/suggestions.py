"""Suggest catalog changes that would resolve items in the missing report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.functions.skus import (
    to_fuzzy_match_key,
    normalize_sku,
    extract_size_suffix,
)
from stockloom.layout import PARENT_KEY, SKU_KEY
from stockloom.operators.catalog import get_listed_parents
from stockloom.operators.groups import first_per_group
from stockloom.operators.joins import lookup
from stockloom.operators.matching import build_sku_lookup
from stockloom.operators.reports import (
    MISSING_SIZE,
    filter_missing_in_stock,
    product_totals,
    to_missing_report,
    unknown_products,
)
from stockloom.operators.spelling import find_fuzzy_matches
from stockloom.plans.export import match_inputs
from stockloom.sources.inputs import InputTables
from stockloom.sources.scratch import materialize, output_folder
from stockloom.sources.stored_table import StoredTable

# The normalized name of the catalog option that holds a variant's size.
SIZE_OPTION_NAME = "SIZE"

_DRAFT_SCHEMA = (
    "feed_id long, sku string, handle string, title string, size_option int, size_label string, "
    "quantity double"
)


def loose_sku_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match missing items to catalog SKUs, ignoring whitespace, separators and annotations."""
    _, _, variants, reconciled = match_inputs(InputTables(spark, data_dir))
    missing_df = filter_missing_in_stock(reconciled).select(
        *SKU_KEY, "quantity", to_fuzzy_match_key("sku").alias("form")
    )
    skus_by_match_key = build_sku_lookup(variants).groupBy(
        "feed_id", to_fuzzy_match_key("sku").alias("form")
    )
    suggestions = skus_by_match_key.agg(
        F.expr("min_by(sku, catalog_row_ord) AS suggested_sku"),
        F.expr("min_by(handle, catalog_row_ord) AS handle"),
        F.expr("count(*) AS candidate_count"),
    )
    matches = lookup(
        missing_df.where("form != ''"), suggestions, ["feed_id", "form"], "inner"
    )
    return matches.drop("form")


def near_parent_suggestions(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Fuzzy-match each unknown product's parent SKU to catalog products with no exported SKUs."""
    _, _, variants, reconciled = match_inputs(InputTables(spark, data_dir))
    listed_parents = get_listed_parents(variants).withColumn("listed", F.lit(True))
    products = product_totals(reconciled).join(listed_parents, list(PARENT_KEY), "full")
    unexported_df = materialize(
        products.where("parent_sku != '' AND coalesce(exported_skus, 0) = 0")
    )
    matches = find_fuzzy_matches(
        unknown_products(unexported_df).selectExpr("feed_id", "parent_sku AS code"),
        unexported_df.where("listed").selectExpr("feed_id", "parent_sku AS candidate"),
        count,
    )
    return matches.selectExpr(
        "feed_id",
        "code AS parent_sku",
        "place",
        "candidate AS suggested_parent",
        "distance",
    )


def draft_missing_variants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a draft catalog line for each missing size, based on its product's first variant."""
    _, _, variants, reconciled = match_inputs(InputTables(spark, data_dir))
    size_option = F.coalesce(
        *(
            F.when(normalize_sku(f"option{number}_name") == SIZE_OPTION_NAME, number)
            for number in (1, 2, 3)
        )
    )
    listings = variants.groupBy(*PARENT_KEY, "handle").agg(
        F.expr("min(row_ord) AS row_ord"),
        F.expr(
            "coalesce(min_by(title, row_ord) FILTER (WHERE title != ''), '') AS title"
        ),
        F.min_by(size_option, "row_ord").alias("size_option"),
    )
    templates = first_per_group(listings, PARENT_KEY, ["row_ord"])
    missing_sizes = to_missing_report(reconciled).where(
        F.col("missing_type") == MISSING_SIZE
    )
    drafts = lookup(missing_sizes, templates, PARENT_KEY).withColumn(
        "size_label", extract_size_suffix("sku")
    )
    table = StoredTable(
        output_folder(spark, output_dir) / "draft_variants", _DRAFT_SCHEMA
    )
    return table.overwrite(drafts)
