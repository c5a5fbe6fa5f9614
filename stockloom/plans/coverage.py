"""Catalog coverage reports: how much wholesaler stock is sellable and which listings are missing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.layout import FEED_KEY, PARENT_KEY, SKU_KEY
from stockloom.operators.catalog import get_listed_parents
from stockloom.operators.groups import top_n_per_group
from stockloom.operators.joins import with_wholesaler
from stockloom.operators.reports import (
    MISSING_PRODUCT,
    MISSING_SIZE,
    product_totals,
    to_export,
    unknown_products,
)
from stockloom.operators.similar_sets import find_similar_feeds
from stockloom.plans.export import catalog_variants, match_inputs, reconciled_rows
from stockloom.sources.inputs import InputTables
from stockloom.sources.scratch import materialize


def match_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sellable share of stock per feed, per wholesaler and overall."""

    def sum_missing_skus_sql(missing_type: str) -> str:
        return f"sum(if(missing_type = '{missing_type}', reported_skus, 0))"

    feed_totals = (
        product_totals(reconciled_rows(spark, data_dir))
        .where("exported_skus + reported_skus > 0")
        .groupBy("feed_id")
        .agg(
            F.expr("sum(exported_skus) AS exported_skus"),
            F.expr(f"{sum_missing_skus_sql(MISSING_SIZE)} AS missing_sizes"),
            F.expr(f"{sum_missing_skus_sql(MISSING_PRODUCT)} AS missing_skus"),
            F.expr("sum(exported_units) AS exported_units"),
            F.expr("sum(reported_units) AS missing_units"),
        )
    )
    metric_columns = feed_totals.columns[1:]
    # A rollup over empty input has no grand total row, so add an all-null placeholder row.
    rows = with_wholesaler(
        feed_totals, InputTables(spark, data_dir).table("feeds")
    ).unionByName(spark.range(1).select(), allowMissingColumns=True)
    rollup = rows.rollup("wholesaler_id", "feed_id").agg(
        F.expr("decode(grouping_id(), 0L, 'feed', 1L, 'wholesaler', 'all') AS grain"),
        F.expr("count(exported_skus) AS feeds"),
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_columns),
    )
    share_expr = (
        "try_divide(exported_units, exported_units + missing_units) AS sellable_share"
    )
    report_rows = rollup.where("feeds > 0 OR grain = 'all'")
    return report_rows.selectExpr(
        "grain", "wholesaler_id", "feed_id", *metric_columns, share_expr
    )


def top_missing_products(
    spark: SparkSession, data_dir: str, *, top_n: int = 10
) -> DataFrame:
    """Return the top products per feed, ranked by units in stock that the catalog does not list."""
    products = product_totals(reconciled_rows(spark, data_dir)).where(
        "reported_skus > 0"
    )
    missing = materialize(products.drop("exported_skus", "exported_units"))
    feed_totals = missing.groupBy("feed_id").agg(
        F.expr("sum(reported_units) AS feed_units")
    )
    ranked = top_n_per_group(
        missing, FEED_KEY, [F.desc("reported_units"), "parent_sku"], top_n
    )
    cumulative_units = "sum(reported_units) OVER (PARTITION BY feed_id ORDER BY place)"
    return ranked.join(feed_totals, "feed_id").selectExpr(
        "feed_id",
        "place",
        "parent_sku",
        "missing_type",
        "reported_skus AS sku_count",
        "reported_units AS units",
        f"{cumulative_units} / feed_units AS running_share",
    )


def wholesaler_listing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unlisted products per wholesaler, with the most common title in its other shops."""
    inputs = InputTables(spark, data_dir)
    stages = match_inputs(inputs)
    wholesalers = inputs.table("feeds").select("feed_id", "wholesaler_id").dropna()
    product_key = ["wholesaler_id", "parent_sku"]

    gaps = (
        unknown_products(product_totals(stages.reconciled))
        .join(wholesalers, "feed_id")
        .groupBy(*product_key)
        .agg(
            F.expr("count(*) AS feeds_missing"),
            F.expr("sum(reported_units) AS missing_units"),
        )
    )
    listings = (
        stages.variants.select(*PARENT_KEY, "title")
        .distinct()
        .join(wholesalers, "feed_id")
    )
    counts = listings.groupBy(*product_key).agg(
        F.expr("count(DISTINCT feed_id) AS feeds_listing")
    )
    common_titles = (
        listings.groupBy(*product_key, "title")
        .agg(F.expr("count(*) AS feeds"))
        .groupBy(*product_key)
        .agg(
            F.expr(
                "min_by(title, (-feeds, title)) FILTER (WHERE title != '') AS common_title"
            )
        )
    )
    enriched = gaps.join(counts, product_key, "left").join(
        common_titles, product_key, "left"
    )
    return enriched.fillna({"feeds_listing": 0})


def similar_catalogs(
    spark: SparkSession, data_dir: str, *, min_similarity: float = 0.8
) -> DataFrame:
    """Find pairs of shops with near-duplicate catalogs, which can fill each other's listing gaps.

    Identical product sets are always found. The search is approximate and tuned for a Jaccard
    similarity of 0.8, so recall drops as ``min_similarity`` falls below that.
    """
    parents = get_listed_parents(catalog_variants(spark, data_dir)).where(
        "parent_sku != ''"
    )
    feed_items = materialize(parents.withColumnRenamed("parent_sku", "item"))
    pairs = find_similar_feeds(feed_items, min_similarity)
    return pairs.withColumnsRenamed({"size_a": "parents_a", "size_b": "parents_b"})


def export_audit_sample(
    spark: SparkSession, data_dir: str, *, size: int = 20, seed: int = 1
) -> DataFrame:
    """Return a uniform, deterministic sample of each feed's export for a manual recount.

    Selects the rows with the lowest hash of seed, feed and SKU, so the sample is independent of
    storage and partitioning. ``weight`` is the number of export rows each sampled row represents.
    """
    rows = to_export(reconciled_rows(spark, data_dir))
    export = materialize(rows.select(*SKU_KEY, "handle", "quantity"))
    sample = top_n_per_group(
        export, FEED_KEY, [F.xxhash64(F.lit(seed), *SKU_KEY), "sku"], size
    )
    weights = export.groupBy("feed_id").agg(
        F.expr(f"greatest(count(*) / {size}, 1) AS weight")
    )
    return sample.drop("place").join(weights, "feed_id")
