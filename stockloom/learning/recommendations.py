"""Recommend products missing from a shop's catalog, based on what similar shops list.

A product in a shop's catalog is a positive example (``chosen``), and any other product in its
missing report is a negative one. The more the catalogs of one wholesaler's shops overlap, the more
MinHash cohorts they share. Aggregating votes per cohort therefore weights every other shop by its
similarity without a pairwise join (Das et al., "Google News Personalization", 2007).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.layout import FEED_KEY, PARENT_KEY
from stockloom.operators.catalog import get_listed_parents
from stockloom.operators.joins import lookup, with_wholesaler
from stockloom.operators.ordered import position, with_running_aggregates
from stockloom.operators.reports import product_totals, unknown_products
from stockloom.operators.similar_sets import find_shared_buckets
from stockloom.plans.export import match_inputs
from stockloom.sources.inputs import InputTables
from stockloom.sources.scratch import materialize

# Shops with catalog Jaccard similarity s share 16 * s^3 cohorts on average, with one vote in each.
COHORTS_PER_SHOP = 16
HASHES_PER_COHORT = 3

# Weight, in votes, of the prior: the product's popularity across all shops of the wholesaler.
POPULARITY_PRIOR_WEIGHT = 4


def recommend_missing_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each shop's unknown products by the probability that a similar shop lists them."""
    inputs = InputTables(spark, data_dir)
    matching = match_inputs(inputs)
    products = product_totals(matching.reconciled)
    unknown = unknown_products(products).selectExpr(
        *PARENT_KEY, "reported_units AS units"
    )
    interactions = (
        get_listed_parents(matching.variants)
        .withColumn("chosen", F.lit(True))
        .join(unknown, list(PARENT_KEY), "full")
        .fillna({"chosen": False})
        .where("parent_sku != ''")
    )
    scored = score_unlisted_products(
        materialize(with_wholesaler(interactions, inputs.table("feeds")))
    )
    order_by = [-F.col("score"), -F.col("units"), "parent_sku"]
    return with_running_aggregates(scored, FEED_KEY, order_by, place=position()).select(
        "feed_id",
        "place",
        "parent_sku",
        "score",
        "units",
        "shops_listing",
        "shops_offered",
    )


def score_unlisted_products(interactions: DataFrame) -> DataFrame:
    """Return the unlisted products with their ``score`` and unweighted popularity counts.

    ``interactions`` has one row per feed and ``parent_sku``, with ``wholesaler_id`` and ``chosen``.
    A shop's own row is excluded from its score and counts.
    """
    unlisted = interactions.where("NOT chosen")
    product_key = ["wholesaler_id", "parent_sku"]
    popularity = interactions.groupBy(*product_key).agg(
        F.expr("count_if(chosen) AS shops_listing"),
        F.expr("count(*) - 1 AS shops_offered"),
    )
    prior_expr = "(shops_listing + 1) / (shops_offered + 2)"
    score_expr = f"(votes_for + {POPULARITY_PRIOR_WEIGHT} * {prior_expr}) / (votes + {POPULARITY_PRIOR_WEIGHT}) AS score"
    return (
        lookup(unlisted, popularity, product_key)
        .join(_aggregate_cohort_votes(interactions), list(PARENT_KEY), "left")
        .fillna(0, ["votes_for", "votes"])
        .selectExpr("* EXCEPT (chosen, votes_for, votes)", score_expr)
    )


def _aggregate_cohort_votes(interactions: DataFrame) -> DataFrame:
    """Sum the positive and total votes for each unlisted product across its shop's cohorts."""
    catalogs = interactions.where("chosen").selectExpr(
        "feed_id", "(wholesaler_id, parent_sku) AS item"
    )
    cohorts = find_shared_buckets(catalogs, COHORTS_PER_SHOP, HASHES_PER_COHORT)
    votes = lookup(
        interactions.select(*PARENT_KEY, "chosen"), cohorts, FEED_KEY, "inner"
    )
    cohort_product_key = ["bucket", "parent_sku"]
    vote_counts = votes.groupBy(*cohort_product_key).agg(
        F.expr("count_if(chosen) AS votes_for"), F.expr("count(*) - 1 AS votes")
    )
    return (
        lookup(
            votes.where("NOT chosen"),
            vote_counts.where("votes > 0"),
            cohort_product_key,
            "inner",
        )
        .groupBy(*PARENT_KEY)
        .agg(F.expr("sum(votes_for) AS votes_for"), F.expr("sum(votes) AS votes"))
    )
