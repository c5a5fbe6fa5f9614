"""Cluster styles by the distribution of their stock across sizes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.functions.text import quoted
from stockloom.layout import size_columns
from stockloom.operators.reshape import to_clean_sheet
from stockloom.sources.inputs import InputTables
from stockloom.sources.scratch import materialize


def cluster_size_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 4,
    min_units: float = 20,
    seed: int = 1,
) -> DataFrame:
    """Cluster well-stocked styles by the share of their units in each size, across all feeds.

    ``distance`` is the Euclidean distance to the cluster centroid and shows how typical the style
    is. Styles with an unparseable or negative count are excluded.
    """
    profiles = materialize(
        _build_size_profiles(InputTables(spark, data_dir).stock_sheet(), min_units)
    )
    assigned = _assign_clusters(profiles, clusters, seed)
    centroids = (
        assigned.selectExpr("cluster_no", "posexplode(profile) AS (size_no, share)")
        .groupBy("cluster_no", "size_no")
        .agg(F.expr("avg(share) AS share"))
        .groupBy("cluster_no")
        .agg(F.expr("sort_array(collect_list(struct(size_no, share))).share AS mean"))
    )
    squared_diffs = "zip_with(profile, mean, (share, usual) -> pow(share - usual, 2))"
    distance_expr = f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance"
    # Safe to broadcast: there is only one centroid per cluster.
    return assigned.join(F.broadcast(centroids), "cluster_no").selectExpr(
        "feed_id", "style", "units", "cluster_no", distance_expr
    )


def _build_size_profiles(sheet: DataFrame, min_units: float) -> DataFrame:
    counts = F.array(*map(quoted, size_columns(sheet.columns))).cast("array<double>")
    return (
        to_clean_sheet(sheet)
        .withColumn("counts", counts)
        .withColumn(
            "units", F.expr("aggregate(counts, 0D, (total, count) -> total + count)")
        )
        .where((F.array_min("counts") >= 0) & (F.col("units") >= min_units))
        .where("units > 0")
        .selectExpr(
            "feed_id", "style", "units", "transform(counts, n -> n / units) AS profile"
        )
    )


def _assign_clusters(profiles: DataFrame, clusters: int, seed: int) -> DataFrame:
    if profiles.select("profile").distinct().limit(2).count() < 2:
        return profiles.withColumn("cluster_no", F.lit(0))
    features = profiles.withColumn("features", array_to_vector("profile"))
    model = KMeans(k=clusters, seed=seed, tol=1e-3, predictionCol="cluster_no").fit(
        features
    )
    return model.transform(features).drop("features")
