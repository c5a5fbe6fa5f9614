"""Find feeds with near-duplicate item sets using MinHash LSH, avoiding an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.functions.fingerprints import multiset_fingerprint, row_fingerprint
from stockloom.operators.joins import lookup, of_feeds
from stockloom.sources.scratch import materialize

# Two sets with Jaccard similarity s collide in at least one band with probability 1 - (1 - s^7)^32:
# 0.9995 for s = 0.8, and 0.007 for s = 0.3.
NUM_BANDS = 32
HASHES_PER_BAND = 7

# Join keys with more members than this are salted across multiple tasks.
_MEMBERS_PER_SALT = 256


def find_similar_feeds(items: DataFrame, min_similarity: float) -> DataFrame:
    """Return pairs of similar feeds with their set sizes and exact Jaccard ``similarity``.

    ``items`` has one row per ``feed_id`` and ``item`` and is read more than once. Feeds with
    identical sets are collapsed to one representative, the lowest feed ID (``model``). MinHash
    banding generates candidate pairs of representatives (Broder, "On the Resemblance and
    Containment of Documents", 1997), and only those pairs are compared item by item.
    """
    feeds = materialize(_with_representatives(items))
    representatives = feeds.where("feed_id = model")
    buckets = find_shared_buckets(
        of_feeds(items, representatives), NUM_BANDS, HASHES_PER_BAND
    )
    similar_pairs = _filter_by_jaccard(
        _generate_candidate_pairs(buckets).distinct(),
        representatives,
        items,
        min_similarity,
    )
    self_pairs = representatives.selectExpr(
        "model AS one", "model AS other", "1D AS similarity"
    )

    def select_members(side: str) -> DataFrame:
        return feeds.selectExpr(
            f"model AS {side}", f"struct(feed_id, size) AS {side}_feed"
        )

    # Expand representatives back to their feeds. The cost is proportional to the output size.
    return (
        similar_pairs.unionByName(self_pairs)
        .join(select_members("one"), "one")
        .transform(_salted_join, select_members("other"), "other", "other_feed")
        .where("one != other OR one_feed < other_feed")
        .selectExpr(
            "least(one_feed, other_feed) AS a",
            "greatest(one_feed, other_feed) AS b",
            "*",
        )
        .selectExpr(
            "a.feed_id AS feed_a",
            "b.feed_id AS feed_b",
            "a.size AS size_a",
            "b.size AS size_b",
            "similarity",
        )
    )


def find_shared_buckets(
    items: DataFrame, num_bands: int, hashes_per_band: int
) -> DataFrame:
    """Return each feed's MinHash ``bucket`` per band, keeping only buckets with multiple feeds.

    The minimum hashes are partially aggregated in each task before the shuffle.
    """
    hashed = items.selectExpr("feed_id", "xxhash64(item) AS item")
    banded = hashed.selectExpr("*", f"explode(sequence(1, {num_bands})) AS band")
    min_hashes_sql = ", ".join(
        f"min(xxhash64(item, band, {seed}))" for seed in range(hashes_per_band)
    )
    buckets = banded.groupBy("feed_id", "band").agg(
        F.expr(f"xxhash64(band, {min_hashes_sql}) AS bucket")
    )
    shared_buckets = buckets.groupBy("bucket").count().where("count > 1")
    return materialize(
        lookup(buckets.drop("band"), shared_buckets, ["bucket"], "left_semi")
    )


def _with_representatives(items: DataFrame) -> DataFrame:
    feeds = items.groupBy("feed_id").agg(
        F.expr("count(*) AS size"),
        multiset_fingerprint(row_fingerprint("item")).alias("content"),
    )
    representatives = feeds.groupBy("content").agg(F.expr("min(feed_id) AS model"))
    return lookup(feeds, representatives, ["content"]).drop("content")


def _generate_candidate_pairs(buckets: DataFrame) -> DataFrame:
    left = buckets.withColumnRenamed("feed_id", "one")
    right = buckets.withColumnRenamed("feed_id", "other")
    pairs = _salted_join(left, right, "bucket", "other")
    return pairs.where("one < other").select("one", "other")


def _salted_join(
    rows: DataFrame, members: DataFrame, key: str, member: str
) -> DataFrame:
    """Join on a key that is skewed on both sides, salting it in proportion to its member count."""
    salt_counts = members.groupBy(key).agg(
        F.expr(f"ceil(count(*) / {_MEMBERS_PER_SALT}) AS tiles")
    )
    salt_counts = salt_counts.where("tiles > 1")
    salted_members = lookup(members, salt_counts, [key]).selectExpr(
        *members.columns, f"pmod(xxhash64({member}), coalesce(tiles, 1)) AS tile"
    )
    replicated_rows = lookup(rows, salt_counts, [key]).selectExpr(
        *rows.columns, "explode(sequence(0, coalesce(tiles, 1) - 1)) AS tile"
    )
    return replicated_rows.join(salted_members, [key, "tile"]).drop("tile")


def _filter_by_jaccard(
    pairs: DataFrame,
    representatives: DataFrame,
    items: DataFrame,
    min_similarity: float,
) -> DataFrame:
    """Keep the pairs whose Jaccard similarity is at least ``min_similarity``.

    The set size ratio is an upper bound on similarity, so it prunes pairs before the item join.
    """

    def select_sizes(side: str) -> DataFrame:
        return representatives.selectExpr(f"feed_id AS {side}", f"size AS {side}_size")

    size_ratio = F.least("one_size", "other_size") / F.greatest(
        "one_size", "other_size"
    )
    return (
        pairs.join(select_sizes("one"), "one")
        .join(select_sizes("other"), "other")
        .where(size_ratio >= min_similarity)
        .join(items.withColumnRenamed("feed_id", "one"), "one")
        .join(items.withColumnRenamed("feed_id", "other"), ["other", "item"])
        .groupBy("one", "other", "one_size", "other_size")
        .agg(F.expr("count(*) / (one_size + other_size - count(*)) AS similarity"))
        .where(F.col("similarity") >= min_similarity)
        .select("one", "other", "similarity")
    )
