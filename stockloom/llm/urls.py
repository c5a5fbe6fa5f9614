"""Allow or block URLs using an arbitrarily large list of host and path rules.

Each URL is expanded into the ``<host suffix> <path prefix>`` lookup keys that a rule could match.
These are equi-joined to the rules on a prefix of their SHA-256 digests. The full digest then
confirms each match, and the most specific matching rule wins. Spark broadcasts the rules if runtime
statistics show they are small enough, and otherwise splits the skewed join keys.
"""

import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.operators.joins import lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_RULE_SCHEMA = pa.schema(
    {"verdict": pa.string(), "host": pa.string(), "path": pa.string()}
)


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from ``(verdict, host, path)`` tuples."""
    rows = [dict(zip(_RULE_SCHEMA.names, rule, strict=True)) for rule in rules]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _RULE_SCHEMA))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    The host follows the first ``://`` in ``url``, with A-Z lowercased, and the path excludes any
    query or fragment. Both are empty if the URL is null or has no ``://``. A rule is a row of
    ``verdict``, ``host`` and ``path``; it matches its host and all subdomains when its path is a
    prefix of the URL's path. The longest rule wins, with ties going to the longer host and then to
    a block. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null rule path is treated as empty, and rules without a host or verdict are ignored. Each page
    row is evaluated on its own URL, even if its id is null or duplicated. Other columns are ignored.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("prefix_bytes must be from 1 to 7")
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed_urls = pages.select(
        "page_id",
        _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    rules = rules.select(
        "verdict",
        _lower_ascii(F.col("host")).alias("host"),
        F.expr("coalesce(path, '') AS path"),
    ).where("host != '' AND verdict IS NOT NULL")
    hash_prefix = F.conv(F.substring("digest", 1, 2 * prefix_bytes), 16, 10).cast(
        "long"
    )
    lookup_hashes = _build_lookup_hashes(parsed_urls, rules).withColumn(
        "prefix", hash_prefix
    )
    best_matches = (
        lookup(
            lookup_hashes,
            _index_rules_by_prefix(rules, hash_prefix),
            ["prefix"],
            "inner",
        )
        .selectExpr(
            "host",
            "path",
            "explode(filter(rules, r -> r.digest = digest)) AS confirmed",
        )
        .groupBy("host", "path")
        .agg(F.max("confirmed.ranked").alias("winner"))
    )
    verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    joined = lookup(parsed_urls, best_matches, ["host", "path"])
    return joined.select("page_id", "host", "path", "winner.rule", verdict)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _hash_host_path(host: Column, path: Column) -> Column:
    """Hash a host and path. The ``?`` separator is unambiguous because hosts never contain it."""
    return F.sha2(F.concat(host, F.lit("?"), path), 256).alias("digest")


def _index_rules_by_prefix(rules: DataFrame, hash_prefix: Column) -> DataFrame:
    """Deduplicate rules and group them by hash prefix. The highest ``ranked`` takes precedence."""
    precedence = F.struct(
        (F.length("host") + F.length("path")).alias("length"),
        F.length("host").alias("host_length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        F.concat("host", "path").alias("rule"),
        "verdict",
    )
    distinct_rules = rules.groupBy(_hash_host_path(F.col("host"), F.col("path"))).agg(
        F.max(precedence).alias("ranked")
    )
    entry = F.struct("digest", "ranked")
    return distinct_rules.groupBy(hash_prefix.alias("prefix")).agg(
        F.collect_list(entry).alias("rules")
    )


def _build_lookup_hashes(parsed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Hash each URL truncated to every (host label count, path length) pair found in the rules.

    The number of pairs is bounded by the length of the longest rule, regardless of the rule count.
    """
    rule_lengths = (
        rules.groupBy(F.size(F.split("host", r"\.")).alias("labels"))
        .agg(F.collect_set(F.length("path")).alias("lengths"))
        .agg(F.to_json(F.collect_list(F.struct("labels", "lengths"))))
        .first()[0]
    )
    rule_lengths = F.from_json(
        F.lit(rule_lengths), "array<struct<labels: int, lengths: array<int>>>"
    )
    host_suffix = F.expr("substring_index(host, '.', -labels)")
    path_prefix = F.expr("left(path, length)")
    return (
        parsed_urls.select("host", "path", F.inline(rule_lengths))
        .where(F.col("labels") <= F.size(F.split("host", r"\.")))
        .select(
            "host",
            "path",
            host_suffix.alias("suffix"),
            F.explode("lengths").alias("length"),
        )
        .where("length <= length(path)")
        .select("host", "path", _hash_host_path(F.col("suffix"), path_prefix))
    )
