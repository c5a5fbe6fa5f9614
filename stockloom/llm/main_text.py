"""Extract the main text of web pages using per-host template voting.

Scored in isolation, a page with a short article and a long sidebar would select the sidebar. Pages
on the same host share a template, so each page votes for the path of its best container and the
votes are aggregated per host. A second pass extracts each page's text under its host's top paths.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.llm.common.batches import map_text_batches
from stockloom.llm.kernels.outline import PageOutline
from stockloom.operators.joins import lookup
from stockloom.sources.scratch import materialize

# Each selected path is two longs, so this limits the broadcast to a few tens of megabytes.
MAX_BROADCAST_PATHS = 1_000_000


def extract_main_text(
    pages: DataFrame,
    min_votes: int = 2,
    min_share: float = 0.1,
    max_broadcast_paths: int = MAX_BROADCAST_PATHS,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each page's ``html``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments are
    removed. Character references are decoded, whitespace within a block is collapsed to one space,
    and blocks are separated by a blank line.

    A path is selected if it has at least ``min_votes`` and ``min_share`` of its host's votes, so a
    host may have several templates. Paths are tried in descending vote order. A page with no
    matching path or no host falls back to its own best container. Null HTML yields empty text. Ids
    may be null or duplicated, duplicate rows each vote, and other columns are ignored. Pages are
    shuffled only if more than ``max_broadcast_paths`` paths are selected.
    """
    hostname = F.lower(
        F.regexp_extract(F.col("url").cast("string"), r"://([^/?#]*)", 1)
    )
    pages_with_host = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
        F.when(hostname != "", F.xxhash64(hostname)).alias("host"),
    )
    top_paths_df = materialize(_select_top_paths(pages_with_host, min_votes, min_share))
    ranked_paths = F.sort_array(F.collect_list(F.struct("votes", "path")), asc=False)[
        "path"
    ]
    host_paths_df = top_paths_df.groupBy("host").agg(ranked_paths.alias("paths"))
    if top_paths_df.count() <= max_broadcast_paths:
        host_paths_df = F.broadcast(host_paths_df)
    schema = "page_id long, url string, text string"
    return map_text_batches(
        lookup(pages_with_host, host_paths_df, ["host"]),
        _extract_text_batch,
        schema,
        column="html",
    )


def _select_top_paths(pages: DataFrame, min_votes: int, min_share: float) -> DataFrame:
    """Return the paths that meet both thresholds (at most ``1 / min_share`` per host) with ``votes``."""
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    eligible_df = pages.select("host", "html").where("host IS NOT NULL")
    best_paths_df = map_text_batches(
        eligible_df, _vote_paths_batch, "host long, path long", column="html"
    ).dropna()
    votes_df = materialize(
        best_paths_df.groupBy("host", "path").agg(F.count("*").alias("votes"))
    )
    host_totals_df = votes_df.groupBy("host").agg(F.sum("votes").alias("turnout"))
    meets_threshold = F.col("votes") >= F.greatest(
        F.lit(min_votes), min_share * F.col("turnout")
    )
    return (
        lookup(votes_df, host_totals_df, ["host"])
        .where(meets_threshold)
        .drop("turnout")
    )


def _vote_paths_batch(batch: pa.RecordBatch) -> Iterator[list]:
    yield [
        batch["host"],
        [PageOutline(page).best_path() for page in batch["html"].to_pylist()],
    ]


def _extract_text_batch(batch: pa.RecordBatch) -> Iterator[list]:
    pages = zip(batch["html"].to_pylist(), batch["paths"].to_pylist(), strict=True)
    yield [
        batch["page_id"],
        batch["url"],
        [PageOutline(page).text(paths or []) for page, paths in pages],
    ]
