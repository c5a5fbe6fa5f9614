"""Find near-duplicate embeddings with multi-pass locality-sensitive hashing (LSH).

Each pass sorts the vectors by a key of random hyperplane hashes and compares every vector with a
bounded window of the vectors after it. The edges are the union of the pairs verified in any pass
(Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002).

Exact duplicates are collapsed into a single *node* whose ``weight`` is the duplicate count.

The sorted vectors are partitioned into *sections* by the leading bits of the key, and a *bucket*
holds the vectors of a section that share a slightly longer prefix. A bucket larger than the window
cannot be covered by it, so oversized buckets get a tiled all-pairs comparison. Their dense cores
skip that comparison: vectors within half the threshold angle of the same pivot form a clique.

The passes shuffle 32-byte sketches instead of full vectors. A vector is shuffled for verification
only in passes where a neighbor's sketch indicates a new candidate edge. Most vectors need no such
pass, and a close duplicate needs one or two.

Tasks emit edge counts instead of individual edges. A pair is counted in the first pass where it
shares a bucket. Only pairs that never share a bucket are emitted individually, and these are
deduplicated across passes.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.llm.common.batches import map_cell_batches
from stockloom.llm.common.components import connected_components
from stockloom.llm.common.crowds import assign_tile_pairs, get_comparison_ranges
from stockloom.llm.kernels.arrays import (
    to_byte_buffer,
    sizes_to_offsets,
    find_run_boundaries,
    union_components,
)
from stockloom.llm.kernels.projections import (
    KEY_BITS,
    SKETCH_BITS,
    Pairs,
    RandomProjections,
    iter_matrices_by_dimension,
    row_cosines,
    find_similar_pairs,
)
from stockloom.operators.joins import lookup
from stockloom.sources.scratch import materialize

MIN_COSINE = 0.9

# A section spans eight buckets, so it holds at most eight windows of vectors.
_SECTION_BITS = 3
_WINDOWS_PER_TILE = 2
_ROUNDING_MARGIN = 1e-9
_NO_CLIQUE = -1
_SORT_COLUMNS = ("side", "key", "member")


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    window: int = 256,
    recall: float = 0.999,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links`` and ``component_id`` for every row of ``embeddings``.

    Pairs with a double-precision cosine similarity below ``min_cosine`` are never linked. A pair at
    the threshold is found with probability at least ``recall``, and closer pairs with higher
    probability. The number of passes is derived from this target and the row count.
    ``component_id`` is the smallest id in the row's connected component.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different dimensions. Duplicate rows count as separate vectors. A row with a
    null id can be linked but never supplies the component id. Other columns are ignored.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "min_cosine and recall must lie between 0 and 1, and window above 0"
        )
    projections = RandomProjections.plan(
        embeddings.count(), window, min_cosine, recall, seed
    )
    hashed = materialize(_hash_embeddings(embeddings, projections))
    rows = hashed.join(
        materialize(_find_exact_duplicates(hashed)), "node", "left"
    ).withColumns(
        {
            "original": F.coalesce("original", "node"),
            "weight": F.coalesce("weight", F.lit(1)),
        }
    )
    nodes = rows.where("node = original")
    oversized = materialize(_find_oversized_buckets(nodes, projections, window))
    cliques = materialize(_assign_cliques(nodes, oversized, min_cosine))
    enriched = nodes.join(cliques.drop("weight"), "node", "left")
    enriched = enriched.join(_collect_passes(oversized, "crowded"), "node", "left")
    candidate_passes = materialize(
        _prefilter_by_sketch(
            _build_bucket_entries(enriched, projections), projections, window
        )
    )
    candidates = _build_bucket_entries(
        enriched.join(candidate_passes, "node"), projections
    )
    candidates = candidates.where("array_contains(promising, pass)")
    verified = materialize(
        _verify_candidates(candidates, projections, window, min_cosine)
    )
    edges = (
        verified.where("NOT listed")
        .union(verified.where("listed").distinct())
        .drop("listed")
    )
    return _assign_components(rows, edges.unionByName(_count_clique_edges(cliques)))


def _assign_components(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each row the component and degree of its ``original``, counting exact duplicates."""
    roots = connected_components(edges.select("node", "other"))
    degrees = (
        edges.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(roots, "node", "left")
    )
    with_roots = lookup(
        rows, degrees.withColumnRenamed("node", "original"), ["original"]
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) + weight - 1 AS n_links",
        "coalesce(root, original) AS root",
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("vec_id").alias("component_id")
    )
    return lookup(with_roots, component_ids, ["root"]).drop("root")


def _hash_embeddings(
    embeddings: DataFrame, projections: RandomProjections
) -> DataFrame:
    """Add node ids, LSH keys and sketches. ``member`` is a sort key independent of partitioning."""

    @F.arrow_udf("keys array<long>, sketch binary")
    def compute_hashes(column: pa.Array) -> pa.Array:
        keys = np.full((len(column), projections.passes), -1)
        sketches = np.zeros((len(column), SKETCH_BITS // 8), np.uint8)
        for rows, vectors in iter_matrices_by_dimension(column):
            keys[rows], sketches[rows] = projections.keys(
                vectors
            ).T, projections.sketches(vectors)
        key_lists = pa.ListArray.from_arrays(
            sizes_to_offsets((keys >= 0).sum(axis=1)), keys[keys >= 0]
        )
        sketch_bytes = pa.array(map(bytes, sketches), pa.binary())
        return pa.StructArray.from_arrays([key_lists, sketch_bytes], ["keys", "sketch"])

    return embeddings.select(
        F.monotonically_increasing_id().alias("node"),
        F.col("vec_id").cast("long").alias("vec_id"),
        F.xxhash64("embedding").alias("member"),
        F.col("embedding").alias("vector"),
        F.size("embedding").alias("length"),
        compute_hashes("embedding").alias("hashes"),
    ).selectExpr("* EXCEPT (hashes)", "hashes.*")


def _find_exact_duplicates(hashed: DataFrame) -> DataFrame:
    """Map each ``node`` with a valid, duplicated vector to its first row and duplicate count.

    These are returned as ``original`` and ``weight``. Vectors are compared by two independent
    64-bit hashes to avoid shuffling the vectors themselves.
    """
    hash_columns = ["member", "direction"]
    valid = hashed.where("size(keys) > 0").selectExpr(
        "node", "member", "xxhash64(sketch) AS direction"
    )
    groups = valid.groupBy(*hash_columns).agg(
        F.min("node").alias("original"), F.count("*").alias("weight")
    )
    return lookup(valid, groups.where("weight > 1"), hash_columns, "inner").drop(
        *hash_columns
    )


def _build_bucket_entries(
    nodes: DataFrame, projections: RandomProjections
) -> DataFrame:
    """Explode to one row per valid vector and pass, with its ``bucket`` and ``section``."""
    shift = KEY_BITS - projections.prefix_bits
    exploded = nodes.selectExpr(
        "* EXCEPT (vec_id, keys)", "posexplode(keys) AS (pass, key)"
    )
    return exploded.selectExpr(
        "*",
        f"xxhash64(length, pass, shiftright(key, {shift})) AS bucket",
        f"xxhash64(length, pass, shiftright(key, {shift + _SECTION_BITS})) AS section",
    )


def _find_oversized_buckets(
    nodes: DataFrame, projections: RandomProjections, window: int
) -> DataFrame:
    """Return each ``node`` and ``pass`` whose bucket exceeds the window, with a random ``pivot``."""
    entries = _build_bucket_entries(nodes, projections)
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min_by("node", "member").alias("pivot")
    )
    oversized = materialize(buckets.where(F.col("size") > window))
    return entries.join(oversized, "bucket").select("node", "pass", "pivot")


def _collect_passes(entries: DataFrame, output_column: str) -> DataFrame:
    """Collect the distinct passes of each ``node`` into ``output_column``."""
    return entries.groupBy("node").agg(F.collect_set("pass").alias(output_column))


def _assign_cliques(
    nodes: DataFrame, oversized: DataFrame, min_cosine: float
) -> DataFrame:
    """Assign nodes in oversized buckets to the first pivot within half the threshold angle.

    That pivot is returned as ``clique``. The pivots are materialized separately so that Spark knows
    their size and can broadcast them when they are small.
    """
    pivots = nodes.selectExpr(
        "node AS pivot", "member AS pivot_order", "vector AS center"
    )
    pivots = materialize(pivots.join(oversized.select("pivot").distinct(), "pivot"))
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN
    cosine = F.arrow_udf(row_cosines, "double")("vector", "center")
    close_pivot = F.when(
        F.col("cosine") >= half_angle_cosine, F.struct("pivot_order", "pivot")
    )
    return (
        oversized.select("node", "pivot")
        .distinct()
        .join(nodes, "node")
        .join(pivots, "pivot")
        .select("node", "weight", "pivot", "pivot_order", cosine.alias("cosine"))
        .groupBy("node", "weight")
        .agg(F.min(close_pivot)["pivot"].alias("clique"))
        .where("clique IS NOT NULL")
    )


def _count_clique_edges(cliques: DataFrame) -> DataFrame:
    """Count each node's intra-clique edges as ``links``; ``other`` is the clique's smallest node."""
    clique_stats = cliques.groupBy("clique").agg(
        F.min("node").alias("other"), F.sum("weight").alias("total")
    )
    return lookup(cliques, clique_stats, ["clique"]).selectExpr(
        "node", "other", "total - weight AS links"
    )


def _assign_cells(
    entries: DataFrame, payload_columns: list[str], window: int
) -> DataFrame:
    """Assign entries to comparison cells: tile pairs for oversized buckets, sections otherwise."""
    is_oversized = F.expr("array_contains(crowded, pass) <=> true")
    columns = ["pass", "key", "member", "node", "clique", *payload_columns]
    sections = entries.where(~is_oversized).selectExpr(
        *columns, "section AS cell", "0 AS side", "true AS windowed"
    )
    tiles = assign_tile_pairs(entries.where(is_oversized), _WINDOWS_PER_TILE * window)
    return sections.union(
        tiles.selectExpr(*columns, "cell", "side", "false AS windowed")
    )


def _get_neighbor_ranges(
    cells: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of the subsequent rows that each row is compared with."""
    starts, stops = get_comparison_ranges(
        cells["cell"].to_numpy(), cells["side"].to_numpy()
    )
    windowed = cells["windowed"].to_numpy(zero_copy_only=False)
    return starts, np.where(windowed, np.minimum(stops, starts + window), stops)


def _filter_cross_clique_pairs(pairs: Pairs, cliques: np.ndarray) -> Pairs:
    """Drop pairs within the same clique, whose edges are counted separately."""
    left, right = pairs
    is_cross_clique = (cliques[left] != cliques[right]) | (cliques[left] == _NO_CLIQUE)
    return left[is_cross_clique], right[is_cross_clique]


def _prefilter_by_sketch(
    entries: DataFrame, projections: RandomProjections, window: int
) -> DataFrame:
    """Return each ``node`` with a candidate match by sketch, listing its passes in ``promising``."""

    def prefilter_batch(cells: pa.RecordBatch) -> Iterator[list]:
        sketches = to_byte_buffer(cells["sketch"])[0].reshape(len(cells), -1)
        passes = cells["pass"].to_numpy()
        cliques = cells["clique"].fill_null(_NO_CLIQUE).to_numpy()
        is_candidate = np.zeros(len(cells), bool)
        for pairs in projections.promising_pairs(
            sketches, passes, *_get_neighbor_ranges(cells, window)
        ):
            is_candidate[np.concatenate(_filter_cross_clique_pairs(pairs, cliques))] = (
                True
            )
        yield cells.select(["node", "pass"]).filter(is_candidate).columns

    candidates = map_cell_batches(
        _assign_cells(entries, ["sketch"], window),
        prefilter_batch,
        "node long, pass int",
        _SORT_COLUMNS,
    )
    return _collect_passes(candidates, "promising")


def _verify_candidates(
    entries: DataFrame, projections: RandomProjections, window: int, min_cosine: float
) -> DataFrame:
    """Verify candidates by exact cosine similarity and return edge counts as ``links``.

    Each ``node`` is in the same component as ``other``. If ``listed`` is true, the count covers
    only the edges to ``other``.
    """

    def verify_batch(cells: pa.RecordBatch) -> Iterator[list]:
        for start, stop in pairwise(find_run_boundaries(cells["cell"].to_numpy())):
            yield from _find_edges_in_cell(
                cells[start:stop], projections, window, min_cosine
            )

    schema = "node long, other long, links long, listed boolean"
    return map_cell_batches(
        _assign_cells(entries, ["vector", "weight"], window),
        verify_batch,
        schema,
        _SORT_COLUMNS,
    )


def _find_edges_in_cell(
    cell: pa.RecordBatch, projections: RandomProjections, window: int, min_cosine: float
) -> Iterator[list]:
    """Count edges that first share a bucket in this pass, and list those that never share one."""
    [(_, vectors)] = iter_matrices_by_dimension(cell["vector"])
    pairs = find_similar_pairs(vectors, *_get_neighbor_ranges(cell, window), min_cosine)
    left, right = _filter_cross_clique_pairs(
        pairs, cell["clique"].fill_null(_NO_CLIQUE).to_numpy()
    )
    if not len(left):
        return
    nodes = cell["node"].to_numpy()
    weights = cell["weight"].to_numpy()
    for pass_index, prefixes in enumerate(
        projections.prefixes(projections.keys(vectors))
    ):
        same_bucket = prefixes[left] == prefixes[right]
        if pass_index == cell["pass"][0].as_py():
            src, dst = _symmetrize_pairs(left[same_bucket], right[same_bucket])
            degrees = np.bincount(src, weights[dst]).astype(np.int64)
            linked = np.flatnonzero(degrees)
            roots = union_components(
                np.arange(len(nodes)), left[same_bucket], right[same_bucket]
            )
            yield [
                nodes[linked],
                nodes[roots[linked]],
                degrees[linked],
                np.zeros(len(linked), bool),
            ]
        left = left[~same_bucket]
        right = right[~same_bucket]
    src, dst = _symmetrize_pairs(left, right)
    yield [nodes[src], nodes[dst], weights[dst], np.ones(len(src), bool)]


def _symmetrize_pairs(left: np.ndarray, right: np.ndarray) -> Pairs:
    return np.r_[left, right], np.r_[right, left]
