"""Find near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Identical fingerprints are deduplicated first. The bits are then split into more blocks than the
maximum distance, so any two close fingerprints match on some combination of blocks and share a
bucket. Buckets are compared using bit slicing, and tasks emit a spanning forest instead of every
matching pair. The result is the same as an all-pairs comparison.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stockloom.llm.common.batches import map_cell_batches, map_text_batches
from stockloom.llm.common.components import connected_components
from stockloom.llm.common.crowds import assign_tile_pairs, get_comparison_ranges
from stockloom.llm.common.documents import (
    DOCUMENT_KEY,
    document_key_columns,
    select_texts,
    pack_row_struct,
)
from stockloom.llm.kernels.arrays import union_components
from stockloom.llm.kernels.bit_slices import find_hamming_pairs, to_bits
from stockloom.operators.joins import lookup
from stockloom.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Fingerprints per tile when an oversized bucket is split. Does not affect the result.
TILE_SIZE = 2048

_MAX_SHINGLES_PER_CHUNK = np.iinfo(np.uint16).max


def group_by_simhash(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for each document row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the lowest id in the connected component. Null, empty and blank texts have
    fingerprint 0 and are linked like any other. Duplicate rows are preserved. Rows with a null id
    are linked too, but never supply the component id. Other columns are ignored.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    clusters = _cluster_fingerprints(fingerprints, max_distance, tile_size)
    component_ids = clusters.groupBy("root").agg(
        F.min("lowest_id").alias("component_id")
    )
    assignments = lookup(clusters, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return lookup(fingerprints, assignments, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, per :func:`group_by_simhash` component.

    The row with the lowest id is kept, with nulls ordered last. Duplicate rows are kept only once.
    """
    clusters = _cluster_fingerprints(
        _compute_fingerprints(documents, shingle_words), max_distance, TILE_SIZE
    )
    canonical_keys = (
        clusters.groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    )
    rows = documents.select(
        *document_key_columns(), pack_row_struct(documents)
    ).dropDuplicates(DOCUMENT_KEY)
    return rows.join(canonical_keys, DOCUMENT_KEY).select("row.*")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _MAX_SHINGLES_PER_CHUNK):
        bit_counts += to_bits(hashes[start : start + _MAX_SHINGLES_PER_CHUNK]).sum(
            axis=0, dtype=np.uint16
        )
    return (
        np.packbits(2 * bit_counts > len(hashes), bitorder="little")
        .view(np.int64)
        .item()
    )


def compute_bucket_masks(
    num_fingerprints: int, max_distance: int, tile_size: int
) -> list[int]:
    """Return signed bitmasks such that any two close fingerprints match under at least one mask.

    More blocks give more and wider masks. This uses the fewest blocks for which
    ``num_fingerprints`` random fingerprints average at most half a tile per bucket: at distance 4,
    that is 5 masks for millions of fingerprints and 15 for billions.
    """
    for num_blocks in range(max_distance + 1, 65):
        if 2 * num_fingerprints <= tile_size * 2 ** (
            64 // num_blocks * (num_blocks - max_distance)
        ):
            break
    bit_to_block = np.arange(64) % num_blocks
    return [
        np.packbits(np.isin(bit_to_block, blocks), bitorder="little")
        .view(np.int64)
        .item()
        for blocks in combinations(range(num_blocks), num_blocks - max_distance)
    ]


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def hash_texts(batch: pa.RecordBatch) -> Iterator[list]:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        fingerprints = [fingerprint(text, shingle_words) for text in texts]
        yield [batch["doc_id"], batch["origin"], batch["variant"], fingerprints]

    schema = "doc_id long, origin long, variant long, fingerprint long"
    return materialize(
        map_text_batches(
            select_texts(documents, *document_key_columns()), hash_texts, schema
        )
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return each distinct fingerprint with its first document and its component's ``root``."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("lowest_id"),
            F.min(F.struct(*DOCUMENT_KEY)).alias("first"),
        )
    )
    masks = compute_bucket_masks(distinct_fingerprints.count(), max_distance, tile_size)
    bucket_members = distinct_fingerprints.select(
        F.col("fingerprint").alias("member"), F.explode(F.lit(masks)).alias("mask")
    ).selectExpr("member", "xxhash64(mask, member & mask) AS bucket")
    roots = _find_component_roots(
        bucket_members, max_distance, tile_size
    ).withColumnRenamed("node", "fingerprint")
    clusters = distinct_fingerprints.join(roots, "fingerprint", "left")
    return clusters.withColumn("root", F.coalesce("root", "fingerprint"))


def _find_component_roots(
    bucket_members: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Find connected components within each tile, then merge them across each bucket's tiles."""
    tile_counts = bucket_members.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    oversized_buckets = materialize(tile_counts.where("tiles > 1"))
    tiles = bucket_members.join(oversized_buckets, "bucket", "left").selectExpr(
        "member",
        "xxhash64(bucket, pmod(xxhash64(bucket, member), tiles)) AS cell",
        "0 AS side",
    )
    roots = connected_components(_find_spanning_edges(tiles, max_distance))
    if oversized_buckets.isEmpty():
        return roots
    oversized_members = (
        bucket_members.join(oversized_buckets, "bucket", "left_semi")
        .join(roots.withColumnRenamed("node", "member"), "member", "left")
        .selectExpr("bucket", "member", "coalesce(root, member) AS clique")
    )
    return connected_components(
        roots.union(
            _find_spanning_edges(
                assign_tile_pairs(oversized_members, tile_size), max_distance
            )
        )
    )


def _find_spanning_edges(cells: DataFrame, max_distance: int) -> DataFrame:
    """Return a spanning forest, at most one edge per row, connecting each cell's close pairs."""

    def build_spanning_forest(batch: pa.RecordBatch) -> Iterator[list]:
        fingerprints = batch["member"].to_numpy()
        starts, stops = get_comparison_ranges(
            batch["cell"].to_numpy(), batch["side"].to_numpy()
        )
        roots = np.arange(len(fingerprints))
        for left, right in find_hamming_pairs(
            fingerprints, starts, stops, max_distance
        ):
            roots = union_components(roots, left, right)
        has_edge = fingerprints != fingerprints[roots]
        yield [fingerprints[has_edge], fingerprints[roots][has_edge]]

    rows = cells.select("cell", "side", "member")
    return map_cell_batches(
        rows, build_spanning_forest, "node long, root long", order=["side", "member"]
    )
