"""Split pairwise comparisons in skewed buckets across tasks, without missing any pair."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.llm.kernels.arrays import run_ends
from stockloom.operators.joins import lookup


def assign_tile_pairs(members: DataFrame, tile_size: int) -> DataFrame:
    """Hash-partition each ``bucket`` into tiles by ``member``, with one ``cell`` per tile pair.

    Members with the same non-null ``clique`` are already known to match. Bucket skew usually comes
    from one such clique, so the tiles of the largest clique are not paired with each other, and the
    row count grows only linearly with a large group of near-duplicates. Every other pair of members
    is compared in exactly one cell: on ``side`` -1 and 1, or both on side 0.
    """
    clique_sizes = members.groupBy("bucket", "clique").agg(F.count("*").alias("size"))
    tile_counts = (
        clique_sizes.groupBy("bucket")
        .agg(
            F.expr("sum(size) AS size"),
            F.expr(
                "max(struct(size, clique)) FILTER (WHERE clique IS NOT NULL) AS core"
            ),
        )
        .selectExpr(
            "bucket",
            "core.clique AS core",
            f"ceil(coalesce(core.size, 0) / {tile_size}) AS core_tiles",
            f"ceil((size - coalesce(core.size, 0)) / {tile_size}) AS stray_tiles",
        )
        .where("stray_tiles > 0")
    )
    paired = lookup(members, tile_counts, ["bucket"], "inner").selectExpr(
        *members.columns,
        """if(clique = core, stray_tiles + pmod(xxhash64(member), core_tiles),
              pmod(xxhash64(member), stray_tiles)) AS tile""",
        "explode(sequence(0, stray_tiles - 1 + if(clique = core, 0, core_tiles))) AS partner",
    )
    return paired.selectExpr(
        *members.columns,
        "xxhash64(bucket, least(tile, partner), greatest(tile, partner)) AS cell",
        "int(sign(tile - partner)) AS side",
    )


def get_comparison_ranges(
    cells: np.ndarray, sides: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of the later rows to compare each row with.

    Rows must be sorted by cell and side.
    """
    next_indices = np.arange(1, len(cells) + 1)
    return np.where(sides == 0, next_indices, run_ends(cells, sides)), run_ends(cells)
