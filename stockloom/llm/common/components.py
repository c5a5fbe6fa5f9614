"""Compute the connected components of a graph with 64-bit integer node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.llm.kernels.arrays import union_components
from stockloom.operators.joins import lookup
from stockloom.sources.scratch import materialize

MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(
    edges: DataFrame, max_edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots are omitted.

    ``edges`` has two columns, the endpoints of each edge in either order. Two steps alternate as in
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): tasks contract their
    local edges into stars, and a join attaches each star to the smallest neighbor of its center.
    The edge count never grows, and every iteration is materialized to shared storage. Edges are
    partitioned by their larger endpoint, so to avoid skew, pass a very large group as a star
    centered on its smallest node.
    """
    edges = edges.toDF("one", "other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    while True:
        edges = materialize(
            _contract_edges(edges.where("node != root"), max_edges_in_memory)
        )
        if _is_star_forest(edges):
            return edges
        min_neighbors = edges.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("lowest")
        )
        edges = lookup(edges, min_neighbors, ["root"]).selectExpr(
            "node", "coalesce(lowest, root) AS root"
        )


def _contract_edges(edges: DataFrame, max_edges_in_memory: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_edges_in_memory:
                yield _to_star_edges(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _to_star_edges(pa.concat_batches(buffer))

    partitioned = edges.repartition("node").sortWithinPartitions("node")
    return partitioned.mapInArrow(contract_partition, "node long, root long")


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[union_components(np.arange(len(nodes)), *np.split(node_indices, 2))]
    return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    node_status = endpoints.groupBy("node").agg(
        F.expr("any(is_leaf) AND count(*) > 1 AS unsettled")
    )
    return node_status.where("unsettled").count() == 0
