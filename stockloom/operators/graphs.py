"""Graph algorithms over a feed's products or SKUs, supporting chains of any length.

Both algorithms converge in a number of iterations roughly logarithmic in the longest chain. Each
iteration is materialized to shared storage, so losing an executor costs at most that iteration,
and only unconverged rows are carried into the next one.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.layout import FEED_KEY
from stockloom.operators.joins import lookup
from stockloom.sources.scratch import materialize

# Maximum number of nodes a task holds in memory, in addition to those of one Arrow batch.
MAX_NODES_IN_MEMORY = 500_000

# With three pointer jumps, each iteration covers four times the distance of the previous one.
_JUMPS_PER_PASS = 3


def find_connected_components(
    edges: DataFrame, max_nodes: int = MAX_NODES_IN_MEMORY
) -> DataFrame:
    """Map each ``node`` to the ``root`` (minimum node) of its connected component.

    ``edges`` has the columns ``feed_id``, ``high`` and ``low``, with ``high > low``. Roots get no
    row. Each task first runs union-find locally, which resolves every feed that fits in one task.
    Larger feeds use the alternating large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), which never increase the edge count or collect a
    node's neighbors.
    """
    converged = []
    while True:
        edges = materialize(_union_find_per_partition(edges, max_nodes))
        unconverged_feeds = _find_unconverged_feeds(edges)
        if unconverged_feeds.isEmpty():
            components = reduce(DataFrame.unionByName, converged, edges)
            return components.withColumnsRenamed({"high": "node", "low": "root"})
        converged.append(lookup(edges, unconverged_feeds, FEED_KEY, "left_anti"))
        edges = _small_star(
            _large_star(lookup(edges, unconverged_feeds, FEED_KEY, "left_semi"))
        )


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each edge's ``target`` to the end of its chain and add the number of ``hops``.

    ``edges`` has one row per ``feed_id`` and ``node``; other columns pass through. Raises
    ``ValueError`` if the edges contain a cycle.
    """
    paths = materialize(edges.selectExpr("*", "1L AS hops", "false AS at_end"))
    edge_count, resolved = paths.count(), []
    while True:
        known = reduce(DataFrame.unionByName, resolved, paths)
        paths = materialize(reduce(_extend_paths, [known] * _JUMPS_PER_PASS, paths))
        resolved.append(paths.where("at_end"))
        paths = paths.where("NOT at_end")
        unresolved_path = paths.first()
        if unresolved_path is None:
            return reduce(DataFrame.unionByName, resolved).drop("at_end")
        if unresolved_path.hops > edge_count:
            raise ValueError(f"the links from {unresolved_path.node!r} form a loop")


def _extend_paths(paths: DataFrame, known: DataFrame) -> DataFrame:
    """Extend each path by the known path that starts at its target."""
    next_paths = known.selectExpr(
        "feed_id", "node AS target", "struct(target, hops, at_end) AS onward"
    )
    return lookup(paths, next_paths, ["feed_id", "target"]).selectExpr(
        "* EXCEPT (target, hops, at_end, onward)",
        "coalesce(onward.target, target) AS target",
        "hops + coalesce(onward.hops, 0) AS hops",
        "coalesce(onward.at_end, true) AS at_end",
    )


def _union_find_per_partition(edges: DataFrame, max_nodes: int) -> DataFrame:
    """Run union-find within each partition, linking each node to its local component's minimum."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node: tuple) -> tuple:
            while node in parents:
                parents[node] = parents.get(parents[node], parents[node])
                node = parents[node]
            return node

        def flush_edges(schema: pa.Schema) -> pa.RecordBatch:
            rows = [(*node, find_root(node)[1]) for node in parents]
            parents.clear()
            return pa.record_batch(
                [list(column) for column in zip(*rows, strict=True)], schema
            )

        for batch in batches:
            for feed_id, high, low in zip(*batch.to_pydict().values(), strict=True):
                root_a = find_root((feed_id, high))
                root_b = find_root((feed_id, low))
                if root_a != root_b:
                    parents[max(root_a, root_b)] = min(root_a, root_b)
            if len(parents) >= max_nodes:
                yield flush_edges(batch.schema)
        if parents:
            yield flush_edges(batch.schema)

    # Rebalancing co-locates a feed's edges while still splitting a skewed feed across tasks.
    rebalanced = edges.select("feed_id", "high", "low").hint("rebalance", "feed_id")
    return rebalanced.mapInArrow(union_find, rebalanced.schema)


def _find_unconverged_feeds(edges: DataFrame) -> DataFrame:
    """Return the feeds in which a node has an edge to a lower node and at least one other edge."""
    return (
        edges.selectExpr(
            "feed_id", "stack(2, high, true, low, false) AS (node, is_high)"
        )
        .groupBy("feed_id", "node")
        .agg(F.expr("any(is_high) AND count(*) > 1 AS unsettled"))
        .where("unsettled")
        .select("feed_id")
        .distinct()
    )


def _get_min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("feed_id", "high").agg(F.expr("min(low) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbors to the minimum node in its neighborhood."""
    min_neighbors = _get_min_neighbors(edges).withColumnRenamed("high", "low")
    joined = lookup(edges, min_neighbors, ["feed_id", "low"])
    return joined.selectExpr("feed_id", "high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its lower neighbors to its minimum neighbor."""
    return (
        lookup(edges, _get_min_neighbors(edges), ["feed_id", "high"])
        .selectExpr("feed_id", "if(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )
