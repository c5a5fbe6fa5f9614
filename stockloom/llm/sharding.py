"""Partition documents into balanced shards, co-locating linked documents.

Implements balanced label propagation (Ugander and Backstrom, 2013) using only DataFrame operations.
Documents are first assigned round-robin. In each iteration, linked documents propose a move to the
shard that holds most of their neighbors, and a quota per shard pair accepts as many moves as
capacity allows. Unlinked documents can go anywhere, so they skip propagation and fill the remaining
capacity at the end. Only counts per shard and per shard pair are collected to the driver.
"""

from collections import Counter, defaultdict
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.llm.common.documents import select_texts
from stockloom.operators.joins import lookup
from stockloom.operators.ordered import count_before, with_running_aggregates
from stockloom.sources.scratch import materialize

# Bytes per record in addition to its text.
RECORD_OVERHEAD = 8

# Number of moves per (source shard, target shard) pair.
ShardMoveCounts = dict[tuple[int, int], int]

_UNLINKED = -1

# Neighbors can block each other, so stop after this many consecutive iterations without a move.
_MAX_IDLE_ITERATIONS = 2


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    links: DataFrame | None = None,
    max_iterations: int = 20,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each document row.

    Shard row counts differ by at most one, and slots are numbered from 0 within each shard.
    Documents are linked if their texts are identical or the two id columns of ``links`` pair them;
    unknown and null ids in ``links`` are ignored. Every move reduces the number of cross-shard
    links. A group larger than a shard fills one, and its other members keep their initial shards.

    Null text is treated as empty. Duplicate rows and rows with a null id get their own slots. The
    result is independent of input partitioning. Other columns are ignored.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    nodes = materialize(_build_nodes(documents))
    num_nodes = nodes.count()
    edges = materialize(_build_edges(nodes, links))
    labels = edges.selectExpr(
        "node", "degree", f"int(node % {num_shards}) AS shard"
    ).distinct()
    labels = materialize(labels)
    loads = dict(labels.groupBy("shard").count().collect())
    free_slots = [
        len(range(shard, num_nodes, num_shards)) - loads.get(shard, 0)
        for shard in range(num_shards)
    ]

    last_move_iteration = -1
    for iteration in range(max_iterations):
        proposals = materialize(_propose_moves(edges, labels))
        tentative_quotas, _ = compute_move_quotas(
            _count_proposed_moves(proposals), free_slots
        )
        if not tentative_quotas:
            break
        candidates = materialize(
            _resolve_move_conflicts(
                _join_quotas(proposals, tentative_quotas), edges, iteration
            )
        )
        demand = _count_proposed_moves(candidates)
        quotas, free_slots = compute_move_quotas(demand, free_slots)
        if quotas:
            moves = (
                candidates if quotas == demand else _enforce_quotas(candidates, quotas)
            )
            labels = materialize(_apply_moves(labels, moves))
            last_move_iteration = iteration
        elif iteration - last_move_iteration >= _MAX_IDLE_ITERATIONS:
            break
    return _assign_slots(nodes, labels, free_slots)


def compute_move_quotas(
    demand: ShardMoveCounts, free_slots: list[int]
) -> tuple[ShardMoveCounts, list[int]]:
    """Return the number of moves allowed per shard pair and the remaining free slots per shard.

    Moves that form a cycle of shards cancel out and need no spare capacity. The others use the free
    slots, including those that granted moves release. A target's free slots are split evenly among
    its source shards, so that the best moves from each source are accepted.
    """
    free_slots, pending = list(free_slots), _cancel_cycles(demand)
    while eligible_pairs := [
        pair for pair, count in pending.items() if count and free_slots[pair[1]]
    ]:
        sources_per_target = Counter(target for _, target in eligible_pairs)
        for source, target in eligible_pairs:
            granted = min(
                pending[source, target],
                free_slots[target] // sources_per_target[target],
            )
            sources_per_target[target] -= 1
            pending[source, target] -= granted
            free_slots[target] -= granted
            free_slots[source] += granted
    return dict(Counter(demand) - Counter(pending)), free_slots


def _cancel_cycles(demand: ShardMoveCounts) -> ShardMoveCounts:
    """Return the residual demand after cancelling every cycle found by depth-first search."""
    residual, adjacency = dict(sorted(demand.items())), defaultdict(list)
    for source, target in residual:
        adjacency[source].append(target)
    for path in [[source] for source in adjacency]:
        while path:
            targets = adjacency[path[-1]]
            if not targets:
                path.pop()
            elif not (residual[path[-1], targets[-1]] and adjacency[targets[-1]]):
                targets.pop()
            elif targets[-1] not in path:
                path.append(targets[-1])
            else:
                start = path.index(targets[-1])
                cycle = list(pairwise([*path[start:], targets[-1]]))
                flow = min(residual[pair] for pair in cycle)
                residual |= {pair: residual[pair] - flow for pair in cycle}
                del path[start + 1 :]
    return residual


def _with_group_row_number(
    df: DataFrame, group_by: list[str], order_by: list[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group. Large groups are spread over many tasks."""
    return with_running_aggregates(
        df, group_by, order_by, **{output_col: count_before(F.lit(True))}
    )


def _build_nodes(documents: DataFrame) -> DataFrame:
    """Reduce each text to its size and hashes, and assign zero-based node ids in hash order."""
    text_stats = select_texts(documents).selectExpr(
        "doc_id",
        f"bigint(octet_length(text)) + {RECORD_OVERHEAD} AS size",
        "crc32(binary(text)) AS text_crc32",
        "xxhash64(text) AS wording",
        "monotonically_increasing_id() AS copy",
    )
    order_by = [F.xxhash64("doc_id", "wording"), "doc_id", "copy"]
    return _with_group_row_number(materialize(text_stats), [], order_by, "node").drop(
        "copy"
    )


def _build_edges(nodes: DataFrame, links: DataFrame | None) -> DataFrame:
    """Return every edge in both directions, with the ``degree`` of its ``node``.

    Duplicate texts link only to their lowest node id, so a group has fewer edges than members.
    """
    hubs = nodes.groupBy("wording").agg(
        F.min("node").alias("hub"), F.count("*").alias("copies")
    )
    pairs = lookup(nodes, hubs.where("copies > 1"), ["wording"], "inner").select(
        "node", "hub"
    )
    if links is not None:
        node_ids = (
            nodes.groupBy("doc_id").agg(F.min("node")).where("doc_id IS NOT NULL")
        )
        explicit_links = lookup(
            links.toDF("one", "other"), node_ids.toDF("one", "node"), ["one"], "inner"
        )
        explicit_links = lookup(
            explicit_links, node_ids.toDF("other", "hub"), ["other"], "inner"
        )
        pairs = pairs.union(
            explicit_links.selectExpr("greatest(node, hub)", "least(node, hub)")
        ).distinct()
    edges = pairs.where("node != hub").selectExpr(
        "stack(2, node, hub, hub, node) AS (node, neighbor)"
    )
    return lookup(
        edges, edges.groupBy("node").agg(F.count("*").alias("degree")), ["node"]
    )


def _propose_moves(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the nodes that have more neighbors in a ``target`` shard than in their current one.

    ``crowd`` is the minimum degree among the node's neighbors in the target shard.
    """
    votes = (
        edges.drop("degree")
        .join(labels.toDF("neighbor", "crowd", "target"), "neighbor")
        .groupBy("node", "target")
        .agg(F.count("*").alias("votes"), F.min("crowd").alias("crowd"))
    )
    target_rank = F.struct("votes", F.xxhash64("node", "target"), "target", "crowd")
    current_shard_votes = F.when(
        F.col("target") == F.col("shard"), F.col("votes")
    ).otherwise(0)
    return (
        votes.join(labels, "node")
        .groupBy("node", "degree", "shard")
        .agg(
            F.max(target_rank).alias("best"),
            F.sum(current_shard_votes).alias("at_home"),
        )
        .selectExpr(
            "node",
            "degree",
            "shard",
            "best.target",
            "best.crowd",
            "best.votes - at_home AS gain",
        )
        .where("gain > 0")
    )


def _count_proposed_moves(proposals: DataFrame) -> ShardMoveCounts:
    counts = proposals.groupBy("shard", "target").count().collect()
    return {(source, target): count for source, target, count in counts}


def _join_quotas(proposals: DataFrame, quotas: ShardMoveCounts) -> DataFrame:
    """Add each shard pair's ``quota`` to its proposals, dropping pairs that have none."""
    values_sql = ", ".join(
        f"({source}, {target}, {quota}L)" for (source, target), quota in quotas.items()
    )
    quotas_df = proposals.sparkSession.sql(
        f"VALUES {values_sql} AS lanes (shard, target, quota)"
    )
    # Small enough to broadcast: at most one row per shard pair.
    return proposals.drop("quota").join(F.broadcast(quotas_df), ["shard", "target"])


def _resolve_move_conflicts(
    proposals: DataFrame, edges: DataFrame, iteration: int
) -> DataFrame:
    """Allow only one of any two neighbors to move, so they cannot swap and gains remain valid.

    Even iterations prioritize the lower-degree node, which pulls a group into its hub's shard.
    Odd iterations use a pseudorandom priority.
    """
    weight = F.col("degree") if iteration % 2 == 0 else F.lit(0)
    priorities = proposals.select(
        "node", F.struct(weight, F.xxhash64("node", F.lit(iteration)), "node")
    )
    blocked_nodes = (
        edges.join(priorities.toDF("neighbor", "their_turn"), "neighbor")
        .groupBy("node")
        .agg(F.min("their_turn").alias("their_turn"))
        .join(priorities.toDF("node", "turn"), "node")
        .where("their_turn < turn")
    )
    return proposals.join(blocked_nodes, "node", "left_anti")


def _enforce_quotas(candidates: DataFrame, quotas: ShardMoveCounts) -> DataFrame:
    """Keep the highest-gain moves within each shard pair's quota. Ties favor smaller groups."""
    order_by = [-F.col("gain"), "crowd", "node"]
    ranked = _with_group_row_number(
        _join_quotas(candidates, quotas), ["shard", "target"], order_by, "ahead"
    )
    return ranked.where("ahead < quota")


def _apply_moves(labels: DataFrame, moves: DataFrame) -> DataFrame:
    joined = labels.join(moves.select("node", "target"), "node", "left")
    return joined.selectExpr("node", "degree", "coalesce(target, shard) AS shard")


def _assign_slots(
    nodes: DataFrame, labels: DataFrame, free_slots: list[int]
) -> DataFrame:
    """Fill each shard's free slots with unlinked documents, and place linked ones after them."""
    labelled = nodes.join(labels.drop("degree"), "node", "left").fillna(
        {"shard": _UNLINKED}
    )
    numbered = _with_group_row_number(
        materialize(labelled), ["shard"], ["node"], "place"
    )
    offsets = list(accumulate(free_slots, initial=0))
    position = F.col("place")
    is_unlinked = F.col("shard") == _UNLINKED
    shard = F.when(
        is_unlinked, _binary_search_range(position, offsets, 0, len(free_slots))
    ).otherwise(F.col("shard"))
    slot = F.when(is_unlinked, position - F.lit(offsets)[shard]).otherwise(
        position + F.lit(free_slots)[shard]
    )
    return numbered.select(
        "doc_id", "size", "text_crc32", shard.alias("shard"), slot.alias("slot")
    )


def _binary_search_range(
    value: Column, offsets: list[int], low: int, high: int
) -> Column:
    """Build an expression for the last index in ``[low, high)`` whose offset is <= ``value``."""
    if high - low == 1:
        return F.lit(low)
    middle = (low + high) // 2
    left = _binary_search_range(value, offsets, low, middle)
    right = _binary_search_range(value, offsets, middle, high)
    return F.when(value < offsets[middle], left).otherwise(right)
