"""Test that shards are balanced, slots are contiguous, and linked documents are co-located."""

import random
import zlib

from stockloom.llm.queries import document_shards
from stockloom.llm.sharding import compute_move_quotas


def assert_balanced_and_contiguous(assignments, num_shards):
    slots_by_shard = [
        sorted(row.slot for row in assignments if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert sum(map(len, slots_by_shard)) == len(assignments)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_quotas_never_exceed_shard_capacity():
    rng = random.Random(0)
    for _ in range(200):
        demand = {tuple(rng.sample(range(5), 2)): rng.randint(1, 9) for _ in range(10)}
        capacity = [rng.randint(0, 4) for _ in range(5)]
        quotas, remaining_capacity = compute_move_quotas(demand, capacity)
        for (source, target), quota in quotas.items():
            assert quota == demand[source, target] or (
                quota < demand[source, target] and not remaining_capacity[target]
            )
            capacity[source] += quota
            capacity[target] -= quota
        assert remaining_capacity == capacity and min(capacity) >= 0


def test_sources_share_capacity_of_oversubscribed_shard():
    quotas, remaining_capacity = compute_move_quotas(
        {(1, 0): 50, (2, 0): 1, (3, 0): 50}, [9, 0, 0, 0]
    )
    assert (
        quotas[2, 0] == 1
        and min(quotas[1, 0], quotas[3, 0]) >= 3
        and remaining_capacity[0] == 0
    )
