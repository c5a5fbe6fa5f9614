"""Helpers for building small synthetic corpora and checking results."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import collect_sorted_rows

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """origin variant row cell node root size shard slot score host path words spans cut
    token fingerprint component_id count item start toxic keys vector rule verdict a.b""".split()


def random_words(seed, length, vocab_size=50_000):
    """Return a list of random words."""
    return [f"w{n}" for n in random.Random(seed).choices(range(vocab_size), k=length)]


def read_table_rows(data_dir, name, *columns):
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def connected_components(num_nodes, edges):
    """Return the smallest node ID in each node's connected component, using union-find."""
    parent = list(range(num_nodes))

    def find(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return [find(node) for node in range(num_nodes)]


def assert_equals_sql(result_df, query, data_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    expected = connection.execute(query)
    assert result_df.columns == [name for name, *_ in expected.description]
    assert collect_sorted_rows(result_df) == sorted(expected.fetchall())
