"""Test that SimHash groups match a brute-force comparison of all fingerprint pairs."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from stockloom.llm.kernels.bit_slices import find_hamming_pairs
from stockloom.llm.queries import near_copy_groups
from stockloom.llm.simhash import compute_bucket_masks
from tests.llm.support import connected_components, random_words


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hash_bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    majority_bits = (
        2 * column.count("1") > len(hash_bits)
        for column in zip(*hash_bits, strict=True)
    )
    return int("0" + "".join("01"[is_set] for is_set in majority_bits), 2)


def brute_force(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    roots = connected_components(
        len(rows),
        (
            p
            for p in pairs
            if (fingerprints[p[0]] ^ fingerprints[p[1]]).bit_count() <= 4
        ),
    )
    group_ids = {}
    for (doc_id, _), root in zip(rows, roots, strict=True):
        if doc_id is not None:
            group_ids[root] = min(doc_id, group_ids.get(root, doc_id))
    return Counter(
        (row[0], fingerprint, group_ids.get(root))
        for row, fingerprint, root in zip(rows, fingerprints, roots, strict=True)
    )


def collect_unsigned(groups_df):
    return Counter(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in groups_df.collect()
    )


LONG_TEXT = " ".join(random_words(0, 70_000))
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (5, "oNE\x0b"),
    (6, "É a b"),
    (7, "é a b"),
    (8, "a b c d e"),
    (8, "a b c d e"),
    (8, "another text under the same id"),
    (None, "one"),
    (None, "only here"),
    (9, LONG_TEXT),
    (10, LONG_TEXT + " end"),
    (11, "a\xa0b\x1cc"),
]


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 20])
def test_hamming_pairs_match_brute_force_within_each_range(radius):
    rng = random.Random(radius)
    base = rng.getrandbits(64)
    fingerprints = [
        base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, radius + 1)))
        for _ in range(300)
    ]
    starts, stops = np.array(
        [[rng.randint(0, 300) for _ in fingerprints] for _ in range(2)]
    )
    pair_batches = find_hamming_pairs(
        np.array(fingerprints, np.uint64), starts, stops, radius
    )
    assert sorted(
        pair for left, right in pair_batches for pair in zip(left, right, strict=True)
    ) == [
        (i, j)
        for i in range(300)
        for j in range(starts[i], stops[i])
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    ("count", "expected"), [(0, 5), (10**6, 5), (10**9, 15), (10**11, 35)]
)
def test_at_least_one_bucket_mask_excludes_any_four_differing_bits(count, expected):
    masks = compute_bucket_masks(count, 4, 2048)
    rng = random.Random(0)
    assert len(masks) == expected
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & differing_bits == 0 for mask in masks)
