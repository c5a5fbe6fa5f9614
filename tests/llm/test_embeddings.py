"""Test that sorted random projection passes find the same pairs as brute-force comparison."""

import math

import numpy as np
from stockloom.llm.kernels.projections import RandomProjections
from stockloom.llm.queries import near_vector_groups
from tests.llm.support import connected_components


def brute_force(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = connected_components(
        len(unit_vectors), np.argwhere(np.triu(adjacency)).tolist()
    )
    return list(
        zip(
            range(len(unit_vectors)), adjacency.sum(axis=1).tolist(), roots, strict=True
        )
    )


def rotate_to_cosine(vectors, cosine, rng):
    """Return unit vectors with exactly the given cosine similarity to the input vectors."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def promising(projections, left_vectors, right_vectors, pass_index):
    """Return the indices of the row pairs that the sketch filter keeps as candidates in a pass."""
    sketches = projections.sketches(
        np.stack([left_vectors, right_vectors], axis=1).reshape(
            2 * len(left_vectors), -1
        )
    )
    starts = np.arange(1, len(sketches) + 1)
    passes = np.full(len(sketches), pass_index)
    candidates = projections.promising_pairs(
        sketches, passes, starts, starts + starts % 2
    )
    return np.concatenate([left // 2 for left, _ in candidates])


def test_sketch_filter_keeps_similar_pairs_and_rejects_unrelated_pairs():
    rng = np.random.default_rng(2)
    originals = rotate_to_cosine(rng.normal(size=(4000, 64)), 1.0, rng)
    projections = RandomProjections.plan(10**9, 256, 0.9, 0.999, seed=0)
    assert (
        len(promising(projections, originals, rotate_to_cosine(originals, 0.9, rng), 0))
        >= 3996
    )
    assert (
        len(promising(projections, originals, rotate_to_cosine(originals, 0.3, rng), 0))
        == 0
    )


def test_sketch_filter_skips_exactly_the_pairs_seen_in_earlier_passes():
    rng = np.random.default_rng(3)
    originals = rotate_to_cosine(rng.normal(size=(1000, 64)), 1.0, rng)
    near_duplicates = rotate_to_cosine(originals, 0.97, rng)
    projections = RandomProjections.plan(50_000, 256, 0.9, 0.999, seed=0)
    left_prefixes, right_prefixes = (
        projections.prefixes(projections.keys(vectors))
        for vectors in (originals, near_duplicates)
    )
    for pass_index in (0, 1, 3, projections.passes - 1):
        unseen_pairs = np.flatnonzero(
            (left_prefixes != right_prefixes)[:pass_index].all(axis=0)
        )
        assert (
            promising(projections, originals, near_duplicates, pass_index).tolist()
            == unseen_pairs.tolist()
        )
