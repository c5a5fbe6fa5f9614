"""Random hyperplane LSH and exact cosine similarity for vectors in an Arrow column."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

KEY_BITS = 40
SKETCH_BITS = 256

# Indices of the left and right vector of each pair.
Pairs = tuple[np.ndarray, np.ndarray]

_WORD_BITS = 64
_ROWS_PER_BLOCK = 128
_QUANTIZATION_SCALE = 2.0**14

# Fraction of the false negative budget allocated to each of the two Hamming distance filters.
_MISS_RATE_PER_TEST = 0.05


@dataclass(frozen=True)
class RandomProjections:
    """Random hyperplane LSH that gives each vector a :data:`KEY_BITS`-bit sort key per pass.

    A vector's *sketch* holds its sign bits for :data:`SKETCH_BITS` hyperplanes: those of the key
    prefixes of as many passes as fit, padded with extra ones. Comparing two sketches estimates the
    distance between the vectors and shows whether they collided in one of those passes. Similar
    vectors are expected to be within a Hamming distance of ``word_radius`` on the first 64 bits
    and ``sketch_radius`` on the full sketch.
    """

    passes: int
    prefix_bits: int
    word_radius: int
    sketch_radius: int
    seed: int

    @classmethod
    def plan(
        cls, count: int, window_size: int, min_cosine: float, recall: float, seed: int
    ) -> RandomProjections:
        """Choose the prefix length, number of passes and Hamming radii for ``count`` vectors.

        About ``window_size / 2`` unrelated vectors share each prefix. With probability ``recall``,
        two vectors at ``min_cosine`` share a prefix in some pass and fall within both radii.
        """
        prefix_bits = min(
            KEY_BITS, math.ceil(math.log2(max(2, 2 * count / window_size)))
        )
        flip_prob = math.acos(min_cosine) / math.pi
        filter_miss_rate = (1 - recall) * _MISS_RATE_PER_TEST
        prefix_miss_rate = 1 - recall - 2 * filter_miss_rate
        num_passes = math.ceil(
            math.log(prefix_miss_rate) / math.log1p(-((1 - flip_prob) ** prefix_bits))
        )
        radii = (
            _hamming_radius(bits, flip_prob, filter_miss_rate)
            for bits in (_WORD_BITS, SKETCH_BITS)
        )
        return cls(num_passes, prefix_bits, *radii, seed)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the sort keys of scaled vectors, indexed by pass and vector.

        Vectors and hyperplanes are quantized to integers, so their dot products are exact and the
        keys are deterministic across machines and retries.
        """
        quantized = np.rint(vectors * _QUANTIZATION_SCALE)
        bit_values = 1 << np.arange(KEY_BITS)
        planes_by_pass = np.split(
            self._planes(vectors.shape[1])[SKETCH_BITS:], self.passes
        )
        return np.stack(
            [(quantized @ planes.T > 0) @ bit_values for planes in planes_by_pass]
        )

    def prefixes(self, keys: np.ndarray) -> np.ndarray:
        """Return the leading ``prefix_bits`` bits of each key from :meth:`keys`."""
        return keys >> (KEY_BITS - self.prefix_bits)

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the sketches of scaled vectors, as one row of bytes per vector."""
        prefix_offsets = np.arange(KEY_BITS - self.prefix_bits, KEY_BITS)
        prefix_indices = (
            SKETCH_BITS
            + KEY_BITS * np.arange(self._sketched_passes)[:, None]
            + prefix_offsets
        )
        plane_indices = np.r_[
            prefix_indices.ravel(), : SKETCH_BITS - prefix_indices.size
        ]
        planes = self._planes(vectors.shape[1])[plane_indices]
        return np.packbits(
            np.rint(vectors * _QUANTIZATION_SCALE) @ planes.T > 0, axis=1
        )

    def promising_pairs(
        self,
        sketches: np.ndarray,
        pass_ids: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> Iterator[Pairs]:
        """Yield candidate pairs (i, j), ``starts[i] <= j < stops[i]``, within both Hamming radii.

        Skips pairs whose sketches show a prefix collision in a pass before ``pass_ids[i]``.
        """
        words = sketches.view(np.uint64)
        first_words = words[:, 0].copy()
        bits = np.unpackbits(
            sketches, axis=1, count=self._sketched_passes * self.prefix_bits
        )
        bit_values = 1 << np.arange(self.prefix_bits)
        prefixes = [
            pass_bits @ bit_values
            for pass_bits in np.hsplit(bits, self._sketched_passes)
        ]

        def is_within_word_radius(rows: slice, candidates: slice) -> np.ndarray:
            distances = np.bitwise_count(
                first_words[rows, None] ^ first_words[candidates]
            )
            return distances <= self.word_radius

        for left, right in _find_pairs_in_ranges(starts, stops, is_within_word_radius):
            is_close = (
                np.bitwise_count(words[left] ^ words[right]).sum(axis=1)
                <= self.sketch_radius
            )
            left, right = left[is_close], right[is_close]
            for pass_id, pass_prefixes in enumerate(prefixes):
                if not len(left):
                    break
                is_new = (pass_prefixes[left] != pass_prefixes[right]) | (
                    pass_ids[left] <= pass_id
                )
                left, right = left[is_new], right[is_new]
            yield left, right

    @property
    def _sketched_passes(self) -> int:
        return min(self.passes, SKETCH_BITS // self.prefix_bits)

    def _planes(self, length: int) -> np.ndarray:
        """Return the hyperplane normals used to pad a sketch, followed by those of each pass."""
        return _random_normals(self.seed, SKETCH_BITS + self.passes * KEY_BITS, length)


def iter_matrices_by_dimension(
    column: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and a matrix of the finite, non-zero vectors of each dimension.

    Each vector is scaled by a power of two, which preserves cosines and prevents overflow.
    """
    dims = pc.list_value_length(column).fill_null(0).to_numpy()
    for dim in np.unique(dims[dims > 0]):
        rows = np.flatnonzero(dims == dim)
        values = column.take(rows).flatten().to_numpy(zero_copy_only=False)
        vectors = values.astype(np.float64).reshape(-1, dim)
        max_abs = np.abs(vectors).max(axis=1)
        is_valid = np.isfinite(max_abs) & (max_abs > 0)
        yield rows[is_valid], np.ldexp(
            vectors[is_valid], -np.frexp(max_abs[is_valid])[1][:, None]
        )


def row_cosines(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute row-wise cosine similarity. Pairs must be finite, non-zero and of equal dimension."""
    cosines = np.zeros(len(left))
    for (rows, left_matrix), (_, right_matrix) in zip(
        iter_matrices_by_dimension(left), iter_matrices_by_dimension(right), strict=True
    ):
        norms = np.linalg.norm(left_matrix, axis=1) * np.linalg.norm(
            right_matrix, axis=1
        )
        cosines[rows] = np.einsum("ij,ij->i", left_matrix, right_matrix) / norms
    return pa.array(cosines)


def find_similar_pairs(
    vectors: np.ndarray, starts: np.ndarray, stops: np.ndarray, min_cosine: float
) -> Pairs:
    """Return pairs (i, j), ``starts[i] <= j < stops[i]``, with a cosine of at least ``min_cosine``."""
    norms = np.linalg.norm(vectors, axis=1)

    def are_similar(rows: slice, candidates: slice) -> np.ndarray:
        cosines = (
            vectors[rows]
            @ vectors[candidates].T
            / np.outer(norms[rows], norms[candidates])
        )
        return cosines >= min_cosine

    return tuple(
        np.concatenate(list(_find_pairs_in_ranges(starts, stops, are_similar)), axis=1)
    )


def _find_pairs_in_ranges(
    starts: np.ndarray,
    stops: np.ndarray,
    predicate: Callable[[slice, slice], np.ndarray],
) -> Iterator[Pairs]:
    """Yield matching pairs, testing each block of rows against the range spanning its candidates."""
    for block_start in range(0, len(starts), _ROWS_PER_BLOCK):
        rows = slice(block_start, block_start + _ROWS_PER_BLOCK)
        candidates = slice(starts[rows].min(), stops[rows].max())
        left, right = np.divmod(
            np.flatnonzero(predicate(rows, candidates)),
            candidates.stop - candidates.start,
        )
        left = left + block_start
        right = right + candidates.start
        in_range = (starts[left] <= right) & (right < stops[left])
        yield left[in_range], right[in_range]


@lru_cache(maxsize=2)
def _random_normals(seed: int, count: int, length: int) -> np.ndarray:
    return np.rint(
        np.random.RandomState(seed).standard_normal((count, length))
        * _QUANTIZATION_SCALE
    )


def _hamming_radius(bits: int, flip_prob: float, miss_rate: float) -> int:
    """Return the smallest Hamming distance exceeded with probability at most ``miss_rate``.

    Each of the ``bits`` bits is assumed to differ independently with probability ``flip_prob``.
    """
    pmf = [
        math.comb(bits, n) * flip_prob**n * (1 - flip_prob) ** (bits - n)
        for n in range(bits, 0, -1)
    ]
    return int((np.cumsum(pmf) > miss_rate).sum())
