"""Sample text suffixes at minimisers and find the repeated passages around them.

A *window* is ``min_words`` consecutive words. Its *seed* is its ``seed_words``-word n-gram with
the lowest hash, so identical windows have the same seed at the same offset (Roberts et al.,
"Reducing storage requirements for biological sequence comparison", 2004). Adjacent windows
usually share a seed, and only the suffixes that start at a seed are kept.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from stockloom.llm.kernels.arrays import to_byte_buffer, expand_counts, sizes_to_offsets

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class Minimisers(NamedTuple):
    """Each seed's hash and position, and the range of words that its windows cover."""

    seeds: np.ndarray
    positions: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def compute_minimisers(
    words: list[bytes], min_words: int, seed_words: int
) -> Minimisers:
    """Compute the seeds of all windows in a text, from left to right."""
    if len(words) < min_words:
        return Minimisers(*np.empty((4, 0), np.int64))
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    ngram_hashes = np.correlate(
        word_hashes, np.full(seed_words, _HASH_MULTIPLIER).cumprod()
    )
    minima = ngram_hashes & ~_POSITION_MASK | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    covered = 1
    ngrams_per_window = min_words - seed_words + 1
    while step := min(covered, ngrams_per_window - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    change_points = np.flatnonzero(minima[1:] != minima[:-1]) + 1
    bounds = np.concatenate([[0], change_points, [len(minima)]])
    positions = (minima[bounds[:-1]] & _POSITION_MASK).view(np.int64)
    seeds = ngram_hashes[positions].view(np.int64)
    return Minimisers(seeds, positions, bounds[:-1], bounds[1:] + min_words - 1)


@dataclass(frozen=True)
class Suffixes:
    """Sampled suffixes and their context, the words covered by their windows.

    ``contexts`` holds those words joined by single spaces; ``leads`` counts those before the seed.
    """

    contexts: pa.Array
    leads: np.ndarray
    min_words: int

    def equal_windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's suffix index, word offset and an id shared by identical windows.

        Comparing adjacent sorted suffixes extends matches to the right of the seed, and doing the
        same on the reversed left contexts extends them to the left. Two windows are identical if
        the matches reach both ends, whether or not their suffixes are adjacent.
        """
        words = pc.split_pattern(self.contexts, " ")
        word_ids = words.flatten().dictionary_encode().indices.to_numpy() + 1
        bounds = words.offsets.to_numpy()
        seed_positions = bounds[:-1] + self.leads
        steps = np.arange(self.min_words)
        right_words = _gather_word_rows(
            word_ids, seed_positions[:, None] + steps, bounds
        )
        left_words = _gather_word_rows(
            word_ids,
            seed_positions[:, None] - 1 - steps[: self.leads.max() + 1],
            bounds,
        )

        suffix_indices, window_offsets = expand_counts(
            np.diff(bounds) - self.min_words + 1
        )
        left_lengths = self.leads[suffix_indices] - window_offsets
        right_ids = _assign_prefix_ids(
            right_words, suffix_indices, self.min_words - left_lengths
        )
        left_ids = _assign_prefix_ids(left_words, suffix_indices, left_lengths)
        return (
            suffix_indices,
            window_offsets,
            (left_lengths * len(seed_positions) + left_ids) * len(seed_positions)
            + right_ids,
        )

    def digests(
        self, suffix_indices: np.ndarray, window_offsets: np.ndarray
    ) -> list[bytes]:
        """Return a 128-bit hash of each of the given windows."""
        words = pc.split_pattern(self.contexts, " ")
        data, _ = to_byte_buffer(self.contexts)
        # Contexts have no trailing space, so offsets shift back one byte per preceding context.
        byte_offsets = sizes_to_offsets(
            pc.binary_length(words.flatten()).to_numpy() + 1
        )
        first_words = words.offsets.to_numpy()[suffix_indices] + window_offsets
        starts = byte_offsets[first_words] - suffix_indices
        stops = byte_offsets[first_words + self.min_words] - suffix_indices - 1
        text = data.tobytes()
        return [
            xxh3_128_digest(text[span])
            for span in map(slice, starts.tolist(), stops.tolist())
        ]


def _gather_word_rows(
    word_ids: np.ndarray, positions: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Gather the word ids at ``positions``, one row per suffix, with 0 outside its context."""
    in_bounds = (bounds[:-1, None] <= positions) & (positions < bounds[1:, None])
    return word_ids.take(positions, mode="clip") * in_bounds


def _assign_prefix_ids(
    words: np.ndarray, rows: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign an id to each (row, length) prefix. Identical prefixes get the same id."""
    width = words.shape[1]
    order = np.argsort(words.astype(">u4").view(f"S{4 * width}").ravel())
    mismatches = np.ones((len(words) - 1, width + 1), bool)
    mismatches[:, :width] = words[order[1:]] != words[order[:-1]]
    lcp_lengths = np.concatenate([[width], mismatches.argmax(axis=1)])
    prefix_ids = np.cumsum(lcp_lengths < np.arange(width + 1)[:, None], axis=1)
    return prefix_ids[lengths, np.argsort(order)[rows]]


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping ranges and return them sorted."""
    starts, stops = np.sort(starts), np.sort(stops)
    has_gap = starts[1:] > stops[:-1]
    return (
        np.r_[starts[:1], starts[1:][has_gap]],
        np.r_[stops[:-1][has_gap], stops[-1:]],
    )


def find_word_boundaries(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each word, as code point offsets."""
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    is_space = (code_points == 0x20) | ((code_points >= 0x09) & (code_points <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    return boundaries[::2], boundaries[1::2]
