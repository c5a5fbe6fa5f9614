"""Bit-sliced Hamming distance search, comparing one 64-bit value with 64 others at a time.

Values are transposed in *blocks* of 64: bit plane ``b`` of a block is one machine word that holds
bit ``b`` of each value, one per *lane*. The distance counters use the same layout, with one word
per counter bit, so a few bitwise operations update all 64 lanes.
"""

from collections.abc import Iterator

import numpy as np

from stockloom.llm.kernels.arrays import expand_counts, slice_by_size

LANES = 64

_BLOCKS_PER_BATCH = 8192
_LOWER_LANE_MASKS = np.array([(1 << lane) - 1 for lane in range(LANES + 1)], np.uint64)


def to_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64)


def find_hamming_pairs(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs (i, j) within Hamming distance ``radius``, for ``starts[i] <= j < stops[i]``."""
    values = values.view(np.uint64)
    planes = _to_bit_planes(values)
    block_counts = np.where(
        starts < stops, (stops - 1) // LANES - starts // LANES + 1, 0
    )
    for batch in slice_by_size(block_counts, _BLOCKS_PER_BATCH):
        probes, block_offsets = expand_counts(block_counts[batch])
        probes += batch.start
        blocks = starts[probes] // LANES + block_offsets
        lane_masks = _LOWER_LANE_MASKS[
            np.clip(stops[probes] - blocks * LANES, 0, LANES)
        ]
        lane_masks &= ~_LOWER_LANE_MASKS[
            np.clip(starts[probes] - blocks * LANES, 0, LANES)
        ]
        matched, lane_masks = _find_lanes_within_radius(
            values[probes], planes, blocks, lane_masks, radius
        )
        hit_rows, hit_lanes = np.nonzero(to_bits(lane_masks))
        yield probes[matched][hit_rows], blocks[matched][hit_rows] * LANES + hit_lanes


def _to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose the values into bit planes, indexed by bit and block."""
    bits = to_bits(np.pad(values, (0, -len(values) % LANES)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        np.uint64
    )


def _find_lanes_within_radius(
    probes: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of probes that match a masked lane of their block, and the matching lanes.

    The counters are initialized to overflow exactly when a distance exceeds the radius. A block is
    pruned once all of its lanes have overflowed.
    """
    counter_bits = max(2, radius.bit_length())
    initial_count = (1 << counter_bits) - 1 - radius
    counters = [
        lane_masks * np.uint64(initial_count >> digit & 1)
        for digit in range(counter_bits)
    ]
    remaining = np.arange(len(probes))
    for first_bit in range(0, 64, 4):
        mismatches = [
            planes[bit][blocks] ^ -(probes >> bit & 1)
            for bit in range(first_bit, first_bit + 4)
        ]
        twos_a, counters[0] = _carry_save_add(counters[0], *mismatches[:2])
        twos_b, counters[0] = _carry_save_add(counters[0], *mismatches[2:])
        carry, counters[1] = _carry_save_add(counters[1], twos_a, twos_b)
        for digit in range(2, counter_bits):
            carry, counters[digit] = counters[digit] & carry, counters[digit] ^ carry
        lane_masks = lane_masks & ~carry
        if not lane_masks.all():
            active = np.flatnonzero(lane_masks)
            remaining, probes, blocks, lane_masks, *counters = (
                column[active]
                for column in (remaining, probes, blocks, lane_masks, *counters)
            )
    return remaining, lane_masks


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bits in every lane and return the carry and the sum."""
    partial_sum = a ^ b
    return (a & b) | (partial_sum & c), partial_sum ^ c
