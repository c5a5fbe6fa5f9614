"""Apply BPE merges to pre-tokenized pieces, using a segment tree over each piece's adjacent pairs.

A leaf holds ``rank * width + position`` for the pair that starts at its position, and each internal
node holds the minimum of its children. The root is therefore the leftmost pair with the lowest
rank. A merge updates three leaves in O(log n) each, so a piece of n bytes takes O(n log n).
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from stockloom.llm.kernels.arrays import expand_counts

# Sentinel for a position whose symbol was merged into its predecessor. It never matches a merge.
GAP = -1

_LEAVES_PER_BATCH = 1 << 17

# With fewer trees than this, NumPy overhead outweighs the benefit of vectorization.
_MIN_VECTORIZED_BATCH_SIZE = 24


class MergeTable:
    """BPE merge rules as ``(left, right, rank)``. ``merged_ids`` maps each rank to its output token."""

    def __init__(
        self, merges: Sequence[Sequence[int]], merged_ids: Sequence[int]
    ) -> None:
        left, right, ranks = np.array(merges, np.int64).reshape(-1, 3).T
        pairs = pd.Index(left << 32 | right)
        keep_mask = ~pairs.duplicated(keep="last")
        self._pairs = pairs[keep_mask]
        self._merged = np.array(merged_ids, np.int64)
        self._rank_of_pair = dict(
            zip(self._pairs.tolist(), ranks[keep_mask].tolist(), strict=True)
        )
        self._no_rank = len(merged_ids)
        # get_indexer returns -1 for an unknown pair, which selects this trailing sentinel.
        self._ranks = np.append(ranks[keep_mask], self._no_rank)

    def merge(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply merges within each piece delimited by ``offsets``. Consumed symbols become ``GAP``."""
        result, lengths = symbols.copy(), np.diff(offsets)
        heights = np.frexp(lengths)[1]
        for height in np.unique(heights[lengths > 1]).tolist():
            piece_indices = np.flatnonzero(heights == height)
            width = 1 << height
            batch_size = max(1, _LEAVES_PER_BATCH // width)
            for batch in np.split(
                piece_indices, range(batch_size, len(piece_indices), batch_size)
            ):
                rows, columns = expand_counts(lengths[batch])
                positions = offsets[batch][rows] + columns
                padded = np.full((len(batch), width), GAP)
                padded[rows, columns] = symbols[positions]
                if len(batch) >= _MIN_VECTORIZED_BATCH_SIZE:
                    self._merge_in_step(padded)
                else:
                    padded[:] = [self._merge_one(row) for row in padded.tolist()]
                result[positions] = padded[rows, columns]
        return result

    def _merge_one(self, symbols: list[int]) -> list[int]:
        """Merge one piece, which must be padded to a power of two with at least one ``GAP``."""
        width = len(symbols)
        next_pos = [*range(1, width), 0]
        prev_pos = [width - 1, *range(width - 1)]

        def compute_leaf(pos: int) -> int:
            pair = symbols[pos] << 32 | symbols[next_pos[pos]]
            return self._rank_of_pair.get(pair, self._no_rank) * width + pos

        tree = [0] * width + [compute_leaf(pos) for pos in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < self._no_rank * width:
            rank, pos = divmod(tree[1], width)
            removed_pos = next_pos[pos]
            symbols[pos], symbols[removed_pos] = int(self._merged[rank]), GAP
            next_pos[pos] = next_pos[removed_pos]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos, removed_pos):
                node = width + changed_pos
                tree[node] = compute_leaf(changed_pos)
                while node := node // 2:
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return symbols

    def _merge_in_step(self, padded: np.ndarray) -> None:
        """Vectorized :meth:`_merge_one`: merge all rows in place, one merge per row per iteration."""
        num_rows, width = padded.shape
        symbols = padded.ravel()
        positions = np.arange(padded.size).reshape(padded.shape)
        next_pos = np.roll(positions, -1, 1).ravel()
        prev_pos = np.roll(positions, 1, 1).ravel()

        def compute_leaves(pos: np.ndarray) -> np.ndarray:
            pair_indices = self._pairs.get_indexer(
                symbols[pos] << 32 | symbols[next_pos[pos]]
            )
            return self._ranks[pair_indices] * width + (pos & width - 1)

        trees = np.empty((num_rows, 2 * width), np.int64)
        trees[:, width:] = compute_leaves(positions.ravel()).reshape(padded.shape)
        level_sizes = [width >> height for height in range(1, width.bit_length())]
        for level_size in level_sizes:
            children = trees[:, 2 * level_size : 4 * level_size]
            trees[:, level_size : 2 * level_size] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        flat_trees = trees.ravel()
        row_starts = positions[:, 0]
        while len(
            row_starts := row_starts[
                flat_trees[2 * row_starts + 1] < self._no_rank * width
            ]
        ):
            tree_offsets = 2 * row_starts
            ranks, pos = np.divmod(flat_trees[tree_offsets + 1], width)
            pos += row_starts
            removed_pos = next_pos[pos]
            symbols[pos], symbols[removed_pos] = self._merged[ranks], GAP
            next_pos[pos] = next_pos[removed_pos]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos, removed_pos):
                nodes = width + changed_pos - row_starts
                min_values = compute_leaves(changed_pos)
                for _ in level_sizes:
                    flat_indices = tree_offsets + nodes
                    flat_trees[flat_indices] = min_values
                    nodes = nodes >> 1
                    min_values = np.minimum(min_values, flat_trees[flat_indices ^ 1])
                flat_trees[tree_offsets + 1] = min_values
