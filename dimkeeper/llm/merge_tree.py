"""BPE merging with a segment tree over the ranks of adjacent pairs.

Each leaf stores the rank of the pair starting at its position, with the position packed into the low
bits. Each internal node stores the minimum of its children, so the root is the leftmost pair with the
lowest rank. A merge updates three leaves, and each update propagates to the root in logarithmic time,
so even a million-character word is merged in ``O(n log n)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from dimkeeper.llm.arrays import counts_to_offsets, reduce_lists

_DELETED = -1
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_LEAVES_PER_FOREST = 1 << 16
# Below this many trees, NumPy call overhead outweighs the benefit of vectorisation.
_MIN_VECTORIZED_TREES = 8


class MergeRules:
    """BPE merge rules ``(left id, right id, merged id)``, ordered by rank."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]) -> None:
        self.no_rank = len(rules)
        self.merged = np.array([merged for _, _, merged in rules], np.int64)
        self._ranks = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(rules)
        }
        sorted_entries = [
            *sorted(self._ranks.items()),
            (np.iinfo(np.int64).max, self.no_rank),
        ]
        self._sorted_pairs, self._sorted_ranks = np.array(
            sorted_entries, np.int64
        ).T.copy()

    def rank(self, left: int, right: int) -> int:
        return self._ranks.get(left << 32 | right, self.no_rank)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._sorted_pairs, pairs)
        return np.where(
            self._sorted_pairs[indices] == pairs,
            self._sorted_ranks[indices],
            self.no_rank,
        )

    def apply(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each list of token ids until no rule applies. Return the resulting ids and offsets."""
        ids, lengths = ids.copy(), np.diff(offsets)
        # Each tree has more leaves than its list has ids, so padding separates it from the next list.
        heights = np.frexp(lengths)[1]
        for height in np.unique(heights[lengths > 1]).tolist():
            list_indices = np.flatnonzero(heights == height)
            leaf_indices = np.arange(1 << height)
            batch_size = max(_LEAVES_PER_FOREST >> height, 1)
            for batch in np.split(
                list_indices, range(batch_size, len(list_indices), batch_size)
            ):
                token_mask = leaf_indices < lengths[batch, None]
                positions = (offsets[batch, None] + leaf_indices)[token_mask]
                padded = np.full(token_mask.shape, _DELETED)
                padded[token_mask] = ids[positions]
                ids[positions] = _TournamentForest(padded, self).merged()[token_mask]
        keep_mask = ids != _DELETED
        return ids[keep_mask], counts_to_offsets(reduce_lists(keep_mask, offsets))


class _TournamentForest:
    """One tree per row of ``ids``, stored by level: ``levels[0]`` holds the leaves, ``levels[-1]`` the roots."""

    def __init__(self, ids: np.ndarray, merges: MergeRules) -> None:
        self.shape = ids.shape
        self.ids = ids.ravel()
        self.merges = merges
        self.unmergeable = merges.no_rank << _POSITION_BITS
        positions = np.arange(ids.size)
        self.before = np.roll(positions, 1)
        self.after = np.roll(positions, -1)
        self.levels = [self._leaves(positions)]
        while len(children := self.levels[-1]) > len(ids):
            self.levels.append(np.minimum(children[::2], children[1::2]))

    def merged(self) -> np.ndarray:
        if self.shape[0] >= _MIN_VECTORIZED_TREES:
            self._merge_in_step()
        else:
            for tree_idx in range(self.shape[0]):
                self._merge_alone(tree_idx)
        return self.ids.reshape(self.shape)

    def _leaves(self, positions: np.ndarray) -> np.ndarray:
        ranks = self.merges.ranks(self.ids[positions], self.ids[self.after[positions]])
        return ranks << _POSITION_BITS | positions

    def _merge_in_step(self) -> None:
        """Apply vectorised merges, one per iteration in every tree that still has a mergeable pair."""
        roots = self.levels[-1]
        while len(best := roots[roots < self.unmergeable]):
            left = best & _POSITION_MASK
            right = self.after[left]
            self.ids[left], self.ids[right] = (
                self.merges.merged[best >> _POSITION_BITS],
                _DELETED,
            )
            self.after[left] = self.after[right]
            self.before[self.after[right]] = left
            nodes = np.concatenate([self.before[left], left, right])
            self.levels[0][nodes] = self._leaves(nodes)
            for children, parents in pairwise(self.levels):
                min_values = np.minimum(children[nodes], children[nodes ^ 1])
                nodes >>= 1
                parents[nodes] = min_values

    def _merge_alone(self, tree_idx: int) -> None:
        ids, prev_pos, next_pos, merged_ids = map(
            memoryview, (self.ids, self.before, self.after, self.merges.merged)
        )
        levels = [memoryview(level) for level in self.levels]
        while (best := levels[-1][tree_idx]) < self.unmergeable:
            left = best & _POSITION_MASK
            right = next_pos[left]
            ids[left], ids[right] = merged_ids[best >> _POSITION_BITS], _DELETED
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[right]] = left
            for node in (prev_pos[left], right, left):
                levels[0][node] = (
                    self.merges.rank(ids[node], ids[next_pos[node]]) << _POSITION_BITS
                    | node
                )
                for children, parents in pairwise(levels):
                    min_value = min(children[node], children[node ^ 1])
                    node >>= 1
                    if parents[node] == min_value:
                        break
                    parents[node] = min_value
